"""Incremental loads: change feeds, new dimension members and survey corrections."""

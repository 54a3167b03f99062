"""Data I/O: declared schemas, CSV ingestion, table storage and scratch space."""

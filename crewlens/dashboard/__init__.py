"""Metrics for the three dashboard pages: diversity, well-being and turnover."""

"""Structured Streaming jobs over the survey feed and the employee change feed."""

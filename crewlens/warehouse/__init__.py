"""The dimensional model: employee ingestion, dimensions, facts, satisfaction history and views."""

"""Workforce analytics on Spark: an HR warehouse, survey impact, exploration and dashboard metrics."""

__version__ = "0.1.0"

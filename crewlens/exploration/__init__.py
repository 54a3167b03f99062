"""Exploratory data analysis of an employee extract: distributions, correlations and attrition."""

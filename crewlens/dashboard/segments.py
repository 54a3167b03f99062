"""Grouping helper for aggregating a metric by several dimensions in one pass."""

from pyspark.sql import DataFrame, GroupedData

from crewlens.operators.reshaping import group_by_segment

# Maps warehouse dimension columns to their dashboard display names.
DISPLAY_NAMES = {"department_name": "department", "job_role_name": "job_role"}


def group_by_dimensions(employees: DataFrame, *dimensions: str) -> GroupedData:
    """Group by each dimension separately, using its dashboard display name."""
    display_names = [DISPLAY_NAMES.get(name, name) for name in dimensions]
    return group_by_segment(employees.withColumnsRenamed(DISPLAY_NAMES), *display_names)

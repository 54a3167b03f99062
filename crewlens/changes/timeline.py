"""Point-in-time employee history: effective-dated states, as-of lookups and monthly turnover.

All per-employee windows are sliced to handle skew, so one employee can have any share of the rows.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewlens.changes.feed import (
    VERSION_COLUMNS,
    build_change_records,
    build_initial_records,
)
from crewlens.changes.spells import POSITION_COLUMNS
from crewlens.domain import AS_OF, EMPLOYEE_NUMBER, SCORE_COLUMNS
from crewlens.functions.arithmetic import percent
from crewlens.functions.attributes import attrition_flag
from crewlens.operators.constraints import require_no_violations
from crewlens.operators.keys import latest_per_key
from crewlens.operators.ordered import OrderedGroups, last_non_null, lag
from crewlens.operators.reshaping import explode_records, union_all

ACTIVE = "active"
LEFT = "left"
ERASED = "erased"
UNKNOWN = "unknown"
STATE_FIELDS = ("attrition", *POSITION_COLUMNS)

# Movement types and their effect on a department's headcount.
OPENING = "opening"
FLOW_SIGNS = {
    "hires": 1,
    "transfers_in": 1,
    "transfers_out": -1,
    "exits": -1,
    "erasures": -1,
}


def build_employee_states(
    employees: DataFrame, changes: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Build a `state` struct (status, department, role, level) per employee and `valid_from`.

    The extract provides the states on `as_of`. Timestamp ties are broken by the highest change id.
    """
    columns = (EMPLOYEE_NUMBER, *STATE_FIELDS, *VERSION_COLUMNS, "is_deleted")
    sources = (build_initial_records(employees), build_change_records(changes))
    has_left = attrition_flag(F.col("attrition")) == 1
    status = F.when(F.col("is_deleted"), ERASED).when(has_left, LEFT).otherwise(ACTIVE)
    states = union_all(records.select(*columns) for records in sources).select(
        EMPLOYEE_NUMBER,
        F.coalesce("last_changed_at", F.lit(as_of).cast("timestamp_ntz")).alias(
            "valid_from"
        ),
        "last_change_id",
        F.struct(status.alias("status"), *POSITION_COLUMNS).alias("state"),
    )
    return latest_per_key(
        states, [EMPLOYEE_NUMBER, "valid_from"], ["last_change_id"]
    ).drop("last_change_id")


def with_state_at_submission(responses: DataFrame, states: DataFrame) -> DataFrame:
    """Deduplicate responses and add the employee's latest state at or before `submitted_at`.

    The status is 'unknown' if no state matches, or the employee number or timestamp is null. States
    and responses are unioned and sorted instead of joined, which avoids a many-to-many fan-out.
    """
    response_columns = (
        "response_id",
        EMPLOYEE_NUMBER,
        "survey_type",
        "submitted_at",
        *SCORE_COLUMNS,
    )
    unique_responses = responses.select(*response_columns).dropDuplicates(
        ["response_id"]
    )
    # State rows have a null response id, so they sort before responses with the same timestamp.
    sort_key = F.struct(
        F.coalesce("submitted_at", "valid_from").alias("at"), "response_id"
    )
    events = unique_responses.unionByName(states, allowMissingColumns=True).withColumn(
        "moment", sort_key
    )
    ordered = OrderedGroups.of(events.drop("valid_from"), [EMPLOYEE_NUMBER], "moment")
    forward_filled = ordered.with_columns(known=last_non_null(F.col("state"))).rows
    return forward_filled.filter(F.col("state").isNull()).select(
        *response_columns,
        F.coalesce("known.status", F.lit(UNKNOWN)).alias("status"),
        *(f"known.{name}" for name in POSITION_COLUMNS),
    )


def derive_movements(states: OrderedGroups, as_of: date = AS_OF) -> DataFrame:
    """Derive each department's timestamped inflows and outflows of active staff, labeled by `flow`.

    `states` must start on `as_of`. Employees active at that point get the 'opening' flow.
    """
    current = F.col("state")
    previous = F.col("before")
    is_active = current["status"] == ACTIVE
    was_active = previous["status"].eqNullSafe(ACTIVE)
    stays_in_department = (
        is_active
        & was_active
        & current["department"].eqNullSafe(previous["department"])
    )
    is_opening = F.col("valid_from") == F.lit(as_of).cast("timestamp_ntz")
    inflow_type = (
        F.when(was_active, "transfers_in").when(is_opening, OPENING).otherwise("hires")
    )
    separation_type = F.when(current["status"] == LEFT, "exits").otherwise("erasures")
    outflow_type = F.when(is_active, "transfers_out").otherwise(separation_type)
    flows = explode_records(
        [
            {
                "department": current["department"],
                "flow": F.when(is_active, inflow_type),
            },
            {
                "department": previous["department"],
                "flow": F.when(was_active, outflow_type),
            },
        ]
    )
    transitions = states.with_columns(before=lag(current)).rows.filter(
        ~stays_in_department
    )
    movements = transitions.select(
        EMPLOYEE_NUMBER, F.col("valid_from").alias("moved_at"), flows
    )
    return movements.filter("flow IS NOT NULL")


def compute_monthly_headcounts(
    movements: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute opening headcount, flows and closing headcount per department and month.

    Months without movements are included. `turnover_pct` is exits as a percentage of the average of
    opening and closing headcount. Each window partition holds only one row per month.
    """
    max_offset = (
        12 * (end_date.year - start_date.year) + end_date.month - start_date.month
    )
    offsets = F.sequence(F.lit(0), F.lit(max_offset))
    months = F.transform(
        offsets, lambda n: F.add_months(F.lit(start_date.replace(day=1)), n)
    )
    date_spine = (
        movements.select("department")
        .distinct()
        .withColumn("month_start", F.explode(months))
    )
    month = F.trunc(F.col("moved_at").cast("date"), "month").alias("month_start")
    counts = (
        movements.select("department", month, "flow")
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("month_start", "department")
        .agg(
            *(
                F.count_if(F.col("flow") == flow).alias(flow)
                for flow in (OPENING, *FLOW_SIGNS)
            )
        )
    )
    net_change = sum(sign * F.col(flow) for flow, sign in FLOW_SIGNS.items())
    cumulative_window = Window.partitionBy("department").orderBy("month_start")
    closing = F.sum(F.col(OPENING) + net_change).over(cumulative_window)
    return counts.select(
        "month_start",
        "department",
        (closing - net_change).alias("opening_headcount"),
        *FLOW_SIGNS,
        closing.alias("closing_headcount"),
        percent("exits", closing - net_change / 2).alias("turnover_pct"),
    )


def check_closing_headcounts(monthly_headcounts: DataFrame, states: DataFrame) -> None:
    """Raise `ConstraintViolation` unless final closing headcounts match active employee counts."""
    closing = latest_per_key(monthly_headcounts, ["department"], ["month_start"])
    latest_states = latest_per_key(states, [EMPLOYEE_NUMBER], ["valid_from"]).select(
        "state.*"
    )
    active = latest_states.filter(F.col("status") == ACTIVE).selectExpr(
        "department", "-1L AS surplus"
    )
    combined = active.union(closing.select("department", "closing_headcount"))
    deltas = combined.groupBy("department").agg(F.sum("surplus").alias("surplus"))
    require_no_violations(
        deltas.filter("surplus <> 0"),
        "A closing headcount differs from the active staff",
    )

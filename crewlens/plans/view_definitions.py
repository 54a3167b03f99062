"""The seven warehouse views, defined in Spark SQL because the catalog only persists SQL text.

`table_queries` maps each table name to a query that reads it. Labels and percentages are stored
columns, so the views only join, compute deltas and aggregate.
"""

from collections.abc import Iterable, Mapping

from crewlens.domain import (
    ENVIRONMENT,
    EMPLOYEE_NUMBER,
    PERCENT_SCORES,
    SCORE_COLUMNS,
    SCORES,
)
from crewlens.functions.builders import sql_string_literal
from crewlens.functions.scores import DETERIORATED, IMPROVED, NO_CHANGE
from crewlens.operators.joins import salt_count_sql
from crewlens.surveys.comparison import RESPONDENT_COLUMNS, SIDES, DISTRIBUTION_COLUMNS
from crewlens.warehouse import model, views
from crewlens.warehouse.history import HISTORY, HISTORY_KEY
from crewlens.warehouse.workforce import IS_PLACED, PLACEMENT_COLUMNS

Statements = Mapping[str, str]


def employee_views(table_queries: Statements) -> dict[str, str]:
    return {
        "vw_employee_analytics": _employees_sql(
            table_queries, views.EMPLOYEE_ANALYTICS_COLUMNS
        ),
        "vw_attrition_analysis": _placed_employees_sql(
            table_queries, views.ATTRITION_ANALYSIS_COLUMNS
        ),
        "vw_compensation_analysis": _placed_employees_sql(
            table_queries, views.COMPENSATION_ANALYSIS_COLUMNS
        ),
    }


def survey_views(
    table_queries: Statements,
    before: str,
    after: str,
    salt_counts: Mapping[int, int],
    num_buckets: int,
) -> dict[str, str]:
    """Return the SQL definition of each survey view.

    `salt_counts` holds the number of salts per skewed respondent key, as in `salted_join`.
    `num_buckets` is the bucket count of the employee tables.
    """

    def wave_sql(name: str) -> str:
        return f"SELECT * FROM ({table_queries[HISTORY]}) WHERE survey_type = {sql_string_literal(name)}"

    def pairs_sql(*columns: str) -> str:
        latest_answers = _latest_answers_sql(wave_sql(before), salt_counts, num_buckets)
        employees = _placed_employees_sql(table_queries, columns)
        before_sql = f"SELECT * FROM ({employees}) JOIN ({_with_merge_hint(latest_answers)}) USING ({EMPLOYEE_NUMBER})"
        after_sql = f"SELECT {HISTORY_KEY}, {EMPLOYEE_NUMBER}, struct(*) AS after FROM ({wave_sql(after)})"
        return _salted_join_sql(after_sql, before_sql, salt_counts)

    def statistics_sql(group_column: str, *extra_aggs: str) -> str:
        aggs = [
            "count(*) AS employee_count",
            *(f"avg({s.column}) AS avg_{s.short}" for s in SCORES),
            *(
                f"avg(double({s.column}_pct)) AS avg_{s.short}_pct"
                for s in PERCENT_SCORES
            ),
        ]
        responses = _salted_join_sql(
            table_queries[HISTORY],
            _employees_sql(table_queries, [group_column]),
            salt_counts,
        )
        query = _select_sql(
            [group_column, "survey_type", *aggs, *extra_aggs], responses
        )
        return f"{query} WHERE {group_column} IS NOT NULL GROUP BY {group_column}, survey_type"

    total_delta = " + ".join(map(_delta, SCORE_COLUMNS))
    attributes = ("age", "gender", *PLACEMENT_COLUMNS)
    improvement_exprs = [
        f"try_cast({total_delta} AS int) AS total_delta",
        f"CASE sign({total_delta}) WHEN 1 THEN '{IMPROVED}' WHEN -1 THEN '{DETERIORATED}'"
        f" ELSE '{NO_CHANGE}' END AS improvement_status",
    ]
    distribution_aggs = [
        f"count_if({ENVIRONMENT.column} = {rating}) AS {name}"
        for rating, name in enumerate(DISTRIBUTION_COLUMNS, start=1)
    ]
    return {
        "vw_pingpong_comparison": _select_sql(
            [EMPLOYEE_NUMBER, *RESPONDENT_COLUMNS, *_score_comparison_exprs()],
            pairs_sql(*RESPONDENT_COLUMNS),
        ),
        "vw_pingpong_dept_stats": statistics_sql("department_name", *distribution_aggs),
        "vw_pingpong_generation_stats": statistics_sql("generation"),
        "vw_pingpong_improvements": _select_sql(
            [EMPLOYEE_NUMBER, *attributes, *improvement_exprs], pairs_sql(*attributes)
        ),
    }


def _select_sql(columns: Iterable[str], source: str) -> str:
    return f"SELECT {', '.join(columns)} FROM {source}"


def _with_merge_hint(query: str) -> str:
    """Prevent a broadcast join: per-employee rows compress so well that their size is underestimated."""
    return f"SELECT /*+ MERGE */ * FROM ({query})"


def _employees_sql(table_queries: Statements, columns: Iterable[str]) -> str:
    joins = [
        f"LEFT JOIN ({_with_merge_hint(table_queries[name]) if key == EMPLOYEE_NUMBER else table_queries[name]}) USING ({key})"
        for name, key in model.joins_for(columns)
    ]
    return _select_sql(
        [EMPLOYEE_NUMBER, *columns],
        " ".join([f"({table_queries[model.EMPLOYEE]})", *joins]),
    )


def _placed_employees_sql(table_queries: Statements, columns: Iterable[str]) -> str:
    return f"{_employees_sql(table_queries, columns)} WHERE {IS_PLACED}"


def _latest_answers_sql(
    answers: str, salt_counts: Mapping[int, int], num_buckets: int
) -> str:
    """Build the query for each employee's latest response.

    The result is partitioned to match the employee buckets, which keeps join tasks small.
    """

    def repartition_sql(query: str) -> str:
        return f"SELECT /*+ REPARTITION({num_buckets}, {EMPLOYEE_NUMBER}) */ * FROM ({query})"

    def latest_sql(query: str) -> str:
        # Within a wave, an employee's responses are numbered in submission order.
        return f"SELECT {EMPLOYEE_NUMBER}, max(struct(*)) AS before FROM ({query}) GROUP BY {EMPLOYEE_NUMBER}"

    # Responses for a skewed key must be aggregated before the shuffle.
    return (
        repartition_sql(latest_sql(answers))
        if salt_counts
        else latest_sql(repartition_sql(answers))
    )


def _salted_join_sql(
    answers: str, employees: str, salt_counts: Mapping[int, int]
) -> str:
    if not salt_counts:
        return f"({answers}) JOIN ({_with_merge_hint(employees)}) USING ({EMPLOYEE_NUMBER})"
    salt_count = salt_count_sql(f"xxhash64({EMPLOYEE_NUMBER})", salt_counts)
    salted_sql = (
        f"SELECT *, int(pmod({HISTORY_KEY}, {salt_count})) AS salt FROM ({answers})"
    )
    replicated_sql = (
        f"SELECT *, explode(sequence(0, {salt_count} - 1)) AS salt FROM ({employees})"
    )
    return f"({salted_sql}) JOIN ({_with_merge_hint(replicated_sql)}) USING ({EMPLOYEE_NUMBER}, salt)"


def _delta(column: str) -> str:
    return f"(bigint(after.{column}) - before.{column})"


def _score_comparison_exprs() -> list[str]:
    columns = [
        f"{side}.{s.column} AS {s.short}_{side}" for side in SIDES for s in SCORES
    ]
    columns += [
        f"try_cast({_delta(s.column)} AS int) AS {s.short}_delta" for s in SCORES
    ]
    for s in SCORES:
        columns += [
            f"{side}.{s.column}_label AS {s.short}_label_{side}" for side in SIDES
        ]
    for s in PERCENT_SCORES:
        columns += [f"{side}.{s.column}_pct AS {s.short}_pct_{side}" for side in SIDES]
        columns += [
            f"after.{s.column}_pct - before.{s.column}_pct AS {s.short}_pct_delta"
        ]
    return columns

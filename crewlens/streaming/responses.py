"""Streaming jobs for survey responses.

Responses can be redelivered or arrive weeks late. Results depend only on which responses have
arrived, never on arrival order, micro-batch boundaries or restarts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crewlens.domain import JOB_SATISFACTION, EMPLOYEE_NUMBER, SCORE_COLUMNS, SCORES
from crewlens.functions.scores import score_descriptions, score_total
from crewlens.operators.joins import Lookup
from crewlens.operators.keys import deduplicate_within_batches
from crewlens.session import run_concurrently
from crewlens.sources.scratch import materialize
from crewlens.sources.store import Release, TableStore
from crewlens.streaming.keyed_table import KeyedTable
from crewlens.streaming.runner import start_job
from crewlens.surveys.pulses import SUBMISSION_ORDER
from crewlens.warehouse import history
from crewlens.warehouse.workforce import Workforce

RESPONSE_HISTORY = "response_history"
REFUSED_RESPONSES = "quarantine_responses"
DEPARTMENT_TOTALS = "department_totals"
DEPARTMENT_STATS = "department_stats"
DAILY_RESPONSES = "daily_responses"
LATEST_SCORES = KeyedTable("latest_scores", EMPLOYEE_NUMBER)

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"
DISSATISFIED_SCORES = (1, 2)


def ingest_history(
    responses: DataFrame,
    workforce: Workforce,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate and label responses, append them to the history by wave, and quarantine rejects."""
    employees = materialize(workforce.employees())

    def append_batch(release: Release, batch_df: DataFrame) -> None:
        answers = history.pulse_answers(batch_df).drop(history.PARTITION_ID)
        respondents = Lookup(batch_df.select(EMPLOYEE_NUMBER)).prefilter(
            employees, [EMPLOYEE_NUMBER]
        )
        validated_df = history.validate_answers(answers, respondents).persist()
        accepted_df = validated_df.filter("reason IS NULL").drop(
            "reason", "submitted_at"
        )
        accepted_df = history.with_wave_folder(
            accepted_df.select("*", *score_descriptions())
        )
        writes = [
            lambda: release.append(RESPONSE_HISTORY, accepted_df, history.BY_WAVE),
            lambda: release.append(
                REFUSED_RESPONSES, validated_df.filter("reason IS NOT NULL")
            ),
        ]
        try:
            run_concurrently(store.spark, writes)
        finally:
            validated_df.unpersist()

    return start_job(
        RESPONSE_HISTORY,
        _deduplicate_responses(responses),
        store,
        append_batch,
        every=every,
    )


def track_department_stats(
    responses: DataFrame,
    workforce: Workforce,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the response count and the five mean scores per department and wave.

    Each batch is pre-aggregated before the employee join, so a skewed key such as a shared kiosk
    joins as one row per wave. The partial aggregates are then added to the stored totals.
    """
    departments = materialize(workforce.employees("department_name").dropna())
    group_cols = ("department_name", "survey_type")
    aggregates = {"response_count": F.count("*")}
    for score in SCORES:
        aggregates[f"{score.short}_sum"] = F.sum(score.column)
        aggregates[f"{score.short}_n"] = F.count(score.column)
    means = [
        F.try_divide(f"{s.short}_sum", f"{s.short}_n").alias(f"avg_{s.short}")
        for s in SCORES
    ]

    def update_stats(release: Release, batch_df: DataFrame) -> None:
        employee_totals = batch_df.groupBy(EMPLOYEE_NUMBER, "survey_type").agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
        partial_totals = departments.join(employee_totals, EMPLOYEE_NUMBER).select(
            *group_cols, *aggregates
        )
        if DEPARTMENT_TOTALS in release:
            partial_totals = partial_totals.unionByName(release.read(DEPARTMENT_TOTALS))
        totals = partial_totals.groupBy(*group_cols).agg(
            *[F.sum(name).alias(name) for name in aggregates]
        )
        release.write(DEPARTMENT_TOTALS, totals)
        stats = release.read(DEPARTMENT_TOTALS).select(
            *group_cols, "response_count", *means
        )
        release.write(DEPARTMENT_STATS, stats)

    filtered_df = responses.dropna(subset=[EMPLOYEE_NUMBER, "survey_type"]).drop(
        "submitted_at", "received_at"
    )
    return start_job(
        DEPARTMENT_STATS,
        _deduplicate_responses(filtered_df),
        store,
        update_stats,
        every=every,
    )


def track_daily_responses(
    responses: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain total, late and dissatisfied response counts per wave and submission date.

    The table has one row per wave and day and is fully rewritten, so late data updates earlier days.
    """
    is_late = F.col("received_at") > F.col("submitted_at") + F.expr(LATENESS_THRESHOLD)
    submissions = responses.filter("submitted_at IS NOT NULL").select(
        "response_id",
        "survey_type",
        F.col("submitted_at").cast("date").alias("survey_date"),
        is_late.alias("is_late"),
        JOB_SATISFACTION.column,
    )
    daily_stats = (
        _deduplicate_responses(submissions)
        .groupBy("survey_type", "survey_date")
        .agg(
            F.count("*").alias("response_count"),
            F.count_if("is_late").alias("late_count"),
            F.count_if(F.col(JOB_SATISFACTION.column).isin(*DISSATISFIED_SCORES)).alias(
                "dissatisfied_count"
            ),
            F.avg(JOB_SATISFACTION.column).alias(f"avg_{JOB_SATISFACTION.short}"),
        )
    )

    def overwrite_table(release: Release, batch_df: DataFrame) -> None:
        release.write(DAILY_RESPONSES, batch_df)

    return start_job(
        DAILY_RESPONSES, daily_stats, store, overwrite_table, "complete", every
    )


def track_latest_scores(
    responses: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain each respondent's latest response and total score change since their first.

    State holds only those two responses per employee. A duplicate delivery changes neither, so
    there is no need to track response IDs for deduplication.
    """
    total = score_total().alias("total")
    first_last_df = (
        responses.dropna(subset=[EMPLOYEE_NUMBER, "submitted_at"])
        .groupBy(EMPLOYEE_NUMBER)
        .agg(
            F.min(F.struct(*SUBMISSION_ORDER, total)).alias("first"),
            F.max(
                F.struct(*SUBMISSION_ORDER, total, "survey_type", *SCORE_COLUMNS)
            ).alias("last"),
        )
    )
    output_cols = ("response_id", "survey_type", "submitted_at", *SCORE_COLUMNS)
    latest_df = first_last_df.select(
        EMPLOYEE_NUMBER,
        *[f"last.{name}" for name in output_cols],
        F.col("first.submitted_at").alias("first_submitted_at"),
        (F.col("last.total") - F.col("first.total"))
        .try_cast("int")
        .alias("total_delta"),
    )
    return start_job(
        LATEST_SCORES.name, latest_df, store, LATEST_SCORES.upsert, "update", every
    )


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    return deduplicate_within_batches(responses, "response_id").dropDuplicates(
        ["response_id"]
    )

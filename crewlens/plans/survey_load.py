"""Load survey waves into the satisfaction history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.domain import AS_OF, BASELINE_WAVE, FOLLOW_UP_WAVE, SCORE_COLUMNS
from crewlens.plans.publishing import publish
from crewlens.plans.warehouse_load import warehouse_date
from crewlens.sources.csv_parsing import DATE_FORMAT
from crewlens.sources.staging import STAGED_SURVEY, stage_survey
from crewlens.sources.store import Release, TableStore
from crewlens.surveys.coverage import wave_coverage, wave_summary
from crewlens.warehouse import history, model
from crewlens.warehouse.workforce import Warehouse, Workforce

STEP = "history"
BASELINE_COLUMNS = ("attrition_flag", *SCORE_COLUMNS)


def integrate_survey(
    spark: SparkSession, warehouse_dir: str, source: str, date_format: str = DATE_FORMAT
) -> DataFrame:
    """Load the baseline and the survey files at `source`, publish the views and report coverage.

    The load is skipped if the files are unchanged. Changed files overwrite the follow-up wave.
    """
    store = TableStore(spark, warehouse_dir)
    load_from_files(store, source, date_format)
    warehouse = Warehouse(store.current())
    publish(warehouse)
    return wave_coverage(warehouse.history, warehouse)


def load_from_files(
    store: TableStore, source: str, date_format: str = DATE_FORMAT
) -> None:
    as_of = warehouse_date(store)
    staged_survey = stage_survey(store, source, date_format)
    tables = store.current()
    store.run_once(
        STEP,
        {name: tables.folders(name) for name in (model.EMPLOYEE, STAGED_SURVEY)},
        lambda release: load_both_waves(
            release, Warehouse(tables), staged_survey, as_of
        ),
    )


def load_both_waves(
    release: Release,
    workforce: Workforce,
    staged_survey: DataFrame,
    as_of: date = AS_OF,
) -> None:
    """Load the baseline and follow-up waves, quarantining undated and orphaned responses."""
    workforce = workforce.frozen(*BASELINE_COLUMNS)
    follow_up = history.validate_answers(
        history.survey_answers(staged_survey), workforce.employees()
    )
    combined_df = _build_baseline_answers(workforce, as_of).unionByName(follow_up)
    expected_rows = workforce.employees().count() + staged_survey.count()
    history.load_waves(
        release, combined_df, [BASELINE_WAVE, FOLLOW_UP_WAVE], expected_rows
    )


def append_pulse_waves(
    workforce: Workforce, responses: DataFrame, output_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load each wave in `responses`, overwriting any stored version, and summarise the history.

    A new history is initialised with the baseline. Redelivered responses are deduplicated.
    """
    store = TableStore(workforce.spark, output_dir)
    workforce = workforce.frozen(*BASELINE_COLUMNS)
    if history.HISTORY not in store.current():
        with store.release() as release:
            history.load_waves(
                release, _build_baseline_answers(workforce, as_of), [BASELINE_WAVE]
            )
    answers = history.validate_answers(
        history.pulse_answers(responses), workforce.employees()
    )
    with store.release() as release:
        history.load_waves(release, answers.distinct(), expected_rows=responses.count())
    return wave_summary(history.read_waves(release))


def _build_baseline_answers(workforce: Workforce, as_of: date) -> DataFrame:
    answers = history.baseline_answers(workforce.active(*SCORE_COLUMNS), as_of)
    return answers.withColumn("reason", F.lit(None).cast("string"))

"""Command-line interface. Each subcommand is a function whose parameters define its arguments."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewlens.catalog import all_queries
from crewlens.changes import jobs as merges
from crewlens.domain import AS_OF
from crewlens.models import jobs as models
from crewlens.operators.constraints import ConstraintViolation
from crewlens.plans import (
    dashboard_refresh,
    education_star,
    exploratory_report,
    exploratory_supplement,
    migrations,
    publishing,
    survey_load,
    warehouse_load,
    warehouse_reload,
)
from crewlens.plans.impact_report import files_to_impact_report
from crewlens.session import build_session
from crewlens.sources.csv_parsing import DATE_FORMAT
from crewlens.sources.scratch import materialize
from crewlens.sources.store import TableStore
from crewlens.sources.tables import read_table, stream_table
from crewlens.streaming import headcount, responses
from crewlens.warehouse.model import EDUCATION, MOVEMENT
from crewlens.warehouse.workforce import Warehouse

MAX_DISPLAY_ROWS = 50

STREAMS = {
    "history": ("pulse_responses", responses.ingest_history),
    "departments": ("pulse_responses", responses.track_department_stats),
    "daily": ("pulse_responses", responses.track_daily_responses),
    "latest": ("pulse_responses", responses.track_latest_scores),
    "attrition": ("employee_updates", headcount.monitor_attrition),
}


def load_warehouse(
    spark: SparkSession, source: str, warehouse: str, as_of: date = AS_OF
):
    """Build the warehouse from employee CSV files."""
    return warehouse_load.load_warehouse(spark, source, warehouse, as_of)


def add_survey(
    spark: SparkSession, source: str, warehouse: str, date_format: str = DATE_FORMAT
):
    """Load the follow-up survey's CSV files into a warehouse."""
    return survey_load.integrate_survey(spark, warehouse, source, date_format)


def add_waves(spark: SparkSession, data_dir: str, warehouse: str):
    """Upsert pulse survey waves from a data directory into a warehouse."""
    as_of = warehouse_load.warehouse_date(TableStore(spark, warehouse))
    pulse_responses = read_table(spark, data_dir, "pulse_responses")
    workforce = Warehouse.open(spark, warehouse)
    return survey_load.append_pulse_waves(workforce, pulse_responses, warehouse, as_of)


def reload_warehouse(spark: SparkSession, data_dir: str, warehouse: str):
    """Reload employees from a data directory's extract into a warehouse that has survey history."""
    previous_employees = materialize(Warehouse.open(spark, warehouse).employees())
    extract = read_table(spark, data_dir, "stg_employee_raw")
    reloaded = warehouse_reload.reload_warehouse(warehouse, extract)
    return (
        warehouse_reload.reload_outcomes(previous_employees, reloaded)
        .groupBy("status")
        .count()
    )


def dictionary(spark: SparkSession, warehouse: str, output: str, search: str = ""):
    """Publish a warehouse, write its data dictionary and show the columns that match --search."""
    data_dictionary = publishing.publish_with_dictionary(
        Warehouse.open(spark, warehouse), search
    )
    return (
        TableStore(spark, output)
        .write(publishing.DICTIONARY_TABLE, data_dictionary)
        .filter("name_matches")
    )


def impact_report(
    spark: SparkSession,
    employees: str,
    survey: str,
    warehouse: str,
    as_of: date = AS_OF,
    date_format: str = DATE_FORMAT,
):
    """Run the full pipeline from employee and survey CSV files to the department impact report."""
    return files_to_impact_report(
        spark, employees, survey, warehouse, as_of, date_format
    )


def refresh_dashboard(spark: SparkSession, warehouse: str, output: str):
    """Refresh the dashboard tables."""
    return dashboard_refresh.refresh_dashboard(Warehouse.open(spark, warehouse), output)


def explore(spark: SparkSession, source: str, output: str, quotes: bool = False):
    """Write the exploratory report for employee CSV files; with --quotes, fields may be quoted."""
    return exploratory_report.write_exploratory_report(spark, source, output, quotes)


def supplement(spark: SparkSession, source: str, output: str, quotes: bool = False):
    """Write the report's outliers, comparisons and scatter plots, mapping fields by position."""
    tables = exploratory_supplement.write_supplement(spark, source, output, quotes)
    return exploratory_supplement.control_totals(tables)


def migrate_dates(
    spark: SparkSession, table: str, output: str, allow_loss: bool = False
):
    """Cast a Parquet movement table's timestamps to dates."""
    tables = migrations.cast_movement_to_date(
        spark.read.parquet(table), output, allow_loss
    )
    return tables.read(migrations.DATE_RANGE)


def migrate_percentage(spark: SparkSession, table: str, output: str):
    """Add the environment percentage to a Parquet satisfaction table."""
    tables = migrations.add_score_percentage(spark.read.parquet(table), output)
    return tables.read(migrations.PERCENT_COUNTS)


def migrate_education(spark: SparkSession, warehouse: str, output: str):
    """Write a shared education dimension and a movement fact table that references it."""
    stored = TableStore(spark, warehouse).current()
    star = education_star.migrate_education_dimension(
        stored.read(EDUCATION), stored.read(MOVEMENT), output
    )
    return star.read(EDUCATION)


def turnover(spark: SparkSession, data_dir: str, output: str, as_of: date = AS_OF):
    """Write hires, transfers, exits and monthly turnover from a data directory's change feed."""
    staged = read_table(spark, data_dir, "stg_employee_raw")
    changes = read_table(spark, data_dir, "employee_updates")
    return merges.write_monthly_turnover(staged, changes, output, as_of)


def merge_changes(spark: SparkSession, data_dir: str, output: str):
    """Merge a data directory's change feed into the stored employees."""
    staged = read_table(spark, data_dir, "stg_employee_raw")
    return merges.merge_change_feed(
        staged, read_table(spark, data_dir, "employee_updates"), output
    )


def score_risk(spark: SparkSession, warehouse: str, output: str):
    """Write each employee's attrition probability and show the model's evaluation metrics."""
    models.score_attrition_risk(Warehouse.open(spark, warehouse), output)
    return TableStore(spark, output).read(models.RISK_QUALITY)


def score_income(spark: SparkSession, warehouse: str, output: str):
    """Write each employee's expected income and show the model's evaluation metrics."""
    models.score_expected_income(Warehouse.open(spark, warehouse), output)
    return TableStore(spark, output).read(models.INCOME_QUALITY)


def stream(
    spark: SparkSession,
    job: str,
    data_dir: str,
    output: str,
    warehouse: str = "",
    every: str = "",
):
    """Run or resume a streaming job; with --every '5 minutes' it keeps running."""
    source_table, start_query = STREAMS[job]
    kwargs = {"store": TableStore(spark, output), "every": every or None}
    if "workforce" in inspect.signature(start_query).parameters:
        if not warehouse:
            raise SystemExit(f"The {job} stream needs the employees of a --warehouse")
        kwargs["workforce"] = Warehouse.open(spark, warehouse)
    start_query(
        stream_table(spark, data_dir, source_table), **kwargs
    ).awaitTermination()


def sql(spark: SparkSession, warehouse: str, statement: str, output: str = ""):
    """Run Spark SQL over a warehouse; with --output, store all rows as the table `result`."""
    publishing.publish(Warehouse.open(spark, warehouse))
    result = spark.sql(statement)
    return TableStore(spark, output).write("result", result) if output else result


def query(spark: SparkSession, name: str, data_dir: str, output: str = ""):
    """Run a query over a data directory; with --output, store the result under the query name."""
    result = all_queries()[name](spark, data_dir)
    return TableStore(spark, output).write(name, result) if output else result


def show(spark: SparkSession, output: str, table: str = ""):
    """Show a job's output table, or list its table locations and unused directories."""
    store = TableStore(spark, output)
    if table:
        return store.read(table)
    tables = store.current()
    for name in sorted(tables):
        for folder in tables.folders(name):
            print(f"{name}\t{store.uri}/{folder}")
    for folder in store.unused_folders():
        print(f"(unused)\t{folder}")
    return None


COMMANDS = (
    load_warehouse,
    add_survey,
    add_waves,
    reload_warehouse,
    dictionary,
    impact_report,
    refresh_dashboard,
    explore,
    supplement,
    migrate_dates,
    migrate_percentage,
    migrate_education,
    turnover,
    merge_changes,
    score_risk,
    score_income,
    stream,
    sql,
    query,
    show,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="crewlens", description="Workforce analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    arguments = vars(parser.parse_args(argv))
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = arguments.pop("command")(spark, **arguments)
    except (ConstraintViolation, FileNotFoundError) as exc:
        raise SystemExit(f"crewlens: {exc}") from exc
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=40)


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    choices = {"job": list(STREAMS), "name": sorted(all_queries())}
    parser.set_defaults(command=command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        option = "--" + name.replace("_", "-")
        if parameter.default is parameter.empty:
            help_text = "one of: %(choices)s" if name in choices else None
            parser.add_argument(
                name, choices=choices.get(name), metavar=name, help=help_text
            )
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        else:
            converter = date.fromisoformat if parameter.annotation is date else str
            parser.add_argument(option, type=converter, default=parameter.default)

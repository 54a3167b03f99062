"""End-to-end exploratory analysis, from CSV files without a declared schema to output tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.domain import EMPLOYEE_NUMBER
from crewlens.exploration import study, variables
from crewlens.functions.arithmetic import percent
from crewlens.functions.builders import quoted
from crewlens.operators import profiling
from crewlens.operators.reshaping import explode_records
from crewlens.sources import csv_inference
from crewlens.sources.deliveries import open_delivery
from crewlens.sources.schemas import EMPLOYEE_FILE, NUMERIC_FIELDS
from crewlens.sources.scratch import materialize
from crewlens.sources.store import Tables, TableStore

HEADLINE = "headline"
COLUMN_NAMES = "column_names"
STATISTICS = "statistics"
COMPARISON = "comparison"

PLOT_COLUMNS = {*study.KEY_VARIABLES, *(name for pair in study.TRENDS for name in pair)}
REQUIRED_COLUMNS = {
    EMPLOYEE_NUMBER,
    "attrition",
    "job_level",
    *study.RATE_DIMENSIONS,
    *PLOT_COLUMNS,
}
ATTRITION_POSITION = EMPLOYEE_FILE.names.index("attrition")


def write_exploratory_report(
    spark: SparkSession, source: str, output_dir: str, quotes: bool = False
) -> DataFrame:
    """Analyse the employee files at `source`, write all tables and return the headline metrics.

    Missing values and duplicate rows are counted, not removed. Non-numeric values in numeric fields
    are treated as null in the statistics and quarantined, as are lines with the wrong field count.
    The `column_names` table records the origin of each name. Set `quotes` to allow quoted fields.
    """
    delivery = open_delivery(spark, source)
    header_names = csv_inference.column_names(delivery.header(), quotes)
    names = _resolve_column_names(header_names)
    missing_columns = {
        name: EMPLOYEE_FILE[name].dataType
        for name in sorted(REQUIRED_COLUMNS.difference(names))
    }
    origins = [
        {"column_name": n, "origin": "header" if n in header_names else "position"}
        for n in names
    ]
    origins += [{"column_name": name, "origin": "absent"} for name in missing_columns]

    with TableStore(spark, output_dir).release() as release:
        parsed_df = materialize(
            csv_inference.split_lines(delivery.lines(), len(names), quotes)
        )
        csv_inference.write_typed(release, parsed_df, names, NUMERIC_FIELDS)
        null_columns = [
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in missing_columns.items()
        ]
        tables = {
            COLUMN_NAMES: spark.range(0, 1, 1, 1).select(explode_records(origins)),
            HEADLINE: partial(
                headline_figures, csv_inference.name_fields(parsed_df, names)
            ),
        }
        extract = release.read(csv_inference.EXTRACT).select("*", *null_columns)
        release.write_all(tables | _study_tables(extract))
        release.write(
            COMPARISON, study.format_cohort_statistics(release.read(STATISTICS))
        )
    return release.read(HEADLINE)


def headline_figures(text: DataFrame) -> DataFrame:
    """Return one row of size, data quality and attrition metrics for an all-string extract.

    Attrition is read from the second column, regardless of its header name.
    """
    null_count_sql = " + ".join(f"int(isnull({quoted(name)}))" for name in text.columns)
    occurrences = F.col("_copies")
    attrition = F.col(text.columns[ATTRITION_POSITION])

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, occurrences)))

    row_count = F.zeroifnull(F.sum(occurrences))
    leaver_count = count_rows_where(attrition == variables.LEFT)
    distinct_df = text.groupBy(*text.columns).agg(F.count("*").alias("_copies"))
    return distinct_df.agg(
        row_count.alias("row_count"),
        F.zeroifnull(F.sum(occurrences * F.expr(null_count_sql))).alias(
            "missing_cells"
        ),
        (row_count - F.count("*")).alias("duplicate_rows"),
        F.lit(len(profiling.constant_columns(text))).alias("constant_columns"),
        leaver_count.alias("leavers"),
        count_rows_where(attrition == variables.STAYED).alias("stayers"),
        F.bround(
            percent(leaver_count, count_rows_where(attrition.isNotNull())), 2
        ).alias("attrition_pct"),
    )


def write_cohort_tables(extract: DataFrame, output_dir: str) -> Tables:
    """Write numeric and categorical tables for leavers and stayers, excluding constant columns."""
    with TableStore(extract.sparkSession, output_dir).release() as release:
        release.write_all(variables.build_cohort_tables(extract))
    return release


def _resolve_column_names(header_names: Sequence[str]) -> list[str]:
    """Resolve one column name per field from the header.

    Fall back to the schema's name for a position if the header is too short, or if that name is
    required but missing and the header name at that position is not required.
    """
    schema_names = EMPLOYEE_FILE.names
    names = csv_inference.column_names(
        [*header_names[: len(schema_names)], *schema_names[len(header_names) :]]
    )
    missing = REQUIRED_COLUMNS.difference(names)
    pairs = zip(names, schema_names, strict=True)
    return [
        expected if expected in missing and name not in REQUIRED_COLUMNS else name
        for name, expected in pairs
    ]


def _study_tables(extract: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder per analysis table. Those taking `variables` use all non-constant ones."""
    prepared_df = variables.prepare(extract)
    numeric_columns = (
        profiling.columns_with_role(prepared_df, profiling.NUMERIC)
        or study.KEY_VARIABLES
    )
    categorical_columns = profiling.columns_with_role(
        prepared_df, profiling.CATEGORICAL
    ) or ["attrition"]
    builders = {
        "variables": lambda _: profiling.structure(prepared_df),
        STATISTICS: partial(study.cohort_statistics, variables=numeric_columns),
        "cohort_means": study.cohort_means,
        "histograms": study.histograms,
        "hinge_box_plots": study.hinge_box_plots,
        "quartile_box_plots": study.quartile_box_plots,
        "income_outliers": study.income_outliers,
        "frequencies": partial(study.frequency_tables, variables=categorical_columns),
        "correlations": partial(study.correlation_matrices, variables=numeric_columns),
        "strongest_pairs": partial(study.strongest_pairs, variables=numeric_columns),
        "attrition_correlations": partial(
            study.attrition_correlations, variables=numeric_columns
        ),
        "income_correlations": partial(
            study.income_correlations, variables=numeric_columns
        ),
        "variable_similarity": partial(
            study.variable_similarity, variables=numeric_columns
        ),
        "attrition_rates": study.attrition_rates,
        "attrition_rate_grid": study.attrition_rate_grid,
        "attrition_shares": study.attrition_shares,
        "leaver_overtime": study.leaver_profile,
        "trend_lines": study.linear_trends,
        "trend_bands": study.trend_bands,
        "scatter_density": study.scatter_density,
    }
    return {name: partial(builder, extract) for name, builder in builders.items()}

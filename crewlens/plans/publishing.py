"""Publish a stored warehouse so that any session sharing the Spark catalog can query it by name."""

from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.operators.reshaping import explode_records, union_with_label
from crewlens.plans.view_definitions import employee_views, survey_views
from crewlens.warehouse import model
from crewlens.warehouse.history import HISTORY, waves_sql
from crewlens.warehouse.workforce import Warehouse

DICTIONARY_TABLE = "data_dictionary"

# Replacing a view is not atomic: Spark drops it first.
_publish_lock = RLock()


def publish(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish a release as persistent views in the current database and return its analytical views.

    Survey views are created only if the warehouse has a history table, which is not scanned.
    Catalog entries for the directory's other releases are dropped; their files are retained.
    """
    spark, tables = warehouse.spark, warehouse.tables
    table_queries = {
        name: f"SELECT {', '.join(columns)} FROM {tables.register(name)}"
        for name, columns in model.COLUMNS.items()
    }
    view_queries = employee_views(table_queries)
    if HISTORY in tables:
        table_queries[HISTORY] = waves_sql(
            tables.register(HISTORY), warehouse.history.columns
        )
        waves = warehouse.before, warehouse.after
        view_queries |= survey_views(
            table_queries, *waves, warehouse.salts, warehouse.buckets
        )
    with _publish_lock:
        for name, query in (table_queries | view_queries).items():
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        tables.unregister_others()
        return {name: spark.table(name) for name in view_queries}


def publish_with_dictionary(warehouse: Warehouse, search: str = "") -> DataFrame:
    """Publish the warehouse and return its data dictionary, resolving names in a new session."""
    new_session = warehouse.spark.newSession()
    new_session.catalog.setCurrentDatabase(warehouse.spark.catalog.currentDatabase())
    table_names = [
        name for name in (*model.TABLES, HISTORY) if name in warehouse.tables
    ]
    with _publish_lock:
        objects = {
            name: new_session.table(name)
            for name in [*table_names, *publish(warehouse)]
        }
    return data_dictionary(objects, search)


def data_dictionary(objects: dict[str, DataFrame], search: str = "") -> DataFrame:
    """Return each column's type, row count, null count and whether its name contains `search`.

    The search is case-insensitive and empty objects are included. Objects are scanned once each,
    sequentially, so only one object's query plan and broadcasts are in use at a time.
    """

    def profile_columns(df: DataFrame) -> DataFrame:
        row_count, *non_null_counts = df.agg(
            F.count("*"), *map(F.count, df.columns)
        ).first()
        column_profiles = (
            {
                "column_name": name,
                "data_type": data_type,
                "row_count": F.lit(row_count).cast("long"),
                "null_count": F.lit(row_count - non_null_count).cast("long"),
                "name_matches": search.casefold() in name.casefold(),
            }
            for (name, data_type), non_null_count in zip(
                df.dtypes, non_null_counts, strict=True
            )
        )
        return df.sparkSession.range(0, 1, 1, 1).select(
            explode_records(column_profiles)
        )

    return union_with_label(
        {name: profile_columns(df) for name, df in objects.items()}, "object_name"
    )


def view_inventory(views: dict[str, DataFrame]) -> DataFrame:
    """Return the column and row counts of each view."""

    def get_shape(view: DataFrame) -> DataFrame:
        column_count = F.lit(len(view.columns)).alias("column_count")
        return view.agg(column_count, F.count("*").alias("row_count"))

    return union_with_label(
        {name: get_shape(view) for name, view in views.items()}, "view_name"
    )

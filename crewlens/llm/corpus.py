"""Corpus helpers. Operators expect `doc_id` and `text` columns, both nullable and non-unique."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.operators.joins import Lookup
from crewlens.sources.scratch import materialize
from crewlens.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `pages`, `labels` or `benchmark` table.

    Documents cost far more to process than to shuffle, so they are repartitioned across all cores
    if there are fewer input splits than cores.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    parallelism = spark.sparkContext.defaultParallelism
    needs_repartition = name == "documents" and _has_fewer_splits(df, parallelism)
    return df.repartition(parallelism) if needs_repartition else df


def _has_fewer_splits(df: DataFrame, min_splits: int) -> bool:
    """Return whether the input file count and non-empty split count are both below `min_splits`.

    Empty splits are ignored because a row group is read by a single task regardless of its size.
    """
    if len(df.inputFiles()) >= min_splits:
        return False
    return (
        len(df.select(F.spark_partition_id()).distinct().take(min_splits)) < min_splits
    )


def normalize_text(column: str = "text") -> Column:
    """Return `column` as `text`, replacing null with '' and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and normalized `text` to prune columns and avoid name collisions."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalize_text())


def text_key() -> Column:
    """Return the 128-bit MD5 digest of `text` as a join key. Null and empty texts share a key."""
    return F.unhex(F.md5(F.coalesce(F.col("text"), F.lit("")))).alias("text_key")


def assign_fold(num_folds: int) -> Column:
    """Assign a deterministic fold by hashing `doc_id`. A null id gets a null fold."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def wrap_in_struct(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Wrap each row in a `doc` struct to avoid name collisions with intermediate columns."""
    return docs.select(F.struct("*").alias("doc"), *extra_cols)


def materialize_lookup(df: DataFrame) -> Lookup:
    """Materialize a lookup table that uses a broadcast join if small, or a salted join if not."""
    return Lookup(materialize(df))

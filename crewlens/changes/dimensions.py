"""Add members to a deployed dimension while preserving the surrogate keys that facts reference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.operators.keys import with_surrogate_key


def extend_dimension(
    dimension: DataFrame, key: str, candidates: DataFrame
) -> DataFrame:
    """Append new candidates to the dimension, with surrogate keys following its maximum `key`.

    The columns of `candidates` form the natural key and are compared with null-safe equality.
    Any other dimension columns are null in the new rows.
    """
    natural_key = F.struct(*candidates.columns).alias("member")
    existing_members = dimension.select(natural_key)
    new_members = (
        candidates.distinct()
        .select(natural_key)
        .join(existing_members, "member", "left_anti")
    )
    (max_key,) = dimension.agg(F.zeroifnull(F.max(key))).first()
    keyed_members = with_surrogate_key(
        new_members.select("member.*"), key, candidates.columns
    )
    new_rows = keyed_members.withColumn(key, F.col(key) + max_key)
    return dimension.unionByName(new_rows, allowMissingColumns=True)

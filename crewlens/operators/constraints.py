"""Key and column constraint reports. Parquet does not enforce constraints, so jobs check them.

Values are aggregated to counts before comparison, so even a heavily skewed key shuffles only a
few rows. A table bucketed by the key is checked without a shuffle.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.operators.reshaping import explode_records, union_all

MAX_ERROR_EXAMPLES = 5


class Key(NamedTuple):
    table: str
    column: str


class ConstraintViolation(ValueError):
    """Raised when data violates a constraint that must hold before publishing."""


def find_key_violations(
    tables: Mapping[str, DataFrame], keys: Sequence[Key]
) -> DataFrame:
    """Return one row per null or duplicate value of each key. All keys must have the same type."""
    is_null = F.col("value").isNull()
    counts_df = union_all(_value_counts(tables, [key]) for key in keys)
    return counts_df.filter(is_null | (F.col("row_count") > 1)).select(
        "table_name",
        "column_name",
        F.col("value").alias("key_value"),
        F.when(is_null, "null_key").otherwise("repeated_key").alias("problem"),
        "row_count",
    )


def is_sequential_from_one(df: DataFrame, column: str) -> bool:
    """Check whether a bigint column holds exactly 1 to n, using a 64-bit checksum and no shuffle.

    The checksum XORs the hashes of each value and its predecessor. For the values 1 to n, all
    hashes cancel out except those of n and 0.
    """
    predecessor = F.try_subtract(column, F.lit(1))
    checksum = F.bit_xor(F.xxhash64(column).bitwiseXOR(F.xxhash64(predecessor)))
    expected = F.xxhash64(F.count("*")).bitwiseXOR(F.xxhash64(F.lit(0).cast("long")))
    return df.select(F.zeroifnull(checksum) == expected).first()[0]


def orphans(tables: Mapping[str, DataFrame], parent_of: Mapping[Key, Key]) -> DataFrame:
    """Return one row per foreign key value missing from its parent table. Nulls are ignored.

    Each parent is scanned once, regardless of how many foreign keys reference it.
    """

    def find_orphans(parent: Key) -> DataFrame:
        foreign_keys = [child for child in parent_of if parent_of[child] == parent]
        parent_keys_df = tables[parent.table].select(
            F.col(parent.column).alias("value")
        )
        child_counts_df = _value_counts(tables, foreign_keys).filter(
            "value IS NOT NULL"
        )
        return child_counts_df.join(parent_keys_df, "value", "left_anti")

    orphans_df = union_all(map(find_orphans, dict.fromkeys(parent_of.values())))
    return orphans_df.selectExpr(
        "table_name", "column_name", "value AS missing_value", "row_count"
    )


def count_rule_violations(
    df: DataFrame,
    not_null: Sequence[str] = (),
    max_length: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return one row per rule with its violation count. Lengths are in code points."""

    def build_rule_record(
        name: str, rule: str, is_violation: Column, limit=None, longest=None
    ) -> dict:
        return {
            "column_name": name,
            "rule_name": rule,
            "violations": F.count_if(is_violation),
            "length_limit": F.lit(limit).cast("int"),
            "longest": F.lit(longest).cast("int"),
        }

    records = [
        build_rule_record(name, "not_null", F.col(name).isNull()) for name in not_null
    ]
    for name, limit in (max_length or {}).items():
        length = F.length(name)
        records.append(
            build_rule_record(name, "max_length", length > limit, limit, F.max(length))
        )
    return df.agg(explode_records(records))


def require_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise `ConstraintViolation`, with a few examples, if there are any violations."""
    if examples := violations_df.orderBy(*violations_df.columns).take(
        MAX_ERROR_EXAMPLES
    ):
        raise ConstraintViolation(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def _value_counts(tables: Mapping[str, DataFrame], keys: Sequence[Key]) -> DataFrame:
    values_df = union_all(
        tables[key.table].select(
            F.lit(index).alias("key_no"), F.col(key.column).alias("value")
        )
        for index, key in enumerate(keys)
    )
    return values_df.groupBy("key_no", "value").agg(
        F.get(F.lit([key.table for key in keys]), "key_no").alias("table_name"),
        F.get(F.lit([key.column for key in keys]), "key_no").alias("column_name"),
        F.count("*").alias("row_count"),
    )

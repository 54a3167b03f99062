"""Test that key, join and sliced window operators match naive results while mitigating skew."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crewlens.changes.spells import build_employment_spells
from crewlens.exploration.study import cohort_statistics
from crewlens.operators import keys, ordered
from crewlens.operators.joins import (
    Lookup,
    salted_join,
    key_counts,
    compute_salt_counts,
)
from crewlens.sources.tables import read_table
from crewlens.warehouse.intake import accepted_employees
from tests.helpers import assert_same_rows, explain_plan, collect_rows, session_settings
from tests.sample_data import create_dataframe

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def get_max_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows have key 7 and a quarter have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN int(id % 101) END AS key"
    )
    return spark.range(0, 4000, 1, 16).selectExpr(key_expr, "id")


@pytest.mark.parametrize("columns", [None, ["a"], []])
def test_deduplicate_by_key_detects_conflicts_in_dropped_columns(spark, columns):
    rows = [
        *[(1, "x", None, 5)] * 3,
        *[(2, "x", None, 5), (2, "x", 5, None)],
        *[(3, None, 1, 1), (3, "", 1, 1)],
    ]
    df = create_dataframe(spark, "key int, a string, b int, c int", rows)
    deduplicated_df = keys.deduplicate_by_key(df, "key", columns)
    result_df = deduplicated_df.select("key", "row_count", "conflicting")
    assert_same_rows(result_df, [(1, 3, False), (2, 2, True), (3, 2, True)])


def test_latest_per_key_ranks_null_lowest(spark):
    df = create_dataframe(
        spark,
        "k int, at int, v string",
        [(1, None, "z"), (1, -5, None), (2, None, "b")],
    )
    assert_same_rows(
        keys.latest_per_key(df, ["k"], ["at"]), [(1, -5, None), (2, None, "b")]
    )


@pytest.mark.parametrize(
    ("settings", "partitions"),
    [
        ({"spark.sql.shuffle.partitions": "3"}, 3),
        (
            {
                "spark.sql.adaptive.coalescePartitions.enabled": "true",
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "13",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1b",
            },
            13,
        ),
    ],
)
def test_surrogate_keys_do_not_depend_on_partitioning(
    spark, skewed, settings, partitions
):
    row_number = F.row_number().over(Window.orderBy("key", "id")).cast("long")
    with session_settings(spark, settings):
        keyed_df = keys.with_surrogate_key(skewed, "number", ["key", "id"])
    assert_same_rows(keyed_df, skewed.select(row_number, "*"))
    assert len(keyed_df.inputFiles()) == partitions
    assert "from_json" not in explain_plan(keyed_df)


def test_deduplicate_within_batches_keeps_one_row_per_key_per_partition(skewed):
    duplicates_df = skewed.select("key", (F.col("key") * 2).alias("value"))
    deduplicated_df = keys.deduplicate_within_batches(duplicates_df, "key")
    assert_same_rows(deduplicated_df.distinct(), duplicates_df.distinct())
    assert (
        deduplicated_df.filter("key = 7").count()
        == deduplicated_df.filter("key IS NULL").count()
        == 16
    )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeat_count = 20 * keys.COPIES_PER_CHUNK + 1
    df = create_dataframe(
        spark, "name string, n long", [("hot", repeat_count), ("one", 1), ("none", 0)]
    )
    repeated_df = keys.repeat_rows(df, F.col("n"))
    assert_same_rows(
        repeated_df.groupBy("name").count(), [("hot", repeat_count), ("one", 1)]
    )
    assert get_max_partition_fraction(repeated_df) < 1 / 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(60).selectExpr("id AS key", "id * 10 AS value")
    salted_df = salted_join(skewed, lookup_df, ["key"], how, hot_key_rows=500)
    assert "_salt" in explain_plan(salted_df)
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_and_null_keys(spark, skewed):
    lookup_df = spark.range(60).selectExpr("int(id) AS key", "id AS value")
    assert get_max_partition_fraction(skewed.join(lookup_df, "key", "left")) >= 1 / 2
    assert (
        get_max_partition_fraction(
            salted_join(skewed, lookup_df, ["key"], "left", hot_key_rows=500)
        )
        < 1 / 4
    )


def test_salt_count_is_proportional_to_key_frequency(skewed):
    assert sorted(
        compute_salt_counts(key_counts(skewed, ["key"], hot_key_rows=5)).values()
    ) == [16, 33]


def test_join_without_hot_keys_is_not_salted(spark, skewed):
    assert "_salt" not in explain_plan(
        salted_join(skewed, spark.range(9).toDF("key"), ["key"])
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed):
    lookup_df = spark.range(20).selectExpr(
        "int(id) AS key", "repeat('x', 1000) AS name"
    )
    broadcast_join_df, shuffle_join_df = (
        Lookup(lookup_df, limit).attach(skewed, ["key"]) for limit in (30_000, 10_000)
    )
    assert "BroadcastHashJoin" in explain_plan(broadcast_join_df)
    assert "Broadcast" not in explain_plan(shuffle_join_df)
    assert_same_rows(broadcast_join_df, shuffle_join_df)
    assert Lookup(lookup_df, 10_000).prefilter(skewed, ["key"]) is skewed
    assert_same_rows(
        Lookup(lookup_df).prefilter(skewed, ["key"]), skewed.filter("key < 20")
    )


def test_sliced_windows_match_native_windows(spark):
    rng = random.Random(3)
    names = ["hot"] * 6 + [None] * 3 + list("abcxyz")
    rows = [(rng.choice(names), i, rng.choice([None, 1, 2, 3])) for i in range(900)]
    df = create_dataframe(spark, "name string, at int, v long", rows)
    value = F.col("v")
    # The filter removes entire slices from the middle of the large groups.
    predicate = ~F.col("at").between(150, 750)
    groups = ordered.OrderedGroups.of(df, ["name"], "at")
    assert groups.sliced.filter("name = 'hot'").select("_slice").distinct().count() >= 3
    result = groups.filter(predicate).with_columns(
        before=ordered.lag(value),
        after=ordered.lead(value),
        so_far=ordered.preceding_sum(value),
    )
    window = Window.partitionBy("name").orderBy("at")
    expected_df = df.filter(predicate).select(
        "*",
        F.lag(value).over(window),
        F.lead(value).over(window),
        F.zeroifnull(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        ),
    )
    assert_same_rows(result.rows, expected_df)


def test_sliced_plans_scan_each_stored_table_at_most_twice(spark, odd_dir):
    extract_df = read_table(spark, odd_dir, "stg_employee_raw")
    changes_df = read_table(spark, odd_dir, "employee_updates")
    spells_df = build_employment_spells(accepted_employees(extract_df), changes_df)
    # cohort_statistics has already scanned its slices once to compute the totals.
    for result_df, expected_scans in (
        (cohort_statistics(extract_df), 1),
        (spells_df, 2),
    ):
        assert len(result_df.inputFiles()) > 2
        assert (
            max(Counter(re.findall("Location: .*", explain_plan(result_df))).values())
            == expected_scans
        )

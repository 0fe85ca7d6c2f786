"""Tests that joins, row numbering and run detection stay correct and balanced when one key has a third of the rows."""

from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from ringwright.operators import skew
from ringwright.operators.ordering import number_rows, find_value_runs
from ringwright.sources.scratch import materialize
from tests.support import to_multiset, get_physical_plan, session_setting

ROWS = 120_000


def get_largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def compute_checksum(df):
    return df.selectExpr("count(*)", "sum(hash(*))").first()


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame whose key is 0 in a third of the rows and null in about a tenth."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 5000 END AS key"
    return spark.range(ROWS, numPartitions=24).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_balanced_join_matches_unsalted_join(spark, lopsided, many_partitions, how):
    lookup_df = spark.range(4000).selectExpr("id DIV 2 AS key", "id AS value")
    actual_df = skew.balanced_join(lopsided, lookup_df, ["key"], how)
    expected_df = lopsided.join(lookup_df, "key", how)
    assert "_salt" in get_physical_plan(actual_df)
    assert actual_df.columns == expected_df.columns and compute_checksum(
        actual_df
    ) == compute_checksum(expected_df)


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["different rows", "identical copies"]
)
def test_balanced_join_distributes_hot_key_across_partitions(
    lopsided, many_partitions, columns
):
    df = lopsided.select(columns)
    lookup_df = lopsided.groupBy("key").count()
    assert get_largest_partition_fraction(df.join(lookup_df, "key")) > 0.4
    assert (
        get_largest_partition_fraction(skew.balanced_join(df, lookup_df, ["key"]))
        < 0.25
    )


def test_hot_keys_are_detected_by_row_fraction_not_row_count(
    spark, lopsided, many_partitions
):
    assert (
        skew.estimate_hot_keys(
            spark.range(10_000_000).selectExpr("id % 1000 AS key"), ["key"]
        )
        == {}
    )
    salt_counts = skew.estimate_hot_keys(lopsided, ["key"])
    assert (
        len(salt_counts) <= 2
        and 8
        <= max(salt_counts.values())
        <= sum(salt_counts.values())
        <= skew.SALTS_PER_TASK * 8
    )


def test_only_a_small_lookup_is_broadcast(spark, lopsided):
    small_df, large_df = (
        spark.range(size).withColumnRenamed("id", "key") for size in (10, 10**10)
    )
    assert (
        skew.is_small(small_df)
        and not skew.is_small(large_df)
        and not skew.is_small(large_df.join(large_df, "key"))
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        skew.balanced_join(large_df, small_df, ["key"])
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        skew.prefilter_for_join(large_df, small_df, ["key"])
    )
    assert skew.prefilter_for_join(lopsided, large_df, ["key"]) is lopsided


def test_tiled_join_distributes_hot_key_across_partitions(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(skew, "TILE_ROWS", 50)
    left_df, right_df = (
        spark.range(900).selectExpr("greatest(id - 600, 0) AS key", f"id AS {alias}")
        for alias in "ab"
    )
    condition = expr("(a + b) % 7 = 0")
    joined_df = skew.tiled_join(left_df, right_df, "key", condition)
    assert compute_checksum(joined_df) == compute_checksum(
        left_df.join(right_df, "key").filter(condition)
    )
    assert get_largest_partition_fraction(joined_df) < 0.25


def test_repeat_rows_distributes_output_across_partitions(spark):
    counts_df = spark.createDataFrame(
        [("a", 0), ("b", 1), ("c", 1000), ("d", 1001), ("e", 50_000)],
        "name string, n long",
    )
    repeated_df = skew.repeat_rows(counts_df, "n")
    assert dict(repeated_df.groupBy("name").count().collect()) == dict(
        counts_df.filter("n > 0").collect()
    )
    assert (
        get_largest_partition_fraction(repeated_df)
        <= 2 / spark.sparkContext.defaultParallelism
    )


def test_ensure_parallelism_skips_repartition_for_large_files(spark, tmp_path):
    spark.range(1000).write.parquet(f"{tmp_path}/a b%é")
    df = spark.read.parquet(f"{tmp_path}/a b%é")
    assert "RoundRobinPartitioning" in get_physical_plan(skew.ensure_parallelism(df))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "10"):
        assert skew.ensure_parallelism(df) is df


def test_row_numbers_are_consecutive_across_slices_of_hot_key(
    lopsided, many_partitions
):
    df = lopsided.dropna()
    numbered_df = number_rows(df, ["key"], ["id"])
    expected_df = df.selectExpr(
        "*", "bigint(row_number() OVER (PARTITION BY key ORDER BY id)) AS row_no"
    )
    assert "_slice" in get_physical_plan(numbered_df)
    assert compute_checksum(numbered_df) == compute_checksum(expected_df)


def test_value_runs_are_merged_across_slices_of_hot_key(
    spark, many_partitions, as_if_huge
):
    rng = Random(1)
    rows = [
        ("flicker", rng.randrange(300), rng.choice([None, "a", "a", "a", "b"]))
        for _ in range(400)
    ]
    rows += [
        ("steady", time, "a" if 5 < time < 590 else None) for time in range(600)
    ] + [("single", 1, "a")]
    expected = []
    for name, group in groupby(
        sorted(rows, key=lambda row: (*row[:2], row[2] or "")), lambda row: row[0]
    ):
        run_starts = [next(run) for _, run in groupby(group, lambda row: row[2])]
        for run_no, (start, next_start) in enumerate(
            pairwise([*run_starts, (None, None)]), 1
        ):
            expected.append((name, start[2], run_no, start[1], next_start[1]))

    df = materialize(
        spark.createDataFrame(rows, "name string, time int, value string"), "test"
    )
    runs_df = find_value_runs(df, ["name"], "time", ["value"])
    assert "_slice" in get_physical_plan(runs_df)
    assert to_multiset(runs_df) == to_multiset(expected)

"""Joins and row generation that keep partitions balanced under data skew."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    col,
    count_if,
    desc,
    expr,
    lit,
    xxhash64,
)

from ringwright.sources.files import estimate_input_bytes
from ringwright.sources.scratch import materialize

HotKeys = Mapping[int, int]
"""Mapping from hot key hash to its number of salt buckets, ordered by descending row count."""

# Any key outside the top MAX_HOT_KEYS accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
SALTS_PER_TASK = 4

# Hot key detection samples one in ROWS_PER_DRAW rows. Keys too rare to yield MIN_SAMPLE_COUNT samples are never hot.
ROWS_PER_DRAW = 500
MIN_SAMPLE_COUNT = 4

TILE_ROWS = 2_000
REPEAT_CHUNK_ROWS = 1_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_small(df: DataFrame, share: float = 1) -> bool:
    """Whether Spark's own size estimate of a frame is within (a share of) ``spark.sql.autoBroadcastJoinThreshold``.

    Spark broadcasts such a frame by itself. The library never forces a broadcast, so that setting
    alone decides.
    """
    broadcast_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= share * broadcast_threshold
    )


def is_tiny(df: DataFrame) -> bool:
    """Return whether a DataFrame is too small to cause straggler tasks, so hot key detection is not worthwhile."""
    return is_small(df, share=0.25)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Distribute rows across all cores ahead of expensive per-row work.

    File inputs large enough for one split per core are not shuffled. Smaller files, database
    scans and streaming batches are repartitioned evenly.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    split_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if not df.isStreaming and estimate_input_bytes(df) >= cores * split_bytes:
        return df
    return df.repartition(cores)


def coalesce_input_splits(df: DataFrame) -> DataFrame:
    """Coalesce to a few partitions per core, so the number of sketches to merge does not grow with the data."""
    return df.coalesce(4 * df.sparkSession.sparkContext.defaultParallelism)


def hot_keys_from_counts(
    counts: DataFrame, on: Sequence[str], rows: Column | str
) -> HotKeys:
    """Identify hot keys from precomputed per-key row counts, given by ``rows``.

    A key is hot if it has more than half the rows of an evenly sized shuffle partition. Its salt
    count is proportional to its row count, so the total is at most a few salts per task.
    """
    totals = (
        counts.select(xxhash64(*on).alias("key"), rows)
        .toDF("key", "n")
        .rollup("key")
        .agg(F.sum("n").alias("n"))
    )
    top_counts = totals.orderBy(desc("n"), asc_nulls_first("key")).head(
        1 + MAX_HOT_KEYS
    )
    if not top_counts:
        return {}
    rows_per_task = top_counts[0].n / get_shuffle_partitions(counts)
    hot_counts = (
        (key, n)
        for key, n in top_counts[1:]
        if n > rows_per_task / 2 and n >= MIN_SAMPLE_COUNT * ROWS_PER_DRAW
    )
    return {key: math.ceil(SALTS_PER_TASK * n / rows_per_task) for key, n in hot_counts}


def estimate_hot_keys(rows: DataFrame, on: Sequence[str]) -> HotKeys:
    """Estimate hot keys from a small sample.

    The estimate affects only how a join is partitioned, never which rows it returns.
    """
    if is_tiny(rows):
        return {}
    return hot_keys_from_counts(
        rows.sample(1 / ROWS_PER_DRAW, seed=0), on, lit(ROWS_PER_DRAW)
    )


def has_hot_key(on: Sequence[str], hot: HotKeys) -> str:
    """Return a SQL predicate for whether a row's key is in ``hot``, which must not be empty."""
    return f"xxhash64({', '.join(on)}) IN ({', '.join(f'{key_hash}L' for key_hash in hot)})"


def _salt_count_sql(on: Sequence[str], hot: HotKeys) -> str:
    """Return a SQL expression for the salt count of a row's key. The map lookup runs only for hot keys."""
    map_entries = ", ".join(
        f"{key_hash}L, {salt_count}" for key_hash, salt_count in hot.items()
    )
    return (
        f"if({has_hot_key(on, hot)}, map({map_entries})[xxhash64({', '.join(on)})], 1)"
    )


def balanced_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join with salting to spread the hot keys of ``rows`` across tasks. ``how`` is inner, left, semi or anti.

    A small lookup is left for Spark to broadcast. Otherwise, rows with a hot key are salted and the
    matching ``lookup`` rows are replicated for every salt. Adaptive query execution (AQE) cannot split
    a skewed key on its own when the lookup was just grouped by that key.

    The salt is derived from the row's values and input partition id, so it also spreads duplicate rows
    and is deterministic across task retries. Detecting hot keys requires a scan of ``rows``; pass
    ``hot`` if they are already known or can be computed from a cheaper table.
    """
    if hot is None and not is_small(lookup):
        hot = estimate_hot_keys(rows, on)
    if not hot:
        return rows.join(lookup, list(on), how)
    salt_count_sql = _salt_count_sql(on, hot)
    salted = rows.selectExpr(
        "*", f"pmod(hash(spark_partition_id(), *), {salt_count_sql}) AS _salt"
    )
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {salt_count_sql} - 1)) AS _salt"
    )
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def prefilter_for_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop rows with no match in ``lookup`` ahead of a join, if a broadcast semi join can do so without a shuffle."""
    join_keys = lookup.select(*on)
    return rows.join(join_keys, list(on), "semi") if is_small(join_keys) else rows


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, condition: Column
) -> DataFrame:
    """Join on a key that may be skewed on both sides, keeping the pairs that satisfy ``condition``.

    Each side of a skewed key is hashed into buckets (bands) of about ``TILE_ROWS`` rows. Each pair of
    left and right buckets forms a tile, and the join is partitioned by tile, so no task processes an
    entire key. Both inputs are read twice and must have no column names in common other than the key.
    """
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    bucket_counts = tagged_keys.groupBy(key).agg(
        ceil(count_if("is_left") / TILE_ROWS).alias("left_bands"),
        ceil(count_if(~col("is_left")) / TILE_ROWS).alias("right_bands"),
    )
    skewed_keys = materialize(
        bucket_counts.filter("left_bands > 1 OR right_bands > 1"), "crowded-keys"
    )
    tile_keys = [key, "left_band", "right_band"]

    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        bucketed = balanced_join(df, skewed_keys, [key], "left").selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), greatest({side}_bands, 1)) AS {side}_band",
            f"explode(sequence(0, greatest({other_side}_bands, 1) - 1)) AS {other_side}_band",
        )
        # Tiles are small but expensive to compare, so fix the partition count to stop AQE from coalescing them.
        return bucketed.repartition(get_shuffle_partitions(df), *tile_keys)

    pairs = partition_by_tile(left, "left", "right").join(
        partition_by_tile(right, "right", "left"), tile_keys
    )
    return pairs.filter(condition).drop("left_band", "right_band")


def repeat_rows(
    df: DataFrame, count_col: str, chunk_rows: int = REPEAT_CHUNK_ROWS
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column. The input is read twice.

    Rows with a large count are first split into chunks, which are repartitioned across tasks.
    """
    chunks = (
        df.filter(col(count_col) > chunk_rows)
        .selectExpr(
            "*", f"explode(sequence(0, {count_col} - 1, {chunk_rows})) AS _done"
        )
        .withColumn(count_col, expr(f"least({count_col} - _done, {chunk_rows})"))
        .drop("_done")
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    all_chunks = df.filter(col(count_col).between(1, chunk_rows)).unionByName(chunks)
    return all_chunks.selectExpr(
        "*", f"explode(sequence(1, {count_col})) AS _copy"
    ).drop(count_col, "_copy")

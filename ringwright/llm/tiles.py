"""Pairwise comparison within groups of any size, done inside tasks without materializing a row per pair.

A large group is hash-partitioned into strips. Each pair of strips, including a strip paired with
itself, forms one tile, and the tiles are distributed across partitions. A small group is a single tile.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    signum,
    sqrt,
    xxhash64,
)

from ringwright.llm.arrays import run_starts
from ringwright.operators.skew import get_shuffle_partitions

MIN_STRIP_ROWS = 256
MAX_STRIP_ROWS = 2_048
STRIP_BYTES = 16 * 1024**2


def strip_count(group_size: Column, row_bytes: Column) -> Column:
    """Return a group's strip count. Strip size grows with the square root of the group size to limit replication."""
    target_rows = greatest(lit(MIN_STRIP_ROWS), 4 * sqrt(group_size))
    max_rows_by_bytes = greatest(lit(1), STRIP_BYTES / greatest(lit(1), row_bytes))
    return ceil(
        group_size / least(target_rows, max_rows_by_bytes, lit(MAX_STRIP_ROWS))
    ).cast("int")


def in_tiles(
    df: DataFrame, group: Sequence[str], member_col: str, order: Sequence[str] = ()
) -> DataFrame:
    """Replicate rows into tiles, sorting each partition by group, tile and ``order``.

    The input needs a ``strips`` column with the strip count of each row's group. Two rows in a tile should
    be compared if their ``side`` values sum to zero, which holds for each pair in a group in exactly one tile.
    """
    own_strip = pmod(xxhash64(member_col), "strips")
    other_strip = col("other_strip")
    low = least(own_strip, other_strip)
    high = greatest(own_strip, other_strip)
    tiled_df = df.withColumn(
        "other_strip", explode(sequence(lit(0), col("strips") - 1))
    ).withColumns(
        {
            "tile": shiftright(high * (high + 1), 1) + low,
            "side": signum(own_strip - other_strip).cast("tinyint"),
        }
    )
    # Assign a group's tiles round-robin. They are cheap to read but costly to compare, so partitions are not coalesced.
    num_partitions = get_shuffle_partitions(df)
    partition_id = pmod(F.hash(*group) + col("tile"), lit(num_partitions)).cast("int")
    partitioned_df = tiled_df.drop("strips", "other_strip").repartitionById(
        num_partitions, partition_id
    )
    return partitioned_df.sortWithinPartitions(*group, "tile", *order)


def rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], group: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch a partition from ``in_tiles`` so that no tile is split, yielding each batch with its tile offsets."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = run_starts(*(rows[name].to_numpy() for name in (*group, "tile")))
        if len(starts) > 1:
            yield rows[: starts[-1]], starts
        pending = [rows[start:] for start in starts[-1:]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])

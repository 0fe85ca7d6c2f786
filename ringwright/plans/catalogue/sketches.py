"""Single-pass approximate aggregations over the fragment table that shuffle only bounded-size sketches."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from ringwright.operators.fragment_sets import fragment_rows
from ringwright.operators.skew import coalesce_input_splits
from ringwright.sources.tables import KEYS, Tables, read_table, write_table

COUNTED_COLUMNS = ["id", *KEYS, "fragment_h4"]

# HyperLogLog with 2 ** 14 registers: 16 KiB per sketch and a standard error of 0.8 percent.
PRECISION = 14


def distinct_summaries(loaded: DataFrame) -> DataFrame:
    """Return one row per source, with a HyperLogLog sketch of each counted column.

    Values are prefixed because the sketch would otherwise ignore empty strings.
    """
    sketch_exprs = (
        expr(f"hll_sketch_agg(concat('=', {name}), {PRECISION}) AS {name}")
        for name in COUNTED_COLUMNS
    )
    return coalesce_input_splits(loaded).groupBy("source").agg(*sketch_exprs)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches from any number of loads to estimate distinct counts per source and overall (null source)."""
    agg_exprs = [
        expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
        for name in COUNTED_COLUMNS
    ]
    estimates = (
        sketches.groupBy("source")
        .agg(*agg_exprs)
        .unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)
    )
    return estimates.unpivot("source", COUNTED_COLUMNS, "key_column", "estimate")


def approx_distinct_keys(
    spark: SparkSession, data: Tables, output: str | None = None
) -> DataFrame:
    """Estimate distinct counts of ids, keys and fragments, and save the sketches for merging with later loads."""
    sketches = distinct_summaries(read_table(spark, data, "loaded_fragments"))
    return estimate_distinct_counts(write_table(sketches, output, "distinct-summaries"))


def _count_heavy_hitters(
    batches: Iterator[pa.RecordBatch], error: float
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch counts of values with relative frequency above ``error``, and the batch size under a null key."""
    for batch in batches:
        values, counts = pc.value_counts(batch["fragment_h4"]).flatten()
        yield pa.record_batch({"fragment_h4": values, "n": counts}).filter(
            pc.greater(counts, error * len(batch))
        )
        yield pa.record_batch(
            {"fragment_h4": pa.nulls(1, values.type), "n": [len(batch)]}
        )


def approx_common_fragments(
    spark: SparkSession, data: Tables, min_support: float = 0.005
) -> DataFrame:
    """Find fragments that occur in at least ``min_support`` of the fragment rows, without counting rare ones.

    Each batch drops fragments whose frequency in it is below 10% of ``min_support`` (lossy
    counting), which bounds the undercount by that amount. A reporting threshold of 90% of
    ``min_support`` therefore gives no false negatives, and also bounds the number of results.
    """
    error = min_support / 10
    fragments = fragment_rows(read_table(spark, data, "loaded_fragments")).select(
        "fragment_h4"
    )
    return (
        fragments.mapInArrow(
            partial(_count_heavy_hitters, error=error), "fragment_h4 string, n bigint"
        )
        .groupBy("fragment_h4")
        .agg(F.sum("n").alias("estimate"))
        .orderBy(desc("estimate"))
        .limit(2 + int(1 / (min_support - error)))
        .withColumn("all_rows", F.max("estimate").over(Window.partitionBy()))
        .filter(
            col("fragment_h4").isNotNull()
            & (col("estimate") >= (min_support - error) * col("all_rows"))
        )
        .drop("all_rows")
    )

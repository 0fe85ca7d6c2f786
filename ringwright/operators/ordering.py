"""Skew-aware ranking and run detection within groups.

A window sorts each group in a single task, so hot groups are instead range-partitioned into
consecutive slices. Each partition is processed independently, and a summary with one row per
group and partition carries the counts across partition boundaries.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    lag,
    lead,
    nvl,
    row_number,
    struct,
)

from ringwright.operators.skew import (
    HotKeys,
    has_hot_key,
    estimate_hot_keys,
    coalesce_input_splits,
)
from ringwright.sources.scratch import materialize

QUANTILE_SKETCH_SIZE = 8192

_Transform = Callable[[DataFrame], DataFrame]


def top_n_per_group(
    frame: DataFrame, group: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``rank_no``.

    Spark applies the limit in each input task, so large groups are reduced before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return frame.withColumn("rank_no", rank).filter(col("rank_no") <= limit)


def compute_quantile_bounds(frame: DataFrame, key: str, num_ranges: int) -> list[int]:
    """Return bounds that split a bigint key into ranges of nearly equal row count, using one KLL sketch.

    The sketch preserves all 64 bits, whereas ``percentile_approx`` would round keys to doubles.
    Its rank error is below 0.1% of the rows.
    """
    ranks = ", ".join(f"{i / num_ranges}D" for i in range(num_ranges))
    sketch = f"kll_sketch_agg_bigint({key}, {QUANTILE_SKETCH_SIZE}) AS sketch"
    summary = coalesce_input_splits(frame).selectExpr(f"count({key}) AS n", sketch)
    bounds = summary.selectExpr(
        f"if(n > 0, kll_sketch_get_quantile_bigint(sketch, array({ranks})), NULL)"
    ).first()[0]
    return (bounds or [0] * num_ranges)[1:]


def in_key_range(key: str, lower: int | None, upper: int | None) -> Column:
    """Return the predicate ``lower <= key < upper``. A bound of None leaves that side unbounded."""
    predicates = [
        f"{key} {op} {bound}"
        for op, bound in ((">=", lower), ("<", upper))
        if bound is not None
    ]
    return expr(" AND ".join(predicates) or "true")


def _apply_by_group_size(
    frame: DataFrame,
    group: Sequence[str],
    hot: HotKeys | None,
    window_fn: _Transform,
    partition_fn: _Transform,
) -> DataFrame:
    hot = estimate_hot_keys(frame, group) if hot is None else hot
    if not hot:
        return window_fn(frame)
    is_hot = expr(has_hot_key(group, hot))
    return window_fn(frame.filter(~is_hot)).unionByName(
        partition_fn(frame.filter(is_hot))
    )


def _range_partition(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows, adding ``_slice`` and ``_place``. Materialized because bounds are sampled."""
    ordered = frame.repartitionByRange(*columns).sortWithinPartitions(*columns)
    indexed = ordered.selectExpr(
        "*", "spark_partition_id() AS _slice", "monotonically_increasing_id() AS _place"
    )
    return materialize(indexed, "slices")


def _number_rows_by_window(
    frame: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return frame.withColumn(
        "row_no",
        row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("bigint"),
    )


def _number_rows_by_partition(
    frame: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    rows = _range_partition(frame, [*group, *order])
    stats = rows.groupBy(*group, "_slice").agg(
        count("*").alias("n"), F.max("_place").alias("last")
    )
    running_count = F.sum("n").over(Window.partitionBy(*group).orderBy("_slice"))
    offsets = materialize(
        stats.select(*group, "_slice", (running_count - col("last")).alias("_shift")),
        "shifts",
    )
    return rows.join(offsets, [*group, "_slice"]).selectExpr(
        *frame.columns, "_place + _shift AS row_no"
    )


def number_rows(
    frame: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a 1-based ``row_no`` within each group. Group columns must be non-null.

    Pass ``hot`` when the hot keys can be estimated more cheaply from another table.
    """
    transforms = (
        partial(fn, group=group, order=order)
        for fn in (_number_rows_by_window, _number_rows_by_partition)
    )
    return _apply_by_group_size(frame, group, hot, *transforms)


def _find_runs_by_window(states: DataFrame, group: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*group).orderBy("run_start", "state")
    return (
        states.withColumn("before", lag("state").over(window))
        .filter("NOT state <=> before")
        .select(
            *group,
            "state",
            row_number().over(window).cast("bigint").alias("run_no"),
            "run_start",
            lead("run_start").over(window).alias("next_start"),
        )
    )


def _find_runs_by_partition(states: DataFrame, group: Sequence[str]) -> DataFrame:
    """Find the runs in each range partition, then merge runs that span partition boundaries."""
    runs = _find_runs_by_window(
        _range_partition(states, [*group, "run_start", "state"]), [*group, "_slice"]
    )
    window = Window.partitionBy(*group).orderBy("_slice")
    first_new_start = expr("if(continues, first.next_start, first.run_start)")
    boundaries = (
        runs.groupBy(*group, "_slice")
        .agg(
            count("*").alias("n"),
            expr("min_by(struct(state, run_start, next_start), run_no) AS first"),
            expr("max_by(state, run_no) AS last_state"),
        )
        .withColumn(
            "continues", lag("last_state").over(window).eqNullSafe(col("first.state"))
        )
        .select(
            *group,
            "_slice",
            "continues",
            (F.sum(expr("n - int(continues)")).over(window) - col("n")).alias("shift"),
            first(first_new_start, True)
            .over(window.rowsBetween(1, Window.unboundedFollowing))
            .alias("later_start"),
        )
    )
    return (
        runs.join(boundaries, [*group, "_slice"])
        .filter("NOT (continues AND run_no = 1)")
        .withColumns(
            {
                "run_no": expr("run_no + shift"),
                "next_start": nvl("next_start", "later_start"),
            }
        )
        .drop("_slice", "continues", "shift", "later_start")
    )


def find_value_runs(
    frame: DataFrame,
    group: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return one row per maximal run of equal values (gaps and islands), ordering by time and then by value.

    The output has the group and value columns, a 1-based ``run_no``, ``run_start`` and ``next_start``
    (null for a group's last run). Value comparison is null-safe; group and time columns must be non-null.
    """
    states = frame.select(
        *group, col(time_col).alias("run_start"), struct(*value_cols).alias("state")
    )
    transforms = (
        partial(fn, group=group)
        for fn in (_find_runs_by_window, _find_runs_by_partition)
    )
    return _apply_by_group_size(states, group, hot, *transforms).select(
        *group, "state.*", "run_no", "run_start", "next_start"
    )

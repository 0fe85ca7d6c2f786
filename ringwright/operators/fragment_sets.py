"""Set views of the fragment table. An id's set is its distinct fragment keys across all sources."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    sort_array,
    when,
)

from ringwright.operators.skew import balanced_join, is_tiny
from ringwright.sources.scratch import materialize

# Approximate limit on the number of fragments collected into one array.
MAX_LISTED = 5_000
_SIZE_ERROR = 0.2

# Maximum number of ids that fit in a ``holder_bits`` bitmask.
MAX_HOLDER_BITS = 63


def fragment_rows(fragments_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null fragment, keeping duplicates."""
    return fragments_df.filter("fragment_h4 IS NOT NULL")


def postings(fragments_df: DataFrame) -> DataFrame:
    """Return the distinct (``id``, ``fragment_h4``) pairs."""
    return fragment_rows(fragments_df).select("id", "fragment_h4").distinct()


def holder_bits(column: str, ids: Sequence[str]) -> Column:
    """Aggregate a column into a bitmask where bit ``i`` is set if ``ids[i]`` occurs in it."""
    bits = (
        when(col(column) == id_value, lit(1 << i)) for i, id_value in enumerate(ids)
    )
    return bit_or(coalesce(*bits, lit(0)).cast("bigint"))


@dataclass(frozen=True)
class Holdings:
    """Fragment membership by id. ``held`` is a materialized table of distinct (``id``, ``fragment_h4``) pairs."""

    held: DataFrame

    @classmethod
    def of(cls, fragments_df: DataFrame) -> "Holdings":
        """Build the holdings from a fragment table."""
        return cls(materialize(postings(fragments_df), "postings"))

    @cached_property
    def sizes(self) -> DataFrame:
        """The fragment set ``size`` for each ``id``."""
        return materialize(
            self.held.groupBy("id").agg(count("*").alias("size")), "set-sizes"
        )

    @cached_property
    def population(self) -> int:
        """The number of ids with at least one fragment."""
        return self.sizes.count()

    def largest_ids(self, limit: int) -> list[str]:
        """Return the top ``limit`` ids by set size, capped at ``MAX_HOLDER_BITS``."""
        return [
            row.id
            for row in self.sizes.orderBy(desc("size"), "id").head(
                min(limit, MAX_HOLDER_BITS)
            )
        ]


@dataclass(frozen=True)
class FragmentSets:
    """Fragment sets, each with a ``set_id``, ``size``, ``digest`` and the number of ids it represents (``n_ids``).

    A typical molecule has few fragments, so its set is stored in ``listed`` as one row with a sorted
    ``fragments`` array. A placeholder id shared by many molecules, however, can account for a large
    part of the table. Such sets are stored in ``wide``, with one row per ``fragment_h4``.
    """

    listed: DataFrame
    wide: DataFrame | None = None

    @property
    def sets(self) -> DataFrame:
        """One row per set, without its fragments."""
        sets = self.listed.drop("fragments")
        return (
            sets
            if self.wide is None
            else sets.unionByName(self.wide.drop("fragment_h4").distinct())
        )

    @property
    def members(self) -> DataFrame:
        """One row per set and ``fragment_h4``."""
        members = self.listed.withColumn("fragment_h4", explode("fragments")).drop(
            "fragments"
        )
        return members if self.wide is None else members.unionByName(self.wide)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "FragmentSets":
        """Apply ``func`` to both ``listed`` and ``wide``. It must not depend on how fragments are stored."""
        return FragmentSets(
            func(self.listed), None if self.wide is None else func(self.wide)
        )

    def stored(self, label: str) -> "FragmentSets":
        """Materialize the sets to avoid recomputing them."""
        return self.transform(lambda rows: materialize(rows, label))


def _build_array_sets(rows: DataFrame) -> DataFrame:
    collected = rows.groupBy("set_id").agg(
        sort_array(collect_set("fragment_h4")).alias("fragments")
    )
    return collected.selectExpr(
        "*",
        "size(fragments) AS size",
        "array(xxhash64(1, fragments), xxhash64(2, fragments)) AS digest",
        "1L AS n_ids",
    )


def _build_wide_sets(rows: DataFrame) -> DataFrame:
    members = materialize(rows.distinct(), "wide-sets")
    summaries = members.groupBy("set_id").agg(
        expr("count(*) AS size"),
        expr(
            "array(bit_xor(xxhash64(1, fragment_h4)), bit_xor(xxhash64(2, fragment_h4))) AS digest"
        ),
        expr("1L AS n_ids"),
    )
    return balanced_join(
        members, materialize(summaries, "wide-set-digests"), ["set_id"]
    )


def build_sets_by_id(fragments_df: DataFrame) -> FragmentSets:
    """Build a set for each id with at least one fragment, using the id as ``set_id``.

    A cheap first pass estimates each set's size so that wide sets are never collected into arrays.
    The estimate depends only on the set's contents, so identical sets get the same representation.
    """
    rows = fragment_rows(fragments_df).select(col("id").alias("set_id"), "fragment_h4")
    if is_tiny(rows):
        return FragmentSets(_build_array_sets(rows))
    sizes = rows.groupBy("set_id").agg(
        approx_count_distinct("fragment_h4", _SIZE_ERROR).alias("size")
    )
    wide_ids = materialize(
        sizes.filter(col("size") > MAX_LISTED).select("set_id"), "wide-ids"
    )
    if wide_ids.isEmpty():
        return FragmentSets(_build_array_sets(rows))
    return FragmentSets(
        _build_array_sets(balanced_join(rows, wide_ids, ["set_id"], "anti")),
        _build_wide_sets(balanced_join(rows, wide_ids, ["set_id"], "semi")),
    )


def chemotypes(sets_by_id: FragmentSets) -> FragmentSets:
    """Deduplicate and materialize the sets, keeping the smallest id of each as its ``set_id``.

    Processing chemotypes instead of ids avoids repeating work for duplicate structures.
    """

    def deduplicate_sets(rows: DataFrame) -> DataFrame:
        content_cols = [
            name for name in rows.columns if name not in ("set_id", "n_ids")
        ]
        return rows.groupBy(content_cols).agg(
            F.min("set_id").alias("set_id"), F.sum("n_ids").alias("n_ids")
        )

    return sets_by_id.transform(deduplicate_sets).stored("chemotypes")

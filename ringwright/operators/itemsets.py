"""Frequent itemset mining over the fragments of structures."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    greatest,
    least,
    size,
    sort_array,
    struct,
)

from ringwright.operators.fragment_sets import Holdings, holder_bits
from ringwright.operators.skew import (
    balanced_join,
    hot_keys_from_counts,
    ensure_parallelism,
)
from ringwright.sources.scratch import materialize

# Larger sets are hashed into buckets (pages) of about this many fragments before pair generation.
PAGE_SIZE = 250

# Ids with more frequent fragments than this are never collected into a basket array.
MAX_BASKET = 32


def _generate_pairs_per_id(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Generate all pairs ``first`` < ``second`` of each id's ``item`` values, weighted by ``n_ids``.

    Each pair of an id's pages is collected into a separate block, so no array or task holds an
    entire large set. Almost all ids have one page and therefore one block. Identical blocks, such
    as those from duplicate structures, are exploded only once.
    """
    paged_ids = sizes.filter(col("size") > PAGE_SIZE).selectExpr(
        "id", f"ceil(size / {PAGE_SIZE}) AS pages"
    )
    paged = balanced_join(
        members, materialize(paged_ids, "paged-ids"), ["id"], "left"
    ).fillna({"pages": 1})
    blocks = (
        paged.selectExpr(
            "id",
            "item",
            "pmod(hash(item), pages) AS page",
            "explode(sequence(0, pages - 1)) AS other",
        )
        .groupBy(
            "id",
            least("page", "other").alias("low"),
            greatest("page", "other").alias("high"),
        )
        .agg(expr("sort_array(collect_list(struct(item, page))) AS entries"))
        .groupBy("low", "high", "entries")
        .agg(count("*").alias("n_ids"))
    )
    return (
        blocks.selectExpr("*", "posexplode(entries) AS (place, first)")
        .selectExpr("*", "explode(slice(entries, place + 2, size(entries))) AS second")
        .filter("low = high OR first.page != second.page")
        .selectExpr("first.item AS first", "second.item AS second", "n_ids")
    )


def find_frequent_pairs(holdings: Holdings, min_support: int) -> DataFrame:
    """Return fragment pairs found in at least ``min_support`` ids, with ``n_both`` and each fragment's support.

    Infrequent fragments are pruned before pair generation. The ``min_support - 1`` largest sets are
    skipped too, since they cannot make a pair frequent on their own. Instead, a bitmask per fragment
    records which of them contain it, and those containing both fragments are added to a pair's support.
    """
    largest_ids = holdings.largest_ids(min_support - 1)
    counts = holdings.held.groupBy("fragment_h4").agg(
        count("*").alias("n_ids"), holder_bits("id", largest_ids).alias("large_holders")
    )
    frequent = materialize(
        counts.filter(col("n_ids") >= min_support), "frequent-fragments"
    )
    members = balanced_join(
        holdings.held.filter(~col("id").isin(largest_ids)), frequent, ["fragment_h4"]
    )
    return (
        _generate_pairs_per_id(
            members.select("id", struct(*frequent.columns).alias("item")),
            holdings.sizes,
        )
        .groupBy(
            expr("first.fragment_h4 AS fragment_a"),
            expr("second.fragment_h4 AS fragment_b"),
            expr("first.n_ids AS n_a"),
            expr("second.n_ids AS n_b"),
            expr("bit_count(first.large_holders & second.large_holders) AS n_large"),
        )
        .agg(F.sum("n_ids").alias("n_other"))
        .selectExpr(
            "fragment_a", "fragment_b", "n_other + n_large AS n_both", "n_a", "n_b"
        )
        .filter(col("n_both") >= min_support)
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each row's ``fragments`` itemset with each remaining item in ``later``."""
    return itemsets.selectExpr("*", "posexplode(later) AS (place, added)").selectExpr(
        "array_append(fragments, added) AS fragments",
        "slice(later, place + 2, size(later)) AS later",
        "n_ids",
    )


def _extend_itemsets_by_join(
    itemsets: DataFrame, members: DataFrame, extensions: DataFrame
) -> DataFrame:
    """Extend each ``fragments`` itemset with each of its ``extensions`` that occurs in the same ``id``."""
    candidates = balanced_join(itemsets, extensions, ["fragments"])
    matched = candidates.join(
        members.selectExpr("id", "fragment_h4 AS added"), ["id", "added"], "semi"
    )
    return matched.selectExpr(
        "id", "array_append(fragments, added) AS fragments", "1L AS n_ids"
    )


def split_baskets_and_large_sets(
    holdings: Holdings, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the fragments in ``pairs`` as baskets weighted by ``n_ids``, and as rows for ids over ``MAX_BASKET``."""
    paired = pairs.select(explode("fragments").alias("fragment_h4")).distinct()
    members = materialize(
        balanced_join(holdings.held, paired, ["fragment_h4"], "semi"),
        "paired-fragments",
    )
    large_ids = materialize(
        members.groupBy("id").count().filter(col("count") > MAX_BASKET), "large-ids"
    )
    join_ids = partial(
        balanced_join,
        members,
        large_ids,
        ["id"],
        hot=hot_keys_from_counts(large_ids, ["id"], "count"),
    )
    baskets = (
        join_ids("anti")
        .groupBy("id")
        .agg(sort_array(collect_list("fragment_h4")).alias("later"))
        .filter(size("later") > 2)
        .groupBy("later")
        .agg(count("*").alias("n_ids"))
    )
    return ensure_parallelism(materialize(baskets, "baskets")), ensure_parallelism(
        join_ids("semi")
    )


def find_frequent_itemsets(
    holdings: Holdings, min_support: int, max_size: int
) -> DataFrame:
    """Return the sorted itemsets of two to ``max_size`` ``fragments`` found in at least ``min_support`` ids.

    Each pass extends only the frequent itemsets, by one fragment. Small sets are extended within
    deduplicated baskets. Large sets stay at one row per fragment and are extended by a join, limited
    to fragments that form a frequent pair with the itemset's last fragment.
    """
    pairs = find_frequent_pairs(holdings, min_support).select(
        array("fragment_a", "fragment_b"), "n_both"
    )
    pairs = materialize(pairs.toDF("fragments", "n_ids"), "combinations")
    levels = [pairs]
    baskets, large_sets = split_baskets_and_large_sets(holdings, pairs)
    successors = pairs.selectExpr("fragments[0] AS last", "fragments[1] AS added")

    in_baskets = _extend_itemsets(
        _extend_itemsets(baskets.withColumn("fragments", array().cast("array<string>")))
    )
    singletons = large_sets.selectExpr("id", "array(fragment_h4) AS fragments")
    in_large = _extend_itemsets_by_join(
        singletons,
        large_sets,
        successors.selectExpr("array(last) AS fragments", "added"),
    )
    for _ in range(3, max_size + 1):
        frequent = levels[-1].select("fragments")
        extensions = balanced_join(
            frequent.withColumn("last", element_at("fragments", -1)),
            successors,
            ["last"],
        )
        in_baskets = _extend_itemsets(
            balanced_join(in_baskets, frequent, ["fragments"], "semi")
        )
        in_large = materialize(
            _extend_itemsets_by_join(in_large, large_sets, extensions),
            "held-combinations",
        )
        candidates = in_baskets.select("fragments", "n_ids").union(
            in_large.select("fragments", "n_ids")
        )
        support_counts = candidates.groupBy("fragments").agg(
            F.sum("n_ids").alias("n_ids")
        )
        levels.append(
            materialize(
                support_counts.filter(col("n_ids") >= min_support), "combinations"
            )
        )
    return reduce(DataFrame.union, levels)

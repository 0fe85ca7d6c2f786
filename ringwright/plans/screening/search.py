"""Run the saved fragment and similarity searches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit, pmod, xxhash64

from ringwright.operators.fragment_sets import fragment_rows, postings
from ringwright.operators.ordering import top_n_per_group
from ringwright.operators.skew import (
    balanced_join,
    prefilter_for_join,
    get_shuffle_partitions,
)
from ringwright.sources.scratch import materialize
from ringwright.sources.tables import Tables, read_table

# Approximate limit on the rows each task groups and sorts. The partition count scales with the table size.
ROWS_PER_TASK = 500_000


def _choose_partition_count(rows: DataFrame) -> int:
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        rows.count() // ROWS_PER_TASK + 1,
    )


def get_matching_postings(fragments: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the (``id``, ``fragment_h4``) pairs that match any search. Only matching rows are shuffled."""
    matches = balanced_join(
        fragments, searches.select("fragment_h4"), ["fragment_h4"], "semi"
    )
    return postings(
        matches.repartition(_choose_partition_count(fragments), "id", "fragment_h4")
    )


def _compute_set_sizes(fragments: DataFrame, num_partitions: int) -> DataFrame:
    """Count the distinct fragments per ``id`` as ``n_held``, salting the aggregation to avoid skew from hot ids."""
    salted = fragments.withColumn(
        "share", pmod(xxhash64("fragment_h4"), lit(get_shuffle_partitions(fragments)))
    )
    partial_counts = (
        salted.repartition(num_partitions, "id", "share")
        .distinct()
        .groupBy("id", "share")
        .count()
    )
    return (
        partial_counts.repartition(num_partitions, "id")
        .groupBy("id")
        .agg(F.sum("count").alias("n_held"))
    )


def _compute_overlaps(spark: SparkSession, data: Tables) -> DataFrame:
    """Compute ``n_shared``, ``n_wanted`` and ``n_held`` for each search and id that share a fragment.

    The searches are few and written by hand, so their keys filter the table during the scan. Each
    hit is materialized once, regardless of how many searches it matches. A second scan counts the
    fragments per id, and is restricted to matching ids when there are few hits.
    """
    searches = fragment_rows(read_table(spark, data, "fragment_searches"))
    query_fragments = searches.distinct().withColumn(
        "n_wanted", count("*").over(Window.partitionBy("search_id"))
    )
    fragments = fragment_rows(read_table(spark, data, "loaded_fragments")).select(
        "id", "fragment_h4"
    )
    hits = materialize(get_matching_postings(fragments, searches), "hits")
    matches = balanced_join(hits, query_fragments, ["fragment_h4"])
    num_partitions = max(
        _choose_partition_count(fragments), _choose_partition_count(matches)
    )
    grouped_matches = matches.repartition(num_partitions, "id").groupBy(
        "id", "search_id", "n_wanted"
    )
    set_sizes = _compute_set_sizes(
        prefilter_for_join(fragments, hits, ["id"]), num_partitions
    )
    return grouped_matches.agg(expr("int(count(*)) AS n_shared")).join(set_sizes, "id")


def fragment_search(spark: SparkSession, data: Tables) -> DataFrame:
    """Find all structures that contain every fragment in a search, and count their additional fragments."""
    full_matches = _compute_overlaps(spark, data).filter("n_shared = n_wanted")
    return full_matches.selectExpr(
        "search_id", "id", "int(n_held - n_shared) AS n_other"
    )


def similarity_search(spark: SparkSession, data: Tables, top: int = 20) -> DataFrame:
    """Return the ``top`` most similar structures for each search, breaking ties by smallest id."""
    scored = _compute_overlaps(spark, data).withColumn(
        "similarity", expr("n_shared / (n_wanted + n_held - n_shared)")
    )
    ranked = top_n_per_group(scored, ["search_id"], [desc("similarity"), "id"], top)
    return ranked.select("search_id", "rank_no", "id", "n_shared", "similarity")

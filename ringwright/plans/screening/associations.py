"""Fragment association analysis: co-occurrence, hit list enrichment and assay activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from ringwright.operators.fragment_sets import Holdings, holder_bits
from ringwright.operators.itemsets import find_frequent_itemsets, find_frequent_pairs
from ringwright.operators.outcomes import (
    aggregate_assay_outcomes,
    assay_rates,
    count_fragment_outcomes,
)
from ringwright.operators.skew import balanced_join
from ringwright.sources.scratch import materialize
from ringwright.sources.tables import Tables, read_table


def fragment_cooccurrence(
    spark: SparkSession, data: Tables, min_ids: int = 5
) -> DataFrame:
    """Find pairs of fragments that co-occur in structures and compute their lift."""
    holdings = Holdings.of(read_table(spark, data, "loaded_fragments"))
    lift_sql = f"double(n_both) * {holdings.population} / (double(n_a) * n_b)"
    return find_frequent_pairs(holdings, min_ids).withColumn("lift", expr(lift_sql))


def frequent_fragment_sets(
    spark: SparkSession,
    data: Tables,
    min_ids: int = 5,
    one_in: int = 2000,
    max_size: int = 4,
) -> DataFrame:
    """Mine frequent itemsets of fragments.

    An itemset must occur in at least ``min_ids`` structures and have a support of at least ``1 / one_in``.
    """
    holdings = Holdings.of(read_table(spark, data, "loaded_fragments"))
    min_support_count = max(min_ids, (holdings.population + one_in - 1) // one_in)
    return find_frequent_itemsets(holdings, min_support_count, max_size).selectExpr(
        "fragments",
        "size(fragments) AS n_fragments",
        "n_ids",
        f"n_ids / {holdings.population} AS support",
    )


def id_list_fragment_enrichment(
    spark: SparkSession, data: Tables, min_members: int = 3
) -> DataFrame:
    """Find the fragments that are over-represented in each hit list, compared with the whole table.

    A control sample may appear in every list and contain many fragments. To limit join fan-out,
    the largest sets, too few to reach ``min_members`` alone, are excluded from the join. They are
    tracked in bitmasks per list and per fragment, and the overlap is added back to the count.
    """
    holdings = Holdings.of(read_table(spark, data, "loaded_fragments"))
    largest_set_ids = holdings.largest_ids(min_members - 1)
    members = (
        read_table(spark, data, "id_list_lines")
        .selectExpr("list_file", "line_text AS id")
        .distinct()
    )
    list_stats = (
        balanced_join(members, holdings.sizes, ["id"], "semi")
        .groupBy("list_file")
        .agg(
            count("*").alias("list_size"),
            holder_bits("id", largest_set_ids).alias("large_members"),
        )
    )
    fragment_stats = holdings.held.groupBy("fragment_h4").agg(
        count("*").alias("n_all"),
        holder_bits("id", largest_set_ids).alias("large_holders"),
    )
    remaining_postings = holdings.held.filter(~col("id").isin(largest_set_ids))
    partial_counts = (
        balanced_join(members, remaining_postings, ["id"])
        .groupBy("list_file", "fragment_h4")
        .count()
    )
    return (
        balanced_join(
            partial_counts, materialize(list_stats, "list-sizes"), ["list_file"]
        )
        .join(fragment_stats.filter(col("n_all") >= min_members), "fragment_h4")
        .withColumn("n_list", expr("count + bit_count(large_members & large_holders)"))
        .filter(col("n_list") >= min_members)
        .select("list_file", "fragment_h4", "list_size", "n_list", "n_all")
        .withColumn(
            "enrichment",
            expr(f"(n_list / list_size) / (n_all / {holdings.population})"),
        )
    )


def fragment_activity(
    spark: SparkSession, data: Tables, min_tested: int = 5
) -> DataFrame:
    """Compute each fragment's hit rate and lift per assay to find scaffolds associated with activity.

    Lift is relative to the assay's baseline hit rate, and is null if the assay has no hits.
    """
    holdings = Holdings.of(read_table(spark, data, "loaded_fragments"))
    outcomes = aggregate_assay_outcomes(read_table(spark, data, "assay_labels"))
    outcome_counts = count_fragment_outcomes(holdings, outcomes).filter(
        col("n_tested") >= min_tested
    )
    base_rates = materialize(assay_rates(holdings, outcomes), "assay-rates")
    return balanced_join(outcome_counts, base_rates, ["assay_id"]).selectExpr(
        "assay_id",
        "fragment_h4",
        "n_tested",
        "n_active",
        "n_active / n_tested AS hit_rate",
        "try_divide(n_active / n_tested, base_rate) AS lift",
    )

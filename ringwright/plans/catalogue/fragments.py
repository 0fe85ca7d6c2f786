"""Catalogues and indexes of the stored fragments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    sort_array,
    struct,
    when,
)

from ringwright.functions.times import truncate_to_utc_month
from ringwright.operators.containment import find_rarest_covers
from ringwright.operators.fragment_sets import Holdings, fragment_rows, postings
from ringwright.operators.networks import find_tree_roots
from ringwright.operators.ordering import number_rows
from ringwright.operators.skew import estimate_hot_keys
from ringwright.sources.tables import Tables, read_table, write_table


def nest_loaded_fragments(spark: SparkSession, data: Tables) -> DataFrame:
    """Nest the flat table into one row per source and id, keeping the latest SMILES for each fragment key.

    Fragments are deduplicated first, so only the entries in the output are collected into arrays.
    """
    key = when(col("fragment_smiles").isNotNull(), col("fragment_h4")).alias("key")
    entries = sort_array(
        collect_list(when(col("key").isNotNull(), struct("key", "text")))
    )
    return (
        read_table(spark, data, "loaded_fragments")
        .groupBy("source", "id", key)
        .agg(expr("max(struct(created, fragment_smiles)).fragment_smiles AS text"))
        .groupBy("source", "id")
        .agg(
            count("key").cast("int").alias("n_fragments"),
            when(count("key") > 0, entries).alias("entries"),
        )
        .selectExpr(
            "source",
            "id",
            "n_fragments",
            "entries.key AS fragment_keys",
            "entries.text AS fragment_texts",
        )
    )


def fragment_dictionary(
    spark: SparkSession, data: Tables, output: str | None = None
) -> DataFrame:
    """Write the catalogue of all fragments, each with its frequencies and its most common SMILES by id count."""
    fragments = fragment_rows(read_table(spark, data, "loaded_fragments"))
    most_common_smiles = (
        fragments.filter("fragment_smiles IS NOT NULL")
        .groupBy("fragment_h4", "fragment_smiles")
        .agg(count_distinct("id").alias("n"))
        .groupBy("fragment_h4")
        .agg(
            expr(
                "min_by(fragment_smiles, struct(-n, fragment_smiles)) AS fragment_smiles"
            ),
            count("*").alias("n_texts"),
        )
    )
    frequencies = fragments.groupBy("fragment_h4").agg(
        count_distinct("id").alias("n_ids"),
        count_distinct("h4").alias("n_parents"),
        count_distinct("source").alias("n_sources"),
        F.min("created").alias("first_created"),
    )
    catalogue = most_common_smiles.join(frequencies, "fragment_h4", "right").fillna(
        {"n_texts": 0}
    )
    return write_table(catalogue, output, "fragment-dictionary")


def fragment_posting_index(
    spark: SparkSession, data: Tables, output: str | None = None, page_size: int = 1000
) -> DataFrame:
    """Write an inverted index from each fragment to the sorted ids that contain it, in pages of up to ``page_size``.

    Each file is sorted by fragment key, so a lookup skips all but a few of its row groups.
    """
    fragments = fragment_rows(read_table(spark, data, "loaded_fragments"))
    pages = (
        number_rows(
            postings(fragments),
            ["fragment_h4"],
            ["id"],
            estimate_hot_keys(fragments, ["fragment_h4"]),
        )
        .groupBy("fragment_h4", expr(f"int((row_no - 1) DIV {page_size}) AS page_no"))
        .agg(
            count("*").cast("int").alias("n_ids"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            sort_array(collect_list("id")).alias("ids"),
        )
    )
    return write_table(
        pages.sortWithinPartitions("fragment_h4", "page_no"), output, "posting-index"
    )


def fragment_novelty_by_month(spark: SparkSession, data: Tables) -> DataFrame:
    """Count the distinct and first-seen molecules and fragments for each UTC load month.

    Both windows have one row per month, either per key or overall, so the number of months bounds their size.
    """
    monthly_keys = (
        read_table(spark, data, "loaded_fragments")
        .select(
            truncate_to_utc_month("created").alias("month_start"), "h4", "fragment_h4"
        )
        .unpivot("month_start", ["h4", "fragment_h4"], "kind", "key")
        .distinct()
        .withColumn(
            "is_new",
            col("month_start")
            == F.min("month_start").over(Window.partitionBy("kind", "key")),
        )
    )
    monthly_counts = monthly_keys.groupBy("month_start").agg(
        expr("count(key) FILTER (WHERE kind = 'h4') AS n_parents"),
        expr("count(key) FILTER (WHERE kind = 'fragment_h4') AS n_fragments"),
        expr("count(key) FILTER (WHERE kind = 'h4' AND is_new) AS new_parents"),
        expr(
            "count(key) FILTER (WHERE kind = 'fragment_h4' AND is_new) AS new_fragments"
        ),
    )
    return monthly_counts.withColumn(
        "total_fragments", F.sum("new_fragments").over(Window.orderBy("month_start"))
    )


def fragment_hierarchy(spark: SparkSession, data: Tables) -> DataFrame:
    """Build a scaffold tree of fragments, from specific frameworks up to the rings they always co-occur with.

    A fragment covers another if the ids that contain it are a strict superset of those that contain
    the other. Each fragment's parent is its rarest covering fragment.
    """
    covers = find_rarest_covers(
        Holdings.of(read_table(spark, data, "loaded_fragments"))
    )
    tree = find_tree_roots(
        covers.selectExpr("fragment_h4 AS node", "n_ids", "cover AS parent")
    )
    return tree.selectExpr(
        "node AS fragment_h4",
        "n_ids",
        "parent AS parent_h4",
        "root AS root_h4",
        "depth",
    )

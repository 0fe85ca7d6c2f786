"""Compare the sources of the fragment table as compound collections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, explode, expr

from ringwright.operators.fragment_sets import fragment_rows
from ringwright.operators.ordering import top_n_per_group
from ringwright.sources.scratch import materialize
from ringwright.sources.tables import KEYS, Tables, read_table


def _compute_fragment_weights(loaded_fragments: DataFrame) -> DataFrame:
    """Count the distinct ids (``n_ids``) per source and fragment."""
    return (
        fragment_rows(loaded_fragments)
        .groupBy("source", "fragment_h4")
        .agg(count_distinct("id").alias("n_ids"))
    )


def top_fragments_per_source(
    spark: SparkSession, data: Tables, top_n: int = 25
) -> DataFrame:
    """Rank each source's most frequent fragments, with the fraction of its ids that contain each one."""
    loaded_fragments = read_table(spark, data, "loaded_fragments")
    source_sizes = loaded_fragments.groupBy("source").agg(
        count_distinct("id").alias("all_ids")
    )
    ranked = top_n_per_group(
        _compute_fragment_weights(loaded_fragments),
        ["source"],
        [desc("n_ids"), "fragment_h4"],
        top_n,
    )
    shares = ranked.join(source_sizes, "source").withColumn(
        "share", col("n_ids") / col("all_ids")
    )
    return shares.select("source", "rank_no", "fragment_h4", "n_ids", "share")


def _count_source_combinations(loaded_fragments: DataFrame) -> DataFrame:
    """Count the distinct keys that occur in each exact combination of ``sources``, per ``key_column``."""
    keys = loaded_fragments.unpivot(
        "source", [*KEYS, "fragment_h4"], "key_column", "key"
    ).filter("key IS NOT NULL")
    sources_per_key = (
        keys.distinct()
        .groupBy("key_column", "key")
        .agg(expr("sort_array(collect_list(source)) AS sources"))
    )
    return sources_per_key.groupBy("key_column", "sources").count()


def source_overlap(spark: SparkSession, data: Tables) -> DataFrame:
    """Compute the key overlap between each pair of sources, for each key layer and for fragments.

    Keys are pre-aggregated by source combination, so only those few combinations are exploded
    into pairs.
    """
    combinations = materialize(
        _count_source_combinations(read_table(spark, data, "loaded_fragments")),
        "source-combinations",
    )
    combinations = combinations.withColumn("source_a", explode("sources"))
    source_sizes = combinations.groupBy("key_column", "source_a").agg(
        F.sum("count").alias("n_a")
    )
    return (
        combinations.withColumn(
            "source_b", expr("explode(filter(sources, other -> other > source_a))")
        )
        .groupBy("key_column", "source_a", "source_b")
        .agg(F.sum("count").alias("n_shared"))
        .join(source_sizes, ["key_column", "source_a"])
        .join(
            source_sizes.toDF("key_column", "source_b", "n_b"),
            ["key_column", "source_b"],
        )
        .select("key_column", "source_a", "source_b", "n_a", "n_b", "n_shared")
        .withColumn("jaccard", expr("n_shared / (n_a + n_b - n_shared)"))
    )


def source_diversity(spark: SparkSession, data: Tables) -> DataFrame:
    """Compute fragment diversity metrics per source, weighting each fragment by its distinct id count.

    Entropy and the minimum number of fragments that make up half the total weight are computed from a
    histogram of the weights. Its size is about the square root of the source's row count, which keeps
    the window partitions small.
    """
    loaded_fragments = read_table(spark, data, "loaded_fragments")
    source_window = Window.partitionBy("source")
    histogram = (
        _compute_fragment_weights(loaded_fragments)
        .withColumn("n_sources", count("*").over(Window.partitionBy("fragment_h4")))
        .groupBy("source", col("n_ids").alias("weight"))
        .agg(
            expr("count(*) AS n"),
            expr("sum(n_ids) AS mass"),
            expr("count_if(n_sources = 1) AS exclusive"),
        )
        .withColumn("total", F.sum("mass").over(source_window))
        .withColumn(
            "heavier",
            F.sum("mass").over(source_window.orderBy(desc("weight"))) - col("mass"),
        )
    )
    metrics = [
        "sum(n) AS n_fragments",
        "sum(if(weight = 1, n, 0)) AS n_singletons",
        "sum(exclusive) AS n_exclusive",
        "sum(mass / total * log2(total / weight)) AS entropy",
        "sum(least(n, greatest(0, ceil((total / 2 - heavier) / weight)))) AS n_for_half",
    ]
    source_sizes = (
        fragment_rows(loaded_fragments)
        .groupBy("source")
        .agg(count_distinct("id").alias("n_ids"))
    )
    return source_sizes.join(
        histogram.groupBy("source").agg(*map(expr, metrics)), "source"
    )

"""Reports on the stored structure keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_distinct, expr, sort_array

from ringwright.operators.columns import explode_by_layer
from ringwright.operators.networks import named_components
from ringwright.operators.ordering import find_value_runs
from ringwright.operators.skew import balanced_join, estimate_hot_keys
from ringwright.sources.scratch import materialize
from ringwright.sources.tables import KEYS, Tables, read_table


def structure_key_history(spark: SparkSession, data: Tables) -> DataFrame:
    """Build the key history of each source and id: one row per run of consecutive loads with equal ``h4`` and ``h5``.

    A failed load also counts as a version, and reverting to earlier keys starts a new version.
    """
    loaded = read_table(spark, data, "loaded_fragments")
    partition_cols = ["source", "id"]
    keys_per_load = loaded.select(*partition_cols, "created", "h4", "h5").distinct()
    return find_value_runs(
        keys_per_load,
        partition_cols,
        "created",
        ["h4", "h5"],
        estimate_hot_keys(loaded, partition_cols),
    ).selectExpr(
        "source",
        "id",
        "int(run_no) AS version",
        "h4",
        "h5",
        "run_start AS valid_from",
        "next_start AS valid_to",
    )


def layer_census(spark: SparkSession, data: Tables) -> DataFrame:
    """Measure duplication per source and key layer by counting ids, distinct keys and keys shared by multiple ids."""
    structures = (
        read_table(spark, data, "loaded_fragments")
        .select("source", "id", *KEYS)
        .distinct()
    )
    id_counts_wide = (
        structures.groupBy("source", "id")
        .agg(*(expr(f"count({key}) > 0 AS {key}") for key in KEYS))
        .groupBy("source")
        .agg(*(expr(f"count_if({key}) AS {key}") for key in KEYS))
    )
    key_stats = (
        explode_by_layer(structures, "source", "id")
        .filter("key IS NOT NULL")
        .groupBy("source", "layer", "key")
        .agg(count_distinct("id").alias("n"))
        .groupBy("source", "layer")
        .agg(
            expr("count(*) AS n_keys"),
            expr("count_if(n > 1) AS n_shared_keys"),
            expr("max(n) AS largest_group"),
            expr("min_by(key, struct(-n, key)) AS largest_key"),
        )
    )
    id_counts = explode_by_layer(id_counts_wide, "source").withColumnRenamed(
        "key", "n_ids"
    )
    return id_counts.join(key_stats, ["source", "layer"], "left").fillna(0)


def layer_nesting_violations(spark: SparkSession, data: Tables) -> DataFrame:
    """Find keys that map to multiple keys in the next coarser layer. A consistent table has none.

    A cheap first pass detects violations by comparing hashes of the coarser keys, so only those are fully aggregated.
    """
    stack_args = ", ".join(
        f"{layer}, h{layer}, h{layer - 1}" for layer in range(2, len(KEYS) + 1)
    )
    key_pairs = (
        read_table(spark, data, "loaded_fragments")
        .selectExpr(
            "id",
            f"stack({len(KEYS) - 1}, {stack_args}) AS (layer, fine_key, coarse_key)",
        )
        .filter("fine_key IS NOT NULL AND coarse_key IS NOT NULL")
    )
    key_cols = ["layer", "fine_key"]
    checked = key_pairs.groupBy(key_cols).agg(
        expr("min(xxhash64(coarse_key)) < max(xxhash64(coarse_key)) AS violates")
    )
    return (
        balanced_join(
            key_pairs,
            materialize(checked.filter("violates"), "violating-keys"),
            key_cols,
            "semi",
        )
        .groupBy(key_cols)
        .agg(
            sort_array(collect_set("coarse_key")).alias("coarse_keys"),
            count_distinct("id").alias("n_ids"),
        )
    )


def identity_clusters(spark: SparkSession, data: Tables) -> DataFrame:
    """Cluster ids across all sources into connected components, linking ids that have ever had the same ``h4``.

    Each id gets an edge only to the minimum id of each of its keys, rather than to every id with that key.
    """
    loaded = read_table(spark, data, "loaded_fragments")
    id_keys = loaded.filter("h4 IS NOT NULL").select("h4", col("id").alias("a"))
    distinct_id_keys = id_keys.distinct()
    min_ids = distinct_id_keys.groupBy("h4").agg(F.min("a").alias("b"))
    edges = balanced_join(
        distinct_id_keys, min_ids, ["h4"], hot=estimate_hot_keys(id_keys, ["h4"])
    ).filter("a != b")
    nodes = loaded.selectExpr("id AS node", "1L AS weight").distinct()
    return named_components(nodes, edges).selectExpr(
        "node AS id", "component AS cluster_id", "size AS cluster_size"
    )

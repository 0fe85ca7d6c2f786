"""Resolve ids to structures and report lookup failures."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, expr, inline, lit, struct

from ringwright.functions.text import normalize_id
from ringwright.operators.ordering import in_key_range, compute_quantile_bounds
from ringwright.operators.relations import compound_ids, look_up
from ringwright.operators.skew import balanced_join, estimate_hot_keys
from ringwright.plans.export.inputs import TableRegistry
from ringwright.sources.tables import Tables, read_table


def compound_relation(spark: SparkSession, data: Tables) -> DataFrame:
    """Return each compound's molfile once per public id of type ``COMPOUND``, as input to all compound jobs."""
    return TableRegistry(spark, data).compounds()


def id_list_lookup(spark: SparkSession, data: Tables) -> DataFrame:
    """Resolve each id list line to at most one registered structure, keeping unmatched and duplicate lines."""
    registry = TableRegistry(spark, data)
    resolved = look_up(registry.listed_ids(), registry.samples())
    return resolved.select("list_file", "line_no", "struc_id", "structure", "n_matches")


def id_list_coverage(spark: SparkSession, data: Tables) -> DataFrame:
    """Count the lines of each id list that resolve, and those that fail only because of case or padding."""
    samples = read_table(spark, data, "samples").withColumnRenamed(
        "sample_id", "line_text"
    )
    registered = samples.groupBy("line_text").agg(
        expr("any(smiles_iso IS NOT NULL) AS has_structure")
    )
    normalized_ids = samples.select(
        normalize_id("line_text").alias("tidy"), lit(True).alias("near")
    ).distinct()

    lines = read_table(spark, data, "id_list_lines").withColumn(
        "tidy", normalize_id("line_text")
    )
    id_counts = lines.groupBy("list_file", "line_text", "tidy").agg(
        count("*").alias("n")
    )
    id_counts = balanced_join(
        id_counts,
        registered,
        ["line_text"],
        "left",
        estimate_hot_keys(lines, ["line_text"]),
    )
    id_counts = balanced_join(
        id_counts, normalized_ids, ["tidy"], "left", estimate_hot_keys(lines, ["tidy"])
    )
    agg_exprs = [
        "sum(n) AS n_lines",
        "count(*) AS n_ids",
        "sum(if(has_structure, n, 0)) AS n_found",
        "sum(if(NOT has_structure, n, 0)) AS n_no_structure",
        "sum(if(has_structure IS NULL, n, 0)) AS n_unknown",
        "sum(if(has_structure IS NULL AND near, n, 0)) AS n_near",
    ]
    return id_counts.groupBy("list_file").agg(*map(expr, agg_exprs))


def compound_lookup_audit(spark: SparkSession, data: Tables) -> DataFrame:
    """Find compounds that the export would silently drop, duplicate or emit without a structure."""
    ids = compound_ids(read_table(spark, data, "public_ids"))
    id_counts = ids.groupBy("molregno").agg(
        count("*").alias("n_ids"), F.min("struc_id").alias("first_id")
    )
    structures = read_table(spark, data, "compound_structures").selectExpr(
        "molregno", "molfile IS NULL AS is_null"
    )
    problems_sql = """array(
        if(n_ids IS NULL, 'no_id', NULL),
        if(n_ids > 1, 'several_ids', NULL),
        if(is_null IS NULL, 'no_structure_row', NULL),
        if(is_null, 'null_molfile', NULL))"""
    return (
        structures.join(id_counts, "molregno", "full")
        .selectExpr(
            "molregno",
            f"explode({problems_sql}) AS problem",
            "nvl(n_ids, 0) AS n_ids",
            "first_id",
        )
        .filter("problem IS NOT NULL")
    )


def registry_load_coverage(spark: SparkSession, data: Tables) -> DataFrame:
    """Classify each id in the registries and the fragment table as loaded, failed, not loaded or unregistered."""
    registry = TableRegistry(spark, data)
    id_records = (
        read_table(spark, data, "loaded_fragments")
        .selectExpr("id", "created", "h4 IS NOT NULL AS keyed")
        .unionByName(
            registry.samples().selectExpr("struc_id AS id", "true AS sample"),
            allowMissingColumns=True,
        )
        .unionByName(
            registry.compounds().selectExpr("struc_id AS id", "true AS compound"),
            allowMissingColumns=True,
        )
    )
    agg_exprs = [
        "count(sample) > 0 AS in_samples",
        "count(compound) > 0 AS in_compounds",
        """CASE WHEN count(sample) + count(compound) = 0 THEN 'unregistered'
                WHEN count(keyed) = 0 THEN 'not_loaded'
                WHEN any(keyed) THEN 'loaded'
                ELSE 'failed' END AS status""",
        "max(created) AS last_created",
    ]
    return id_records.groupBy("id").agg(*map(expr, agg_exprs))


def balanced_scan_bounds(
    spark: SparkSession, data: Tables, ranges: int = 10
) -> DataFrame:
    """Compute key ranges of nearly equal size for a parallel scan of the compounds, with exact row counts.

    The inner bounds are the split points expected by ``Database.read_between``.
    """
    compounds = read_table(spark, data, "compound_structures")
    bounds = pairwise(
        [None, *compute_quantile_bounds(compounds, "molregno", ranges), None]
    )
    range_structs = [
        struct(
            lit(range_no).alias("range_no"),
            lit(lower).cast("bigint").alias("lower_bound"),
            lit(upper).cast("bigint").alias("upper_bound"),
            count_if(in_key_range("molregno", lower, upper)).alias("n_rows"),
        )
        for range_no, (lower, upper) in enumerate(bounds)
    ]
    return compounds.agg(array(*range_structs).alias("ranges")).select(inline("ranges"))

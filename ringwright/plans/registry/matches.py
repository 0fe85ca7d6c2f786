"""Match and group registered structures by layered key, salt, scaffold and side chain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, expr, size

from ringwright.functions import graph
from ringwright.functions.canonical import graph_key, graph_smiles
from ringwright.operators.columns import explode_by_layer, with_computed
from ringwright.operators.side_chains import extract_side_chains
from ringwright.operators.skew import (
    balanced_join,
    estimate_hot_keys,
    ensure_parallelism,
)
from ringwright.operators.structures import Notation, with_keys, with_parent
from ringwright.plans.export.inputs import TableRegistry
from ringwright.sources.scratch import materialize
from ringwright.sources.tables import KEYS, Tables


def _parse_distinct_registrations(spark: SparkSession, data: Tables) -> DataFrame:
    """Deduplicate samples by id and SMILES, then add the parsed graph and parent structure."""
    return with_parent(
        ensure_parallelism(TableRegistry(spark, data).samples().distinct()),
        Notation.SMILES,
    )


def sample_duplicates_by_layer(spark: SparkSession, data: Tables) -> DataFrame:
    """Find groups of sample ids that share a key, from layer 1 (same skeleton) to layer 5 (same salt form)."""
    keyed_samples = with_keys(
        _parse_distinct_registrations(spark, data).filter("graph IS NOT NULL")
    )
    return (
        explode_by_layer(keyed_samples, "struc_id", "structure")
        .groupBy("layer", "key")
        .agg(
            F.min("structure").alias("first_smiles"),
            F.min("struc_id").alias("first_id"),
            count_distinct("struc_id").alias("n_ids"),
            count_distinct("structure").alias("n_texts"),
        )
        .filter("n_ids >= 2")
        .drop("key")
    )


def cross_registry_match(spark: SparkSession, data: Tables) -> DataFrame:
    """Match each sample to public compounds at the most specific matching layer; layer 0 means no match.

    Compounds are pre-aggregated by key to avoid a many-to-many join on common skeletons.
    """
    valid_samples = _parse_distinct_registrations(spark, data).filter(
        "graph IS NOT NULL"
    )
    samples = materialize(
        with_keys(valid_samples).select("struc_id", "structure", *KEYS), "sample-keys"
    )
    compounds = with_parent(
        ensure_parallelism(TableRegistry(spark, data).compounds()), Notation.MOLFILE
    )
    compound_counts = (
        explode_by_layer(with_keys(compounds.filter("graph IS NOT NULL")), "struc_id")
        .groupBy("layer", "key")
        .agg(count("*").alias("n_compounds"), F.min("struc_id").alias("first_compound"))
    )
    return (
        balanced_join(
            explode_by_layer(samples, "struc_id", "structure"),
            compound_counts,
            ["layer", "key"],
            "left",
        )
        .groupBy("struc_id", "structure")
        .agg(
            expr(
                "max(nvl2(n_compounds, struct(layer, n_compounds, first_compound), NULL)) AS finest"
            )
        )
        .selectExpr(
            "struc_id AS sample_id",
            "structure AS smiles_iso",
            "nvl(finest.layer, 0) AS layer",
            "nvl(finest.n_compounds, 0) AS n_compounds",
            "finest.first_compound",
        )
    )


def conflicting_registrations(spark: SparkSession, data: Tables) -> DataFrame:
    """Find sample ids registered with multiple SMILES, and the most specific layer at which they match.

    Layer 5 means only the notation differs, 4 a different salt form and 0 a different skeleton.
    Keys are computed only for the conflicting ids.
    """
    samples = TableRegistry(spark, data).samples()
    registrations = samples.distinct()
    ambiguous_ids = registrations.groupBy("struc_id").count().filter("count >= 2")
    conflicts = balanced_join(
        registrations,
        ambiguous_ids,
        ["struc_id"],
        "semi",
        estimate_hot_keys(samples, ["struc_id"]),
    )
    matching_layers_sql = ", ".join(
        f"if(min({key}) = max({key}), {layer}, 0)" for layer, key in enumerate(KEYS, 1)
    )
    return (
        with_keys(with_parent(ensure_parallelism(conflicts), Notation.SMILES))
        .groupBy(col("struc_id").alias("sample_id"))
        .agg(
            count("*").alias("n_texts"),
            expr("count_if(h4 IS NULL) AS n_unreadable"),
            expr(
                f"if(count(h4) >= 2, greatest({matching_layers_sql}), NULL) AS agree_layer"
            ),
        )
    )


def salt_census(spark: SparkSession, data: Tables) -> DataFrame:
    """Count the counter-ions and solvents stripped during standardisation, by formula and charge."""
    salts = _parse_distinct_registrations(spark, data).filter(
        "size(parent.atoms) < size(graph.atoms)"
    )
    return (
        salts.select(
            "struc_id",
            size("parent.atoms").alias("kept"),
            explode(graph.pieces("graph")).alias("part"),
        )
        .filter("size(part.atoms) < kept")
        .groupBy(
            graph.formula("part").alias("formula"), graph.charge("part").alias("charge")
        )
        .agg(count("*").alias("n_pieces"), count_distinct("struc_id").alias("n_ids"))
    )


def sample_scaffold_groups(spark: SparkSession, data: Tables) -> DataFrame:
    """Group the samples by ring framework, including benzene, and count the molecules in each group."""
    cyclic = with_computed(
        _parse_distinct_registrations(spark, data), core=graph.framework("parent")
    ).filter("size(core.atoms) > 0")
    return (
        cyclic.select(
            "struc_id",
            "structure",
            graph_key("core").alias("scaffold"),
            graph_key("parent").alias("molecule"),
            graph.formula("core").alias("formula"),
            graph.ring_system_count("core").alias("n_ring_systems"),
        )
        .groupBy("scaffold", "formula", "n_ring_systems")
        .agg(
            F.min("structure").alias("first_smiles"),
            count_distinct("struc_id").alias("n_ids"),
            count_distinct("molecule").alias("n_parents"),
        )
        .select("first_smiles", "formula", "n_ring_systems", "n_ids", "n_parents")
    )


def side_chain_census(spark: SparkSession, data: Tables) -> DataFrame:
    """Count the side chains attached to sample frameworks. Ring fragments do not include these.

    In the canonical ``side_chain`` SMILES, ``[R]`` marks the attachment point on the framework.
    """
    return (
        extract_side_chains(_parse_distinct_registrations(spark, data))
        .select("struc_id", graph_smiles("chain").alias("side_chain"))
        .groupBy("side_chain")
        .agg(count("*").alias("n_chains"), count_distinct("struc_id").alias("n_ids"))
    )

"""Find structural analogues by scaffold substructure search and matched molecular pair analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by

from ringwright.functions import graph
from ringwright.functions.canonical import graph_key
from ringwright.operators.columns import with_computed
from ringwright.operators.side_chains import enumerate_single_cuts
from ringwright.operators.skew import (
    balanced_join,
    get_shuffle_partitions,
    ensure_parallelism,
    tiled_join,
)
from ringwright.operators.structures import Notation, with_parent
from ringwright.operators.substructures import containments
from ringwright.plans.export.inputs import TableRegistry
from ringwright.plans.registry.structures import distinct_structures
from ringwright.sources.scratch import materialize
from ringwright.sources.tables import Tables, read_table


def _distinct_frameworks(structures: DataFrame, name_col: str) -> DataFrame:
    """Return each distinct framework's ``key``, ``graph``, minimum name (``first``) and row count (``n``)."""
    cyclic = with_computed(structures, core=graph.framework("parent")).filter(
        "size(core.atoms) > 0"
    )
    groups = cyclic.select(graph_key("core").alias("key"), "core", name_col).groupBy(
        "key"
    )
    agg_exprs = (
        min_by("core", name_col).alias("graph"),
        F.min(name_col).alias("first"),
        count("*").alias("n"),
    )
    return materialize(groups.agg(*agg_exprs), "frameworks")


def scaffold_substructure_search(spark: SparkSession, data: Tables) -> DataFrame:
    """Search the public compounds for each in-house scaffold to identify known and novel scaffolds.

    Returns one row per sample framework, identified by its minimum SMILES, with the number of
    public ids that contain it, the number with exactly that framework, and the first matching id.
    Every scaffold atom has at least two neighbours, so a scaffold can only match within a compound's
    framework. Each distinct framework is therefore searched once for all compounds that share it.
    """
    scaffolds = _distinct_frameworks(
        distinct_structures(read_table(spark, data, "samples")), "smiles_iso"
    )
    compounds = with_parent(
        ensure_parallelism(TableRegistry(spark, data).compounds()), Notation.MOLFILE
    )
    public_frameworks = _distinct_frameworks(compounds, "struc_id")
    matches = materialize(
        containments(scaffolds, public_frameworks), "containments"
    ).toDF("scaffold", "key")
    hits = (
        balanced_join(matches, public_frameworks.drop("graph"), ["key"])
        .groupBy("scaffold")
        .agg(
            expr("sum(n) AS n_all"),
            expr("sum(if(key = scaffold, n, 0)) AS n_same"),
            expr("min(first) AS hit"),
        )
    )
    return (
        scaffolds.withColumnRenamed("key", "scaffold")
        .join(hits, "scaffold", "left")
        .selectExpr(
            "first AS first_smiles",
            "nvl(n_all, 0) AS n_compounds",
            "nvl(n_same, 0) AS n_same",
            "hit AS first_compound",
        )
    )


def matched_molecular_pairs(
    spark: SparkSession, data: Tables, core_ratio: int = 2
) -> DataFrame:
    """Find all pairs of registered molecules that differ by a single substituent on a common core.

    Each molecule is cut at every acyclic single bond, and the cuts are self-joined on the core key
    (Hussain and Rea, 2010). The core must have at least ``core_ratio`` times as many atoms as the
    substituent. Each pair is reported with the minimum SMILES of each molecule, the largest
    common core and the formulas of both substituents.
    """
    standardised = distinct_structures(read_table(spark, data, "samples")).filter(
        "standardised"
    )
    smiles = (
        standardised.groupBy(graph_key("parent"))
        .agg(F.min("smiles_iso").alias("smiles"))
        .select("smiles")
    )
    molecules = with_parent(
        smiles.repartition(get_shuffle_partitions(smiles)), Notation.SMILES, "smiles"
    )
    cuts = enumerate_single_cuts(molecules, core_ratio).select(
        graph_key("core").alias("core"),
        "core_atoms",
        "smiles",
        graph.formula("group").alias("group"),
    )
    cuts = materialize(cuts.distinct(), "cuts")
    left = cuts.toDF("core", "core_atoms", "smiles_a", "group_a")
    right = cuts.drop("core_atoms").toDF("core", "smiles_b", "group_b")
    return (
        tiled_join(left, right, "core", col("smiles_a") < col("smiles_b"))
        .groupBy("smiles_a", "smiles_b")
        .agg(expr("min(struct(-core_atoms, core_atoms, group_a, group_b)) AS best"))
        .select(
            "smiles_a", "smiles_b", "best.core_atoms", "best.group_a", "best.group_b"
        )
    )

"""Triage screening hits by finding activity cliffs and conflicting assay outcomes."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ringwright.operators.fragment_sets import (
    FragmentSets,
    chemotypes,
    build_sets_by_id,
)
from ringwright.operators.outcomes import aggregate_assay_outcomes
from ringwright.operators.set_similarity import HALF, SimilarityIndex
from ringwright.operators.skew import balanced_join
from ringwright.sources.scratch import materialize
from ringwright.sources.tables import Tables, read_table


def _aggregate_chemotype_outcomes(
    sets_by_id: FragmentSets, distinct_sets: FragmentSets, labels: DataFrame
) -> DataFrame:
    """Return one row per assay and tested ``set_id``, marked ``active`` if any of its ids is active."""
    return (
        aggregate_assay_outcomes(labels)
        .join(sets_by_id.sets.selectExpr("set_id AS id", "digest"), "id")
        .groupBy("assay_id", "digest")
        .agg(F.max("active").alias("active"))
        .join(distinct_sets.sets, "digest")
        .select("assay_id", "set_id", "active")
    )


def _count_inactive_neighbours(
    index: SimilarityIndex, outcomes: DataFrame
) -> DataFrame:
    """Count the inactive neighbours of active sets and find the nearest, per assay and equivalence class.

    Each equivalence class in the similarity index is identified by its representative set, ``first``.
    """
    groups = outcomes.groupBy("assay_id", "first", "active", "twin_similarity")
    tagged = groups.agg(
        count("*").alias("n"), F.min("set_id").alias("least")
    ).selectExpr(
        "*",
        "first AS set_id",
        "assay_id AS scope",
        "struct(assay_id, first, n, least) AS tag",
    )
    active = tagged.filter("active = 1")
    inactive = tagged.filter("active = 0")
    within_class_pairs = inactive.filter("twin_similarity IS NOT NULL").select(
        "tag", "tag", "twin_similarity"
    )
    return (
        index.pairs_between(index.select(active), index.select(inactive))
        .union(within_class_pairs)
        .groupBy("tag_a.assay_id", "tag_a.first")
        .agg(
            F.sum("tag_b.n").alias("n_inactive"),
            expr(
                "min_by(tag_b.least, struct(-similarity, tag_b.least)) AS nearest_inactive"
            ),
            F.max("similarity").alias("similarity"),
        )
    )


def activity_cliffs(
    spark: SparkSession, data: Tables, threshold: Fraction = HALF
) -> DataFrame:
    """Find active chemotypes with similar inactive ones, to show which features drive the activity.

    Returns one row per assay and qualifying chemotype, with its inactive neighbour count and nearest
    inactive neighbour. Ties are broken by smallest ``set_id``. The similarity join only pairs active
    with inactive sets in the same assay and uses one representative per equivalence class. Pairs
    are aggregated without being materialized.
    """
    sets_by_id = build_sets_by_id(read_table(spark, data, "loaded_fragments")).stored(
        "fragment-sets"
    )
    distinct_sets = chemotypes(sets_by_id)
    outcomes = materialize(
        _aggregate_chemotype_outcomes(
            sets_by_id, distinct_sets, read_table(spark, data, "assay_labels")
        ),
        "outcomes",
    )
    tested_sets = distinct_sets.transform(
        lambda df: balanced_join(df, outcomes, ["set_id"], "semi")
    ).stored("tested-sets")
    index = SimilarityIndex.of(tested_sets, threshold)
    outcomes = materialize(outcomes.join(index.sets, "set_id"), "twin-outcomes")
    cliffs = materialize(_count_inactive_neighbours(index, outcomes), "cliffs")
    return balanced_join(
        outcomes.filter("active = 1"), cliffs, ["assay_id", "first"]
    ).select("assay_id", "set_id", "n_inactive", "nearest_inactive", "similarity")


def contradicting_outcomes(spark: SparkSession, data: Tables) -> DataFrame:
    """Find the molecules that are active in an assay under one id and inactive under another.

    Ids with the same ``h4`` are batches or salts of one molecule, so such a hit points to an
    impurity, a degraded sample or a mix-up.
    """
    molecules = (
        read_table(spark, data, "loaded_fragments")
        .filter("h4 IS NOT NULL")
        .select("id", "h4")
        .distinct()
    )
    return (
        balanced_join(
            molecules,
            aggregate_assay_outcomes(read_table(spark, data, "assay_labels")),
            ["id"],
        )
        .groupBy("assay_id", "h4")
        .agg(
            expr("count_if(active = 1) AS n_active"),
            expr("count_if(active = 0) AS n_inactive"),
            expr("min(id) FILTER (WHERE active = 1) AS first_active"),
            expr("min(id) FILTER (WHERE active = 0) AS first_inactive"),
        )
        .filter("n_active > 0 AND n_inactive > 0")
    )

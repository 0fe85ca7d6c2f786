"""Build export inputs: structures paired with their ids, as ``struc_id`` and ``structure`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ringwright.operators.skew import balanced_join, prefilter_for_join

COMPOUND_TYPE = "COMPOUND"


def sample_structures(samples: DataFrame) -> DataFrame:
    """Return all sample registrations with a non-null structure, keeping duplicates."""
    return samples.filter("smiles_iso IS NOT NULL").selectExpr(
        "sample_id AS struc_id", "smiles_iso AS structure"
    )


def compound_ids(public_ids: DataFrame) -> DataFrame:
    """Return the public ids that reference a compound, with its ``molregno``."""
    compound_refs = public_ids.filter(
        f"entity_type = '{COMPOUND_TYPE}' AND entity_id IS NOT NULL"
    )
    return compound_refs.selectExpr("public_id AS struc_id", "entity_id AS molregno")


def compound_structures(compounds: DataFrame, public_ids: DataFrame) -> DataFrame:
    """Return one row per compound and public id, with ``molregno``. Null molfiles are kept."""
    joined = balanced_join(compound_ids(public_ids), compounds, ["molregno"])
    return joined.selectExpr("struc_id", "molregno", "molfile AS structure")


def deduplicate_structures(structures: DataFrame) -> DataFrame:
    """Keep the minimum ``structure`` per id, so the result is independent of row order, and add ``n_matches``."""
    return structures.groupBy("struc_id").agg(
        F.min("structure").alias("structure"), count("*").alias("n_matches")
    )


def _filter_structures_by_ids(ids: DataFrame, structures: DataFrame) -> DataFrame:
    """Prefilter and deduplicate structures. A small id list filters the scan, so only matches are shuffled."""
    return deduplicate_structures(prefilter_for_join(structures, ids, ["struc_id"]))


def look_up(ids: DataFrame, structures: DataFrame) -> DataFrame:
    """Left join each row of ``ids`` to at most one structure, keeping unmatched and duplicate ids."""
    return balanced_join(
        ids, _filter_structures_by_ids(ids, structures), ["struc_id"], "left"
    ).fillna({"n_matches": 0})


def look_up_distinct_ids(ids: DataFrame, structures: DataFrame) -> DataFrame:
    """Return each distinct ``struc_id`` with its structure (null if unmatched) and occurrence count ``n_copies``."""
    id_counts = ids.groupBy("struc_id").agg(count("*").alias("n_copies"))
    return id_counts.join(
        _filter_structures_by_ids(ids, structures), "struc_id", "left"
    ).drop("n_matches")

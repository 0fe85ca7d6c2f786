"""Aggregate screening outcomes by assay and by fragment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from ringwright.operators.fragment_sets import Holdings
from ringwright.operators.skew import balanced_join


def aggregate_assay_outcomes(labels: DataFrame) -> DataFrame:
    """Return one outcome per assay and id: ``active`` is 1 if any label is 1. Labels other than 0 and 1 are ignored."""
    return (
        labels.filter("active IN (0, 1)")
        .groupBy("assay_id", "id")
        .agg(F.max("active").alias("active"))
    )


def assay_rates(holdings: Holdings, outcomes: DataFrame) -> DataFrame:
    """Compute each assay's ``base_rate``: the active fraction of its tested ids with at least one fragment."""
    tested = outcomes.join(holdings.held.select("id").distinct(), "id")
    return tested.groupBy("assay_id").agg(avg("active").alias("base_rate"))


def count_fragment_outcomes(holdings: Holdings, outcomes: DataFrame) -> DataFrame:
    """Count the tested ids (``n_tested``) and active ids (``n_active``) per assay and fragment."""
    return (
        balanced_join(holdings.held, outcomes, ["id"])
        .groupBy("assay_id", "fragment_h4")
        .agg(count("*").alias("n_tested"), F.sum("active").alias("n_active"))
    )

"""Predict which structures are active in each assay from their fragments.

Each assay has a logistic model: a structure's log-odds are the log-odds of the assay's base rate, plus
the sum of its fragment weights divided by the square root of its fragment count.
"""

import logging
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, inline, lit, struct

from ringwright.operators.fragment_sets import Holdings
from ringwright.operators.outcomes import (
    aggregate_assay_outcomes,
    assay_rates,
    count_fragment_outcomes,
)
from ringwright.operators.skew import balanced_join
from ringwright.sources.scratch import new_scratch_path
from ringwright.sources.tables import Tables, read_table, write_table

log = logging.getLogger(__name__)

ASSAYS_PER_PASS = 32
SCORE_DIGITS = 6


def is_held_out() -> Column:
    """Flag a deterministic 25% holdout of ids, used for evaluation and never for training."""
    return expr("right(md5(id), 1) IN ('0', '1', '2', '3')")


@dataclass(frozen=True)
class ActivityModel:
    """An activity model with a ``base_rate`` per assay and a ``weight`` per assay and fragment."""

    base_rates: DataFrame
    weights: DataFrame

    @classmethod
    def fit(
        cls, holdings: Holdings, labels: DataFrame, folder: str, l2_penalty: float = 1.0
    ) -> "ActivityModel":
        """Train on the ids outside the holdout set and save the model to ``folder``.

        A fragment's weight is one Newton step of a ridge-penalised logistic regression on that
        fragment, starting from the base rate. This takes a single pass over the data, and the
        penalty shrinks the weights of rarely tested fragments towards zero.
        """
        training = aggregate_assay_outcomes(labels.filter(~is_held_out()))
        assays = (
            labels.select("assay_id")
            .distinct()
            .join(assay_rates(holdings, training), "assay_id", "left")
        )
        base_rates = write_table(
            assays.fillna({"base_rate": 0}), f"{folder}/base_rates"
        )

        gradient = "n_active - n_tested * base_rate"
        hessian = f"n_tested * base_rate * (1 - base_rate) + {l2_penalty}"
        # Decimal addition is exact, so identical fragment sets get identical scores regardless of summation order.
        weight = f"cast(({gradient}) / ({hessian}) AS decimal(18, 8)) AS weight"
        counts = balanced_join(
            count_fragment_outcomes(holdings, training), base_rates, ["assay_id"]
        )
        return cls(
            base_rates,
            write_table(
                counts.selectExpr("assay_id", "fragment_h4", weight),
                f"{folder}/weights",
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ActivityModel":
        """Load a model saved by ``fit``."""
        return cls(
            spark.read.parquet(f"{folder}/base_rates"),
            spark.read.parquet(f"{folder}/weights"),
        )

    def score(self, holdings: Holdings) -> DataFrame:
        """Predict the probability of activity for each assay and id. Fragments unseen in training have zero weight."""
        batches = batched(self.base_rates.toLocalIterator(), ASSAYS_PER_PASS)
        empty_df = holdings.held.selectExpr(
            "0L AS assay_id", "id", "0D AS score"
        ).limit(0)
        return reduce(
            DataFrame.union,
            (self._score_assays(holdings, assays) for assays in batches),
            empty_df,
        )

    def _score_assays(self, holdings: Holdings, assays: tuple[Row, ...]) -> DataFrame:
        """Score a batch of assays, pivoting their weights into columns so the join does not fan out the postings."""
        weight_cols = [f"weight_{i}" for i in range(len(assays))]
        assay_ids = [assay.assay_id for assay in assays]
        pivoted_weights = (
            self.weights.filter(col("assay_id").isin(assay_ids))
            .groupBy("fragment_h4")
            .pivot("assay_id", assay_ids)
            .max("weight")
            .toDF("fragment_h4", *weight_cols)
        )
        logit_offsets = (
            balanced_join(holdings.held, pivoted_weights, ["fragment_h4"], "left")
            .groupBy("id")
            .agg(
                *(
                    expr(f"nvl(sum({name}), 0) / sqrt(count(*)) AS {name}")
                    for name in weight_cols
                )
            )
        )
        scores = [
            struct(
                lit(assay.assay_id).cast("bigint").alias("assay_id"),
                _adjusted_probability(assay.base_rate, name),
            )
            for assay, name in zip(assays, weight_cols)
        ]
        return logit_offsets.select("id", inline(array(*scores))).select(
            "assay_id", "id", "score"
        )


def _adjusted_probability(base_rate: float, offset_col: str) -> Column:
    """Add ``offset_col`` to the log-odds of the base rate and return the resulting probability as ``score``."""
    if base_rate in (0, 1):
        return lit(base_rate).alias("score")
    odds_against = (1 - base_rate) / base_rate * exp(-col(offset_col))
    return F.round(1 / (1 + odds_against), SCORE_DIGITS).alias("score")


def roc_auc(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute ROC AUC per assay: the probability that an active id outscores an inactive one, with ties counting half.

    The window runs over an assay's distinct scores, which rounding limits to about a million.
    """
    score_window = Window.partitionBy("assay_id").orderBy("score")
    return (
        scores.join(outcomes, ["assay_id", "id"])
        .groupBy("assay_id", "score")
        .agg(expr("sum(active) AS hits"), expr("sum(1 - active) AS misses"))
        .withColumn("beaten", F.sum("misses").over(score_window) - col("misses") / 2)
        .groupBy("assay_id")
        .agg(
            expr("sum(hits) AS n_active"),
            expr("sum(misses) AS n_inactive"),
            expr(
                "try_divide(sum(hits * beaten), double(sum(hits)) * sum(misses)) AS auc"
            ),
        )
    )


def activity_model(
    spark: SparkSession, data: Tables, output: str | None = None
) -> DataFrame:
    """Train and save a model per assay, score every structure with it, and report its held-out AUC."""
    output = output or new_scratch_path(spark, "activity-model")
    holdings = Holdings.of(read_table(spark, data, "loaded_fragments"))
    labels = read_table(spark, data, "assay_labels")
    scored = ActivityModel.fit(holdings, labels, output).score(holdings)
    scores = write_table(
        scored.select("assay_id", "id", is_held_out().alias("held_out"), "score"),
        f"{output}/scores",
    )
    metrics = write_table(
        roc_auc(scores.filter("held_out"), aggregate_assay_outcomes(labels)),
        f"{output}/held_out_auc",
    )
    for assay_id, n_active, n_inactive, auc in metrics.toLocalIterator():
        log.info(
            "assay %d: AUC %s on %d active and %d inactive held-out ids",
            assay_id,
            auc,
            n_active,
            n_inactive,
        )
    return scores

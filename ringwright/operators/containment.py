"""Find fragments that always co-occur with another fragment.

Fragment A covers fragment B if the ids containing A are a strict superset of the ids containing B.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ringwright.operators.fragment_sets import Holdings
from ringwright.operators.skew import HotKeys, balanced_join, estimate_hot_keys
from ringwright.sources.scratch import materialize


def _summarize_fragments(holdings: Holdings, hot_ids: HotKeys) -> DataFrame:
    """Return each fragment's ``n_ids``, its ``id`` with the fewest fragments, and a hash of its id set (``family``)."""
    return (
        balanced_join(holdings.held, holdings.sizes, ["id"], hot=hot_ids)
        .groupBy("fragment_h4")
        .agg(
            expr("count(*) AS n_ids"),
            expr("min(struct(size, id)).id AS id"),
            expr(
                "struct(bit_xor(xxhash64(1, id)), bit_xor(xxhash64(2, id))) AS family"
            ),
        )
    )


def find_rarest_covers(holdings: Holdings) -> DataFrame:
    """Return each ``fragment_h4`` with its ``n_ids`` and least frequent ``cover`` (smallest on ties, null if none).

    A cover must appear in the smallest set containing the fragment, so candidates are taken from that
    set only and then verified against all of the fragment's ids. Fragments with identical id sets form
    a family, which is processed once.
    """
    membership_df = holdings.held
    hot_ids = estimate_hot_keys(membership_df, ["id"])
    hot_fragments = estimate_hot_keys(membership_df, ["fragment_h4"])
    fragments_df = materialize(
        _summarize_fragments(holdings, hot_ids), "fragment-holders"
    )
    families_df = fragments_df.groupBy("family", "n_ids", "id").agg(
        F.min("fragment_h4").alias("member")
    )
    families_df = materialize(families_df, "families")

    representatives_df = families_df.selectExpr("member AS cover", "n_ids AS cover_ids")
    occurrences_df = balanced_join(
        membership_df.toDF("id", "cover"),
        representatives_df,
        ["cover"],
        hot=hot_fragments,
    )
    candidates_df = (
        balanced_join(occurrences_df, families_df, ["id"], hot=hot_ids)
        .filter("cover_ids > n_ids")
        .drop("id")
    )
    covers_df = (
        balanced_join(
            membership_df.toDF("id", "member"),
            candidates_df,
            ["member"],
            hot=hot_fragments,
        )
        .join(membership_df.toDF("id", "cover"), ["id", "cover"], "semi")
        .groupBy("family", "n_ids", "cover", "cover_ids")
        .count()
        .filter("count = n_ids")
        .groupBy("family")
        .agg(expr("min(struct(cover_ids, cover)).cover AS cover"))
    )
    return balanced_join(fragments_df, covers_df, ["family"], "left").select(
        "fragment_h4", "n_ids", "cover"
    )

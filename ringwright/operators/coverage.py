"""Greedy maximum coverage: repeatedly select the set that adds the most uncovered fragments."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from ringwright.operators.fragment_sets import holder_bits
from ringwright.operators.skew import balanced_join
from ringwright.sources.scratch import materialize

SHORTLIST_SIZE = 16


class Pick(NamedTuple):
    """A set and its marginal gain, the number of uncovered fragments it adds."""

    set_id: str
    gain: int

    def rank(self) -> tuple[int, str]:
        """Return a sort key that orders picks by descending gain, then by set id."""
        return -self.gain, self.set_id


def _pick_from_shortlist(
    shortlist: list[str], overlap_counts: dict[int, int], best_excluded: Pick
) -> list[Pick]:
    """Greedily pick sets from the shortlist while they outrank the best set outside it.

    ``overlap_counts`` counts uncovered fragments by the bitmask of the shortlisted sets containing them.
    Marginal gains never increase, so ``best_excluded`` is an upper bound for all sets outside the shortlist.
    """
    bits = {set_id: 1 << i for i, set_id in enumerate(shortlist)}
    picks = []
    while True:
        gains = {
            set_id: sum(n for mask, n in overlap_counts.items() if mask & bit)
            for set_id, bit in bits.items()
        }
        best = min(map(Pick._make, gains.items()), key=Pick.rank)
        if best.rank() >= best_excluded.rank():
            return picks
        picks.append(best)
        overlap_counts = {
            mask: n
            for mask, n in overlap_counts.items()
            if not mask & bits[best.set_id]
        }


def greedy_cover(membership_df: DataFrame, max_picks: int) -> list[Pick]:
    """Select up to ``max_picks`` sets from rows of ``set_id`` and ``fragment_h4``; ties go to the smallest id.

    The result is the same as running one pass per pick, but each pass usually yields several picks.
    Only the shortlisted ids and their overlap counts (at most 2 ** 16) are collected to the driver.
    """
    picks: list[Pick] = []
    uncovered_df = membership_df
    covered_df = membership_df.select("fragment_h4").limit(0)
    while True:
        gains_df = (
            uncovered_df.groupBy("set_id").count().orderBy(desc("count"), "set_id")
        )
        ranking = [Pick(*row) for row in gains_df.head(SHORTLIST_SIZE + 1)]
        if not ranking:
            return picks
        best_excluded = ranking.pop() if len(ranking) > SHORTLIST_SIZE else Pick("", 0)
        shortlist = [pick.set_id for pick in ranking]

        shortlisted_df = uncovered_df.filter(col("set_id").isin(shortlist))
        masks_df = shortlisted_df.groupBy("fragment_h4").agg(
            holder_bits("set_id", shortlist).alias("holders")
        )
        new_picks = _pick_from_shortlist(
            shortlist,
            dict(masks_df.groupBy("holders").count().collect()),
            best_excluded,
        )
        picks += new_picks
        if len(picks) >= max_picks:
            return picks[:max_picks]

        newly_covered_df = shortlisted_df.filter(
            col("set_id").isin([pick.set_id for pick in new_picks])
        )
        covered_df = materialize(
            covered_df.union(newly_covered_df.select("fragment_h4")),
            "covered-fragments",
        )
        uncovered_df = balanced_join(membership_df, covered_df, ["fragment_h4"], "anti")

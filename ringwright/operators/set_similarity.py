"""Find pairs of fragment sets whose Jaccard similarity meets a threshold.

Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008). Each set's fragments are sorted by ascending frequency. Two sets have no overlap before
their rarest shared fragment, so both need enough fragments remaining (``left``) from that position
on. Each set is therefore indexed only by its first few fragments, and two sets are compared only
when their index entries match. A frequent fragment generates candidates only for sets with too few
rarer fragments, and the filter produces no false negatives.

Fragments are compared by their 64-bit hashes, called codes.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, nvl, size, xxhash64

from ringwright.operators.columns import with_computed
from ringwright.operators.fragment_sets import FragmentSets
from ringwright.operators.ordering import number_rows
from ringwright.operators.skew import balanced_join, tiled_join
from ringwright.sources.scratch import materialize

HALF = Fraction(1, 2)

# Sets up to this size store their codes inline in their index entries. Larger sets use a row-level join.
MAX_CARRIED = 250

# Maximum number of witnesses (bottom-k MinHash samples) per index entry in the approximate search.
DEFAULT_WITNESSES = 4

_PAIR_COLUMNS = ["set_id_a", "set_id_b", "size_a", "size_b", "n_ids_a", "n_ids_b"]
_IS_FIRST_MATCH = "set_id_a != set_id_b AND NOT arrays_overlap(head_a, head_b)"
_SIMILARITY = "n_shared / (size_a + size_b - n_shared) AS similarity"


def _to_fraction(threshold: Fraction | float) -> Fraction:
    """Validate the threshold and convert it to a fraction, so that rounding does not drop boundary pairs."""
    if not 0 < threshold <= 1:
        raise ValueError("a similarity threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator()


def _at_least_sql(value: str, share: Fraction, total: str) -> str:
    """Return a SQL predicate for ``value >= share * total`` using exact integer arithmetic."""
    return f"{share.denominator}L * ({value}) >= {share.numerator}L * ({total})"


def _meets_threshold_sql(overlap: str, threshold: Fraction) -> str:
    """Return a SQL predicate for whether two sets with the given overlap meet the similarity threshold."""
    return _at_least_sql(overlap, threshold / (1 + threshold), "size_a + size_b")


def _get_shared_members(sets: FragmentSets) -> DataFrame:
    """Return one row per set and ``code`` found in multiple sets, with the code's frequency in ``holders``."""
    members = sets.members.select(
        "set_id", "n_ids", "size", xxhash64("fragment_h4").alias("code")
    )
    shared_codes = (
        members.groupBy("code").agg(count("*").alias("holders")).filter("holders > 1")
    )
    return balanced_join(members, shared_codes, ["code"])


def _sort_codes_by_frequency(members: DataFrame) -> DataFrame:
    """Collect the codes and frequencies of each set up to ``MAX_CARRIED`` in size into ``shared``, rarest first."""
    small_set_members = members.filter(col("size") <= MAX_CARRIED)
    return small_set_members.groupBy("set_id", "n_ids", "size").agg(
        expr("sort_array(collect_list(struct(holders, code))) AS shared")
    )


def _entries(sorted_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build prefix index entries from sets whose codes are sorted by frequency.

    ``signature`` is the code an entry is indexed by. ``head`` holds the rarer codes, and ``tail`` holds the
    codes from the signature on, with its length in ``left``. ``reach`` is an upper bound on the overlap
    of a pair whose first match is this entry.
    """
    exploded = sorted_sets.selectExpr(
        "*", "shared.code AS codes", "posexplode(shared) AS (place, member)"
    )
    exploded = exploded.withColumn("left", size("codes") - col("place"))
    return exploded.filter(_at_least_sql("left", threshold, "size")).selectExpr(
        "member.code AS signature",
        "set_id",
        "n_ids",
        "size",
        "left",
        "left AS reach",
        "slice(codes, 1, place) AS head",
        "slice(codes, place + 1, left) AS tail",
        "aggregate(slice(codes, place + 1, left), 0L, (bits, code) -> bits | shiftleft(1L, int(code & 63))) AS bitmap",
    )


def _can_be_smaller_sql(threshold: Fraction) -> str:
    """Return a SQL predicate for whether ``reach`` meets the stricter overlap bound for a pair's smaller set."""
    return _at_least_sql("reach", 2 * threshold / (1 + threshold), "size")


def _generate_candidate_pairs(
    entries: DataFrame,
    threshold: Fraction,
    max_overlap: str,
    other_entries: DataFrame | None = None,
) -> DataFrame:
    """Join materialized entries on signature, keeping pairs whose ``max_overlap`` bound meets the threshold.

    Side ``a`` is never the larger set, and side ``b`` comes from ``other_entries`` if provided. In a
    self-join, entries of equal size are paired in both orders, and each is paired with itself.
    """

    def suffix_columns(df: DataFrame, side: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{name}_{side}" for name in df.columns if name != "signature"}
        )

    smaller = entries.filter(_can_be_smaller_sql(threshold))
    larger = entries if other_entries is None else other_entries
    join_condition = expr(
        f"size_a <= size_b AND {_meets_threshold_sql(max_overlap, threshold)}"
    )
    return tiled_join(
        suffix_columns(smaller, "a"),
        suffix_columns(larger, "b"),
        "signature",
        join_condition,
    )


def _verify_candidate_pairs(
    entries: DataFrame,
    threshold: Fraction,
    condition: str = "true",
    other_entries: DataFrame | None = None,
) -> DataFrame:
    """Return candidates that satisfy ``condition`` and whose tail overlap, ``n_shared``, meets the threshold.

    Each pair is returned in one order only. Every bit that differs between two bitmaps implies a code
    the tails do not share, which prunes most candidates. The join condition uses only numeric columns,
    because any string or array in it would be loaded for every comparison.
    """
    bitmap_bound_sql = "shiftright(left_a + left_b - bit_count(bitmap_a ^ bitmap_b), 1)"
    candidates = _generate_candidate_pairs(
        entries, threshold, f"least(left_a, left_b, {bitmap_bound_sql})", other_entries
    )
    filter_sql = f"(size_a < size_b OR set_id_a <= set_id_b) AND {condition}"
    overlaps = with_computed(
        candidates,
        n_shared=expr(f"if({filter_sql}, size(array_intersect(tail_a, tail_b)), 0)"),
    )
    return overlaps.filter(_meets_threshold_sql("n_shared", threshold))


def _find_small_set_pairs(
    entries: DataFrame, threshold: Fraction, condition: str = "true"
) -> DataFrame:
    """Find similar pairs among the entries, deduplicated by keeping only the match on the rarest shared fragment."""
    entries = materialize(entries, "set-entries")
    return _verify_candidate_pairs(
        entries, threshold, f"{_IS_FIRST_MATCH} AND {condition}"
    ).select(*_PAIR_COLUMNS, "n_shared")


def _may_have_large_pairs(sets: FragmentSets, threshold: Fraction) -> bool:
    """Return whether one set exceeds ``MAX_CARRIED`` and another is large enough to be similar to such a set."""
    sizes = [
        row["size"] for row in sets.sets.select("size").orderBy(desc("size")).head(2)
    ]
    return (
        len(sizes) == 2
        and sizes[0] > MAX_CARRIED
        and sizes[1] > threshold * MAX_CARRIED
    )


def _find_large_set_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find similar pairs whose larger set exceeds ``MAX_CARRIED``, without collecting any set into an array."""
    large_members = members.filter(
        _at_least_sql("size", threshold, str(MAX_CARRIED))
    ).withColumn("rarity", -col("holders"))
    ranked = number_rows(
        materialize(large_members, "large-sets"), ["set_id"], ["rarity", "code"]
    )
    ordered = ranked.selectExpr(
        "code AS signature", "set_id", "n_ids", "size", "row_no AS left"
    )
    large_members = materialize(ordered, "ordered-large-sets")
    entries = large_members.filter(_at_least_sql("left", threshold, "size")).withColumn(
        "reach", col("left")
    )
    matches = _generate_candidate_pairs(entries, threshold, "least(left_a, left_b)")
    matches = matches.filter(
        f"size_b > {MAX_CARRIED} AND (size_a < size_b OR set_id_a < set_id_b)"
    )
    candidates = materialize(
        matches.select(_PAIR_COLUMNS).distinct(), "large-set-candidates"
    )
    return (
        balanced_join(
            large_members.selectExpr("set_id AS set_id_a", "signature"),
            candidates,
            ["set_id_a"],
        )
        .join(
            large_members.selectExpr("set_id AS set_id_b", "signature"),
            ["set_id_b", "signature"],
            "semi",
        )
        .groupBy(_PAIR_COLUMNS)
        .agg(count("*").alias("n_shared"))
        .filter(_meets_threshold_sql("n_shared", threshold))
    )


def _finalize_pairs(
    pairs: DataFrame, sets: FragmentSets, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Append any large-set pairs, order the two sides of each pair by set id, and compute the similarity."""
    if _may_have_large_pairs(sets, threshold):
        pairs = pairs.unionByName(_find_large_set_pairs(members, threshold))
    return pairs.selectExpr(
        "least(set_id_a, set_id_b) AS set_a",
        "greatest(set_id_a, set_id_b) AS set_b",
        "int(n_shared) AS n_shared",
        _SIMILARITY,
        "if(set_id_a < set_id_b, n_ids_a, n_ids_b) AS ids_a",
        "if(set_id_a < set_id_b, n_ids_b, n_ids_a) AS ids_b",
    )


def find_similar_pairs(sets: FragmentSets, threshold: Fraction = HALF) -> DataFrame:
    """Return all pairs of materialized sets with similarity of at least ``threshold``, where ``set_a < set_b``."""
    threshold = _to_fraction(threshold)
    members = _get_shared_members(sets)
    entries = _entries(_sort_codes_by_frequency(members), threshold)
    return _finalize_pairs(
        _find_small_set_pairs(entries, threshold), sets, members, threshold
    )


def _explode_witnesses(
    entries: DataFrame, threshold: Fraction, max_witnesses: int
) -> DataFrame:
    """Explode each entry into one row per witness, hashed into ``signature``. ``signatures`` lists all of them.

    Only a limited number of an entry's later fragments can be missing from a similar set, so the
    entry needs at most that number of witnesses plus one.
    """
    tail_hashes_sql = (
        "transform(slice(tail, 2, left), code -> xxhash64(signature, code))"
    )
    required_count_sql = (
        f"left + 1 - ceil({threshold.numerator}L * size / {threshold.denominator})"
    )
    base_signature_sql = (
        f"if({_at_least_sql('1', threshold, 'size')}, array(signature), array())"
    )
    signatures_sql = f"concat(slice(sort_array({tail_hashes_sql}), 1, int(least({max_witnesses}, {required_count_sql}))), {base_signature_sql})"
    exploded = entries.selectExpr("*", f"{signatures_sql} AS signatures").selectExpr(
        "*", "posexplode(signatures)"
    )
    # Sets that first match on a later witness do not share the earlier ones, which tightens the overlap bound.
    max_overlap = expr("if(col = signature, 1, left - pos)")
    return exploded.withColumns({"signature": col("col"), "reach": max_overlap}).drop(
        "pos", "col"
    )


def find_approx_similar_pairs(
    sets: FragmentSets,
    threshold: Fraction = HALF,
    max_witnesses: int = DEFAULT_WITNESSES,
) -> DataFrame:
    """Approximate ``find_similar_pairs`` with far fewer comparisons, high recall and no false positives.

    Entries indexed by the same fragment must also share a witness: one of the few later fragments
    with the smallest hashes, as in bottom-k MinHash. Similar sets share about half of their later
    fragments or more, so each additional witness at least halves the false negative rate. Sets small
    enough to match on a single shared fragment also keep their original entry.
    """
    threshold = _to_fraction(threshold)
    members = _get_shared_members(sets)
    entries = _explode_witnesses(
        _entries(_sort_codes_by_frequency(members), threshold), threshold, max_witnesses
    )
    is_first_witness_sql = "signature = array_intersect(signatures_a, signatures_b)[0]"
    return _finalize_pairs(
        _find_small_set_pairs(entries, threshold, is_first_witness_sql),
        sets,
        members,
        threshold,
    )


def count_comparisons(
    sets: FragmentSets, threshold: Fraction = HALF, max_witnesses: int | None = None
) -> int:
    """Count the entry pairs a search would compare, as a cheap estimate of its cost.

    Counts for the approximate search if ``max_witnesses`` is set, and for the exact search otherwise.
    """
    entries = _entries(
        _sort_codes_by_frequency(_get_shared_members(sets)),
        threshold := _to_fraction(threshold),
    )
    entries = (
        _explode_witnesses(entries, threshold, max_witnesses)
        if max_witnesses
        else entries
    )
    pair_counts = entries.groupBy("signature").agg(
        expr(f"count(*) * count_if({_can_be_smaller_sql(threshold)}) AS n")
    )
    return pair_counts.agg(F.sum("n")).first()[0] or 0


@dataclass(frozen=True)
class Selection:
    """Sets selected from a ``SimilarityIndex``, each with a ``tag`` and a ``scope``, and their index entries."""

    sets: DataFrame
    entries: DataFrame


@dataclass(frozen=True)
class SimilarityIndex:
    """A prefix index for aggregating over similar pairs without materializing them.

    Sets are equivalent ("twins") if they have the same size and differ only in fragments found in no
    other set, such as molecules with the same rings on different linkers. They are equally similar to
    every other set, so only one representative per group is indexed. ``sets`` maps each ``set_id`` to
    its representative, ``first``, which may be itself. ``twin_similarity`` is the similarity between
    any two sets in the group, or null if it is below the threshold.
    """

    threshold: Fraction
    sets: DataFrame
    entries: DataFrame
    large_pairs: DataFrame | None

    @classmethod
    def of(cls, sets: FragmentSets, threshold: Fraction = HALF) -> "SimilarityIndex":
        """Build an index from materialized fragment sets."""
        threshold = _to_fraction(threshold)
        members = _get_shared_members(sets)
        # Don't deduplicate sets that may match a large set, since the large-set join uses their own rows.
        dedup_guard_sql = f"if({_at_least_sql('size', threshold, str(MAX_CARRIED))}, set_id, '') AS own_name"
        sorted_sets = materialize(
            _sort_codes_by_frequency(members).selectExpr("*", dedup_guard_sql),
            "ordered-sets",
        )
        dedup_keys = ["size", "shared", "own_name"]
        representatives = sorted_sets.groupBy(dedup_keys).agg(
            F.min("set_id").alias("set_id"), count("*").alias("n_ids")
        )
        representatives = materialize(representatives, "first-twins")

        union_size_sql = "2 * size - size(shared)"
        similarity_sql = f"if({_at_least_sql('size(shared)', threshold, union_size_sql)}, size(shared) / ({union_size_sql}), NULL)"
        duplicate_groups = representatives.filter("n_ids > 1").selectExpr(
            *dedup_keys, "set_id AS first", f"{similarity_sql} AS twin_similarity"
        )
        duplicates = balanced_join(sorted_sets, duplicate_groups, dedup_keys).select(
            "set_id", "first", "twin_similarity"
        )
        set_mapping = (
            sets.sets.select("set_id")
            .join(duplicates, "set_id", "left")
            .withColumn("first", nvl("first", "set_id"))
        )
        large_pairs = None
        if _may_have_large_pairs(sets, threshold):
            large_pairs = materialize(
                _find_large_set_pairs(members, threshold), "large-set-pairs"
            )
        return cls(
            threshold,
            materialize(set_mapping, "twins"),
            _entries(representatives, threshold).drop("n_ids"),
            large_pairs,
        )

    def select(self, chosen: DataFrame) -> Selection:
        """Select representatives by ``set_id``, each with a ``tag``.

        If ``chosen`` has a ``scope`` column, only sets in the same scope are paired.
        """
        chosen = chosen.select(
            "set_id",
            "tag",
            "scope" if "scope" in chosen.columns else lit(0).alias("scope"),
        )
        entries = self.entries.join(chosen, "set_id").withColumn(
            "signature", xxhash64("signature", "scope")
        )
        return Selection(chosen, materialize(entries.drop("scope"), "chosen-entries"))

    def pairs_among(
        self, first: Selection, second: Selection | None = None
    ) -> DataFrame:
        """Return ``tag_a``, ``tag_b`` and ``similarity`` for each similar pair, in canonical (size, id) order only."""
        second = second or first
        pairs = _verify_candidate_pairs(
            first.entries, self.threshold, _IS_FIRST_MATCH, second.entries
        )
        pairs = pairs.selectExpr("tag_a", "tag_b", _SIMILARITY)
        if self.large_pairs is None:
            return pairs
        large_pairs = self.large_pairs.join(
            first.sets.toDF("set_id_a", "tag_a", "scope"), "set_id_a"
        )
        large_pairs = large_pairs.join(
            second.sets.toDF("set_id_b", "tag_b", "scope"), ["set_id_b", "scope"]
        )
        return pairs.union(large_pairs.selectExpr("tag_a", "tag_b", _SIMILARITY))

    def pairs_between(self, first: Selection, second: Selection) -> DataFrame:
        """Like ``pairs_among``, but match each set in ``first`` against every other set in ``second``."""
        swapped_pairs = self.pairs_among(second, first).select(
            "tag_b", "tag_a", "similarity"
        )
        return self.pairs_among(first, second).union(swapped_pairs)


def build_similarity_edges(sets: FragmentSets, threshold: Fraction = HALF) -> DataFrame:
    """Build a sparse edge list (``a``, ``b``) with the same connected components as ``find_similar_pairs``.

    Entries are grouped by size and tail: a set similar to one of them on that tail is similar to all.
    Only each group's representative is compared, and if it has any match, the rest of the group is
    linked to it. The edge count is therefore linear rather than quadratic in the number of analogues.
    """
    threshold = _to_fraction(threshold)
    members = _get_shared_members(sets)
    entries = materialize(
        _entries(_sort_codes_by_frequency(members), threshold).drop("n_ids", "head"),
        "set-entries",
    )
    dedup_keys = ["signature", "size", "left", "reach", "bitmap", "tail"]
    representatives = materialize(
        entries.groupBy(dedup_keys).agg(F.min("set_id").alias("set_id")), "entry-kinds"
    )
    matches = _verify_candidate_pairs(representatives, threshold)
    matches = materialize(
        matches.select("set_id_a", "left_a", "set_id_b", "left_b"), "similar-kinds"
    )

    matched_keys = matches.selectExpr(
        "stack(2, set_id_a, left_a, set_id_b, left_b) AS (set_id, left)"
    ).distinct()
    matched_groups = representatives.join(matched_keys, ["set_id", "left"]).selectExpr(
        "size", "tail", "set_id AS b"
    )
    group_members = balanced_join(
        entries.selectExpr("size", "tail", "set_id AS a"),
        matched_groups,
        ["size", "tail"],
    )
    edges = group_members.select("a", "b").union(matches.select("set_id_a", "set_id_b"))
    if _may_have_large_pairs(sets, threshold):
        edges = edges.union(
            _find_large_set_pairs(members, threshold).select("set_id_a", "set_id_b")
        )
    return edges.filter("a != b")

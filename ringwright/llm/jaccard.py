"""Cluster documents by exact Jaccard similarity of word shingles, without materializing all pairs.

1. Deduplicate identical shingle sets.
2. Apply a prefix filter: similar sets share one of their rarest shingles (Chaudhuri et al., 2006).
   All sets with such a shingle join a candidate group keyed by their smallest set ID, the leader.
3. Partition candidate groups into size bands, and large bands into tiles. Within a tile, the Hamming
   distance of two hashed bitmaps gives an upper bound on overlap (Sandes et al., "Bitmap filter", 2017).
4. Fetch only the sets that remain in a candidate pair and intersect them as sorted arrays.
   Each tile emits one row per linked member, from which the connected components are computed.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    nvl,
    posexplode,
    struct,
    when,
    xxhash64,
)

from ringwright.functions.topology import find_components
from ringwright.llm import arrays
from ringwright.llm.documents import DOCUMENT_KEY, select_keyed_rows, select_keyed_texts
from ringwright.llm.tiles import in_tiles, strip_count, rebatch_by_tile
from ringwright.llm.words import shingle_sets
from ringwright.operators.networks import connected_components
from ringwright.operators.skew import (
    balanced_join,
    hot_keys_from_counts,
    coalesce_input_splits,
    ensure_parallelism,
)
from ringwright.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    releasing_shuffles,
)

# Shingle frequencies use 2**COUNTER_BITS hashed counters (16 MB). Collisions affect search order, never results.
COUNTER_BITS = 22
_COUNTER_STRIPES = 256

# Maximum bitmap words compared per step, and approximate bytes needed per shingle during verification.
_WORDS_PER_BATCH = 2**19
_SHINGLE_BYTES = 32

_BAND_KEY = ["leader", "band"]
_SIGNATURES_SCHEMA = "place bigint, text_hash bigint, doc_id bigint, digest binary, size int, bitmap binary, prefix array<bigint>"
_MEMBERS_SCHEMA = "leader bigint, band int, is_guest boolean, set_id bigint, size int"
_LINKS_SCHEMA = "set_id bigint, root bigint, n_links bigint"


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return shingles >> (63 - COUNTER_BITS)


def _serialize_stripes(stripes: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if stripes:
        serialized = [
            np.minimum(counts, 2**32 - 1).astype("<u4").tobytes()
            for counts in stripes.values()
        ]
        yield pa.record_batch({"stripe": list(stripes), "counts": serialized})


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            totals[row["stripe"]] += np.frombuffer(row["counts"], "<u4")
    yield from _serialize_stripes(totals)


def _build_parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build an XOR bitmap with at least one bit per shingle. Power-of-two widths allow folding to a smaller width."""
    width = max(64, 1 << (len(shingles) - 1).bit_length())
    return np.packbits(
        np.bincount(shingles & (width - 1), minlength=width).astype(np.uint8) & 1
    ).tobytes()


def _pairwise_hamming_distances(bitmaps: list[bytes]) -> np.ndarray:
    """Return pairwise Hamming distances, each a lower bound on the size of the sets' symmetric difference."""
    num_words = min(map(len, bitmaps)) // 8
    folded = np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, num_words))
            for bits in bitmaps
        ]
    )
    by_word = np.ascontiguousarray(folded.T)
    step = max(1, _WORDS_PER_BATCH // folded.size)
    blocks = (
        by_word[:, start : start + step, None] ^ by_word[:, None]
        for start in range(0, len(folded), step)
    )
    return np.concatenate(
        [np.bitwise_count(block).sum(axis=0, dtype=np.int32) for block in blocks]
    )


def _shares_smaller_leader(tile: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the pairs that also share a smaller leader and are verified in that leader's group instead."""
    leaders = tile["leaders"].flatten().to_numpy()
    row_indices = arrays.parent_indices(tile["leaders"].value_lengths().to_numpy())
    smaller_leaders, member_counts = np.unique(
        leaders[leaders < tile["leader"][0].as_py()], return_counts=True
    )
    shares_leader = np.zeros((len(tile), len(tile)), bool)
    for leader in smaller_leaders[member_counts > 1]:
        shares_leader[np.ix_(*[row_indices[leaders == leader]] * 2)] = True
    return shares_leader


@dataclass(frozen=True)
class _SetSimilarityJoin:
    threshold: Fraction
    shingle_words: int

    def size_band(self, size: Column) -> Column:
        """Return the band for a set size. Bands are wide enough that similar sets fall in the same or adjacent ones."""
        boundaries = [1]
        while boundaries[-1] < 2**31:
            boundaries.append(
                ceil(boundaries[-1] / min(self.threshold, Fraction(4, 5)))
            )
        return array_size(F.filter(lit(boundaries), lambda boundary: boundary <= size))

    def _allowed_difference(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size of two similar sets, given the sum of their sizes."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return total_size * ratio.numerator // ratio.denominator

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for row_slice in arrays.text_slices(texts):
            shingles, sizes = shingle_sets(texts[row_slice], self.shingle_words)
            yield from (
                shingles[start:stop]
                for start, stop in pairwise(arrays.counts_to_offsets(sizes).tolist())
            )

    def count_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**COUNTER_BITS, np.uint32)
        for batch in arrays.split_batches(batches):
            np.add.at(
                counts,
                _counter_index(shingle_sets(batch["text"], self.shingle_words)[0]),
                np.uint32(1),
            )
        stripes = enumerate(counts.reshape(_COUNTER_STRIPES, -1))
        yield from _serialize_stripes(
            {stripe_id: stripe for stripe_id, stripe in stripes if stripe.any()}
        )

    def _prefix(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return enough of a set's rarest shingles to guarantee an overlap with the prefix of every similar set."""
        max_missing = (
            len(shingles)
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.denominator
        )
        sort_keys = counts[_counter_index(shingles)].astype(np.int64) << 31 | np.arange(
            len(shingles)
        )
        return shingles[np.sort(sort_keys)[: max_missing + 1] & (2**31 - 1)]

    def sign(
        self, broadcast_counts: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            sets = list(self._sets(batch["text"]))
            prefixes = [
                self._prefix(shingles, broadcast_counts.value) for shingles in sets
            ]
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in (*DOCUMENT_KEY, "doc_id")},
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "size": pa.array(map(len, sets), pa.int32()),
                    "bitmap": [_build_parity_bitmap(shingles) for shingles in sets],
                    "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                }
            )

    def _possible_pairs(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return an upper-triangular mask of the pairs assigned to this tile that pass the size and bitmap filters."""
        sizes = tile["size"].to_numpy().astype(np.int64)
        sides = tile["side"].to_numpy()
        is_replica = tile["is_guest"].to_numpy(zero_copy_only=False)
        max_diff = self._allowed_difference(sizes[:, None] + sizes)
        is_candidate = (
            _pairwise_hamming_distances(tile["bitmap"].to_pylist()) <= max_diff
        ) & (np.abs(sizes[:, None] - sizes) <= max_diff)
        return np.triu(
            is_candidate
            & (sides[:, None] + sides == 0)
            & ~(is_replica[:, None] & is_replica),
            1,
        )

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the members that appear in at least one candidate pair."""
        for batch, offsets in rebatch_by_tile(batches, _BAND_KEY):
            pair_masks = (
                self._possible_pairs(batch[start:stop])
                for start, stop in pairwise(offsets)
            )
            has_candidate = np.concatenate(
                [mask.any(axis=0) | mask.any(axis=1) for mask in pair_masks]
            )
            yield batch.select([*_BAND_KEY, "is_guest", "set_id", "size"]).filter(
                has_candidate
            )

    def _similar_pairs(
        self, is_candidate: np.ndarray, sets: list[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the candidate pairs that meet the similarity threshold.

        Each set is first replaced by its symmetric difference with the middle set in the list. This
        preserves pairwise differences and shortens the arrays of near duplicates.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        is_similar = np.zeros_like(is_candidate)
        deltas = [
            np.setxor1d(shingles, sets[len(sets) // 2], assume_unique=True)
            for shingles in sets
        ]
        flat_deltas = np.concatenate(deltas)
        lengths = np.array([len(delta) for delta in deltas])
        offsets = arrays.counts_to_offsets(lengths)
        for member in np.flatnonzero(is_candidate.any(axis=1)):
            member_delta = deltas[member]
            candidates = np.flatnonzero(is_candidate[member])
            candidate_deltas = flat_deltas[
                arrays.ranges(offsets[candidates], lengths[candidates])
            ]
            matches = np.flatnonzero(
                np.append(member_delta, -1)[
                    np.searchsorted(member_delta, candidate_deltas)
                ]
                == candidate_deltas
            )
            overlaps = np.diff(
                np.searchsorted(matches, arrays.counts_to_offsets(lengths[candidates]))
            )
            differences = len(member_delta) + lengths[candidates] - 2 * overlaps
            is_similar[member, candidates] = differences <= self._allowed_difference(
                sizes[member] + sizes[candidates]
            )
        return is_similar

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidate pairs and yield each linked member's component root and linked document count per tile."""
        for batch, offsets in rebatch_by_tile(batches, _BAND_KEY):
            roots = np.arange(len(batch))
            n_links = np.zeros(len(batch), np.int64)
            for start, stop in pairwise(offsets):
                tile = batch[start:stop]
                if (
                    is_candidate := self._possible_pairs(tile)
                    & ~_shares_smaller_leader(tile)
                ).any():
                    is_similar = self._similar_pairs(
                        is_candidate, list(self._sets(tile["text"]))
                    )
                    roots[start:stop] = (
                        start + find_components(len(tile), *np.nonzero(is_similar))[0]
                    )
                    n_links[start:stop] = (is_similar | is_similar.T) @ tile[
                        "copies"
                    ].to_numpy()
            links = {
                "set_id": batch["set_id"],
                "root": batch["set_id"].take(roots),
                "n_links": n_links,
            }
            yield pa.record_batch(links).filter(n_links > 0)


def _compute_signatures(
    texts: DataFrame, similarity_join: _SetSimilarityJoin
) -> DataFrame:
    """Compute the ``digest``, ``size``, ``bitmap`` and ``prefix`` of each document's shingle set."""
    spark = texts.sparkSession
    texts = ensure_parallelism(texts)
    stripe_schema = "stripe bigint, counts binary"
    partial_counts = coalesce_input_splits(texts.select("text")).mapInArrow(
        similarity_join.count_shingles, stripe_schema
    )
    counts = np.zeros(
        (_COUNTER_STRIPES, 2**COUNTER_BITS // _COUNTER_STRIPES), np.uint32
    )
    with releasing_shuffles(spark):
        for stripe, totals in (
            partial_counts.repartition("stripe")
            .mapInArrow(_sum_stripes, stripe_schema)
            .collect()
        ):
            counts[stripe] = np.frombuffer(totals, "<u4")
    broadcast_counts = spark.sparkContext.broadcast(counts.ravel())
    signatures = materialize(
        texts.mapInArrow(
            partial(similarity_join.sign, broadcast_counts), _SIGNATURES_SCHEMA
        ),
        "signatures",
    )
    broadcast_counts.destroy()
    return signatures


def _build_candidate_groups(
    sets: DataFrame, similarity_join: _SetSimilarityJoin
) -> DataFrame:
    """Assign sets to each leader's size bands, replicating each set into the next band up (``is_guest``).

    The smaller set of a pair must share a larger fraction of its shingles, so the rarest shared
    shingle ranks early in its prefix. A shingle that ranks early in no prefix creates no group,
    regardless of how many sets contain it.
    """
    postings = sets.select(
        "set_id", "size", posexplode("prefix").alias("rank", "shingle")
    )
    ratio = (1 - similarity_join.threshold) / (1 + similarity_join.threshold)
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("set_id").alias("leader"),
        count("*").alias("holders"),
        expr(
            f"bool_or({ratio.denominator}L * rank <= {ratio.numerator}L * size) AS is_early"
        ),
    )
    shared_shingles = materialize(
        shingle_stats.filter("holders > 1 AND is_early").drop("is_early"),
        "shared-shingles",
    )
    postings = postings.drop("rank")
    with_leaders = balanced_join(
        postings,
        shared_shingles.drop("holders"),
        ["shingle"],
        hot=hot_keys_from_counts(shared_shingles, ["shingle"], "holders"),
    )
    members = (
        with_leaders.select("leader", "set_id", "size")
        .distinct()
        .withColumn("is_guest", explode(lit([False, True])))
    )
    return members.withColumn(
        "band", similarity_join.size_band(col("size")) + col("is_guest").cast("int")
    )


def _assign_tiles(
    members: DataFrame, set_details: DataFrame, bytes_per_shingle: float
) -> DataFrame:
    """Join members to their set details and partition them into tiles, skipping bands that cannot contain a pair.

    Two long near duplicates can share thousands of leaders, so bands with identical members are
    deduplicated, keeping the smallest leader.
    """
    bands = members.groupBy(*_BAND_KEY).agg(
        count("*").alias("members"),
        F.max(when(~col("is_guest"), col("size"))).alias("largest"),
        struct(F.min("set_id"), bit_xor(xxhash64("set_id"))).alias("company"),
    )
    bands = (
        bands.filter("members > 1 AND largest IS NOT NULL")
        .groupBy("band", "members", "largest", "company")
        .agg(F.min("leader").alias("leader"))
        .withColumn(
            "strips",
            strip_count(col("members"), col("largest") * float(bytes_per_shingle)),
        )
    )
    bands = materialize(bands.drop("company"), "bands")
    with_strip_counts = balanced_join(
        members,
        bands.select(*_BAND_KEY, "strips"),
        _BAND_KEY,
        hot=hot_keys_from_counts(bands, _BAND_KEY, "members"),
    )
    return in_tiles(with_strip_counts.join(set_details, "set_id"), _BAND_KEY, "set_id")


def _find_verified_links(
    texts: DataFrame, sets: DataFrame, similarity_join: _SetSimilarityJoin
) -> DataFrame:
    """Generate and filter candidates, then return the output of ``verify`` for all tiles."""
    members = materialize(
        _build_candidate_groups(sets, similarity_join), "neighbourhoods"
    )
    screened = _assign_tiles(
        members, sets.select("set_id", "bitmap"), 1 / 4
    ).mapInArrow(similarity_join.screen, _MEMBERS_SCHEMA)
    candidates = materialize(screened.distinct(), "candidates")
    set_details = (
        candidates.groupBy("set_id")
        .agg(collect_set("leader").alias("leaders"))
        .join(sets.select("set_id", *DOCUMENT_KEY, "bitmap", "copies"), "set_id")
        .join(texts.drop("doc_id"), DOCUMENT_KEY)
        .dropDuplicates(DOCUMENT_KEY)
        .drop(*DOCUMENT_KEY)
    )
    return materialize(
        _assign_tiles(candidates, set_details, _SHINGLE_BYTES).mapInArrow(
            similarity_join.verify, _LINKS_SCHEMA
        ),
        "links",
    )


def _cluster_documents(
    texts: DataFrame, similarity_join: _SetSimilarityJoin
) -> DataFrame:
    """Return each document's key, ``doc_id``, ``size``, ``n_links`` and cluster representative's key and ID (``first``)."""
    signatures = _compute_signatures(texts, similarity_join)
    id_columns = [*DOCUMENT_KEY, "doc_id"]
    distinct_sets = (
        signatures.filter("size > 0")
        .groupBy("digest")
        .agg(
            F.min(struct(*id_columns, "size", "bitmap", "prefix")).alias("first"),
            count("*").alias("copies"),
        )
        .select(
            monotonically_increasing_id().alias("set_id"), "digest", "copies", "first.*"
        )
    )
    sets = materialize(distinct_sets, "shingle-sets")
    links = _find_verified_links(texts, sets, similarity_join)
    components = connected_components(
        links.selectExpr("set_id AS a", "root AS b").filter("a != b")
    )

    matched_sets = materialize(
        sets.join(
            links.groupBy("set_id").agg(F.sum("n_links").alias("linked")),
            "set_id",
            "left",
        )
        .filter("copies > 1 OR linked > 0")
        .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .selectExpr(
            "digest",
            *id_columns,
            "copies",
            "nvl(leader, set_id) AS leader",
            "nvl(linked, 0) AS linked",
        ),
        "related-sets",
    )
    representatives = matched_sets.groupBy("leader").agg(
        F.min(struct(*id_columns)).alias("first")
    )
    groups = balanced_join(matched_sets, representatives, ["leader"]).selectExpr(
        "digest", "first", "linked + copies - 1 AS n_links"
    )
    doc_digests = signatures.select(*id_columns, "size", "digest")
    hot_keys = hot_keys_from_counts(matched_sets, ["digest"], "copies")
    clustered = balanced_join(
        doc_digests.filter("size > 0"), groups, ["digest"], "left", hot_keys
    )
    return clustered.unionByName(
        doc_digests.filter("size = 0"), allowMissingColumns=True
    ).select(
        *id_columns,
        "size",
        nvl("first", struct(*id_columns)).alias("first"),
        nvl("n_links", lit(0)).alias("n_links"),
    )


def _materialize_groups(
    documents: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words positive"
        )
    similarity_join = _SetSimilarityJoin(
        Fraction(threshold).limit_denominator(10**6), shingle_words
    )
    return materialize_with_cleanup(
        documents.sparkSession,
        lambda: _cluster_documents(select_keyed_texts(documents), similarity_join),
        "similar-groups",
    )


def similar_groups(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``documents``.

    Two rows are linked if the Jaccard similarity of their shingle sets (see ``words``) is at least
    the threshold. ``component_id`` is the smallest ``doc_id`` in the row's connected component,
    including its own, and ``n_links`` is the number of other rows directly linked to it.

    A null text or one without words has no shingles and no links. Duplicate rows are linked like any
    other identical texts, and a null ``doc_id`` sorts last. Other columns are ignored, and empty
    input returns an empty result.
    """
    groups = _materialize_groups(documents, threshold, shingle_words)
    return groups.selectExpr(
        "doc_id",
        "bigint(size) AS n_shingles",
        "first.doc_id AS component_id",
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``similar_groups`` component, preserving all columns.

    Among rows with the same ID and text, at most one is kept.
    """
    groups = _materialize_groups(documents, threshold, shingle_words)
    representatives = groups.filter(
        "place = first.place AND text_hash = first.text_hash"
    ).select(*DOCUMENT_KEY)
    return (
        select_keyed_rows(documents)
        .join(representatives, DOCUMENT_KEY, "semi")
        .dropDuplicates(DOCUMENT_KEY)
        .select("row.*")
    )

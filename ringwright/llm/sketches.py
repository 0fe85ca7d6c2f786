"""FracMinHash sketches, which keep every shingle hash below a fixed fraction of the hash range.

Unlike a fixed-length MinHash, such a sketch grows with its text and samples all texts at the same
rate. Sketches can therefore be merged by union, and estimate the containment of a short text in a long one
or in a whole corpus (Irber et al., "Lightweight compositional analysis of metagenomes with FracMinHash", 2022).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    lpad,
    nvl,
    size,
    sort_array,
    transform,
    try_divide,
)

from ringwright.llm.arrays import list_array, counts_to_offsets, text_slices
from ringwright.llm.words import MAX_HASH, shingle_sets
from ringwright.operators.skew import balanced_join
from ringwright.sources.scratch import materialize


def _compute_sketches(shingle_words: int, threshold: int, texts: pa.Array) -> pa.Array:
    hashes, sizes = shingle_sets(texts, shingle_words)
    is_sampled = hashes <= threshold
    offsets = counts_to_offsets(sizes)
    is_sampled[offsets[:-1][sizes > 0]] = True
    sampled_idx = np.flatnonzero(is_sampled)
    return list_array(
        hashes[sampled_idx], np.diff(np.searchsorted(sampled_idx, offsets))
    )


def sketch_to_hex(sketch: Column | str) -> Column:
    """Format a sketch as a string of 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Equal sketches give 1, even if empty."""
    intersection_size = size(array_intersect(left, right))
    return nvl(
        try_divide(intersection_size, size(left) + size(right) - intersection_size),
        lit(1.0),
    )


@dataclass(frozen=True)
class ScaledSketcher:
    """Builds and compares sketches that sample one in ``scale`` of all possible shingles."""

    scale: int = 8
    shingle_words: int = 5

    @property
    def threshold(self) -> int:
        return MAX_HASH // self.scale

    def _sample(self, sketch: Column | str) -> Column:
        return F.filter(sketch, lambda value: value <= self.threshold)

    def sketch(self, text: Column | str) -> Column:
        """Sketch a whole text of any length as an array of ascending hashes. Equal texts have equal sketches.

        A text too short to have a hash below the threshold keeps its minimum hash, so that short
        texts remain distinguishable. Nulls and texts without words give an empty sketch.
        """
        shingle_words = self.shingle_words
        threshold = self.threshold

        # A scalar UDF lets all sketches of a row share one Python worker. An iterator UDF would need one each.
        def sketch_batch(texts: pa.Array) -> pa.Array:
            chunks = [
                _compute_sketches(shingle_words, threshold, texts[row_slice])
                for row_slice in text_slices(texts)
            ]
            return pa.chunked_array(chunks, pa.list_(pa.int64())).combine_chunks()

        return arrow_udf(sketch_batch, "array<bigint>")(text)

    def merge(self, left: Column | str, right: Column | str) -> Column:
        """Merge two sketches into the sketch of the union of their texts' shingles."""
        hashes = sort_array(array_union(left, right))
        return F.filter(
            hashes, lambda value, idx: (value <= self.threshold) | (idx == 0)
        )

    def containment(self, query: Column | str, reference: Column | str) -> Column:
        """Estimate the fraction of the query's shingles found in the reference; null if it has no sampled hashes."""
        return try_divide(
            size(array_intersect(self._sample(query), reference)),
            size(self._sample(query)),
        )

    def corpus_sketch(self, documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the merged sketch of all ``text``, or of each group, as one row per ``hash`` so it can be any size."""
        hashes = explode(self._sample("sketch")).alias("hash")
        return (
            documents.select(*by, self.sketch("text").alias("sketch"))
            .select(*by, hashes)
            .distinct()
        )

    def containment_in(
        self, documents: DataFrame, corpus_sketch: DataFrame
    ) -> DataFrame:
        """Estimate the ``containment`` in a corpus of each ``doc_id``'s texts, with the sample size as ``n_hashes``."""
        sketches = documents.select(
            "doc_id", self._sample(self.sketch("text")).alias("sketch")
        )
        doc_hashes = materialize(sketches, "sketches").select(
            "doc_id", explode_outer("sketch").alias("hash")
        )
        corpus_hashes = (
            corpus_sketch.select("hash").distinct().withColumn("is_known", lit(True))
        )
        return (
            balanced_join(doc_hashes, corpus_hashes, ["hash"], "left")
            .groupBy("doc_id")
            .agg(
                count("hash").alias("n_hashes"),
                expr("try_divide(count(is_known), count(hash)) AS containment"),
            )
        )

"""Exact top-k inner product search with the No Random Access (NRA) algorithm (Fagin, Lotem and Naor, 2003).

Candidates are partitioned into shards and queries into blocks, and each (block, shard) pair is searched
in a task. A shard is indexed as one sorted list per dimension. Scanning the lists inwards from both ends
handles positive and negative query weights, and bounds every unseen value by the last two values read.
This gives each score a lower and an upper bound. A query stops once no other candidate can enter its
top k, whose exact scores are then computed. The per-shard results are merged with a ranking window.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
)

from ringwright.llm.arrays import parent_indices, ranges
from ringwright.operators.ordering import top_n_per_group
from ringwright.operators.skew import get_shuffle_partitions
from ringwright.sources.scratch import materialize

SHARD_ROWS = 4_096
BLOCK_QUERIES = 16_384
QUERIES_PER_BATCH = 256

_MATCHES_SCHEMA = "query_no bigint, query_id bigint, vec_id bigint, score bigint"


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is null, not finite or overflows a bigint."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def _select_exact_dtype(
    queries: np.ndarray, vectors: np.ndarray, factor: int = 1
) -> type:
    """Return ``float`` if it represents every score times ``factor`` exactly, otherwise ``object`` (Python ints)."""
    score_bounds = np.abs(queries.astype(float)) @ np.abs(vectors.astype(float)).max(
        axis=0
    )
    return float if (score_bounds.max() + 1) * factor < 2**52 else object


class SortedLists:
    """Index of a shard's vectors, with one (value, row) list per dimension sorted by ascending value."""

    def __init__(self, vectors: np.ndarray):
        self._rows = np.argsort(vectors, axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._rows, axis=0)

    def leaders(
        self, queries: np.ndarray, allowed: np.ndarray, k: int
    ) -> tuple[np.ndarray, int]:
        """Return a mask of each query's top k among its ``allowed`` rows, and the scan depth reached.

        Bounds are multiplied by the row count and the row index is subtracted, which breaks ties
        in favor of the earlier row.
        """
        n_rows, dimensions = self._values.shape
        dtype = _select_exact_dtype(queries, self._values[[0, -1]], n_rows)
        weights = queries.astype(dtype) * n_rows
        seen_values = np.zeros((n_rows, dimensions), dtype)
        unseen_mask = np.ones((n_rows, dimensions), dtype)
        candidates, depth = allowed.copy(), 0
        while len(active_queries := np.flatnonzero(candidates.sum(axis=1) > k)):
            # Each iteration scans half of the remaining entries in every list.
            next_depth = depth + ceil((n_rows - 2 * depth) / 4)
            for span in slice(depth, next_depth), slice(
                n_rows - next_depth, n_rows - depth
            ):
                np.put_along_axis(
                    seen_values,
                    self._rows[span],
                    self._values[span].astype(dtype),
                    axis=0,
                )
                np.put_along_axis(unseen_mask, self._rows[span], 0, axis=0)
            depth = next_depth

            rows, active_weights = (
                np.flatnonzero(candidates[active_queries].any(axis=0)),
                weights[active_queries],
            )
            bounds = [
                active_weights * self._values[last].astype(dtype)
                for last in (depth - 1, n_rows - depth)
            ]
            partial_scores = active_weights @ seen_values[rows].T - rows.astype(dtype)
            cells = np.ix_(active_queries, rows)
            lower = np.where(
                candidates[cells],
                partial_scores + np.minimum(*bounds) @ unseen_mask[rows].T,
                -np.inf,
            )
            upper = partial_scores + np.maximum(*bounds) @ unseen_mask[rows].T
            candidates[cells] &= upper >= np.partition(lower, -k, axis=1)[:, [-k]]
        return candidates, depth


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to ``dimensions`` (default: the longest vector)."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), dimensions or 1)), np.int64)
    matrix[parent_indices(lengths), ranges(0, lengths)] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _search_shard(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    matches = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        vec_ids = candidates["vec_id"].to_numpy()
        vectors = _to_matrix(candidates["vector"])
        index = SortedLists(vectors)
        weights = _to_matrix(queries["vector"], vectors.shape[1])
        dtype = _select_exact_dtype(weights, vectors)
        for batch in np.array_split(
            np.arange(len(queries)), ceil(len(queries) / QUERIES_PER_BATCH)
        ):
            query_idx, row_idx = np.nonzero(
                index.leaders(weights[batch], query_ids[batch, None] != vec_ids, k)[0]
            )
            scores = (
                weights[batch[query_idx]].astype(dtype) * vectors[row_idx].astype(dtype)
            ).sum(axis=1)
            matches.append(
                [
                    batch[query_idx],
                    vec_ids[row_idx],
                    scores.clip(-(2**63), 2**63 - 1).astype(np.int64),
                ]
            )
    query_idx, match_ids, match_scores = np.concatenate(matches, axis=1)
    query_columns = {
        "query_no": queries["row_no"].take(query_idx),
        "query_id": query_ids[query_idx],
    }
    return pa.table({**query_columns, "vec_id": match_ids, "score": match_scores})


def _index_valid_vectors(vectors: DataFrame, label: str) -> DataFrame:
    """Drop rows with a null id, vector or component, add a unique ``row_no`` and materialize the result."""
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return materialize(
        valid_df.withColumn("row_no", monotonically_increasing_id()), label
    )


def _partition_into_grid(
    rows: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
) -> DataFrame:
    bucketed_df = rows.withColumn(bucket_col, pmod(F.hash("row_no"), lit(n_buckets)))
    replicated_df = bucketed_df.withColumn(
        replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
    )
    return replicated_df.repartition(get_shuffle_partitions(rows), "shard", "block")


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """Return up to k best matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. The score is
    the inner product, ties go to the smaller id, and a query never matches its own id.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and
    scores are clamped to the bigint range. Duplicate rows are treated as separate queries and
    candidates. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _index_valid_vectors(queries, "queries")
    candidates = _index_valid_vectors(candidates, "vectors")
    n_blocks = queries.count() // BLOCK_QUERIES + 1
    n_shards = candidates.count() // SHARD_ROWS + 1
    query_grid = _partition_into_grid(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("shard", "block")
    candidate_grid = _partition_into_grid(
        candidates, "shard", n_shards, "block", n_blocks
    ).groupBy("shard", "block")
    matches_df = query_grid.cogroup(candidate_grid).applyInArrow(
        lambda left, right: _search_shard(left, right, k), _MATCHES_SCHEMA
    )
    top_k_df = top_n_per_group(matches_df, ["query_no"], [desc("score"), "vec_id"], k)
    return top_k_df.select("query_id", col("rank_no").alias("rank"), "vec_id", "score")

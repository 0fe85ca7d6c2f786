"""Pack documents into training sequences without splitting those that fit (Ding et al., 2024).

Pieces are hash-partitioned into partitions of bounded size, and each is packed by best-fit decreasing.
A partition whose sequence count reaches the lower bound is certified optimal and finalized. The others
keep their full sequences, and the rest are reshuffled and repacked. Packing uses only the piece
lengths; the token ids are joined to their placements at the end.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ringwright.llm import arrays
from ringwright.llm.bins import best_fit_decreasing, lower_bound
from ringwright.llm.tokens import (
    ID_TYPE,
    TOKENIZER_SLICE_BYTES,
    BytePairEncoder,
    read_byte_pair_tokenizer,
)
from ringwright.operators.skew import ensure_parallelism
from ringwright.sources.scratch import materialize, materialize_with_cleanup

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENTS_SCHEMA = (
    "item bigint, length bigint, sequence_id bigint, offset bigint, certified boolean"
)


def _tokenize_and_split_batches(
    tokenizer: str, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in arrays.split_batches(batches, budget=TOKENIZER_SLICE_BYTES):
        encoder = encoder or BytePairEncoder(tokenizer)
        encoded = encoder.encode(batch["text"])
        ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
        )
        token_counts = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        piece_counts = -(-token_counts // capacity)
        doc_idx = arrays.parent_indices(piece_counts)
        piece_idx = arrays.ranges(0, piece_counts)
        stop = (
            token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        )
        length = np.minimum(stop, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": stop - length,
                "length": length,
                "ids": arrays.binary_array(
                    ids, arrays.counts_to_offsets(length) * ID_TYPE.itemsize
                ),
            }
        )


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: Path | str,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Each output row has a ``doc_id``, a ``piece`` index, the ``start`` and ``length`` of its span, and
    its ``ids`` as little-endian 32-bit integers. Only a document's first piece may be short. Null and
    empty texts yield only the end id, duplicate rows yield duplicate pieces, and other columns are ignored.
    """
    texts = ensure_parallelism(documents.select(col("doc_id").cast("bigint"), "text"))
    return texts.mapInArrow(
        partial(
            _tokenize_and_split_batches,
            read_byte_pair_tokenizer(tokenizer_path),
            capacity,
            end_id,
        ),
        _PIECES_SCHEMA,
    )


def _pack_partition(capacity: int, items: pa.Table) -> pa.Table:
    """Repack a partition, keeping the existing placements if they use fewer sequences."""
    items = items.sort_by("item")
    item_ids, lengths, sequence_ids, offsets = (
        items[name].to_numpy() for name in ("item", "length", "sequence_id", "offset")
    )
    first_item_idx, new_offsets = best_fit_decreasing(lengths, capacity)
    if len(np.unique(first_item_idx)) <= len(np.unique(sequence_ids)):
        sequence_ids = item_ids[first_item_idx]
        offsets = new_offsets
    unique_ids, sequence_idx = np.unique(sequence_ids, return_inverse=True)
    certified = (np.bincount(sequence_idx, lengths) == capacity) | (
        len(unique_ids) == lower_bound(lengths, capacity)
    )
    placements = {
        "sequence_id": sequence_ids,
        "offset": offsets,
        "certified": certified[sequence_idx],
    }
    return pa.table({"item": item_ids, "length": lengths, **placements})


def _compute_placements(
    items: DataFrame, capacity: int, partition_pieces: int, exchanges: int
) -> DataFrame:
    """Assign each item a sequence and an offset, starting from one sequence per item."""
    pending = items.selectExpr(
        "item", "length", "item AS sequence_id", "0L AS offset", "false AS certified"
    )
    n_items, total_length = pending.agg(count("*"), F.sum("length")).first()
    certified_dfs = []
    padding = n_items * capacity - (total_length or 0)
    for iteration in range(1 + exchanges if n_items else 0):
        n_partitions = ceil(n_items / partition_pieces)
        partitioned = pending.withColumn(
            "partition",
            pmod(xxhash64("sequence_id", lit(iteration)), lit(n_partitions)),
        )
        packed = partitioned.groupBy("partition").applyInArrow(
            lambda table: _pack_partition(capacity, table), _PLACEMENTS_SCHEMA
        )
        packed = materialize(packed, "packed")
        certified_dfs.append(packed.filter("certified"))
        pending = packed.filter("NOT certified")
        prev_padding = padding
        pending_stats = pending.selectExpr(
            "count(*)", f"count_if(item = sequence_id) * {capacity} - sum(length)"
        )
        n_items, padding = pending_stats.first()
        if not n_items or n_partitions == 1 or padding == prev_padding:
            break
    return reduce(DataFrame.union, certified_dfs, pending).drop("length")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = 50_000,
    exchanges: int = 3,
) -> DataFrame:
    """Bin-pack rows by ``length`` into sequences of at most ``capacity``, using as few as the heuristic can.

    Adds ``sequence_id``, the contiguous ``offset`` within that sequence, and ``certified``, which is true
    if the sequence is full or its partition is provably optimal. Partitions hold about ``partition_pieces``
    rows and are reshuffled up to ``exchanges`` times, as long as that reduces padding.

    Existing columns with those names are replaced and all others pass through. Duplicate rows are placed
    separately, a null length counts as 0, and a negative length or one above ``capacity`` raises an error.
    """
    length = nvl(col("length").cast("bigint"), lit(0))
    length_error = raise_error(lit(f"a piece's length is not from 0 to {capacity}"))
    validated_length = (
        when(length.between(0, capacity), length)
        .otherwise(length_error)
        .alias("length")
    )
    items = pieces.select(
        monotonically_increasing_id().alias("item"),
        validated_length,
        struct("*").alias("row"),
    )
    items = materialize(items, "pieces")
    build_placements = partial(
        _compute_placements, items.drop("row"), capacity, partition_pieces, exchanges
    )
    placed = items.join(
        materialize_with_cleanup(pieces.sparkSession, build_placements, "places"),
        "item",
    )
    row = col("row")
    for name in ("sequence_id", "offset", "certified"):
        row = row.withField(name, col(name))
    return placed.select(row.alias("row")).select("row.*")


def build_packed_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and ordered ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    ).alias("ids")
    sequences = placed_pieces.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        ids,
        expr("pieces.doc_id AS doc_ids"),
        expr("pieces.offset AS offsets"),
    )

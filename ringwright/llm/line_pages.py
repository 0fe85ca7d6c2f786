"""Paged storage for the distinct lines of a corpus, with the positions of first occurrences and duplicates.

Sorting, storing and shuffling one row per line costs more than comparing the lines. Lines are therefore
shuffled in blocks and stored in pages: rows of a few thousand lines that are compressed together, once.
Duplicates are shuffled without their text, as per-document bitmasks with 64 ``bits`` per ``word``.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    isnull,
    octet_length,
    posexplode,
    shiftleft,
    shiftright,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from ringwright.llm import arrays
from ringwright.llm.documents import DOCUMENT_KEY
from ringwright.operators.skew import ensure_parallelism
from ringwright.sources.scratch import materialize

# Target bytes of text per bucket when hash-partitioning lines.
BUCKET_BYTES = 16 * 1024**2
# Page size limit. A line that exceeds it gets its own page.
PAGE_BYTES = 1024**2

POSITION = [*DOCUMENT_KEY, "line_no"]

_LINE_BITS = 14
_PAGE_BITS = 20
_SPLIT_BATCH_BYTES = 4 * 1024**2
_LINE_METADATA_SCHEMA = (
    "line_id bigint, place bigint, text_hash bigint, line_no int, length int"
)
_BITMASK_COLUMNS = [*DOCUMENT_KEY, "word", "bits"]
_PAGE_SCHEMA = pa.schema(
    {
        "page": pa.int64(),
        "shortest": pa.int32(),
        "longest": pa.int32(),
        "lengths": pa.list_(pa.int32()),
        "lines": pa.binary(),
        "repeats": pa.list_(pa.struct(dict.fromkeys(_BITMASK_COLUMNS, pa.int64()))),
    }
)


def _decode_utf8(texts: pa.Array) -> pa.Array:
    """Decode bytes as UTF-8. Invalid sequences become replacement characters, matching Spark's ``split``."""
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])


def _find_first_and_duplicates(
    lines: pa.Array, hashes: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of one first occurrence per distinct line, and of the duplicates at later positions."""
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    candidates = np.flatnonzero(counts[inverse] > 1)
    text_ids = lines.take(candidates).dictionary_encode().indices.to_numpy()
    order = np.lexsort([*positions[candidates].T[::-1], text_ids])
    starts = arrays.run_starts(text_ids[order])
    first_idx = np.arange(len(lines))
    first_idx[candidates] = candidates[order[starts]][text_ids]
    is_later = (positions[candidates] != positions[first_idx[candidates]]).any(axis=1)
    return np.flatnonzero(first_idx == np.arange(len(lines))), candidates[is_later]


def _positions_to_bitmasks(positions: np.ndarray) -> np.ndarray:
    """Encode positions as (document key, word, bits) rows. Consecutive positions in the same word share a row."""
    *doc_key, line_no = positions.T
    word_keys = np.column_stack([*doc_key, line_no >> 6])
    starts = arrays.run_starts(*word_keys.T)
    return np.column_stack(
        [word_keys[starts], np.bitwise_or.reduceat(1 << (line_no & 63), starts)]
    )


def _bucket_lines(
    batches: Iterator[pa.RecordBatch], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition non-blank lines into blocks by ``bucket``.

    A block holds the bytes of its ``lines`` and five ``numbers`` per line: position, size and hash.
    Lines are deduplicated within each batch so that a very common line does not skew its bucket. The
    bitmasks of the duplicates are emitted as the ``numbers`` of an extra block with null ``lines``.
    """
    for batch in arrays.split_batches(batches, budget=_SPLIT_BATCH_BYTES):
        lines_by_doc = pc.split_pattern(_decode_utf8(batch["text"]), "\n")
        lines = lines_by_doc.flatten()
        counts = lines_by_doc.value_lengths().to_numpy()
        sizes = pc.binary_length(lines).to_numpy()
        non_blank_idx = np.flatnonzero(
            (sizes > 0) & ~pc.ascii_is_space(lines).to_numpy(zero_copy_only=False)
        )
        doc_idx, lines = arrays.parent_indices(counts)[non_blank_idx], lines.view(
            pa.binary()
        ).take(non_blank_idx)
        keys = (batch[name].to_numpy()[doc_idx] for name in DOCUMENT_KEY)
        positions = np.column_stack(
            [*keys, non_blank_idx - arrays.counts_to_offsets(counts)[doc_idx]]
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, lines.to_numpy(zero_copy_only=False)),
            np.uint64,
            len(lines),
        )
        metadata = np.column_stack(
            [positions, sizes[non_blank_idx], hashes.view(np.int64)]
        )

        bucket, (first_idx, duplicate_idx) = (hashes % num_buckets).astype(
            np.int32
        ), _find_first_and_duplicates(lines, hashes, positions)
        if len(bitmasks := _positions_to_bitmasks(positions[duplicate_idx])):
            bitmask_bucket = (arrays.row_hashes(*bitmasks[:1].T) % num_buckets).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "bucket": bitmask_bucket,
                    "lines": pa.nulls(1, pa.binary()),
                    "numbers": [bitmasks.tobytes()],
                }
            )
        first_idx = first_idx[np.argsort(bucket[first_idx], kind="stable")]
        starts, (data, offsets) = arrays.run_starts(
            bucket[first_idx]
        ), arrays.get_bytes_and_offsets(lines.take(first_idx))
        bounds = np.append(starts, len(first_idx))
        yield pa.record_batch(
            {
                "bucket": bucket[first_idx[starts]],
                "lines": arrays.binary_array(data, offsets[bounds]),
                "numbers": arrays.binary_array(
                    metadata[first_idx].ravel().view(np.uint8),
                    bounds * 5 * metadata.itemsize,
                ),
            }
        )


def _build_line_page(
    page_id: int, lines: pa.Array, lengths: np.ndarray, positions: np.ndarray
) -> pa.RecordBatch:
    *doc_key, line_no = positions.T
    metadata = pa.record_batch(
        [
            (page_id << _LINE_BITS) + np.arange(len(lines)),
            *doc_key,
            line_no.astype(np.int32),
            lengths,
        ],
        ["line_id", *POSITION, "length"],
    )
    batch = metadata.append_column("line", lines)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    columns = [
        [page_id],
        lengths[:1],
        lengths[-1:],
        [lengths],
        [sink.getvalue().to_pybytes()],
        [None],
    ]
    return pa.record_batch(columns, _PAGE_SCHEMA)


def _build_duplicates_page(bitmasks: np.ndarray) -> pa.RecordBatch:
    duplicates = pa.ListArray.from_arrays(
        [0, len(bitmasks)],
        pa.StructArray.from_arrays(list(bitmasks.T), _BITMASK_COLUMNS),
    )
    return pa.record_batch(
        [*[[None]] * (len(_PAGE_SCHEMA) - 1), duplicates], _PAGE_SCHEMA
    )


def _build_pages(
    batches: Iterator[pa.RecordBatch], page_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for (bucket, is_bitmask), blocks in groupby(
        rows, lambda row: (row[0], row[1] is None)
    ):
        if is_bitmask:
            yield from (
                _build_duplicates_page(np.frombuffer(bitmasks, np.int64).reshape(-1, 4))
                for *_, bitmasks in blocks
            )
            continue
        _, lines, metadata = zip(*blocks)
        metadata = np.frombuffer(b"".join(metadata), np.int64).reshape(-1, 5)
        positions = metadata[:, :-2]
        sizes = metadata[:, -2]
        hashes = metadata[:, -1]
        lines = arrays.binary_array(
            np.frombuffer(b"".join(lines), np.uint8), arrays.counts_to_offsets(sizes)
        )
        lines = lines.view(pa.string())
        (first_idx, duplicate_idx), lengths = (
            _find_first_and_duplicates(lines, hashes, positions),
            pc.utf8_length(lines).to_numpy(),
        )
        yield _build_duplicates_page(_positions_to_bitmasks(positions[duplicate_idx]))
        first_idx = first_idx[np.argsort(lengths[first_idx], kind="stable")]
        # Pad each line's size to cap the lines per page, so the in-page index fits in the low bits of line_id.
        chunks = arrays.slices(
            sizes[first_idx] + (page_bytes >> _LINE_BITS), page_bytes
        )
        for page_id, chunk in enumerate(chunks, bucket << _PAGE_BITS):
            yield _build_line_page(
                page_id,
                lines.take(first_idx[chunk]),
                lengths[first_idx[chunk]],
                positions[first_idx[chunk]],
            )


def materialize_line_pages(texts: DataFrame) -> DataFrame:
    """Materialize the distinct non-blank lines of keyed texts as pages of similar-length lines.

    Each ``page`` records the ``lengths`` of its lines, from ``shortest`` to ``longest``. Use ``unpack_page``
    to deserialize its ``lines``. Additional rows hold only the duplicate bitmasks, in ``repeats``.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    page_bytes = PAGE_BYTES
    texts = texts.dropna(subset="text").select(
        *DOCUMENT_KEY, col("text").cast("binary")
    )
    num_buckets = (
        total_bytes // BUCKET_BYTES + texts.sparkSession.sparkContext.defaultParallelism
    )
    blocks = ensure_parallelism(texts).mapInArrow(
        lambda batches: _bucket_lines(batches, num_buckets),
        "bucket int, lines binary, numbers binary",
    )
    partitioned = blocks.repartitionById(num_buckets, "bucket").sortWithinPartitions(
        "bucket", isnull("lines")
    )
    schema = from_arrow_schema(_PAGE_SCHEMA)
    return materialize(
        partitioned.mapInArrow(
            lambda batches: _build_pages(batches, page_bytes), schema
        ),
        "lines",
        codec="none",
    )


def line_lengths(pages: DataFrame) -> DataFrame:
    """Return the ``line_id`` and ``length`` of every line without reading any text."""
    lengths = pages.select("page", posexplode("lengths").alias("number", "length"))
    return lengths.select(
        (shiftleft("page", _LINE_BITS) + col("number")).alias("line_id"), "length"
    )


def get_exact_duplicates(pages: DataFrame) -> DataFrame:
    """Return exact duplicate lines as per-document (``word``, ``bits``) bitmasks. A word may span several rows."""
    return pages.select(inline("repeats"))


def unpack_page(lines: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a page into one row per ``line``, with its metadata."""
    return pa.ipc.open_stream(
        lines.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _select_requested_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lines, requested in zip(batch["lines"], batch["wanted"]):
            requested = pa.RecordBatch.from_struct_array(requested.values).sort_by(
                "line_id"
            )
            line_id = requested["line_id"].to_numpy()
            entries = requested.drop_columns("line_id").to_struct_array()
            starts = arrays.run_starts(line_id)
            entries = pa.ListArray.from_arrays(np.append(starts, len(line_id)), entries)
            yield unpack_page(lines).take(
                line_id[starts] % 2**_LINE_BITS
            ).append_column("entries", entries)


def join_lines_with_entries(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Join on ``line_id``, returning each matched ``line``, its metadata and its ``entries`` without the join key."""
    page = shiftright("line_id", _LINE_BITS).alias("page")
    entries_by_page = entries.groupBy(page).agg(
        collect_list(struct(*entries.columns)).alias("wanted")
    )
    schema = f"{_LINE_METADATA_SCHEMA}, line string, entries array<{entries.drop('line_id').schema.simpleString()}>"
    return (
        pages.select("page", "lines")
        .join(entries_by_page, "page")
        .mapInArrow(_select_requested_lines, schema)
    )

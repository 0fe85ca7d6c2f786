"""Vectorized helpers for Arrow batches. A ragged array is stored as flat values plus a count per row."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ringwright.functions.batches import mix_hash64

# Bytes of text a Python worker processes at a time. A longer text gets its own slice and is never split.
SLICE_BYTES = 2 * 1024**2

# 2**64 divided by the golden ratio, an odd multiplier for rolling hashes.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)

ArrayFunction = Callable[[pa.Array], pa.Array]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    return np.cumulative_sum(counts, dtype=np.int64, include_initial=True)


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for all rows."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split rows into slices with a total size of at most ``budget``. An oversized row gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(values)
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary column, treating nulls as empty."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from a data buffer and offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def text_slices(texts: pa.Array, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text column into slices of at most ``budget`` bytes. An oversized text gets its own slice."""
    return slices(np.diff(get_bytes_and_offsets(texts)[1]), budget)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds at most ``budget`` bytes of text, or a single oversized row."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch[column], budget)
    )


def map_texts(
    text: Column | str,
    make_transform: Callable[[], ArrayFunction],
    return_type: str,
    budget: int = SLICE_BYTES,
) -> Column:
    """Apply a transform to a column in slices of bounded size. Each task creates the transform once."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for texts in batches:
            transform = transform or make_transform()
            for row_slice in text_slices(texts, budget):
                yield transform(texts[row_slice])

    return arrow_udf(apply, return_type)(text)


def row_hashes(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of the given integer columns."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = mix_hash64(hashes + column.astype(np.uint64, copy=False))
    return hashes


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    uint64_windows = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    chunk_counts = np.maximum((lengths + 7) >> 3, 1)
    offsets = counts_to_offsets(chunk_counts)
    chunk_indices = ranges(0, chunk_counts)
    chunks = uint64_windows[np.repeat(starts, chunk_counts) + (chunk_indices << 3)]
    chunks[offsets[1:] - 1] &= _LOW_BYTE_MASKS[lengths - ((chunk_counts - 1) << 3)]
    sums = np.add.reduceat(
        mix_hash64(chunks + chunk_indices.view(np.uint64) * GOLDEN_RATIO_64),
        offsets[:-1],
    )
    return mix_hash64(sums + lengths.astype(np.uint64))

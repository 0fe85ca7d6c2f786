"""Sum counts by key through a Spark shuffle when key cardinality is too high for one row per key.

A corpus has nearly as many distinct n-grams as words. Shuffling them as rows would move several times
the corpus size; pre-aggregated per task and sent in compressed blocks, they take about four bytes each.
Records are hash-partitioned on the full key, so frequent words or contexts cannot skew a shard.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard

from ringwright.llm.arrays import row_hashes, run_starts
from ringwright.llm.hash_arrays import downcast_unsigned, get_shard_ids

# Number of records a task buffers before aggregating them.
CHUNK_RECORDS = 1_000_000


class Tally(NamedTuple):
    """Keys and their counts, stored as columns of unsigned integers."""

    keys: list[np.ndarray]
    counts: list[np.ndarray]

    @property
    def size(self) -> int:
        return len(self.keys[0])

    def summed(self, order: np.ndarray) -> "Tally":
        """Reorder the records by ``order`` and sum the counts of adjacent records with equal keys."""
        keys = [column[order] for column in self.keys]
        starts = run_starts(*keys)
        sums = (
            (
                np.add.reduceat(column[order], starts, dtype=np.uint64)
                if column.any()
                else column[: len(starts)]
            )
            for column in self.counts
        )
        return Tally(
            [column[starts] for column in keys],
            [downcast_unsigned(column) for column in sums],
        )


def _concat_tallies(tallies: list[Tally]) -> Tally:
    return Tally(
        *([np.concatenate(column) for column in zip(*field)] for field in zip(*tallies))
    )


def _iter_chunks(tallies: Iterable[Tally]) -> Iterator[Tally]:
    buffer, size = [], 0
    for tally in tallies:
        buffer.append(tally)
        if (size := size + tally.size) >= CHUNK_RECORDS:
            chunk = _concat_tallies(buffer)
            buffer = []
            size = 0
            yield chunk
    if buffer:
        yield _concat_tallies(buffer)


def _compress_block(
    columns: list[np.ndarray], compressor: zstandard.ZstdCompressor
) -> bytes:
    """Serialize the column widths, then each byte plane compressed separately. The first column is delta-encoded."""
    columns = [np.diff(columns[0], prepend=columns[0].dtype.type(0)), *columns[1:]]
    stream = compressor.compressobj(sum(column.nbytes for column in columns))
    parts = [bytes(column.itemsize for column in columns)]
    for column in columns:
        for plane in column.view(np.uint8).reshape(len(column), -1).T:
            parts += stream.compress(plane.tobytes()), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, stream.flush()])


def _decompress_block(block: bytes, n_keys: int, n_counts: int) -> Tally:
    widths = list(block[: n_keys + n_counts])
    planes = np.frombuffer(
        zstandard.decompress(block[len(widths) :]), np.uint8
    ).reshape(sum(widths), -1)
    columns = [
        part.T.copy().view(f"<u{len(part)}").ravel()
        for part in np.split(planes, np.cumsum(widths[:-1]))
    ]
    columns[0] = np.cumsum(columns[0], dtype=columns[0].dtype)
    return Tally(columns[:n_keys], columns[n_keys:])


def partition_tallies(
    tallies: Iterable[Tally], n_shards: int
) -> Iterator[dict[int, bytes]]:
    """Pre-aggregate records in chunks, and yield each chunk as one compressed block per non-empty shard."""
    compressor = zstandard.ZstdCompressor(level=1)
    for chunk in _iter_chunks(tallies):
        hashes = row_hashes(*chunk.keys)
        # A single sort groups by shard, orders small first keys for better compression, and makes equal keys adjacent.
        first_key = np.minimum(chunk.keys[0].astype(np.uint64), 2**20 - 1)
        chunk = chunk.summed(
            np.argsort(
                get_shard_ids(hashes, n_shards).astype(np.uint64) << 40
                | first_key << 20
                | hashes >> 44
            )
        )
        shard_ids, columns = (
            get_shard_ids(row_hashes(*chunk.keys), n_shards),
            chunk.keys + chunk.counts,
        )
        yield {
            int(shard_ids[start]): _compress_block(
                [column[start:stop] for column in columns], compressor
            )
            for start, stop in pairwise([*run_starts(shard_ids), chunk.size])
        }


def merge_shard_blocks(blocks: Iterable[bytes], n_keys: int, n_counts: int) -> Tally:
    """Merge a shard's blocks into summed counts, sorted by ascending key hash."""
    total = Tally([np.zeros(0, np.uint8)] * n_keys, [np.zeros(0, np.uint8)] * n_counts)
    for chunk in _iter_chunks(
        _decompress_block(block, n_keys, n_counts) for block in blocks
    ):
        total = _concat_tallies([total, chunk])
        total = total.summed(np.argsort(row_hashes(*total.keys)))
    return total

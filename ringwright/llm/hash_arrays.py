"""Lookup tables from 64-bit hashes to count rows, stored as sorted arrays that workers memory-map.

Each table has one file per shard. The leading bits of a hash select a small bucket of the sorted
array and are not stored; the following bits are stored as a fingerprint. Count rows are
dictionary-encoded, with one-byte codes for the most frequent rows. With 32-bit fingerprints, an
entry takes just over five bytes and the false positive rate is about 1 in 10**8.
"""

import shutil
import uuid
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
from pyspark import SparkFiles

from ringwright.llm.arrays import counts_to_offsets, row_hashes

MAX_MAPPED_SHARDS = 8_192

# The average bucket holds at most 2**_RUN_BITS entries.
_RUN_BITS = 5
# Sentinel for dictionary codes too large to store inline. The full codes are stored separately, by entry index.
_COUNT_OVERFLOW = 255


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that fits them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def get_shard_ids(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID for each hash."""
    return (hashes % np.uint64(num_shards)).astype(np.min_scalar_type(num_shards))


def _split_hashes(
    hashes: np.ndarray, num_buckets: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    bucket_bits = num_buckets.bit_length() - 1
    return (hashes >> (64 - bucket_bits)).view(np.int64), (
        hashes << bucket_bits >> (64 - 8 * dtype.itemsize)
    ).astype(dtype)


def _is_local_path(folder: str) -> bool:
    return urlparse(folder).scheme == "file"


def _resolve_file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if _is_local_path(folder):
        return pyarrow.fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip(
            "/"
        )
    return pyarrow.fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def write_shard(
    folder: str,
    table: str,
    shard: int,
    hashes: np.ndarray,
    counts: list[np.ndarray],
    fingerprint_type: type,
) -> None:
    """Write ascending hashes and their counts. The file appears atomically, so task failures and retries are safe."""
    num_buckets = 2 ** max(1, len(hashes).bit_length() - _RUN_BITS)
    bucket_ids, fingerprints = _split_hashes(
        hashes, num_buckets, np.dtype(fingerprint_type)
    )
    # Assign codes by descending row frequency. Code 0 is the all-zero row returned for missing hashes.
    row_ids = pa.array(row_hashes(*counts)).dictionary_encode().indices.to_numpy()
    codes = downcast_unsigned(
        np.argsort(np.argsort(-np.bincount(row_ids), kind="stable")) + 1
    )[row_ids]
    overflow_indices = np.flatnonzero(codes >= _COUNT_OVERFLOW)
    count_rows = np.zeros((int(codes.max(initial=0)) + 1, len(counts)), np.uint64)
    for column_index, column in enumerate(counts):
        count_rows[codes, column_index] = column
    columns = {
        "starts": downcast_unsigned(
            np.searchsorted(bucket_ids, np.arange(num_buckets + 1))
        ),
        "rests": np.append(fingerprints, fingerprint_type(0)),
        "codes": np.append(
            np.minimum(codes, _COUNT_OVERFLOW).astype(np.uint8), np.uint8(0)
        ),
        "rare_places": downcast_unsigned(overflow_indices),
        "rare_codes": codes[overflow_indices],
        "rows": downcast_unsigned(count_rows.ravel()),
    }
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(values)], values)
            for name, values in columns.items()
        }
    )
    file_system, path = _resolve_file_system(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    file_system.move(temp_path, f"{path}/{table}-{shard}.arrow")


def _ensure_local_copy(folder: str, name: str) -> str:
    """Return a local path to a file. Remote files are downloaded to a cache shared by the executor's workers."""
    file_system, path = _resolve_file_system(folder)
    if _is_local_path(folder):
        return f"{path}/{name}"
    file_info = file_system.get_file_info(f"{path}/{name}")
    version = xxhash.xxh3_128_hexdigest(
        f"{folder} {file_info.size} {file_info.mtime_ns}".encode()
    )
    local_path = Path(SparkFiles.getRootDirectory(), f"{version}-{name}")
    if not local_path.exists():
        local_path.parent.mkdir(exist_ok=True)
        temp_path = local_path.with_name(f".draft-{uuid.uuid4().hex}")
        with file_system.open_input_stream(file_info.path) as source, temp_path.open(
            "wb"
        ) as sink:
            shutil.copyfileobj(source, sink)
        temp_path.rename(local_path)
    return str(local_path)


class MappedTable:
    """A worker's memory-mapped view of a table. The OS shares its pages among all workers on the same host."""

    def __init__(self, folder: str, table: str, num_shards: int, width: int):
        self._folder = folder
        self._table = table
        self._shards = num_shards
        self._width = width
        self._mapped = lru_cache(MAX_MAPPED_SHARDS)(self._map)

    def _map(self, shard: int) -> list[np.ndarray]:
        with pa.memory_map(
            _ensure_local_copy(self._folder, f"{self._table}-{shard}.arrow")
        ) as source:
            return [
                column.values.to_numpy()
                for column in pa.ipc.open_file(source).get_batch(0).columns
            ]

    def _search(self, shard: int, hashes: np.ndarray) -> np.ndarray:
        offsets, fingerprints, codes, overflow_indices, overflow_codes, count_rows = (
            self._mapped(shard)
        )
        bucket_ids, targets = _split_hashes(
            hashes, len(offsets) - 1, fingerprints.dtype
        )
        pos = offsets[bucket_ids].astype(np.int64)
        stop = offsets[bucket_ids + 1].astype(np.int64)
        remaining = stop - pos
        for _ in range(int(remaining.max()).bit_length()):
            half = remaining >> 1
            pos += half * (fingerprints[pos + half] <= targets)
            remaining -= half
        result_codes = codes[pos].astype(np.int64) * (
            (pos < stop) & (fingerprints[pos] == targets)
        )
        overflows = np.flatnonzero(result_codes == _COUNT_OVERFLOW)
        result_codes[overflows] = overflow_codes[
            np.searchsorted(
                overflow_indices, pos[overflows].astype(overflow_indices.dtype)
            )
        ]
        return count_rows.reshape(-1, self._width).take(result_codes, axis=0)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the count row for each hash, or zeros if the hash is missing."""
        shard_ids = get_shard_ids(hashes, self._shards)
        order = np.argsort(shard_ids, kind="stable")
        counts = np.zeros((len(hashes), self._width), np.int64)
        for shard, (start, stop) in enumerate(
            pairwise(counts_to_offsets(np.bincount(shard_ids)).tolist())
        ):
            if start < stop:
                counts[order[start:stop]] = self._search(
                    shard, hashes[order[start:stop]]
                )
        return counts

"""Group lines where one contains a segment of another at a nearby position (Li et al., "Pass-Join", 2011).

A long line generates about one probe substring per character. A wide substring is keyed only by its core,
which is selected by content. Equal substrings have equal cores, and about four adjacent substrings share
the same one (Groot Koerkamp and Pibiri, "The mod-minimizer", 2014). That is still too many for one row each,
so each entry is packed into 64 bits: its key, its continuation, the low bits of its ``line_id``, and a
segment flag. Entries are shuffled in blocks, and only those that match another line become rows.

In a large corpus, most lines share some segment by chance. Similar lines, however, always share a segment
whose successor has at most one edit (Qin and Xiao, "Pigeonring", 2018). The continuation is a sketch of
that following substring, and entries match only if their continuations are consistent with this bound.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ringwright.functions.batches import mix_hash64
from ringwright.functions.topology import find_components
from ringwright.llm import arrays

# Keys are hash-partitioned, with one bucket per this many input characters.
BUCKET_CHARS = 2_000_000
BUCKETS_PER_TASK = 4
# If a key's segments have more distinct continuations than this, all its entries match without being compared.
MAX_CONTINUATIONS = 1_024

# Segments at least this wide are keyed by a core that is _CORE_MARGIN characters shorter.
_MIN_WIDTH_FOR_CORE = 16
_CORE_MARGIN = 4
_LINE_BITS = 14
_CONTINUATION_BITS = 28
_CONTINUATION_SHIFT = _LINE_BITS + 1
_KEY_SHIFT = _CONTINUATION_SHIFT + _CONTINUATION_BITS
# An edit removes two character bigrams from a fixed-width window and adds two.
_FLIPS_PER_EDIT = 4
_PAIRS_PER_BATCH = 250_000
_CHARS_PER_BATCH = 128 * 1024
_BUCKET_SKEW_FACTOR = 1.25
_HASH_BASE = np.uint32(0x9E3779B1)
_HASH_BASE_INVERSE = np.uint32(pow(int(_HASH_BASE), -1, 2**32))


def _last_bytes(lines: pa.Array) -> np.ndarray:
    """Return the last UTF-8 byte of each character, which is sufficient for hashing."""
    data, _ = arrays.get_bytes_and_offsets(lines)
    return data[np.append(data[1:] & 0xC0 != 0x80, True)]


class _SubstringHasher:
    """Computes polynomial hashes and parity sketches with two lookups per substring, regardless of width."""

    def __init__(self):
        self._powers = self._inverses = self._sums = self._pairs = self._parities = (
            np.zeros(0, np.uint32)
        )

    def read(self, lines: pa.Array) -> None:
        chars = _last_bytes(lines)
        if (size := len(chars)) > len(self._powers):
            repeated_bases = (
                np.full(max(size, _CHARS_PER_BATCH), base)
                for base in (_HASH_BASE, _HASH_BASE_INVERSE)
            )
            self._powers, self._inverses = (
                bases.cumprod(dtype=np.uint32) for bases in repeated_bases
            )
            self._sums, self._parities = np.zeros((2, len(self._powers) + 1), np.uint32)
        np.add.accumulate(
            chars * self._powers[:size], dtype=np.uint32, out=self._sums[1 : size + 1]
        )
        bigrams = (np.roll(chars, 1).astype(np.uint16) << 8 | chars) * 0x88B5
        self._pairs = (bigrams ^ bigrams >> 7) * 0xDB2D >> 5
        bits = np.uint32(1) << (self._pairs * _CONTINUATION_BITS >> 11).astype(
            np.uint32
        )
        np.bitwise_xor.accumulate(bits, out=self._parities[1 : size + 1])

    def core_shifts(self) -> np.ndarray:
        """Return the core's offset within the wide segment at each position, aligned to its minimum bigram hash."""
        # The low four bits hold the offset of the minimum among the 15 bigrams in the first 16 characters.
        window_min = np.append(
            self._pairs[1:] << 4, np.zeros(_MIN_WIDTH_FOR_CORE - 1, np.uint16)
        )
        for step in (1, 2, 4, 7):
            window_min = np.minimum(window_min[:-step], window_min[step:] + step)
        min_offset = window_min.astype(np.uint8) & 15
        return min_offset - min_offset // (_CORE_MARGIN + 1) * (_CORE_MARGIN + 1)

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return (self._sums.take(stops) - self._sums.take(starts)) * self._inverses.take(
            starts
        )

    def sketches(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return parity sketches in which the bigram ending at each character flips one bit."""
        return (self._parities.take(stops) ^ self._parities.take(starts)).astype(
            np.uint64
        )


def _probe_zone(rank: np.ndarray) -> np.ndarray:
    """Map segments to zones that share probes. Far from a line's end, probe windows overlap and zones double in size."""
    return np.where(rank < 8, rank, 4 + np.frexp(rank)[1])


def _entries(
    segment_specs: pa.RecordBatch, hasher: _SubstringHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed entries for a batch of lines, and the full hashes whose low bits form their keys.

    Half of the segments are laid out contiguously from each end of the line. Consider the last segment
    preceded by as many edits as segments. It is unchanged, the next has at most one edit, and there are
    no more edits than segments between it and either end, which bounds its shift.
    """
    lines = segment_specs["line"]
    is_new_line = np.append(
        True, pc.not_equal(lines[1:], lines[:-1]).to_numpy(zero_copy_only=False)
    )
    hasher.read(lines.filter(is_new_line))
    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
    n_segments = segment_specs["segments"].to_numpy()
    n_probed = segment_specs["probed"].to_numpy()
    counts = np.minimum(
        np.maximum(n_segments, n_probed),
        2 * (lengths // np.maximum(segment_specs["width"].to_numpy(), 1)),
    )
    line_idx = arrays.parent_indices(counts)
    segment_idx = arrays.ranges(0, counts)
    rank = segment_idx >> 1
    is_right = segment_idx & 1
    width = segment_specs["width"].to_numpy()[line_idx]
    line_end = np.cumsum(lengths * is_new_line)[line_idx]
    max_distance = lengths[line_idx] - width
    zones = _probe_zone(np.arange(counts.max()))
    salt = (
        mix_hash64(segment_specs["kind"].to_numpy())[line_idx]
        + (2 * zones[rank] + is_right).view(np.uint64) * arrays.GOLDEN_RATIO_64
    )
    line_id_bits = (segment_specs["line_id"].to_numpy() % 2**_LINE_BITS * 2).astype(
        np.uint64
    )[line_idx]

    # The outermost segments have only one probe each, so cores would not reduce their entry count.
    uses_core = (width >= _MIN_WIDTH_FOR_CORE) & (rank > 0)
    shifts = hasher.core_shifts()
    is_new_core = np.append(True, shifts[1:] + 1 != shifts[:-1])
    core_starts = np.flatnonzero(is_new_core)
    core_numbers = np.cumsum(is_new_core, dtype=np.int32)
    core_starts += shifts.take(core_starts)
    outer_start = line_end - width - max_distance * (1 - is_right)
    direction = 1 - 2 * is_right

    def get_key_indices(distance: np.ndarray) -> np.ndarray:
        """Return the core index (or position, if no core) of the substring ``distance`` from each row's line end."""
        positions = outer_start + direction * distance
        return np.where(uses_core, core_numbers.take(positions) - 1, positions)

    # The first row of each zone generates all the zone's probes, which include the line's own segments.
    n_probed = n_probed[line_idx]
    segment_distance = rank * width
    is_probed = segment_idx < n_probed
    offset_in_zone = (np.arange(len(zones)) - np.searchsorted(zones, zones))[
        rank
    ] * is_probed
    max_rank = np.minimum(
        (np.searchsorted(zones, zones, "right") - 1)[rank], n_probed - 1 - is_right >> 1
    )
    nearest_idx = get_key_indices(segment_distance - rank * is_probed)
    farthest_idx = get_key_indices(
        np.where(
            is_probed,
            np.minimum(max_rank * (width + 1), max_distance),
            segment_distance,
        )
    )
    entry_counts = (np.abs(farthest_idx - nearest_idx) + 1) * (offset_in_zone == 0)
    index_shift = (
        np.minimum(nearest_idx, farthest_idx)
        - arrays.counts_to_offsets(entry_counts)[:-1]
    )

    row_idx = arrays.parent_indices(entry_counts)
    starts = np.arange(len(row_idx)) + index_shift[row_idx]
    has_core = uses_core[row_idx]
    widths = width[row_idx]
    starts = np.where(has_core, core_starts.take(starts, mode="clip"), starts)
    stops = starts + widths - has_core * np.uint8(_CORE_MARGIN)
    keys = (hasher.hashes(starts, stops) + salt[row_idx]) * arrays.GOLDEN_RATIO_64
    continuations = hasher.sketches(
        stops, np.minimum(stops + widths, line_end[row_idx])
    )
    entries = (
        keys << _KEY_SHIFT
        | continuations << _CONTINUATION_SHIFT
        | line_id_bits[row_idx]
    )
    segment_entry_idx = (
        get_key_indices(segment_distance)
        - index_shift[np.arange(len(line_idx)) - 2 * offset_in_zone]
    )
    entries[segment_entry_idx[segment_idx < n_segments[line_idx]]] |= 1
    return entries, keys


def _sort_by_bucket(
    entries: np.ndarray, hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries sorted by bucket, and the bucket offsets.

    Repetitive lines produce duplicate entries, so skewed buckets are deduplicated.
    """
    bucket_ids = ((hashes >> 32) * n_buckets >> 32).view(np.int64)
    entries = entries.take(
        np.argsort(bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable")
    )
    offsets = arrays.counts_to_offsets(
        sizes := np.bincount(bucket_ids, minlength=n_buckets)
    )
    skewed_buckets = np.flatnonzero(sizes > _BUCKET_SKEW_FACTOR * sizes.mean())
    if not len(skewed_buckets):
        return entries, offsets
    for start, stop in zip(
        offsets[skewed_buckets].tolist(), offsets[skewed_buckets + 1].tolist()
    ):
        entries[start:stop].sort()
    is_run_end = np.append(entries[1:] != entries[:-1], True)
    is_run_end[offsets[1:] - 1] = True
    run_ends = np.flatnonzero(is_run_end)
    return entries.take(run_ends), np.searchsorted(run_ends, offsets)


def _bucket_entries(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of entries grouped by key ``bucket`` and by ``page``, the high bits of their ``line_id``."""
    hasher = _SubstringHasher()
    for batch in arrays.split_batches(batches, "line"):
        pages = batch["line_id"].to_numpy() >> _LINE_BITS
        for start, stop in pairwise([*arrays.run_starts(pages), len(batch)]):
            chunks = arrays.split_batches([batch[start:stop]], "line", _CHARS_PER_BATCH)
            entries, hashes = map(
                np.concatenate, zip(*(_entries(chunk, hasher) for chunk in chunks))
            )
            entries, offsets = _sort_by_bucket(entries, hashes, n_buckets)
            nonempty_buckets = np.flatnonzero(np.diff(offsets))
            blocks = arrays.binary_array(
                entries.view(np.uint8),
                offsets[np.append(nonempty_buckets, n_buckets)] * entries.itemsize,
            )
            yield pa.record_batch(
                {
                    "bucket": nonempty_buckets,
                    "page": np.full(len(nonempty_buckets), pages[start]),
                    "entries": blocks,
                }
            )


def _assign_subgroup_ids(entries: np.ndarray) -> np.ndarray:
    """Assign subgroup ids to sorted entries, linking each segment to those with its key and a similar continuation."""
    starts = arrays.run_starts(entries >> _CONTINUATION_SHIFT)
    signatures = entries[starts] >> _CONTINUATION_SHIFT
    keys = signatures >> _CONTINUATION_BITS
    segment_idx = np.flatnonzero(np.bitwise_or.reduceat(entries, starts) & 1)
    key_idx = np.cumsum(np.diff(keys, prepend=keys[:1]) > 0)
    segments_per_key = np.bincount(key_idx[segment_idx], minlength=len(keys))
    offsets = arrays.counts_to_offsets(segments_per_key)[key_idx]
    counts = segments_per_key[key_idx]
    hot_idx = np.flatnonzero(counts > MAX_CONTINUATIONS)
    edges, counts[hot_idx] = [(hot_idx, segment_idx[offsets[hot_idx]])], 0
    for chunk in arrays.slices(counts, _PAIRS_PER_BATCH):
        src = chunk.start + arrays.parent_indices(counts[chunk])
        dst = segment_idx[arrays.ranges(offsets[chunk], counts[chunk])]
        similar_idx = np.flatnonzero(
            (np.bitwise_count(signatures[src] ^ signatures[dst]) <= _FLIPS_PER_EDIT)
            & (src != dst)
        )
        edges.append((src[similar_idx], dst[similar_idx]))
    component_ids, _ = find_components(
        len(signatures), *map(np.concatenate, zip(*edges))
    )
    return np.repeat(component_ids, np.diff(starts, append=len(entries)))


def _bitmap_isin(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Test whether each key is in ``lookup_keys``, using one bit per possible key so the table fits in CPU cache."""
    is_present = np.zeros(2 ** (64 - _KEY_SHIFT), bool)
    is_present[lookup_keys] = True
    bitmap = np.packbits(is_present, bitorder="little")
    return (bitmap.take(keys >> 3) >> (keys.astype(np.uint8) & 7) & 1).view(bool)


def _shared_key_indices(entries: np.ndarray) -> np.ndarray:
    """Return the indices of entries whose key is shared by a segment and at least one other entry."""
    keys = (entries >> _KEY_SHIFT).astype(np.int32)
    is_segment = (entries.astype(np.uint8) & 1).view(bool)
    segment_keys = np.sort(keys.compress(is_segment))
    candidate_idx = np.flatnonzero(_bitmap_isin(keys, segment_keys))
    keys = keys.take(candidate_idx)
    duplicate_keys = segment_keys[1:].compress(segment_keys[1:] == segment_keys[:-1])
    return candidate_idx.compress(
        _bitmap_isin(
            keys,
            np.append(keys.compress(~is_segment.take(candidate_idx)), duplicate_keys),
        )
    )


def _match_bucket(pages: tuple[int, ...], blocks: tuple[bytes, ...]) -> pa.RecordBatch:
    """Return rows for the entries in one bucket through which a segment matches another line."""
    entries = np.frombuffer(b"".join(blocks), np.uint64)
    candidate_idx = _shared_key_indices(entries)
    candidate_idx = candidate_idx[np.argsort(entries[candidate_idx])]
    subgroup_ids = _assign_subgroup_ids(entries[candidate_idx])
    non_singletons = np.flatnonzero(np.bincount(subgroup_ids)[subgroup_ids] > 1)
    candidate_idx = candidate_idx[non_singletons]
    subgroup_ids = subgroup_ids[non_singletons]
    order = np.argsort(subgroup_ids, kind="stable")
    candidate_idx = candidate_idx[order]
    starts = arrays.run_starts(subgroup_ids[order])

    block_idx = np.searchsorted(
        np.cumsum(list(map(len, blocks))), candidate_idx * entries.itemsize, "right"
    )
    low_bits = (entries[candidate_idx] % 2**_CONTINUATION_SHIFT).view(np.int64)
    line_id = np.array(pages)[block_idx] << _LINE_BITS | low_bits >> 1
    is_segment = low_bits & 1 == 1
    sizes = np.diff(starts, append=len(candidate_idx))
    min_line_id = np.minimum.reduceat(line_id, starts)
    # Near-duplicates match on most of their keys, so merge subgroups with the same minimum line id and a similar size.
    group_keys = arrays.row_hashes(min_line_id, np.frexp(sizes)[1] // 3).view(np.int64)
    rows = pa.record_batch(
        {
            "key": np.repeat(group_keys, sizes),
            "line_id": line_id,
            "is_segment": is_segment,
        }
    )
    has_match = (
        np.maximum.reduceat(line_id, starts) > min_line_id
    ) & np.logical_or.reduceat(is_segment, starts)
    return rows.filter(np.repeat(has_match, sizes))


def _match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        )
    )
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        _, pages, blocks = zip(*bucket_rows)
        yield _match_bucket(pages, blocks)


def find_segment_groups(
    segment_specs: DataFrame,
    total_chars: int,
    unpack: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Return candidate groups as rows of group ``key``, ``line_id`` and ``is_segment`` (false if the line only probes).

    Each row of ``segment_specs`` gives a ``line``, its number of ``segments`` and their ``width``. The line
    probes for the first ``probed`` segments of lines of the same ``kind``. Two such lines share a group if
    their edit distance is below both counts. ``total_chars`` is the approximate total length of all lines.
    If the rows are stored in another format, ``unpack`` converts them inside the tasks.
    """
    parallelism = segment_specs.sparkSession.sparkContext.defaultParallelism
    n_buckets = total_chars // BUCKET_CHARS + parallelism
    n_tasks = total_chars // (BUCKETS_PER_TASK * BUCKET_CHARS) + parallelism
    blocks = segment_specs.mapInArrow(
        lambda batches: _bucket_entries(unpack(batches), n_buckets),
        "bucket bigint, page bigint, entries binary",
    )
    partitioned = blocks.repartitionById(
        n_tasks, col("bucket").cast("int")
    ).sortWithinPartitions("bucket")
    matches = partitioned.mapInArrow(
        _match_partition, "key bigint, line_id bigint, is_segment boolean"
    )
    return matches.groupBy("key", "line_id").agg(
        F.max("is_segment").alias("is_segment")
    )

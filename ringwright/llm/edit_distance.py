"""Banded edit distance, vectorized over many pairs.

The diagonal algorithm handles any band width in one step per edit (Ukkonen, "Algorithms for approximate string
matching", 1985). Large batches of bands that fit a machine word use a far cheaper bit-parallel step per character
(Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ringwright.llm.arrays import (
    GOLDEN_RATIO_64,
    code_points,
    counts_to_offsets,
    ranges,
    slices,
)

_DIAGONALS_PER_BATCH = 2**16
_CHARS_PER_BATCH = 2**21
_MAX_WINDOW_SIZE = 1_024
# At or above this edit limit, computing the band costs more than counting a pair's 4-grams.
_WIDE_LIMIT = 256
_CHAR_BUCKETS = 32
_BIGRAM_BUCKETS = 256
_SENTINEL_CHAR = 2**32 - 1
_COUNT_BATCH_SIZE = 2**16
_WORD_BITS = 64
_MIN_WORDS = 128
_WORDS_PER_BATCH = 4_096
_COLUMNS_PER_BATCH = 64


def _qgram_lower_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return a lower bound on the edit distance: each edit removes at most four 4-grams and adds at most four."""
    hash_bits = (4 * len(left)).bit_length()

    def count_qgrams(chars: np.ndarray) -> np.ndarray:
        qgrams = sum(
            chars[i : len(chars) - 3 + i].astype(np.uint64) << 16 * i for i in range(4)
        )
        return np.bincount(
            (qgrams * GOLDEN_RATIO_64 >> 64 - hash_bits).view(np.int64),
            minlength=2**hash_bits,
        )

    return (
        int(np.abs(count_qgrams(left) - count_qgrams(right)).sum()) // 8
        if min(len(left), len(right)) > 3
        else 0
    )


def _histogram_distances(
    counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the L1 distance between each pair's histograms. Count overflow can only cause an underestimate."""
    return (
        np.abs(counts[left] - counts[right]).view(np.uint8).sum(axis=1, dtype=np.uint16)
    )


def _match_bitmasks(
    rows: np.ndarray, columns: np.ndarray, word_dtype: np.dtype
) -> np.ndarray:
    """Return a bitmask per position ``i`` and pair, with bit ``k`` set where ``rows[i + k] == columns[i]``."""
    matches = np.zeros((*columns.shape, word_dtype.itemsize), np.uint8)
    for byte in range((len(rows) - len(columns)) // 8):
        bits = np.zeros_like(columns)
        for shift in reversed(range(8 * byte, 8 * byte + 8)):
            bits += bits
            bits += (rows[shift : shift + len(columns)] == columns).view(np.uint8)
        matches[..., byte] = bits
    return matches.view(word_dtype)[..., 0]


class EditVerifier:
    """Checks which pairs of texts are within a Levenshtein distance limit.

    The limit is ``max_edits``, or one edit per ``chars_per_edit`` characters of the longer text if that is greater.
    """

    def __init__(
        self, texts: list[str], max_edits: int, chars_per_edit: int | None = None
    ):
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.limits = np.full(len(texts), max_edits)
        if chars_per_edit:
            self.limits = np.maximum(self.limits, self.lengths // chars_per_edit)

        # Non-ASCII characters are hashed to one byte. Collisions can reduce a distance but never increase it.
        self._texts, self._starts = texts, counts_to_offsets(self.lengths) + _WORD_BITS
        self._meanings = np.zeros((len(texts), 128), np.uint32)
        self._is_ambiguous = np.zeros(len(texts), bool)
        self._bytes = np.zeros(
            self._starts[-1] + _COLUMNS_PER_BATCH + _WORD_BITS, np.uint8
        )
        self._letter_counts = np.empty((len(texts), _CHAR_BUCKETS), np.int8)
        self._pair_counts = np.empty((len(texts), _BIGRAM_BUCKETS), np.int8)
        for batch in slices(self.lengths + _BIGRAM_BUCKETS, _COUNT_BATCH_SIZE):
            chars = self._byte_per_letter(batch)
            lengths = self.lengths[batch]
            self._bytes[self._starts[batch.start] : self._starts[batch.stop]] = chars
            next_chars = np.roll(chars, -1)
            next_chars[lengths.cumsum()[lengths > 0] - 1] = 0
            # A batch has few enough texts that every flattened histogram index fits in 16 bits.
            text_ids = np.repeat(np.arange(len(lengths), dtype=np.uint16), lengths)
            for counts, values in (self._letter_counts, chars), (
                self._pair_counts,
                chars * 37 + next_chars,
            ):
                size = counts[batch].size
                buckets = counts.shape[1]
                counts[batch] = np.bincount(
                    text_ids * buckets + (values & buckets - 1), minlength=size
                ).reshape(-1, buckets)

    def _byte_per_letter(self, batch: slice) -> np.ndarray:
        """Encode a batch as one byte per character, recording the code point of each non-ASCII byte per text."""
        points = code_points("".join(self._texts[batch]))
        chars = points.astype(np.uint8)
        non_ascii = np.flatnonzero(points > 127)
        text_ids = batch.start + np.searchsorted(
            self.lengths[batch].cumsum(), non_ascii, "right"
        )
        points = points[non_ascii]
        hashes = (points ^ points >> 7) & 127
        chars[non_ascii], self._meanings[text_ids, hashes] = hashes + 128, points
        self._is_ambiguous[text_ids[self._meanings[text_ids, hashes] != points]] = True
        return chars

    def _mix_up_letters(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs in which two different characters hash to the same byte."""
        left_points = self._meanings[left]
        right_points = self._meanings[right]
        collisions = (left_points != right_points) & (
            np.minimum(left_points, right_points) > 0
        )
        return (
            collisions.any(axis=1)
            | self._is_ambiguous[left]
            | self._is_ambiguous[right]
        )

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of texts, given by index, is within its edit limit."""
        limits = np.maximum(self.limits[left], self.limits[right])
        is_close = np.abs(self.lengths[left] - self.lengths[right]) <= limits
        # One edit changes at most two character counts and four bigram counts.
        for counts, max_delta in (self._letter_counts, 2), (self._pair_counts, 4):
            is_close[is_close] = (
                _histogram_distances(counts, left[is_close], right[is_close])
                <= max_delta * limits[is_close]
            )
        for pair in np.flatnonzero(is_close & (limits >= _WIDE_LIMIT)):
            texts = (
                self._bytes[self._starts[i] :][: self.lengths[i]]
                for i in (left[pair], right[pair])
            )
            is_close[pair] = _qgram_lower_bound(*texts) <= limits[pair]
        is_close[is_close] = (
            self.distances(left[is_close], right[is_close]) <= limits[is_close]
        )
        return is_close

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the edit distance of each pair, capped at its limit plus one."""
        swap = self.lengths[left] < self.lengths[right]
        longer = np.where(swap, right, left)
        shorter = np.where(swap, left, right)
        limits = self.limits[longer]
        distances = limits + 1
        is_pending = self.lengths[longer] - self.lengths[shorter] <= limits
        for half_words in range(2):
            narrow_pairs = np.flatnonzero(
                is_pending & (2 * limits // _WORD_BITS == half_words)
            )
            narrow_pairs = narrow_pairs[
                np.argsort(-limits[narrow_pairs], kind="stable")
            ]
            for start in range(0, len(narrow_pairs) - _MIN_WORDS + 1, _WORDS_PER_BATCH):
                pairs = narrow_pairs[start : start + _WORDS_PER_BATCH]
                distances[pairs], is_pending[pairs] = (
                    self._between_bytes(longer[pairs], shorter[pairs]),
                    False,
                )
                close_pairs = pairs[distances[pairs] <= limits[pairs]]
                is_pending[close_pairs] = self._mix_up_letters(
                    longer[close_pairs], shorter[close_pairs]
                )

        pairs = np.flatnonzero(is_pending)
        pairs = pairs[np.argsort(limits[pairs], kind="stable")]
        ids, local_ids = np.unique(
            np.stack([longer[pairs], shorter[pairs]]), return_inverse=True
        )
        fallback = _BoundedEditDistance(
            [self._texts[i] for i in ids.tolist()], self.lengths[ids], self.limits[ids]
        )
        for batch in slices(2 * limits[pairs] + 2, _DIAGONALS_PER_BATCH):
            distances[pairs[batch]] = fallback.distances(*local_ids[:, batch])
        return distances

    def _common_run(
        self,
        pos_a: np.ndarray,
        pos_b: np.ndarray,
        max_lengths: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Return the common prefix length at two offsets (suffix if ``direction`` is -1), up to ``max_lengths``."""
        run_lengths = np.zeros_like(max_lengths)
        active = np.flatnonzero(max_lengths)
        step = _WORD_BITS
        windows = sliding_window_view(self._bytes, step)
        while len(active):
            offsets = (
                run_lengths[active] if direction > 0 else -run_lengths[active] - step
            )
            matches = (
                windows[pos_a[active] + offsets] == windows[pos_b[active] + offsets]
            )[:, ::direction]
            first_mismatch = matches.argmin(axis=1)
            all_match = matches[:, 0] & (first_mismatch == 0)
            run_lengths[active] += first_mismatch + step * all_match
            active = active[all_match & (run_lengths[active] < max_lengths[active])]
        return np.minimum(run_lengths, max_lengths)

    def _between_bytes(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Slide a bit-parallel band along the shorter text, counting edits on the diagonal of the final DP cell.

        Each word has one bit per diagonal. ``vp`` and ``vn`` mark positive and negative vertical deltas.
        A pair's common prefix and suffix add no edits and are skipped.
        """
        limit = self.limits[longer]
        lengths = self.lengths[shorter]
        edits = self.lengths[longer] - lengths
        band_offset = (limit - edits) // 2
        prefix = self._common_run(
            self._starts[shorter], self._starts[longer], lengths, 1
        )
        lengths -= prefix + self._common_run(
            self._starts[shorter + 1], self._starts[longer + 1], lengths - prefix, -1
        )
        col_start = self._starts[shorter] + prefix
        row_start = self._starts[longer] + prefix - band_offset
        target_bit = 1 << (band_offset + edits).astype(np.uint64)
        vn = (1 << band_offset.astype(np.uint64)) - 1
        pairs = np.arange(len(longer))
        vp = ~vn
        step = _COLUMNS_PER_BATCH
        windows = sliding_window_view(self._bytes, step + _WORD_BITS)
        for pos in range(0, lengths.max(), step):
            bits = int(limit[pairs].max()) // 8 * 8 + 8
            dtype = np.min_scalar_type(2**bits - 1)
            vp, vn = vp.astype(dtype), vn.astype(dtype)
            rows = windows[row_start[pairs] + pos, : step + bits]
            columns = windows[col_start[pairs] + pos, :step]
            masks = _match_bitmasks(rows.T.copy(), columns.T.copy(), dtype)
            for d0 in masks:
                d0 |= ((d0 & vp) + vp) ^ vp | vn
                hp, d0_shifted = vn | ~(d0 | vp), d0 >> 1
                vp = d0 & vp | ~(d0_shifted | hp)
                vn = d0_shifted & hp
            in_bounds = np.arange(step, dtype=np.uint8)[:, None] < np.minimum(
                lengths[pairs] - pos, step
            ).astype(np.uint8)
            edits[pairs] += (
                ((masks & target_bit[pairs].astype(dtype) == 0) & in_bounds)
                .view(np.uint8)
                .sum(0, np.uint8)
            )
            active = (edits[pairs] <= limit[pairs]) & (lengths[pairs] > pos + step)
            if not active.any():
                break
            pairs = pairs[active]
            vp = vp[active]
            vn = vn[active]
        return np.minimum(edits, limit + 1)


class _BoundedEditDistance:
    """Computes bounded edit distances with Ukkonen's diagonal algorithm, for limits of any size."""

    def __init__(self, texts: list[str], lengths: np.ndarray, limits: np.ndarray):
        self.lengths, self.limits = lengths, limits
        # Pad each text so the band can extend past its end. The copies use distinct sentinels that match nothing.
        self._starts = counts_to_offsets(lengths + limits + 1)[:-1]
        padded = "".join(map(str.ljust, texts, (lengths + limits + 1).tolist()))
        self._letters = np.append(
            code_points(padded), np.full(_MAX_WINDOW_SIZE, _SENTINEL_CHAR, np.uint32)
        )
        self._letters[ranges(self._starts + lengths, limits + 1)] = _SENTINEL_CHAR
        self._others = np.minimum(self._letters, _SENTINEL_CHAR - 1)
        self._windows = [
            sliding_window_view(chars, _MAX_WINDOW_SIZE)
            for chars in (self._letters, self._others)
        ]

    def distances(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Compute edit distances by allowing one more edit per iteration until the final DP cell is reached.

        ``frontier`` has one row per diagonal, starting at ``min_diag``, and holds each pair's furthest position in
        the shorter text. Diagonals that cannot reach the final cell with the remaining edits are pruned.
        """
        limit, len_diff = (
            self.limits[longer],
            self.lengths[longer] - self.lengths[shorter],
        )
        end, offset = (
            self._starts[shorter] + self.lengths[shorter],
            self._starts[longer] - self._starts[shorter],
        )
        pairs, distances = np.arange(len(longer)), limit + 1
        frontier = self._starts[shorter][None]
        min_diag = 0
        edits = 0
        while True:
            longer_pos = (
                frontier
                + offset
                + np.arange(min_diag, min_diag + len(frontier))[:, None]
            )
            frontier = self._next_difference(
                frontier.ravel(), longer_pos.ravel()
            ).reshape(frontier.shape)
            active = limit > edits
            candidates = np.flatnonzero(len_diff <= edits)
            finished = candidates[
                frontier[len_diff[candidates] - min_diag, candidates] == end[candidates]
            ]
            distances[pairs[finished]], active[finished] = edits, False
            if not active.any():
                return distances
            if not active.all():
                pairs, limit, len_diff, end, offset = (
                    array[active] for array in (pairs, limit, len_diff, end, offset)
                )
                frontier = frontier[:, active]

            edits += 1
            next_frontier = np.zeros((len(frontier) + 2, len(pairs)), np.int64)
            next_frontier[2:] = frontier
            next_pos = np.minimum(frontier + 1, end)
            for rows in next_frontier[:-2], next_frontier[1:-1]:
                np.maximum(rows, next_pos, out=rows)
            first_diag = max(min_diag - 1, (len_diff - limit).min() + edits)
            last_diag = (len_diff + limit).max() - edits
            frontier = next_frontier[
                first_diag - min_diag + 1 : last_diag - min_diag + 2
            ]
            min_diag = first_diag

    def _next_difference(self, pos_a: np.ndarray, pos_b: np.ndarray) -> np.ndarray:
        """Advance ``pos_a`` in place to its first mismatch with the text at ``pos_b``. Most matches are very short."""
        active = np.flatnonzero(
            self._letters.take(pos_a) == self._others.take(pos_b, mode="clip")
        )
        offset = pos_b[active] - pos_a[active]
        for _ in range(2):
            pos_a[active] = pos = pos_a[active] + 1
            still_matching = np.flatnonzero(
                self._letters[pos] == self._others[pos + offset]
            )
            active = active[still_matching]
            offset = offset[still_matching]
        width = 8
        while len(active):
            pos = pos_a[active]
            width = min(
                4 * width, _MAX_WINDOW_SIZE, _CHARS_PER_BATCH // len(active) + 1
            )
            matches = (
                self._windows[0][pos, :width] == self._windows[1][pos + offset, :width]
            )
            first_mismatch = matches.argmin(axis=1)
            still_matching = matches[:, 0] & (first_mismatch == 0)
            pos_a[active] = pos + first_mismatch + width * still_matching
            active = active[still_matching]
            offset = offset[still_matching]
        return pos_a

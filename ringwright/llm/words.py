"""Word and shingle hashing. Texts are split on ASCII whitespace, and only ASCII letters are lowercased."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringwright.functions.batches import mix_hash64
from ringwright.llm.arrays import (
    GOLDEN_RATIO_64,
    get_bytes_and_offsets,
    counts_to_offsets,
    ranges,
    span_hashes,
)

MAX_HASH = 2**63 - 1


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text. Null texts have no words."""
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return span_hashes(data, starts, ends - starts + 1), np.diff(
        np.searchsorted(starts, offsets)
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes (0 to ``MAX_HASH``), and the count per text.

    A shingle is ``width`` consecutive words. A shorter text produces a single shingle of all its
    words, and a text without words produces none.
    """
    word_hashes, n_words = hash_words(texts)
    # Zero-pad after each text so that shingles do not cross text boundaries.
    starts = counts_to_offsets(n_words + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[ranges(starts[:-1], n_words)] = word_hashes
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + padded[shift : shift + len(rolling_hashes)]
        )

    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    hashes = (mix_hash64(rolling_hashes[ranges(starts[:-1], counts)]) >> 1).view(
        np.int64
    )
    offsets = counts_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    distinct_idx = np.flatnonzero(is_first_occurrence[:-1])
    return hashes[distinct_idx], np.diff(np.searchsorted(distinct_idx, offsets))

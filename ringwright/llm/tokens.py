"""Batch tokenization that encodes each distinct word only once."""

import json
import os
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ringwright.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    list_array,
    counts_to_offsets,
)

# A task clears its word cache once it exceeds this many entries.
MAX_CACHED_WORDS = 500_000
TOKENIZER_SLICE_BYTES = 4 * 1024**2

# Token ids are serialized as little-endian 32-bit integers.
ID_TYPE = np.dtype("<i4")

# In UTF-8, whitespace and control characters start with one of these bytes.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_WORDS_PER_CALL = 128


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return Path(folder, filename)


class WordCache:
    """Encodes texts from cached per-word token ids. Only valid for tokenizers that never merge across words."""

    def __init__(self, encode_words: Callable[[list[bytes]], list[bytes]]):
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of the texts delimited by ``offsets``, given a per-byte mask of word starts."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()

        if len(self._known) > MAX_CACHED_WORDS:
            self._known.clear()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded_words = list(map(self._known.get, distinct_words))
        cache_misses = [i for i, ids in enumerate(encoded_words) if ids is None]
        for i, ids in zip(
            cache_misses,
            self._encode_words([distinct_words[i] for i in cache_misses]),
            strict=True,
        ):
            encoded_words[i] = self._known[distinct_words[i]] = ids

        ids, ends = get_bytes_and_offsets(
            pa.array(encoded_words, pa.large_binary()).take(words.indices)
        )
        return list_array(
            ids.view(ID_TYPE),
            np.diff(ends[np.searchsorted(boundaries, offsets)]) // ID_TYPE.itemsize,
        )


def read_byte_pair_tokenizer(path: Path | str) -> str:
    """Read a ``tokenizers`` JSON file, validating that it is byte-level BPE with no normalizer or prefix space."""
    config_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(config_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if not is_byte_level or pre_tokenizer["add_prefix_space"] or config["normalizer"]:
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
    return config_json


class BytePairEncoder:
    """Produces the same token ids as the ``tokenizers`` library, several times faster on natural-language text.

    With ``plain_text``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, description: str, plain_text: bool = False):
        self._tokenizer = Tokenizer.from_str(description)
        self._tokenizer.encode_special_tokens = plain_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_words)

        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._bytes_of_id = np.zeros(self.n_ids, np.int64)
        self._bytes_of_id[list(vocabulary.values())] = list(map(len, vocabulary))
        # The tokenizer always splits before a space, unless whitespace or a special token follows it.
        self._may_lead = np.ones(256, bool)
        self._may_lead[_WHITESPACE_LEAD_BYTES] = False
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            token_bytes = token.content.encode()
            self._bytes_of_id[token_id], self._may_lead[token_bytes[0]] = (
                len(token_bytes),
                False,
            )

    def _begins_word(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_word_start = data == 0x20
        is_word_start[:-1] &= self._may_lead.take(data[1:])
        is_word_start[offsets[offsets > 0] - 1] = False
        return is_word_start

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in concatenated chunks, then split the ids per word using each token's byte length."""
        text = b"".join(words)
        offsets = counts_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        is_chunk_start = ~self._begins_word(np.frombuffer(text, np.uint8), offsets)[
            offsets[:-1]
        ]
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = (
            text[start:stop].decode()
            for start, stop in pairwise([*offsets[:-1][is_chunk_start], len(text)])
        )
        # encode_batch_fast skips character offsets, and with a single text it only uses the task's own core.
        encodings = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0]
            for chunk in chunks
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        ends = (
            np.searchsorted(counts_to_offsets(self._bytes_of_id[ids]), offsets)
            * ID_TYPE.itemsize
        )
        return binary_array(ids, ends).to_numpy(zero_copy_only=False).tolist()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens. A null text gives an empty list."""
        data, offsets = get_bytes_and_offsets(texts)
        return self._cache.encode(data, offsets, self._begins_word(data, offsets))

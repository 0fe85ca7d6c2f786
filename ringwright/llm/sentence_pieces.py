"""Encode and decode text with a SentencePiece BPE model, using dynamic programming over prefixes.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible, that is,
running BPE on just their text reproduces the pair (Berglund and van der Merwe, "Formalizing
BPE tokenization", 2023). Each prefix therefore has one possible last token: the piece that ends
there and is compatible with the preceding token. An Aho-Corasick automaton finds the pieces ending
at each position, and the ids are recovered by backtracking through the prefix table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, pairwise
from math import inf
from pathlib import Path
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ringwright.llm import arrays
from ringwright.llm.tokens import TOKENIZER_SLICE_BYTES, WordCache

MAX_CACHED_PAIRS = 2**18
_IDS_PER_BATCH = 2**20

# The SentencePiece space marker, and the decoded text of the unknown piece.
_SPACE_MARK = "\u2581"
_UNKNOWN_TEXT = " \u2047 "

# Maps each of Python's surrogate escapes for undecodable bytes to the Unicode replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def _decode_utf8(runs: pa.BinaryArray) -> pa.StringArray:
    try:
        return runs.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            run.decode(errors="surrogateescape").translate(_INVALID_BYTE_REPLACEMENTS)
            for run in runs.to_pylist()
        )


class _PrefixTableEncoder:
    def __init__(self, model: "PieceModel"):
        self._ids = model.ids
        self._scores = model.scores
        self._byte_ids = model.byte_ids
        self._letters = {piece for piece in self._ids if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._compatible = lru_cache(MAX_CACHED_PAIRS)(self._merge_back)
        self._cache = WordCache(
            lambda words: [self._encode_word(word.decode()) for word in words]
        )

    def _merge_back(self, left: str, right: str) -> bool:
        """Check whether BPE merges (highest score first, then leftmost) rebuild both pieces from their characters."""
        symbols = [*left, *right]
        boundary = len(left)
        get_score = self._scores.get
        scores = [
            get_score(first + second, -inf) for first, second in pairwise(symbols)
        ]
        while scores and (best_score := max(scores)) > -inf:
            idx = scores.index(best_score)
            if idx + 1 == boundary:
                return False
            boundary -= idx < boundary
            symbols[idx] += symbols.pop(idx + 1)
            del scores[idx]
            if idx:
                scores[idx - 1] = get_score(symbols[idx - 1] + symbols[idx], -inf)
            if idx < len(scores):
                scores[idx] = get_score(symbols[idx] + symbols[idx + 1], -inf)
        return symbols[boundary:] == [right]

    def _encode_known(self, chars: str) -> list[int]:
        last_piece, is_compatible = [""], self._compatible
        for end, piece in self._automaton.iter(chars):
            if len(last_piece) == end + 1 and is_compatible(
                last_piece[-len(piece)], piece
            ):
                last_piece.append(piece)
        ids, end = [], len(chars)
        while end:
            ids.append(self._ids[last_piece[end]])
            end -= len(last_piece[end])
        return ids[::-1]

    def _encode_word(self, word: str) -> bytes:
        if self._letters.issuperset(word):
            ids = self._encode_known(word)
        else:
            ids = []
            for is_known, chars in groupby(word, self._letters.__contains__):
                run = "".join(chars)
                ids += (
                    self._encode_known(run)
                    if is_known
                    else [self._byte_ids[byte] for byte in run.encode()]
                )
        return pack(f"<{len(ids)}i", *ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = arrays.get_bytes_and_offsets(
            pc.replace_substring(texts, _SPACE_MARK, " ")
        )
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], 0x20)
        offsets = offsets + arrays.counts_to_offsets(is_nonempty)
        is_word_start = data == 0x20
        is_word_start[1:] &= data[:-1] != 0x20
        return self._cache.encode(data, offsets, is_word_start)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with plain spaces in its pieces. ``surfaces`` holds the decoded bytes of each id."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown_id: int
    surfaces: list[bytes]

    def encode(self, text: Column | str) -> Column:
        """Encode a whole text as the sentencepiece library does, without BOS or EOS ids. Null yields no ids."""
        return arrays.map_texts(
            text,
            lambda: _PrefixTableEncoder(self).encode,
            "array<int>",
            TOKENIZER_SLICE_BYTES,
        )

    def _decode_lists(self, surfaces: pa.Array, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        data, token_offsets = arrays.get_bytes_and_offsets(surfaces.take(ids))
        offsets = token_offsets[arrays.counts_to_offsets(counts)]
        # Strip the leading space added by encoding, unless it comes from a byte piece or the unknown piece.
        starts = offsets[:-1][np.diff(offsets) > 0]
        first_ids = ids.take(
            np.searchsorted(token_offsets, starts, "right") - 1
        ).to_numpy()
        prefix_spaces = starts[
            (data[starts] == 0x20)
            & ~np.isin(first_ids, [self.byte_ids[0x20], self.unknown_id])
        ]
        # Split at control ids, which have no bytes, so the bytes on either side cannot form one character.
        boundaries = np.union1d(
            offsets, token_offsets[:-1][np.diff(token_offsets) == 0]
        )
        runs = _decode_utf8(
            arrays.binary_array(
                np.delete(data, prefix_spaces),
                boundaries - np.searchsorted(prefix_spaces, boundaries),
            )
        )
        return pc.binary_join(
            arrays.list_array(runs, np.diff(np.searchsorted(boundaries, offsets))), ""
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of ids as the sentencepiece library does. Null arrays and null ids decode to empty text."""

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            surfaces = pa.array(self.surfaces, pa.large_binary())
            for id_lists in batches:
                for row_slice in arrays.slices(
                    id_lists.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
                ):
                    yield self._decode_lists(surfaces, id_lists[row_slice])

        return arrow_udf(decode_batches, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return the encoded ``ids`` and their ``decoded`` text, using one Python worker per task instead of two."""

        def make_round_trip_fn() -> arrays.ArrayFunction:
            encoder = _PrefixTableEncoder(self)
            surfaces = pa.array(self.surfaces, pa.large_binary())

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = encoder.encode(texts)
                return pa.StructArray.from_arrays(
                    [ids, self._decode_lists(surfaces, ids)], ["ids", "decoded"]
                )

            return encode_and_decode

        return arrays.map_texts(
            text,
            make_round_trip_fn,
            "ids array<int>, decoded string",
            TOKENIZER_SLICE_BYTES,
        )


def read_piece_model(path: Path | str) -> PieceModel:
    """Read a SentencePiece model. The vocabulary is serialized with the tasks, so only the driver needs the file.

    The model must merge only within words, use byte fallback, and apply no normalization beyond a
    leading space. Other models are detected by a test encoding against the library and raise ``ValueError``.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    model = PieceModel({}, {}, byte_ids, processor.unk_id(), [])
    for piece_id in range(processor.vocab_size()):
        piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
        if processor.is_byte(piece_id):
            model.surfaces.append(bytes([byte_ids.index(piece_id)]))
        elif processor.is_unknown(piece_id) or processor.is_control(piece_id):
            model.surfaces.append(
                _UNKNOWN_TEXT.encode() if processor.is_unknown(piece_id) else b""
            )
        else:
            model.surfaces.append(piece.encode())
            model.ids[piece], model.scores[piece] = piece_id, processor.get_score(
                piece_id
            )

    sample_text = "  \uff21\t\U0010fffd " + "".join(list(model.ids)[::37])
    spans_words = any(" " in piece.lstrip(" ") for piece in model.ids)
    if spans_words or _PrefixTableEncoder(model).encode(pa.array([sample_text]))[
        0
    ].as_py() != processor.encode(sample_text):
        raise ValueError(
            f"{path} is no merge-type model with byte fallback that leaves its input as it is"
        )
    return model

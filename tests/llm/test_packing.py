import random
import zlib
from collections import defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ringwright.llm import tokens
from ringwright.llm.bins import best_fit_decreasing, lower_bound
from ringwright.llm.jobs import BYTE_PAIR_TOKENIZER, packing_plan
from ringwright.llm.packing import (
    pack_pieces,
    build_packed_sequences,
    tokenize_and_split,
)
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_table_rows


@pytest.fixture(scope="module")
def path():
    return tokens.resolve_tokenizer_path(BYTE_PAIR_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


def optimal_bin_count(lengths: list[int], capacity: int, loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    choices = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate([*loads, 0])
    ]
    return min(
        optimal_bin_count(rest, capacity, choice)
        for choice in choices
        if max(choice) <= capacity
    )


def expected_pieces(tokenizer, rows, capacity: int):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, stop in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(stop - capacity, 0)
            yield doc_id, piece_index, start, stop - start, ids[start:stop].tobytes()


def count_sequences(packed_rows, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 20), max_size=7), st.integers(20, 23))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    sizes = np.array(lengths, np.int64)
    bin_ids, offsets = best_fit_decreasing(sizes, capacity)
    assert (offsets + sizes <= capacity).all()
    assert (
        lower_bound(sizes, capacity)
        <= optimal_bin_count(lengths, capacity)
        <= len(set(bin_ids))
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert lower_bound(np.full(30, 34), 100) == 15
    assert lower_bound(np.array([70] * 10 + [31] * 9), 100) == 13


@pytest.mark.parametrize("plain_text", [False, True])
def test_per_word_encoding_matches_reference_tokenizer(path, plain_text, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", 2_000)
    rng = random.Random(11)
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = plain_text
    parts = [
        " ",
        " ",
        " ",
        "\n",
        "\xa0",
        "\u2003",
        "a",
        "é",
        "語",
        "'s",
        "'",
        "1",
        "!",
        "<|endoftext|>",
        "\x1c",
    ]
    encoder = tokens.BytePairEncoder(tokens.read_byte_pair_tokenizer(path), plain_text)
    for _ in range(4):
        texts = EDGE_CASE_TEXTS + [
            "".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(1_500)
        ]
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_documents_round_trip_through_packing(spark, path, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(random.Random(12), 20_000)),
        (3, "\n\n"),
        (99, "a" + " a" * 126),
    ]
    pieces = tokenize_and_split(
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)),
        path,
        capacity=64,
    )
    packed = pack_pieces(
        with_conflicting_columns(pieces).selectExpr("*", "'old' AS offset"), capacity=64
    )
    assert to_multiset(packed.select(*pieces.columns)) == to_multiset(
        expected_pieces(library, rows, 64)
    )
    sequences = {
        row.sequence_id: row.ids for row in build_packed_sequences(packed).collect()
    }
    packed = packed.collect()
    assert (
        count_sequences(packed, 64) == len(sequences)
        and packed[0]["item"] in CONFLICTING_COLUMNS
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed
    )


def test_cross_partition_exchanges_reduce_sequence_count(spark):
    rng = random.Random(13)
    pieces = spark.createDataFrame(
        [(rng.randrange(150, 520),) for _ in range(3_000)] + [(None,)], "length int"
    )
    baseline, exchanged = (
        pack_pieces(pieces, 1_000, 100, exchanges).collect() for exchanges in (0, 3)
    )
    assert len(baseline) == len(exchanged) == 3_001
    assert count_sequences(exchanged, 1_000) < count_sequences(baseline, 1_000)
    assert (
        0
        < sum(row.certified for row in baseline)
        < sum(row.certified for row in exchanged)
    )


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(Exception, match="not from 0 to 10"):
        pack_pieces(spark.createDataFrame([(11,)], "length int"), capacity=10)


def test_empty_table(spark, path):
    assert (
        pack_pieces(
            tokenize_and_split(spark.createDataFrame([], DOCUMENTS_SCHEMA), path)
        ).collect()
        == []
    )


def test_job_packs_sample_documents_near_optimally(spark, given_data, library):
    plan = packing_plan(spark, given_data).collect()
    expected = expected_pieces(
        library, read_table_rows(given_data, "documents", "doc_id", "text"), 2048
    )
    assert to_multiset([row[:5] for row in plan]) == to_multiset(
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected]
    )
    assert count_sequences(plan, 2048) <= ceil(
        1.01 * lower_bound(np.array([row.length for row in plan]), 2048)
    )

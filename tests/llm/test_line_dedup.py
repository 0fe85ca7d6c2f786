import random
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from ringwright.llm import line_dedup, line_pages, segments, tiles
from ringwright.llm.edit_distance import EditVerifier
from ringwright.llm.jobs import deduplicate_lines
from ringwright.llm.line_dedup import dedup_lines, drop_duplicate_lines
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
)
from tests.support import read_table_rows


@cache
def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, left_char in enumerate(first, 1):
        diagonal, row[0] = row[0], i
        for j, right_char in enumerate(second, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (left_char != right_char)
            )
    return row[-1]


def brute_force(rows, max_edits: int, min_chars: int) -> dict:
    def is_duplicate(line: str, other: str) -> bool:
        comparable = (
            min(len(line), len(other)) >= min_chars
            and abs(len(line) - len(other)) <= max_edits
        )
        return line == other or comparable and edit_distance(line, other) <= max_edits

    seen_lines, texts = set(), {}
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in (text or "").split("\n"):
            if not line.strip(" \t\r\x0b\x0c"):
                retained_lines.append(line)
                continue
            if not any(is_duplicate(line, other) for other in seen_lines):
                retained_lines.append(line)
            seen_lines.add(line)
        texts[doc_id] = None if text is None else "\n".join(retained_lines)
    return texts


def apply_random_edits(rng: random.Random, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.choice(
            [0, len(line), rng.randrange(len(line)), rng.randrange(len(line))]
        )
        line = (
            line[:pos]
            + rng.choice(["", "x", "é", "語"])
            + line[pos + rng.randrange(2) :]
        )
    return line


def make_edited_corpus(seed: int, max_edits: int) -> list[tuple]:
    rng = random.Random(seed)
    lines = [random_text(rng, 40)[:length] for length in range(10, 72, 2)]
    docs = (rng.choices(lines, k=6) for _ in range(60))
    texts = [
        "\n".join(
            apply_random_edits(rng, line, rng.randrange(max_edits + 3)) for line in doc
        )
        for doc in docs
    ]
    return list(enumerate(texts + EDGE_CASE_TEXTS + EDGE_CASE_TEXTS))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab語", max_size=12), min_size=1, max_size=6),
    st.sampled_from([0, 1, 2, 3, 5, 31]),
)
def test_banded_edit_distance_matches_reference(texts, limit):
    first, second = np.indices((len(texts), len(texts))).reshape(2, -1)
    expected = np.array(
        [edit_distance(texts[a], texts[b]) for a, b in zip(first, second)]
    )
    verifier = EditVerifier(texts, limit)
    assert (
        verifier.distances(first, second).tolist()
        == np.minimum(expected, limit + 1).tolist()
    )
    assert verifier.are_close(first, second).tolist() == (expected <= limit).tolist()


def test_verifier_handles_multi_million_character_lines():
    line = random_text(random.Random(0), 500_000)
    verifier = EditVerifier(
        [line, f"X{line[:900_000]}{line[900_001:]}Y", f"XX{line}YY"], 3
    )
    assert verifier.distances(np.array([0, 0]), np.array([1, 2])).tolist() == [3, 4]


@pytest.mark.parametrize(("max_edits", "min_chars"), [(3, 32), (4, 5), (0, 1)])
def test_matches_brute_force(spark, max_edits, min_chars):
    rows = make_edited_corpus(max_edits, max_edits)
    result = dedup_lines(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), max_edits, min_chars
    )
    assert dict(result.select("doc_id", "text").collect()) == brute_force(
        rows, max_edits, min_chars
    )


def reference_edit_distance(first: str, second: str) -> int:
    right_chars = np.array(list(second))
    columns = np.arange(len(second) + 1)
    row = columns
    for i, left_char in enumerate(first, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (right_chars != left_char))
        )
        row = np.minimum.accumulate(row - columns) + columns
    return int(row[-1])


def test_multiword_bands_match_reference():
    rng = random.Random(3)
    for _ in range(40):
        line = random_text(rng, rng.randrange(30, 300))
        texts = [line, apply_random_edits(rng, line, rng.randrange(20, 150))]
        distance = reference_edit_distance(*texts)
        actual = [
            EditVerifier(texts, distance - delta).are_close(
                np.array([0]), np.array([1])
            )[0]
            for delta in (0, 1)
        ]
        assert actual == [True, False]


@pytest.mark.parametrize("limit", [1, 7, 8, 15, 16, 31, 32, 63, 64])
def test_batched_distances_match_reference(limit):
    rng = random.Random(limit)
    lines = [
        random_text(rng, 80)[: rng.randrange(2 * limit + 4, 2 * limit + 140)]
        for _ in range(200)
    ]
    edited_lines = [
        apply_random_edits(rng, line, rng.randrange(2 * limit + 3)) for line in lines
    ]
    actual = EditVerifier(lines + edited_lines, limit).distances(
        *np.arange(400).reshape(2, -1)
    )
    assert actual.tolist() == [
        min(reference_edit_distance(*pair), limit + 1)
        for pair in zip(lines, edited_lines)
    ]


def test_verifier_distinguishes_non_ascii_characters():
    texts = [f"word {chr(code_point) * 4} word" for code_point in range(0x4E00, 0x4F20)]
    first, second = np.indices((len(texts), len(texts))).reshape(2, -1)
    assert (
        EditVerifier(texts, 3).are_close(first, second).tolist()
        == (first == second).tolist()
    )


def test_edit_threshold_scales_with_line_length(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CHARS_PER_TURN", 150_000)
    rng, pairs = random.Random(4), []
    words = random_text(rng, 120).split()
    pairs.append(
        (
            " ".join(words),
            " ".join("other" if i % 30 == 9 else word for i, word in enumerate(words)),
            True,
        )
    )
    for length in [*range(60, 260, 3), 380, 399, 400, 640, 1_500, 9_000]:
        for excess_edits in (0, 1):
            # Evenly spaced edits leave the fewest segments intact, and deletions shift them the most.
            line, num_edits = (
                random_text(rng, length)[:length],
                length // 20 + excess_edits,
            )
            positions, replacement = {
                length * i // num_edits + 7 for i in range(num_edits)
            }, rng.choice(["", "#"])
            edited = "".join(
                replacement if i in positions else char for i, char in enumerate(line)
            )
            pairs.append((*rng.sample([line, edited], 2), not excess_edits))
    for length in range(70, 900, 7):
        line = random_text(rng, length)[:length]
        edited = apply_random_edits(rng, line, length // 15)
        pairs.append(
            (
                line,
                edited,
                reference_edit_distance(line, edited) <= max(length, len(edited)) // 20,
            )
        )
    rows = list(enumerate(line for *lines, _ in pairs for line in lines))
    changed = (
        dedup_lines(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
        .filter("size(removed_lines) > 0")
        .collect()
    )
    assert {row.doc_id for row in changed} == {
        2 * i + 1 for i, (*_, is_duplicate) in enumerate(pairs) if is_duplicate
    }


def test_tiling_skewed_segments_preserves_all_matches(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_STRIP_ROWS", 7)
    rng = random.Random(1)
    line = random_text(rng, 30)[:47]
    rows = [
        (
            doc_id,
            f"{apply_random_edits(rng, line, rng.randrange(2, 6))}\nthe same in all",
        )
        for doc_id in range(90)
    ]
    result = dedup_lines(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    assert dict(result.select("doc_id", "text").collect()) == brute_force(rows, 3, 32)


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    rng, pair_counts = random.Random(19), []

    def spy_in_tiles(*args):
        tiled = tiles.in_tiles(*args)
        pair_counts.append(
            tiled.groupBy("key", "tile")
            .count()
            .selectExpr("sum(count * count)")
            .first()[0]
        )
        return tiled

    monkeypatch.setattr(line_dedup, "in_tiles", spy_in_tiles)
    lines = [
        f"This page was last changed by our reader {random_text(rng, 30)[:60]}"
        for _ in range(20_000)
    ]
    result = dedup_lines(
        spark.createDataFrame(
            list(enumerate([*lines, lines[5][:-2] + "!"])), DOCUMENTS_SCHEMA
        )
    )
    assert [
        row.doc_id for row in result.filter("size(removed_lines) > 0").collect()
    ] == [len(lines)]
    assert pair_counts[0] < len(lines) ** 2 / 100


@pytest.fixture
def tiled_chars(monkeypatch):
    """Record the number of characters shuffled into tiles in each pass."""
    chars_per_pass = []

    def spy_in_tiles(*args):
        tiled = tiles.in_tiles(*args)
        chars_per_pass.append(tiled.selectExpr("nvl(sum(length(line)), 0)").first()[0])
        return tiled

    monkeypatch.setattr(line_dedup, "in_tiles", spy_in_tiles)
    return chars_per_pass


def test_lines_sharing_only_common_phrases_are_pruned_before_tiling(spark, tiled_chars):
    rng = random.Random(5)
    phrases = [random_text(rng, 12)[:19] for _ in range(2_000)]
    lines = ["".join(rng.choices(phrases, k=30)) for _ in range(1_000)]
    result = dedup_lines(
        spark.createDataFrame(
            list(enumerate([*lines, apply_random_edits(rng, lines[5], 25)])),
            DOCUMENTS_SCHEMA,
        )
    )
    assert [
        row.doc_id for row in result.filter("size(removed_lines) > 0").collect()
    ] == [len(lines)]
    assert sum(tiled_chars) < sum(map(len, lines))


def test_many_tiles_are_compared_in_multiple_passes(spark, tiled_chars, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_STRIP_ROWS", 20)
    monkeypatch.setattr(line_dedup, "CHARS_PER_TURN", 8_000)
    rng = random.Random(6)
    line = random_text(rng, 30)[:47]
    rows = [
        (doc_id, apply_random_edits(rng, line, rng.randrange(2, 6)))
        for doc_id in range(60)
    ]
    result = dedup_lines(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    assert dict(result.select("doc_id", "text").collect()) == brute_force(rows, 3, 32)
    assert max(tiled_chars) < sum(tiled_chars)


def test_near_duplicate_cluster_is_not_replicated_across_many_tiles(spark, tiled_chars):
    rng = random.Random(7)
    base_line = random_text(rng, 200)[:600]
    lines = [
        apply_random_edits(rng, base_line, rng.randrange(10, 40)) for _ in range(30)
    ]
    result = dedup_lines(
        spark.createDataFrame(list(enumerate(lines)), DOCUMENTS_SCHEMA)
    )
    expected = {
        i
        for i, line in enumerate(lines)
        if any(
            reference_edit_distance(line, other) <= max(len(line), len(other)) // 20
            for other in lines[:i]
        )
    }
    assert (
        expected
        and {row.doc_id for row in result.filter("size(removed_lines) > 0").collect()}
        == expected
    )
    assert sum(tiled_chars) < 2 * sum(map(len, lines))


def test_probe_shuffle_size_is_bounded_for_long_lines(spark):
    line = random_text(random.Random(8), 3_000)
    lines = spark.createDataFrame(
        [(0, line, len(line))], "line_id bigint, line string, length int"
    )
    cuts = line_dedup._SegmentJoin(3, 32, 20).cuts(lines).toArrow()
    assert sum(
        batch["entries"].nbytes
        for batch in segments._bucket_entries(cuts.to_batches(), 4)
    ) < 3 * len(line)


def test_intermediate_tables_do_not_store_a_row_per_line(spark, monkeypatch):
    rng = random.Random(9)
    original_write = DataFrameWriter.parquet
    row_counts = []

    def spy_write(writer, path, **options):
        original_write(writer, path, **options)
        row_counts.append(ds.dataset(path).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    lines = [random_text(rng, 30) for _ in range(6_000)]
    lines[-130], lines[-1] = lines[0], apply_random_edits(rng, lines[1], 3)
    rows = [
        (start, "\n".join(lines[start : start + 200]))
        for start in range(0, len(lines), 200)
    ]
    changed = (
        dedup_lines(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
        .filter("size(removed_lines) > 0")
        .collect()
    )
    assert [(row.doc_id, row.removed_lines) for row in changed] == [(5_800, [70, 199])]
    assert max(row_counts) < len(lines) / 10


def test_intermediate_tables_list_only_documents_with_removed_lines(spark, monkeypatch):
    rng = random.Random(10)
    original_write = DataFrameWriter.parquet
    row_counts = []

    def spy_write(writer, path, **options):
        original_write(writer, path, **options)
        row_counts.append(ds.dataset(path).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    texts = [random_text(rng, 30) for _ in range(2_000)]
    texts += [
        "\n".join(["again"] * 200),
        f"{texts[0]}\n\n{apply_random_edits(rng, texts[1], 3)}\nits own",
    ]
    result = (
        dedup_lines(spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    changed = [("again", list(range(1, 200))), ("\nits own", [0, 2])]
    assert [(row.text, row.removed_lines) for row in result] == [
        (text, []) for text in texts[:-2]
    ] + changed
    assert max(row_counts) < len(texts) / 10


def test_small_tile_batches_are_coalesced_for_verification(monkeypatch):
    rng, batch_sizes = random.Random(11), []

    def spy_verifier(texts, *limits):
        batch_sizes.append(len(texts))
        return EditVerifier(texts, *limits)

    monkeypatch.setattr(line_dedup, "EditVerifier", spy_verifier)
    lines = [
        variant
        for line in (random_text(rng, 30) for _ in range(50))
        for variant in (line, f"{line}!")
    ]
    columns = dict.fromkeys(["text_hash", "line_no", "tile", "side"], [0] * 100) | {
        "is_segment": [True] * 100
    }
    table = pa.table(
        columns
        | {
            "place": range(100),
            "line_id": range(100),
            "key": np.arange(100) // 2,
            "line": lines,
        }
    )

    def find_duplicates() -> list[int]:
        batches = line_dedup._SegmentJoin(3, 32, 20).near_repeats(table.to_batches(7))
        return pa.Table.from_batches(batches)["place"].to_pylist()

    assert find_duplicates() == list(range(1, 100, 2)) and batch_sizes == [100]
    monkeypatch.setattr(line_dedup, "BYTES_AT_ONCE", 1)
    assert find_duplicates() == list(range(1, 100, 2)) and batch_sizes[1:] == [2] * 50


def test_hash_collisions_are_not_treated_as_duplicates():
    lines = pa.array(["a", "b", "a", "b", "c"])
    positions = np.array([[5, 0], [1, 0], [2, 0], [1, 0], [9, 0]])
    first_occurrences, duplicates = line_pages._find_first_and_duplicates(
        lines, np.zeros(5, np.uint64), positions
    )
    assert (first_occurrences.tolist(), duplicates.tolist()) == ([1, 2, 4], [0])


def test_finds_duplicates_across_pages_and_buckets(spark, monkeypatch):
    monkeypatch.setattr("ringwright.llm.line_pages.PAGE_BYTES", 200)
    monkeypatch.setattr("ringwright.llm.line_pages.BUCKET_BYTES", 5_000)
    monkeypatch.setattr(line_dedup, "CHARS_PER_TURN", 8_000)
    rows = make_edited_corpus(3, 3)
    result = dedup_lines(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    assert dict(result.select("doc_id", "text").collect()) == brute_force(rows, 3, 32)


def test_edge_case_rows(spark):
    long_line = random_text(random.Random(2), 6_000)
    rows = [
        (None, "shared\nonly here", 1),
        (1, f"shared\n\n{long_line}", 2),
        (2, f"X{long_line[1:-1]}\n \nend", 3),
    ]
    rows += [
        (3, "twice\ntwice", 4),
        (3, "twice\ntwice", 4),
        (4, None, None),
        (5, "shared", 6),
    ]
    documents = with_conflicting_columns(
        spark.createDataFrame(rows, f"{DOCUMENTS_SCHEMA}, n_chars bigint")
    )
    result = dedup_lines(documents)
    assert result.columns == [*documents.columns, "removed_lines"]
    result = result.orderBy("doc_id").collect()
    assert all(list(row[3:-1]) == CONFLICTING_COLUMNS for row in result)
    assert [(*row[:3], row.removed_lines) for row in result] == [
        (None, "only here", 9, [0]),
        (1, f"shared\n\n{long_line}", 2, []),
        (2, " \nend", 5, [0]),
        *[(3, "twice", 5, [1])] * 2,
        (4, None, None, []),
        (5, "", 0, [0]),
    ]
    deduplicated = drop_duplicate_lines(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert [row.doc_id for row in deduplicated.orderBy("doc_id").collect()] == [
        None,
        1,
        2,
        3,
        3,
        4,
    ]


def test_empty_table(spark):
    assert dedup_lines(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect() == []


def test_job_removes_duplicate_lines_from_sample_documents(spark, given_data):
    result = deduplicate_lines(spark, given_data).collect()
    input_texts = dict(read_table_rows(given_data, "documents", "doc_id", "text"))
    retained_lines = [
        line for row in result for line in row.text.split("\n") if line.strip()
    ]
    assert len(result) == len(input_texts) and len(retained_lines) == len(
        set(retained_lines)
    )
    for row in result:
        expected = [
            line
            for i, line in enumerate(input_texts[row.doc_id].split("\n"))
            if i not in row.removed_lines
        ]
        assert row.text == "\n".join(expected)

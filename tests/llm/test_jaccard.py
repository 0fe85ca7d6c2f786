import random
from itertools import combinations

import pytest

from ringwright.llm import tiles
from ringwright.llm.jaccard import drop_near_duplicates, similar_groups
from ringwright.llm.jobs import near_duplicate_groups
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    shingles_of,
    random_words,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_table_rows


def brute_force(rows, threshold_percent: int = 80, width: int = 5) -> list[tuple]:
    shingle_sets = [shingles_of(text, width) for _, text in rows]
    component_ids, degrees = [doc_id for doc_id, _ in rows], [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        if shingle_sets[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= threshold_percent * len(shingle_sets[i] | shingle_sets[j]):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            min_id, max_id = sorted([component_ids[i], component_ids[j]])
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (row[0], len(shingle_sets[i]), component_ids[i], degrees[i])
        for i, row in enumerate(rows)
    ]


def make_near_duplicate_chains(seed: int) -> list[tuple]:
    """Generate chains of texts through successive small edits, so that many pairs are near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for length in (6, 9, 14, 30, 60, 66, 130, 260):
        words = random_words(rng, length)
        for _ in range(18):
            position = rng.choice([0, len(words), rng.randrange(len(words))])
            words = (
                words[:position]
                + random_words(rng, rng.randrange(3))
                + words[position + rng.randrange(2) :]
            )
            texts.append(" ".join(words))
    texts += EDGE_CASE_TEXTS + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (50, 2)])
def test_matches_brute_force(spark, percent, width):
    rows = make_near_duplicate_chains(percent)
    result_df = similar_groups(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), percent / 100, width
    )
    assert to_multiset(result_df) == to_multiset(brute_force(rows, percent, width))


def test_tiling_large_near_duplicate_group_counts_each_edge_once(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(tiles, "MAX_STRIP_ROWS", 9)
    rng = random.Random(3)
    words = random_words(rng, 80)
    edit_positions = rng.choices(range(80), k=100)
    texts = [
        " ".join([*words[:i], f"new{rng.randrange(2)}", *words[i + 1 :]])
        for i in edit_positions
    ]
    # These texts have 8, 10 and 13 shingles; the Jaccard similarity of the first two equals the threshold.
    texts += [" ".join(f"w{i}" for i in range(n_words)) for n_words in (12, 14, 17)] + [
        texts[0]
    ] * 50
    rows = list(enumerate(texts))
    assert to_multiset(
        similar_groups(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    ) == to_multiset(brute_force(rows))


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(4), 60_000)
    rows = [
        (None, long_text),
        (7, long_text + " more"),
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (3, None),
        (4, None),
        (None, "own"),
    ]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    )
    groups_df = similar_groups(documents_df).select("doc_id", "component_id", "n_links")
    singletons = [(3, 3, 0), (4, 4, 0), (None, None, 0)]
    assert to_multiset(groups_df) == to_multiset(
        [(None, 7, 1), (7, 7, 1), *[(1, 1, 2)] * 2, (2, 1, 2), *singletons]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [rows[1], rows[2], *rows[5:]]
    )


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect() == []


def test_matches_brute_force_on_sample_documents(spark, given_data):
    expected = brute_force(read_table_rows(given_data, "documents", "doc_id", "text"))
    assert to_multiset(near_duplicate_groups(spark, given_data)) == to_multiset(
        expected
    )

import random

import numpy as np
import pytest

from ringwright.llm import top_k
from ringwright.llm.jobs import NEAREST_VECTORS_SQL, nearest_vectors
from tests.llm.made_up import with_conflicting_columns
from tests.support import assert_matches_sql, to_multiset

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(queries, candidates, k: int):
    def drop_nulls(rows):
        return [row for row in rows if None not in row and None not in row[1]]

    for query_id, query in drop_nulls(queries):
        neighbors = [
            (vec_id, vector)
            for vec_id, vector in drop_nulls(candidates)
            if vec_id != query_id
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in neighbors
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(("largest", "k"), [(1, 5), (300, 10), (2**30, 3), (5, 1_000)])
def test_matches_brute_force(spark, monkeypatch, largest, k):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 70)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 15)
    rng = random.Random(k)
    rows = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(6)])
        for vec_id in range(-20, 180)
    ]
    edge_cases = [
        (None, [1]),
        (200, None),
        (201, [1, None]),
        (202, []),
        (203, [7]),
        (204, [1] * 9),
        rows[0],
    ]
    edge_cases += [(205, [2**61 // max(largest, 7) + 1])]
    rows += edge_cases + [(vec_id, rows[5][1]) for vec_id in range(300, 400)]
    dfs = [
        with_conflicting_columns(spark.createDataFrame(data, VECTORS_SCHEMA))
        for data in (rows[::9] + edge_cases, rows)
    ]
    assert to_multiset(top_k.top_matches(*dfs, k)) == to_multiset(
        brute_force(rows[::9] + edge_cases, rows, k)
    )


def test_sorted_list_scan_terminates_early_for_dominant_vectors():
    vectors = np.random.default_rng(0).integers(-10, 10, (1_000, 8))
    vectors[[3, 500, 900]] += 200
    top_k_mask, depth = top_k.SortedLists(vectors).leaders(
        np.ones((1, 8), np.int64), np.ones((1, 1_000), bool), 3
    )
    assert np.flatnonzero(top_k_mask).tolist() == [3, 500, 900] and depth <= 250


def test_quantized_components(spark):
    floats = spark.createDataFrame(
        [([0.5, -0.0001, float("nan"), float("-inf"), None, 1e30],)], "x array<float>"
    )
    assert floats.select(top_k.quantize("x")).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_overflowing_scores_are_clamped_to_bigint_range(spark):
    vectors = spark.createDataFrame(
        [(1, [2**40]), (2, [2**40]), (3, [-(2**40)])], VECTORS_SCHEMA
    )
    matches = top_k.top_matches(vectors.filter("vec_id = 1"), vectors)
    assert to_multiset(matches) == to_multiset(
        [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))]
    )


def test_empty_tables(spark):
    empty = spark.createDataFrame([], VECTORS_SCHEMA)
    one_row = spark.createDataFrame([(1, [1])], VECTORS_SCHEMA)
    assert [
        top_k.top_matches(*dfs).count()
        for dfs in [(empty, one_row), (one_row, empty), (one_row, one_row)]
    ] == [0, 0, 0]


def test_job_matches_sql_on_sample_embeddings(spark, larger_data):
    sql = NEAREST_VECTORS_SQL.replace(
        "FROM embeddings", f"FROM '{larger_data}/embeddings.parquet'"
    )
    assert_matches_sql(nearest_vectors(spark, larger_data), larger_data, sql)

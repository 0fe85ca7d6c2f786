"""Tests comparing similarity search, clustering and diversity picking with brute-force results."""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from ringwright.operators import itemsets, networks, set_similarity
from ringwright.operators.fragment_sets import Holdings, chemotypes, build_sets_by_id
from ringwright.operators.networks import (
    find_confirmed_centres,
    connected_components,
    find_tree_roots,
)
from ringwright.plans.screening import associations, hits
from tests.support import (
    to_multiset,
    read_fragment_sets,
    make_loaded_rows,
    write_tables,
)


def get_distinct_fragment_sets(data):
    """Return the distinct fragment sets, each keyed by its smallest id."""
    min_id_by_set = {
        fragments: set_id
        for set_id, fragments in sorted(read_fragment_sets(data).items(), reverse=True)
    }
    return {set_id: fragments for fragments, set_id in min_id_by_set.items()}


def compute_similarities(sets, threshold=Fraction(1, 2)):
    overlapping_pairs = (
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if not sets[a].isdisjoint(sets[b])
    )
    scored_pairs = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in overlapping_pairs
    )
    return {
        (a, b): similarity
        for a, b, similarity in scored_pairs
        if similarity >= float(threshold)
    }


@pytest.fixture(scope="module")
def analogue_data(tmp_path_factory):
    """Write analogue series of fragment sets of varying size, each derived from a core drawn from a small pool."""
    rng, sets = Random(5), {}
    pool = [f"F{i}" for i in range(60)]
    for series in range(40):
        core = rng.sample(pool, 1 + series // 2)
        for i in range(12):
            core_subset = [fragment for fragment in core if rng.random() < 0.85]
            sets[f"S{series}-{i}"] = core_subset + rng.sample(
                pool, rng.randrange(2 + len(core) // 4)
            )
    return write_tables(
        tmp_path_factory.mktemp("analogues"), loaded_fragments=make_loaded_rows(sets)
    )


@pytest.fixture
def stored_rows(spark, monkeypatch):
    """Record the row count of every Parquet write, keyed by table label."""
    row_counts = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, output_dir, **options):
        original_write(writer, output_dir, **options)
        row_counts[output_dir.rpartition("/")[2].rpartition("-")[0]].append(
            spark.read.schema("any int").parquet(output_dir).count()
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts


def test_activity_cliffs_do_not_materialize_analogue_pairs(
    spark, tmp_path, stored_rows
):
    sets = {f"S{i:04}": ["a", "b", f"own{i}"] for i in range(3000)}
    labels = [(set_id, 1, int(i % 100 == 0)) for i, set_id in enumerate(sets)]
    data = write_tables(
        tmp_path, loaded_fragments=make_loaded_rows(sets), assay_labels=labels
    )
    cliffs = hits.activity_cliffs(spark, data)
    assert to_multiset(cliffs) == to_multiset(
        (1, set_id, 2970, "S0001", 0.5) for set_id, _, active in labels if active
    )
    assert max(map(max, stored_rows.values())) <= len(sets)


def test_id_with_thousands_of_frequent_fragments_is_excluded_from_baskets(
    spark, tmp_path
):
    sets = {f"S{i}": [f"F{i // 4}{letter}" for letter in "abcd"] for i in range(2000)}
    sets["PLACEHOLDER"] = sorted({key for keys in sets.values() for key in keys})
    data = write_tables(tmp_path, loaded_fragments=make_loaded_rows(sets))
    frequent_sets = associations.frequent_fragment_sets(spark, data)
    assert to_multiset(frequent_sets.select("n_fragments", "n_ids")) == {
        (2, 5): 6 * 500,
        (3, 5): 4 * 500,
        (4, 5): 500,
    }

    holdings = Holdings.of(spark.read.parquet(f"{data}/loaded_fragments.parquet"))
    baskets, large_sets = itemsets.split_baskets_and_large_sets(holdings, frequent_sets)
    assert baskets.selectExpr("max(size(later))").first()[0] == 4
    partition_counts = to_multiset(large_sets.selectExpr("spark_partition_id()"))
    assert (
        partition_counts.total() == 2000
        and len(partition_counts) == spark.sparkContext.defaultParallelism
    )


def test_analogues_are_connected_without_generating_all_pairs(spark):
    df = spark.range(5000).selectExpr(
        "string(id) AS id", "explode(array('a', 'b', string(id))) AS fragment_h4"
    )
    sets = chemotypes(build_sets_by_id(df))
    assert set_similarity.build_similarity_edges(sets).count() == 4999
    assert to_multiset(
        set_similarity.SimilarityIndex.of(sets).sets.select("first")
    ) == {("0",): 5000}


def expected_spheres(data):
    sets = get_distinct_fragment_sets(data)
    neighbours = defaultdict(dict)
    for (a, b), similarity in compute_similarities(sets).items():
        neighbours[a][b] = neighbours[b][a] = similarity
    centres, rows = [], []
    for set_id in sorted(sets, key=lambda set_id: (-len(neighbours[set_id]), set_id)):
        centre = next(
            (centre for centre in centres if centre in neighbours[set_id]), set_id
        )
        centres += [set_id] if centre == set_id else []
        rows.append(
            (
                set_id,
                centre,
                len(neighbours[set_id]),
                neighbours[set_id].get(centre, 1.0),
            )
        )
    return to_multiset(rows)


def expected_picks(data):
    sets, covered, rows = read_fragment_sets(data), set(), []
    while len(rows) < 20:
        negated_gain, set_id = min(
            (-len(fragments - covered), set_id) for set_id, fragments in sets.items()
        )
        if negated_gain == 0:
            break
        covered |= sets[set_id]
        rows.append((len(rows) + 1, set_id, -negated_gain, len(covered)))
    return to_multiset(rows)


def test_long_chains_and_large_stars_are_single_components(spark, many_partitions):
    edges = (
        spark.range(6000)
        .selectExpr("string(id) AS a", "if(id < 3000, string(id - 1), 'hub') AS b")
        .repartition(8)
    )
    component_sizes = connected_components(edges).groupBy("leader").count()
    assert sorted(size for _, size in component_sizes.collect()) == [3001, 3001]


@pytest.mark.parametrize("slice_nodes", [100, 10])
def test_centres_that_depend_on_earlier_slices_are_deferred(
    spark, monkeypatch, slice_nodes
):
    monkeypatch.setattr(networks, "SLICE_NODES", slice_nodes)
    tag_expr = "struct({0} AS priority, string({0}) AS node) AS {1}".format
    edges = (
        spark.range(39)
        .filter("id % 13 > 0")
        .selectExpr(tag_expr("id", "tag_a"), tag_expr("id - 1", "tag_b"))
    )
    confirmed_centres = to_multiset(
        find_confirmed_centres(spark.range(39).selectExpr(tag_expr("id", "tag")), edges)
    )
    all_centres = to_multiset((str(i),) for i in range(39) if i % 13 % 2 == 0)
    assert to_multiset(zip(["0", "13", "26"])) < confirmed_centres <= all_centres and (
        confirmed_centres == all_centres
    ) == (slice_nodes > 39)


def test_finds_roots_of_deep_trees(spark):
    nodes = spark.range(100).selectExpr(
        "id AS node", "if(id % 50 > 0, id - 1, NULL) AS parent"
    )
    actual_df = find_tree_roots(nodes).select("node", "root", "depth")
    assert to_multiset(actual_df) == to_multiset(
        (i, i - i % 50, i % 50) for i in range(100)
    )

"""Tests comparing sketch estimates with exact counts."""

from collections import Counter, defaultdict

import pytest

from ringwright.plans.catalogue import sketches
from ringwright.sources.tables import read_table
from tests.support import to_multiset, make_loaded_rows, read_table_rows, write_tables


@pytest.fixture(scope="module")
def long_tailed_data(tmp_path_factory):
    """Write data with cardinality far above sketch capacity and fragments on both sides of the reporting threshold."""
    sets = {f"S{i}": [f"RARE{i}"] for i in range(80_000)}
    sets |= {
        f"COMMON{n_rows}": [f"F{n_rows}"] * n_rows
        for n_rows in (300, 399, 450, 500, 501, 17_850)
    }
    return write_tables(
        tmp_path_factory.mktemp("long-tail"), loaded_fragments=make_loaded_rows(sets)
    )


@pytest.fixture(params=["awkward_data", "given_data", "long_tailed_data"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_count_estimates_are_within_tolerance(spark, tables):
    distinct_values = defaultdict(set)
    for source, *row in read_table_rows(
        tables, "loaded_fragments", "source", *sketches.COUNTED_COLUMNS
    ):
        for column, value in zip(sketches.COUNTED_COLUMNS, row):
            distinct_values[source, column].add(value)
            distinct_values[None, column].add(value)
    rows = sketches.approx_distinct_keys(spark, tables).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(distinct_values)
    for source, column, estimate in rows:
        exact_count = len(distinct_values[source, column] - {None})
        assert abs(estimate - exact_count) <= 0.03 * exact_count


def test_sketches_of_overlapping_loads_can_be_merged(spark, awkward_data):
    loaded_df = read_table(spark, awkward_data, "loaded_fragments")
    first, second = (
        sketches.distinct_summaries(loaded_df.filter(predicate))
        for predicate in ("id < 'S'", "id > 'N'")
    )
    merged_estimates = sketches.estimate_distinct_counts(first.union(second))
    assert to_multiset(merged_estimates) == to_multiset(
        sketches.approx_distinct_keys(spark, awkward_data)
    )


def test_common_fragments_are_reported_and_rare_ones_are_not(spark, tables):
    exact_counts = Counter(
        key
        for (key,) in read_table_rows(tables, "loaded_fragments", "fragment_h4")
        if key is not None
    )
    estimates = dict(sketches.approx_common_fragments(spark, tables).collect())
    total = exact_counts.total()
    assert estimates.keys() >= {
        key for key, n_rows in exact_counts.items() if n_rows >= 0.005 * total
    }
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.004 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total

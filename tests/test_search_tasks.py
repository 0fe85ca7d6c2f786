"""Tests that saved searches are distributed across more tasks as the table grows."""

from pyspark.sql.functions import spark_partition_id

from ringwright.plans.screening import search
from ringwright.plans.statements import load_statement
from tests.support import assert_matches_sql, make_loaded_rows, write_tables


def test_hits_per_task_are_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "ROWS_PER_TASK", 100)
    sets = {f"S{i}": ["common", f"rare {i % 7}"] for i in range(1_000)}
    searches = [(1, "common"), (2, "common"), (2, "rare 3")]
    data = write_tables(
        tmp_path, loaded_fragments=make_loaded_rows(sets), fragment_searches=searches
    )
    partition_counts = (
        search.fragment_search(spark, data)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(n_rows for _, n_rows in partition_counts) <= 100
    assert_matches_sql(
        search.similarity_search(spark, data), data, load_statement("similarity_search")
    )

"""Check that every job with a reference SQL statement returns the same result as that statement."""

from datetime import UTC, datetime

import pytest

from ringwright.plans.index import discover_batch_jobs
from ringwright.plans.statements import load_statement, find_statement_files
from tests.support import assert_matches_sql, get_physical_plan, write_tables

JOBS = discover_batch_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in find_statement_files()]

# Jobs that use a different code path for hot keys or large sets.
SIZE_DEPENDENT_JOBS = """
    chemical_series compound_relation delivery_diff fragment_activity fragment_cooccurrence fragment_hierarchy
    fragment_posting_index fragment_table_compaction fragment_table_upsert frequent_fragment_sets id_list_coverage
    id_list_fragment_enrichment id_list_lookup identity_clusters result_file_load_resume result_file_load_strict
    similar_fragment_sets similarity_search structure_key_history
""".split()

EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_keys": 7,
    "balanced_scan_bounds": 10,
    "export_run_metrics": 3,
    "load_counts": 1,
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data, name):
    result_df = JOBS[name](spark, data)
    assert_matches_sql(result_df, data, load_statement(name))
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in get_physical_plan(result_df)
    ]


@pytest.mark.parametrize("sources", [63, 64])
def test_source_overlap_with_many_sources(spark, tmp_path, sources):
    created_at = datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        (
            "S",
            *(f"K{i % (20 + offset)}" for offset in range(7)),
            f"{i % sources}",
            created_at,
            "a",
        )
        for i in range(99)
    ]
    data_dir = write_tables(tmp_path, loaded_fragments=rows)
    assert_matches_sql(
        JOBS["source_overlap"](spark, data_dir),
        data_dir,
        load_statement("source_overlap"),
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_data, name):
    assert len(JOBS[name](spark, empty_data).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )

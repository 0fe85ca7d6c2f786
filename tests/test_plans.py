"""Tests for the query plan properties that jobs need to scale, and for intermediate table storage."""

from pathlib import Path
from urllib.parse import urlparse

from ringwright.operators.export import flatten
from ringwright.operators.profiles import MOLFILE_RINGS, SMILES_RINGS, text_profile
from ringwright.plans.catalogue.collections import top_fragments_per_source
from ringwright.plans.export.inputs import TableRegistry
from ringwright.plans.load.audits import result_line_parse
from ringwright.plans.registry.ids import compound_relation, registry_load_coverage
from ringwright.plans.screening.search import get_matching_postings
from ringwright.sources.scratch import (
    intermediate_tables,
    materialize,
    materialize_with_cleanup,
    new_scratch_path,
)
from ringwright.sources.tables import read_table, write_table
from tests.support import get_physical_plan


def test_enrichment_avoids_shuffle_and_pushes_down_id_filter(spark, given_data):
    for profile in (SMILES_RINGS, MOLFILE_RINGS, text_profile()):
        plan = get_physical_plan(
            flatten(profile(TableRegistry(spark, given_data).samples())).filter(
                "struc_id = 'S1'"
            )
        )
        assert "EqualTo(sample_id,S1)" in plan
        assert "Exchange" not in plan and "BatchEvalPython" not in plan
        assert plan.count("ArrowEvalPython") == (
            2 if profile in (SMILES_RINGS, MOLFILE_RINGS) else 0
        )


def test_lines_are_split_once_in_the_jvm(spark, given_data):
    plan = get_physical_plan(result_line_parse(spark, given_data))
    assert plan.count("split(") == 1 and "Exchange" not in plan and "Python" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, given_data):
    assert "EqualTo(entity_type,COMPOUND)" in get_physical_plan(
        compound_relation(spark, given_data)
    )
    assert "molfile" not in get_physical_plan(registry_load_coverage(spark, given_data))


def test_search_filters_table_before_shuffle(spark, given_data):
    searches = read_table(spark, given_data, "fragment_searches")
    plan = get_physical_plan(
        get_matching_postings(
            read_table(spark, given_data, "loaded_fragments"), searches
        )
    )
    assert plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_rankings_apply_partial_limit_before_shuffle(spark, given_data):
    assert "row_number(), 25, Partial" in get_physical_plan(
        top_fragments_per_source(spark, given_data)
    )


def test_intermediate_tables_are_stored_in_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "test").startswith(checkpoint_dir)


def test_cleanup_removes_only_intermediate_tables_created_in_scope(spark):
    def input_files_exist(df):
        return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())

    existing_df = materialize(spark.range(3), "test")
    with intermediate_tables(spark):
        intermediate_df = materialize(existing_df, "test")
        result_df = write_table(intermediate_df, None)
    assert (
        input_files_exist(existing_df)
        and input_files_exist(result_df)
        and not input_files_exist(intermediate_df)
    )

    def run_steps():
        run_steps.passing = materialize(existing_df, "test")
        return run_steps.passing

    assert input_files_exist(
        materialize_with_cleanup(spark, run_steps, "test")
    ) and not input_files_exist(run_steps.passing)

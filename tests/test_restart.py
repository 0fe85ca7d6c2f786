"""Tests for resuming an interrupted compound export."""

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from ringwright.operators.profiles import MOLFILE_RINGS
from ringwright.plans.export.inputs import TableRegistry
from ringwright.plans.export.restart import RestartableExport
from tests.exported import assert_exported, compound_inputs


def list_result_files(output_dir):
    return set(Path(output_dir).rglob("part-*.csv"))


def crashing_profile(structures):
    return MOLFILE_RINGS(structures).withColumn(
        "h1", raise_error("made-up crash").cast("string")
    )


def test_interrupted_export_resumes_without_data_loss_duplicates_or_reprocessing(
    spark, awkward_data, tmp_path
):
    compounds = TableRegistry(spark, awkward_data).compounds()
    output_dir = str(tmp_path)
    (tmp_path / "part-older.csv").write_text("older")
    (tmp_path / "_SUCCESS").touch()
    export = RestartableExport(spark, output_dir, "release-1", ranges=3)
    assert not export.is_complete()

    assert export.run(compounds, max_ranges=1) == [0]
    first_range_files = list_result_files(output_dir)
    assert first_range_files and tmp_path / "part-older.csv" not in first_range_files
    with pytest.raises(Exception, match="made-up crash"):
        RestartableExport(spark, output_dir, "release-1", profile=crashing_profile).run(
            compounds
        )
    # Simulate the partial output of a range whose write was interrupted.
    (tmp_path / "ranges/00001").mkdir()
    (tmp_path / "ranges/00001/part-cut.csv").write_text("P1\tcut")
    with pytest.raises(RuntimeError, match="not complete"):
        export.rows()

    assert RestartableExport(spark, output_dir, "release-1").run(compounds) == [1, 2]
    all_files = list_result_files(output_dir)
    assert first_range_files < all_files
    assert export.run(compounds) == [] and list_result_files(output_dir) == all_files
    assert_exported(export.rows().collect(), compound_inputs(awkward_data))

    assert (
        RestartableExport(spark, output_dir, "release-2").run(compounds, max_ranges=0)
        == []
    )
    assert not list_result_files(output_dir) and not export.is_complete()


def test_registry_is_scanned_twice_regardless_of_range_count(
    spark, awkward_data, tmp_path
):
    compounds = TableRegistry(spark, awkward_data).compounds()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    RestartableExport(spark, str(tmp_path), "release", ranges=4).run(
        compounds.mapInArrow(count_rows, compounds.schema)
    )
    assert rows_read.value == 2 * compounds.count()


def test_rejects_path_traversal_in_run_id(spark, tmp_path):
    with pytest.raises(ValueError, match="run id"):
        RestartableExport(spark, str(tmp_path), "../elsewhere")

"""Test the export jobs' rows against the reference implementation, along with their output files and reports."""

from collections import Counter
from pathlib import Path

import pytest
from ringwright.plans.export import reports
from tests.exported import compound_inputs, id_list_inputs, sample_inputs
from tests.support import to_multiset


def structures(spark, rows):
    return spark.createDataFrame(rows, "struc_id string, structure string")


def read_part_files(folder):
    return [
        path.read_bytes().decode().split("\n")[:-1]
        for path in Path(folder).glob("part-*")
    ]


def inputs_by_job(data_dir):
    return {
        "samples": sample_inputs(data_dir),
        "compounds": compound_inputs(data_dir),
        "id_list": id_list_inputs(data_dir),
    }


def test_run_metrics(spark, awkward_data):
    expected = []
    for job, inputs in inputs_by_job(awkward_data).items():
        valid_molecules = [molecule for _, _, molecule in inputs if molecule]
        fragment_counts = [len(molecule.fragments) for molecule in valid_molecules]
        n_failed = len(inputs) - len(valid_molecules)
        n_tied = sum(molecule.tied for molecule in valid_molecules)
        n_output_rows = sum(fragment_counts) + n_failed + fragment_counts.count(0)
        expected.append(
            (
                job,
                len(inputs),
                n_output_rows,
                sum(fragment_counts),
                n_failed,
                n_tied,
                fragment_counts.count(0),
            )
        )
    assert to_multiset(reports.export_run_metrics(spark, awkward_data)) == to_multiset(
        expected
    )


def test_problem_report(spark, data, tmp_path):
    expected, unreadable = Counter(), set()
    for job, inputs in inputs_by_job(data).items():
        for struc_id, text, molecule in inputs:
            problems = {
                "no_structure": text is None,
                "unreadable": text is not None and molecule is None,
                "not_standardised": molecule and molecule.tied,
                "no_fragments": molecule and not molecule.fragments,
            }
            expected.update(
                (job, struc_id, problem)
                for problem, applies in problems.items()
                if applies
            )
            unreadable |= {(struc_id, text)} if problems["unreadable"] else set()
    report_df = reports.structure_problem_report(spark, data, str(tmp_path))
    assert to_multiset(report_df) == to_multiset(
        (*key, n_rows) for key, n_rows in expected.items()
    )
    assert (
        set(
            to_multiset(
                spark.read.parquet(str(tmp_path)).select("struc_id", "structure")
            )
        )
        == unreadable
    )

"""Test result file loading and the output of jobs that modify the fragment table."""

import pytest
from pyspark.sql import functions as F

from ringwright.plans.load import audits
from ringwright.plans.statements import expand_subqueries
from ringwright.sources.tables import SCHEMAS, read_table
from ringwright.sources.text_files import read_numbered_lines
from tests.support import assert_matches_sql, to_multiset, session_setting

# Input lines of every shape, some deliberately corrupted, mapped to their expected rows.
VALID_LINES = {
    "A\t1\t2\t3\t4\t5\tk\tCC": ("A", "1", "2", "3", "4", "5", "k", "CC"),
    "B\t\t\t\t\t\t\t": ("B", *[None] * 7),
    "C\t1\t2\t3\t4\t5\t\t": ("C", "1", "2", "3", "4", "5", None, None),
    "": ("", *[None] * 7),
    ' E\t"1"\t\t3\t4\t5\tk\tC\\ \textra': (" E", '"1"', "", "3", "4", "5", "k", "C\\ "),
}
MALFORMED_LINES = ["D\t1\t2\t3\t4\t5\tk\t", "F\t1\t2", "\t\t"]


def make_load_requests(spark, *requests):
    return spark.createDataFrame(
        [(i, 1, *request) for i, request in enumerate(requests)],
        SCHEMAS["load_requests"],
    )


def test_validation_quarantines_malformed_lines_with_file_and_line_number(
    spark, awkward_data, tmp_path
):
    audits.result_file_validation(spark, awkward_data, str(tmp_path))
    malformed_sql = expand_subqueries(
        "SELECT file_name, line_no FROM ${result_line_parse} WHERE shape = 'malformed'"
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)).drop("line_text"), awkward_data, malformed_sql
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    line_counts = {"long.txt": 3000, "short.txt": 2}
    for name, count in line_counts.items():
        (tmp_path / name).write_text("".join(f"{i}\n" for i in range(1, count + 1)))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        lines_df = read_numbered_lines(spark, str(tmp_path))
    assert to_multiset(lines_df) == to_multiset(
        (name, i, str(i))
        for name, count in line_counts.items()
        for i in range(1, count + 1)
    )

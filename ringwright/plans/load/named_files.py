"""Run the loader on user-specified files and export directories."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ringwright.operators.loading import load_lines
from ringwright.plans.export.restart import resolve_output_path
from ringwright.plans.load.strict import load_strictly
from ringwright.sources import files
from ringwright.sources.fragment_table import FragmentTable
from ringwright.sources.scratch import materialize
from ringwright.sources.tables import SCHEMAS, write_table
from ringwright.sources.text_files import full_path, read_lines, read_numbered_lines

log = logging.getLogger(__name__)

_OUTCOMES_SCHEMA = "request_id bigint, path string, status string, rows_inserted bigint"


def list_result_files(spark: SparkSession, input_paths: Sequence[str]) -> list[str]:
    """Expand files and directories into a list of result files, in input order. Raise if an export is incomplete."""
    file_paths = []
    for path in input_paths:
        if not files.exists(spark, path):
            log.warning("skipping %s, which does not exist", path)
        elif data_files := files.list_data_files(
            spark, resolve_output_path(spark, path)
        ):
            file_paths += data_files
        else:
            log.warning("skipping %s, which holds no result file", path)
    return file_paths


def _run_strict_load(
    paths: Sequence[str],
    requests: DataFrame,
    table: FragmentTable,
    report_dir: str | None,
) -> DataFrame:
    lines = read_numbered_lines(requests.sparkSession, paths, full_paths=True)
    outcomes = load_strictly(lines, requests, table)
    # All the files are known to exist, so those without lines are empty rather than missing.
    stop_request_id = (
        outcomes.filter("status = 'stopped'").agg(F.min("request_id")).first()[0]
    )
    empty_file_status = when(
        col("request_id") > lit(stop_request_id), "not_reached"
    ).otherwise("loaded")
    outcomes = outcomes.withColumn(
        "status",
        when(col("status") == "missing", empty_file_status).otherwise(col("status")),
    )
    outcomes = write_table(outcomes, f"{report_dir}/files") if report_dir else outcomes
    return outcomes.selectExpr(
        "request_id", "batch_file AS path", "status", "rows_committed AS rows_inserted"
    )


def load_files(
    spark: SparkSession,
    paths: Sequence[str],
    source: str,
    table: FragmentTable,
    mode: str = "lenient",
    report_dir: str | None = None,
) -> DataFrame:
    """Load existing files in order and return ``request_id``, ``path``, ``status`` and ``rows_inserted`` for each.

    ``lenient`` mode quarantines malformed lines, ``strict`` stops at the first one, and ``resume``
    completes an interrupted lenient load. The status is ``loaded``, ``stopped`` or ``not_reached``.
    """
    if not paths:
        return spark.createDataFrame([], _OUTCOMES_SCHEMA)
    if report_dir:
        files.check_replaceable(spark, f"{report_dir}/files")
    rows = [
        (request_id, 1, source, full_path(path))
        for request_id, path in enumerate(paths)
    ]
    requests = materialize(
        spark.createDataFrame(rows, SCHEMAS["load_requests"]), "requests"
    )
    if mode == "strict":
        return _run_strict_load(paths, requests, table, report_dir)
    result = load_lines(
        read_lines(spark, paths, full_paths=True),
        requests,
        table,
        report_dir,
        resume=mode == "resume",
    )
    return requests.join(result.per_file, ["source", "file_name"]).selectExpr(
        "request_id",
        "file_name AS path",
        "'loaded' AS status",
        "rows_inserted DIV n_requests AS rows_inserted",
    )

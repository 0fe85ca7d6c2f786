"""Fail-fast loader: a malformed line stops its run, and only committed rows are retained.

A run is logically sequential, but its stopping point is determined by two minimums: each file's
first malformed line and each run's first request for such a file. All runs and files can
therefore be evaluated and loaded in parallel.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from ringwright.operators.loading import LOGGED_EXAMPLES, delivered_rows
from ringwright.operators.ordering import number_rows
from ringwright.operators.result_lines import parse_lines
from ringwright.operators.skew import balanced_join
from ringwright.sources.fragment_table import FragmentTable, folder_table
from ringwright.sources.jdbc import COMMIT_ROWS
from ringwright.sources.scratch import materialize
from ringwright.sources.tables import RESULT_FIELDS, Tables, read_table

log = logging.getLogger(__name__)


def _compute_request_outcomes(parsed: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request with its ``status``, its file's ``n_good``, and the ``stop_line`` if it stops its run."""
    file_stats = parsed.groupBy("file_name").agg(
        count_if("good").alias("n_good"),
        expr("min(if(shape = 'malformed', line_no, NULL)) AS bad_line"),
    )
    request_stats = materialize(
        balanced_join(requests, file_stats, ["file_name"], "left"), "checked-requests"
    )
    first_failures = (
        request_stats.filter("bad_line IS NOT NULL")
        .groupBy("run_id")
        .agg(F.min("request_id").alias("stop"))
    )
    return balanced_join(request_stats, first_failures, ["run_id"], "left").selectExpr(
        *requests.columns,
        """CASE WHEN n_good IS NULL THEN 'missing'
                WHEN request_id > stop THEN 'not_reached'
                WHEN request_id = stop THEN 'stopped'
                ELSE 'loaded' END AS status""",
        "n_good",
        "if(request_id = stop, bad_line, NULL) AS stop_line",
    )


def _get_committed_before_stop(
    parsed: DataFrame, stopped: DataFrame, batch_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the valid lines in the committed batches of stopped files, and their per-file count as ``n_kept``."""
    stop_lines = stopped.select("file_name", "stop_line").distinct()
    valid_lines = parsed.filter("good").select(
        "file_name", "line_no", "good", *RESULT_FIELDS
    )
    before_stop = materialize(
        balanced_join(valid_lines, stop_lines, ["file_name"]).filter(
            "line_no < stop_line"
        ),
        "reached-lines",
    )
    committed_counts = before_stop.groupBy("file_name").agg(
        expr(f"count(*) DIV {batch_size} * {batch_size} AS n_kept")
    )
    committed_counts = materialize(
        committed_counts.filter("n_kept > 0"), "partial-commits"
    )
    numbered = number_rows(
        balanced_join(before_stop, committed_counts, ["file_name"]),
        ["file_name"],
        ["line_no"],
    )
    return numbered.filter("row_no <= n_kept"), committed_counts


def load_strictly(
    lines: DataFrame,
    requests: DataFrame,
    table: FragmentTable,
    batch_size: int = COMMIT_ROWS,
) -> DataFrame:
    """Append each run's committed rows to the table and return the outcome of every request.

    A run processes requests in ``request_id`` order and each file's lines in ``line_no`` order. It
    commits after every ``batch_size`` rows of a file and at the end of the file.
    """
    parsed = parse_lines(lines)
    outcomes = materialize(
        _compute_request_outcomes(parsed, requests), "request-outcomes"
    )
    loaded = outcomes.filter("status = 'loaded'")
    stopped = outcomes.filter("status = 'stopped'")
    committed_lines, committed_counts = _get_committed_before_stop(
        parsed, stopped, batch_size
    )
    table.append(
        delivered_rows(parsed, loaded).unionByName(
            delivered_rows(committed_lines, stopped)
        )
    )

    for request in stopped.head(LOGGED_EXAMPLES):
        log.warning(
            "run %d stopped at line %d of %s",
            request.run_id,
            request.stop_line,
            request.file_name,
        )
    return balanced_join(outcomes, committed_counts, ["file_name"], "left").selectExpr(
        "request_id",
        "run_id",
        "file_name AS batch_file",
        "status",
        "CASE status WHEN 'loaded' THEN n_good WHEN 'stopped' THEN nvl(n_kept, 0) ELSE 0 END AS rows_committed",
        "stop_line",
    )


def result_file_load_strict(
    spark: SparkSession, data: Tables, table_folder: str | None = None
) -> DataFrame:
    """Process ``load_requests`` in strict mode, into a new table by default, and report where each run stopped."""
    lines = read_table(spark, data, "result_lines")
    requests = read_table(spark, data, "load_requests")
    return load_strictly(lines, requests, folder_table(spark, table_folder))

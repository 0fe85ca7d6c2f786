"""Pre-load and post-load audits. None of them modifies the fragment table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from ringwright.operators.loading import quarantine_malformed
from ringwright.operators.result_lines import parse_lines
from ringwright.operators.skew import balanced_join
from ringwright.sources.scratch import materialize
from ringwright.sources.tables import KEYS, RESULT_FIELDS, Tables, read_table


def _parsed(spark: SparkSession, data: Tables) -> DataFrame:
    return parse_lines(read_table(spark, data, "result_lines"))


def _count_file_rows(spark: SparkSession, data: Tables) -> DataFrame:
    return (
        _parsed(spark, data)
        .groupBy("file_name")
        .agg(count_if("good").alias("file_rows"))
    )


def result_line_parse(spark: SparkSession, data: Tables) -> DataFrame:
    """Dry-run the loader, returning the ``shape`` and parsed fields of every line in the pending files."""
    return _parsed(spark, data).select(
        "file_name", "line_no", "shape", "n_fields", *RESULT_FIELDS
    )


def result_file_validation(
    spark: SparkSession, data: Tables, quarantine: str | None = None
) -> DataFrame:
    """Count each file's header, valid, failed, duplicate and malformed lines, and flag whether it is fully loadable."""
    lines = read_table(spark, data, "result_lines")
    quarantine_malformed(parse_lines(lines), quarantine)
    distinct_lines = lines.groupBy("file_name", "line_text").agg(
        count("*").alias("n"), F.min("line_no").alias("first_line")
    )
    agg_exprs = [
        "sum(n) AS n_lines",
        "sum(if(shape = 'header', n, 0)) AS n_headers",
        "sum(if(good, n, 0)) AS n_good",
        "sum(if(shape = 'malformed', n, 0)) AS n_malformed",
        "min_by(shape = 'header', first_line) AS starts_with_header",
        "sum(if(shape = 'id_only', n, 0)) AS n_failed",
        "sum(if(good, n - 1, 0)) AS n_repeated",
        "min(if(shape = 'malformed', first_line, NULL)) AS first_malformed_line",
        "every(shape != 'malformed') AS loadable",
    ]
    return parse_lines(distinct_lines).groupBy("file_name").agg(*map(expr, agg_exprs))


def load_counts(spark: SparkSession, data: Tables) -> DataFrame:
    """Count load requests, missing files and inserted rows per file, per run and in total."""
    request_counts = (
        read_table(spark, data, "load_requests").groupBy("run_id", "file_name").count()
    )
    counts = balanced_join(
        request_counts, _count_file_rows(spark, data), ["file_name"], "left"
    ).selectExpr(
        "'file' AS level",
        "run_id",
        "file_name AS batch_file",
        "count AS n_requests",
        "if(file_rows IS NULL, count, 0) AS n_missing",
        "count * nvl(file_rows, 0) AS rows_inserted",
    )
    per_file = materialize(counts, "file-counts")
    sum_exprs = [
        expr(f"nvl(sum({name}), 0) AS {name}")
        for name in ("n_requests", "n_missing", "rows_inserted")
    ]
    per_run = per_file.groupBy("run_id").agg(lit("run").alias("level"), *sum_exprs)
    total = per_file.agg(lit("total").alias("level"), *sum_exprs)
    return per_file.unionByName(per_run, allowMissingColumns=True).unionByName(
        total, allowMissingColumns=True
    )


def load_reconciliation(spark: SparkSession, data: Tables) -> DataFrame:
    """Reconcile each requested file's row count with the table to detect partial, duplicate and missed loads."""
    requested_files = (
        read_table(spark, data, "load_requests")
        .select("source", "file_name")
        .distinct()
    )
    loaded = read_table(spark, data, "loaded_fragments")
    stored_counts = loaded.groupBy(
        "source", col("batch_file").alias("file_name")
    ).count()
    return (
        requested_files.join(_count_file_rows(spark, data), "file_name", "left")
        .join(stored_counts, ["source", "file_name"], "left")
        .selectExpr(
            "source",
            "file_name AS batch_file",
            "file_rows",
            "nvl(count, 0) AS stored_rows",
        )
        .selectExpr(
            "*",
            """CASE WHEN file_rows IS NULL THEN 'missing_file'
                    WHEN stored_rows = file_rows THEN 'complete'
                    WHEN stored_rows = 0 THEN 'not_loaded'
                    WHEN stored_rows < file_rows THEN 'short'
                    ELSE 'excess' END AS status""",
        )
    )


def delivery_diff(spark: SparkSession, data: Tables) -> DataFrame:
    """Diff the pending files against the table, reporting key and fragment changes for each incoming id.

    Each row is unpivoted into two, one for its keys and one for its fragment. Grouping by these
    values shows which side has each one, without collecting all of an id's rows in one partition.
    """
    columns = ["id", *KEYS, "fragment_h4"]
    incoming = _parsed(spark, data).filter("good").select(columns)
    loaded = read_table(spark, data, "loaded_fragments").select(columns)
    existing = balanced_join(loaded, incoming.select("id").distinct(), ["id"], "semi")
    presence_flags = (
        incoming.withColumn("is_new", lit(True))
        .unionByName(existing.withColumn("is_new", lit(False)))
        .selectExpr(
            "id",
            "is_new",
            f"stack(2, struct({', '.join(KEYS)}), NULL, NULL, fragment_h4) AS (keys, fragment)",
        )
        .groupBy("id", "keys", "fragment")
        .agg(expr("any(is_new) AS delivered"), expr("any(NOT is_new) AS stored"))
    )
    agg_exprs = [
        "any(stored) AS known",
        "any(keys IS NOT NULL AND delivered != stored) AS keys_differ",
        "count_if(fragment IS NOT NULL AND NOT stored) AS n_added",
        "count_if(fragment IS NOT NULL AND NOT delivered) AS n_removed",
        "count_if(fragment IS NOT NULL AND delivered AND stored) AS n_kept",
    ]
    status = """CASE WHEN NOT known THEN 'new'
                     WHEN keys_differ THEN 'keys_changed'
                     WHEN n_added + n_removed > 0 THEN 'fragments_changed'
                     ELSE 'same' END AS status"""
    return (
        presence_flags.groupBy("id")
        .agg(*map(expr, agg_exprs))
        .selectExpr("id", status, "n_added", "n_removed", "n_kept")
    )

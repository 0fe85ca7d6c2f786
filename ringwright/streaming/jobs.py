"""Streaming job definitions. Each takes an input stream and a directory for its output table and checkpoint.

Results are independent of arrival order, micro-batch boundaries and restarts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, expr, lit

from ringwright.functions.times import truncate_to_utc_minute
from ringwright.operators.export import flatten, with_problems
from ringwright.operators.fragment_sets import fragment_rows
from ringwright.operators.profiles import SMILES_RINGS
from ringwright.operators.relations import deduplicate_structures, sample_structures
from ringwright.operators.result_lines import parse_lines
from ringwright.operators.skew import ensure_parallelism
from ringwright.sources.tables import KEYS, LOADED_COLUMNS, RESULT_FIELDS, write_table
from ringwright.streaming.sinks import StreamJob, append_to_table, upsert_into_table


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def _with_first_occurrences(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Append a marker row with ``is_first`` set for the first occurrence of each composite key without nulls.

    Counting the markers gives an exact distinct count with state partitioned by the full key,
    rather than one unbounded set of values per group. Streaming ``dropDuplicates`` would shuffle all
    duplicates of a row to one task, so each Arrow batch is deduplicated locally first.
    """
    keys_df = df.select(*key_columns).dropna()
    distinct_keys_df = keys_df.mapInArrow(
        _deduplicate_batches, keys_df.schema
    ).dropDuplicates()
    return df.unionByName(
        distinct_keys_df.withColumn("is_first", lit(True)), allowMissingColumns=True
    )


def sample_fragments(samples: DataFrame, folder: str) -> StreamJob:
    """Compute keys and fragments for newly registered samples, exactly as the batch export does.

    Each micro-batch reports ``input_rows`` and ``failed`` counts in the ``structures`` observed metrics.
    The text of each problem structure and the reasons it was flagged are committed with its rows;
    read them with ``read_problem_structures``.
    """
    enriched_df = SMILES_RINGS(ensure_parallelism(sample_structures(samples)))
    observed_df = enriched_df.observe(
        "structures", expr("count(*) AS input_rows"), expr("count(error) AS failed")
    )
    job = append_to_table(
        flatten(with_problems(observed_df), "structure", "problems"), folder
    )
    return replace(job, result=lambda: job.result().drop("structure", "problems"))


def read_problem_structures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the distinct ``struc_id``, ``structure`` and ``problems`` rows flagged by ``sample_fragments``."""
    problems_df = spark.read.parquet(f"{folder}/table").filter("size(problems) > 0")
    return problems_df.select("struc_id", "structure", "problems").distinct()


def result_file_load(lines: DataFrame, folder: str, source: str = "INBOX") -> StreamJob:
    """Load each incoming result file exactly once.

    Valid rows and malformed lines are committed together, as two partitions of one table. The job
    result contains the valid rows; read the quarantined lines with ``read_malformed_lines``.
    """
    parsed_df = (
        parse_lines(lines)
        .filter("shape != 'header'")
        .select(
            *RESULT_FIELDS,
            lit(source).alias("source"),
            current_timestamp().alias("created"),
            col("file_name").alias("batch_file"),
            expr("if(good, NULL, line_text) AS line_text"),
            expr("if(good, 'loaded', 'malformed') AS outcome"),
        )
    )
    job = append_to_table(parsed_df, folder, partition_by=["outcome"])
    return replace(
        job,
        result=lambda: job.result().filter("outcome = 'loaded'").select(LOADED_COLUMNS),
    )


def read_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines quarantined by ``result_file_load``, with their source file names."""
    return (
        spark.read.parquet(f"{folder}/table")
        .filter("outcome = 'malformed'")
        .select("batch_file", "line_text")
    )


def id_queue(lines: DataFrame, samples: DataFrame, folder: str) -> StreamJob:
    """Maintain a work queue with one row per requested id, holding its structure and request count.

    Lines are aggregated before the join, so only changed ids are looked up. The structure lookup
    table is deduplicated once at startup.
    """
    structures_df = deduplicate_structures(sample_structures(samples)).drop("n_matches")
    request_counts_df = lines.groupBy(col("line_text").alias("struc_id")).agg(
        count("*").alias("n_requests")
    )
    return upsert_into_table(
        request_counts_df,
        ["struc_id"],
        folder,
        write_table(structures_df, f"{folder}/structures"),
    )


def fragment_counts(loaded: DataFrame, folder: str) -> StreamJob:
    """Maintain the distinct id count, row count and latest load time per source and fragment."""
    keys = ["source", "fragment_h4"]
    fragments_df = _with_first_occurrences(
        fragment_rows(loaded).select(*keys, "id", "created"), [*keys, "id"]
    )
    counts_df = fragments_df.groupBy(keys).agg(
        expr("count(is_first) AS n_ids"),
        expr("count_if(is_first IS NULL) AS n_rows"),
        expr("max(created) AS last_created"),
    )
    return upsert_into_table(counts_df, keys, folder)


def load_progress(loaded: DataFrame, folder: str) -> StreamJob:
    """Monitor loads by counting total rows, failed rows and rows without a fragment per source and UTC minute."""
    is_failed_sql = f"coalesce({', '.join(KEYS)}) IS NULL"
    counts_df = loaded.groupBy(
        "source", truncate_to_utc_minute("created").alias("minute_start")
    ).agg(
        expr("count(*) AS n_rows"),
        expr(f"count_if({is_failed_sql}) AS n_failed"),
        expr(
            f"count_if(NOT ({is_failed_sql}) AND fragment_h4 IS NULL) AS n_without_fragment"
        ),
    )
    return upsert_into_table(counts_df, ["source", "minute_start"], folder)


def parent_register(loaded: DataFrame, folder: str) -> StreamJob:
    """Maintain a registry of standardised molecules with their earliest load and number of distinct raw forms.

    A late-arriving row with an older timestamp replaces the recorded earliest load.
    """
    keyed_df = loaded.filter("h4 IS NOT NULL").selectExpr(
        "h4", "h5", "struct(created, source, id) AS origin"
    )
    registry_df = (
        _with_first_occurrences(keyed_df, ["h4", "h5"])
        .groupBy("h4")
        .agg(F.min("origin").alias("first"), count("is_first").alias("n_forms"))
        .selectExpr(
            "h4",
            *(
                f"first.{field} AS first_{field}"
                for field in ("created", "source", "id")
            ),
            "n_forms",
        )
    )
    return upsert_into_table(registry_df, ["h4"], folder)

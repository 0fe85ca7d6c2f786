"""Jobs that rewrite or dump the fragment table. Rewrites are atomic: an interruption leaves the old or new version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, expr

from ringwright.operators.export import write_result_files
from ringwright.operators.loading import delivered_rows, quarantine_malformed
from ringwright.operators.result_lines import parse_lines
from ringwright.operators.skew import balanced_join
from ringwright.sources.fragment_table import folder_table, working_table
from ringwright.sources.scratch import materialize, new_scratch_path
from ringwright.sources.tables import LOADED_COLUMNS, RESULT_FIELDS, Tables, read_table
from ringwright.sources.text_files import read_lines

_STRUCTURE_KEY = ["source", "id"]


def fragment_table_upsert(
    spark: SparkSession,
    data: Tables,
    table_folder: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Upsert the requested files into the table and return the updated table.

    For each incoming source and id, the deduplicated rows from its latest request replace all
    existing rows. Other rows are unchanged, including their load timestamps.
    """
    table = working_table(spark, data, table_folder)
    requests = read_table(spark, data, "load_requests")
    parsed = parse_lines(read_table(spark, data, "result_lines"))
    quarantine_malformed(parsed, quarantine, requests)

    latest_requests = requests.groupBy("source", "file_name").agg(
        F.max("request_id").alias("request_id")
    )
    incoming = materialize(
        delivered_rows(parsed, latest_requests).distinct(), "offered-rows"
    )
    latest_per_key = incoming.groupBy(_STRUCTURE_KEY).agg(
        F.max("request_id").alias("winner")
    )
    upserts = balanced_join(incoming, latest_per_key, _STRUCTURE_KEY).filter(
        "request_id = winner"
    )
    unchanged = balanced_join(table.read(), latest_per_key, _STRUCTURE_KEY, "anti")
    table.replace(
        unchanged.unionByName(
            upserts.withColumn("created", current_timestamp()).select(LOADED_COLUMNS)
        )
    )
    return table.read().drop("created")


def fragment_table_compaction(
    spark: SparkSession, data: Tables, table_folder: str | None = None
) -> DataFrame:
    """Write a new table version containing only the deduplicated rows from each structure's latest file.

    If the table does not exist yet, ``loaded_fragments`` is used as the input. Returns the compacted
    rows with ``n_copies``, the number of copies of each row before deduplication.
    """
    table = folder_table(spark, table_folder)
    existing = (
        table.read()
        if table.current_version()
        else read_table(spark, data, "loaded_fragments")
    )
    # Most structures come from a single file and have no superseded rows, so exclude them from the lookup.
    reloaded = materialize(
        existing.groupBy(*_STRUCTURE_KEY, "batch_file")
        .agg(F.max("created").alias("created"))
        .groupBy(_STRUCTURE_KEY)
        .agg(
            expr("max(struct(created, batch_file)).batch_file AS latest_file"),
            count("*").alias("n_files"),
        )
        .filter("n_files > 1"),
        "reloaded-structures",
    )
    compacted = materialize(
        balanced_join(existing, reloaded, _STRUCTURE_KEY, "left")
        .filter("latest_file IS NULL OR batch_file = latest_file")
        .groupBy(*RESULT_FIELDS, "source", "batch_file")
        .agg(F.max("created").alias("created"), count("*").alias("n_copies"))
        .select(*LOADED_COLUMNS, "n_copies"),
        "compacted-rows",
    )
    table.replace(compacted)
    return compacted


def fragment_table_dump(
    spark: SparkSession, data: Tables, output: str | None = None
) -> DataFrame:
    """Dump the table to result files and return the rows the loader would read from them.

    Rows containing a tab, line break or double quote are quarantined in ``_set_aside``. The format does not
    distinguish nulls from empty strings: both are read back as empty mid-line and as null at the end of a line.
    """
    output = output or new_scratch_path(spark, "table-dump")
    write_result_files(
        read_table(spark, data, "loaded_fragments").select(RESULT_FIELDS), output
    )
    return parse_lines(read_lines(spark, output)).filter("good").select(RESULT_FIELDS)

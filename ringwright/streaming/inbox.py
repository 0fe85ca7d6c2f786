"""Streaming file sources. Files must appear in the input directory atomically, e.g. by being moved there."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ringwright.sources.tables import SCHEMAS
from ringwright.sources.text_files import tag_lines

FILES_PER_BATCH = 1000

# By default, Spark skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(folder)
    )


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream text files from a directory and its subdirectories as ``file_name`` and ``line_text`` rows."""
    return tag_lines(
        _create_stream_reader(spark, files_per_batch).text(
            folder, recursiveFileLookup=True
        )
    )

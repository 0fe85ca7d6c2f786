"""Read plain text files as one row per line, tagged with the source file. Lines are not trimmed or unquoted.

A UTF-8 byte order mark (BOM) at the start of a file is treated as an encoding marker and stripped
from the first line; anywhere else it is preserved as a regular character.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, substring_index

from ringwright.sources.scratch import materialize

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def full_path(qualified_path: str) -> str:
    """Normalize a qualified file path to the format used to tag its lines."""
    return qualified_path.replace(":///", ":/")


def _decode_path_sql(metadata_field: str) -> str:
    """Return a SQL expression that decodes a URI-encoded path from Spark's file metadata."""
    return f"replace(url_decode(replace(_metadata.{metadata_field}, '+', '%2B')), ':///', ':/')"


def _scan(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read each distinct path recursively as text, escaping glob characters."""
    paths = [paths] if isinstance(paths, str) else paths
    escaped_paths = [
        _GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in dict.fromkeys(paths)
    ]
    # Cap file listing parallelism; with many paths, Spark would otherwise launch one task per path.
    original_parallelism = spark.conf.get(_LISTING_PARALLELISM_SETTING)
    spark.conf.set(
        _LISTING_PARALLELISM_SETTING,
        min(int(original_parallelism), 4 * spark.sparkContext.defaultParallelism),
    )
    try:
        return spark.read.text(escaped_paths, recursiveFileLookup=True)
    finally:
        spark.conf.set(_LISTING_PARALLELISM_SETTING, original_parallelism)


def tag_lines(text_df: DataFrame, full_paths: bool = False) -> DataFrame:
    """Select ``file_name`` and ``line_text`` from a batch or streaming text source."""
    file_name_sql = _decode_path_sql("file_path" if full_paths else "file_name")
    return text_df.selectExpr(f"{file_name_sql} AS file_name", "value AS line_text")


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], full_paths: bool = False
) -> DataFrame:
    """Read all lines from the given files or directories, tagged with the file's base name or full path."""
    return tag_lines(_scan(spark, paths), full_paths)


def read_numbered_lines(
    spark: SparkSession, paths: str | Sequence[str], full_paths: bool = False
) -> DataFrame:
    """Read lines like ``read_lines``, adding a 1-based ``line_no`` within each file.

    Large files are still read in multiple splits: lines are counted per split, and the cumulative
    counts give each split's line offset within its file.
    """
    indexed_df = _scan(spark, paths).selectExpr(
        f"{_decode_path_sql('file_path')} AS path",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    lines_df = materialize(indexed_df, "placed-lines")
    splits_df = lines_df.groupBy("path", "split").agg(
        count("*").alias("n"), F.max("place").alias("last")
    )
    line_offset = F.sum("n").over(Window.partitionBy("path").orderBy("split")) - col(
        "last"
    )
    file_name = col("path") if full_paths else substring_index("path", "/", -1)
    return lines_df.join(
        splits_df.select("path", "split", line_offset.alias("shift")), ["path", "split"]
    ).select(
        file_name.alias("file_name"), expr("place + shift AS line_no"), "line_text"
    )

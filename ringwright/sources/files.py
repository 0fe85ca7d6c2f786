"""Utilities for file metadata and marker files on any Hadoop-compatible file system.

PySpark has no API for these operations, so they use the Hadoop FileSystem API through the session's JVM.
"""

import os
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession

# Spark's readers skip files whose names start with one of these.
HIDDEN_PREFIXES = ("_", ".")

_OUTPUT_PREFIXES = ("part-", "_", ".part-", "._")
_FILE_SAMPLE_SIZE = 16
_FILE_COUNT_THRESHOLD = 16


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and the fully qualified path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, locally or on a Hadoop file system. It need not be a valid path."""
    try:
        file_system, hadoop_path = resolve_path(spark, path)
        return os.path.isfile(path) or file_system.isFile(hadoop_path)
    except (IllegalArgumentException, Py4JJavaError):
        return os.path.isfile(path)


def _iter_visible_files(jvm, file_system, directory) -> Iterator[str]:
    """Recursively yield the paths of non-hidden files in a directory.

    Py4J calls are slow, so the paths in a large leaf directory are fetched in a single batch.
    """
    statuses = file_system.listStatus(directory)
    if (
        len(statuses) > _FILE_COUNT_THRESHOLD
        and file_system.getContentSummary(directory).getDirectoryCount() == 1
    ):
        hadoop_paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        paths = (
            jvm.scala.Predef.genericWrapArray(hadoop_paths).mkString("\0").split("\0")
        )
        yield from (
            path
            for path in paths
            if not path.rpartition("/")[2].startswith(HIDDEN_PREFIXES)
        )
        return
    for status in statuses:
        if not (hadoop_path := status.getPath()).getName().startswith(HIDDEN_PREFIXES):
            yield from (
                [hadoop_path.toString()]
                if status.isFile()
                else _iter_visible_files(jvm, file_system, hadoop_path)
            )


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Return the qualified paths of all non-hidden files at or under ``path``, sorted by base name."""
    file_system, hadoop_path = resolve_path(spark, path)
    if file_system.getFileStatus(hadoop_path).isFile():
        if hadoop_path.getName().startswith(HIDDEN_PREFIXES):
            raise ValueError(
                f"{path}: Spark does not read files whose names start with '_' or '.'"
            )
        return [hadoop_path.toString()]
    paths = _iter_visible_files(spark._jvm, file_system, hadoop_path)
    return sorted(
        paths, key=lambda file_path: (file_path.rpartition("/")[2], file_path)
    )


def check_replaceable(
    spark: SparkSession, directory: str, *extra_prefixes: str
) -> None:
    """Raise if a directory contains anything but previous output, to prevent data loss from a mistyped path."""
    for name in list_names(spark, directory):
        if not name.startswith(_OUTPUT_PREFIXES + extra_prefixes):
            raise FileExistsError(
                f"{directory} is not replaced, because {name} does not look like earlier output"
            )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input files by sampling them. Return 0 if there are none."""
    spark, uris = df.sparkSession, df.inputFiles()
    sizes = []
    for uri in uris[:: len(uris) // _FILE_SAMPLE_SIZE + 1]:
        file_system, hadoop_path = resolve_path(spark, spark._jvm.java.net.URI(uri))
        sizes.append(file_system.getFileStatus(hadoop_path).getLen())
    return sum(sizes) * len(uris) // len(sizes) if sizes else 0


def write_small_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small file, such as a marker, by writing a temporary file and renaming it."""
    file_system, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = file_system.create(temp_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.isFile(hadoop_path):
        raise FileNotFoundError(f"{path} is not a file")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()

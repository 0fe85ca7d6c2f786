"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ringwright.sources.files import resolve_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[list[str] | None] = ContextVar("intermediate_tables", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ringwright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle cleanup within the block, so each action's shuffle files are deleted when it ends."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize(
    df: DataFrame, label: str, partition_by: str | None = None, codec: str = "zstd"
) -> DataFrame:
    """Checkpoint a DataFrame to a Parquet table that survives executor loss, and read it back.

    This truncates the lineage and lets Spark plan later joins from the table's actual size. If
    ``partition_by`` names the last column, filters on that column benefit from partition pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    if (tracked_paths := _scope.get()) is not None:
        tracked_paths.append(path)
    with releasing_shuffles(spark):
        df.write.parquet(path, partitionBy=partition_by, compression=codec)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Track the tables that ``materialize`` writes within the block and delete them on exit.

    Results that have not been written elsewhere can no longer be read after the block exits.
    """
    tracked_paths: list[str] = []
    token = _scope.set(tracked_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for path in tracked_paths:
            file_system, hadoop_path = resolve_path(spark, path)
            file_system.delete(hadoop_path, True)


def materialize_with_cleanup(
    spark: SparkSession,
    build_df: Callable[[], DataFrame],
    label: str,
    codec: str = "zstd",
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables that it created."""
    outer_scope = _scope.get()
    with intermediate_tables(spark):
        result = build_df()
        _scope.set(outer_scope)
        return materialize(result, label, codec=codec)

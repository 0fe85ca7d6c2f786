"""Exactly-once streaming sinks, each checkpointed in its job's directory."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ringwright.operators.skew import prefilter_for_join
from ringwright.sources import files
from ringwright.sources.scratch import intermediate_tables, materialize

log = logging.getLogger(__name__)

SNAPSHOT_INTERVAL = 50

_BATCH_PREFIX = "batch-"


@dataclass(frozen=True)
class StreamJob:
    """A stream configured with its sink. ``result()`` reads the output of the committed batches."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start or resume the query with a processing-time trigger. Spark logs each batch's progress."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> StreamingQuery:
        """Process all data available since the last checkpoint, log the batches' observed metrics, and stop."""
        query = self.writer.trigger(availableNow=True).start()
        query.awaitTermination()
        for progress in query.recentProgress:
            log.info(
                "batch %d: %d rows read %s",
                progress.batchId,
                progress.numInputRows,
                progress.observedMetrics,
            )
        return query


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where each batch writes only its changed rows.

    Each batch overwrites its own directory, so retries after a crash are idempotent. Reads return the
    latest row per key. A full snapshot is written every ``snapshot_every`` batches, and reads start
    from the latest snapshot.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    snapshot_every: int = SNAPSHOT_INTERVAL

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert or update the rows of one batch."""
        changes_df = batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        if batch_id % self.snapshot_every == 0 and (
            previous_paths := self._finished(before=batch_id)
        ):
            changes_df = self._latest(
                self._changes(batch_df.sparkSession, previous_paths).unionByName(
                    changes_df
                )
            )
        writer = changes_df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self._path(batch_id))

    def read(self) -> DataFrame:
        """Return the latest row per key across the committed batches."""
        return self._latest(self._changes(self.spark, self._finished())).drop(
            "batch_id"
        )

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/{_BATCH_PREFIX}{batch_id:010d}"

    def _finished(self, before: int | None = None) -> list[str]:
        """List committed batch directories, newest first, back to and including the latest snapshot."""
        paths = []
        for name in reversed(files.list_names(self.spark, self.folder)):
            batch_id = int(name.removeprefix(_BATCH_PREFIX))
            if (before is None or batch_id < before) and files.exists(
                self.spark, f"{self._path(batch_id)}/_SUCCESS"
            ):
                paths.append(self._path(batch_id))
                if batch_id % self.snapshot_every == 0:
                    break
        return paths

    def _changes(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch_id", LongType())])
        return spark.read.schema(schema).parquet(*paths)

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return (
            changes_df.groupBy(*self.keys)
            .agg(expr("max_by(struct(*), batch_id) AS latest"))
            .select("latest.*")
        )


def append_to_table(
    stream_df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append a stream's rows to the Parquet table ``<folder>/table``."""
    spark = stream_df.sparkSession
    table_path = f"{folder}/table"
    writer = stream_df.writeStream.format("parquet").options(
        path=table_path, checkpointLocation=f"{folder}/checkpoint"
    )
    return StreamJob(
        writer.partitionBy(*partition_by),
        lambda: spark.read.schema(stream_df.schema).parquet(table_path),
    )


def upsert_into_table(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    lookup_df: DataFrame | None = None,
) -> StreamJob:
    """Upsert the results of a streaming aggregation into ``<folder>/table``.

    Changed rows are enriched from the optional ``lookup_df``, which must have at most one row per key.
    They are materialized first, so that a typical batch can prefilter the lookup table instead of shuffling it.
    """
    schema = (
        aggregated_df.schema
        if lookup_df is None
        else lookup_df.join(aggregated_df, list(keys), "right").schema
    )
    table = KeyedTable(aggregated_df.sparkSession, f"{folder}/table", schema, keys)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with intermediate_tables(batch_df.sparkSession):
            if lookup_df is not None:
                batch_df = materialize(batch_df, "changed-rows")
                batch_df = prefilter_for_join(lookup_df, batch_df, keys).join(
                    batch_df, list(keys), "right"
                )
            table.upsert(batch_df, batch_id)

    writer = aggregated_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return StreamJob(writer.foreachBatch(write_batch), table.read)

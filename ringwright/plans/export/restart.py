"""A compound export that can resume after an interruption without losing or repeating work.

The output directory contains the run's plan (``run=<id>``) and one export per ``molregno`` range under
``ranges``. Each completed range gets a ``_DONE`` marker, and ``_SUCCESS`` is written once all are complete.
"""

import logging
import re
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, when

from ringwright.operators.export import read_export, write_export
from ringwright.operators.ordering import in_key_range, compute_quantile_bounds
from ringwright.operators.profiles import MOLFILE_RINGS, Profile
from ringwright.operators.skew import get_shuffle_partitions
from ringwright.sources import files
from ringwright.sources.scratch import materialize

log = logging.getLogger(__name__)

_PLAN_SCHEMA = "range_no int, lower_bound bigint, upper_bound bigint"


def resolve_output_path(spark: SparkSession, path: str) -> str:
    """Return the ``ranges`` subdirectory for a restartable run, else ``path``. Raise if the export is incomplete."""
    names = [] if files.is_file(spark, path) else files.list_names(spark, path)
    is_run_dir = any(name.startswith("run=") for name in names)
    if "_temporary" in names or is_run_dir and "_SUCCESS" not in names:
        raise ValueError(f"the export in {path} is not complete")
    return f"{path}/ranges" if is_run_dir else path


def _partition_by_range(compounds: DataFrame, ranges: list[Row]) -> DataFrame:
    """Materialize the given ranges in one scan, partitioned by ``range_no`` so each can be read independently."""
    range_exprs = (
        when(in_key_range("molregno", lower, upper), range_no)
        for range_no, lower, upper in ranges
    )
    with_range_no = compounds.withColumn("range_no", coalesce(*range_exprs)).dropna(
        subset="range_no"
    )
    return materialize(with_range_no, "compounds", partition_by="range_no")


@dataclass(frozen=True)
class RestartableExport:
    """An export of one registry snapshot. Reusing a ``run_id`` resumes it; a new one overwrites the directory."""

    spark: SparkSession
    folder: str
    run_id: str
    ranges: int = 16
    profile: Profile = MOLFILE_RINGS

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[\w.-]+", self.run_id, re.ASCII):
            raise ValueError(
                "a run id may hold letters, digits, dots, dashes and underscores"
            )

    @property
    def _plan_folder(self) -> str:
        return f"{self.folder}/run={self.run_id}"

    def _range_folder(self, range_no: int) -> str:
        return f"{self.folder}/ranges/{range_no:05d}"

    def _done_marker(self, range_no: int) -> str:
        return f"{self._range_folder(range_no)}/_DONE"

    def _plan(self) -> list[Row]:
        return sorted(
            self.spark.read.schema(_PLAN_SCHEMA).json(self._plan_folder).collect()
        )

    def _begin(self, compounds: DataFrame) -> None:
        """Overwrite any previous output with the plan, so that restarts use the same ranges."""
        files.check_replaceable(self.spark, self.folder, "run=", "ranges")
        range_bounds = pairwise(
            [None, *compute_quantile_bounds(compounds, "molregno", self.ranges), None]
        )
        rows = [
            (range_no, *bounds, self.run_id)
            for range_no, bounds in enumerate(range_bounds)
        ]
        (
            self.spark.createDataFrame(rows, f"{_PLAN_SCHEMA}, run string")
            .repartition(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
            .partitionBy("run")
            .json(self.folder)
        )

    def is_complete(self) -> bool:
        """Return whether the directory contains the complete output of this run."""
        return all(
            files.exists(self.spark, path)
            for path in (self._plan_folder, f"{self.folder}/_SUCCESS")
        )

    def run(self, compounds: DataFrame, max_ranges: int | None = None) -> list[int]:
        """Export the pending ranges, up to ``max_ranges`` if given, and return their range numbers."""
        if self.is_complete():
            return []
        if not files.exists(self.spark, self._plan_folder):
            self._begin(compounds)
        pending = [
            row
            for row in self._plan()
            if not files.exists(self.spark, self._done_marker(row.range_no))
        ]
        batch = pending[:max_ranges]
        staged = _partition_by_range(compounds, batch) if batch else None
        for range_no, *_ in batch:
            range_df = staged.filter(col("range_no") == range_no).drop("range_no")
            export = write_export(
                self.profile(range_df.repartition(get_shuffle_partitions(range_df))),
                self._range_folder(range_no),
            )
            files.write_small_file(
                self.spark, self._done_marker(range_no), str(export.counts)
            )
        if len(batch) == len(pending):
            files.write_small_file(self.spark, f"{self.folder}/_SUCCESS")
        log.info(
            "run %s: %d ranges exported, %d to go",
            self.run_id,
            len(batch),
            len(pending) - len(batch),
        )
        return [row.range_no for row in batch]

    def rows(self) -> DataFrame:
        """Read the exported rows back from the output files. Raise if the run is incomplete."""
        if not self.is_complete():
            raise RuntimeError(f"run {self.run_id} in {self.folder} is not complete")
        range_paths = [self._range_folder(row.range_no) for row in self._plan()]
        return reduce(
            DataFrame.union, (read_export(self.spark, path) for path in range_paths)
        )

    def summary(self) -> DataFrame:
        """Return the row count, fragment count and failure flag for each exported id."""
        return (
            self.rows()
            .groupBy("struc_id")
            .agg(
                count("*").alias("n_rows"),
                count("fragment_h4").alias("n_fragments"),
                expr("every(h4 IS NULL) AS failed"),
            )
        )

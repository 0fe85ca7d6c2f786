"""Flatten enriched structures and write them as result files."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    isnull,
    lit,
    map_keys,
    map_values,
    size,
    when,
)

from ringwright.operators.profiles import NO_STRUCTURE
from ringwright.operators.skew import repeat_rows
from ringwright.sources import files
from ringwright.sources.result_files import (
    has_unsafe_characters,
    read_exported_rows,
    result_writer,
)
from ringwright.sources.scratch import materialize, new_scratch_path
from ringwright.sources.tables import KEYS

log = logging.getLogger(__name__)

# Side tables inside an export folder. Result file readers skip them, and the next export overwrites them.
PROBLEMS_TABLE = "_problems"
QUARANTINE_TABLE = "_set_aside"

# SQL expressions for one input row's contribution to each metric.
_INPUT_COUNTS = {
    "input_rows": "1",
    "fragment_rows": "nvl2(fragments, size(fragments), 0)",
    "failed": "int(error IS NOT NULL)",
    "no_structure": f"int(error = '{NO_STRUCTURE}')",
    "not_standardised": "int(NOT standardised)",
    "without_fragments": "int(error IS NULL AND fragments IS NULL)",
}


@dataclass(frozen=True)
class ExportCounts:
    """Row counts for one export. ``failed`` includes ``no_structure``; ``output_rows`` includes ``set_aside``."""

    input_rows: int
    output_rows: int
    fragment_rows: int
    failed: int
    no_structure: int
    not_standardised: int
    without_fragments: int
    set_aside: int


@dataclass(frozen=True)
class Export:
    """A completed export, backed by materialized data.

    ``rows`` contains both the written and the quarantined rows. ``structures`` contains the profile
    output for each input, with its ``problems``.
    """

    folder: str
    counts: ExportCounts
    rows: DataFrame
    structures: DataFrame


def with_problems(enriched: DataFrame) -> DataFrame:
    """Add a ``problems`` array to a profile's output, and null the large ``structure`` text where it is empty."""
    problems = array(
        "error",
        when(~col("standardised"), "not_standardised"),
        when(isnull("error") & isnull("fragments"), "no_fragments"),
    )
    annotated = enriched.withColumn("problems", array_compact(problems))
    return annotated.withColumn(
        "structure", when(size("problems") > 0, col("structure"))
    )


def flatten(enriched: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode to one row per structure and fragment, with ``extra_cols``. A structure with none keeps one row."""
    fragments = explode_outer("fragments").alias("fragment_h4", "fragment_smiles")
    return enriched.select("struc_id", *KEYS, fragments, *extra_cols)


def _or_optional(condition: Column, other: Column | None) -> Column:
    return condition if other is None else condition | other


def write_result_files(
    df: DataFrame,
    folder: str,
    quarantine_when: Column | None = None,
    valid_df: DataFrame | None = None,
) -> dict[str, int]:
    """Write eight-column rows as result files, overwriting existing output, and return the row counts.

    Rows that contain unsafe characters or match ``quarantine_when`` are quarantined in the Parquet
    table ``_set_aside`` inside the folder, which requires a second pass over ``df``. Additional rows
    that are already known to be valid can be passed as ``valid_df`` and are read only once.
    """
    files.check_replaceable(df.sparkSession, folder)
    is_quarantined = _or_optional(has_unsafe_characters(*df.columns), quarantine_when)
    metrics = Observation()
    flagged = df.withColumn("aside", is_quarantined)
    flagged = (
        flagged
        if valid_df is None
        else flagged.union(valid_df.withColumn("aside", lit(False)))
    )
    flagged = flagged.observe(
        metrics, count("*").alias("output_rows"), count_if("aside").alias("set_aside")
    )
    result_writer(flagged.filter("NOT aside").drop("aside")).save(folder)
    if metrics.get["set_aside"]:
        df.filter(is_quarantined).write.parquet(f"{folder}/{QUARANTINE_TABLE}")
        log.warning(
            "%d rows do not fit a result file, see %s/%s",
            metrics.get["set_aside"],
            folder,
            QUARANTINE_TABLE,
        )
    return metrics.get


def write_export(
    df: DataFrame,
    folder: str | None = None,
    quarantine_when: Column | None = None,
    count_col: str | None = None,
) -> Export:
    """Write a profile's output to a folder of result files, and report problem structures in ``_problems``.

    The profile runs once and is materialized as the source for the files and reports. Metrics are
    observed during those writes. Structures with a problem or a quarantined row go to a separate
    partition, the only one the reports scan. ``quarantine_when`` is an additional quarantine condition
    on id and keys. ``count_col`` optionally names a column with the number of input rows each row represents.
    """
    folder = folder or new_scratch_path(df.sparkSession, "fragments")
    files.check_replaceable(df.sparkSession, folder)
    metrics = Observation()
    totals = [
        expr(f"nvl(sum({count_col or 1} * {value}), 0) AS {name}")
        for name, value in _INPUT_COUNTS.items()
    ]
    is_unsafe = has_unsafe_characters(
        "struc_id", *KEYS, map_keys("fragments"), map_values("fragments")
    )
    is_regular = _or_optional(
        is_unsafe | (size("problems") > 0), quarantine_when
    ).eqNullSafe(False)
    flagged = with_problems(df.observe(metrics, *totals)).withColumn(
        "regular", is_regular
    )
    table = materialize(flagged, "enriched", partition_by="regular")

    def flatten_where(condition: str) -> DataFrame:
        structures = table.filter(condition)
        return flatten(repeat_rows(structures, count_col) if count_col else structures)

    output_counts = write_result_files(
        flatten_where("NOT regular"), folder, quarantine_when, flatten_where("regular")
    )
    counts = ExportCounts(**metrics.get, **output_counts)
    if counts.failed or counts.not_standardised or counts.without_fragments:
        report_path = f"{folder}/{PROBLEMS_TABLE}"
        problems_df = table.filter("NOT regular AND size(problems) > 0")
        problems_df.select("struc_id", "structure", "problems").write.parquet(
            report_path
        )
        message = "%d inputs failed, %d were not standardised and %d have no fragments, see %s"
        log.warning(
            message,
            counts.failed,
            counts.not_standardised,
            counts.without_fragments,
            report_path,
        )
    # Files written by the same task share the number after "part-".
    partitions = {uri.rpartition("/")[2].split("-")[1] for uri in table.inputFiles()}
    log.info("exported %d partitions to %s: %s", len(partitions), folder, counts)
    return Export(folder, counts, flatten_where("true"), table.drop("regular"))


def read_side_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read an export's ``PROBLEMS_TABLE`` or ``QUARANTINE_TABLE``, or return None if it had no such rows."""
    if not files.exists(spark, f"{folder}/{name}"):
        return None
    return spark.read.parquet(f"{folder}/{name}/part-*")


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read all rows of an export folder, including quarantined rows."""
    exported = read_exported_rows(spark, folder)
    quarantined = read_side_table(spark, folder, QUARANTINE_TABLE)
    return exported if quarantined is None else exported.union(quarantined)

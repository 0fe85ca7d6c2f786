"""Source registries for exports, backed by Parquet tables or the same tables in a database."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ringwright.operators.relations import (
    COMPOUND_TYPE,
    compound_structures,
    sample_structures,
)
from ringwright.sources.jdbc import Database
from ringwright.sources.tables import Tables, read_table

_NAME_SETTINGS = ["sample_table", "compound_table", "id_table", "id_column"]


@dataclass(frozen=True)
class TableRegistry:
    """A registry backed by Parquet tables or DataFrames."""

    spark: SparkSession
    data: Tables

    def samples(self, among: DataFrame | None = None) -> DataFrame:
        """Return samples that have a structure. ``among`` is ignored because a full scan is needed either way."""
        return sample_structures(read_table(self.spark, self.data, "samples"))

    def compounds(self) -> DataFrame:
        """Return one row per compound and public id."""
        tables = (
            read_table(self.spark, self.data, name)
            for name in ("compound_structures", "public_ids")
        )
        return compound_structures(*tables)

    def listed_ids(self) -> DataFrame:
        """Return the lines of the id lists, with each line's text as ``struc_id``."""
        return read_table(self.spark, self.data, "id_list_lines").withColumnRenamed(
            "line_text", "struc_id"
        )


@dataclass(frozen=True)
class DatabaseRegistry:
    """A JDBC registry that pushes filters, joins and column pruning down to the database."""

    database: Database
    sample_table: str = "samples"
    compound_table: str = "compound_structures"
    id_table: str = "public_ids"
    id_column: str = "public_id"
    bounds: tuple[int, int] | None = None

    def samples(self, among: DataFrame | None = None) -> DataFrame:
        """Read samples with a structure in parallel, optionally filtered to the ``struc_id`` values in ``among``."""
        query = f"SELECT sample_id, smiles_iso FROM {self.sample_table} WHERE smiles_iso IS NOT NULL"
        if among is None:
            df = self.database.read_slices(query, "sample_id")
        else:
            df = self.database.read_matching(
                query, "sample_id", among.select("struc_id")
            )
        return df.toDF("struc_id", "structure")

    def compounds(self) -> DataFrame:
        """Return one row per compound and public id, read in parallel by ``molregno`` range."""
        query = f"""
            SELECT ids.{self.id_column} AS struc_id, compounds.molregno, compounds.molfile, ids.entity_type
            FROM {self.compound_table} compounds JOIN {self.id_table} ids ON ids.entity_id = compounds.molregno
            WHERE ids.entity_type = '{COMPOUND_TYPE}'"""
        df = self.database.read_ranges(query, "molregno", self.bounds)
        # Many database collations ignore case or trailing spaces, so reapply the filter as a binary comparison.
        exact_matches = df.filter(f"binary(entity_type) = binary('{COMPOUND_TYPE}')")
        return exact_matches.selectExpr(
            "struc_id AS struc_id",
            "bigint(molregno) AS molregno",
            "molfile AS structure",
        )

    def molfile_checksums(self) -> DataFrame:
        """Return each compound's range partition number and molfile MD5, for verifying a copy of the registry."""
        query = f"SELECT molregno, molfile FROM {self.compound_table}"
        return self.database.read_ranges(query, "molregno", self.bounds).selectExpr(
            "bigint(molregno) AS molregno",
            "spark_partition_id() AS range_no",
            "md5(molfile) AS molfile_md5",
        )


Registry = TableRegistry | DatabaseRegistry


def open_registry(spark: SparkSession, settings: Mapping[str, str]) -> Registry:
    """Open the registry at the ``url`` setting, which is a JDBC URL or a directory of Parquet tables."""
    if not settings["url"].startswith("jdbc:"):
        return TableRegistry(spark, settings["url"])
    name_overrides = {key: settings[key] for key in _NAME_SETTINGS if key in settings}
    bounds = None
    if "upper_bound" in settings:
        bounds = int(settings.get("lower_bound", 0)), int(settings["upper_bound"])
    return DatabaseRegistry(
        Database.from_settings(spark, settings), bounds=bounds, **name_overrides
    )

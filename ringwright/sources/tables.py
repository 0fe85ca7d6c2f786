"""Input table schemas and helpers for reading and writing tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ringwright.sources.files import check_replaceable
from ringwright.sources.scratch import new_scratch_path

Tables = str | Mapping[str, DataFrame]
"""Job input: a directory of ``<name>.parquet`` tables, or a mapping from table name to DataFrame."""

KEYS = ["h1", "h2", "h3", "h4", "h5"]
RESULT_FIELDS = ["id", *KEYS, "fragment_h4", "fragment_smiles"]
LOADED_COLUMNS = [*RESULT_FIELDS, "source", "created", "batch_file"]

SCHEMAS = {
    "samples": "sample_id string, smiles_iso string, registered_at timestamp",
    "compound_structures": "molregno bigint, molfile string",
    "public_ids": "public_id string, entity_type string, entity_id bigint",
    "id_list_lines": "list_file string, line_no bigint, line_text string",
    "result_lines": "file_name string, line_no bigint, line_text string",
    "load_requests": "request_id bigint, run_id bigint, source string, file_name string",
    "loaded_fragments": (
        "id string, h1 string, h2 string, h3 string, h4 string, h5 string, fragment_h4 string, "
        "fragment_smiles string, source string, created timestamp, batch_file string"
    ),
    "fragment_searches": "search_id bigint, fragment_h4 string",
    "assay_labels": "id string, assay_id bigint, active int",
    "submissions": "submission_id bigint, structure string",
    "documents": "doc_id bigint, text string",
}


def read_table(spark: SparkSession, data: Tables, name: str) -> DataFrame:
    """Read an input table with exactly the columns and types of its declared schema."""
    if isinstance(data, Mapping):
        fields = (field.split() for field in SCHEMAS[name].split(", "))
        return data[name].selectExpr(
            *(
                f"cast({column} AS {data_type}) AS {column}"
                for column, data_type in fields
            )
        )
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data}/{name}.parquet")


def write_table(df: DataFrame, path: str | None, label: str = "table") -> DataFrame:
    """Write a job's result as a Parquet table, overwriting previous output, and return the table.

    If no path is given, write to a new scratch subdirectory prefixed with ``label``.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, label)
    check_replaceable(spark, path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

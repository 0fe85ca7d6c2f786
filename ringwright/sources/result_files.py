"""Read and write the TSV result files produced by the export and consumed by the loader."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat_ws, split

from ringwright.sources.tables import KEYS

HEADER = ["STRUC_ID", "H1", "H2", "H3", "H4", "H5", "FRAGMENT_H4", "FRAGMENT_SMILES"]
EXPORT_COLUMNS = ["struc_id", *KEYS, "fragment_h4", "fragment_smiles"]

# The loader splits lines on tabs and never unquotes, so values must be written verbatim. The writer quotes a
# first field that starts with the comment character, so that is set to a double quote, which no value contains.
_VERBATIM_CSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "comment": '"',
    "lineSep": "\n",
}


def has_unsafe_characters(*columns: Column | str) -> Column:
    """Check whether any of the string or string array columns contains a tab, line break or double quote."""
    return concat_ws("", *columns).rlike('[\t\r\n"]')


def result_writer(df: DataFrame) -> DataFrameWriter:
    """Return a TSV writer that overwrites existing output and adds the header to each file.

    The first eight columns are the output fields; any remaining columns are for partitioning.
    """
    renamed = df.toDF(*HEADER, *df.columns[len(HEADER) :])
    return (
        renamed.write.mode("overwrite").format("csv").options(**_VERBATIM_CSV_OPTIONS)
    )


def read_exported_rows(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the rows in an export directory exactly as they were exported, regardless of id format."""
    lines = spark.read.option("recursiveFileLookup", True).text(export_dir)
    fields = lines.filter(col("value") != "\t".join(HEADER)).select(
        split("value", "\t").alias("fields")
    )
    field_exprs = (
        f"nullif(fields[{index}], '') AS {name}"
        for index, name in enumerate(EXPORT_COLUMNS[1:], 1)
    )
    return fields.selectExpr("fields[0] AS struc_id", *field_exprs)

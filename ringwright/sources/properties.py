"""Read configuration files in the Java properties format."""

from pathlib import Path

from pyspark.sql import SparkSession

from ringwright.sources.files import read_small_file


def read_properties(spark: SparkSession, path: str) -> dict[str, str]:
    """Read a properties file from the local file system, falling back to cluster storage."""
    text = (
        Path(path).read_text(encoding="utf-8")
        if Path(path).is_file()
        else read_small_file(spark, path)
    )
    properties = spark._jvm.java.util.Properties()
    properties.load(spark._jvm.java.io.StringReader(text.removeprefix("\ufeff")))
    return dict(properties)

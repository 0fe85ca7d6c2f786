"""Composite keys that identify documents even when their ids are null or duplicated.

The key consists of ``place`` (the ``doc_id``, with nulls sorted last) and a hash of the text. Neither
is ever null, so null and duplicate ids do not conflate different texts or cause partition skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nvl, struct, xxhash64

DOCUMENT_KEY = ["place", "text_hash"]

_MAX_SORT_KEY = 2**63 - 1


def _key() -> list[Column]:
    sort_key = nvl(col("doc_id").cast("bigint"), lit(_MAX_SORT_KEY))
    return [sort_key.alias("place"), xxhash64("text").alias("text_hash")]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the document key, ``doc_id`` and ``text``."""
    return documents.select(*_key(), col("doc_id").cast("bigint"), "text")


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select the document key, and nest all input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(*_key(), struct("*").alias("row"))

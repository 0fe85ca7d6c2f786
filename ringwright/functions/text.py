"""Text normalization functions."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit, translate

_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def canonical_text(text: str) -> Column:
    """Normalize each line to lower-case words separated by single spaces, dropping empty lines.

    A word is a run of Unicode letters and numbers. Return null if no words remain.
    """
    cleaned = rf"regexp_replace(lower({text}), r'[^\p{{L}}\p{{N}}\n]+', ' ')"
    lines = rf"array_remove(transform(split({cleaned}, '\n'), line -> trim(line)), '')"
    return expr(rf"get(array_remove(array(array_join({lines}, '\n')), ''), 0)")


def normalize_id(raw_id: str) -> Column:
    """Trim spaces and byte order marks from an ID and convert its ASCII letters to upper case."""
    return translate(btrim(raw_id, lit(" \ufeff")), _ASCII_LOWER, _ASCII_LOWER.upper())

"""Helpers for adding and reshaping columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer

from ringwright.sources.tables import KEYS


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns in order, evaluating each exactly once per row.

    The optimizer inlines a regular column's expression into the filters and Python UDFs that use it.
    It does not inline through generators, so each value is exploded from a single-element array.
    Predicate pushdown still applies to filters on other columns.
    """
    for name, expression in columns.items():
        df = df.withColumn(name, explode_outer(array(expression)))
    return df


def explode_by_layer(df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot the layer keys into one row per ``layer`` (1 to 5) with its ``key``, keeping the given columns."""
    stack_args = ", ".join(f"{layer}, {key}" for layer, key in enumerate(KEYS, 1))
    return df.selectExpr(*columns, f"stack({len(KEYS)}, {stack_args}) AS (layer, key)")

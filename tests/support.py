"""Helpers for writing small input tables and comparing results as multisets of rows."""

from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ringwright.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(folder, **rows) -> str:
    """Write every input table to the folder as Parquet. Tables with no rows provided are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(", "))
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_table_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def read_fragment_sets(folder: str) -> dict[str, frozenset[str]]:
    """Return the fragment set for each ID that has at least one fragment."""
    fragment_sets = defaultdict(set)
    for struc_id, fragment in read_table_rows(
        folder, "loaded_fragments", "id", "fragment_h4"
    ):
        if fragment is not None:
            fragment_sets[struc_id].add(fragment)
    return {
        struc_id: frozenset(fragments) for struc_id, fragments in fragment_sets.items()
    }


def make_loaded_rows(fragment_sets) -> list[tuple]:
    """Build loaded_fragments rows from a mapping of ID to fragment keys."""
    created_at = datetime(2024, 1, 1, tzinfo=UTC)
    return [
        (struc_id, *[None] * 5, key, "C", "A", created_at, "a.csv")
        for struc_id, keys in fragment_sets.items()
        for key in keys
    ]


@contextmanager
def session_setting(spark, name: str, value: str):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(value)
    return value.timestamp() if isinstance(value, datetime) else value


def to_multiset(rows) -> Counter:
    """Count the occurrences of each normalized row in a DataFrame, Arrow table or iterable."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    elif isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def run_duckdb_query(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    expected = run_duckdb_query(folder, sql)
    assert result_df.columns == expected.column_names
    assert to_multiset(result_df) == to_multiset(expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

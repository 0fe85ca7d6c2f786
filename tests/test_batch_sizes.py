"""Check that Arrow batches sent to Python workers are bounded in size, regardless of the task's row count."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, when

from ringwright.operators.side_chains import enumerate_single_cuts
from ringwright.operators.structures import Notation, with_parent

MEGABYTE = 1024**2


def copies(spark, smiles: str, n_rows: int):
    return spark.range(n_rows, numPartitions=1).select(
        when(col("id") >= 0, smiles).alias("structure")
    )


def max_batch_bytes(df, column: str) -> int:
    @arrow_udf("bigint")
    def batch_bytes(values: pa.Array) -> pa.Array:
        return pa.repeat(values.nbytes, len(values))

    return df.select(F.max(batch_bytes(column))).first()[0]


def test_batch_size_is_bounded_for_large_molecule_cuts(spark):
    molecules_df = with_parent(
        copies(spark.newSession(), "C" * 240, 6), Notation.SMILES
    )
    assert (
        max_batch_bytes(enumerate_single_cuts(molecules_df, 2), "core") < 3 * MEGABYTE
    )


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "5000000")
    with_parent(copies(session, "C", 1), Notation.SMILES)
    assert session.conf.get(config_key) == "5000000"

"""Parse, standardise, key and fragment a column of structure strings. None of these steps triggers a shuffle."""

from collections.abc import Iterable
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from ringwright.functions import graph
from ringwright.functions.canonical import graph_key
from ringwright.functions.molfile import connection_table
from ringwright.functions.smiles import smiles_graph, smiles_tokens
from ringwright.functions.topology import label_graph
from ringwright.operators.columns import with_computed

# Computing graph keys uses about 20x the batch size in memory, in each of a task's several Python workers.
GRAPH_BATCH_BYTES = 2 * 1024**2

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class Notation(Enum):
    """Text format of a structure column."""

    SMILES = "smiles"
    MOLFILE = "molfile"


def with_graph(
    df: DataFrame, notation: Notation, text_col: str = "structure"
) -> DataFrame:
    """Parse ``text_col`` into a ``graph`` column, which is null for null or unparseable input.

    Sets the session's Arrow batch size to ``GRAPH_BATCH_BYTES`` if it is not already configured.
    Spark reads the setting at execution time, so it is not restored afterwards.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, GRAPH_BATCH_BYTES)
    if notation is Notation.SMILES:
        df = with_computed(
            df, _parsed=smiles_tokens(text_col), graph=smiles_graph("_parsed")
        )
    else:
        df = with_computed(
            df, _parsed=connection_table(text_col), graph=label_graph("_parsed")
        )
    return df.drop("_parsed")


def with_parent(
    df: DataFrame, notation: Notation, text_col: str = "structure"
) -> DataFrame:
    """Add ``graph``, its standardised ``parent``, and a ``standardised`` flag indicating success."""
    df = with_computed(with_graph(df, notation, text_col), parent=graph.parent("graph"))
    return df.withColumn("standardised", graph.component_count("parent") == 1)


def with_keys(df: DataFrame, layers: Iterable[int] = (1, 2, 3, 4)) -> DataFrame:
    """Add the parent keys ``h1`` to ``h4``, from coarsest to finest, and the full graph key ``h5``.

    ``h5`` is computed separately only if standardisation stripped atoms; otherwise it reuses ``h4``.
    """
    unstripped = expr("if(size(graph.atoms) > size(parent.atoms), graph, NULL)")
    keys = {f"h{layer}": graph_key("parent", layer) for layer in layers}
    return df.withColumns({**keys, "h5": graph_key(unstripped)}).withColumn(
        "h5", coalesce("h5", "h4")
    )

"""Profiles that derive keys and fragments from a ``structure`` column.

A profile is any DataFrame-to-DataFrame function that preserves the input rows and columns and
adds the following:

* ``h1`` to ``h4``: keys of the standardised structure, from coarse to fine;
* ``h5``: the finest key of the raw structure;
* ``fragments``: a map from fragment key to fragment text, or null if there are no fragments;
* ``standardised``: false if standardisation failed and the raw structure was used instead;
* ``error``: the failure reason, or null on success. All other added columns are null in a failed row.

Downstream processing is the same for all profiles.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from ringwright.functions import graph
from ringwright.functions.canonical import KEYED_TEXT, keyed_smiles
from ringwright.functions.text import canonical_text
from ringwright.operators.columns import with_computed
from ringwright.operators.structures import Notation, with_keys, with_parent
from ringwright.sources.tables import KEYS

Profile = Callable[[DataFrame], DataFrame]

NO_STRUCTURE = "no_structure"
UNREADABLE = "unreadable"


def get_parse_error(column: str) -> Column:
    """Return an error code where ``column``, derived from ``structure``, is null, and null otherwise."""
    return expr(
        f"CASE WHEN structure IS NULL THEN '{NO_STRUCTURE}' WHEN {column} IS NULL THEN '{UNREADABLE}' END"
    )


def _fragment_map(entries_col: str) -> Column:
    """Build a map from (key, text) entries, or null if empty. Duplicate keys must have the same text."""
    return expr(
        f"if(size({entries_col}) > 0, map_from_entries(sort_array(array_distinct({entries_col}))), NULL)"
    )


def ring_profile(notation: Notation) -> Profile:
    """Build a profile for chemical structures: keys of the salt-free parent, with its ring systems and framework."""

    def enrich(df: DataFrame) -> DataFrame:
        fragmented = with_computed(
            with_parent(df, notation), _parts=graph.fragments("parent")
        )
        return (
            with_keys(fragmented)
            .withColumn("_entries", keyed_smiles("_parts"))
            .select(
                *df.columns,
                *KEYS,
                _fragment_map("_entries").alias("fragments"),
                "standardised",
                get_parse_error("graph").alias("error"),
            )
        )

    return enrich


SMILES_RINGS = ring_profile(Notation.SMILES)
MOLFILE_RINGS = ring_profile(Notation.MOLFILE)


def text_profile(min_words: int = 5) -> Profile:
    """Build a profile for documents, whose fragments are distinct canonical lines of at least ``min_words`` words.

    ``h4`` ignores case and punctuation. Each coarser key ignores one more thing: line breaks (``h3``),
    word order (``h2``) and repeated words (``h1``).
    """

    def enrich(df: DataFrame) -> DataFrame:
        lines_sql = rf"filter(split(_text, '\n'), line -> size(split(line, ' ', {min_words})) >= {min_words})"
        tokenized = with_computed(
            df,
            _text=canonical_text("structure"),
            _words=expr(r"sort_array(split(replace(_text, '\n', ' '), ' '))"),
            _entries=expr(f"transform({lines_sql}, line -> struct(md5(line), line))"),
        )
        return tokenized.select(
            *df.columns,
            expr("md5(array_join(array_distinct(_words), ' ')) AS h1"),
            expr("md5(array_join(_words, ' ')) AS h2"),
            expr(r"md5(replace(_text, '\n', ' ')) AS h3"),
            expr("md5(_text) AS h4"),
            expr("nvl2(_text, md5(structure), NULL) AS h5"),
            _fragment_map("_entries").alias("fragments"),
            expr("nvl2(_text, true, NULL) AS standardised"),
            get_parse_error("_text").alias("error"),
        )

    return enrich


class Toolkit(Protocol):
    """A chemistry library that processes one molecule at a time. Any of its methods may raise."""

    def read(self, text: str) -> Any:
        """Parse a structure into the toolkit's native representation."""

    def keys(self, molecule: Any) -> Sequence[str]:
        """Return at least four keys, ordered from coarse to fine."""

    def standardise(self, molecule: Any) -> Any:
        """Return the standardised molecule. May mutate the input."""

    def fragments(self, molecule: Any) -> Iterable[tuple[str, str]]:
        """Return the key and text of each fragment. For duplicate keys, the last fragment is used."""


_TOOLKIT_RESULT_SCHEMA = StructType(
    [
        *(StructField(key, StringType()) for key in KEYS),
        StructField("entries", ArrayType(KEYED_TEXT)),
        StructField("standardised", BooleanType()),
        StructField("error", StringType()),
    ]
)


def _apply_toolkit(toolkit: Toolkit, text: str) -> dict:
    molecule = toolkit.read(text)
    keys = toolkit.keys(molecule)
    raw_key, standardised = keys[-1], True
    try:
        molecule = toolkit.standardise(molecule)
        keys = toolkit.keys(molecule)
    except Exception:
        molecule, standardised = toolkit.read(text), False
    key_fields = dict(zip(KEYS, [*keys[:4], raw_key], strict=True))
    fragments = dict(toolkit.fragments(molecule))
    # Validate by joining and encoding, so that an invalid string fails only this row and not the whole batch.
    "".join([*key_fields.values(), *fragments, *fragments.values()]).encode()
    return {
        **key_fields,
        "entries": list(fragments.items()),
        "standardised": standardised,
    }


def _try_apply_toolkit(toolkit: Toolkit, text: str | None) -> dict:
    if text is None:
        return {"error": NO_STRUCTURE}
    try:
        return _apply_toolkit(toolkit, text)
    except Exception as error:
        return {"error": ascii(error)}


def toolkit_profile(toolkit_factory: Callable[[], Toolkit]) -> Profile:
    """Build a profile from a custom toolkit, created once per task and applied once per distinct text in a batch.

    Falls back to the raw molecule if standardisation fails. Any other error fails only that row.
    """

    @arrow_udf(_TOOLKIT_RESULT_SCHEMA)
    def run_toolkit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        toolkit = toolkit_factory()
        for texts in batches:
            encoded = texts.dictionary_encode(null_encoding="encode")
            results = [
                _try_apply_toolkit(toolkit, text)
                for text in encoded.dictionary.to_pylist()
            ]
            yield pa.array(results, to_arrow_type(_TOOLKIT_RESULT_SCHEMA)).take(
                encoded.indices
            )

    def enrich(df: DataFrame) -> DataFrame:
        results = with_computed(df, _result=run_toolkit("structure")).select(
            *df.columns, "_result.*"
        )
        fragments = _fragment_map("entries").alias("fragments")
        return results.select(*df.columns, *KEYS, fragments, "standardised", "error")

    return enrich

"""Parse SMILES into graphs: Spark validates and tokenizes the text, and NumPy resolves the bonds."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ringwright.functions.batches import nest, unnest
from ringwright.functions.graph import AROMATIC, DOUBLE, GRAPH, SINGLE, TRIPLE, let
from ringwright.functions.topology import build_labelled_graphs, ring_bonds

BOND_TYPES = {
    "-": SINGLE,
    "/": SINGLE,
    "\\": SINGLE,
    "=": DOUBLE,
    "#": TRIPLE,
    ":": AROMATIC,
}

_NUM_RING_LABELS = 100
# Bounds memory use: a graph is ten times the size of its tokens, and building it takes several times more.
_TOKEN_BATCH_BYTES = 256 * 1024

_BOND = r"[-=#:/\\]"
_RING_LABEL = r"(?:[0-9]|%[0-9]{2})"
_ATOM = (
    r"(?:Cl|Br|[BCNOPSFIbcnops]"
    r"|\[[0-9]{0,3}(?:[A-Z][a-z]?|se|as|[bcnops])@{0,2}(?:H[0-9]?)?(?:[+-][0-9]?)?(?::[0-9]+)?\])"
)
_LINK = rf"\)*+(?:\.|\(?{_BOND}?)"
_WELL_FORMED = rf"\A{_ATOM}(?:{_BOND}?{_RING_LABEL}|{_LINK}{_ATOM})*+\)*+\z"

# A token is an atom or a ring label, together with any preceding parentheses and bond symbol.
_TOKEN = r"[-=#:/\\.()]*+(?:Cl|Br|\[[^\]]*+\]|%..|.)"
_TOKEN_PARTS = re.compile(
    r"(?P<closes>\)*)(?P<opens>\(?)(?P<bond>[-=#:/\\.]?)"
    r"(?:%?(?P<label>\d+)|\[?(?P<isotope>\d*)(?P<symbol>[A-Za-z][a-z]?)@*(?:H\d?)?(?P<charge>[+-]\d?)?)"
)
_TOKEN_FIELDS = np.dtype(
    [(name, int) for name in ("closes", "opens", "bond", "label", "charge", "isotope")]
    + [("detached", bool), ("lower", bool), ("element", "S2")]
)


class _Connectivity(NamedTuple):
    """Atoms and bonds resolved from a batch of tokens. Atom indices are global to the batch."""

    readable: np.ndarray  # per row
    row: np.ndarray  # per atom: row index and parsed token
    atoms: np.ndarray
    atom: (
        np.ndarray
    )  # per token: atom index, bonded partner (or -1) and explicit bond type (or 0)
    partner: np.ndarray
    bond: np.ndarray


def smiles_tokens(smiles: str) -> Column:
    """Tokenize a SMILES string, ignoring its title. Return null if the syntax is invalid."""
    is_balanced = "length(replace(body, '(')) = length(replace(body, ')'))"
    tokens = f"if(body RLIKE r'{_WELL_FORMED}' AND {is_balanced}, regexp_extract_all(body, r'{_TOKEN}', 0), NULL)"
    return expr(
        let(
            "body",
            rf"substring_index(substring_index({smiles}, ' ', 1), '\t', 1)",
            tokens,
        )
    )


def _parse_token(token: str) -> tuple:
    """Parse a token into ``_TOKEN_FIELDS``. A batch has only a few hundred distinct tokens."""
    groups = _TOKEN_PARTS.match(token).groupdict("")
    charge = {"": 0, "+": 1, "-": -1}.get(groups["charge"], groups["charge"])
    return (
        len(groups["closes"]),
        len(groups["opens"]),
        BOND_TYPES.get(groups["bond"], 0),
        int(groups["label"] or -1),
        int(charge),
        int(groups["isotope"] or 0),
        groups["bond"] == ".",
        groups["symbol"].islower(),
        groups["symbol"].capitalize(),
    )


def _chain_origins(closes: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Return each atom's parent: the nearest preceding atom at the branch depth it attaches to, or -1."""
    size, position = len(opens), np.arange(len(opens))
    depth = np.cumsum(opens - closes)
    sorted_keys = np.sort(depth * size + position)
    parent = (
        sorted_keys[np.searchsorted(sorted_keys, (depth - opens) * size + position) - 1]
        - (depth - opens) * size
    )
    return np.where((parent >= 0) & (parent < position), parent, -1)


def _ring_closures(
    row: np.ndarray, label: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of ring-opening tokens, their closing tokens, and rows with unclosed rings."""
    token_idx = np.flatnonzero(label >= 0)
    token_idx = token_idx[np.lexsort((label[token_idx], row[token_idx]))]
    keys, counts = np.unique(
        row[token_idx] * _NUM_RING_LABELS + label[token_idx], return_counts=True
    )
    unclosed_rows = keys[counts % 2 == 1] // _NUM_RING_LABELS
    opening, closing = (
        token_idx[~np.isin(row[token_idx], unclosed_rows)].reshape(-1, 2).T
    )
    return opening, closing, unclosed_rows


def _resolve_connectivity(token_lists: pa.Array) -> _Connectivity:
    tokens, token_row = unnest(token_lists)
    encoded = tokens.dictionary_encode()
    parsed_tokens = np.array(
        [_parse_token(token) for token in encoded.dictionary.to_pylist()], _TOKEN_FIELDS
    )
    token_ids = encoded.indices.to_numpy()
    label = parsed_tokens["label"][token_ids]
    bond = parsed_tokens["bond"][token_ids]
    is_valid = token_lists.is_valid().to_numpy(zero_copy_only=False)
    is_atom = label < 0
    atom = np.cumsum(is_atom) - 1
    partner = np.full(len(token_ids), -1)

    # Resolve chains and branches. Every atom except a row's first must have a parent in the same row.
    atoms = parsed_tokens.take(token_ids[is_atom])
    row = token_row[is_atom]
    row_start = np.searchsorted(row, row)
    parent = _chain_origins(atoms["closes"], atoms["opens"])
    is_valid[row[(parent < row_start) & (np.arange(len(row)) > row_start)]] = False
    partner[is_atom] = np.where((parent < row_start) | atoms["detached"], -1, parent)

    # Resolve ring closures. If both ends specify a bond type, the types must match.
    opening, closing, unclosed_rows = _ring_closures(token_row, label)
    has_conflict = (
        (bond[opening] > 0) & (bond[closing] > 0) & (bond[opening] != bond[closing])
    )
    is_valid[unclosed_rows] = is_valid[token_row[opening[has_conflict]]] = False
    partner[opening], partner[closing] = atom[closing], atom[opening]
    bond[closing] = np.maximum(bond[opening], bond[closing])
    return _Connectivity(is_valid, row, atoms, atom, partner, bond)


def _slice_by_token_budget(columns: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split batches to fit ``_TOKEN_BATCH_BYTES``. An oversized row is yielded intact as its own batch."""
    for token_lists in columns:
        if (mid := len(token_lists) // 2) and token_lists.nbytes > _TOKEN_BATCH_BYTES:
            yield from _slice_by_token_budget([token_lists[:mid], token_lists[mid:]])
        else:
            yield token_lists


def _build_graphs(token_lists: pa.Array) -> pa.Array:
    connectivity = _resolve_connectivity(token_lists)
    is_backward = (connectivity.partner >= 0) & (
        connectivity.partner <= connectivity.atom
    )
    a = connectivity.partner[is_backward]
    b = connectivity.atom[is_backward]
    explicit = connectivity.bond[is_backward]
    in_ring = ring_bonds(len(connectivity.row), a, b)
    is_lower = connectivity.atoms["lower"]
    bond_type = np.where(
        explicit > 0,
        explicit,
        np.where(in_ring & is_lower[a] & is_lower[b], AROMATIC, SINGLE),
    )
    atoms = {
        name: connectivity.atoms[name] for name in ("element", "charge", "isotope")
    }
    atoms["element"] = pa.array(atoms["element"]).cast(pa.string())
    return build_labelled_graphs(
        connectivity.readable, connectivity.row, atoms, a, b, bond_type, in_ring
    )


@arrow_udf(GRAPH)
def smiles_graph(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Build a graph from SMILES tokens, or return null if the branches or ring closures are inconsistent.

    An implicit bond is aromatic if it is in a ring and joins lower-case symbols, and single otherwise.
    Hydrogen counts, stereo marks and atom classes are not part of the graph.
    """
    yield from map(_build_graphs, _slice_by_token_budget(columns))


def _token_bonds(token_lists: pa.Array) -> pa.Array:
    connectivity = _resolve_connectivity(token_lists)
    row = connectivity.row[connectivity.atom]
    row_offset = np.searchsorted(connectivity.row, row) - 1
    atom_numbers = [
        connectivity.atom - row_offset,
        np.maximum(connectivity.partner - row_offset, 0),
    ]
    return nest(
        pa.StructArray.from_arrays(atom_numbers, ["atom", "partner"]), row, token_lists
    )


@arrow_udf(
    ArrayType(
        StructType(
            [StructField("atom", LongType()), StructField("partner", LongType())]
        )
    )
)
def token_bonds(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Return each token's atom number and bonded partner (0 if none). Stereo marks are relative to this order."""
    yield from map(_token_bonds, _slice_by_token_budget(columns))

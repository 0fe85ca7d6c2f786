"""Structure keys and canonical SMILES for graph columns. Both are independent of input notation and atom order."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from ringwright.functions.batches import nest, sum_by, unnest
from ringwright.functions.colouring import CHARGES, Pieces
from ringwright.functions.graph import AROMATIC
from ringwright.functions.spelling import atom_text, bond_text, assemble_smiles
from ringwright.functions.topology import degrees, label_tables

KEYED_TEXT = StructType(
    [StructField("key", StringType()), StructField("text", StringType())]
)


def _keys(graphs: pa.Array, components: Pieces) -> pa.Array:
    """Combine component digests into a 32-digit hex key for each graph."""
    key_halves = [
        sum_by(components.source, components.digest(salt), len(graphs))
        for salt in (1, 2)
    ]
    hex_digits = np.column_stack(key_halves).astype(">u8").tobytes().hex().encode()
    null_mask = graphs.is_null().to_numpy(zero_copy_only=False)
    return pa.array(np.frombuffer(hex_digits, "S32"), mask=null_mask).cast(pa.string())


def _join_component_smiles(graphs: pa.Array, components: Pieces) -> pa.Array:
    """Generate SMILES for the given components, then sort and join them for each graph."""
    num_atoms = len(components.atom)
    a = components.a
    b = components.b
    order = components.canonical_order()
    rank = np.argsort(order)
    offsets = np.searchsorted(components.owner, np.arange(len(components) + 1))
    in_ring = components.system[a] == components.system[b]
    is_aromatic = in_ring & (components.bond_type == AROMATIC)

    atoms = pc.list_flatten(pc.struct_field(graphs, "atoms")).take(
        components.atom[order]
    )
    atom_fields = [
        atoms.field(name).to_numpy(zero_copy_only=False)
        for name in ("element", "charge", "isotope")
    ]
    atom_fields.append(degrees(num_atoms, a[is_aromatic], b[is_aromatic])[order] > 0)
    symbols = list(map(atom_text, *(values.tolist() for values in atom_fields)))

    adjacency = [{} for _ in range(num_atoms)]
    bond_fields = (
        rank[a],
        rank[b],
        offsets[components.owner[a]],
        components.bond_type,
        in_ring,
    )
    for src, dst, start, bond_type, is_ring_bond in zip(
        *(values.tolist() for values in bond_fields)
    ):
        bond_symbol = bond_text(
            bond_type, is_ring_bond, symbols[src].islower() and symbols[dst].islower()
        )
        adjacency[src][dst - start] = adjacency[dst][src - start] = bond_symbol

    smiles_by_row = [[] for _ in range(len(graphs))]
    for row_idx, start, end in zip(components.source, offsets, offsets[1:]):
        smiles_by_row[row_idx].append(
            assemble_smiles(symbols[start:end], adjacency[start:end])[0]
        )
    return pa.array([".".join(sorted(parts)) for parts in smiles_by_row], pa.string())


def _compute_keys_and_smiles(
    graphs: pa.Array, components: Pieces
) -> tuple[pa.Array, pa.Array]:
    """Return each graph's key and SMILES, generating SMILES only once per distinct key in the batch."""
    keys = _keys(graphs, components)
    first_idx = pc.index_in(keys, keys, skip_nulls=True)
    representatives, _ = components.take(
        np.flatnonzero(np.isin(components.source, first_idx.drop_null().to_numpy()))
    )
    return keys, _join_component_smiles(graphs, representatives).take(first_idx)


def graph_key(graph: Column | str, layer: int = CHARGES) -> Column:
    """Return a key that two graphs share if and only if they are isomorphic at the given layer.

    Layer 1 compares connectivity, layer 2 adds elements, layer 3 adds bond types, and layer 4 adds
    charges and isotopes. Null input returns null.
    """

    @arrow_udf(StringType())
    def layer_key(graphs: pa.Array) -> pa.Array:
        return _keys(graphs, Pieces.of(graphs, layer).identified())

    return layer_key(graph)


@arrow_udf(StringType())
def graph_smiles(graphs: pa.Array) -> pa.Array:
    """Return the canonical SMILES of a graph, preserving nulls."""
    _, smiles = _compute_keys_and_smiles(
        graphs, Pieces.of(graphs, CHARGES).identified()
    )
    return smiles


@arrow_udf(ArrayType(KEYED_TEXT))
def keyed_smiles(graph_lists: pa.Array) -> pa.Array:
    """Return the layer 4 key and canonical SMILES of each graph in an array, preserving nulls."""
    graphs, row_idx = unnest(graph_lists)
    keys, smiles = _compute_keys_and_smiles(
        graphs, Pieces.of(graphs, CHARGES).identified()
    )
    return nest(
        pa.StructArray.from_arrays([keys, smiles], KEYED_TEXT.names),
        row_idx,
        graph_lists,
    )


@arrow_udf(ArrayType(ArrayType(IntegerType())))
def canonical_atoms(graph_lists: pa.Array) -> pa.Array:
    """Return the atom numbers of each connected graph in an array, in canonical order."""
    graphs, row_idx = unnest(graph_lists)
    atoms, graph_idx = unnest(pc.struct_field(graphs, "atoms"))
    components = Pieces.of(graphs, CHARGES).identified()
    return nest(
        nest(
            atoms.field("no").take(components.atom[components.canonical_order()]),
            graph_idx,
            graphs,
        ),
        row_idx,
        graph_lists,
    )


@arrow_udf(ArrayType(StringType()))
def table_keys(table_lists: pa.Array) -> pa.Array:
    """Return the layer 4 key of each connection table in an array. Element labels may be arbitrary strings."""
    tables, row_idx = unnest(table_lists)
    graphs = label_tables(tables)
    return nest(
        _keys(graphs, Pieces.of(graphs, CHARGES).identified()), row_idx, table_lists
    )

"""Label connected components, ring systems and frameworks.

All structures in an Arrow batch are treated as one disconnected graph, with bond ``i`` joining
the atoms at indices ``a[i]`` and ``b[i]``, so that each step is one numpy call per batch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructType

from ringwright.functions.batches import nest, mix_hash64, sum_by, unnest
from ringwright.functions.graph import GRAPH

_NEIGHBOUR = (
    StructType()
    .add("no", IntegerType())
    .add("type", IntegerType())
    .add("in_ring", BooleanType())
)


def degrees(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the degree of each node."""
    return np.bincount(np.concatenate([a, b]), minlength=num_nodes)


def find_components(
    num_nodes: int, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest node in each node's connected component, and a mask of spanning forest edges.

    Each iteration merges every component into its lowest-numbered neighbour, if that has a smaller root.
    """
    root = np.arange(num_nodes)
    in_forest = np.zeros(len(a), bool)
    edges = np.arange(len(a))
    sentinel = num_nodes * len(a)
    while len(edges := edges[root[a[edges]] != root[b[edges]]]):
        endpoint_roots = root[a[edges]], root[b[edges]]
        # Pack the neighbour and the connecting edge into one integer, so that a single minimum selects both.
        best_link = np.full(num_nodes, sentinel)
        np.minimum.at(
            best_link,
            np.maximum(*endpoint_roots),
            np.minimum(*endpoint_roots) * len(a) + edges,
        )
        merged_roots = np.flatnonzero(best_link < sentinel)
        root[merged_roots], merge_edges = np.divmod(best_link[merged_roots], len(a))
        in_forest[merge_edges] = True
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    return root, in_forest


def _prune_leaves(
    num_nodes: int, a: np.ndarray, b: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Remove leaves until none remain, yielding (leaves, their edges, their parents) for each iteration."""
    degree = degrees(num_nodes, a, b)
    # Track the sum of each node's remaining edge indices. For a leaf, this is the index of its only edge.
    edge_sum = sum_by(np.concatenate([a, b]), np.tile(np.arange(len(a)), 2), num_nodes)
    leaves = np.flatnonzero(degree == 1)
    while len(leaves):
        edges = edge_sum[leaves]
        parents = a[edges] + b[edges] - leaves
        yield leaves, edges, parents
        degree[leaves] = 0
        np.subtract.at(degree, parents, 1)
        np.subtract.at(edge_sum, parents, edges)
        leaves = np.unique(parents[degree[parents] == 1])


def core_bonds(num_atoms: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return a mask of 2-core bonds: those left after repeatedly removing atoms with fewer than two neighbours."""
    in_core = np.ones(len(a), bool)
    for _, edges, _ in _prune_leaves(num_atoms, a, b):
        in_core[edges] = False
    return in_core


def ring_bonds(num_atoms: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return a mask of the bonds that lie on a cycle.

    Each bond outside a spanning forest routes a flow, equal to its 64-bit hash, between its
    endpoints through the forest. Forest bonds with zero net flow are bridges.
    """
    in_ring = ~find_components(num_atoms, a, b)[1]
    tree_edges = np.flatnonzero(~in_ring)
    edge_hashes = mix_hash64(np.flatnonzero(in_ring))
    flow = sum_by(a[in_ring], edge_hashes, num_atoms) - sum_by(
        b[in_ring], edge_hashes, num_atoms
    )
    for leaves, edges, parents in _prune_leaves(
        num_atoms, a[tree_edges], b[tree_edges]
    ):
        in_ring[tree_edges[edges]] = flow[leaves] != 0
        np.add.at(flow, parents, flow[leaves])
    return in_ring


def _build_struct_lists(
    fields: dict, row_ids: np.ndarray, is_valid: np.ndarray
) -> pa.Array:
    """Group atom or bond fields into a list of structs for each valid row."""
    columns = [
        pa.array(values) if isinstance(values, np.ndarray) else values
        for values in fields.values()
    ]
    columns = [
        column.cast(pa.int32()) if pa.types.is_integer(column.type) else column
        for column in columns
    ]
    structs = pa.StructArray.from_arrays(columns, list(fields)).filter(
        is_valid[row_ids]
    )
    return nest(structs, row_ids[is_valid[row_ids]], pa.array(is_valid))


def build_labelled_graphs(
    is_valid: np.ndarray,
    row_ids: np.ndarray,
    atoms: dict,
    a: np.ndarray,
    b: np.ndarray,
    bond_type: np.ndarray,
    is_ring: np.ndarray,
) -> pa.Array:
    """Build the graph column from a batch's atoms and bonds, both sorted by row.

    Invalid rows become null, as do rows with a self-loop or with duplicate bonds between
    the same two atoms.
    """
    num_atoms = len(row_ids)
    bond_keys = np.sort(np.minimum(a, b) * num_atoms + np.maximum(a, b))
    duplicate_keys = bond_keys[1:][np.diff(bond_keys) == 0]
    is_valid = is_valid.copy()
    is_valid[row_ids[a[a == b]]] = False
    is_valid[row_ids[duplicate_keys // max(num_atoms, 1)]] = False

    atom_no = np.arange(num_atoms) - np.searchsorted(row_ids, row_ids) + 1
    component = atom_no[find_components(num_atoms, a, b)[0]]
    is_core = core_bonds(num_atoms, a, b)
    ring_atoms = degrees(num_atoms, a[is_ring], b[is_ring]) > 0
    core_atoms = degrees(num_atoms, a[is_core], b[is_core]) > 0
    system = atom_no[find_components(num_atoms, a[is_ring], b[is_ring])[0]] * ring_atoms

    atoms = dict(
        no=atom_no, **atoms, piece=component, system=system, framework=core_atoms
    )
    bonds = dict(
        a=atom_no[a],
        b=atom_no[b],
        type=bond_type,
        piece=component[a],
        system=system[a] * is_ring,
        framework=is_core,
    )
    columns = [
        _build_struct_lists(atoms, row_ids, is_valid),
        _build_struct_lists(bonds, row_ids[a], is_valid),
    ]
    return pa.StructArray.from_arrays(
        columns, ["atoms", "bonds"], mask=pa.array(~is_valid)
    )


def _bond_ends(bond_lists: pa.Array, atom_row_ids: np.ndarray) -> list[np.ndarray]:
    """Convert bond endpoints ``a`` and ``b`` from 1-based atom numbers within a row to batch-wide indices."""
    bonds, bond_row_ids = unnest(bond_lists)
    row_offsets = np.searchsorted(atom_row_ids, bond_row_ids)
    return [row_offsets + bonds.field(endpoint).to_numpy() - 1 for endpoint in "ab"]


def label_tables(tables: pa.Array) -> pa.Array:
    """Convert connection tables with 1-based atom numbers into labelled graphs."""
    atoms, row_ids = unnest(pc.struct_field(tables, "atoms"))
    bond_lists = pc.struct_field(tables, "bonds")
    a, b = _bond_ends(bond_lists, row_ids)
    fields = {name: atoms.field(name) for name in ("element", "charge", "isotope")}
    is_valid = tables.is_valid().to_numpy(zero_copy_only=False)
    bond_type = pc.list_flatten(bond_lists).field("type").to_numpy()
    return build_labelled_graphs(
        is_valid, row_ids, fields, a, b, bond_type, ring_bonds(len(row_ids), a, b)
    )


label_graph = arrow_udf(label_tables, GRAPH)


@arrow_udf(ArrayType(ArrayType(_NEIGHBOUR)))
def neighbours(number_lists: pa.Array, bond_lists: pa.Array) -> pa.Array:
    """Return each atom's adjacency list: neighbour ``no``, bond ``type`` and ``in_ring``. Requires whole graphs."""
    atom_numbers, row_ids = unnest(number_lists)
    # The endpoints of bond i are at indices 2 * i and 2 * i + 1.
    endpoints = np.column_stack(_bond_ends(bond_lists, row_ids)).ravel()
    order = np.argsort(endpoints, kind="stable")
    bonds = pc.list_flatten(bond_lists).take(order // 2)
    fields = [
        atom_numbers.take(endpoints[order ^ 1]),
        bonds.field("type"),
        pc.greater(bonds.field("system"), 0),
    ]
    adjacency_lists = nest(
        pa.StructArray.from_arrays(fields, _NEIGHBOUR.names),
        endpoints[order],
        atom_numbers,
    )
    return nest(adjacency_lists, row_ids, number_lists)


@arrow_udf(ArrayType(LongType()))
def connected_groups(flag_lists: pa.Array, bond_lists: pa.Array) -> pa.Array:
    """Label each atom with the smallest atom number reachable through bonds between flagged atoms."""
    flags, row_ids = unnest(flag_lists)
    flags, (a, b) = flags.to_numpy(zero_copy_only=False), _bond_ends(
        bond_lists, row_ids
    )
    root, _ = find_components(
        len(row_ids), a[flags[a] & flags[b]], b[flags[a] & flags[b]]
    )
    return nest(
        pa.array(root - np.searchsorted(row_ids, row_ids) + 1), row_ids, flag_lists
    )

"""Substructure matching: hashed features prefilter most pairs, and a subgraph search verifies the rest."""

import json
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from ringwright.functions.batches import nest, mix_hash64
from ringwright.functions.colouring import CHARGES, Pieces

WALK_BONDS = 6
RING_BONDS = 7
LINK_BONDS = 8
# Limit on walks of a given length per directed bond. Graphs that exceed it are too dense to enumerate links for.
MAX_WALKS_PER_STEP = 128
# Fingerprint size in 64-bit words. Walks and counts are hashed into the first half, links into the second.
SCREEN_WORDS = 32

_GRAPH_BATCH_SIZE = 200
_GRAPH_CACHE_SIZE = 4_096
_FEATURES_SCHEMA = StructType(
    [StructField(name, ArrayType(LongType())) for name in ("walks", "links", "screen")]
)

# Parallel arrays of (row or step index, hash code).
_Codes = tuple[np.ndarray, np.ndarray]


def _distinct_codes(group: np.ndarray, code: np.ndarray) -> _Codes:
    keys = mix_hash64(group) + mix_hash64(code)
    order = np.argsort(keys)
    unique_idx = order[np.diff(keys[order], prepend=~keys[order[:1]]) != 0]
    return group[unique_idx], code[unique_idx]


def _gather_runs(
    offsets: np.ndarray, run_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the selected runs, returning each item's index into ``run_ids`` and into the flat array."""
    sizes = offsets[run_ids + 1] - offsets[run_ids]
    parent_idx = np.repeat(np.arange(len(run_ids)), sizes)
    return (
        parent_idx,
        np.arange(len(parent_idx))
        + (offsets[run_ids] - np.cumsum(sizes) + sizes)[parent_idx],
    )


class _WalkHasher:
    """Hashes non-backtracking walks. A step is a directed bond; steps are sorted by source atom."""

    def __init__(self, graphs: pa.Array):
        pieces = Pieces.of(graphs, CHARGES)
        order = np.argsort(tail := np.concatenate([pieces.a, pieces.b]), kind="stable")
        self.tail = tail[order]
        self.head = np.concatenate([pieces.b, pieces.a])[order]
        self.reverse = np.roll(np.argsort(order), len(pieces.a))[order]
        self.first_from = np.searchsorted(self.tail, np.arange(len(pieces.atom) + 1))
        self.ways = np.diff(self.first_from)[self.head] - 1
        self.row, self.system = (
            pieces.source[pieces.owner[self.tail]],
            pieces.system[self.tail],
        )
        self.in_ring = self.system == pieces.system[self.head]
        self.gain = (
            mix_hash64(np.tile(pieces.bond_type, 2)[order]) + pieces.colour[self.head]
        )
        self.code = mix_hash64(pieces.colour[self.tail]) + self.gain
        self.allowed = MAX_WALKS_PER_STEP * np.bincount(self.row, minlength=len(graphs))
        self.dense = np.zeros(len(graphs), bool)

    def _onward(self, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every one-bond extension of the walks ending in ``step``, as (walk index, next step)."""
        walk, next_step = _gather_runs(self.first_from, self.head[step])
        is_forward = next_step != self.reverse[step][walk]
        return walk[is_forward], next_step[is_forward]

    def _onward_unless_dense(self, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.dense |= (
            np.bincount(self.row[step], self.ways[step], len(self.dense)) > self.allowed
        )
        active = np.flatnonzero(~self.dense[self.row[step]])
        walk, next_step = self._onward(step[active])
        return active[walk], next_step

    def walks(self) -> Iterator[_Codes]:
        """Yield hashes of the distinct walks of each length up to ``WALK_BONDS``."""
        step, code = np.arange(len(self.tail)), self.code
        yield self.row, code
        for _ in range(WALK_BONDS - 1):
            walk, next_step = self._onward(step)
            step, code = _distinct_codes(
                next_step, mix_hash64(code)[walk] + self.gain[next_step]
            )
            yield self.row[step], code

    def counts(self) -> Iterator[_Codes]:
        """Yield a hash per occurrence of each bond kind: overall, in rings, at branch points and per ring system."""
        all_steps = np.ones(len(self.row), bool)
        at_branch = self.ways > 1
        scopes = (
            (all_steps, self.row),
            (self.in_ring, self.row),
            (at_branch, self.row),
            (self.in_ring, self.system),
        )
        for salt, (mask, group) in enumerate(scopes):
            keys = (mix_hash64(group) + mix_hash64(self.code))[mask]
            order = np.argsort(keys)
            step = np.flatnonzero(mask)[order]
            rank = np.arange(len(keys)) - keys[order].searchsorted(keys[order])
            yield self.row[step], self.code[step] ^ mix_hash64(
                rank * len(scopes) + salt
            )

    def _rings(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the first step, last step and hash of each closed walk of up to ``RING_BONDS`` bonds."""
        first = step = np.flatnonzero(self.in_ring)
        code = self.code[step]
        for _ in range(RING_BONDS - 1):
            walk, step = self._onward_unless_dense(step)
            first = first[walk]
            code = mix_hash64(code)[walk] + self.gain[step]
            is_closed = self.head[step] == self.tail[first]
            yield first[is_closed], step[is_closed], ~code[is_closed]
            active = np.flatnonzero(self.in_ring[step] & ~is_closed)
            first = first[active]
            step = step[active]
            code = code[active]

    def links(self) -> Iterator[_Codes]:
        """Hash each ring alone, with each walk linking it to a ring, and with each outgoing ``LINK_BONDS`` walk."""
        first, last, ring_code = map(np.concatenate, zip(*self._rings()))
        is_canonical = self.gain[first] <= self.gain[self.reverse[last]]
        first = first[is_canonical]
        last = last[is_canonical]
        ring_code = ring_code[is_canonical]
        yield self.row[last], ring_code
        walk, step = self._onward_unless_dense(last)
        exits_ring = step != first[walk]
        step, code = _distinct_codes(
            step[exits_ring],
            (mix_hash64(ring_code)[walk] + self.gain[step])[exits_ring],
        )
        order = np.argsort(self.reverse[step])
        entry_codes = code[order]
        offsets = np.searchsorted(
            self.reverse[step[order]], np.arange(len(self.tail) + 1)
        )
        for _ in range(LINK_BONDS - 1):
            walk, entry_idx = _gather_runs(offsets, step)
            yield self.row[step[walk]], mix_hash64(code[walk]) + entry_codes[entry_idx]
            walk, next_step = self._onward_unless_dense(step)
            step, code = _distinct_codes(
                next_step, mix_hash64(code)[walk] + self.gain[next_step]
            )
        yield self.row[step], code


def _compute_features(graphs: pa.Array) -> pa.Array:
    hasher = _WalkHasher(graphs)
    bits = np.zeros((len(graphs), 2, 32 * SCREEN_WORDS), bool)

    def set_bits(features: Iterator[_Codes], half: int) -> _Codes:
        row, code = map(np.concatenate, zip(*features))
        bits[row, half, mix_hash64(code) % bits.shape[2]] = True
        return row, code

    def to_list_array(features: _Codes, null_mask: np.ndarray) -> pa.Array:
        row, code = _distinct_codes(
            *(values[~null_mask[features[0]]] for values in features)
        )
        order = np.argsort(row.astype(np.uint16), kind="stable")
        return nest(
            pa.array(code[order].view(np.int64)),
            row[order],
            pa.array(null_mask, mask=null_mask),
        )

    walks = set_bits(hasher.walks(), 0)
    _ = set_bits(hasher.counts(), 0)
    links = set_bits(hasher.links(), 1)
    bits[hasher.dense, 1] = False
    words = pa.array(np.packbits(bits).view(np.int64))
    screen = nest(words, np.arange(len(words)) // SCREEN_WORDS, graphs)
    columns = [
        to_list_array(walks, np.zeros(len(graphs), bool)),
        to_list_array(links, hasher.dense),
        screen,
    ]
    return pa.StructArray.from_arrays(columns, _FEATURES_SCHEMA.names)


@arrow_udf(_FEATURES_SCHEMA)
def search_traits(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Hash each graph's distinct ``walks`` and ``links``, and build a ``screen`` bitset from them and its bond counts.

    A graph has every feature of its subgraphs. Very dense graphs get null ``links`` and no link bits.
    """
    for graphs in columns:
        yield from (
            _compute_features(graphs[i : i + _GRAPH_BATCH_SIZE])
            for i in range(0, len(graphs), _GRAPH_BATCH_SIZE)
        )


def serialize_for_search(graph: str) -> Column:
    """Serialize a graph to the compact JSON that ``lies_within`` expects."""
    atoms = f"map_from_entries(transform({graph}.atoms, x -> (x.no, concat(x.isotope, x.element, x.charge))))"
    return expr(
        f"to_json(struct({atoms}, transform({graph}.bonds, x -> array(x.a, x.b, x.type))))"
    )


class _Graph:
    def __init__(self, text: str):
        atoms, bonds = json.loads(text).values()
        self.label = {int(atom_no): label for atom_no, label in atoms.items()}
        self.near: dict[int, dict[int, int]] = {atom: {} for atom in self.label}
        for a, b, bond_type in bonds:
            self.near[a][b] = self.near[b][a] = bond_type

    @cached_property
    def steps(self) -> list[tuple[str, int, list[tuple[int, int]]]]:
        """The atom matching order: breadth-first through each component, starting from its rarest label."""
        positions = {}
        label_counts = Counter(self.label.values())
        for start in sorted(
            self.label,
            key=lambda atom: (label_counts[self.label[atom]], -len(self.near[atom])),
        ):
            queue = [start]
            for atom in queue:
                if atom not in positions:
                    positions[atom] = len(positions)
                    queue += self.near[atom]
        steps = []
        for atom, pos in positions.items():
            edges = [
                (positions[other], bond)
                for other, bond in self.near[atom].items()
                if positions[other] < pos
            ]
            steps.append((self.label[atom], len(self.near[atom]), edges))
        return steps

    def holds(self, query: "_Graph") -> bool:
        """Return whether ``query`` is a subgraph of this graph, matching one atom at a time.

        Uses conflict-directed backjumping (Prosser, 1993): on failure, the search jumps to the latest
        conflicting assignment, which avoids retrying every orientation of the symmetric rings in between.
        """
        mapping = []
        inverse = {}
        candidates = []
        conflicts = []
        while (pos := len(mapping)) < len(query.steps):
            label, degree, edges = query.steps[pos]
            if len(candidates) == pos:
                candidates.append(
                    iter(self.near[mapping[edges[0][0]]] if edges else self.label)
                )
                conflicts.append({prev_pos for prev_pos, _ in edges})
            for atom in candidates[pos]:
                adj = self.near[atom]
                if (
                    self.label[atom] == label
                    and len(adj) >= degree
                    and all(adj.get(mapping[p]) == t for p, t in edges)
                ):
                    if inverse.setdefault(atom, pos) == pos:
                        mapping.append(atom)
                        break
                    conflicts[pos].add(inverse[atom])
            else:
                if not conflicts[pos]:
                    return False
                jump_pos = max(conflicts[pos])
                conflicts[jump_pos] |= conflicts[pos] - {jump_pos}
                for atom in mapping[jump_pos:]:
                    del inverse[atom]
                del (
                    mapping[jump_pos:],
                    candidates[jump_pos + 1 :],
                    conflicts[jump_pos + 1 :],
                )
        return True


@arrow_udf(BooleanType())
def lies_within(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Return whether the first graph is a subgraph of the second, both encoded by ``serialize_for_search``.

    Each atom must map to a distinct atom with the same label, preserving all bonds.
    """
    parse_graph = lru_cache(_GRAPH_CACHE_SIZE)(_Graph)
    for queries, targets in columns:
        pairs = zip(queries.to_pylist(), targets.to_pylist())
        yield pa.array(
            (parse_graph(target).holds(parse_graph(query)) for query, target in pairs),
            pa.bool_(),
        )

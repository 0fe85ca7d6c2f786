"""Compute atom colours that identify a graph up to isomorphism, regardless of atom numbering.

Colours are 64-bit hashes, refined from each atom's neighbours and ring system and vectorized over
an Arrow batch. Colour refinement alone identifies forests and single rings, and a structure is a
tree of ring systems. The colours therefore identify a structure unless a polycyclic system contains
a cycle of tied atoms, meaning atoms that share a colour with others in that system. The few
components with such a cycle go through an exhaustive tie-breaking search, which keeps the result
exact for cage structures too (individualisation and refinement; McKay and Piperno, "Practical
Graph Isomorphism, II", 2014).

Stored keys are digests of these colours, so any change to the arithmetic here changes all keys.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringwright.functions.batches import is_group_min, mix_hash64, sum_by, unnest
from ringwright.functions.topology import core_bonds, degrees

# Key layers, each named for the property it adds to the previous layer.
CONNECTIONS = 1
ELEMENTS = 2
BOND_TYPES = 3
CHARGES = 4


def _initial_colours(atoms: pa.StructArray, layer: int) -> np.ndarray:
    """Hash the atom attributes included in the given key layer, ignoring neighbours."""
    colour = np.full(len(atoms), layer, np.uint64)
    if layer >= ELEMENTS:
        encoded = atoms.field("element").dictionary_encode()
        hashes = b"".join(
            blake2b(name.encode(), digest_size=8).digest()
            for name in encoded.dictionary.to_pylist()
        )
        colour += np.frombuffer(hashes, "<u8")[encoded.indices.to_numpy()]
    if layer >= CHARGES:
        colour += mix_hash64(
            atoms.field("isotope").to_numpy() * 100 + atoms.field("charge").to_numpy()
        )
    return mix_hash64(colour)


def _colour_class_ids(group: np.ndarray, colour: np.ndarray) -> np.ndarray:
    """Pack each atom's group and colour into a colour class id that sorts by group."""
    return group.astype(np.uint64) << 36 | colour >> 28


def _gather_spans(
    group_ids: np.ndarray, selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the selected groups' spans. Return source indices, new group ids and each group's index shift."""
    start = np.searchsorted(group_ids, selected)
    size = np.searchsorted(group_ids, selected, "right") - start
    new_group_ids = np.repeat(np.arange(len(selected)), size)
    shift = np.cumsum(size) - size - start
    return np.arange(len(new_group_ids)) - shift[new_group_ids], new_group_ids, shift


@dataclass(frozen=True)
class Pieces:
    """A batch of connected components stored in flat arrays, with a colour for each atom."""

    source: np.ndarray  # per component: source row index
    atom: np.ndarray  # per atom: index into the batch's flattened atoms
    owner: np.ndarray  # per atom: component index
    system: (
        np.ndarray
    )  # per atom: index of the first atom in its ring system, or its own index if acyclic
    colour: np.ndarray
    a: np.ndarray  # per bond: endpoint atom indices and bond type
    b: np.ndarray
    bond_type: np.ndarray

    @classmethod
    def of(cls, graphs: pa.Array, layer: int) -> "Pieces":
        """Split a graph column into connected components, with initial colours for the given key layer."""
        atoms, atom_row = unnest(pc.struct_field(graphs, "atoms"))
        bonds, bond_row = unnest(pc.struct_field(graphs, "bonds"))
        atom_no, component_id, system_id = (
            atoms.field(name).to_numpy() for name in ("no", "piece", "system")
        )

        # Atom numbers restart in every row and may have gaps; a per-row offset makes them unique in the batch.
        max_atom_no = np.zeros(len(graphs), int)
        np.maximum.at(max_atom_no, atom_row, atom_no.astype(int))
        offsets = np.cumsum(max_atom_no) - max_atom_no

        order = np.argsort(offsets[atom_row] + component_id, kind="stable")
        atom_idx = np.zeros(max_atom_no.sum() + 1, int)
        atom_idx[(offsets[atom_row] + atom_no)[order]] = np.arange(len(atom_row))
        is_component_start = (
            np.diff((offsets[atom_row] + component_id)[order], prepend=0) > 0
        )
        component_idx = np.cumsum(is_component_start) - 1
        a, b = (
            atom_idx[offsets[bond_row] + bonds.field(endpoint).to_numpy()]
            for endpoint in "ab"
        )
        bond_order = np.argsort(component_idx[a], kind="stable")
        return cls(
            source=atom_row[order][is_component_start],
            atom=order,
            owner=component_idx,
            system=atom_idx[
                offsets[atom_row] + np.where(system_id > 0, system_id, atom_no)
            ][order],
            colour=_initial_colours(atoms, layer)[order],
            a=a[bond_order],
            b=b[bond_order],
            bond_type=bonds.field("type").to_numpy()[bond_order]
            * (layer >= BOND_TYPES),
        )

    def __len__(self) -> int:
        return len(self.source)

    def take(self, indices: np.ndarray) -> tuple["Pieces", np.ndarray]:
        """Return copies of the selected components and the indices of their atoms in this batch."""
        atom_idx, atom_component, shift = _gather_spans(self.owner, indices)
        bond_idx, bond_component, _ = _gather_spans(self.owner[self.a], indices)
        copies = Pieces(
            source=self.source[indices],
            atom=self.atom[atom_idx],
            owner=atom_component,
            system=self.system[atom_idx] + shift[atom_component],
            colour=self.colour[atom_idx],
            a=self.a[bond_idx] + shift[bond_component],
            b=self.b[bond_idx] + shift[bond_component],
            bond_type=self.bond_type[bond_idx],
        )
        return copies, atom_idx

    def digest(self, salt: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each component's colours."""
        return mix_hash64(
            sum_by(self.owner, mix_hash64(self.colour + np.uint64(salt)), len(self))
        )

    def identified(self) -> "Pieces":
        """Recolour so that components have equal colour multisets if and only if they are isomorphic.

        The search branches on each atom of a cyclic tie and keeps the branches with the smallest digest.
        Branches whose greedy completions have the same colours are symmetric, so only one is kept.
        """
        active = replace(self, source=np.arange(len(self)))._refined()
        colour = active.colour.copy()
        atom_idx = np.arange(len(self.colour))
        while len(tied_atoms := active._cyclic_tie()):
            branches, branch_idx = active._singled_out(tied_atoms)
            branches, min_idx = branches.take(
                np.flatnonzero(
                    is_group_min(branches.source, branches.digest(), len(self))
                )
            )
            leaf_digests = branches._untied(Pieces._cyclic_tie).digest() + mix_hash64(
                branches.source
            )
            active, unique_idx = branches.take(
                np.sort(np.unique(leaf_digests, return_index=True)[1])
            )
            atom_idx = atom_idx[branch_idx][min_idx][unique_idx]
            colour[atom_idx] = active.colour
        return replace(self, colour=colour)

    def canonical_order(self) -> np.ndarray:
        """Return atom indices in canonical order, grouped by component. Call on the result of ``identified``.

        Any atoms that are still tied are symmetric, so those ties can be broken arbitrarily.
        """
        colour = self._untied(Pieces._any_tie).colour
        return np.lexsort((colour, degrees(len(colour), self.a, self.b), self.owner))

    def _colour_counts(self) -> np.ndarray:
        """Count the distinct colours in each component."""
        class_ids = np.sort(_colour_class_ids(self.owner, self.colour))
        return np.bincount(
            self.owner[np.diff(class_ids, prepend=~class_ids[:1]) != 0],
            minlength=len(self),
        )

    def _recoloured(self, iterations: int) -> "Pieces":
        """Rehash each atom's colour with those of its neighbours and ring system, ``iterations`` times."""
        src = np.concatenate([self.a, self.b])
        dst = np.concatenate([self.b, self.a])
        in_ring = self.system[self.a] == self.system[self.b]
        weight = np.tile(mix_hash64(self.bond_type * 2 + in_ring) | 1, 2)
        colour = self.colour
        for _ in range(iterations):
            neighbour_sum = sum_by(src, weight * colour[dst], len(colour))
            system_sum = sum_by(self.system, colour, len(colour))[self.system]
            colour = mix_hash64(mix_hash64(colour) + neighbour_sum + system_sum)
        return replace(self, colour=colour)

    def _refined(self) -> "Pieces":
        """Refine each component's colours until its number of colour classes stops increasing.

        Convergence is checked per component, so its colours do not depend on the rest of the batch.
        """
        colour = self.colour.copy()
        active = self
        atom_idx = np.arange(len(self.colour))
        while len(active):
            previous = active._recoloured(3)
            active = previous._recoloured(1)
            colour[atom_idx] = active.colour
            active, active_idx = active.take(
                np.flatnonzero(active._colour_counts() > previous._colour_counts())
            )
            atom_idx = atom_idx[active_idx]
        return replace(self, colour=colour)

    def _singled_out(self, atoms: np.ndarray) -> tuple["Pieces", np.ndarray]:
        """Individualise each given atom: copy its component, give the atom a unique colour and refine."""
        copies, atom_idx = self.take(self.owner[atoms])
        return (
            replace(
                copies, colour=copies.colour + (atom_idx == atoms[copies.owner])
            )._refined(),
            atom_idx,
        )

    def _tie_sizes(self, group: np.ndarray) -> np.ndarray:
        """Return the size of each atom's colour class within its group."""
        class_idx = (
            pa.array(_colour_class_ids(group, self.colour))
            .dictionary_encode()
            .indices.to_numpy()
        )
        return np.bincount(class_idx)[class_idx]

    def _smallest_tie(self, atoms: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
        """Filter ``atoms`` to the smallest colour class per component, preferring the lowest colour on equal size."""
        for sort_key in (class_sizes, self.colour):
            atoms = atoms[is_group_min(self.owner[atoms], sort_key[atoms], len(self))]
        return atoms

    def _cyclic_tie(self) -> np.ndarray:
        """Return one set of tied atoms to branch on for each component whose colouring is still ambiguous."""
        class_sizes = self._tie_sizes(self.system)
        in_ring = self.system[self.a] == self.system[self.b]
        a, b = self.a[in_ring], self.b[in_ring]
        is_polycyclic = np.isin(
            self.system, self.system[degrees(len(class_sizes), a, b) > 2]
        )
        is_tied = (class_sizes[a] > 1) & (class_sizes[b] > 1) & is_polycyclic[a]
        a, b = a[is_tied], b[is_tied]
        core = core_bonds(len(class_sizes), a, b)
        return self._smallest_tie(
            np.flatnonzero(degrees(len(class_sizes), a[core], b[core])), class_sizes
        )

    def _any_tie(self) -> np.ndarray:
        """Return the atoms of one non-singleton colour class for each component that has one."""
        class_sizes = self._tie_sizes(self.owner)
        return self._smallest_tie(np.flatnonzero(class_sizes > 1), class_sizes)

    def _untied(self, find_tie: Callable[["Pieces"], np.ndarray]) -> "Pieces":
        """Greedily break each tie returned by ``find_tie`` by individualising its first atom."""
        colour = self.colour.copy()
        active = self
        atom_idx = np.arange(len(self.colour))
        while len(tied_atoms := find_tie(active)):
            is_first_in_component = np.diff(active.owner[tied_atoms], prepend=-1) > 0
            active, active_idx = active._singled_out(tied_atoms[is_first_in_component])
            atom_idx = atom_idx[active_idx]
            colour[atom_idx] = active.colour
        return replace(self, colour=colour)

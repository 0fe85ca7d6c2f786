"""A slow, straightforward reference implementation of the structure rules, used to verify the Spark functions.

It shares no code or algorithms with them: text is parsed character by character, ring bonds are detected
by removing the bond and checking connectivity, and graphs are compared by searching for an isomorphism.
"""

import re
import sys
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cache, cached_property

sys.setrecursionlimit(20_000)


@dataclass(eq=False)
class Molecule:
    atoms: dict[int, tuple[str, int, int]]  # atom index -> (element, charge, isotope)
    bonds: dict[frozenset[int], int]

    @cached_property
    def neighbours(self):
        adjacency = {atom: {} for atom in self.atoms}
        for (atom_a, atom_b), bond_type in self.bonds.items():
            adjacency[atom_a][atom_b] = adjacency[atom_b][atom_a] = bond_type
        return adjacency

    def only(self, atom_ids):
        return Molecule(
            {a: self.atoms[a] for a in sorted(atom_ids)},
            {b: t for b, t in self.bonds.items() if b <= atom_ids},
        )

    def reachable(self, start, without=None):
        order, visited = [start], {start}
        for atom in order:
            for neighbour in self.neighbours[atom].keys() - visited:
                if {atom, neighbour} != without:
                    visited.add(neighbour)
                    order.append(neighbour)
        return order

    @cached_property
    def pieces(self):
        unvisited, components = set(self.atoms), []
        while unvisited:
            components.append(self.only(set(self.reachable(min(unvisited)))))
            unvisited -= components[-1].atoms.keys()
        return components

    @cached_property
    def ring_bonds(self):
        return {
            bond
            for bond in self.bonds
            if max(bond) in self.reachable(min(bond), without=bond)
        }

    @cached_property
    def ring_systems(self):
        ring_graph = Molecule(
            self.atoms, {bond: self.bonds[bond] for bond in self.ring_bonds}
        )
        return [component for component in ring_graph.pieces if component.bonds]

    @property
    def tied(self):
        sizes = [len(component.atoms) for component in self.pieces]
        return sizes.count(max(sizes)) > 1

    @cached_property
    def parent(self):
        return (
            self
            if self.tied
            else max(self.pieces, key=lambda component: len(component.atoms))
        )

    @cached_property
    def framework(self):
        non_terminal_atoms = {
            atom for atom, neighbours in self.neighbours.items() if len(neighbours) > 1
        }
        return (
            self
            if len(non_terminal_atoms) == len(self.atoms)
            else self.only(non_terminal_atoms).framework
        )

    @property
    def is_benzene(self):
        bond_patterns = {
            tuple(sorted(neighbours.values()))
            for neighbours in self.neighbours.values()
        }
        is_six_carbons = list(self.atoms.values()) == [("C", 0, 0)] * 6
        return (
            is_six_carbons
            and len(self.pieces) == 1
            and bond_patterns in ({(4, 4)}, {(1, 2)})
        )

    @cached_property
    def fragments(self):
        """The parent's fragments as a mapping from isomorphism key to (category, graph)."""
        candidates = [
            ("framework", self.parent.framework),
            *(("ring_system", ring) for ring in self.parent.ring_systems),
        ]
        return {
            kind_of(graph): (category, graph)
            for category, graph in candidates
            if graph.atoms and not graph.is_benzene
        }

    @property
    def formula(self):
        return "".join(
            f"{element}{n}"
            for element, n in sorted(
                Counter(e for e, _, _ in self.atoms.values()).items()
            )
        )

    @property
    def charge(self):
        return sum(charge for _, charge, _ in self.atoms.values())

    @cached_property
    def keys(self):
        return (*(kind_of(self.parent, layer) for layer in (1, 2, 3, 4)), kind_of(self))


def _is_isomorphic(source, source_hashes, target, target_hashes):
    order = source.reachable(min(source.atoms))

    def extend_mapping(mapping):
        if len(mapping) == len(order):
            return True
        atom = order[len(mapping)]
        used = set(mapping.values())
        mapped_neighbours = {
            mapping[n]: bond_type
            for n, bond_type in source.neighbours[atom].items()
            if n in mapping
        }
        candidates = (
            target.neighbours[next(iter(mapped_neighbours))]
            if mapped_neighbours
            else target.atoms
        )
        return any(
            candidate not in used
            and target_hashes[candidate] == source_hashes[atom]
            and target.atoms[candidate] == source.atoms[atom]
            and mapped_neighbours
            == {
                n: bond_type
                for n, bond_type in target.neighbours[candidate].items()
                if n in used
            }
            and extend_mapping({**mapping, atom: candidate})
            for candidate in candidates
        )

    return extend_mapping({})


_known = defaultdict(list)


def _classify_component(component):
    atom_hashes = {atom: hash(str(label)) for atom, label in component.atoms.items()}
    for _ in range(8):
        atom_hashes = {
            atom: hash(
                (
                    atom_hashes[atom],
                    *sorted(
                        (bond_type, atom_hashes[n])
                        for n, bond_type in neighbours.items()
                    ),
                )
            )
            for atom, neighbours in component.neighbours.items()
        }
    graph_hash = hash(tuple(sorted(atom_hashes.values())))
    for index, representative in enumerate(_known[graph_hash]):
        if _is_isomorphic(component, atom_hashes, *representative):
            return graph_hash, index
    _known[graph_hash].append((component, atom_hashes))
    return graph_hash, len(_known[graph_hash]) - 1


@cache
def kind_of(molecule, layer=4):
    """Return a key that two graphs share if and only if they are isomorphic at the given layer."""
    layer_graph = Molecule(
        {
            atom: label[: {1: 0, 2: 1, 3: 1, 4: 3}[layer]]
            for atom, label in molecule.atoms.items()
        },
        {bond: bond_type * (layer >= 3) for bond, bond_type in molecule.bonds.items()},
    )
    return layer, *sorted(
        _classify_component(component) for component in layer_graph.pieces
    )


_ATOM = re.compile(
    r"(Cl|Br|[BCNOPSFIbcnops])|\[(\d{1,3})?([A-Z][a-z]?|se|as|[bcnops])@{0,2}(?:H\d?)?([+-]\d?)?(?::\d+)?\]",
    re.A,
)
_LABEL = re.compile(r"([-=#:/\\]?)(\d|%\d\d)", re.A)
_BRANCH = re.compile(r"\(([-=#:/\\]?)")
_LINK = re.compile(r"[-=#:/\\.]?")
_CLOSE = re.compile(r"\)")
_BOND_TYPES = {"": 0, "-": 1, "/": 1, "\\": 1, "=": 2, "#": 3, ":": 4}


def _require(condition):
    if not condition:
        raise ValueError("unreadable")
    return condition


def _add_bond(bonds, atom_a, atom_b, bond_type):
    _require(atom_a != atom_b and frozenset((atom_a, atom_b)) not in bonds)
    bonds[frozenset((atom_a, atom_b))] = bond_type


@cache
def read_smiles(text):
    """Parse a SMILES string into a Molecule, or return None if it is invalid."""
    text, pos = re.split("[ \t]", text or "")[0], 0
    atoms, bonds, aromatic_atoms, open_rings = {}, {}, set(), {}

    def consume(pattern):
        nonlocal pos
        match = pattern.match(text, pos)
        pos = match.end() if match else pos
        return match

    def parse_chain(previous_atom, bond_symbol):
        organic_symbol, isotope, symbol, charge = _require(consume(_ATOM)).groups("")
        atom = len(atoms) + 1
        symbol = organic_symbol or symbol
        atoms[atom] = (
            symbol.capitalize(),
            int(charge + "1" if len(charge) == 1 else charge or 0),
            int(isotope or 0),
        )
        if symbol.islower():
            aromatic_atoms.add(atom)
        if bond_symbol != ".":
            _add_bond(bonds, previous_atom, atom, _BOND_TYPES[bond_symbol])
        while label := consume(_LABEL):
            ring_number = int(label[2].lstrip("%"))
            bond_type = _BOND_TYPES[label[1]]
            if ring_number in open_rings:
                opening_atom, opening_bond_type = open_rings.pop(ring_number)
                _require(
                    not bond_type
                    or not opening_bond_type
                    or bond_type == opening_bond_type
                )
                _add_bond(bonds, opening_atom, atom, bond_type or opening_bond_type)
            else:
                open_rings[ring_number] = atom, bond_type
        while branch := consume(_BRANCH):
            parse_chain(atom, branch[1])
            _require(consume(_CLOSE))
        if text[pos : pos + 1] not in ("", ")"):
            parse_chain(atom, consume(_LINK)[0])

    try:
        parse_chain(None, ".")
        _require(pos == len(text) and not open_rings)
    except ValueError:
        return None
    aromatic_bonds = {
        bond for bond in Molecule(atoms, bonds).ring_bonds if bond <= aromatic_atoms
    }
    return Molecule(
        atoms,
        {
            bond: bond_type or (4 if bond in aromatic_bonds else 1)
            for bond, bond_type in bonds.items()
        },
    )


@cache
def read_molfile(text):
    """Parse a V2000 molfile into a Molecule, or return None if it is invalid."""
    lines = iter(re.split(r"\r?\n", text or "")[3:])

    def read_field(line, column, pattern="[0-9]+"):
        return _require(
            re.fullmatch(pattern, line[column - 1 : column + 2].strip(" "))
        )[0]

    try:
        counts_line = next(lines)
        _require(counts_line[34:39] == "V2000")
        elements = _require(
            {
                i + 1: read_field(next(lines), 32, "[A-Z][a-z]?")
                for i in range(int(read_field(counts_line, 1)))
            }
        )
        bonds = {}
        properties = {"M  CHG": {}, "M  ISO": {}}
        for _ in range(int(read_field(counts_line, 4))):
            line = next(lines)
            atom_a, atom_b, bond_type = [
                int(read_field(line, column)) for column in (1, 4, 7)
            ]
            _require(atom_a in elements and atom_b in elements and 1 <= bond_type <= 4)
            _add_bond(bonds, atom_a, atom_b, bond_type)
        while not (line := next(lines)).startswith("M  END"):
            if line[:6] in properties:
                n, *numbers = [
                    int(_require(re.fullmatch("[+-]?[0-9]+", token))[0])
                    for token in line[6:].split(" ")
                    if token
                ]
                _require(len(numbers) == 2 * n)
                for atom, value in zip(numbers[::2], numbers[1::2]):
                    _require(
                        atom in elements
                        and value
                        in (range(-9, 10) if line[:6] == "M  CHG" else range(1000))
                    )
                    properties[line[:6]][atom] = value
    except (ValueError, StopIteration):
        return None
    atoms = {
        i: (element, properties["M  CHG"].get(i, 0), properties["M  ISO"].get(i, 0))
        for i, element in elements.items()
    }
    return Molecule(atoms, bonds)


def write_molfile(molecule, rng):
    """Serialize the molecule as a molfile with its atoms and bonds in random order."""
    order = rng.sample(sorted(molecule.atoms), len(molecule.atoms))
    atom_index = {atom: index for index, atom in enumerate(order, 1)}
    lines = ["title", "", "", f"{len(order):3}{len(molecule.bonds):3}{'':28}V2000"]
    lines += [f"{'':31}{molecule.atoms[atom][0]:3} 0  0" for atom in order]
    for bond in rng.sample(sorted(molecule.bonds, key=sorted), len(molecule.bonds)):
        atom_a, atom_b = rng.sample(sorted(bond), 2)
        lines.append(
            f"{atom_index[atom_a]:3}{atom_index[atom_b]:3}{molecule.bonds[bond]:3}  0"
        )
    for tag, index in (("CHG", 1), ("ISO", 2)):
        lines += [
            f"M  {tag}  1 {atom_index[a]:3} {label[index]:3}"
            for a, label in molecule.atoms.items()
            if label[index]
        ]
    return "\n".join([*lines, "M  END", ""])

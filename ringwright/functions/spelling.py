"""Serialize a connected graph to SMILES, following its atom order."""

from itertools import count

from ringwright.functions.graph import AROMATIC, DOUBLE, SINGLE, TRIPLE

# The largest two-digit ring label.
MAX_LABEL = 99

_ORGANIC_SUBSET = {"B", "C", "N", "O", "P", "S", "F", "Cl", "Br", "I"}
_AROMATIC = {"B", "C", "N", "O", "P", "S", "Se", "As"}
_BOND_SYMBOLS = {SINGLE: "-", DOUBLE: "=", TRIPLE: "#", AROMATIC: ":"}


def atom_text(element: str, charge: int, isotope: int, aromatic: bool) -> str:
    """Format an atom's symbol, in brackets unless it is in the organic subset and has no charge or isotope."""
    symbol = element.lower() if aromatic and element in _AROMATIC else element
    if element in _ORGANIC_SUBSET and not charge and not isotope:
        return symbol
    charge_suffix = {0: "", 1: "+", -1: "-"}.get(charge, f"{charge:+d}")
    return f"[{isotope or ''}{symbol}{charge_suffix}]"


def bond_text(bond_type: int, in_ring: bool, lower_case_ends: bool) -> str:
    """Return a bond's symbol, or an empty string if its type is implicit."""
    implicit_type = AROMATIC if in_ring and lower_case_ends else SINGLE
    return "" if bond_type == implicit_type else _BOND_SYMBOLS[bond_type]


def _format_ring_label(number: int) -> str:
    """Format a ring label.

    The ``%(n)`` form is only needed when both traversals keep 100 or more rings open, which no real molecule does.
    """
    return (
        str(number)
        if number < 10
        else f"%{number}" if number <= MAX_LABEL else f"%({number})"
    )


def _sort_neighbours_by_distance(bonds: list[dict[int, str]]) -> list[list[int]]:
    """Return each atom's neighbours in breadth-first order from atom 0.

    Traversing in this order closes each ring of a fused system before moving on to the next, so
    long chains of fused rings need only a few labels at a time.
    """
    queue, rank = [0], {0: 0}
    for atom in queue:
        for other in sorted(bonds[atom]):
            if other not in rank:
                rank[other] = len(queue)
                queue.append(other)
    return [sorted(neighbours, key=rank.get) for neighbours in bonds]


def _depth_first_tree(neighbours: list[list[int]]) -> dict[int, int | None]:
    """Map each atom to its parent, in depth-first order from atom 0."""
    parents, stack = {}, [(0, None)]
    while stack:
        atom, parent = stack.pop()
        if atom not in parents:
            parents[atom] = parent
            stack += [
                (other, atom)
                for other in reversed(neighbours[atom])
                if other not in parents
            ]
    return parents


def _hub_spanning_tree(neighbours: list[list[int]]) -> dict[int, int | None]:
    """Return a traversal of the shortest-path tree built from the highest-degree atom (the hub).

    The hub's bonds then need no ring labels. Branches follow the default depth-first order, which
    keeps branches that are bonded to each other close together.
    """
    dfs_rank = {atom: rank for rank, atom in enumerate(_depth_first_tree(neighbours))}
    hub = max(range(len(neighbours)), key=lambda atom: len(neighbours[atom]))
    queue = [hub]
    visited = {hub}
    tree = [[] for _ in neighbours]
    for atom in queue:
        tree[atom] = sorted(
            (other for other in neighbours[atom] if other not in visited),
            key=dfs_rank.get,
        )
        visited.update(tree[atom])
        queue += tree[atom]
    for atom in reversed(queue):
        for other in tree[atom]:
            tree[other].append(atom)
    return _depth_first_tree(tree)


def _write_traversal(
    atoms: list[str],
    bonds: list[dict[int, str]],
    neighbours: list[list[int]],
    parents: dict,
    first_label: int,
) -> tuple[int, str, list[int]]:
    """Serialize a traversal, returning the highest ring label, the SMILES string and the atom order.

    All but the last branch of each atom are parenthesized, and bonds outside the tree get ring labels.
    """
    last_child = {parent: atom for atom, parent in parents.items()}
    tokens, open_labels, highest_label = [], {}, 0
    for atom, parent in parents.items():
        tokens += (
            "" if last_child[parent] == atom else "(",
            bonds[atom].get(parent, ""),
            atoms[atom],
        )
        closed_labels = []
        for other in neighbours[atom]:
            if (other, atom) in open_labels:
                closed_labels.append(open_labels.pop((other, atom)))
                tokens += (bonds[atom][other], _format_ring_label(closed_labels[-1]))
            elif other != parent and parents[other] != atom:
                used_labels = {*open_labels.values(), *closed_labels}
                open_labels[atom, other] = next(
                    number for number in count(first_label) if number not in used_labels
                )
                tokens.append(_format_ring_label(open_labels[atom, other]))
                highest_label = max(highest_label, open_labels[atom, other])
        if atom not in last_child:
            tokens.append(")")
    # Drop the final ")": the traversal ends on the main chain, which is not parenthesized.
    return highest_label, "".join(tokens[:-1]), list(parents)


def assemble_smiles(
    atoms: list[str], bonds: list[dict[int, str]], first_label: int = 1
) -> tuple[str, list[int]]:
    """Build a SMILES string from formatted atoms and bonds, and return it with its atom order."""
    neighbours = _sort_neighbours_by_distance(bonds)
    result = _write_traversal(
        atoms, bonds, neighbours, _depth_first_tree(neighbours), first_label
    )
    if result[0] > MAX_LABEL:
        result = min(
            result,
            _write_traversal(
                atoms, bonds, neighbours, _hub_spanning_tree(neighbours), first_label
            ),
        )
    return result[1:]

"""Test substructure search and matched molecular pairs against the reference implementation."""

from collections import defaultdict
from itertools import combinations

from ringwright.functions.matching import lies_within, serialize_for_search
from ringwright.operators.structures import Notation, with_graph
from ringwright.plans.registry.analogues import (
    matched_molecular_pairs,
    scaffold_substructure_search,
)
from tests.exported import compound_inputs, sample_inputs
from tests.plain_chemistry import Molecule, kind_of
from tests.support import to_multiset


def has_substructure(target, query):
    order = [
        atom
        for component in query.pieces
        for atom in query.reachable(min(component.atoms))
    ]

    def extend_mapping(mapping):
        if len(mapping) == len(order):
            return True
        atom = order[len(mapping)]
        mapped_neighbours = {
            mapping[n]: bond_type
            for n, bond_type in query.neighbours[atom].items()
            if n in mapping
        }
        return any(
            target.atoms[candidate] == query.atoms[atom]
            and candidate not in mapping.values()
            and mapped_neighbours.items() <= target.neighbours[candidate].items()
            and extend_mapping({**mapping, atom: candidate})
            for candidate in (
                target.neighbours[next(iter(mapped_neighbours))]
                if mapped_neighbours
                else target.atoms
            )
        )

    return len(query.atoms) <= len(target.atoms) and extend_mapping({})


def named(data_dir, extract_subgraph):
    """Extract a subgraph from each valid sample's parent, deduplicated by isomorphism and keyed by minimum SMILES."""
    subgraphs = sorted(
        {
            smiles: extract_subgraph(molecule.parent)
            for _, smiles, molecule in sample_inputs(data_dir)
            if molecule
        }.items()
    )
    return dict(
        {
            kind_of(graph): (smiles, graph)
            for smiles, graph in reversed(subgraphs)
            if graph.atoms
        }.values()
    )


def test_scaffold_search_matches_reference(spark, data):
    compounds = [
        (struc_id, molecule.parent)
        for struc_id, _, molecule in compound_inputs(data)
        if molecule
    ]
    expected = []
    for smiles, scaffold in named(data, lambda parent: parent.framework).items():
        hits = {
            struc_id: parent
            for struc_id, parent in compounds
            if has_substructure(parent, scaffold)
        }
        n_same_scaffold = sum(
            kind_of(parent.framework) == kind_of(scaffold) for parent in hits.values()
        )
        expected.append((smiles, len(hits), n_same_scaffold, min(hits, default=None)))
    assert any(row[1] > row[2] for row in expected)
    assert to_multiset(scaffold_substructure_search(spark, data)) == to_multiset(
        expected
    )


def test_late_mismatch_avoids_exponential_backtracking(spark):
    smiles = [f"S1CC1{'C(c1ccccc1)N' * 40}{ring}" for ring in ("C1CCCC1", "C1CCCCC1")]
    graphs_df = with_graph(
        spark.createDataFrame(zip(smiles), "structure string"), Notation.SMILES
    )
    serialized = [
        graph for graph, in graphs_df.select(serialize_for_search("graph")).collect()
    ]
    pairs_df = spark.createDataFrame(
        [(query, target) for query in serialized for target in serialized],
        "part string, whole string",
    )
    assert [
        is_match
        for is_match, in pairs_df.select(lies_within("part", "whole")).collect()
    ] == [True, False, False, True]


def enumerate_cuts(molecule):
    for bond in molecule.bonds.keys() - molecule.ring_bonds:
        for attachment_atom in bond if molecule.bonds[bond] == 1 else ():
            core = molecule.only(set(molecule.reachable(attachment_atom, without=bond)))
            group = molecule.only(molecule.atoms.keys() - core.atoms.keys())
            if len(core.atoms) >= 2 * len(group.atoms):
                labelled_core = Molecule(
                    core.atoms | {0: ("cut", 0, 0)},
                    core.bonds | {frozenset([0, attachment_atom]): 1},
                )
                yield kind_of(labelled_core), len(core.atoms), group.formula


def test_matched_pairs(spark, data):
    cuts_by_core = defaultdict(set)
    matches_by_pair = defaultdict(list)
    for smiles, molecule in named(data, lambda parent: parent).items():
        for core, size, group in (
            enumerate_cuts(molecule) if len(molecule.pieces) == 1 else ()
        ):
            cuts_by_core[core, size].add((smiles, group))
    for (_, size), cuts in cuts_by_core.items():
        for (smiles_a, group_a), (smiles_b, group_b) in combinations(sorted(cuts), 2):
            matches_by_pair[smiles_a, smiles_b].append((-size, group_a, group_b))
    expected = [
        (*pair, -min(matches)[0], *min(matches)[1:])
        for pair, matches in matches_by_pair.items()
    ]
    assert expected and to_multiset(
        matched_molecular_pairs(spark, data)
    ) == to_multiset(expected)

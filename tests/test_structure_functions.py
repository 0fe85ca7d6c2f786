"""Tests comparing graph parsing, graph keys and canonical SMILES with the pure-Python reference model."""

from itertools import combinations
from random import Random

import pytest

from ringwright.functions.canonical import graph_key, graph_smiles
from ringwright.operators.profiles import SMILES_RINGS
from ringwright.operators.structures import Notation, with_graph
from tests.made_up_tables import VALID_SMILES, INVALID_SMILES, corrupt_text
from tests.plain_chemistry import (
    Molecule,
    kind_of,
    read_molfile,
    read_smiles,
    write_molfile,
)


def parse_graphs(spark, texts, notation):
    return with_graph(
        spark.createDataFrame([(text,) for text in texts], "structure string"), notation
    )


def assert_graphs_match_model(reference_parser, rows):
    for text, graph in rows:
        expected = reference_parser(text)
        assert (graph is None) == (expected is None), text
        if expected:
            assert {atom.no: atom[1:4] for atom in graph.atoms} == expected.atoms, text
            assert {
                frozenset(bond[:2]): bond.type for bond in graph.bonds
            } == expected.bonds, text
            assert {atom.no for atom in graph.atoms if atom.framework} == set(
                expected.framework.atoms
            ), text
            assert {
                frozenset(bond[:2]) for bond in graph.bonds if bond.system
            } == expected.ring_bonds, text
            for field, components in (
                ("piece", expected.pieces),
                ("system", expected.ring_systems),
            ):
                component_ids = {
                    atom_no: min(component.atoms)
                    for component in components
                    for atom_no in component.atoms
                }
                assert {
                    atom.no: atom[field] for atom in graph.atoms if atom[field]
                } == component_ids, text


def test_parses_valid_smiles_and_rejects_invalid_smiles(spark):
    rows = parse_graphs(
        spark, [*VALID_SMILES, *INVALID_SMILES, None], Notation.SMILES
    ).collect()
    assert {text for text, graph in rows if graph is not None} == set(VALID_SMILES)
    assert_graphs_match_model(read_smiles, rows)


def test_corrupted_smiles_parsing_matches_reference_model(spark):
    rng = Random(1)
    texts = [
        corrupt_text(text, rng, "Ccn()[]=#:./\\12%@H+- ") for text in VALID_SMILES * 40
    ]
    texts += [
        "".join(rng.choices("CCCcccN((()))112.=:", k=rng.randrange(1, 12)))
        for _ in range(6000)
    ]
    assert sum(read_smiles(text) is not None for text in texts) > 1000
    assert_graphs_match_model(
        read_smiles, parse_graphs(spark, texts, Notation.SMILES).collect()
    )


def test_corrupted_molfile_parsing_matches_reference_model(spark):
    rng = Random(2)
    valid_molfiles = [
        write_molfile(read_smiles(text), rng)
        for text in VALID_SMILES + ["[13C-]=[2N+2]"] * 40
    ]
    texts = (
        [
            corrupt_text(text, rng, "0123459 -+\n\r\tCcMé")
            for text in valid_molfiles * 40
        ]
        + valid_molfiles
        + [None, ""]
    )
    assert_graphs_match_model(
        read_molfile, parse_graphs(spark, texts, Notation.MOLFILE).collect()
    )


@pytest.mark.parametrize(
    "properties, charges",
    [
        ("M  CHG  2   1   1   1  -2\nM  END", [-2, 0]),
        (
            "M  CHG  1   2   3\nM  RAD nonsense\nM  CHG  1   2   0\nM  CHG  0\nM  ENDED\nM  CHG  1   1   5",
            [0, 0],
        ),
        ("M  CHG  1   1  10\nM  END", None),
        ("M  CHG  2   1   1\nM  END", None),
        ("M  ISO  1   3  13\nM  END", None),
        ("M  CHG 2147483647\nM  END", None),
        ("M  CHG  1   1   1", None),
    ],
)
def test_molfile_property_lines(spark, properties, charges):
    molfile = (
        write_molfile(read_smiles("CC"), Random(0))
        .replace("M  END", properties)
        .replace("title", "M  CHG")
    )
    assert (
        parse_graphs(spark, [molfile], Notation.MOLFILE)
        .select("graph.atoms.charge")
        .collect()[0][0]
        == charges
    )


def test_keys_remain_compatible_with_persisted_values(spark):
    result_df = parse_graphs(spark, ["n1ccccc1"], Notation.SMILES).select(
        graph_key("graph"), graph_smiles("graph")
    )
    assert result_df.collect() == [("e27f1804276d64c4bac34a21be3a3ff0", "c1ncccc1")]


def carbons(bonds):
    return Molecule(
        {atom: ("C", 0, 0) for bond in bonds for atom in bond},
        {frozenset(bond): 1 for bond in bonds},
    )


def generate_regular_graph(rng, size, degree):
    """Generate a random regular graph, whose atoms cannot be distinguished by colour refinement alone."""
    while True:
        endpoints = rng.sample([*range(size)] * degree, size * degree)
        bonds = {frozenset(pair) for pair in zip(endpoints[::2], endpoints[1::2])}
        if sum(map(len, bonds)) == len(endpoints):
            return carbons(bonds)


def generate_random_graph(rng):
    size = rng.randrange(1, 9)
    labels = [("C", 0, 0)] * 12 + [("N", 0, 0), ("C", 1, 0), ("C", 0, 13)]
    pairs = [pair for pair in combinations(range(size), 2) if rng.random() < 2.4 / size]
    atoms = dict(enumerate(rng.choices(labels, k=size)))
    return Molecule(
        atoms, {frozenset(pair): rng.choice([1, 1, 1, 4]) for pair in pairs}
    )


def generate_rewired_copies(molecule, n_copies, rng):
    """Replicate a graph and randomly rewire its bonds across the copies. All such graphs are locally indistinguishable."""
    atoms = {
        (atom, copy): label
        for atom, label in molecule.atoms.items()
        for copy in range(n_copies)
    }
    bonds = {
        frozenset([(min(bond), copy), (max(bond), target_copy)]): bond_type
        for bond, bond_type in molecule.bonds.items()
        for copy, target_copy in enumerate(rng.sample(range(n_copies), n_copies))
    }
    return Molecule(atoms, bonds)


def build_hard_graphs():
    cells = [(x, y) for x in range(4) for y in range(4)]
    rook = [(a, b) for a, b in combinations(cells, 2) if a[0] == b[0] or a[1] == b[1]]
    shrikhande = [
        ((x, y), ((x + dx) % 4, (y + dy) % 4))
        for x, y in cells
        for dx, dy in ((0, 1), (1, 0), (1, 1))
    ]
    ladder = [(n, n + 2) for n in range(298)] + [(n, n + 1) for n in range(0, 300, 2)]
    branch = "c1ccccc1"
    for depth in (2, 3, 4):
        branch = f"c{depth}cc({branch})cc({branch})c{depth}"
    smiles_cases = [f"C({branch})({branch}){branch}", "C9" + "c1ccc(cc1)" * 20 + "C9"]
    smiles_cases += ["C(n1c2ccccc2c2ccccc12)" * 12, "C1CC1." * 30 + "C"]
    return [
        *map(carbons, (rook, shrikhande, ladder, list(combinations(range(8), 2)))),
        *map(read_smiles, smiles_cases),
    ]


def test_keys_and_canonical_smiles_are_equal_iff_graphs_are_isomorphic(spark):
    rng = Random(3)
    molecules = (
        [generate_random_graph(rng) for _ in range(700)]
        + [read_smiles(text) for text in VALID_SMILES]
        + build_hard_graphs()
    )
    molecules += [
        generate_regular_graph(rng, *shape)
        for shape in [(8, 3), (10, 3), (12, 3), (9, 4), (12, 2)] * 30
    ]
    molecules += [
        generate_rewired_copies(molecule, n_copies, rng)
        for molecule in molecules[:80]
        for n_copies in (2, 2, 3, 3, 3)
    ]
    molfiles = [write_molfile(molecule, rng) for molecule in molecules * 3]
    key_columns = [graph_key("graph", layer) for layer in (1, 2, 3, 4)]
    rows = (
        parse_graphs(spark, molfiles, Notation.MOLFILE)
        .select(*key_columns, graph_smiles("graph"))
        .collect()
    )

    assert rows == rows[: len(molecules)] * 3
    for column, layer in enumerate((1, 2, 3, 4, 4)):
        pairs = {
            (row[column], kind_of(molecule, layer))
            for row, molecule in zip(rows, molecules)
        }
        assert (
            len(pairs)
            == len({key for key, _ in pairs})
            == len({isomorphism_class for _, isomorphism_class in pairs})
        )
    for row, molecule in zip(rows, molecules):
        assert kind_of(read_smiles(row[4])) == kind_of(molecule), row[4]


@pytest.mark.parametrize("spoke", ["", "O"])
def test_canonical_smiles_is_valid_for_atom_shared_by_many_rings(spark, spoke):
    smiles = f"[Fe]({spoke}C1)" + f"({spoke}C12)({spoke}C21)" * 60 + f"{spoke}C1"
    canonical = (
        parse_graphs(spark, [smiles], Notation.SMILES)
        .select(graph_smiles("graph"))
        .first()[0]
    )
    assert read_smiles(canonical).formula == read_smiles(smiles).formula
    df = spark.createDataFrame([(smiles,), (canonical,)], "structure string")
    first, second = SMILES_RINGS(df).select("h5", "fragments").collect()
    assert first == second and first.fragments == {first.h5: canonical}

"""Tests for registration keys, using substances with well-known identities."""

from itertools import product
from random import Random

import pytest

from ringwright.operators.registration import with_registration_keys
from ringwright.operators.structures import Notation
from tests.plain_chemistry import read_smiles, write_molfile

# Each line lists equivalent SMILES for one substance. No two lines are the same substance.
NON_STEREO_SMILES = r"""
    CC(=O)O CC(=O)[O-].[Na+] OC(C)=O [H]OC(=O)C([H])([H])[H]
    CCN CC[NH3+].[Cl-] Cl.NCC
    NCC(=O)O [NH3+]CC(=O)[O-]
    c1ccccc1 C1=CC=CC=C1 C1:C:C:C:C:C:1
    C1=CC=CCC1
    C1=CCC=CC1
    Cc1ccccc1O CC1=CC=CC=C1O CC1=C(O)C=CC=C1 Cc1ccccc1[O-]
    Oc1ccccn1 O=c1cccc[nH]1 O=C1C=CC=CN1 OC1=NC=CC=C1
    Cc1c[nH]cn1 Cc1cnc[nH]1 CC1=CNC=N1 Cc1c[nH]c[nH+]1
    Cn1ccnc1 CN1C=CN=C1
    c1cc[nH]c1 C1=CNC=C1
    c1cc[nH]c1-c1cc[nH]c1 C1=CNC(=C1)C1=CNC=C1
    O=c1cc[nH]c(=O)[nH]1 Oc1ccnc(O)n1 O=C1C=CNC(=O)N1
    c1nnn[nH]1 c1nn[nH]n1 c1nnn[n-]1
    CC(N)=O CC(O)=N
    CC(C)=O CC(O)=C
    CCC=O CC=CO
    C=CCO
    O=C1CCCCC1 OC1=CCCCC1
    OC1C=CCCC1
    O=C1C=CCCC1
    O=C1CC=CCC1
    O=C1CC(=O)NC(=O)N1 Oc1cc(O)nc(O)n1
    CC1=NN(C)C(=O)C1 Cc1cc(O)n(C)n1 Cc1cc(=O)n(C)[nH]1
    CC(C)=N CC(N)=C
    CC(C)=S CC(S)=C
    OCC=O OC=CO
    O=CC=O
    CC(=O)CC(C)=O CC(O)=CC(C)=O
    CCC(=O)CC(C)O
    CCC(O)CC(C)=O
    COP(=O)OC CO[PH](=O)OC COP(O)OC
    CC(C)O
    C[N+](=O)[O-] CN(=O)=O
    CS(C)=O C[S+](C)[O-]
    C[N+](C)(C)C
    CCO
    [2H]C([2H])(C)O
    C[13CH2]O
"""

# One skeleton per block and one stereoisomer per line; the first line has no defined stereochemistry.
STEREO_SMILES = r"""
    NC(C)C(=O)O
    N[C@@H](C)C(=O)O N[C@H](C(=O)O)C [C@H](N)(C)C(=O)O N[C@@]([H])(C)C(=O)O C[C@H]([NH3+])C([O-])=O
    N[C@H](C)C(=O)O C[C@@H](N)C(=O)O

    FC=CF F/C=CF F/C(\[H])=C/F
    F/C=C/F F\C=C\F C(\F)=C/F F/C([H])=C/F F/C=C(F)\[H] F/C=C/1.F1
    F/C=C\F C(/F)=C/F

    CC(C)CO C[C@H](C)CO C[C@@H](C)CO

    CC(C)=CF C/C(C)=C/F

    CCC(C)=O C/C=C(/C)O C/C=C(\C)O

    CC=NO
    C/C=N/O
    C/C=N\O

    CC1CCCCC1 C[C@H]1CCCCC1

    CC1CCC(C)CC1 C[C@H]1CCC(C)CC1
    C[C@H]1CC[C@H](C)CC1 C[C@@H]1CC[C@@H](C)CC1
    C[C@H]1CC[C@@H](C)CC1 C[C@@H]1CC[C@H](C)CC1

    OC(=O)C(O)C(O)C(=O)O
    OC(=O)[C@H](O)[C@H](O)C(=O)O OC(=O)[C@@H](O)[C@@H](O)C(=O)O
    OC(=O)[C@H](O)[C@@H](O)C(=O)O
    OC(=O)[C@@H](O)[C@H](O)C(=O)O

    FC1CC(Br)(Cl)CCC1
    FC1C[C@](Br)(Cl)CCC1 [C@]1(Br)(Cl)CCCC(F)C1
    FC1C[C@@](Br)(Cl)CCC1

    CS(=O)CC
    C[S@](=O)CC O=[S@@](C)CC
    C[S@@](=O)CC
"""

# Skeletons with a chirality placeholder at every centre, mapped to their known stereoisomer counts.
ISOMER_COUNTS = {
    "O=C[C{}H](O)[C{}H](O)[C{}H](O)[C{}H](O)CO": 16,
    "OC[C{}H](O)[C{}H](O)[C{}H](O)CO": 4,
    "OC[C{}H](O)[C{}H](O)[C{}H](O)[C{}H](O)CO": 10,
    "C[C{}H]1C[C{}H](C)C[C{}H](C)C1": 2,
    "C1CC[C{}H]2CCCC[C{}H]2C1": 2,
    "O[C{}H]1[C{}H](O)[C{}H](O)[C{}H](O)[C{}H](O)[C{}H]1O": 9,
}


def lines(block):
    return [line.split() for line in block.strip().splitlines()]


def expand_chirality_variants(skeleton):
    return [
        skeleton.format(*chiral_tags)
        for chiral_tags in product(["@", "@@"], repeat=skeleton.count("{}"))
    ]


def get_keys_by_structure(spark, structures, notation=Notation.SMILES):
    df = spark.createDataFrame(
        [(structure,) for structure in structures], "structure string"
    ).coalesce(1)
    return {
        row.structure: row for row in with_registration_keys(df, notation).collect()
    }


@pytest.fixture(scope="module")
def keys(spark):
    chiral_variants = [
        smiles
        for skeleton in ISOMER_COUNTS
        for smiles in expand_chirality_variants(skeleton)
    ]
    return get_keys_by_structure(
        spark, [*NON_STEREO_SMILES.split(), *STEREO_SMILES.split(), *chiral_variants]
    )


def assert_one_key_per_group(groups, get_key):
    for group in groups:
        assert len(set(map(get_key, group))) == 1, group
    assert len({get_key(group[0]) for group in groups}) == len(groups), groups


def test_salts_ions_aromatic_forms_and_tautomers_share_a_key(keys):
    assert_one_key_per_group(
        lines(NON_STEREO_SMILES), lambda smiles: keys[smiles].tautomer_key
    )
    assert all(
        keys[smiles].stereo_key == keys[smiles].tautomer_key
        for smiles in NON_STEREO_SMILES.split()
    )
    assert keys["CC(=O)[O-].[Na+]"].neutral_formula == "C2H4O2"
    assert keys["Cc1c[nH]c[nH+]1"].neutral_formula == "C4H6N2"
    assert (
        keys["COP(=O)OC"].neutral_formula
        == keys["CO[PH](=O)OC"].neutral_formula
        == "C2H7O3P1"
    )
    assert keys["C[N+](C)(C)C"].neutral_formula == "C4H12N1"
    assert keys["C[N+](=O)[O-]"].neutral_formula == "C1H3N1O2"


@pytest.mark.parametrize(
    "isomers",
    [lines(block) for block in STEREO_SMILES.split("\n\n")],
    ids=lambda isomers: isomers[0][0],
)
def test_stereoisomers_differ_only_in_the_stereo_key(keys, isomers):
    assert_one_key_per_group(isomers, lambda smiles: keys[smiles].stereo_key)
    assert {keys[smiles].tautomer_key for group in isomers for smiles in group} == {
        keys[isomers[0][0]].stereo_key
    }
    for index, group in enumerate(isomers):
        assert all(
            (keys[smiles].n_stereo_centres + keys[smiles].n_stereo_bonds > 0)
            == (index > 0)
            for smiles in group
        )


@pytest.mark.parametrize("skeleton", ISOMER_COUNTS)
def test_symmetric_skeletons_have_expected_isomer_counts(keys, skeleton):
    assert (
        len({keys[smiles].stereo_key for smiles in expand_chirality_variants(skeleton)})
        == ISOMER_COUNTS[skeleton]
    )


def test_molfiles_without_hydrogen_counts_match_smiles_keys(spark, keys):
    molfiles = {
        smiles: write_molfile(read_smiles(smiles), Random(1))
        for smiles in NON_STEREO_SMILES.split()
    }
    molfile_keys = get_keys_by_structure(spark, molfiles.values(), Notation.MOLFILE)
    for smiles, molfile in molfiles.items():
        assert molfile_keys[molfile][1:] == keys[smiles][1:], smiles


def test_molfile_parities_match_smiles_chirality(spark, keys):
    def build_alanine_molfile(parity):
        atoms = [
            f"{'':31}{element:3} 0  0{parity * (atom_no == 2):3}"
            for atom_no, element in enumerate("NCCCOO", 1)
        ]
        bonds = ["  1  2  1", "  2  3  1", "  2  4  1", "  4  5  2", "  4  6  1"]
        return "\n".join(["", "", "", f"  6  5{'':28}V2000", *atoms, *bonds, "M  END"])

    molfile_keys = get_keys_by_structure(
        spark, map(build_alanine_molfile, range(4)), Notation.MOLFILE
    )
    # With the hydrogen pointing away, nitrogen, methyl and carboxyl run clockwise in L-alanine.
    smiles_by_parity = [
        "NC(C)C(=O)O",
        "N[C@@H](C)C(=O)O",
        "N[C@H](C)C(=O)O",
        "NC(C)C(=O)O",
    ]
    assert [
        molfile_keys[build_alanine_molfile(parity)].stereo_key for parity in range(4)
    ] == [keys[smiles].stereo_key for smiles in smiles_by_parity]


def build_molfile(atoms, bonds):
    lines = [
        f"{x:10.4f}{y:10.4f}{0:10.4f} {element:3} 0  0  0" for element, x, y in atoms
    ]
    lines += ["".join(f"{number:3}" for number in bond) for bond in bonds]
    return "\n".join(
        ["", "", "", f"{len(atoms):3}{len(bonds):3}{'':28}V2000", *lines, "M  END"]
    )


def build_butene_molfile(last_atom_y, code=0):
    return build_molfile(
        [("C", -1, 1), ("C", 0, 0), ("C", 1, 0), ("C", 2, last_atom_y)],
        [(1, 2, 1), (2, 3, 2, code), (3, 4, 1)],
    )


def build_wedged_alanine_molfile(methyl_bond):
    """Build an alanine molfile with nitrogen, methyl and carboxyl arranged clockwise, viewed from the front."""
    atoms = [
        ("N", -1, -0.5),
        ("C", 0, 0),
        ("C", 0, 1),
        ("C", 1, -0.5),
        ("O", 1, -1.5),
        ("O", 2, 0),
    ]
    return build_molfile(
        atoms, [(1, 2, 1), methyl_bond, (2, 4, 1), (4, 5, 2), (4, 6, 1)]
    )


def test_molfiles_with_2d_stereo_match_smiles_keys(spark):
    smiles_by_molfile = {
        build_butene_molfile(1): "C/C=C\\C",
        build_butene_molfile(-1): "C/C=C/C",
        build_butene_molfile(0.01): "CC=CC",
        build_butene_molfile(1, code=3): "CC=CC",
    }
    smiles_by_molfile |= {
        build_wedged_alanine_molfile((2, 3, 1, 1)): "N[C@@H](C)C(=O)O",
        build_wedged_alanine_molfile((2, 3, 1, 6)): "N[C@H](C)C(=O)O",
    }
    smiles_by_molfile |= {
        build_wedged_alanine_molfile(bond): "NC(C)C(=O)O"
        for bond in [(3, 2, 1, 1), (2, 3, 1, 4)]
    }
    molfile_keys = get_keys_by_structure(spark, smiles_by_molfile, Notation.MOLFILE)
    smiles_keys = get_keys_by_structure(spark, smiles_by_molfile.values())
    assert [molfile_keys[molfile][1:] for molfile in smiles_by_molfile] == [
        smiles_keys[smiles][1:] for smiles in smiles_by_molfile.values()
    ]
    assert len({row.stereo_key for row in smiles_keys.values()}) == len(smiles_keys)

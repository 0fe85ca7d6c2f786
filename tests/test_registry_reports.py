"""Tests comparing reports on registered structures with the pure-Python reference model."""

from collections import Counter, defaultdict

import pytest

from ringwright.plans.registry import matches
from ringwright.plans.registry.ids import balanced_scan_bounds
from tests.exported import assert_one_to_one, compound_inputs, sample_inputs
from tests.plain_chemistry import Molecule, kind_of, read_molfile, read_smiles
from tests.support import to_multiset, read_table_rows


def get_parsable_registrations(data):
    return {
        (sample_id, structure, molecule)
        for sample_id, structure, molecule in sample_inputs(data)
        if molecule
    }


def test_sample_duplicates_by_layer(spark, data):
    groups = defaultdict(list)
    for sample_id, structure, molecule in get_parsable_registrations(data):
        for layer, key in enumerate(molecule.keys, 1):
            groups[layer, key].append((sample_id, structure))
    members = [(layer, *map(set, zip(*group))) for (layer, _), group in groups.items()]
    expected = [
        (layer, min(structures), min(ids), len(ids), len(structures))
        for layer, ids, structures in members
        if len(ids) > 1
    ]
    assert to_multiset(matches.sample_duplicates_by_layer(spark, data)) == to_multiset(
        expected
    )


def test_cross_registry_match(spark, data):
    compounds = defaultdict(list)
    for record_id, _, molecule in compound_inputs(data):
        for layer, key in enumerate(molecule.keys if molecule else [], 1):
            compounds[layer, key].append(record_id)
    expected = []
    for record_id, structure, molecule in get_parsable_registrations(data):
        layer_matches = [
            (layer, compounds[layer, key])
            for layer, key in enumerate(molecule.keys, 1)
            if compounds[layer, key]
        ]
        layer, ids = max(layer_matches, default=(0, []))
        expected.append((record_id, structure, layer, len(ids), min(ids, default=None)))
    assert to_multiset(matches.cross_registry_match(spark, data)) == to_multiset(
        expected
    )


def test_conflicting_registrations(spark, data):
    registrations = defaultdict(dict)
    for sample_id, structure, molecule in sample_inputs(data):
        registrations[sample_id][structure] = molecule
    expected = []
    for sample_id, structures in registrations.items():
        keys = [molecule.keys for molecule in structures.values() if molecule]
        max_matching_layer = max(
            (
                layer
                for layer, layer_keys in enumerate(zip(*keys), 1)
                if len(set(layer_keys)) == 1
            ),
            default=0,
        )
        if len(structures) > 1:
            expected.append(
                (
                    sample_id,
                    len(structures),
                    len(structures) - len(keys),
                    max_matching_layer if len(keys) > 1 else None,
                )
            )
    assert to_multiset(matches.conflicting_registrations(spark, data)) == to_multiset(
        expected
    )


def test_salt_census(spark, data):
    ids_by_salt = defaultdict(list)
    for sample_id, _, molecule in get_parsable_registrations(data):
        for component in molecule.pieces:
            if not molecule.tied and component is not molecule.parent:
                ids_by_salt[component.formula, component.charge].append(sample_id)
    expected = [(*salt, len(ids), len(set(ids))) for salt, ids in ids_by_salt.items()]
    assert to_multiset(matches.salt_census(spark, data)) == to_multiset(expected)


def test_sample_scaffold_groups(spark, data):
    groups = defaultdict(list)
    for sample_id, structure, molecule in get_parsable_registrations(data):
        scaffold = molecule.parent.framework
        if scaffold.atoms:
            groups[
                kind_of(scaffold), scaffold.formula, len(scaffold.ring_systems)
            ].append((sample_id, structure, molecule.keys[3]))
    members = [
        (descriptors, *map(set, zip(*group)))
        for (_, *descriptors), group in groups.items()
    ]
    expected = [
        (min(structures), *descriptors, len(ids), len(parent_keys))
        for descriptors, ids, structures, parent_keys in members
    ]
    assert to_multiset(matches.sample_scaffold_groups(spark, data)) == to_multiset(
        expected
    )


def test_side_chain_census(spark, data):
    ids_by_side_chain = defaultdict(list)
    for sample_id, _, molecule in get_parsable_registrations(data):
        parent, scaffold_atoms = molecule.parent, molecule.parent.framework.atoms.keys()
        for chain in parent.only(parent.atoms.keys() - scaffold_atoms).pieces:
            for attachment_atom in {
                neighbour
                for atom in chain.atoms
                for neighbour in parent.neighbours[atom]
            } & scaffold_atoms:
                subgraph = parent.only(chain.atoms.keys() | {attachment_atom})
                ids_by_side_chain[
                    kind_of(
                        Molecule(
                            {**subgraph.atoms, attachment_atom: ("R", 0, 0)},
                            subgraph.bonds,
                        )
                    )
                ].append(sample_id)
    actual = [
        (kind_of(read_smiles(row[0])), *row[1:])
        for row in matches.side_chain_census(spark, data).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (chain_key, len(ids), len(set(ids)))
        for chain_key, ids in ids_by_side_chain.items()
    )


@pytest.mark.parametrize("size", [0, 3, 60_000])
def test_balanced_scan_bounds_preserve_precision_of_skewed_keys(spark, size):
    compounds = spark.range(size).selectExpr(
        f"if(id % 3 = 0, -id * id, {2**62} + id) AS molregno", "NULL AS molfile"
    )
    keys = [row.molregno for row in compounds.collect()]
    ranges = sorted(
        balanced_scan_bounds(spark, {"compound_structures": compounds}).collect()
    )

    bounds = [row.lower_bound for row in ranges[1:]]
    assert [row[:3] for row in ranges] == list(
        zip(range(10), [None, *sorted(bounds)], [*bounds, None], strict=True)
    )
    row_counts = Counter(sum(key >= bound for bound in bounds) for key in keys)
    assert [row.n_rows for row in ranges] == [
        row_counts[range_no] for range_no in range(10)
    ]
    for range_no in range(10):
        assert (
            abs(sum(row_counts[i] for i in range(range_no)) - range_no * size / 10)
            <= 0.005 * size + 1
        )

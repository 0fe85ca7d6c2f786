"""Expected export results, computed with the reference implementation."""

from collections import Counter, defaultdict

from tests.plain_chemistry import kind_of, read_molfile, read_smiles
from tests.support import read_table_rows


def sample_texts(data_dir):
    return [
        row
        for row in read_table_rows(data_dir, "samples", "sample_id", "smiles_iso")
        if row[1] is not None
    ]


def sample_inputs(data_dir):
    """Return (id, text, molecule) tuples; the molecule is None if the text is missing or cannot be parsed."""
    return [
        (sample_id, smiles, read_smiles(smiles))
        for sample_id, smiles in sample_texts(data_dir)
    ]


def compound_inputs(data_dir):
    molfiles = dict(
        read_table_rows(data_dir, "compound_structures", "molregno", "molfile")
    )
    id_rows = read_table_rows(
        data_dir, "public_ids", "public_id", "entity_type", "entity_id"
    )
    compounds = [
        (public_id, molfiles[entity_id])
        for public_id, entity_type, entity_id in id_rows
        if entity_type == "COMPOUND" and entity_id in molfiles
    ]
    return [
        (public_id, molfile, read_molfile(molfile)) for public_id, molfile in compounds
    ]


def id_list_inputs(data_dir):
    min_smiles_by_id = dict(sorted(sample_texts(data_dir), reverse=True))
    lines = read_table_rows(data_dir, "id_list_lines", "line_text")
    return [
        (line, min_smiles_by_id.get(line), read_smiles(min_smiles_by_id.get(line)))
        for (line,) in lines
    ]


def assert_one_to_one(pairs):
    pairs = set(pairs)
    assert (
        len(pairs)
        == len({left for left, _ in pairs})
        == len({right for _, right in pairs})
    )


def _group_rows_by_key(rows, column_index):
    """Group rows by a key column so that groupings can be compared regardless of the actual key values."""
    groups = defaultdict(Counter)
    for row in rows:
        groups[row[column_index]][row[0], row[-1]] += 1
    return Counter(
        (key is None, frozenset(group.items())) for key, group in groups.items()
    )


def assert_exported(rows, inputs):
    """Assert that the flattened rows match the inputs, ignoring how keys and fragment SMILES are represented."""
    expected = [
        (struc_id, *(molecule.keys if molecule else [None] * 5), fragment, fragment)
        for struc_id, _, molecule in inputs
        for fragment in (molecule and molecule.fragments or [None])
    ]
    actual = [(*row[:7], row[7] and kind_of(read_smiles(row[7]))) for row in rows]
    assert Counter((row[0], row[-1]) for row in actual) == Counter(
        (row[0], row[-1]) for row in expected
    )
    for column_index in range(1, 7):
        assert _group_rows_by_key(actual, column_index) == _group_rows_by_key(
            expected, column_index
        )
    assert_one_to_one((row[6], row[7]) for row in rows)

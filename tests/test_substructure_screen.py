"""Tests that substructure screening prunes candidate pairs before exact matching, with no false negatives."""

from itertools import combinations, product

import pytest
from pyspark.sql.functions import lit

from ringwright.functions.matching import lies_within, serialize_for_search
from ringwright.operators import substructures
from ringwright.operators.structures import Notation, with_graph
from tests.support import to_multiset


def parse_graphs(spark, smiles):
    structures_df = with_graph(
        spark.createDataFrame(zip(smiles), "key string"), Notation.SMILES, "key"
    )
    return structures_df.localCheckpoint()


def build_complete_graph_smiles(atoms: list[str]) -> str:
    labels = {
        pair: f"%{number}"
        for number, pair in enumerate(combinations(range(len(atoms)), 2), 10)
    }
    return ".".join(
        atom + "".join(labels[pair] for pair in labels if idx in pair)
        for idx, atom in enumerate(atoms)
    )


def test_screening_prunes_scaffolds_differing_only_in_rings(spark, monkeypatch):
    rings = [f"C1{'C' * (size - 1)}1" for size in range(3, 8)]
    smiles = [
        left + "C" * linker_len + right
        for (left, right), linker_len in product(combinations(rings, 2), range(4))
    ]
    graphs_df = parse_graphs(spark, smiles)
    monkeypatch.setattr(substructures, "lies_within", lambda part, whole: lit(True))
    assert to_multiset(substructures.containments(graphs_df, graphs_df)) == to_multiset(
        zip(smiles, smiles)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_screening_preserves_matches_for_dense_graphs_large_rings_and_chains(spark):
    dense_smiles = build_complete_graph_smiles([*"CNOSPB", "[Si]"])
    smiles = [
        dense_smiles,
        build_complete_graph_smiles([*"CNOS"]),
        "CN",
        "CCCC",
        "C1NO1",
        "C1NOSPB1",
        "C1NO1.S1PB1",
        "C1NO1S1PB1",
    ]
    smiles += [
        "C1CCCCCCCCC1",
        "C1CCC2CCCCC2C1",
        "C1CCCCC1",
        "C1CCCCC1.C1CCCCC1",
        "C1CCCCC1C1CCCCCCCCC1",
    ]
    smiles += [
        "C1CCCCC1C1CCC2CCCCC2C1",
        "C1CCC2(CC1)CCCCC2",
        "C12C3C4C1C5C2C3C45",
        "C1CCC1",
        "C1C2CC3CC1CC(C2)C3",
    ]
    graphs_df = parse_graphs(spark, smiles)
    serialized_df = graphs_df.select("key", serialize_for_search("graph")).coalesce(1)
    all_pairs_df = serialized_df.toDF("part_key", "part").crossJoin(
        serialized_df.toDF("whole_key", "whole")
    )
    expected = to_multiset(
        all_pairs_df.filter(lies_within("part", "whole")).select(
            "part_key", "whole_key"
        )
    )
    assert {
        ("C1NO1S1PB1", dense_smiles),
        ("C1CCCCCCCCC1", "C1CCC2CCCCC2C1"),
    } < expected.keys()
    assert to_multiset(substructures.containments(graphs_df, graphs_df)) == expected
    assert (dense_smiles,) in to_multiset(
        graphs_df.filter(substructures.search_traits("graph").links.isNull()).select(
            "key"
        )
    )

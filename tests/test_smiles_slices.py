"""Tests that a large SMILES batch is parsed in slices without changing any row's result."""

import pyarrow as pa
import pytest

from ringwright.functions.smiles import smiles_graph, token_bonds


@pytest.mark.parametrize("function", [smiles_graph, token_bonds])
def test_large_batch_is_parsed_in_slices(function):
    rows = [["C", "1", *["C"] * 100, "1", "=O"], None, ["N", "1"]]
    (expected,) = function.func(iter([pa.array(rows)]))
    output_batches = list(function.func(iter([pa.array(rows * 2_001)])))
    assert max(batch.nbytes for batch in output_batches) < 3_000_000
    assert pa.concat_arrays(output_batches).equals(pa.concat_arrays([expected] * 2_001))

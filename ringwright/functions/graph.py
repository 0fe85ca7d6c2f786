"""Spark schema for molecular graphs, with column expressions to extract subgraphs and compute properties.

A graph is a struct of ``atoms`` and ``bonds``. Each atom keeps its number (``no``) from the source
text and bonds reference those numbers, so a subgraph is just two filtered arrays and still maps
back to the original structure. Atoms and bonds have three labels:

* ``piece``: the connected component id, which is the component's smallest atom number;
* ``system``: the ring system id, assigned the same way, or 0 outside rings;
* ``framework``: whether the atom or bond remains after all side chains are pruned.

Bond types are 1 single, 2 double, 3 triple and 4 aromatic. The functions here take the graph as
a column name or SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

SINGLE, DOUBLE, TRIPLE, AROMATIC = 1, 2, 3, 4


def _integer_fields(*names: str) -> list[StructField]:
    return [StructField(name, IntegerType()) for name in names]


_LABEL_FIELDS = [
    *_integer_fields("piece", "system"),
    StructField("framework", BooleanType()),
]
ATOM = StructType(
    [
        *_integer_fields("no"),
        StructField("element", StringType()),
        *_integer_fields("charge", "isotope"),
        *_LABEL_FIELDS,
    ]
)
BOND = StructType([*_integer_fields("a", "b", "type"), *_LABEL_FIELDS])
GRAPH = StructType(
    [StructField("atoms", ArrayType(ATOM)), StructField("bonds", ArrayType(BOND))]
)


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``.

    Spark does not eliminate common subexpressions inside lambdas, so inlining ``value`` there
    would re-evaluate it for every array element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def _subgraph_sql(graph: str, condition: str) -> str:
    """Build SQL that filters a graph's atoms and bonds by ``condition``, a predicate on ``x``."""
    return f"""named_struct(
        'atoms', filter({graph}.atoms, x -> {condition}),
        'bonds', filter({graph}.bonds, x -> {condition}))"""


def _distinct_labels_sql(graph: str, label: str) -> str:
    """Build SQL for the distinct non-zero values of a label."""
    return f"array_remove(array_distinct({graph}.atoms.{label}), 0)"


def _parts(graph: str, label: str) -> str:
    """Build SQL that splits a graph into an array of subgraphs, one per non-zero label value."""
    return f"transform({_distinct_labels_sql(graph, label)}, name -> {_subgraph_sql(graph, f'x.{label} = name')})"


def pieces(graph: str) -> Column:
    """Return the connected components as an array of graphs."""
    return expr(_parts(graph, "piece"))


def piece(graph: str, component_id: str) -> Column:
    """Return the connected component with the given id as a graph."""
    return expr(_subgraph_sql(graph, f"x.piece = {component_id}"))


def ring_systems(graph: str) -> Column:
    """Return the ring systems as an array of graphs. Rings that share an atom belong to the same system."""
    return expr(_parts(graph, "system"))


def framework(graph: str) -> Column:
    """Return the subgraph of ring systems and their linkers, which is empty for acyclic structures."""
    return expr(_subgraph_sql(graph, "x.framework"))


def ring_system_ids(graph: str) -> Column:
    """Return the id (smallest atom number) of each ring system, in ascending order."""
    return expr(_distinct_labels_sql(graph, "system"))


def component_count(graph: str) -> Column:
    """Count the connected components."""
    return expr(f"array_size({_distinct_labels_sql(graph, 'piece')})")


def ring_system_count(graph: str) -> Column:
    """Count the ring systems, including duplicates."""
    return expr(f"array_size({_distinct_labels_sql(graph, 'system')})")


def parent(graph: str) -> Column:
    """Return the parent structure, stripping salts and solvents by keeping the component with the most atoms.

    If several components tie for largest, the whole graph is returned, so a multi-component
    parent indicates that standardisation failed.
    """
    ranked_sql = f"""sort_array(transform(names, name -> named_struct(
        'size', size(filter({graph}.atoms, x -> x.piece = name)), 'name', name)), false)"""
    largest_sql = f"if(ranked[0].size = ranked[1].size, {graph}, {_subgraph_sql(graph, 'x.piece = ranked[0].name')})"
    parent_sql = (
        f"if(size(names) > 1, {let('ranked', ranked_sql, largest_sql)}, {graph})"
    )
    return expr(let("names", _distinct_labels_sql(graph, "piece"), parent_sql))


def formula(graph: str) -> Column:
    """Return the formula as elements in byte order, each followed by its atom count, e.g. ``Br1C6N1``."""
    terms_sql = """transform(sort_array(array_distinct(elements)),
        element -> concat(element, size(elements) - size(array_remove(elements, element))))"""
    return expr(
        let("elements", f"{graph}.atoms.element", f"array_join({terms_sql}, '')")
    )


def charge(graph: str) -> Column:
    """Return the net charge, summed over all atoms."""
    return expr(f"aggregate({graph}.atoms, 0, (total, x) -> total + x.charge)")


def _is_benzene_sql(graph: str) -> str:
    is_alternating_sql = f"""size(filter({graph}.bonds, x -> x.type = {SINGLE})) = 3
        AND size(array_union(doubles.a, doubles.b)) = 6"""
    return f"""(size({graph}.atoms) = 6 AND size({graph}.bonds) = 6
        AND forall({graph}.atoms, x -> x.element = 'C' AND x.charge = 0 AND x.isotope = 0
                                       AND x.system = {graph}.atoms[0].no)
        AND (forall({graph}.bonds, x -> x.type = {AROMATIC})
             OR {let('doubles', f'filter({graph}.bonds, x -> x.type = {DOUBLE})', is_alternating_sql)}))"""


def is_benzene(graph: str) -> Column:
    """Check whether the graph is one ring of six neutral, unlabelled carbons with aromatic or alternating bonds."""
    return expr(_is_benzene_sql(graph))


def are_benzene(graphs: str) -> Column:
    """Apply ``is_benzene`` to each graph in an array."""
    return expr(f"transform({graphs}, ring -> {_is_benzene_sql('ring')})")


def fragments(graph: str) -> Column:
    """Return the non-benzene ring systems, plus the framework if the graph has multiple ring systems.

    Duplicate ring systems are retained, because deduplicating them requires their keys.
    """
    framework_sql = (
        f"if(size(systems) > 1, array({_subgraph_sql(graph, 'x.framework')}), array())"
    )
    fragments_sql = f"concat(filter(systems, ring -> NOT {_is_benzene_sql('ring')}), {framework_sql})"
    return expr(let("systems", _parts(graph, "system"), fragments_sql))

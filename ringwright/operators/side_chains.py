"""Extract side chains from a structure's framework, or split a structure into a core and a group."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, size

from ringwright.functions import graph
from ringwright.functions.topology import label_graph
from ringwright.operators.columns import with_computed

# Element symbol of the dummy atom that marks a side chain's attachment point.
ATTACHMENT = "R"

_ON_FRAMEWORK = "graph.atoms[x.a - 1].framework OR graph.atoms[x.b - 1].framework"

# The graph with framework bonds removed and each attachment bond reconnected to its own dummy atom.
_DETACHED_GRAPH_SQL = f"""named_struct(
    'atoms', concat(
        transform(graph.atoms, x -> named_struct('element', x.element, 'charge', x.charge, 'isotope', x.isotope)),
        array_repeat(named_struct('element', '{ATTACHMENT}', 'charge', 0, 'isotope', 0), size(attaching))),
    'bonds', concat(
        transform(filter(parent.bonds, x -> NOT ({_ON_FRAMEWORK})),
            x -> named_struct('a', x.a, 'b', x.b, 'type', x.type)),
        transform(attaching, (x, i) -> named_struct(
            'a', if(graph.atoms[x.a - 1].framework, x.b, x.a), 'b', size(graph.atoms) + i + 1, 'type', x.type))))"""


def extract_side_chains(structures: DataFrame) -> DataFrame:
    """Return one row per side ``chain`` attached to the parent's framework.

    Requires ``graph`` and ``parent`` columns. Each chain is a graph ending in an ``ATTACHMENT`` atom,
    which distinguishes methoxy from hydroxymethyl, for example.
    """
    attachment_bonds = expr(
        f"filter(parent.bonds, x -> NOT x.framework AND ({_ON_FRAMEWORK}))"
    )
    substituted = with_computed(structures, attaching=attachment_bonds).filter(
        "size(attaching) > 0"
    )
    return (
        with_computed(
            substituted, table=expr(_DETACHED_GRAPH_SQL), detached=label_graph("table")
        )
        .withColumn(
            "name",
            expr(
                "explode(slice(detached.atoms.piece, -size(attaching), size(attaching)))"
            ),
        )
        .select(*structures.columns, graph.piece("detached", "name").alias("chain"))
    )


def enumerate_single_cuts(structures: DataFrame, core_ratio: int) -> DataFrame:
    """Return one row per cut that splits the parent into a ``core`` and a ``group``.

    Requires a ``graph`` column and its single-component ``parent``. A cut removes one acyclic single
    bond, and is kept if ``core_atoms`` is at least ``core_ratio`` times the group's atom count. The
    core's attachment atom is marked with a ``*`` suffix on its element.
    """
    cut_graph_sql = "named_struct('atoms', graph.atoms, 'bonds', filter(parent.bonds, x -> x.a != a OR x.b != b))"
    marked_atoms_sql = """transform(side.atoms, x -> named_struct(
        'no', x.no, 'element', concat(x.element, if(x.no = anchor, '*', '')), 'charge', x.charge,
        'isotope', x.isotope, 'piece', x.piece, 'system', x.system, 'framework', x.framework))"""
    cuttable_bonds_sql = (
        f"filter(parent.bonds, x -> x.type = {graph.SINGLE} AND x.system = 0)"
    )
    bonds = structures.selectExpr(
        "*", f"inline(transform({cuttable_bonds_sql}, x -> (x.a, x.b))) AS (a, b)"
    )
    split_graphs = with_computed(
        bonds, table=expr(cut_graph_sql), halves=label_graph("table")
    )
    sides = with_computed(
        split_graphs.withColumn("anchor", explode(array("a", "b"))),
        side=graph.piece("halves", "halves.atoms[anchor - 1].piece"),
        core_atoms=size("side.atoms"),
    )
    cuts = with_computed(
        sides.filter(f"core_atoms >= {core_ratio} * (size(parent.atoms) - core_atoms)"),
        core=expr(f"named_struct('atoms', {marked_atoms_sql}, 'bonds', side.bonds)"),
        group=graph.piece("halves", "halves.atoms[a + b - anchor - 1].piece"),
    )
    return cuts.select(*structures.columns, "core", "core_atoms", "group")

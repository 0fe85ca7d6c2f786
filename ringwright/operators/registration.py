"""Registration keys that match across all representations of a substance and distinguish its stereoisomers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, expr, struct

from ringwright.functions import graph, protons, stereo
from ringwright.functions.canonical import table_keys
from ringwright.functions.smiles import smiles_tokens, token_bonds
from ringwright.functions.topology import connected_groups, neighbours
from ringwright.operators.columns import with_computed
from ringwright.operators.structures import Notation, with_parent


def _with_marks(df: DataFrame, notation: Notation) -> DataFrame:
    """Add ``marks``: the hydrogen counts and stereo annotations omitted from the graph."""
    if notation is Notation.MOLFILE:
        return with_computed(
            df, marks=stereo.molfile_stereo_marks("structure", "graph", "near")
        )
    return with_computed(
        df,
        tokens=smiles_tokens("structure"),
        token_bonds=token_bonds("tokens"),
        marks=stereo.smiles_stereo_marks("tokens", "token_bonds", "graph", "near"),
    )


def _with_skeleton(df: DataFrame) -> DataFrame:
    """Add ``skeleton``: the parent's ``kept`` atoms with their proton labels and a single bond type."""
    skeleton_sql = """named_struct(
        'atoms', transform(kept, no -> named_struct('element', labels[no - 1], 'charge', 0, 'isotope', 0)),
        'bonds', filter(
            transform(graph.bonds, x -> named_struct(
                'a', int(array_position(kept, x.a)), 'b', int(array_position(kept, x.b)), 'type', 0)),
            x -> x.a > 0 AND x.b > 0))"""
    bonds_by_flag = {
        "unpaired": f"filter(graph.bonds, x -> x.type = {graph.AROMATIC})",
        "conjugated": "graph.bonds",
    }
    groups = [
        connected_groups(f"sites.{flag}", expr(bonds)).alias(flag)
        for flag, bonds in bonds_by_flag.items()
    ]
    return with_computed(
        df,
        hydrogen_atoms=protons.plain_explicit_hydrogens("graph", "near"),
        kept=array_except("parent.atoms.no", "hydrogen_atoms"),
        enolizable=protons.enolizable_carbons("graph", "near", "hydrogen_atoms"),
        sites=protons.sites(
            "graph", "near", "marks.hydrogens", "hydrogen_atoms", "enolizable"
        ),
        groups=struct(*groups),
        protons=protons.proton_counts("graph", "sites", "groups.unpaired"),
        labels=protons.atom_labels("graph", "sites", "protons", "groups.conjugated"),
        skeleton=expr(skeleton_sql),
    )


def _with_stereogenic_units(df: DataFrame) -> DataFrame:
    """Add ``units``: the stereo units whose inversion produces a different structure."""
    inverted = f"transform(marked, (unit, i) -> if(i = flip, {stereo.invert_stereo_sql('unit.ties')}, unit.ties))"
    variants = f"transform(array_append(doubtful, -1), flip -> {stereo.stereo_table_sql('skeleton', 'kept', inverted)})"
    changes_key = "element_at(trial_keys, int(array_position(doubtful, i))) != element_at(trial_keys, -1)"
    return with_computed(
        df,
        donors=protons.donors("graph", "protons"),
        marked=stereo.stereo_units("marks", "graph", "kept", "labels", "donors"),
        doubtful=expr(
            "array_remove(transform(marked, (unit, i) -> if(unit.doubtful, i, -1)), -1)"
        ),
        trials=expr(f"if(size(doubtful) > 0, {variants}, NULL)"),
        trial_keys=table_keys("trials"),
        units=expr(
            f"filter(marked, (unit, i) -> if(unit.doubtful, {changes_key}, true))"
        ),
    )


def with_registration_keys(df: DataFrame, notation: Notation) -> DataFrame:
    """Add the parent's neutral formula, two registration keys and stereo unit counts.

    ``tautomer_key`` ignores salts, protonation, aromatic versus Kekule form, mobile hydrogen
    positions and stereochemistry. ``stereo_key`` also distinguishes stereoisomers, and equals
    ``tautomer_key`` if no stereo is specified. All added columns are null for an unparseable structure.
    """
    annotated = with_computed(
        with_parent(df, notation), near=neighbours("graph.atoms.no", "graph.bonds")
    )
    annotated = _with_stereogenic_units(
        _with_skeleton(_with_marks(annotated, notation))
    )
    stereo_sql = stereo.stereo_table_sql("skeleton", "kept", "units.ties")
    tables = f"CASE WHEN size(units) > 0 THEN array(skeleton, {stereo_sql}) WHEN size(kept) > 0 THEN array(skeleton) END"
    neutral_atoms = """transform(
        concat(transform(kept, no -> graph.atoms[no - 1].element), array_repeat('H', n_hydrogens)),
        element -> named_struct('element', element))"""
    keyed = with_computed(
        annotated,
        n_hydrogens=protons.neutral_hydrogens(
            "graph", "kept", "protons", "groups.conjugated"
        ),
        neutral=expr(f"named_struct('atoms', {neutral_atoms})"),
        neutral_formula=graph.formula("neutral"),
        tables=expr(tables),
        keys=table_keys("tables"),
    )
    return keyed.selectExpr(
        *df.columns,
        "neutral_formula",
        "keys[0] AS tautomer_key",
        "element_at(keys, -1) AS stereo_key",
        "array_size(filter(units, unit -> unit.is_centre)) AS n_stereo_centres",
        "array_size(filter(units, unit -> NOT unit.is_centre)) AS n_stereo_bonds",
    )

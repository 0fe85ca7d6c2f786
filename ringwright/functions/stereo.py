"""Parse stereo marks and encode them as pseudo-atoms so that a regular graph key distinguishes stereoisomers.

SMILES and molfile marks are first normalized to a common schema:

* ``hydrogens``: each atom's declared hydrogen count, or null;
* ``centres``: an ``atom`` and the four atoms ``around`` it, ordered so that, viewed from the first,
  the others run anticlockwise, with 0 for a hydrogen or lone pair;
* ``sides``: for both ends of each acyclic double bond, the neighbours at that ``end``, each with an ``up`` flag.
"""

from collections.abc import Callable
from itertools import combinations, permutations
from math import radians, sin

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ringwright.functions.graph import DOUBLE, let
from ringwright.functions.molfile import molfile_lines_sql

# The twelve permutations of four neighbours that preserve chirality.
_EVEN_PERMUTATIONS = [
    order
    for order in permutations(range(4))
    if sum(a > b for a, b in combinations(order, 2)) % 2 == 0
]

# A configuration drawn within one degree of ambiguous is treated as unspecified.
_MIN_SINE = sin(radians(1))

# Molfile bond stereo codes: towards the viewer, away from the viewer, and double bond of unknown geometry.
_WEDGE, _HASH, _CROSSED = 1, 6, 3


def _stereocentre_sql(atom: str, substituents: str, is_clockwise: str) -> str:
    """Return SQL for a stereocentre, swapping the first two substituents to make a clockwise order anticlockwise."""
    ordered = f"if({is_clockwise}, concat(reverse(slice(around, 1, 2)), slice(around, 3, size(around))), around)"
    return f"named_struct('atom', {atom}, 'around', {let('around', substituents, ordered)})"


def _bond_sides_sql(
    bonds: str, neighbours: str, is_up_sql: Callable[[str], str]
) -> str:
    """Return SQL for the ``sides`` of each bond ``x``. ``is_up_sql`` tests whether an end's neighbour ``no`` is up."""
    ends = (
        f"""transform(array_remove({neighbours}[{end} - 1].no, {other_end}),
            no -> named_struct('no', no, 'end', {end}, 'up', {is_up_sql(end)}))"""
        for end, other_end in (("x.a", "x.b"), ("x.b", "x.a"))
    )
    return f"transform(filter({bonds}, x -> x.type = {DOUBLE} AND x.system = 0), x -> array({', '.join(ends)}))"


def smiles_stereo_marks(
    tokens: str, token_bonds: str, graph: str, neighbours: str
) -> Column:
    """Extract stereo marks from SMILES tokens.

    A centre's substituents are ordered: preceding atom, hydrogen, ring closures, then the remaining atoms.
    """
    token_structs = f"""zip_with({tokens}, {token_bonds}, (text, bond) -> named_struct(
        'text', text, 'atom', int(bond.atom), 'partner', int(bond.partner), 'is_label', right(text, 1) <= '9'))"""
    hydrogens = """if(endswith(x.text, ']'),
        coalesce(try_cast(regexp_extract(x.text, '[A-Za-z@]H([0-9])') AS int), int(x.text RLIKE '[A-Za-z@]H')), NULL)"""
    successors = """concat(filter(steps, y -> y.is_label AND y.atom = x.atom).partner,
                      filter(steps, y -> NOT y.is_label AND y.partner = x.atom).atom)"""
    substituents = "concat(array_remove(array(x.partner), 0), array_repeat(0, int(x.partner = 0) + 3 - size(after)), after)"
    centre = _stereocentre_sql(
        "x.atom", let("after", successors, substituents), "contains(x.text, '@@')"
    )
    direction = """if(contains(x.text, '/') = x.is_label,
        struct(x.atom AS low, x.partner AS high), struct(x.partner AS low, x.atom AS high))"""
    directions = rf"transform(filter(steps, x -> contains(x.text, '/') OR contains(x.text, '\\')), x -> {direction})"

    def is_up_sql(end: str) -> str:
        """Return SQL for the side implied by the directional bonds at ``end``; null if absent or conflicting."""
        implied_side = f"(slope.low = {end}) = (no IN (slope.low, slope.high))"
        sides = f"transform(filter(slopes, slope -> {end} IN (slope.low, slope.high)), slope -> {implied_side})"
        return let(
            "answers",
            f"array_distinct({sides})",
            "if(size(answers) = 1, answers[0], NULL)",
        )

    marks = f"""named_struct(
        'hydrogens', transform(filter(steps, x -> NOT x.is_label), x -> {hydrogens}),
        'centres', transform(filter(steps, x -> contains(x.text, '@')), x -> {centre}),
        'sides', {let('slopes', directions, _bond_sides_sql(f'filter({graph}.bonds, x -> size(slopes) > 1)', neighbours, is_up_sql))})"""
    return expr(let("steps", token_structs, marks))


def _angle_sql(start: str, end: str) -> str:
    """Return SQL for the angle from ``start`` to ``end`` using the ``points`` coordinates; null if they coincide."""
    p1 = f"points[{start} - 1]"
    p2 = f"points[{end} - 1]"
    return f"if({p1} = {p2}, NULL, atan2({p2}[1] - {p1}[1], {p2}[0] - {p1}[0]))"


def _signed_volume_sql(atoms: str) -> str:
    """Return SQL for the signed volume spanned by four neighbours of atom ``x``; positive if they run clockwise."""
    height = "nvl(get(filter(wedges, wedge -> wedge.a = x.no AND wedge.b = no), 0).height, 0)"
    vertex = let(
        "angle", _angle_sql("x.no", "no"), f"array(cos(angle), sin(angle), {height})"
    )
    edges = "transform(slice(places, 2, 3), place -> zip_with(place, places[0], (own, first) -> own - first))"
    rotations = (0, 1, 2), (1, 2, 0), (2, 0, 1)
    volume = " + ".join(
        f"e[0][{i}] * (e[1][{j}] * e[2][{k}] - e[1][{k}] * e[2][{j}])"
        for i, j, k in rotations
    )
    return let(
        "places",
        f"transform({atoms}, no -> if(no = 0, array(0D, 0D, 0D), {vertex}))",
        let("e", edges, volume),
    )


def _sign_with_tolerance_sql(value: str) -> str:
    """Return SQL that tests whether a value is positive; null if its magnitude is below ``_MIN_SINE``."""
    return let(
        "value", value, f"if(abs(nanvl(value, 0)) >= {_MIN_SINE}D, value > 0, NULL)"
    )


def molfile_stereo_marks(molfile: str, graph: str, neighbours: str) -> Column:
    """Extract stereo marks from a molfile: centres from atom parities or else wedges, and sides from coordinates.

    Parity 1 means that, with the hydrogen or highest-numbered neighbour pointing away, the others run clockwise.
    """
    coordinates = "array(try_cast(substr(line, 1, 10) AS double), try_cast(substr(line, 11, 10) AS double))"
    stereo_code = f"try_cast(substr(lines[4 + size({graph}.atoms) + i], 10, 3) AS int)"
    height = f"CASE {stereo_code} WHEN {_WEDGE} THEN 1 WHEN {_HASH} THEN -1 END"
    wedges = f"filter(transform({graph}.bonds, (x, i) -> struct(x.a, x.b, {height} AS height)), x -> x.height != 0)"

    neighbours_desc = f"""sort_array(transform({neighbours}[x.no - 1],
        bond -> struct({graph}.atoms[bond.no - 1].element = 'H' AS light, bond.no AS no)), false).no"""
    substituents = (
        f"concat(array_repeat(0, 4 - size({neighbours}[x.no - 1])), {neighbours_desc})"
    )
    is_wedged = (
        f"array_contains(wedges.a, x.no) AND size({neighbours}[x.no - 1]) IN (3, 4)"
    )
    is_clockwise = f"""CASE trim(substr(lines[x.no + 3], 40, 3)) WHEN '1' THEN true WHEN '2' THEN false
        ELSE if({is_wedged}, {_sign_with_tolerance_sql(_signed_volume_sql(substituents))}, NULL) END"""
    centre = let(
        "clockwise",
        is_clockwise,
        f"if(clockwise IS NULL, NULL, {_stereocentre_sql('x.no', substituents, 'clockwise')})",
    )

    def is_up_sql(end: str) -> str:
        return _sign_with_tolerance_sql(
            f"sin({_angle_sql(end, 'no')} - {_angle_sql('x.a', 'x.b')})"
        )

    marks = f"""named_struct(
        'hydrogens', cast(NULL AS array<int>),
        'centres', array_compact(transform({graph}.atoms, x -> {centre})),
        'sides', {_bond_sides_sql(f'filter({graph}.bonds, (x, i) -> NOT {stereo_code} <=> {_CROSSED})', neighbours, is_up_sql)})"""
    points = f"transform(slice(lines, 5, size({graph}.atoms)), line -> {coordinates})"
    return expr(
        let(
            "lines",
            molfile_lines_sql(molfile),
            let("points", points, let("wedges", wedges, marks)),
        )
    )


def stereo_units(
    marks: str, graph: str, retained_atoms: str, labels: str, donors: str
) -> Column:
    """Return the marked stereocentres and double bonds among ``retained_atoms``.

    A unit's ``ties`` are its pseudo-atoms, each with a ``label`` and the ``atoms`` it is bonded to. A
    centre has one per even permutation of its neighbours and a double bond has one per pair of
    neighbours across it, so the encoding is independent of input order. A unit is flagged ``doubtful``
    if two neighbours of one atom share a label, since only then can it be non-stereogenic.

    A double bond whose carbon is attached to one of the hydrogen ``donors``, as in an enol, is
    excluded: it is a single bond in another tautomer, so its configuration is not stable.
    """

    def has_duplicate_labels_sql(atoms: str) -> str:
        """Return SQL that tests whether any two of the atoms share a label."""
        return f"size(array_distinct(transform({atoms}, no -> get({labels}, no - 1)))) < size({atoms})"

    orderings = ", ".join(
        f"array({', '.join(f'slots[{i}]' for i in order[:3])}, x.atom)"
        for order in _EVEN_PERMUTATIONS
    )
    centre = f"""if(size(slots) = 4 AND size(array_remove(slots, 0)) >= 3, named_struct(
        'is_centre', true,
        'doubtful', {has_duplicate_labels_sql('slots')},
        'ties', transform(filter(array({orderings}), atoms -> array_min(atoms) > 0),
                          atoms -> named_struct('label', 'turn', 'atoms', atoms))), NULL)"""
    slots = (
        f"transform(x.around, no -> if(array_contains({retained_atoms}, no), no, 0))"
    )
    centres = f"transform({marks}.centres, x -> {let('slots', slots, centre)})"

    bond = f"""if(size(ends[0]) > 0 AND size(ends[1]) > 0, named_struct(
        'is_centre', false,
        'doubtful', {has_duplicate_labels_sql('ends[0].no')} OR {has_duplicate_labels_sql('ends[1].no')},
        'ties', flatten(transform(ends[0], one -> transform(ends[1], other ->
            named_struct('label', if(one.up = other.up, 'cis', 'trans'), 'atoms', array(one.no, other.no)))))), NULL)"""
    # An end is unambiguous if its neighbours all have distinct, non-null ``up`` flags.
    unambiguous_bonds = f"filter({marks}.sides, x -> forall(x, side -> size(array_distinct(array_compact(side.up))) = size(side)))"
    ends = f"transform(x, side -> filter(side, atom -> array_contains({retained_atoms}, atom.no)))"
    is_tautomeric = f"array_contains({donors}, atom.no) AND {graph}.atoms[atom.end - 1].element = 'C'"
    stable_bonds = f"filter({unambiguous_bonds}, x -> NOT exists(flatten(x), atom -> {is_tautomeric}))"
    bonds = f"transform({stable_bonds}, x -> {let('ends', ends, bond)})"
    return expr(f"filter(concat({centres}, {bonds}), unit -> unit IS NOT NULL)")


def invert_stereo_sql(pseudo_atoms: str) -> str:
    """Return SQL for a stereo unit's pseudo-atoms with the configuration inverted."""
    return f"""transform({pseudo_atoms}, tie -> named_struct(
        'label', CASE tie.label WHEN 'cis' THEN 'trans' WHEN 'trans' THEN 'cis' ELSE tie.label END,
        'atoms', concat(reverse(slice(tie.atoms, 1, 2)), slice(tie.atoms, 3, 2))))"""


def stereo_table_sql(table: str, retained_atoms: str, pseudo_atom_lists: str) -> str:
    """Return SQL that appends stereo pseudo-atoms and their bonds to the connection table of ``retained_atoms``."""
    atoms = "transform(ties, tie -> named_struct('element', tie.label, 'charge', 0, 'isotope', 0))"
    bond = f"""named_struct(
        'a', size({retained_atoms}) + n + 1, 'b', int(array_position({retained_atoms}, no)), 'type', if(tie.label = 'turn', place, 0))"""
    bonds = f"flatten(transform(ties, (tie, n) -> transform(tie.atoms, (no, place) -> {bond})))"
    extended = f"named_struct('atoms', concat({table}.atoms, {atoms}), 'bonds', concat({table}.bonds, {bonds}))"
    return let("ties", f"flatten({pseudo_atom_lists})", extended)

"""Label atoms by hydrogen count instead of by charge and bond type.

Per-atom hydrogen counts determine the bond types, so omitting bond types makes aromatic and
Kekulé forms compare equal. Counting hydrogens minus charge (``protons``) makes an acid or base
equal to its ion. Summing that count over the heteroatoms of a conjugated system makes tautomers
equal. This is the mobile-hydrogen approach of InChI and of Sayle's tautomer hash. The sum also
includes carbons that can exchange a hydrogen with a heteroatom, as in keto-enol tautomerism.

Arguments are column names: a complete ``graph``, in which atom number n is at index n - 1, and
per-atom arrays such as ``neighbours``, the adjacency list.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ringwright.functions.graph import AROMATIC, let

# Elements that get implicit hydrogens, keyed by valence electron count.
VALENCE_ELECTRONS = {
    3: ["B"],
    4: ["C", "Si"],
    5: ["N", "P", "As"],
    6: ["O", "S", "Se"],
    7: ["F", "Cl", "Br", "I"],
}

# Maximum increase over each element's lowest valence, reached in steps of two.
HIGHER_VALENCES = {2: ["N", "P", "As"], 4: ["S", "Se"]}

# Elements that can exchange mobile hydrogens.
MOBILE_ELEMENTS = ["N", "O", "P", "S", "Se"]


def _element_in_sql(elements: list[str]) -> str:
    return f"x.element IN ({', '.join(map(repr, elements))})"


def plain_explicit_hydrogens(graph: str, neighbours: str) -> Column:
    """Return the atom numbers of explicit hydrogens with no charge or isotope, bonded only to one heavy atom."""
    is_plain = f"""x.element = 'H' AND x.isotope = 0 AND x.charge = 0 AND size({neighbours}[i]) = 1
        AND {graph}.atoms[{neighbours}[i][0].no - 1].element != 'H'"""
    return expr(f"filter({graph}.atoms, (x, i) -> {is_plain}).no")


def _element_case_sql(mapping: dict[int, list[str]]) -> str:
    return f"CASE {' '.join(f'WHEN {_element_in_sql(elements)} THEN {value}' for value, elements in mapping.items())} END"


def enolizable_carbons(graph: str, neighbours: str, explicit_hydrogens: str) -> Column:
    """Flag each atom that is a carbon in a ketone-, imine- or thione-like group, or in its enol form.

    Such a group consists of an unsaturated carbon bonded to a heteroatom that can accept a hydrogen or
    a double bond, plus that carbon's neighbours that can do the same. The check ignores which of the
    two they currently have, so all tautomers of the group flag the same carbons.
    """
    degree = f"size(array_except({neighbours}[i].no, {explicit_hydrogens}))"
    eligible_element = (
        f"if({degree} < 8 - {_element_case_sql(VALENCE_ELECTRONS)}, x.element, '')"
    )
    is_hetero = f"open[bond.no - 1] IN ({', '.join(map(repr, MOBILE_ELEMENTS))})"
    is_pivot = f"element = 'C' AND exists({neighbours}[i], bond -> bond.type > 1) AND exists({neighbours}[i], bond -> {is_hetero})"
    is_enolizable = f"element = 'C' AND (pivots[i] OR exists({neighbours}[i], bond -> pivots[bond.no - 1]))"
    flags = let(
        "pivots",
        *(
            f"transform(open, (element, i) -> {cond})"
            for cond in (is_pivot, is_enolizable)
        ),
    )
    return expr(
        let("open", f"transform({graph}.atoms, (x, i) -> {eligible_element})", flags)
    )


def sites(
    graph: str,
    neighbours: str,
    declared_counts: str,
    explicit_hydrogens: str,
    enolizable: str,
) -> Column:
    """Compute each atom's ``protons`` count and its ``mobile``, ``conjugated`` and ``unpaired`` flags.

    An atom with no hydrogen count in ``declared_counts`` is filled to the lowest valence its bonds allow.
    An unpaired atom is an aromatic atom that still needs a double bond to a neighbour.
    """
    used_valence = f"aggregate({neighbours}[i], 0, (total, bond) -> total + if(bond.type = {AROMATIC}, 1, bond.type))"
    valence_deficit = f"4 - abs(4 - ({_element_case_sql(VALENCE_ELECTRONS)} - x.charge)) - {used_valence}"
    free_valence = f"CASE WHEN lack >= 0 THEN lack WHEN -lack <= {_element_case_sql(HIGHER_VALENCES)} THEN -lack % 2 ELSE 0 END"
    properties = f"""named_struct(
        'free', {let('lack', valence_deficit, free_valence)},
        'aromatic', array_contains({neighbours}[i].type, {AROMATIC}),
        'mobile', {_element_in_sql(MOBILE_ELEMENTS)} OR {enolizable}[i])"""
    site = f"""named_struct(
        'protons', hydrogens + size(filter({neighbours}[i], bond -> array_contains({explicit_hydrogens}, bond.no))) - x.charge,
        'mobile', it.mobile,
        'conjugated', it.mobile OR exists({neighbours}[i], bond -> bond.type > 1),
        'unpaired', it.aromatic AND it.free > hydrogens)"""
    site_sql = let(
        "hydrogens",
        f"coalesce(get({declared_counts}, i), greatest(it.free - int(it.aromatic), 0))",
        site,
    )
    return expr(
        f"transform({graph}.atoms, (x, i) -> {let('it', properties, site_sql)})"
    )


def proton_counts(graph: str, site: str, unpaired_group: str) -> Column:
    """Return each atom's proton count, corrected for pyrrole-like nitrogens.

    An odd-sized group of unpaired atoms cannot be kekulized, so it must contain a pyrrole-like nitrogen
    with an undeclared hydrogen. Molfiles with aromatic bonds never declare that hydrogen.
    """
    nitrogens = (
        f"filter({graph}.atoms, (x, i) -> x.element = 'N' AND {site}[i].unpaired).no"
    )
    group = f"{unpaired_group}[no - 1]"
    is_first_in_odd_group = f"""(size({unpaired_group}) - size(array_remove({unpaired_group}, {group}))) % 2 = 1
        AND NOT exists(nitrogens, other -> other < no AND {unpaired_group}[other - 1] = {group})"""
    pyrrole_like = let(
        "nitrogens", nitrogens, f"filter(nitrogens, no -> {is_first_in_odd_group})"
    )
    counts = (
        f"transform({site}, (x, i) -> x.protons + int(array_contains(takers, i + 1)))"
    )
    return expr(let("takers", pyrrole_like, counts))


def donors(graph: str, protons: str) -> Column:
    """Return the atom numbers of heteroatoms that can donate a hydrogen."""
    return expr(
        f"filter({graph}.atoms, (x, i) -> {_element_in_sql(MOBILE_ELEMENTS)} AND {protons}[i] > 0).no"
    )


def neutral_hydrogens(
    graph: str, retained_atoms: str, protons: str, conjugated_group: str
) -> Column:
    """Count the hydrogens on ``retained_atoms`` after neutralising charges where possible.

    A conjugated group whose heteroatoms cannot be deprotonated, such as a quaternary nitrogen,
    keeps its charge and therefore all its hydrogens.
    """

    def sum_protons_sql(atoms: str) -> str:
        return f"aggregate({atoms}, 0, (sum, no) -> sum + {protons}[no - 1])"

    group_protons = sum_protons_sql(
        f"filter(others, no -> {conjugated_group}[no - 1] = name)"
    )
    charged_groups = f"transform(filter(others, no -> {protons}[no - 1] < 0), no -> {conjugated_group}[no - 1])"
    permanent_charge = f"aggregate(array_distinct({charged_groups}), 0, (charges, name) -> charges + greatest(-{group_protons}, 0))"
    heteroatoms = (
        f"filter({retained_atoms}, no -> {graph}.atoms[no - 1].element != 'C')"
    )
    return expr(
        f"{sum_protons_sql(retained_atoms)} + {let('others', heteroatoms, permanent_charge)}"
    )


def atom_labels(graph: str, site: str, protons: str, conjugated_group: str) -> Column:
    """Label each atom with its isotope, element and proton count. Mobile atoms use their group's total count."""
    mobile_atoms = f"filter({graph}.atoms, (x, i) -> {site}[i].mobile).no"
    group_protons = f"""aggregate(mobile, 0,
        (total, no) -> total + if({conjugated_group}[no - 1] = {conjugated_group}[i], {protons}[no - 1], 0))"""
    label = f"concat(x.isotope, x.element, if({site}[i].mobile, {group_protons}, {protons}[i]))"
    return expr(
        let("mobile", mobile_atoms, f"transform({graph}.atoms, (x, i) -> {label})")
    )

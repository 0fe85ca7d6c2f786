"""Parse V2000 molfiles with native Spark expressions to keep the large text values in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ringwright.functions.graph import let


def _unsigned_field_sql(line: str, start_pos: int) -> str:
    """Return SQL that parses a three-character field as an integer, or null unless it contains only digits."""
    field = f"trim(substr({line}, {start_pos}, 3))"
    return f"if(btrim({field}, '0123456789') = '', try_cast({field} AS int), NULL)"


def _last_property_value_sql(tag: str) -> str:
    """Return SQL for the value of the last ``tag`` property entry for atom ``i + 1``, defaulting to 0."""
    atom_entries = (
        f"filter(entries, entry -> entry.atom = i + 1 AND entry.tag = '{tag}')"
    )
    return f"coalesce(try_element_at({atom_entries}, -1).value, 0)"


# Parse steps as (name, expression, validation condition). Later steps can reference
# earlier ones by name.
_PARSE_STEPS = [
    (
        "counts",
        f"named_struct('atoms', {_unsigned_field_sql('get(lines, 3)', 1)}, 'bonds', {_unsigned_field_sql('get(lines, 3)', 4)})",
        """substr(get(lines, 3), 35, 5) = 'V2000' AND counts.atoms > 0
           AND size(lines) > 4 + counts.atoms + counts.bonds""",
    ),
    (
        "elements",
        "transform(slice(lines, 5, counts.atoms), line -> trim(substr(line, 32, 3)))",
        r"forall(array_distinct(elements), element -> element RLIKE r'\A[A-Z][a-z]?\z')",
    ),
    (
        "bonds",
        f"""transform(slice(lines, 5 + counts.atoms, counts.bonds), line -> named_struct(
            'a', {_unsigned_field_sql('line', 1)}, 'b', {_unsigned_field_sql('line', 4)}, 'type', {_unsigned_field_sql('line', 7)}))""",
        """forall(bonds, bond -> bond.a >= 1 AND bond.a <= counts.atoms
            AND bond.b >= 1 AND bond.b <= counts.atoms AND bond.type IN (1, 2, 3, 4))""",
    ),
    (
        "tagged",
        """filter(slice(lines, 5 + counts.atoms + counts.bonds, size(lines)),
            line -> substr(line, 1, 6) IN ('M  CHG', 'M  ISO', 'M  END'))""",
        "exists(tagged, line -> startswith(line, 'M  END'))",
    ),
    (
        "properties",
        r"""transform(
            slice(tagged, 1, int(array_position(transform(tagged, line -> substr(line, 4, 3)), 'END')) - 1),
            line -> named_struct(
                'tag', substr(line, 4, 3),
                'numbers', transform(split(trim(substr(line, 7)), ' +'),
                    word -> if(word RLIKE r'\A[+-]?[0-9]+\z', try_cast(word AS int), NULL))))""",
        "forall(properties, property -> size(property.numbers) = 1 + 2L * property.numbers[0])",
    ),
    (
        "entries",
        """flatten(transform(properties, property ->
            transform(array_repeat(property.tag, property.numbers[0]), (tag, i) -> named_struct(
                'tag', tag, 'atom', property.numbers[2 * i + 1], 'value', property.numbers[2 * i + 2]))))""",
        """forall(entries, entry -> entry.atom >= 1 AND entry.atom <= counts.atoms
            AND entry.value >= if(entry.tag = 'CHG', -9, 0) AND entry.value <= if(entry.tag = 'CHG', 9, 999))""",
    ),
]

_CONNECTION_TABLE_SQL = f"""named_struct(
    'atoms', transform(elements, (element, i) -> named_struct(
        'element', element, 'charge', {_last_property_value_sql('CHG')}, 'isotope', {_last_property_value_sql('ISO')})),
    'bonds', bonds)"""


def molfile_lines_sql(molfile: str) -> str:
    """Return SQL that splits a molfile into lines on LF or CRLF."""
    return rf"split(replace({molfile}, '\r\n', '\n'), '\n')"


def connection_table(molfile: str) -> Column:
    """Parse a molfile into its atoms and bonds, returning null for null or malformed input."""
    table_sql = _CONNECTION_TABLE_SQL
    for name, expression, condition in reversed(_PARSE_STEPS):
        table_sql = let(name, expression, f"if({condition}, {table_sql}, NULL)")
    return expr(let("lines", molfile_lines_sql(molfile), table_sql))

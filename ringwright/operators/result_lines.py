"""Classify and parse the lines of result files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringwright.operators.columns import with_computed
from ringwright.sources.result_files import HEADER
from ringwright.sources.tables import RESULT_FIELDS

# Valid line shapes, keyed by field count. Fields beyond the eighth are ignored.
VALID_SHAPES = {1: "id_only", 6: "keys_only", 8: "full"}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding ``shape``, ``n_fields``, ``good`` and the eight result columns.

    Any line starting with ``STRUC_ID`` is a header, regardless of its position. Other lines are split
    on tabs and trailing empty fields are dropped; an empty line counts as one empty field. The field
    count determines whether a line is valid (``good``) or malformed. Result columns are populated only
    for valid lines, and empty fields within those lines are preserved as empty strings.
    """
    fields_sql = rf"if(startswith(line_text, '{HEADER[0]}'), NULL, split(trim(TRAILING '\t' FROM line_text), '\t'))"
    field_count_sql = (
        "if(_fields = array('') AND line_text != '', 0, array_size(_fields))"
    )
    capped_count_sql = f"least(nvl(n_fields, -1), {len(RESULT_FIELDS)})"
    shape_cases_sql = " ".join(
        f"WHEN {size} THEN '{shape}'" for size, shape in VALID_SHAPES.items()
    )
    return (
        with_computed(lines, _fields=expr(fields_sql))
        .withColumn("n_fields", expr(field_count_sql))
        .withColumn("good", expr(f"{capped_count_sql} IN {tuple(VALID_SHAPES)}"))
        .selectExpr(
            *lines.columns,
            f"CASE {capped_count_sql} WHEN -1 THEN 'header' {shape_cases_sql} ELSE 'malformed' END AS shape",
            "n_fields",
            "good",
            *(
                f"if(good, get(_fields, {index}), NULL) AS {name}"
                for index, name in enumerate(RESULT_FIELDS)
            ),
        )
    )

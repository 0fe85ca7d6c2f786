"""Data quality reports for exports: per-run metrics and per-structure problems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, explode, lit, when

from ringwright.functions import graph
from ringwright.operators.profiles import UNREADABLE, get_parse_error
from ringwright.operators.relations import look_up_distinct_ids
from ringwright.operators.skew import ensure_parallelism
from ringwright.operators.structures import Notation, with_parent
from ringwright.plans.export.inputs import TableRegistry
from ringwright.plans.export.jobs import export_compounds, export_ids, export_samples
from ringwright.sources.scratch import materialize, new_scratch_path
from ringwright.sources.tables import Tables, write_table

_METRICS = [
    "input_rows",
    "output_rows",
    "fragment_rows",
    "failed",
    "not_standardised",
    "without_fragments",
]


def export_run_metrics(
    spark: SparkSession, data: Tables, output: str | None = None
) -> DataFrame:
    """Run the sample, compound and id-list exports into separate directories and return the metrics of each."""
    registry = TableRegistry(spark, data)
    output = output or new_scratch_path(spark, "exports")
    runs = {
        "samples": export_samples(registry.samples(), f"{output}/samples"),
        "compounds": export_compounds(registry.compounds(), f"{output}/compounds"),
        "id_list": export_ids(
            registry.listed_ids(), registry.samples(), f"{output}/id_list"
        ),
    }
    rows = [
        (job, *(getattr(export.counts, name) for name in _METRICS))
        for job, export in runs.items()
    ]
    return spark.createDataFrame(
        rows, ", ".join(["job string", *(f"{name} bigint" for name in _METRICS)])
    )


def _problems(df: DataFrame, notation: Notation) -> DataFrame:
    """Return one row for each ``problem`` detected in each input row."""
    checks = array(
        get_parse_error("graph"),
        when(~col("standardised"), "not_standardised"),
        when(array_size(graph.fragments("parent")) == 0, "no_fragments"),
    )
    parsed = with_parent(ensure_parallelism(df), notation)
    return parsed.select(*df.columns, explode(checks).alias("problem")).filter(
        "problem IS NOT NULL"
    )


def structure_problem_report(
    spark: SparkSession, data: Tables, quarantine: str | None = None
) -> DataFrame:
    """Build a report for curators of the ids that would trigger export warnings, with affected input row counts.

    Structures are parsed, but their keys are not computed. Unparseable structures are written to ``quarantine``.
    """
    registry = TableRegistry(spark, data)
    samples = registry.samples().selectExpr(
        "'samples' AS job", "struc_id", "structure", "1L AS n_copies"
    )
    compounds = registry.compounds().selectExpr(
        "'compounds' AS job", "struc_id", "structure", "1L AS n_copies"
    )
    listed_samples = look_up_distinct_ids(
        registry.listed_ids(), registry.samples()
    ).withColumn("job", lit("id_list"))

    problems = materialize(
        _problems(samples.unionByName(listed_samples), Notation.SMILES)
        .unionByName(_problems(compounds, Notation.MOLFILE))
        .withColumn("structure", when(col("problem") == UNREADABLE, col("structure"))),
        "problems",
    )
    write_table(
        problems.filter(col("problem") == UNREADABLE).drop("problem"),
        quarantine,
        "unreadable-structures",
    )
    return problems.groupBy("job", "struc_id", "problem").agg(
        F.sum("n_copies").alias("n_rows")
    )

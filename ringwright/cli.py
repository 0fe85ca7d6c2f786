"""Key and fragment chemical registries, load the results, and analyse the fragment table."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ringwright.operators.export import Export
from ringwright.plans.export.inputs import open_registry
from ringwright.plans.export.jobs import (
    export_compounds,
    export_ids,
    export_samples,
    read_id_files,
)
from ringwright.plans.export.restart import RestartableExport
from ringwright.plans.index import discover_batch_jobs
from ringwright.plans.load.named_files import load_files, list_result_files
from ringwright.sources import files
from ringwright.sources.fragment_table import FolderTable, open_fragment_table
from ringwright.sources.properties import read_properties
from ringwright.sources.scratch import intermediate_tables
from ringwright.sources.tables import SCHEMAS, Tables, read_table, write_table
from ringwright.streaming import jobs as streams
from ringwright.streaming.inbox import read_table_stream, read_text_stream

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20

# Properties files with this filename prefix (case-insensitive) configure the public compound registry.
COMPOUND_SETTINGS_PREFIX = "chembl"

# Streaming job name -> (job function, Parquet source table or None for text input).
STREAMS = {
    "sample_fragments": (streams.sample_fragments, "samples"),
    "result_file_load": (streams.result_file_load, None),
    "id_queue": (streams.id_queue, None),
    "fragment_counts": (streams.fragment_counts, "loaded_fragments"),
    "load_progress": (streams.load_progress, "loaded_fragments"),
    "parent_register": (streams.parent_register, "loaded_fragments"),
}


class UsageError(Exception):
    """Raised for an invalid invocation, before any output is written."""


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ringwright", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    settings_help = (
        "a properties file with url (JDBC or a folder), username and password"
    )

    export = commands.add_parser(
        "export", help="key and fragment a registry into result files"
    )
    export.add_argument(
        "properties",
        help=f"{settings_help}; named {COMPOUND_SETTINGS_PREFIX}* for compounds",
    )
    export.add_argument(
        "id_lists", nargs="?", help="a file or folder of sample ids, one per line"
    )
    export.add_argument(
        "--output",
        default="fragments",
        help="the folder to replace (default: %(default)s)",
    )

    ranges = commands.add_parser(
        "export-ranges",
        help="export the compounds so that a stopped run can be resumed",
    )
    ranges.add_argument("properties", help=settings_help)
    ranges.add_argument(
        "run_id", help="the same id resumes the run, another one replaces the folder"
    )
    ranges.add_argument(
        "--output",
        default="fragment-ranges",
        help="the folder of the run (default: %(default)s)",
    )
    ranges.add_argument(
        "--ranges",
        type=int,
        default=RestartableExport.ranges,
        help="the number of key ranges",
    )

    load = commands.add_parser("load", help="append result files to the fragment table")
    load.add_argument("properties", help=settings_help)
    load.add_argument("source", help="the source name to stamp on the rows")
    load.add_argument("files", nargs="+", help="result files, or folders of them")
    modes = load.add_mutually_exclusive_group()
    for mode, help_text in ("strict", "stop at the first malformed line"), (
        "resume",
        "finish a load that was stopped",
    ):
        modes.add_argument(
            f"--{mode}",
            dest="mode",
            action="store_const",
            const=mode,
            default="lenient",
            help=help_text,
        )
    load.add_argument("--report", help="the folder for row counts and malformed lines")

    commands.add_parser(
        "jobs", help="list the jobs that 'run' knows, with their options"
    )

    run = commands.add_parser("run", help="run a job on a folder of Parquet tables")
    run.add_argument("job", help="a name from 'jobs'")
    run.add_argument("data", help="the folder of input tables")
    run.add_argument(
        "result", help="the Parquet table to replace with the job's result"
    )
    run.add_argument(
        "--table",
        metavar="PROPERTIES",
        help="work on this target of 'load' as loaded_fragments",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="set an option of the job",
    )

    watch = commands.add_parser(
        "watch", help="run a streaming job on the files that arrive in a folder"
    )
    watch.add_argument("job", choices=STREAMS)
    watch.add_argument("inbox", help="the folder to watch")
    watch.add_argument("folder", help="the folder for the job's table and checkpoint")
    watch.add_argument("--data", help="the folder with the samples table, for id_queue")
    watch.add_argument(
        "--once", action="store_true", help="work off what has arrived, then stop"
    )
    return parser


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse command-line arguments. Invalid arguments exit with a usage message before Spark starts."""
    return _build_parser().parse_args(argv)


def _load_settings(spark: SparkSession, path: str) -> dict[str, str]:
    try:
        settings = read_properties(spark, path)
    except OSError as error:
        raise UsageError(f"cannot read the properties: {error}") from error
    if not settings.get("url"):
        raise UsageError(f"{path} has no url")
    return settings


def export_command(spark: SparkSession, args: argparse.Namespace) -> tuple[str, Export]:
    """Select the input, print its schema, export it and preview the result. Return the mode and the export."""
    registry = open_registry(spark, _load_settings(spark, args.properties))
    if args.id_lists is not None:
        if not files.exists(spark, args.id_lists):
            raise UsageError(f"{args.id_lists} does not exist")
        ids = read_id_files(spark, args.id_lists)
        ids.printSchema()
        mode = "id_list"
        export = export_ids(ids, registry.samples(among=ids), args.output)
    elif os.path.basename(args.properties).lower().startswith(COMPOUND_SETTINGS_PREFIX):
        compounds = registry.compounds()
        compounds.printSchema()
        mode = "compounds"
        export = export_compounds(compounds, args.output)
    else:
        samples = registry.samples()
        samples.printSchema()
        mode = "samples"
        export = export_samples(samples, args.output)
    export.rows.show(PREVIEW_ROWS)
    return mode, export


def export_ranges_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the compound key ranges that the given run has not yet completed."""
    registry = open_registry(spark, _load_settings(spark, args.properties))
    try:
        export = RestartableExport(spark, args.output, args.run_id, args.ranges)
    except ValueError as error:
        raise UsageError(error) from error
    export.run(registry.compounds())


def load_command(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[str, int, DataFrame]:
    """Load the given files and print row counts. Return the run status, total rows inserted and per-file results."""
    table = open_fragment_table(spark, _load_settings(spark, args.properties))
    if "/" in args.source or files.is_file(spark, args.source):
        raise UsageError(f"{args.source} looks like a path, not a source name")
    try:
        paths = list_result_files(spark, args.files)
    except ValueError as error:
        raise UsageError(error) from error

    load_results = load_files(spark, paths, args.source, table, args.mode, args.report)
    status, total_rows = "loaded", 0
    for result in load_results.orderBy("request_id").toLocalIterator():
        print(result.rows_inserted, result.status, result.path, sep="\t")
        status = "stopped" if result.status == "stopped" else status
        total_rows = total_rows + result.rows_inserted
    print(total_rows, status, "in total", sep="\t")
    return status, total_rows, load_results


def _get_job_defaults(job: Callable[..., DataFrame]) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def jobs_command() -> None:
    """Print each job with its options and the first line of its docstring."""
    for name, job in discover_batch_jobs().items():
        print(
            name,
            *(
                f"[{option}={default or 'FOLDER'}]"
                for option, default in _get_job_defaults(job).items()
            ),
        )
        print("   ", inspect.getdoc(job).splitlines()[0].replace("``", ""))


def _parse_job_options(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``--set`` values, casting each to its default's type. Options that default to None are directory paths."""
    defaults, options = _get_job_defaults(job), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise UsageError(f"{job.__name__} has no option {name}")
        try:
            options[name] = (
                raw_value if defaults[name] is None else type(defaults[name])(raw_value)
            )
        except ValueError as error:
            raise UsageError(f"bad value for {name}: {error}") from error
    return options


def _resolve_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Return the data directory or, if ``--table`` is set, its tables with ``loaded_fragments`` overridden."""
    if args.table is None:
        return args.data
    existing_tables = [
        name for name in SCHEMAS if files.exists(spark, f"{args.data}/{name}.parquet")
    ]
    loaded_fragments = open_fragment_table(
        spark, _load_settings(spark, args.table)
    ).read()
    return {name: read_table(spark, args.data, name) for name in existing_tables} | {
        "loaded_fragments": loaded_fragments
    }


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a batch job, write its result and preview it."""
    job = discover_batch_jobs().get(args.job)
    if job is None:
        raise UsageError(f"there is no job {args.job}; 'ringwright jobs' lists them")
    files.check_replaceable(spark, args.result)
    options = _parse_job_options(job, args.set)
    if args.table is not None and "table_folder" in _get_job_defaults(job):
        table = open_fragment_table(spark, _load_settings(spark, args.table))
        if not isinstance(table, FolderTable) or "table_folder" in options:
            raise UsageError(
                f"{args.job} changes its table, which must be a folder, and named only once"
            )
        options["table_folder"] = table.folder
    write_table(job(spark, _resolve_tables(spark, args), **options), args.result).show(
        PREVIEW_ROWS
    )


def watch_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    job, table = STREAMS[args.job]
    if job is streams.id_queue and args.data is None:
        raise UsageError("id_queue needs --data")
    static_inputs = (
        [read_table(spark, args.data, "samples")] if job is streams.id_queue else []
    )
    input_stream = (
        read_table_stream(spark, args.inbox, table)
        if table
        else read_text_stream(spark, args.inbox)
    )
    pipeline = job(input_stream, *static_inputs, args.folder)
    if args.once:
        pipeline.catch_up()
        pipeline.result().show(PREVIEW_ROWS)
    else:
        pipeline.start().awaitTermination()


def _dispatch(spark: SparkSession, args: argparse.Namespace) -> int:
    match args.command:
        case "export":
            export_command(spark, args)
        case "export-ranges":
            export_ranges_command(spark, args)
        case "load":
            return 0 if load_command(spark, args)[0] == "loaded" else 1
        case "run":
            run_command(spark, args)
        case "watch":
            watch_command(spark, args)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a strict load stopped, otherwise 0. Usage errors exit with 2."""
    args = parse_arguments(argv)
    if args.command == "jobs":
        jobs_command()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ringwright").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"ringwright {args.command}").getOrCreate()
    try:
        with intermediate_tables(spark):
            return _dispatch(spark, args)
    except (UsageError, FileExistsError) as error:
        _build_parser().error(str(error))

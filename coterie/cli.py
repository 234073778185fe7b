"""Command-line interface. Master, memory and checkpoint directory come from the Spark config."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from coterie import files
from coterie.jobs.detect import (
    detect_and_profile,
    detect_from_exports,
    resume_detection,
)
from coterie.jobs.draw import export_map
from coterie.jobs.output import Output
from coterie.jobs.report import report_on_run
from coterie.operators.accounts import ATTRIBUTES
from coterie.operators.saved_runs import audit_levels, level_summary
from coterie.plans.scratch import discard_all
from coterie.queries import catalog
from coterie.settings import DEFAULT_SETTINGS, Settings
from coterie.sources.runs import RunFolder
from coterie.sources.tables import Tables
from coterie.streaming import EdgeIngest, stream_lines

SETTING_OPTIONS = {
    "resolution": (float, "above 1 for smaller communities, below 1 for larger ones"),
    "min_progress": (int, "a pass stalls unless its moves fall by more than this"),
    "max_stalls": (int, "stalled passes that end a level"),
    "max_sweeps": (int, "sweeps that end a level"),
    "min_gain": (
        float,
        "rise in modularity that a level needs to be followed by another",
    ),
    "min_passes": (int, "passes that a level needs to be followed by another"),
    "max_levels": (int, "most levels in the hierarchy"),
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in a Spark session and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("coterie").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"coterie {args.command}").getOrCreate()
    try:
        args.run(spark, args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"coterie {args.command}: {error}", file=sys.stderr)
        return 1
    finally:
        discard_all(spark)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Parsed arguments expose the handler as ``run(spark, args)``."""
    parser = argparse.ArgumentParser(
        "coterie", description="Find and describe communities."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, **path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, help_text in path_options.items():
            subparser.add_argument(
                f"--{option}", required=True, metavar="PATH", help=help_text
            )
        return subparser

    output_help = "folder for the results"
    folder_help = "folder of a saved run"
    tables_help = "folder of Parquet tables"

    detect = add_command(
        "detect", _run_detect, edges="edge CSV export", output=output_help
    )
    detect.add_argument("--accounts", metavar="PATH", help="account CSV export")
    resume = add_command("resume", _run_resume, folder=folder_help)
    report = add_command(
        "report",
        _run_report,
        folder=folder_help,
        accounts="account CSV export",
        output=output_help,
    )
    report.add_argument(
        "--level", type=int, help="level to report on (default: the top)"
    )
    report.add_argument(
        "--match",
        choices=["position", "id"],
        default="position",
        help="identify an account by its line number (default) or by its numeric_id",
    )
    profile = add_command(
        "profile", _run_profile, tables=tables_help, output=output_help
    )
    draw = add_command("map", _run_map, tables=tables_help, output=output_help)
    add_command("audit", _run_audit, folder=folder_help)
    ingest = add_command(
        "ingest",
        _run_ingest,
        inbox="folder of arriving edge CSV files",
        output=output_help,
    )
    ingest.add_argument(
        "--follow", action="store_true", help="keep waiting for new files"
    )
    query = add_command("query", _run_query, tables=tables_help, output=output_help)
    query.add_argument(
        "name", choices=list(catalog()), metavar="NAME", help="one of those below"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {func.__doc__}" for name, func in catalog().items()
    )

    for subparser in (detect, resume, report):
        subparser.add_argument(
            "--format",
            choices=["text", "parquet"],
            default="text",
            help="format of the levels",
        )
    for subparser in (report, profile, draw):
        subparser.add_argument(
            "--column",
            choices=ATTRIBUTES,
            default="language",
            help="attribute to report on",
        )
    for subparser in (detect, resume, report, profile, draw):
        subparser.add_argument(
            "--overwrite", action="store_true", help="replace existing output"
        )
    for subparser in (detect, resume, profile, draw):
        _add_settings_arguments(subparser)
    return parser


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("detection settings")
    for name, (arg_type, description) in SETTING_OPTIONS.items():
        help_text = f"{description} (default: {getattr(DEFAULT_SETTINGS, name)})"
        group.add_argument(f"--{name.replace('_', '-')}", type=arg_type, help=help_text)
    group.add_argument(
        "--compat", action="store_true", default=None, help="use the legacy arithmetic"
    )


def _settings(args: argparse.Namespace, base: Settings = DEFAULT_SETTINGS) -> Settings:
    overrides = {field.name: getattr(args, field.name) for field in fields(Settings)}
    return replace(
        base, **{name: value for name, value in overrides.items() if value is not None}
    )


def _create_output(spark: SparkSession, args: argparse.Namespace) -> Output:
    return Output(spark, args.output, overwrite=args.overwrite)


def _run_detect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Detect communities in CSV exports and save every level."""
    hierarchy = detect_from_exports(
        args.edges,
        args.accounts,
        _create_output(spark, args),
        _settings(args),
        format=args.format,
    )
    hierarchy.history().show(len(hierarchy.levels))


def _run_resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resume an interrupted run from its last saved level, using its saved settings by default."""
    folder = RunFolder(spark, args.folder, args.format, args.overwrite)
    progress = folder.progress()
    settings = _settings(args, progress.settings if progress else DEFAULT_SETTINGS)
    if hierarchy := resume_detection(folder, settings):
        hierarchy.history().show(len(hierarchy.levels))


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the membership and per-community attribute distribution of a saved run."""
    report = report_on_run(
        RunFolder(spark, args.folder, args.format),
        args.accounts,
        _create_output(spark, args),
        column=args.column,
        match=args.match,
        level=args.level,
    )
    report.shares.orderBy(["size", "community", "members"], ascending=False).show()


def _run_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Detect communities and write a report from the friendships and accounts tables."""
    tables = Tables(spark, args.tables)
    accounts = tables.accounts(args.column)
    report = detect_and_profile(
        tables.friendships(),
        accounts,
        args.column,
        _create_output(spark, args),
        _settings(args),
    )
    report.shares.orderBy(["size", "community", "members"], ascending=False).show()


def _run_map(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a 2D layout of the friendship communities as node and edge lists for visualization."""
    tables = Tables(spark, args.tables)
    accounts = tables.accounts(args.column)
    export_map(
        tables.friendships(), accounts, _create_output(spark, args), _settings(args)
    ).show()


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show validation errors, sizes and recomputed modularity per level of a run saved as text."""
    lines = RunFolder(spark, args.folder).read_lines()
    audit_levels(lines).orderBy("level").show()
    level_summary(lines).orderBy("level").show()


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally merge new edge CSV files into a weighted edge table."""
    job = EdgeIngest(spark, args.output)
    lines = stream_lines(spark, args.inbox)
    if args.follow:
        job.start(lines).awaitTermination()
    else:
        job.drain(lines)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query and write its output to the "result" table."""
    # An interrupted query leaves only "details" behind. The query decides whether it can resume.
    was_interrupted = files.list_names(spark, args.output) == ["details"]
    query = catalog()[args.name]
    output = Output(spark, args.output, overwrite=was_interrupted)
    extra_args = (
        [f"{args.output}/details"]
        if "output" in inspect.signature(query).parameters
        else []
    )
    output.write_table("result", query(spark, args.tables, *extra_args)).show()

"""Command-line interface: ``trackspark <command> ...``, or ``__main__.py`` via ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trackspark.jobs import export, load, mirror, players, positions, reports
from trackspark.plans.catalog import WAREHOUSE_TABLES, discover_queries
from trackspark.plans.inputs import (
    read_documents,
    read_frames,
    read_positions,
    read_warehouse_table,
)
from trackspark.schemas import SPATIAL_FACT
from trackspark.session import build_session
from trackspark.sources.csv_reports import CsvReportStore
from trackspark.sources.database import Database, DatabaseSettings
from trackspark.sources.editions import VersionedDirectory
from trackspark.sources.tracking_files import read_lines
from trackspark.sources.warehouse import Warehouse
from trackspark.streaming.ingest import MatchUpsert, PositionIngest
from trackspark.streaming.monitors import FeedSessions, LatestPositions
from trackspark.streaming.reports import LiveIntensity, LivePossessionShare, LiveSpread

Command = Callable[[SparkSession, Namespace], DataFrame | None]

LOCATIONS = {
    "input": "folder of delivered files, or of input tables as <name>.parquet",
    "warehouse": "folder of the stored tables",
    "output": "folder in which reports or files are published",
}
POSITION_MODES = {
    "whole": positions.append_whole_matches,
    "new": positions.append_new,
    "replace": positions.replace_matches,
}
STREAMS = {
    "positions": PositionIngest,
    "matches": MatchUpsert,
    "intensity": LiveIntensity,
    "spread": LiveSpread,
    "possession": LivePossessionShare,
    "latest": LatestPositions,
    "sessions": FeedSessions,
}


def run_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load raw tracking and metadata files into the six warehouse tables."""
    warehouse = Warehouse(spark, args.warehouse, ids_per_match=args.ids_per_match)
    return load.load_summary(
        warehouse, load.load_match_files(args.input, warehouse, args.load_id)
    )


def run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the intensity and spread reports of the stored positions as CSV."""
    stored_positions = read_positions(spark, args.warehouse)
    return reports.export_reports(
        stored_positions, CsvReportStore(spark, args.output), args.by_match
    )


def run_database_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the intensity and spread reports from the database configured in the environment."""
    stored_positions = _create_database(spark).read(SPATIAL_FACT)
    return reports.export_reports(
        stored_positions, CsvReportStore(spark, args.output), args.by_match
    )


def run_files_to_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load only tracking files into a new position table and publish its reports."""
    warehouse = Warehouse(spark, args.warehouse)
    report_store = CsvReportStore(spark, args.output)
    return reports.reports_from_lines(
        read_lines(spark, args.input), warehouse, report_store
    )


def run_positions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load positions from parsed frames into the warehouse."""
    warehouse = Warehouse(spark, args.warehouse, ids_per_match=args.ids_per_match)
    return POSITION_MODES[args.mode](read_frames(spark, args.input), warehouse)


def run_players(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert rosters from parsed match documents into the player dimension."""
    documents = read_documents(spark, args.input)
    return players.upsert_players(documents, Warehouse(spark, args.warehouse))


def run_summary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the summary table with one row per match."""
    return reports.publish_match_summary(Warehouse(spark, args.warehouse))


def run_mirror(spark: SparkSession, args: Namespace) -> None:
    """Append missing rows to the six tables of the database configured in the environment."""
    results = mirror.mirror_tables(
        Warehouse(spark, args.warehouse), _create_database(spark)
    )
    rejected_tables = ", ".join(
        result.table_name for result in results if result.refused
    )
    if rejected_tables:
        raise SystemExit(
            f"refused {rejected_tables}: delete the replaced rows from the database first"
        )


def run_export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the stored positions and possession as one tracking file per match."""
    return export.export_tracking(
        Warehouse(spark, args.warehouse), VersionedDirectory(spark, args.output)
    )


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table, resuming from its last checkpoint."""
    job = STREAMS[args.job](args.input, Warehouse(spark, args.warehouse))
    job.start(args.every).awaitTermination()


def run_show(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Show a warehouse table, such as a quarantine table or the load log."""
    df = read_warehouse_table(spark, args.warehouse, WAREHOUSE_TABLES[args.table])
    return df.write.parquet(args.save) if args.save else df


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's batches into one. No other job may write to it concurrently."""
    Warehouse(spark, args.warehouse).table(WAREHOUSE_TABLES[args.table]).compact()


def run_query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a named query without modifying its input."""
    result = discover_queries()[args.name](spark, args.input)
    return result.write.parquet(args.save) if args.save else result


def _create_database(spark: SparkSession) -> Database:
    settings = DatabaseSettings.from_environment()
    if settings is None:
        raise SystemExit("set DB_URL, or DB_HOST and DB_NAME")
    return Database(spark, settings)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "trackspark", description="Football match tracking on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Describe the named queries.")

    def add_command(
        name: str, handler: Command, *locations: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting; may be repeated",
        )
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=LOCATIONS[location]
            )
        return subparser

    load_parser = add_command("load", run_load, "input", "warehouse")
    load_parser.add_argument(
        "--load-id", help="a name for this load; give the same one to resume it"
    )
    positions_parser = add_command("positions", run_positions, "input", "warehouse")
    positions_parser.add_argument(
        "mode",
        choices=POSITION_MODES,
        help="whole matches only, new rows only, or in place",
    )
    for subparser in (load_parser, positions_parser):
        subparser.add_argument(
            "--ids-per-match",
            action="store_true",
            help="compare ids only with those of the same match, and read no other stored rows",
        )

    for report_parser in (
        add_command("report", run_report, "warehouse", "output"),
        add_command("database-report", run_database_report, "output"),
    ):
        report_parser.add_argument(
            "--by-match", action="store_true", help="keep the match ids"
        )
    add_command(
        "files-to-reports", run_files_to_reports, "input", "warehouse", "output"
    )
    add_command("export", run_export, "warehouse", "output")
    add_command("players", run_players, "input", "warehouse")
    add_command("summary", run_summary, "warehouse")
    add_command("mirror", run_mirror, "warehouse")

    stream_parser = add_command("stream", run_stream, "input", "warehouse")
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; without it, stop once caught up"
    )

    show_parser = add_command("show", run_show, "warehouse")
    for subparser in (show_parser, add_command("compact", run_compact, "warehouse")):
        subparser.add_argument(
            "table", choices=WAREHOUSE_TABLES, metavar="table", help="%(choices)s"
        )

    query_parser = add_command("query", run_query, "input")
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see 'list'"
    )
    for subparser in (show_parser, query_parser):
        subparser.add_argument(
            "--save", help="a new folder for all rows, as plain Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("trackspark").setLevel(logging.INFO)
    result = args.run(build_session(dict(args.conf)), args)
    if result is not None:
        result.show(truncate=False)

"""Run the jobs and named queries from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from adtally.plans import loads, maintenance, reports, star_schema
from adtally.queries.catalog import discover_queries
from adtally.session import build_session
from adtally.sources.incremental import IncrementalStore
from adtally.sources.store import FORMAT_OPTIONS, TableStore
from adtally.sources.tables import read_table, stream_table
from adtally.sources.warehouse import Warehouse
from adtally.streaming import ingest, kpis, last_click, monitoring

MAX_DISPLAY_ROWS = 50

# Streaming job name -> (job builder, input tables to stream from the data folder).
FEED_JOBS = {
    "monthly-kpis": (kpis.track_monthly_kpis, ["campaigns"]),
    "channel-kpis": (kpis.track_channel_kpis, ["campaign_updates"]),
    "feed-monitor": (monitoring.monitor_feed, ["campaign_updates"]),
    "roi-alerts": (monitoring.alert_on_roi_drops, ["campaign_updates"]),
    "last-click": (last_click.match_last_clicks, ["touchpoints", "conversions"]),
}

OPTIONS = {
    "query": {
        "choices": discover_queries(),
        "metavar": "QUERY",
        "help": "a name shown by the command list",
    },
    "job": {"choices": FEED_JOBS},
    "--data": {
        "required": True,
        "help": "folder of the input tables, each as <name>.parquet",
    },
    "--source": {"required": True, "help": "folder of delivered files"},
    "--store": {"required": True, "help": "folder in which the job keeps its tables"},
    "--database": {"help": "catalog database for the tables and views"},
    "--save": {
        "metavar": "STORE",
        "help": "also store the whole result in this folder",
    },
    "--format": {
        "choices": FORMAT_OPTIONS,
        "default": "parquet",
        "help": "file format for --save",
    },
    "--columns": {
        "nargs": "+",
        "help": "the columns to expect; files with others are set aside",
    },
    "--every": {"help": "keep running, with a trigger interval such as '1 minute'"},
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query."""
    result = discover_queries()[args.query].run(spark, args.data)
    return (
        TableStore(spark, args.save).replace(args.query, result, args.format)
        if args.save
        else result
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the warehouse from CSV files."""
    return star_schema.refresh_warehouse(spark, args.source, args.store, args.database)


def append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the new campaigns in CSV files to the warehouse and its star schema."""
    warehouse = Warehouse(spark, args.store, args.database)
    star_schema.publish_changes(
        loads.write_appended_files(args.source, warehouse), warehouse
    )


def upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the revision feed into the warehouse and its star schema."""
    warehouse = Warehouse(spark, args.store, args.database)
    updates = read_table(spark, args.data, "campaign_updates")
    star_schema.publish_changes(
        maintenance.write_upserted(updates, warehouse), warehouse
    )


def infer(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV files of differing layouts as one table with inferred types."""
    return loads.load_inferred(args.source, TableStore(spark, args.store), args.columns)


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the flat analysis on CSV files."""
    return reports.run_flat_analysis_of_files(spark, args.source, args.store)


def explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the exploratory analysis on zip archives."""
    return reports.run_exploration(spark, args.source, args.store)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a typed campaign table current as CSV files arrive."""
    job = ingest.ingest_folder(spark, args.source)
    job.start(IncrementalStore(spark, args.store), args.every).awaitTermination()


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep KPIs, alerts or matches current as rows arrive in the input tables."""
    build_job, tables = FEED_JOBS[args.job]
    stream_session = (
        kpis.small_state_session(spark)
        if build_job is kpis.track_monthly_kpis
        else spark
    )
    job = build_job(*[stream_table(stream_session, args.data, name) for name in tables])
    job.start(IncrementalStore(spark, args.store), args.every).awaitTermination()


def folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show which folders hold the current tables of a store, and which are superseded."""
    store = TableStore(spark, args.store)
    for name, files in store.tables.items():
        print(
            "current", name, *map(store.path, (files.folder, *files.layers)), sep="\t"
        )
    for folder in store.superseded_folders():
        print("superseded", folder, sep="\t")


COMMANDS: dict[Command, list[str]] = {
    query: ["query", "--data", "--save", "--format"],
    refresh: ["--source", "--store", "--database"],
    append: ["--source", "--store", "--database"],
    upsert: ["--data", "--store", "--database"],
    infer: ["--source", "--store", "--columns"],
    report: ["--source", "--store"],
    explore: ["--source", "--store"],
    watch: ["--source", "--store", "--every"],
    follow: ["job", "--data", "--store", "--every"],
    folders: ["--store"],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, named_query in discover_queries().items():
            print(f"{name:30}{named_query.purpose}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("adtally").setLevel(logging.INFO)
    result = args.command(build_session(), args)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)

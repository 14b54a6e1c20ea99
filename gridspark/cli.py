"""The command line: ``python -m gridspark --help``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from gridspark import catalog
from gridspark.jobs import exports, fetches, files
from gridspark.jobs.checks import FEED_TIME_COLUMNS
from gridspark.jobs.imports import import_csv
from gridspark.jobs.refresh import RefreshFailed, refresh_market, stored_directory
from gridspark.jobs.updates import refetch_range, update_market
from gridspark.plans.market import Market
from gridspark.plans.plants import Directory
from gridspark.reports import pages
from gridspark.reports.selection import Selection
from gridspark.session import build_session, build_local_session
from gridspark.sources.csv import write_csv
from gridspark.sources.http import HttpTransport, Retries
from gridspark.sources.landed import read_files
from gridspark.sources.remote import (
    HISTORY_START_DATES,
    fetch_replies,
    plan_requests,
    resolve_fetched_replies,
)
from gridspark.storage.tables import StoredTable
from gridspark.storage.warehouse import LAYOUTS, Warehouse
from gridspark.streaming import generation, offers, replies, spot
from gridspark.streaming.jobs import read_landing

log = logging.getLogger(__name__)

_WORKBOOK_LOADS = {
    "prices": (files.PRICE_WORKBOOKS, files.load_price_workbooks),
    "master": (files.MASTER_WORKBOOKS, files.load_master_workbooks),
    "registry": (files.REGISTRY_WORKBOOKS, files.load_registry_workbooks),
}
_FETCH_LOADS = {
    "spot": fetches.load_spot_price,
    "offer": fetches.load_offer_price,
    "generation": fetches.load_generation,
    "plants": fetches.load_plants,
}
_PAGES = {
    "spot": ("spot_price", pages.spot_reports),
    "offer": ("offer_price", pages.offer_reports),
    "generation": ("generation", pages.generation_reports),
}
# Each streaming job, and what it takes before the warehouse: feeds, and perhaps the plant directory.
_STREAMS = {
    "spot_price": (spot.spot_price, "spot_feed"),
    "spot_daily_band": (spot.daily_band, "spot_feed"),
    "price_alerts": (spot.price_alerts, "spot_feed"),
    "offer_price": (offers.offer_price, "offer_feed", "directory"),
    "offers_against_spot": (offers.offers_against_spot, "offer_feed", "spot_feed"),
    "operator_deviation": (
        generation.operator_deviation,
        "generation_feed",
        "directory",
    ),
    "distinct_readings": (generation.distinct_readings, "generation_feed"),
    "unmatched_plants": (generation.unmatched_plants, "generation_feed", "directory"),
    "replies": (replies.ingest_replies, "feed_replies"),
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gridspark").setLevel(logging.INFO)
    if arguments.cores:
        build_local_session(arguments.cores, {"spark.driver.memory": arguments.memory})
    try:
        arguments.run(arguments)
    except (ValueError, OSError, AnalysisException, RefreshFailed) as error:
        log.error("%s", error)
        return 1
    return 0


def _refresh(arguments: argparse.Namespace) -> None:
    """Rebuild the five clean tables from a folder of raw tables; finished tables are skipped."""
    refresh_market(
        _get_session(), arguments.raw, arguments.warehouse, arguments.strict
    ).show()


def _workbooks(arguments: argparse.Namespace) -> None:
    """Rebuild the spot table, the plant table or the operator map from a folder of XLSX files."""
    default_glob, load = _WORKBOOK_LOADS[arguments.kind]
    glob = arguments.glob or default_glob
    spark = _get_session()
    options = {"strict": arguments.strict} if arguments.kind == "prices" else {}
    load(
        read_files(spark, arguments.folder, glob),
        Warehouse(spark, arguments.warehouse),
        glob=glob,
        **options,
    )


def _merge(arguments: argparse.Namespace) -> None:
    """Fold a folder of newly landed feed rows into the clean tables. Safe to stop and run again."""
    market = Market(_get_session(), arguments.raw)
    warehouse = Warehouse(_get_session(), arguments.warehouse)
    feeds = {
        name: market.as_delivered(name) for name in arguments.feed or FEED_TIME_COLUMNS
    }
    directory = (
        _load_directory(warehouse, arguments.rules)
        if feeds.keys() - {"spot_feed"}
        else None
    )
    update_market(feeds, arguments.number, directory, warehouse, arguments.strict)


def _fetch(arguments: argparse.Namespace) -> None:
    """Rebuild a clean table from the market's data service. With --start or --end, merge those months into it."""
    warehouse = Warehouse(_get_session(), arguments.warehouse)
    dataset = arguments.dataset
    directory = (
        _load_directory(warehouse, arguments.rules)
        if dataset in ("offer", "generation")
        else None
    )
    transport = _transport(arguments)
    retries = Retries(arguments.attempts)
    service = partial(
        fetch_replies,
        transport=transport,
        retries=retries,
        connections=arguments.connections,
    )
    if dataset in HISTORY_START_DATES and (arguments.start or arguments.end):
        dates = (
            arguments.start or HISTORY_START_DATES[dataset],
            arguments.end or date.today(),
        )
        refetch_range(
            service,
            [dataset],
            *dates,
            directory,
            warehouse,
            arguments.on_error,
            arguments.strict,
        )
        return
    answers = service(plan_requests(warehouse.spark, dataset))
    if arguments.on_error == "fail":
        resolve_fetched_replies(answers, [], on_error="fail")
    options = (
        {"directory": directory}
        if directory
        else {"strict": arguments.strict} if dataset == "spot" else {}
    )
    _FETCH_LOADS[dataset](answers, warehouse=warehouse, **options)


def _stream(arguments: argparse.Namespace) -> None:
    """Keep a table current from raw tables that are folders in which Parquet files land."""
    spark, (build, *inputs) = _get_session(), _STREAMS[arguments.job]
    market = Market(spark, arguments.raw)
    opened = (
        (
            market.directory
            if name == "directory"
            else read_landing(spark, market.path(name), name, arguments.files)
        )
        for name in inputs
    )
    job = replace(
        build(*opened, Warehouse(spark, arguments.warehouse)),
        only_new_rows=arguments.only_new_rows,
    )
    if arguments.every:
        job.start(processingTime=arguments.every).awaitTermination()
    else:
        log.info("%s has %d rows", job.table.path, job.catch_up().count())


def _report(arguments: argparse.Namespace) -> None:
    """Show every table of a report page for one selection, or save them as CSV."""
    name, reports = _PAGES[arguments.page]
    table = _require_table(Warehouse(_get_session(), arguments.warehouse), name)
    selection = Selection(
        arguments.start,
        arguments.end,
        arguments.operator,
        arguments.type,
        arguments.unit,
        arguments.drop_outliers,
    )
    for title, result in reports(table, selection).items():
        _output_result(title, result, arguments)


def _unmatched(arguments: argparse.Namespace) -> None:
    """List the plants of a stored table that have no operator, and export them as CSV."""
    warehouse = Warehouse(_get_session(), arguments.warehouse)
    _require_table(warehouse, arguments.table)
    exports.export_unmatched(arguments.table, warehouse, arguments.bom, arguments.csv)


def _export(arguments: argparse.Namespace) -> None:
    """Export a clean table as sorted CSV, and print the folder that holds it."""
    warehouse = Warehouse(_get_session(), arguments.warehouse)
    rows = _require_table(warehouse, arguments.table).read()
    print(
        exports.export_csv(
            rows, arguments.table, warehouse, arguments.bom, arguments.csv
        )
    )


def _publish(arguments: argparse.Namespace) -> None:
    """Export all clean tables and the unmatched plants as CSV, under the names and headers that the market uses."""
    warehouse = Warehouse(_get_session(), arguments.warehouse)
    for name in LAYOUTS:
        _require_table(warehouse, name)
    exports.publish_market(warehouse, arguments.folder, arguments.bom).drop(
        "header"
    ).show(truncate=False)


def _import(arguments: argparse.Namespace) -> None:
    """Replace a clean table by the records of a CSV file, or of a folder of them."""
    warehouse = Warehouse(_get_session(), arguments.warehouse)
    import_csv(arguments.table, arguments.path, warehouse, arguments.glob)


def _query(arguments: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of raw tables."""
    _output_result(
        arguments.name,
        catalog.queries()[arguments.name](_get_session(), arguments.raw),
        arguments,
    )


def _list(_: argparse.Namespace) -> None:
    """Name the ready-made queries."""
    for name, query in catalog.queries().items():
        print(f"{name}: {query.__doc__}")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _transport(arguments: argparse.Namespace) -> HttpTransport:
    return HttpTransport(arguments.url, arguments.timeout)


def _require_table(warehouse: Warehouse, name: str) -> StoredTable:
    table = warehouse.table(name)
    if not table.version():
        raise FileNotFoundError(f"{table.path} has not been loaded yet")
    return table


def _load_directory(warehouse: Warehouse, rules: str | None) -> Directory:
    tables = [
        _require_table(warehouse, name).read() for name in ("plants", "operator_map")
    ]
    return (
        stored_directory(Market(warehouse.spark, rules), warehouse)
        if rules
        else Directory.with_rules(*tables)
    )


def _output_result(
    title: str, result: DataFrame, arguments: argparse.Namespace
) -> None:
    if arguments.csv:
        print(
            f"{title}: {write_csv(result, arguments.csv, title, byte_order_mark=arguments.bom)}"
        )
    else:
        print(title)
        result.show(arguments.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridspark", description="Wholesale electricity market analytics on Spark."
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this machine, instead of where spark-submit says",
    )
    parser.add_argument("--memory", default="4g", help="heap size, with --cores")
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = {
        "raw": {"help": "folder of raw tables"},
        "warehouse": {"help": "folder of clean tables"},
        "--strict": {
            "action": "store_true",
            "help": "stop on malformed times instead of leaving their rows out",
        },
        "--start": {"type": date.fromisoformat},
        "--end": {"type": date.fromisoformat},
        "--csv": {
            "metavar": "FOLDER",
            "help": "save all rows there, in one new subfolder per result",
        },
        "--bom": {
            "action": "store_true",
            "help": "start CSV files with a byte-order mark, for spreadsheets",
        },
        "--rules": {
            "metavar": "RAW",
            "help": "take aliases and overrides from the tables in this folder",
        },
        "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
    }

    def command(run, *common: str, **choices: Sequence[str]) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name, options in choices.items():
            added.add_argument(
                name, choices=list(options), metavar=name if name == "name" else None
            )
        for name in common:
            added.add_argument(name, **shared.get(name, {}))
        return added

    command(_refresh, "raw", "warehouse", "--strict")

    workbooks = command(
        _workbooks, "folder", "warehouse", "--strict", kind=_WORKBOOK_LOADS
    )
    workbooks.add_argument("--glob", help="which files to read, if not the usual names")

    merge = command(_merge, "raw", "warehouse", "--strict", "--rules")
    merge.add_argument(
        "--number",
        type=int,
        required=True,
        help="names this delivery; a number counts only once",
    )
    merge.add_argument(
        "--feed",
        action="append",
        choices=list(FEED_TIME_COLUMNS),
        help="may be repeated; by default all three",
    )

    command(_import, "path", "warehouse", table=LAYOUTS).add_argument(
        "--glob", default="*.csv"
    )

    fetch = command(
        _fetch,
        "url",
        "warehouse",
        "--start",
        "--end",
        "--strict",
        "--rules",
        dataset=_FETCH_LOADS,
    )
    fetch.add_argument("--attempts", type=int, default=Retries.attempts)
    fetch.add_argument(
        "--timeout",
        type=float,
        default=HttpTransport.timeout_seconds,
        metavar="SECONDS",
    )
    fetch.add_argument(
        "--connections", type=int, default=4, help="how many requests may run at once"
    )
    fetch.add_argument(
        "--on-error",
        choices=["fail", "skip"],
        default="fail",
        help="what a failed month does",
    )

    stream = command(_stream, "raw", "warehouse", job=_STREAMS)
    stream.add_argument(
        "--files",
        type=int,
        default=100,
        help="how many files make a micro-batch at most",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it, catch up and stop",
    )
    stream.add_argument(
        "--only-new-rows",
        action="store_true",
        help="add to a table that was loaded without them",
    )

    report = command(
        _report,
        "warehouse",
        "--start",
        "--end",
        "--csv",
        "--bom",
        "--rows",
        page=_PAGES,
    )
    for picked in ("--operator", "--type", "--unit"):
        report.add_argument(picked, action="append", default=[], help="may be repeated")
    report.add_argument("--drop-outliers", action="store_true")

    command(
        _unmatched, "warehouse", "--csv", "--bom", table=("offer_price", "generation")
    )
    command(_export, "warehouse", "--csv", "--bom", table=LAYOUTS)
    command(_publish, "warehouse", "folder", "--bom")
    command(_query, "raw", "--csv", "--bom", "--rows", name=catalog.queries())
    command(_list)
    return parser

"""Command-line interface with one subcommand per job, for scheduled and interactive use."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.analyses import ANALYSES, BadParameter, run_analysis
from tillhouse.model.dimensions import build_products
from tillhouse.model.history import price_audit
from tillhouse.model.star import read_star
from tillhouse.plans import enrich, load, maintain, publish
from tillhouse.quality import constraints, inspection
from tillhouse.reports.standard import REPORT_YEAR
from tillhouse.session import open_session
from tillhouse.sources.catalog import InvalidDatabaseError
from tillhouse.sources.database import Database
from tillhouse.sources.landing import read_landing_table, read_staging
from tillhouse.sources.warehouse import (
    ConcurrentChangeError,
    TableNotFoundError,
    Warehouse,
)
from tillhouse.streaming import affinity, files, live, orders, totals, visits
from tillhouse.streaming.runner import read_parquet_stream

log = logging.getLogger(__name__)

EXIT_FAILURE = 1
MAX_DISPLAY_ROWS = 50
UPSERTS = {
    "products": (maintain.upsert_products, schemas.PRODUCT_UPDATES),
    "customers": (maintain.upsert_customers, schemas.CUSTOMER_UPDATES),
}
LIVE_SUMMARIES = {
    "store-quarters": totals.update_store_quarters,
    "store-hours": totals.update_store_hours,
    "leaderboard": totals.update_leaderboard,
    "spike-alerts": totals.update_spike_alerts,
    "visits": visits.update_visits,
    "top-pairs": affinity.update_top_pairs,
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return args.run(spark or open_session(), args) or 0
    except (
        AnalysisException,
        BadParameter,
        ConcurrentChangeError,
        InvalidDatabaseError,
        TableNotFoundError,
    ) as error:
        log.error("%s", str(error).partition("\n")[0])
        return EXIT_FAILURE


def _check(spark: SparkSession, args: Arguments) -> int:
    """Count the constraint violations in a landing folder. Fails if there are any."""
    counts = constraints.violation_counts(read_staging(spark, args.landing))
    for check, count in counts.items():
        print(f"{check}: {count}")
    return EXIT_FAILURE if any(counts.values()) else 0


def _load_files(spark: SparkSession, args: Arguments) -> int:
    """Rebuild the warehouse from CSV files. Without --transactions, replace only the dimensions."""
    warehouse = Warehouse(spark, args.warehouse)
    paths = (args.customers, args.products, args.transactions)
    if args.strict:
        if not args.transactions:
            raise BadParameter("--strict needs --transactions")
        return _show_audit(
            partial(load.load_files_strictly, warehouse, *paths, args.fold_names)
        )
    if args.transactions:
        load.load_from_files(warehouse, *paths, args.fold_names)
    else:
        load.load_masters_from_files(
            warehouse, args.customers, args.products, args.fold_names
        )
    inspection.rejection_counts(warehouse.snapshot()).show(MAX_DISPLAY_ROWS)
    return 0


def _load(spark: SparkSession, args: Arguments) -> int:
    """Replace the dimensions and the fact from the staging tables of a landing folder."""
    warehouse = Warehouse(spark, args.warehouse)
    staging = read_staging(spark, args.landing)
    if not args.strict:
        load.load_from_staging(warehouse, staging, args.fold_names)
        inspection.rejection_counts(warehouse.snapshot()).show(MAX_DISPLAY_ROWS)
        return 0
    return _show_audit(partial(load.load_strictly, warehouse, staging, args.fold_names))


def _show_audit(strict_load: Callable[[], DataFrame]) -> int:
    try:
        strict_load().show()
    except load.LoadRejectedError as error:
        error.audit.show()
        log.error("%s", error)
        return EXIT_FAILURE
    return 0


def _enrich(spark: SparkSession, args: Arguments) -> None:
    """Replace a fact with its wide form, from a landing folder or else from the warehouse's own staging table."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.landing:
        enrich.enrich_staging(warehouse, read_staging(spark, args.landing), args.fact)
    else:
        enrich.enrich_sales(
            warehouse, warehouse.read("staging_transactions"), target=args.fact
        )


def _enrich_database(spark: SparkSession, args: Arguments) -> None:
    """Enrich the transactions in a relational database, and write the wide fact back to it."""
    options = (
        json.loads(args.options.read_text(encoding="utf-8")) if args.options else {}
    )
    database = Database(args.url, options, args.connections)
    enrich.enrich_in_database(
        spark, database, args.target, has_arrival_times=not args.no_arrival_times
    )


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Merge a Parquet delivery of master rows into a dimension."""
    upsert, schema = UPSERTS[args.dimension]
    upsert(
        Warehouse(spark, args.warehouse), spark.read.schema(schema).parquet(args.path)
    )


def _append(spark: SparkSession, args: Arguments) -> None:
    """Append a numbered Parquet delivery of transactions to a fact."""
    transactions = spark.read.schema(schemas.RECEIVED_TRANSACTIONS).parquet(args.path)
    maintain.append_delivery(
        Warehouse(spark, args.warehouse), transactions, args.delivery, args.fact
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Add the quarantined orders whose product or customer has arrived since."""
    log.info(
        "recovered %d orders",
        maintain.backfill_sales(Warehouse(spark, args.warehouse), args.fact).count(),
    )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Merge newly appended sales into the stored quarterly summary."""
    maintain.refresh_quarterly_sales(Warehouse(spark, args.warehouse))


def _audit_prices(spark: SparkSession, args: Arguments) -> None:
    """Store the product history of a landing folder, and each booked sale against the price valid at its time."""
    warehouse = Warehouse(spark, args.warehouse)
    initial_products = build_products(
        read_landing_table(spark, args.landing, "staging_products")
    )
    history = maintain.store_product_history(
        warehouse,
        initial_products,
        read_landing_table(spark, args.landing, "product_updates"),
    )
    with warehouse.change() as change:
        change.replace(
            "price_audit", price_audit(change.read(args.fact), history)
        ).filter("difference != 0").show()


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a table into few, large files."""
    maintain.compact(Warehouse(spark, args.warehouse), args.table)


def _list_unused(spark: SparkSession, args: Arguments) -> None:
    """List the data folders that no published table uses."""
    for path in Warehouse(spark, args.warehouse).unused_folders():
        print(path)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Write the ten standard reports, share the warehouse as a database, and show the control totals."""
    publish.publish_reports(
        Warehouse(spark, args.warehouse), args.year, args.database, args.fold_names
    ).show()


def _analyse(spark: SparkSession, args: Arguments) -> None:
    """Run one report, basket analysis or model on the stored star."""
    with Warehouse(spark, args.warehouse).change() as change:
        result = run_analysis(
            args.analysis, read_star(change, args.fact), dict(args.set)
        )
        (change.replace(args.save_as, result) if args.save_as else result).show(
            MAX_DISPLAY_ROWS
        )


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a Spark SQL query over the warehouse's tables and its quarterly view."""
    session = spark.newSession()
    publish.register_with_view(Warehouse(session, args.warehouse), args.database)
    session.catalog.setCurrentDatabase(args.database)
    session.sql(args.query).show(MAX_DISPLAY_ROWS)


def _stream_files(spark: SparkSession, args: Arguments) -> None:
    """Append the transaction CSV files that arrive in a folder to the wide fact, and retry parked orders."""
    warehouse = Warehouse(spark, args.warehouse)
    query = files.start_wide_sales_from_files(
        warehouse, args.folder, args.target, args.files_per_batch, args.every
    )
    try:
        query.awaitTermination()
    finally:
        log.info(
            "total %d, joined %d, unmatched %d",
            *files.match_counts(warehouse, args.target),
        )


def _stream_live(spark: SparkSession, args: Arguments) -> None:
    """Keep all dimensions and the wide fact current from three folders of arriving Parquet files."""
    warehouse = Warehouse(spark, args.warehouse)
    streams = (
        read_parquet_stream(spark, args.transactions, schemas.RECEIVED_TRANSACTIONS),
        read_parquet_stream(spark, args.products, schemas.PRODUCT_UPDATES),
        read_parquet_stream(spark, args.customers, schemas.CUSTOMER_UPDATES),
    )
    try:
        live.start_live_warehouse(*streams, warehouse, args.every).awaitTermination()
    finally:
        log.info("total %d, joined %d, unmatched %d", *live.match_counts(warehouse))


def _stream_summaries(spark: SparkSession, args: Arguments) -> None:
    """Keep live summaries current from the transaction Parquet files that arrive in a folder."""
    transactions = read_parquet_stream(
        spark, args.folder, schemas.RECEIVED_TRANSACTIONS, args.files_per_batch
    )
    summaries = [LIVE_SUMMARIES[name] for name in dict.fromkeys(args.summaries)]
    query = orders.start_live_summaries(
        transactions, Warehouse(spark, args.warehouse), summaries, args.every
    )
    query.awaitTermination()


def _parser() -> argparse.ArgumentParser:
    def option(*names: str, **kwargs) -> argparse.ArgumentParser:
        parent_parser = argparse.ArgumentParser(add_help=False)
        parent_parser.add_argument(*names, **kwargs)
        return parent_parser

    parser = argparse.ArgumentParser(
        "tillhouse", description="A retail data warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], int | None], *options
    ) -> None:
        subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=options
        ).set_defaults(run=handler)

    warehouse = option("warehouse", help="the warehouse's folder")
    landing = option(
        "landing", help="a folder with the three staging tables as Parquet"
    )
    path = option("path", help="a Parquet file or folder")
    fact = option(
        "--fact", default="sales", help="the fact table (default: %(default)s)"
    )
    fold_names = option(
        "--fold-names",
        action="store_true",
        help="ignore case and accents when comparing names",
    )
    strict = option(
        "--strict",
        action="store_true",
        help="publish nothing, and fail, if any line or row is refused",
    )
    database = option(
        "--database",
        default=publish.DATABASE,
        help="its name in the catalog (default: %(default)s)",
    )
    every = option(
        "--every",
        help="keep running at an interval such as '30 seconds'; the default is to drain and stop",
    )
    stream_options = [
        option("folder", help="the folder to watch"),
        every,
        option(
            "--files-per-batch", type=int, help="the most files that one batch takes"
        ),
    ]

    add_command("check", _check, landing)
    add_command(
        "load-files",
        _load_files,
        warehouse,
        option(
            "--customers",
            required=True,
            help="a customer CSV file, or a folder of them",
        ),
        option(
            "--products", required=True, help="a product CSV file, or a folder of them"
        ),
        option("--transactions", help="a transaction CSV file, or a folder of them"),
        strict,
        fold_names,
    )
    add_command("load", _load, warehouse, landing, strict, fold_names)
    add_command(
        "enrich",
        _enrich,
        warehouse,
        option("--landing", help="a folder with the three staging tables"),
        fact,
    )
    add_command(
        "enrich-database",
        _enrich_database,
        option("url", help="the JDBC URL"),
        option(
            "--options",
            type=Path,
            help="a JSON file of JDBC options, such as user and password",
        ),
        option(
            "--target",
            default="sales",
            help="the table to replace (default: %(default)s)",
        ),
        option(
            "--connections",
            type=int,
            default=Database.connections,
            help="per read or write",
        ),
        option(
            "--no-arrival-times",
            action="store_true",
            help="the transactions have no received_at column",
        ),
    )
    add_command(
        "upsert", _upsert, warehouse, option("dimension", choices=UPSERTS), path
    )
    add_command(
        "append",
        _append,
        warehouse,
        path,
        option("--delivery", type=int, required=True, help="its number"),
        fact,
    )
    add_command("backfill", _backfill, warehouse, fact)
    add_command("refresh", _refresh, warehouse)
    add_command("audit-prices", _audit_prices, warehouse, landing, fact)
    add_command("compact", _compact, warehouse, option("table"))
    add_command("unused", _list_unused, warehouse)
    year = option(
        "--year",
        type=int,
        default=REPORT_YEAR,
        help="the year of the growth report (default: %(default)s)",
    )
    add_command("publish", _publish, warehouse, year, database, fold_names)
    add_command(
        "analyse",
        _analyse,
        warehouse,
        option(
            "analysis", choices=ANALYSES, metavar="analysis", help="one of: %(choices)s"
        ),
        option(
            "--set",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "VALUE"),
            help="such as: year 2020",
        ),
        option("--save-as", help="a table to replace with the result"),
        fact,
    )
    add_command("sql", _sql, warehouse, option("query"), database)
    target = option(
        "--target",
        default=orders.WIDE_SALES,
        help="the wide fact (default: %(default)s)",
    )
    add_command("stream-files", _stream_files, warehouse, *stream_options, target)
    source_folders = (
        option(name, help="a folder to watch")
        for name in ("transactions", "products", "customers")
    )
    add_command("stream-live", _stream_live, warehouse, *source_folders, every)
    summaries = option("summaries", nargs="+", choices=LIVE_SUMMARIES)
    add_command(
        "stream-summaries", _stream_summaries, warehouse, *stream_options, summaries
    )
    return parser

"""Command-line interface: one subcommand per job, and `query` for the predefined queries."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, to_date

from aislemeter.analytics.observations import (
    deduplicate_daily_observations,
    convert_to_daily_prices,
    build_observations,
    get_valid_observations,
)
from aislemeter.jobs import snapshots
from aislemeter.jobs.csv_load import load_csv
from aislemeter.jobs.daily_run import run_daily_pipeline
from aislemeter.jobs.flat_folders import price_flat_folder
from aislemeter.jobs.ingest import ingest, run_metrics
from aislemeter.jobs.listings import PriceListings
from aislemeter.jobs.logs import parse_logs
from aislemeter.jobs.product_store import ProductStore
from aislemeter.jobs.records import write_records
from aislemeter.jobs.reports import write_price_report
from aislemeter.jobs.saved_pages import ingest_folder
from aislemeter.jobs.stores import StoredDayRange, store_observations
from aislemeter.plans import all_queries, day_range_queries
from aislemeter.plans.catalog import product_catalog_export
from aislemeter.session import build_session
from aislemeter.shops import SHOPS
from aislemeter.sources import files
from aislemeter.sources.log_files import read_log_files
from aislemeter.sources.specs import load_spec
from aislemeter.sources.tables import read_shop_rows, read_table
from aislemeter.sql import listing_tiles, register_extraction_udtf
from aislemeter.streaming import fetches, logs, prices
from aislemeter.streaming.job import read_table_stream
from aislemeter.streaming.metrics import BatchMetrics
from aislemeter.streaming.price_report import price_report
from aislemeter.streaming.silent_categories import silent_categories
from aislemeter.streaming.silent_runs import silent_runs

# Maps each streaming job to (builder, source table); None means the loaded rows of all shops.
STREAMS = {
    "page-products": (fetches.page_products, "listing_pages"),
    "error-windows": (fetches.error_windows, "listing_pages"),
    "crawl-sessions": (fetches.crawl_sessions, "listing_pages"),
    "retry-recovery": (fetches.retry_recovery, "listing_pages"),
    "snapshot-prices": (prices.unified_snapshot_prices, "snapshot_files"),
    "latest-prices": (prices.latest_prices, None),
    "price-drop-alerts": (prices.price_drop_alerts, None),
    "price-report": (price_report, None),
    "category-day-stats": (prices.category_day_stats, None),
    "provider-health": (logs.provider_health, "log_lines"),
    "silent-runs": (silent_runs, "log_lines"),
    "silent-categories": (silent_categories, None),
}
_OPTIONS = {
    "--data": {"metavar": "FOLDER", "help": "the folder of input tables"},
    "--snapshots": {"metavar": "FOLDER", "help": "the folder of CSV snapshots"},
    "--files": {"metavar": "PATH", "help": "one CSV file, or a folder of them"},
    "--html": {
        "metavar": "FOLDER",
        "help": "pages saved as <shop>/<yyyyMMdd>/<category>/page-<n>-size-<size>.html",
    },
    "--pages": {"metavar": "PATH", "help": "a Parquet table with a column html"},
    "--spec": {
        "metavar": "SPEC",
        "type": load_spec,
        "help": "a JSON file, or the name of a bundled specification",
    },
    "--store": {
        "metavar": "FOLDER",
        "help": "the output folder of the command that stored the input",
    },
    "--shop": {"choices": SHOPS},
    "--category": {"metavar": "NAME"},
    "--start": {"type": int, "default": 0, "help": "how many products to skip"},
    "--size": {"type": int, "help": "how many products to take"},
    "--buckets": {
        "type": int,
        "help": "fixed by the first batch; default: the session's shuffle partitions",
    },
    "--metrics": {
        "action": "store_true",
        "help": "record each batch's lines, nulls and time in batch_metrics",
    },
    "--first": {
        "metavar": "YYYY-MM-DD",
        "type": date.fromisoformat,
        "help": "the first day",
    },
    "--last": {
        "metavar": "YYYY-MM-DD",
        "type": date.fromisoformat,
        "help": "the last day; default: the first",
    },
    "--day": {"metavar": "YYYY-MM-DD", "type": date.fromisoformat},
    "--logs": {"metavar": "FOLDER", "help": "the folder of log files"},
    "--output": {"metavar": "FOLDER", "help": "the folder to write to"},
    "--days": {
        "metavar": "YYYY-MM-DD",
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "default: all",
    },
    "--shops": {"nargs": "+", "choices": SHOPS, "help": "default: all"},
    "--all-categories": {
        "action": "store_true",
        "help": "also those that crawl_categories doesn't list",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as every '1 minute'; default: catch up and stop",
    },
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert landed listing pages into CSV snapshots."""
    categories = (
        None
        if args.all_categories
        else read_table(spark, args.data, "crawl_categories")
    )
    outcomes = ingest(
        read_table(spark, args.data, "listing_pages"),
        args.output,
        categories,
        args.shops,
        args.days,
    )
    return (
        outcomes.groupBy("source", "run_date", "status")
        .count()
        .orderBy("run_date", "source", "status")
    )


def _ingest_html(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert a folder of saved HTML pages into CSV snapshots."""
    tiles = ingest_folder(spark, args.html, args.output, args.shops or SHOPS, args.days)
    return (
        tiles.groupBy("source", "run_date", "charset")
        .count()
        .orderBy("run_date", "source", "charset")
    )


def _run_metrics(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show ingestion metrics (files, lines, empty fields and elapsed time), latest run first."""
    metrics = run_metrics(spark, args.store).read()
    return metrics.orderBy(
        metrics["run_no"].desc(), "run_date", "source", "column_name"
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract typed records from any table of pages using a specification, and quarantine incomplete records."""
    return write_records(spark.read.parquet(args.pages), args.spec, args.output).kept


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the input tables, the view listing_tiles and the table function extract_records."""
    register_extraction_udtf(spark, [args.spec] if args.spec else [])
    for name in files.children(spark, args.data):
        if (
            name.endswith(".parquet")
            and (table := name.removesuffix(".parquet")).lower()
            in args.statement.lower()
        ):
            spark.read.parquet(f"{args.data}/{name}").createOrReplaceTempView(
                f"`{table}`"
            )
    if "listing_tiles" in args.statement.lower():
        listing_tiles(
            read_table(spark, args.data, "listing_pages")
        ).createOrReplaceTempView("listing_tiles")
    return spark.sql(args.statement)


def _daily_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest pages, then write unified prices and prices per unit."""
    pages, categories = (
        read_table(spark, args.data, name)
        for name in ("listing_pages", "crawl_categories")
    )
    return run_daily_pipeline(pages, categories, args.output, args.days).orderBy(
        "run_date", "source"
    )


def _load_snapshots(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV snapshots into one Parquet table."""
    records = snapshots.load_snapshots(spark, args.snapshots, args.output, args.days)
    return (
        records.groupBy("source", "snapshot_date")
        .count()
        .orderBy("snapshot_date", "source")
    )


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load one shop's CSV files of any size into a Parquet table, and show the locations of malformed records."""
    bad_records = load_csv(spark, args.files, args.shop, args.output).bad
    return bad_records.select("file_path", "record_no", "problem").orderBy(
        "file_path", "record_no"
    )


def _unify_prices(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Normalize CSV snapshots into one table of names and numeric prices."""
    shops = read_table(spark, args.data, "shops") if args.data else None
    summary = snapshots.unify_prices(
        spark, args.snapshots, args.output, args.days, shops
    ).summary
    return summary.orderBy("snapshot_date", "is_total", "source")


def _price_per_unit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute prices per gram or millilitre from CSV snapshots."""
    return snapshots.compute_prices_per_unit(
        spark, args.snapshots, args.output, args.days
    )


def _price_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute prices per gram or millilitre from one CSV file or a flat folder of CSV files."""
    return price_flat_folder(spark, args.files, args.output).rows


def _store_observations(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate the loaded rows and store them by shop and day, overwriting only the days present in the input."""
    observations = build_observations(read_shop_rows(spark, args.data))
    day = coalesce("price_date", to_date("loaded_at"))
    stored = store_observations(
        observations.filter(day.isin(args.days)) if args.days else observations,
        args.output,
    )
    return stored.groupBy("source", "problem").count().orderBy("source", "problem")


def _store_by_product(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the loaded rows to a store bucketed by product, which price queries read without a shuffle."""
    store = ProductStore(args.output)
    store.add(get_valid_observations(read_shop_rows(spark, args.data)), args.buckets)
    return store.read(spark)


def _get_stored_day_range(args: argparse.Namespace) -> StoredDayRange:
    return StoredDayRange(args.store, args.first, args.last or args.first)


def _price_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the daily prices and the report of price increases, decreases and new products for a date range."""
    day_range = _get_stored_day_range(args)
    report = write_price_report(spark, day_range, args.output)
    return report.filter(
        report["price_date"].between(day_range.first, day_range.last)
    ).orderBy("price_date", "source", "category")


def _store_listings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write each category's listing, cheapest first, for a range of stored days, and show the index."""
    listings = PriceListings(spark, args.output)
    listings.write(
        convert_to_daily_prices(
            deduplicate_daily_observations(
                _get_stored_day_range(args).read(spark), ["category"]
            )
        )
    )
    return listings.index.read()


def _listing_page(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show one page of a stored listing."""
    return PriceListings(spark, args.store).page(
        args.shop, args.category, args.day, args.start, args.size
    )


def _export_catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write one JSON record for each product."""
    return (
        product_catalog_export(spark, args.data, args.output)
        .groupBy("source")
        .count()
        .orderBy("source")
    )


def _parse_logs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Parse the scrapers' log files into a table of records."""
    return parse_logs(read_log_files(spark, args.logs), args.output)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job that processes new files as they land in the input tables."""
    (build_job, table), metrics = STREAMS[args.name], BatchMetrics(spark, args.output)

    def read_input_stream(table_name: str) -> DataFrame:
        stream = read_table_stream(spark, args.data, table_name)
        return metrics.watch(stream, table_name) if args.metrics else stream

    job = build_job(
        (
            read_input_stream(table)
            if table
            else {shop: read_input_stream(f"{shop}_rows") for shop in SHOPS}
        ),
        args.output,
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    if args.metrics:
        metrics.run(job, **trigger)
    else:
        job.start(**trigger).awaitTermination()
    return job.result()


def _persist_result(result: DataFrame, args: argparse.Namespace) -> DataFrame:
    if not args.output:
        return result
    result.write.mode("overwrite").parquet(f"{args.output}/{args.name}")
    return result.sparkSession.read.parquet(f"{args.output}/{args.name}")


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query, and write its result as Parquet if --output is given."""
    return _persist_result(all_queries()[args.name](spark, args.data), args)


def _query_days(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a price query on the stored observations, reading only the given date range."""
    return _persist_result(
        day_range_queries()[args.name](spark, _get_stored_day_range(args)), args
    )


def _query_by_product(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a price query on the store that store-by-product keeps."""
    return _persist_result(
        day_range_queries()[args.name](spark, ProductStore(args.store)), args
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="aislemeter", description="Grocery price tracking on PySpark."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Command,
        required: Sequence[str],
        optional: Sequence[str] = (),
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*required, *optional):
            subparser.add_argument(
                option, required=option in required, **_OPTIONS[option]
            )
        return subparser

    add_command(
        "ingest",
        _ingest,
        ["--data", "--output"],
        ["--days", "--shops", "--all-categories"],
    )
    add_command(
        "ingest-html", _ingest_html, ["--html", "--output"], ["--days", "--shops"]
    )
    add_command("run-metrics", _run_metrics, ["--store"])
    add_command("extract", _extract, ["--pages", "--spec", "--output"])
    add_command("sql", _sql, ["--data"], ["--spec"]).add_argument("statement")
    add_command("daily-run", _daily_run, ["--data", "--output"], ["--days"])
    add_command(
        "load-snapshots", _load_snapshots, ["--snapshots", "--output"], ["--days"]
    )
    add_command("load-csv", _load_csv, ["--files", "--shop", "--output"])
    add_command(
        "unify-prices", _unify_prices, ["--snapshots", "--output"], ["--days", "--data"]
    )
    add_command(
        "price-per-unit", _price_per_unit, ["--snapshots", "--output"], ["--days"]
    )
    add_command("price-files", _price_files, ["--files", "--output"])
    add_command(
        "store-observations", _store_observations, ["--data", "--output"], ["--days"]
    )
    add_command(
        "store-by-product", _store_by_product, ["--data", "--output"], ["--buckets"]
    )
    add_command(
        "store-listings",
        _store_listings,
        ["--store", "--first", "--output"],
        ["--last"],
    )
    add_command(
        "listing-page",
        _listing_page,
        ["--store", "--shop", "--category", "--day", "--size"],
        ["--start"],
    )
    add_command(
        "price-report", _price_report, ["--store", "--first", "--output"], ["--last"]
    )
    add_command("export-catalog", _export_catalog, ["--data", "--output"])
    add_command("parse-logs", _parse_logs, ["--logs", "--output"])
    add_command(
        "stream", _stream, ["--data", "--output"], ["--every", "--metrics"]
    ).add_argument("name", choices=STREAMS)
    query_parser = add_command("query", _query, ["--data"], ["--output"])
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the 'list' command"
    )
    for store_query_parser in (
        add_command(
            "query-days", _query_days, ["--store", "--first"], ["--last", "--output"]
        ),
        add_command("query-by-product", _query_by_product, ["--store"], ["--output"]),
    ):
        store_query_parser.add_argument(
            "name",
            choices=day_range_queries(),
            metavar="NAME",
            help="one of %(choices)s",
        )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28} {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("aislemeter").setLevel(logging.INFO)
    args.run(build_session(), args).show(args.show, truncate=60)

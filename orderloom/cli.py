"""Command-line interface. Run ``python -m orderloom --help``, or pass ``orderloom/__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import os
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.pages import DEFAULT_ID_LABEL
from orderloom.operators.runs import RUN_LOG_SCHEMA
from orderloom.plans import (
    audits,
    collection,
    exports,
    ingest,
    merges,
    predictions,
    publishing,
    reports,
    sightings,
)
from orderloom.schemas import STORED_TABLES
from orderloom.session import build_session
from orderloom.sources.catalog import Catalog
from orderloom.sources.tables import read_csv_folder
from orderloom.sources.warehouse import Warehouse, open_warehouse
from orderloom.streaming.deliveries import Deliveries
from orderloom.streaming.enrichment import stream_enrichment
from orderloom.streaming.ingest import stream_exports, stream_runs
from orderloom.streaming.merges import stream_items, stream_orders
from orderloom.streaming.monitors import (
    stream_capture_failures,
    stream_link_matches,
    stream_product_counts,
)

EXIT_RUNS_FAILED = 1
COUNTERS = ("orders", "customers", "items", "skipped", "errors")

STREAMS = {
    "runs": lambda deliveries, options: stream_runs(
        deliveries, options.data, options.id_label, options.database
    ),
    "exports": lambda deliveries, options: stream_exports(deliveries),
    "orders": lambda deliveries, options: stream_orders(deliveries, keep_summary=True),
    "items": lambda deliveries, options: stream_items(deliveries),
    "enrichment": lambda deliveries, options: stream_enrichment(deliveries),
    "capture-failures": lambda deliveries, options: stream_capture_failures(
        deliveries, options.data
    ),
    "link-matches": lambda deliveries, options: stream_link_matches(deliveries),
    "product-counts": lambda deliveries, options: stream_product_counts(deliveries),
}


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions in :mod:`orderloom.plans` that require only ``spark`` and ``data_dir``."""

    def is_query(member: object) -> bool:
        parameters = (
            inspect.signature(member).parameters.values()
            if inspect.isfunction(member)
            else []
        )
        required = [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]
        return required == ["spark", "data_dir"] and not member.__name__.startswith(
            ("_", "read_")
        )

    modules = (
        audits,
        collection,
        exports,
        ingest,
        merges,
        predictions,
        publishing,
        reports,
        sightings,
    )
    return dict(
        sorted(
            query
            for module in modules
            for query in inspect.getmembers(module, is_query)
        )
    )


def _build_catalog(spark: SparkSession, options: argparse.Namespace) -> Catalog:
    warehouse = open_warehouse(
        spark, options.warehouse, options.data, *(STORED_TABLES if options.data else ())
    )
    return Catalog(warehouse, options.database)


def _get_published_warehouse(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse:
    catalog = _build_catalog(spark, options)
    catalog.ensure()
    return catalog.warehouse


def _report_run_status(counters: DataFrame) -> int:
    """Print a summary of already published runs and return the exit status."""
    run_count, failure_count, *totals = counters.agg(
        F.count("*"), F.count_if("failed"), *map(F.sum, COUNTERS)
    ).first()
    print(f"{run_count} runs applied, {failure_count} failed")
    print(", ".join(f"{name}: {total or 0}" for name, total in zip(COUNTERS, totals)))
    if failure_count:
        counters.filter("failed").orderBy("run_id").show()
    return EXIT_RUNS_FAILED if failure_count else 0


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Ingest unpublished runs. The exit status is 1 if any run had too many failed pages."""
    catalog = _build_catalog(spark, options)
    return _report_run_status(
        ingest.ingest(catalog, options.data, options.publications, options.id_label)
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> int:
    """Reprocess all runs for an explicit date range. The exit status is the same as for ingest."""
    try:
        date_range = ingest.parse_date_window(spark, options.start, options.end)
    except ValueError as error:
        print(error, file=sys.stderr)
        return os.EX_USAGE
    catalog = _build_catalog(spark, options)
    return _report_run_status(
        ingest.backfill(catalog, options.data, *date_range, options.id_label)
    )


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load a folder of CSV order exports in filename order. Each file is loaded atomically."""
    with _get_published_warehouse(spark, options).publication() as draft:
        files = read_csv_folder(
            spark, options.folder, after_id=exports.get_max_file_id(draft)
        )
        load_log = exports.write_exports(draft, files)
    load_log.groupBy("verdict").count().show()
    return 0


def _stream(spark: SparkSession, options: argparse.Namespace) -> int:
    """Stream deliveries from a landing folder, resuming from the checkpoint. The runs stream exits like ingest."""
    warehouse = _get_published_warehouse(spark, options)
    run_log_before = warehouse.current().read(ingest.RUN_LOG, RUN_LOG_SCHEMA)
    STREAMS[options.name](
        Deliveries(options.landing, warehouse, options.every), options
    ).awaitTermination()
    run_log_after = warehouse.current().read(ingest.RUN_LOG, RUN_LOG_SCHEMA)
    return (
        _report_run_status(run_log_after.subtract(run_log_before))
        if options.name == "runs"
        else 0
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> int:
    """Register the current warehouse tables and the report views in the catalog."""
    catalog = _build_catalog(spark, options)
    if options.compact:
        publishing.compact(catalog.warehouse)
    catalog.ensure()
    print(f"Published in the database {catalog.database}")
    return 0


def _sync(spark: SparkSession, options: argparse.Namespace) -> int:
    """Sync the stored tables to a database, authenticating with ORDERLOOM_JDBC_USER and ORDERLOOM_JDBC_PASSWORD."""
    credentials = {
        name: os.environ.get(f"ORDERLOOM_JDBC_{name.upper()}")
        for name in ("user", "password")
    }
    jdbc_properties = {
        name: value for name, value in credentials.items() if value is not None
    }
    publishing.sync_to_database(
        spark, options.data, options.url, jdbc_properties
    ).show()
    return 0


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a report, audit or model, and show the first rows or write the full result to Parquet."""
    result = get_available_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Order ingestion and sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        needs_data: bool = True,
        needs_warehouse: bool = True,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        data_help = (
            "a folder of <table>.parquet"
            if needs_warehouse
            else "a folder of <table>.parquet, or a warehouse"
        )
        subparser.add_argument("--data", required=needs_data, help=data_help)
        if needs_warehouse:
            subparser.add_argument(
                "--warehouse",
                required=True,
                help="the folder in which the tables are kept",
            )
        return subparser

    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument(
        "--publications",
        type=int,
        default=1,
        help="publish the pending runs in this many steps",
    )
    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument(
        "start", help="the first order date, as month/day/year"
    )
    backfill_parser.add_argument("end", help="the last order date, as month/day/year")
    load_csv_parser = add_command("load-csv", _load_csv, needs_data=False)
    load_csv_parser.add_argument("folder", help="the folder of .csv files")
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="the folder into which deliveries are moved"
    )
    stream_parser.add_argument(
        "--every", help="keep running, and look this often, such as '5 minutes'"
    )
    publish_parser = add_command("publish", _publish, needs_data=False)
    publish_parser.add_argument(
        "--compact",
        action="store_true",
        help="first join the small folders of the tables",
    )
    add_command("sync", _sync, needs_warehouse=False).add_argument(
        "url", help="a JDBC URL"
    )
    query_parser = add_command("query", _query, needs_warehouse=False)
    query_parser.add_argument(
        "name",
        choices=get_available_queries(),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )

    for catalog_command in (
        ingest_parser,
        backfill_parser,
        load_csv_parser,
        stream_parser,
        publish_parser,
    ):
        catalog_command.add_argument(
            "--database", help="the catalog database that shows the tables and views"
        )
    for page_command in (ingest_parser, backfill_parser, stream_parser):
        page_command.add_argument(
            "--id-label",
            default=DEFAULT_ID_LABEL,
            help="how pages label the customer id",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    return options.run(build_session(), options)

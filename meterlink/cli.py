"""Load registry exports and match customers to their solar and storage units."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from meterlink.operators.rollup import CapacityRule
from meterlink.plans.backfill import backfill_archives, backfill_exports
from meterlink.plans.downloads import check_downloads
from meterlink.plans.refresh import RefreshOptions, refresh
from meterlink.plans.summary import MATCH_VIEW, publish_views, rebuild_summary
from meterlink.queries.catalog import QUERIES
from meterlink.runtime import scratch_scope, session_builder
from meterlink.sinks.warehouse import Warehouse
from meterlink.sources.archives import archives_in_folder
from meterlink.sources.tables import CUSTOMER_COLUMNS, CUSTOMERS_TABLE
from meterlink.streaming.upserts import ingest_folder


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("meterlink").setLevel(options.log_level)
    options.command(options)


def _run_refresh(options: Namespace) -> None:
    """Load one export, rebuild the meter summary and publish the views."""
    warehouse = _create_warehouse(options)
    refresh_options = RefreshOptions(
        export_url=options.export_url,
        file_limit=options.file_limit,
        touch_unchanged=options.touch_unchanged,
        keep_stage=options.keep_stage,
        skip_summary=options.skip_summary,
        strict=options.strict,
        require_downloads=not options.allow_bad_downloads,
        customer_table=_resolve_customer_table(warehouse, options),
        customer_columns=options.customer_columns,
        capacity_rule=CapacityRule(options.capacity_scale, options.count_once),
        with_lists=options.with_lists,
    )
    pages_df = warehouse.spark.read.parquet(options.pages) if options.pages else None
    report = refresh(
        warehouse, _archives(warehouse.spark, options), pages_df, refresh_options
    )
    print(f"run {report.run.run_id} loaded export {report.export_date}")


def _run_summary(options: Namespace) -> None:
    """Rebuild the meter summary from the current tables and publish the views."""
    warehouse = _create_warehouse(options)
    rule = CapacityRule(options.capacity_scale, options.count_once)
    rebuild_summary(
        warehouse, datetime.now(UTC), options.export_date, rule, options.with_lists
    )
    _publish_views(warehouse, options)


def _run_match(options: Namespace) -> None:
    """Match customers against the stored summary."""
    warehouse = _create_warehouse(options)
    _publish_views(warehouse, options)
    _write_or_show(warehouse.read(MATCH_VIEW), options)


def _run_backfill(options: Namespace) -> None:
    """Load all available exports in the order they were fetched."""
    warehouse = _create_warehouse(options)
    backfill_fn = backfill_archives if options.run_per_archive else backfill_exports
    with scratch_scope(warehouse.spark):
        archives_df = _archives(warehouse.spark, options)
        result = backfill_fn(
            warehouse, archives_df, datetime.now(UTC), strict=options.strict
        )
        _write_or_show(result.outcome_per_archive(), options)


def _run_ingest(options: Namespace) -> None:
    """Load the archives that have landed in a folder since the last call."""
    ingest_folder(_create_warehouse(options), options.archives, options.checkpoint)


def _run_check_downloads(options: Namespace) -> None:
    """Check that the latest export is downloaded and valid, without loading it."""
    warehouse = _create_warehouse(options)
    downloads_df, pages_df = map(
        warehouse.spark.read.parquet, (options.downloads, options.pages)
    )
    with scratch_scope(warehouse.spark):
        _write_or_show(check_downloads(warehouse, downloads_df, pages_df), options)


def _run_query(options: Namespace) -> None:
    """Run a built-in query over a folder of input tables."""
    spark = _get_spark_session()
    with scratch_scope(spark):
        _write_or_show(QUERIES[options.name](spark, options.folder), options)


def _list_queries(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _create_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(
        _get_spark_session(), options.database, options.warehouse, options.buckets
    )


def _archives(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.downloads:
        return spark.read.parquet(options.downloads)
    return archives_in_folder(spark, options.archives)


def _resolve_customer_table(warehouse: Warehouse, options: Namespace) -> str | None:
    if options.customers is None:
        return options.customer_table
    warehouse.link(CUSTOMERS_TABLE, options.customers)
    return warehouse.name(CUSTOMERS_TABLE)


def _publish_views(warehouse: Warehouse, options: Namespace) -> None:
    customer_table = _resolve_customer_table(warehouse, options)
    publish_views(
        warehouse, customer_table, options.customer_columns, options.with_lists
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="meterlink", description=__doc__)
    parser.add_argument(
        "--log-level", default="INFO", choices=["INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    warehouse_opts = _add_warehouse_options
    summary_opts = (_add_capacity_options, _add_customer_options)

    add_arg = add_command(
        "refresh", _run_refresh, warehouse_opts, _add_load_options, *summary_opts
    ).add_argument
    add_arg(
        "--pages",
        help="Parquet table of fetched download pages that name the newest export",
    )
    add_arg(
        "--export-url", help="load the export that this URL belongs to, not the newest"
    )
    add_arg(
        "--file-limit",
        type=int,
        default=0,
        help="load only this many files per dataset",
    )
    add_arg(
        "--touch-unchanged", action="store_true", help="let lineage mean 'last seen'"
    )
    add_arg(
        "--keep-stage",
        action="store_true",
        help="leave the run's rows in the stage tables",
    )
    add_arg(
        "--skip-summary",
        action="store_true",
        help="leave the summary and the views alone",
    )
    add_arg(
        "--allow-bad-downloads",
        action="store_true",
        help="load the archives that are sound",
    )

    add_arg = add_command(
        "summary", _run_summary, warehouse_opts, *summary_opts
    ).add_argument
    add_arg(
        "--export-date",
        help="stamp for the summary (default: of the last successful run)",
    )

    _add_customer_options(
        add_command("match", _run_match, warehouse_opts, _add_output_option),
        required=True,
    )

    add_arg = add_command(
        "backfill", _run_backfill, warehouse_opts, _add_load_options, _add_output_option
    ).add_argument
    add_arg(
        "--run-per-archive",
        action="store_true",
        help="load each archive as a run of its own",
    )

    add_arg = add_command("ingest", _run_ingest, warehouse_opts).add_argument
    add_arg("--archives", required=True, help="folder in which ZIP files land")
    add_arg(
        "--checkpoint", required=True, help="folder that remembers what has been loaded"
    )

    add_arg = add_command(
        "check-downloads", _run_check_downloads, warehouse_opts, _add_output_option
    ).add_argument
    add_arg(
        "--downloads",
        required=True,
        help="Parquet table or manifest of downloaded archives",
    )
    add_arg("--pages", required=True, help="Parquet table of fetched download pages")

    add_arg = add_command("query", _run_query, _add_output_option).add_argument
    add_arg("name", choices=QUERIES, metavar="name", help="see the list command")
    add_arg("folder", help="folder that holds <table>.parquet for each input table")

    add_command("list", _list_queries)
    return parser


def _add_warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds the tables' files"
    )
    parser.add_argument(
        "--database", default="registry", help="their database in the catalog"
    )
    parser.add_argument(
        "--buckets", type=int, default=0, help="bucket new current tables by key"
    )


def _add_load_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--archives", help="folder of ZIP files, named as they were published"
    )
    source.add_argument(
        "--downloads", help="Parquet table or manifest of downloaded archives"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail a run on broken XML"
    )


def _add_capacity_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--capacity-scale", type=int, default=0, help="decimals kept of unit power"
    )
    parser.add_argument(
        "--count-once", action="store_true", help="count a unit once per meter"
    )


def _add_customer_options(parser: ArgumentParser, required: bool = False) -> None:
    source = parser.add_mutually_exclusive_group(required=required)
    source.add_argument(
        "--customer-table", help="catalog table of the customers to match"
    )
    source.add_argument("--customers", help="Parquet table of the customers to match")
    parser.add_argument(
        "--customer-columns",
        nargs="+",
        default=CUSTOMER_COLUMNS,
        help="columns to pass through",
    )
    parser.add_argument(
        "--no-lists",
        dest="with_lists",
        action="store_false",
        help="use the tables meter_totals and meter_units in place of a summary with lists",
    )


def _add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for the whole result (default: show its head)"
    )

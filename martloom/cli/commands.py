"""CLI command handlers. Each returns True if all of its work succeeded."""

from __future__ import annotations

import inspect
import re
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martloom.operators.nested import union_all
from martloom.operators.profiling import profile_columns
from martloom.plans.catalog import PLANS
from martloom.reports import storage
from martloom.session import create_small_dataframe
from martloom.sources import files, listing, rest
from martloom.sources.database import read_database_table
from martloom.sources.inputs import RawInputs
from martloom.sources.network import http_transport
from martloom.sources.raw import RAW_SCHEMAS, stream_raw
from martloom.sources.registry import IngestionSettings, Registry
from martloom.sources.warehouse import Warehouse, register_view
from martloom.streaming import forecasts, orders, shops, transit
from martloom.streaming.files import watch_folder
from martloom.streaming.runner import POLL_SECONDS
from martloom.workflows import (
    build,
    extract,
    incremental,
    ingest,
    publish,
    refresh,
    sync,
)

Command = Callable[[SparkSession, Namespace], bool]

MAX_DISPLAY_ROWS = 50


def run_plan(spark: SparkSession, args: Namespace) -> bool:
    """Run a predefined job or report on a folder of raw tables."""
    plan = PLANS[args.name]
    parameters = inspect.signature(plan).parameters
    unknown_parameters = dict(args.set).keys() - parameters.keys()
    if unknown_parameters:
        raise SystemExit(
            f"{args.name} has no parameter {', '.join(sorted(unknown_parameters))}"
        )
    common_kwargs = {"warehouse_root": args.warehouse, "run_time": args.run_time}
    plan_kwargs = {
        name: value for name, value in common_kwargs.items() if name in parameters
    }
    plan_kwargs.update(
        (name, _parse_parameter(parameters[name].default, text))
        for name, text in args.set
    )
    return _write_or_show(plan(spark, args.data, **plan_kwargs), args.output)


def run_extract(spark: SparkSession, args: Namespace) -> bool:
    """Call the registered APIs and land their responses as JSON envelopes."""
    raw_inputs = _build_raw_inputs(spark, args)
    sources_df = (
        Registry.load(args.registry).api_sources(spark)
        if args.registry
        else raw_inputs("api_sources")
    )
    if args.list:
        return _show_and_check(
            rest.select_requests(sources_df, args.api, args.endpoint)
        )
    transport = (
        rest.recorded_transport(raw_inputs("api_responses"))
        if args.replay
        else http_transport(args.connections)
    )
    if args.landing:
        calls_df = extract.land_envelopes(
            raw_inputs.warehouse,
            sources_df,
            transport,
            args.landing,
            args.api,
            args.endpoint,
        )
    else:
        calls_df = extract.extract_apis(
            raw_inputs.warehouse, sources_df, transport, args.api, args.endpoint
        )
    return _show_and_check(calls_df, failed=col("outcome") != "ok")


def run_ingest(spark: SparkSession, args: Namespace) -> bool:
    """Ingest a dataset, a folder of datasets, the registered datasets, or an endpoint's envelopes."""
    if args.endpoint:
        warehouse = Warehouse(spark, args.warehouse)
        return _show_and_check(
            ingest.ingest_endpoint(
                warehouse, args.endpoint, args.run_time, args.table
            ).rows
        )
    if args.registry:
        registry = Registry.load(args.registry)
        min_rows = (
            registry.ingestion.min_rows if args.min_rows is None else args.min_rows
        )
        return _ingest(spark, args, registry.datasets(spark), min_rows)
    if args.folder:
        return _ingest(
            spark, args, files.find_datasets(spark, args.folder), args.min_rows
        )
    return _ingest(
        spark, args, [files.Dataset(args.file, args.table, args.schema)], args.min_rows
    )


def run_ingest_database(spark: SparkSession, args: Namespace) -> bool:
    """Copy a table from a registered database into a raw table."""
    database = Registry.load(args.registry).database(args.database)
    source_df = read_database_table(
        spark, database, args.table, args.split_column, args.connections
    )
    warehouse = Warehouse(spark, args.warehouse)
    source_name = f"{args.database}.{args.table}"
    return _show_and_check(
        ingest.ingest_rows(
            warehouse, source_df, source_name, f"raw_{args.table}", args.run_time
        ).rows
    )


def run_profile(spark: SparkSession, args: Namespace) -> bool:
    """Show a dataset's columns, types and row count without ingesting it."""
    return _show_and_check(profile_columns(files.read_dataset(spark, args.path)))


def run_files(spark: SparkSession, args: Namespace) -> bool:
    """List the data files under a root path."""
    return _show_and_check(
        storage.build_data_file_manifest(listing.list_files(spark, args.root))
    )


def run_seed(spark: SparkSession, args: Namespace) -> bool:
    """Load each CSV file in the seed folder into a table of the same name."""
    return _ingest(spark, args, files.find_seeds(spark, args.seeds))


def run_models(spark: SparkSession, args: Namespace) -> bool:
    """Build and test the models (build), only build them (run), or only test them (test)."""
    if args.command == "build" and args.seeds and not run_seed(spark, args):
        return False
    raw_inputs = _build_raw_inputs(spark, args)
    steps = build.build_models(
        raw_inputs.warehouse, raw_inputs, args.run_time, args.command, args.select
    )
    return _show_and_check(
        build.steps_to_dataframe(spark, steps), failed=col("status") != "passed"
    )


def run_refresh(spark: SparkSession, args: Namespace) -> bool:
    """Run the daily refresh. Pass the same --run-time again to resume an interrupted run."""
    raw_inputs = _build_raw_inputs(spark, args)
    published = refresh.DailyRefresh(
        raw_inputs.warehouse, raw_inputs, args.run_time
    ).run()
    return _show_and_check(refresh.describe_published_tables(published))


def run_summary(spark: SparkSession, args: Namespace) -> bool:
    """Incrementally update the order summary with newly ingested rows."""
    raw_inputs = _build_raw_inputs(spark, args)
    return _show_and_check(
        incremental.refresh_summary(
            raw_inputs.warehouse,
            raw_inputs("raw_orders"),
            args.before,
            args.full_refresh,
        )
    )


def run_upsert(spark: SparkSession, args: Namespace) -> bool:
    """Upsert a batch of raw orders into the current orders table."""
    raw_inputs = _build_raw_inputs(spark, args)
    return _show_and_check(
        incremental.upsert_orders(raw_inputs.warehouse, raw_inputs("raw_orders"))
    )


def run_dashboard(spark: SparkSession, args: Namespace) -> bool:
    """Publish the dashboard's datasets from the stored marts."""
    published = publish.publish_dashboard(Warehouse(spark, args.warehouse))
    return _show_and_check(publish.count_rows(published, publish.DASHBOARD))


def run_export(spark: SparkSession, args: Namespace) -> bool:
    """Export the stored marts as plain Parquet folders."""
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    marts = {
        name: snapshot.read(name)
        for name, model in build.MODELS.items()
        if model.stored
    }
    return _show_and_check(
        publish.describe_marts(publish.export_tables(spark, marts, args.target))
    )


def run_sql(spark: SparkSession, args: Namespace) -> bool:
    """Run a Spark SQL query against the stored tables, raw tables and staging views."""
    raw_inputs = _build_raw_inputs(spark, args)
    snapshot = raw_inputs.warehouse.snapshot()
    # Reading a table triggers a file listing, so only register the tables that the query mentions.
    for name in set(re.findall(r"\w+", args.query)):
        if name in RAW_SCHEMAS:
            register_view(raw_inputs(name), name)
        elif name in snapshot:
            register_view(snapshot.read(name), name)
        elif name in build.MODELS and not build.MODELS[name].stored:
            model = build.MODELS[name]
            register_view(
                model.define(*map(raw_inputs, model.inputs), args.run_time), name
            )
    return _write_or_show(spark.sql(args.query), args.output)


def run_tables(spark: SparkSession, args: Namespace) -> bool:
    """List the stored tables."""
    tables = Warehouse(spark, args.warehouse).snapshot().tables
    rows = [
        (name, len(table.folders), table.struct.names)
        for name, table in sorted(tables.items())
    ]
    return _show_and_check(
        create_small_dataframe(
            spark, rows, "table_name string, folders int, columns array<string>"
        )
    )


def run_compact(spark: SparkSession, args: Namespace) -> bool:
    """Compact a table built from many small appends, such as a log, into fewer files."""
    with Warehouse(spark, args.warehouse).transaction() as transaction:
        transaction.compact(args.table)
    return True


def run_unused(spark: SparkSession, args: Namespace) -> bool:
    """Print the paths that no current table references. They are safe to delete while no job is running."""
    for path in Warehouse(spark, args.warehouse).snapshot().unused_folders():
        print(path)
    return True


def run_copy(spark: SparkSession, args: Namespace) -> bool:
    """Copy datasets from one root to another; swap the roots to download instead of upload."""
    results_df = sync.copy_datasets(
        spark, args.source, args.target, args.suffix, not args.skip_existing
    )
    return _show_and_check(results_df, failed=col("action") == "failed")


def run_status(spark: SparkSession, args: Namespace) -> bool:
    """Compare the datasets under a local and a cloud root, file by file."""
    listings_df = union_all(
        sync.list_dataset_files(spark, root).select(
            lit(store).alias("store"),
            lit("raw").alias("container"),
            listing.relative_path().alias("name"),
            "size",
        )
        for store, root in (("local", args.local), ("cloud", args.cloud))
    )
    return _show_and_check(storage.reconcile_stores(listings_df).drop("container"))


def run_watch(spark: SparkSession, args: Namespace) -> bool:
    """Watch a folder, and ingest or log each new file once."""
    warehouse = Warehouse(spark, args.warehouse)
    settings = _resolve_ingestion_settings(args)
    interval = None if args.once else settings.interval_seconds
    query = watch_folder(
        warehouse,
        args.folder,
        args.table,
        args.schema,
        args.pattern,
        settings.on_new_file,
        interval,
    )
    if query:
        query.awaitTermination()
    return True


def run_watch_shops(spark: SparkSession, args: Namespace) -> bool:
    """Watch the shops' landing files, and rebuild a shop's order summary from each valid order file."""
    landing_files_df = stream_raw(spark, args.data, "landing_files")
    query = shops.keep_shop_marts(
        landing_files_df,
        Warehouse(spark, args.warehouse),
        _resolve_ingestion_settings(args),
        args.once,
    )
    if query:
        query.awaitTermination()
    return True


def run_live(spark: SparkSession, args: Namespace) -> bool:
    """Update all live tables as files arrive in the raw tables."""
    raw_inputs = _build_raw_inputs(spark, args)
    stream_args = (
        raw_inputs.warehouse,
        None if args.once else args.interval or POLL_SECONDS,
    )
    orders_df, forecast_envelopes_df, departure_envelopes_df = (
        stream_raw(spark, args.data, table)
        for table in ("raw_orders", "forecast_envelopes", "departure_envelopes")
    )
    orders.start_daily_revenue_stream(orders_df, *stream_args)
    orders.start_customer_segments_stream(
        orders_df, raw_inputs("raw_customers"), *stream_args
    )
    forecasts.start_weather_history_stream(forecast_envelopes_df, *stream_args)
    transit.start_departure_board_stream(departure_envelopes_df, *stream_args)
    transit.start_delay_windows_stream(departure_envelopes_df, *stream_args)
    if not args.once:
        spark.streams.awaitAnyTermination()
    return True


def _show_and_check(df: DataFrame, failed: Column | None = None) -> bool:
    """Print the first rows and return True if no row of ``df`` matches the ``failed`` condition."""
    df.show(MAX_DISPLAY_ROWS, truncate=80)
    return failed is None or df.filter(failed).isEmpty()


def _write_or_show(df: DataFrame, output_path: str | None) -> bool:
    """Write ``df`` to ``output_path``, or print its first rows if no path is given."""
    if not output_path:
        return _show_and_check(df)
    files.write_dataset(df, output_path)
    return True


def _ingest(
    spark: SparkSession,
    args: Namespace,
    datasets: Sequence[files.Dataset],
    min_rows: int | None = None,
) -> bool:
    results_df = ingest.ingest_datasets(
        Warehouse(spark, args.warehouse), datasets, args.run_time, min_rows
    )
    return _show_and_check(results_df, failed=~col("ok"))


def _resolve_ingestion_settings(args: Namespace) -> IngestionSettings:
    """Return the registry's ingestion settings, or the defaults, with CLI overrides applied."""
    settings = (
        Registry.load(args.registry).ingestion if args.registry else IngestionSettings()
    )
    overrides = {"on_new_file": args.policy, "interval_seconds": args.interval}
    return replace(
        settings,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _build_raw_inputs(spark: SparkSession, args: Namespace) -> RawInputs:
    return RawInputs(Warehouse(spark, args.warehouse), args.data, dict(args.input))


def _parse_parameter(default: object, text: str) -> object:
    """Parse ``text`` as the same type as the parameter's default value."""
    if isinstance(default, date):
        return type(default).fromisoformat(text)
    return int(text) if isinstance(default, int) else text

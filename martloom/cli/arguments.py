"""Argument parser for the CLI subcommands and their options."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from martloom.cli import commands
from martloom.functions.temporal import utc_now
from martloom.plans.catalog import PLANS
from martloom.sources.files import DATA_SUFFIXES
from martloom.sources.network import MAX_CONNECTIONS
from martloom.sources.registry import POLICIES
from martloom.streaming.runner import POLL_SECONDS
from martloom.workflows.build import MODELS

# Registers a subcommand from its name, handler and shared options, and returns its parser.
AddCommand = Callable[..., ArgumentParser]
OptionAdder = Callable[[ArgumentParser], None]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="martloom", description="Load, model, test and report on a warehouse."
    )
    parser.add_argument(
        "--traceback", action="store_true", help="show where an error came from"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("plans", help="List the ready-made jobs and reports.")

    def add_command(
        name: str,
        handler: commands.Command,
        *option_adders: OptionAdder,
        aliases: Sequence[str] = (),
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, aliases=aliases
        )
        command.set_defaults(run=handler)
        for add_options in option_adders:
            add_options(command)
        return command

    for add_group in (
        _add_query_commands,
        _add_load_commands,
        _add_model_commands,
        _add_copy_commands,
        _add_streaming_commands,
        _add_maintenance_commands,
    ):
        add_group(add_command)
    return parser


def _add_query_commands(add: AddCommand) -> None:
    plan_parser = add(
        "plan", commands.run_plan, _add_run_time_option, _add_output_option
    )
    plan_parser.add_argument("name", choices=PLANS, metavar="NAME")
    plan_parser.add_argument("--data", required=True, help="folder of raw tables")
    plan_parser.add_argument(
        "--warehouse", help="root for the tables that the plan stores"
    )
    plan_parser.add_argument(
        "--set", type=_parse_key_value, nargs="+", default=[], metavar="PARAMETER=VALUE"
    )
    add(
        "sql",
        commands.run_sql,
        _add_warehouse_option,
        _add_raw_input_options,
        _add_run_time_option,
        _add_output_option,
    ).add_argument("query")
    add("profile", commands.run_profile).add_argument("path")


def _add_load_commands(add: AddCommand) -> None:
    extract_parser = add(
        "extract", commands.run_extract, _add_warehouse_option, _add_raw_input_options
    )
    extract_parser.add_argument(
        "--registry", help="registry file; default: the raw table api_sources"
    )
    extract_parser.add_argument("--api", help="only this API, even if it is disabled")
    extract_parser.add_argument("--endpoint", help="only endpoints of this name")
    extract_parser.add_argument(
        "--list", action="store_true", help="show the requests and send none"
    )
    extract_parser.add_argument(
        "--replay", action="store_true", help="answer from api_responses"
    )
    extract_parser.add_argument(
        "--landing", help="also write each envelope to its output_file below this root"
    )
    extract_parser.add_argument(
        "--connections",
        type=int,
        default=MAX_CONNECTIONS,
        help="requests under way at a time",
    )

    ingest_parser = add(
        "ingest", commands.run_ingest, _add_warehouse_option, _add_run_time_option
    )
    source_group = ingest_parser.add_mutually_exclusive_group(required=True)
    for option in ("--file", "--folder", "--registry", "--endpoint"):
        source_group.add_argument(option)
    ingest_parser.add_argument("--table", help="table name for --file or --endpoint")
    ingest_parser.add_argument(
        "--schema", help="DDL schema for --file; default: inferred"
    )
    ingest_parser.add_argument(
        "--min-rows", type=int, help="refuse a dataset with fewer rows"
    )

    database_parser = add(
        "ingest-database",
        commands.run_ingest_database,
        _add_warehouse_option,
        _add_run_time_option,
    )
    database_parser.add_argument("database")
    database_parser.add_argument("table")
    database_parser.add_argument("--registry", required=True)
    database_parser.add_argument(
        "--split-column", required=True, help="integer column to read in ranges"
    )
    database_parser.add_argument("--connections", type=int, default=8)

    add(
        "seed", commands.run_seed, _add_warehouse_option, _add_run_time_option
    ).add_argument("--seeds", required=True)


def _add_model_commands(add: AddCommand) -> None:
    models_parser = add(
        "build",
        commands.run_models,
        _add_warehouse_option,
        _add_raw_input_options,
        _add_run_time_option,
        aliases=["run", "test"],
    )
    models_parser.add_argument("--seeds", help="seed folder for build to load first")
    models_parser.add_argument("--select", nargs="+", choices=MODELS, metavar="MODEL")

    summary_parser = add(
        "summary", commands.run_summary, _add_warehouse_option, _add_raw_input_options
    )
    summary_parser.add_argument(
        "--before", type=_parse_utc_time, help="leave out loads from this time on"
    )
    summary_parser.add_argument(
        "--full-refresh", action="store_true", help="rebuild from all rows"
    )

    add("upsert", commands.run_upsert, _add_warehouse_option, _add_raw_input_options)
    add(
        "refresh",
        commands.run_refresh,
        _add_warehouse_option,
        _add_raw_input_options,
        _add_run_time_option,
    )
    add("dashboard", commands.run_dashboard, _add_warehouse_option)
    add("export", commands.run_export, _add_warehouse_option).add_argument("target")


def _add_copy_commands(add: AddCommand) -> None:
    copy_parser = add("copy", commands.run_copy)
    copy_parser.add_argument("source")
    copy_parser.add_argument("target")
    copy_parser.add_argument("--suffix", nargs="+", default=DATA_SUFFIXES)
    copy_parser.add_argument("--skip-existing", action="store_true")

    status_parser = add("status", commands.run_status)
    status_parser.add_argument("local")
    status_parser.add_argument("cloud")

    add("files", commands.run_files).add_argument("root")


def _add_streaming_commands(add: AddCommand) -> None:
    watch_parser = add(
        "watch",
        commands.run_watch,
        _add_warehouse_option,
        _add_polling_options,
        _add_ingestion_options,
    )
    watch_parser.add_argument("folder")
    watch_parser.add_argument("--table", required=True)
    watch_parser.add_argument("--schema", required=True, help="DDL schema of the files")
    watch_parser.add_argument("--pattern", default="*.parquet")

    shops_parser = add(
        "watch-shops",
        commands.run_watch_shops,
        _add_warehouse_option,
        _add_polling_options,
        _add_ingestion_options,
    )
    shops_parser.add_argument("--data", required=True, help="folder of raw tables")

    live_parser = add(
        "live", commands.run_live, _add_warehouse_option, _add_polling_options
    )
    live_parser.add_argument("--data", required=True, help="folder of raw tables")
    live_parser.set_defaults(input=[])


def _add_maintenance_commands(add: AddCommand) -> None:
    add("tables", commands.run_tables, _add_warehouse_option)
    add("compact", commands.run_compact, _add_warehouse_option).add_argument("table")
    add("unused", commands.run_unused, _add_warehouse_option)


def _add_warehouse_option(command: ArgumentParser) -> None:
    command.add_argument("--warehouse", required=True, help="root of the stored tables")


def _add_run_time_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--run-time", type=_parse_utc_time, default=utc_now(), help="default: now"
    )


def _add_output_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", help="write the result to this new .parquet, .csv or .json path"
    )


def _add_raw_input_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--data", help="folder of raw tables, for those that the warehouse lacks"
    )
    command.add_argument(
        "--input",
        type=_parse_key_value,
        nargs="+",
        default=[],
        metavar="RAW=TABLE",
        help="take a raw table from a warehouse table of another name, or from endpoint:NAME",
    )


def _add_polling_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--interval", type=float, help=f"seconds between looks; usually {POLL_SECONDS}"
    )
    command.add_argument("--once", action="store_true", help="catch up, then stop")


def _add_ingestion_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--registry", help="registry file whose ingestion settings apply"
    )
    command.add_argument(
        "--policy", choices=POLICIES, help="what to do with a new file; usually notify"
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )

"""Command-line interface. Each command runs one of the library's jobs and prints the result."""

from __future__ import annotations

import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from martloom.cli.arguments import build_parser
from martloom.plans.catalog import PLANS
from martloom.session import build_session
from martloom.workflows.outcomes import STEP_ERRORS, ChecksFailed, format_error, logger


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if any dataset, endpoint or model failed."""
    args = build_parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in PLANS.items():
            print(f"{name:33}{inspect.getdoc(plan).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"martloom {args.command}")
    try:
        return 0 if args.run(spark, args) else 1
    except ChecksFailed as error:
        logger.error("Nothing was published, because data tests failed: %s", error)
    except STEP_ERRORS as error:
        logger.error("%s", format_error(error), exc_info=args.traceback)
    return 1

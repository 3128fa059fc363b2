"""Record and log the outcomes of job steps."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if

from martloom.operators.quality import Check, count_check_failures
from martloom.session import create_small_dataframe
from martloom.sources.warehouse import Transaction

logger = logging.getLogger("martloom")

JOB_LOG = "job_log"
STEP_SCHEMA = (
    "step string, status string, failed_tests bigint, row_count bigint, detail string"
)

# Errors caused by invalid data or unreachable storage. Jobs record these and continue with other steps.
STEP_ERRORS = (PySparkException, Py4JJavaError, OSError, LookupError, ValueError)


class ChecksFailed(RuntimeError):
    """Raised when failed data quality checks block publishing."""


@dataclass(frozen=True)
class Step:
    """The result of a job step, with status ``passed``, ``failed`` or ``skipped``."""

    name: str
    status: str = "passed"
    failed_tests: int | None = None
    row_count: int | None = None
    detail: str | None = None

    @property
    def passed(self) -> bool:
        return self.status == "passed"


def run_checks(df: DataFrame, name: str, checks: Sequence[Check]) -> Step:
    """Run data quality checks and return a ``Step`` with the row count and any failures."""
    row_count, failure_counts = count_check_failures(df, checks).first()
    failed_checks = [
        f"{check.test}({check.column}): {count}"
        for check, count in zip(checks, failure_counts, strict=True)
        if count
    ]
    status = "failed" if failed_checks else "passed"
    return Step(
        name, status, len(failed_checks), row_count, ", ".join(failed_checks) or None
    )


def require_passed(*steps: Step) -> None:
    failed_steps = [f"{step.name} [{step.detail}]" for step in steps if not step.passed]
    if failed_steps:
        raise ChecksFailed("; ".join(failed_steps))


def log_steps(
    transaction: Transaction, job: str, run_time: datetime, steps: Iterable[Step]
) -> None:
    """Append steps to the warehouse's job log."""
    rows = [(run_time, job, *astuple(step)) for step in steps]
    schema = f"run_time timestamp_ntz, job string, {STEP_SCHEMA}"
    transaction.append(
        JOB_LOG, create_small_dataframe(transaction.spark, rows, schema).coalesce(1)
    )


def format_error(error: Exception) -> str:
    """Return the first line of the error message, without Spark's stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]


def log_job_totals(job: str, results: DataFrame, is_success: Column) -> None:
    """Log a job's success and failure counts."""
    success_count, failure_count = results.agg(
        count_if(is_success), count_if(~is_success)
    ).first()
    logger.info("%s: %d succeeded, %d failed", job, success_count, failure_count)

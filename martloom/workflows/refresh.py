"""Daily refresh pipeline from raw tables to published marts.

Each stage commits its output to staging tables keyed by run time. A retry with the same run time
skips stages whose staging tables already exist. Once all data quality checks pass, the staging
tables are published in a single commit.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from martloom.functions.numbers import MONEY_TYPE, total
from martloom.models import commerce, weather
from martloom.models.suites import SUITES
from martloom.operators.nested import union_all
from martloom.operators.quality import all_not_null
from martloom.session import run_concurrently
from martloom.sources.warehouse import Snapshot, Transaction, Warehouse
from martloom.workflows.outcomes import (
    STEP_ERRORS,
    Step,
    format_error,
    log_steps,
    require_passed,
    run_checks,
)

JOB = "daily_refresh"
STAGING_PREFIX = "refresh-"
PUBLISHED_TABLES = (
    "orders_clean",
    "orders_rejected",
    "orders_summary",
    "customer_orders",
    "weather_daily",
)


class DailyRefresh:
    """A single run of the daily refresh. ``raw`` reads a raw table by name."""

    def __init__(
        self, warehouse: Warehouse, raw: Callable[[str], DataFrame], run_time: datetime
    ) -> None:
        self.warehouse = warehouse
        self.raw = raw
        self.run_time = run_time

    def run(self) -> Snapshot:
        """Build, test and publish the tables. Raises ``ChecksFailed`` without publishing if a check fails."""
        check_results = run_concurrently(
            self.warehouse.spark, self._refresh_orders, self._refresh_weather
        )
        all_passed = all(step.passed for step in check_results)
        with self.warehouse.transaction() as transaction:
            if all_passed:
                for table in PUBLISHED_TABLES:
                    transaction.rename(self._draft(table), table)
            # Drop failed or abandoned staging tables so the next attempt starts from the raw tables.
            for staging_table in [
                name for name in transaction.tables if name.startswith(STAGING_PREFIX)
            ]:
                transaction.drop(staging_table)
            publish_step = Step("publish", "passed" if all_passed else "skipped")
            log_steps(transaction, JOB, self.run_time, [*check_results, publish_step])
        require_passed(*check_results)
        return transaction

    def _refresh_orders(self) -> Step:
        self._stage("orders_clean", self._screen_orders)
        clean_df = self._clean_orders(self.warehouse.snapshot())
        check_result, _ = run_concurrently(
            self.warehouse.spark,
            lambda: run_checks(clean_df, "test orders", SUITES["stg_orders"]),
            lambda: self._stage("customer_orders", self._build_customer_marts),
        )
        return check_result

    def _refresh_weather(self) -> Step:
        self._stage("weather_daily", self._build_weather_mart)
        # The weather mart has all of the staged columns, so both suites can run on it.
        checks = tuple(
            dict.fromkeys(SUITES["stg_weather_forecast"] + SUITES["weather_daily"])
        )
        return run_checks(
            self.warehouse.read(self._draft("weather_daily")), "test weather", checks
        )

    def _draft(self, table: str) -> str:
        return f"{STAGING_PREFIX}{self.run_time:%Y%m%dT%H%M%S}-{table}"

    def _stage(self, table: str, write_tables: Callable[[Transaction], None]) -> None:
        """Run the stage that produces ``table``, unless a previous attempt already completed it."""
        try:
            with self.warehouse.transaction() as transaction:
                if self._draft(table) not in transaction:
                    write_tables(transaction)
                    log_steps(transaction, JOB, self.run_time, [Step(f"build {table}")])
        except STEP_ERRORS as error:
            failed_step = Step(f"build {table}", "failed", detail=format_error(error))
            with self.warehouse.transaction() as transaction:
                log_steps(transaction, JOB, self.run_time, [failed_step])
            raise

    def _screen_orders(self, transaction: Transaction) -> None:
        orders_df = self.raw("raw_orders")
        clean_table = self._draft("orders_clean")
        rejected_table = self._draft("orders_rejected")
        transaction.route(
            commerce.validate_orders(orders_df),
            when(col("reason").isNull(), clean_table).otherwise(rejected_table),
            {
                clean_table: orders_df.columns,
                rejected_table: [*orders_df.columns, "reason"],
            },
        )

    def _build_customer_marts(self, transaction: Transaction) -> None:
        orders_df = self._clean_orders(transaction)
        summary_df = transaction.replace(
            self._draft("orders_summary"),
            commerce.orders_summary(orders_df, self.run_time, ids_are_unique=True),
        )
        customers_df = commerce.stage_customers(
            self.raw("raw_customers"), self.run_time
        )
        mart_df = commerce.customer_orders(customers_df, summary_df, self.run_time)
        transaction.replace(self._draft("customer_orders"), mart_df)

    def _build_weather_mart(self, transaction: Transaction) -> None:
        readings_df = weather.daily_readings(self.raw("forecast_envelopes"))
        complete_df = readings_df.filter(all_not_null(list(weather.DAILY_MEASURES)))
        mart_df = weather.build_weather_mart(complete_df, self.run_time)
        transaction.replace(self._draft("weather_daily"), mart_df)

    def _clean_orders(self, snapshot: Snapshot) -> DataFrame:
        return commerce.stage_orders(
            snapshot.read(self._draft("orders_clean")), self.run_time
        )


def describe_published_tables(snapshot: Snapshot) -> DataFrame:
    """Return the row count and completed-order revenue of each table published by the refresh."""
    revenue_by_table = {
        "orders_clean": commerce.completed_revenue(),
        "orders_rejected": commerce.completed_revenue(),
        "orders_summary": total("total_revenue"),
        "customer_orders": total("total_revenue"),
        "weather_daily": lit(None).cast(MONEY_TYPE),
    }
    return union_all(
        snapshot.read(table).agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            revenue.alias("revenue"),
        )
        for table, revenue in revenue_by_table.items()
    )

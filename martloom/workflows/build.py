"""Build and test warehouse models in dependency order."""

from __future__ import annotations

from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martloom.models import commerce, weather
from martloom.models.suites import SUITES
from martloom.session import create_small_dataframe, map_concurrently
from martloom.sources.warehouse import Warehouse, register_view
from martloom.workflows.outcomes import (
    STEP_ERRORS,
    STEP_SCHEMA,
    ChecksFailed,
    Step,
    format_error,
    log_steps,
    require_passed,
    run_checks,
)

COMMANDS = ("build", "run", "test")


@dataclass(frozen=True)
class Model:
    """A model definition. ``define`` takes the raw tables or models in ``inputs``, then the run time."""

    inputs: tuple[str, ...]
    define: Callable[..., DataFrame]
    stored: bool = False


def _stage_latest_forecasts(envelopes: DataFrame, run_time: datetime) -> DataFrame:
    """Stage only the latest envelope per endpoint, since the build models the current forecast."""
    latest_df = weather.get_latest_daily_forecasts(envelopes, per=["endpoint"])
    return weather.stage_forecast(weather.daily_readings(latest_df), run_time)


MODELS = {
    "stg_orders": Model(("raw_orders",), commerce.stage_orders),
    "stg_customers": Model(("raw_customers",), commerce.stage_customers),
    "stg_products": Model(("raw_products",), commerce.stage_products),
    "stg_weather_forecast": Model(("forecast_envelopes",), _stage_latest_forecasts),
    "orders_summary": Model(("stg_orders",), commerce.orders_summary, stored=True),
    "customer_orders": Model(
        ("stg_customers", "orders_summary"), commerce.customer_orders, stored=True
    ),
    "weather_daily": Model(
        ("stg_weather_forecast",), weather.weather_daily, stored=True
    ),
}


def build_models(
    warehouse: Warehouse,
    raw: Callable[[str], DataFrame],
    run_time: datetime,
    command: str = "build",
    select: Collection[str] | None = None,
) -> list[Step]:
    """Run ``command`` on the selected models (all by default), then log and return the results.

    ``raw`` reads a raw table by name. Staging models are registered as views and marts are
    materialized as tables. ``run`` only builds, and ``test`` only tests existing data. ``build`` does
    both: a mart that fails its tests is not published, and a model with a failed or skipped dependency
    is skipped and keeps its previous table. Failures do not affect independent models.
    """
    unknown_models = set(select or ()) - MODELS.keys()
    if unknown_models or command not in COMMANDS:
        raise ValueError(
            f"Unknown models or command: {sorted(unknown_models) or command}"
        )

    def build_dataframe(name: str) -> DataFrame:
        return MODELS[name].define(*map(resolve_table, MODELS[name].inputs), run_time)

    def resolve_table(name: str) -> DataFrame:
        if name not in MODELS:
            return raw(name)
        return warehouse.read(name) if MODELS[name].stored else build_dataframe(name)

    def execute_model(name: str) -> Step:
        checks = () if command == "run" else SUITES.get(name, ())
        if command == "test":
            return run_checks(resolve_table(name), name, checks)
        if not MODELS[name].stored:
            return run_checks(register_view(build_dataframe(name), name), name, checks)
        with suppress(ChecksFailed), warehouse.transaction() as transaction:
            step = run_checks(
                transaction.replace(name, build_dataframe(name)), name, checks
            )
            require_passed(step)
        return step

    def try_execute_model(name: str) -> Step:
        unmet_deps = [
            dep
            for dep in MODELS[name].inputs
            if dep in results and not results[dep].passed
        ]
        if unmet_deps and command != "test":
            return Step(name, "skipped", detail=f"Needs {', '.join(unmet_deps)}")
        try:
            return execute_model(name)
        except STEP_ERRORS as error:
            return Step(name, "failed", detail=format_error(error))

    results: dict[str, Step] = {}
    pending = [name for name in MODELS if not select or name in select]
    while pending:
        ready = [
            name for name in pending if set(MODELS[name].inputs).isdisjoint(pending)
        ]
        results.update(
            zip(
                ready,
                map_concurrently(warehouse.spark, try_execute_model, ready),
                strict=True,
            )
        )
        pending = [name for name in pending if name not in results]

    with warehouse.transaction() as transaction:
        log_steps(transaction, command, run_time, results.values())
    return list(results.values())


def steps_to_dataframe(spark: SparkSession, steps: list[Step]) -> DataFrame:
    """Convert the results of ``build_models`` to a DataFrame."""
    return create_small_dataframe(
        spark, map(astuple, steps), STEP_SCHEMA
    ).withColumnRenamed("step", "model")

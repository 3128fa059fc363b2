"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from martloom.plans import (
    apis,
    customers,
    deliveries,
    learning,
    marts,
    quality,
    runs,
    sales,
    staging,
    storage,
    streams,
    transit,
    weather,
)

_INGESTION_MODULES = (apis, deliveries, storage)
_MODELLING_MODULES = (staging, marts, runs, streams, quality)
_REPORTING_MODULES = (customers, sales, weather, transit, learning)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (*_INGESTION_MODULES, *_MODELLING_MODULES, *_REPORTING_MODULES)
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}

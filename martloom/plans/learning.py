"""Plans that train models on sales, departure delays and customers."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martloom.functions.temporal import timestamp_ntz_literal
from martloom.learning import delays
from martloom.learning.clusters import CustomerClusters
from martloom.learning.demand import fit_weather_effects
from martloom.models.transit import DEPARTURE_KEY
from martloom.plans.lineage import Lineage
from martloom.reports.customers import active_customer_value
from martloom.session import materialize
from martloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def fit_weather_sales_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of temperature, precipitation and weekends on daily orders in each city."""
    return fit_weather_effects(Lineage(spark, data_dir).weather_days())


def predict_departure_delay(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    cutoff: datetime = datetime(2026, 3, 19),
) -> DataFrame:
    """Train a delay model on departures before ``cutoff``, and predict delays from ``cutoff`` onwards.

    The model, its predictions, and the model and baseline error metrics are written in one transaction.
    """
    with_weather = Lineage(spark, data_dir).departures_with_weather()
    departures = materialize(
        with_weather.select(*DEPARTURE_KEY, "delay_minutes", *delays.INPUT_COLUMNS)
    )
    is_training = col("scheduled") < timestamp_ntz_literal(cutoff)
    output_columns = [*DEPARTURE_KEY, "delay_minutes", "predicted_minutes"]
    with Warehouse(spark, warehouse_root).transaction() as transaction:
        model = delays.DelayModel.fit(departures.filter(is_training), transaction)
        predictions = model.predict(departures.filter(~is_training)).select(
            *output_columns, "baseline_minutes"
        )
        saved_predictions = transaction.replace("delay_predictions", predictions)
        metrics = transaction.replace(
            "delay_model_errors", delays.evaluate_predictions(saved_predictions)
        )
    logger.info("delay model: %s", metrics.first().asDict())
    return saved_predictions.select(*output_columns)


def cluster_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    groups: int = 4,
) -> DataFrame:
    """Cluster active customers by order count and revenue, and save the centroids for later scoring."""
    active_customers = active_customer_value(Lineage(spark, data_dir).customer_orders())
    customers = materialize(active_customers.drop("customer_segment"))
    model = CustomerClusters.fit(customers, groups)
    Warehouse(spark, warehouse_root).replace(
        "customer_cluster_model", model.as_table(spark)
    )
    return model.assign(customers)

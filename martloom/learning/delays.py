"""Departure delay prediction from features known at planning time.

The baseline is the mean delay per transport mode and rush-hour flag. The model multiplies it by
one factor each for the day's precipitation, the line and the site. Factors are stored as table
rows rather than a vector, so the model scales with the network.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, struct, when

from martloom.functions import bands
from martloom.functions.numbers import safe_divide, zero_fill
from martloom.operators.joins import lookup_join
from martloom.session import materialize
from martloom.sources.warehouse import Snapshot, Transaction

# Features that get a factor, in fitting order. The prior weight is the number of departures at which a
# feature value's own estimate gets half the weight; with fewer, its factor shrinks further towards 1.
FEATURE_PRIOR_WEIGHTS = {"weather": 1_000, "line_id": 500, "site_id": 2_000}

# Delays come in bursts, so factors fitted on a short history overfit to single disruptions. A training set
# of this many departures halves the weight of every estimate; a larger one gets less shrinkage.
HISTORY_PRIOR_WEIGHT = 3_000

MODEL_TABLE = "delay_model"

# Columns of a weather-enriched departure that are used for prediction.
INPUT_COLUMNS = (
    "transport_mode",
    "time_of_day",
    "line_id",
    "site_id",
    "precipitation_mm",
)


@dataclass(frozen=True)
class DelayModel:
    """Multiplicative delay model: the overall mean, a ``baseline`` per service and a ``factor`` table per feature."""

    overall_mean: float
    baselines: DataFrame
    factors: dict[str, DataFrame]

    @classmethod
    def fit(cls, departures: DataFrame, transaction: Transaction) -> DelayModel:
        """Train on weather-enriched departures and write the model tables in ``transaction``.

        The departures are scanned once and aggregated by feature combination.
        """
        count = col("departures")
        minutes = col("minutes")
        aggregated = materialize(
            _with_features(departures.filter(col("delay_minutes").isNotNull()))
            .groupBy("service", *FEATURE_PRIOR_WEIGHTS)
            .agg(
                F.count("*").alias("departures"),
                F.sum("delay_minutes").alias("minutes"),
            )
        )
        mean = safe_divide(F.sum(minutes), F.sum(count))
        training_count, overall_mean = aggregated.agg(
            zero_fill(F.sum(count)), zero_fill(mean)
        ).first()
        transaction.marks[f"{MODEL_TABLE}.overall_mean"] = overall_mean
        baselines = aggregated.groupBy("service").agg(mean.alias("baseline"))
        model = cls(
            overall_mean, transaction.replace(f"{MODEL_TABLE}_service", baselines), {}
        )

        history_weight = training_count / (training_count + HISTORY_PRIOR_WEIGHT)
        for feature, prior_weight in FEATURE_PRIOR_WEIGHTS.items():
            prediction = col("predicted_minutes")
            least_squares_factor = safe_divide(
                F.sum(minutes * prediction), F.sum(count * prediction * prediction)
            )
            weight = F.sum(count) / (F.sum(count) + prior_weight) * history_weight
            factor = (1 + zero_fill(least_squares_factor - 1) * weight).alias("factor")
            factors = model._apply(aggregated).groupBy(feature).agg(factor)
            model.factors[feature] = transaction.replace(
                f"{MODEL_TABLE}_{feature}", factors
            )
        return model

    @classmethod
    def load(cls, snapshot: Snapshot) -> DelayModel:
        """Load the model saved by ``fit``."""
        tables = {
            feature: f"{MODEL_TABLE}_{feature}" for feature in FEATURE_PRIOR_WEIGHTS
        }
        return cls(
            snapshot.marks[f"{MODEL_TABLE}.overall_mean"],
            snapshot.read(f"{MODEL_TABLE}_service"),
            {feature: snapshot.read(table) for feature, table in tables.items()},
        )

    def predict(self, departures: DataFrame) -> DataFrame:
        """Add ``baseline_minutes`` and ``predicted_minutes`` to weather-enriched departures. Neither is ever
        null: unseen services fall back to the overall mean, and unseen feature values to a factor of 1.
        """
        return self._apply(_with_features(departures)).drop("service", "weather")

    def _apply(self, df: DataFrame) -> DataFrame:
        baseline = coalesce("baseline", lit(self.overall_mean))
        df = lookup_join(df, self.baselines, ["service"]).withColumns(
            {"baseline_minutes": baseline, "predicted_minutes": baseline}
        )
        for feature, factors in self.factors.items():
            scaled = col("predicted_minutes") * coalesce("factor", lit(1.0))
            df = (
                lookup_join(df, factors, [feature])
                .withColumn("predicted_minutes", scaled)
                .drop("factor")
            )
        return df.drop("baseline")


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the model and baseline mean squared error over departures with a known delay."""

    def mean_squared_error(prediction_col: str) -> Column:
        return avg(F.pow(col(prediction_col) - col("delay_minutes"), 2))

    return predictions.agg(
        F.count("delay_minutes").alias("departures"),
        mean_squared_error("predicted_minutes").alias("model_mse"),
        mean_squared_error("baseline_minutes").alias("baseline_mse"),
    )


def _with_features(departures: DataFrame) -> DataFrame:
    is_rush_hour = col("time_of_day").endswith("_rush").alias("rush")
    precipitation = col("precipitation_mm")
    return departures.withColumns(
        {
            # A struct makes the join key null-safe, so a service with a null mode still matches its baseline.
            "service": struct("transport_mode", is_rush_hour),
            "weather": when(
                precipitation.isNotNull(), bands.precipitation_category(precipitation)
            ),
        }
    )

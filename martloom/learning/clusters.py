"""K-means customer segmentation on order counts and revenue.

A single k-means run can converge to a poor local optimum, and restarts over all customers are
expensive. Spark therefore first aggregates the customers into a fixed-size grid. The best of many
initializations on that grid is then refined on the full data, with one aggregation per iteration.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from martloom.session import create_small_dataframe

GRID_CELLS_PER_AXIS = 96
NUM_INITIALIZATIONS = 24
MAX_STEPS = 100
MODEL_SCHEMA = (
    "cluster_id bigint, orders_centre double, revenue_centre double,"
    " orders_scale double, revenue_scale double"
)

# Refinement has converged when an iteration reassigns at most this fraction of the customers.
CONVERGENCE_TOLERANCE = 0.002


@dataclass(frozen=True)
class CustomerClusters:
    """K-means model: scale factors for the two log features, and centroids ordered by cluster id."""

    scales: tuple[float, float]
    centres: list[tuple[float, float]]

    @classmethod
    def fit(
        cls, customers: DataFrame, num_clusters: int = 4, seed: int = 0
    ) -> CustomerClusters:
        """Fit ``num_clusters`` non-empty clusters (at most one per distinct point), numbered by
        ascending mean revenue. ``customers`` is scanned several times, so it should be materialized.
        """
        log_features = _log_features()
        count, *stats = customers.agg(
            F.count("*"),
            *[
                agg_fn(feature)
                for agg_fn in (F.min, F.max, stddev_pop)
                for feature in log_features
            ],
        ).first()
        if count == 0:
            return cls((0.0, 0.0), [])
        mins, maxs, stddevs = np.array(stats).reshape(3, 2)
        has_variance = maxs > mins
        scales = tuple(
            np.divide(1, stddevs, out=np.zeros(2), where=has_variance).tolist()
        )
        grid_scales = np.divide(
            GRID_CELLS_PER_AXIS, maxs - mins, out=np.zeros(2), where=has_variance
        )
        cell_keys = [
            floor((feature - min_value) * grid_scale)
            for feature, min_value, grid_scale in zip(
                log_features, mins.tolist(), grid_scales.tolist(), strict=True
            )
        ]
        grid = sorted(
            customers.groupBy(*cell_keys).agg(*_cluster_aggregates(scales)).collect()
        )
        centroids = _find_initial_centroids(
            np.array([(row.x, row.y) for row in grid]),
            np.array([row.customers for row in grid], dtype=float),
            num_clusters,
            np.random.default_rng(seed),
        )
        return cls(
            scales, [tuple(centroid) for centroid in centroids.tolist()]
        )._refined(customers, num_clusters)

    @classmethod
    def from_table(cls, model_df: DataFrame) -> CustomerClusters:
        """Load a model from the DataFrame produced by ``as_table``."""
        rows = sorted(model_df.collect())
        scales = (rows[0].orders_scale, rows[0].revenue_scale) if rows else (0.0, 0.0)
        return cls(scales, [(row.orders_centre, row.revenue_centre) for row in rows])

    def as_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (cluster_id, *centroid, *self.scales)
            for cluster_id, centroid in enumerate(self.centres)
        ]
        return create_small_dataframe(spark, rows, MODEL_SCHEMA)

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of the nearest centroid."""
        nearest = self._nearest() if self.centres else lit(None)
        return customers.withColumn("cluster_id", nearest.cast("bigint"))

    def _distances(self) -> Column:
        x, y = _scaled_features(self.scales)
        return array(
            *[(x - cx) * (x - cx) + (y - cy) * (y - cy) for cx, cy in self.centres]
        )

    def _nearest(self) -> Column:
        return array_position(self._distances(), array_min(self._distances())) - 1

    def _refined(self, customers: DataFrame, num_clusters: int) -> CustomerClusters:
        """Run Lloyd's algorithm, seeding any missing cluster at the point farthest from its centroid."""
        previous_model, model = None, self
        for _ in range(MAX_STEPS):
            is_reassigned = (
                model._nearest() != previous_model._nearest()
                if previous_model
                else lit(True)
            )
            distance_and_point = struct(
                array_min(model._distances()), *_scaled_features(self.scales)
            )
            cluster_stats: list[Row] = sorted(
                customers.groupBy(model._nearest().alias("cluster"))
                .agg(
                    *_cluster_aggregates(self.scales),
                    avg(col("total_revenue").cast("double")).alias("revenue"),
                    count_if(is_reassigned).alias("moved"),
                    _has_multiple_points().alias("divisible"),
                )
                .collect()
            )
            centroids = [(row.x, row.y) for row in cluster_stats]
            converged = sum(
                row.moved for row in cluster_stats
            ) <= CONVERGENCE_TOLERANCE * sum(row.customers for row in cluster_stats)
            if len(cluster_stats) < num_clusters and any(
                row.divisible for row in cluster_stats
            ):
                centroids.append(
                    tuple(customers.agg(F.max(distance_and_point)).first()[0][1:])
                )
            elif converged:
                break
            previous_model, model = model, CustomerClusters(self.scales, centroids)
        else:
            raise RuntimeError(f"The groups have not settled after {MAX_STEPS} steps")
        by_revenue = sorted(cluster_stats, key=lambda row: row.revenue)
        return CustomerClusters(
            self.scales, [model.centres[row.cluster] for row in by_revenue]
        )


def _log_features() -> list[Column]:
    revenue = greatest(col("total_revenue").cast("double"), lit(0.0))
    return [log1p("total_orders"), log1p(revenue)]


def _scaled_features(scales: tuple[float, float]) -> list[Column]:
    return [
        feature * scale for feature, scale in zip(_log_features(), scales, strict=True)
    ]


def _cluster_aggregates(scales: tuple[float, float]) -> list[Column]:
    x, y = _scaled_features(scales)
    return [F.count("*").alias("customers"), avg(x).alias("x"), avg(y).alias("y")]


def _has_multiple_points() -> Column:
    orders, revenue = _log_features()
    return (F.min(orders) < F.max(orders)) | (F.min(revenue) < F.max(revenue))


def _find_initial_centroids(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the lowest-inertia centroids from ``NUM_INITIALIZATIONS`` weighted k-means++ runs on the grid."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (points[:, :1] - centroids[:, 0]) ** 2 + (
            points[:, 1:] - centroids[:, 1]
        ) ** 2

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, 2))
        seed_weights = weights
        while len(centroids) < num_clusters and seed_weights.sum() > 0:
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=seed_weights / seed_weights.sum())
                    ],
                ]
            )
            seed_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(MAX_STEPS):
            labels = squared_distances(centroids).argmin(axis=1)
            sizes = np.bincount(labels, weights)
            sums = np.column_stack(
                [np.bincount(labels, weights * feature) for feature in points.T]
            )
            centroids, previous_centroids = (
                sums[sizes > 0] / sizes[sizes > 0, None],
                centroids,
            )
            if np.array_equal(centroids, previous_centroids):
                break
        return centroids

    candidates = (run_kmeans() for _ in range(NUM_INITIALIZATIONS))
    return min(
        candidates,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )

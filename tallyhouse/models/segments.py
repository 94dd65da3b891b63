"""Buyer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tallyhouse.dataset import Dataset
from tallyhouse.plans.customers import build_buyer_profiles
from tallyhouse.session import run_concurrently, resolve_output_dir
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.parquet import stage
from tallyhouse.warehouse.schema import FCT_ORDER

MEASURES = ("recency_days", "paid_orders", "net_revenue_eur")
NUM_SEGMENTS = 4
NUM_RESTARTS = 4
_BUYERS_PER_TASK = 200_000
# Floating-point sums vary slightly with task order, so round to keep the model deterministic.
_ROUNDING_DIGITS = 9


@dataclass(frozen=True)
class SegmentationModel:
    """Feature scaling parameters and segment centroids, with segments numbered by ascending spend."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def point(self) -> list[Column]:
        """Return the log-transformed, standardised feature columns. A zero-variance feature maps to 0."""
        return [
            (_clipped_log1p(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(MEASURES, self.means, self.deviations)
        ]

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of each buyer's nearest centroid."""
        point = col("_point")
        distances = array(
            *(
                sum((point[i] - x) ** 2 for i, x in enumerate(centroid))
                for centroid in self.centres
            )
        )
        nearest = array_position(distances, array_min(distances)).cast("int") - 1
        return (
            profiles.withColumn("_point", array(*self.point()))
            .withColumn("segment", nearest)
            .drop("_point")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON for scoring new buyers."""
        HadoopFileSystem(spark, path).publish_text(path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentationModel:
        """Load a saved model."""
        return cls(**json.loads(HadoopFileSystem(spark, path).read_text(path)))


def fit_segmentation_model(
    profiles: DataFrame, seed: int = 0, n_segments: int = NUM_SEGMENTS
) -> SegmentationModel:
    """Fit k-means with several random restarts and return the lowest-cost model."""
    agg_exprs = (
        agg_fn(_clipped_log1p(name))
        for agg_fn in (avg, stddev_pop)
        for name in MEASURES
    )
    n_buyers, *moments = profiles.agg(count("*"), *agg_exprs).first()
    moments = [round(moment or 0.0, _ROUNDING_DIGITS) for moment in moments]
    scaler = SegmentationModel(
        moments[: len(MEASURES)], moments[len(MEASURES) :], [[0.0] * len(MEASURES)]
    )
    if not n_buyers:
        return scaler

    # Random initialisation depends on partitioning and row order, so derive both from the data alone.
    points = (
        profiles.groupBy(array(*scaler.point()).alias("point"))
        .count()
        .repartition(math.ceil(n_buyers / _BUYERS_PER_TASK), "point")
        .sortWithinPartitions("point")
        .select(array_to_vector("point").alias("features"), "count")
        .persist()
    )
    try:
        centroids = [row.features.toArray() for row in points.take(n_segments + 1)]
        if len(centroids) > n_segments:
            centroids = _fit_best_centroids(points, n_buyers, n_segments, seed)
    finally:
        points.unpersist()
    centroids_by_spend = sorted(
        (centroid.round(_ROUNDING_DIGITS).tolist() for centroid in centroids),
        key=lambda centroid: centroid[::-1],
    )
    return SegmentationModel(scaler.means, scaler.deviations, centroids_by_spend)


def customer_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Fit and save a four-segment model, then assign each buyer to a segment."""
    profiles = stage(build_buyer_profiles(Dataset(spark, data_dir).table(FCT_ORDER)))
    model = fit_segmentation_model(profiles, seed)
    model.save(spark, f"{resolve_output_dir(spark, out_dir)}/segmentation.json")
    return model.assign(profiles)


def _fit_best_centroids(
    points: DataFrame, n_buyers: int, n_segments: int, seed: int
) -> list[np.ndarray]:
    estimators = (
        KMeans(
            k=n_segments,
            seed=seed * NUM_RESTARTS + restart,
            weightCol="count",
            initSteps=3,
            maxIter=100,
            tol=2e-3,
        )
        for restart in range(NUM_RESTARTS)
    )
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    return min(
        models,
        key=lambda model: round(
            model.summary.trainingCost / n_buyers, _ROUNDING_DIGITS
        ),
    ).clusterCenters()


def _clipped_log1p(col_name: str) -> Column:
    return log1p(greatest(col(col_name).cast("double"), lit(0.0)))

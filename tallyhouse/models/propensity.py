"""Logistic regression propensity models for refunds and repeat purchases.

IDs divisible by five form the holdout set, which is scored and evaluated but never used for training.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from tallyhouse.dataset import Dataset
from tallyhouse.functions.dates import SECONDS_PER_DAY, seconds_between
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.clickstream import CART, CHECKOUT, is_event_type
from tallyhouse.session import run_concurrently, resolve_output_dir
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.parquet import stage, write_table
from tallyhouse.warehouse.mart import is_paid, is_refunded
from tallyhouse.warehouse.schema import DIM_CUSTOMER, FCT_EVENT, FCT_ORDER

HOLDOUT_MODULUS = 5
REPEAT_CUTOFF = datetime(2026, 6, 1, tzinfo=UTC)
REPEAT_HORIZON = timedelta(days=30)
# L2 penalty (prior precision): strong enough to avoid overfitting rare countries, and negligible on large datasets.
_REGULARIZATION_STRENGTH = 4.0
_COUNTRY_BUCKETS = 128
_ROUNDING_DIGITS = 9
_log = logging.getLogger(__name__)


def train(examples: DataFrame, feature_cols: Sequence[str]) -> PipelineModel:
    """Fit a model that predicts ``score`` from the numeric ``feature_cols`` and ``country``.

    Newton's method converges in a few passes. If there is only one class, its label is used as a constant score.
    """
    n_rows, positive_rate = examples.agg(count("*"), avg("label")).first()
    if positive_rate in (None, 0.0, 1.0):
        constant_score = 0.5 if positive_rate is None else positive_rate
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {constant_score}D AS score FROM __THIS__"
                )
            ]
        )
    encoders = [
        FeatureHasher(
            inputCols=["country"], outputCol="countries", numFeatures=_COUNTRY_BUCKETS
        ),
        VectorAssembler(inputCols=[*feature_cols, "countries"], outputCol="features"),
    ]
    regression = GeneralizedLinearRegression(
        family="binomial",
        predictionCol="score",
        regParam=_REGULARIZATION_STRENGTH
        / (n_rows * positive_rate * (1 - positive_rate)),
        tol=1e-7,
    )
    return PipelineModel(
        [*encoders, regression.fit(PipelineModel(encoders).transform(examples))]
    )


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Return the row count, ROC AUC and log loss. Undefined metrics are ``None``."""
    likelihood = when(col("label") == 1, col("score")).otherwise(1 - col("score"))
    n_rows, has_both_classes, log_loss = predictions.agg(
        count("*"),
        F.max("label") - F.min("label"),
        avg(-log(greatest(likelihood, lit(1e-15)))),
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(predictions)
        if has_both_classes
        else None
    )
    return {"rows": n_rows, "auc": auc, "log_loss": log_loss}


def train_and_score(
    labelled: DataFrame,
    id_col: str,
    features: Mapping[str, Column],
    out_dir: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Train, and write the ``model``, all ``scores`` and the held-out ``metrics.json``."""
    spark = labelled.sparkSession
    split = when(col(id_col) % HOLDOUT_MODULUS == 0, "test").otherwise("train")
    numeric_features = (
        coalesce(value.cast("double"), lit(0.0)).alias(name)
        for name, value in features.items()
    )
    examples = stage(
        labelled.select(
            id_col,
            *passthrough_cols,
            split.alias("split"),
            "label",
            "country",
            *numeric_features,
        )
    )
    model = train(examples.filter(col("split") == "train"), list(features))

    def score_and_evaluate() -> DataFrame:
        predictions = model.transform(examples).withColumn(
            "score", F.round("score", _ROUNDING_DIGITS)
        )
        scores = write_table(
            predictions.select(id_col, *passthrough_cols, "split", "label", "score"),
            f"{out_dir}/scores",
        )
        metrics = evaluate(scores.filter(col("split") == "test"))
        HadoopFileSystem(spark, out_dir).publish_text(
            f"{out_dir}/metrics.json", json.dumps(metrics)
        )
        _log.info("held-out quality: %s", metrics)
        return scores

    return run_concurrently(
        spark, score_and_evaluate, partial(model.save, f"{out_dir}/model")
    )[0]


def refund_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each order's refund probability from features available at order time."""
    dataset = Dataset(spark, data_dir)
    orders = dataset.table(FCT_ORDER).filter(
        col("status").isin("paid", "shipped", "refunded")
    )
    customers = dataset.table(DIM_CUSTOMER).select(
        "customer_id", "country", "signup_ts"
    )
    labelled = lookup(
        orders.dropna(subset=["created_at", "amount_eur"]), customers, ["customer_id"]
    )
    discount_rate = try_divide(
        col("discount_eur").cast("double"), col("amount_eur").cast("double")
    )
    tenure = _days_between("signup_ts", "created_at")
    features = {
        "amount": _clipped_log1p(F.abs("amount_eur")),
        # Scale by 2 so that regularization affects it like the other features.
        "discount": 2 * least(greatest(discount_rate, lit(0.0)), lit(1.0)),
        "first_week": tenure < 7,
        "first_fortnight": tenure < 14,
        "no_signup": tenure.isNull(),
    }
    labelled = labelled.withColumn("label", is_refunded().cast("int"))
    return train_and_score(
        labelled, "order_id", features, resolve_output_dir(spark, out_dir)
    )


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = REPEAT_CUTOFF,
) -> DataFrame:
    """Predict which buyers purchase again within 30 days of ``cutoff``, using their activity before it."""
    dataset = Dataset(spark, data_dir)
    cutoff_ts = lit(cutoff)
    order_age = _days_between("created_at", cutoff_ts)
    event_age = _days_between("event_ts", cutoff_ts)
    is_before_cutoff = col("created_at") < cutoff_ts
    order_stats = (
        dataset.table(FCT_ORDER)
        .filter(
            col("customer_id").isNotNull()
            & (col("created_at") < cutoff + REPEAT_HORIZON)
        )
        .groupBy("customer_id")
        .agg(
            count_if(is_before_cutoff & is_paid()).alias("past_orders"),
            F.max((~is_before_cutoff & is_paid()).cast("int")).alias("bought_again"),
            count_if(is_before_cutoff).alias("orders"),
            count_if(is_before_cutoff & (order_age <= 30)).alias("recent_orders"),
            F.min(when(is_before_cutoff, order_age)).alias("order_age"),
        )
        .filter(col("past_orders") > 0)
    )
    event_stats = (
        dataset.table(FCT_EVENT)
        .filter(col("event_ts") < cutoff_ts)
        .groupBy("customer_id")
        .agg(
            count("*").alias("events"),
            count_if(event_age <= 14).alias("recent_events"),
            count_if(
                (event_age <= 30) & (is_event_type(CART) | is_event_type(CHECKOUT))
            ).alias("recent_intents"),
            F.min(event_age).alias("event_age"),
        )
    )
    labelled = (
        order_stats.join(event_stats, "customer_id", "left")
        .join(
            dataset.table(DIM_CUSTOMER).select("customer_id", "country", "signup_ts"),
            "customer_id",
            "left",
        )
        .withColumn("label", coalesce("bought_again", lit(0)))
    )
    activity_cols = (
        "past_orders",
        "orders",
        "recent_orders",
        "order_age",
        "events",
        "recent_events",
        "recent_intents",
    )
    features = {f"log_{name}": _clipped_log1p(col(name)) for name in activity_cols}
    features["log_silence"] = _clipped_log1p(least("event_age", "order_age"))
    features["log_tenure"] = _clipped_log1p(_days_between("signup_ts", cutoff_ts))
    features["no_signup"] = isnull("signup_ts")
    return train_and_score(
        labelled,
        "customer_id",
        features,
        resolve_output_dir(spark, out_dir),
        ["past_orders"],
    )


def _days_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end) / SECONDS_PER_DAY


def _clipped_log1p(value: Column) -> Column:
    return log1p(greatest(value.cast("double"), lit(0.0)))

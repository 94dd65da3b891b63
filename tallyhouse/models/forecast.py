"""A two-week forecast of paid orders per country, as a baseline for volume checks.

Daily counts per country are too noisy to estimate a trend, so the forecast is top-down: trend and
weekly seasonality are fitted to the overall total, which is allocated by each country's recent share.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    get,
    lit,
    posexplode,
    when,
)

from tallyhouse.dataset import Dataset
from tallyhouse.functions.dates import utc_day
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.sales import WEEK_DAYS, with_country
from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.parquet import stage, write_table
from tallyhouse.warehouse.mart import is_paid
from tallyhouse.warehouse.schema import DIM_CUSTOMER, FCT_ORDER

HORIZON_DAYS = 14
# The full history is used, with weights that decay exponentially at these half-lives.
TREND_HALF_LIFE_DAYS = 28
SHARE_HALF_LIFE_DAYS = 21
_log = logging.getLogger(__name__)


def forecast_daily_totals(history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast daily counts with a recency-weighted Poisson regression on time and weekday.

    Residuals are clipped to limit the influence of outliers such as a sale or an outage. A weak
    prior shrinks trend and seasonality towards zero to keep short or sparse series from diverging.
    """
    days = np.arange(-len(history), horizon)
    design = np.column_stack(
        [np.ones(len(days)), days / WEEK_DAYS, np.eye(WEEK_DAYS)[days % WEEK_DAYS]]
    )
    x_train = design[: len(history)]
    prior_precision = np.diag([1e-6, 200.0] + [10.0] * WEEK_DAYS)
    recency_weights = 2.0 ** (days[: len(history)] / TREND_HALF_LIFE_DAYS)
    coefs = np.zeros(design.shape[1])
    coefs[0] = np.log(np.average(history, weights=recency_weights) + 1e-9)
    max_log_rate = np.log(history.max() + 1) + 10
    for _ in range(100):
        expected = np.exp(np.minimum(x_train @ coefs, max_log_rate))
        max_residual = 0.2 * expected + 2 * np.sqrt(expected)
        gradient = (
            x_train.T
            @ (
                recency_weights
                * np.clip(history - expected, -max_residual, max_residual)
            )
            - prior_precision @ coefs
        )
        coefs += np.linalg.solve(
            x_train.T @ (x_train * (recency_weights * expected)[:, None])
            + prior_precision,
            gradient,
        )
    return np.exp(design[len(history) :] @ coefs)


def forecast_orders(daily_orders: DataFrame) -> DataFrame:
    """Forecast the last two weeks of ``country, dt, paid_orders`` from the preceding history.

    ``repeated_week`` is the seasonal naive baseline: the last training week, repeated over the horizon.
    """
    horizon_start = date_sub(daily_orders.agg(F.max("dt")).scalar(), HORIZON_DAYS - 1)
    counts = daily_orders.withColumns(
        {"first_day": horizon_start, "step": datediff("dt", horizon_start)}
    )
    day_offset = col("step")
    paid_orders = col("paid_orders")
    train_df = counts.filter(day_offset < 0)

    # Only one row per calendar day is collected to the driver.
    totals = dict(train_df.groupBy(day_offset).agg(F.sum(paid_orders)).collect())
    history = np.array(
        [totals.get(day, 0) for day in range(min(totals, default=-1), 0)], float
    )
    forecast_totals = forecast_daily_totals(history, HORIZON_DAYS)

    weighted_orders = paid_orders * F.pow(2.0, day_offset / SHARE_HALF_LIFE_DAYS)
    weighted_total = sum(
        n * 2 ** (day / SHARE_HALF_LIFE_DAYS) for day, n in totals.items()
    )
    last_week = array(
        *(
            F.sum(when(day_offset == day, paid_orders).otherwise(0))
            for day in range(-WEEK_DAYS, 0)
        )
    )
    country_forecasts = (
        train_df.groupBy("country", "first_day")
        .agg(
            (F.sum(weighted_orders) / (weighted_total or 1.0)).alias("share"),
            last_week.alias("last_week"),
        )
        .select("*", posexplode(lit(forecast_totals.tolist())).alias("step", "total"))
        .select(
            "country",
            date_add("first_day", day_offset).alias("dt"),
            F.round(col("share") * col("total"), 6).alias("forecast"),
            get("last_week", day_offset % WEEK_DAYS).alias("repeated_week"),
        )
    )
    return lookup(
        country_forecasts, daily_orders, ["country", "dt"], match_nulls=True
    ).fillna(0, ["paid_orders"])


def daily_orders_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast the latest two weeks per country, and write the absolute errors of the model and the naive baseline."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    paid_orders = dataset.table(FCT_ORDER).filter(
        is_paid() & col("created_at").isNotNull()
    )
    by_country_day = with_country(paid_orders, dataset.table(DIM_CUSTOMER)).groupBy(
        "country", utc_day("created_at").alias("dt")
    )
    forecast = write_table(
        forecast_orders(stage(by_country_day.agg(count("*").alias("paid_orders")))),
        f"{output_dir}/forecast",
    )
    errors = (
        F.sum(F.abs(col(name) - col("paid_orders"))).alias(name)
        for name in ("forecast", "repeated_week")
    )
    _log.info(
        "summed absolute errors: %s",
        write_table(forecast.agg(*errors), f"{output_dir}/errors").first().asDict(),
    )
    return forecast.select("country", "dt", "paid_orders", "forecast")

"""Compare models with brute-force implementations, or with simple baselines on held-out data."""

import json
import random
import shutil
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import groupby

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, greatest, lit, when

from tallyhouse.dataset import Dataset
from tallyhouse.models.attribution import (
    count_transitions,
    markov_attribution,
    removal_effects,
)
from tallyhouse.models.forecast import (
    daily_orders_forecast,
    forecast_orders,
    forecast_daily_totals,
)
from tallyhouse.models.propensity import refund_risk, repeat_purchase_model, train
from tallyhouse.models.segments import (
    SegmentationModel,
    customer_segments,
    fit_segmentation_model,
)
from tallyhouse.warehouse.schema import FCT_EVENT, FCT_ORDER
from tests.shop import write_shop
from tests.support import assert_same_rows, query_rows, rows_of, parse_utc

PROFILE_SCHEMA = "customer_id long, recency_days int, paid_orders long, net_revenue_eur decimal(20,2)"


def brute_force_attribution(data_dir, sources=None):
    """Compute removal effects by solving the full Markov chain again for each removed source."""
    events = query_rows(
        data_dir,
        """SELECT customer_id, source, event_type FROM fct_event
           WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL AND source != '' ORDER BY 1, event_ts, event_id""",
    )
    event_counts = Counter(source for _, source, _ in events)
    start, converted, lost = range(3)
    states = {source: index for index, source in enumerate(event_counts, start=3)}
    transition_counts = np.zeros((len(states) + 3,) * 2)
    for _, path in groupby(events, key=lambda event: event[0]):
        state = start
        for _, source, event_type in path:
            transition_counts[state, states[source]] += 1
            state = states[source]
            if event_type == "purchase":
                transition_counts[state, converted] += 1
                state = start
        transition_counts[state, lost] += state != start
    transition_matrix = transition_counts / np.maximum(
        transition_counts.sum(axis=1, keepdims=True), 1
    )

    def solve_conversion_probability(removed_state):
        matrix = transition_matrix.copy()
        matrix[:, removed_state] = 0
        return np.linalg.solve(
            np.eye(len(matrix)) - matrix, np.eye(len(matrix))[converted]
        )[start]

    baseline = solve_conversion_probability(lost)
    effects = {
        source: float(1 - solve_conversion_probability(states[source]) / baseline)
        for source in sources or states
    }
    return [
        (source, event_counts[source], effect, effect / sum(effects.values()))
        for source, effect in effects.items()
    ]


def auc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores, float)
    differences = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return (np.sign(differences).mean() + 1) / 2


def log_loss(labels, scores):
    return -np.log(np.where(np.array(labels) == 1, scores, 1 - np.array(scores))).mean()


def assert_beats_baselines(predictions, baseline_scores, out_dir):
    """Check that (key, split, label, score) predictions beat the baselines, and verify the saved metrics and model."""
    keys, labels, scores = zip(
        *(
            (key, label, score)
            for key, split, label, score in predictions
            if split == "test"
        )
    )
    train_positive_rate = np.mean(
        [label for _, split, label, _ in predictions if split == "train"]
    )
    assert all(key % 5 == 0 for key in keys)
    assert auc(labels, scores) > auc(labels, [baseline_scores[key] for key in keys])
    assert log_loss(labels, scores) < log_loss(
        labels, np.full(len(labels), train_positive_rate)
    )
    metrics = json.loads((out_dir / "metrics.json").read_text())
    assert metrics["auc"] == pytest.approx(auc(labels, scores), abs=1e-3)
    assert metrics["log_loss"] == pytest.approx(log_loss(labels, scores))
    assert PipelineModel.load(str(out_dir / "model")).stages


def copy_with_modified_orders(spark, data_dir, target_dir, transform):
    """Copy a data directory, applying ``transform`` to its orders, and return the new path."""
    shutil.copytree(data_dir, target_dir, ignore=shutil.ignore_patterns("fct_order*"))
    transform(Dataset(spark, data_dir).table(FCT_ORDER)).write.parquet(
        str(target_dir / "fct_order.parquet")
    )
    return str(target_dir)


def test_attribution_matches_brute_force(spark, awkward_shop):
    assert_same_rows(
        rows_of(markov_attribution(spark, awkward_shop)),
        brute_force_attribution(awkward_shop),
    )


def test_attribution_is_exact_with_many_sources_and_slowly_converging_cycle(
    spark, tmp_path
):
    rng = random.Random(2)
    sources = ["web"] * 200 + ["app"] * 90 + [f"link {n}" for n in range(2000)]
    event_types = ["purchase", "view_product", "add_to_cart", None]
    event_ts = parse_utc("2026-06-01")
    clicks = (
        (event_ts, rng.choice(event_types), None, rng.choice(sources), None)
        for _ in range(9000)
    )
    events = [(f"e{n}", n % 900, *click) for n, click in enumerate(clicks)]
    events += [
        (f"r{n:04d}", -1, event_ts, None, None, f"robot {n % 2}", None)
        for n in range(3000)
    ]
    events += [("s", -1, event_ts, "purchase", None, "web", None)]
    data_dir = write_shop(tmp_path / "shop", fct_event=events)
    transitions_df = count_transitions(
        Dataset(spark, data_dir).table(FCT_EVENT)
    ).cache()
    actual = {
        source: effect
        for source, _, effect, _ in rows_of(removal_effects(transitions_df))
    }
    removed_sources = [*rng.sample(sorted(actual), 6), "web", "robot 0"]
    assert len(actual) > 1900
    for source, _, effect, _ in brute_force_attribution(data_dir, removed_sources):
        assert actual[source] == pytest.approx(effect, abs=1e-9)
    with pytest.raises(ValueError, match="distinct moves"):
        removal_effects(transitions_df, max_moves=100)


def test_attribution_is_null_without_conversions(spark, tmp_path):
    data_dir = write_shop(
        tmp_path / "shop",
        fct_event=[
            ("e", 1, parse_utc("2026-06-01"), "view_product", None, "web", None)
        ],
    )
    assert rows_of(markov_attribution(spark, data_dir)) == [("web", 1, None, None)]


def test_segmentation_is_deterministic_near_optimal_and_reloadable(
    spark, tables, tmp_path
):
    result_df = customer_segments(spark, str(tables / "sf0.1"), str(tmp_path))
    rows = rows_of(result_df)
    features = np.log1p(np.array([row[1:4] for row in rows], float).clip(0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [features[labels == segment].mean(axis=0) for segment in range(4)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed):
        labels = np.random.default_rng(seed).integers(4, size=len(features))
        for _ in range(100):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    segments = np.array([row[4] for row in rows])
    assert (
        compute_squared_distances(segments).argmin(axis=1) == segments
    ).mean() >= 0.98
    assert compute_squared_distances(segments)[
        np.arange(len(rows)), segments
    ].sum() <= 1.15 * min(map(compute_kmeans_cost, range(10)))
    saved_model = SegmentationModel.load(spark, str(tmp_path / "segmentation.json"))
    profiles_df = result_df.drop("segment")
    assert_same_rows(rows_of(saved_model.assign(profiles_df)), rows)
    assert fit_segmentation_model(profiles_df.repartition(5)) == saved_model


@pytest.mark.parametrize(
    "spends",
    [[], [5], [-3, 0, 9], [1] * 300 + [2, 3, 90_000], [1] * 300 + [2, 3, 9, 90_000]],
)
def test_few_distinct_profiles_produce_no_empty_segments(spark, spends):
    profiles_df = spark.createDataFrame(
        [(key, 0, 1, Decimal(spend)) for key, spend in enumerate(spends)],
        PROFILE_SCHEMA,
    )
    assignments = set(
        rows_of(
            fit_segmentation_model(profiles_df).assign(profiles_df),
            greatest("net_revenue_eur", lit(0)),
            "segment",
        )
    )
    assert len(assignments) == len({max(spend, 0) for spend in spends})
    assert {segment for _, segment in assignments} == set(
        range(min(len(assignments), 4))
    )


def test_refund_risk_beats_baselines(spark, tables, tmp_path):
    data_dir = str(tables / "sf0.1")
    amounts = dict(query_rows(data_dir, "SELECT order_id, amount_eur FROM fct_order"))
    assert_beats_baselines(
        rows_of(refund_risk(spark, data_dir, str(tmp_path))), amounts, tmp_path
    )


def test_repeat_purchase_model_beats_baselines(spark, tables, tmp_path):
    data_dir = str(tables / "sf0.1")
    rows = rows_of(repeat_purchase_model(spark, data_dir, str(tmp_path)))
    expected = query_rows(
        data_dir,
        """SELECT customer_id, count(*) FILTER (created_at < '2026-06-01') AS past_orders,
               (count(*) FILTER (created_at >= '2026-06-01' AND created_at < '2026-07-01') > 0)::INTEGER
           FROM fct_order WHERE status = 'paid' AND customer_id IS NOT NULL GROUP BY 1 HAVING past_orders > 0""",
    )
    assert_same_rows(
        [(key, past_orders, label) for key, past_orders, _, label, _ in rows], expected
    )
    assert_beats_baselines(
        [(row[0], *row[2:]) for row in rows], {row[0]: row[1] for row in rows}, tmp_path
    )


def test_held_out_labels_do_not_affect_scores(spark, awkward_shop, tmp_path):
    def flip_held_out_labels(orders_df):
        is_held_out = (col("order_id") % 5 == 0) & col("status").isin(
            "paid", "refunded"
        )
        flipped_status = when(col("status") == "paid", "refunded").otherwise("paid")
        return orders_df.withColumn(
            "status", when(is_held_out, flipped_status).otherwise(col("status"))
        )

    modified_dir = copy_with_modified_orders(
        spark, awkward_shop, tmp_path / "shop", flip_held_out_labels
    )
    scores, scores_after_flip = (
        rows_of(refund_risk(spark, data_dir), "order_id", "score")
        for data_dir in (awkward_shop, modified_dir)
    )
    assert_same_rows(scores, scores_after_flip)
    assert all(0 <= score <= 1 for _, score in scores)


@pytest.mark.parametrize("label", [0, 1])
def test_score_equals_label_for_single_class_training_data(spark, label):
    train_df = spark.createDataFrame(
        [(label, "DE", 1.0), (label, None, 2.0)], "label int, country string, x double"
    )
    assert rows_of(train(train_df, ["x"]).transform(train_df), "score") == [
        (label,),
        (label,),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, tables, tmp_path, scale):
    data_dir = str(tables / scale)
    actual = Counter(
        query_rows(
            data_dir,
            """SELECT country, created_at::DATE FROM fct_order LEFT JOIN dim_customer USING (customer_id)
               WHERE status = 'paid' AND created_at IS NOT NULL""",
        )
    )
    start = max(day for _, day in actual) - timedelta(13)
    rows = rows_of(daily_orders_forecast(spark, data_dir, str(tmp_path)))
    countries = {country for country, day in actual if day < start}
    days = [start + timedelta(n) for n in range(14)]
    assert_same_rows(
        [row[:3] for row in rows],
        [(c, day, actual[c, day]) for c in countries for day in days],
    )
    forecast_error = sum(abs(forecast - paid) for _, _, paid, forecast in rows)
    naive_error = sum(
        abs(actual[c, start + timedelta((day - start).days % 7 - 7)] - paid)
        for c, day, paid, _ in rows
    )
    assert forecast_error < naive_error
    assert rows_of(spark.read.parquet(str(tmp_path / "errors"))) == [
        (pytest.approx(forecast_error), naive_error)
    ]


def test_horizon_data_does_not_leak_into_forecast(spark, awkward_shop, tmp_path):
    def duplicate_horizon_orders(orders_df):
        return orders_df.union(
            orders_df.filter(col("created_at") > parse_utc("2026-07-02"))
        )

    modified_dir = copy_with_modified_orders(
        spark, awkward_shop, tmp_path / "shop", duplicate_horizon_orders
    )
    forecasts = (
        daily_orders_forecast(spark, data_dir).drop("paid_orders")
        for data_dir in (awkward_shop, modified_dir)
    )
    assert_same_rows(*map(rows_of, forecasts))


def test_forecast_includes_country_without_recent_orders(spark):
    today = date(2026, 7, 1)
    rows = [("DE", today - timedelta(days_ago), 50) for days_ago in range(120)] + [
        ("PL", today - timedelta(100), 50)
    ]
    forecast_df = forecast_orders(
        spark.createDataFrame(rows, "country string, dt date, paid_orders long")
    )
    assert all(
        0 < value < 1
        for [value] in rows_of(forecast_df.filter("country = 'PL'"), "forecast")
    )


@pytest.mark.parametrize(
    "history", [[0], [1], [0] * 55 + [10**9], [10**9] + [0] * 55, [7] * 56, [0, 0, 500]]
)
def test_forecast_is_finite_and_non_negative_for_edge_case_series(history):
    forecast = forecast_daily_totals(np.array(history, float), 14)
    assert np.isfinite(forecast).all() and (forecast >= 0).all()

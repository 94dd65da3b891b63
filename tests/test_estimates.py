"""Tests that sketches stay within their error bounds and that sampling is uniform and reproducible."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, expr, when

from tallyhouse.feeds import EVENTS
from tallyhouse.plans import sketches
from tallyhouse.plans.audit import reject_audit_sample, draw_stratified_sample
from tallyhouse.statements import build_statement
from tests.support import query_rows, rows_of


@pytest.fixture(params=["generated", "awkward"])
def data_dir(request, tables, awkward_shop):
    return str(tables / "sf0.1") if request.param == "generated" else awkward_shop


def assert_within_tolerance(estimate, exact):
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_approx_unique_buyers_within_tolerance(spark, data_dir):
    exact = query_rows(
        data_dir,
        """
        SELECT grain, CASE grain WHEN 'day' THEN dt WHEN 'week' THEN date_trunc('week', dt)
                                 WHEN 'month' THEN date_trunc('month', dt) END::DATE,
            count(*), count(DISTINCT customer_id)
        FROM (SELECT *, created_at::DATE AS dt, unnest(['day', 'week', 'month', 'all']) AS grain FROM fct_order)
        WHERE status = 'paid' AND customer_id IS NOT NULL AND dt IS NOT NULL GROUP BY ALL
        """,
    )
    estimates = {
        row[:3]: row[3]
        for row in rows_of(sketches.approx_unique_buyers(spark, data_dir))
    }
    assert estimates.keys() == {row[:3] for row in exact}
    for *period, buyer_count in exact:
        assert_within_tolerance(estimates[tuple(period)], buyer_count)


def test_approx_active_customers_within_tolerance(spark, data_dir):
    customers_by_day = defaultdict(list)
    for day, customer_id in query_rows(
        data_dir, f"SELECT dt, customer_id FROM ({build_statement('placed_events')})"
    ):
        customers_by_day[day].append(customer_id)
    first_day = min(customers_by_day)
    last_day = max(customers_by_day)
    rows = sorted(rows_of(sketches.approx_active_customers(spark, data_dir)))
    assert [row[0] for row in rows] == [
        first_day + timedelta(n) for n in range((last_day - first_day).days + 1)
    ]
    for day, event_count, *estimates in rows:
        assert event_count == len(customers_by_day[day])
        for window_days, estimate in zip(
            sketches.ACTIVE_WINDOW_DAYS, estimates, strict=True
        ):
            assert_within_tolerance(
                estimate,
                len(
                    set().union(
                        *(
                            customers_by_day[day - timedelta(n)]
                            for n in range(window_days)
                        )
                    )
                ),
            )


def test_approx_order_value_quantiles_within_rank_error(spark, data_dir):
    exact = query_rows(
        data_dir,
        f"""
        SELECT date_trunc('month', created_at)::DATE, country, list(net_amount_eur ORDER BY net_amount_eur)
        FROM ({build_statement("orders_with_country")})
        WHERE status = 'paid' AND created_at IS NOT NULL AND net_amount_eur IS NOT NULL GROUP BY 1, 2
        """,
    )
    estimates = {
        row[:2]: row[2:]
        for row in rows_of(sketches.approx_order_value_quantiles(spark, data_dir))
    }
    assert len(estimates) == len(exact)
    for month, country, values in exact:
        order_count, *quantile_estimates = estimates[month, country]
        assert order_count == len(values)
        for quantile, estimate in zip(
            sketches.QUANTILES.values(), quantile_estimates, strict=True
        ):
            allowed_values = [
                v
                for rank, v in enumerate(values, start=1)
                if abs(rank - quantile * order_count) <= 0.001 * order_count + 1
            ]
            assert estimate in allowed_values


def test_approx_hot_keys_within_tolerance(spark, data_dir):
    orders_sql = build_statement("order_rows")
    events_sql = build_statement("tagged_events")
    report = rows_of(sketches.approx_hot_keys(spark, data_dir))
    for column, sql in (
        ("orders.order_id", orders_sql),
        ("orders.customer_id", orders_sql),
        ("events.customer_id", events_sql),
    ):
        key = column.partition(".")[2]
        counts = dict(
            query_rows(
                data_dir,
                f"SELECT {key}, count(*) FROM ({sql}) WHERE {key} IS NOT NULL GROUP BY 1",
            )
        )
        row_count, hot_keys = sum(counts.values()), {
            row[1]: row[2:] for row in report if row[0] == column
        }
        assert {
            value for value, n in counts.items() if n >= 0.005 * row_count
        } <= hot_keys.keys()
        for value, (estimate, total) in hot_keys.items():
            assert (
                total == row_count
                and counts[value] >= 0.003 * row_count
                and abs(estimate - counts[value]) <= 0.001 * row_count
            )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key = (
        when(col("id") % 3 == 0, -1).when(col("id") % 129 == 1, -2).otherwise(col("id"))
    )
    raw_df = spark.range(600_000).select(key.cast("string").alias("customer_id"))
    hot_keys = dict(
        rows_of(
            sketches.find_hot_keys(raw_df, EVENTS, "customer_id"),
            "key_value",
            "rows_estimate",
        )
    )
    assert hot_keys == {
        -1: pytest.approx(200_000, abs=600),
        -2: pytest.approx(600_000 / 129, abs=600),
    }


def test_reject_sample_has_expected_size_per_stratum(spark, awkward_shop):
    statement_names = {
        "customers": "customer_rejects",
        "orders": "order_rejects",
        "events": "event_rejects",
    }
    population = {
        (feed, *row)
        for feed, name in statement_names.items()
        for row in query_rows(
            awkward_shop,
            f"SELECT seq, batch_date, reject_reason FROM ({build_statement(name)})",
        )
    }
    stratum_sizes = Counter((feed, reason) for feed, _, _, reason in population)
    sample = rows_of(reject_audit_sample(spark, awkward_shop, size=5))
    assert len(set(sample)) == len(sample) and {row[:4] for row in sample} <= population
    assert Counter((row[0], row[3]) for row in sample) == {
        stratum: min(5, n) for stratum, n in stratum_sizes.items()
    }
    assert all(
        row[4:] == (stratum_sizes[row[0], row[3]], row[4] / min(5, row[4]))
        for row in sample
    )


def test_samples_are_uniform_and_depend_only_on_seed(spark):
    population_df = spark.range(4000).select(
        (col("id") % 400).alias("stratum"), expr("id div 400 AS place")
    )

    def draw_sample(df, seed):
        return sorted(
            rows_of(
                draw_stratified_sample(df, ["stratum"], "place", 3, seed),
                "stratum",
                "place",
            )
        )

    assert (
        draw_sample(population_df, 1)
        == draw_sample(population_df.repartition(7), 1)
        != draw_sample(population_df, 2)
    )
    assert all(
        90 <= count <= 150
        for count in Counter(
            position for _, position in draw_sample(population_df, 1)
        ).values()
    )

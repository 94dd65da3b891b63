"""Tests for the cleaning rules. The last field of each synthetic row is its expected outcome."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.cleaning import (
    get_known_customers,
    screen_customers,
    screen_events,
    screen_orders,
)
from tallyhouse.feeds import CUSTOMERS, EVENTS, ORDERS
from tallyhouse.functions.parsing import parse_upper
from tallyhouse.operators.validation import accepted_rows
from tallyhouse.warehouse.mart import aggregate_daily_sales
from tests.support import assert_same_rows, make_raw_feed, rows_of, parse_utc

CUSTOMER_ROWS = """
1,2026-06-01T08:00:00Z,PL,a@example.com,True,dropped
2,2026-06-02T08:00:00Z, de , B@EXAMPLE.COM ,False,clean
3,2026-06-03T08:00:00Z,NA,,,clean
4,junk,FR,d@example.com,True,invalid_signup_ts
x,junk,FR,e@example.com,True,invalid_customer_id
1,2026-05-01T08:00:00Z,CZ,a@example.com,True,clean
2,junk,NL,b@example.com,True,invalid_signup_ts
"""
ORDER_ROWS = """
10,1,2026-07-01T10:00:00Z,2026-07-01T10:00:00Z, PAID ,100,10, eur,clean
11.0,1,2026-07-02T00:30:00+02:00,2026-07-02T10:00:00Z,paid,1.50,0.50,PLN,clean
12,2,2026-07-01T10:00:00Z,2026-07-05T10:00:00Z,refunded,50,0,EUR,clean
12,2,2026-07-01T10:00:00Z,2026-07-01T10:00:00Z,paid,50,0,EUR,dropped
13,2,2026-07-01T10:00:00Z,2026-07-01T10:00:00Z,paid,20,0,EUR,dropped
13,2,2026-07-01T10:00:00Z,2026-07-01T10:00:00Z,shipped,20,0,EUR,clean
14,3,2026-07-02T10:00:00Z,2026-07-02T10:00:00Z,cancelled,30,0,EUR,clean
14,3,2026-07-02T10:00:00Z,junk,paid,30,0,EUR,dropped
15,3,2026-07-04T10:00:00Z,2026-07-04T10:00:00Z,paid,40,40,EUR,clean
16,1,2026-07-03T10:00:00Z,2026-07-03T10:00:00Z,paid,10,0,EUR,dropped
16,1,2026-07-03T10:00:00Z,2026-07-04T10:00:00Z,lost,10,0,EUR,invalid_status
x,1,2026-07-03T10:00:00Z,2026-07-03T10:00:00Z,paid,10,0,EUR,dropped
,,2026-07-03T10:00:00Z,2026-07-04T10:00:00Z,paid,10,0,EUR,invalid_order_id
17,,junk,2026-07-03T10:00:00Z,paid,10,0,EUR,invalid_customer_id
18,4,junk,2026-07-03T10:00:00Z,paid,10,0,EUR,orphan_customer_id
19,1,junk,junk,paid,10,0,EUR,invalid_created_at
20,1,2026-07-03T10:00:00Z,junk,lost,10,0,EUR,invalid_updated_at
21,1,2026-07-03T10:00:00Z,2026-07-03T10:00:00Z,paid,0,5,USD,invalid_amount
22,1,2026-07-03T10:00:00Z,2026-07-03T10:00:00Z,paid,10,,EUR,invalid_discount
23,1,2026-07-03T10:00:00Z,2026-07-03T10:00:00Z,paid,10,10.01,USD,invalid_discount
24,1,2026-07-03T10:00:00Z,2026-07-03T10:00:00Z,paid,10,-1,EUR,invalid_discount
25,1,2026-07-03T10:00:00Z,2026-07-03T10:00:00Z,paid,10,0,USD,invalid_currency
"""
EVENT_ROWS = """
e1,1,2026-07-01T10:00:00Z,view_product,,web,dropped
e1,1,2026-07-01T09:00:00Z, ADD_TO_CART ,, App ,clean
e1,1,2026-07-01T10:00:00Z,view_product,NULL,web,dropped
 E1 ,999,2026-07-01T10:00:00Z,purchase,,,clean
e2,1,2026-07-01T10:00:00Z,purchase,10.0,web,clean
e2,1,2026-07-01T11:00:00Z,purchase,junk,web,invalid_order_id
e3,1,2026-07-01T10:00:00Z,purchase,  ,web,invalid_order_id
  ,x,2026-07-01T10:00:00Z,purchase,,web,invalid_event_id
e4,x,junk,purchase,,web,invalid_customer_id
e5,1,junk,click,,web,invalid_event_ts
e6,1,2026-07-01T10:00:00Z,click,junk,web,invalid_event_type
e6,1,2026-07-01T10:00:00Z,click,junk,web,dropped
"""


@pytest.fixture
def customers(spark):
    return make_raw_feed(spark, CUSTOMERS, CUSTOMER_ROWS)


@pytest.fixture
def orders(spark):
    return make_raw_feed(spark, ORDERS, ORDER_ROWS)


def assert_outcomes(screened_df, csv_text):
    expected = [line.rpartition(",")[2] for line in csv_text.strip("\n").splitlines()]
    outcomes = dict(
        rows_of(screened_df, "seq", coalesce("reject_reason", lit("clean")))
    )
    assert [outcomes.get(seq, "dropped") for seq in range(len(expected))] == expected


def test_later_invalid_customer_row_does_not_replace_valid_row(customers):
    screened_df = screen_customers(customers)
    assert_outcomes(screened_df, CUSTOMER_ROWS)
    assert_same_rows(
        rows_of(accepted_rows(screened_df), *CUSTOMERS.columns),
        [
            (1, parse_utc("2026-05-01T08:00"), "CZ", "a@example.com", True),
            (2, parse_utc("2026-06-02T08:00"), "DE", "b@example.com", False),
            (3, parse_utc("2026-06-03T08:00"), None, None, None),
        ],
    )


def test_rejects_order_when_latest_version_is_invalid(customers, orders):
    assert_outcomes(
        screen_orders(orders.repartition(5), get_known_customers(customers)), ORDER_ROWS
    )


def test_deduplication_keeps_first_occurrence_of_identical_events(spark):
    assert_outcomes(
        screen_events(make_raw_feed(spark, EVENTS, EVENT_ROWS).repartition(5)),
        EVENT_ROWS,
    )


def test_revenue_includes_only_paid_orders(customers, orders):
    mart_df = aggregate_daily_sales(
        accepted_rows(screen_orders(orders, get_known_customers(customers)))
    )
    assert sorted(rows_of(mart_df)) == [
        (
            date(2026, 7, 1),
            2,
            1,
            Decimal("100.34"),
            Decimal("90.22"),
            Decimal("45.11"),
            Decimal("0.25"),
        ),
        (date(2026, 7, 2), 0, 0, 0, 0, None, 0),
        (date(2026, 7, 4), 1, 1, 40, 0, 0, 0),
    ]


def test_exchange_rates_determine_valid_currencies(customers, orders):
    accepted_df = accepted_rows(
        screen_orders(orders, get_known_customers(customers), {"USD": 0.5})
    )
    assert rows_of(accepted_df, "order_id", "net_amount_eur") == [(25, 5)]


def test_extra_columns_pass_through(spark):
    raw_df = make_raw_feed(spark, EVENTS, EVENT_ROWS).withColumn("note", col("seq") * 2)
    assert all(
        note == seq * 2 for seq, note in rows_of(screen_events(raw_df), "seq", "note")
    )


def test_column_parser_can_be_overridden(customers):
    feed = replace(
        CUSTOMERS,
        parsers={**CUSTOMERS.parsers, "country": partial(parse_upper, tokens=[""])},
    )
    assert (3, "NA") in rows_of(
        screen_customers(customers, feed=feed), "customer_id", "country"
    )


def test_missing_column_fails_fast(spark, customers, orders):
    with pytest.raises(ValueError, match="email"):
        screen_customers(customers.drop("email"))
    with pytest.raises(ValueError, match="discount"):
        screen_orders(orders.drop("discount"), get_known_customers(customers))
    with pytest.raises(ValueError, match="source"):
        screen_events(make_raw_feed(spark, EVENTS, EVENT_ROWS).drop("source"))

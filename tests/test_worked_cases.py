"""Edge-case tests for each report, using synthetic rows and manually calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

from tests.support import parse_utc

DAY, WEEK, TICK = 86_400, 7 * 86_400, 1e-6
VIEW = "view_product"
CART = "add_to_cart"
CHECKOUT = "checkout_started"
PURCHASE = "purchase"
JULY_1 = date(2026, 7, 1)


def at(offset_seconds):
    return (
        None
        if offset_seconds is None
        else parse_utc("2026-07-01") + timedelta(seconds=offset_seconds)
    )


def make_event_row(
    event_id, customer_id, offset_seconds, event_type=VIEW, source="web"
):
    return event_id, customer_id, at(offset_seconds), event_type, None, source, None


def order(
    order_id,
    customer_id,
    offset_seconds,
    amount=10,
    discount=0,
    status="paid",
    updated=0,
):
    amounts = (
        [None] * 3
        if amount is None
        else map(Decimal, (amount, discount, amount - discount))
    )
    return (
        order_id,
        customer_id,
        at(offset_seconds),
        at(updated),
        status,
        *amounts,
        None,
    )


def customer(
    customer_id,
    signup_ts="2026-01-01",
    country="DE",
    email="a@example.com",
    active=True,
):
    return customer_id, parse_utc(signup_ts), country, email, active, None


def feed(*lines):
    return [
        (seq, JULY_1, 1, *line.split(",")) for seq, line in enumerate(lines, start=1)
    ]


def test_session_splits_only_when_gap_exceeds_30_minutes(check):
    events = [
        *(
            make_event_row("b", 1, 0, source="ads"),
            make_event_row("a", 1, 0, source=None),
            make_event_row("c", 1, 1800, PURCHASE),
        ),
        *(
            make_event_row("d", 1, 3600 + TICK, None),
            make_event_row("e", None, 0),
            make_event_row("f", 1, None),
        ),
    ]
    expected = [
        (1, 1, at(0), at(1800), 3, 1, None, PURCHASE),
        (1, 2, *[at(3600 + TICK)] * 2, 1, 0, "web", None),
    ]
    check("sessionize_events", expected, fct_event=events)


def test_funnel_allows_timestamp_ties_and_stops_at_missing_step_or_midnight(check):
    steps_by_customer = {
        1: [(5, VIEW), (5, CART), (5, CHECKOUT), (4, PURCHASE), (65, PURCHASE)],
        2: [(0, CART), (1, VIEW), (2, CHECKOUT), (3, PURCHASE)],
        3: [(0, VIEW), (1, CART), (DAY, CHECKOUT)],
    }
    events = [
        make_event_row(f"{customer_id}{step}", customer_id, *step)
        for customer_id, steps in steps_by_customer.items()
        for step in steps
    ]
    check("purchase_funnel", [(JULY_1, 3, 2, 1, 1, 60.0)], fct_event=events)


def test_cart_is_not_abandoned_if_purchased_within_24_hours(check):
    events = [
        *(make_event_row("saved", 1, 0, CART), make_event_row("p1", 1, DAY, PURCHASE)),
        *(
            make_event_row("lost", 2, 0, CART),
            make_event_row("c2", 2, DAY, CHECKOUT),
            make_event_row("p2", 2, DAY + TICK, PURCHASE),
        ),
        *(
            make_event_row("due", 3, TICK, CART),
            make_event_row("open", 3, 2 * TICK, CART),
        ),
    ]
    expected = [
        ("lost", 2, at(0), "abandoned", True, at(DAY + TICK), True),
        ("due", 3, at(TICK), "abandoned", False, None, False),
        ("open", 3, at(2 * TICK), "pending", False, None, False),
    ]
    check(
        "abandoned_carts",
        expected,
        fct_event=events,
        dim_customer=[customer(2), customer(3, active=None)],
    )


def test_last_touch_attribution_uses_inclusive_7_day_lookback(check):
    events = [
        make_event_row("a", 1, 0),
        make_event_row("b", 1, 0, source="ads"),
        make_event_row("c", 1, 1, source=""),
        make_event_row("d", 1, 2, PURCHASE),
    ]
    orders = [
        order(1, 1, 0),
        order(2, 1, WEEK),
        order(3, 1, WEEK + TICK),
        order(4, None, 0),
    ]
    orders.append(order(5, 1, 0, status="PAID"))
    expected = [
        (1, 10, "b", "ads", 0.0),
        (2, 10, "b", "ads", 604_800.0),
        (3, 10, *[None] * 3),
        (4, 10, *[None] * 3),
    ]
    check("last_touch_attribution", expected, fct_event=events, fct_order=orders)


def test_24_hour_activity_window_includes_start_and_excludes_order_time(check):
    events = [
        make_event_row("a", 1, -TICK),
        make_event_row("b", 1, 0, CART),
        make_event_row("c", 1, DAY - TICK, None),
        make_event_row("d", 1, DAY),
    ]
    expected = [(1, 2, 0, 1, 0, at(0)), (2, 0, 0, 0, 0, None)]
    check(
        "activity_before_orders",
        expected,
        fct_event=events,
        fct_order=[order(1, 1, DAY), order(2, 1, None)],
    )


def test_burst_requires_20_events_in_under_one_minute(check):
    offsets_by_customer = {1: [DAY - 30] * 19 + [DAY + 30 - TICK], 2: [0] * 19 + [60]}
    events = [
        make_event_row(f"{customer_id} {i}", customer_id, seconds)
        for customer_id, offsets in offsets_by_customer.items()
        for i, seconds in enumerate(offsets)
    ]
    check("event_bursts", [(1, JULY_1, 20, at(DAY - 30), 19, 19)], fct_event=events)


def test_duplicate_orders_are_grouped_across_gaps_up_to_10_minutes(check):
    orders = [
        order(2, 1, 0),
        order(1, 1, 0),
        order(3, 1, 600),
        order(4, 1, 1200 + TICK),
        order(5, 1, 1, amount=11),
    ]
    check(
        "double_order_suspects",
        [(2, 1, 10, 1, 0.0, 1), (3, 1, 10, 2, 600.0, 1)],
        fct_order=orders,
    )


def test_status_history_is_ordered_by_version_not_arrival(check):
    versions = [
        (4, "paid"),
        (1, "paid"),
        (2, "refunded"),
        (2, "paid"),
        (3, "shipped"),
        (5, "lost"),
    ]
    rows = feed(*(f"7,,,2026-07-0{day},{status},,," for day, status in versions))
    expected = [
        (7, 1, "paid", at(0), at(2 * DAY), 2),
        (7, 2, "shipped", at(2 * DAY), at(3 * DAY), 1),
        (7, 3, "paid", at(3 * DAY), None, 1),
    ]
    check("order_status_history", expected, order_feed=rows)


def test_lineage_links_duplicates_to_superseding_row(check):
    tables = {
        "customer_feed": feed("1,2026-01-01,,,", "1.0,2026-01-01,,,", "1,junk,,,"),
        "order_feed": feed(
            "7,1,2026-07-01,2026-07-02,paid,0,0,EUR",
            "7,1,2026-07-01,2026-07-01,paid,5,0,EUR",
        ),
        "event_feed": feed(
            "e,1,2026-07-01,purchase,,a",
            "e,1,2026-07-01,purchase,,b",
            "e,1,2026-07-01,purchase,NA,a",
        ),
    }
    expected = [
        ("customers", 1, "superseded", None, 2),
        ("customers", 2, "clean", None, None),
        ("customers", 3, "rejected", "invalid_signup_ts", None),
        ("orders", 1, "rejected", "invalid_amount", None),
        ("orders", 2, "superseded", None, 1),
        ("events", 1, "superseded", None, 2),
        ("events", 2, "clean", None, None),
        ("events", 3, "exact_repeat", None, 1),
    ]
    check("raw_row_lineage", expected, **tables)


def test_column_profile_distinguishes_missing_blank_and_invalid_values(check):
    rows = feed("7,,de,,", "7.0,, DE,,", "NULL,, ,,", " ,,NA,,", "1.5,,,,")
    expected = [("customer_id", 5, 1, 1, 2, 1, 3), ("country", 5, 2, 1, 0, 2, 3)]
    columns = "column_name row_count missing_count blank_count junk_count distinct_count max_length".split()
    predicate = "column_name IN ('customer_id', 'country')"
    check(
        "feed_column_profile", expected, *columns, where=predicate, customer_feed=rows
    )


def test_merge_preview_reports_each_action(check):
    existing_orders = [
        order(2, 1, 0, updated=-TICK),
        order(3, 1, 0, 12),
        order(4, 1, 0, updated=TICK),
    ]
    existing_orders.append(order(5, 1, 0, updated=None))
    incoming_orders = feed(
        *(
            f"{order_id},1,2026-07-01,2026-07-01,paid,12,0,EUR"
            for order_id in range(1, 6)
        )
    )
    expected = [
        (1, "insert", None, 12),
        (2, "update", True, 2),
        (3, "keep_same_version", False, 0),
        (4, "keep_newer_stored", True, 0),
        (5, "keep_null_version", True, 0),
    ]
    tables = {
        "fct_order": existing_orders,
        "order_feed": incoming_orders,
        "customer_feed": feed("1,2026-01-01,,,"),
    }
    check(
        "order_merge_preview",
        expected,
        "order_id",
        "action",
        "content_differs",
        "net_change_eur",
        **tables,
    )


def test_change_set_distinguishes_updated_and_nulled_fields(check):
    incoming_customers = feed(
        "1,2026-01-01,de,A@example.com,TRUE", "2,2026-01-01,PL,,true", "4,2026-01-01,,,"
    )
    expected = [
        (1, "same", "", ""),
        (2, "changed", "country,email", "email"),
        (3, "not_sent", "", ""),
    ]
    expected.append((4, "new", "", ""))
    check(
        "customer_change_set",
        expected,
        customer_feed=incoming_customers,
        dim_customer=[customer(customer_id) for customer_id in (1, 2, 3)],
    )


def test_order_date_change_restates_only_published_date(check):
    tables = {
        "fct_order": [order(1, 1, 0), order(2, 1, DAY)],
        "order_feed": feed("1,1,2026-07-05,2026-07-05,paid,10,0,EUR"),
        "customer_feed": feed("1,2026-01-01,,,"),
    }
    check("mart_restatements", [(JULY_1, 1, 0, 0, 0, 10, 0, -10)], **tables)


def test_conversion_uses_latest_valid_rate_as_of_utc_date(check):
    rates = [
        (1, "PLN", JULY_1, 0.2),
        (2, "PLN", JULY_1, 0.25),
        (3, "PLN", JULY_1, None),
    ]
    rates.append((4, "PLN", date(2026, 7, 2), 0.5))
    created_timestamps = ["2026-07-02T00:30+01:00", "2026-06-30", "2027-01-01"]
    incoming_orders = feed(
        *(
            f"{order_id},1,{created_ts},2026-07-09,paid,0.5,0,PLN"
            for order_id, created_ts in enumerate(created_timestamps)
        )
    )
    expected = [
        (0, JULY_1, Decimal("0.12")),
        (1, None, None),
        (2, date(2026, 7, 2), Decimal("0.25")),
    ]
    check(
        "convert_with_dated_rates",
        expected,
        "order_id",
        "rate_date",
        "amount_eur",
        order_feed=incoming_orders,
        fx_rates=rates,
    )


def test_fixed_rate_error_counts_orders_with_missing_rate(check):
    incoming_orders = feed(
        "1,1,2026-07-01,2026-07-01,paid,100,0,PLN",
        "2,1,2026-06-30,2026-07-01,paid,100,0,PLN",
    )
    tables = {
        "order_feed": incoming_orders,
        "customer_feed": feed("1,2026-01-01,,,"),
        "fx_rates": [(1, "PLN", JULY_1, 0.25)],
    }
    check(
        "fixed_rate_error",
        [(JULY_1, "PLN", 1, 0, 23, 25, -2), (date(2026, 6, 30), "PLN", 1, 1, 0, 0, 0)],
        **tables,
    )


def test_rfm_scores_count_only_strictly_lower_ranked_customers(check):
    orders = [
        order(1, 1, 0),
        order(2, 2, DAY - TICK),
        order(3, 3, DAY, amount=5),
        order(4, 3, 0, amount=20),
    ]
    check(
        "rfm_scores",
        [(1, 1, 1, 10, 1, 1, 1), (2, 1, 1, 10, 1, 1, 1), (3, 0, 2, 25, 4, 4, 4)],
        fct_order=orders,
    )


def test_implausible_rows_returns_one_row_per_finding(check):
    customers = [customer(1, "2026-07-01"), customer(2, country="de", email="a@b@c")]
    tables = {
        "fct_order": [order(7, 1, -TICK, updated=-1), order(8, 1, 0)],
        "fct_event": [make_event_row("e", 1, 0)],
    }
    expected = [
        *(("dim_customer", "2", finding) for finding in ("odd_country", "odd_email")),
        *(
            ("fct_order", "7", finding)
            for finding in ("before_signup", "updated_before_created")
        ),
    ]
    check("implausible_rows", expected, dim_customer=customers, **tables)


def test_detects_gaps_across_existing_and_incoming_order_ids(check):
    tables = {
        "fct_order": [order(order_id, 1, 0) for order_id in (1, 2, 9)],
        "order_feed": feed("4.0,,,,,,,", "junk,,,,,,,"),
    }
    check("order_id_gaps", [(3, 3, 1), (5, 8, 4)], **tables)

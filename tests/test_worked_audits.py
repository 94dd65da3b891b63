"""Edge-case tests for audits, histories and summaries, with hand-computed results. All rows are synthetic."""

from datetime import date
from decimal import Decimal

from tallyhouse.feeds import ORDERS
from tests.test_worked_cases import CART, PURCHASE, at, customer, make_event_row, order


def july_date(day):
    return date(2026, 7, day)


def sent(*records):
    """Build raw feed rows in arrival order from (day in July, pipe-delimited fields) pairs."""
    return [
        (seq, july_date(day), 1, *line.split("|"))
        for seq, (day, line) in enumerate(records, start=1)
    ]


def version(
    day,
    order_id,
    updated,
    status="paid",
    buyer=1,
    amount="10",
    currency="EUR",
    created="2026-07-01",
):
    return day, f"{order_id}|{buyer}|{created}|{updated}|{status}|{amount}|0|{currency}"


def make_signup_row(day, customer_id, country="DE"):
    return day, f"{customer_id}|2026-01-01|{country}|a@example.com|true"


def test_schema_drift_detects_reordered_missing_and_extra_columns(check):
    reordered = ",".join([*ORDERS.columns[1::-1], "note", *ORDERS.columns[2:], "note"])
    headers = [
        "\ufeff\n" + ",".join(f'"{name}"' for name in ORDERS.columns),
        reordered,
        "order_id,Status",
        "",
    ]
    expected = [
        (0, 8, "", "", False, True),
        (1, 10, "", "note,note", True, True),
        (2, 2, ",".join(ORDERS.columns[1:]), "Status", False, False),
        (3, 0, ",".join(ORDERS.columns), "", False, False),
    ]
    check(
        "order_file_schema_drift",
        expected,
        order_files=[(key, july_date(1), text) for key, text in enumerate(headers)],
    )


def test_all_rule_violations_are_reported_for_superseded_version(check):
    orders = sent(
        version(1, 7, "2026-07-01", "lost", buyer=2, amount="-1"),
        version(1, 7, "2026-07-02"),
    )
    violations = {
        "orphan_customer_id": 3,
        "invalid_status": 6,
        "invalid_amount": 7,
        "invalid_discount": 8,
    }
    expected = [
        (1, reason, priority, 7, priority == 3)
        for reason, priority in violations.items()
    ]
    check(
        "order_rule_violations",
        expected,
        order_feed=orders,
        customer_feed=sent(make_signup_row(1, 1)),
    )


def test_rejected_value_gets_suggestion_within_edit_distance_two(check):
    values = [
        (1, "PAYED", "EUR"),
        (3, " payed", "eur"),
        (2, "pending", "EURO"),
        (2, "Paid", ""),
    ]
    orders = sent(
        *(
            version(day, 7, "2026-07-01", status, currency=code)
            for day, status, code in values
        )
    )
    expected = [
        ("status", "payed", 2, july_date(1), july_date(3), "paid"),
        ("status", "pending", 1, july_date(2), july_date(2), None),
        ("currency", "EURO", 1, july_date(2), july_date(2), "EUR"),
        ("currency", None, 1, july_date(2), july_date(2), None),
    ]
    check("unaccepted_values", expected, order_feed=orders)


def test_only_unmatched_non_null_foreign_keys_are_orphans(check):
    orders = [
        order(1, 1, 0),
        order(2, 9, 5),
        order(3, 9, None),
        order(4, 9, 7),
        order(5, None, 0),
    ]
    events = [
        ("a", 9, None, PURCHASE, 1, None, None),
        ("b", 1, at(3), PURCHASE, 6, None, None),
    ]
    expected = [
        ("order_customer", 9, 3, at(5), at(7)),
        ("event_customer", 9, 1, None, None),
    ]
    tables = {
        "dim_customer": [customer(1, active=False)],
        "fct_order": orders,
        "fct_event": events,
    }
    check(
        "orphan_references", [*expected, ("event_order", 6, 1, at(3), at(3))], **tables
    )


def test_status_transitions_use_version_order_not_arrival_order(check):
    updates = [
        (1, "00:10", "shipped"),
        (1, "00:00", "paid"),
        (1, "00:05", "paid"),
        (2, "00:00", "paid"),
    ]
    updates += [
        (2, "00:01", "shipped"),
        (2, "00:02", "paid"),
        (2, "00:04", "cancelled"),
        (2, "00:04", "refunded"),
    ]
    expected = [
        ("paid", "shipped", 2, 2, 2 / 3, 330.0, 330.0),
        ("paid", "refunded", 1, 1, 1 / 3, 120.0, 120.0),
        ("shipped", "paid", 1, 1, 1.0, 60.0, 60.0),
    ]
    orders = sent(
        *(
            version(1, order_id, f"2026-07-01T{time}", status)
            for order_id, time, status in updates
        )
    )
    check("order_status_transitions", expected, order_feed=orders)


def test_midnight_status_change_does_not_affect_previous_day_snapshot(check):
    orders = sent(version(1, 7, "2026-06-30"), version(3, 7, "2026-07-02", "shipped"))
    paid = [
        (july_date(1), "paid", 1, 0, 0),
        (july_date(2), "paid", 0, 0, 1),
        (july_date(3), "paid", 0, 0, 0),
    ]
    shipped = [
        (july_date(1), "shipped", 0, 0, 0),
        (july_date(2), "shipped", 1, 1, 0),
        (july_date(3), "shipped", 1, 0, 0),
    ]
    others = [
        (july_date(day), status, 0, 0, 0)
        for day in (1, 2, 3)
        for status in ("cancelled", "refunded")
    ]
    check("order_status_by_day", [*paid, *shipped, *others], order_feed=orders)


def test_version_conflicts_compare_normalized_values(check):
    equivalent = [
        version(1, 7, "2026-07-02"),
        version(1, "007", "2026-07-02T02:00+02:00", " PAID", amount="1e1"),
    ]
    conflicting = [
        version(1, 7, "2026-07-01"),
        version(1, 7, "2026-07-01"),
        version(2, 7, "2026-07-01", amount="11"),
    ]
    check(
        "conflicting_order_versions",
        [(7, at(0), 2, 3, 3, 5, 2, False)],
        order_feed=sent(*equivalent, *conflicting),
    )


def test_customer_history_adds_version_when_end_of_day_state_changes(check):
    changes = sent(
        make_signup_row(1, 1, "de"),
        make_signup_row(2, 1, "FR"),
        make_signup_row(2, 1, "PL"),
        make_signup_row(4, 1),
        (5, "1|junk|CZ||"),
    )
    expected = [
        (1, "DE", None, july_date(2)),
        (2, "PL", july_date(2), july_date(4)),
        (3, "DE", july_date(4), None),
    ]
    columns = "version_no", "country", "valid_from", "valid_to"
    check(
        "customer_history",
        expected,
        *columns,
        dim_customer=[customer(1)],
        customer_feed=changes,
    )


def test_order_joins_customer_version_as_of_creation_date_if_any(check):
    orders = sent(
        *(
            version(5, day, "2026-07-05", created=f"2026-07-0{day}T23:59")
            for day in (1, 3, 4)
        )
    )
    tables = {
        "order_feed": orders,
        "customer_feed": sent(make_signup_row(2, 1, "PL"), make_signup_row(4, 1, "FR")),
    }
    expected = [(1, None, None, "FR"), (3, 1, "PL", "FR"), (4, 2, "FR", "FR")]
    columns = "order_id", "version_no", "country_then", "country_now"
    check("orders_with_country_at_creation", expected, *columns, **tables)


def test_row_is_out_of_order_only_after_strictly_newer_row_with_same_key(check):
    arrivals = [
        (1, 7, "07-02"),
        (3, 7, "07-02"),
        (3, 7, "07-01"),
        (3, 8, "07-01"),
        (3, 8, "junk"),
    ]
    orders = sent(
        *(
            version(day, order_id, f"2026-{updated}")
            for day, order_id, updated in arrivals
        )
    )
    expected = [
        ("orders", july_date(1), -1, 1, 0),
        ("orders", july_date(3), 1, 1, 0),
        ("orders", july_date(3), 2, 2, 1),
    ]
    events = sent((2, "e|7|2026-06-30|junk||"))
    check(
        "late_arrivals",
        [*expected, ("events", july_date(2), 2, 1, 0)],
        order_feed=orders,
        event_feed=events,
    )


def test_otherwise_valid_orphan_order_is_retried_until_customer_arrives(check):
    orphans = [version(1, 7, "2026-07-01"), version(2, 7, "2026-07-02", currency="PLN")]
    others = [
        version(1, 8, "2026-07-01", buyer=2),
        version(4, 7, "2026-07-04"),
        version(1, 9, "2026-07-01", "junk"),
    ]
    expected = [
        (7, july_date(1), 1, 10, july_date(4), 3),
        (7, july_date(2), 1, Decimal("2.30"), july_date(4), 2),
    ]
    tables = {
        "order_feed": sent(*orphans, *others),
        "customer_feed": sent((2, "1|junk|||"), make_signup_row(4, 1)),
    }
    check(
        "retry_orphan_orders",
        [*expected, (8, july_date(1), 2, 10, None, None)],
        **tables,
    )


def test_reprocessing_repairs_only_decimal_commas_and_revalidates(check):
    rejects = [(0, " 12,5 ", "EUR"), (1, "1,234", "EUR"), (2, "3,00", "USD")]
    orders = sent(
        *(
            version(1, order_id, "2026-07-01", amount=text, currency=code)
            for order_id, text, code in rejects
        )
    )
    expected = [
        (0, "invalid_amount", None, Decimal("12.50")),
        (2, "invalid_amount", "invalid_currency", None),
    ]
    columns = "order_id", "old_reason", "new_reason", "net_amount_eur"
    check(
        "reprocess_repaired_rejects",
        expected,
        *columns,
        order_feed=orders,
        customer_feed=sent(make_signup_row(1, 1)),
    )


def test_alerts_when_reject_rate_exceeds_twice_trailing_seven_day_rate(check):
    def make_batch(day, rejects):
        return [
            *[make_signup_row(day, 1)] * (4 - len(rejects)),
            *((day, line) for line in rejects),
        ]

    bad_id, bad_ts = "x|2026-01-01|||", "1|x|||"
    rows = sent(
        *make_batch(1, [bad_ts]),
        *make_batch(8, [bad_ts, bad_id]),
        *make_batch(16, []),
        *make_batch(17, [bad_ts]),
    )
    expected = [
        ("customers", july_date(1), 4, 1, 0.25, "invalid_signup_ts", None, False),
        ("customers", july_date(8), 4, 2, 0.5, "invalid_customer_id", 0.25, False),
        ("customers", july_date(16), 4, 0, 0.0, None, None, False),
        ("customers", july_date(17), 4, 1, 0.25, "invalid_signup_ts", 0.0, True),
    ]
    check("batch_quality_trend", expected, customer_feed=rows)


def test_customer_summary_avoids_join_fan_out_between_events_and_orders(check):
    orders = [
        order(1, 1, 5),
        order(2, 1, 9, None),
        order(3, 1, 0, status="refunded"),
        order(4, 1, 20, status="PAID"),
    ]
    events = [
        make_event_row(str(i), 1, i, source=source)
        for i, source in enumerate(["", "", None, "web", "Web"])
    ]
    expected = [
        (1, "DE", 4, 2, 1, 10, at(5), at(9), 5, at(4), "Web"),
        (2, "DE", 0, 0, 0, 0, None, None, 0, None, None),
    ]
    check(
        "customer_summary",
        expected,
        dim_customer=[customer(1), customer(2)],
        fct_order=orders,
        fct_event=events,
    )


def test_outlier_is_strictly_above_upper_iqr_fence_for_its_country(check):
    orders = [
        order(order_id, 1, 0, amount)
        for order_id, amount in enumerate([-5, 0, 1, 2, 3, 3, 3, 4, 10, 11])
    ]
    tables = {
        "dim_customer": [customer(1)],
        "fct_order": [*orders, order(99, None, 0, 1000)],
    }
    check("order_value_outliers", [(9, "DE", 11, 2, 4, 10)], **tables)


def test_event_mart_groups_null_and_empty_channels_separately(check):
    event_specs = [
        (1, PURCHASE),
        (1, PURCHASE),
        (2, CART),
        (3, "other"),
        (None, PURCHASE),
    ]
    events = [
        make_event_row(str(i), buyer, 0, event_type, "")
        for i, (buyer, event_type) in enumerate(event_specs)
    ]
    events += [
        make_event_row("nobody", None, 0, source=None),
        make_event_row("timeless", 1, None),
    ]
    expected = [
        (july_date(1), "", 5, 0, 1, 0, 3, 3, 1, Decimal("0.3333")),
        (july_date(1), None, 1, 1, 0, 0, 0, 0, 0, None),
    ]
    check("daily_event_mart", expected, fct_event=events)


def test_purchase_order_reconciliation_reports_first_applicable_finding(check):
    purchases = [
        (1, None, -2),
        (2, 1, 9),
        (2, 1, 4),
        (3, 1, None),
        (3, 2, None),
        (5, 1, 0),
    ]
    events = [
        (str(i), buyer, at(time), PURCHASE, key, None, None)
        for i, (key, buyer, time) in enumerate(purchases)
    ]
    expected = [
        *[(1, "matched", 1, "paid", -2.0), (2, "repeated_event", 2, "paid", 4.0)],
        *[
            (3, "other_customer", 2, "paid", None),
            (4, "no_event", 0, "paid", None),
            (5, "no_order", 1, None, None),
        ],
    ]
    orders = [order(key, 1, 0) for key in (1, 2, 3, 4)]
    check("purchase_order_reconciliation", expected, fct_order=orders, fct_event=events)

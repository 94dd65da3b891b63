"""Shop data generator for tests. All IDs, addresses and malformed values are synthetic.

Values are drawn from small pools to produce duplicate keys, version ties and timestamps on the jobs'
window boundaries. The data is skewed: one customer and one order account for a third of the rows.
"""

import csv
import io
import json
import random
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.feeds import EVENT_TYPES, FEEDS, ORDER_STATUSES, ORDERS
from tallyhouse.warehouse.schema import LOADED_TABLES

DATES = [date(2026, 7, day) for day in (5, 6, 8, 9, 13)]
GUEST, FLAPPING_ORDER = 3, 110
MALFORMED_VALUES = [
    None,
    "",
    "NA",
    " ",
    " ",
    "?",
    "1.5",
    "1e999",
    "2026-02-30",
    'a,"b"\r\nc\\',
    " NULL ",
]
BOUNDARY_OFFSETS_SECONDS = [
    0,
    0,
    0,
    0,
    1e-6,
    59.999999,
    60,
    600,
    600.000001,
    1800,
    1800.000001,
    3600,
    7200,
    86400,
    -1e-6,
]

SCHEMAS = {
    **{feed.table: feed.raw_schema for feed in FEEDS},
    **{spec.name: spec.schema for spec in LOADED_TABLES},
    "control_totals": StructType()
    .add("delivery_id", "long")
    .add("batch_date", "date")
    .add("body", "string"),
    "order_files": StructType()
    .add("file_id", "long")
    .add("batch_date", "date")
    .add("content", "string"),
    "landing_files": (
        StructType()
        .add("file_id", "long")
        .add("folder_id", "long")
        .add("file_name", "string")
        .add("content", "string")
    ),
    "fx_rates": (
        StructType()
        .add("rate_id", "long")
        .add("currency", "string")
        .add("valid_from", "date")
        .add("eur_rate", "double")
    ),
}


def write_shop(data_dir, **tables):
    """Write each table to the directory as Parquet. Tables not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_edge_case_shop(data_dir, seed):
    generator = EdgeCaseShopGenerator(seed)
    return write_shop(
        data_dir,
        customer_feed=generator.deliver([generator.raw_customer() for _ in range(90)]),
        order_feed=generator.deliver([generator.raw_order() for _ in range(700)]),
        event_feed=generator.deliver([generator.raw_event() for _ in range(700)]),
        dim_customer=[generator.stored_customer(key) for key in range(-2, 22)],
        fct_order=[
            generator.stored_order(key)
            for key in [*range(100, 130), *range(1000, 1400)]
        ],
        fct_event=[
            generator.stored_event(f"{prefix}{key}")
            for prefix in "eEé"
            for key in range(400)
        ],
        control_totals=[
            (key, DATES[0], generator.control_body()) for key in range(1, 14)
        ],
        order_files=[
            (key, generator.choice(DATES), generator.order_file()) for key in range(30)
        ],
        fx_rates=[generator.rate(key) for key in range(30)],
    )


class EdgeCaseShopGenerator(random.Random):
    def maybe(self, value, null_probability=0.06):
        return None if self.random() < null_probability else value

    def customer(self):
        return GUEST if self.random() < 1 / 3 else self.randrange(-2, 45)

    def order(self):
        return (
            FLAPPING_ORDER
            if self.random() < 1 / 3
            else self.choice([*range(100, 190), 2**63 - 1, 2**53 + 1, -5])
        )

    def instant(self):
        base_times = [
            (4, 30, 23),
            (5, 31, 12),
            (6, 24, 0),
            (7, 1, 0),
            (7, 1, 0),
            (7, 1, 0),
            (7, 5, 23),
            (7, 8, 0),
        ]
        offset_seconds = self.choice(BOUNDARY_OFFSETS_SECONDS) + self.choice(
            BOUNDARY_OFFSETS_SECONDS
        ) * self.choice([1, -1])
        return datetime(2026, *self.choice(base_times), tzinfo=UTC) + timedelta(
            seconds=offset_seconds
        )

    def email(self):
        return self.choice(
            [
                "none@example.com",
                "",
                "no-at-sign",
                *(f"user{n}@example.com" for n in range(70)),
            ]
        )

    def country(self):
        return self.choice(["DE", "DE", "DE", "PL", "", "Großbritannien"])

    def source(self):
        return self.choice(
            ["web", "web", "app", "ads", "", "Käufer", "\U0001f6d2", "\ufffd"]
        )

    def dirty(self, text):
        random_value = self.random()
        if random_value < 0.04:
            return self.choice(MALFORMED_VALUES)
        return f"\t{text}\u3000" if random_value < 0.1 else text

    def id_text(self, key):
        return self.dirty(
            self.choice([f"{key}"] * 6 + [f"{key}.0", f"{key:05d}", f"{key}0e-1"])
        )

    def instant_text(self):
        if self.random() < 0.02:
            return self.choice(
                [
                    "0001-01-02",
                    "1582-10-10T12:00",
                    "1969-12-31T23:59:59.5",
                    "9999-12-30T23:00-01:00",
                ]
            )
        tz = timezone(timedelta(minutes=self.choice([0, 0, 0, 120, -210])))
        return self.dirty(self.instant().astimezone(tz).isoformat(self.choice("TT ")))

    def raw_customer(self):
        flag = self.dirty(self.choice(["True", "True", "false"]))
        signup_ts = self.dirty(self.choice(["2026-05-01", "2026-06-30T23:30-01:00"]))
        return (
            self.id_text(self.customer()),
            signup_ts,
            self.dirty(self.country()),
            self.dirty(self.email()),
            flag,
        )

    def raw_order(self):
        return (
            self.id_text(self.order()),
            self.id_text(self.customer()),
            self.instant_text(),
            self.instant_text(),
            self.dirty(
                self.choice([*ORDER_STATUSES * 3, "PAID", "PAID", "payd", "lost"])
            ),
            self.dirty(
                self.choice(
                    [
                        "1.50",
                        "5.50",
                        "10",
                        "10",
                        "10",
                        "12.005",
                        "1e2",
                        "99.99",
                        "0",
                        "12,50",
                    ]
                )
            ),
            self.dirty(
                self.choice(
                    ["0", "0", "0", "0", "-0", ".5", "1.50", "1.50", "-1", "0,5"]
                )
            ),
            self.dirty(self.choice(["EUR"] * 5 + ["pln"] * 5 + ["USD", "ÉUR"])),
        )

    def raw_event(self):
        return (
            self.dirty(self.choice("eEx") + str(self.randrange(90))),
            self.id_text(self.customer()),
            self.instant_text(),
            self.dirty(
                self.choice([*EVENT_TYPES * 2, "PURCHASE", "purchase", "purchse"])
            ),
            self.maybe(self.id_text(self.order()), 0.4),
            self.dirty(self.source()),
        )

    def deliver(self, rows):
        """Add duplicates and delivery metadata. Sequence numbers are independent of batch date and row order."""
        rows = rows + self.choices(rows, k=len(rows) // 4) + [rows[0]] * 20
        seq_numbers = self.sample(range(-50, 10 * len(rows)), len(rows))
        return [
            (seq, self.choice(DATES), self.randrange(12), *row)
            for seq, row in zip(seq_numbers, rows)
        ]

    def stored_customer(self, customer_id):
        values = (
            self.instant(),
            self.country(),
            self.email(),
            self.random() < 0.8,
            self.instant(),
        )
        return customer_id, *(self.maybe(value, 0.1) for value in values)

    def stored_order(self, order_id):
        amount = Decimal(
            self.choice(
                ["10.00"] * 9 + ["10.01", "12.50", "12.50", "-30.05", "0.00", "900.00"]
            )
        )
        discount = Decimal(self.choice(["0.00", "0.00", "1.25", "-1.00"]))
        net_amount = amount - discount + Decimal(self.choice(["0", "0", "0", "0.01"]))
        status = self.choice([*ORDER_STATUSES, "paid", "paid", "paid", "PAID"])
        values = (
            self.customer(),
            self.instant(),
            self.instant(),
            status,
            amount,
            discount,
            net_amount,
            self.instant(),
        )
        return order_id, *map(self.maybe, values)

    def stored_event(self, event_id):
        event_type = self.choice([*EVENT_TYPES * 3, "Purchase"])
        order_id = self.choice([self.order(), self.randrange(990, 1400)])
        return event_id, *map(
            self.maybe,
            (
                self.customer(),
                self.instant(),
                event_type,
                order_id,
                self.source(),
                self.instant(),
            ),
        )

    def control_body(self):
        file_names = self.sample(
            [*(feed.file_name for feed in FEEDS), "returns.csv"], self.randrange(5)
        )
        body = json.dumps(
            {
                "raw_rows": {name: self.randrange(8, 14) for name in file_names},
                "notes": [],
            },
            indent=1,
        )
        return self.choice(
            [body] * 5 + [None, body[:-3], "[]", '{"raw_rows": {"orders.csv": "9"}}']
        )

    def order_file(self):
        header = self.sample(
            [*ORDERS.columns, "note", "Status", "status"], self.choice([8, 11, 11, 11])
        )
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator="\r\n",
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for _ in range(self.randrange(12)):
            values = dict(zip(ORDERS.columns, self.raw_order()))
            fields = [
                values.get(name, self.choice(MALFORMED_VALUES)) for name in header
            ]
            writer.writerow(
                self.choice([fields] * 8 + [fields[:-2], [*fields, ""], []])
            )
        return (
            self.choice(["", "", "\N{BYTE ORDER MARK}", "\n"])
            + buffer.getvalue()[: self.choice([None] * 6 + [-2, 0])]
        )

    def rate(self, rate_id):
        valid_from = date(2026, 6, 20) + timedelta(days=self.randrange(14))
        eur_rate = self.choice(
            [0.23, 0.25, 0.91, 1e15, None, 0.0, -1.0, float("nan"), float("inf")]
        )
        return rate_id, self.choice(["PLN", "USD", "EUR", "pln"]), valid_from, eur_rate

"""Synthetic input tables with a deliberately high rate of malformed and missing values.

The data includes duplicate keys and rows, tied timestamps, and skew: one customer and one feed subscription
account for a third of the rows.
"""

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from runrate.sources.inputs import BILLING_COLUMNS
from tests.support.records import file_records, write_inputs

BLANKS = (None, "", "  ")
# U+FF5E sorts before U+1F600 by code point, but after it in UTF-16.
EDGE_CASE_TEXTS = (
    "NULL",
    "a,b",
    'say "hi"',
    "back\\slash",
    " padded ",
    "\t",
    "two\nlines",
    "#hash",
    "～",
    "😀",
)
EDGE_CASE_PRICES = (
    "TBD",
    "1,250.00",
    "1e3",
    "+5",
    ".5",
    "5.",
    "-7.50",
    "0",
    " 12.345 ",
    "0.005",
    "999999999.99",
    "١٢",
)
EDGE_CASE_DATES = (
    "2023-02-30",
    "2024-1-5",
    "2024",
    "2024-01-05T00",
    " 2022-03-04 ",
    "2020-02-29",
    "9999-12-31",
)
EDGE_CASE_TIMESTAMPS = (
    "2024-01-01",
    "2024-01-01 24:00:00",
    "2024-01-01T10:00:00",
    " 2023-05-05 05:05:05",
    "2018-11-04 00:30:00",
)
EDGE_CASE_AMOUNTS = (
    math.nan,
    math.inf,
    -math.inf,
    1e12,
    -1e13,
    1.005,
    2.675,
    -0.001,
    -12.5,
    1e7,
)
# A small pool of dates to force ties, including month and year boundaries.
DAYS = tuple(
    date(year, month, day)
    for year in range(2021, 2026)
    for month, day in ((1, 1), (1, 31), (2, 14), (2, 28), (12, 1), (12, 31))
)

PLANS = tuple(f"p{i}" for i in range(6))
CUSTOMERS = tuple(f"c{i}" for i in range(40))
STATUSES = ("active", "active", "active", "cancelled", "trialing", "paused")
COUNTRIES = ("US", "US", "DE", "NA")


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all input tables to ``output_dir``, with three files per table."""
    generator = _RecordGenerator(seed)
    initial_feed = generator.with_repeats([generator.feed_row() for _ in range(700)])
    tables = {
        "raw_billing_subscriptions": generator.with_repeats(
            [generator.billing_row() for _ in range(400)]
        ),
        "raw_billing_updates": generator.with_repeats(
            [generator.billing_row() for _ in range(150)]
        ),
        "raw_customers": generator.with_repeats(
            [generator.customer_row(key) for key in (*CUSTOMERS[:32], *CUSTOMERS[1:6])]
        ),
        "raw_customer_updates": generator.with_repeats(
            [generator.customer_row(generator.choice(CUSTOMERS)) for _ in range(30)]
        ),
        "raw_plans": generator.with_repeats(
            [generator.plan_row(key) for key in (*PLANS[:5], *PLANS[3:5])]
        ),
        "billing_export_files": file_records(
            generator.with_repeats([generator.csv_text() for _ in range(40)])
            + ["", "\n"]
        ),
        "billing_feed": initial_feed,
        "billing_feed_delta": generator.with_repeats(
            [generator.feed_row() for _ in range(200)]
        )
        + initial_feed[:30],
        "raw_plan_updates": [generator.plan_row(key) for key in (*PLANS, PLANS[1])],
        "billing_invoices": [
            generator.invoice_row(invoice_id) for invoice_id in range(600)
        ],
        "billing_refunds": [
            generator.refund_row(refund_id) for refund_id in range(200)
        ],
    }
    return write_inputs(output_dir, tables, files=3)


class _RecordGenerator(Random):
    def with_repeats(self, records: list) -> list:
        return records + self.sample(records, len(records) // 10 + 1)

    def cell(
        self,
        valid_value: object,
        edge_cases: tuple = EDGE_CASE_TEXTS,
        blanks: tuple = BLANKS,
    ) -> object:
        return self.choices(
            [valid_value, self.choice(edge_cases), self.choice(blanks)],
            weights=[86, 7, 7],
        )[0]

    def skewed(self, keys: tuple) -> str:
        return keys[0] if self.random() < 0.4 else self.choice(keys)

    def price(self, multiplier: int = 1) -> object:
        return self.cell(
            f"{self.randrange(1, 40) * 2.53 * multiplier:.2f}", EDGE_CASE_PRICES
        )

    def day(self, fill_rate: float = 1.0) -> object:
        return self.cell(
            str(self.choice(DAYS)) if self.random() < fill_rate else "", EDGE_CASE_DATES
        )

    def time(self) -> object:
        return self.cell(
            f"2024-0{self.randrange(1, 4)}-01 12:00:00", EDGE_CASE_TIMESTAMPS
        )

    def billing_row(self) -> dict:
        return {
            "id": self.cell(f"s{self.randrange(400)}"),
            "customer_id": self.cell(self.skewed(CUSTOMERS)),
            "plan_id": self.cell(self.skewed(PLANS)),
            "status": self.cell(self.choice(STATUSES), ("Active", "canceled")),
            "billing_cycle": self.cell(
                self.choice(("monthly", "annual")), ("Annual", "annual ", "weekly")
            ),
            "monthly_price_usd": self.price(),
            "annual_price_usd": self.price(10),
            "start_date": self.day(),
            "cancelled_date": self.day(0.5),
            "trial_start_date": self.day(0.3),
            "trial_end_date": self.day(0.3),
            "created_at": self.time(),
            "updated_at": self.time(),
        }

    def customer_row(self, customer_id: str) -> dict:
        return {
            "customer_id": (
                customer_id if customer_id == CUSTOMERS[0] else self.cell(customer_id)
            ),
            "customer_name": self.choice((*EDGE_CASE_TEXTS, *BLANKS, "Example Ltd")),
            "country_code": self.cell(self.choice(COUNTRIES)),
            "customer_segment": self.cell(
                self.choice(("SMB", "Mid-Market", "Enterprise"))
            ),
            "industry": self.cell("Retail"),
            "created_at": self.time(),
        }

    def plan_row(self, plan_id: str) -> dict:
        return {
            "plan_id": plan_id if plan_id == PLANS[0] else self.cell(plan_id),
            "plan_name": self.cell("Plan"),
            "plan_tier": self.cell(self.choice(("Starter", "Pro", "Enterprise"))),
            "plan_category": self.cell(self.choice(("Self-Service", "Sales-Assisted"))),
            "base_monthly_price_usd": self.price(),
            "base_annual_price_usd": self.price(10),
            "max_seats": self.cell("5", ("unlimited", " 7 ", "-1", "1234567890")),
            "created_at": self.time(),
        }

    def feed_row(self) -> dict:
        null_only = (None,)
        offset = self.choice(
            (
                timedelta(0),
                timedelta(microseconds=-1),
                timedelta(hours=9),
                timedelta(days=45),
            )
        )
        load_timestamp = (
            datetime.combine(self.choice(DAYS), datetime.min.time()) + offset
        )
        subscription_index = self.skewed(tuple(range(70)))
        customer_id = (
            self.skewed(CUSTOMERS)
            if self.random() < 0.1
            else CUSTOMERS[subscription_index % len(CUSTOMERS)]
        )
        return {
            "subscription_id": self.cell(f"s{subscription_index}"),
            "user_id": self.cell(customer_id, (customer_id.upper(),), BLANKS[:2]),
            "plan_code": self.cell(self.skewed(PLANS)),
            "status": self.cell(
                self.choice(STATUSES), ("Active", "activated", "trial_start")
            ),
            "billing_cycle": self.cell(
                self.choice(("monthly", "annual")), ("Annual", "weekly")
            ),
            "annual_price_usd": self.cell(
                self.choice((None, 120.0, 99.995)), EDGE_CASE_AMOUNTS, null_only
            ),
            "mrr_amount": self.cell(
                self.choice((10.0, 100 / 12)), EDGE_CASE_AMOUNTS, null_only
            ),
            "start_date": self.cell(
                DAYS[subscription_index % len(DAYS)], DAYS, null_only
            ),
            "cancelled_date": self.choice((None, self.choice(DAYS))),
            "country_code": self.cell(self.choice(COUNTRIES)),
            "record_source": self.cell(self.choice(("webhook", "batch"))),
            "load_dts": self.cell(
                load_timestamp, (datetime(2018, 11, 4, 0, 30),), null_only
            ),
        }

    def invoice_row(self, invoice_id: int) -> dict:
        return {
            "invoice_id": invoice_id,
            "subscription_id": self.cell(f"s{self.skewed(tuple(range(200)))}"),
            "term_start": self.cell(
                self.choice(DAYS[:20]), (date(1970, 1, 1),), (None,)
            ),
            "term_end": self.cell(self.choice(DAYS), (date(9999, 12, 31),), (None,)),
        }

    def refund_row(self, refund_id: int) -> dict:
        invoice_id = self.choice((None, 7, self.randrange(700), self.randrange(700)))
        return {
            "refund_id": refund_id,
            "invoice_id": invoice_id,
            "unused_from": self.choice((None, *DAYS)),
        }

    def csv_text(self) -> str:
        header = self.choice(
            (BILLING_COLUMNS, self.sample((*BILLING_COLUMNS, "memo", "status"), k=13))
        )
        rows = [
            self.billing_row() | {"memo": self.choice(EDGE_CASE_TEXTS)}
            for _ in range(self.randrange(8))
        ]
        lines = [
            self.csv_line(fields)
            for fields in (
                header,
                *([row[name] or "" for name in header] for row in rows),
            )
        ]
        line_end = self.choice(("\n", "\r\n"))
        return (
            self.choice(("", "", "﻿"))
            + line_end.join(lines)
            + self.choice(("", line_end))
        )

    def csv_line(self, fields: list[str]) -> str:
        quoted = ",".join('"' + field.replace('"', '""') + '"' for field in fields)
        line = self.choice((quoted, ",".join(fields)))
        return self.cell(
            line, (line + ",extra", line + ',"open', line[:20], line + "\r"), ("", " ")
        )

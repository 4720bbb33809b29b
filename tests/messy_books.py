"""Generate small accounting datasets with a high rate of data quality issues.

All names, payments and files are synthetic, and many are deliberately corrupted. Values are sampled from
small pools so that duplicate keys, ties and boundary values are common.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta

from tillbook.sources.feeds import (
    CARD,
    FEEDS,
    MAIN,
    PAYROLL,
    REGISTER,
    SALES,
    SECONDARY,
    UPLOADS,
)

_BAD_DATES = ["", "pending", "2022-02-30", "13/1/2022", "2022-1-5"]
_BAD_DATES += [" 2022-03-04", "2022-03-04\n", "3/4/22", "٢٠٢٢-٠١-٠١"]
_AMOUNTS = [
    "0.00",
    "0.01",
    "0.05",
    "3.00",
    "3.60",
    "10.00",
    "10.00",
    "40.00",
    "99.99",
    "250.00",
    "-7.25",
]
_TYPES = ["Debit"] * 6 + ["Credit"] * 4 + ["debit", " Credit"]
_CATEGORIES = ["Sales Revenue"] * 5 + ["Internal Transfer"] * 3
_CATEGORIES += ["COGS", "Operating Expense", "Payroll", "Taxes", "cogs"]
_TEXTS = [
    "Deposit",
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash",
    "Éclair ☕",
    "𝒜stral",
    "ｚ",
    "long " * 500,
]
_VENDORS = ["Facebook Ads", "Local Print Shop", "Utility Company", "Payment to CC"]
_VENDORS += [
    "coffee supplier #2",
    "Cofee Supplier",
    *["Coffee Supplier"] * 4,
    *_TEXTS[:5],
]
_TIMES = [
    "06:00:00",
    "6:00:00",
    "11:59:59",
    "12:00:00",
    "17:30:00",
    "21:59:59",
    "02:30:00",
]
_TIMES += ["24:00:00", "noon", "7:5:00"]


def generate_raw_tables(seed):
    """Generate rows for all seven raw tables, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_date():
        # Skew half of the rows into a few days around a daylight saving time transition.
        if rng.random() < 0.5:
            return date(2023, 3, 8) + timedelta(rng.randrange(8))
        return date(2021, 11, 1) + timedelta(rng.randrange(850))

    def make_date_string(day):
        variants = [
            day.isoformat(),
            f"{day.month}/{day.day}/{day.year}",
            f"{day:%m/%d/%Y}",
        ]
        return choice(_BAD_DATES if rng.random() < 0.03 else variants)

    def random_balance():
        return choice(
            ["-50.00", "0.00", "40.00", "50.00", "900.00", "5000.00", "10000000000.00"]
        )

    def make_bank_row(row_id, date_str):
        return (
            row_id,
            date_str,
            choice(_TEXTS),
            choice(_CATEGORIES),
            choice(_TYPES),
            choice(_AMOUNTS),
            random_balance(),
        )

    def make_card_row(row_id, date_str):
        return (
            row_id,
            date_str,
            choice(_VENDORS),
            choice(_TYPES),
            choice(_AMOUNTS),
            random_balance(),
        )

    def make_sales_row(row_id, date_str):
        product_id = choice([1, 1, 1, 2**40, -4, *range(2, 12)])
        category = choice(["Coffee", "Coffee", "coffee"]) if product_id == 1 else "Tea"
        attrs = category, f"Type {product_id % 3}", _TEXTS[product_id % 9]
        return (
            2**33 + row_id,
            date_str,
            choice(_TIMES),
            choice([1, 1, 2, 3, 0, -1]),
            choice(_AMOUNTS),
            product_id,
            *attrs,
        )

    def make_payroll_row(row_id, date_str):
        role_and_pay_type = choice(["Barista"] * 4 + ["Manager"]), choice(
            ["Employee Pay"] * 6 + ["Contractor Pay", "Bonus"]
        )
        account = choice(["Checking Secondary"] * 6 + ["Checking Main", "Cash"])
        return (
            row_id % 12,
            f"Worker {row_id % 4}",
            *role_and_pay_type,
            account,
            date_str,
            choice(_AMOUNTS),
        )

    def generate_feed_rows(make_row, count):
        rows = []
        for _ in range(count):
            event_date = random_date()
            record = make_row(rng.randrange(2 * count), make_date_string(event_date))
            delay = timedelta(
                hours=choice([8, 30, 36, 100, 3000]), microseconds=choice([0, 0, 1])
            )
            metadata = (
                choice([1, 1, 1, 2, 2, 3, 4, 5, 99]),
                datetime.combine(event_date, datetime.min.time()) + delay,
            )
            rows.append(
                (
                    *[None if rng.random() < 0.03 else value for value in record],
                    *metadata,
                )
            )
        return rows + rng.sample(rows, count // 20)

    tables = {
        MAIN.name: generate_feed_rows(make_bank_row, 900),
        SECONDARY.name: generate_feed_rows(make_bank_row, 300),
        CARD.name: generate_feed_rows(make_card_row, 500),
        SALES.name: generate_feed_rows(make_sales_row, 1200),
        PAYROLL.name: generate_feed_rows(make_payroll_row, 300),
    }
    month_ends = [date(2022, month, 1) - timedelta(1) for month in (2, 3, 4, 5, 9)]
    tables[CARD.name] += [
        (
            -1 - i,
            due_date.isoformat(),
            "Music Licence",
            "Debit",
            "9.99",
            "0.00",
            2,
            datetime(2022, 9, 2),
        )
        for i, due_date in enumerate(month_ends)
    ]
    tables[UPLOADS] = _generate_uploads(rng, tables)
    parent_ids = {1: 2, 2: 3, 3: 1, 4: 2, 5: 4, 6: 5, 7: 7, 8: 404, 9: None, 10: 9}
    tables[REGISTER] = [
        (
            business_id,
            f"Shop {business_id}",
            choice(["North", "South", None]),
            choice(["Kiosk", None]),
            parent_id,
        )
        for business_id, parent_id in parent_ids.items()
    ]
    return tables


def _generate_uploads(rng, tables):
    files = [
        (feed.name, _generate_statement_csv(rng, feed, tables[feed.name]))
        for feed in (*FEEDS, MAIN)
        for _ in range(6)
    ]
    files += [
        (MAIN.name, ""),
        (MAIN.name, "\N{BYTE ORDER MARK}"),
        (CARD.name, "\n1,2\n"),
    ]
    files += [("loyalty_cards", "id,points\n1,2.5\n")]
    files += rng.sample(files, 12)
    return [
        (
            file_id,
            rng.choice([1, 1, 2]),
            feed_name,
            "statement.csv",
            datetime(2023, rng.randint(1, 4), 1),
            content,
        )
        for file_id, (feed_name, content) in enumerate(files)
    ]


def _generate_statement_csv(rng, feed, rows):
    header = [name for name in feed.columns if rng.random() < 0.95] + rng.choice(
        [[], ["memo"], ["amount", ""]]
    )
    rng.shuffle(header)
    edge_case_values = [
        "$4.50",
        "n/a",
        "1.005",
        "+5",
        " 5",
        "007",
        "-0",
        "5.",
        "3000000000",
        "9" * 17,
        "9" * 25,
        "77.70",
    ]
    lines = [header]
    for row in rng.sample(rows[:60], rng.randrange(12)):
        record = dict(zip(feed.columns, row))
        fields = [
            (
                rng.choice(edge_case_values)
                if rng.random() < 0.05
                else record.get(name, "note")
            )
            for name in header
        ]
        lines.append(
            rng.choice(
                [fields] * 12
                + [fields[:2], [*fields, "more"], [], header, ["End of statement"]]
            )
        )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    ).writerows(lines)
    return rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()

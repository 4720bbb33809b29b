"""Configurable business rules passed to every job, and their defaults."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from decimal import Decimal
from typing import Any, NamedTuple

DEBIT = "Debit"
CREDIT = "Credit"

SALES_REVENUE = "Sales Revenue"
COGS = "COGS"
OPERATING_EXPENSE = "Operating Expense"
WAGES = "Payroll"
MARKETING = "Marketing"
UTILITIES = "Utilities"
SUPPLIES = "Supplies & COGS"
INTERNAL_TRANSFER = "Internal Transfer"
OTHER = "Other"

EMPLOYEE_PAY = "Employee Pay"
CONTRACTOR_PAY = "Contractor Pay"

CRITICAL = "CRITICAL"
EXPENSE_SPIKE = "EXPENSE_SPIKE"
INCOME_DROP = "INCOME_DROP"
WARNING = "WARNING"
STARTUP_PERIOD = "STARTUP_PERIOD"
HEALTHY = "HEALTHY"

# Severity of each shortage flag. A month needs a suggestion when its severity is above zero.
SEVERITIES = {
    CRITICAL: 4,
    EXPENSE_SPIKE: 3,
    INCOME_DROP: 2,
    WARNING: 1,
    STARTUP_PERIOD: 0,
    HEALTHY: 0,
}


class Account(NamedTuple):
    key: int
    name: str
    type: str


class Category(NamedTuple):
    key: int
    name: str
    type: str


class Daypart(NamedTuple):
    name: str
    first_hour: int
    last_hour: int
    label: str


# The three accounts that every business holds.
MAIN_ACCOUNT = Account(1, "Checking Main", "Checking")
WAGE_ACCOUNT = Account(2, "Checking Secondary", "Checking")
CARD_ACCOUNT = Account(3, "Credit Card", "Credit Card")

# Reporting categories for ledger transactions.
CATEGORIES = (
    Category(101, SALES_REVENUE, "Income"),
    Category(102, COGS, "Expense"),
    Category(103, OPERATING_EXPENSE, "Expense"),
    Category(104, WAGES, "Expense"),
    Category(105, MARKETING, "Expense"),
    Category(106, UTILITIES, "Expense"),
    Category(107, SUPPLIES, "Expense"),
    Category(108, INTERNAL_TRANSFER, "Transfer"),
    Category(109, OTHER, "Other"),
)

# Maps known credit card vendors to categories. Vendor names must match exactly.
VENDOR_CATEGORIES = {
    "Facebook Ads": MARKETING,
    "Local Print Shop": MARKETING,
    "Utility Company": UTILITIES,
    "Coffee Supplier": SUPPLIES,
    "Payment to CC": INTERNAL_TRANSFER,
}

# Time-of-day buckets for business hours. Both bounds are inclusive.
DAYPARTS = (
    Daypart("morning", 6, 11, "Morning (6-11am)"),
    Daypart("lunch", 12, 14, "Lunch (12-2pm)"),
    Daypart("afternoon", 15, 17, "Afternoon (3-5pm)"),
    Daypart("evening", 18, 21, "Evening (6-9pm)"),
)


@dataclass(frozen=True)
class ShortageRules:
    """Thresholds for flagging at-risk months. The three factors multiply a baseline, using exact decimal arithmetic."""

    baseline_months: int = 3
    startup_months: int = 3
    cash_buffer: Decimal = Decimal("1.5")
    expense_spike: Decimal = Decimal("1.2")
    income_drop: Decimal = Decimal("0.8")

    def __post_init__(self) -> None:
        if self.baseline_months < 1:
            raise ValueError("baseline_months must be at least 1")
        for field_name in ("cash_buffer", "expense_spike", "income_drop"):
            object.__setattr__(
                self, field_name, Decimal(str(getattr(self, field_name)))
            )

    @property
    def explanations(self) -> dict[str, str]:
        """User-facing explanation of each shortage flag."""
        spike_pct = float(self.expense_spike - 1) * 100
        drop_pct = float(1 - self.income_drop) * 100
        return {
            CRITICAL: "Net cash flow is negative - spent more than earned",
            EXPENSE_SPIKE: f"Expenses are {spike_pct:g}%+ above the {self.baseline_months}-month average",
            INCOME_DROP: f"Revenue dropped {drop_pct:g}%+ below the {self.baseline_months}-month average",
            WARNING: f"Balance below {self.cash_buffer}x monthly expenses - low buffer",
            STARTUP_PERIOD: (
                f"Business is in its first {self.startup_months} months - "
                "not enough history for a reliable baseline yet"
            ),
            HEALTHY: "No issues detected",
        }


@dataclass(frozen=True)
class Rules:
    """Configurable bookkeeping policies.

    Payroll has no payment IDs, so by default payments to the same employee on the same date are treated as duplicates.
    List columns such as `type` and `amount` in `payments_differ_by` to add them to the deduplication key.

    A month's closing balance comes from the main account's last transaction, ordered by date and ID. If IDs do not
    increase in posting order, set `sequence_column` to an extra column that does.
    """

    date_formats: tuple[str, ...] = ("yyyy-MM-dd", "M/d/yyyy")
    calendar_start: date = date(2022, 1, 1)
    calendar_end: date = date(2023, 12, 31)
    categories: tuple[Category, ...] = CATEGORIES
    vendor_categories: Mapping[str, str] = field(default_factory=VENDOR_CATEGORIES.copy)
    dayparts: tuple[Daypart, ...] = DAYPARTS
    shortage: ShortageRules = ShortageRules()
    payments_differ_by: tuple[str, ...] = ()
    sequence_column: str = "transaction_id"

    def __post_init__(self) -> None:
        for field_name in (
            "date_formats",
            "categories",
            "dayparts",
            "payments_differ_by",
        ):
            object.__setattr__(self, field_name, tuple(getattr(self, field_name)))
        if not self.date_formats:
            raise ValueError("at least one date format is needed")
        if self.calendar_start > self.calendar_end:
            raise ValueError("the calendar must not end before it starts")
        if len(self.category_keys) < len(self.categories):
            raise ValueError("category names must be distinct")
        if OTHER not in self.category_keys:
            raise ValueError(
                f"the categories must include {OTHER!r}, which takes all unknown ones"
            )

    @property
    def category_keys(self) -> dict[str, int]:
        return {category.name: category.key for category in self.categories}

    def to_json(self) -> str:
        """Serialize all rules to JSON, in the structure that `from_dict` expects."""
        return json.dumps(asdict(self), default=str, indent=2)

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> Rules:
        """Build rules from a mapping of plain values, such as parsed JSON. Omitted settings use their defaults."""
        parsers = {
            "date_formats": tuple,
            "calendar_start": date.fromisoformat,
            "calendar_end": date.fromisoformat,
            "categories": lambda rows: tuple(Category(*row) for row in rows),
            "vendor_categories": dict,
            "dayparts": lambda rows: tuple(Daypart(*row) for row in rows),
            "shortage": lambda values: ShortageRules(**values),
            "payments_differ_by": tuple,
            "sequence_column": str,
        }
        unknown_keys = sorted(settings.keys() - parsers.keys())
        if unknown_keys:
            raise ValueError(f"unknown rules: {', '.join(unknown_keys)}")
        return cls(**{name: parsers[name](value) for name, value in settings.items()})


DEFAULT_RULES = Rules()
"""Used when the caller passes no rules. Resolves to the warehouse's stored rules, if it has any."""

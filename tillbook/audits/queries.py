"""Entry points that run each audit against a folder of raw tables or a warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.audits import card, completeness, ledger, reconciliation, transfers
from tillbook.books import open_books
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.session import run_concurrently
from tillbook.sources.feeds import CARD, MAIN, PAYROLL, SECONDARY


def _load_charges(spark: SparkSession, folder: str, rules: Rules) -> DataFrame:
    books = open_books(spark, folder, rules)
    return card.filter_charges(books.cleaned(CARD), books.rules)


def star_integrity_audit(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the count and total amount of fact rows with a missing or ambiguous dimension match."""
    books = open_books(spark, folder, rules)
    builders = [
        lambda: {"fact_sales": books.fact_sales(), "dim_product": books.dim_product()},
        lambda: {
            "fact_payroll": books.fact_payroll(),
            "dim_employee": books.dim_employee(),
        },
        lambda: {"fact_transactions": books.transactions()},
    ]
    sales_tables, payroll_tables, ledger_tables = run_concurrently(
        spark, lambda build: build(), builders
    )
    return completeness.star_integrity_audit(
        {**sales_tables, **payroll_tables, **ledger_tables}, books.rules
    )


def feed_coverage_gaps(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find months in which a business has no rows in a feed, with the spend omitted from its summary as a result."""
    books = open_books(spark, folder, rules)
    return completeness.feed_coverage_gaps(books.cleaned_feeds(), books.rules)


def month_close_completeness(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    wait_days: Sequence[int] = (1, 3, 7, 30),
) -> DataFrame:
    """Measure each feed's missing data at several cutoffs after month end, to help choose when to close the month."""
    books = open_books(spark, folder, rules)
    records_by_feed = {
        feed: completeness.with_first_arrival(
            cleaned, books.raw(feed), feed, books.rules
        )
        for feed, cleaned in books.cleaned_feeds().items()
    }
    return completeness.month_close_completeness(records_by_feed, wait_days)


def balance_breaks(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find ledger lines whose running balance does not reconcile with the previous line."""
    return ledger.balance_breaks(open_books(spark, folder, rules).transactions())


def ledger_audit_sample(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES, num_points: int = 50
) -> DataFrame:
    """Draw a deterministic sample of each business's ledger lines, weighted by absolute amount."""
    return ledger.audit_sample(
        open_books(spark, folder, rules).transactions(), num_points
    )


def pos_deposit_reconciliation(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile POS revenue with bank deposits by business and month."""
    books = open_books(spark, folder, rules)
    return reconciliation.reconcile_deposits(
        books.sale_lines(), books.transactions(MAIN)
    )


def payroll_bank_reconciliation(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile the payroll register with bank wage payments by business, account and month."""
    books = open_books(spark, folder, rules)
    return reconciliation.reconcile_payroll(
        books.cleaned(PAYROLL), books.transactions(MAIN, SECONDARY)
    )


def transfer_matching(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES, max_days: int = 3
) -> DataFrame:
    """Match outbound transfers from the main account to inbound transfers, keeping unmatched rows from both sides."""
    return transfers.match_transfers(
        open_books(spark, folder, rules).transactions(), max_days
    )


def double_card_charges(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES, max_days: int = 3
) -> DataFrame:
    """Find suspected duplicate card charges."""
    return card.find_duplicate_charges(_load_charges(spark, folder, rules), max_days)


def recurring_charges(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find monthly subscriptions and bills on each business's card, with their next due dates."""
    return card.recurring_charges(_load_charges(spark, folder, rules))


def unusual_card_charges(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find card charges far above the median for their business and vendor."""
    return card.find_outlier_charges(_load_charges(spark, folder, rules))

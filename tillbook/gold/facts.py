"""The three detail fact tables. Dimension key lookups never drop or duplicate rows.

Date, account and category keys are derived from the same rules as their dimensions, so they are computed inline.
Only product and employee keys require a join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from tillbook.functions.dates import date_key, month_key
from tillbook.functions.money import MONEY_TYPE, total
from tillbook.functions.text import lookup_value
from tillbook.gold.dimensions import PRODUCT_COLUMNS
from tillbook.operators.frames import union_by_name
from tillbook.operators.joins import join_dimension
from tillbook.rules import DEFAULT_RULES, OTHER, Rules
from tillbook.sources.feeds import ACCOUNTS, CARD, Feed

FACT_TRANSACTIONS_COLUMNS = (
    "transaction_id",
    "date_key",
    "date",
    "account_key",
    "account_name",
    "category_key",
    "category_name",
    "type",
    "description",
    "amount",
    "signed_amount",
    "balance",
    "business_id",
)
FACT_SALES_COLUMNS = (
    "transaction_id",
    "date_key",
    "date",
    "month_key",
    "product_key",
    *PRODUCT_COLUMNS,
    "transaction_qty",
    "unit_price",
    "revenue",
    "hour",
    "business_id",
)


def vendor_category(vendor: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Look up a vendor's category by exact name match, defaulting to `Other`."""
    return lookup_value(vendor, rules.vendor_categories, OTHER)


def categorize_vendors(
    card_transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add a vendor-based `category` column to card transactions. Bank transactions already have one."""
    return card_transactions.withColumn(
        "category", vendor_category(col("vendor"), rules)
    )


def unify_ledgers(
    ledgers: Mapping[Feed, DataFrame], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union the cleaned ledgers into a common schema, tagging each row with its account.

    Card transactions use the vendor as the description. If any ledger has string IDs, all IDs are cast to string.
    """
    has_string_ids = any(
        dict(df.dtypes)["transaction_id"] == "string" for df in ledgers.values()
    )

    def select_common_columns(feed: Feed, df: DataFrame) -> DataFrame:
        if feed is CARD:
            df = categorize_vendors(df, rules).withColumn("description", col("vendor"))
        return df.select(
            (
                col("transaction_id").cast("string")
                if has_string_ids
                else "transaction_id"
            ),
            "date",
            lit(ACCOUNTS[feed].key).cast("bigint").alias("account_key"),
            lit(ACCOUNTS[feed].name).alias("account_name"),
            "category",
            "type",
            "description",
            *[
                col(column).cast(MONEY_TYPE)
                for column in ("amount", "signed_amount", "balance")
            ],
            "business_id",
        )

    return union_by_name(
        select_common_columns(feed, df) for feed, df in ledgers.items()
    )


def fact_transactions(
    ledgers: Mapping[Feed, DataFrame], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the transaction fact from all ledger rows. Unknown categories keep their name and get the `Other` key."""
    category_key = lookup_value(
        col("category"), rules.category_keys, rules.category_keys[OTHER]
    )
    dimension_columns = {
        "date_key": date_key(col("date"), rules),
        "category_key": category_key.cast("bigint"),
        "category_name": col("category"),
    }
    return (
        unify_ledgers(ledgers, rules)
        .withColumns(dimension_columns)
        .select(*FACT_TRANSACTIONS_COLUMNS)
    )


def sale_lines(sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return cleaned sales with every sales fact column except the product key, which no report needs."""
    date_col = col("transaction_date")
    return sales.withColumns(
        {
            "date_key": date_key(date_col, rules),
            "date": date_col,
            "month_key": month_key(date_col),
        }
    )


def fact_sales(
    sales: DataFrame,
    product_keys: DataFrame,
    rules: Rules = DEFAULT_RULES,
    keep: Sequence[str] = (),
    keys_fit: bool = False,
) -> DataFrame:
    """Build the sales fact from cleaned sales, retaining any extra columns listed in `keep`.

    `product_keys` must have one row per product. Set `keys_fit` to skip the size check when the keys are already
    known to be small enough to broadcast.
    """
    sales_with_keys = join_dimension(
        sale_lines(sales, rules), product_keys, ["product_id"], known_to_fit=keys_fit
    )
    return sales_with_keys.select(*FACT_SALES_COLUMNS, *keep)


def monthly_pay(payroll: DataFrame) -> DataFrame:
    """Aggregate payments into payroll fact rows without the employee key, which no report needs."""
    month = month_key("pay_date").alias("month_key")
    return payroll.groupBy(
        "business_id", month, "employee_id", "employee_name", "role", "type"
    ).agg(total("amount").alias("total_paid"), count("*").alias("num_payments"))


def fact_payroll(payroll: DataFrame, employee_keys: DataFrame) -> DataFrame:
    """Build the payroll fact by business, month and employee. `employee_keys` must have one row per employee."""
    return join_dimension(monthly_pay(payroll), employee_keys, ["employee_id"]).select(
        "business_id",
        "month_key",
        "employee_id",
        "employee_key",
        "employee_name",
        "role",
        "type",
        "total_paid",
        "num_payments",
    )

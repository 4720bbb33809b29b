"""Feed schemas and keys. These definitions drive ingestion, cleaning and validation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import MONEY_TYPE
from tillbook.rules import CARD_ACCOUNT, MAIN_ACCOUNT, WAGE_ACCOUNT

# Added to every row at ingestion: the owning business and the arrival timestamp.
METADATA_COLUMNS = {"business_id": "bigint", "received_at": "timestamp_ntz"}

# Column holding a JSON object with the raw text of values that could not be cast to their declared types.
UNREADABLE = "unreadable_text"

UPLOADS = "feed_files"
UPLOADS_SCHEMA = "file_id bigint, business_id bigint, feed string, file_name string, received_at timestamp_ntz, content string"
REGISTER = "businesses"


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of a source feed.

    `columns` maps the source file's columns to their types. `key` identifies a record. `money_column` is the raw
    column summed for control totals, and `value_column` is its cleaned counterpart.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ("transaction_id",)
    date_column: str = "date"
    money_column: str = "amount"
    value_column: str = "signed_amount"

    @property
    def id_column(self) -> str:
        return self.key[0]

    @property
    def stamped_columns(self) -> dict[str, str]:
        return {**self.columns, **METADATA_COLUMNS}

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.stamped_columns.items()
        )

    def __repr__(self) -> str:
        return f"Feed({self.name})"


_CHECKING_COLUMNS = {
    "transaction_id": "bigint",
    "date": "string",
    "description": "string",
    "category": "string",
    "type": "string",
    "amount": MONEY_TYPE,
    "balance": MONEY_TYPE,
}

MAIN = Feed("checking_main", _CHECKING_COLUMNS)
SECONDARY = Feed("checking_secondary", _CHECKING_COLUMNS)
CARD = Feed(
    "credit_card",
    {
        "transaction_id": "bigint",
        "date": "string",
        "vendor": "string",
        "type": "string",
        "amount": MONEY_TYPE,
        "balance": MONEY_TYPE,
    },
)
SALES = Feed(
    "pos_transactions",
    {
        "transaction_id": "bigint",
        "transaction_date": "string",
        "transaction_time": "string",
        "transaction_qty": "int",
        "unit_price": MONEY_TYPE,
        "product_id": "bigint",
        "product_category": "string",
        "product_type": "string",
        "product_detail": "string",
    },
    date_column="transaction_date",
    money_column="unit_price",
    value_column="revenue",
)
PAYROLL = Feed(
    "payroll_payments",
    {
        "employee_id": "bigint",
        "employee_name": "string",
        "role": "string",
        "type": "string",
        "account": "string",
        "pay_date": "string",
        "amount": MONEY_TYPE,
    },
    key=("employee_id", "pay_date"),
    date_column="pay_date",
    value_column="amount",
)

FEEDS = (MAIN, SECONDARY, CARD, SALES, PAYROLL)
ACCOUNTS = {MAIN: MAIN_ACCOUNT, SECONDARY: WAGE_ACCOUNT, CARD: CARD_ACCOUNT}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table from `<folder>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")

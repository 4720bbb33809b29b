"""Entry points that ingest and validate the uploaded statements in an input data folder.

Tables are written to `warehouse` (a scratch warehouse by default).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.sources import bronze, raw_lines, validation
from tillbook.sources.feeds import (
    CARD,
    MAIN,
    PAYROLL,
    SALES,
    SECONDARY,
    UPLOADS,
    Feed,
    read_table,
)
from tillbook.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _ingest(
    spark: SparkSession, folder: str, feed: Feed, target: Warehouse | None
) -> DataFrame:
    """Overwrite the upload partition of the feed's bronze table. Rows loaded directly from the feed are preserved."""
    table = (target or Warehouse.scratch(spark)).bronze(feed.name)
    records_df = bronze.from_uploads(read_table(spark, folder, UPLOADS), feed, table)
    table.replace_partitions(records_df, [(bronze.FROM_UPLOAD,)], rebalance=False)
    return bronze.uploaded_rows(table.read()).select(
        *feed.columns, "business_id", "file_id"
    )


def ingest_checking_main(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load uploaded main checking account statements into their bronze table."""
    return _ingest(spark, folder, MAIN, warehouse)


def ingest_checking_secondary(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load uploaded secondary (payroll) account statements into their bronze table."""
    return _ingest(spark, folder, SECONDARY, warehouse)


def ingest_credit_card(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load uploaded credit card statements into their bronze table."""
    return _ingest(spark, folder, CARD, warehouse)


def ingest_sales(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load uploaded POS exports into their bronze table."""
    return _ingest(spark, folder, SALES, warehouse)


def ingest_payroll(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load uploaded payroll exports into their bronze table."""
    return _ingest(spark, folder, PAYROLL, warehouse)


def lossless_raw_load(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write all uploaded fields as text to the bronze table `upload_lines`, and log counts of unparseable numbers."""
    table = (warehouse or Warehouse.scratch(spark)).bronze("upload_lines")
    lines_df = table.overwrite(
        raw_lines.parse_raw_lines(read_table(spark, folder, UPLOADS)), rebalance=False
    )
    for feed, column, count in sorted(
        raw_lines.count_unreadable_by_column(lines_df).collect()
    ):
        logger.warning(
            "%d values of %s in uploads of %s are unreadable", count, column, feed
        )
    unreadable_count = size("unreadable").alias("unreadable_values")
    lineage_columns = "file_id", "line_number", "business_id", "feed"
    return lines_df.select(
        *lineage_columns, "id_text", "money_text", unreadable_count, "line_money"
    )


def validate_feed_files(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write rejected upload records to the bronze table `quarantine`, and return a per-file validation report."""
    uploads_df = read_table(spark, folder, UPLOADS)
    quarantine = (warehouse or Warehouse.scratch(spark)).bronze("quarantine")
    return validation.build_validation_report(
        uploads_df,
        quarantine.overwrite(validation.find_rejected_records(uploads_df, rules)),
    )


def infer_file_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns of every uploaded file, with types inferred from their values."""
    return validation.infer_schemas(read_table(spark, folder, UPLOADS))

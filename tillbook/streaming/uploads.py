"""Exactly-once streaming ingestion of uploaded statements.

Records are appended to each feed's bronze table, and corrections propagate to the existing silver and gold tables.
Every file is recorded in `upload_register`, which is partitioned by batch so a replay overwrites its own entries.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, sha2
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.money import total_or_zero
from tillbook.operators.frames import union_by_name
from tillbook.plans.loads import load_statements
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.sources.bronze import uploaded_rows
from tillbook.sources.feeds import FEEDS, UPLOADS, UPLOADS_SCHEMA
from tillbook.storage.scratch import temporary_stages
from tillbook.storage.table import Table
from tillbook.storage.warehouse import Warehouse
from tillbook.streaming.landing import LandingZone

_UPLOAD_DEDUP_KEY = ["business_id", "feed", "digest"]


def _register(warehouse: Warehouse) -> Table:
    return warehouse.bronze("upload_register")


def start_uploads(
    warehouse: Warehouse, landing: LandingZone, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Start a stream that loads uploaded statements, deduplicated by business, feed and content hash."""
    uploads = landing.read(warehouse.spark, UPLOADS, UPLOADS_SCHEMA)
    return landing.start(
        uploads, warehouse, "uploads", partial(load_uploads, warehouse, rules=rules)
    )


def load_uploads(
    warehouse: Warehouse,
    uploads: DataFrame,
    batch_id: int,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Load one batch of uploads. The register is written last, so files are marked loaded only once stored."""
    register = _register(warehouse)
    batch_partitions = [(batch_id,)]
    batch_columns = {"batch_id": lit(batch_id).cast("bigint")}
    with temporary_stages(warehouse.spark) as stage:
        uploads = stage(uploads.withColumn("digest", sha2("content", 256)))
        new_file_ids_df = stage(_deduplicate_uploads(uploads, register, batch_id))
        load_statements(
            warehouse, uploads.join(new_file_ids_df, "file_id", "semi"), rules
        )
        entries_df = uploads.drop("content").join(
            new_file_ids_df.withColumn("loaded", lit(True)), "file_id", "left"
        )
        register.replace_partitions(
            entries_df.fillna(False, ["loaded"]).withColumns(batch_columns),
            batch_partitions,
        )


def _deduplicate_uploads(
    uploads: DataFrame, register: Table, batch_id: int
) -> DataFrame:
    """Return one file id per distinct upload to a known feed, excluding uploads loaded by other batches."""
    valid_df = uploads.filter(col("feed").isin([feed.name for feed in FEEDS]))
    deduped_df = valid_df.groupBy(*_UPLOAD_DEDUP_KEY).agg(
        F.min("file_id").alias("file_id")
    )
    if register.exists():
        already_loaded_df = register.read().filter(
            col("loaded") & (col("batch_id") != batch_id)
        )
        deduped_df = deduped_df.join(already_loaded_df, _UPLOAD_DEDUP_KEY, "anti")
    return deduped_df.select("file_id")


def upload_totals(warehouse: Warehouse) -> DataFrame:
    """Return the files received, files loaded, rows loaded and total amount to date, per business and feed."""
    dfs = [_register(warehouse).read().select("business_id", "feed", "loaded")]
    for feed in FEEDS:
        feed_df = uploaded_rows(warehouse.bronze(feed.name).read()).withColumn(
            "feed", lit(feed.name)
        )
        dfs.append(
            feed_df.select("business_id", "feed", col(feed.money_column).alias("money"))
        )
    is_data_row = isnull("loaded")
    return (
        union_by_name(dfs, fill_missing=True)
        .groupBy("business_id", "feed")
        .agg(
            count_if(~is_data_row).alias("files_received"),
            count_if("loaded").alias("files_loaded"),
            count_if(is_data_row).alias("rows_loaded"),
            total_or_zero("money").alias("total_money"),
        )
    )

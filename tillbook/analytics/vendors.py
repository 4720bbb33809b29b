"""Fuzzy clustering of card vendor names, and net spend per canonical vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    md5,
    min_by,
    nullif,
    regexp_replace,
    struct,
    year,
)

from tillbook.functions.money import total_or_zero
from tillbook.gold.facts import vendor_category
from tillbook.operators.components import connected_components
from tillbook.operators.joins import join_dimension
from tillbook.operators.near_match import find_one_edit_pairs
from tillbook.rules import CREDIT, DEBIT, DEFAULT_RULES, INTERNAL_TRANSFER, OTHER, Rules
from tillbook.storage.scratch import stage


def cluster_vendor_names(
    card: DataFrame, rules: Rules = DEFAULT_RULES, min_letters: int = 8
) -> DataFrame:
    """Map each vendor name in the cleaned card feed to its cluster's most frequent name and that name's category.

    Names are normalized to lowercase letters, which removes branch numbers and punctuation. Normalized names are linked
    if they are equal, or one edit apart and at least `min_letters` long. Each connected component is a cluster.
    """
    normalized_name = regexp_replace(lower("vendor"), r"\P{L}+", "")
    # Equal normalized names share a node. A name without letters uses its raw value, which cannot collide with them.
    node_id = md5(coalesce(nullif(normalized_name, lit("")), "vendor"))
    vendor_counts = (
        card.dropna(subset=["vendor"])
        .groupBy("vendor")
        .agg(count("*").alias("num_rows"))
    )
    names = stage(vendor_counts.withColumns({"text": normalized_name, "node": node_id}))

    match_candidates = (
        names.filter(length("text") >= min_letters).select("node", "text").distinct()
    )
    components = connected_components(find_one_edit_pairs(match_candidates))
    clustered = join_dimension(names, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )
    clusters = clustered.groupBy("component").agg(
        min_by("vendor", struct(-col("num_rows"), "vendor")).alias("canonical_vendor"),
        count("*").alias("cluster_size"),
    )
    return join_dimension(clustered, clusters, ["component"]).select(
        "vendor",
        "num_rows",
        "canonical_vendor",
        "cluster_size",
        vendor_category(col("canonical_vendor"), rules).alias("suggested_category"),
    )


def net_vendor_spend(card: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compute spend net of refunds per business, year and canonical vendor.

    The standard vendor report neither merges spellings nor subtracts refunds, so it understates large suppliers and
    overstates returned orders. `clusters` is the output of `cluster_vendor_names`. Card repayments are excluded under
    any spelling. Rows without a date or vendor are grouped under a null year or vendor.
    """
    is_charge = col("type") == DEBIT
    is_refund = col("type") == CREDIT
    spend_by_spelling = stage(
        card.filter(is_charge | is_refund)
        .groupBy("business_id", year("date").alias("calendar_year"), "vendor")
        .agg(
            total_or_zero("amount", is_charge).alias("charged"),
            total_or_zero("amount", is_refund).alias("refunded"),
        )
    )
    return (
        join_dimension(
            spend_by_spelling,
            clusters.select("vendor", "canonical_vendor", "suggested_category"),
            ["vendor"],
        )
        .fillna(OTHER, ["suggested_category"])
        .filter(col("suggested_category") != INTERNAL_TRANSFER)
        .groupBy(
            "business_id", "calendar_year", "canonical_vendor", "suggested_category"
        )
        .agg(
            count("vendor").alias("spellings"),
            total_or_zero("charged").alias("charged"),
            total_or_zero("refunded").alias("refunded"),
            total_or_zero(col("charged") - col("refunded")).alias("net_spend"),
        )
    )

"""Check transfer matching and vendor name clustering against brute force, as SQL cannot express their results."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest

from tests.brute_force import components_of, is_one_edit_apart
from tests.support import assert_same_rows, write_raw_tables
from tillbook.analytics.queries import net_vendor_spend, vendor_name_clusters
from tillbook.audits.queries import transfer_matching
from tillbook.books import Books
from tillbook.rules import VENDOR_CATEGORIES
from tillbook.sources.feeds import CARD, MAIN, SECONDARY


def match_transfers_sequentially(transactions_df, max_days):
    transfers = [
        txn
        for txn in transactions_df.collect()
        if txn.category_name == "Internal Transfer"
        and None not in (txn.transaction_id, txn.date, txn.amount)
    ]
    transfers.sort(key=lambda txn: (txn.date, txn.account_key, txn.transaction_id))
    unmatched_inbound = [
        txn for txn in transfers if txn.account_key != 1 and txn.type != "Debit"
    ]
    for outbound in [
        txn for txn in transfers if txn.account_key == 1 and txn.type == "Debit"
    ]:
        outbound_fields = (
            outbound.business_id,
            outbound.amount,
            outbound.transaction_id,
            outbound.date,
        )
        for txn in unmatched_inbound:
            if (txn.business_id, txn.amount) == outbound_fields[:2] and 0 <= (
                txn.date - outbound.date
            ).days <= max_days:
                unmatched_inbound.remove(txn)
                yield *outbound_fields, txn.account_key, txn.transaction_id, txn.date, "MATCHED"
                break
        else:
            yield *outbound_fields, None, None, None, "NOT_ARRIVED"
    for txn in unmatched_inbound:
        yield txn.business_id, txn.amount, None, None, txn.account_key, txn.transaction_id, txn.date, "NO_SOURCE"


def cluster_by_brute_force(card_df):
    vendor_counts = Counter(
        row.vendor for row in card_df.collect() if row.vendor is not None
    )
    normalized = {
        name: "".join(filter(str.isalpha, name.lower())) for name in vendor_counts
    }
    edges = [
        (a, b)
        for a, b in combinations(vendor_counts, 2)
        if normalized[a] == normalized[b] != ""
        or min(len(normalized[a]), len(normalized[b])) >= 8
        and is_one_edit_apart(normalized[a], normalized[b])
    ]
    for cluster in components_of([*edges, *zip(vendor_counts)]):
        canonical = min(cluster, key=lambda name: (-vendor_counts[name], name))
        for name in cluster:
            yield name, vendor_counts[name], canonical, len(
                cluster
            ), VENDOR_CATEGORIES.get(canonical, "Other")


def test_transfer_matching_agrees_with_brute_force_on_messy_data(spark, messy_folder):
    expected = match_transfers_sequentially(
        Books(spark, messy_folder).transactions(), max_days=3
    )
    assert_same_rows(transfer_matching(spark, messy_folder), expected)


@pytest.mark.parametrize("max_days", [0, 3])
def test_equal_amount_transfers_match_in_fifo_order(
    spark, tmp_path, as_if_large, max_days
):
    rng = random.Random(max_days)

    def generate_rows(count, *feed_fields):
        for txn_id in range(count):
            txn_date = date(2022, 12, 1) + timedelta(
                int(rng.triangular(0, 90, rng.choice([5, 80])))
            )
            yield txn_id, txn_date.isoformat(), *feed_fields, rng.choice(
                [40, 40, 40, 5]
            ), 0

    ledgers = {
        MAIN.name: generate_rows(200, "Out", "Internal Transfer", "Debit"),
        SECONDARY.name: generate_rows(130, "In", "Internal Transfer", None),
        CARD.name: generate_rows(70, "Payment to CC", "Credit"),
    }
    folder = write_raw_tables(tmp_path, ledgers)
    expected = list(
        match_transfers_sequentially(Books(spark, folder).transactions(), max_days)
    )
    assert {row[-1] for row in expected} == {"MATCHED", "NOT_ARRIVED", "NO_SOURCE"}
    assert_same_rows(transfer_matching(spark, folder, max_days=max_days), expected)


def test_vendor_clusters_match_brute_force_on_sample_data(spark, sample_folder):
    expected = cluster_by_brute_force(Books(spark, sample_folder(0.01)).cleaned(CARD))
    assert_same_rows(vendor_name_clusters(spark, sample_folder(0.01)), expected)


def test_vendor_clusters_match_brute_force_on_edge_cases(spark, tmp_path):
    # Synthetic data; the typos are intentional.
    names = ["Coffee Supplier"] * 3 + [
        "COFFEE SUPPLIER #12",
        "Cofee Supplier",
        "Cofee Suplier",
        "Cafee Suplier",
    ]
    names += [
        "",
        " ",
        "#1",
        "#2",
        None,
        "Tea Shop",
        "Tea Shoe",
        "Tea Shops",
        "Tea Shoes",
        "tea-shop",
    ]
    names += [
        "CAFÉ",
        "café 2",
        "cafe",
        "伝票伝票伝票伝票",
        "伝票伝票伝票伝",
        "伝票伝票伝票伝票票",
        "ab" * 900,
        "ab" * 900 + "c",
    ]
    rows = [
        (txn_id, "2022-01-01", name, "Debit", 1, 1) for txn_id, name in enumerate(names)
    ]
    folder = write_raw_tables(tmp_path, {CARD.name: rows})
    assert_same_rows(
        vendor_name_clusters(spark, folder),
        cluster_by_brute_force(Books(spark, folder).cleaned(CARD)),
    )


def test_net_vendor_spend_merges_name_variants_and_subtracts_refunds(spark, tmp_path):
    # Synthetic data; the typos are intentional.
    rows = [
        ("2022-01-01", "Coffee Supplier", "Debit", 100),
        ("2022-02-01", "Coffee Supplier", "Credit", 30),
        ("2022-03-01", "COFEE SUPPLIER #2", "Debit", 50),
        ("2023-01-01", "Coffee Supplier", "Debit", None),
        ("pending", "Coffee Supplier", "Debit", 1),
        ("2022-01-01", "Coffee Supplier", None, 2),
        ("2022-01-01", None, "Debit", 4),
        *[
            ("2022-01-28", name, "Credit", 99)
            for name in ("Payment to CC", "Payment to CC", "payment to cc ")
        ],
    ]
    folder = write_raw_tables(
        tmp_path, {CARD.name: [(txn_id, *row, 0) for txn_id, row in enumerate(rows)]}
    )
    supplier = "Coffee Supplier", "Supplies & COGS"
    expected = [(1, 2022, *supplier, 2, 150, 30, 120), (1, 2023, *supplier, 1, 0, 0, 0)]
    expected += [(1, None, *supplier, 1, 1, 0, 1), (1, 2022, None, "Other", 0, 4, 0, 4)]
    assert_same_rows(net_vendor_spend(spark, folder), expected)

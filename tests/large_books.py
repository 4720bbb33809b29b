"""Simulate a large sales dataset by padding each row with enough text to make a full shuffle measurable."""

import random
from contextlib import contextmanager, suppress
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import configured
from tillbook.operators import joins
from tillbook.storage import layout

COUNT, TEXT_BYTES = 1_800, 4_000
ARRIVAL_TIMES = (datetime(2022, 6, 1), datetime(2023, 3, 1), datetime(2023, 12, 5))


def generate_large_sales():
    """Generate synthetic sales with random padding in the time column.

    A few sale IDs are duplicated, and business 2 appears only in the first batch.
    """
    rng = random.Random(0)

    def make_sale(sale_id, sale_date, batch):
        business_id = 2 if batch == 0 and rng.random() < 0.2 else 1
        text = rng.randbytes(TEXT_BYTES // 2).hex()
        return (
            sale_id,
            sale_date,
            text,
            1,
            rng.randint(2, 9),
            7,
            "Tea",
            "Chai",
            "Small",
            business_id,
            ARRIVAL_TIMES[batch],
        )

    sales = [
        make_sale(sale_id, f"2022-0{2 + sale_id % 2}-05", 3 * sale_id // COUNT)
        for sale_id in range(COUNT)
    ]
    resent_ids = [None, None, *range(0, COUNT, 59)]
    return sales + [
        make_sale(sale_id, rng.choice(["1/5/2022", "2022-04-05"]), 2)
        for sale_id in resent_ids
    ]


@contextmanager
def as_if_many(spark):
    """Lower the size thresholds so a few hundred rows, or a dozen keys, are too large to shuffle or broadcast."""
    with pytest.MonkeyPatch.context() as patch, configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        patch.setattr(layout, "ROWS_PER_TASK", 400)
        patch.setattr(joins, "FEW_KEYS_BYTES", 150)
        yield


@contextmanager
def shuffling_at_most(spark, times):
    """Fail if the block's shuffle write bytes exceed `times` multiplied by the generated sales' total padding size."""
    local_dirs = [
        Path(root.getPath())
        for root in spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    ]

    def get_file_sizes():
        sizes = {}
        for path in (
            path for root in local_dirs for path in root.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    before = get_file_sizes()
    with as_if_many(spark):
        yield
    shuffle_ratio = sum(
        size for path, size in get_file_sizes().items() if path not in before
    ) / (COUNT * TEXT_BYTES)
    assert shuffle_ratio <= times, f"the sales were shuffled {shuffle_ratio:.2f} times"

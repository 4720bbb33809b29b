from __future__ import annotations

import os
import uuid

import pytest

from tests import messy_books
from tests.support import configured, write_raw_tables
from tillbook.operators import joins, ordered
from tillbook.session import local_session
from tillbook.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with a large UTC offset and daylight saving time to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = local_session(cores=4, memory="4g", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    """Return a function that maps a scale factor to its sample data directory."""
    return lambda scale_factor: f"{os.environ['TEST_DATA_DIR']}/sf{scale_factor}"


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory):
    return write_raw_tables(
        tmp_path_factory.mktemp("messy"), messy_books.generate_raw_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.with_prefix(
        spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex[:8]}", by_day=False
    )


@pytest.fixture
def daily_warehouse(spark, tmp_path):
    return Warehouse.with_prefix(
        spark, str(tmp_path / "daily"), f"test_{uuid.uuid4().hex[:8]}"
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force small inputs through the large-table code paths: many blocks, no broadcasts and salted joins."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(ordered, "BLOCK_ROWS", 4)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "7",
    }
    with configured(spark, settings):
        yield

"""Shared fixtures: one local Spark session and the ledger table folders."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime, timezone

import pytest

from ledger_audit.session import build_session


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="ledger-audit-tests-", dir="/tmp")
    session = build_session(
        "local[8]",
        app="ledger-audit-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": f"{root}/checkpoints",
            "spark.sql.warehouse.dir": f"{root}/warehouse",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch(spark):
    """A fresh folder under the session's checkpoint folder for files a test writes."""
    return tempfile.mkdtemp(prefix="out-", dir=spark.conf.get("spark.checkpoint.dir").rsplit("/", 1)[0])


def data_dir(scale: str) -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(base, scale)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {path}")
    return path


def normalise(value):
    """A comparable form of one value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "item"):
        return normalise(value.item())
    return value


def as_rows(rows) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in rows]


def _row_key(row: tuple) -> tuple:
    return tuple((v is None, str(v)) for v in row)


def same_bag(left, right) -> bool:
    """True when two row collections hold the same rows, in any order."""
    return sorted(as_rows(left), key=_row_key) == sorted(as_rows(right), key=_row_key)

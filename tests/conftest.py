"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from shiftlake.session import build_session

ARCHIVE_VIEWS = (
    "atom_chem_shift", "entry", "chem_comp", "chem_comp_bond", "entity", "software",
    "vendor", "task", "entrylog", "logtable", "entry_file", "config_file",
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        "shiftlake-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder holding sf0.001, sf0.01 and sf0.1 (no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def normalize(value):
    """Comparable form of one value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def rows_of(records) -> list:
    out = [tuple(normalize(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def duck(root: str, sql: str, tables=ARCHIVE_VIEWS) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same(df, root: str, sql: str):
    got = rows_of(df.collect())
    want = rows_of(duck(root, sql))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"

"""Shared fixtures: one local Spark session, DuckDB views over the test tables, and
row comparison that treats timestamps as UTC instants."""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

LOGS = ["line_log", "choice_log", "txn_log", "profile_log", "purchase_log"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="keyflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("keyflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.default.parallelism", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch)
    yield session


@pytest.fixture(scope="session")
def tables() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(tables):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LOGS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same_rows(got, expected):
    got_rows, exp_rows = rows_of(got), rows_of(expected)
    if got_rows != exp_rows:
        got_set, exp_set = set(got_rows), set(exp_rows)
        raise AssertionError(
            f"{len(got_rows)} rows vs {len(exp_rows)} expected;\n"
            f"unexpected: {sorted(got_set - exp_set, key=repr)[:5]}\n"
            f"missing: {sorted(exp_set - got_set, key=repr)[:5]}"
        )


@pytest.fixture(scope="session")
def fx(spark):
    """A tables folder of small hand-built logs with odd rows."""
    from fixture_tables import write_fixture_tables

    return write_fixture_tables(spark, tempfile.mkdtemp(prefix="keyflow-fixture-") + "/tables")


def as_dicts(df) -> list[dict]:
    return [row.asDict() for row in df.collect()]

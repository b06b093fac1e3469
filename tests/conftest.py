"""Shared fixtures: a local Spark session and the snapshot folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 snapshots
(and the ``odd`` copy with nulls and repeats).
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (SparkSession.builder.master("local[4]")
               .appName("payrisk-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.driver.memory", "6g")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", str(checkpoints))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the snapshot's tables as views named like the tables."""
    con = duckdb.connect()
    # One thread: parallel float sums change with the thread split, which can
    # move a score that sits on a threshold by one unit in the last place.
    con.execute("SET threads = 1")
    for table in ("bill_payments", "debt_records", "source_codenames"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return con


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def _key(row) -> str:
    return repr(tuple(x for x in row if not isinstance(x, float)))


def assert_same_rows(got_rows, expected_rows) -> None:
    """Same multiset of rows; floats compared with a relative tolerance."""
    got = sorted((tuple(r) for r in got_rows), key=_key)
    exp = sorted((tuple(r) for r in expected_rows), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows != {len(exp)} expected"
    bad = [(g, e) for g, e in zip(got, exp) if len(g) != len(e) or not all(map(_close, g, e))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def assert_matches_sql(df, con, sql: str) -> None:
    rel = con.sql(sql)
    assert df.columns == rel.columns, f"{df.columns} != {rel.columns}"
    assert_same_rows(df.collect(), rel.fetchall())

"""Shared fixtures: one local Spark session and the staged test dumps.

``TEST_DATA_DIR`` names the folder holding the staged dumps ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and, beside them, ``odd``: a small dump with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ("users", "badges", "posts", "comments", "tags", "post_tags", "post_history",
          "votes", "post_links", "dump_lines")


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def available_dumps(*names: str) -> list[str]:
    return [n for n in names if os.path.isdir(data_dir(n))]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("quarry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not (
        session.sparkContext.getCheckpointDir()
    ):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-tests-"))
    return session


@pytest.fixture
def scratch(spark: SparkSession) -> str:
    """A fresh folder below the session's checkpoint folder."""
    from quarry.session import new_output_dir

    return new_output_dir(spark, "tests")


def duck(dump: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per staged table of ``dump``."""
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(data_dir(dump), f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, float):
        return round(value, 6) if not math.isnan(value) else "nan"
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in df.collect()]


def sort_key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)

"""Reading staged tables.

A staged dump is a folder holding one Parquet dataset per entity, ``<folder>/<entity>.parquet``.
Reads are lazy: Catalyst prunes the columns an analysis never touches and pushes its filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One staged entity (``users``, ``posts``, ``dump_lines`` ...) of the dump in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]

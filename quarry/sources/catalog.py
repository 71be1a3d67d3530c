"""Staged tables as SQL views, for questions asked in SQL rather than through the API."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import read_table

DUMP_TABLES = ("users", "badges", "posts", "comments", "tags", "post_tags", "post_history", "dump_lines")


def register_views(
    spark: SparkSession, tables: dict[str, DataFrame], cache: Iterable[str] = ()
) -> None:
    """Expose each DataFrame as a temporary view under its name.

    Views named in ``cache`` are cached, for tables that several statements read; the cache is
    filled by the first statement that reads them and can be dropped with
    ``spark.catalog.uncacheTable(name)``.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    for name in cache:
        spark.catalog.cacheTable(name)


def register_dump(
    spark: SparkSession, data_dir: str, names: Iterable[str] = DUMP_TABLES, cache: Iterable[str] = ()
) -> None:
    """Register the tables of the staged dump in ``data_dir`` as views of the same names."""
    register_views(spark, {name: read_table(spark, data_dir, name) for name in names}, cache)

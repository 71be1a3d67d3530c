"""Joining rows with one row per key when a few keys may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is common if it holds more than this share of the rows. There are fewer than 10,000 of these.
COMMON_SHARE = 1 / 10_000


def join_key_rows(
    rows: DataFrame, groups: DataFrame, key: str, size: str, share: float = COMMON_SHARE
) -> DataFrame:
    """``rows`` joined with ``groups``, which has one row per ``key`` and its number of rows, ``size``.

    Rows of common keys are joined where they are, with a broadcast of those few groups; all others
    are dealt by key, and no key among them can fill a task. Both tables are read repeatedly, so
    pass written ones.
    """
    most = rows.count() * share
    common = F.broadcast(groups.where(F.col(size) > most))
    others = rows.join(common.select(key), key, "left_anti")
    return rows.join(common, key).unionByName(others.join(groups.where(F.col(size) <= most), key))

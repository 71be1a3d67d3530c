"""One current row per key when an export repeats rows in several versions.

The winner per key is the row with the greatest ordering tuple, computed with ``max_by`` in a
plain aggregation. Unlike a window ``row_number()``, the aggregate combines map-side: a task
sends one candidate per key to the shuffle, so a key with millions of versions costs one row.
Struct ordering puts NULL fields below every value, which is the "NULL lowest" rule of the
version order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The version order of posts: later activity wins, then the higher score, then more views.
POST_VERSION_ORDER = ("last_activity_date", "score", "view_count")


def latest_version(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str] = POST_VERSION_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple (NULL lowest).

    Only ``columns`` are returned when given. Name them when few are needed: the winning row
    travels as one struct, so columns that are dropped later would still be read and shuffled.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = list(columns or df.columns)
    others = [c for c in columns if c not in keys] or keys
    winner = F.max_by(F.struct(*others), F.struct(*[F.col(c) for c in order]))
    # Keys come from the grouping, so that Spark knows the result to be partitioned by them.
    return df.groupBy(*keys).agg(winner.alias("_row")).select(
        *[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in columns]
    )


def latest_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """The current version of every post id; only ``columns`` when some are named."""
    return latest_version(posts, "id", columns=columns)


def upsert_latest(
    spark: SparkSession,
    current_path: str | None,
    updates: DataFrame,
    target_path: str,
    key: str | Sequence[str] = "id",
    order: Sequence[str] = POST_VERSION_ORDER,
) -> DataFrame:
    """Merge ``updates`` into the table at ``current_path`` and write the result to ``target_path``.

    Older versions are replaced by key; the written table holds each key once. Writing to a new
    path keeps the previous table readable until the caller switches over to the new one.
    """
    merged = updates
    if current_path is not None:
        merged = spark.read.parquet(current_path).unionByName(updates)
    latest_version(merged, key, order).write.mode("errorifexists").parquet(target_path)
    return spark.read.parquet(target_path)

"""Sessions: maximal runs of a user's events with gaps of at most a given length.

A window partitioned by user alone would send all events of one user through one task, and a
single account can own a third of all comments. Instead, time is cut into buckets (a day by
default) and events are joined into sessions within each ``(user, bucket)``. Only those sessions
that may go on across the border of a bucket, at most two per user and bucket, are then dealt by
user and stitched; all others are whole already and move no further. Results equal a single sorted
pass over each user's events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarry.functions.time import floor_div, micros_between, ntz
from quarry.operators.lineage import materialize

EPOCH = "1970-01-01 00:00:00"


def _micros(time: Column) -> Column:
    return micros_between(ntz(EPOCH), time)


def _run_start(start: str, previous_end: str, gap: int, window: WindowSpec) -> Column:
    """The start of the run that a row of ``window`` belongs to; a longer gap begins a new run."""
    begins = F.col(previous_end).isNull() | (
        _micros(F.col(start)) - _micros(F.col(previous_end)) > gap
    )
    return F.max(F.when(begins, F.col(start))).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def sessionize(
    events: DataFrame,
    user: str,
    ts: str,
    event_id: str,
    gap_seconds: int = 1800,
    bucket_seconds: int = 86_400,
    end: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """One row per session: ``user, session_start, session_end, event_count``.

    Consecutive events of a user (ordered by ``ts``) belong to one session when the later one
    follows by at most ``gap_seconds``. Rows with a NULL user or time are ignored; each row is
    one event, so de-duplicate repeated events first.

    Events may also be intervals that do not overlap (``end`` names their end time) carrying a
    ``weight`` (an event count): then the gap is measured from the previous interval's end and
    ``event_count`` sums the weights. This stitches partial sessions into whole ones.
    """
    gap, bucket_size = gap_seconds * 1_000_000, bucket_seconds * 1_000_000
    e = events.where(F.col(user).isNotNull() & F.col(ts).isNotNull()).select(
        F.col(user).alias("u"),
        F.col(ts).alias("ts"),
        *([] if end is None else [F.col(end).alias("ts_end"), F.col(event_id).alias("eid")]),
        *([] if weight is None else [F.col(weight).cast("bigint").alias("n")]),
        floor_div(_micros(F.col(ts)), bucket_size).cast("bigint").alias("bucket"),
    )
    ts_end = F.col("ts" if end is None else "ts_end")
    n = F.lit(1) if weight is None else F.col("n")

    # Single moments at the same time share a session in any order.
    in_bucket = Window.partitionBy("u", "bucket").orderBy("ts", *([] if end is None else ["eid"]))
    e = e.withColumn("previous_end", F.lag(ts_end).over(in_bucket))
    pieces = e.withColumn("session_start", _run_start("ts", "previous_end", gap, in_bucket))
    pieces = pieces.groupBy("u", "bucket", "session_start").agg(
        F.max(ts_end).alias("session_end"),
        F.sum(n).alias("event_count"),
        F.max(F.col("previous_end").isNull()).alias("is_first"),
    )
    bucket_start = F.col("bucket") * bucket_size
    # An interval from an earlier bucket may reach as far as the first session of a later one.
    continues = (
        _micros(F.col("session_start")) - bucket_start <= gap if end is None else F.col("is_first")
    )
    continued = _micros(F.col("session_end")) + gap >= bucket_start + bucket_size
    pieces = materialize(
        pieces.select(
            "u", "session_start", "session_end", "event_count",
            F.coalesce(continues | continued, F.lit(True)).alias("is_open"),
        )
    )

    per_user = Window.partitionBy("u").orderBy("session_start")
    open_pieces = pieces.where("is_open").withColumn(
        "previous_end", F.lag("session_end").over(per_user)
    )
    stitched = open_pieces.withColumn(
        "whole_start", _run_start("session_start", "previous_end", gap, per_user)
    )
    stitched = stitched.groupBy("u", "whole_start").agg(
        F.max("session_end").alias("session_end"), F.sum("event_count").alias("event_count")
    )
    return (
        pieces.where(~F.col("is_open"))
        .drop("is_open")
        .unionByName(stitched.withColumnRenamed("whole_start", "session_start"))
        .withColumnRenamed("u", user)
    )


def commenter_sessions(comments: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Commenting sessions per user; each comment id once, NULL users left out."""
    distinct_comments = comments.where(F.col("user_id").isNotNull()).dropDuplicates(["id"])
    return sessionize(
        distinct_comments, "user_id", "creation_date", "id", gap_seconds
    ).withColumnRenamed("event_count", "comment_count")

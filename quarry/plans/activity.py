"""The site's activity over time: sign-ups, posts, comments and active users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = ("day", "month", "year", "all")
COUNTS = ("new_users", "questions", "answers", "comments", "active_users")


def _periods(day: Column) -> Column:
    """A day's period on every level: the first day of each, NULL for the whole time."""
    starts = [
        F.lit(None).cast("date") if level == "all" else F.trunc(day, level) if level != "day" else day
        for level in LEVELS
    ]
    return F.array(*[
        F.struct(F.lit(level).alias("level"), start.alias("period_start"))
        for level, start in zip(LEVELS, starts, strict=True)
    ])


def site_activity_report(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per day, month, year and in total: new users, questions, answers, comments, active users.

    A post or comment that is exported repeatedly counts once, a post on the day of its earliest
    row. A user is active in a period in which a post or comment of theirs was created, and counts
    once there. Periods without any activity are left out.

    Events are counted per day first, and only those few rows are added up to longer periods.
    Active users do not add up; they are reduced to one row per user and day before they are
    counted on each level.
    """

    def daily(events: DataFrame, **counts: Column) -> DataFrame:
        sums = [counts.get(name, F.lit(0)).cast("bigint").alias(name) for name in COUNTS]
        return events.groupBy(F.to_date("creation_date").alias("day")).agg(*sums)

    written = posts.where(F.col("post_type_id").isin(1, 2)).groupBy("id", "post_type_id").agg(
        F.min("creation_date").alias("creation_date")
    )
    said = comments.groupBy("id").agg(F.min("creation_date").alias("creation_date"))
    days = (
        daily(users, new_users=F.count("*"))
        .unionByName(
            daily(
                written,
                questions=F.count_if(F.col("post_type_id") == 1),
                answers=F.count_if(F.col("post_type_id") == 2),
            )
        )
        .unionByName(daily(said, comments=F.count("*")))
        .select(F.inline(_periods(F.col("day"))), *COUNTS)
    )

    def seen(events: DataFrame, user: str) -> DataFrame:
        day = F.to_date("creation_date").alias("day")
        return events.select(F.col(user).alias("user_id"), day).where("user_id IS NOT NULL")

    active = (
        seen(posts, "owner_user_id")
        .unionByName(seen(comments, "user_id"))
        .distinct()
        .select("user_id", F.inline(_periods(F.col("day"))))
        .distinct()
        .groupBy("level", "period_start")
        .agg(F.count("*").alias("active_users"))
    )
    none = [F.lit(0).cast("bigint").alias(name) for name in COUNTS[:-1]]
    rows = days.unionByName(active.select("level", "period_start", *none, "active_users"))
    report = rows.groupBy("level", "period_start").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return report.where(F.greatest(*COUNTS) > 0)


SITE_ACTIVITY_REPORT_SQL = """
WITH events AS (
  SELECT creation_date::DATE AS day, 'u' AS kind, NULL::BIGINT AS user_id FROM users
  UNION ALL
  SELECT min(creation_date)::DATE, CASE post_type_id WHEN 1 THEN 'q' ELSE 'a' END, NULL
  FROM posts WHERE post_type_id IN (1, 2) GROUP BY id, post_type_id
  UNION ALL SELECT min(creation_date)::DATE, 'c', NULL FROM comments GROUP BY id
  UNION ALL SELECT creation_date::DATE, 's', owner_user_id FROM posts
  UNION ALL SELECT creation_date::DATE, 's', user_id FROM comments
), placed AS (
  SELECT 'day' AS level, day AS period_start, kind, user_id FROM events
  UNION ALL SELECT 'month', date_trunc('month', day)::DATE, kind, user_id FROM events
  UNION ALL SELECT 'year', date_trunc('year', day)::DATE, kind, user_id FROM events
  UNION ALL SELECT 'all', NULL, kind, user_id FROM events
)
SELECT level, period_start, count(*) FILTER (kind = 'u') AS new_users,
  count(*) FILTER (kind = 'q') AS questions, count(*) FILTER (kind = 'a') AS answers,
  count(*) FILTER (kind = 'c') AS comments, count(DISTINCT user_id) AS active_users
FROM placed GROUP BY level, period_start
HAVING count(*) FILTER (kind <> 's') > 0 OR count(DISTINCT user_id) > 0
"""

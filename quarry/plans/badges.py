"""Reports on badge awards.

Joins with users aggregate the badges first, so the join sees at most one row per user on
each side: a user holding a third of all awards costs no more than any other at the join, and
the aggregate itself combines map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.ordering import desc_last, top
from quarry.functions.time import whole_days_between

# Badge classes, in the order of the medal table columns.
MEDAL_CLASSES = (("gold", 1), ("silver", 2), ("bronze", 3))


def badges_most_awarded(badges: DataFrame, n: int | None = 100) -> DataFrame:
    """Badge names by number of awards; ties by name in code-point order."""
    counts = badges.groupBy("name").agg(F.count(F.lit(1)).alias("badge_count"))
    return top(counts, n, desc_last("badge_count"), F.col("name").asc_nulls_last())


BADGES_MOST_AWARDED_SQL = """
SELECT name, count(*) AS badge_count FROM badges GROUP BY name
ORDER BY badge_count DESC, name ASC NULLS LAST LIMIT 100
"""


def medal_counts(badges: DataFrame) -> DataFrame:
    """Per user_id: awards of each class and in total (a NULL class counts only in the total)."""
    return badges.groupBy("user_id").agg(
        *[F.count_if(F.col("class") == c).alias(name) for name, c in MEDAL_CLASSES],
        F.count(F.lit(1)).alias("total_medals"),
    )


def users_medal_table(users: DataFrame, badges: DataFrame, n: int | None = 50) -> DataFrame:
    """Users with the most awards, split by class; users without badges and orphans drop out.

    Groups by ``(id, display_name)``: if a user row occurs twice, its awards count twice, as
    they would in a join of the raw rows. Ties by id, then display name.
    """
    per_user = medal_counts(badges)
    joined = users.select("id", "display_name").join(
        per_user, users["id"] == per_user["user_id"], "inner"
    )
    names = [name for name, _ in MEDAL_CLASSES] + ["total_medals"]
    table = joined.groupBy("id", "display_name").agg(
        *[F.sum(name).cast("bigint").alias(name) for name in names]
    )
    return top(
        table,
        n,
        desc_last("total_medals"),
        F.col("id").asc_nulls_last(),
        F.col("display_name").asc_nulls_last(),
    )


USERS_MEDAL_TABLE_SQL = """
SELECT u.id, u.display_name,
       count(*) FILTER (WHERE b.class = 1) AS gold, count(*) FILTER (WHERE b.class = 2) AS silver,
       count(*) FILTER (WHERE b.class = 3) AS bronze, count(*) AS total_medals
FROM users u JOIN badges b ON b.user_id = u.id
GROUP BY u.id, u.display_name
ORDER BY total_medals DESC, u.id ASC, u.display_name ASC NULLS LAST LIMIT 50
"""


def users_distinct_badges(badges: DataFrame, n: int | None = 50) -> DataFrame:
    """User ids by number of different badge names (from badges alone, so orphans stay)."""
    counts = badges.groupBy("user_id").agg(F.count_distinct("name").alias("distinct_badges"))
    return top(counts, n, desc_last("distinct_badges"), F.col("user_id").asc_nulls_last())


USERS_DISTINCT_BADGES_SQL = """
SELECT user_id, count(DISTINCT name) AS distinct_badges FROM badges GROUP BY user_id
ORDER BY distinct_badges DESC, user_id ASC NULLS LAST LIMIT 50
"""


def badge_awards_per_month(badges: DataFrame) -> DataFrame:
    """Distinct awards per calendar month and class; a NULL class is its own group."""
    month = F.trunc(F.col("date").cast("date"), "month").alias("month")
    return (
        badges.select(month, "class", "id")
        .distinct()
        .groupBy("month", "class")
        .agg(F.count("id").alias("award_count"))
    )


BADGE_AWARDS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, class, count(DISTINCT id) AS award_count
FROM badges GROUP BY 1, 2
"""


def first_badge_delay(users: DataFrame, badges: DataFrame) -> DataFrame:
    """Per user with a badge: the first award's date and whole days since sign-up."""
    first = badges.groupBy("user_id").agg(F.min("date").alias("first_badge_date"))
    joined = users.select(F.col("id").alias("user_id"), "creation_date").join(first, "user_id")
    return joined.select(
        "user_id",
        "creation_date",
        "first_badge_date",
        whole_days_between(F.col("creation_date"), F.col("first_badge_date")).alias(
            "days_to_first_badge"
        ),
    )


FIRST_BADGE_DELAY_SQL = """
SELECT u.id AS user_id, u.creation_date, f.first_badge_date,
       CAST(floor(date_diff('microsecond', u.creation_date, f.first_badge_date) / 86400000000.0) AS BIGINT)
         AS days_to_first_badge
FROM users u JOIN (SELECT user_id, min(date) AS first_badge_date FROM badges GROUP BY user_id) f
  ON f.user_id = u.id
"""

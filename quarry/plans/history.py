"""Reports on the revision history: de-duplication, edits per post, edits per editor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Revision types that are edits: title, body and tags edits, and applied suggested edits.
EDIT_TYPES = (4, 5, 6, 24)


def post_history_dedup(post_history: DataFrame) -> DataFrame:
    """Each revision event once.

    Rows equal in id are copies, so keeping one row per id removes exactly the repeated rows;
    the shuffle is keyed on the id alone and combines map-side.
    """
    return post_history.dropDuplicates(["id"])


POST_HISTORY_DEDUP_SQL = "SELECT DISTINCT * FROM post_history"


def edit_events(post_history: DataFrame) -> DataFrame:
    return post_history.where(F.col("post_history_type_id").isin(*EDIT_TYPES))


def post_edit_counts(post_history: DataFrame) -> DataFrame:
    """Per edited post: distinct edit events, distinct editors, and the last edit time.

    Rows equal in id are copies, so after removing repeated rows each event is one row and the
    event count is a plain count; only the editor count needs a distinct aggregate.
    """
    events = edit_events(post_history).select("post_id", "id", "user_id", "creation_date")
    return (
        events.distinct()
        .groupBy("post_id")
        .agg(
            F.count(F.lit(1)).alias("edit_count"),
            F.count_distinct("user_id").alias("editors"),
            F.max("creation_date").alias("last_edit_date"),
        )
    )


POST_EDIT_COUNTS_SQL = """
SELECT post_id, count(DISTINCT id) AS edit_count, count(DISTINCT user_id) AS editors,
       max(creation_date) AS last_edit_date
FROM post_history WHERE post_history_type_id IN (4, 5, 6, 24) GROUP BY post_id
"""


def editor_activity(post_history: DataFrame) -> DataFrame:
    """Per editing user (the community account included): distinct edits and posts edited."""
    events = (
        edit_events(post_history)
        .where(F.col("user_id").isNotNull())
        .select("user_id", "id", "post_id")
        .distinct()
    )
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("edits"),
        F.count_distinct("post_id").alias("posts_edited"),
    )


EDITOR_ACTIVITY_SQL = """
SELECT user_id, count(DISTINCT id) AS edits, count(DISTINCT post_id) AS posts_edited
FROM post_history WHERE post_history_type_id IN (4, 5, 6, 24) AND user_id IS NOT NULL
GROUP BY user_id
"""


# The community account, which performs automatic edits.
COMMUNITY_USER = -1


def post_history_type_counts(post_history: DataFrame) -> DataFrame:
    """Revision events per history type and calendar year, and how many the community made.

    Each event id counts once (rows equal in id are copies). ``community_share`` is the
    fraction of the events made by the community account. Events without a date form a NULL
    year.
    """
    events = post_history.select(
        "post_history_type_id", F.year("creation_date").alias("year"), "id", "user_id"
    ).dropDuplicates(["id"])
    return events.groupBy("post_history_type_id", "year").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("user_id") == COMMUNITY_USER).alias("community_events"),
    ).withColumn("community_share", F.col("community_events") / F.col("events"))


POST_HISTORY_TYPE_COUNTS_SQL = """
SELECT post_history_type_id, CAST(year AS INTEGER) AS year, count(*) AS events,
       count(*) FILTER (WHERE user_id = -1) AS community_events,
       (count(*) FILTER (WHERE user_id = -1)) / count(*) AS community_share
FROM (SELECT DISTINCT id, post_history_type_id, year(creation_date) AS year, user_id FROM post_history)
GROUP BY post_history_type_id, year
"""


# Revision types that set a post's title, body and tags: the first version, an edit, a rollback.
TEXT_TYPES = {"title": (1, 4, 7), "body": (2, 5, 8), "tags": (3, 6, 9)}


def posts_as_of(post_history: DataFrame, until: str) -> DataFrame:
    """Every post's title, body and tags as they stood at ``until``, from the revision history.

    Of each of the three, the latest dated event before that time wins, of several the one with the
    greatest id; a part that no event has set is NULL. ``changed_at`` is the time of the last of
    these events. Winners are chosen in each task before the shuffle, so older texts stay behind.
    """
    kind, parts = F.col("post_history_type_id"), []
    events = post_history.where(
        kind.isin(*[t for types in TEXT_TYPES.values() for t in types])
        & F.col("text").isNotNull()
        & (F.col("creation_date") < F.lit(until).cast("timestamp_ntz"))
    )
    for name, types in TEXT_TYPES.items():
        order = F.when(kind.isin(*types), F.struct("creation_date", "id"))
        parts.append(F.max_by("text", order).alias(name))
    return events.groupBy("post_id").agg(*parts, F.max("creation_date").alias("changed_at"))


POSTS_AS_OF_SQL = """
WITH events AS (
  SELECT DISTINCT id, post_id, creation_date, text,
    CASE WHEN post_history_type_id IN (1, 4, 7) THEN 1
         WHEN post_history_type_id IN (2, 5, 8) THEN 2 ELSE 3 END AS part
  FROM post_history
  WHERE post_history_type_id BETWEEN 1 AND 9 AND text IS NOT NULL
    AND creation_date < TIMESTAMP '2016-12-01'
), winners AS (
  SELECT * FROM events
  QUALIFY row_number() OVER (PARTITION BY post_id, part ORDER BY creation_date DESC, id DESC) = 1
)
SELECT post_id, max(text) FILTER (part = 1) AS title, max(text) FILTER (part = 2) AS body,
  max(text) FILTER (part = 3) AS tags, max(creation_date) AS changed_at
FROM winners GROUP BY post_id
"""

"""Reports on tags: stored usage, revision activity of tagged posts, recent questions.

The activity count multiplies tags by links by history events. Rather than join the raw rows
(a tag on a tenth of all links would meet a tenth of all history rows in one place), history
is first reduced to one row per post, links then carry a per-post count, and the final sum
per tag combines map-side. Tag names are attached last, to one row per tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.ordering import desc_last, top
from quarry.functions.time import ntz
from quarry.operators.latest import latest_posts

QUESTION = 1


def tags_most_used(tags: DataFrame, n: int | None = 50) -> DataFrame:
    """Tags by their stored usage count (nothing aggregated); NULL counts last, ties by id."""
    return top(
        tags.select("tag_name", "id", F.col("count").alias("tag_count")),
        n,
        desc_last("tag_count"),
        F.col("id").asc_nulls_last(),
    )


TAGS_MOST_USED_SQL = """
SELECT tag_name, id, count AS tag_count FROM tags
ORDER BY count DESC NULLS LAST, id ASC NULLS LAST LIMIT 50
"""


def tags_by_activity(
    tags: DataFrame,
    post_tags: DataFrame,
    post_history: DataFrame,
    since: str | None = None,
) -> DataFrame:
    """Per tag, the dated history events of the posts carrying it (events, not posts).

    Tags, links and history rows without partners drop out; repeated links or events
    multiply. With ``since`` only events on or after that time join. Sorted by count
    descending, then tag id.
    """
    history = post_history.select("post_id", "creation_date")
    if since is not None:
        history = history.where(F.col("creation_date") >= ntz(since))
    per_post = history.groupBy("post_id").agg(F.count("creation_date").alias("dated"))
    per_tag = (
        post_tags.select("post_id", "tag_id")
        .join(per_post, "post_id")
        .groupBy("tag_id")
        .agg(F.sum("dated").cast("bigint").alias("activity_count"))
    )
    named = per_tag.join(
        tags.select(F.col("id").alias("tag_id"), "tag_name"), "tag_id"
    )
    # A tag record that occurs twice multiplies its events, it does not make a second row.
    summed = named.groupBy("tag_id", "tag_name").agg(
        F.sum("activity_count").alias("activity_count")
    )
    return summed.orderBy(F.col("activity_count").desc(), F.col("tag_id").asc())


TAGS_BY_ACTIVITY_SQL = """
SELECT t.id AS tag_id, t.tag_name, count(h.creation_date) AS activity_count
FROM tags t JOIN post_tags pt ON t.id = pt.tag_id JOIN post_history h ON h.post_id = pt.post_id
GROUP BY t.id, t.tag_name ORDER BY activity_count DESC, tag_id ASC
"""

TAGS_BY_ACTIVITY_SINCE_SQL = """
SELECT t.id AS tag_id, t.tag_name, count(h.creation_date) AS activity_count
FROM tags t JOIN post_tags pt ON t.id = pt.tag_id JOIN post_history h ON h.post_id = pt.post_id
WHERE h.creation_date >= TIMESTAMP '2014-12-01'
GROUP BY t.id, t.tag_name ORDER BY activity_count DESC, tag_id ASC
"""


def tags_recent_question_counts(
    tags: DataFrame, post_tags: DataFrame, posts: DataFrame, since: str = "2014-12-01"
) -> DataFrame:
    """Per tag, distinct questions asked on or after ``since`` linked to it."""
    recent = (
        posts.where(
            (F.col("post_type_id") == QUESTION) & (F.col("creation_date") >= ntz(since))
        )
        .select(F.col("id").alias("post_id"))
        .distinct()
    )
    counts = (
        post_tags.select("post_id", "tag_id")
        .distinct()
        .join(recent, "post_id", "left_semi")
        .groupBy("tag_id")
        .agg(F.count(F.lit(1)).alias("question_count"))
    )
    return counts.join(tags.select(F.col("id").alias("tag_id"), "tag_name"), "tag_id").select(
        "tag_id", "tag_name", "question_count"
    )


TAGS_RECENT_QUESTION_COUNTS_SQL = """
SELECT t.id AS tag_id, t.tag_name, count(DISTINCT pt.post_id) AS question_count
FROM tags t JOIN post_tags pt ON t.id = pt.tag_id
WHERE pt.post_id IN (SELECT id FROM posts WHERE post_type_id = 1
                     AND creation_date >= TIMESTAMP '2014-12-01')
GROUP BY t.id, t.tag_name
"""


def tag_count_reconciliation(tags: DataFrame, post_tags: DataFrame) -> DataFrame:
    """Per tag: stored count, distinct linked posts, and their difference."""
    linked = (
        post_tags.select("tag_id", "post_id")
        .distinct()
        .groupBy("tag_id")
        .agg(F.count(F.lit(1)).alias("linked"))
    )
    joined = tags.select(
        F.col("id").alias("tag_id"), "tag_name", F.col("count").alias("stored_count")
    ).join(linked, "tag_id", "left")
    linked_posts = F.coalesce(F.col("linked"), F.lit(0))
    return joined.select(
        "tag_id",
        "tag_name",
        "stored_count",
        linked_posts.alias("linked_posts"),
        (F.col("stored_count") - linked_posts).alias("difference"),
    )


TAG_COUNT_RECONCILIATION_SQL = """
SELECT t.id AS tag_id, t.tag_name, t.count AS stored_count,
       coalesce(l.n, 0) AS linked_posts, t.count - coalesce(l.n, 0) AS difference
FROM tags t LEFT JOIN (SELECT tag_id, count(DISTINCT post_id) AS n FROM post_tags GROUP BY tag_id) l
  ON l.tag_id = t.id
"""


def tag_top_answerers(
    posts: DataFrame, post_tags: DataFrame, tags: DataFrame, n: int = 20
) -> DataFrame:
    """For each tag, the ``n`` users whose answers earned the highest total score.

    An answer belongs to every tag of its question, once per tag. Ties are broken by the number of
    answers, then by user id. Scores are summed per question and user before they meet the tags,
    and each task keeps no more than ``n`` users of a tag for the final ranking.
    """
    answers = latest_posts(posts, "id", "post_type_id", "parent_id", "owner_user_id", "score").where(
        "post_type_id = 2 AND owner_user_id IS NOT NULL AND parent_id IS NOT NULL"
    )
    earned = answers.groupBy(F.col("parent_id").alias("post_id"), "owner_user_id").agg(
        F.count("*").alias("answers"), F.sum("score").alias("total_score")
    )
    totals = (
        earned.join(post_tags.select("post_id", "tag_id").distinct(), "post_id")
        .groupBy("tag_id", F.col("owner_user_id").alias("user_id"))
        .agg(F.sum("answers").alias("answers"), F.sum("total_score").alias("total_score"))
    )
    best = Window.partitionBy("tag_id").orderBy(F.desc("total_score"), F.desc("answers"), "user_id")
    ranked = totals.withColumn("position", F.row_number().over(best)).where(F.col("position") <= n)
    names = tags.select(F.col("id").alias("tag_id"), "tag_name")
    return ranked.join(names, "tag_id").select(
        "tag_id", "tag_name", F.col("position").cast("bigint").alias("position"), "user_id",
        "answers", "total_score",
    )


TAG_TOP_ANSWERERS_SQL = """
WITH latest AS (
  SELECT id, arg_max(struct_pack(t := post_type_id, q := parent_id, u := owner_user_id, s := score),
    (coalesce(last_activity_date, TIMESTAMP '0001-01-01'), score, coalesce(view_count, -1))) AS p
  FROM posts GROUP BY id
), totals AS (
  SELECT tag_id, p.u AS user_id, count(*) AS answers, sum(p.s) AS total_score
  FROM latest JOIN (SELECT DISTINCT post_id, tag_id FROM post_tags) ON post_id = p.q
  WHERE p.t = 2 AND p.u IS NOT NULL GROUP BY ALL
)
SELECT tag_id, tag_name, row_number() OVER (
    PARTITION BY tag_id ORDER BY total_score DESC, answers DESC, user_id) AS position,
  user_id, answers, total_score
FROM totals JOIN tags ON tags.id = tag_id QUALIFY position <= 20
"""

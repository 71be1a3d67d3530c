"""Reports on comments: counts, most commented posts, best comments, top commenters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.ordering import desc_last, top
from quarry.operators.latest import latest_posts

QUESTION = 1


def comments_count(comments: DataFrame) -> DataFrame:
    """Number of comment rows."""
    return comments.agg(F.count(F.lit(1)).alias("comment_count"))


COMMENTS_COUNT_SQL = "SELECT count(*) AS comment_count FROM comments"


def posts_most_commented(comments: DataFrame, n: int | None = 30) -> DataFrame:
    """Post ids by number of comment rows (answers and unknown posts included)."""
    counts = comments.groupBy("post_id").agg(F.count(F.lit(1)).alias("comment_count"))
    return top(counts, n, F.col("comment_count").desc(), F.col("post_id").asc_nulls_last())


POSTS_MOST_COMMENTED_SQL = """
SELECT post_id, count(*) AS comment_count FROM comments GROUP BY post_id
ORDER BY comment_count DESC, post_id ASC NULLS LAST LIMIT 30
"""


def _comment_order() -> list[Column]:
    return [
        F.col("score").desc_nulls_last(),
        F.col("post_id").asc_nulls_last(),
        F.col("user_id").asc_nulls_last(),
        F.col("text").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
    ]


def question_titles(questions: DataFrame) -> DataFrame:
    """Distinct ``(post_id, title)`` of question rows (``post_type_id`` 1)."""
    return (
        questions.where(F.col("post_type_id") == QUESTION)
        .select(F.col("id").alias("post_id"), "title")
        .distinct()
    )


def question_top_comments(
    comments: DataFrame, questions: DataFrame, n: int = 20
) -> DataFrame:
    """The ``n`` highest-scored distinct ``(user_id, post_id, title, text, score)`` tuples.

    Comments join question rows of ``questions`` (the posts table or the question extract). To
    avoid shuffling the text of every comment for the de-duplication, a first pass over narrow
    columns (the text replaced by its 64-bit hash) finds a score threshold: hash collisions
    can only merge tuples, so at least ``n`` distinct tuples score at or above it and the exact
    answer lies above it. Only comments at or above the threshold are then de-duplicated
    exactly, joined to their titles and ranked. Sorted output tuples sharing a comment differ
    only in title, so ranking comments before adding titles is exact. Comments are de-duplicated
    before they meet the questions: nothing after that join needs its rows together by post, so
    adaptive execution may split a post with very many comments over several tasks.
    """
    titles = question_titles(questions)
    question_ids = titles.select("post_id").distinct()
    narrow = (
        comments.select("score", "post_id", "user_id", F.xxhash64("text").alias("text_hash"))
        .distinct()
        .join(question_ids, "post_id", "left_semi")
    )
    nth_best = (
        narrow.orderBy(F.col("score").desc_nulls_last()).limit(n).agg(
            F.min("score"), F.count("score").alias("found")
        )
    )
    # NULL when fewer than n tuples have a score: then every comment is a candidate.
    threshold = nth_best.select(F.when(F.col("found") >= n, F.col("min(score)"))).scalar()
    candidates = (
        comments.select("user_id", "post_id", "text", "score")
        .where(threshold.isNull() | (F.col("score") >= threshold))
        .distinct()
        .join(question_ids, "post_id", "left_semi")
    )
    best = top(candidates.withColumn("title", F.lit(None).cast("string")), n, *_comment_order())
    ranked = best.drop("title").join(titles, "post_id")
    return top(ranked, n, *_comment_order()).select(
        "user_id", "post_id", "title", "text", "score"
    )


QUESTION_TOP_COMMENTS_SQL = """
SELECT DISTINCT c.user_id, c.post_id, p.title, c.text, c.score
FROM comments c JOIN posts p ON c.post_id = p.id AND p.post_type_id = 1
ORDER BY score DESC NULLS LAST, post_id ASC, user_id ASC NULLS LAST, text ASC, title ASC NULLS LAST
LIMIT 20
"""


def question_best_comment_each(
    comments: DataFrame, questions: DataFrame, n: int = 20
) -> DataFrame:
    """The best comment of each question, then the ``n`` best of those.

    The best comment per post is taken from the comments alone with ``min_by`` over a key that
    encodes the ranking order, an aggregate that combines map-side, so a post holding a third
    of all comments is no hot spot. Only then is it joined to the question's smallest title.
    """
    score_desc = F.negative(F.col("score").cast("decimal(20,0)"))
    rank_key = F.struct(
        F.col("score").isNull().alias("s_null"),
        score_desc.alias("s"),
        F.col("user_id").isNull().alias("u_null"),
        F.col("user_id").alias("u"),
        F.col("text").alias("t"),
    )
    best = comments.groupBy("post_id").agg(
        F.min_by(F.struct("user_id", "text", "score"), rank_key).alias("best")
    )
    titles = question_titles(questions).groupBy("post_id").agg(F.min("title").alias("title"))
    joined = best.join(titles, "post_id").select(
        F.col("best.user_id").alias("user_id"),
        "post_id",
        "title",
        F.col("best.text").alias("text"),
        F.col("best.score").alias("score"),
    )
    return top(joined, n, *_comment_order())


QUESTION_BEST_COMMENT_EACH_SQL = """
WITH t AS (SELECT DISTINCT c.user_id, c.post_id, p.title, c.text, c.score
           FROM comments c JOIN posts p ON c.post_id = p.id AND p.post_type_id = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY score DESC NULLS LAST,
             user_id ASC NULLS LAST, text ASC, title ASC NULLS LAST) AS rn FROM t)
SELECT user_id, post_id, title, text, score FROM r WHERE rn = 1
ORDER BY score DESC NULLS LAST, post_id ASC, user_id ASC NULLS LAST, text ASC, title ASC NULLS LAST
LIMIT 20
"""


def users_top_commenters(comments: DataFrame, n: int | None = 30) -> DataFrame:
    """User ids by comments written, with their greatest non-NULL display name."""
    counts = (
        comments.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max("user_display_name").alias("user_display_name"),
            F.count(F.lit(1)).alias("comment_count"),
        )
    )
    return top(counts, n, desc_last("comment_count"), F.col("user_id").asc())


USERS_TOP_COMMENTERS_SQL = """
SELECT user_id, max(user_display_name) AS user_display_name, count(*) AS comment_count
FROM comments WHERE user_id IS NOT NULL GROUP BY user_id
ORDER BY comment_count DESC, user_id ASC LIMIT 30
"""


def comment_count_reconciliation(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts (by latest version) whose stored comment count differs from their comment rows."""
    latest = latest_posts(posts, "id", "comment_count").select(
        F.col("id").alias("post_id"), F.col("comment_count").alias("stored_count")
    )
    actual = (
        comments.select("post_id", "id")
        .distinct()
        .groupBy("post_id")
        .agg(F.count(F.lit(1)).alias("actual"))
    )
    joined = latest.join(actual, "post_id", "left").select(
        "post_id", "stored_count", F.coalesce(F.col("actual"), F.lit(0)).alias("actual_count")
    )
    return joined.where(
        F.col("stored_count").isNull() | (F.col("stored_count") != F.col("actual_count"))
    )


COMMENT_COUNT_RECONCILIATION_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC NULLS LAST,
                                 score DESC NULLS LAST, view_count DESC NULLS LAST) AS rn
    FROM posts) WHERE rn = 1),
actual AS (SELECT post_id, count(DISTINCT id) AS n FROM comments GROUP BY post_id)
SELECT l.id AS post_id, l.comment_count AS stored_count, coalesce(a.n, 0) AS actual_count
FROM latest l LEFT JOIN actual a ON a.post_id = l.id
WHERE l.comment_count IS NULL OR l.comment_count <> coalesce(a.n, 0)
"""

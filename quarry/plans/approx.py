"""Estimates for very large inputs: distinct users, score quantiles, frequent tags.

Each is one pass over its input with map-side combining, and each method is chosen by the shape
of its groups:

- few groups with many members (active users per year): a HyperLogLog++ sketch per group,
  a few kilobytes whatever the number of users;
- very many small groups (commenters per post): a sketch per post would cost kilobytes per post,
  more than the distinct ``(post, user)`` pairs themselves (16 bytes each), so the pairs are
  de-duplicated and counted, which is exact and cheaper;
- quantiles per tag: Spark's ``percentile_approx`` summary, with a rank error of 1/accuracy
  (0.001 by default, a tenth of what the report tolerates, with summaries ten times smaller);
- frequent tags: partial counts per task merged once; the set of distinct tags is small, so the
  counts are exact and the top of the list is final after one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.ordering import top
from quarry.functions.tags import tag_names
from quarry.plans.posts import latest_questions, tag_occurrences


def approx_distinct_active_users_per_year(
    posts: DataFrame, comments: DataFrame, relative_sd: float = 0.01
) -> DataFrame:
    """Estimated distinct users per calendar year who posted or commented."""
    activity = posts.select(
        F.year("creation_date").alias("year"), F.col("owner_user_id").alias("user_id")
    ).unionByName(comments.select(F.year("creation_date").alias("year"), "user_id"))
    return (
        activity.where(F.col("user_id").isNotNull() & F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.approx_count_distinct("user_id", rsd=relative_sd)
            .cast("double")
            .alias("active_users_estimate")
        )
    )


APPROX_DISTINCT_ACTIVE_USERS_PER_YEAR_SQL = """
SELECT CAST(year AS INTEGER) AS year, CAST(count(DISTINCT user_id) AS DOUBLE) AS active_users_estimate
FROM (SELECT year(creation_date) AS year, owner_user_id AS user_id FROM posts
      UNION ALL SELECT year(creation_date), user_id FROM comments)
WHERE user_id IS NOT NULL AND year IS NOT NULL GROUP BY year
"""


def approx_distinct_commenters_per_post(comments: DataFrame) -> DataFrame:
    """Distinct non-NULL commenters per post (counted from de-duplicated pairs)."""
    pairs = comments.where(F.col("user_id").isNotNull()).select("post_id", "user_id").distinct()
    return pairs.groupBy("post_id").agg(
        F.count(F.lit(1)).cast("double").alias("commenters_estimate")
    )


APPROX_DISTINCT_COMMENTERS_PER_POST_SQL = """
SELECT post_id, CAST(count(DISTINCT user_id) AS DOUBLE) AS commenters_estimate
FROM comments WHERE user_id IS NOT NULL GROUP BY post_id
"""


def approx_score_quantiles_by_tag(posts: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per tag, over each question's latest version: count, approximate median and 90th percentile."""
    latest = latest_questions(posts, "tags", "score").select(
        F.explode(F.array_distinct(tag_names(F.col("tags")))).alias("tag"), "score"
    )
    return latest.groupBy("tag").agg(
        F.count(F.lit(1)).alias("questions"),
        F.percentile_approx("score", [0.5, 0.9], accuracy).alias("q"),
    ).select(
        "tag",
        "questions",
        F.col("q")[0].cast("bigint").alias("median_score"),
        F.col("q")[1].cast("bigint").alias("p90_score"),
    )


def approx_top_tags(posts: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most frequent individual tags over all rows, with their counts."""
    counts = tag_occurrences(posts).groupBy("tag").agg(F.count(F.lit(1)).alias("estimated_count"))
    return top(counts, n, F.col("estimated_count").desc(), F.col("tag").asc())


APPROX_TOP_TAGS_SQL = """
SELECT tag, count(*) AS estimated_count
FROM (SELECT unnest(regexp_extract_all(tags, '<([^>]+)>', 1)) AS tag FROM posts)
GROUP BY tag ORDER BY estimated_count DESC, tag ASC LIMIT 50
"""

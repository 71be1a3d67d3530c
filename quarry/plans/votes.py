"""Reports on votes: daily totals for the site and its tags, and the reputation that they earn.

Votes are reduced to one row per post and day before they meet tags or owners, so a post with very
many votes is a few rows at each join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.latest import latest_posts

ACCEPTED, UP_VOTE, DOWN_VOTE = 1, 2, 3
# What a vote adds to the reputation of the post's owner.
POINTS = {ACCEPTED: 15, UP_VOTE: 10, DOWN_VOTE: -2}


def daily_votes(votes: DataFrame) -> DataFrame:
    """``post_id, day, accepted, up_votes, down_votes``; a repeated vote counts once."""
    kind = F.col("vote_type_id")
    return (
        votes.where(kind.isin(*POINTS))
        .dropDuplicates(["id"])
        .groupBy("post_id", F.to_date("creation_date").alias("day"))
        .agg(
            F.count_if(kind == ACCEPTED).alias("accepted"),
            F.count_if(kind == UP_VOTE).alias("up_votes"),
            F.count_if(kind == DOWN_VOTE).alias("down_votes"),
        )
    )


def tag_votes_daily(votes: DataFrame, post_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """Up-votes and down-votes per day: for the whole site (NULL tag) and for each tag.

    A vote counts for every tag of its post, once per tag. Answers have no tags of their own.
    """
    daily = daily_votes(votes).where(F.col("up_votes") + F.col("down_votes") > 0)
    sums = [F.sum(c).alias(c) for c in ("up_votes", "down_votes")]
    site = daily.groupBy("day").agg(*sums).select(
        "day", F.lit(None).cast("bigint").alias("tag_id"), F.lit(None).cast("string").alias("tag_name"),
        "up_votes", "down_votes",
    )
    tagged = daily.join(post_tags.select("post_id", "tag_id").distinct(), "post_id")
    names = tags.select(F.col("id").alias("tag_id"), "tag_name")
    per_tag = tagged.groupBy("day", "tag_id").agg(*sums).join(names, "tag_id")
    return site.unionByName(per_tag)


TAG_VOTES_DAILY_SQL = """
WITH v AS (
  SELECT DISTINCT id, post_id, creation_date::DATE AS day, vote_type_id = 2 AS up
  FROM votes WHERE vote_type_id IN (2, 3)
)
SELECT day, NULL AS tag_id, NULL AS tag_name, count(*) FILTER (up) AS up_votes,
  count(*) FILTER (NOT up) AS down_votes FROM v GROUP BY day
UNION ALL
SELECT day, tag_id, tag_name, count(*) FILTER (up), count(*) FILTER (NOT up)
FROM v JOIN (SELECT DISTINCT post_id, tag_id FROM post_tags) USING (post_id)
JOIN tags ON tags.id = tag_id GROUP BY day, tag_id, tag_name
"""


def reputation_ledger(votes: DataFrame, posts: DataFrame) -> DataFrame:
    """Points that each user's posts earned per day, and the running total up to that day.

    Points go to the owner in the post's latest version; votes on missing and ownerless posts earn
    none. A day whose points cancel out is kept.
    """
    names = {ACCEPTED: "accepted", UP_VOTE: "up_votes", DOWN_VOTE: "down_votes"}
    points = sum((F.col(names[kind]) * worth for kind, worth in POINTS.items()), F.lit(0))
    earned = daily_votes(votes).select("post_id", "day", points.alias("points"))
    owners = latest_posts(posts, "id", "owner_user_id").where("owner_user_id IS NOT NULL")
    owners = owners.select(F.col("id").alias("post_id"), F.col("owner_user_id").alias("user_id"))
    days = earned.join(owners, "post_id").groupBy("user_id", "day").agg(F.sum("points").alias("points"))
    # One user's days: at most as many rows as the site has days.
    upto = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("total", F.sum("points").over(upto))


REPUTATION_LEDGER_SQL = """
WITH owners AS (
  SELECT id, arg_max(struct_pack(u := owner_user_id),
    (coalesce(last_activity_date, TIMESTAMP '0001-01-01'), score, coalesce(view_count, -1))) AS p
  FROM posts GROUP BY id
), v AS (
  SELECT DISTINCT id, post_id, creation_date::DATE AS day,
    CASE vote_type_id WHEN 1 THEN 15 WHEN 2 THEN 10 ELSE -2 END AS points
  FROM votes WHERE vote_type_id IN (1, 2, 3)
), days AS (
  SELECT p.u AS user_id, day, sum(points) AS points
  FROM v JOIN owners ON owners.id = v.post_id WHERE p.u IS NOT NULL GROUP BY ALL
)
SELECT user_id, day, points, sum(points) OVER (PARTITION BY user_id ORDER BY day) AS total FROM days
"""

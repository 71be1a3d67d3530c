"""Reports on links between questions: duplicates and related questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components
from quarry.operators.lineage import staged

RELATED, DUPLICATE = 1, 3


def tag_linked_questions(post_links: DataFrame, post_tags: DataFrame, tags: DataFrame) -> DataFrame:
    """Per tag, its questions that are marked as duplicates, and those related to others.

    A duplicate counts on its own side only, a relation on both. Links of a question to itself are
    ignored, as are repeated links.
    """
    links = post_links.where(F.col("post_id") != F.col("related_post_id"))
    duplicates = links.where(F.col("link_type_id") == DUPLICATE).select("post_id", F.lit(True).alias("d"))
    related = links.where(F.col("link_type_id") == RELATED).select(
        F.explode(F.array("post_id", "related_post_id")).alias("post_id"), F.lit(False).alias("d")
    )
    linked = duplicates.unionByName(related).distinct()
    counts = linked.join(post_tags.select("post_id", "tag_id").distinct(), "post_id").groupBy("tag_id").agg(
        F.count_if("d").alias("duplicate_questions"), F.count_if(~F.col("d")).alias("related_questions")
    )
    names = tags.select(F.col("id").alias("tag_id"), "tag_name")
    return counts.join(names, "tag_id").select(
        "tag_id", "tag_name", "duplicate_questions", "related_questions"
    )


TAG_LINKED_QUESTIONS_SQL = """
WITH linked AS (
  SELECT post_id, TRUE AS d FROM post_links WHERE link_type_id = 3 AND post_id <> related_post_id
  UNION SELECT post_id, FALSE FROM post_links WHERE link_type_id = 1 AND post_id <> related_post_id
  UNION SELECT related_post_id, FALSE FROM post_links
    WHERE link_type_id = 1 AND post_id <> related_post_id
)
SELECT tag_id, tag_name, count(*) FILTER (d) AS duplicate_questions,
  count(*) FILTER (NOT d) AS related_questions
FROM linked JOIN (SELECT DISTINCT post_id, tag_id FROM post_tags) USING (post_id)
JOIN tags ON tags.id = tag_id GROUP BY tag_id, tag_name
"""


def duplicate_members(post_links: DataFrame) -> DataFrame:
    """``post_id, group_id``: questions joined by duplicate links, in either direction and through
    any number of others. A group is named after its smallest id."""
    edges = staged(
        post_links.where(
            (F.col("link_type_id") == DUPLICATE) & (F.col("post_id") != F.col("related_post_id"))
        )
        .select(F.col("post_id").alias("a"), F.col("related_post_id").alias("b"))
        .distinct(),
        "duplicate-links",
    )
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return connected_components(nodes, edges).select(
        F.col("node").alias("post_id"), F.col("component").alias("group_id")
    )


def duplicate_question_groups(members: DataFrame, posts: DataFrame) -> DataFrame:
    """Per group of :func:`duplicate_members`: its questions, and the distinct answers to them."""
    sizes = members.groupBy("group_id").agg(F.count("*").alias("question_count"))
    answers = posts.where("post_type_id = 2").select("id", F.col("parent_id").alias("post_id"))
    answered = answers.join(members, "post_id").groupBy("group_id").agg(
        F.count_distinct("id").alias("answer_count")
    )
    return sizes.join(answered, "group_id", "left").fillna(0, "answer_count")

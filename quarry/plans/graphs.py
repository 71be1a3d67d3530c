"""Graph views of the community: who comments on whose posts, which tags go together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.tags import tag_names
from quarry.operators.graph import connected_components, pagerank
from quarry.operators.lineage import staged

QUESTION = 1


def interaction_edges(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Distinct edges ``src -> dst``: user ``src`` commented on a post owned by user ``dst``.

    Both sides are reduced to distinct pairs before the join, so a post with a third of all
    comments contributes one row per distinct commenter rather than one per comment.
    """
    commenters = (
        comments.where(F.col("user_id").isNotNull())
        .select("post_id", F.col("user_id").alias("src"))
        .distinct()
    )
    owners = (
        posts.where(F.col("owner_user_id").isNotNull())
        .select(F.col("id").alias("post_id"), F.col("owner_user_id").alias("dst"))
        .distinct()
    )
    return (
        commenters.join(owners, "post_id")
        .where(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .distinct()
    )


def user_interaction_rank(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """PageRank of users over the comment-on-post graph: ``user_id, rank``.

    The edges are written once, under adaptive execution, which can split a post with very many
    commenters; the ranking then reads that narrow table instead of repeating the join.
    """
    ranks = pagerank(staged(interaction_edges(comments, posts), "interaction-edges"))
    return ranks.select(F.col("node").alias("user_id"), "rank")


def tag_graph_components(posts: DataFrame) -> DataFrame:
    """Clusters of tags used together on questions: ``tag, component, component_size``.

    Each question row links its tags to the row's smallest tag, a star with as many edges as
    the row has tags, which connects exactly the same names as linking every pair.
    """
    names = posts.where(F.col("post_type_id") == QUESTION).select(
        F.array_distinct(tag_names(F.col("tags"))).alias("names")
    ).where(F.size("names") > 0)
    nodes = names.select(F.explode("names").alias("node")).distinct()
    stars = names.where(F.size("names") > 1).select(
        F.array_min("names").alias("b"), F.explode("names").alias("a")
    ).where(F.col("a") != F.col("b"))
    components = connected_components(nodes, stars.distinct())
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("tag"), "component", "component_size"
    )

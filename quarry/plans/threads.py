"""Questions with their answers and all comments, as a page of the site shows them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.latest import latest_posts

COMMENTS = "array<struct<comment_id:bigint,user_id:bigint,text:string>>"
ANSWERS = (
    "array<struct<answer_id:bigint,score:bigint,accepted:boolean,body:string,"
    f"comments:{COMMENTS}>>"
)


def comments_by_post(comments: DataFrame) -> DataFrame:
    """``post_id, comments``: the comments on each post, oldest first, each once.

    Repeated rows travel with the others and are dropped from the list, so that texts are shuffled
    only once.
    """
    entry = F.struct("creation_date", F.col("id").alias("comment_id"), "user_id", "text")
    entries = F.array_distinct(F.array_sort(F.collect_list(entry)))
    shown = F.transform(entries, lambda c: c.dropFields("creation_date"))
    return comments.groupBy("post_id").agg(shown.alias("comments"))


def _or_empty(entries: Column, kind: str) -> Column:
    return F.coalesce(entries, F.array().cast(kind))


def question_threads(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """One nested document per question: ``question_id, title, body, comments, answers``.

    Posts are taken in their latest version. Answers stand in the order of the page: the accepted
    one first, then by score, then by id. Lists are empty where there is nothing. Comments are
    gathered per post before answers are gathered per question, so a post is one row at each join,
    however many comments it has.
    """
    current = latest_posts(
        posts, "id", "post_type_id", "parent_id", "accepted_answer_id", "score", "title", "body"
    ).where(F.col("post_type_id").isin(1, 2))
    gathered = comments_by_post(comments).withColumnRenamed("post_id", "id")
    shown = current.join(gathered, "id", "left").withColumn(
        "comments", _or_empty(F.col("comments"), COMMENTS)
    )
    answer = F.struct(
        (-F.col("score")).alias("rank"), F.col("id").alias("answer_id"), "score", "body", "comments"
    )
    answers = (
        shown.where("post_type_id = 2 AND parent_id IS NOT NULL")
        .groupBy(F.col("parent_id").alias("id"))
        .agg(F.collect_list(answer).alias("answers"))
    )
    questions = shown.where("post_type_id = 1").join(answers, "id", "left")
    accepted = F.col("accepted_answer_id")

    def ranked(answer: Column) -> Column:
        chosen = F.coalesce(answer["answer_id"] == accepted, F.lit(False))
        return F.struct((~chosen).alias("later"), answer.alias("answer"))

    def page_entry(entry: Column) -> Column:
        answer = entry["answer"]
        return F.struct(
            answer["answer_id"].alias("answer_id"),
            answer["score"].alias("score"),
            (~entry["later"]).alias("accepted"),
            answer["body"].alias("body"),
            answer["comments"].alias("comments"),
        )

    ordered = F.transform(F.array_sort(F.transform("answers", ranked)), page_entry)
    return questions.select(
        F.col("id").alias("question_id"),
        "title",
        "body",
        "comments",
        _or_empty(ordered, ANSWERS).alias("answers"),
    )

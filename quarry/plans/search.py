"""A word index over questions, written so that looking up a word reads a small part of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.latest import latest_posts
from quarry.operators.lineage import staged

# Letters of any script, digits, "+" and "#", so that c++ and c# are words. Combining marks belong
# to the character before them.
WORD = r"[\p{L}\p{Nd}+#][\p{L}\p{Nd}\p{M}+#]*"
MARKUP = "<[^>]*>"
SHELVES = 256
# A task counts the words of so many questions, and sorts so many rows of the index. More rows make
# more tasks, not larger ones.
TASK_QUESTIONS = 8192
TASK_ROWS = 1 << 18
INDEX = "shelf int, word string, question_id bigint, title_count bigint, body_count bigint"


def words_of(text: Column) -> Column:
    """The words of a text in lower case, in order, repeated ones included."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def question_words(posts: DataFrame) -> DataFrame:
    """``word, question_id, title_count, body_count`` for every word of every question.

    Questions are taken in their latest version. Markup in bodies separates words, as does all
    other text between them. No word is left out for being short or frequent. Questions are dealt
    to as many tasks as their number asks for; a question's words are counted in one of them.
    """
    questions = latest_posts(posts, "id", "post_type_id", "title", "body").where("post_type_id = 1")
    tasks = posts.where("post_type_id = 1").count() // TASK_QUESTIONS + 1
    questions = questions.repartition(tasks, "id")
    body = F.regexp_replace("body", MARKUP, " ")

    def found(text: Column, in_title: int) -> Column:
        words = F.coalesce(words_of(text), F.array().cast("array<string>"))
        return F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(in_title).alias("title")))

    words = questions.select("id", F.inline(F.concat(found(F.col("title"), 1), found(body, 0))))
    return words.groupBy("id", "word").agg(
        F.sum("title").alias("title_count"), F.sum(1 - F.col("title")).alias("body_count")
    ).select("word", F.col("id").alias("question_id"), "title_count", "body_count")


def _shelf(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SHELVES)).cast("int")


def write_index(words: DataFrame, path: str) -> None:
    """Write the index: a folder for each shelf of words, its files sorted by word.

    A lookup opens the folder of its word and, by the files' value ranges, skips most of what is
    in it. A word that stands in most questions is spread over several files.
    """
    words = staged(words, "question-words")
    (
        words.withColumn("shelf", _shelf(F.col("word")))
        .repartitionByRange(words.count() // TASK_ROWS + 1, "shelf", "word", "question_id")
        .sortWithinPartitions("shelf", "word", "question_id")
        .write.mode("errorifexists")
        .partitionBy("shelf")
        .parquet(path)
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(path).drop("shelf")


def find_questions(spark: SparkSession, path: str, text: str) -> DataFrame:
    """Questions that hold every word of ``text``, those with more of them in the title first."""
    asked = spark.range(1).select(F.array_distinct(words_of(F.lit(text))).alias("words"))
    asked = asked.select(F.transform("words", lambda w: F.struct(w, _shelf(w))).alias("w")).first()
    words, shelves = [w[0] for w in asked["w"]], sorted({w[1] for w in asked["w"]})
    index = spark.read.schema(INDEX).parquet(path)
    hits = index.where(F.col("shelf").isin(shelves) & F.col("word").isin(words))
    return (
        hits.groupBy("question_id")
        .agg(
            F.count("*").alias("words"),
            F.sum("title_count").alias("title_count"),
            F.sum("body_count").alias("body_count"),
        )
        .where(F.col("words") == len(words))
        .drop("words")
        .orderBy(F.desc("title_count"), F.desc("body_count"), "question_id")
    )


QUESTION_WORDS_SQL = r"""
WITH latest AS (
  SELECT id, arg_max(struct_pack(t := post_type_id, title := title, body := body),
    (coalesce(last_activity_date, TIMESTAMP '0001-01-01'), score, coalesce(view_count, -1))) AS p
  FROM posts GROUP BY id
), words AS (
  SELECT id, 1 AS title, unnest(regexp_extract_all(lower(p.title),
    '[\p{L}\p{Nd}+#][\p{L}\p{Nd}\p{M}+#]*')) AS word FROM latest WHERE p.t = 1
  UNION ALL
  SELECT id, 0, unnest(regexp_extract_all(lower(regexp_replace(p.body, '<[^>]*>', ' ', 'g')),
    '[\p{L}\p{Nd}+#][\p{L}\p{Nd}\p{M}+#]*')) FROM latest WHERE p.t = 1
)
SELECT word, id AS question_id, sum(title) AS title_count, count(*) - sum(title) AS body_count
FROM words GROUP BY word, id
"""

"""Reports on posts: types, answers, tags, closure, staleness, favorites and views.

All functions take the typed ``posts`` table, rows as they are (repeated rows and later
versions of a post count separately) unless a function says it takes each post's latest
version. Single filtered counts are written as a filter followed by a count, so the predicate
reaches the Parquet scan and row groups whose statistics exclude it are skipped. ``*_SQL``
constants state the same result in plain SQL over a table named ``posts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.ordering import desc_last, top
from quarry.functions.tags import tag_names
from quarry.functions.time import ntz, whole_seconds_between
from quarry.operators.latest import latest_posts
from quarry.operators.stacking import stack_counts

QUESTION, ANSWER = 1, 2

# Topic keywords of the unanswered-favorites report and their output column names, in order.
TOPICS = (
    ("php", "php"),
    ("python", "python"),
    ("android", "android"),
    ("javascript", "javascript"),
    ("ios", "ios"),
    ("jquery", "jquery"),
    ("html", "html"),
    ("java", "java"),
    ("css", "css"),
    ("angularjs", "angularjs"),
    ("ajax", "ajax"),
    ("database", "databases"),
    ("sql", "sql"),
    ("json", "json"),
    ("linux", "linux"),
)


def posts_count(posts: DataFrame) -> DataFrame:
    """Number of post rows of every type."""
    return posts.agg(F.count(F.lit(1)).alias("post_count"))


POSTS_COUNT_SQL = "SELECT count(*) AS post_count FROM posts"


def posts_type_counts(posts: DataFrame) -> DataFrame:
    """Two rows, ``Question`` and ``Answer``, zero counts kept; other types in neither."""
    kind = F.col("post_type_id")
    rows = [("Question", kind == QUESTION), ("Answer", kind == ANSWER)]
    return stack_counts(posts, rows, ("post_type", "post_count"))


POSTS_TYPE_COUNTS_SQL = """
SELECT 'Question' AS post_type, count(*) FILTER (WHERE post_type_id = 1) AS post_count FROM posts
UNION ALL
SELECT 'Answer', count(*) FILTER (WHERE post_type_id = 2) FROM posts
"""


def questions_unanswered(posts: DataFrame) -> DataFrame:
    """Question rows whose stored answer count is 0 (a NULL count does not qualify)."""
    cond = (F.col("post_type_id") == QUESTION) & (F.col("answer_count") == 0)
    return posts.where(cond).agg(F.count(F.lit(1)).alias("unanswered_count"))


QUESTIONS_UNANSWERED_SQL = """
SELECT count(*) FILTER (WHERE post_type_id = 1 AND answer_count = 0) AS unanswered_count FROM posts
"""


def _tag_set_counts(posts: DataFrame) -> DataFrame:
    return posts.groupBy("tags").agg(F.count(F.lit(1)).alias("post_count"))


def posts_top_tag_sets(posts: DataFrame, n: int | None = 30) -> DataFrame:
    """Most frequent whole tag strings; untagged posts form one NULL group."""
    return top(
        _tag_set_counts(posts), n, F.col("post_count").desc(), F.col("tags").asc_nulls_last()
    )


POSTS_TOP_TAG_SETS_SQL = """
SELECT tags, count(*) AS post_count FROM posts GROUP BY tags
ORDER BY post_count DESC, tags ASC NULLS LAST LIMIT 30
"""


def posts_rare_tag_sets(posts: DataFrame, n: int | None = 30) -> DataFrame:
    """Least frequent whole tag strings; ties by tag string, NULL last."""
    return top(
        _tag_set_counts(posts), n, F.col("post_count").asc(), F.col("tags").asc_nulls_last()
    )


POSTS_RARE_TAG_SETS_SQL = """
SELECT tags, count(*) AS post_count FROM posts GROUP BY tags
ORDER BY post_count ASC, tags ASC NULLS LAST LIMIT 30
"""


def questions_closed(posts: DataFrame) -> DataFrame:
    """Question rows with a closed date."""
    cond = (F.col("post_type_id") == QUESTION) & F.col("closed_date").isNotNull()
    return posts.where(cond).agg(F.count(F.lit(1)).alias("closed_count"))


QUESTIONS_CLOSED_SQL = """
SELECT count(*) FILTER (WHERE post_type_id = 1 AND closed_date IS NOT NULL) AS closed_count FROM posts
"""


def posts_stale(posts: DataFrame, before: str = "2014-12-01") -> DataFrame:
    """Posts of any type last active strictly before ``before``; a NULL date does not count."""
    stale = posts.where(F.col("last_activity_date") < ntz(before))
    return stale.agg(F.count(F.lit(1)).alias("stale_count"))


POSTS_STALE_SQL = """
SELECT count(*) FILTER (WHERE last_activity_date < TIMESTAMP '2014-12-01') AS stale_count FROM posts
"""


def unanswered_favorites_by_topic(
    posts: DataFrame, topics=TOPICS, exact: bool = False
) -> DataFrame:
    """One row: per topic, favorites of posts with answer count 0 whose tags mention it.

    By default a keyword matches any substring (``java`` matches ``javascript``); with
    ``exact=True`` only the whole tag ``<keyword>`` matches. Sums ignore NULL favorites and are
    0 when nothing matches.
    """
    unanswered = posts.where(F.col("answer_count") == 0)
    tags = F.col("tags")
    sums = []
    for keyword, column in topics:
        pattern = f"<{keyword}>" if exact else keyword
        matched = F.when(tags.contains(pattern), F.col("favorite_count"))
        sums.append(F.coalesce(F.sum(matched), F.lit(0)).cast("bigint").alias(column))
    return unanswered.agg(*sums)


def _favorites_sql(exact: bool) -> str:
    columns = []
    for keyword, column in TOPICS:
        pattern = f"<{keyword}>" if exact else keyword
        columns.append(
            f"CAST(coalesce(sum(CASE WHEN contains(tags, '{pattern}') THEN favorite_count END), 0)"
            f" AS BIGINT) AS {column}"
        )
    return "SELECT " + ", ".join(columns) + " FROM posts WHERE answer_count = 0"


UNANSWERED_FAVORITES_BY_TOPIC_SQL = _favorites_sql(exact=False)
UNANSWERED_FAVORITES_EXACT_TAGS_SQL = _favorites_sql(exact=True)


def posts_top_viewed(posts: DataFrame, n: int | None = 10) -> DataFrame:
    """Post rows of any type with the most views; NULL views last, ties by id."""
    return top(
        posts.select("id", "title", "view_count", "score"),
        n,
        desc_last("view_count"),
        F.col("id").asc_nulls_last(),
        F.col("score").desc_nulls_last(),
        F.col("title").asc_nulls_last(),
    ).select("title", "view_count", "score")


POSTS_TOP_VIEWED_SQL = """
SELECT title, view_count, score FROM posts
ORDER BY view_count DESC NULLS LAST, id ASC NULLS LAST, score DESC NULLS LAST, title ASC NULLS LAST
LIMIT 10
"""


def tag_occurrences(posts: DataFrame, *keep: str) -> DataFrame:
    """One row per ``<name>`` in each row's tag string: ``tag`` plus the ``keep`` columns."""
    return posts.select(*keep, F.explode(tag_names(F.col("tags"))).alias("tag"))


def posts_top_single_tags(posts: DataFrame, n: int | None = 30) -> DataFrame:
    """Individual tags by number of occurrences over all rows; ties by name."""
    counts = tag_occurrences(posts).groupBy("tag").agg(F.count(F.lit(1)).alias("tag_count"))
    return top(counts, n, F.col("tag_count").desc(), F.col("tag").asc())


POSTS_TOP_SINGLE_TAGS_SQL = """
SELECT tag, count(*) AS tag_count
FROM (SELECT unnest(regexp_extract_all(tags, '<([^>]+)>', 1)) AS tag FROM posts)
GROUP BY tag ORDER BY tag_count DESC, tag ASC LIMIT 30
"""


def tag_questions_per_year(posts: DataFrame) -> DataFrame:
    """Distinct question ids per tag and calendar year of asking."""
    questions = posts.where(F.col("post_type_id") == QUESTION).select(
        "id", F.year("creation_date").alias("year"), "tags"
    )
    return (
        tag_occurrences(questions, "id", "year")
        .distinct()
        .groupBy("tag", "year")
        .agg(F.count(F.lit(1)).alias("question_count"))
    )


TAG_QUESTIONS_PER_YEAR_SQL = """
SELECT tag, CAST(year AS INTEGER) AS year, count(DISTINCT id) AS question_count
FROM (SELECT id, year(creation_date) AS year,
             unnest(regexp_extract_all(tags, '<([^>]+)>', 1)) AS tag
      FROM posts WHERE post_type_id = 1)
GROUP BY tag, year
"""


def question_tag_sets(posts: DataFrame) -> DataFrame:
    """Per question id: the sorted set of tag names over all its rows (``id, tag_set``)."""
    questions = posts.where(F.col("post_type_id") == QUESTION)
    return (
        tag_occurrences(questions, "id")
        .groupBy("id")
        .agg(F.array_sort(F.collect_set("tag")).alias("tag_set"))
    )


def tag_cooccurrence_pairs(posts: DataFrame) -> DataFrame:
    """Questions per unordered pair of different tags used together (``tag_a < tag_b``).

    Pairs are formed inside each question's own tag set, whose size is that of a tag string,
    then counted with a map-side-combined aggregate.
    """
    sets = question_tag_sets(posts)
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "tag_set",
                    lambda a, i: F.transform(
                        F.slice("tag_set", i + 2, F.size("tag_set")),
                        lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
                    ),
                )
            )
        ).alias("pair")
    )
    return pairs.groupBy(
        F.col("pair.tag_a").alias("tag_a"), F.col("pair.tag_b").alias("tag_b")
    ).agg(F.count(F.lit(1)).alias("question_count"))


TAG_COOCCURRENCE_PAIRS_SQL = """
WITH qt AS (
  SELECT DISTINCT id, unnest(regexp_extract_all(tags, '<([^>]+)>', 1)) AS tag
  FROM posts WHERE post_type_id = 1)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS question_count
FROM qt a JOIN qt b ON a.id = b.id AND a.tag < b.tag
GROUP BY 1, 2
"""


def question_first_answer_delay(posts: DataFrame) -> DataFrame:
    """Per answered question: its date, its first answer's date and the whole seconds between."""
    questions = (
        posts.where(F.col("post_type_id") == QUESTION)
        .groupBy(F.col("id").alias("question_id"))
        .agg(F.min("creation_date").alias("question_date"))
    )
    answers = (
        posts.where((F.col("post_type_id") == ANSWER) & F.col("parent_id").isNotNull())
        .groupBy(F.col("parent_id").alias("question_id"))
        .agg(F.min("creation_date").alias("first_answer_date"))
    )
    joined = questions.join(answers, "question_id")
    return joined.select(
        "question_id",
        "question_date",
        "first_answer_date",
        whole_seconds_between(F.col("question_date"), F.col("first_answer_date")).alias(
            "delay_seconds"
        ),
    )


QUESTION_FIRST_ANSWER_DELAY_SQL = """
SELECT q.question_id, q.question_date, a.first_answer_date,
       CAST(floor(date_diff('microsecond', q.question_date, a.first_answer_date) / 1000000.0) AS BIGINT)
         AS delay_seconds
FROM (SELECT id AS question_id, min(creation_date) AS question_date FROM posts
      WHERE post_type_id = 1 GROUP BY id) q
JOIN (SELECT parent_id AS question_id, min(creation_date) AS first_answer_date FROM posts
      WHERE post_type_id = 2 GROUP BY parent_id) a USING (question_id)
"""


def latest_questions(posts: DataFrame, *columns: str) -> DataFrame:
    """The latest version of each question id among its question rows, with these ``columns``."""
    return latest_posts(posts.where(F.col("post_type_id") == QUESTION), *columns)


def tag_question_health(posts: DataFrame) -> DataFrame:
    """Per tag, over each question's latest version: questions, unanswered, closed, accepted."""
    latest = latest_questions(
        posts, "tags", "answer_count", "closed_date", "accepted_answer_id"
    ).select(
        F.array_distinct(tag_names(F.col("tags"))).alias("names"),
        "answer_count",
        "closed_date",
        "accepted_answer_id",
    )
    exploded = latest.select(
        F.explode("names").alias("tag"), "answer_count", "closed_date", "accepted_answer_id"
    )
    return exploded.groupBy("tag").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_if(F.col("answer_count") == 0).alias("unanswered"),
        F.count_if(F.col("closed_date").isNotNull()).alias("closed"),
        F.count_if(F.col("accepted_answer_id").isNotNull()).alias("with_accepted"),
    )


LATEST_QUESTIONS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC NULLS LAST,
                               score DESC NULLS LAST, view_count DESC NULLS LAST) AS rn
  FROM posts WHERE post_type_id = 1) WHERE rn = 1
"""

TAG_QUESTION_HEALTH_SQL = f"""
WITH latest AS ({LATEST_QUESTIONS_SQL}),
t AS (SELECT DISTINCT id, unnest(regexp_extract_all(tags, '<([^>]+)>', 1)) AS tag,
             answer_count, closed_date, accepted_answer_id FROM latest)
SELECT tag, count(*) AS questions, count(*) FILTER (WHERE answer_count = 0) AS unanswered,
       count(*) FILTER (WHERE closed_date IS NOT NULL) AS closed,
       count(*) FILTER (WHERE accepted_answer_id IS NOT NULL) AS with_accepted
FROM t GROUP BY tag
"""


def answer_count_reconciliation(posts: DataFrame) -> DataFrame:
    """Questions (by latest version) whose stored answer count differs from their answer rows."""
    latest = latest_posts(posts, "id", "post_type_id", "answer_count").where(
        F.col("post_type_id") == QUESTION
    )
    actual = (
        posts.where((F.col("post_type_id") == ANSWER) & F.col("parent_id").isNotNull())
        .select("parent_id", "id")
        .distinct()
        .groupBy(F.col("parent_id").alias("question_id"))
        .agg(F.count(F.lit(1)).alias("actual"))
    )
    joined = latest.select(
        F.col("id").alias("question_id"), F.col("answer_count").alias("stored_count")
    ).join(actual, "question_id", "left")
    actual_count = F.coalesce(F.col("actual"), F.lit(0)).alias("actual_count")
    result = joined.select("question_id", "stored_count", actual_count)
    return result.where(
        F.col("stored_count").isNull() | (F.col("stored_count") != F.col("actual_count"))
    )


LATEST_POSTS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC NULLS LAST,
                               score DESC NULLS LAST, view_count DESC NULLS LAST) AS rn
  FROM posts) WHERE rn = 1
"""

ANSWER_COUNT_RECONCILIATION_SQL = f"""
WITH latest AS ({LATEST_POSTS_SQL}),
actual AS (SELECT parent_id, count(DISTINCT id) AS n FROM posts WHERE post_type_id = 2 GROUP BY parent_id)
SELECT l.id AS question_id, l.answer_count AS stored_count, coalesce(a.n, 0) AS actual_count
FROM latest l LEFT JOIN actual a ON a.parent_id = l.id
WHERE l.post_type_id = 1 AND (l.answer_count IS NULL OR l.answer_count <> coalesce(a.n, 0))
"""

POSTS_LATEST_VERSION_SQL = f"""
SELECT * EXCLUDE (rn) FROM ({LATEST_POSTS_SQL})
"""


def tag_answer_latency(posts: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per tag, how fast questions get their first answer.

    Over answered questions (first answer as in ``question_first_answer_delay``), tagged by
    their latest question version: ``answered_questions``, ``median_hours`` (approximate, rank
    error at most 1/accuracy) and ``answered_within_day`` (share with a first answer within
    24 hours). Percentile summaries are merged map-side, so a tag on a tenth of all questions
    is no hot spot.
    """
    delays = question_first_answer_delay(posts).select(
        F.col("question_id").alias("id"), (F.col("delay_seconds") / 3600.0).alias("hours")
    )
    tagged = latest_questions(posts, "id", "tags").select(
        "id", F.explode(F.array_distinct(tag_names(F.col("tags")))).alias("tag")
    )
    joined = tagged.join(delays, "id")
    return joined.groupBy("tag").agg(
        F.count(F.lit(1)).alias("answered_questions"),
        F.percentile_approx("hours", 0.5, accuracy).alias("median_hours"),
        F.avg((F.col("hours") <= 24).cast("double")).alias("answered_within_day"),
    )


def answerer_acceptance(posts: DataFrame) -> DataFrame:
    """Per answering user: distinct answers written and how many a question accepted.

    An answer counts as accepted when some question row names it as its accepted answer.
    Both sides are distinct id sets before they meet, so a prolific answerer is one group of
    a map-side-combined count.
    """
    answers = (
        posts.where((F.col("post_type_id") == ANSWER) & F.col("owner_user_id").isNotNull())
        .select(F.col("owner_user_id").alias("user_id"), "id")
        .distinct()
    )
    accepted = (
        posts.where((F.col("post_type_id") == QUESTION) & F.col("accepted_answer_id").isNotNull())
        .select(F.col("accepted_answer_id").alias("id"), F.lit(True).alias("is_accepted"))
        .distinct()
    )
    return (
        answers.join(accepted, "id", "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("answers"),
            F.count("is_accepted").alias("accepted"),
        )
        .withColumn("acceptance_rate", F.col("accepted") / F.col("answers"))
    )


ANSWERER_ACCEPTANCE_SQL = """
WITH a AS (SELECT DISTINCT owner_user_id AS user_id, id FROM posts
           WHERE post_type_id = 2 AND owner_user_id IS NOT NULL),
acc AS (SELECT DISTINCT accepted_answer_id AS id FROM posts
        WHERE post_type_id = 1 AND accepted_answer_id IS NOT NULL)
SELECT a.user_id, count(*) AS answers, count(acc.id) AS accepted,
       count(acc.id) / count(*) AS acceptance_rate
FROM a LEFT JOIN acc ON acc.id = a.id GROUP BY a.user_id
"""


def question_funnel_per_year(posts: DataFrame) -> DataFrame:
    """Per year of asking: questions, and how many got an answer, an accepted answer, a closure.

    A question id is asked in the year of its earliest question row; it is answered when an
    answer row names it as parent, accepted when some row of it has an accepted answer, and
    closed when some row of it has a closed date.
    """
    questions = (
        posts.where(F.col("post_type_id") == QUESTION)
        .groupBy("id")
        .agg(
            F.year(F.min("creation_date")).alias("year"),
            F.max(F.col("accepted_answer_id").isNotNull()).alias("accepted"),
            F.max(F.col("closed_date").isNotNull()).alias("closed"),
        )
    )
    answered = (
        posts.where((F.col("post_type_id") == ANSWER) & F.col("parent_id").isNotNull())
        .select(F.col("parent_id").alias("id"), F.lit(True).alias("answered"))
        .distinct()
    )
    return (
        questions.join(answered, "id", "left")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("questions"),
            F.count("answered").alias("answered"),
            F.count_if(F.col("accepted")).alias("accepted"),
            F.count_if(F.col("closed")).alias("closed"),
        )
        .orderBy("year")
    )


QUESTION_FUNNEL_PER_YEAR_SQL = """
WITH q AS (SELECT id, year(min(creation_date)) AS year,
                  bool_or(accepted_answer_id IS NOT NULL) AS accepted,
                  bool_or(closed_date IS NOT NULL) AS closed
           FROM posts WHERE post_type_id = 1 GROUP BY id),
a AS (SELECT DISTINCT parent_id AS id FROM posts WHERE post_type_id = 2 AND parent_id IS NOT NULL)
SELECT CAST(q.year AS INTEGER) AS year, count(*) AS questions, count(a.id) AS answered,
       count(*) FILTER (WHERE q.accepted) AS accepted, count(*) FILTER (WHERE q.closed) AS closed
FROM q LEFT JOIN a ON a.id = q.id GROUP BY q.year ORDER BY year
"""

"""Learned models: closure risk and tags of questions, and the acceptance of answers.

Both score questions with a model that did not see them: the closure model holds out the
questions whose id is a multiple of five, and the tag suggestions are cross-fitted over folds.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.tags import tag_names
from quarry.functions.time import whole_seconds_between
from quarry.operators.latest import latest_posts

QUESTION = 1
HOLDOUT_MODULUS = 5

# Question features; none is derived from closure (no closed date, close votes or history).
CLOSURE_FEATURES = (
    "score",
    "view_count",
    "answer_count",
    "stored_comment_count",
    "favorite_count",
    "body_length",
    "title_length",
    "tag_count",
    "linked_tags",
    "comment_rows",
    "has_accepted_answer",
    "has_code",
    "was_edited",
    "owner_missing",
    "owner_reputation",
    "title_is_question",
)


def held_out(id_col: str = "id"):
    return F.pmod(F.col(id_col), F.lit(HOLDOUT_MODULUS)) == 0


def as_double(value):
    """A numeric or boolean feature as double, 0 when missing."""
    return F.coalesce(value.cast("double"), F.lit(0.0))


def question_features(
    posts: DataFrame, post_tags: DataFrame, comments: DataFrame, users: DataFrame
) -> DataFrame:
    """One row per question (latest version of each post id): id, label and the features.

    Texts are measured before the latest versions are found, so that no text is shuffled.
    """
    measured = posts.select(
        *[name for name in posts.columns if name not in ("title", "body", "tags")],
        F.length("body").alias("body_length"),
        F.length("title").alias("title_length"),
        F.size(F.coalesce(tag_names(F.col("tags")), F.array())).alias("tag_count"),
        F.col("body").contains("<code>").alias("has_code"),
        F.trim(F.col("title")).endswith("?").alias("title_is_question"),
    )
    questions = latest_posts(
        measured, "id", "post_type_id", "closed_date", "score", "view_count", "answer_count",
        "comment_count", "favorite_count", "accepted_answer_id", "last_edit_date",
        "owner_user_id", "body_length", "title_length", "tag_count", "has_code",
        "title_is_question",
    ).where(F.col("post_type_id") == QUESTION)
    comment_rows = (
        comments.select("post_id", "id").distinct().groupBy("post_id")
        .agg(F.count(F.lit(1)).alias("comment_rows"))
    )
    linked = (
        post_tags.select("post_id", "tag_id").distinct().groupBy("post_id")
        .agg(F.count(F.lit(1)).alias("linked_tags"))
    )
    reputation = users.groupBy(F.col("id").alias("owner_user_id")).agg(
        F.max("reputation").alias("owner_reputation")
    )
    joined = (
        questions.join(comment_rows, questions["id"] == comment_rows["post_id"], "left")
        .drop("post_id")
        .join(linked, questions["id"] == linked["post_id"], "left")
        .drop("post_id")
        .join(reputation, "owner_user_id", "left")
    )
    return joined.select(
        "id",
        F.col("closed_date").isNotNull().cast("double").alias("label"),
        as_double(F.col("score")).alias("score"),
        as_double(F.col("view_count")).alias("view_count"),
        as_double(F.col("answer_count")).alias("answer_count"),
        as_double(F.col("comment_count")).alias("stored_comment_count"),
        as_double(F.col("favorite_count")).alias("favorite_count"),
        as_double(F.col("body_length")).alias("body_length"),
        as_double(F.col("title_length")).alias("title_length"),
        as_double(F.col("tag_count")).alias("tag_count"),
        as_double(F.col("linked_tags")).alias("linked_tags"),
        as_double(F.col("comment_rows")).alias("comment_rows"),
        as_double(F.col("accepted_answer_id").isNotNull()).alias("has_accepted_answer"),
        as_double(F.col("has_code")).alias("has_code"),
        as_double(F.col("last_edit_date").isNotNull()).alias("was_edited"),
        as_double(F.col("owner_user_id").isNull()).alias("owner_missing"),
        as_double(F.col("owner_reputation")).alias("owner_reputation"),
        as_double(F.col("title_is_question")).alias("title_is_question"),
    )


def question_closure_model(
    posts: DataFrame,
    post_tags: DataFrame,
    comments: DataFrame,
    users: DataFrame,
    model_path: str,
) -> DataFrame:
    """Train a closure classifier on non-held-out questions, save it, score the held-out ones.

    ``model_path`` receives the question features (``features``) and the fitted pipeline
    (``pipeline``). Returns ``question_id, closed_probability`` for every held-out question.
    """
    spark = posts.sparkSession
    # Features are computed once and kept beside the model: training passes over them many
    # times and scoring reads them again.
    question_features(posts, post_tags, comments, users).write.mode("errorifexists").parquet(
        f"{model_path}/features"
    )
    features = spark.read.parquet(f"{model_path}/features")
    scored = _score_held_out(features, CLOSURE_FEATURES, held_out(), model_path)
    return scored.select(F.col("id").alias("question_id"), F.col("p").alias("closed_probability"))


def _score_held_out(
    features: DataFrame, names: tuple[str, ...], kept_out: Column, model_path: str
) -> DataFrame:
    """Train on the other rows, save the model, and add its probability ``p`` to held-out rows."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(names), outputCol="features"),
            GBTClassifier(
                labelCol="label", featuresCol="features", maxIter=20, maxDepth=4,
                stepSize=0.1, subsamplingRate=0.8, seed=17,
            ),
        ]
    )
    model = pipeline.fit(features.where(~kept_out))
    model.write().save(f"{model_path}/pipeline")
    scored = PipelineModel.load(f"{model_path}/pipeline").transform(features.where(kept_out))
    return scored.withColumn("p", vector_to_array("probability")[1])


# Answer features; none is derived from the accepted answer.
ACCEPTANCE_FEATURES = (
    "score", "body_length", "has_code", "comment_rows", "owner_reputation", "own_question",
    "rivals", "better_rivals", "earlier_rivals", "hours_waited",
)


def answer_features(posts: DataFrame, comments: DataFrame, users: DataFrame) -> DataFrame:
    """One row per answer (latest version): ``id, parent_id, label`` and the features.

    An answer competes with the others to its question. They are compared in windows over the
    question's answers, which hold a few numbers each and no text.
    """
    measured = posts.select(
        "id", "post_type_id", "parent_id", "creation_date", "owner_user_id", "score", "view_count",
        "last_activity_date", F.length("body").alias("body_length"),
        F.col("body").contains("<code>").alias("has_code"),
    )
    current = latest_posts(
        measured, "id", "post_type_id", "parent_id", "creation_date", "owner_user_id", "score",
        "body_length", "has_code",
    )
    questions = current.select(
        F.col("id").alias("parent_id"), F.col("creation_date").alias("asked"),
        F.col("owner_user_id").alias("asker"),
    )
    accepted = posts.where("accepted_answer_id IS NOT NULL").select(
        F.col("id").alias("parent_id"), F.col("accepted_answer_id").alias("id"),
        F.lit(1.0).alias("label"),
    ).distinct()
    comment_rows = comments.dropDuplicates(["id"]).groupBy(F.col("post_id").alias("id")).agg(
        F.count("*").alias("comment_rows")
    )
    reputation = users.groupBy(F.col("id").alias("owner_user_id")).agg(
        F.max("reputation").alias("owner_reputation")
    )
    thread = Window.partitionBy("parent_id")
    joined = (
        current.where("post_type_id = 2 AND parent_id IS NOT NULL")
        .withColumn("rivals", F.count("*").over(thread) - 1)
        .withColumn("better_rivals", F.rank().over(thread.orderBy(F.desc("score"))) - 1)
        .withColumn("earlier_rivals", F.rank().over(thread.orderBy("creation_date")) - 1)
        .join(questions, "parent_id", "left")
        .join(accepted, ["parent_id", "id"], "left")
        .join(comment_rows, "id", "left")
        .join(reputation, "owner_user_id", "left")
        .withColumn("own_question", F.col("asker") == F.col("owner_user_id"))
        .withColumn(
            "hours_waited", whole_seconds_between(F.col("asked"), F.col("creation_date")) / 3600
        )
    )
    return joined.select(
        "id", "parent_id", as_double(F.col("label")).alias("label"),
        *[as_double(F.col(name)).alias(name) for name in ACCEPTANCE_FEATURES],
    )


def accepted_answer_model(
    posts: DataFrame, comments: DataFrame, users: DataFrame, model_path: str
) -> DataFrame:
    """Learn which answers are accepted; ``answer_id, accepted_probability`` of held-out ones.

    Answers to questions whose id is a multiple of five are held out, so no question is seen in
    training and scored. ``model_path`` receives the features and the fitted pipeline.
    """
    path = f"{model_path}/features"
    answer_features(posts, comments, users).write.mode("errorifexists").parquet(path)
    features = posts.sparkSession.read.parquet(path)
    scored = _score_held_out(features, ACCEPTANCE_FEATURES, held_out("parent_id"), model_path)
    return scored.select(F.col("id").alias("answer_id"), F.col("p").alias("accepted_probability"))


# Letters and digits of any script, also single ones, with the characters + # . - inside; + and #
# may end a word. Text is lower-cased first.
TOKEN_PATTERN = r"[\p{L}\p{N}](?:[\p{L}\p{M}\p{N}+#.\-]*[\p{L}\p{M}\p{N}+#])?"
# A word seen on n other questions has the weight both / (n + SMOOTHING) for a tag.
SMOOTHING = 3.0


def _question_tokens(questions: DataFrame) -> DataFrame:
    """Distinct words of each question's title and body (markup removed): ``id, fold, token``."""
    text = F.lower(
        F.concat_ws(" ", F.col("title"), F.regexp_replace(F.col("body"), r"<[^>]*>", " "))
    )
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0))
    return questions.select("id", "fold", F.explode(words).alias("token"))


def tag_suggestion_model(
    posts: DataFrame,
    model_path: str,
    suggestions: int = 3,
    folds: int = 5,
) -> DataFrame:
    """Suggest tags for every question from the words of its title and body.

    The model is a table of word-tag weights: for every word and tag seen together, the share of
    the word's questions that carry the tag, smoothed so that a rare word counts for less. A
    question's score for a tag is the largest weight among its words, and the ``suggestions``
    best tags are suggested (the largest rather than the sum keeps tags that co-occur weakly with
    many common words from crowding out a strongly indicated one). Only the ``suggestions`` best
    tags of each word are kept, which changes no result: a tag further down is beaten by all of
    those through the same word. The weights learned from all questions are written to
    ``model_path/weights``, beside the staged words and tags.

    Suggestions are cross-fitted: questions fall into ``folds`` groups by a hash of their id,
    and a question is scored with weights counted over the other groups only (the totals minus
    its own group's counts), so every question is scored by a model that never saw it. All of
    it is counting: joins and aggregates over (question, word) and (question, tag) pairs.

    Returns ``question_id, suggested_tags, actual_tags`` for every question.
    """
    spark = posts.sparkSession
    questions = latest_posts(posts).where(F.col("post_type_id") == QUESTION).select(
        "id", "title", "body", "tags", F.pmod(F.xxhash64("id"), F.lit(folds)).alias("fold")
    )
    # The words and tags of each question are staged once beside the model; everything after
    # reads them instead of recomputing the latest versions and the tokenisation.
    words = _question_tokens(questions.select("id", "fold", "title", "body"))
    words.write.mode("errorifexists").parquet(f"{model_path}/question_words")
    questions.select(
        "id", "fold", F.explode(F.array_distinct(tag_names(F.col("tags")))).alias("tag")
    ).write.mode("errorifexists").parquet(f"{model_path}/question_tags")
    questions.select("id").write.mode("errorifexists").parquet(f"{model_path}/questions")
    tokens = spark.read.parquet(f"{model_path}/question_words")
    tags = spark.read.parquet(f"{model_path}/question_tags")

    def counts() -> Column:
        """Rows in each fold."""
        return F.array(*[F.count_if(F.col("fold") == k) for k in range(folds)])

    pairs = tokens.join(tags.drop("fold"), "id").groupBy("token", "tag").agg(counts().alias("both"))
    seen = tokens.groupBy("token").agg(counts().alias("seen"))

    def outside(column: str, fold: int | None) -> Column:
        """Rows in all folds but ``fold``."""
        return sum((F.col(column)[k] for k in range(folds) if k != fold), F.lit(0))

    def weight(fold: int | None) -> Column:
        return F.struct(
            F.lit(fold).cast("int").alias("fold"),
            outside("both", fold).alias("support"),
            (outside("both", fold) / (outside("seen", fold) + SMOOTHING)).alias("weight"),
        )

    # One weight learned from everything (its fold is null), and one without each fold.
    weights = pairs.join(seen, "token").select(
        "token", "tag", F.inline(F.array(*[weight(k) for k in (None, *range(folds))]))
    ).where(F.col("support") > 0)
    best_first = Window.partitionBy("token", "fold").orderBy(F.col("weight").desc(), "tag")
    weights = weights.withColumn("rank", F.row_number().over(best_first))
    weights.where(F.col("rank") <= suggestions).drop("rank").write.mode("errorifexists").parquet(
        f"{model_path}/weights"
    )
    fold_weights = spark.read.parquet(f"{model_path}/weights")

    scores = (
        tokens.join(fold_weights, ["token", "fold"])
        .groupBy("id", "tag")
        .agg(F.max("weight").alias("score"))
    )
    ranked = scores.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("id").orderBy(F.col("score").desc(), F.col("tag").asc())
        ),
    ).where(F.col("rank") <= suggestions)
    suggested = ranked.groupBy("id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "tag"))), lambda s: s["tag"]
        ).alias("suggested_tags")
    )
    actual = tags.groupBy("id").agg(F.array_sort(F.collect_set("tag")).alias("actual_tags"))
    empty = F.array().cast("array<string>")
    return (
        spark.read.parquet(f"{model_path}/questions")
        .join(suggested, "id", "left")
        .join(actual, "id", "left")
        .select(
            F.col("id").alias("question_id"),
            F.coalesce(F.col("suggested_tags"), empty).alias("suggested_tags"),
            F.coalesce(F.col("actual_tags"), empty).alias("actual_tags"),
        )
    )

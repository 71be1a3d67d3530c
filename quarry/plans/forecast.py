"""Forecast of the questions that each tag will get per month in the year after a given month.

Questions are counted per tag and month first. All that follows works on one row per tag, whose
counts are held in a map from month to number: as many entries as the site has months.
"""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.time import ntz

START = datetime.date(2016, 12, 1)
YEAR = 12
TRAINING_YEARS = 3
# What was known of a tag when the forecast was made: questions in the same month a year earlier,
# and in the last 3, the last 12 and the 12 months before those, each per month.
FEATURES = ("same_month", "last_quarter", "last_year", "year_before")


def _number(month: Column) -> Column:
    """Months since the year 0."""
    return F.year(month) * YEAR + F.month(month) - 1


def monthly_questions(
    posts: DataFrame, post_tags: DataFrame, tags: DataFrame, before: datetime.date
) -> DataFrame:
    """``tag_id, asked``: a map from month number to questions, for tags with questions ``before`` a day.

    A question counts once for each of its tags, in the month of its earliest version.
    """
    asked = posts.where("post_type_id = 1").groupBy("id").agg(F.min("creation_date").alias("asked"))
    asked = asked.where(F.col("asked") < ntz(before.isoformat()))
    asked = asked.select(F.col("id").alias("post_id"), _number(F.col("asked")).alias("month"))
    links = post_tags.select("post_id", "tag_id").distinct()
    counts = asked.join(links, "post_id").groupBy("tag_id", "month").agg(F.count("*").alias("questions"))
    known = tags.select(F.col("id").alias("tag_id"))
    return counts.join(known, "tag_id").groupBy("tag_id").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "questions"))).alias("asked")
    )


def year_ahead(asked: DataFrame, start: datetime.date) -> DataFrame:
    """Twelve rows per tag, from the month of ``start`` on, with the features known before it.

    ``questions`` is the actual number, as far as ``asked`` reaches.
    """
    first = start.year * YEAR + start.month - 1

    def count(month: Column) -> Column:
        return F.coalesce(F.try_element_at("asked", month.cast("int")), F.lit(0)).cast("double")

    def mean(newest: int, oldest: int) -> Column:
        """Per month, from ``newest`` to ``oldest`` months before the start."""
        months = range(first - oldest, first - newest + 1)
        return sum((count(F.lit(m)) for m in months), F.lit(0.0)) / len(months)

    rows = asked.select(
        "*",
        mean(1, 3).alias("last_quarter"),
        mean(1, YEAR).alias("last_year"),
        mean(YEAR + 1, 2 * YEAR).alias("year_before"),
        F.explode(F.sequence(F.lit(first), F.lit(first + YEAR - 1))).alias("number"),
    )
    year, month = F.floor(F.col("number") / YEAR).cast("int"), F.col("number") % YEAR + 1
    return rows.select(
        "tag_id",
        F.make_date(year, month, F.lit(1)).alias("month"),
        count(F.col("number") - YEAR).alias("same_month"),
        "last_quarter", "last_year", "year_before",
        count(F.col("number")).alias("questions"),
    )


def tag_question_forecast(
    posts: DataFrame, post_tags: DataFrame, tags: DataFrame, model_path: str,
    start: datetime.date = START,
) -> DataFrame:
    """``tag_id, month, expected_questions`` for the year from ``start`` on, the first of a month.

    A linear model weighs the features. It learns from the three years before ``start``, each
    forecast from what was known when it began, and is saved at ``model_path``. Questions from
    ``start`` on are never looked at. Without any earlier question there is no tag to forecast: the
    result is empty and no model is saved.
    """
    # Read four times; one row per tag.
    asked = monthly_questions(posts, post_tags, tags, start).persist()
    coming = year_ahead(asked, start)
    if asked.isEmpty():
        return coming.select("tag_id", "month", F.col("questions").alias("expected_questions"))
    past = None
    for years in range(1, TRAINING_YEARS + 1):
        rows = year_ahead(asked, start.replace(year=start.year - years))
        past = rows if past is None else past.unionByName(rows)
    steps = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LinearRegression(
            labelCol="questions", predictionCol="expected", fitIntercept=False, regParam=0.01
        ),
    ]
    Pipeline(stages=steps).fit(past).write().save(model_path)
    asked.unpersist()
    expected = PipelineModel.load(model_path).transform(coming)
    return expected.select(
        "tag_id", "month", F.greatest(F.lit(0.0), F.col("expected")).alias("expected_questions")
    )

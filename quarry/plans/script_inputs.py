"""The CSV files that the tag, comment and age jobs read, made from a raw dump.

A published dump has no links between posts and tags, and its users, comments and questions are
XML. This writes ``posttag.csv``, ``users.csv``, ``comments.csv`` and the question extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.tags import tag_names
from quarry.operators.latest import latest_posts
from quarry.operators.lineage import staged
from quarry.plans.ingest import QUESTION_EXTRACT_FIELDS, csv_record_values, ingest_xml, read_tags_csv
from quarry.sinks import REPORT_CSV_OPTIONS


def tag_links(questions: DataFrame, tags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``post_id, tag_id`` for every tag that a question names, and the names without a tag.

    Letter case does not matter, everything else does. A tag named twice is linked once; a name
    that several tag records hold is linked to each of them.
    """
    named = questions.select(
        F.col("id").alias("post_id"), F.explode(tag_names(F.col("tags"))).alias("named")
    ).withColumn("name", F.lower("named"))
    known = tags.where("id IS NOT NULL AND tag_name IS NOT NULL").select(
        F.col("id").alias("tag_id"), F.lower("tag_name").alias("name")
    )
    links = named.join(known, "name").select("post_id", "tag_id").distinct()
    unknown = named.select("name").distinct().join(known, "name", "left_anti")
    return links, unknown.withColumnRenamed("name", "tag_name")


def build_script_inputs(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write all inputs below ``out_dir`` as folders of CSV text; returns the question-tag links.

    ``posttag.csv``, ``users.csv`` and ``comments.csv`` have no header and the columns of the dump,
    ``questions.csv`` has one; ``unknown_tags`` lists the names that no tag record has. Posts are
    taken in their latest version.
    """
    tables = {
        name: ingest_xml(spark, lines, name, f"{out_dir}/ingest/{name}").table
        for name in ("users", "posts", "comments")
    }
    for name in ("users", "comments"):
        csv_record_values(tables[name]).write.mode("errorifexists").text(f"{out_dir}/{name}.csv")
    wanted = [column for column, _ in QUESTION_EXTRACT_FIELDS.values()]
    current = latest_posts(tables["posts"].where("id IS NOT NULL"), *wanted, "tags")
    questions = staged(current.where("post_type_id = 1"), "questions")
    extract = questions.select(*[
        F.col(column).alias(label) for label, (column, _) in QUESTION_EXTRACT_FIELDS.items()
    ])
    extract.write.mode("errorifexists").options(**REPORT_CSV_OPTIONS).csv(f"{out_dir}/questions.csv")
    links, unknown = tag_links(questions, read_tags_csv(lines))
    links = staged(links, "question-tags")
    csv_record_values(links).write.mode("errorifexists").text(f"{out_dir}/posttag.csv")
    unknown.write.mode("errorifexists").text(f"{out_dir}/unknown_tags")
    return links

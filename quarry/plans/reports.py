"""Report bundles and exports.

A bundle ingests its dump once, stages it as Parquet, computes its reports from the staged table
and writes each report as a CSV file with a header into its own folder. It returns a summary
with one row per report (name, rows written, folder), read back from what was written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans import badges as badge_plans
from quarry.plans import comments as comment_plans
from quarry.plans import posts as post_plans
from quarry.plans import users as user_plans
from quarry.plans.ingest import ingest_xml, question_extract_scan
from quarry.sources.csv_dump import csv_records
from quarry.sinks import REPORT_CSV_OPTIONS, json_objects, write_json_lines, write_report


def _write_all(spark: SparkSession, reports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write independent reports as concurrent Spark jobs and summarise what was written.

    Each report is small next to the staged table it reads, so running the jobs side by side
    keeps the executors busy instead of waiting on one short job after another.
    """
    paths = {name: f"{out_dir}/{name}" for name in reports}
    with ThreadPoolExecutor(max_workers=min(4, len(reports))) as pool:
        for done in [pool.submit(write_report, reports[n], paths[n], single_file=True) for n in reports]:
            done.result()
    summary = None
    for name, path in paths.items():
        written = spark.read.options(**REPORT_CSV_OPTIONS).csv(path).agg(
            F.lit(name).alias("report"),
            F.count(F.lit(1)).alias("rows"),
            F.lit(path).alias("path"),
        )
        summary = written if summary is None else summary.unionByName(written)
    return summary


def user_badge_reports(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Ingest the users and badges dumps, then write the eight user and badge reports."""
    users = ingest_xml(spark, lines, "users", f"{out_dir}/staged/users").table
    badges = ingest_xml(spark, lines, "badges", f"{out_dir}/staged/badges").table
    reports = {
        "users_top_viewed": user_plans.users_top_viewed(users),
        "users_top_reputation": user_plans.users_top_reputation(users),
        "users_most_positive": user_plans.users_most_positive(users),
        "users_created_per_year": user_plans.users_created_per_year(users),
        "users_inactivity": user_plans.users_inactivity(users),
        "badges_most_awarded": badge_plans.badges_most_awarded(badges),
        "users_medal_table": badge_plans.users_medal_table(users, badges),
        "users_distinct_badges": badge_plans.users_distinct_badges(badges),
    }
    return _write_all(spark, reports, f"{out_dir}/reports")


def post_reports(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Ingest the posts dump once, then write the nine post counts and rankings."""
    posts = ingest_xml(spark, lines, "posts", f"{out_dir}/staged/posts").table
    reports = {
        "posts_count": post_plans.posts_count(posts),
        "posts_type_counts": post_plans.posts_type_counts(posts),
        "questions_unanswered": post_plans.questions_unanswered(posts),
        "posts_top_tag_sets": post_plans.posts_top_tag_sets(posts),
        "posts_rare_tag_sets": post_plans.posts_rare_tag_sets(posts),
        "questions_closed": post_plans.questions_closed(posts),
        "posts_stale": post_plans.posts_stale(posts),
        "unanswered_favorites_by_topic": post_plans.unanswered_favorites_by_topic(posts),
        "posts_top_viewed": post_plans.posts_top_viewed(posts),
    }
    return _write_all(spark, reports, f"{out_dir}/reports")


def comment_reports(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Ingest the comments dump and the question extract, then write the three comment reports."""
    comments = ingest_xml(spark, lines, "comments", f"{out_dir}/staged/comments").table
    questions_path = f"{out_dir}/staged/question_extract"
    question_extract_scan(lines).write.mode("errorifexists").parquet(questions_path)
    questions = spark.read.parquet(questions_path)
    reports = {
        "comments_count": comment_plans.comments_count(comments),
        "posts_most_commented": comment_plans.posts_most_commented(comments),
        "question_top_comments": comment_plans.question_top_comments(comments, questions),
    }
    return _write_all(spark, reports, f"{out_dir}/reports")


def report_csv_export(spark: SparkSession, users: DataFrame, out_dir: str) -> DataFrame:
    """Write the top-reputation report as one UTF-8 CSV file with a header.

    Returns the written file as ``line_no, line`` records (a quoted line break stays inside its
    record). The report is bounded by its limit of 100 rows, so it is gathered into one file
    and read back whole.
    """
    report = user_plans.users_top_reputation(users)
    write_report(report, out_dir, single_file=True)
    text = spark.read.text(f"{out_dir}/*.csv", wholetext=True)
    lines = text.select(
        F.lit("report").alias("file"),
        F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("pos", "line"),
    ).select("file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
    # Number the records, not the physical lines: at most 101 records, so one small window.
    records = csv_records(lines)
    return records.select(
        F.row_number().over(Window.orderBy("line_no")).cast("bigint").alias("line_no"),
        F.col("record").alias("line"),
    )


def posts_json_lines_export(spark: SparkSession, posts: DataFrame, out_dir: str) -> DataFrame:
    """Save the posts table as text, one JSON object per row; returns the written objects."""
    write_json_lines(json_objects(posts), out_dir)
    return spark.read.text(out_dir).select(F.col("value").alias("json"))

"""Physical plan shapes, and properties that must hold for any input."""

from __future__ import annotations

import contextlib
import datetime
import io
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry import queries as q
from quarry.plans import approx, badges, comments, models, posts, users
from quarry.schemas import schema
from quarry.sources import xml_dump
from tests.conftest import available_dumps, data_dir

DUMP = available_dumps("sf0.01", "odd")[0]
PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_stacked_counts_scan_once(spark):
    d = data_dir(DUMP)
    for df in (q.users_inactivity(spark, d), q.users_age_bands(spark, d), q.posts_type_counts(spark, d)):
        assert _plan(df).count("FileScan parquet") == 1


def test_single_counts_push_their_filter(spark):
    plan = _formatted(q.posts_stale(spark, data_dir(DUMP)))
    assert "LessThan(last_activity_date" in plan
    assert "ReadSchema: struct<last_activity_date:timestamp_ntz>" in plan


def test_reports_read_only_their_columns(spark):
    plan = _formatted(q.users_top_viewed(spark, data_dir(DUMP)))
    assert "ReadSchema: struct<id:bigint,display_name:string,views:bigint>" in plan
    assert "TakeOrderedAndProject" in plan


def test_xml_ingest_parses_each_line_once_and_pushes_file_choice(spark):
    lines = spark.read.parquet(os.path.join(data_dir(DUMP), "dump_lines.parquet"))
    parsed = xml_dump.parse_entity_lines(lines, "posts")
    good = parsed.where("ok")
    plan = _formatted(good)
    executed = _plan(good)
    # One parse of every line, and a second only under the guard for near-miss names.
    assert executed.count("from_xml") == 2
    assert executed.count("THEN from_xml") == 1
    assert "StringStartsWith(file,Posts-)" in plan


def test_no_python_in_the_analyses(spark):
    d = data_dir(DUMP)
    for name in ("users_medal_table", "tags_by_activity", "question_top_comments",
                 "tag_cooccurrence_pairs", "commenter_sessions", "orphan_reference_audit",
                 "csv_line_parse", "user_activity_summary"):
        plan = _plan(getattr(q, name)(spark, d))
        assert not any(op in plan for op in PYTHON_OPERATORS), name


def test_results_do_not_depend_on_partitioning(spark):
    d = data_dir(DUMP)
    table = spark.read.parquet(os.path.join(d, "badges.parquet"))
    people = spark.read.parquet(os.path.join(d, "users.parquet"))
    base = badges.users_medal_table(people, table).collect()
    for n in (1, 3, 17):
        assert badges.users_medal_table(people.repartition(n), table.repartition(n)).collect() == base
    lines = spark.read.parquet(os.path.join(d, "dump_lines.parquet"))
    fields = sorted(map(tuple, q.ingest.csv_line_parse(lines).collect()), key=repr)
    assert sorted(map(tuple, q.ingest.csv_line_parse(lines.repartition(7)).collect()), key=repr) == fields


def test_stacked_counts_keep_their_rows_on_empty_input(spark):
    empty_users = spark.createDataFrame([], schema("users"))
    empty_posts = spark.createDataFrame([], schema("posts"))
    assert [r["user_count"] for r in users.users_inactivity(empty_users).collect()] == [0] * 9
    assert [r["user_count"] for r in users.users_age_bands(empty_users).collect()] == [0] * 4
    assert [tuple(r) for r in posts.posts_type_counts(empty_posts).collect()] == [
        ("Question", 0), ("Answer", 0)]
    assert posts.unanswered_favorites_by_topic(empty_posts).first()["java"] == 0


@st.composite
def user_rows(draw):
    count = draw(st.integers(min_value=0, max_value=25))
    rows = []
    for i in range(count):
        access = draw(st.one_of(st.none(), st.datetimes(
            min_value=datetime.datetime(2007, 1, 1), max_value=datetime.datetime(2018, 1, 1))))
        age = draw(st.one_of(st.none(), st.integers(min_value=0, max_value=199)))
        rows.append((i, access, age))
    return rows


@settings(max_examples=15, deadline=None)
@given(rows=user_rows())
def test_inactivity_never_rises_and_bands_add_up(spark, rows):
    # Made-up users: only id, last access and age matter here.
    df = spark.createDataFrame(rows, "id bigint, last_access_date timestamp_ntz, age bigint")
    counts = [r["user_count"] for r in users.users_inactivity(df).collect()]
    assert counts == sorted(counts, reverse=True)
    for k, c in enumerate(counts, start=1):
        cutoff = datetime.datetime(2017 - k, 12, 1)
        assert c == sum(1 for _, a, _ in rows if a is not None and a < cutoff)
    bands = {r["age_band"]: r["user_count"] for r in users.users_age_bands(df).collect()}
    assert sum(bands.values()) == sum(1 for _, _, age in rows if age is not None)
    assert bands["youth"] == sum(1 for _, _, age in rows if age is not None and 21 <= age <= 27)


@settings(max_examples=10, deadline=None)
@given(tag_strings=st.lists(st.one_of(st.none(), st.lists(
    st.sampled_from(["java", "javascript", "sql", "mysql", "c++", "node.js"]), max_size=4
).map(lambda names: "".join(f"<{n}>" for n in names))), max_size=20))
def test_single_tags_count_every_occurrence(spark, tag_strings):
    # Made-up tag strings built from a few real-looking tag names.
    df = spark.createDataFrame([(i, t) for i, t in enumerate(tag_strings)], "id bigint, tags string")
    got = {r["tag"]: r["tag_count"] for r in posts.posts_top_single_tags(df, n=None).collect()}
    expected = {}
    for t in tag_strings:
        for name in (t or "").strip("<>").split("><") if t else []:
            expected[name] = expected.get(name, 0) + 1
    assert got == expected
    fav = posts.unanswered_favorites_by_topic(
        df.withColumn("answer_count", F.lit(0)).withColumn("favorite_count", F.lit(1)), exact=True
    ).first()
    assert fav["java"] == sum(1 for t in tag_strings if t and "<java>" in t)


def test_checkpoints_keep_their_partitioning(spark):
    from quarry.operators.lineage import materialize

    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    df = spark.range(1000).select((F.col("id") % 13).alias("k"), "id").repartition(8, "k")
    kept = materialize(df)
    assert "hashpartitioning(k" in kept._jdf.queryExecution().executedPlan().outputPartitioning().toString()
    assert "Exchange" not in _plan(kept.groupBy("k").count())
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_latest_version_upserts_incrementally_and_is_idempotent(spark, scratch):
    from quarry.operators.latest import latest_posts, upsert_latest

    all_posts = spark.read.parquet(os.path.join(data_dir(DUMP), "posts.parquet"))
    first = all_posts.where(F.pmod(F.xxhash64("body", "score"), F.lit(2)) == 0)
    second = all_posts.exceptAll(first)
    step_one = upsert_latest(spark, None, first, f"{scratch}/v1")
    step_two = upsert_latest(spark, f"{scratch}/v1", second, f"{scratch}/v2")
    order = ["id", "last_activity_date", "score", "view_count"]
    once = sorted(map(tuple, latest_posts(all_posts).select(order).collect()), key=repr)
    assert sorted(map(tuple, step_two.select(order).collect()), key=repr) == once
    assert step_two.count() == step_two.select("id").distinct().count()
    again = latest_posts(step_two)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, step_two.collect()), key=repr)
    assert step_one.count() <= step_two.count()


def test_reports_on_latest_versions_read_no_post_texts(spark):
    table = spark.read.parquet(f"{data_dir('sf0.001')}/posts.parquet")
    written = spark.read.parquet(f"{data_dir('sf0.001')}/comments.parquet")
    for report in (
        comments.comment_count_reconciliation(table, written),
        posts.answer_count_reconciliation(table),
        posts.tag_question_health(table),
        posts.tag_answer_latency(table),
        approx.approx_score_quantiles_by_tag(table),
    ):
        assert "ReadSchema" in _plan(report)
        assert "body" not in _plan(report)


def test_a_post_with_half_of_all_comments_is_split_over_tasks(spark):
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")).alias("post_id"),
        F.col("id").alias("user_id"),
        F.sha2(F.col("id").cast("string"), 256).alias("text"),
        (F.col("id") % 7).alias("score"),
    )
    questions = spark.range(40_000).select(
        "id", F.lit(1).alias("post_type_id"), F.lit("title").alias("title")
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        best = comments.question_top_comments(rows, questions)
        assert len(best.collect()) == 20
        assert "skew=true" in _plan(best)
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_tag_suggestions_read_words_of_any_script_and_single_letters(spark, scratch):
    columns = "id long, post_type_id int, title string, body string, tags string"
    topics = [("матрица", "<algebra>"), ("r", "<statistics>"), ("行列", "<geometry>")]
    rows = [(i, 1, topics[i % 3][0], "<p>?</p>", topics[i % 3][1]) for i in range(60)]
    asked = spark.createDataFrame(rows, columns).select(
        "*",
        F.lit(None).cast("timestamp").alias("last_activity_date"),
        F.lit(0).alias("score"),
        F.lit(0).alias("view_count"),
    )
    found = models.tag_suggestion_model(asked, f"{scratch}/model").collect()
    assert len(found) == 60
    assert all(row["suggested_tags"] == row["actual_tags"] for row in found)

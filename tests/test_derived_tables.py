"""The clean snapshot, question threads and the search index. All texts are made up for the tests."""

from __future__ import annotations

import datetime
import os
import re

import pytest
from pyspark.sql import functions as F

from quarry import queries, schemas
from quarry.plans import history, search, snapshot, threads
from quarry.sources.tables import read_table
from tests.conftest import available_dumps, data_dir, duck, rows_of

DUMPS = available_dumps("sf0.01", "odd")


def day(number: int) -> datetime.datetime:
    return datetime.datetime(2015, 1, number)


def table(spark, name: str, rows: list[dict]):
    """Typed rows of a dump table; columns that are not given are NULL."""
    fields = schemas.columns(name)
    return spark.createDataFrame([[row.get(f) for f in fields] for row in rows], schemas.schema(name))


@pytest.fixture(scope="module")
def small_dump(spark):
    posts = [
        {"id": 1, "post_type_id": 1, "score": 1, "last_activity_date": day(1), "title": "old"},
        {"id": 1, "post_type_id": 1, "score": 1, "last_activity_date": day(2), "title": "new"},
        {"id": 1, "post_type_id": 1, "score": 1, "last_activity_date": day(2), "title": "new"},
        {"id": 2, "post_type_id": 2, "score": 0, "parent_id": 99},
    ]
    comment = {"id": 5, "post_id": 1, "text": "a", "user_id": 404}
    lost = {"id": 6, "post_id": 99, "text": "b"}
    links = [
        {"id": 1, "post_id": 1, "related_post_id": 2},
        {"id": 2, "post_id": 98, "related_post_id": 99},
        {"id": 3, "post_id": 1, "related_post_id": 99},
    ]
    rows = {
        "users": [{"id": 7}], "posts": posts, "comments": [comment, comment, lost, lost],
        "badges": [{"id": 1, "user_id": 7}, {"id": 2, "user_id": 8}, {"id": 3}],
        "tags": [{"id": 3}], "post_tags": [{"post_id": 1, "tag_id": 3}, {"post_id": 1, "tag_id": 4}],
        "post_history": [{"id": 1, "post_id": 2}, {"id": 1, "post_id": 2, "comment": "x"}],
        "votes": [], "post_links": links,
    }
    return {name: table(spark, name, some) for name, some in rows.items()}


def test_every_row_is_kept_or_counted_under_one_reason(spark, scratch, small_dump):
    report = {r[0]: tuple(r)[1:] for r in snapshot.build_snapshot(spark, small_dump, scratch).collect()}
    assert report == {
        "users": (1, 0, 0, 0, 1), "badges": (3, 0, 0, 1, 2), "posts": (4, 1, 1, 0, 2),
        "comments": (4, 2, 0, 1, 1), "tags": (1, 0, 0, 0, 1), "post_tags": (2, 0, 0, 1, 1),
        "post_history": (2, 0, 0, 0, 2), "votes": (0, 0, 0, 0, 0), "post_links": (3, 0, 0, 2, 1),
    }
    assert [r["title"] for r in read_table(spark, f"{scratch}/snapshot", "posts").orderBy("id").collect()] == ["new", None]
    gone = read_table(spark, f"{scratch}/quarantine", "post_links")
    assert sorted(r["id"] for r in gone.collect()) == [2, 3]


@pytest.mark.parametrize("dump", DUMPS)
def test_cleaning_the_snapshot_removes_nothing(spark, scratch, dump):
    tables = {name: read_table(spark, data_dir(dump), name) for name in snapshot.REQUIRED}
    first = {r["table_name"]: r for r in snapshot.build_snapshot(spark, tables, scratch).collect()}
    con = duck(dump)
    for name, row in first.items():
        rows, different = (con.execute(f"SELECT count(*) FROM {part}").fetchone()[0]
                           for part in (name, f"(SELECT DISTINCT * FROM {name})"))
        assert (row["input_rows"], row["repeated_rows"]) == (rows, rows - different)
        assert row["input_rows"] == sum(row[2:])
    clean = {name: read_table(spark, f"{scratch}/snapshot", name) for name in tables}
    for row in snapshot.build_snapshot(spark, clean, f"{scratch}/again").collect():
        assert row["input_rows"] == row["kept_rows"] == first[row["table_name"]]["kept_rows"]


def test_threads_stand_in_the_order_of_the_page(spark):
    posts = table(spark, "posts", [
        {"id": 1, "post_type_id": 1, "score": 0, "title": "q", "body": "b", "accepted_answer_id": 4},
        {"id": 9, "post_type_id": 1, "score": 0, "title": "none"},
        {"id": 2, "post_type_id": 2, "score": 5, "parent_id": 1, "body": "two"},
        {"id": 3, "post_type_id": 2, "score": 5, "parent_id": 1, "body": "three"},
        {"id": 4, "post_type_id": 2, "score": -1, "parent_id": 1, "body": "four"},
        {"id": 5, "post_type_id": 2, "score": 7, "parent_id": 77, "body": "lost"},
    ])
    said = [{"id": i, "post_id": 4, "text": str(i), "creation_date": day(10 - i % 2)} for i in (8, 7, 6)]
    comments = table(spark, "comments", [*said, said[0], {"id": 1, "post_id": 5, "creation_date": day(1)}])
    first, second = threads.question_threads(posts, comments).orderBy("question_id").collect()
    assert [(a["answer_id"], a["accepted"], a["body"]) for a in first["answers"]] == [
        (4, True, "four"), (2, False, "two"), (3, False, "three")]
    assert [c["comment_id"] for c in first["answers"][0]["comments"]] == [7, 6, 8]
    assert first["comments"] == first["answers"][1]["comments"] == []
    assert (second["question_id"], second["answers"], second["comments"]) == (9, [], [])


@pytest.mark.parametrize("dump", DUMPS)
def test_threads_hold_every_answer_and_comment_once(spark, dump):
    found = queries.question_threads(spark, data_dir(dump)).collect()
    con = duck(dump)
    latest = """SELECT id, arg_max(struct_pack(t := post_type_id, q := parent_id),
      (coalesce(last_activity_date, TIMESTAMP '0001-01-01'), score, coalesce(view_count, -1))) AS p
      FROM posts GROUP BY id"""
    questions = {r[0] for r in con.execute(f"SELECT id FROM ({latest}) WHERE p.t = 1").fetchall()}
    answers = {r for r in con.execute(f"SELECT id, p.q FROM ({latest}) WHERE p.t = 2").fetchall()
               if r[1] in questions}
    shown = questions | {a[0] for a in answers}
    comments = {r for r in con.execute("SELECT DISTINCT id, post_id FROM comments").fetchall() if r[1] in shown}
    assert sorted(row["question_id"] for row in found) == sorted(questions)
    assert sorted((a["answer_id"], r["question_id"]) for r in found for a in r["answers"]) == sorted(answers)
    held = [(c["comment_id"], r["question_id"]) for r in found for c in r["comments"]]
    held += [(c["comment_id"], a["answer_id"]) for r in found for a in r["answers"] for c in a["comments"]]
    assert sorted(held) == sorted(comments)


def test_words_keep_marks_and_signs(spark):
    text = "C++/C# naïve café, <b>R2</b>a_b ́x 日本語! <i"
    words = spark.range(1).select(search.words_of(F.lit(text))).first()[0]
    assert words == ["c++", "c#", "naïve", "café", "b", "r2", "b", "a", "b", "x", "日本語", "i"]


def test_looking_up_a_word_reads_a_small_part_of_the_index(spark, scratch):
    words = search.question_words(read_table(spark, data_dir("sf0.01"), "posts"))
    search.write_index(words, scratch)
    word = words.groupBy("word").count().orderBy(F.desc("count"), "word").first()
    found = search.find_questions(spark, scratch, word["word"].upper())
    assert found.count() == word["count"]

    def size(files) -> int:
        return sum(os.path.getsize(re.sub("^file:/+", "/", name)) for name in files)

    shelf = spark.read.schema(search.INDEX).parquet(scratch).where(
        search._shelf(F.lit(word["word"])) == F.col("shelf"))
    opened = {row[0] for row in shelf.select("_metadata.file_path").distinct().collect()}
    assert size(opened) < size(search.read_index(spark, scratch).inputFiles()) / 20
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shelf" in plan and "EqualTo(word," in plan


def test_every_word_asked_for_must_be_there(spark, scratch):
    posts = table(spark, "posts", [
        {"id": 1, "post_type_id": 1, "score": 0, "title": "Sort a list", "body": "<p>sort in C++</p>"},
        {"id": 2, "post_type_id": 1, "score": 0, "title": "A list", "body": "c++ <sort>"},
    ])
    search.write_index(search.question_words(posts), scratch)
    assert rows_of(search.find_questions(spark, scratch, "C++ list")) == [(1, 1, 1), (2, 1, 1)]
    assert rows_of(search.find_questions(spark, scratch, "sort LIST sort")) == [(1, 2, 1)]
    assert rows_of(search.find_questions(spark, scratch, "sort python")) == []


def test_later_and_undated_events_change_nothing(spark):
    def event(i, kind, when, text):
        return {"id": i, "post_id": 1, "post_history_type_id": kind, "creation_date": when, "text": text}

    events = [event(1, 1, day(1), "t"), event(2, 2, day(1), "b"), event(3, 5, day(2), "b2"),
              event(4, 8, day(2), "b"), event(5, 4, day(9), "late"), event(6, 5, None, "undated"),
              event(7, 5, day(3), None), event(8, 10, day(4), "closed")]
    found = history.posts_as_of(table(spark, "post_history", [*events, events[2]]), "2015-01-09")
    assert rows_of(found) == [(1, "t", "b", None, day(2))]


@pytest.mark.parametrize("dump", DUMPS)
def test_days_add_up_but_active_users_do_not(spark, dump):
    rows = queries.site_activity_report(spark, data_dir(dump)).collect()
    sums = {
        level: [sum(r[c] for r in rows if r["level"] == level) for c in range(2, 7)]
        for level in ("day", "month", "year", "all")
    }
    assert sums["day"][:4] == sums["month"][:4] == sums["year"][:4] == sums["all"][:4]
    assert sums["day"][4] > sums["month"][4] > sums["year"][4] > sums["all"][4]


def test_more_questions_make_more_tasks_of_the_index(spark, scratch, monkeypatch):
    monkeypatch.setattr(search, "TASK_QUESTIONS", 10)
    monkeypatch.setattr(search, "TASK_ROWS", 20)
    posts = spark.range(300).selectExpr(
        "id", "1 AS post_type_id", "concat('word', id) AS title", "'<p>text</p>' AS body",
        "TIMESTAMP_NTZ'2015-01-01' AS last_activity_date", "0 AS score", "0 AS view_count",
    )
    words = search.question_words(posts)
    assert words.rdd.getNumPartitions() == 31
    search.write_index(words, scratch)
    index = search.read_index(spark, scratch)
    assert index.count() == 600
    tasks = {name.rsplit("/", 1)[1].split("-")[1] for name in index.inputFiles()}
    assert len(tasks) > 20

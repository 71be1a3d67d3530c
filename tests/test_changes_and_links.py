"""Changes since a dump, script inputs, duplicate groups, column profiles and small faults.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry import queries, schemas
from quarry.plans import audits, changes, comments, links, script_inputs, snapshot
from quarry.sources.tables import read_table
from tests.conftest import available_dumps, data_dir, duck, rows_of
from tests.test_derived_tables import day, table


def test_changes_are_named_in_table_order(spark):
    exact = datetime.datetime(2015, 1, 1, 2, 3, 4, 567000)
    finer = exact.replace(microsecond=567891)
    old = [
        {"id": 1, "text": "a", "creation_date": exact}, {"id": 2, "text": "old"}, {"id": 2, "text": "b"},
        {"id": 3, "text": "c", "score": 1, "user_id": 5}, {"id": 4}, {"text": "no id"},
    ]
    older = table(spark, "comments", old).withColumn("file", F.lit("f")).withColumn(
        "line_no", F.when(F.col("text") == "old", 1).otherwise(2))
    newer = table(spark, "comments", [
        {"id": 1, "text": "a", "creation_date": finer}, {"id": 2, "text": "b"}, {"id": 2, "text": "b"},
        {"id": 3, "text": "d", "score": 1}, {"id": 5, "text": ""},
    ])
    found = changes.record_changes(older, newer, "comments").orderBy("id")
    assert [tuple(row) for row in found.collect()] == [
        (3, "changed", ["text", "user_id"]), (4, "removed", []), (5, "added", [])]


@pytest.mark.parametrize("dump", available_dumps("sf0.01", "odd"))
def test_every_record_of_either_state_is_accounted_for(spark, dump):
    found = queries.changes_since_dump(spark, data_dir(dump))
    counts = {tuple(r)[:2]: r[2] for r in found.groupBy("table_name", "change").count().collect()}
    for name in ("users", "badges", "posts", "comments"):
        ids = duck(dump).execute(f"SELECT count(DISTINCT id) FROM {name}").fetchone()[0]
        old = getattr(queries, f"{name}_dump_ingest")(spark, data_dir(dump)).select("id").distinct()
        n_old = old.where("id IS NOT NULL").count()
        assert ids - counts.get((name, "added"), 0) == n_old - counts.get((name, "removed"), 0)


def test_tag_links_ignore_case_only(spark):
    questions = table(spark, "posts", [
        {"id": 1, "tags": "<C++><c++> <sql >"}, {"id": 2, "tags": "<SQL><none>"}, {"id": 3}])
    known = table(spark, "tags", [
        {"id": 7, "tag_name": "c++"}, {"id": 8, "tag_name": "sql"}, {"id": 9, "tag_name": "Sql"},
        {"tag_name": "none"}, {"id": 4}])
    found, unknown = script_inputs.tag_links(questions, known)
    assert sorted(rows_of(found)) == [(1, 7), (2, 8), (2, 9)]
    assert sorted(rows_of(unknown)) == [("none",), ("sql ",)]


def test_script_inputs_are_read_by_the_jobs_they_are_for(spark, scratch):
    from quarry.sources.csv_dump import csv_records, positional
    from quarry.sources.dump_files import read_dump_lines

    lines = read_table(spark, data_dir("sf0.01"), "dump_lines")
    made = script_inputs.build_script_inputs(spark, lines, scratch)
    fields = {i: (f.name, f.dataType) for i, f in enumerate(schemas.schema("comments").fields)}
    written = positional(csv_records(read_dump_lines(spark, f"{scratch}/comments.csv")), fields)
    expected = queries.comments_dump_ingest(spark, data_dir("sf0.01"))
    assert sorted(map(repr, rows_of(written.drop("file", "line_no")))) == sorted(map(repr, rows_of(expected)))
    assert sorted(tuple(map(int, r[0].replace('"', "").split(","))) for r in
                  spark.read.text(f"{scratch}/posttag.csv").collect()) == sorted(rows_of(made))
    extract = spark.read.option("header", True).csv(f"{scratch}/questions.csv")
    assert extract.columns == ["Id", "PostTypeId", "Title", "CommentCount", "Score"]


def test_duplicate_groups_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(300, 200), (200, 300), (5, 5), (300, 160)]
    rows = [{"id": i, "post_id": a, "related_post_id": b, "link_type_id": 3} for i, (a, b) in enumerate(chain)]
    rows += [{"id": 90, "post_id": 7, "related_post_id": 8, "link_type_id": 3},
             {"id": 91, "post_id": 8, "related_post_id": 100, "link_type_id": 1}]
    posts = table(spark, "posts", [
        {"id": 1, "post_type_id": 2, "parent_id": 300}, {"id": 1, "post_type_id": 2, "parent_id": 100},
        {"id": 2, "post_type_id": 2, "parent_id": 130}, {"id": 3, "post_type_id": 1, "parent_id": 130}])
    members = links.duplicate_members(table(spark, "post_links", rows))
    found = links.duplicate_question_groups(members, posts)
    assert sorted(rows_of(found)) == [(7, 2, 0), (100, 63, 2)]


@pytest.mark.parametrize("dump", available_dumps("sf0.01", "odd"))
def test_column_profiles_are_exact_but_for_distinct_values(spark, dump):
    tables = {name: read_table(spark, data_dir(dump), name) for name in snapshot.REQUIRED}
    found = audits.dump_column_profile(tables).collect()
    assert len(found) == 75
    con: duckdb.DuckDBPyConnection = duck(dump)
    for row in found:
        column, kind = f'"{row["column_name"]}"', dict(tables[row["table_name"]].dtypes)[row["column_name"]]
        value = {"string": f"length({column})", "timestamp_ntz": f"strftime({column}, '%Y-%m-%dT%H:%M:%S.%g')"}
        rows, nulls, different, low, high = con.execute(
            f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}), "
            f"min({value.get(kind, column)}), max({value.get(kind, column)}) FROM {row['table_name']}").fetchone()
        assert (row["row_count"], row["null_count"]) == (rows, nulls)
        assert abs(row["distinct_count"] - different) <= max(1, 0.05 * different)
        if kind == "string":
            assert (row["min_length"], row["max_length"], row["min_value"]) == (low, high, None)
        else:
            as_text = [None if v is None else str(v).lower() if kind == "boolean" else str(v) for v in (low, high)]
            assert [row["min_value"], row["max_value"], row["min_length"]] == [*as_text, None]


def test_accepted_answers_are_told_apart(spark):
    found = queries.accepted_answer_model(spark, data_dir("sf0.1")).toPandas()
    posts = read_table(spark, data_dir("sf0.1"), "posts").select("accepted_answer_id").toPandas()
    accepted = set(posts["accepted_answer_id"].dropna().astype(int))
    label = found["answer_id"].isin(accepted)
    ranks = found["accepted_probability"].rank()
    positive = label.sum()
    auc = (ranks[label].sum() - positive * (positive + 1) / 2) / (positive * (~label).sum())
    assert found["accepted_probability"].between(0, 1).all() and auc > 0.62


def test_top_comments_keep_those_without_a_score(spark):
    said = table(spark, "comments", [
        {"id": i, "post_id": 1, "text": str(i), "score": 9 - i if i < 3 else None} for i in range(10)])
    asked = table(spark, "posts", [{"id": 1, "post_type_id": 1, "title": "q"}])
    assert [r["text"] for r in comments.question_top_comments(said, asked, 5).collect()] == list("01234")


def test_newer_posts_replace_those_of_the_current_table(spark, scratch):
    old, new = ({"id": 1, "post_type_id": 1, "score": 1, "last_activity_date": day(n), "title": str(n)} for n in (1, 2))
    other = {"id": 2, "post_type_id": 1, "score": 1}
    table(spark, "posts", [old, other]).write.parquet(f"{scratch}/current")
    table(spark, "posts", [new]).write.parquet(f"{scratch}/dump/posts.parquet")
    found = queries.posts_latest_version(spark, f"{scratch}/dump", f"{scratch}/current")
    assert sorted((r["id"], r["title"]) for r in found.collect()) == [(1, "2"), (2, None)]


def test_rows_with_nulls_in_different_columns_are_not_repeats(spark):
    names = audits.DUMP_TABLES
    users = [{"id": 1, "location": "x"}, {"id": 1, "about_me": "x"}, {"id": 1, "about_me": "x"}, {}, {}]
    tables = {name: table(spark, name, users if name == "users" else []) for name in names}
    found = {row[0]: tuple(row[1:]) for row in audits.duplicate_row_audit(tables).collect()}
    assert found == {name: (5, 3, 2) if name == "users" else (0, 0, 0) for name in names}

"""Jobs over the raw dump lines and the exports, against direct Python computations."""

from __future__ import annotations

import datetime
import json
import os

import pytest

from quarry.plans import ingest, reports, users
from tests.conftest import available_dumps, data_dir
from tests.test_ingest import _typed, brute_force_csv, brute_force_xml

DUMPS = available_dumps("sf0.01", "odd")


def _lines(spark, dump):
    return spark.read.parquet(os.path.join(data_dir(dump), "dump_lines.parquet"))


def _records(spark, dump, prefix):
    """Brute-force CSV records of the files starting with ``prefix``: {(file, line): [fields]}."""
    rows = [tuple(r) for r in _lines(spark, dump).collect() if r["file"].startswith(prefix)
            and r["file"].endswith(".csv")]
    records = {}
    for file, line_no, position, value in brute_force_csv(rows):
        records.setdefault((file, line_no), {})[position] = value
    return records


def _null_safe(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def _as_text(row):
    return tuple((v is None, str(v)) for v in row)


def _canonical(obj) -> str:
    return json.dumps(obj, sort_keys=True)


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.mark.parametrize("dump", DUMPS)
def test_top_tags_job(spark, dump):
    got = [tuple(r) for r in ingest.top_tags_job(_lines(spark, dump)).collect()]
    rows = []
    for fields in _records(spark, dump, "Tags").values():
        rows.append((fields.get(1), _typed(fields.get(0), "bigint"), _typed(fields.get(2), "bigint")))
    rows.sort(key=lambda r: (r[2] is None, -(r[2] or 0), r[1] is None, r[1] or 0))
    assert [r[1:] for r in got] == [r[1:] for r in rows[:50]]


@pytest.mark.parametrize("dump", DUMPS)
def test_top_commenters_job(spark, scratch, dump):
    got = [tuple(r) for r in ingest.top_commenters_job(_lines(spark, dump), f"{scratch}/out").collect()]
    per_user = {}
    for fields in _records(spark, dump, "Comments-").values():
        user = _typed(fields.get(6), "bigint")
        if user is None:
            continue
        count, name = per_user.get(user, (0, None))
        cid = _typed(fields.get(0), "bigint")
        display = fields.get(5)
        if display is not None and (name is None or display > name):
            name = display
        per_user[user] = (count + (cid is not None), name)
    expected = sorted(((u, n, c) for u, (c, n) in per_user.items()), key=lambda r: (-r[2], r[0]))
    assert got == expected[:30]
    written = [p for p in os.listdir(_local(f"{scratch}/out")) if p.endswith(".csv")]
    assert written


@pytest.mark.parametrize("dump", DUMPS)
def test_age_bands_job_writes_one_folder_per_band(spark, scratch, dump):
    out = f"{scratch}/bands"
    got = {r["age_band"]: r["user_count"] for r in ingest.age_bands_job(_lines(spark, dump), out).collect()}
    counts = {"teenagers": 0, "youth": 0, "middle_aged": 0, "aged": 0}
    for fields in _records(spark, dump, "Users-").values():
        uid, age = _typed(fields.get(0), "bigint"), _typed(fields.get(13), "bigint")
        if uid is None or age is None:
            continue
        band = "teenagers" if age < 21 else "youth" if age <= 27 else "middle_aged" if age <= 40 else "aged"
        counts[band] += 1
    assert got == counts
    folders = sorted(p for p in os.listdir(_local(out)) if p.startswith("age_band="))
    assert folders == sorted(f"age_band={b}" for b in counts)


def test_tag_activity_job_refuses_an_existing_folder(spark, scratch):
    lines = _lines(spark, DUMPS[0])
    out = f"{scratch}/activity"
    first = ingest.tag_activity_job(lines, out).collect()
    assert first
    with pytest.raises(Exception):
        ingest.tag_activity_job(lines, out)


@pytest.mark.parametrize("dump", DUMPS)
def test_question_extract_scan(spark, dump):
    got = sorted(tuple(r) for r in ingest.question_extract_scan(_lines(spark, dump)).collect())
    expected = []
    for (file, line_no), fields in _records(spark, dump, "QuestionExtract-").items():
        if line_no == 1:
            continue
        expected.append((
            _typed(fields.get(0), "bigint"), _typed(fields.get(1), "bigint"), fields.get(2),
            _typed(fields.get(3), "bigint"), _typed(fields.get(4), "bigint"),
        ))
    assert sorted(got, key=_null_safe) == sorted(expected, key=_null_safe)


@pytest.mark.parametrize("dump", DUMPS)
def test_medal_table_from_dumps(spark, scratch, dump):
    lines = _lines(spark, dump)
    got = [tuple(r) for r in ingest.medal_table_from_dumps(spark, lines, scratch).collect()]
    raw = [tuple(r) for r in lines.collect()]
    user_rows, _ = brute_force_xml(raw, "users")
    badge_rows, _ = brute_force_xml(raw, "badges")
    per_user = {}
    for b in badge_rows:
        per_user.setdefault(b[1], []).append(b[4])
    table = {}
    for u in user_rows:
        uid, name = u[0], u[3]
        if uid is None or uid not in per_user:
            continue
        classes = per_user[uid]
        g, s, br, t = table.get((uid, name), (0, 0, 0, 0))
        table[(uid, name)] = (g + classes.count(1), s + classes.count(2), br + classes.count(3), t + len(classes))
    expected = sorted(((k[0], k[1], *v) for k, v in table.items()),
                      key=lambda r: (-r[5], r[0], r[1] is None, r[1] or ""))
    assert got == expected[:50]


def _csv_field(value) -> str:
    if value is None:
        return ""
    text = str(value)
    if any(c in text for c in ',"\n\r'):
        return '"' + text.replace('"', '""') + '"'
    return text


@pytest.mark.parametrize("dump", DUMPS)
def test_report_csv_export_lines(spark, scratch, dump):
    table = spark.read.parquet(os.path.join(data_dir(dump), "users.parquet"))
    got = [tuple(r) for r in reports.report_csv_export(spark, table, f"{scratch}/report").collect()]
    report = users.users_top_reputation(table).collect()
    expected = [(1, "id,display_name,location,reputation")]
    for i, row in enumerate(report):
        expected.append((i + 2, ",".join(_csv_field(v) for v in row)))
    assert sorted(got) == expected
    files = [p for p in os.listdir(_local(f"{scratch}/report")) if p.endswith(".csv")]
    assert len(files) == 1


@pytest.mark.parametrize("dump", DUMPS)
def test_posts_json_lines_export(spark, scratch, dump):
    posts = spark.read.parquet(os.path.join(data_dir(dump), "posts.parquet"))
    got = [json.loads(r["json"]) for r in reports.posts_json_lines_export(spark, posts, f"{scratch}/json").collect()]
    expected = []
    for row in posts.collect():
        obj = {}
        for key, value in row.asDict().items():
            if value is None:
                continue
            if isinstance(value, datetime.datetime):
                value = value.strftime("%Y-%m-%dT%H:%M:%S.%f")
            obj[key] = value
        expected.append(obj)
    assert sorted(map(_canonical, got)) == sorted(map(_canonical, expected))


def test_report_bundles_write_every_report(spark, scratch):
    lines = _lines(spark, DUMPS[0])
    users_summary = {r["report"]: r["rows"] for r in reports.user_badge_reports(spark, lines, f"{scratch}/u").collect()}
    assert set(users_summary) == {
        "users_top_viewed", "users_top_reputation", "users_most_positive", "users_created_per_year",
        "users_inactivity", "badges_most_awarded", "users_medal_table", "users_distinct_badges"}
    assert users_summary["users_inactivity"] == 9
    staged_users = ingest.ingest_xml(spark, lines, "users", f"{scratch}/check").table
    assert users_summary["users_top_viewed"] == min(20, staged_users.count())
    posts_summary = {r["report"]: r["rows"] for r in reports.post_reports(spark, lines, f"{scratch}/p").collect()}
    assert len(posts_summary) == 9 and posts_summary["posts_type_counts"] == 2
    comment_summary = {r["report"]: r["rows"] for r in reports.comment_reports(spark, lines, f"{scratch}/c").collect()}
    assert comment_summary["comments_count"] == 1 and len(comment_summary) == 3


@pytest.mark.parametrize("entity", ["users", "badges", "comments"])
def test_any_xml_dump_converts_to_csv_and_back(spark, scratch, entity):
    from quarry.schemas import schema
    from quarry.sources import csv_dump
    from pyspark.sql import functions as F

    lines = _lines(spark, DUMPS[0])
    records = [r["record"] for r in ingest.dump_to_csv(spark, lines, entity, scratch).collect()]
    rows = []
    for record in records:
        for line in record.split("\n"):
            rows.append(("E.csv", len(rows) + 1, line))
    back_lines = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    fields = {i: (f.name, f.dataType) for i, f in enumerate(schema(entity).fields)}
    back = csv_dump.positional(csv_dump.csv_records(back_lines), fields).drop("file", "line_no")
    staged = spark.read.parquet(f"{scratch}/ingest").where("status = 'good'")
    millis = [
        F.date_trunc("millisecond", F.col(f.name)).cast("timestamp_ntz").alias(f.name)
        if f.dataType.simpleString() == "timestamp_ntz" else F.col(f.name)
        for f in schema(entity).fields
    ]
    # Booleans come back as text in CSV; compare them as their written form.
    expected = staged.select(*millis)
    for f in schema(entity).fields:
        if f.dataType.simpleString() == "boolean":
            expected = expected.withColumn(f.name, F.col(f.name).cast("string"))
            back = back.withColumn(f.name, F.col(f.name).cast("string"))
    assert sorted(map(tuple, back.collect()), key=_as_text) == sorted(
        map(tuple, expected.collect()), key=_as_text
    )

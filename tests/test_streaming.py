"""Streaming jobs stopped and restarted while input arrives in pieces, against batch results."""

from __future__ import annotations

import datetime
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry import queries
from quarry.operators.sessions import commenter_sessions
from quarry.plans import history
from quarry.plans.ingest import ingest_xml
from quarry.streaming import jobs, notifications
from tests.conftest import available_dumps, data_dir, normalise, sort_key

DUMP = available_dumps("odd", "sf0.01")[0]


def _write_pieces(table: str, folder: str, start: int, stop: int, pieces: int) -> None:
    """Write rows ``start:stop`` of a staged table, in table order, as ``pieces`` files."""
    data = pq.read_table(os.path.join(data_dir(DUMP), f"{table}.parquet"))
    os.makedirs(folder, exist_ok=True)
    step = max(1, (stop - start + pieces - 1) // pieces)
    for i, lo in enumerate(range(start, stop, step)):
        pq.write_table(data.slice(lo, min(step, stop - lo)), os.path.join(folder, f"{table}-{start + i:05d}.parquet"))


def _rows(table: str) -> int:
    return pq.ParquetFile(os.path.join(data_dir(DUMP), f"{table}.parquet")).metadata.num_rows


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _sorted(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=sort_key)


@pytest.mark.parametrize(
    "job,table,expected",
    [
        (
            jobs.comments_stream_post_counts,
            "comments",
            lambda t: t.groupBy("post_id").agg(F.count(F.lit(1)).alias("comment_count")),
        ),
        (
            jobs.badges_stream_daily_class,
            "badges",
            lambda t: t.groupBy(F.to_date("date").alias("day"), "class").agg(
                F.count_distinct("id").alias("award_count")
            ),
        ),
    ],
)
@pytest.mark.parametrize("compact_every", [2, 64])
def test_running_counts_survive_restarts(spark, scratch, job, table, expected, compact_every):
    # compact_every=2 folds the change log into snapshots between and during the restarts.
    source = _local(f"{scratch}/source")
    out = f"{scratch}/out"
    n = _rows(table)
    _write_pieces(table, source, 0, n // 3, 2)
    job(spark, source, out, max_files_per_trigger=1, compact_every=compact_every)
    _write_pieces(table, source, n // 3, n, 3)
    job(spark, source, out, max_files_per_trigger=1, compact_every=compact_every)
    result = job(spark, source, out, compact_every=compact_every)
    batch = expected(spark.read.parquet(os.path.join(data_dir(DUMP), f"{table}.parquet")))
    assert _sorted(result) == _sorted(batch)
    snapshots = os.path.join(_local(out), "snapshots")
    assert os.path.isdir(snapshots) == (compact_every == 2)


def test_daily_questions_count_first_arrival(spark, scratch):
    source = _local(f"{scratch}/source")
    out = f"{scratch}/out"
    n = _rows("posts")
    _write_pieces("posts", source, 0, n // 2, 2)
    jobs.questions_stream_daily(spark, source, out, max_files_per_trigger=1)
    _write_pieces("posts", source, n // 2, n, 2)
    result = jobs.questions_stream_daily(spark, source, out, max_files_per_trigger=1)
    # Brute force: walk the rows in arrival order, keeping each question id's first row.
    seen, days = set(), {}
    rows = spark.read.parquet(os.path.join(data_dir(DUMP), "posts.parquet")).select(
        "id", "post_type_id", "creation_date"
    ).toPandas()
    for row in rows.itertuples():
        if row.post_type_id == 1 and row.id not in seen:
            seen.add(row.id)
            day = row.creation_date.date()
            days[day] = days.get(day, 0) + 1
    assert _sorted(result) == sorted(days.items(), key=sort_key)


def test_daily_questions_first_arrival_within_one_batch(spark, scratch):
    # Several files arrive in one micro-batch; an id whose rows fall on different days must
    # count on the day of the row that comes first in arrival order.
    source = _local(f"{scratch}/source")
    out = f"{scratch}/out"
    _write_pieces("posts", source, 0, _rows("posts"), 7)
    result = jobs.questions_stream_daily(spark, source, out)
    seen, days = set(), {}
    rows = spark.read.parquet(os.path.join(data_dir(DUMP), "posts.parquet")).select(
        "id", "post_type_id", "creation_date"
    ).toPandas()
    for row in rows.itertuples():
        if row.post_type_id == 1 and row.id not in seen:
            seen.add(row.id)
            day = row.creation_date.date()
            days[day] = days.get(day, 0) + 1
    assert _sorted(result) == sorted(days.items(), key=sort_key)


def test_history_dedup_stream_keeps_each_id_once(spark, scratch):
    source = _local(f"{scratch}/source")
    out = f"{scratch}/out"
    n = _rows("post_history")
    _write_pieces("post_history", source, 0, n // 2, 2)
    jobs.post_history_stream_dedup(spark, source, out, max_files_per_trigger=1)
    _write_pieces("post_history", source, n // 2, n, 2)
    result = jobs.post_history_stream_dedup(spark, source, out, max_files_per_trigger=1)
    batch = history.post_history_dedup(
        spark.read.parquet(os.path.join(data_dir(DUMP), "post_history.parquet"))
    )
    assert result.count() == result.select("id").distinct().count()
    assert _sorted(result) == _sorted(batch)


def test_posts_stream_ingest_equals_batch_ingest(spark, scratch):
    source = _local(f"{scratch}/source")
    out = f"{scratch}/out"
    n = _rows("dump_lines")
    _write_pieces("dump_lines", source, 0, n // 2, 3)
    jobs.posts_stream_ingest(spark, source, out, max_files_per_trigger=1)
    _write_pieces("dump_lines", source, n // 2, n, 3)
    table, rejects = jobs.posts_stream_ingest(spark, source, out, max_files_per_trigger=2)
    lines = spark.read.parquet(os.path.join(data_dir(DUMP), "dump_lines.parquet"))
    staged = ingest_xml(spark, lines, "posts", f"{scratch}/batch")
    assert _sorted(table) == _sorted(staged.table)
    assert _sorted(rejects) == _sorted(staged.rejects)


def test_commenter_sessions_match_sorted_pass(spark):
    comments = spark.read.parquet(os.path.join(data_dir(DUMP), "comments.parquet"))
    got = _sorted(commenter_sessions(comments))
    events = (
        comments.where("user_id IS NOT NULL").dropDuplicates(["id"])
        .select("user_id", "creation_date", "id").toPandas()
        .sort_values(["user_id", "creation_date", "id"])
    )
    expected, current = [], None
    for row in events.itertuples():
        ts = row.creation_date.to_pydatetime()
        if current and current[0] == row.user_id and (ts - current[2]).total_seconds() <= 1800:
            current = (current[0], current[1], ts, current[3] + 1)
        else:
            if current:
                expected.append(current)
            current = (row.user_id, ts, ts, 1)
    if current:
        expected.append(current)
    assert got == sorted((tuple(normalise(v) for v in r) for r in expected), key=sort_key)


def test_sessions_do_not_depend_on_bucket_size(spark):
    from quarry.operators.sessions import sessionize

    comments = spark.read.parquet(os.path.join(data_dir(DUMP), "comments.parquet"))
    distinct = comments.where("user_id IS NOT NULL").dropDuplicates(["id"])
    day = _sorted(sessionize(distinct, "user_id", "creation_date", "id"))
    for bucket in (600, 3600, 7 * 86400):
        assert _sorted(sessionize(distinct, "user_id", "creation_date", "id", 1800, bucket)) == day


def test_sessions_across_bucket_borders_move_only_open_ones(spark):
    from quarry.operators.sessions import sessionize

    # Made-up moments at the borders of days, with gaps of exactly 30 minutes and a little more.
    comments = spark.sql("""
        select id, user_id, cast(at as timestamp_ntz) creation_date from values
          (1, 7, '2020-01-01 23:45:00'), (2, 7, '2020-01-02 00:15:00'), (3, 7, '2020-01-02 00:45:01'),
          (4, 7, '2020-01-02 12:00:00'), (4, 7, '2020-01-02 12:00:00'), (5, 7, '2020-01-02 23:30:00'),
          (6, 7, '2020-01-03 00:00:00'), (7, 7, '2020-01-03 00:00:00'), (8, 7, null),
          (9, null, '2020-01-03 00:00:00'), (10, 8, '1969-12-31 23:59:59'), (11, 8, '1970-01-01 00:00:00')
        as t(id, user_id, at)""")
    found = commenter_sessions(comments)
    rows = sorted((r[0], str(r[1]), str(r[2]), r[3]) for r in found.collect())
    assert rows == [
        (7, "2020-01-01 23:45:00", "2020-01-02 00:15:00", 2),
        (7, "2020-01-02 00:45:01", "2020-01-02 00:45:01", 1),
        (7, "2020-01-02 12:00:00", "2020-01-02 12:00:00", 1),
        (7, "2020-01-02 23:30:00", "2020-01-03 00:00:00", 3),
        (8, "1969-12-31 23:59:59", "1970-01-01 00:00:00", 2),
    ]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 1 and "Join" not in plan

    # An interval may end in a later bucket than it starts in, and there meet the next one.
    intervals = spark.sql("""
        select 1 user_id, cast(a as timestamp_ntz) a, cast(b as timestamp_ntz) b, n from values
          ('2020-01-01 10:00:00', '2020-01-03 11:00:00', 5), ('2020-01-03 11:20:00', '2020-01-03 11:30:00', 2),
          ('2020-01-03 13:00:00', '2020-01-03 13:00:00', 1)
        as t(a, b, n)""")
    whole = sessionize(intervals, "user_id", "a", "a", end="b", weight="n").collect()
    assert sorted((str(r[1]), str(r[2]), r[3]) for r in whole) == [
        ("2020-01-01 10:00:00", "2020-01-03 11:30:00", 7),
        ("2020-01-03 13:00:00", "2020-01-03 13:00:00", 1),
    ]


def test_stream_sessions_with_late_rows_equal_batch_sessions(spark, scratch):
    # Rows arrive in a shuffled order, so many come after newer ones, in several batches.
    source = _local(f"{scratch}/source")
    out = f"{scratch}/out"
    data = pq.read_table(os.path.join(data_dir(DUMP), "comments.parquet"))
    order = list(range(data.num_rows))
    import random

    random.Random(7).shuffle(order)
    shuffled = data.take(order)
    os.makedirs(source, exist_ok=True)
    step = (data.num_rows + 4) // 5
    for i, lo in enumerate(range(0, data.num_rows, step)):
        pq.write_table(shuffled.slice(lo, step), os.path.join(source, f"comments-{i:05d}.parquet"))
        if i == 2:
            jobs.commenter_sessions_stream(spark, source, out, max_files_per_trigger=1, compact_every=2)
    result = jobs.commenter_sessions_stream(spark, source, out, max_files_per_trigger=1, compact_every=2)
    assert os.path.isdir(os.path.join(_local(out), "snapshots"))
    batch = commenter_sessions(spark.read.parquet(os.path.join(data_dir(DUMP), "comments.parquet")))
    assert _sorted(result) == _sorted(batch)


def test_counts_recover_after_an_abrupt_stop(spark, scratch):
    import time

    from quarry.schemas import schema

    source = _local(f"{scratch}/source")
    out = f"{scratch}/out"
    _write_pieces("comments", source, 0, _rows("comments"), 6)
    comments = jobs.stream_source(spark, source, schema("comments"), None, 1)
    counts = comments.groupBy("post_id").agg(F.count(F.lit(1)).alias("comment_count"))
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(jobs._changelog_writer(out))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(processingTime="0 seconds")
        .start()
    )
    deadline = time.time() + 120
    while time.time() < deadline:
        progress = query.lastProgress
        if progress and progress["batchId"] >= 1:
            break
        time.sleep(0.2)
    query.stop()
    result = jobs.comments_stream_post_counts(spark, source, out)
    batch = spark.read.parquet(os.path.join(data_dir(DUMP), "comments.parquet")).groupBy(
        "post_id"
    ).agg(F.count(F.lit(1)).alias("comment_count"))
    assert _sorted(result) == _sorted(batch)


@pytest.mark.parametrize("first", ["comments", "posts"])
def test_notifications_do_not_depend_on_arrival(spark, scratch, first):
    folder, out = _local(f"{scratch}/source"), f"{scratch}/out"
    second = "posts" if first == "comments" else "comments"

    def run():
        return notifications.comment_notifications_stream(
            spark, f"{folder}/comments", f"{folder}/posts", out, max_files_per_trigger=1
        )

    # The stream starts before any file is there.
    assert run().collect() == []
    n = _rows(first)
    _write_pieces(first, f"{folder}/{first}", 0, n, 2)
    assert run().collect() == []
    n = _rows(second)
    _write_pieces(second, f"{folder}/{second}", 0, n // 2, 1)
    assert run().count() > 0
    _write_pieces(second, f"{folder}/{second}", n // 2, n, 2)
    run()
    tables = [spark.read.parquet(os.path.join(data_dir(DUMP), f"{t}.parquet")) for t in ("comments", "posts")]
    assert _sorted(run()) == _sorted(notifications.notifications(*tables))


def test_owners_hear_of_others_once(spark):
    comments = spark.createDataFrame(
        [(1, 10, 7), (1, 10, 7), (2, 10, 8), (3, 10, None), (4, 11, 7), (5, 12, 7)],
        "id bigint, post_id bigint, user_id bigint",
    ).selectExpr("*", "'t' AS text", "TIMESTAMP_NTZ'2015-01-01' AS creation_date")
    posts = spark.createDataFrame(
        [(10, 7), (10, 7), (10, 9), (11, None)], "id bigint, owner_user_id bigint"
    )
    found = notifications.notifications(comments, posts).select("owner_user_id", "comment_id")
    assert _sorted(found) == [(7, 2), (7, 3), (9, 1), (9, 2), (9, 3)]


def test_repeats_in_later_batches_tell_nobody_again(spark, scratch):
    folder, out = _local(f"{scratch}/source"), f"{scratch}/out"
    said = "id bigint, post_id bigint, user_id bigint, text string, creation_date timestamp_ntz"
    owned = "id bigint, owner_user_id bigint"
    day = datetime.datetime(2015, 1, 1)

    def run(comments, posts):
        rows = [(*comment, "made up", day) for comment in comments]
        spark.createDataFrame(rows, said).write.mode("append").parquet(f"{folder}/comments")
        spark.createDataFrame(posts, owned).write.mode("append").parquet(f"{folder}/posts")
        found = notifications.comment_notifications_stream(
            spark, f"{folder}/comments", f"{folder}/posts", out
        )
        return _sorted(found.select("owner_user_id", "comment_id"))

    assert run([(1, 10, 7), (2, 11, None)], [(10, 8)]) == [(8, 1)]
    assert run([(1, 10, 7), (3, 10, 8)], [(10, 8), (11, 9)]) == [(8, 1), (9, 2)]
    assert run([(2, 11, None)], [(10, 9), (11, 9)]) == [(8, 1), (9, 1), (9, 2), (9, 3)]
    # What waits for a match is kept once, in files, and not in the memory of the stream's tasks.
    assert spark.read.parquet(f"{out}/arrived").count() == 5 + 5
    assert not os.path.exists(f"{_local(out)}/_checkpoint/state")


def test_registered_streams_go_on_from_a_named_folder(spark, scratch):
    source, state = _local(f"{scratch}/source"), f"{scratch}/state"
    assert queries.comments_stream_post_counts(spark, source, state).collect() == []
    n = _rows("comments")
    _write_pieces("comments", f"{source}/comments.parquet", 0, n // 2, 1)
    half = queries.comments_stream_post_counts(spark, source, state).agg(F.sum("comment_count"))
    assert half.first()[0] == n // 2
    _write_pieces("comments", f"{source}/comments.parquet/late=1", n // 2, n, 1)
    whole = queries.comments_stream_post_counts(spark, source, state).agg(F.sum("comment_count"))
    assert whole.first()[0] == n

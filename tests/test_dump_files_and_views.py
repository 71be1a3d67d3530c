"""Raw dump files back to numbered lines; staged tables as SQL views."""

from __future__ import annotations

import os

from quarry.plans import badges
from quarry.sources.catalog import register_dump
from quarry.sources.dump_files import read_dump_lines
from tests.conftest import available_dumps, data_dir

DUMP = available_dumps("sf0.01", "odd")[0]


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_raw_files_give_back_the_numbered_lines(spark, scratch):
    lines = spark.read.parquet(os.path.join(data_dir(DUMP), "dump_lines.parquet"))
    expected = sorted(tuple(r) for r in lines.collect())
    folder = _local(scratch)
    os.makedirs(folder, exist_ok=True)
    by_file = {}
    for file, line_no, line in expected:
        by_file.setdefault(file, []).append((line_no, line))
    for file, numbered in by_file.items():
        # Windows line ends in one file, to check they are removed like plain ones.
        end = "\r\n" if file.startswith("Users-") else "\n"
        with open(os.path.join(folder, file), "w", encoding="utf-8", newline="") as handle:
            handle.write(end.join(line for _, line in sorted(numbered)) + end)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted(tuple(r) for r in read_dump_lines(spark, folder).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    without_mark = sorted((f, n, l[1:] if n == 1 and l.startswith("\ufeff") else l) for f, n, l in expected)
    assert got == without_mark


def test_sql_over_registered_views(spark):
    register_dump(spark, data_dir(DUMP), names=("users", "badges"), cache=("users",))
    try:
        rows = spark.sql(
            """
            SELECT u.id, u.display_name,
                   count_if(b.class = 1) AS gold, count_if(b.class = 2) AS silver,
                   count_if(b.class = 3) AS bronze, count(*) AS total_medals
            FROM users u JOIN badges b ON b.user_id = u.id
            GROUP BY u.id, u.display_name
            ORDER BY total_medals DESC, id LIMIT 50
            """
        ).collect()
        api = badges.users_medal_table(spark.table("users"), spark.table("badges")).collect()
        assert rows == api
        assert spark.catalog.isCached("users")
    finally:
        spark.catalog.uncacheTable("users")


def test_xml_dump_file_with_mark_and_crlf(spark, scratch):
    from tests.test_ingest import FIXTURE_LINES
    from quarry.sources.dump_files import read_xml_dump

    folder = _local(f"{scratch}/xml")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "Posts.xml"), "w", encoding="utf-8", newline="") as handle:
        handle.write("\r\n".join(FIXTURE_LINES) + "\r\n")
    table, rejects = read_xml_dump(spark, folder, "posts")
    rows = {r["id"]: r for r in table.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 6, 8, 11]
    assert rows[1]["body"] == 'a, "b"\n&lt; é' and rows[2]["title"] == "  padded "
    assert sorted((r["file"], r["line_no"]) for r in rejects.collect()) == [("Posts.xml", 7), ("Posts.xml", 9), ("Posts.xml", 11)]

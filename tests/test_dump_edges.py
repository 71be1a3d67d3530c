"""Edges of the dump jobs: odd white space, repeated records, time zones, folders of part files."""

from __future__ import annotations

import datetime
import re

import pytest
from pyspark.sql import functions as F

from quarry import queries, schemas
from quarry.functions.time import whole_seconds_between
from quarry.functions.typing import parse_integer
from quarry.operators.graph import connected_components
from quarry.plans.ingest import csv_record_values
from quarry.plans.tags import tags_by_activity
from quarry.plans.users import users_inactivity
from tests.conftest import data_dir


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_delays_ignore_the_session_time_zone(new_york):
    row = new_york.range(1).select(
        whole_seconds_between(
            F.lit("2015-03-08 02:30:00").cast("timestamp_ntz"),
            F.lit("2015-03-08 03:30:00").cast("timestamp_ntz"),
        ),
        whole_seconds_between(
            F.lit("2015-03-09 00:00:00.5").cast("timestamp_ntz"),
            F.lit("2015-03-08 00:00:00").cast("timestamp_ntz"),
        ),
    ).first()
    assert tuple(row) == (3600, -86401)


def test_csv_times_ignore_the_session_time_zone(new_york):
    table = new_york.createDataFrame(
        [(datetime.datetime(2015, 3, 8, 2, 30),), (None,)], "creation_date timestamp_ntz"
    )
    records = [row["record"] for row in csv_record_values(table).collect()]
    assert records == ['"2015-03-08T02:30:00.000"', ""]


def test_a_trailing_line_break_is_no_number(spark):
    table = spark.createDataFrame([("5",), ("5\n",), ("-7",)], "t string")
    assert [r[0] for r in table.select(parse_integer(F.col("t"))).collect()] == [5, None, -7]


def test_repeated_tag_records_multiply_in_one_row(spark):
    tags = spark.createDataFrame([(1, "c++"), (1, "c++"), (2, "sql")], "id bigint, tag_name string")
    links = spark.createDataFrame([(10, 1), (10, 2)], "post_id bigint, tag_id bigint")
    day = datetime.datetime(2015, 1, 1)
    history = spark.createDataFrame([(10, day)], "post_id bigint, creation_date timestamp_ntz")
    rows = [tuple(r) for r in tags_by_activity(tags, links, history).collect()]
    assert rows == [(1, "c++", 2), (2, "sql", 1)]


def test_inactive_years_are_whole_numbers_of_64_bits(spark):
    users = spark.createDataFrame([(None,)], "last_access_date timestamp_ntz")
    assert dict(users_inactivity(users).dtypes)["years_inactive"] == "bigint"


def test_components_raise_when_rounds_run_out(spark):
    nodes = spark.range(30).toDF("node")
    edges = spark.range(29).selectExpr("id as a", "id + 1 as b")
    with pytest.raises(RuntimeError):
        connected_components(nodes, edges, max_iterations=1)


def test_streams_read_tables_of_several_part_files(spark, scratch):
    comments = spark.read.parquet(f"{data_dir('sf0.001')}/comments.parquet")
    comments.repartition(3).write.parquet(f"{scratch}/comments.parquet")
    found = queries.comments_stream_post_counts(spark, scratch).collect()
    expected = queries.comments_stream_post_counts(spark, data_dir("sf0.001")).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, expected))


def test_tabs_survive_in_text_that_looks_like_an_attribute(spark):
    from quarry.sources.xml_dump import parse_record_lines

    line = '  <row Id="1" PostId="2" Text="the score = 3\tb" />'
    lines = spark.createDataFrame([("Comments-000.xml", 3, line)], "file string, line_no bigint, line string")
    assert parse_record_lines(lines, schemas.schema("comments")).first()["text"] == "the score = 3\tb"


@pytest.mark.parametrize(
    "line",
    [
        '<row Id="1" Text="a" /> junk />',
        '<row Id="1" Text="a" /> <!-- done -->',
        '<row Id="1" Text="a">',
        '<row Id="1"Text="a" />',
        '<row Id="1" Text=a />',
        '<row Id="1" Text="a\' />',
        '<row Id="1" Text="a" Text=\'b\' />',
        '<row Id="1" Text="a & b" />',
        '<row Id="1" Text="a" / >',
    ],
)
def test_anything_but_one_whole_element_is_a_reject(spark, line):
    from quarry.sources.xml_dump import parse_record_lines

    lines = spark.createDataFrame([("Comments.xml", 1, line)], schemas.DUMP_LINES_DDL)
    row = parse_record_lines(lines, schemas.schema("comments")).first()
    assert (row["ok"], row["line"], row["id"]) == (False, line, None)


@pytest.mark.parametrize(
    ("attribute", "text"),
    [
        ("Text='a\tb'", "a\tb"),
        ("Text=\"a\tb\" UserDisplayName='\"'", "a\tb"),
        ("Text='say \"hi\"\tnow'", 'say "hi"\tnow'),
        ("Text='x=\"1\"\ty'", 'x="1"\ty'),
        ('Text="a\rb\r\tc"', "a\rb\r\tc"),
        ('Text\t=\t" a&#xA;&lt;b&gt;\t "', " a\n<b>\t "),
        ('text="no\tt"\tText="yes\t"', "yes\t"),
    ],
)
def test_white_space_in_values_is_kept(spark, attribute, text):
    from quarry.sources.xml_dump import parse_record_lines

    line = f'\t<row\tId="1"\t{attribute}\t/>\r'
    lines = spark.createDataFrame([("Comments.xml", 1, line)], schemas.DUMP_LINES_DDL)
    row = parse_record_lines(lines, schemas.schema("comments")).first()
    assert (row["ok"], row["id"], row["text"]) == (True, 1, text)


def test_csv_text_is_shuffled_once(spark):
    found = queries.csv_line_parse(spark, data_dir("sf0.001"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffled = re.findall(r"(?<!Reused)Exchange hashpartitioning.*\n.*Project \[.*\bline#", plan)
    assert len(shuffled) == 1

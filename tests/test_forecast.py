"""Questions per tag and month in the coming year. Small rows are made up for the tests."""

from __future__ import annotations

import datetime

from quarry.plans.forecast import monthly_questions, tag_question_forecast, year_ahead
from quarry.sources.tables import read_tables
from tests.conftest import available_dumps, data_dir, duck, rows_of
from tests.test_derived_tables import table

START = datetime.date(2016, 12, 1)

ACTUAL_SQL = """
WITH q AS (
  SELECT id, date_trunc('month', min(creation_date))::DATE AS month
  FROM posts WHERE post_type_id = 1 GROUP BY id
)
SELECT tag_id, month, count(*) AS n FROM q
JOIN (SELECT DISTINCT post_id, tag_id FROM post_tags) ON post_id = q.id
WHERE tag_id IN (SELECT id FROM tags) GROUP BY ALL
"""


def question(number: int, year: int, month: int, kind: int = 1) -> dict:
    return {"id": number, "post_type_id": kind, "creation_date": datetime.datetime(year, month, 5)}


def small_site(spark, *more: dict):
    posts = [question(1, 2016, 11), question(1, 2016, 12), question(2, 2015, 12), question(3, 2014, 12),
             question(4, 2016, 11, kind=2), question(5, 2016, 12), *more]
    links = [(1, 7), (1, 7), (2, 7), (3, 7), (4, 7), (5, 8), (1, 9)]
    return (
        table(spark, "posts", posts),
        table(spark, "post_tags", [{"post_id": p, "tag_id": t} for p, t in links]),
        table(spark, "tags", [{"id": 7, "tag_name": "a"}, {"id": 8, "tag_name": "b"}]),
    )


def test_months_are_counted_by_earliest_version_and_known_tag(spark):
    asked = monthly_questions(*small_site(spark), START)
    number = 2016 * 12
    assert [(r.tag_id, r.asked) for r in asked.collect()] == [
        (7, {number + 10: 1, number - 1: 1, number - 13: 1})]
    first = year_ahead(asked, START).orderBy("month").first()
    assert first.asDict() == {
        "tag_id": 7, "month": START, "same_month": 1.0, "last_quarter": 1 / 3, "last_year": 2 / 12,
        "year_before": 1 / 12, "questions": 0.0}


def test_later_questions_change_nothing_and_no_question_gives_no_row(spark, scratch):
    before = tag_question_forecast(*small_site(spark), f"{scratch}/a")
    after = tag_question_forecast(*small_site(spark, question(6, 2017, 2)), f"{scratch}/b")
    assert before.count() == 12
    assert sorted(rows_of(before)) == sorted(rows_of(after))
    posts, links, tags = small_site(spark)
    assert tag_question_forecast(posts.limit(0), links, tags, f"{scratch}/c").count() == 0


def test_forecast_beats_repeating_the_last_year(spark, scratch):
    for dump in available_dumps("sf0.1"):
        posts, links, tags = read_tables(spark, data_dir(dump), "posts", "post_tags", "tags")
        found = rows_of(tag_question_forecast(posts, links, tags, f"{scratch}/{dump}"))
        actual = {(tag, month): n for tag, month, n in duck(dump).execute(ACTUAL_SQL).fetchall()}
        counted = [actual.get((tag, month), 0) for tag, month, _ in found]
        assert sum(counted) >= 1000
        assert len(found) == 12 * len({tag for (tag, month) in actual if month < START})
        errors = sum((n - expected) ** 2 for n, (_, _, expected) in zip(counted, found))
        repeated = sum(
            (n - actual.get((tag, month.replace(year=month.year - 1)), 0)) ** 2
            for n, (tag, month, _) in zip(counted, found)
        )
        assert errors <= 0.8 * repeated, errors / repeated

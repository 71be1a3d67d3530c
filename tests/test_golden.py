"""Small hand-made tables with hand-worked results, including boundary and odd rows.

All names, values and texts below are made up for the test.
"""

from __future__ import annotations

import datetime

import pytest

from quarry.plans import badges, comments, posts, tags, users
from quarry.schemas import schema


def _ts(text):
    if text is None:
        return None
    if "T" in text:
        return datetime.datetime.fromisoformat(text)
    return datetime.datetime.fromisoformat(text + "T00:00:00")


def _frame(spark, entity, columns, rows):
    names = schema(entity).fieldNames()
    full = []
    for row in rows:
        values = dict(zip(columns, row))
        out = []
        for field in schema(entity).fields:
            v = values.get(field.name)
            if field.dataType.simpleString() == "timestamp_ntz":
                v = _ts(v)
            out.append(v)
        full.append(tuple(out))
    return spark.createDataFrame(full, schema(entity)).select(*names)


@pytest.fixture(scope="module")
def t(spark):
    u_cols = ["id", "reputation", "creation_date", "display_name", "last_access_date", "location",
              "views", "up_votes", "down_votes", "age"]
    u = _frame(spark, "users", u_cols, [
        (-1, 1, "2008-07-31", "Bot", "2008-08-26", None, 0, 10000, 0, None),
        (1, 9, "2008-09-01", "Ash", "2016-12-01", "Oslo, Norway", 9, 10001, 1, 20),
        (2, 100, "2009-12-31T23:59:59.999", "Blair", "2016-11-30T23:59:59.999", "Lima", 100, 20000, 15000, 21),
        (3, 100, "2010-01-01", "Zoë", "2012-06-15", None, 100, 5, 0, 27),
        (4, 25, "2010-05-05", "Drew", None, "Pune", None, 0, 0, 28),
        (5, 3, "2015-03-03", "Eden", "2015-03-03", None, 1, 0, 0, 40),
        (6, 2, "2016-01-01", "Finn", "2016-12-05", None, 2, 0, 0, 41),
    ])
    b = _frame(spark, "badges", ["id", "user_id", "name", "class"], [
        (1, 1, "Teacher", 3), (2, 1, "Teacher", 3), (3, 1, "Guru", 2),
        (4, 2, "Legend", 1), (5, 2, "Teacher", None), (6, 99, "Guru", 2),
    ])
    p_cols = ["id", "post_type_id", "score", "view_count", "last_activity_date", "title", "tags",
              "answer_count", "favorite_count", "closed_date"]
    p = _frame(spark, "posts", p_cols, [
        (10, 1, 5, 99, "2014-11-30T23:59:59.999", "Q10", "<javascript><html>", 0, 4, None),
        (11, 1, 2, 1000, "2014-12-01", "Q11", "<java><mysql>", 0, 3, "2015-01-01"),
        (12, 1, -1, 5, "2016-01-01", "Q12", "<html><javascript>", 0, None, None),
        (13, 1, 7, 200, "2013-01-01", "Q13", "<java><mysql>", 2, 50, None),
        (14, 2, 1, None, "2013-01-01", None, None, None, None, None),
        (15, 2, 0, None, None, None, None, None, None, None),
        (16, 4, 0, None, "2016-06-01", None, None, None, None, None),
    ])
    c = _frame(spark, "comments", ["id", "post_id", "score", "text", "user_display_name", "user_id"], [
        (1, 10, 9, "nice, thanks", None, 1), (2, 10, 10, "see docs", None, 2),
        (3, 10, 9, "nice, thanks", None, 1), (4, 11, 2, "why?", "guest", None),
        (5, 14, 50, "on an answer", "Ash", 1), (6, 14, 0, "ok", None, 2),
    ])
    tg = _frame(spark, "tags", ["id", "tag_name", "count"], [
        (1, "java", 9), (2, "javascript", 100), (3, "html", 100), (4, "mysql", 2), (5, "unused", 0),
    ])
    pt = _frame(spark, "post_tags", ["post_id", "tag_id"], [
        (10, 2), (10, 3), (10, 77), (11, 1), (11, 4), (12, 2), (12, 3), (13, 1), (13, 4),
    ])
    ph = _frame(spark, "post_history", ["id", "post_id", "creation_date"], [
        (1, 10, "2012-01-01"), (2, 10, "2014-11-30"), (3, 11, "2014-12-01"),
        (4, 13, "2012-12-31"), (5, 13, "2013-01-01"), (6, 13, None), (7, 99, "2016-01-01"),
    ])
    return {"users": u, "badges": b, "posts": p, "comments": c, "tags": tg, "post_tags": pt,
            "post_history": ph}


def _col(df, name):
    return [r[name] for r in df.collect()]


def test_user_reports(t):
    u = t["users"]
    assert _col(users.users_top_viewed(u), "id") == [2, 3, 1, 6, 5, -1, 4]
    assert _col(users.users_top_reputation(u), "id") == [2, 3, 4, 1, 5, 6, -1]
    assert [(r["id"], r["vote_diff"]) for r in users.users_most_positive(u).collect()] == [
        (1, 10000), (2, 5000)]
    assert [tuple(r) for r in users.users_created_per_year(u).collect()] == [
        (2008, 2), (2009, 1), (2010, 2), (2015, 1), (2016, 1)]
    assert _col(users.users_inactivity(u), "user_count") == [4, 3, 2, 2, 2, 1, 1, 1, 1]
    assert _col(users.users_inactivity(u), "label")[0] == "one year inactivity"
    assert {r["age_band"]: r["user_count"] for r in users.users_age_bands(u).collect()} == {
        "teenagers": 1, "youth": 2, "middle_aged": 2, "aged": 1}


def test_badge_reports(t):
    assert [tuple(r) for r in badges.badges_most_awarded(t["badges"]).collect()] == [
        ("Teacher", 3), ("Guru", 2), ("Legend", 1)]
    assert [tuple(r) for r in badges.users_medal_table(t["users"], t["badges"]).collect()] == [
        (1, "Ash", 0, 1, 2, 3), (2, "Blair", 1, 0, 0, 2)]
    assert [tuple(r) for r in badges.users_distinct_badges(t["badges"]).collect()] == [
        (1, 2), (2, 2), (99, 1)]


def test_post_reports(t):
    p = t["posts"]
    assert posts.posts_count(p).first()[0] == 7
    assert [tuple(r) for r in posts.posts_type_counts(p).collect()] == [("Question", 4), ("Answer", 2)]
    assert posts.questions_unanswered(p).first()[0] == 3
    assert [tuple(r) for r in posts.posts_top_tag_sets(p).collect()] == [
        (None, 3), ("<java><mysql>", 2), ("<html><javascript>", 1), ("<javascript><html>", 1)]
    assert [tuple(r) for r in posts.posts_rare_tag_sets(p).collect()] == [
        ("<html><javascript>", 1), ("<javascript><html>", 1), ("<java><mysql>", 2), (None, 3)]
    assert posts.questions_closed(p).first()[0] == 1
    assert posts.posts_stale(p).first()[0] == 3
    fav = posts.unanswered_favorites_by_topic(p).first().asDict()
    assert (fav["javascript"], fav["html"], fav["java"], fav["sql"]) == (4, 4, 7, 3)
    assert sum(fav.values()) == 4 + 4 + 7 + 3
    exact = posts.unanswered_favorites_by_topic(p, exact=True).first().asDict()
    assert (exact["java"], exact["sql"]) == (3, 0)
    assert [tuple(r) for r in posts.posts_top_single_tags(p).collect()] == [
        ("html", 2), ("java", 2), ("javascript", 2), ("mysql", 2)]
    assert _col(posts.posts_top_viewed(p), "title")[:4] == ["Q11", "Q13", "Q10", "Q12"]
    assert _col(posts.posts_top_viewed(p), "view_count")[4:] == [None, None, None]


def test_comment_reports(t):
    c, p = t["comments"], t["posts"]
    assert comments.comments_count(c).first()[0] == 6
    assert [tuple(r) for r in comments.posts_most_commented(c).collect()] == [(10, 3), (14, 2), (11, 1)]
    top = [(r["user_id"], r["post_id"], r["score"]) for r in comments.question_top_comments(c, p).collect()]
    assert top == [(2, 10, 10), (1, 10, 9), (None, 11, 2)]
    best = [(r["user_id"], r["post_id"], r["score"]) for r in comments.question_best_comment_each(c, p).collect()]
    assert best == [(2, 10, 10), (None, 11, 2)]
    assert [tuple(r) for r in comments.users_top_commenters(c).collect()] == [(1, "Ash", 3), (2, None, 2)]


def test_tag_reports(t):
    assert _col(tags.tags_most_used(t["tags"]), "tag_name") == [
        "javascript", "html", "java", "mysql", "unused"]
    activity = tags.tags_by_activity(t["tags"], t["post_tags"], t["post_history"])
    assert [(r["tag_name"], r["activity_count"]) for r in activity.collect()] == [
        ("java", 3), ("mysql", 3), ("javascript", 2), ("html", 2)]
    since = tags.tags_by_activity(t["tags"], t["post_tags"], t["post_history"], since="2013-12-01")
    assert sorted((r["tag_name"], r["activity_count"]) for r in since.collect()) == [
        ("html", 1), ("java", 1), ("javascript", 1), ("mysql", 1)]

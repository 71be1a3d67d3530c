"""Estimates within their error bounds, graph results against direct computation, model quality."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components, pagerank
from quarry.plans import approx, graphs, models
from tests.conftest import available_dumps, data_dir

DUMP = available_dumps("sf0.01", "odd")[0]


def _table(spark, name):
    return spark.read.parquet(os.path.join(data_dir(DUMP), f"{name}.parquet"))


def test_active_users_within_five_percent(spark):
    posts, comments = _table(spark, "posts"), _table(spark, "comments")
    got = {r["year"]: r["active_users_estimate"] for r in
           approx.approx_distinct_active_users_per_year(posts, comments).collect()}
    exact = (
        posts.select(F.year("creation_date").alias("y"), F.col("owner_user_id").alias("u"))
        .union(comments.select(F.year("creation_date"), "user_id"))
        .where("u IS NOT NULL").groupBy("y").agg(F.count_distinct("u").alias("n")).collect()
    )
    assert set(got) == {r["y"] for r in exact}
    for r in exact:
        assert abs(got[r["y"]] - r["n"]) <= 0.05 * r["n"]


def test_commenters_per_post_within_ten_percent(spark):
    comments = _table(spark, "comments")
    got = {r["post_id"]: r["commenters_estimate"] for r in
           approx.approx_distinct_commenters_per_post(comments).collect()}
    pdf = comments.where("user_id IS NOT NULL").select("post_id", "user_id").toPandas()
    exact = pdf.groupby("post_id")["user_id"].nunique().to_dict()
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.1 * v for k, v in exact.items())


def test_score_quantiles_within_rank_error(spark):
    from quarry.plans.posts import latest_questions
    from quarry.functions.tags import tag_names

    posts = _table(spark, "posts")
    got = {r["tag"]: r for r in approx.approx_score_quantiles_by_tag(posts).collect()}
    pdf = latest_questions(posts).select(
        F.explode(F.array_distinct(tag_names(F.col("tags")))).alias("tag"), "score"
    ).toPandas()
    groups = pdf.groupby("tag")["score"]
    assert set(got) == set(groups.groups)
    for tag, scores in groups:
        s = np.sort(scores.to_numpy())
        row = got[tag]
        assert row["questions"] == len(s)
        for q, v in ((0.5, row["median_score"]), (0.9, row["p90_score"])):
            assert np.sum(s < v) <= (q + 0.01) * len(s)
            assert np.sum(s <= v) >= (q - 0.01) * len(s)


def test_top_tags_counts_and_membership(spark):
    posts = _table(spark, "posts")
    got = {r["tag"]: r["estimated_count"] for r in approx.approx_top_tags(posts).collect()}
    counts = {}
    for tags in posts.select("tags").toPandas()["tags"].dropna():
        for name in re.findall(r"<([^>]+)>", tags):
            counts[name] = counts.get(name, 0) + 1
    total = sum(counts.values())
    fiftieth = sorted(counts.values(), reverse=True)[min(49, len(counts) - 1)]
    assert len(got) == min(50, len(counts))
    assert all(abs(got[t] - counts[t]) <= 0.001 * total for t in got)
    assert all(t in got for t, c in counts.items() if c > fiftieth + 0.002 * total)


def _power_iteration(edges, damping=0.85):
    nodes = sorted({n for e in edges for n in e})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[index[s]] += 1
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, (1 - damping) / n) + damping * rank[out == 0].sum() / n
        for s, d in edges:
            new[index[d]] += damping * rank[index[s]] / out[index[s]]
        if np.abs(new - rank).max() < 1e-15:
            break
        rank = new
    return dict(zip(nodes, rank))


def test_pagerank_matches_power_iteration(spark):
    edges_df = graphs.interaction_edges(_table(spark, "comments"), _table(spark, "posts"))
    edges = [(r["src"], r["dst"]) for r in edges_df.collect()]
    expected = _power_iteration(edges)
    got = {r["user_id"]: r["rank"] for r in graphs.user_interaction_rank(
        _table(spark, "comments"), _table(spark, "posts")).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    assert all(abs(got[k] - v) <= 0.001 * v for k, v in expected.items())


def test_pagerank_small_graph_with_dangling_node(spark):
    # A made-up four-node graph; node 4 has no outgoing edges.
    edges = [(1, 2), (2, 3), (3, 1), (1, 4)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    expected = _power_iteration(edges)
    assert all(abs(got[k] - v) <= 1e-4 * v for k, v in expected.items())


def test_components_match_union_find(spark):
    posts = _table(spark, "posts")
    got = {r["tag"]: (r["component"], r["component_size"])
           for r in graphs.tag_graph_components(posts).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    rows = posts.where("post_type_id = 1").select("tags").toPandas()["tags"].dropna()
    for tags in rows:
        names = re.findall(r"<([^>]+)>", tags)
        for name in names:
            parent.setdefault(name, name)
        for name in names[1:]:
            a, b = find(names[0]), find(name)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for name in parent:
        members.setdefault(find(name), []).append(name)
    expected = {}
    for group in members.values():
        for name in group:
            expected[name] = (min(group), len(group))
    assert got == expected


def test_components_on_a_long_chain(spark):
    # A made-up path graph 0-1-2-...-40 plus a separate pair.
    edges = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(40)] + [("x", "y")]
    df = spark.createDataFrame(edges, "a string, b string")
    nodes = spark.createDataFrame([(n,) for e in edges for n in e], "node string").distinct()
    got = {r["node"]: r["component"] for r in connected_components(nodes, df).collect()}
    assert all(got[f"n{i:02d}"] == "n00" for i in range(41))
    assert got["x"] == got["y"] == "x"


def _auc(labels, scores):
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    sorted_scores = np.asarray(scores)[order]
    i = 0
    while i < len(scores):
        j = i
        while j + 1 < len(scores) and sorted_scores[j + 1] == sorted_scores[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    labels = np.asarray(labels)
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


@pytest.mark.parametrize("dump", available_dumps("sf0.1", "sf0.01")[:1])
def test_closure_model_auc(spark, scratch, dump):
    d = data_dir(dump)
    def read(t):
        return spark.read.parquet(os.path.join(d, f"{t}.parquet"))

    scored = models.question_closure_model(
        read("posts"), read("post_tags"), read("comments"), read("users"), f"{scratch}/model"
    )
    features = models.question_features(read("posts"), read("post_tags"), read("comments"), read("users"))
    joined = scored.join(
        features.select(F.col("id").alias("question_id"), "label"), "question_id"
    ).toPandas()
    assert len(joined) == scored.count()
    assert (joined["question_id"] % 5 == 0).all()
    assert joined["closed_probability"].between(0, 1).all()
    assert _auc(joined["label"].to_numpy(), joined["closed_probability"].to_numpy()) >= 0.65
    assert os.listdir(f"{scratch}/model".replace("file:", ""))


def test_tag_suggestions_beat_most_common_tags(spark, scratch):
    posts = _table(spark, "posts")
    result = models.tag_suggestion_model(posts, f"{scratch}/model").toPandas()
    questions = posts.where("post_type_id = 1").select("id").distinct().count()
    assert len(result) == questions
    hits = sum(len(set(s) & set(a)) for s, a in zip(result.suggested_tags, result.actual_tags))
    shown = sum(len(s) for s in result.suggested_tags)
    # Baseline: always suggesting the three most common training tags.
    counts = {}
    train = posts.where("post_type_id = 1").select("tags").toPandas()["tags"]
    for tags in train.dropna():
        for name in set(re.findall(r"<([^>]+)>", tags)):
            counts[name] = counts.get(name, 0) + 1
    common = set(sorted(counts, key=lambda k: (-counts[k], k))[:3])
    base_hits = sum(len(common & set(a)) for a in result.actual_tags)
    assert hits / shown > base_hits / (3 * len(result))


def test_tag_answer_latency_median_within_rank_error(spark):
    from quarry.functions.tags import tag_names
    from quarry.plans import posts as post_plans

    posts = _table(spark, "posts")
    got = {r["tag"]: r for r in post_plans.tag_answer_latency(posts).collect()}
    delays = post_plans.question_first_answer_delay(posts).select(
        F.col("question_id").alias("id"), (F.col("delay_seconds") / 3600.0).alias("hours")
    )
    tagged = post_plans.latest_questions(posts).select(
        "id", F.explode(F.array_distinct(tag_names(F.col("tags")))).alias("tag")
    )
    pdf = tagged.join(delays, "id").toPandas()
    groups = pdf.groupby("tag")["hours"]
    assert set(got) == set(groups.groups)
    for tag, hours in groups:
        h = np.sort(hours.to_numpy())
        row = got[tag]
        assert row["answered_questions"] == len(h)
        assert np.sum(h < row["median_hours"]) <= 0.501 * len(h)
        assert np.sum(h <= row["median_hours"]) >= 0.499 * len(h)
        assert abs(row["answered_within_day"] - np.mean(h <= 24)) < 1e-9


def test_pagerank_spreads_a_hot_source(spark):
    # A made-up graph where node 0 links to 300 others (far above edges / partitions), with a
    # few back links and a chain, so its edges are split over several salt buckets.
    edges = [(0, i) for i in range(1, 301)] + [(i, 0) for i in range(1, 20)] + [(301, 302), (302, 0)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    expected = _power_iteration(edges)
    assert set(got) == set(expected)
    assert all(abs(got[k] - v) <= 1e-3 * v for k, v in expected.items())

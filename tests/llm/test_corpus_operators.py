"""Corpus operators against brute force, on small rows with nulls, repeats and odd texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import pickle
import random
import re
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from quarry.llm import bpe, exact_dedup, language_id, licenses, near_dedup, packing, repeats
from quarry.llm import token_counts, toxicity, vector_dedup, vocabulary
from quarry.llm.groups import components
from quarry.llm.tables import staged

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, copies int, data int"


def made_up_texts(seed: int = 1) -> list[tuple]:
    """Random prose with exact and near copies, shared passages, nulls and repeated rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    passage = prose(40)
    texts = [prose(rng.randint(1, 120)) for _ in range(60)]
    texts += [rng.choice(texts[:60]).replace(" ", rng.choice([" ", "  ", "\n"])) for _ in range(15)]
    base = prose(90).split()
    for _ in range(15):
        changed = list(base)
        for _ in range(rng.randint(0, 4)):
            changed[rng.randrange(90)] = rng.choice(words)
        texts.append(" ".join(changed))
    texts += [prose(rng.randint(0, 30)) + " " + passage + " " + prose(20) for _ in range(8)]
    texts += ["", " \n\t ", None, None, "a", "ab" * 300, "x" * 5000, " 　", prose(6000)]
    rng.shuffle(texts)
    rows = [(i * 3, t, "en", "s", "r", 7, 8) for i, t in enumerate(texts)]
    return rows + [rows[3], (None, "no id here", None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def order(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def test_exact_copies_match_brute_force(docs, rows):
    groups: dict[str, list] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    found = exact_dedup.mark_copies(docs).select("doc_id", "copies.*").collect()
    assert len(found) == len(rows)
    for row in found:
        ids = by_digest[row["text_sha256"]]
        assert row["doc_id"] in ids
        assert row["keep_id"] == min(ids, key=order)
        assert row["group_size"] == len(ids)
    assert sum(row["kept"] for row in found) == len(groups)
    assert all(row["doc_id"] == row["keep_id"] for row in found if row["kept"])


def test_runs_of_white_space_become_one_space(spark):
    marks = [" ", "\t", "\n", "\x0b", "\f", "\r", "\x1c", "\u00a0", "a"]
    texts = ["".join(t) for n in range(5) for t in itertools.product(marks, repeat=n)] + [None]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in table.select("text", exact_dedup.normalised(F.col("text")).alias("found")).collect():
        assert row["found"] == re.sub(r"[\x20\x09-\x0D]+", " ", row["text"] or "")


def test_dropping_copies_keeps_all_columns(docs, empty):
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {row["copies"] for row in kept.where("doc_id is not null").collect()} == {7}
    assert exact_dedup.drop_copies(empty).count() == 0


def shingles(text: str | None, n: int) -> frozenset:
    words = (text or "").encode().lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1)))


def test_near_copies_match_brute_force(docs, rows):
    sets = [shingles(row[1], 4) for row in rows]
    label = list(range(len(rows)))

    def find(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                label[find(i)] = find(j)
    lowest: dict[int, float] = {}
    for i, row in enumerate(rows):
        lowest[find(i)] = min(lowest.get(find(i), float("inf")), order(row[0]))
    expected = sorted((order(r[0]), len(sets[i]), lowest[find(i)]) for i, r in enumerate(rows))
    found = near_dedup.near_copies(docs, words=4).collect()
    got = sorted((order(r["id"]), r["n_shingles"], order(r["component_id"])) for r in found)
    assert got == expected
    assert sum(row["kept"] for row in found) == len({find(i) for i in range(len(rows))})


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = sorted(map(repr, near_dedup.near_copies(docs).collect()))
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 3)
    monkeypatch.setattr(near_dedup, "LONG_LIST", 4)
    assert sorted(map(repr, near_dedup.near_copies(docs).collect())) == whole


def test_dropping_near_copies_keeps_columns_and_takes_empty_tables(docs, empty):
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == near_dedup.near_copies(docs).where("kept").count()
    assert near_dedup.drop_near_copies(empty).count() == 0


def without_repeats(texts: list[bytes], length: int) -> list[bytes]:
    seen, kept = set(), []
    for text in texts:
        marked = bytearray(len(text))
        for i in range(len(text) - length + 1):
            window = text[i : i + length]
            if window in seen:
                marked[i : i + length] = b"\1" * length
            seen.add(window)
        kept.append(bytes(b for b, m in zip(text, marked, strict=True) if not m))
    return kept


def test_repeated_passages_match_brute_force(docs, rows, empty):
    ordered = sorted(rows, key=lambda row: order(row[0]))
    expected = without_repeats([(row[1] or "").encode() for row in ordered], 100)
    found = repeats.remove_repeats(docs).select("doc_id", "text", "repeats.*").collect()
    got = sorted((order(r["doc_id"]), bytes(r["kept"])) for r in found)
    assert got == sorted(
        (order(row[0]), kept) for row, kept in zip(ordered, expected, strict=True)
    )
    for row in found:
        assert row["n_removed"] == len((row["text"] or "").encode()) - len(row["kept"])
        assert (row["n_spans"] > 0) == (row["n_removed"] > 0)
    assert repeats.remove_repeats(empty).count() == 0


def test_no_task_gathers_all_strings_around_a_common_seed(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 5)
    monkeypatch.setattr(repeats, "CROWD_PER_PART", 50)
    rng = random.Random(6)

    def prose(n: int) -> str:
        return "".join(rng.choices("abcdefgh ", k=n))

    passage = prose(300)
    texts = [prose(150) + passage + prose(150) for _ in range(60)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    named = table.select(F.col("doc_id").alias("doc"), F.lit(0).cast("bigint").alias("row"), "text")
    runs = repeats.suffix_runs(named.repartition(20), 100).collect()
    seeds = Counter()
    for _, packed in (row for row in runs if row["range"] >= 0):
        shares, joined, lengths, *_ = pickle.loads(zstandard.decompress(packed))
        strings = repeats.front_decode(list(shares), joined, list(lengths))
        seeds.update(string[: repeats.SEED] for string in strings)
    assert max(seeds.values(), default=0) <= 5
    assert len({row["range"] for row in runs if row["range"] < 0}) > 5

    found = repeats.remove_repeats(table.repartition(20)).select("doc_id", "repeats.kept").collect()
    expected = without_repeats([text.encode() for text in texts], 100)
    assert [bytes(row["kept"]) for row in sorted(found)] == expected
    test_repeated_passages_match_brute_force(docs, rows, docs.limit(0))


def test_seeds_spread_over_the_whole_table():
    data = np.random.default_rng(3).integers(0, 256, 200_000, dtype=np.uint8)
    cells = [repeats.cells_of(part[1], 6) for part in repeats.seeds(data, 100, repeats.Hasher())]
    counts = np.bincount(np.concatenate(cells).astype(int), minlength=64)
    assert counts.max() < 2 * counts.mean()


def test_merging_runs_sorts_and_measures_common_prefixes():
    rng = random.Random(4)
    runs = []
    for _ in range(5):
        strings = sorted("".join(rng.choices("ab", k=rng.randint(0, 12))).encode() for _ in range(30))
        shares, joined, lengths = repeats.front_code(strings)
        assert repeats.front_decode(shares, joined, lengths) == strings
        runs.append((strings, shares))
    before, merged = b"", []
    for run, i, common in repeats.merge_runs(runs):
        string = runs[run][0][i]
        assert string[:common] == before[:common]
        assert common == min(len(string), len(before)) or string[common] != before[common]
        merged.append(string)
        before = string
    assert merged == sorted(s for strings, _ in runs for s in strings)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = components(spark.createDataFrame(links, "a bigint, b bigint"))
    label = {row["node"]: row["component"] for row in found.collect()}
    assert label == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}
    with pytest.raises(RuntimeError):
        components(spark.createDataFrame(links, "a bigint, b bigint"), max_rounds=1)


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CHUNK", 16)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 24))
    vectors = [centres[i % 12] + rng.normal(size=24) * 0.25 * (i % 3) for i in range(120)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(200, rows[0][1]), (201, None), (202, [0.0] * 24), (203, [float("nan")] * 24)]
    rows += [(204, [None] * 24), (205, [1.0]), (206, [float("inf")] + [1.0] * 23)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    matrix = np.array([*vectors, vectors[0]])
    ids = [*range(120), 200]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    linked = matrix @ matrix.T >= 0.9
    np.fill_diagonal(linked, False)
    label = list(ids)
    for _ in ids:
        label = [min([label[i], *(label[j] for j in np.flatnonzero(linked[i]))]) for i in range(len(ids))]
    expected = {i: (int(n), c) for i, n, c in zip(ids, linked.sum(1), label, strict=True)}
    expected |= {i: (0, i) for i in range(201, 207)}
    found = vector_dedup.near_vectors(table).collect()
    assert {r["id"]: (r["n_links"], r["component_id"]) for r in found} == expected
    assert vector_dedup.near_vectors(table.limit(0)).count() == 0


def test_tiny_and_huge_vectors_are_compared(spark):
    vectors = [[1e-200, 0.0], [1e200, 1e190], [0.0, 3e-310], [0.0, 1.0], [1.0, 1.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    found = vector_dedup.near_vectors(table).select("id", "n_links", "component_id").collect()
    assert sorted(map(tuple, found)) == [(0, 1, 0), (1, 1, 0), (2, 1, 2), (3, 1, 2), (4, 0, 4)]


def test_vectors_of_every_length_are_compared(spark):
    vectors = [[1.0, 0.0, 0.0]] * 3 + [[0.0, 1.0]] * 2 + [[0.1, 1.0], [1.0, 0.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    found = vector_dedup.near_vectors(table).select("id", "n_links", "component_id").collect()
    assert sorted(map(tuple, found)) == [
        (0, 2, 0), (1, 2, 0), (2, 2, 0), (3, 2, 3), (4, 2, 3), (5, 2, 3), (6, 0, 6),
    ]


def test_comparing_vectors_shuffles_none_of_them(spark, monkeypatch):
    carried = []

    def shuffled(plan):
        if plan.nodeName() == "Exchange":
            carried.append(plan.schema().simpleString())
        for i in range(plan.children().size()):
            shuffled(plan.children().apply(i))

    def watched(df, name):
        if "links" in df.columns:
            shuffled(df._jdf.queryExecution().executedPlan().initialPlan())
        return staged(df, name)

    monkeypatch.setattr(vector_dedup, "staged", watched)
    rows = [(i, [float(i % 5), 1.0, float(i % 3)]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    assert vector_dedup.near_vectors(table).count() == 60
    assert carried
    assert not [columns for columns in carried if "array" in columns or "binary" in columns]


def test_bpe_equals_the_tokenizer_and_decodes(spark, docs, rows):
    encoder = vocabulary.tokenizer(vocabulary.load_ranks())
    encoded = docs.select("text", bpe.bpe_encode(spark, F.col("text")).alias("ids"))
    for row in encoded.withColumn("back", bpe.bpe_decode(spark, F.col("ids"))).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == encoder.encode_ordinary(row["text"] or "")
        assert row["back"] == (row["text"] or "")


def test_transducer_equals_merging_on_random_bytes():
    ranks = vocabulary.load_ranks()
    transducer = bpe.Transducer(ranks, kept_states=500)
    rng = random.Random(5)
    tokens = list(ranks)
    for i in range(3000):
        text = b"".join(rng.choices(tokens, k=3)) if i % 2 else bytes(rng.choices(b"aers  .t", k=20))
        expected = [ranks[part] for part in bpe.merge(text, ranks)]
        assert np.frombuffer(transducer.encode(text), "<u4").tolist() == expected


def test_decoding_waits_for_the_rest_of_a_character():
    ranks = vocabulary.load_ranks()
    tokens = {rank: token for token, rank in ranks.items()}
    ids = [np.array([ranks[bytes([b])]]) for b in "é€".encode()]
    assert "".join(bpe.decode_stream(ids, tokens)) == "é€"
    assert "".join(bpe.decode_stream(ids[:1], tokens)) == "�"


def test_section_counts_add_up_and_follow_the_rule(spark, docs):
    encoder = vocabulary.tokenizer(vocabulary.load_ranks())
    for rule in token_counts.RULES:
        counted = docs.select("text", token_counts.section_tokens(spark, F.col("text"), rule=rule))
        for text, sections in counted.collect():
            assert sum(s["n_tokens"] for s in sections) == len(encoder.encode_ordinary(text or ""))
            assert "".join((text or "")[s["start"] : s["end"]] for s in sections) == (text or "")
    starts, ends, edges = np.array([0, 2, 5]), np.array([2, 5, 9]), np.array([0, 3, 6, 9])
    assert token_counts.owners(starts, ends, edges, "first_byte").tolist() == [0, 0, 1]
    assert token_counts.owners(starts, ends, edges, "largest_share").tolist() == [0, 1, 2]


def test_packing_places_every_token_once(docs, rows, empty):
    encoder = vocabulary.tokenizer(vocabulary.load_ranks())
    pieces = packing.pack_documents(docs.where("doc_id is not null").distinct(), capacity=64).collect()
    by_doc: dict[int, list] = {}
    by_sequence: dict[int, list] = {}
    for p in pieces:
        assert p["length"] * 4 == len(p["ids"])
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    texts = {row[0]: row[1] for row in rows if row[0] is not None}
    assert by_doc.keys() == texts.keys()
    for doc_id, parts in by_doc.items():
        ids = b"".join(p["ids"] for p in sorted(parts, key=lambda p: p["start"]))
        expected = [*encoder.encode_ordinary(texts[doc_id] or ""), 0]
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert {p["doc_tokens"] for p in parts} == {len(expected)}
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 64
    assert packing.pack_documents(empty).count() == 0


def test_balancing_is_near_equal_and_adds_a_window_when_full():
    dealt = packing.balance([9, 8, 7, 6, 5, 4, 3, 2, 1], 3)
    assert sorted(i for items in dealt for i in items) == list(range(9))
    sums = [sum(9 - i for i in items) for items in dealt]
    assert max(sums) - min(sums) <= 2
    assert len(packing.fit([6, 6, 6], 10)) == 3


PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def test_license_phrases_match_brute_force(spark, docs, rows):
    texts = [row[1] for row in rows[:20]] + [
        "Released under the MIT License. mit-license! MIT  license",
        "Licensed under the Apache License, Version 2.0",
        "general public license of the GNU Lesser General Public License",
        "license mit, public license general", "mit licenses", "MIT", "permıt license",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = licenses.scan_licenses(table).select("text", "licenses.*").collect()
    labels = {}
    for row in found:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), row["text"] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        expected = sorted(
            (label, i)
            for phrase, label in PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        )
        assert row["n_words"] == len(words)
        assert sorted((p["label"], p["at"]) for p in row["places"]) == expected
        labels[row["text"]] = {n["label"] for n in row["notices"]}
    assert labels[texts[21]] == {"apache-2.0"}
    assert "mit-notice" in labels[texts[20]]
    assert licenses.scan_licenses(table.limit(0)).count() == 0


def test_changed_notices_match_brute_force(spark):
    """Notices with words changed, dropped and added, scored by trying every start."""
    rng = random.Random(8)
    rows = []
    for _, notice, _ in licenses.NOTICES * 6:
        words = notice.split()
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = rng.choice([[], ["gizmo"], ["license"], ["the", "the"]])
        before = rng.choices(["lorem", "license", "mit", "gnu"], k=rng.randint(0, 6))
        rows.append((len(rows), " ".join(before + words + rng.choices(["ipsum", "public"], k=3))))
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    vocabulary = sorted({w for _, text, _ in licenses.NOTICES for w in text.split()})
    weights = licenses.word_weights(table, "text", vocabulary)
    found = {row["doc_id"]: row["licenses"]["notices"] for row in licenses.scan_licenses(table).collect()}
    slack, several = licenses.SLACK, 0
    for doc_id, text in rows:
        words, expected, aligned = text.split(), {}, {}
        for label, notice, key in licenses.NOTICES:
            notice, key_words = notice.split(), key.split()
            shift = next(i for i in range(99) if notice[i : i + len(key_words)] == key_words)
            for start in range(-len(notice), len(words)):
                around = words[max(0, start - slack) : max(0, start + len(notice) + slack)]
                if f" {key} " not in f" {' '.join(around)} ":
                    continue
                near = [
                    weights[w] for i, w in enumerate(notice)
                    if w in words[max(0, start + i - slack) : max(0, start + i + slack + 1)]
                ]
                score = sum(near) / sum(weights[w] for w in notice)
                expected[label] = max(score, expected.get(label, 0))
                at = start + shift
                if at >= 0 and words[at : at + len(key_words)] == key_words:
                    aligned[label] = max(score, aligned.get(label, 0))
        best = {}
        for hit in found[doc_id]:
            best[hit["label"]] = max(hit["score"], best.get(hit["label"], 0))
        # Every start that puts the key phrase in its place is tried, and some others.
        assert all(score <= expected[label] + 1e-9 for label, score in best.items())
        sure = {label: score for label, score in aligned.items() if score >= 0.8 + 1e-9}
        assert all(best.get(label, 0) >= score - 1e-9 for label, score in sure.items())
        several += bool(sure)
    assert several > 40


def test_license_words_are_weighted_over_all_texts(spark):
    texts = ["mit mit", "MIT lab", "at mit", "the mit license", "no such word", "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    weights = licenses.word_weights(table, "text", ["license", "mit", "mozilla"])
    assert weights == pytest.approx(
        {"license": 1 + math.log(8 / 2), "mit": 1 + math.log(8 / 5), "mozilla": 1 + math.log(8)}
    )


def test_license_words_are_found_in_one_pass_over_a_text(spark):
    """Only ASCII letters lose their case, and no pattern but the one between words is sought."""
    texts = ["É LICENSE", "é LICENSE", "THE \u212aEY", "the key", "...", "", None]
    rows = [*enumerate(texts), (3, "the key"), (None, "THE KEY, é license")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    notices = [("accent", "é license", "é license"), ("key", "the key", "the key")]
    scanned = licenses.scan_licenses(table, notices=notices)
    found = [
        (row["doc_id"], row["licenses"]["n_words"], [n["label"] for n in row["licenses"]["notices"]])
        for row in scanned.collect()
    ]
    assert found == [
        (0, 2, []), (1, 2, ["accent"]), (2, 2, []), (3, 2, ["key"]), (4, 0, []), (5, 0, []), (6, 0, []),
        (3, 2, ["key"]), (None, 4, ["accent", "key"]),
    ]
    plan = scanned._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
    assert "regexp" not in plan and "RLIKE" not in plan


def test_every_key_phrase_is_looked_for(spark):
    keys = [(label, key) for label, _, key in licenses.NOTICES]
    table = spark.createDataFrame(keys, "label string, text string")
    for row in licenses.scan_licenses(table, threshold=0.0).collect():
        assert row["label"] in {notice["label"] for notice in row["licenses"]["notices"]}


def test_language_model_on_held_out_texts(spark, empty):
    rng = random.Random(3)
    letters = {"aa": "etaoin shr", "bb": "áéíóú lmn", "cc": "жзийк лмн"}

    def text(language: str) -> str:
        return "".join(rng.choices(letters[language], k=rng.randint(30, 600)))

    rows = [(i, text(name), name) for i in range(60) for name in letters]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    net = language_id.train(table.where("doc_id < 40"))
    found = table.where("doc_id >= 40").select(
        "lang", language_id.predict_language(net, F.col("text")).alias("found")
    )
    right = found.where("lang = found.language").count()
    assert right >= 57
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    for row in odd.select(language_id.predict_language(net, F.col("text")).alias("f")).collect():
        assert (row["f"]["language"], row["f"]["score"]) == ("und", 0.0)
    assert language_id.train(empty) is None
    assert odd.select(language_id.predict_language(None, F.col("text"))).count() == 3


def test_severity_grades_share_weights_across_thresholds(spark, empty):
    rng = random.Random(6)
    mild, harsh = ["grumble", "mutter"], ["blasted", "wretched"]
    calm = ["".join(rng.choices("bcdfgaeiou", k=6)) for _ in range(200)]
    rows = []
    for i in range(600):
        grade = i % 3
        insults = [[], [rng.choice(mild)], rng.choices(harsh, k=2) + [rng.choice(mild)]][grade]
        rows.append((i, " ".join(rng.sample(calm, 30) + insults), grade))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, grade int")
    model = toxicity.train(table.where("doc_id < 450"), table.where("doc_id < 450").drop("text"))
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) == 2
    found = table.where("doc_id >= 450").select(
        "grade", toxicity.predict_severity(model, F.col("text")).alias("f")
    )
    assert found.where("grade = f.grade").count() >= 140
    means = [r[0] for r in found.groupBy("grade").agg(F.avg("f.severity").alias("m")).orderBy("grade").select("m").collect()]
    assert means == sorted(means)
    nothing = toxicity.train(empty, table.limit(0))
    assert nothing is None
    assert table.select(toxicity.predict_severity(None, F.col("text")).alias("f")).first()["f"]["severity"] == 0


def test_pipeline_keeps_clean_documents(spark, scratch, docs):
    import corpus_pipeline

    docs = docs.withColumn("n_chars", F.length("text").cast("bigint"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = docs.where("doc_id % 2 = 0").select("doc_id", F.lit(0).alias("toxic"))
    labels.write.parquet(f"{scratch}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch)
    kept = {row["doc_id"] for row in pieces.select("doc_id").distinct().collect()}
    similar = near_dedup.drop_near_copies(exact_dedup.drop_copies(docs))
    assert kept == {row["doc_id"] for row in similar.select("doc_id").collect()}


def test_pipeline_rejects_toxic_documents(spark, scratch):
    """Insults are made-up words; a column is named like one that an operator adds."""
    import corpus_pipeline

    rng = random.Random(9)
    calm = ["".join(rng.choices("bcdfgaeiou", k=6)) for _ in range(300)]
    rows = [
        (i, " ".join(rng.choices(calm, k=40) + ["blasted", "wretched"] * (i % 4 == 0)), i) for i in range(400)
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, repeats bigint")
    docs.write.parquet(f"{scratch}/documents.parquet")
    graded = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    graded.write.parquet(f"{scratch}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch)
    kept = {row["doc_id"] for row in pieces.select("doc_id").distinct().collect()}
    assert kept == {i for i in range(400) if i % 4}
    cut = corpus_pipeline.cut_repeats(spark, docs, scratch)
    assert cut.columns == docs.columns and cut.where("repeats != doc_id").count() == 0


def test_pipeline_of_an_empty_table(spark, scratch):
    import corpus_pipeline

    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame([], columns).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []

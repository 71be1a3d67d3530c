"""Line deduplication, fill-in-the-middle and token alignment against plain loops.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import alignment, cuckoo, fill_middle, line_dedup, queries

SCHEMA = "doc_id bigint, text string, lang string, lines int, fim int, row string"
WHITE = " \t\n\v\f\r"


def made_up_texts() -> list[tuple]:
    """Texts that share lines, with nulls, repeated rows, marks and odd characters."""
    rng = random.Random(5)
    shared = ["Cookies are used here", "  all rights reserved ", "Ünïcödé lïne", "short", "", "é" * 9]
    texts = []
    for _ in range(60):
        own = ["".join(rng.choices("abc dé🙂", k=rng.randint(0, 30))) for _ in range(4)]
        lines = own + rng.choices(shared, k=4)
        rng.shuffle(lines)
        texts.append("\n".join(line.upper() if rng.random() < 0.2 else line for line in lines))
    texts += ["", None, None, "\n\n", " ", "x" * 5000, " " * 700 + "\t" * 70, "no <P> here", "a<S",
              "▁ is not a space", "\x00\x01", "<|endoftext|> as text", "word " * 9000, texts[0],
              "Cookies are used here\ncookies ARE used here"]
    rows = [(7 * i + 3, text, "en", 1, 2, "r") for i, text in enumerate(texts)]
    return rows + [rows[2], rows[2], (None, texts[1], None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, docs):
    from quarry.session import new_output_dir

    path = new_output_dir(spark, "tests")
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def same(found, expected) -> bool:
    return sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def plain_key(line: str) -> str:
    line = line.strip(WHITE)
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line)


def without_repeats(rows: list[tuple]) -> list[tuple]:
    """``id, lines, dropped, text`` of each row, by comparing every line with all others."""

    def order(i: int | None) -> float:
        return float("inf") if i is None else i

    holders: dict[str, set] = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(plain_key(line), set()).add(order(i))
    results = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [
            line for line in lines
            if len(plain_key(line)) < 10 or min(holders[plain_key(line)]) == order(i)
        ]
        results.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return results


def test_lines_match_plain_loops(spark, folder, rows):
    expected = [(i, n, dropped, sha(text)) for i, n, dropped, text in without_repeats(rows)]
    assert sum(row[2] for row in expected) > 50
    assert same(queries.deduplicated_lines(spark, folder), expected)


def test_line_index_takes_documents_back(docs, rows):
    def dropped(part, index):
        found = line_dedup.drop_repeated_lines(part, index)
        assert found.columns == ["doc_id", "text", "lang", "fim", "row", "lines"]
        return found.select("doc_id", "lines.n_lines", "lines.n_dropped", "lines.kept")

    early, late = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1 OR doc_id IS NULL")
    first = line_dedup.add_documents(late)
    both = line_dedup.add_documents(early, first)
    assert same(dropped(docs, both), without_repeats(rows))
    back = line_dedup.remove_documents(both, early)
    assert same(dropped(late, back), without_repeats([r for r in rows if not r[0] or r[0] % 2]))
    held = [index.filters.agg(F.sum("held")).first()[0] for index in (first, both, back)]
    assert held[0] == held[2] < held[1]


def test_references_are_settled_alike_without_filters(docs, rows, monkeypatch):
    monkeypatch.setattr(line_dedup, "MOST_SHARDS", 0)
    found = line_dedup.drop_repeated_lines(docs).select("doc_id", "lines.n_dropped", "lines.kept")
    assert same(found, [(i, dropped, text) for i, _, dropped, text in without_repeats(rows)])


def test_cuckoo_marks_come_and_go():
    rng = np.random.default_rng(3)
    cells = np.zeros((cuckoo.BUCKETS, cuckoo.SLOTS), np.int32)
    marks = rng.integers(1, 65_536, 1700).astype(np.int32)
    buckets = rng.integers(0, cuckoo.BUCKETS, 1700).astype(np.int32)
    marks[:5], buckets[:5] = 9, 9

    def held(some):
        places = (buckets[some], cuckoo.second_bucket(marks[some], buckets[some]))
        return sum((cells[at] == marks[some][:, None]).any(axis=1) for at in places) > 0

    assert cuckoo.add_marks(cells, marks, buckets)
    assert held(slice(None)).all() and (cells > 0).sum() == 1700
    cuckoo.remove_marks(cells, marks[::2], buckets[::2])
    assert held(slice(1, None, 2)).all() and (cells > 0).sum() == 850
    cuckoo.remove_marks(cells, marks[1::2], buckets[1::2])
    assert not cells.any()
    # Nine equal marks do not fit into two buckets of four.
    nine = np.full(9, 5, np.int32)
    assert not cuckoo.add_marks(cells, nine, nine)


def test_middles_match_plain_slices(spark, folder, rows):
    expected = []
    for i, text, *_ in rows:
        text = text or ""
        digits = sha(f"1:{'' if i is None else i}")
        draws = [int(digits[8 * k : 8 * k + 8], 16) for k in range(4)]
        start, stop = sorted(draw % (len(text) + 1) for draw in draws[:2])
        a, b, c = text[:start], text[start:stop], text[stop:]
        form, output = "psm", f"<P>{a}<S>{c}<M>{b}"
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
            form, output, start, b = "plain", text, None, None
        elif draws[3] % 100 < 20:
            form, output = "spm", f"<S>{c}<P>{a}<M>{b}"
        size = None if b is None else len(b)
        expected.append((i, len(text), form, start, size, sha(output), sha(text)))
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert same(queries.middles_to_fill(spark, folder), expected)


def test_cuts_fall_between_words(docs):
    found = fill_middle.fill_in_middle(docs, unit=r"\s*\S+", percent=100, suffix_first_percent=0)
    assert found.columns == ["doc_id", "text", "lang", "lines", "row", "fim"]
    for row in found.where("fim.form = 'psm'").collect():
        start, text = row["fim"]["prefix_chars"], row["text"]
        stop = start + row["fim"]["middle_chars"]
        for cut in (start, stop):
            assert cut in (0, len(text)) or not text[cut - 1].isspace() or not text[cut:].strip()
    restored = fill_middle.restore_text(F.col("fim.output"), F.col("fim.form"))
    assert found.where(restored != F.coalesce("text", F.lit(""))).count() == 0


def test_skip_list_finds_every_rank():
    lengths = np.random.default_rng(1).integers(1, 9, 5000)
    index = fill_middle.UnitIndex(lengths)
    assert len(index.lanes) == 4
    before = np.concatenate([[0], np.cumsum(lengths)])
    assert all(index.chars_before(rank) == before[rank] for rank in range(5001))


def byte_values() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def aligned_by_loops(rows: list[tuple]) -> list[tuple]:
    """Align each text by walking over its bytes, then count the id pairs of all texts."""
    folder, values = os.environ["TOKENIZER_DIR"], byte_values()
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def a_bytes(i: int) -> bytes:
        return bytes(values[c] for c in a.id_to_token(i))

    def b_bytes(i: int) -> bytes:
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    texts, everywhere = [], Counter()
    for i, text, *_ in rows:
        a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        b_ids = b.encode(text or "")
        if b"".join(map(b_bytes, b_ids)) != b" " + (text or "").encode():
            a_ids = b_ids = []
        groups, sides, ends = [], ([], []), [0, 0]
        waiting = [list(reversed(a_ids)), list(reversed(b_ids))]
        while waiting[0] or waiting[1]:
            side = int(ends[0] > ends[1] or not waiting[0])
            token = waiting[side].pop()
            sides[side].append(token)
            ends[side] += len((a_bytes, b_bytes)[side](token))
            if ends[0] == ends[1]:
                groups.append(sides)
                sides = ([], [])
        linked = Counter()
        for left, right in groups:
            for one, n in Counter(left).items():
                for other, m in Counter(right).items():
                    linked[one, other] += n * m
        everywhere.update(linked.keys())
        texts.append((i, len(a_ids), len(b_ids), groups, linked))
    best = {}
    for (one, _), n in everywhere.items():
        best[one] = max(n, best.get(one, 0))
    return [
        (i, n_a, n_b, len(groups), linked.total(),
         sum(n for pair, n in linked.items() if everywhere[pair] == best[pair[0]]),
         sum(n * everywhere[pair] for pair, n in linked.items()),
         ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups))
        for i, n_a, n_b, groups, linked in texts
    ]


def test_alignment_matches_plain_loops(spark, folder, docs, rows, monkeypatch):
    expected = aligned_by_loops(rows)
    assert any(row[1] == 0 for row in expected) and any(row[4] > row[1] for row in expected)
    digests = [(*row[:7], sha(row[7]) if row[7] else "") for row in expected]
    assert same(queries.aligned_tokens(spark, folder), digests)
    monkeypatch.setattr(alignment, "TOKENS_A_BLOCK", 500)
    found = alignment.align_tokens(docs).drop("groups_sha256").fillna("", "groups")
    assert same(found, expected)


def test_pieces_of_a_merge_lose_no_overlap():
    rng = np.random.default_rng(2)
    for size in (1, 5, 400, 3000):
        ends = [np.unique(np.append(rng.integers(1, 4 * size, size), 4 * size)) for _ in range(2)]
        starts = [np.concatenate([[0], side[:-1]]) for side in ends]
        shared = np.maximum.outer(starts[0], starts[1]) < np.minimum.outer(ends[0], ends[1])
        assert np.array_equal(np.argwhere(shared), np.stack(alignment.overlaps(*ends), axis=1))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert line_dedup.drop_repeated_lines(empty).collect() == []
    assert fill_middle.fill_in_middle(empty).collect() == []
    assert alignment.align_tokens(empty).collect() == []

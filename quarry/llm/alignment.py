"""Which tokens of two tokenizers stand for the same piece of text.

Both tokenizers cut the same bytes, each in its own places. Where both cut, a group ends: its
tokens on one side stand for its tokens on the other. Groups come from merging the two sorted lists
of token ends. Binary searches along the diagonals of the merge divide it into pieces of equal work,
which advance side by side, one vector operation for all of them. Each piece emits the overlaps
of tokens that it passes; overlaps that follow each other without a common end, within a piece or
across two, are stitched into one group.

How often two ids are linked is counted over all documents. Documents are aligned in blocks, and
only a block's distinct id pairs are shuffled to be counted and looked up.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.vocabulary import load_ranks, tokenizer
from quarry.operators.lineage import staged

PIECE_FILE = "piece_bpe_32k.model"
WORK = 128
TOKENS_A_BLOCK = 1_000_000
BLOCKS = (
    "block bigint, pairs array<bigint>, held array<bigint>, doc_id array<bigint>, "
    "n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, "
    "groups_sha256 array<string>, groups array<string>, n_pairs array<bigint>, "
    "links binary, times binary"
)
ALIGNED = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
    "count_sum bigint, groups_sha256 string, groups string"
)


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the A and B tokens that share bytes, in text order."""
    n_a, n_b = len(a_ends), len(b_ends)
    total = n_a + n_b
    diagonals = np.minimum(np.arange(0, total + WORK, WORK), total)
    past = np.full(WORK + 1, np.iinfo(np.int64).max)
    a, b = np.concatenate([a_ends, past]), np.concatenate([b_ends, past])
    # How many A ends lie before each diagonal, of two equal ends the A end first.
    low, high = np.maximum(diagonals - n_b, 0), np.minimum(diagonals, n_a)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = a[middle] <= b[diagonals - middle - 1]
        low = np.where(open_ & before, middle + 1, low)
        high = np.where(open_ & ~before, middle, high)
    i, j = low[:-1], (diagonals - low)[:-1]
    passed = np.empty((2, WORK, len(i)), np.int64)
    for step in range(WORK):
        passed[0, step], passed[1, step] = i, j
        next_a = a[i] <= b[j]
        i, j = i + next_a, j + ~next_a
    of_a, of_b = passed[0].T.ravel(), passed[1].T.ravel()
    inside = (of_a < n_a) & (of_b < n_b)
    of_a, of_b = of_a[inside], of_b[inside]
    # After a common end, the merge stands between two tokens that only touch.
    starts = np.concatenate([[0], a_ends])
    share = starts[of_a] < b_ends[of_b]
    return of_a[share], of_b[share]


def stitch(of_a: np.ndarray, of_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every A and every B token: a group ends where both sides move on at once."""
    fresh = (np.diff(of_a, prepend=-1) > 0) & (np.diff(of_b, prepend=-1) > 0)
    group = np.cumsum(fresh) - 1
    a_group, b_group = np.empty(of_a[-1] + 1, np.int64), np.empty(of_b[-1] + 1, np.int64)
    a_group[of_a], b_group[of_b] = group, group
    return a_group, b_group


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    firsts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[firsts], np.add.reduceat(times, firsts)


def links(
    a_ids: np.ndarray, b_ids: np.ndarray, a_group: np.ndarray, b_group: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``group, pair, times``: the id pairs of each group. A pair is ``A id << 32 | B id``.

    Ids that a group holds repeatedly are counted first, so that a long run of one character gives
    a few pairs and not the square of its length.
    """
    a_keys, a_times = np.unique(a_group << 32 | a_ids, return_counts=True)
    b_keys, b_times = np.unique(b_group << 32 | b_ids, return_counts=True)
    group, b_size = a_keys >> 32, np.bincount(b_keys >> 32)
    partners, first = b_size[group], (np.cumsum(b_size) - b_size)[group]
    left = np.repeat(np.arange(len(a_keys)), partners)
    step = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners)
    right = first[left] + step
    id_mask = (1 << 32) - 1
    pair = (a_keys[left] & id_mask) << 32 | b_keys[right] & id_mask
    return group[left], pair, a_times[left] * b_times[right]


@dataclass
class Tokenizers:
    """Both tokenizers and the bytes of their tokens, made once in a task."""

    ranks: dict[bytes, int]
    model: bytes

    def __post_init__(self) -> None:
        self.a = tokenizer(self.ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        self.a_sizes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        for token, rank in self.ranks.items():
            self.a_sizes[rank] = len(token)
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.b_sizes = np.array([len(piece) for piece in self.b_bytes])
        self.span = max(len(self.a_sizes), len(self.b_sizes))
        marks = [f"{i}{after}" for after in (",", "|", ";", "") for i in range(self.span)]
        self.marks = np.array(marks, object)

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        if self.b.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids by A and by B; None if B does not give the text back (A always does)."""
        b_ids = self.b.encode(text)
        source = b" " + text.encode()
        if not text or b"".join(map(self.b_bytes.__getitem__, b_ids)) != source:
            return None
        a_ids = self.a.encode_to_numpy(" " + text).astype(np.int64)
        return a_ids, np.array(b_ids, np.int64)


def align_block(tools: Tokenizers, docs: list[tuple], keep_groups: bool) -> dict[str, object]:
    """One row of the table of blocks for ``docs``: an id and two lists of token ids each."""
    n_a, n_b = (np.array([len(d[side]) for d in docs]) for side in (1, 2))
    row = {
        "doc_id": [d[0] for d in docs], "n_a": n_a, "n_b": n_b, "pairs": [], "held": [],
        "groups_sha256": [""] * len(docs), "groups": [None] * len(docs), "links": b"", "times": b"",
    }
    zeros = dict.fromkeys(("n_groups", "n_links", "n_pairs"), np.zeros(len(docs), np.int64))
    if not n_a.any():
        return row | zeros
    a_ids, b_ids = (np.concatenate([d[side] for d in docs]) for side in (1, 2))
    # Both lists of ends run through the whole block; each document ends a group.
    of_a, of_b = overlaps(np.cumsum(tools.a_sizes[a_ids]), np.cumsum(tools.b_sizes[b_ids]))
    a_group, b_group = stitch(of_a, of_b)
    a_size, b_size = np.bincount(a_group), np.bincount(b_group)
    doc_of_a = np.repeat(np.arange(len(docs)), n_a)
    a_stop, b_stop = np.cumsum(a_size), np.cumsum(b_size)
    doc_of_group = doc_of_a[a_stop - 1]
    row["n_groups"] = np.bincount(doc_of_group, minlength=len(docs))

    group, pair, times = links(a_ids, b_ids, a_group, b_group)
    row["pairs"], place = np.unique(pair, return_inverse=True)
    size = len(row["pairs"])
    keys, times = _summed(doc_of_group[group] * size + place, times)
    row["held"] = np.bincount(keys % size, minlength=size)
    row["n_pairs"] = np.bincount(keys // size, minlength=len(docs))
    linked = np.concatenate([[0], np.cumsum(times)])
    ends = np.cumsum(row["n_pairs"])
    row["n_links"] = linked[ends] - linked[ends - row["n_pairs"]]
    row["links"] = (keys % size).astype("<u4").tobytes()
    row["times"] = times.astype("<i8").tobytes()

    # The text form: A ids of a group, "|", its B ids, and ";" before the next group.
    marks = np.empty(len(a_ids) + len(b_ids), np.int64)
    last_a, last_b = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    last_a[a_stop - 1], last_b[b_stop - 1] = 1, 2
    last_b[np.cumsum(n_b)[n_b > 0] - 1] = 3
    marks[np.arange(len(a_ids)) + (b_stop - b_size)[a_group]] = a_ids + tools.span * last_a
    marks[np.arange(len(b_ids)) + a_stop[b_group]] = b_ids + tools.span * last_b
    stop = 0
    for i, length in enumerate(n_a + n_b):
        start, stop = stop, stop + length
        if length:
            text = "".join(tools.marks[marks[start:stop]])
            row["groups_sha256"][i] = hashlib.sha256(text.encode()).hexdigest()
            row["groups"][i] = text if keep_groups else None
    return row


def _arrow(ddl: str) -> pa.Schema:
    types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    types |= {f"array<{name}>": pa.list_(kind) for name, kind in types.items()}
    return pa.schema([(name, types[kind]) for name, kind in map(str.split, ddl.split(", "))])


def align_tokens(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_groups: bool = True,
    ranks: str | None = None,
    pieces: str | None = None,
) -> DataFrame:
    """One row per row of ``docs``: how its tokens by two tokenizers correspond.

    Tokenizer A is a byte-level BPE (rank file ``ranks``) that encodes a space and the text; B is a
    sentencepiece model (``pieces``) that adds the space itself. Both default to files in
    ``TOKENIZER_DIR``. Columns: ``n_a`` and ``n_b`` tokens, ``n_groups``; ``n_links`` pairs of an
    A and a B token in one group; ``count_sum``, the sum over links of the number of rows in which
    these two ids are linked anywhere; ``n_best``, the links whose number is the highest of their
    A id, ties included; ``groups``, such as ``17,4|9;5|3,3`` (A ids, ``|``, B ids; null unless
    ``keep_groups``) and its digest.

    Null and empty texts, and texts that B does not give back byte for byte, have no tokens: their
    numbers are 0 and their digest is empty. Rows with null or repeated ids are kept, each by itself.
    """
    spark = docs.sparkSession
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(pieces or os.path.join(folder, PIECE_FILE), "rb") as model:
        shared = spark.sparkContext.broadcast((load_ranks(ranks), model.read()))
    block_schema, row_schema = _arrow(BLOCKS), _arrow(ALIGNED)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = Tokenizers(*shared.value)
        none = np.zeros(0, np.int64)
        number = TaskContext.get().partitionId() << 33
        waiting, tokens = [], 0

        def block() -> pa.RecordBatch:
            row = align_block(tools, waiting, keep_groups) | {"block": number}
            return pa.RecordBatch.from_arrays(
                [pa.array([row[f.name]], f.type) for f in block_schema], schema=block_schema
            )

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = tools.encode(text.as_py() or "") or (none, none)
                waiting.append((doc.as_py(), *ids))
                tokens += len(ids[0]) + len(ids[1])
                if tokens >= TOKENS_A_BLOCK:
                    yield block()
                    number, waiting, tokens = number + 1, [], 0
        if waiting:
            yield block()

    chosen = docs.select(F.col(id_column).cast("bigint"), F.col(text_column).cast("string"))
    blocks = staged(chosen.toDF("doc_id", "text").mapInArrow(align, BLOCKS), "token-blocks")

    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "held"))).select(
        "block", "pos", F.col("col.pairs").alias("pair"), F.col("col.held").alias("held")
    )
    # An A id has at most as many partners as B has ids.
    partners = Window.partitionBy(F.shiftright("pair", 32))
    counts = pairs.groupBy("pair").agg(F.sum("held").alias("n"))
    counts = counts.withColumn("best", F.col("n") == F.max("n").over(partners))
    found = pairs.join(counts, "pair").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("pos", "n", "best"))).alias("found")
    )

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {f.name: batch.column(f.name)[i] for f in batch.schema}
                found = row["n"].values, row["best"].values
                n, best = (np.zeros(0), np.zeros(0)) if found[0] is None else (
                    part.to_numpy(zero_copy_only=False).astype(np.int64) for part in found
                )
                place = np.frombuffer(row["links"].as_buffer(), "<u4")
                times = np.frombuffer(row["times"].as_buffer(), "<i8")
                ends = np.cumsum(row["n_pairs"].values.to_numpy())
                starts = ends - row["n_pairs"].values.to_numpy()
                sums = {}
                for name, weights in (("n_best", best), ("count_sum", n)):
                    total = np.concatenate([[0], np.cumsum(times * weights[place])])
                    sums[name] = pa.array((total[ends] - total[starts]).astype(np.int64))
                columns = [
                    sums[f.name] if f.name in sums else row[f.name].values for f in row_schema
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=row_schema)

    rated = blocks.drop("pairs", "held").join(found, "block", "left")
    rated = rated.select("*", F.col("found.n").alias("n"), F.col("found.best").alias("best"))
    return rated.drop("found").mapInArrow(rate, ALIGNED)

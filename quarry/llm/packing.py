"""Packing documents into training sequences of near-equal length.

Each document's tokens are cut into full windows; what is left of it is a tail shorter than a
window, cut once more into quarters of a window, because several small pieces balance far better
than two large ones. Tails are gathered in groups and dealt to windows by multiway differencing: a partial
partition holds one sum per window, and again and again the two partitions with the largest
imbalance are merged, the fullest window of one with the emptiest of the other. When a window
comes out above the capacity, the group is dealt again to one window more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.vocabulary import share_ranks, tokenizer

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)
WINDOWS_A_GROUP = 64
SLICE = 256


def balance(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items to ``windows`` so that their sums are near-equal; returns the items of each."""
    heap = []
    for i, size in enumerate(sizes):
        heap.append((-size, i, [(0, [])] * (windows - 1) + [(size, [i])]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, one = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        merged = [
            (a + b, x + y if x and y else x or y)
            for (a, x), (b, y) in zip(one, reversed(other), strict=True)
        ]
        merged.sort(key=lambda window: window[0])
        heapq.heappush(heap, (merged[0][0] - merged[-1][0], order, merged))
    return [items for _, items in heap[0][2] if items] if heap else []


def fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest near-equal windows, tried upwards, of which none exceeds ``capacity``."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        dealt = balance(sizes, windows)
        if all(sum(sizes[i] for i in items) <= capacity for items in dealt):
            return dealt
        windows += 1


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 1024,
    end_of_document: int = 0,
    vocabulary: str | None = None,
) -> DataFrame:
    """One row per piece of a document, with its ids and its place in a sequence.

    Every document (null text counts as empty) is its tokens followed by ``end_of_document``.
    ``ids`` are packed little-endian unsigned 32-bit integers, ``start`` counts the document's
    ids before the piece. Rows with a null or repeated id are packed like all others. Sequences
    are made within a task, so no text is shuffled; ``sequence_id`` is unique but has gaps.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    quarter = -(-capacity // 4)
    shared = share_ranks(docs.sparkSession, vocabulary)
    schema = pa.schema(
        [(name, pa.binary() if name == "ids" else pa.int64()) for name in _names(PIECES)]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(shared.value)
        sequence = TaskContext.get().partitionId() << 33
        tails: list[tuple] = []
        waiting = 0

        def deal() -> list[tuple]:
            nonlocal sequence, waiting
            rows = []
            for items in fit([tail[2] for tail in tails], capacity):
                offset = 0
                for i in items:
                    rows.append((*tails[i], sequence, offset))
                    offset += tails[i][2]
                sequence += 1
            tails.clear()
            waiting = 0
            return rows

        for batch in batches:
            for first in range(0, batch.num_rows, SLICE):
                part, rows = batch.slice(first, SLICE), []
                for doc, text in zip(part.column(0), part.column(1), strict=True):
                    tokens = encoder.encode_to_numpy(text.as_py() or "")
                    ids = np.append(tokens, np.uint32(end_of_document)).astype("<u4")
                    doc, n = doc.as_py(), len(ids)
                    for start in range(0, n, capacity):
                        piece = ids[start : start + capacity]
                        if len(piece) == capacity:
                            rows.append((doc, start, capacity, piece.tobytes(), n, sequence, 0))
                            sequence += 1
                            continue
                        for cut in range(0, len(piece), quarter):
                            tail = piece[cut : cut + quarter]
                            tails.append((doc, start + cut, len(tail), tail.tobytes(), n))
                        waiting += len(piece)
                    if waiting > (WINDOWS_A_GROUP - 1) * capacity:
                        rows += deal()
                yield _batch(rows, schema)
        yield _batch(deal(), schema)

    chosen = docs.select(F.col(id_column).cast("bigint"), F.col(text_column).cast("string"))
    return chosen.toDF("doc_id", "text").mapInArrow(pack, PIECES)


def _names(ddl: str) -> list[str]:
    return [field.split()[0] for field in ddl.split(",")]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    arrays = [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)

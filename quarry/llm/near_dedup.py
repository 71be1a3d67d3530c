"""Near-duplicates by an inverted join over MinHash coordinates.

A text is the set of its word shingles; its signature holds, for each of ``COORDINATES`` hash
functions, the smallest hash of the set. Two sets agree in a coordinate with the probability of
their similarity. Texts are posted under their coordinate-value pairs. A pair of texts with at
least ``MATCHES`` equal coordinates must share one of each text's ``COORDINATES - MATCHES + 1``
rarest pairs, so only those are posted and the long lists of common ones are skipped; collisions
are then counted on the signatures themselves. At a similarity of 0.8 a pair is missed with
probability 0.00004.

Texts connected by such matches form a group, and only there are full sets compared. Within a
group, a pair that is connected already is not compared, which keeps large groups of copies cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.bloom import split_rows
from quarry.llm.groups import (
    Forest,
    components,
    release_memory,
    sorted_groups,
    whole_groups,
)
from quarry.llm.tables import keyed, staged

COORDINATES = 16
MATCHES = 6
LONG_LIST = 4096
KEPT_WORDS = 100_000
BLOCK_TEXTS = 2048
BLOCK_SHINGLES = 2_000_000
COMMON_PAIRS = 50_000

_random = np.random.default_rng(20)
MIX = _random.integers(1, 1 << 63, 32, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Shingler(dict):
    """Sets of word shingles as sorted 64-bit hashes; remembers the hashes of words."""

    def __init__(self, size: int) -> None:
        self.size = size

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def shingles(self, text: str | None) -> np.ndarray:
        """Distinct shingles of a text; its words are parted by ASCII white space.

        ASCII letters are compared in lower case. A text with fewer words than a shingle has is
        one shingle, and a text without words has none.
        """
        words = (text or "").encode().lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        values = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        n = min(self.size, len(values))
        total = np.full(len(values) - n + 1, n, np.uint64)
        for i in range(n):
            total += values[i : len(values) - n + 1 + i] * MIX[i % 16] ** np.uint64(1 + i // 16)
        total ^= total >> np.uint64(31)
        total *= MIX[31]
        total ^= total >> np.uint64(29)
        return np.unique(total)


def signature(shingles: np.ndarray) -> bytes:
    """The smallest 32-bit hash of a set under each coordinate's function."""
    lowest = [((shingles * MIX[i + 8]) >> np.uint64(32)).min() for i in range(COORDINATES)]
    return np.array(lowest, "<u4").tobytes()


def sketch(text: Column, words: int) -> Column:
    """A struct for each text: the size of its set, the set's digest and its signature."""
    kind = "struct<n_shingles:bigint,digest:binary,signature:binary>"

    def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = Shingler(words)
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for value in batch:
                found = shingler.shingles(value.as_py())
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                signatures.append(signature(found) if len(found) else None)
            yield pa.StructArray.from_arrays(
                [
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(signatures, pa.binary()),
                ],
                ["n_shingles", "digest", "signature"],
            )
        release_memory()

    return F.arrow_udf(sketches, kind)(text)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(-1, COORDINATES)


def _pairs(signatures: np.ndarray) -> np.ndarray:
    """Each signature's coordinate-value pairs as numbers."""
    return signatures.astype(np.int64) | (np.arange(COORDINATES, dtype=np.int64) << 32)


def postings(sets: DataFrame) -> DataFrame:
    """``pair, node, signature``: each set under its rarest coordinate-value pairs.

    Any fixed order of pairs would do. Here it is their number of sets, known exactly for the
    most common pairs and taken as equal for all others; the bound for being common grows with
    the number of sets, so that at most ``COMMON_PAIRS`` are sent to the tasks.
    """

    def all_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                pairs = _pairs(_matrix(pa.chunked_array([batch.column(0)]))).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(pairs)], ["pair"])

    common_from = max(4, sets.count() * COORDINATES // COMMON_PAIRS)
    counts = sets.select("signature").mapInArrow(all_pairs, "pair bigint").groupBy("pair").count()
    common = counts.where(F.col("count") > common_from).orderBy("pair").collect()
    shared = sets.sparkSession.sparkContext.broadcast(
        np.array([(r["pair"], r["count"]) for r in common], np.int64).reshape(-1, 2)
    )

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, sizes = shared.value[:, 0], shared.value[:, 1]
        kept = COORDINATES - MATCHES + 1
        for batch in batches:
            if not batch.num_rows:
                continue
            pairs = _pairs(_matrix(pa.chunked_array([batch.column("signature")])))
            frequency = np.zeros(pairs.shape, np.int64)
            if len(names):
                at = np.minimum(np.searchsorted(names, pairs), len(names) - 1)
                frequency = np.where(names[at] == pairs, sizes[at], 0)
            order = np.lexsort((pairs, frequency), axis=1)[:, :kept]
            rows = np.repeat(np.arange(len(pairs)), kept)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.take_along_axis(pairs, order, 1).ravel()),
                    batch.column("node").take(pa.array(rows)),
                    batch.column("signature").take(pa.array(rows)),
                ],
                ["pair", "node", "signature"],
            )

    return sets.select("node", "signature").mapInArrow(
        rarest, "pair bigint, node bigint, signature binary"
    )


def matches(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The number of equal coordinates of every signature of ``one`` and ``other``."""
    total = np.zeros((len(one), len(other)), np.uint8)
    for i in range(COORDINATES):
        total += one[:, i, None] == other[None, :, i]
    return total


def matching_links(posted: DataFrame) -> DataFrame:
    """``a, b``: enough links to connect all sets that match in ``MATCHES`` coordinates.

    In a list of more than ``LONG_LIST`` sets all are linked to the first without counting. That
    can only join groups that full comparison parts again.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "pair"):
            nodes = group.column("node").to_numpy()
            found = matches(*[_matrix(group.column("signature"))] * 2) >= MATCHES
            forest, ones, others = Forest(len(nodes)), [], []
            for i in range(len(nodes) - 1):
                near = i + 1 + np.flatnonzero(found[i, i + 1 :])
                for j in near[forest.label[near] != forest.label[i]]:
                    if forest.join(i, j):
                        ones.append(nodes[i])
                        others.append(nodes[j])
            if ones:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ones, pa.int64()), pa.array(others, pa.int64())], ["a", "b"]
                )

    lists = posted.groupBy("pair").agg(
        F.count("*").alias("size"), F.min("node").alias("first")
    )
    shared = staged(posted.join(lists.where("size > 1"), "pair"), "near-copies")
    short = shared.where(F.col("size") <= LONG_LIST).select("pair", "node", "signature")
    long = shared.where(F.col("size") > LONG_LIST).select("first", "node")
    return sorted_groups(short, "pair").mapInArrow(link, "a bigint, b bigint").union(long)


def similar_links(members: DataFrame, percent: int) -> DataFrame:
    """``a, b``: enough links to connect all sets of a group that are similar enough.

    ``members`` holds ``component, node, signature, shingles``. Large groups are dealt to blocks
    of bounded size and every two blocks meet in one task.
    """
    sizes = members.groupBy("component").agg(
        F.greatest(
            F.ceil(F.count("*") / BLOCK_TEXTS),
            F.ceil(F.sum(F.octet_length("shingles")) / (8 * BLOCK_SHINGLES)),
        ).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        members.join(sizes, "component")
        .withColumn("block", block)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "with"))
        .withColumn("high", F.greatest("block", "with"))
        .select("component", "low", "high", "block", "node", "signature", "shingles")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "component", "low", "high"):
            nodes, ones, others = group.column("node").to_numpy(), [], []
            for i, j in connect(
                _matrix(group.column("signature")),
                [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()],
                percent,
            ):
                ones.append(nodes[i])
                others.append(nodes[j])
            if ones:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ones, pa.int64()), pa.array(others, pa.int64())], ["a", "b"]
                )

    return sorted_groups(dealt, "component", "low", "high").mapInArrow(link, "a bigint, b bigint")


def connect(
    signatures: np.ndarray, sets: list[np.ndarray], percent: int
) -> Iterator[tuple[int, int]]:
    """Links between similar sets, the likeliest first, none between connected ones."""
    forest = Forest(len(sets))
    found = [
        (i + part[0], part[1], counts[part])
        for i in range(0, len(sets), 256)
        for counts in [np.triu(matches(signatures[i : i + 256], signatures), i + 1)]
        for part in [np.nonzero(counts >= MATCHES)]
    ]
    one, other, count = (np.concatenate(parts) for parts in zip(*found, strict=True))
    for level in range(COORDINATES, MATCHES - 1, -1):
        chosen = count == level
        a, b = one[chosen], other[chosen]
        apart = forest.label[a] != forest.label[b]
        for i, j in zip(a[apart].tolist(), b[apart].tolist(), strict=True):
            if forest.label[i] != forest.label[j] and similar(sets[i], sets[j], percent):
                forest.join(i, j)
                yield i, j


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether the common part of two sorted sets is at least ``percent`` of their union."""
    if len(one) > len(other):
        one, other = other, one
    if 100 * len(one) < percent * len(other):
        return False
    at = np.minimum(np.searchsorted(other, one), len(other) - 1)
    common = int(np.count_nonzero(other[at] == one))
    return 100 * common >= percent * (len(one) + len(other) - common)


def _components(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc, row, id, n_shingles, lowest`` from ``doc, row, id, text``.

    ``lowest`` is the first row of the component, null for texts without words.
    """
    sketches = staged(
        rows.select("doc", "row", "id", sketch(F.col("text"), words).alias("sketch")).select(
            "doc", "row", "id", "sketch.*"
        ),
        "near-copies",
    )
    sets = staged(
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(F.struct("doc", "row", "id")).alias("first"),
            F.min("signature").alias("signature"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "near-copies",
    )
    groups = components(matching_links(postings(sets)))
    wanted = staged(
        groups.join(sets, "node").select("component", "node", "signature", "first.*"),
        "near-copies",
    )
    candidates, _ = split_rows(rows.select("doc", "row", "text"), wanted, "doc", "row")
    members = staged(
        candidates.join(wanted, ["doc", "row"])
        .select("component", "node", "signature", full_set("text", words).alias("shingles")),
        "near-copies",
    )
    linked = components(similar_links(members, percent))
    labelled = sets.join(linked, "node", "left").select(
        "digest", "first", F.coalesce("component", "node").alias("component")
    )
    lowest = labelled.groupBy("component").agg(F.min("first").alias("lowest"))
    labels = labelled.join(lowest, "component").select("digest", "lowest")
    return sketches.join(labels, "digest", "left").select(
        "doc", "row", "id", "n_shingles", "lowest"
    )


def _keyed_texts(docs: DataFrame, id_column: str, text_column: str, percent: int) -> DataFrame:
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100; signatures are made for that range")
    docs, doc, row = keyed(docs, id_column)
    return docs.select(
        doc.alias("doc"),
        row.alias("row"),
        F.col(id_column).alias("id"),
        F.col(text_column).cast("string").alias("text"),
        F.struct(*docs.columns).alias("data"),
    )


def _is_kept() -> Column:
    first = (F.col("doc") == F.col("lowest.doc")) & (F.col("row") == F.col("lowest.row"))
    return F.coalesce(first, F.lit(True))


def near_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """``id, n_shingles, component_id, kept`` for every row of ``docs``.

    Texts whose shingle sets are similar by at least ``percent`` are linked; ``component_id`` is
    the smallest id reachable over links. Texts without words (null, empty) are linked with
    nothing. ``kept`` is true for one row of each component, one with the smallest id. A null id
    counts as larger than any other.
    """
    found = _components(_keyed_texts(docs, id_column, text_column, percent), words, percent)
    alone = F.col("lowest").isNull()
    return found.select(
        "id",
        "n_shingles",
        F.when(alone, F.col("id")).otherwise(F.col("lowest.id")).alias("component_id"),
        _is_kept().alias("kept"),
    )


def drop_near_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """The rows of ``docs`` that :func:`near_copies` keeps, with all their columns."""
    rows = _keyed_texts(docs, id_column, text_column, percent)
    found = _components(rows, words, percent)
    dropped = staged(found.where(~_is_kept()).select("doc", "row"), "near-copies")
    maybe, kept = split_rows(rows, dropped, "doc", "row")
    return kept.union(maybe.join(dropped, ["doc", "row"], "left_anti")).select("data.*")


def full_set(text: str, words: int) -> Column:
    """A text's full set as packed 64-bit hashes."""

    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = Shingler(words)
        for batch in batches:
            found = [shingler.shingles(value.as_py()).tobytes() for value in batch]
            yield pa.array(found, pa.binary())

    return F.arrow_udf(sets, "binary")(text)

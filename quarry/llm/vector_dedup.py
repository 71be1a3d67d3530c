"""Near-duplicate vectors by comparing chunks of neighbouring vectors.

Vectors are ordered by where they lie on the main axes of a sample and packed into chunks, each
with the range that it covers on these axes. Two unit vectors with a cosine of at least ``c`` are
at most ``sqrt(2 - 2c)`` apart, so chunks whose ranges are further apart hold no linked pair and
never meet. All others meet in a join that reads the packed chunks where they are stored: no
vector is copied for it, however many chunks it has to be compared with.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.groups import Forest, components
from quarry.llm.tables import staged

AXES = 8
CHUNK = 4096
CHUNK_VALUES = 1 << 18
TILE = 512
PAIRS = 32_768


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one; equal input gives equal output."""
    vectors = scaled(vectors)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Each vector times a power of two, so that squares neither vanish nor overflow.

    This changes no digit of a component that stays within the range of normal numbers. Vectors
    of ordinary lengths are returned as they are.
    """
    squares = np.einsum("ij,ij->i", vectors, vectors)
    if not len(squares) or (squares.min() > 1e-200 and squares.max() < 1e200):
        return vectors
    _, exponents = np.frexp(np.abs(vectors).max(axis=1))
    return np.ldexp(vectors, -exponents[:, None])


def main_axes(sample: np.ndarray) -> np.ndarray:
    """The axes along which the directions of ``sample`` differ most, one per column."""
    units = unit_vectors(sample)
    _, _, axes = np.linalg.svd(units.T @ units)
    return axes[:AXES].T


def close_pairs(
    one: np.ndarray, other: np.ndarray, same: bool, cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of unit vectors with a cosine of at least ``cosine``, in bounded portions.

    Cosines are taken in single precision first; those too close to the limit to tell are taken
    again in double precision. With ``same``, both sides are the same rows and each pair is taken
    once.
    """
    a, b = one.astype(np.float32), other.astype(np.float32)
    error = (one.shape[1] + 4) * 2.0**-23
    for i in range(0, len(one), TILE):
        j = i if same else 0
        cosines = a[i : i + TILE] @ b[j:].T
        near = cosines >= cosine - error
        if same:
            near = np.triu(near, 1)
        if not near.any():
            continue
        x, y = np.nonzero(near)
        unsure = np.flatnonzero(cosines[x, y] <= cosine + error)
        x, y = x + i, y + j
        linked = np.ones(len(x), bool)
        for first in range(0, len(unsure), PAIRS):
            some = unsure[first : first + PAIRS]
            linked[some] = np.einsum("ij,ij->i", one[x[some]], other[y[some]]) >= cosine
        if linked.any():
            yield x[linked], y[linked]


def packed(vectors: DataFrame, axes: np.ndarray, reach: float) -> DataFrame:
    """``chunk, low, high, nodes, copies, vectors`` from ``node, copies, embedding``.

    Every vector is in one chunk. ``low`` and ``high`` are the chunk's range on ``axes``.
    """
    rows = max(1, min(CHUNK, CHUNK_VALUES // len(axes)))
    number = vectors.schema["embedding"].dataType.elementType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lead = unit_vectors(_vectors(batch.column("embedding"))) @ axes
                cells = pa.array(list(np.floor(lead / reach).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([cells, *batch.columns], ["cells", *batch.schema.names])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _portions(batches, rows):
            values = table.column("embedding").combine_chunks()
            lead = unit_vectors(_vectors(values)) @ axes
            columns = [table.column(name).to_numpy() for name in ("node", "copies")]
            columns.append(values.flatten().to_numpy())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lead.min(0)]), pa.array([lead.max(0)])]
                + [pa.array([column.tobytes()]) for column in columns],
                ["low", "high", "nodes", "copies", "vectors"],
            )

    kind = f"node bigint, copies bigint, embedding array<{number}>"
    placed = vectors.select("node", "copies", "embedding").mapInArrow(place, f"cells array<int>, {kind}")
    chunks = placed.orderBy("cells", "node").mapInArrow(
        pack, "low array<double>, high array<double>, nodes binary, copies binary, vectors binary"
    )
    return chunks.withColumn("chunk", F.monotonically_increasing_id())


def vector_links(vectors: DataFrame, axes: np.ndarray, cosine: float) -> DataFrame:
    """``a, b, links`` from ``node, copies, embedding``.

    The sum of ``links`` over ``a`` is a node's number of linked vectors of other nodes. The pairs
    ``a, b`` are enough to connect all linked nodes.
    """
    reach = float(np.sqrt(max(2 - 2 * cosine, 0) + 1e-6))
    number = vectors.schema["embedding"].dataType.elementType.simpleString()
    kind = np.float32 if number == "float" else np.float64
    chunks = staged(packed(vectors, axes, reach), "vector-chunks")
    left, right = (
        chunks.select(*[F.col(name).alias(f"{side}_{name}") for name in chunks.columns])
        for side in ("one", "other")
    )
    gaps = F.transform(
        F.arrays_zip("one_low", "one_high", "other_low", "other_high"),
        lambda r: F.greatest(r["one_low"] - r["other_high"], r["other_low"] - r["one_high"], F.lit(0.0)),
    )
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    # Each side is read from its files for every part of the other; nothing is shuffled.
    met = left.join(
        right.hint("shuffle_replicate_nl"),
        (F.col("one_chunk") <= F.col("other_chunk")) & (apart <= reach * reach),
    ).drop("one_low", "one_high", "other_low", "other_high")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}

                def side(name: str, row: dict = row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                    nodes, copies = (
                        np.frombuffer(row[f"{name}_{c}"].as_buffer(), np.int64)
                        for c in ("nodes", "copies")
                    )
                    values = np.frombuffer(row[f"{name}_vectors"].as_buffer(), kind)
                    values = values.reshape(len(nodes), -1).astype(np.float64)
                    return nodes, copies, unit_vectors(values)

                same = row["one_chunk"] == row["other_chunk"]
                one = side("one")
                found = _linked(one, one if same else side("other"), same, cosine)
                if found is not None:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["a", "b", "links"])

    found = met.mapInArrow(link, "a bigint, b bigint, links bigint")
    return found.groupBy("a", "b").agg(F.sum("links").alias("links"))


def _linked(
    one: tuple[np.ndarray, ...], other: tuple[np.ndarray, ...], same: bool, cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Linked nodes of two chunks, the smallest node each is connected with, and their links."""
    nodes, copies = (one[k] if same else np.concatenate([one[k], other[k]]) for k in (0, 1))
    links, forest = np.zeros(len(nodes), np.int64), None
    for x, y in close_pairs(one[2], other[2], same, cosine):
        forest = forest or Forest(len(nodes))
        if not same:
            y = y + len(one[0])
        np.add.at(links, x, copies[y])
        np.add.at(links, y, copies[x])
        starts = np.flatnonzero(np.diff(x, prepend=-1))
        for i, near in zip(x[starts].tolist(), np.split(y, starts[1:]), strict=True):
            for j in near[forest.label[near] != forest.label[i]].tolist():
                forest.join(i, j)
    if forest is None:
        return None
    linked = np.flatnonzero(links)
    linked = linked[np.argsort(nodes[linked])]
    _, first, tree = np.unique(forest.label[linked], return_index=True, return_inverse=True)
    return nodes[linked], nodes[linked[first[tree]]], links[linked]


def _portions(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` in order, in tables of ``rows`` rows; the last may have fewer."""
    waiting: list[pa.RecordBatch] = []
    n = 0
    for batch in batches:
        while n + batch.num_rows >= rows:
            yield pa.Table.from_batches([*waiting, batch.slice(0, rows - n)])
            batch = batch.slice(rows - n)
            waiting, n = [], 0
        if batch.num_rows:
            waiting.append(batch)
            n += batch.num_rows
    if waiting:
        yield pa.Table.from_batches(waiting)


def _vectors(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return values.astype(np.float64, copy=False)


def _usable(embedding: Column) -> Column:
    """Neither null nor zero, and all components are finite numbers."""
    finite = F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def near_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cosine: float = 0.9,
    sample_size: int = 2000,
) -> DataFrame:
    """``id, n_links, component_id, kept`` for every row of ``vectors``.

    Vectors with a cosine of at least ``cosine`` are linked. ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest id reachable over links. Vectors that are
    null or zero, or hold null or non-finite components, are linked with nothing, and others only
    with those of their own length. Null ids are never the smallest. Each length has axes fitted
    on at most ``sample_size`` vectors; they decide about speed only.

    Equal vectors are compared once. They are recognised by 128 bits of their hashes.
    """
    embedding = F.col(vector_column)
    if vectors.schema[vector_column].dataType.simpleString() != "array<float>":
        embedding = embedding.cast("array<double>")
    rows = vectors.select(F.col(id_column).alias("id"), embedding.alias("embedding"))
    digest = F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    rows = rows.withColumn("digest", F.when(_usable(F.col("embedding")), digest))
    nodes = staged(
        rows.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min("id").alias("first_id"),
            F.any_value("embedding").alias("embedding"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "vector-nodes",
    )
    length = F.size("embedding")
    links = []
    for row in nodes.select(length.alias("length")).distinct().orderBy("length").collect():
        alike = nodes.where(length == row["length"])
        sample = alike.orderBy(F.xxhash64("embedding")).limit(sample_size).select("embedding")
        axes = main_axes(np.array([row[0] for row in sample.collect()]))
        links.append(staged(vector_links(alike, axes, cosine), "vector-links"))
    if not links:
        return _result(rows.select("id"), F.lit(0), F.col("id"))
    found = reduce(DataFrame.union, links)
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    labels = components(found.select("a", "b"))
    labelled = nodes.drop("embedding").join(labels, "node", "left").join(counts, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    lowest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = labelled.join(lowest, "component").select(
        "digest",
        "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.lit(True).alias("is_node"),
    )
    joined = rows.drop("embedding").join(known, "digest", "left")
    component = F.when(F.col("is_node"), F.col("component_id")).otherwise(F.col("id"))
    return _result(joined, F.coalesce("links", F.lit(0)), component)


def _result(rows: DataFrame, links: Column, component: Column) -> DataFrame:
    return rows.select(
        "id",
        links.cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )

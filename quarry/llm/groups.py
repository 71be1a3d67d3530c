"""Groups of rows: streaming them through numpy, and connected components."""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import staged


def release_memory() -> None:
    """Give memory back at the end of a task; its Python process waits for others."""
    gc.collect()
    pa.default_memory_pool().release_unused()


def sorted_groups(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of each key together in one partition, and next to each other."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The groups of sorted rows, one table each, whatever batches they arrive in."""
    waiting: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [table.column(key).to_numpy() for key in keys]
        changed = np.zeros(table.num_rows - 1, bool)
        for column in columns:
            changed |= column[1:] != column[:-1]
        starts = [0, *(np.flatnonzero(changed) + 1).tolist()]
        for start, end in zip(starts, [*starts[1:], table.num_rows], strict=True):
            key = tuple(column[start] for column in columns)
            if waiting and key != last:
                yield pa.concat_tables(waiting)
                waiting = []
            waiting.append(table.slice(start, end - start))
            last = key
    if waiting:
        yield pa.concat_tables(waiting)


class Forest:
    """Components of the items ``0 .. n - 1`` while links are added."""

    def __init__(self, n: int) -> None:
        self.label = np.arange(n)
        self.members = {i: [i] for i in range(n)}

    def join(self, a: int, b: int) -> bool:
        """Link two items; false if they were connected before."""
        a, b = int(self.label[a]), int(self.label[b])
        if a == b:
            return False
        if len(self.members[a]) < len(self.members[b]):
            a, b = b, a
        moved = self.members.pop(b)
        self.label[moved] = a
        self.members[a] += moved
        return True


def components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``): its component's smallest node.

    Each round points every node's larger neighbours, then its smaller ones, at the smallest
    neighbour; the links shrink to stars. Rounds grow with the logarithm of the longest path.
    """
    links = staged(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "components",
    )
    for _ in range(max_rounds):
        linked_twice = links.groupBy("a").count().where("count > 1").select("a")
        chained = links.join(links.select(F.col("a").alias("b")), "b", "left_semi").select("a")
        if linked_twice.union(chained).isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        lowest = lowest.select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), "low")
        large = large.distinct().toDF("a", "b")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        links = staged(
            small.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest)
            .where("a <> b")
            .distinct(),
            "components",
        )
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")

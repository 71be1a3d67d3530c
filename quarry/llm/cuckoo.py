"""Cuckoo filters as a table of small shards, looked up with DataFrame operations.

A cuckoo filter is a set that can say "surely not in" and, unlike a Bloom filter, lets members go
again. A member leaves a 16-bit mark in one of two buckets of four cells; a mark that finds both
full pushes another one out to that one's second bucket. Keys are dealt to shards of 4 KB, so that
a lookup is one join with a small table, and a change touches single shards.

A shard without ``cells`` could not place all its marks: it says "maybe" to every key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 512
SLOTS = 4
KEYS_PER_SHARD = 1200
TURNS = 500
FILTERS = "shard bigint, cells binary, held bigint"


def empty_filters(spark: SparkSession, keys: int) -> DataFrame:
    """Shards with room for so many keys."""
    shards = max(1, -(-keys // KEYS_PER_SHARD))
    cells = F.lit(bytes(BUCKETS * SLOTS * 2))
    return spark.range(shards).select(
        F.col("id").alias("shard"), cells.alias("cells"), F.lit(0).cast("bigint").alias("held")
    )


def _places(key: Column, shards: int) -> list[Column]:
    """``shard, mark, bucket``: where a key belongs. A mark is never 0, which is an empty cell."""
    mixed = F.xxhash64(key)
    return [
        F.pmod(mixed, F.lit(shards)).alias("shard"),
        (F.pmod(F.xxhash64(mixed), F.lit(65_535)) + 1).cast("int").alias("mark"),
        F.shiftrightunsigned(F.xxhash64(mixed, F.lit(1)), 55).cast("int").alias("bucket"),
    ]


def may_hold(keys: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """The rows of ``keys`` whose ``key`` the filters may hold; none that they hold is lost."""
    shard, mark, bucket = _places(F.col("key"), shards)
    found = keys.select("*", shard, mark, bucket).join(
        F.broadcast(filters.select("shard", "cells")), "shard"
    )
    bits = F.unhex(F.lpad(F.hex("mark"), 4, "0"))
    second = F.col("bucket").bitwiseXOR(F.col("mark") % (BUCKETS - 1) + 1)
    hits = [
        F.substring("cells", place * SLOTS * 2 + 2 * slot + 1, F.lit(2)) == bits
        for place in (F.col("bucket"), second)
        for slot in range(SLOTS)
    ]
    hit = hits[0]
    for other in hits[1:]:
        hit = hit | other
    return found.where(F.col("cells").isNull() | hit).select(*keys.columns)


def change_filters(filters: DataFrame, shards: int, changes: DataFrame) -> DataFrame:
    """The filters after ``changes``: distinct keys and whether they come (``added``) or go."""
    placed = changes.select(*_places(F.col("key"), shards), "added")
    return (
        filters.groupBy("shard")
        .cogroup(placed.groupBy("shard"))
        .applyInPandas(_change_shard, FILTERS)
    )


def _change_shard(shard: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    held, stored = int(shard["held"][0]), shard["cells"][0]
    added = changes["added"].to_numpy(dtype=bool)
    marks, buckets = changes["mark"].to_numpy(), changes["bucket"].to_numpy()
    if stored is not None and len(changes):
        cells = np.frombuffer(stored, ">u2").astype(np.int32).reshape(BUCKETS, SLOTS)
        remove_marks(cells, marks[~added], buckets[~added])
        placed = add_marks(cells, marks[added], buckets[added])
        stored = cells.astype(">u2").tobytes() if placed else None
    held += int(added.sum()) - int((~added).sum())
    return pd.DataFrame({"shard": shard["shard"], "cells": [stored], "held": [held]})


def second_bucket(marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """A mark's other bucket; of that one, the other is the first again."""
    return buckets ^ (marks % (BUCKETS - 1) + 1)


def add_marks(cells: np.ndarray, marks: np.ndarray, buckets: np.ndarray) -> bool:
    """Place all marks at once, turn by turn; False if some never find a cell."""
    chance = np.random.default_rng(len(marks))
    for turn in range(TURNS):
        if not len(marks):
            return True
        order = np.argsort(buckets, kind="stable")
        marks, buckets = marks[order], buckets[order]
        # The n-th mark that waits for a bucket takes its n-th free cell.
        first = np.searchsorted(buckets, buckets)
        rank = np.arange(len(marks)) - first
        free = np.cumsum(cells[buckets] == 0, axis=1)
        fits = rank < free[:, -1]
        slot = np.argmax(free > rank[:, None], axis=1)
        cells[buckets[fits], slot[fits]] = marks[fits]
        marks, buckets, leads = marks[~fits], buckets[~fits], (rank - free[:, -1])[~fits] == 0
        if turn:
            # Both buckets were full: the first in line takes a cell, whose mark moves on.
            slot = chance.integers(0, SLOTS, leads.sum())
            pushed = cells[buckets[leads], slot]
            cells[buckets[leads], slot] = marks[leads]
            marks[leads] = pushed
        buckets = second_bucket(marks, buckets)
    return not len(marks)


def remove_marks(cells: np.ndarray, marks: np.ndarray, buckets: np.ndarray) -> None:
    """Clear one cell for each mark. Only marks that were added may be removed."""
    while len(marks):
        here = (cells[buckets] == marks[:, None]).any(axis=1)
        at = np.where(here, buckets, second_bucket(marks, buckets))
        equal = cells[at] == marks[:, None]
        if not equal.any(axis=1).all():
            raise ValueError("a key to remove is not in the filter")
        # Equal marks in one bucket are cleared in turns, one cell each.
        _, firsts = np.unique(at * 65_536 + marks, return_index=True)
        cells[at[firsts], np.argmax(equal[firsts], axis=1)] = 0
        rest = np.ones(len(marks), bool)
        rest[firsts] = False
        marks, buckets = marks[rest], buckets[rest]

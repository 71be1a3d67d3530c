"""Bloom filters as small tables, made and looked up with DataFrame operations.

A filter is dealt to blocks of 4 KB, and all cells of a key lie in one block, so that a lookup
is one broadcast join. There are at most ``MAX_BLOCKS`` blocks, whatever the number of keys;
beyond that more keys are found by mistake, which costs time and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import staged

CELLS_PER_BLOCK = 32_768
CELLS_PER_KEY = 64
MAX_BLOCKS = 16_384
PROBES = 3


def block_count(keys: int) -> int:
    """The number of blocks for so many keys."""
    return max(1, min(MAX_BLOCKS, keys * CELLS_PER_KEY // CELLS_PER_BLOCK))


def block_of(key: Column, blocks: int) -> Column:
    return F.pmod(key, F.lit(blocks)).cast("int")


def cells_of(key: Column) -> list[Column]:
    """The cells of a key within its block."""
    other = F.xxhash64(key)
    return [
        F.shiftrightunsigned(other, 20 * i).bitwiseAND(CELLS_PER_BLOCK - 1).cast("int")
        for i in range(PROBES)
    ]


def filter_table(keys: DataFrame, blocks: int, times: int = 1) -> DataFrame:
    """``block, bits``: the cells that at least ``times`` rows of ``key`` have set."""
    cells = keys.select(
        block_of(F.col("key"), blocks).alias("block"),
        F.explode(F.array_distinct(F.array(*cells_of(F.col("key"))))).alias("cell"),
    )
    if times > 1:
        cells = cells.groupBy("block", "cell").count().where(F.col("count") >= times)
    return cells.groupBy("block").agg(
        F.bitmap_construct_agg(F.col("cell").cast("bigint")).alias("bits")
    )


def may_hold(bits: Column, key: Column) -> Column:
    """False only if ``key`` was surely not set; null bits hold nothing."""

    def is_set(cell: Column) -> Column:
        byte = F.conv(F.hex(F.substring(bits, F.shiftright(cell, 3) + 1, F.lit(1))), 16, 10)
        return F.getbit(byte.cast("int"), cell.bitwiseAND(7)) == 1

    return F.coalesce(F.forall(F.array(*cells_of(key)), is_set), F.lit(False))


def split_rows(rows: DataFrame, keys: DataFrame, *on: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have a match in ``keys``, and those that surely have none.

    Only the former need to be shuffled by a join on the columns ``on``.
    """
    blocks = block_count(keys.count())
    table = staged(filter_table(keys.select(F.xxhash64(*on).alias("key")), blocks), "filter")
    key = F.xxhash64(*on)
    looked_up = rows.withColumn("block", block_of(key, blocks)).join(
        F.broadcast(table), "block", "left"
    )
    found = may_hold(F.col("bits"), key)
    return looked_up.where(found).select(*rows.columns), looked_up.where(~found).select(
        *rows.columns
    )

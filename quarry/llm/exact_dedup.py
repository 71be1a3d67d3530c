"""Exact deduplication in which only rows that may have a copy are shuffled.

The first pass sets, for every text, a few cells of a Bloom filter and keeps the cells that were
set at least twice. The second pass looks up every text: if one of its cells was set only once,
the text is unique and its row passes straight through. The rest, the copies and a small share of
false alarms, are grouped by digest; rows of very large groups stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.bloom import block_count, block_of, filter_table, may_hold
from quarry.llm.tables import staged
from quarry.operators.common_keys import join_key_rows


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space replaced by one space; null becomes empty.

    A single space needs no replacement, which spares most matches. The pattern begins with one
    class of characters, so that most positions are passed over after a single look.
    """
    runs = r"\s(?:\s+|(?<=[\t-\r]))"
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), runs, " ")


def mark_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """All rows and columns of ``docs`` with a struct ``copies``.

    Texts are equal when they are identical after :func:`normalised`. ``copies`` holds
    ``keep_id`` (the smallest id among equal texts), ``group_size``, ``kept`` (true for one row
    of each group) and ``text_sha256``. Null text equals empty text. A null id counts as larger
    than any other; when rows repeat both id and text, one of them is kept. A column of ``docs``
    that is named ``copies`` is replaced.
    """
    columns = [c for c in docs.columns if c != "copies"]
    digest = F.sha2(normalised(F.col(text_column)), 256)
    rows = docs.select(F.struct(*columns).alias("row"), digest.alias("digest"))
    rows = rows.withColumn("key", F.xxhash64("digest"))
    blocks = block_count(docs.count())
    seen = staged(filter_table(rows.select("key"), blocks, times=2), "filter")
    looked_up = rows.withColumn("block", block_of(F.col("key"), blocks)).join(
        F.broadcast(seen), "block", "left"
    )
    maybe = may_hold(F.col("bits"), F.col("key"))
    row_id = F.col("row").getField(id_column)
    single = looked_up.where(~maybe).select(
        "row.*",
        F.struct(
            row_id.alias("keep_id"),
            F.lit(1).cast("bigint").alias("group_size"),
            F.lit(True).alias("kept"),
            F.col("digest").alias("text_sha256"),
        ).alias("copies"),
    )
    suspects = staged(
        looked_up.where(maybe).select(
            "row", "digest", F.monotonically_increasing_id().alias("order")
        ),
        "exact-copies",
    )
    first = F.struct(row_id.isNull().alias("no_id"), row_id.alias("id"), F.col("order"))
    groups = suspects.groupBy("digest").agg(
        F.min(first).alias("first"), F.count("*").alias("group_size")
    )
    grouped = join_key_rows(suspects, staged(groups, "copy-groups"), "digest", "group_size").select(
        "row.*",
        F.struct(
            F.col("first.id").alias("keep_id"),
            "group_size",
            (F.col("order") == F.col("first.order")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        ).alias("copies"),
    )
    return single.unionByName(grouped)


def drop_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that :func:`mark_copies` keeps, with all their columns."""
    packed = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.struct("*").alias("data")
    )
    return mark_copies(packed, "id", "text").where("copies.kept").select("data.*")

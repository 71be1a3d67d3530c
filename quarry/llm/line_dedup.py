"""Dropping lines that other documents hold too, in a way that can be taken back.

An index keeps one reference for every document and line that it holds (exact tables of 128-bit
digests), and cuckoo filters of the lines that two or more documents refer to. Documents can be
added and removed later: only lines whose number of documents rises above one, or falls to one
again, change the filters. When lines are dropped, references that the filters surely do not hold
stay where they are; the others are shuffled and settled exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.bloom import split_rows
from quarry.llm.cuckoo import KEYS_PER_SHARD, change_filters, empty_filters, may_hold
from quarry.operators.common_keys import join_key_rows
from quarry.operators.lineage import staged

WHITE = b" \t\n\v\f\r"
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
LAST_ID = (1 << 63) - 1
# Filters of up to this many shards (64 MB) are broadcast; above it all references are settled.
MOST_SHARDS = 16_384


@dataclass(frozen=True)
class LineIndex:
    """``references`` (``doc, key``) and ``filters`` (``shard, cells, held``), both as tables.

    An index is written when it is made. To keep it, save both tables; an index made of the
    tables read back is the same index.
    """

    references: DataFrame
    filters: DataFrame


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The digest by which lines are compared; None for a line too short to be compared.

    White space at both ends does not count, and ASCII letters are compared without case.
    """
    line = line.strip(WHITE).translate(LOWER)
    if len(line) < min_chars or (len(line) < 4 * min_chars and len(line.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(line)


def _document(id_column: str) -> Column:
    return F.coalesce(F.col(id_column).cast("bigint"), F.lit(LAST_ID))


def _references(docs: DataFrame, id_column: str, text_column: str, min_chars: int) -> DataFrame:
    schema = pa.schema([("doc", pa.int64()), ("key", pa.binary())])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                lines = text.as_buffer().to_pybytes().split(b"\n")
                own = {line_key(line, min_chars) for line in lines} - {None}
                ids += [doc] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(found, pa.binary())], schema=schema
            )

    texts = docs.select(_document(id_column), F.col(text_column).cast("binary"))
    return texts.toDF("doc", "text").where("text IS NOT NULL").mapInArrow(
        keys, "doc bigint, key binary"
    )


def _is_repeated(when: str) -> Column:
    """Whether rows of the column ``when`` name more than one document."""
    doc = F.when(F.col(when), F.col("doc"))
    return F.coalesce(F.min(doc) != F.max(doc), F.lit(False))


def _updated(old: LineIndex | None, touched: DataFrame, references: DataFrame) -> LineIndex:
    """An index of ``references``; ``touched`` holds all references, before and after the change,
    to every line that the change concerns."""
    changes = staged(
        touched.groupBy("key")
        .agg(_is_repeated("before").alias("was"), _is_repeated("after").alias("added"))
        .where("was != added"),
        "line-changes",
    )
    added = changes.where("added").count()
    spark = references.sparkSession
    if old is None:
        filters = empty_filters(spark, added)
    else:
        filters = old.filters
        size = filters.agg(F.sum("held"), F.count("*"), F.count("cells")).first()
        if size[0] + added > size[1] * KEYS_PER_SHARD or size[2] < size[1]:
            # The shards have grown too full: make new ones from the exact references.
            every = references.select("*", F.lit(False).alias("before"), F.lit(True).alias("after"))
            return _updated(None, every, references)
    shards = filters.count()
    return LineIndex(references, staged(change_filters(filters, shards, changes), "line-filters"))


def add_documents(
    docs: DataFrame,
    index: LineIndex | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_chars: int = 10,
) -> LineIndex:
    """The index with the lines of ``docs`` added; without ``index``, a new one.

    Null texts hold no lines. Rows with the same id are one document; null ids are one document
    that comes after all others. Use the same ``min_chars`` for all additions to an index.
    """
    new = staged(_references(docs, id_column, text_column, min_chars), "line-references")
    after = new.select("*", F.lit(False).alias("before"), F.lit(True).alias("after"))
    if index is None:
        return _updated(None, after, new)
    known = index.references.join(new.select("key").distinct(), "key", "left_semi")
    known = known.select("doc", "key", F.lit(True).alias("before"), F.lit(True).alias("after"))
    return _updated(index, known.unionByName(after), index.references.unionByName(new))


def remove_documents(index: LineIndex, ids: DataFrame, id_column: str = "doc_id") -> LineIndex:
    """The index without the documents named in ``ids``, as if they had never been added."""
    gone = ids.select(_document(id_column).alias("doc")).distinct()
    removed = index.references.join(gone, "doc", "left_semi")
    marked = index.references.join(removed.select("key").distinct(), "key", "left_semi").join(
        gone.withColumn("gone", F.lit(True)), "doc", "left"
    )
    touched = marked.select(
        "doc", "key", F.lit(True).alias("before"), F.col("gone").isNull().alias("after")
    )
    kept = staged(index.references.join(gone, "doc", "left_anti"), "line-references")
    return _updated(index, touched, kept)


def lines_to_drop(index: LineIndex) -> DataFrame:
    """``doc, keys``: the lines that each document loses, because an earlier one holds them."""
    references, shards = index.references, index.filters.count()
    if shards <= MOST_SHARDS:
        references = may_hold(references, index.filters, shards)
    references = staged(references, "line-suspects")
    owners = staged(
        references.groupBy("key")
        .agg(F.min("doc").alias("owner"), F.max("doc").alias("last"), F.count("*").alias("n"))
        .where("owner != last"),
        "line-owners",
    )
    # A line on a third of all pages is settled where its references are; the rest are dealt by key.
    settled = join_key_rows(references, owners, "key", "n")
    dropped = settled.where("doc != owner")
    return dropped.groupBy("doc").agg(F.collect_set("key").alias("keys"))


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_chars: int = 10,
) -> DataFrame:
    """``docs`` with a column ``lines``: ``kept`` text, ``n_lines`` before, ``n_dropped``.

    Lines are what line feeds separate; an empty or null text is one empty line. A line of at
    least ``min_chars`` characters that several documents of the index hold stays in the one with
    the smallest id only, however often it stands there. ``index`` covers ``docs`` themselves if
    it is not given. A column named ``lines`` is replaced. Rows with a null id are treated as one
    document after all others.
    """
    if index is None:
        index = add_documents(docs, None, id_column, text_column, min_chars)
    drops = staged(lines_to_drop(index), "line-drops")
    rows = docs.drop("lines").select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "lines"]).alias("row"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
        _document(id_column).alias("doc"),
    )

    @F.pandas_udf("kept string, n_dropped bigint")
    def without(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        results = []
        for text, keys in zip(texts, drops, strict=True):
            lines, keys = text.encode().split(b"\n"), set(keys)
            kept = [line for line in lines if line_key(line, min_chars) not in keys]
            results.append((b"\n".join(kept).decode(), len(lines) - len(kept)))
        return pd.DataFrame(results, columns=["kept", "n_dropped"])

    changed, same = split_rows(rows, drops, "doc")
    changed = changed.join(drops, "doc", "left")
    no_keys = F.array().cast("array<binary>")
    found = without(F.col("text"), F.coalesce(F.col("keys"), no_keys)).alias("found")
    parts = [
        changed.select("row", "text", found).select("row", "text", "found.*"),
        same.select("row", "text", F.col("text").alias("kept"), F.lit(0).alias("n_dropped")),
    ]
    feeds = F.octet_length("text") - F.octet_length(F.replace(F.col("text"), F.lit("\n"), F.lit("")))
    lines = F.struct("kept", (feeds + 1).cast("bigint").alias("n_lines"), "n_dropped")
    return parts[0].unionByName(parts[1]).select("row.*", lines.alias("lines"))

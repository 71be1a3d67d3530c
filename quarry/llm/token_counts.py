"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections one by one gives other tokens than the document has, because merges and
leading spaces reach across section edges. Here each document is encoded once; the tokens' byte
spans are joined to the sections' spans, both in order, and every token is given to one section.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quarry.llm.vocabulary import share_ranks, tokenizer

SECTIONS_TYPE = "array<struct<section:int,start:bigint,end:bigint,n_tokens:bigint>>"
RULES = ("first_byte", "largest_share")


def owners(starts: np.ndarray, ends: np.ndarray, edges: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token, for tokens ``[start, end)`` and sections between ``edges``.

    A token inside one section belongs to it. One that crosses an edge belongs to the section
    with its first byte (``first_byte``), or to the section that holds most of its bytes, the
    earliest of equals (``largest_share``).
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    first = np.searchsorted(edges, starts, side="right") - 1
    if rule == "first_byte":
        return first
    last = np.searchsorted(edges, ends - 1, side="right") - 1
    for i in np.flatnonzero(first != last):
        cuts = np.clip(edges[first[i] : last[i] + 2], starts[i], ends[i])
        first[i] += int(np.argmax(np.diff(cuts)))
    return first


def section_tokens(
    spark: SparkSession,
    text: Column,
    separator: str = "\n",
    rule: str = "largest_share",
    vocabulary: str | None = None,
) -> Column:
    """An array with each section of ``text``, its character span and its number of tokens.

    A section ends after each ``separator``. The counts of a text add up to the tokens of the
    whole text. Null and empty text have one empty section without tokens.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    shared = share_ranks(spark, vocabulary)

    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = tokenizer(shared.value)
        widths = np.zeros(max(shared.value.values()) + 1, np.int64)
        for token, rank in shared.value.items():
            widths[rank] = len(token)
        for batch in texts:
            offsets, columns = [0], ([], [], [], [])
            for value in batch:
                whole = value.as_py() or ""
                parts = whole.split(separator)
                parts = [p + separator for p in parts[:-1]] + parts[-1:]
                if len(parts) > 1 and not parts[-1]:
                    parts.pop()
                edges = np.cumsum([0] + [len(p.encode()) for p in parts])
                chars = np.cumsum([0] + [len(p) for p in parts])
                ends = np.cumsum(widths[encoder.encode_to_numpy(whole)])
                starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
                tokens = np.bincount(owners(starts, ends, edges, rule), minlength=len(parts))
                for column, data in zip(
                    columns, (np.arange(len(parts)), chars[:-1], chars[1:], tokens), strict=True
                ):
                    column.append(data)
                offsets.append(offsets[-1] + len(parts))
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            arrays = [
                pa.array(np.concatenate(c) if c else [], kind)
                for c, kind in zip(columns, kinds, strict=True)
            ]
            rows = pa.StructArray.from_arrays(arrays, ["section", "start", "end", "n_tokens"])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)

    return F.arrow_udf(count, SECTIONS_TYPE)(text)

"""Several filtered counts from one scan, returned as rows.

A union of filtered ``count(*)`` queries scans its input once per branch. Here every condition
becomes a ``count_if`` inside one aggregate (one scan, one tiny shuffle of partial counts) and
the single result row is turned into one row per condition. The aggregate always yields a row,
so every label is present even on empty input, with a zero count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_counts(
    df: DataFrame, rows: Sequence[tuple], names: Sequence[str]
) -> DataFrame:
    """Count rows of ``df`` per condition.

    ``rows`` holds tuples ``(*labels, condition)``; ``names`` names the label columns followed by
    the count column. Output rows keep the order of ``rows``.
    """
    counts = [F.count_if(row[-1]).alias(f"c{i}") for i, row in enumerate(rows)]
    aggregated = df.agg(*counts)
    structs: list[Column] = []
    for i, row in enumerate(rows):
        labels = [F.lit(value).alias(name) for value, name in zip(row[:-1], names[:-1])]
        structs.append(F.struct(*labels, F.col(f"c{i}").alias(names[-1])))
    return aggregated.select(F.inline(F.array(*structs)))


def stack_values(df: DataFrame, rows: Sequence[tuple], names: Sequence[str]) -> DataFrame:
    """Like :func:`stack_counts` with ready aggregate expressions ``(*labels, aggregate)``."""
    aggregated = df.agg(*[row[-1].alias(f"v{i}") for i, row in enumerate(rows)])
    structs = []
    for i, row in enumerate(rows):
        labels = [F.lit(value).alias(name) for value, name in zip(row[:-1], names[:-1])]
        structs.append(F.struct(*labels, F.col(f"v{i}").alias(names[-1])))
    return aggregated.select(F.inline(F.array(*structs)))

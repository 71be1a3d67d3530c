"""Ranked reports: a sort followed by a limit.

Spark plans ``orderBy(...).limit(n)`` as ``TakeOrderedAndProject``: each task keeps its own best
``n`` rows and only those reach the final merge, so a top-n report never sorts or shuffles the
whole input. Every report lists tie-breakers after its ranking key so that the rows at the
limit are determined by the data rather than by task timing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc_last(name: str | Column) -> Column:
    """Descending, NULLs after every value."""
    column = F.col(name) if isinstance(name, str) else name
    return column.desc_nulls_last()


def asc_first(name: str | Column) -> Column:
    """Ascending, NULLs before every value."""
    column = F.col(name) if isinstance(name, str) else name
    return column.asc_nulls_first()


def top(df: DataFrame, n: int | None, *order: Column) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order``; ``n=None`` keeps every row, sorted."""
    ordered = df.orderBy(*order)
    return ordered if n is None else ordered.limit(n)

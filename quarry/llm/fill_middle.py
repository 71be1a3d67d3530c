"""Fill-in-the-middle examples: a text cut in three, its middle moved to the end.

A model that reads ``<P>prefix<S>suffix<M>middle`` learns to write what belongs between two pieces
of text. Cuts fall between units: characters, or whatever a pattern matches (words, lines, user-seen
characters). An indexable skip list over the units finds a cut. Each link of its lanes carries how
many units and how many characters it spans; descending from the sparsest lane while the units
passed do not exceed the cut's rank adds up the character position, without a walk over all units.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
STEP = 16


class UnitIndex:
    """A skip list over a text's units; every lane has a link for ``STEP`` links of the one below."""

    def __init__(self, chars: np.ndarray) -> None:
        """``chars``: how many characters each unit has."""
        self.n_units = len(chars)
        self.lanes = [(np.ones(len(chars), np.int64), chars)]
        while len(chars) > STEP:
            starts = np.arange(0, len(chars), STEP)
            units = np.add.reduceat(self.lanes[-1][0], starts)
            chars = np.add.reduceat(chars, starts)
            self.lanes.append((units, chars))

    def chars_before(self, rank: int) -> int:
        """The number of characters in the first ``rank`` units."""
        link = passed = position = 0
        for units, chars in reversed(self.lanes):
            while link < len(units) and passed + units[link] <= rank:
                passed += units[link]
                position += chars[link]
                link += 1
            link *= STEP
        return int(position)


def unit_lengths(text: str, unit: str | None) -> np.ndarray:
    """Characters of each unit. Text between two matches belongs to the unit after it, and text
    after the last match is one more unit."""
    if unit is None:
        return np.ones(len(text), np.int64)
    ends = [match.end() for match in regex.finditer(unit, text) if match.end() > match.start()]
    if text and (not ends or ends[-1] < len(text)):
        ends.append(len(text))
    return np.diff(np.array(ends, np.int64), prepend=0)


def _draws(id_column: str, seed: int) -> list[Column]:
    """Four 32-bit numbers that depend on a row's id and the seed alone."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    digits = F.sha2(name, 256)
    return [F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def fill_in_middle(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    unit: str | None = None,
    seed: int = 1,
    percent: int = 90,
    suffix_first_percent: int = 20,
) -> DataFrame:
    """``docs`` with a column ``fim``: ``form, output, n_units, prefix_chars, middle_chars``.

    ``unit`` is a regular expression matched from left to right; without it every character is a
    unit. Both cuts are drawn from the row's id and ``seed``, each of the ``n_units + 1`` places
    being equally likely; rows of equal id are cut by the same numbers, and a null id counts as
    an empty one. ``percent`` of the texts are rearranged: as ``psm`` (prefix, suffix, middle) or,
    for ``suffix_first_percent`` of them, as ``spm``. All others are ``plain`` and stay as they
    are, as do empty texts and texts that hold one of the marks; their lengths are null. A null
    text counts as empty. A column named ``fim`` is replaced.
    """
    first, second, chosen, order = _draws(id_column, seed)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))

    @F.pandas_udf("n_units bigint, start bigint, stop bigint")
    def cut(texts: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
        rows = []
        for text, a, b in zip(texts, one, two, strict=True):
            index = UnitIndex(unit_lengths(text, unit))
            places = index.n_units + 1
            ranks = sorted((a % places, b % places))
            rows.append((index.n_units, *map(index.chars_before, ranks)))
        return pd.DataFrame(rows, columns=["n_units", "start", "stop"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c != "fim"]
    cuts = docs.select(
        F.struct(*kept).alias("row"),
        text.alias("text"),
        chosen.alias("chosen"),
        order.alias("order"),
        cut(text, first, second).alias("cut"),
    )
    body, start, stop = F.col("text"), F.col("cut.start"), F.col("cut.stop")
    marked = body.contains(PREFIX) | body.contains(SUFFIX) | body.contains(MIDDLE)
    form = (
        F.when((body == "") | marked | (F.col("chosen") % 100 >= percent), "plain")
        .when(F.col("order") % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    prefix = F.substring(body, F.lit(1), start.cast("int"))
    middle = F.substring(body, (start + 1).cast("int"), (stop - start).cast("int"))
    suffix = F.substring(body, (stop + 1).cast("int"), F.length(body))
    output = (
        F.when(F.col("form") == "plain", body)
        .when(F.col("form") == "psm",
              F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    moved = F.col("form") != "plain"
    return cuts.withColumn("form", form).select(
        "row.*",
        F.struct(
            "form",
            output.alias("output"),
            "cut.n_units",
            F.when(moved, start).alias("prefix_chars"),
            F.when(moved, stop - start).alias("middle_chars"),
        ).alias("fim"),
    )


def restore_text(output: Column, form: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    # The text holds none of the marks, so each stands in the output once.
    parts = F.split(output, "<[PSM]>")
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2)))
        .otherwise(F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1)))
    )

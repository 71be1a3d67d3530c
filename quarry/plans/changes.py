"""What changed between an older dump and the current tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from quarry.functions.time import floor_div, micros_between, ntz
from quarry.operators.latest import latest_version
from quarry.operators.sessions import EPOCH
from quarry.schemas import schema


def _comparable(field: StructField) -> Column:
    """A column in the form in which a dump can hold it.

    Times have milliseconds there and an empty text is a missing one. Texts are compared by a 64-bit
    hash and their length, so that none is shuffled.
    """
    value = F.col(field.name)
    if isinstance(field.dataType, TimestampNTZType):
        return floor_div(micros_between(ntz(EPOCH), value), 1000).cast("bigint")
    if isinstance(field.dataType, StringType):
        return F.when(value != "", F.struct(F.xxhash64(value), F.length(value)))
    return value


def record_changes(older: DataFrame, newer: DataFrame, table: str) -> DataFrame:
    """``id, change, changed_columns`` of every record added, removed or changed.

    ``older`` holds dump records with their ``file`` and ``line_no``; of several with one id, the
    last one counts. Of ``newer``, the latest version of a post and any row of another id counts.
    ``changed_columns`` are in table order, and empty for added and removed records. Rows without an
    id are ignored.
    """
    fields = [f for f in schema(table).fields if f.name != "id"]

    def sides(rows: DataFrame, name: str, *order: str) -> DataFrame:
        state = F.struct(*[_comparable(f).alias(f.name) for f in fields])
        narrow = rows.where("id IS NOT NULL").select("id", *order, state.alias(name))
        return latest_version(narrow, "id", order or ("id",), ["id", name])

    versions = ("last_activity_date", "score", "view_count") if table == "posts" else ()
    both = sides(older, "old", "file", "line_no").join(sides(newer, "new", *versions), "id", "full")
    differing = F.filter(
        F.array(*[F.when(~F.col("old")[f.name].eqNullSafe(F.col("new")[f.name]), f.name) for f in fields]),
        lambda name: name.isNotNull(),
    )
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    )
    names = F.when(change == "changed", differing).otherwise(F.array().cast("array<string>"))
    found = both.select("id", change.alias("change"), names.alias("changed_columns"))
    return found.where("change != 'changed' OR size(changed_columns) > 0")

"""Strict typing of dump text.

Dump values arrive as text. A value that is not in the expected form becomes NULL for that
column only; the rest of the row survives. Spark's own casts are more lenient (``'1.5'`` casts
to the integer 1, surrounding spaces are trimmed), so each cast is gated by a pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, LongType, StringType, TimestampNTZType

# An optionally signed decimal whole number.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# yyyy-MM-ddTHH:mm:ss with an optional fraction of a second.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def parse_integer(text: Column) -> Column:
    """Decimal whole number -> bigint; anything else (or an overflow) -> NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_timestamp(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.fff]`` -> timestamp_ntz; anything else -> NULL."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_boolean(text: Column) -> Column:
    """``True``/``False`` in any letter case -> boolean; anything else -> NULL."""
    lowered = F.lower(text)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def parse_value(text: Column, data_type: DataType) -> Column:
    """Type one text value by the column's declared type."""
    if isinstance(data_type, LongType):
        return parse_integer(text)
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(text)
    if isinstance(data_type, BooleanType):
        return parse_boolean(text)
    if isinstance(data_type, StringType):
        return text
    raise TypeError(f"no dump parser for {data_type.simpleString()}")

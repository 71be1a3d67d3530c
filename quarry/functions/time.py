"""Zone-free time arithmetic on ``timestamp_ntz`` columns.

Dump times carry no time zone. Casting them to Spark's zoned ``timestamp`` would read them in
the session time zone and shift differences across daylight-saving changes, so cutoffs are
``timestamp_ntz`` literals and differences are added up from the parts of the interval between
two times (``timestampdiff`` would read them in the session time zone).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``'yyyy-MM-dd[ HH:mm:ss]'``."""
    return F.lit(text).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    gap = end - start
    hours = F.extract(F.lit("DAY"), gap).cast("bigint") * 24 + F.extract(F.lit("HOUR"), gap)
    minutes = hours * 60 + F.extract(F.lit("MINUTE"), gap)
    seconds = F.extract(F.lit("SECOND"), gap) * MICROS_PER_SECOND
    return minutes * (60 * MICROS_PER_SECOND) + seconds.cast("bigint")


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding towards minus infinity."""
    return (value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)


def whole_seconds_between(start: Column, end: Column) -> Column:
    return floor_div(micros_between(start, end), MICROS_PER_SECOND).cast("bigint")


def whole_days_between(start: Column, end: Column) -> Column:
    return floor_div(micros_between(start, end), MICROS_PER_DAY).cast("bigint")

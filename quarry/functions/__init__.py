"""Column expressions shared by the sources and the analyses."""

from quarry.functions.ordering import asc_first, desc_last, top
from quarry.functions.tags import tag_names
from quarry.functions.typing import parse_boolean, parse_integer, parse_timestamp, parse_value

__all__ = [
    "asc_first",
    "desc_last",
    "top",
    "tag_names",
    "parse_boolean",
    "parse_integer",
    "parse_timestamp",
    "parse_value",
]

"""The tag string of a post, ``<javascript><mysql>``, as individual tag names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One tag: a '<', one or more characters other than '>', and a '>'.
TAG_PATTERN = r"<([^>]+)>"


def tag_names(tags: Column) -> Column:
    """Array of the tag names in a tag string, in order and case as written.

    A space between tags does not hide them; NULL or empty strings give no names
    (NULL stays NULL, which ``explode`` also skips).
    """
    return F.regexp_extract_all(tags, F.lit(TAG_PATTERN), 1)

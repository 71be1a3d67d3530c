"""XML dump ingest: one ``<row Attr="value" ... />`` element per line.

A dump file is a declaration, a root open tag, one record per line and a root close tag. The
lines arrive as rows ``(file, line_no, line)``, so a file of any size splits across tasks and
each line is parsed on its own; nothing here shuffles.

Rules:

- A record line starts, after leading white space, with ``<row`` and white space. Every other
  line (declaration, root tags, blank lines) is envelope and is dropped.
- A record line that is one complete, well-formed, self-closing element gives one row. Any
  other record line (cut off, broken markup, a repeated attribute) is a reject: it gives no row
  and is kept with its file, line number and raw text.
- Attributes match by exact name in any order; unknown ones are ignored. Entities are decoded
  once by the XML parser and values keep their white space. An absent or empty attribute is
  NULL, and a value not in its column's form is NULL for that column only.

Parsing uses Spark's built-in ``from_xml`` on an all-text schema, then types each column with
the strict parsers of :mod:`quarry.functions.typing`. A typed schema inside ``from_xml`` would
null the whole row on one bad value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.functions.typing import parse_value
from quarry.schemas import attribute_name, schema

# File names of the four XML dumps: (prefix, suffix).
XML_FILES = {
    "users": ("Users-", ".xml"),
    "badges": ("Badges-", ".xml"),
    "posts": ("Posts-", ".xml"),
    "comments": ("Comments-", ".xml"),
}

RECORD_LINE = r"^\s*<row\s"
# A value in either kind of quotes; a '<' cannot stand in it.
VALUE = r"""(?:"[^"<]*+"|'[^'<]*+')"""
NAME = r"""[^\s=<>"'/]++"""
# One self-closing element, attribute by attribute, and nothing else on the line.
ONE_ELEMENT = rf"^\s*<row(?:\s++{NAME}\s*+=\s*+{VALUE})*+\s*+/>\s*$"
# One attribute: its name, then its quoted value.
ATTRIBUTE = rf"({NAME})\s*+=\s*+({VALUE})"
CORRUPT = "_corrupt_record"
XML_OPTIONS = {
    "rowTag": "row",
    "attributePrefix": "",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
}


def file_matches(name: tuple[str, str]) -> Column:
    """Files whose name starts with ``prefix`` and ends with ``suffix``.

    Prefix and suffix tests reach the Parquet scan as pushed filters, unlike a regular
    expression, so row groups of other files are skipped when the lines are sorted by file.
    """
    prefix, suffix = name
    return F.col("file").startswith(prefix) & F.col("file").endswith(suffix)


def dump_file_lines(lines: DataFrame, name: tuple[str, str]) -> DataFrame:
    """The dump lines of the files named ``prefix...suffix``."""
    return lines.where(file_matches(name))


def record_lines(lines: DataFrame) -> DataFrame:
    """The record lines of dump lines: the declaration, root tags and blank lines dropped."""
    return lines.where(F.col("line").rlike(RECORD_LINE))


def _text_schema(target: StructType) -> StructType:
    fields = [StructField(attribute_name(f.name), StringType()) for f in target.fields]
    return StructType(fields + [StructField(CORRUPT, StringType())])


def _with_white_space(line: Column) -> Column:
    """The element with tabs and carriage returns in its values written as references.

    XML turns both into spaces where they stand literally in a value. Only lines that hold one
    pay for taking the element apart.
    """
    names = F.regexp_extract_all(line, F.lit(ATTRIBUTE), 1)
    values = F.regexp_extract_all(line, F.lit(ATTRIBUTE), 2)

    def written(attribute: Column) -> Column:
        value = F.replace(attribute["v"], F.lit("\t"), F.lit("&#9;"))
        return F.concat(attribute["n"], F.lit("="), F.replace(value, F.lit("\r"), F.lit("&#13;")))

    attributes = F.transform(F.arrays_zip(names.alias("n"), values.alias("v")), written)
    rebuilt = F.concat(F.lit("<row "), F.array_join(attributes, " "), F.lit(" />"))
    needed = (line.contains("\t") | line.contains("\r")) & line.rlike(ONE_ELEMENT)
    return F.when(needed, rebuilt).otherwise(line)


def parse_record_lines(lines: DataFrame, target: StructType) -> DataFrame:
    """Classify and parse dump lines.

    Returns one row per record line with ``file``, ``line_no``, ``ok`` (a good record), ``line``
    (the raw text, kept for rejects only) and the typed columns of ``target`` (NULL for
    rejects). Envelope lines are gone.
    """
    text_schema = _text_schema(target)
    records = record_lines(lines)
    source = _with_white_space(F.col("line"))
    parsed = records.select(
        "file",
        "line_no",
        "line",
        F.from_xml(source, text_schema, XML_OPTIONS).alias("r"),
    )
    # Spark's XML reader matches attribute names regardless of case (`id` would fill `Id`).
    # Lines holding such a near-miss name are parsed again from a copy of the element that
    # keeps only the exactly named attributes; `when` runs that second parse for them alone.
    known = [attribute_name(f.name) for f in target.fields]
    alternatives = "|".join(known)
    # Cheap test first: with the exactly named attributes removed, is a known name left in
    # some other letter case? Text inside a value can only cause a needless second parse.
    without_exact = F.regexp_replace(
        F.col("line"), F.lit(rf"(\s)(?:{alternatives})\s*="), F.lit("$1")
    )
    near_miss = without_exact.rlike(rf"(?i)\s(?:{alternatives})\s*=")
    names = F.regexp_extract_all(source, F.lit(ATTRIBUTE), 1)
    pairs = F.regexp_extract_all(source, F.lit(ATTRIBUTE), 0)
    known_exact = F.array(*[F.lit(k) for k in known])
    exact_only = F.concat(
        F.lit("<row "),
        F.array_join(
            F.transform(
                F.filter(F.arrays_zip(names.alias("n"), pairs.alias("p")),
                         lambda a: F.array_contains(known_exact, a["n"])),
                lambda a: a["p"],
            ),
            " ",
        ),
        F.lit(" />"),
    )
    parsed = parsed.withColumn(
        "exact",
        F.when(near_miss, F.from_xml(exact_only, text_schema, XML_OPTIONS)),
    )
    # Generating from the structs stops Catalyst from copying the parses into later filters.
    parsed = parsed.select(
        "file",
        "line_no",
        "line",
        F.inline(F.array(F.struct(F.col("r").alias("r"), F.col("exact").alias("exact")))),
    )
    ok = F.col("r")[CORRUPT].isNull() & F.col("line").rlike(ONE_ELEMENT)

    def typed(field: StructField) -> Column:
        name = attribute_name(field.name)
        text = F.coalesce(F.col("exact")[name], F.when(F.col("exact").isNull(), F.col("r")[name]))
        raw = F.nullif(text, F.lit(""))
        return F.when(ok, parse_value(raw, field.dataType)).alias(field.name)

    return parsed.select(
        "file",
        "line_no",
        ok.alias("ok"),
        F.when(~ok, F.col("line")).alias("line"),
        *[typed(f) for f in target.fields],
    )


def parse_entity_lines(lines: DataFrame, entity: str) -> DataFrame:
    """:func:`parse_record_lines` for the lines of one entity's XML files."""
    return parse_record_lines(dump_file_lines(lines, XML_FILES[entity]), schema(entity))


def good_records(parsed: DataFrame, entity: str) -> DataFrame:
    """Typed rows of the good record lines of a :func:`parse_record_lines` result."""
    return parsed.where("ok").select(*schema(entity).fieldNames())


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """``file, line_no, line`` of the rejected record lines."""
    return parsed.where(~F.col("ok")).select("file", "line_no", "line")

"""CSV dump ingest from dump lines.

The CSV exports are headerless (except the question extract), fields are separated by commas,
and a value may be enclosed in double quotes, in which case it may hold commas, doubled quotes
(one quote) and line breaks. A quoted line break continues the record on the next line, so a
record is one or more consecutive lines of a file.

Which lines start a record depends on every quote before them in the file: a line starts a
record exactly when the number of quote characters in the earlier lines of its file is even.
No file has to pass through one task for that:

1. lines are cut into chunks of ``chunk_lines`` consecutive line numbers per file;
2. one small aggregate per chunk gives its quote parity, and a window over these summaries (one
   row per chunk) carries it across chunks;
3. the lines then travel once, to their chunk, where they are put in order and joined to records.

Only the pieces of a record that lies across two chunks or more travel again.

Field rules: a quoted field is unquoted and ``""`` inside it becomes one quote; an unquoted
empty field is NULL, a quoted empty field is the empty string; values are not trimmed; blank
lines outside quotes are not records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from quarry.functions.typing import parse_value
from quarry.sources.xml_dump import file_matches

# One field after a separating comma: a quoted value (doubled quotes inside) or a bare run.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'
DEFAULT_CHUNK_LINES = 1 << 16

# File names of the CSV dumps: (prefix, suffix).
CSV_FILES = {
    "tags": ("Tags", ".csv"),
    "post_tags": ("PostTags-", ".csv"),
    "post_history": ("PostHistory-", ".csv"),
    "users": ("Users-", ".csv"),
    "comments": ("Comments-", ".csv"),
    "question_extract": ("QuestionExtract-", ".csv"),
    "any": ("", ".csv"),
}


def _quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def csv_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Assemble CSV records from ``(file, line_no, line)`` rows.

    Returns ``file, line_no, record``: ``line_no`` is the record's first line and ``record``
    its lines joined by line breaks. Blank lines outside quotes give no record.
    """
    chunk = F.floor((F.col("line_no") - 1) / chunk_lines).alias("chunk")
    odd = (_quote_count(F.col("line")) % 2).alias("odd")
    earlier = Window.partitionBy("file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = lines.select("file", chunk, odd).groupBy("file", "chunk").agg(F.sum("odd").alias("n"))
    chunks = chunks.select(
        "file", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("carried")
    )
    # The window and the grouping below keep the partitioning of this join.
    scan = lines.select("file", chunk, "line_no", "line", odd).join(chunks, ["file", "chunk"])
    before = Window.partitionBy("file", "chunk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    scan = scan.withColumn(
        "inside", (F.col("carried") + F.coalesce(F.sum("odd").over(before), F.lit(0))) % 2 == 1
    )
    upto = Window.partitionBy("file", "chunk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    # Lines before the first start of a chunk belong to a record of an earlier one: start NULL.
    scan = scan.withColumn("start", F.max(F.when(~F.col("inside"), F.col("line_no"))).over(upto))
    part = F.struct("line_no", "line")
    parts = scan.groupBy("file", "chunk", "start").agg(
        F.array_sort(F.collect_list(part)).alias("lines"),
        (F.sum("odd") % 2 == 1).alias("odd"),
    )
    text = F.array_join(F.transform("lines", lambda line: line["line"]), "\n")
    parts = parts.select("file", "chunk", "start", "odd", text.alias("record"))
    # A part with an even number of quotes is a whole record; the others lack an end or a start.
    whole = parts.where("start IS NOT NULL AND NOT odd").select(
        "file", F.col("start").alias("line_no"), "record"
    )
    return whole.unionByName(_joined_parts(parts.where("start IS NULL OR odd"))).where("record != ''")


def _joined_parts(parts: DataFrame) -> DataFrame:
    """Records that lie across chunks, from at most two parts of each chunk."""
    upto = Window.partitionBy("file").orderBy("chunk", F.col("start").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    parts = parts.withColumn("part", F.coalesce("start", F.lit(0)))
    # Which record a part belongs to is found without its text.
    owners = parts.select("file", "chunk", "part", F.max("start").over(upto).alias("line_no"))
    found = parts.join(owners, ["file", "chunk", "part"])
    return found.groupBy("file", "line_no").agg(
        F.array_sort(F.collect_list(F.struct("chunk", "record"))).alias("parts")
    ).select(
        "file", "line_no",
        F.array_join(F.transform("parts", lambda part: part["record"]), "\n").alias("record"),
    )


def split_fields(record: Column) -> Column:
    """The fields of a CSV record as an array of text, unquoted, NULL for empty bare fields."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)

    def unquote(field: Column) -> Column:
        quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
        inner = F.substring(field, 2, F.length(field) - 2)
        return (
            F.when(field == "", F.lit(None).cast("string"))
            .when(quoted, F.replace(inner, F.lit('""'), F.lit('"')))
            .otherwise(field)
        )

    return F.transform(raw, unquote)


def csv_fields(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """One row per field of every CSV record: ``file, line_no, position, value``."""
    records = csv_records(lines, chunk_lines)
    return records.select(
        "file", "line_no", F.posexplode(split_fields(F.col("record"))).alias("position", "value")
    ).withColumn("position", F.col("position").cast("bigint"))


def positional(
    records: DataFrame, fields: dict[int, tuple[str, DataType | str]]
) -> DataFrame:
    """Type CSV records by field position: ``{0: ('id', 'bigint'), 5: ('name', 'string')}``."""
    split = records.select(F.col("file"), F.col("line_no"), split_fields(F.col("record")).alias("f"))
    columns = []
    for position, (name, data_type) in sorted(fields.items()):
        if isinstance(data_type, str):
            data_type = StructType.fromDDL(f"v {data_type}").fields[0].dataType
        columns.append(parse_value(F.get(F.col("f"), position), data_type).alias(name))
    return split.select("file", "line_no", *columns)


def read_csv_dump(
    lines: DataFrame,
    name: tuple[str, str],
    fields: dict[int, tuple[str, DataType | str]],
    header: bool = False,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
) -> DataFrame:
    """Typed rows of the CSV files named ``prefix...suffix``.

    With ``header=True`` the record on each file's first line names the fields and is skipped.
    """
    return read_csv_dumps(lines, {"t": (name, fields)}, header, chunk_lines)["t"]


def read_csv_dumps(
    lines: DataFrame,
    inputs: dict[str, tuple[tuple[str, str], dict[int, tuple[str, DataType | str]]]],
    header: bool = False,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
) -> dict[str, DataFrame]:
    """Several CSV inputs of one job, records assembled in one pass over their lines.

    ``inputs`` maps a label to ``((prefix, suffix), fields)``. The lines of all inputs are
    selected together and assembled into records once; each label then takes its own files.
    """
    wanted = None
    for name, _ in inputs.values():
        cond = file_matches(name)
        wanted = cond if wanted is None else wanted | cond
    records = csv_records(lines.where(wanted), chunk_lines)
    if header:
        records = records.where(F.col("line_no") != 1)
    return {
        label: positional(records.where(file_matches(name)), fields).drop("file", "line_no")
        for label, (name, fields) in inputs.items()
    }

"""Raw dump files as ``(file, line_no, line)`` rows.

The published dump is a set of text files (``Users.xml``, ``Tags.csv``, ...). Spark's text
source splits each file into blocks read by separate tasks and keeps line order within a block,
so exact line numbers come from two facts: the block's start offset, which orders the blocks of
a file, and ``monotonically_increasing_id``, which numbers rows consecutively within a task. A
small table with one row per block (line count, first id) gives each block the number of lines
before it; no file is ever read or sorted by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.schemas import schema
from quarry.sources.xml_dump import good_records, parse_record_lines, rejected_lines


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    # Only a line feed ends a line; by default a carriage return within one would, too.
    return spark.read.option("lineSep", "\n").text(path)


def read_dump_lines(spark: SparkSession, path: str, full_path: bool = False) -> DataFrame:
    """Every line of the text files under ``path`` as ``file, line_no, line``.

    ``file`` is the file name, with its folders if ``full_path`` is set (files of the same name in
    several folders need it); ``line_no`` counts from 1 within each file.
    Line ends (``\\n``, ``\\r\\n``) are removed; so is a byte-order mark at the
    start of a file (Hadoop's line reader skips it).
    """
    raw = _text_lines(spark, path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_path" if full_path else "_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )
    blocks = raw.groupBy("path", "block").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("lines")
    )
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("lines_before", F.coalesce(F.sum("lines").over(before), F.lit(0)))
    # One row per file split (input size / split size, about 800 thousand rows for 100 TB in
    # 128 MB splits): broadcasting it keeps the lines where they were read instead of
    # shuffling the whole dump to attach three numbers to each line.
    numbered = raw.join(
        F.broadcast(blocks.select("path", "block", "first_id", "lines_before")), ["path", "block"]
    )
    return numbered.select(
        "file",
        (F.col("lines_before") + F.col("row_id") - F.col("first_id") + 1).cast("bigint").alias(
            "line_no"
        ),
        "line",
    )


def stage_dump_lines(spark: SparkSession, path: str, out_path: str) -> DataFrame:
    """Write the lines of the raw dump under ``path`` as the Parquet table ``out_path``."""
    read_dump_lines(spark, path).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def read_xml_dump(spark: SparkSession, path: str, entity: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejects of an entity's XML dump files under ``path``.

    ``entity`` is ``users``, ``badges``, ``posts`` or ``comments``; every file under ``path``
    is read as that entity's dump, whatever its name. Returns ``(table, rejects)``; both come
    from one parse per line, so writing both (for example with
    ``quarry.plans.ingest.ingest_xml``) does not parse twice.
    """
    parsed = parse_record_lines(read_dump_lines(spark, path), schema(entity))
    return good_records(parsed, entity), rejected_lines(parsed)


def read_unnumbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_dump_lines`, with full paths and no line numbers (NULL).

    Lines that are parsed one by one need none, and nothing is joined or shuffled for them.
    """
    return _text_lines(spark, path).select(
        F.col("_metadata.file_path").alias("file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )

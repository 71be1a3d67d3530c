"""Loading a whole dump from its published files into typed tables.

Every table is read from the files that the caller names, by path or pattern. All names are looked
up before anything is written, so that a mistyped one stops the load instead of leaving a table
out. XML lines are parsed where they are read; CSV lines travel once, to be joined to records.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.ingest import stage_parsed
from quarry.schemas import schema
from quarry.sources.csv_dump import csv_records, positional
from quarry.sources.dump_files import read_dump_lines, read_unnumbered_lines
from quarry.sources.xml_dump import XML_FILES, parse_record_lines

# The tables of a dump and the names under which their files are published.
PUBLISHED_FILES = {
    "users": "Users.xml",
    "badges": "Badges.xml",
    "posts": "Posts.xml",
    "comments": "Comments.xml",
    "tags": "tags-1.csv",
    "post_tags": "posttag.csv",
    "post_history": "post history.csv",
}


def published_files(folder: str) -> dict[str, str]:
    """The published file of every table, all in one folder."""
    return {table: f"{folder.rstrip('/')}/{name}" for table, name in PUBLISHED_FILES.items()}


def _lines(spark: SparkSession, table: str, path: str) -> DataFrame:
    read = read_unnumbered_lines if table in XML_FILES else _numbered_lines
    try:
        return read(spark, path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"no file for {table}: {path}") from error
        raise


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_dump_lines(spark, path, full_path=True)


def load_dump(spark: SparkSession, files: Mapping[str, str], out_dir: str) -> DataFrame:
    """Load the named files into typed tables below ``out_dir`` and report on each.

    ``files`` maps tables of :data:`PUBLISHED_FILES` to a path or pattern; a name that matches no
    file raises ``FileNotFoundError``. Tables are written to ``out_dir/tables/<table>`` (open them
    with :func:`loaded_table`) and malformed record lines of XML files, with their file, to
    ``out_dir/tables/<table>/status=reject`` (see :func:`rejected_records`).

    Returns ``table_name``, ``loaded_rows``, ``missing_ids`` (loaded rows whose first column is
    NULL) and ``rejected_lines``. Repeated records are loaded repeatedly.
    """
    lines = {table: _lines(spark, table, path) for table, path in files.items()}
    reports = []
    for table, table_lines in lines.items():
        target, path = schema(table), _path(out_dir, table)
        if table in XML_FILES:
            stage_parsed(spark, parse_record_lines(table_lines, target), table, path)
        else:
            fields = {i: (f.name, f.dataType) for i, f in enumerate(target.fields)}
            records = positional(csv_records(table_lines), fields)
            records.drop("file", "line_no").write.mode("errorifexists").parquet(path)
        good = F.col("status") == "good"
        reports.append(
            _read(spark, out_dir, table).agg(
                F.lit(table).alias("table_name"),
                F.count_if(good).alias("loaded_rows"),
                F.count_if(good & F.col(target.fieldNames()[0]).isNull()).alias("missing_ids"),
                F.count_if(~good).alias("rejected_lines"),
            )
        )
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return report


def _path(out_dir: str, table: str) -> str:
    return f"{out_dir}/tables/{table}"


def _read(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema(table).fields)
    path = _path(out_dir, table)
    if table not in XML_FILES:
        return spark.read.schema(columns).parquet(path).withColumn("status", F.lit("good"))
    return spark.read.schema(f"status string, file string, line string, {columns}").parquet(path)


def loaded_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A table written by :func:`load_dump`, with its typed columns."""
    good = _read(spark, out_dir, table).where(F.col("status") == "good")
    return good.select(*schema(table).fieldNames())


def rejected_records(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """``file, line`` of the malformed record lines of an XML table."""
    rows = _read(spark, out_dir, table)
    return rows.where(F.col("status") == "reject").select("file", "line")

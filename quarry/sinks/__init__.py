"""Writers for reports and exports.

Every writer refuses to overwrite: a job writes into a new folder and fails if it exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# CSV as the reports are meant to be read: quotes doubled, values untrimmed, NULL as an empty
# field, and an empty string also unquoted.
REPORT_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
    "lineSep": "\n",
}


def write_report(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a report as UTF-8 CSV with a header.

    ``single_file`` gathers the report into one file. Set it only for reports whose size is
    bounded, such as ranked ones with a limit.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**REPORT_CSV_OPTIONS).csv(path)


def write_delimited(
    df: DataFrame, path: str, sep: str = "\t", split_by: str | None = None
) -> None:
    """Headerless delimited text; with ``split_by`` one sub-folder per value of that column."""
    writer = df.write.mode("errorifexists").options(
        sep=sep,
        header="false",
        quote='"',
        escape='"',
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        emptyValue="",
        nullValue="",
    )
    if split_by is not None:
        writer = writer.partitionBy(split_by)
    writer.csv(path)


def write_json_lines(df: DataFrame, path: str, column: str = "json") -> None:
    """Text files holding one JSON object per line, from a column of JSON strings."""
    df.select(column).write.mode("errorifexists").text(path)


def json_objects(df: DataFrame) -> DataFrame:
    """Each row as one JSON object (NULL values left out, times with microseconds)."""
    options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "true"}
    return df.select(F.to_json(F.struct(*df.columns), options).alias("json"))


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)

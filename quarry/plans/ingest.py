"""Jobs that read the raw dump lines: XML ingest, CSV conversion and the CSV-dump jobs.

An XML ingest parses each line once and writes one Parquet dataset partitioned by ``status``:
``status=good`` is the typed table and ``status=reject`` holds ``file, line_no, line`` of the
malformed record lines. Both outputs come from the same pass over the lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.ordering import desc_last, top
from quarry.plans import badges as badge_plans
from quarry.plans import tags as tag_plans
from quarry.plans import users as user_plans
from quarry.schemas import columns, schema
from quarry.sinks import write_delimited
from quarry.functions.typing import parse_value
from quarry.sources.csv_dump import (
    CSV_FILES,
    csv_fields,
    csv_records,
    read_csv_dump,
    read_csv_dumps,
    split_fields,
)
from quarry.sources.xml_dump import file_matches
from quarry.sources.xml_dump import parse_entity_lines
from quarry.operators.stacking import stack_counts


@dataclass(frozen=True)
class Ingested:
    """A staged XML ingest: the typed table, its rejects, and where both live."""

    table: DataFrame
    rejects: DataFrame
    path: str


def ingest_xml(spark: SparkSession, lines: DataFrame, entity: str, out_dir: str) -> Ingested:
    """Parse an entity's XML lines once and stage the typed rows and the rejects as Parquet."""
    return stage_parsed(spark, parse_entity_lines(lines, entity), entity, out_dir)


def stage_parsed(spark: SparkSession, parsed: DataFrame, entity: str, out_dir: str) -> Ingested:
    """Write parsed record lines, good ones and rejects side by side, in one pass."""
    staged = parsed.select(
        F.when(F.col("ok"), F.lit("good")).otherwise(F.lit("reject")).alias("status"),
        "file",
        "line_no",
        "line",
        *columns(entity),
    )
    staged.write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    # Partition pruning reads only the status folder each side needs.
    written = spark.read.schema(f"status string, file string, line_no bigint, line string, "
                                f"{_ddl(entity)}").parquet(out_dir)
    table = written.where(F.col("status") == "good").select(*columns(entity))
    rejects = written.where(F.col("status") == "reject").select("file", "line_no", "line")
    return Ingested(table, rejects, out_dir)


def _ddl(entity: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema(entity).fields)


def csv_record_values(table: DataFrame) -> DataFrame:
    """Each row as one CSV record: NULL an empty field, every other value quoted.

    Integers in plain decimal, times as ``yyyy-MM-ddTHH:mm:ss.SSS``, text as it is with inner
    quotes doubled.
    """
    fields = []
    for field in table.schema.fields:
        value = F.col(field.name)
        if field.dataType.typeName() == "timestamp_ntz":
            # date_format would read the time in the session time zone.
            pattern = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS"}
            text = F.when(value.isNotNull(), F.to_csv(F.struct(value), pattern))
        else:
            text = value.cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        fields.append(F.coalesce(quoted, F.lit("")))
    return table.select(F.concat_ws(",", *fields).alias("record"))


def dump_to_csv(spark: SparkSession, lines: DataFrame, entity: str, out_dir: str) -> DataFrame:
    """Convert an entity's XML dump to headerless CSV records in dump column order.

    Stages the ingest (with its rejects) under ``out_dir/ingest`` and writes the records as
    text files under ``out_dir/csv``; returns the records, read from the staged table.
    """
    staged = ingest_xml(spark, lines, entity, f"{out_dir}/ingest")
    records = csv_record_values(staged.table)
    records.write.mode("errorifexists").text(f"{out_dir}/csv")
    return records


def posts_dump_to_csv(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Convert the posts XML dump to headerless CSV records (see :func:`dump_to_csv`)."""
    return dump_to_csv(spark, lines, "posts", out_dir)


def medal_table_from_dumps(
    spark: SparkSession, lines: DataFrame, out_dir: str, n: int = 50
) -> DataFrame:
    """The medal table straight from the users and badges XML dumps (rejects set aside)."""
    users = ingest_xml(spark, lines, "users", f"{out_dir}/users").table
    badges = ingest_xml(spark, lines, "badges", f"{out_dir}/badges").table
    return badge_plans.users_medal_table(users, badges, n)


# Field positions of the CSV dumps.
TAGS_CSV_FIELDS = {
    0: ("id", "bigint"),
    1: ("tag_name", "string"),
    2: ("count", "bigint"),
    3: ("excerpt_post_id", "bigint"),
    4: ("wiki_post_id", "bigint"),
}
POST_TAGS_CSV_FIELDS = {0: ("post_id", "bigint"), 1: ("tag_id", "bigint")}
POST_HISTORY_CSV_FIELDS = {1: ("post_id", "bigint"), 3: ("creation_date", "timestamp_ntz")}
COMMENTS_CSV_FIELDS = {
    0: ("id", "bigint"),
    5: ("user_display_name", "string"),
    6: ("user_id", "bigint"),
}
USERS_CSV_FIELDS = {0: ("id", "bigint"), 13: ("age", "bigint")}
QUESTION_EXTRACT_FIELDS = {
    "Id": ("id", "bigint"),
    "PostTypeId": ("post_type_id", "bigint"),
    "Title": ("title", "string"),
    "CommentCount": ("comment_count", "bigint"),
    "Score": ("score", "bigint"),
}


def _store(result: DataFrame, out_dir: str | None, split_by: str | None = None) -> DataFrame:
    """Write a job's result as tab-separated text and return it without computing it twice.

    The result (one row per tag, band or listed user) is kept while it is written, so the
    returned DataFrame reads the kept rows; Spark recomputes any part lost with an executor.
    """
    if out_dir is None:
        return result
    kept = result.persist()
    write_delimited(kept, out_dir, split_by=split_by)
    return kept


def read_tags_csv(lines: DataFrame) -> DataFrame:
    return read_csv_dump(lines, CSV_FILES["tags"], TAGS_CSV_FIELDS)


def top_tags_job(lines: DataFrame, n: int = 50) -> DataFrame:
    """The tags CSV dump read with its declared columns; tags by stored count."""
    return tag_plans.tags_most_used(read_tags_csv(lines), n)


def tag_activity_job(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Per tag, dated history events of its posts, from the three CSV dumps.

    With ``out_dir`` the list is stored as headerless tab-separated text there (the folder must
    not exist yet).
    """
    inputs = read_csv_dumps(
        lines,
        {
            "tags": (CSV_FILES["tags"], TAGS_CSV_FIELDS),
            "post_tags": (CSV_FILES["post_tags"], POST_TAGS_CSV_FIELDS),
            "post_history": (CSV_FILES["post_history"], POST_HISTORY_CSV_FIELDS),
        },
    )
    result = tag_plans.tags_by_activity(inputs["tags"], inputs["post_tags"], inputs["post_history"])
    return _store(result, out_dir)


def top_commenters_job(lines: DataFrame, out_dir: str | None = None, n: int = 30) -> DataFrame:
    """Users with the most comments (records with an id), from the comments CSV dump."""
    comments = read_csv_dump(lines, CSV_FILES["comments"], COMMENTS_CSV_FIELDS)
    counts = (
        comments.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max("user_display_name").alias("user_display_name"),
            F.count("id").alias("comment_count"),
        )
    )
    result = top(counts, n, desc_last("comment_count"), F.col("user_id").asc())
    return _store(result, out_dir)


def age_bands_job(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Users (records with an id) per age band from the users CSV dump.

    With ``out_dir`` each band's count is stored in its own tab-separated folder
    ``age_band=<band>``.
    """
    users = read_csv_dump(lines, CSV_FILES["users"], USERS_CSV_FIELDS)
    rows = [(name, cond) for name, cond in user_plans.age_band_conditions()]
    result = stack_counts(users, rows, ("age_band", "user_count"))
    return _store(result, out_dir, split_by="age_band")


def csv_line_parse(lines: DataFrame) -> DataFrame:
    """Every field of every record of the CSV dump files: ``file, line_no, position, value``."""
    return csv_fields(lines.where(file_matches(CSV_FILES["any"])))


def question_extract_scan(lines: DataFrame) -> DataFrame:
    """The question extract CSV: fields located by the header of each file, typed."""
    matching = lines.where(file_matches(CSV_FILES["question_extract"]))
    records = csv_records(matching).select(
        "file", "line_no", split_fields(F.col("record")).alias("f")
    )
    # Header names, without a byte-order mark the file may start with.
    headers = records.where(F.col("line_no") == 1).select(
        "file",
        F.transform("f", lambda name: F.regexp_replace(name, "^\ufeff", "")).alias("header"),
    )
    # One header per file: a small side, proportional to the number of files.
    data = records.where(F.col("line_no") != 1).join(F.broadcast(headers), "file", "left")
    out = []
    for label, (name, type_name) in QUESTION_EXTRACT_FIELDS.items():
        data_type = StructType.fromDDL(f"v {type_name}").fields[0].dataType
        index = F.array_position(F.col("header"), label)
        text = F.when(index > 0, F.get(F.col("f"), (index - 1).cast("int")))
        out.append(parse_value(text, data_type).alias(name))
    return data.select(*out)

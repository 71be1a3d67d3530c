"""Incremental jobs with Structured Streaming.

Each job reads a table as a stream of Parquet files, keeps its state in Spark's state store, and
records its progress in a checkpoint folder, so it can be stopped and started again at any
point without losing or repeating input. Every run processes what is available and stops
(``availableNow``); running it again later picks up new files only.

Two sinks are used:

- Append-only results (de-duplicated events, ingested rows) go to Spark's Parquet file sink,
  whose commit log makes each micro-batch's files visible exactly once.
- Running aggregates are emitted in update mode into a change log: micro-batch ``n`` writes the
  rows it changed to ``changes/batch_id=n``, replacing that folder if the batch is replayed
  after a failure. The current result is, per key, the row of the latest batch.

No watermark is set: rows arriving late, however far behind, still count, so per-key state is
kept for the life of the job (the RocksDB state store keeps it off the JVM heap at scale).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.time import floor_div, micros_between, ntz
from quarry.operators.latest import latest_version
from quarry.operators.sessions import EPOCH, sessionize
from quarry.schemas import columns, schema
from quarry.sources.xml_dump import XML_FILES, file_matches, parse_record_lines

QUESTION = 1



def arriving(path: str) -> str:
    """``path`` as a pattern, which a stream may watch before anything is there.

    It matches one file of that name as well as a folder of part files, sub-folders included.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    return path if any(c in name for c in "*?[{") else f"{folder}/{{{name}}}"


def stream_source(
    spark: SparkSession,
    source_dir: str,
    table_schema: StructType,
    name: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``source_dir``, or in the table ``name`` there."""
    # Names of sub-folders are not columns; all columns are in the files.
    reader = spark.readStream.schema(table_schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(arriving(f"{source_dir.rstrip('/')}/{name}" if name else source_dir))


def _open_changelog(spark: SparkSession, out_dir: str, log_schema: StructType) -> None:
    """Start the log with an empty entry, so that it can be read before the first micro-batch."""
    empty = spark.createDataFrame([], log_schema)
    empty.write.mode("ignore").parquet(f"{out_dir}/changes/batch_id=-1")


def _changelog_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/changes/batch_id={batch_id}")

    return write


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def run_counts(aggregated: DataFrame, out_dir: str) -> None:
    """Run a streaming aggregate until caught up, logging changed rows per micro-batch."""
    _open_changelog(aggregated.sparkSession, out_dir, aggregated.schema)
    _run(
        aggregated.writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(out_dir))
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    )


def _snapshot_upto(spark: SparkSession, out_dir: str) -> int | None:
    """The last micro-batch folded into the newest snapshot, or None before the first one."""
    try:
        return spark.read.parquet(f"{out_dir}/snapshots").agg(F.max("upto")).first()[0]
    except AnalysisException:
        return None


def current_counts(
    spark: SparkSession, out_dir: str, key: Sequence[str], compact_every: int = 64
) -> DataFrame:
    """The current value of a logged aggregate: per key, the row of its latest batch.

    Reads the newest snapshot and only the change folders written after it (pruned by
    ``batch_id``). Once ``compact_every`` batches have accumulated past the snapshot, the
    current values are written as a new snapshot, so a long-running stream's reads stay
    proportional to its keys, not to its history.
    """
    upto = _snapshot_upto(spark, out_dir)
    changes = spark.read.parquet(f"{out_dir}/changes")
    batch_type = changes.schema["batch_id"].dataType
    if upto is not None:
        snapshot = spark.read.parquet(f"{out_dir}/snapshots/upto={upto}")
        changes = changes.where(F.col("batch_id") > upto).unionByName(
            snapshot.withColumn("batch_id", F.lit(upto).cast(batch_type))
        )
    current = latest_version(changes, list(key), order=("batch_id",))
    newest = changes.agg(F.max("batch_id")).first()[0]
    if newest is not None and newest - (upto if upto is not None else -1) >= compact_every:
        path = f"{out_dir}/snapshots/upto={newest}"
        current.drop("batch_id").write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    return current.drop("batch_id")


def _current_groups(
    spark: SparkSession, out_dir: str, key: Sequence[str], compact_every: int
) -> DataFrame:
    """Per key, all rows of the latest batch that emitted the key (several rows per key).

    Compacted like :func:`current_counts`: a snapshot every ``compact_every`` batches, and
    reads of the newest snapshot plus later batch folders only.
    """
    upto = _snapshot_upto(spark, out_dir)
    changes = spark.read.parquet(f"{out_dir}/changes")
    batch_type = changes.schema["batch_id"].dataType
    if upto is not None:
        snapshot = spark.read.parquet(f"{out_dir}/snapshots/upto={upto}")
        changes = changes.where(F.col("batch_id") > upto).unionByName(
            snapshot.withColumn("batch_id", F.lit(upto).cast(batch_type))
        )
    latest = changes.groupBy(*key).agg(F.max("batch_id").alias("batch_id"))
    current = changes.join(latest, [*key, "batch_id"])
    newest = changes.agg(F.max("batch_id")).first()[0]
    if newest is not None and newest - (upto if upto is not None else -1) >= compact_every:
        path = f"{out_dir}/snapshots/upto={newest}"
        current.drop("batch_id").write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).withColumn("batch_id", F.lit(newest).cast(batch_type))
    return current


def comments_stream_post_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    name: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 64,
) -> DataFrame:
    """Running comment counts per post over comments arriving as a stream."""
    comments = stream_source(spark, source_dir, schema("comments"), name, max_files_per_trigger)
    counts = comments.groupBy("post_id").agg(F.count(F.lit(1)).alias("comment_count"))
    run_counts(counts, out_dir)
    return current_counts(spark, out_dir, ["post_id"], compact_every).select("post_id", "comment_count")


def questions_stream_daily(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    name: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 64,
) -> DataFrame:
    """Questions per calendar day; an id counts once, on the day of its first arriving row.

    Spark's streaming de-duplication keeps some row of a key, not necessarily the first to arrive
    when one micro-batch holds several. Here every micro-batch logs the first row of each of its
    ids, in the order of arrival (file time, path, row), and of several micro-batches the earliest
    one counts.
    """
    posts = stream_source(spark, source_dir, schema("posts"), name, max_files_per_trigger)
    arrival = F.struct(
        F.col("_metadata.file_modification_time").alias("arrived"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.row_index").alias("row"),
    )
    questions = posts.where(F.col("post_type_id") == QUESTION).select(
        "id", F.to_date("creation_date").alias("day"), arrival.alias("arrival")
    )
    _open_changelog(spark, out_dir, StructType.fromDDL("id bigint, day date"))
    write = _changelog_writer(out_dir)

    def log_firsts(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy("id").agg(F.min_by("day", "arrival").alias("day")), batch_id)

    _run(
        questions.writeStream.foreachBatch(log_firsts).option(
            "checkpointLocation", f"{out_dir}/_checkpoint"
        )
    )
    log = spark.read.parquet(f"{out_dir}/changes")
    firsts = log.groupBy("id").agg(F.min_by("day", "batch_id").alias("day"))
    return firsts.groupBy("day").agg(F.count(F.lit(1)).alias("question_count"))


def badges_stream_daily_class(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    name: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 64,
) -> DataFrame:
    """Distinct awards per calendar day and class over badges arriving as a stream."""
    badges = stream_source(spark, source_dir, schema("badges"), name, max_files_per_trigger)
    daily = (
        badges.dropDuplicates(["id"])
        .groupBy(F.to_date("date").alias("day"), "class")
        .agg(F.count(F.lit(1)).alias("award_count"))
    )
    run_counts(daily, out_dir)
    return current_counts(spark, out_dir, ["day", "class"], compact_every).select("day", "class", "award_count")


def post_history_stream_dedup(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    name: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append revision events to a Parquet table, each event id once across restarts."""
    history = stream_source(
        spark, source_dir, schema("post_history"), name, max_files_per_trigger
    )
    _run(
        history.dropDuplicates(["id"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .option("path", f"{out_dir}/table")
    )
    return spark.read.schema(schema("post_history")).parquet(f"{out_dir}/table")


def posts_stream_ingest(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    name: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Ingest posts XML dump lines arriving as a stream into a typed table and a rejects table.

    Lines are parsed by the same rules as the batch ingest. Both tables are written by one
    file sink partitioned by status, so a micro-batch's good rows and rejects commit together.
    Returns ``(table, rejects)``.
    """
    lines = stream_source(
        spark,
        source_dir,
        StructType.fromDDL("file string, line_no bigint, line string"),
        name,
        max_files_per_trigger,
    )
    parsed = parse_record_lines(
        lines.where(file_matches(XML_FILES["posts"])), schema("posts")
    )
    staged = parsed.select(
        F.when(F.col("ok"), F.lit("good")).otherwise(F.lit("reject")).alias("status"),
        "file",
        "line_no",
        "line",
        *columns("posts"),
    )
    _run(
        staged.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("status")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .option("path", f"{out_dir}/table")
    )
    written = spark.read.schema(staged.schema).parquet(f"{out_dir}/table")
    table = written.where(F.col("status") == "good").select(*columns("posts"))
    rejects = written.where(F.col("status") == "reject").select("file", "line_no", "line")
    return table, rejects


DAY_MICROS = 86_400 * 1_000_000


def _sessions_of(times: Column, gap_micros: int) -> Column:
    """``start_micros, end_micros, comments`` of each run of times without a longer gap."""
    ordered = F.array_sort(times)
    starts = F.filter(
        F.sequence(F.lit(0), F.size(ordered) - 1),
        lambda i: (i == 0) | (F.get(ordered, i) - F.get(ordered, i - 1) > gap_micros),
    )

    def session(start: Column, number: Column) -> Column:
        stop = F.coalesce(F.get(starts, number + 1), F.size(ordered))
        return F.struct(
            F.get(ordered, start).alias("start_micros"),
            F.get(ordered, stop - 1).alias("end_micros"),
            (stop - start).cast("bigint").alias("comments"),
        )

    return F.transform(starts, session)


def commenter_sessions_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    name: str | None = None,
    max_files_per_trigger: int | None = None,
    gap_seconds: int = 1800,
    compact_every: int = 64,
) -> DataFrame:
    """Commenting sessions kept up to date while comments arrive, late ones included.

    The stream keeps, per user and day, the times of that day's comments, and logs the day's
    partial sessions when they change; a late comment joins, extends or bridges them. The current sessions stitch each user's partial sessions across
    day boundaries, by the same rule, with the skew-safe batch sessionizer, so the result
    equals sessionizing all comments at once. Returns ``user_id, session_start, session_end,
    comment_count``.
    """
    comments = stream_source(spark, source_dir, schema("comments"), name, max_files_per_trigger)
    events = comments.where(
        F.col("user_id").isNotNull() & F.col("creation_date").isNotNull()
    ).select("user_id", "id", micros_between(ntz(EPOCH), F.col("creation_date")).alias("t"))
    events = events.withColumn("bucket", floor_div(F.col("t"), DAY_MICROS).cast("bigint"))
    days = events.dropDuplicates(["id"]).groupBy("user_id", "bucket").agg(
        F.collect_list("t").alias("times")
    )
    # Sessions are found when a day is written, once for every changed day.
    partials = days.select(
        "user_id", "bucket", F.inline(_sessions_of(F.col("times"), gap_seconds * 1_000_000))
    )
    run_counts(partials, out_dir)
    current = _current_groups(spark, out_dir, ["user_id", "bucket"], compact_every)
    epoch = ntz(EPOCH)
    pieces = current.select(
        "user_id",
        "start_micros",
        F.timestamp_add("MICROSECOND", F.col("start_micros"), epoch).alias("start"),
        F.timestamp_add("MICROSECOND", F.col("end_micros"), epoch).alias("end"),
        "comments",
    )
    sessions = sessionize(
        pieces, "user_id", "start", "start_micros", gap_seconds, end="end", weight="comments"
    )
    return sessions.withColumnRenamed("event_count", "comment_count")

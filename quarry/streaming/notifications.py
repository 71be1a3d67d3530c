"""Telling post owners of new comments while posts and comments both arrive as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.schemas import schema
from quarry.streaming.jobs import stream_source

COMMENT = ("id", "post_id", "user_id", "text", "creation_date")
ARRIVED = (
    "id bigint, post_id bigint, user_id bigint, text string, creation_date timestamp_ntz, "
    "owner_user_id bigint, batch_id bigint, kind string"
)
NOTIFICATIONS = (
    "owner_user_id bigint, comment_id bigint, post_id bigint, user_id bigint, text string, "
    "creation_date timestamp_ntz"
)


def notifications(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """One row per comment and owner of its post.

    Owners are not told of their own comments. A post version with another owner tells that one,
    too. Repeated comments and further versions of a post add nothing.
    """
    said = comments.dropDuplicates(["id"]).select(
        F.col("id").alias("comment_id"), "post_id", "user_id", "text", "creation_date"
    )
    owners = (
        posts.where("owner_user_id IS NOT NULL")
        .select(F.col("id").alias("post_id"), "owner_user_id")
        .distinct()
    )
    told = said.join(owners, "post_id")
    others = F.col("user_id").isNull() | (F.col("user_id") != F.col("owner_user_id"))
    return told.where(others).select(*[field.split()[0] for field in NOTIFICATIONS.split(", ")])


def _unseen(rows: DataFrame, earlier: DataFrame, *key: str) -> DataFrame:
    """``rows`` whose key is not among the ``earlier`` ones; nulls are equal."""
    seen = earlier.select(*[F.col(name).alias(f"seen_{name}") for name in key])
    same = [F.col(name).eqNullSafe(F.col(f"seen_{name}")) for name in key]
    return rows.join(seen, same, "left_anti")


def new_notifications(arrived: DataFrame, batch_id: int) -> DataFrame:
    """What a micro-batch adds: its comments on all posts so far, earlier ones on its posts."""
    comments, posts = (
        arrived.where((F.col("kind") == kind) & (F.col("batch_id") <= batch_id))
        for kind in ("comment", "post")
    )
    now, before = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
    said = _unseen(comments.where(now), comments.where(before), "id")
    owned = _unseen(posts.where(now), posts.where(before), "id", "owner_user_id")
    return notifications(said, posts).union(notifications(comments.where(before), owned))


def comment_notifications_stream(
    spark: SparkSession,
    comments_path: str,
    posts_path: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append notifications to ``out_dir/table`` until caught up; returns all written so far.

    Neither table needs to exist yet. Run again with the same ``out_dir``, the stream goes on where
    it stopped. Either side may come first by any distance: what arrived is kept for good in
    ``out_dir/arrived``, as files, so that waiting rows take no memory. A micro-batch has a folder
    of its own in both places, which is replaced if it has to be repeated after a failure.
    """
    comments = stream_source(spark, comments_path, schema("comments"), None, max_files_per_trigger)
    posts = stream_source(spark, posts_path, schema("posts"), None, max_files_per_trigger)
    arriving = comments.select(*COMMENT, F.lit("comment").alias("kind")).unionByName(
        posts.where("owner_user_id IS NOT NULL").select(
            "id", "owner_user_id", F.lit("post").alias("kind")
        ),
        allowMissingColumns=True,
    )
    empty = spark.createDataFrame([], NOTIFICATIONS)
    empty.write.mode("ignore").parquet(f"{out_dir}/table/batch_id=-1")

    def tell(batch: DataFrame, batch_id: int) -> None:
        log = f"{out_dir}/arrived"
        batch.write.mode("overwrite").partitionBy("kind").parquet(f"{log}/batch_id={batch_id}")
        # Read in the caller's session, whose joins adapt to busy posts and to small batches.
        arrived = spark.read.schema(ARRIVED).parquet(log)
        new_notifications(arrived, batch_id).write.mode("overwrite").parquet(
            f"{out_dir}/table/batch_id={batch_id}"
        )

    (
        arriving.writeStream.foreachBatch(tell)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(NOTIFICATIONS).parquet(f"{out_dir}/table").drop("batch_id")


COMMENT_NOTIFICATIONS_SQL = """
SELECT DISTINCT p.owner_user_id, c.id AS comment_id, c.post_id, c.user_id, c.text, c.creation_date
FROM comments c JOIN posts p ON p.id = c.post_id
WHERE p.owner_user_id IS NOT NULL AND p.owner_user_id IS DISTINCT FROM c.user_id
"""

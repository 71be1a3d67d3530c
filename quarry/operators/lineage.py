"""Cutting long lineage: computing a DataFrame once and keeping it in the checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import new_output_dir

ADAPTIVE = "spark.sql.adaptive.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the session's checkpoint folder, computing it once.

    ``checkpoint()`` alone runs its input twice, once to count and once to write the files, so
    the rows are cached for the length of the checkpoint. The checkpoint keeps the partitioning
    of ``df`` (later aggregates and joins on the same keys then need no shuffle, and a lost
    executor recomputes nothing before the checkpoint) only when its plan is not adaptive: an
    adaptive plan reports no partitioning until it has run. Adaptive execution is therefore
    switched off while this one job is planned and run, and restored afterwards; the queries
    that read the checkpoint are planned adaptively as usual.
    """
    spark = df.sparkSession
    previous = spark.conf.get(ADAPTIVE)
    spark.conf.set(ADAPTIVE, "false")
    try:
        cached = df.persist()
        written = cached.checkpoint(eager=True)
        cached.unpersist()
    finally:
        spark.conf.set(ADAPTIVE, previous)
    return written


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    The work behind ``df`` then runs once and adaptively, however often the result is used, and a
    lost executor costs no more than reading the files again.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

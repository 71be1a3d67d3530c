"""From raw documents to training sequences, in five stages.

Toxic documents are rejected, exact and near copies dropped, passages that other documents hold
too are cut out, and what is left is packed into sequences. Every stage reads the table that the
one before has written, and decides on that input alone.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exact_dedup import drop_copies
from quarry.llm.near_dedup import drop_near_copies
from quarry.llm.packing import pack_documents
from quarry.llm.queries import toxicity_model
from quarry.llm.repeats import readable, remove_repeats
from quarry.llm.tables import limit_batches, staged
from quarry.llm.toxicity import predict_severity
from quarry.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose highest severity grade is not likely."""
    limit_batches(spark)
    model = toxicity_model(docs, spark, sf_dir)
    chance = predict_severity(model, F.col("text"))["top_chance"]
    return docs.where(chance < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near-duplicates."""
    limit_batches(spark)
    return drop_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that also start earlier in the corpus.

    ``n_chars`` is counted anew where the table has it. A document of which nothing is left stays,
    as an empty one; packing makes a single end token of it.
    """
    limit_batches(spark)
    # The operator adds a column named repeats; one of the table's own steps aside for it.
    aside = next(name for i in count() if (name := f"repeats{i}") not in docs.columns)
    found = remove_repeats(docs.withColumnRenamed("repeats", aside))
    changed = F.col("repeats.n_removed") > 0
    text = F.when(changed, readable(F.col("repeats.kept"))).otherwise(F.col("text"))
    found = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        size = F.when(changed, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
        found = found.withColumn("n_chars", size)
    found = found.drop("repeats").withColumnRenamed(aside, "repeats")
    return found.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 1024."""
    limit_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_similar),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

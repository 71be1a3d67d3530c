"""Named queries over the corpus tables, each taking ``(spark, data_dir)``.

``documents`` holds ``doc_id, text, lang, source, n_chars``; ``labels`` grades some of them;
``embeddings`` holds vectors. Every query reads its whole table. The operators return texts, ids
and spans; the queries reduce those to ids, counts and digests that can be compared and stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    alignment,
    bpe,
    exact_dedup,
    fill_middle,
    language_id,
    licenses,
    line_dedup,
    near_dedup,
    packing,
    repeats,
    token_counts,
    toxicity,
    vector_dedup,
)
from quarry.llm.tables import limit_batches
from quarry.sources.tables import read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_batches(spark)
    return read_table(spark, data_dir, "documents")


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, counted on the encoding of the whole document."""
    docs = _documents(spark, data_dir)
    return docs.select(
        "doc_id", F.inline(token_counts.section_tokens(spark, F.col("text")))
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode the ids again, with digests of both."""
    encoded = _documents(spark, data_dir).select(
        "doc_id", bpe.bpe_encode(spark, F.col("text")).alias("ids")
    )
    decoded = encoded.withColumn("decoded", bpe.bpe_decode(spark, F.col("ids")))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 1024 tokens."""
    return _piece_digests(packing.pack_documents(_documents(spark, data_dir)))


def _piece_digests(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the document that stands for all equal texts."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return exact_dedup.mark_copies(docs).select("doc_id", "copies.*")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    docs = licenses.scan_licenses(_documents(spark, data_dir).select("doc_id", "text"))
    places, notices = F.col("licenses.places"), F.col("licenses.notices")
    starts = F.transform(places, lambda place: place["at"])

    def joined(labels: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(labels)))

    named = F.transform(places, lambda place: place["label"])
    return docs.select(
        "doc_id",
        "licenses.n_words",
        F.size(places).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, F.transform(notices, lambda n: n["label"]))).alias("labels"),
        F.coalesce(
            F.array_max(F.transform(notices, lambda n: n["score"])),
            F.when(F.size(places) > 0, 0.5).otherwise(0.0),
        ).alias("score"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them.

    Documents are held out by a checksum of their id. Labels are used for training only.
    """
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(
        F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False)
    )
    net = language_id.train(docs.where(~held_out).select("text", "lang"))
    found = language_id.predict_language(net, F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id",
        "held_out",
        F.col("found.language").alias("lang_pred"),
        F.col("found.score").alias("score"),
    )


def toxicity_model(
    docs: DataFrame, spark: SparkSession, data_dir: str
) -> toxicity.OrdinalModel | None:
    """The severity model learned from the graded documents of ``docs``."""
    grades = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    return toxicity.train(docs.select("doc_id", "text"), grades)


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, and whether the highest grade is likely."""
    docs = _documents(spark, data_dir)
    found = toxicity.predict_severity(toxicity_model(docs, spark, data_dir), F.col("text"))
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id",
        F.col("found.severity").alias("severity"),
        (F.col("found.top_chance") >= 0.5).alias("toxic"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents on shingles of four words."""
    found = near_dedup.near_copies(_documents(spark, data_dir), words=4)
    return found.withColumnRenamed("id", "doc_id")


def near_vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.9."""
    found = vector_dedup.near_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumnRenamed("id", "vec_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without strings of 100 bytes that also start earlier in the corpus."""
    docs = repeats.remove_repeats(_documents(spark, data_dir).select("doc_id", "text"))
    kept = F.col("repeats.kept")
    return docs.select(
        "doc_id",
        (F.octet_length(kept) + F.col("repeats.n_removed")).alias("n_bytes"),
        "repeats.n_removed",
        "repeats.n_spans",
        F.sha2(kept, 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that an earlier document holds too."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    lines = F.col("lines")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id",
        lines["n_lines"].alias("n_lines"),
        lines["n_dropped"].alias("n_dropped"),
        F.sha2(lines["kept"], 256).alias("kept_sha256"),
    )


def middles_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, and the text restored from it."""
    docs = fill_middle.fill_in_middle(_documents(spark, data_dir).select("doc_id", "text"))
    fim = F.col("fim")
    return docs.select(
        "doc_id",
        fim["n_units"].alias("n"),
        fim["form"].alias("form"),
        fim["prefix_chars"].alias("prefix_chars"),
        fim["middle_chars"].alias("middle_chars"),
        F.sha2(fim["output"], 256).alias("output_sha256"),
        F.sha2(fill_middle.restore_text(fim["output"], fim["form"]), 256).alias("restored_sha256"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of every document by two tokenizers correspond."""
    docs = _documents(spark, data_dir)
    return alignment.align_tokens(docs, keep_groups=False).drop("groups")

"""Byte-level BPE vocabularies in rank files: a base64 token and its rank on each line."""

from __future__ import annotations

import base64
import os

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
RANK_FILE = "byte_bpe_50k.tiktoken"


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes to rank. ``path`` defaults to the 50k vocabulary in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def share_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary for the executors: a fixed table of a few megabytes."""
    return spark.sparkContext.broadcast(load_ranks(path))


def tokenizer(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """An encoder that treats the text of special tokens as ordinary text."""
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

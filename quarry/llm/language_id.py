"""Language identification by a convolutional network over bytes.

A text's UTF-8 bytes are cut into windows of fixed length. Filters of several widths slide over a
window, each filter's largest response is kept, and a softmax layer turns these responses into
language probabilities. The network is small and trained in numpy. For prediction its filters are
compiled into tables by pairs of bytes, so that a response is a sum of table rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 4, 6)
FILTERS = 16
BATCH = 64


def windows_of(data: bytes) -> np.ndarray:
    """The bytes of a text as rows of ``WINDOW`` bytes; the last row is filled with zeros."""
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


def respond(codes: np.ndarray, filters: np.ndarray, width: int, step: int) -> np.ndarray:
    """Responses ``(window, place, filter)``: the sum of the filters' rows for each code."""
    places = WINDOW - width + 1
    total = np.take(filters[0], codes[:, :places], axis=0)
    for i in range(1, len(filters)):
        total += np.take(filters[i], codes[:, i * step : i * step + places], axis=0)
    return total


class ByteNet:
    """The network: one filter bank ``(width, 256, FILTERS)`` per width and a softmax layer."""

    def __init__(self, languages: list[str], seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        self.languages = languages
        self.banks = [
            random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS
        ]
        self.weights = np.zeros((FILTERS * len(WIDTHS), len(languages)), np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 6, seed: int = 7) -> None:
        """Minimise cross-entropy with Adagrad; only a filter's best place has a gradient."""
        random = np.random.default_rng(seed)
        parameters = [*self.banks, self.weights, self.bias]
        squares = [np.full_like(p, 1e-3) for p in parameters]
        for _ in range(epochs):
            order = random.permutation(len(windows))
            for first in range(0, len(order), BATCH):
                chosen = order[first : first + BATCH]
                x, rows = windows[chosen], np.arange(len(chosen))
                pooled, places = [], []
                for bank, width in zip(self.banks, WIDTHS, strict=True):
                    response = respond(x, bank, width, 1)
                    places.append(response.argmax(1))
                    pooled.append(response.max(1))
                hidden = np.concatenate(pooled, 1)
                error = softmax(hidden @ self.weights + self.bias)
                error[rows, labels[chosen]] -= 1
                error /= len(chosen)
                back = error @ self.weights.T
                gradients = [np.zeros_like(bank) for bank in self.banks]
                for i, (width, place) in enumerate(zip(WIDTHS, places, strict=True)):
                    part = back[:, i * FILTERS : (i + 1) * FILTERS]
                    for k in range(width):
                        code = x[rows[:, None], place + k]
                        np.add.at(gradients[i][k], (code, np.arange(FILTERS)[None, :]), part)
                gradients += [hidden.T @ error, error.sum(0)]
                for p, g, s in zip(parameters, gradients, squares, strict=True):
                    s += g * g
                    p -= 0.1 * g / np.sqrt(s)

    def tables(self) -> list[np.ndarray]:
        """The filter banks by pairs of bytes: ``(width / 2, 65536, FILTERS)``."""
        return [
            np.stack([
                (bank[i][:, None, :] + bank[i + 1][None, :, :]).reshape(65536, FILTERS)
                for i in range(0, len(bank), 2)
            ])
            for bank in self.banks
        ]


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


class Predictor:
    """Language probabilities of texts from a trained network."""

    def __init__(self, net: ByteNet) -> None:
        self.net, self.tables = net, net.tables()

    def scores(self, windows: np.ndarray) -> np.ndarray:
        out = []
        for first in range(0, len(windows), BATCH):
            x = windows[first : first + BATCH]
            pairs = (x[:, :-1].astype(np.int32) << 8) | x[:, 1:]
            hidden = [
                respond(pairs, table, width, 2).max(1)
                for table, width in zip(self.tables, WIDTHS, strict=True)
            ]
            out.append(np.concatenate(hidden, 1) @ self.net.weights + self.net.bias)
        return np.concatenate(out)

    def predict(self, texts: list[str]) -> np.ndarray:
        """Probabilities ``(text, language)`` from the mean score of each text's windows."""
        parts = [windows_of(text.encode()) for text in texts]
        starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
        sums = np.add.reduceat(self.scores(np.concatenate(parts)), starts, axis=0)
        return softmax(sums / np.array([len(p) for p in parts])[:, None])


def train(
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    texts_per_language: int = 600,
    pieces_per_text: int = 8,
) -> ByteNet | None:
    """Fit the network on a bounded sample of labelled texts.

    The sample holds at most ``texts_per_language`` texts of each language, chosen by a hash of
    the text, and of each text ``pieces_per_text`` pieces spread over its whole length. Rows
    without text or language are left out; the result is None when no row is left.
    """
    text, language = F.col(text_column), F.col(language_column).cast("string")
    rank = F.row_number().over(Window.partitionBy("language").orderBy("hash", "text"))
    size = F.length("text")
    spread = F.transform(
        F.sequence(F.lit(0), F.lit(pieces_per_text - 1)),
        lambda i: F.substring("text", (1 + i * size / pieces_per_text).cast("int"), F.lit(WINDOW)),
    )
    sample = (
        labelled.where(language.isNotNull() & text.rlike(r"\p{L}"))
        .select(language.alias("language"), text.alias("text"), F.xxhash64(text).alias("hash"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= texts_per_language)
        .select("language", F.explode(F.array_distinct(spread)).alias("piece"), "hash")
        .orderBy("language", "hash", "piece")
        .collect()
    )
    if not sample:
        return None
    net = ByteNet(sorted({row["language"] for row in sample}))
    index = {name: i for i, name in enumerate(net.languages)}
    net.fit(
        np.concatenate([windows_of(row["piece"].encode())[:1] for row in sample]),
        np.array([index[row["language"]] for row in sample]),
    )
    return net


def predict_language(net: ByteNet | None, text: Column) -> Column:
    """A struct ``language, score`` for each text, judged by all of its windows.

    Text that is null or has no letter is ``und`` with score 0, and so is every text when there
    is no network because nothing was labelled.
    """
    kind = "struct<language:string,score:double>"
    unknown = F.struct(F.lit("und").alias("language"), F.lit(0.0).alias("score")).cast(kind)
    if net is None:
        return unknown

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predictor = Predictor(net)
        for batch in batches:
            names, scores = [], []
            for first in range(0, len(batch), BATCH):
                texts = [value.as_py() or "" for value in batch.slice(first, BATCH)]
                found = predictor.predict(texts)
                names += [net.languages[i] for i in found.argmax(1)]
                scores += found.max(1).tolist()
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["language", "score"],
            )

    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, F.arrow_udf(predict, kind)(text)).otherwise(unknown)

"""Severity of toxic language by cumulative-link ordinal regression.

Severity is a grade from 0 upwards. The model gives each feature, a word or the start of a word,
one weight, adds up the weights of a text's distinct features, and compares the sum with ordered thresholds, one between each two
grades; the probability of being at or above a grade is logistic. All thresholds share the word
weights, so that rare severe texts profit from what the milder ones teach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# All ASCII characters but letters separate words.
GAPS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
GAP_PATTERN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"


def features_of(text: str) -> set[bytes]:
    """The distinct lower-case words of a whole text, and their first four and five bytes.

    Starts are marked by a leading ``^``; they carry over to other forms of a word.
    """
    words = set(text.lower().encode().translate(GAPS).split())
    starts = {word[:5] for word in words}
    starts |= {start[:4] for start in starts}
    return words | {b"^" + start for start in starts}


@dataclass
class OrdinalModel:
    """Word weights, ordered thresholds and the grades between them."""

    weights: dict[bytes, float]
    thresholds: np.ndarray

    def chances(self, texts: list[str]) -> np.ndarray:
        """The probability of each grade, ``(text, grade)``."""
        get, known = self.weights.__getitem__, self.weights.keys()
        sums = np.array([sum(map(get, sorted(features_of(text) & known))) for text in texts])
        return grade_chances(sums, self.thresholds)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def grade_chances(sums: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    below = logistic(thresholds[None, :] - sums[:, None])
    edges = np.zeros((len(sums), 1))
    return np.diff(np.concatenate([edges, below, edges + 1], axis=1), axis=1)


def fit(
    rows: list[np.ndarray], grades: np.ndarray, n_words: int, penalty: float = 0.0005,
    steps: int = 400,
) -> tuple[np.ndarray, np.ndarray]:
    """Word weights and thresholds of greatest penalised likelihood, by Adam.

    ``rows`` lists the word numbers of each text. The thresholds stay ordered because each is
    the one before plus the exponential of a free parameter.
    """
    top = int(grades.max())
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    word = np.concatenate([np.asarray(r, int) for r in rows])
    share = [np.clip((grades <= k).mean(), 0.001, 0.999) for k in range(top)]
    first = np.log(share[0] / (1 - share[0]))
    x = np.concatenate([np.zeros(n_words), [first], np.zeros(top - 1)])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    line = np.arange(len(rows))
    for step in range(1, steps + 1):
        weights, gaps = x[:n_words], np.exp(x[n_words + 1 :])
        thresholds = x[n_words] + np.concatenate([[0], np.cumsum(gaps)])
        sums = np.bincount(owner, weights[word], len(rows))
        below = logistic(thresholds[None, :] - sums[:, None])
        slope = below * (1 - below)
        zeros = np.zeros((len(rows), 1))
        upper, lower = np.hstack([below, zeros + 1]), np.hstack([zeros, below])
        slope_up, slope_low = np.hstack([slope, zeros]), np.hstack([zeros, slope])
        chance = np.maximum(upper - lower, 1e-9)[line, grades]
        up, low = slope_up[line, grades] / chance, slope_low[line, grades] / chance
        by_threshold = np.zeros(top)
        np.add.at(by_threshold, np.minimum(grades, top - 1), -up * (grades < top))
        np.add.at(by_threshold, np.maximum(grades - 1, 0), low * (grades > 0))
        by_word = np.bincount(word, (up - low)[owner], n_words)
        tails = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([by_word, [tails[0]], tails[1:] * gaps]) / len(rows)
        gradient[:n_words] += penalty * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        x -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return x[:n_words], x[n_words] + np.concatenate([[0], np.cumsum(np.exp(x[n_words + 1 :]))])


def train(
    docs: DataFrame,
    grades: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    grade_column: str = "grade",
    max_texts: int = 6000,
    max_features: int = 8000,
) -> OrdinalModel | None:
    """Fit the model on at most ``max_texts`` graded texts, chosen by a hash of their ids.

    Features are used whose frequency differs between grade 0 and higher grades by more than
    three standard errors, at most ``max_features`` of them. Rows without id, text or grade are left out; the result is None when the rest has
    only one grade.
    """
    graded = grades.select(
        F.col(id_column).alias("id"), F.col(grade_column).cast("int").alias("grade")
    ).dropna()
    chosen = graded.orderBy(F.xxhash64("id"), "id", "grade").limit(max_texts)
    words = F.array_distinct(F.split(F.lower(F.col(text_column)), GAP_PATTERN))
    sample = (
        docs.where(F.col(text_column).isNotNull())
        .select(F.col(id_column).alias("id"), F.concat_ws(" ", words).alias("words"))
        .join(F.broadcast(chosen), "id")
        .select("grade", "words")
    )
    number: dict[bytes, int] = {}
    grades_found, rows = [], []
    for row in sample.toLocalIterator():
        found = [number.setdefault(name, len(number)) for name in features_of(row["words"])]
        grades_found.append(row["grade"])
        rows.append(np.array(found, np.int32))
    grade = np.array(grades_found, int)
    if len(set(grades_found)) < 2:
        return None
    flat = np.concatenate(rows)
    is_severe = np.repeat(grade > 0, [len(row) for row in rows])
    severe = np.bincount(flat[is_severe], minlength=len(number))
    mild = np.bincount(flat[~is_severe], minlength=len(number))
    gap = np.abs(np.sqrt(severe / (grade > 0).sum()) - np.sqrt(mild / max(1, (grade == 0).sum())))
    noise = 0.5 * np.sqrt(1 / (grade > 0).sum() + 1 / max(1, (grade == 0).sum()))
    telling = [name for name, i in number.items() if gap[i] > 3 * noise]
    names = sorted(telling, key=lambda name: (-gap[number[name]], name))[:max_features]
    column = np.full(len(number), -1)
    column[[number[name] for name in names]] = np.arange(len(names))
    used = [column[row] for row in rows]
    weights, thresholds = fit([row[row >= 0] for row in used], grade, len(names))
    return OrdinalModel(dict(zip(names, weights.tolist(), strict=True)), thresholds)


def predict_severity(model: OrdinalModel | None, text: Column) -> Column:
    """A struct ``severity, grade, top_chance`` for each whole text.

    ``severity`` is the expected grade, ``grade`` the most likely one and ``top_chance`` the
    probability of the highest. Null text counts as empty. Without a model everything is 0.
    """
    kind = "struct<severity:double,grade:int,top_chance:double>"
    if model is None:
        nothing = F.lit(0).cast("double")
        return F.struct(nothing, F.lit(0), nothing).cast(kind)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [
                model.chances([value.as_py() or "" for value in batch.slice(first, 256)])
                for first in range(0, len(batch), 256)
            ]
            chances = np.concatenate(found) if found else np.zeros((0, len(model.thresholds) + 1))
            severity = chances @ np.arange(chances.shape[1])
            yield pa.StructArray.from_arrays(
                [
                    pa.array(severity, pa.float64()),
                    pa.array(chances.argmax(1), pa.int32()),
                    pa.array(chances[:, -1], pa.float64()),
                ],
                ["severity", "grade", "top_chance"],
            )

    return F.arrow_udf(predict, kind)(text)

"""Toxicity grades by cumulative-link ordinal regression on the words of a text."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import first_per_class, map_documents, texts_of

BUCKETS = 1 << 20
GRADES = 4  # 0 is clean, 3 is worst
# ASCII characters other than letters and digits part words.
_PARTS = bytes(i if i >= 128 or chr(i).isalnum() else 32 for i in range(256))


_STEM = 5


def words_of(text: bytes) -> set[bytes]:
    """The text's words, and the first bytes of longer ones, which the forms of a word share."""
    words = set(text.lower().translate(_PARTS).split())
    return words | {word[:_STEM] + b"-" for word in words if len(word) > _STEM}


def bucket(word: bytes) -> int:
    return zlib.crc32(word) % BUCKETS


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    """P(grade > k) = sigmoid(sum of the weights of a text's features - thresholds[k]): one
    set of weights for all thresholds. ``weights`` holds the features that matter by bucket."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def exceed(self, text: bytes) -> np.ndarray:
        """The chances that the text's grade is above 0, 1, ..."""
        # In order of bucket, so that equal texts get equal sums.
        met = sorted({b for b in map(bucket, words_of(text)) if b in self.weights})
        return sigmoid(sum(self.weights[b] for b in met) - self.thresholds)


def fit_cumulative_link(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, features: int, steps: int = 1500, rate: float = 0.5, shrink: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds that make the ``grades`` likely, by gradient ascent with
    a step size for each parameter. (rows[i], columns[i]) are the features that are present."""
    weights, cuts = np.zeros(features), np.linspace(0.5, 1.5, GRADES - 1)
    seen_w, seen_c = np.full(features, 1e-8), np.full(GRADES - 1, 1e-8)
    at = np.arange(len(grades))
    for _ in range(steps):
        score = np.bincount(rows, weights[columns], len(grades))
        below = np.hstack([np.zeros((len(grades), 1)), sigmoid(cuts - score[:, None]), np.ones((len(grades), 1))])
        high, low = below[at, grades + 1], below[at, grades]
        likely = np.maximum(high - low, 1e-9)
        slope_w = np.bincount(columns, (high + low - 1)[rows], features) / len(grades) - shrink * weights
        steep = below * (1 - below) / likely[:, None]
        slope_c = np.array([(((grades == k) * 1.0 - (grades == k + 1)) * steep[:, k + 1]).mean() for k in range(GRADES - 1)])
        seen_w += slope_w**2
        seen_c += slope_c**2
        weights += rate * slope_w / np.sqrt(seen_w)
        cuts = np.maximum.accumulate(cuts + rate * slope_c / np.sqrt(seen_c))
    return weights, cuts


def fit(toxic: np.ndarray, found: list[np.ndarray], most_features: int = 4096) -> SeverityModel:
    """Learn from the word buckets of each example and whether it is ``toxic``.

    The features are the buckets whose odds of being in a toxic example are surely (by three
    standard errors) over three times, or under a third of, the odds of being in a clean one,
    the clearest first. The labels only tell toxic from clean, so a toxic example's grade
    comes from how many features speak for toxicity: the
    lower, middle or upper third of the toxic examples.
    """
    rows, columns = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found)
    bad, good = (np.bincount(columns[toxic[rows] == side], minlength=BUCKETS) + 0.5 for side in (True, False))
    rest_bad, rest_good = toxic.sum() + 1 - bad, (~toxic).sum() + 1 - good
    odds = np.log(bad / rest_bad) - np.log(good / rest_good)
    sure = np.abs(odds) - 3 * np.sqrt(1 / bad + 1 / rest_bad + 1 / good + 1 / rest_good)
    chosen = np.argsort(-sure, kind="stable")[:most_features]
    chosen = chosen[sure[chosen] > np.log(3)]
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))
    known = place[columns] >= 0
    rows, columns = rows[known], place[columns[known]]
    speaking = np.bincount(rows[odds[chosen][columns] > 0], minlength=len(found))
    thirds = np.quantile(speaking[toxic], [1 / 3, 2 / 3]) if toxic.any() else [0, 0]
    grades = np.where(toxic, 1 + (speaking > thirds[0]) + (speaking > thirds[1]), 0)
    weights, cuts = fit_cumulative_link(rows, columns, grades, len(chosen))
    return SeverityModel(dict(zip(chosen.tolist(), weights.tolist())), cuts)


def train_severity_model(docs: DataFrame, labels: DataFrame, most_per_class: int = 8000) -> SeverityModel | None:
    """Fit a model to the documents that ``labels`` (doc_id, toxic) covers, at most
    ``most_per_class`` toxic and as many clean ones, chosen by a hash of doc_id. None if
    there is no labelled document."""
    chosen = labels.select("doc_id", (F.col("toxic") > 0).alias("toxic")).where("toxic IS NOT NULL")
    chosen = first_per_class(chosen, "toxic", most_per_class)

    def count(batch: pa.RecordBatch) -> dict:
        found = [np.array(sorted(set(map(bucket, words_of(t)))), np.int32).tobytes() for t in texts_of(batch)]
        return {"doc_id": batch.column("doc_id"), "toxic": batch.column("toxic"), "found": found}

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = map_documents(sample, count, "doc_id long, toxic boolean, found binary").orderBy("doc_id").collect()
    if not rows:
        return None
    return fit(np.array([r["toxic"] for r in rows]), [np.frombuffer(r["found"], np.int32) for r in rows])


def grade_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document: doc_id, severity (the expected grade, 0 to 3), grade (the
    most severe one that is more likely reached than not) and toxic (grade above 0).

    Whole texts are graded, by their words alone. A null or empty text is graded as one
    without known words; without any labelled document all severities are 0. Other columns
    are ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train_severity_model(docs, labels))

    def grade(batch: pa.RecordBatch) -> dict:
        none = np.zeros(GRADES - 1)
        found = np.array([shared.value.exceed(t) if shared.value else none for t in texts_of(batch)])
        return {"doc_id": batch.column("doc_id"), "severity": found.sum(axis=1), "grade": (found > 0.5).sum(axis=1).astype(np.int32)}

    graded = map_documents(docs.select("doc_id", "text"), grade, "doc_id long, severity double, grade int")
    return graded.withColumn("toxic", F.col("grade") > 0)

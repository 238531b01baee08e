"""Language identification by averaged embeddings of hashed subwords."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import first_per_class, map_documents, texts_of

BUCKETS = 1 << 16
UNKNOWN = "und"
_SLICE = 1 << 20
_ASCII_LETTER = re.compile(rb"[A-Za-z]")
# Byte values after lower-casing A-Z; ASCII characters that are no letters end a word.
_FOLD = np.array([0 if i < 128 and not chr(i).isalpha() else ord(chr(i).lower()) if i < 128 else i for i in range(256)], np.uint32)


def has_letter(text: bytes) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def subwords(text: bytes) -> np.ndarray:
    """Buckets of all runs of 2 to 4 bytes inside a word, word ends included as one byte."""
    octets = _FOLD[np.frombuffer(b" " + text + b" ", np.uint8)]
    inside = octets != 0
    found, run = [], octets
    for n in (2, 3, 4):
        run = run[:-1] * np.uint32(0x01000193) ^ octets[n - 1 :]
        if n == 2:
            good = inside[:-1] | inside[1:]
        else:
            good = inside[1 : len(run) + 1].copy()
            for i in range(2, n - 1):
                good &= inside[i : len(run) + i]
        found.append((run * np.uint32(0x9E3779B1) >> np.uint32(16))[good])
    return np.concatenate(found)


def _slices(text: bytes) -> list[bytes]:
    return [text[at : at + _SLICE] for at in range(0, len(text), _SLICE)]


@dataclass
class LanguageModel:
    """``scores[bucket, language]`` is the product of a subword's embedding and the softmax
    weights: the mean over a text's subwords, plus ``bias``, gives the text's logits."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, text: bytes) -> tuple[str, float]:
        """The most likely language and its calibrated probability."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        total, count = np.zeros(len(self.languages)), 0
        for part in _slices(text):
            buckets = subwords(part)
            total += self.scores.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
            count += len(buckets)
        chances = softmax((total / max(count, 1) + self.bias) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit(examples: list[tuple[str, np.ndarray, np.ndarray]], dimensions: int = 16, epochs: int = 8, rate: float = 0.5, seed: int = 3) -> LanguageModel:
    """Stochastic gradient descent on (language, buckets, share of each bucket) examples.
    Every fifth example is left out of it and sets the softmax temperature instead."""
    languages = sorted({language for language, _, _ in examples})
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (BUCKETS, dimensions))
    weights, bias = np.zeros((dimensions, len(languages))), np.zeros(len(languages))
    order = rng.permutation(len(examples))
    spared, used = order[::5], np.setdiff1d(order, order[::5]) if len(order) > 5 * len(languages) else order
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(used):
            language, buckets, shares = examples[i]
            mean = shares @ embedding[buckets]
            error = softmax(mean @ weights + bias)
            error[languages.index(language)] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            # Shares are small, so the embeddings take a longer step.
            embedding[buckets] -= 20 * step * np.outer(shares, back)
    model = LanguageModel(languages, (embedding @ weights).astype(np.float32), bias)
    if len(spared):
        logits = np.array([shares @ model.scores[buckets] + bias for _, buckets, shares in (examples[i] for i in spared)])
        truth = [languages.index(examples[i][0]) for i in spared]
        fits = {t: -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in np.geomspace(0.2, 5, 33)}
        model.temperature = float(min(fits, key=fits.get))
    return model


def train_language_model(labelled: DataFrame, most_per_language: int = 400) -> LanguageModel:
    """Fit a model to the rows of ``labelled`` (doc_id, text, lang) that have both text and
    lang, at most ``most_per_language`` of each language, chosen by a hash of doc_id. The
    executors count the subwords of the chosen rows' whole texts; the driver gets the counts."""
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    chosen = first_per_class(known.select("doc_id", "lang"), "lang", most_per_language)
    sample = known.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def count(batch: pa.RecordBatch) -> dict:
        buckets, shares = [], []
        for text in texts_of(batch):
            counts = np.zeros(BUCKETS, np.int64)
            for part in _slices(text):
                counts += np.bincount(subwords(part), minlength=BUCKETS)
            met = np.flatnonzero(counts)
            buckets.append(met.astype(np.uint16).tobytes())
            shares.append((counts[met] / max(counts.sum(), 1)).astype(np.float32).tobytes())
        return {"doc_id": batch.column("doc_id"), "lang": batch.column("lang"), "buckets": buckets, "shares": shares}

    rows = map_documents(sample, count, "doc_id long, lang string, buckets binary, shares binary").orderBy("doc_id").collect()
    examples = [(r["lang"], np.frombuffer(r["buckets"], np.uint16), np.frombuffer(r["shares"], np.float32)) for r in rows if r["buckets"]]
    return fit(examples) if examples else LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))


def identify_languages(docs: DataFrame, labelled: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The language of every document: doc_id, lang_pred, score (0 to 1) and rejected.

    The model learns from ``labelled`` and predicts from the whole text alone. A document is
    rejected if its calibrated probability is below ``least_score``, or if it has no letter
    (also if its text is null): then lang_pred is ``und`` and the score 0. Other columns are
    ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train_language_model(labelled))

    def predict(batch: pa.RecordBatch) -> dict:
        found = [shared.value.predict(text) for text in texts_of(batch)]
        return {"doc_id": batch.column("doc_id"), "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    predicted = map_documents(docs.select("doc_id", "text"), predict, "doc_id long, lang_pred string, score double")
    return predicted.withColumn("rejected", F.col("score") < least_score)


def keep_identified(docs: DataFrame, labelled: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents that ``identify_languages`` doesn't reject, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(train_language_model(labelled))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.predict(t)[1] >= least_score for t in texts_of(batch)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)

"""What each filter of a chain removes, in every order of the filters, by wide packed counters."""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import map_documents, texts_of, written_once

#: What is counted at each step of each order, in the order of the fields.
OUTCOMES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
FILTERS = "ABCDE"

_UPPER = bytes(range(65, 91))
_CONTINUED = bytes(range(0x80, 0xC0))  # UTF-8 bytes that begin no code point
_MARKUP = frozenset(b"#$%&*|")


def text_failures(text: bytes) -> int:
    """The filters that a text fails by itself, as bits: fewer than 100 words (A), under 80 %
    different words (B), over 10 % capitals A-Z (C), any of ``#$%&*|`` (D)."""
    words = text.split()
    points = len(text.translate(None, _CONTINUED))
    capitals = len(text) - len(text.translate(None, _UPPER))
    return (
        (len(words) < 100)
        | (100 * len(set(words)) < 80 * len(words)) << 1
        | (100 * capitals > 10 * points) << 2
        | (not _MARKUP.isdisjoint(text)) << 3
    )


@lru_cache(maxsize=1024)
def packed_outcomes(mask: int, good: bool, toxic: bool, filters: int) -> int:
    """One document's outcomes at every step of every order of the filters, as one integer.

    ``mask`` has a bit for each filter that the document fails. Each outcome is a field of 64
    bits, so the integers of up to 2**63 documents can be summed without a carry between fields.
    """
    fields = np.zeros((len(orders(filters)), filters, len(OUTCOMES)), np.uint64)
    for order, steps in zip(orders(filters), fields):
        stays = True
        for step, number in zip(steps, order):
            fails = bool(mask >> number & 1)
            removed = stays and fails
            stays &= not fails
            step[:] = stays, removed, fails and not removed, mask == 1 << number, removed and good, removed and toxic
    return int.from_bytes(fields.astype("<u8").tobytes(), "little")


@lru_cache(maxsize=8)
def orders(filters: int) -> list[tuple[int, ...]]:
    return list(permutations(range(filters)))


def unpacked(total: int, filters: int) -> np.ndarray:
    """The summed outcomes: an array over (order, step, outcome)."""
    shape = (len(orders(filters)), filters, len(OUTCOMES))
    return np.frombuffer(total.to_bytes(8 * int(np.prod(shape)), "little"), "<u8").reshape(shape).astype(np.int64)


def audit_orders(marked: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Count what every filter does at every step of every order of the filters.

    ``marked`` has a row for each document: part (null is the empty string), mask (an integer
    with a bit for each of the ``filters`` that it fails), good and toxic (null is false).
    Returns, for each part, filter_order and step (from 1), the number of documents: kept
    after the step, removed by it, redundant (failing its filter but gone before),
    unique_fails (failing no other filter), good_lost and toxic_lost (of those removed), and
    shapley, what its filter removes summed over all orders. Steps that remove nothing are
    listed, too; an empty table gives no rows.

    Equal documents are counted before they are shuffled, so a part is a few rows for each
    mask, however many documents it has.
    """

    def audit(part: pa.Table) -> pa.Table:
        rows = part.to_pylist()
        total = sum(r["documents"] * packed_outcomes(r["mask"], r["good"], r["toxic"], len(filters)) for r in rows)
        counts = unpacked(total, len(filters)).reshape(-1, len(OUTCOMES))
        turns = np.array(orders(len(filters))).ravel()
        removed = np.bincount(turns, counts[:, 1], len(filters)).astype(np.int64)
        names = ["".join(filters[i] for i in order) for order in orders(len(filters)) for _ in order]
        columns = {"part": [rows[0]["part"]] * len(names), "filter_order": names}
        columns["step"] = np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders(len(filters))))
        columns |= {name: counts[:, i] for i, name in enumerate(OUTCOMES)}
        return pa.table(columns | {"shapley": removed[turns]})

    flags = [F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")]
    counted = marked.select(F.coalesce("part", F.lit("")).alias("part"), F.col("mask").cast("int").alias("mask"), *flags)
    counted = counted.groupBy("part", "mask", "good", "toxic").agg(F.count(F.lit(1)).alias("documents"))
    counts = ", ".join(f"{name} long" for name in (*OUTCOMES, "shapley"))
    return counted.groupBy("part").applyInArrow(audit, f"part string, filter_order string, step int, {counts}")


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, mask) of every document: the filters of ``text_failures`` and, as the
    fifth (E), whether a document with a smaller doc_id has the same text.

    A null text is empty. Rows without a doc_id come before and after nobody; rows with equal
    doc_id are no copies of each other.
    """

    def of(batch: pa.RecordBatch) -> dict:
        texts = texts_of(batch)
        return {
            "doc_id": batch.column("doc_id"),
            "lang": batch.column("lang"),
            "alone": np.array([text_failures(t) for t in texts], np.int32),
            "hash": [hashlib.sha256(t).digest() for t in texts],
        }

    marks = written_once(map_documents(docs.select("doc_id", "lang", "text"), of, "doc_id long, lang string, alone int, hash binary"))
    # Written by itself, so that the join below can split a text that very many documents share.
    shared = written_once(
        marks.groupBy(F.col("hash").alias("same")).agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    )
    copied = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).cast("int")
    return marks.join(shared, F.col("hash") == F.col("same"), "left").select(
        "doc_id", "lang", F.col("alone").bitwiseOR(F.shiftleft(copied, 4)).alias("mask")
    )


def _is_one(column: str) -> Column:
    return F.max(F.coalesce(F.col(column) == 1, F.lit(False)))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_orders`` over the five filters of ``failed_filters``, by the documents' lang.

    ``labels`` (doc_id, quality, toxic) says which documents are good (quality 1) or toxic
    (toxic 1); documents without a label are neither, and one of several labels is enough.
    Columns beside doc_id, lang and text are ignored.
    """
    named = labels.groupBy(F.col("doc_id").alias("of")).agg(_is_one("quality").alias("good"), _is_one("toxic").alias("toxic"))
    marked = failed_filters(docs).join(named, F.col("doc_id") == F.col("of"), "left")
    return audit_orders(marked.select(F.col("lang").alias("part"), "mask", "good", "toxic"))

"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import map_documents, texts_of, written_once
from basketlens.llm.components import connected_components

SEED = 42
BITS = 64
_BLOCK = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit fingerprint: a bit is set if more than half of the XXH64 hashes of the
    text's word shingles have it. Letters A-Z count as lower case. A text with fewer words
    than a shingle is one shingle; one without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    k = min(shingle_words, len(words))
    starts, ends = (ends - lengths)[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        octets = hashes[at : at + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint long) of every document; a null text has fingerprint 0."""

    def of(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch.column("doc_id"),
            "fingerprint": np.array([simhash(t, shingle_words) for t in texts_of(batch)], np.int64),
        }

    return map_documents(docs.select("doc_id", "text"), of, "doc_id long, fingerprint long")


def _segments(max_bits: int, count: int) -> list[tuple[int, int, int]]:
    """(first bit, width, radius) of each segment.

    If two fingerprints differ in at most ``max_bits = count * a + b`` bits, they differ in
    at most ``a`` bits in one of the first ``b + 1`` segments or in at most ``a - 1`` bits
    in one of the others.
    """
    a, b = divmod(max_bits, count)
    cuts = [round(i * BITS / count) for i in range(count + 1)]
    radii = [a if i <= b else a - 1 for i in range(count)]
    return [(cuts[i], cuts[i + 1] - cuts[i], r) for i, r in enumerate(radii) if r >= 0]


def _each_xor(masks: list[int], value: Column) -> Column:
    return F.transform(F.array(*[F.lit(m).cast("long") for m in masks]), lambda mask: value.bitwiseXOR(mask))


def linked_fingerprints(prints: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """(a, b): ids of all pairs of rows of ``prints`` (id, fingerprint) whose fingerprints
    differ in 1 to ``max_bits`` bits, each pair once or more.

    Every fingerprint is stored under the value of each segment and looked up under all
    values within the segment's radius; the whole distance is checked inside the join, so
    only links leave it.
    """
    stored, sought = [], []
    for i, (first, width, radius) in enumerate(_segments(max_bits, segments)):
        ball = [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
        # The key holds the segment's number above its value.
        value = F.shiftrightunsigned("fingerprint", first).bitwiseAND((1 << width) - 1).bitwiseOR(F.lit(i << 56))
        stored.append(value)
        sought.append(_each_xor(ball, value))
    table = prints.select(F.col("id").alias("b"), F.col("fingerprint").alias("fb"), F.explode(F.array(*stored)).alias("key"))
    probes = prints.select(F.col("id").alias("a"), F.col("fingerprint").alias("fa"), F.explode(F.concat(*sought)).alias("key"))
    near = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits
    return probes.join(table, (probes["key"] == table["key"]) & (F.col("fa") < F.col("fb")) & near).select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id, the
    smallest doc_id that is reachable over links of at most ``max_bits`` differing bits.

    Documents with equal fingerprints enter the search once. ``segments`` sets the width
    of the lookup keys (64 / segments bits), which should exceed the logarithm of the number
    of documents: 3 suits up to some millions, 2 billions.
    Null and empty texts share fingerprint 0 and are linked like any other. Other columns
    are ignored; an empty table gives an empty result.
    """
    prints = written_once(fingerprints(docs, shingle_words))
    distinct = written_once(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    parts = connected_components(linked_fingerprints(distinct, max_bits, segments))
    labels = distinct.join(parts, distinct["id"] == parts["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents that are the first (smallest doc_id) of their near-duplicate group."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")

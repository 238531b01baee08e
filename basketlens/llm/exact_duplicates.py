"""Exact duplicates by two passes over a Bloom filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import BLANKS, written_once

_BLOCK_BITS = 1 << 15  # bits in one bitmap of ``bitmap_construct_agg``


def normalised(text: str = "text") -> Column:
    """The text with each run of blanks, tabs and line ends as one blank; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def _filter_bits(key: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(bits)) for i in range(2)]


def possibly_repeated(rows: DataFrame, key: str, bits: int) -> DataFrame:
    """Add ``repeated``: false only if no other row has the same ``key``.

    The first pass marks, in a filter of ``bits`` bits, the bits that two or more rows set.
    The second holds each row against it: a key that two rows share has all its bits marked.
    The filter, bits / 8 bytes, is all that is sent to every executor.
    """
    hit_twice = rows.select(F.explode(F.array(*_filter_bits(F.col(key), bits))).alias("bit")).groupBy("bit").count()
    blocks = (
        hit_twice.where("count > 1")
        .groupBy(F.expr(f"bit div {_BLOCK_BITS}").alias("block"))
        .agg(F.bitmap_construct_agg(F.pmod("bit", F.lit(_BLOCK_BITS))).alias("bitmap"))
    )
    blocks = written_once(blocks)
    repeated = F.lit(True)
    for i, bit in enumerate(_filter_bits(F.col(key), bits)):
        rows = rows.withColumn(f"_bit{i}", bit).join(
            F.broadcast(blocks.select(F.col("block").alias(f"_block{i}"), F.col("bitmap").alias(f"_map{i}"))),
            F.expr(f"_bit{i} div {_BLOCK_BITS} = _block{i}"),
            "left",
        )
        at = F.pmod(f"_bit{i}", F.lit(_BLOCK_BITS))
        octet = F.conv(F.hex(F.substring(f"_map{i}", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        repeated = repeated & F.coalesce(F.getbit(octet, F.pmod(at, F.lit(8)).cast("int")) == 1, F.lit(False))
    return rows.withColumn("repeated", repeated).drop(*[f"_{n}{i}" for n in ("bit", "block", "map") for i in range(2)])


def exact_duplicates(docs: DataFrame, bits_per_row: int = 16, most_bits: int = 1 << 29) -> DataFrame:
    """One row per document: doc_id, keep_id (the smallest doc_id with an equal text),
    group_size, kept (whether this document stays) and text_sha256 of the normalised text.

    Only rows that the filter can't clear are shuffled by their hash; the rest pass straight
    through. The filter takes ``bits_per_row`` bits a row up to ``most_bits`` (64 MB by
    default); beyond that more rows are shuffled, and the result is the same.
    Texts are equal if they are the same after ``normalised``; null counts as empty. Other
    columns are ignored; an empty table gives no rows.
    """
    rows = written_once(docs.select("doc_id", F.unhex(F.sha2(normalised().cast("binary"), 256)).alias("sha")))
    bits = min(most_bits, -(-max(1, rows.count() * bits_per_row) // _BLOCK_BITS) * _BLOCK_BITS)
    tested = written_once(possibly_repeated(rows, "sha", bits))
    sha = F.lower(F.hex("sha")).alias("text_sha256")
    single = tested.where("not repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), sha
    )
    candidates = tested.where("repeated").select("doc_id", "sha")
    groups = candidates.groupBy("sha").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    grouped = candidates.join(groups, "sha").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), sha
    )
    return single.union(grouped)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents whose text no document with a smaller doc_id has."""
    return docs.join(exact_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")

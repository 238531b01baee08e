"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.common import WORD, number_within, written_once

_ONE = 1 << 32  # one copy, in the fixed-point numbers that count expected copies


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add the words to take from each source to ``sizes`` (source, source_size).

    The sources, by code point with null last, have the ``weights`` in turn and share
    ``share`` times all words. No source gives more than ``most`` times its own words; what
    it can't give is shared by weight among the others. So each target is the smaller of
    that limit and weight * level, where one level holds for all sources.
    Works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    full_first = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    earlier = full_first.rowsBetween(Window.unboundedPreceding, -1)
    later = full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    limited = (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("wanted", share * F.sum("source_size").over(Window.partitionBy()))
    )
    # The level if all sources that fill up earlier are at their limit; it is highest where
    # exactly those are.
    level = (F.col("wanted") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    return (
        limited.withColumn("level", level)
        .withColumn("level", F.max("level").over(Window.partitionBy()))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """How often each document enters the mix: doc_id, source, size (words), source_size,
    target (words wanted from its source), copies and taken (copies * size).

    Every document of a source is expected target / source_size times. The expected copies
    are summed up in order of size, from one random offset per source, and a document is
    taken once for each whole number that its share of the sum passes: so it is taken the
    rounded-down or rounded-up number of times, and every range of sizes gets its share.
    Equal input and seed give an equal mix.
    A null text has no words, and a null source is a source; sources without words give
    nothing. Other columns are ignored; an empty table gives no rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = written_once(docs.select("doc_id", "source", size.alias("size")))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    targets = targets.select(
        F.col("source").alias("of"),
        "source_size",
        "target",
        F.coalesce(F.round(F.try_divide("target", "source_size") * _ONE), F.lit(0.0)).cast("decimal(12,0)").alias("each"),
        F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(_ONE)).cast("decimal(12,0)").alias("offset"),
    )
    # Documents of like size are neighbours; 64 parts a size class spread a hot source.
    part = F.floor(F.log2(F.col("size") + 1) * 4) * 64 + F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(64))
    placed = number_within(rows, "source", part, ["size", "doc_id"], "place").join(
        targets, F.col("source").eqNullSafe(F.col("of"))
    )
    before = placed.withColumn("place", F.col("place").cast("decimal(18,0)"))
    copies = F.expr(f"(offset + (place + 1) * each) div {_ONE} - (offset + place * each) div {_ONE}")
    return before.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``."""
    copies = mix_sources(docs, **options).where("copies > 0")
    copies = copies.groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    repeated = docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
    return repeated.select(*docs.columns)

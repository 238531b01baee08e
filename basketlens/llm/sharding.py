"""Shards of near-equal size that keep equal texts together, by best-fit-decreasing packing."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import number_within, written_once


class CapacityTree:
    """Open bins by remaining capacity: a complete binary tree over the capacity's bits, so
    adding, removing and finding the tightest bin take one step a bit."""

    def __init__(self, capacity: int):
        self.levels = [defaultdict(int) for _ in range(capacity.bit_length() + 1)]
        self.bins: dict[int, list[int]] = defaultdict(list)

    def add(self, room: int, bin_id: int) -> None:
        self.bins[room].append(bin_id)
        for level, nodes in enumerate(self.levels):
            nodes[room >> level] += 1

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, bin) with the least room that holds ``size``."""
        node, level = size, 0
        while not self.levels[level].get(node):
            # Climb until a subtree to the right holds a bin.
            while node & 1 or not self.levels[level].get(node + 1):
                node, level = node >> 1, level + 1
                if level == len(self.levels):
                    return None
            node += 1
        while level:
            level -= 1
            node = 2 * node + (not self.levels[level].get(2 * node))
        for above, nodes in enumerate(self.levels):
            nodes[node >> above] -= 1
        return node, self.bins[node].pop()


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Places for ``counts[size]`` items of each size, as runs (size, first, last, bin) of the
    items of a size, counted from 0.

    Largest first, each item goes into the tightest bin that holds it, or into a new one. A bin
    that was the tightest for an item stays so for others of its size as long as they fit, so
    these are placed at once. Bins are numbered from 0. No size may exceed ``capacity``.
    """
    tree, bins, runs = CapacityTree(capacity), 0, []
    for size in sorted(counts, reverse=True):
        placed = 0
        while placed < counts[size]:
            room, at = tree.take_tightest(size) or (capacity, bins)
            bins = max(bins, at + 1)
            here = min(counts[size] - placed, room // size)
            runs.append((size, placed, placed + here - 1, at))
            tree.add(room - here * size, at)
            placed += here
    return runs


def _pack_into(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int]]:
    """Best-fit-decreasing bins with the least capacity, in steps, that needs ``shards`` bins."""
    even = max(math.ceil(sum(size * n for size, n in counts.items()) / shards), max(counts))
    slack = max(1, even >> 16)
    runs = best_fit_decreasing(counts, even)
    while max(at for *_, at in runs) >= shards:
        runs = best_fit_decreasing(counts, even + slack)
        slack *= 2
    return runs


def _packed_size(size: Column) -> Column:
    """The size that packing reckons with: above 64 KB, rounded up to its first 13 bits. So the
    number of different sizes is bounded, whatever the number and size of the groups."""
    step = F.pow(F.lit(2), F.greatest(F.lit(0), F.length(F.bin(size)) - 17) + F.when(size >= 1 << 16, 4).otherwise(0)).cast("long")
    return (F.ceil(size / step) * step).cast("long")


def shard_documents(docs: DataFrame, shards: int = 8, grain: int = 512) -> DataFrame:
    """Deal the documents to shards 0 .. shards - 1 of near-equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard and slot (the
    place in the shard, from 0 without gaps). Documents with equal texts are one indivisible
    group; only a group larger than a whole shard is split, into parts of 1 / (shards * grain)
    of all bytes. Every group is placed by its size: the driver packs the number of groups of
    each size, and the groups of a size are told apart by their rank.
    A null text has no bytes; other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written_once(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
        )
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    capacity, unit = max(1, math.ceil(total / shards)), max(1, total // (shards * grain))
    groups = written_once(rows.groupBy("group").agg(F.sum("size").alias("bytes")))
    # Fewer than ``shards`` groups can be larger than a shard, so this side stays small.
    large = groups.where(F.col("bytes") > capacity).select("group", F.ceil(F.col("bytes") / unit).alias("parts"))
    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.lit(0)).cast("int")
    parted = rows.join(F.broadcast(large), "group", "left").withColumn("part", part).drop("parts")
    of_large = parted.join(F.broadcast(large), "group", "left_semi").groupBy("group", "part").agg(F.sum("size").alias("bytes"))
    whole = groups.where(F.col("bytes") <= capacity).select("group", F.lit(0).alias("part"), "bytes")
    items = written_once(whole.union(of_large).withColumn("packed", _packed_size(F.col("bytes"))))
    counts = {r["packed"]: r["count"] for r in items.groupBy("packed").count().collect()}
    runs = _pack_into(counts, shards) if counts else []
    table = docs.sparkSession.createDataFrame(runs, "of long, first long, last long, shard int")
    ranked = number_within(items, "packed", F.pmod("group", F.lit(256)), ["group", "part"], "rank")
    here = (F.col("packed") == F.col("of")) & F.col("rank").between(F.col("first"), F.col("last"))
    placed = written_once(ranked.join(F.broadcast(table), here).select("group", "part", "shard"))
    dealt = written_once(parted.join(placed, ["group", "part"]).drop("group", "part"))
    return number_within(dealt, "shard", F.pmod(F.xxhash64("doc_id"), F.lit(256)), ["doc_id"], "slot")

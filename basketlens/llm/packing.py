"""Packing tokenised documents into training sequences by bulk-synchronous best fit."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import map_documents, number_within, written_once
from basketlens.llm.tokens import word_ids

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, ranks_file: str, max_tokens: int) -> DataFrame:
    """The token ids of each document, with id 0 at the end, in pieces of ``max_tokens``; what
    is over makes the first piece. (doc_id, piece, start, length, ids_crc32)"""

    def of(batch: pa.RecordBatch) -> dict:
        encode = word_ids(ranks_file).encode
        rows: list[tuple] = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = encode(text or "") + bytes(4)
            cuts = [0, *range((len(ids) // 4 - 1) % max_tokens + 1, len(ids) // 4 + 1, max_tokens)]
            for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
        return dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), zip(*rows)))

    return map_documents(docs.select("doc_id", "text"), of, PIECES)


def match_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit places of ``counts[length]`` pieces of each length, as runs (length, first
    rank, last rank, sequence of the first, offset): within a run, the pieces in order of
    rank go to consecutive sequences, all at the same offset.

    Goes round by round, longest pieces first. In a round all waiting pieces of one length
    want the same gap, the smallest that holds them; the lowest ranks get the sequences with
    that gap, these gaps shrink, and the others try again. If no gap holds them, as many
    sequences are opened as they fill. Works on runs of equal pieces and equal gaps, so its
    cost depends on the capacity and not on the number of pieces.
    """
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, number of sequences), by gap
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            waiting = counts[length] - rank
            at = bisect_left(gaps, (length,))
            if at == len(gaps):
                new = -(-waiting // (capacity // length))
                gaps.append((capacity, opened, new))
                opened += new
            gap, sequence, number = gaps.pop(at)
            placed = min(waiting, number)
            runs.append((length, rank, rank + placed - 1, sequence, capacity - gap))
            if placed < number:
                insort(gaps, (gap, sequence + placed, number - placed))
            if gap > length:
                insort(gaps, (gap - length, sequence, placed))
            rank += placed
    return runs


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, max_tokens: int = 2048) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``max_tokens`` tokens.

    Returns doc_id, piece, start, length, ids_crc32 (of the ids as little-endian unsigned
    32-bit numbers), sequence_id and offset. The vocabulary is ``byte_bpe_50k.tiktoken`` in
    ``tokenizer_dir``, which defaults to the environment variable TOKENIZER_DIR.
    The pieces of a length are ranked side by side on the executors; the driver sees one
    count per length. A null or empty text has only the closing id. Repeated rows are packed
    as often as they occur. Other columns are ignored; an empty table gives no rows.
    """
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = written_once(token_pieces(docs, ranks_file, max_tokens))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = docs.sparkSession.createDataFrame(
        match_lengths(counts, max_tokens), "of long, first long, last long, sequence long, offset long"
    )
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(256))
    ranked = number_within(pieces, "length", part, ["doc_id", "piece"], "rank")
    # The runs number a few times max_tokens at most, so each executor can hold them.
    here = (F.col("length") == F.col("of")) & F.col("rank").between(F.col("first"), F.col("last"))
    return ranked.join(F.broadcast(runs), here).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset",
    )

"""Removal of repeated word passages by prefix-partitioned suffix trees.

Every run of ``window`` words is the head of a suffix of its document. The suffixes are
split by their prefixes into groups that fit into memory, and each group's part of the
suffix tree is built by sorting: neighbours that share at least ``window`` words hang below
one deep node, whose leaves are all places where that run of words stands.

To keep the shuffled data small, three things come first:

* A window is filed under the prefix of one of the suffixes that start in it: the one whose
  ``PREFIX`` first words have the least hash. Equal windows agree on it, and neighbouring
  windows mostly share it and travel together.
* Prefixes that occur once in the corpus can't be part of a repeat and are left out.
* Windows with a very frequent prefix are filed under a longer one, all their words, and
  equal ones are reduced to the first before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketlens.llm.common import map_documents, texts_of, written_once

PREFIX = 6
_SUFFIXES = "slot long, doc_id long, start int, windows int, words binary"
_SPANS = "doc_id long, start int, end int"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _chained(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` word codes."""
    runs = np.zeros(len(codes) - length + 1, np.uint64)
    for i in range(length):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + len(runs)] + np.uint64(1)
    return _mixed(runs)


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint32, len(words))


def window_checks(words: list[bytes], window: int) -> np.ndarray:
    """A second hash of each run of ``window`` words, independent of their codes: different
    words may have the same code, and must not count as equal for that."""
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    return (_chained(hashes, window) >> np.uint64(32)).astype(np.uint32)


def anchors(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The prefix that each window is filed under, and the place where it starts."""
    prefixes = _chained(codes, PREFIX)
    places = np.arange(len(codes) - window + 1) + sliding_window_view(prefixes, window - PREFIX + 1).argmin(axis=1)
    return prefixes[places].view(np.int64), places


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of the runs that ``breaks`` (true between i and i + 1) parts."""
    cuts = np.flatnonzero(breaks)
    return np.concatenate([[0], cuts + 1]), np.concatenate([cuts, [len(breaks)]])


def _prefixes(docs: DataFrame, window: int) -> DataFrame:
    """(prefix, doc_id): once for each prefix and document, or twice if the document has it
    at several places."""

    def of(batch: pa.RecordBatch) -> dict:
        found, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
            words = text.split()
            if len(words) >= window:
                prefixes, places = anchors(word_codes(words), window)
                met, count = np.unique(prefixes[_runs(np.diff(places) != 0)[0]], return_counts=True)
                found.append(np.repeat(met, np.minimum(count, 2)))
                owners.append(np.full(len(found[-1]), doc_id))
        return {"prefix": np.concatenate(found), "doc_id": np.concatenate(owners)}

    return map_documents(docs, of, "prefix long, doc_id long")


def _suffixes(docs: DataFrame, window: int, slots: int) -> DataFrame:
    """The windows of ``docs`` under repeated prefixes, as runs of neighbours with their word
    codes, followed by the windows' checks. Rows without words are windows already known to stand
    earlier."""

    def of(batch: pa.RecordBatch) -> dict:
        rows: list[tuple] = []
        often_at, often_codes = [], []
        lists = [batch.column(c).to_pylist() for c in ("doc_id", "repeated", "frequent")]
        texts = texts_of(batch)
        for i in np.argsort(lists[0], kind="stable"):
            doc_id, repeated, frequent = (column[i] for column in lists)
            words = texts[i].split()
            codes, checks = word_codes(words), window_checks(words, window)
            prefixes, places = anchors(codes, window)
            first, last = _runs(np.diff(places) != 0)
            named = prefixes[first]
            for run in np.flatnonzero(np.isin(named, np.array(repeated, np.int64))):
                a, b = int(first[run]), int(last[run])
                rows.append((int(named[run]) % slots, doc_id, a, b - a + 1, codes[a : b + window].tobytes() + checks[a : b + 1].tobytes()))
            for run in np.flatnonzero(np.isin(named, np.array(frequent, np.int64))):
                starts = np.arange(first[run], last[run] + 1)
                often_at.append(np.stack([np.full(len(starts), doc_id), starts], axis=1))
                often_codes.append(np.hstack([sliding_window_view(codes, window)[starts], checks[starts, None]]))
        if often_at:
            at, codes = np.concatenate(often_at), np.concatenate(often_codes)
            _, first, same = np.unique(codes.view(f"S{4 * window + 4}").ravel(), return_index=True, return_inverse=True)
            longer = _chained(codes[first].ravel(), window + 1)[:: window + 1].view(np.int64) % slots
            rows += [(int(slot), int(at[i, 0]), int(at[i, 1]), 1, codes[i].tobytes()) for slot, i in zip(longer, first)]
            rest = np.setdiff1d(np.arange(len(at)), first)
            rows += [(int(d % slots), int(d), a, b - a, None) for d, a, b in zip(*_spans(at[rest]))]
        return dict(zip(("slot", "doc_id", "start", "windows", "words"), zip(*rows) if rows else [()] * 5))

    return map_documents(docs, of, _SUFFIXES)


def _spans(at: np.ndarray) -> tuple[list, list, list]:
    """Neighbouring (document, start) pairs, in order, joined to (document, start, end)."""
    if not len(at):
        return [], [], []
    first, last = _runs((np.diff(at[:, 0]) != 0) | (np.diff(at[:, 1]) != 1))
    return at[first, 0].tolist(), at[first, 1].tolist(), (at[last, 1] + 1).tolist()


def _later_places(window: int):
    """Build a group's subtree and return the windows that aren't the first leaf of theirs."""

    def run(group: pa.Table) -> pa.Table:
        known = group.filter(pa.compute.is_null(group["words"]))
        group = group.filter(pa.compute.is_valid(group["words"])).sort_by([("doc_id", "ascending"), ("start", "ascending")])
        docs, starts, counts = (group[c].to_numpy().astype(np.int64) for c in ("doc_id", "start", "windows"))
        words = np.frombuffer(b"".join(group["words"].to_pylist()), np.uint32)
        later = np.zeros((0, 2), np.int64)
        if len(docs):
            # Where each window's words begin, and its place in its document.
            inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            lengths = 2 * counts + window - 1
            begins = np.repeat(np.cumsum(lengths) - lengths, counts) + inside
            checks = words[begins + np.repeat(counts, counts) + window - 1]
            suffixes = np.hstack([sliding_window_view(words, window)[begins], checks[:, None]])
            order = np.argsort(suffixes.view(f"S{4 * window + 4}").ravel(), kind="stable")
            at = np.stack([np.repeat(docs, counts), np.repeat(starts, counts) + inside], axis=1)
            # Sorted neighbours that share all words are leaves of one deep node. Leaves keep
            # the order of the corpus, so all but the first stand earlier, too.
            deep = (suffixes[order[1:]] == suffixes[order[:-1]]).all(axis=1)
            later = at[np.sort(order[1:][deep])]
        spans = _spans(later)
        ends = (known["start"].to_numpy() + known["windows"].to_numpy()).tolist()
        columns = [a + b for a, b in zip(spans, (known["doc_id"].to_pylist(), known["start"].to_pylist(), ends))]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32())], ["doc_id", "start", "end"])

    return run


def _without(docs: DataFrame, window: int) -> DataFrame:
    def of(batch: pa.RecordBatch) -> dict:
        out = {"doc_id": batch.column("doc_id"), "n_words": [], "n_removed": [], "text": []}
        for text, copied, spans in zip(texts_of(batch), batch.column("copied").to_pylist(), batch.column("spans").to_pylist()):
            words = text.split()
            kept = words
            if copied and len(words) >= window:
                kept = []
            elif spans:
                edges = np.zeros(len(words) + 1, np.int64)
                for span in spans:
                    edges[span["start"]] += 1
                    edges[span["end"] + window - 1] -= 1
                kept = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
            out["n_words"].append(len(words))
            out["n_removed"].append(len(words) - len(kept))
            out["text"].append(b" ".join(kept).decode())
        return out

    return map_documents(docs, of, "doc_id long, n_words long, n_removed long, text string")


def remove_repeated_passages(docs: DataFrame, window: int = 20, frequent: int = 1000, slot_windows: int = 250_000) -> DataFrame:
    """Remove each word that is covered by a run of ``window`` words which also starts earlier
    in the corpus (in a document with a smaller doc_id, or before in the same one).

    Returns doc_id, n_words, n_removed and text, the words left joined by one blank. Runs
    are judged on the given texts, not on what is left of them. ``frequent`` is the number
    of places from which a prefix is made longer; ``slot_windows`` is about the number of
    windows in a group. A text that another document with a smaller doc_id has, too, only
    repeats and takes no part in the search.
    A null or empty text has no words; texts shorter than ``window`` stay. Rows without
    a doc_id are left out. Other columns are ignored; an empty table gives no rows.
    """
    if window < PREFIX:
        raise ValueError(f"window must be at least {PREFIX}")
    # Both joins with the texts below ask for the same rows, so the texts are shuffled once.
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    hashes = written_once(docs.select("doc_id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("sha")).where("sha IS NOT NULL"))
    firsts = hashes.groupBy("sha").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = hashes.join(firsts, "sha").where("doc_id > first").select("doc_id", F.lit(True).alias("copied"))

    prefixes = _prefixes(docs, window)
    repeated = prefixes.groupBy("prefix").count().where("count > 1")
    often = F.col("count") > frequent
    hits = written_once(
        prefixes.join(repeated, "prefix")
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(~often, F.col("prefix"))).alias("repeated"),
            F.collect_set(F.when(often, F.col("prefix"))).alias("frequent"),
        )
        .join(copies, "doc_id", "left_anti")
    )
    found = hits.agg(F.sum(F.size("repeated") + F.size("frequent"))).first()[0] or 0
    slots = max(1, -(-found * (window - PREFIX) // 2 // slot_windows))

    suffixes = _suffixes(docs.join(hits, "doc_id"), window, slots)
    later = suffixes.groupBy("slot").applyInArrow(_later_places(window), _SPANS)
    spans = later.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return _without(docs.join(spans, "doc_id", "left").join(copies, "doc_id", "left"), window)

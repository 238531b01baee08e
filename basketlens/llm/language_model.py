"""How likely each text is under a causal self-attention model and under plain word counts.

The documents are first packed into blocks: each different word of a block once, with its
subword ids, and the texts as numbers of these words. Word counts over the whole corpus are
summed from the blocks' word lists, so a frequent word is one row a block, and every later
step reads the blocks.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.attention_model import AttentionModel, windows
from basketlens.llm.common import WordNumbers, texts_of, written_once
from basketlens.llm.tokens import word_ids

END = 50256  # the vocabulary's free id, which ends a text
IDS = END + 1
_INPUTS = 4096  # ids that the model tells apart when it reads
_SLICE = 512  # tokens of one starting slice
_PIECE = 1 << 16  # numbers of a sum that one row holds
_BATCH, _RATE = 512, 0.003  # windows and pace of a gradient step over the corpus
_CLASSES, _GROUPS = 256, 96  # classes of ids, and how many of them are shared
_RARE = 0.01  # added to an id's count within its class
_BLOCK = "block long, doc_ids array<bigint>, held array<boolean>, sizes array<int>, tokens long, words binary, codes binary, ids binary, id_counts binary"


def _packed(values: np.ndarray | bytes) -> bytes:
    data = values if isinstance(values, bytes) else values.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


@dataclass
class Block:
    """Texts as numbers (``codes``) of the block's ``words``, one behind the other. The empty
    word stands at the end of each text; ``sizes`` has the number of words, ends included."""

    doc_ids: list
    held: np.ndarray
    sizes: np.ndarray
    words: list[bytes]
    codes: np.ndarray
    ids: np.ndarray
    id_counts: np.ndarray

    @classmethod
    def of(cls, doc_ids: list, held: list[bool], texts: list[bytes], ranks_file: str) -> Block:
        split = [[*text.lower().split(), b""] for text in texts]
        numbers = WordNumbers()
        sizes = np.fromiter(map(len, split), np.int32, len(split))
        codes = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int32, int(sizes.sum()))
        # Frequent words get small numbers, which take less room.
        order = np.argsort(-np.bincount(codes, minlength=len(numbers)), kind="stable")
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        named = list(numbers)
        words = [named[i] for i in order]
        vocabulary, end = word_ids(ranks_file), np.uint32(END).tobytes()
        spelled = [vocabulary[w.decode()] if w else end for w in words]
        ids = np.frombuffer(b"".join(spelled), np.uint32).astype(np.uint16)
        return cls(doc_ids, np.array(held, bool), sizes, words, place[codes], ids, np.fromiter(map(len, spelled), np.int32, len(words)) // 4)

    def to_row(self, number: int) -> dict:
        tokens = int(self.id_counts[self.codes].sum())
        packed = {"words": b" ".join(self.words), "codes": self.codes, "ids": self.ids, "id_counts": self.id_counts}
        plain = {"block": number, "doc_ids": self.doc_ids, "held": self.held.tolist(), "sizes": self.sizes.tolist(), "tokens": tokens}
        return plain | {name: _packed(value) for name, value in packed.items()}

    @classmethod
    def from_row(cls, row: dict) -> Block:
        codes, id_counts = (np.frombuffer(_unpacked(row[c]), np.int32) for c in ("codes", "id_counts"))
        ids = np.frombuffer(_unpacked(row["ids"]), np.uint16).astype(np.int64)
        return cls(row["doc_ids"], np.array(row["held"], bool), np.array(row["sizes"]), _unpacked(row["words"]).split(b" "), codes, ids, id_counts)

    def learned(self) -> np.ndarray:
        """How often each word stands in the texts that are not held out."""
        return np.bincount(self.codes[np.repeat(~self.held, self.sizes)], minlength=len(self.words))

    def stream(self) -> tuple[np.ndarray, np.ndarray]:
        """The subword ids of all texts, one behind the other, and where each text starts."""
        lengths = self.id_counts[self.codes]
        ends = np.cumsum(lengths, dtype=np.int64)
        first = np.cumsum(self.id_counts, dtype=np.int64) - self.id_counts
        at = np.repeat(first[self.codes] - ends + lengths, lengths) + np.arange(ends[-1])
        texts = np.cumsum(self.sizes) - self.sizes
        return self.ids[at], (ends - lengths)[texts]

    def learned_stream(self) -> tuple[np.ndarray, np.ndarray]:
        """``stream`` of the texts that are not held out."""
        ids, starts = self.stream()
        lengths = np.diff(np.append(starts, len(ids)))
        kept = lengths[~self.held]
        return ids[np.repeat(~self.held, lengths)], np.cumsum(kept) - kept


def _blocks(docs: DataFrame, ranks_file: str, block_words: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: list[tuple] = []
        size = 0

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([Block.of(*map(list, zip(*waiting)), ranks_file).to_row(number)], schema)

        for batch in batches:
            for row in zip(batch.column("doc_id").to_pylist(), batch.column("held").to_pylist(), texts_of(batch)):
                waiting.append(row)
                size += len(row[2]) + 1
                if size > 6 * block_words:
                    yield packed()
                    waiting, size, number = [], 0, number + 1
        if waiting:
            yield packed()

    binary = [(name, pa.binary()) for name in ("words", "codes", "ids", "id_counts")]
    schema = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int32())), ("tokens", pa.int64()), *binary])
    return docs.mapInArrow(run, _BLOCK)


def _over_blocks(blocks: DataFrame, function, schema: pa.Schema, ddl: str) -> DataFrame:
    """The rows (dicts) that ``function`` gives for each block."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_pydict(function(batch.slice(i, 1).to_pylist()[0]), schema)

    return blocks.mapInArrow(run, ddl)


def _slots_of(words: list[bytes], slots: int) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.int64, len(words)) % slots


def corpus_word_counts(blocks: DataFrame, slots: int) -> DataFrame:
    """For each block and slot of words: ``known``, how often each of the block's words stands
    in all texts that are not held out. A row without a block has the slot's total number of
    words and of different ones."""

    def lists(row: dict) -> dict:
        block = Block.from_row(row)
        learned, slot_of = block.learned(), _slots_of(block.words, slots)
        out = {"slot": [], "block": [], "words": [], "counts": []}
        for slot in np.unique(slot_of).tolist():
            here = np.flatnonzero(slot_of == slot)
            values = (slot, row["block"], b" ".join([block.words[i] for i in here]), learned[here].astype(np.int64).tobytes())
            for column, value in zip(out.values(), values):
                column.append(value)
        return out

    def sums(slot: pa.Table) -> pa.Table:
        rows = [(r["block"], r["words"].split(b" "), np.frombuffer(r["counts"], np.int64)) for r in slot.to_pylist()]
        total: dict[bytes, int] = defaultdict(int)
        for _, words, counts in rows:
            for word, count in zip(words, counts.tolist()):
                total[word] += count
        known = [_packed(np.fromiter(map(total.__getitem__, words), np.int64, len(words))) for _, words, _ in rows]
        number = slot["slot"][0].as_py()
        columns = {"block": [*(block for block, _, _ in rows), None], "slot": [number] * (len(rows) + 1), "known": [*known, None]}
        none = [None] * len(rows)
        columns |= {"tokens": [*none, sum(total.values())], "different": [*none, sum(map(bool, total.values()))]}
        return pa.table(columns, pa.schema([("block", pa.int64()), ("slot", pa.int64()), ("known", pa.binary()), ("tokens", pa.int64()), ("different", pa.int64())]))

    schema = pa.schema([("slot", pa.int64()), ("block", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())])
    listed = _over_blocks(blocks, lists, schema, "slot long, block long, words binary, counts binary")
    return listed.groupBy("slot").applyInArrow(sums, "block long, slot long, known binary, tokens long, different long")


def _corpus_sum(blocks: DataFrame, function, length: int) -> np.ndarray:
    """The sum of ``length`` numbers over all tasks; ``function`` gives those of a task's blocks.

    The numbers are added up in Spark, piece by piece, so the driver gets one row a piece."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        total, task = function(map(Block.from_row, rows)), TaskContext.get().partitionId()
        if total is not None:
            for at in range(0, length, _PIECE):
                yield pa.RecordBatch.from_pydict({"piece": [at], "task": [task], "numbers": [_packed(total[at : at + _PIECE].astype(np.float64))]})

    def added(pieces: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(_unpacked(numbers.as_py())) for numbers in pieces.sort_by("task")["numbers"])
        return pa.table({"piece": pieces["piece"][:1], "numbers": [total.tobytes()]})

    found = blocks.mapInArrow(run, "piece long, task long, numbers binary").groupBy("piece").applyInArrow(added, "piece long, numbers binary")
    total = np.zeros(length)
    for row in found.collect():
        total[row["piece"] : row["piece"] + _PIECE] = np.frombuffer(row["numbers"])
    return total


def _id_counts(blocks: DataFrame) -> np.ndarray:
    """How often each subword id stands in all texts that are not held out."""

    def count(found: Iterable[Block]) -> np.ndarray:
        return sum((np.bincount(b.ids, np.repeat(b.learned(), b.id_counts), IDS) for b in found), np.zeros(IDS))

    return _corpus_sum(blocks, count, IDS)


def _ranks(counts: np.ndarray) -> np.ndarray:
    """The place of each id by its count, from 0."""
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    return rank


def _neighbours(blocks: DataFrame, counts: np.ndarray, single: int) -> np.ndarray:
    """For each of the most frequent ids, how often each of the ``single`` first ones (or any
    other) stands before it and after it in all texts that are not held out."""
    rank, width = _ranks(counts), 2 * (single + 1)

    def count(found: Iterable[Block]) -> np.ndarray:
        total = np.zeros(_INPUTS * width, np.int64)
        for block in found:
            ids, starts = block.learned_stream()
            ranked, before = rank[ids], rank[_before(ids, starts)]
            for one, other, side in ((ranked, before, 0), (before, ranked, single + 1)):
                known = one < _INPUTS
                total += np.bincount(one[known] * width + side + np.minimum(other[known], single), minlength=len(total))
        return total

    return _corpus_sum(blocks, count, _INPUTS * width).reshape(_INPUTS, width)


def _sample(blocks: DataFrame, share: float) -> list[np.ndarray]:
    """About a ``share`` of the texts that are not held out, in slices of up to 512 ids, from
    which learning starts. The first id of each is the one before the slice."""

    def choose(row: dict) -> dict:
        block, out = Block.from_row(row), {"doc_id": [], "slice": [], "ids": []}
        ids, starts = block.stream()
        for i in np.flatnonzero(~block.held):
            low, high = int(starts[i]), int(starts[i + 1]) if i + 1 < len(starts) else len(ids)
            for number, at in enumerate(range(low, high, _SLICE)):
                if crc32(f"{block.doc_ids[i]} {number}".encode()) < share * 2**32:
                    before = END if at == low else ids[at - 1]
                    out["doc_id"].append(block.doc_ids[i])
                    out["slice"].append(number)
                    out["ids"].append(np.concatenate([[before], ids[at : min(at + _SLICE, high)]]).astype(np.uint16).tobytes())
        return out

    schema = pa.schema([("doc_id", pa.int64()), ("slice", pa.int64()), ("ids", pa.binary())])
    rows = _over_blocks(blocks, choose, schema, "doc_id long, slice long, ids binary").orderBy("doc_id", "slice", "ids").collect()
    return [np.frombuffer(r["ids"], np.uint16).astype(np.int64) for r in rows]


def id_classes(counts: np.ndarray, described: np.ndarray, classes: int, groups: int) -> np.ndarray:
    """A class for each id: the most frequent ids have their own, the others share ``groups``
    classes with ids that have similar neighbours (``described``, see ``_neighbours``)."""
    order = np.argsort(-counts, kind="stable")
    single = classes - groups
    found = np.minimum(_ranks(counts), single)
    described, weight = described[single:], counts[order[single:_INPUTS], None] + 1e-9
    described = np.sqrt(described / np.maximum(described.sum(axis=1, keepdims=True), 1))
    centres = described[:groups].copy()
    for _ in range(8):
        nearest = (described @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        for group in np.unique(nearest):
            inside = nearest == group
            centres[group] = (described[inside] * weight[inside]).sum(axis=0) / weight[inside].sum()
    found[order[single:_INPUTS]] = single + nearest
    found[order[_INPUTS:]] = classes - 1
    return found


def _before(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The id before each one; END at the start of a text."""
    before = np.roll(ids, 1)
    before[starts] = END
    return before


@dataclass
class SubwordModel:
    """Chances of subword ids: of their classes by ``attention``, of an id within its class by
    the corpus's counts."""

    attention: AttentionModel
    inputs: np.ndarray
    classes: np.ndarray
    log_share: np.ndarray

    @classmethod
    def started(cls, counts: np.ndarray, of: np.ndarray, slices: list[np.ndarray], classes: int, passes: int = 3) -> SubwordModel:
        """With a first guess of the attention from ``slices``; ``of`` has the class of each id."""
        share = (counts + _RARE) / np.bincount(of, counts + _RARE, classes)[of]
        inputs = np.empty(IDS, np.int64)
        inputs[np.argsort(-counts, kind="stable")] = np.minimum(np.arange(IDS) + 1, _INPUTS - 1)
        model = cls(AttentionModel.new(_INPUTS, classes), inputs, of, np.log(share))
        if slices:
            before, after = (np.concatenate([ids[part] for ids in slices]) for part in (slice(None, -1), slice(1, None)))
            lengths = np.array([len(ids) - 1 for ids in slices])
            model.attention.train(*model._windows(before, after, np.cumsum(lengths) - lengths), passes=passes)
        return model

    def _windows(self, before: np.ndarray, after: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return windows(self.inputs[before], self.classes[after], starts, self.attention.context, self.attention.step)

    def taught(self, blocks: DataFrame) -> SubwordModel:
        """The model after it has learned from every text that is not held out.

        Each task takes gradient steps over all its blocks, from the same parameters; the changes
        are averaged over the tasks by the number of ids that they learned from."""
        start = self.attention.parameters()
        shared = blocks.sparkSession.sparkContext.broadcast((self, start))

        def learn(found: Iterable[Block]) -> np.ndarray | None:
            (model, before), seen = shared.value, 0
            attention = model.attention.with_parameters(before)
            for block in found:
                ids, starts = block.learned_stream()
                if len(ids):
                    attention.train(*model._windows(_before(ids, starts), ids, starts), passes=1, batch=_BATCH, rate=_RATE, least_steps=0)
                    seen += len(ids)
            return np.append((attention.parameters() - before) * np.float64(seen), seen) if seen else None

        *change, seen = _corpus_sum(blocks, learn, len(start) + 1)
        change = np.array(change) / max(seen, 1)
        return replace(self, attention=self.attention.with_parameters((start + change).astype(np.float32)))

    def log10_chances(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The log10 probability of each text; text i has the ids from ``starts[i]`` on."""
        chances = self.attention.log_chances(*self._windows(_before(ids, starts), ids, starts)).sum(axis=1)
        count = -(-np.diff(np.append(starts, len(ids))) // self.attention.step)
        total = np.add.reduceat(chances, np.cumsum(count) - count) + np.add.reduceat(self.log_share[ids], starts)
        return total / np.log(10)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    tokenizer_dir: str | None = None,
    sample_tokens: int = 1_500_000,
    block_words: int = 500_000,
    slot_words: int = 1_000_000,
) -> DataFrame:
    """The log10 probability of every document's text under two models that learn from the
    documents for which ``held_out`` is false.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (those that the learned
    texts have), train_tokens, base_score (word counts c with 0.1 added, out of all words) and
    score (causal self-attention over subword ids). Letters A-Z count as lower case.
    Word counts, subword counts, classes of subwords and the attention model are all learned
    from every such document. Only the starting point of the attention model's gradient steps
    comes from slices with about ``sample_tokens`` subword ids, chosen by a hash.
    The vocabulary is ``byte_bpe_multi_50k.tiktoken`` in ``tokenizer_dir``, which defaults to
    the environment variable TOKENIZER_DIR.
    A null or empty text has only the end; a null ``held_out`` is false; repeated rows are
    scored as often as they occur. Other columns are ignored; an empty table gives no rows.
    """
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held"), "text")
    blocks = written_once(_blocks(marked, ranks_file, block_words))
    size = blocks.agg(F.sum("tokens").alias("tokens"), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("words")).first()
    slots = -(-(size["words"] or 0) // (4 * slot_words)) or 1
    known = written_once(corpus_word_counts(blocks, slots))
    totals = known.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("different"), F.lit(0)).alias("different")).first()
    train_tokens, log_all = totals["tokens"], np.log10(totals["tokens"] + 0.1 * (totals["different"] + 1))
    slices = _sample(blocks, sample_tokens / max(size["tokens"] or 0, 1))
    counts = _id_counts(blocks)
    classes = id_classes(counts, _neighbours(blocks, counts, _CLASSES - _GROUPS), _CLASSES, _GROUPS)
    model = SubwordModel.started(counts, classes, slices, _CLASSES).taught(blocks)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(packed: pa.Table, found: pa.Table) -> pa.Table:
        block = Block.from_row(packed.to_pylist()[0])
        slot_of, counts = _slots_of(block.words, slots), np.zeros(len(block.words), np.int64)
        for row in found.to_pylist():
            counts[slot_of == row["slot"]] = np.frombuffer(_unpacked(row["known"]), np.int64)
        starts = np.cumsum(block.sizes) - block.sizes
        base = np.add.reduceat(np.log10(counts + 0.1)[block.codes], starts) - block.sizes * log_all
        columns = {
            "doc_id": pa.array(block.doc_ids, pa.int64()),
            "held_out": block.held,
            "n_tokens": block.sizes.astype(np.int64),
            "n_known": np.add.reduceat((counts > 0)[block.codes].astype(np.int64), starts),
            "train_tokens": np.full(len(starts), train_tokens, np.int64),
            "base_score": base,
            "score": shared.value.log10_chances(*block.stream()),
        }
        return pa.table(columns)

    answers = known.where("block IS NOT NULL").select("block", "slot", "known")
    scored = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, scored)

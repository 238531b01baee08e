"""Phrases whose words stand together more often than apart, by weighted acyclic automata.

Every place in the corpus begins a sequence of up to five words. Each task builds count
automata from its sorted sequences; these are cut at common borders, the parts of one range
of beginnings are united and their weights summed, and the states give the number of
occurrences of every phrase. The parts of a phrase are then looked up in automata of the
frequent phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.common import WordNumbers, texts_of, written_once
from basketlens.llm.count_automaton import CountAutomaton, spelled

UNKNOWN = "und"
_TASK_WORDS = 1_500_000  # words that a task gathers before it builds automata
_AT_ONCE = 400_000  # paths that a task unites at a time
_SAMPLED = 200  # sampled sequences for each range
_END = b"."
_FOLD = bytes(ord(_END) if i in b".,;:!?\n\v\f\r" else i for i in range(256))
_CELL = "part int, lang string, words binary, opens binary, labels binary, weights binary"
_COUNTED = "lang string, phrase string, words int, occurrences long"


def word_sequences(texts: list[bytes], depth: int) -> CountAutomaton:
    """The up to ``depth`` words from every word of the texts on, to the end of its piece."""
    numbers = WordNumbers({_END: 0})
    words = _END.join(texts).lower().translate(_FOLD).replace(_END, b" . ").split()
    codes = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
    numbers[b""] = numbers.pop(_END)
    named = sorted(numbers)
    place = np.empty(len(named), np.int32)
    place[[numbers[word] for word in named]] = np.arange(len(named))
    rows = sliding_window_view(np.concatenate([place[codes], np.zeros(depth, np.int32)]), depth)[: len(codes)]
    rows = rows[rows[:, 0] > 0].copy()
    for level in range(1, depth):
        rows[rows[:, level - 1] == 0, level] = 0
    return CountAutomaton.of(named, rows, np.ones(len(rows), np.int64))


def _by_language(batches: Iterable[pa.RecordBatch], most_words: int) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of each language in portions of about ``most_words`` words."""
    waiting, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), texts_of(batch)):
            waiting[UNKNOWN if lang is None else lang].append(text)
            size += len(text)
            if size > 6 * most_words:
                yield from waiting.items()
                waiting, size = defaultdict(list), 0
    yield from waiting.items()


def range_borders(docs: DataFrame, depth: int, ranges: int, size: int) -> list[tuple]:
    """(lang, words) of sequences that cut the corpus, in order, into about ``ranges`` ranges
    of equal size. Taken from a sample of the documents; they only balance the work."""
    if ranges < 2:
        return []
    wanted = ranges * _SAMPLED

    def sampled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches, _TASK_WORDS):
            found = word_sequences(texts, depth)
            steps = np.cumsum(found.weights) // 50
            some = found.paths[np.flatnonzero(np.diff(steps, prepend=-1))]
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(some), "sequence": [spelled(found.words, p) for p in some]})

    # One sequence in 50 is taken, and a word has about six bytes.
    share = min(1.0, 300.0 * wanted / max(size, 1))
    rows = docs.sample(share, seed=11).mapInArrow(sampled, "lang string, sequence binary").collect()
    points = sorted((r["lang"], tuple(bytes(r["sequence"]).split(b" "))) for r in rows)
    return sorted({points[len(points) * i // ranges] for i in range(1, ranges)}) if points else []


def _cells(borders: list[tuple], depth: int):
    """Build the automata of a task's documents and cut them at the borders."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches, _TASK_WORDS):
            found = word_sequences(texts, depth)
            part = sum(border[0] < lang for border in borders)
            cuts = [0, *(found.place_of(words)[0] for of, words in borders if of == lang), len(found.paths)]
            for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
                if low < high:
                    cell = {"part": part + i, "lang": lang} | found.cut(low, high).to_bytes()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([cell["part"]], pa.int32()), pa.array([lang]), *(pa.array([cell[c]], pa.binary()) for c in list(cell)[2:])],
                        list(cell),
                    )

    return run


def _counted(depth: int, least: int):
    """Unite a range's automata and return the phrases that their states stand for.

    A range is united piece by piece. The first and the last state after each number of words
    may go on in another piece or range, so these are returned with any weight, to be summed
    up. The rows without words have the number of all places.
    """

    def run(cells: pa.Table) -> pa.Table:
        out = {"lang": [], "phrase": [], "words": [], "occurrences": []}
        parts, shared = defaultdict(list), {}
        for i in range(cells.num_rows):
            cell = cells.slice(i, 1).to_pylist()[0]
            lang = cell.pop("lang")
            del cell["part"]
            automaton = CountAutomaton.from_bytes(**cell, depth=depth)
            automaton.words = [shared.setdefault(word, word) for word in automaton.words]
            parts[lang].append(automaton)
        for lang, whole in ((lang, whole) for lang, automata in parts.items() for whole in CountAutomaton.unions(automata, _AT_ONCE)):
            found = [(b"", 0, int(whole.weights.sum()))]
            for length in range(1, depth + 1):
                paths, totals = whole.states(length)
                wanted = totals >= least
                wanted[:1] = wanted[-1:] = True
                for path, total in zip(paths[wanted].tolist(), totals[wanted].tolist()):
                    found.append((spelled(whole.words, whole.paths[path, :length]), length, total))
            out["lang"] += [lang] * len(found)
            for name, column in zip(("phrase", "words", "occurrences"), zip(*found)):
                out[name] += column
        types = (pa.string(), pa.binary(), pa.int32(), pa.int64())
        table = pa.table([pa.array(c, t) for c, t in zip(out.values(), types)], list(out))
        return table.set_column(1, "phrase", table["phrase"].cast(pa.string()))

    return run


def count_phrases(docs: DataFrame, most_words: int = 5, least: int = 100, range_words: int = 3_000_000) -> DataFrame:
    """(lang, phrase, words, occurrences) of every phrase of up to ``most_words`` words that
    occurs ``least`` times or more in its language, and of the empty phrase, which occurs at
    every word. ``docs`` has lang (null: ``und``) and text (null: empty). A range of beginnings
    has about ``range_words`` words, which one task unites."""
    docs = docs.select("lang", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    borders = range_borders(docs, most_words, -(-size // (6 * range_words)), size)
    cells = docs.mapInArrow(_cells(borders, most_words), _CELL)
    counted = cells.groupBy("part").applyInArrow(_counted(most_words, least), _COUNTED)
    summed = counted.groupBy("lang", "phrase", "words").agg(F.sum("occurrences").alias("occurrences"))
    return summed.where((F.col("words") == 0) | (F.col("occurrences") >= least))


def _look_up(depth: int):
    """Run the parts asked for through the automaton of a slot's phrases."""

    def run(slot: pa.Table) -> pa.Table:
        known = slot.filter(pa.compute.is_valid(slot["occurrences"]))
        asked = slot.filter(pa.compute.is_null(slot["occurrences"]))
        by_lang = defaultdict(list)
        for lang, phrase, count in zip(*(known[c].to_pylist() for c in ("lang", "phrase", "occurrences"))):
            by_lang[lang].append((phrase.encode().split(b" "), count))
        automata = {}
        for lang, phrases in by_lang.items():
            words = sorted({b"", *(word for phrase, _ in phrases for word in phrase)})
            place = {word: i for i, word in enumerate(words)}
            rows = np.zeros((len(phrases), depth), np.int32)
            for row, (phrase, _) in zip(rows, phrases):
                row[: len(phrase)] = [place[word] for word in phrase]
            automata[lang] = CountAutomaton.of(words, rows, np.array([count for _, count in phrases], np.int64))
        found = [automata[lang].weight_of(part.encode().split(b" ")) for lang, part in zip(asked["lang"].to_pylist(), asked["phrase"].to_pylist())]
        return asked.set_column(asked.schema.get_field_index("occurrences"), "occurrences", pa.array(found, pa.int64())).drop_columns("slot")

    return run


def find_collocations(
    docs: DataFrame,
    most_words: int = 5,
    least: int = 100,
    top: int = 2000,
    range_words: int = 3_000_000,
    phrases_per_slot: int = 100_000,
) -> DataFrame:
    """The ``top`` phrases of each language whose parts stand together most: lang, rank (from
    1), phrase, a, l, r, n and score.

    Texts are split at ``.,;:!?`` and line ends into pieces, and these at blanks and tabs into
    words; letters A-Z count as lower case. A phrase of 2 to ``most_words`` words that occurs
    a >= ``least`` times is scored by the cut that explains it best: l and r are the
    occurrences of what stands before and after the cut, n is the number of words of the
    language, and the score, 1000 * a * n / (l * r) rounded down, is the lowest of all cuts
    (the first of equal ones). Phrases that never occur outside one longer phrase of up to
    ``most_words`` words are left out. Ties go to the more frequent, then to the phrase that is
    first in byte order.
    A null lang is ``und`` and a null text is empty; repeated rows count as often as they
    occur; other columns are ignored. An empty table gives no rows.
    """
    counts = written_once(count_phrases(docs, most_words, least, range_words))
    phrases = counts.where("words > 0")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    cuts = phrases.where("words > 1").select("lang", "phrase", "words", cut.alias("cut"))

    def words(count) -> F.Column:
        return F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)

    sides = F.array(
        F.struct(F.lit(0).alias("side"), words(F.col("cut")).alias("part")),
        F.struct(F.lit(1).alias("side"), words(F.col("cut") - F.col("words")).alias("part")),
    )
    asked = cuts.select("lang", F.inline(sides), F.col("phrase").alias("of"), "cut")
    asked = asked.select("lang", F.col("part").alias("phrase"), F.lit(None).cast("long").alias("occurrences"), "of", "cut", "side")
    known = phrases.select("lang", "phrase", "occurrences", *[F.lit(None).cast(t).alias(c) for c, t in (("of", "string"), ("cut", "int"), ("side", "int"))])
    slots = -(-phrases.count() // phrases_per_slot) or 1
    # Phrases with the same first two words share an automaton.
    slot = F.pmod(F.xxhash64("lang", F.substring_index("phrase", " ", 2)), F.lit(slots))
    answers = (
        known.unionByName(asked)
        .withColumn("slot", slot)
        .groupBy("slot")
        .applyInArrow(_look_up(most_words), "lang string, phrase string, occurrences long, of string, cut int, side int")
    )
    of_side = [F.max(F.when(F.col("side") == i, F.struct("occurrences", "phrase"))).alias(name) for i, name in enumerate(("before", "after"))]
    split = answers.groupBy("lang", "of", "cut").agg(*of_side)
    totals = counts.where("words = 0").select(F.col("lang").alias("in"), F.col("occurrences").alias("n"))
    whole = phrases.select("lang", F.col("phrase").alias("of"), F.col("occurrences").alias("a")).join(F.broadcast(totals), F.col("lang") == F.col("in"))
    split = written_once(split.join(whole.drop("in"), ["lang", "of"]))

    # A phrase inside a longer one is also inside one that is longer by a single word.
    inside = F.explode(F.array("before", "after"))
    only_inside = split.select("lang", "a", inside.alias("part")).where("part.occurrences = a").select("lang", F.col("part.phrase").alias("of")).distinct()
    # Decimals of 38 digits hold the products; the quotient is at most 1000 * n.
    exact = {name: f"CAST({column} AS DECIMAL(38, 0))" for name, column in (("a", "a"), ("n", "n"), ("l", "before.occurrences"), ("r", "after.occurrences"))}
    score = F.expr("(1000 * {a} * {n}) DIV ({l} * {r})".format(**exact)).cast("long")
    best = F.min(F.struct(score.alias("score"), "cut", F.col("before.occurrences").alias("l"), F.col("after.occurrences").alias("r"))).alias("best")
    scored = split.groupBy("lang", "of", "a", "n").agg(best).join(only_inside, ["lang", "of"], "left_anti")
    first = Window.partitionBy("lang").orderBy(F.col("best.score").desc(), F.col("a").desc(), "of")
    return (
        scored.withColumn("rank", F.row_number().over(first).cast("long"))
        .where(F.col("rank") <= top)
        .select("lang", "rank", F.col("of").alias("phrase"), "a", "best.l", "best.r", "n", "best.score")
    )

"""Removal of repeated and nearly repeated lines by a segment-partition edit join."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import written_once

_LETTERS = "etaoinsrhldcumfg"  # frequent ones, so that most changes of a line show


def _segment(length: Column, number: int, count: int) -> tuple[Column, Column]:
    """Start (from 1) and length of a segment when ``length`` characters are split evenly
    into ``count``, the longer segments last."""
    base, longer = F.floor(length / count).cast("int"), F.pmod(length, F.lit(count)).cast("int")
    ahead = F.greatest(F.lit(0), longer - (count - number))
    return number * base + ahead + 1, base + (longer >= count - number).cast("int")


def stored_keys(line: Column, max_edits: int) -> list[Column]:
    """The segments that a line is stored under: their number, the line's length, their text."""
    length, count = F.char_length(line), max_edits + 1
    keys = []
    for i in range(count):
        start, size = _segment(length, i, count)
        keys.append(F.xxhash64(F.lit(i), length, F.substring(line, start, size)))
    return keys


def sought_keys(line: Column, max_edits: int) -> list[Column]:
    """The substrings that may be a segment of a line within ``max_edits`` edits that is as
    long or up to ``max_edits`` characters shorter.

    If i segments lie before the matching one, it can be off by at most i characters seen
    from the front, and by the number of segments behind it seen from the end.
    """
    length, count = F.char_length(line), max_edits + 1
    keys = []
    for shorter in range(max_edits + 1):
        for i in range(count):
            start, size = _segment(length - shorter, i, count)
            behind = max_edits - i
            for shift in range(max(-i, shorter - behind), min(i, shorter + behind) + 1):
                keys.append(F.xxhash64(F.lit(i), length - shorter, F.substring(line, start + shift, size)))
    return keys


def within_edits(a: Column, b: Column, max_edits: int) -> Column:
    """Whether the edit distance of two texts, given as UTF-32 (four bytes a character), is at
    most ``max_edits``.

    One pass over the characters of ``b`` keeps, for each number of edits, the alignments
    that are still possible as bits of a number: bit ``s + max_edits`` stands for ``a`` being
    read ``s`` characters further than ``b``. Only these 2 * max_edits + 1 diagonals matter.
    """
    length_a, length_b = (F.floor(F.octet_length(text) / 4).cast("int") for text in (a, b))
    mask = (1 << (2 * max_edits + 1)) - 1
    states = [1 << max_edits]
    for _ in range(max_edits):
        states.append((states[-1] | states[-1] << 1) & mask)

    def same_letter(at: Column) -> Column:
        """The alignments in which ``a`` goes on with the letter of ``b`` at this place."""
        letter, bits = F.substring(b, at * 4 + 1, F.lit(4)), F.lit(0)
        for bit in range(2 * max_edits + 1):
            here = at + (bit - max_edits)
            met = (here >= 0) & (F.substring(a, F.greatest(here, F.lit(0)) * 4 + 1, F.lit(4)) == letter)
            bits = bits + F.when(met, 1 << bit).otherwise(0)
        return bits

    def advance(state: Column, same: Column) -> Column:
        new = [state[0].bitwiseAND(same)]
        for edits in range(1, max_edits + 1):
            changed_or_added = state[edits - 1].bitwiseOR(F.shiftright(state[edits - 1], 1))
            left_out = F.shiftleft(new[-1], 1)
            new.append(state[edits].bitwiseAND(same).bitwiseOR(changed_or_added).bitwiseOR(left_out).bitwiseAND(F.lit(mask)))
        return F.array(*new)

    letters = F.transform(F.sequence(F.lit(0), length_b - 1), same_letter)
    last = F.aggregate(letters, F.array(*map(F.lit, states)), advance)[max_edits]
    longer = length_a - length_b
    return F.when(F.abs(longer) <= max_edits, F.getbit(last, longer + max_edits) == 1).otherwise(False)


def _letter_counts(line: Column) -> Column:
    return F.array(*[F.char_length(line) - F.char_length(F.translate(line, letter, "")) for letter in _LETTERS])


def maybe_within_edits(a: Column, b: Column, max_edits: int) -> Column:
    """False only if the letter counts of two lines differ by more than ``max_edits`` edits can
    bring about: an edit changes at most two counts, by one each."""
    return sum((F.abs(a[i] - b[i]) for i in range(len(_LETTERS))), F.lit(0)) <= 2 * max_edits


def word_count(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


@dataclass(frozen=True)
class Units:
    """What a line is counted and cut in: its letters, or else its words."""

    letters: bool

    def count(self, line: Column) -> Column:
        return F.char_length(line) if self.letters else word_count(line)

    def first(self, line: Column, count: Column) -> Column:
        return F.left(line, count) if self.letters else F.call_function("substring_index", line, F.lit(" "), count)

    def last(self, line: Column, count: Column) -> Column:
        return F.right(line, count) if self.letters else F.call_function("substring_index", line, F.lit(" "), -count)


WORDS, LETTERS = Units(letters=False), Units(letters=True)


_REST = "struct<before: int, behind: int, key: bigint>"


def rests(line: Column, units: Units, least: int, parts: int, doubling: bool = False) -> Column:
    """A line without one of its ``parts``, for each part: how many units stand before and
    behind it, and a hash of these. Two lines of at least ``least`` units that differ in one of
    them share such a rest.

    What stands before the missing part is counted from the front and what stands behind it
    from the end, in parts of the shorter line; so a line has rests for its own length and for
    that of a line one unit shorter. With ``doubling``, parts are cut to lengths that double
    with the line's, so that both are mostly the same, and only the hashes are returned.
    """

    def size(count: Column) -> Column:
        if doubling:
            bits = F.length(F.bin(F.floor(count / least))) - 1
            return (F.lit(least // parts) * F.pow(F.lit(2), bits)).cast("int")
        return F.floor(count / parts).cast("int")

    def without(number: int, part: Column) -> Column:
        before, behind = part * number, part * (parts - 1 - number)
        key = F.xxhash64(F.lit(number), part, units.first(line, before), units.last(line, behind))
        return key if doubling else F.struct(before.alias("before"), behind.alias("behind"), key.alias("key"))

    count = units.count(line)
    own, shorter = ([without(i, size(n)) for i in range(parts)] for n in (count, count - 1))
    both = F.when((count > least) & (size(count) != size(count - 1)), F.array(*own, *shorter)).otherwise(F.array(*own))
    return F.when(count >= least, both).otherwise(F.array().cast(f"array<{'bigint' if doubling else _REST}>"))


def _shared(keys: DataFrame) -> DataFrame:
    """The rows of ``keys`` whose ``key`` more than one row has."""
    repeated = keys.groupBy("key").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1")
    return keys.join(repeated, "key", "left_semi")


def _gaps(line: Column, count: Column, units: Units, before: Column, behind: Column, widest: int) -> Column:
    """All ways to leave up to ``widest`` adjoining units out of a line of ``count`` units, at
    least ``before`` from its front and ``behind`` from its end: hashes of what stands before and
    after the gap, and the gap's width."""

    def wide(gap: int) -> Column:
        last = count - behind - gap
        at = F.when(last >= before, F.sequence(before, last)).otherwise(F.array().cast("array<int>"))

        def cut(i: Column) -> Column:
            ahead, after = units.first(line, i), units.last(line, count - i - gap)
            return F.struct(F.xxhash64(i, ahead).alias("ahead"), F.xxhash64(count - i - gap, after).alias("after"), F.lit(gap).alias("gap"))

        return F.transform(at, cut)

    return F.concat(*map(wide, range(widest + 1)))


def _one_unit_off(texts: DataFrame, units: Units, least: int, widest: int) -> DataFrame:
    """(doc_id, number) of the lines that differ in one unit from an earlier one: one of the two
    has one unit where the other has none, one or up to ``widest``.

    Equal rests around a gap are found by grouping, not in pairs, so many variants of one line
    cost no more than others. Lines are only cut in the part that they don't share with another.
    """
    place = F.struct("doc_id", "number")
    parted = texts.select("doc_id", "number", F.inline(rests(F.col("line"), units, least, min(8, least))))
    parts = _shared(parted).groupBy("doc_id", "number").agg(F.collect_set(F.struct("before", "behind")).alias("parts"))
    gaps = F.flatten(F.transform("parts", lambda p: _gaps(F.col("line"), F.col("count"), units, p["before"], p["behind"], widest)))
    counted = texts.withColumn("count", units.count(F.col("line")))
    cut = written_once(counted.join(parts, ["doc_id", "number"]).select("doc_id", "number", F.inline(F.array_distinct(gaps))))
    earliest = (
        cut.groupBy(F.col("ahead").alias("b"), F.col("after").alias("a"))
        .agg(F.min(place).alias("any"), F.max(place).alias("last"), F.min(F.when(F.col("gap") == 1, place)).alias("single"))
        .where("any < last AND single IS NOT NULL")
    )
    other = F.when(F.col("gap") == 1, F.col("any")).otherwise(F.col("single"))
    found = cut.join(earliest, (F.col("ahead") == F.col("b")) & (F.col("after") == F.col("a")) & (other < place))
    return found.select("doc_id", "number")


def _lines(docs: DataFrame, numbers: DataFrame) -> DataFrame:
    """(doc_id, number, line) for the line ``numbers`` (doc_id, number) of ``docs``."""
    wanted = numbers.groupBy("doc_id").agg(F.collect_set("number").alias("numbers"))
    split = docs.join(wanted, "doc_id").select("doc_id", F.split("text", "\n").alias("lines"), "numbers")
    return split.select("doc_id", "lines", F.explode("numbers").alias("number")).select(
        "doc_id", "number", F.get("lines", F.col("number")).alias("line")
    )


def _beside(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Add what ``values`` (place, of) has for both ends of each pair."""
    for end in ("early", "late"):
        named = values.select(F.col("place").alias("at"), F.col("of").alias(f"{end}_of"))
        pairs = pairs.join(named, F.col(end) == F.col("at")).drop("at")
    return pairs


def _within_edits_of_earlier(lines: DataFrame, max_edits: int, crowd: int) -> DataFrame:
    """(doc_id, number) of the ``lines`` within ``max_edits`` edits of an earlier one.

    A segment that more than ``crowd`` lines share, as those made from one template do, would
    pair them all. With one edit such lines are compared by grouping instead.
    """
    line, place = F.col("line"), F.struct("doc_id", "number")
    length = F.char_length(line)
    stored = lines.select(place.alias("a"), length.alias("length_a"), F.explode(F.array(*stored_keys(line, max_edits))).alias("key"))
    sought = lines.select(place.alias("b"), length.alias("length_b"), F.explode(F.array(*sought_keys(line, max_edits))).alias("key"))
    crowded, grouped = None, []
    if max_edits == 1:
        crowded = written_once(stored.groupBy("key").agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") > crowd).select("key"))
        if not crowded.isEmpty():
            inside = [rows.join(crowded, "key", "left_semi").select(f"{end}.*") for rows, end in ((stored, "a"), (sought, "b"))]
            alike = lines.join(inside[0].union(inside[1]).distinct(), ["doc_id", "number"])
            grouped = [_one_unit_off(written_once(alike), LETTERS, 8, 1)]
            stored = stored.join(crowded, "key", "left_anti")
    pairs = written_once(
        stored.join(sought, "key")
        # Lines of equal length would find each other from both sides.
        .where("length_a < length_b OR a < b")
        .select(F.least("a", "b").alias("early"), F.greatest("a", "b").alias("late"))
        .distinct()
    )
    # The letter counts settle most pairs, before any text is put beside another.
    counts = lines.select(place.alias("place"), _letter_counts(line).alias("of"))
    letters = lines.select(place.alias("place"), F.encode("line", "UTF-32").alias("of"))
    near = _beside(pairs, counts).where(maybe_within_edits(F.col("early_of"), F.col("late_of"), max_edits))
    near = near.select("early", "late")
    found = _beside(near, letters).where(within_edits(F.col("early_of"), F.col("late_of"), max_edits)).select("late.*")
    return reduce(DataFrame.union, grouped, found)


def drop_repeated_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 20, long_words: int = 10, crowd: int = 50) -> DataFrame:
    """Take out each line that also stands earlier in the corpus (in a document with a smaller
    doc_id, or higher up in the same one), word for word or, if both lines have at least
    ``min_chars`` characters, nearly so: within ``max_edits`` inserted, deleted or changed
    characters or, if both have at least ``long_words`` words, with one word of any length
    changed, added, left out or replaced by two. Words are what stands between blanks.

    Returns doc_id, n_lines, n_removed and text, what is left. Lines without a character other
    than blanks stay. Lines are judged as given: one stays out even if the earlier line it
    resembles is taken out as well. ``crowd`` is the number of lines with a common part from
    which they are compared by grouping; it changes the work and not the result.
    A null text stays null and has no lines; rows with equal doc_id count as one document,
    and rows without a doc_id are left out. Other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    line = F.col("line")
    compared = F.char_length(line) >= min_chars
    halves = rests(line, WORDS, long_words, 2, doubling=True)
    first = F.struct("doc_id", "number", compared.alias("compared"), word_count(line).alias("words"), halves.alias("halves"))
    # First places of all different lines, by a 128-bit hash; the text itself stays behind.
    firsts = written_once(
        docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .where(F.trim(line) != "")
        .groupBy(F.unhex(F.md5(line.cast("binary"))).alias("hash"))
        .agg(F.min(first).alias("first"))
        .select("first.*")
    )
    # A single changed character of a long line is also a changed word (or two words made one).
    edited = F.col("words") <= long_words if max_edits == 1 else F.lit(True)
    sharing = _shared(firsts.where("compared").select("doc_id", "number", F.explode("halves").alias("key"))).select("doc_id", "number").distinct()
    texts = written_once(_lines(docs, firsts.where(edited & F.col("compared")).select("doc_id", "number").union(sharing)))
    alike = _within_edits_of_earlier(texts.withColumn("words", word_count(line)).where(edited).drop("words"), max_edits, crowd)
    alike = alike.union(_one_unit_off(texts, WORDS, long_words, 2)).distinct()
    kept = firsts.join(alike, ["doc_id", "number"], "left_anti").groupBy("doc_id").agg(F.collect_set("number").alias("kept"))
    lines = F.split("text", "\n")
    blank = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.trim(F.get("lines", i)) == "")
    left = F.array_sort(F.array_union(blank, F.coalesce("kept", F.array().cast("array<int>"))))
    return (
        docs.join(kept, "doc_id", "left")
        .withColumn("lines", lines)
        .withColumn("left", left)
        .select(
            "doc_id",
            F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(F.size("lines") - F.size("left"), F.lit(0)).cast("long").alias("n_removed"),
            F.array_join(F.transform("left", lambda i: F.get("lines", i)), "\n").alias("text"),
        )
    )


def documents_without_repeated_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 20) -> DataFrame:
    """``docs`` with all columns, the text as ``drop_repeated_lines`` leaves it."""
    left = drop_repeated_lines(docs, max_edits, min_chars).select("doc_id", "text")
    return left.join(docs.drop("text").dropDuplicates(["doc_id"]), "doc_id").select(*docs.columns)

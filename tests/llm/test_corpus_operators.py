"""Corpus operators against plain versions of the same rules, on small rows made up here."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from basketlens.llm.language import identify_languages, keep_identified
from basketlens.llm.line_duplicates import documents_without_repeated_lines, drop_repeated_lines
from basketlens.llm.mixing import mix_sources, mixed_documents, source_targets
from basketlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from basketlens.llm.packing import match_lengths, pack_documents
from basketlens.llm.repeated_passages import remove_repeated_passages
from basketlens.llm.sharding import best_fit_decreasing, shard_documents
from basketlens.llm.toxicity import grade_toxicity
from basketlens.llm.vector_search import nearest_vectors

# Columns whose names the operators might use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, rank int, key string"
WORDS = ["alpha", "be", "gämma", "delta x", "e", "zeta", "eta", "theta"]


def table(spark, rows):
    filled = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), None, None, "k") for i, t in rows]
    return spark.createDataFrame(filled, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(1, 90))) for _ in range(40)]
    texts += texts[:6] + [texts[0]] * 5 + [None, "", "  ", "x " * 200, "x\t" * 200, "a\n\nb  c "]
    texts += [f"{texts[7]} {texts[8]}", texts[9] + " end"]
    return list(enumerate(texts))


def edit_distance(a, b):
    above = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        above = row
    return above[-1]


@pytest.mark.parametrize("frequent", [1000, 2])
def test_repeated_passages(spark, rows, frequent):
    seen, expected = set(), {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        covered = [False] * len(words)
        for at in range(len(words) - 19):
            run = tuple(words[at : at + 20])
            if run in seen:
                covered[at : at + 20] = [True] * 20
            seen.add(run)
        expected[doc_id] = (len(words), sum(covered), b" ".join(w for w, c in zip(words, covered) if not c).decode())
    found = remove_repeated_passages(table(spark, rows), frequent=frequent, slot_windows=300).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected


def test_words_with_equal_checksums_are_no_repeat(spark):
    same = " ".join(f"w{i}" for i in range(19))
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    rows = [(1, f"{same} plumless"), (2, f"{same} buckeroo"), (3, f"{same} buckeroo end")]
    for frequent in (1000, 1):
        found = remove_repeated_passages(table(spark, rows), frequent=frequent).collect()
        assert {r.doc_id: r.n_removed for r in found} == {1: 0, 2: 0, 3: 20}


@pytest.mark.parametrize("edits, crowd", [(1, 50), (1, 1), (2, 50)])
def test_repeated_lines(spark, edits, crowd):
    rng = random.Random(9)
    base = ["".join(rng.choice("abcdefg é😀") for _ in range(rng.randrange(18, 40))) for _ in range(8)] + ["short", " "]

    def changed(line):
        letters = list(line)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(letters))
            letters[at : at + rng.randrange(2)] = rng.choice(["", "z", "y"])
        return "".join(letters)

    rows = [(0, None), (1, ""), (2, "\n\n")]
    rows += [(i, "\n".join(changed(rng.choice(base)) for _ in range(rng.randrange(1, 6)))) for i in range(3, 40)]
    seen, expected = [], {}
    for doc_id, text in rows:
        kept = []
        for line in [] if text is None else text.split("\n"):
            near = (other for other in seen if min(len(line), len(other)) >= 20)
            if not line.strip(" ") or line not in seen and all(edit_distance(line, other) > edits for other in near):
                kept.append(line)
            seen.append(line)
        expected[doc_id] = None if text is None else "\n".join(kept)
    docs = table(spark, rows)
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs, edits, crowd=crowd).collect()} == expected
    whole = documents_without_repeated_lines(docs, edits)
    assert whole.columns == docs.columns and whole.count() == len(rows)


def test_many_lines_of_one_template_and_very_long_lines(spark):
    board = [(i, f"Posted on the board by member {i * 7:06d}") for i in range(5_000)]
    long = " ".join(f"w{i}" for i in range(5_000))
    rows = [*board, (30_000, long), (30_001, long.replace("w700 ", "other ")), (30_002, long.replace("w1 ", "x ").replace("w9 ", "y "))]
    left = {r.doc_id: r.n_removed for r in drop_repeated_lines(table(spark, rows)).collect()}
    seen, expected = set(), {30_000: 0, 30_001: 1, 30_002: 0}
    for i, line in board:
        near = {line[:at] + digit + line[at + 1 :] for at in range(30, 36) for digit in "0123456789"}
        expected[i] = int(not near.isdisjoint(seen))
        seen.add(line)
    assert left == expected


def test_long_lines_that_differ_in_one_word(spark):
    words = [f"word{i}" for i in range(45)]
    near, apart = [], []
    for n in (10, 11, 19, 20, 21, 39, 40, 45):
        line = [f"{n}{w}" for w in words[:n]]
        for at in (0, n // 2 - 1, n // 2, n - 1):
            near += [(line, [*line[:at], "replacement", *line[at + 1 :]]), (line, [*line[:at], "added", *line[at:]])]
            near += [(line, [*line[:at], line[at][:2], line[at][2:], *line[at + 1 :]])]
            near += [([*line, "last"], [*line[:at], *line[at + 1 :], "last"])] if n > 10 else []
        apart += [(line, ["other", *line[1:-1], "other"]), (line, ["two", "more", *line]), (line[:9], ["other", *line[1:9]])]
    pairs = [(pair, True) for pair in near] + [(pair, False) for pair in apart]
    # A mark on every word keeps the pairs apart from each other.
    rows = [(2 * i + late, " ".join(f"{w}.{i}" for w in pair[late])) for i, (pair, _) in enumerate(pairs) for late in (0, 1)]
    rows += [(i + 1000, text) for i, text in rows[::-1]]  # exact repeats of everything
    left = {r.doc_id: r.n_removed for r in drop_repeated_lines(table(spark, rows)).collect()}
    assert [left[2 * i + 1] == 1 for i in range(len(pairs))] == [found for _, found in pairs]
    assert not any(left[2 * i] for i in range(len(pairs))) and all(left[i] for i in left if i >= 1000)


def test_exact_duplicates(spark, rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        parts = (text or "").translate(dict.fromkeys([*range(9, 14)], " "))
        while "  " in parts:
            parts = parts.replace("  ", " ")
        groups[parts].append(doc_id)
    expected = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    docs = table(spark, rows)
    for bits in (16, 1):  # also with a filter that clears next to nothing
        found = exact_duplicates(docs, bits_per_row=bits, most_bits=1 << 15).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected and len(found) == len(rows)
    assert drop_exact_duplicates(docs).count() == len(groups)


def test_near_duplicates(spark, rows):
    prints = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    label = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    label[a] = label[b] = min(label[a], label[b])
    docs = table(spark, rows)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", label[i]) for i in prints}
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(label.values())


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(3, 60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 3 for i in range(3, 61)}, 100: 100, 101: 100}


def test_shards(spark, rows):
    found = shard_documents(table(spark, rows), shards=4).collect()
    by_id, loads, slots, places = dict(rows), [0] * 4, defaultdict(list), defaultdict(set)
    for r in found:
        text = (by_id[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
        places[text].add(r.shard)
    assert len(found) == len(rows) and max(loads) - min(loads) <= 0.02 * sum(loads)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(p) == 1 for p in places.values())


def test_best_fit_decreasing_against_a_search_through_all_bins():
    rng = random.Random(2)
    assert best_fit_decreasing({5: 1, 4: 1, 3: 2, 2: 1, 1: 1}, 6) == [(5, 0, 0, 0), (4, 0, 0, 1), (3, 0, 1, 2), (2, 0, 0, 1), (1, 0, 0, 0)]
    for capacity in (40, 97, 1000):
        sizes = [rng.randrange(1, 41) for _ in range(400)]
        rooms = []
        for size in sorted(sizes, reverse=True):
            fitting = [i for i, room in enumerate(rooms) if room >= size]
            best = min(fitting, key=lambda i: rooms[i], default=None)
            if best is None:
                rooms.append(capacity - size)
            else:
                rooms[best] -= size
        runs, left = best_fit_decreasing(Counter(sizes), capacity), defaultdict(lambda: capacity)
        for size, first, last, at in runs:
            left[at] -= size * (last - first + 1)
        assert sorted(left.values()) == sorted(rooms)
        assert sum(last - first + 1 for _, first, last, _ in runs) == len(sizes)


def test_a_group_larger_than_a_shard_is_split(spark):
    found = shard_documents(table(spark, [(i, "same") for i in range(400)] + [(400, "other")]), shards=4)
    assert {r["count"] for r in found.groupBy("shard").count().collect()} <= set(range(90, 112))


def test_mix(spark, rows):
    docs = table(spark, rows)
    found = mix_sources(docs).collect()
    assert sorted(found) == sorted(mix_sources(docs.repartition(5)).collect())
    for r in found:
        expected = r.target / r.source_size if r.source_size else 0
        assert int(expected) <= r.copies <= -int(-expected // 1) and r.taken == r.copies * r.size
    assert mixed_documents(docs).count() == sum(r.copies for r in found)


def test_targets_reshare_what_a_source_cannot_give(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 100), ("c", 0)], "source string, source_size long")
    found = {r.source: r.target for r in source_targets(sizes, (5, 2, 1), 1.5, 2.0).collect()}
    # Sources in order: a 5, b 2, c 1, null 5. a stops at 20, c at 0, and null at 200 of the 315.
    assert found == pytest.approx({"a": 20, "b": 95, "c": 0, None: 200})


def test_packing_gives_back_every_token(spark, rows):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    found = pack_documents(table(spark, rows), max_tokens=64).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in found:
        pieces[r.doc_id][r.piece] = r
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in rows:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for i in range(len(pieces[doc_id])):
            r = pieces[doc_id][i]
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes()) and (i == 0 or r.length == 64)
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.05 * sum(r.length for r in found) / 64 + 1


def test_best_fit_uses_the_smallest_gap():
    assert match_lengths({7: 1, 6: 1, 3: 1}, 10) == [(7, 0, 0, 0, 0), (6, 0, 0, 1, 0), (3, 0, 0, 0, 7)]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    parts = {"aa": ["tion", "the", "ing", "wh"], "bb": ["ung", "sch", "ü", "keit"]}
    rows = []
    for i in range(200):
        lang = "aa" if i % 2 else "bb"
        text = " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20))
        rows.append((i, text, lang))
    rows += [(200, None, "aa"), (201, "12 !?", "bb"), (202, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, docs.where("doc_id < 100")).collect()}
    assert all(found[i].lang_pred == rows[i][2] and not found[i].rejected for i in range(200))
    assert all((found[i].lang_pred, found[i].score, found[i].rejected) == ("und", 0.0, True) for i in (200, 201, 202))
    assert keep_identified(docs, docs).count() == 200


def test_toxicity_of_unlabelled_texts(spark):
    # Made-up insults in otherwise neutral made-up text.
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        words = rng.choices([f"w{n}" for n in range(300)], k=30)
        if i % 4 == 0:
            words[: 1 + i % 3] = rng.sample(["blorg", "snark", "grumf", "fnord"], 1 + i % 3)
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0) if i < 500 else None))
    rows.append((600, None))
    found = {r.doc_id: r for r in grade_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    wrong = [i for i in range(500, 600) if found[i].toxic != (i % 4 == 0)]
    assert len(wrong) <= 2 and not found[600].toxic and 0 <= min(r.severity for r in found.values())


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(300, 12))
    points[50:90] = points[50]  # more copies than are asked for
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(300, None), (301, [0.0] * 12), (302, [float("nan")] * 12), (303, [None] * 12), (304, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(dict)
    for r in nearest_vectors(vectors, F.col("vec_id") % 10 == 0, k=5, tables=12, probes=16, block_rows=60).collect():
        found[r.query_id][r.rank] = r.vec_id
    hits = 0
    for query in range(0, 300, 10):
        scores = (points * points[query]).sum(axis=1)
        order = [i for i in np.lexsort([np.arange(300), -scores]) if i != query][:5]
        hits += len(set(order) & set(found[query].values()))
    assert set(found) == set(range(0, 300, 10)) and hits >= 0.9 * 5 * 30
    copies = [v for _, v in sorted(found[60].items()) if 50 <= v < 90]
    assert copies == [i for i in range(50, 90) if i != 60][: len(copies)]


@pytest.mark.parametrize("rows, longer", [(10, 1), (1500, 10)])
def test_nearest_vectors_of_unequal_length(spark, rows, longer):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(rows, 64))
    points /= np.linalg.norm(points, axis=1)[:, None]
    points[1:4] *= longer
    points[4 : rows // 2] *= rng.uniform(0.5, 1, (rows // 2 - 4, 1))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in nearest_vectors(vectors, F.col("vec_id") % 20 == 0).collect():
        found[r.query_id].add(r.vec_id)
    wanted = min(20, rows - 1)
    assert {q: len(v) for q, v in found.items()} == dict.fromkeys(range(0, rows, 20), wanted)
    best = {q: [i for i in np.argsort(-(points @ points[q])) if i != q][:wanted] for q in found}
    recall = sum(len(found[q] & set(best[q])) for q in found) / wanted / len(found)
    assert recall >= 0.85


def test_empty_tables(spark):
    docs = table(spark, [(0, "a")]).where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        remove_repeated_passages(docs), drop_repeated_lines(docs), exact_duplicates(docs), near_duplicate_groups(docs),
        shard_documents(docs), mix_sources(docs), pack_documents(docs), identify_languages(docs, docs),
        grade_toxicity(docs, labels), nearest_vectors(vectors, F.col("vec_id") > 0),
    ]
    assert [r.count() for r in results] == [0] * len(results)

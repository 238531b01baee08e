"""Text scores, filter orders and phrases against plain versions of the same rules, on texts
made up here."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.llm import language_model
from basketlens.llm.attention_model import PAD, AttentionModel, windows
from basketlens.llm.collocations import find_collocations
from basketlens.llm.count_automaton import CountAutomaton
from basketlens.llm.filter_audit import audit_filters, packed_outcomes, unpacked
from basketlens.llm.language_model import SubwordModel, score_documents

# Columns whose names the operators might use themselves.
SCHEMA = "doc_id long, text string, lang string, held boolean, part string, of string, words int, size long"
WORDS = ["the", "of", "Of", "new", "york", "city", "a-b", "é", "\x1c", "ß|", "$5", "tea"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(WORDS) + rng.choice(["", "", "", ".", "\n", "\t", ", "]) for _ in range(rng.randrange(1, 260))) for _ in range(60)]
    texts += [" ".join(f"w{i}" for i in range(n)) for n in (99, 100, 140)] + ["X" * 30 + " a" * 120, "one of the " * 6000]
    texts += texts[:9] + [texts[2]] * 9 + [None, None, "", " \t", "...", "tea"]
    langs = ["en", "de", None, "", "und"]
    rows = [(i, t, langs[i % 5], None, "x", "y", 1, 2) for i, t in enumerate(texts)]
    rows += [rows[4], rows[4], (5, "another text", "en", None, None, None, None, None), (None, texts[0], "en", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_filter_orders(spark, docs):
    labels = [(i, None if i % 7 == 0 else i % 2, int(i % 3 == 0)) for i in range(80)] + [(3, 1, 1), (None, 1, 1)]
    rows = [(r.doc_id, r.text or "", r.lang or "") for r in docs.collect()]
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text] = min(i, first.get(text, i))

    def failed(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": i is not None and first[text] < i,
        }
        return {name for name, fails in tests.items() if fails}

    marked = [(i, lang, failed(i, text)) for i, text, lang in rows]
    expected, shapley = {}, Counter()
    for part in {lang for _, lang, _ in marked}:
        for order in permutations("ABCDE"):
            left = [(i, fails) for i, lang, fails in marked if lang == part]
            everyone = left
            for step, name in enumerate(order, 1):
                removed = [i for i, fails in left if name in fails]
                left = [(i, fails) for i, fails in left if name not in fails]
                shapley[part, name] += len(removed)
                failing = sum(name in fails for _, fails in everyone)
                unique = sum(fails == {name} for _, fails in everyone)
                lost = [sum(i in kind for i in removed) for kind in (good, toxic)]
                expected[part, "".join(order), step] = (len(left), len(removed), failing - len(removed), unique, *lost)
    found = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in found} == expected
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in found)
    assert len(found) == 600 * len({lang for _, lang, _ in marked})


def test_packed_outcomes_do_not_run_over():
    many = 1 << 50
    total = unpacked(many * packed_outcomes(0b11111, True, True, 5) + many * packed_outcomes(0, False, False, 5), 5)
    assert total[:, 0, 1].tolist() == [many] * 120 and total[:, 1:, 2].min() == many and total[:, :, 0].max() == many


@pytest.mark.parametrize("range_words", [3_000_000, 1500])
def test_collocations(docs, range_words):
    counts, words_of = defaultdict(Counter), Counter()
    for row in docs.collect():
        lang = "und" if row.lang is None else row.lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (row.text or "").encode().lower().decode()):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    expected = []
    for lang, of in counts.items():
        frequent = [p for p, a in of.items() if len(p) > 1 and a >= 20]
        inside = {q[i : i + k] for q in frequent for k in range(2, len(q)) for i in range(len(q) - k + 1) if of[q] >= of[q[i : i + k]]}
        scored = []
        for p in frequent:
            if p not in inside:
                score, cut = min((1000 * of[p] * words_of[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -of[p], " ".join(p).encode(), of[p[:cut]], of[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:30], 1):
            expected.append((lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score))
    found = find_collocations(docs, least=20, top=30, range_words=range_words, phrases_per_slot=40)
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 50


def test_automata_add_up():
    rng = random.Random(8)
    sequences = [tuple(rng.choice([b"a", b"b", b"ab", b"c"]) for _ in range(rng.randrange(1, 4))) for _ in range(300)]

    def automaton(some):
        words = sorted({b"", *(w for s in some for w in s)})
        rows = np.array([[words.index(w) for w in s] + [0] * (3 - len(s)) for s in some], np.int32)
        return CountAutomaton.of(words, rows, np.ones(len(some), np.int64))

    parts = [automaton(sequences[:100]), automaton(sequences[100:]).cut(0, 20), automaton(sequences[100:]).cut(20, 10**6)]
    whole = CountAutomaton.union([CountAutomaton.from_bytes(**part.to_bytes(), depth=3) for part in parts])
    counts = Counter(sequences)
    assert {s: whole.weight_of(s) for s in counts} == counts
    assert whole.weight_of([b"x"]) == whole.weight_of([b"a", b"a", b"x"]) == 0
    paths, totals = whole.states(2)
    begun = Counter(s[:2] for s in sequences if len(s) > 1)
    assert {tuple(whole.words[i] for i in whole.paths[p, :2]): t for p, t in zip(paths, totals)} == begun


def test_automata_are_united_piece_by_piece():
    rng = np.random.default_rng(4)
    words = [b"", *(b"w%03d" % i for i in range(200))]
    parts = [CountAutomaton.of(words, rng.integers(0, 201, (3000, 3)).astype(np.int32), np.ones(3000, np.int64)) for _ in range(5)]
    pieces = list(CountAutomaton.unions(parts, 1000))
    assert len(pieces) > 10 and max(len(piece.paths) for piece in pieces) < 2000
    spelled = [(tuple(piece.words[i] for i in path), weight) for piece in pieces for path, weight in zip(piece.paths, piece.weights)]
    whole = CountAutomaton.union(parts)
    assert spelled == [(tuple(whole.words[i] for i in path), weight) for path, weight in zip(whole.paths, whole.weights)]


def test_document_scores(spark, docs):
    held = F.pmod("doc_id", F.lit(4)) == 1
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    learned = Counter()

    def tokens(text):
        return [*(text or "").encode().lower().split(), None]

    for i, text in rows:
        if i is None or i % 4 != 1:
            learned.update(tokens(text))
    whole = sum(learned.values()) + 0.1 * (len(learned) + 1)

    def expected(i, text):
        all_of = tokens(text)
        base = sum(math.log10((learned[t] + 0.1) / whole) for t in all_of)
        return str(i), i is not None and i % 4 == 1, len(all_of), sum(learned[t] > 0 for t in all_of), sum(learned.values()), round(base, 5)

    found = score_documents(docs, held, block_words=900, slot_words=100).collect()
    assert sorted((str(r.doc_id), *tuple(r)[1:5], round(r.base_score, 5)) for r in found) == sorted(expected(*r) for r in rows)
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)
    # Words in a fixed order are far likelier than their counts say.
    long = max(found, key=lambda r: r.n_tokens)
    assert long.score > long.base_score / 2
    # Equal texts have equal scores.
    assert len({round(r.score, 6) for r in found if r.n_tokens == 1 and r.n_known}) == 1


def test_the_model_learns_from_every_text_that_is_not_held_out(spark):
    texts = [(i, i % 3 == 0, "blue sky " * 60 if i % 3 else "held words ") for i in range(90)]
    docs = spark.createDataFrame(texts, "doc_id long, held boolean, text string").repartition(3)
    ranks_file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    blocks = language_model._blocks(docs, ranks_file, 300).localCheckpoint()
    learned = [language_model.Block.from_row(row.asDict()).learned_stream()[0] for row in blocks.collect()]
    counts = language_model._id_counts(blocks)
    near = language_model._neighbours(blocks, counts, 160)
    # Every learned id has one before it, and no held-out text is looked at.
    assert near[:, :161].sum() == near[:, 161:].sum() == sum(map(len, learned))
    classes = language_model.id_classes(counts, near, 256, 96)
    start = SubwordModel.started(counts, classes, [], 256)
    found = language_model.Block.from_row(blocks.first().asDict())
    ids, starts = found.learned_stream()
    assert len(starts) == (~found.held).sum()
    # No text is in a starting slice here, so all that is learned comes from the pass over the corpus.
    assert start.taught(blocks).log10_chances(ids, starts).sum() > 0.99 * start.log10_chances(ids, starts).sum()


def test_every_place_is_in_one_window_and_sees_only_what_is_before_it():
    lengths = [1, 5, 31, 64, 7]
    starts = np.cumsum([0, *lengths[:-1]])
    ids = np.arange(1, sum(lengths) + 1)
    inputs, targets = windows(ids, ids, starts, context=3, step=4)
    assert sorted(targets[targets >= 0].tolist()) == ids.tolist()
    text = np.searchsorted(starts, np.arange(len(ids)), "right")
    assert all(len(set(text[row[row > 0] - 1])) == 1 for row in inputs)
    model = AttentionModel.new(200, 9, context=3, step=4)
    classes = np.where(targets >= 0, targets % 9, -1)
    before = model.log_chances(inputs, classes)
    later = inputs.copy()
    later[:, -1] = np.where(later[:, -1] == PAD, PAD, 150)
    assert np.allclose(model.log_chances(later, classes)[:, :-1], before[:, :-1], atol=1e-5)


def test_a_class_is_chosen_in_two_short_steps_and_all_chances_sum_to_one():
    rng = np.random.default_rng(6)
    for classes, longest in ((256, 16), (7, 3), (1, 1)):
        model = AttentionModel.new(12, classes, width=3, hidden=6, context=2, step=3)
        inputs = rng.integers(1, 12, (5, 5))
        chances = [np.exp(model.log_chances(inputs, np.full((5, 3), c))) for c in range(classes)]
        assert np.allclose(sum(chances), 1, atol=1e-5)
        _, wanted, parts = model._by_group(np.arange(classes))
        tables = model._tables()
        _, steps = model._choices(np.ones((classes, 7), np.float32), wanted, parts, tables[-1])
        assert max(scores.shape[1] for scores, *_ in steps) == longest


def test_slopes_of_the_attention_model():
    rng = np.random.default_rng(4)
    model = AttentionModel.new(12, 5, width=3, hidden=6, context=2, step=3)
    inputs, targets = rng.integers(0, 12, (6, 5)), rng.integers(-1, 5, (6, 3))
    inputs[:, 2:] = np.maximum(inputs[:, 2:], 1)
    slopes = model._slopes(inputs, targets)
    for name, slope in zip(("asks", "keys", "values", "own", "distance", "out", "bias"), slopes):
        parameter = getattr(model, name)
        for at in [tuple(rng.integers(0, n) for n in parameter.shape) for _ in range(4)]:
            value, means = parameter[at], []
            for step in (0.01, -0.01):
                parameter[at] = value + np.float32(step)
                means.append(model.log_chances(inputs, targets).sum() / (targets >= 0).sum())
            parameter[at] = value
            assert slope[at] == pytest.approx((means[0] - means[1]) / 0.02, abs=2e-3)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert not audit_filters(none, labels).collect()
    assert not find_collocations(none).collect()
    assert not score_documents(none, F.lit(False)).collect()
    assert len(score_documents(docs, F.lit(True)).collect()) == docs.count()

"""Every corpus query and the pipeline over small tables made up here, with nulls, repeated rows
and a very long text."""

import hashlib
import random
import re
import zlib

import pytest

import corpus_pipeline
from basketlens.llm import queries

SYLLABLES = {"en": ["the", "ing", "tion", "wh", "ou"], "de": ["sch", "ung", "ein", "ich", "zu"]}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(12)
    folder = str(tmp_path_factory.mktemp("tables"))

    def text(lang, words):
        return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) + rng.choice(["", "", ".\n"]) for _ in range(words))

    rows = [(i, text(lang := ("en", "de")[i % 2], rng.randrange(5, 200)), lang, f"s{i % 3}") for i in range(120)]
    rows += [(200 + i, rows[i][1], rows[i][2], None) for i in range(12)]
    rows += [(300, None, "en", "s1"), (301, "", None, "s1"), (302, " \n ", "de", "s2"), (303, "12 34", None, "s2"), (304, text("en", 60_000), "en", "s0")]
    docs = [(*row, len(row[1] or "")) for row in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, int(i % 10 == 0)) for i in range(0, 120, 2)] + [(4, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    vectors = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(60)] + [(60, None), (61, [0.0] * 8), (62, [None] * 8)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return folder, {row[0]: row[1] for row in rows}


@pytest.mark.parametrize("query", [
    queries.documents_without_repeated_passages, queries.toxicity_grades, queries.document_shards, queries.source_mix,
    queries.document_languages, queries.exact_duplicate_documents, queries.documents_without_repeated_lines,
    queries.near_duplicate_documents, queries.language_model_scores,
])
def test_one_row_for_each_document(spark, tables, query):
    folder, texts = tables
    found = query(spark, folder).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    for row in map(lambda r: r.asDict(), found):
        text = texts[row["doc_id"]] or ""
        if "kept_sha256" in row and not row["n_removed"]:
            assert row["kept_sha256"] == hashlib.sha256(b" ".join(text.encode().split())).hexdigest()
        if "text_sha256" in row:
            assert row["text_sha256"] == hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text).encode()).hexdigest()
        if "held_out" in row:
            of, rest = (10, 0) if "base_score" in row else (4, 2)
            assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % of == rest)


def test_the_other_queries(spark, tables):
    folder, texts = tables
    nearest = queries.nearest_embeddings(spark, folder).collect()
    assert {r["query_id"] for r in nearest} == {0, 20, 40} and len(nearest) == 60
    assert {r["doc_id"] for r in queries.packed_documents(spark, folder).collect()} == set(texts)
    assert queries.filter_orders(spark, folder).count() == 600 * 3
    assert {r["lang"] for r in queries.collocations(spark, folder).collect()} <= {"en", "de", "und"}


def test_pipeline_stages_take_effect(spark, tables, tmp_path):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{tmp_path}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        left[name] = [r["doc_id"] for r in docs.collect()]
        assert name == "pack" or docs.columns == columns
    assert not {300, 301, 302, 303} & set(left["language"]) and len(left["language"]) > 110
    assert sorted(left["lines"]) == sorted(left["language"])
    # Copies have no line left that is their own, and one of these empty texts stays.
    assert sum(200 <= i < 212 for i in left["near_duplicates"]) <= 1 and len(left["near_duplicates"]) > 100
    assert set(left["mix"]) <= set(left["near_duplicates"]) and set(left["pack"]) == set(left["mix"])
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} == set(left["pack"])

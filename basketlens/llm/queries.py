"""The corpus operators applied to the tables of a folder, each with its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.collocations import find_collocations
from basketlens.llm.exact_duplicates import exact_duplicates
from basketlens.llm.filter_audit import audit_filters
from basketlens.llm.language import identify_languages
from basketlens.llm.language_model import score_documents
from basketlens.llm.line_duplicates import drop_repeated_lines
from basketlens.llm.mixing import mix_sources
from basketlens.llm.near_duplicates import near_duplicate_groups
from basketlens.llm.packing import pack_documents
from basketlens.llm.repeated_passages import remove_repeated_passages
from basketlens.llm.sharding import shard_documents
from basketlens.llm.toxicity import grade_toxicity
from basketlens.llm.vector_search import nearest_vectors

#: DuckDB statement that gives the rows of ``exact_duplicate_documents``.
EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated runs of 20 words leaves of each document, as a hash."""
    left = remove_repeated_passages(_read(spark, tables_dir, "documents"), window=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity and grade of every document, learned from the labelled ones."""
    return grade_toxicity(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one."""
    return nearest_vectors(_read(spark, tables_dir, "embeddings"), F.pmod("vec_id", F.lit(20)) == 0, k=20)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, equal texts together."""
    return shard_documents(_read(spark, tables_dir, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix takes that weighs the sources 5, 2 and 1 in turn."""
    mixed = mix_sources(_read(spark, tables_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def _turn(count: int) -> Column:
    """One of ``count`` numbers for each document, from a checksum of its doc_id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(count))


def _held_out() -> Column:
    return _turn(4) == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, tables_dir, "documents")
    found = identify_languages(docs, labelled=docs.where(~_held_out()))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "rejected")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal documents and the one of each that stays."""
    return exact_duplicates(_read(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that stand earlier in the corpus, or nearly so."""
    return drop_repeated_lines(_read(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(_read(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All tokenised documents in training sequences of up to 2048 tokens."""
    return pack_documents(_read(spark, tables_dir, "documents"), max_tokens=2048)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is, learned from nine tenths of them."""
    return score_documents(_read(spark, tables_dir, "documents"), held_out=_turn(10) == 0)


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in every order of the filters."""
    return audit_filters(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most."""
    return find_collocations(_read(spark, tables_dir, "documents"), most_words=5, least=100, top=2000)

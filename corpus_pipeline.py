"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a table that is written before the
next stage reads it. All but the last return documents with the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.language import keep_identified
from basketlens.llm.line_duplicates import documents_without_repeated_lines
from basketlens.llm.mixing import mixed_documents
from basketlens.llm.near_duplicates import drop_near_duplicates
from basketlens.llm.packing import pack_documents
from basketlens.session import new_output_dir


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is clear, learned from their ``lang`` column."""
    return keep_identified(docs, labelled=docs)


def dedupe_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that stand earlier in the corpus, or nearly so."""
    return documents_without_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document goes."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("lines", dedupe_lines),
    ("near_duplicates", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return what the last one gives."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus_{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

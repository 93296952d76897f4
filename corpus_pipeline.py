"""Prepare a corpus for training: from raw documents to a mixed, clean and encoded set.

Each stage takes the session, the documents that the stage before left, and the folder of
tables, and returns a table. ``run`` writes every stage's result and hands the written copy on,
so a stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm import jaccard, language, mixing, pieces, queries, secrets
from retentia.llm.staging import stage


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter; fill in missing languages and correct clearly wrong ones."""
    return language.keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return jaccard.keep_one_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret by a mark; the documents all stay."""
    clean = docs.withColumn("text", secrets.redact(F.col("text"), secrets.all_spans(F.col("text"))))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents of every source up to its target weight, some of them more than once."""
    return mixing.mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn texts into SentencePiece ids, each with its place in the text."""
    return pieces.encode_documents(docs, queries.tokenizer_file())


STAGES = [
    ("identify languages", keep_identified),
    ("drop near copies", drop_near_copies),
    ("redact secrets", redact_secrets),
    ("mix sources", mix_sources),
    ("encode pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, on the folder's documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

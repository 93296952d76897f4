"""The operators on whole tables: each function takes (spark, tables_dir) and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm import (
    alignment,
    dialogue,
    fingerprints,
    infill,
    jaccard,
    katz,
    language,
    mixing,
    neighbours,
    pieces,
    secrets,
    sharding,
    toxicity,
)


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def _fold(folds: int) -> F.Column:
    """Fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_file(name: str = "piece_bpe_32k.model") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of eight, its slot there, and its shard if a ninth is added."""
    placed = sharding.shard_records(_read(spark, tables_dir, "documents"), "doc_id", "text")
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        F.col("shard").cast("int"),
        "slot",
        F.col("grown_shard").cast("int"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mixing.mix_sizes(_read(spark, tables_dir, "documents"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every text's pieces, their places and the decoded text."""
    digests = pieces.round_trip(spark, F.col("text"), tokenizer_file())
    return _read(spark, tables_dir, "documents").select("doc_id", digests.alias("_d")).select("doc_id", "_d.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, tables_dir, "documents")
    held_out = _fold(4) == 2
    model = language.train(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language.identify(spark, model, F.col("text")).alias("_p")
    ).select("doc_id", "held_out", F.col("_p.lang").alias("lang_pred"), "_p.score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secrets.scan(_read(spark, tables_dir, "documents"))
    count = lambda rank: F.size(F.filter("known", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secrets.written(F.col("known")), 256).alias("base_sha256"),
        secrets.written(F.concat("known", "random")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of near copies that every document belongs to."""
    return jaccard.near_duplicates(_read(spark, tables_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id", "class"
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, among all others."""
    return neighbours.search(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def dialogue_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from each speaker's point of view."""
    return dialogue.rotate_perspectives(_read(spark, tables_dir, "conversations"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited version, with their likeness."""
    return fingerprints.fingerprint_edits(_read(spark, tables_dir, "documents"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    held_out = _fold(10) == 0
    scores = katz.score_texts(_read(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), *scores.columns[2:])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labelled ones."""
    docs, held_out = _read(spark, tables_dir, "documents"), _fold(5) == 0
    model = toxicity.train(docs, _read(spark, tables_dir, "labels").where(~held_out))
    scores = toxicity.score(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document."""
    docs = _read(spark, tables_dir, "documents")
    return alignment.align_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file())


def infill_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document rearranged for fill-in-the-middle training, and of the text restored from it."""
    docs = _read(spark, tables_dir, "documents")
    made = docs.select("doc_id", infill.rearrange(F.col("text"), F.col("doc_id")).alias("_made")).select("doc_id", "_made.*")
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )

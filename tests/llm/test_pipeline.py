"""The whole corpus pipeline, and what its queries return, on the smallest tables."""

from __future__ import annotations

import hashlib
import zlib

import pytest
import sentencepiece

import corpus_pipeline
from retentia.llm import queries


@pytest.fixture(scope="module")
def docs(spark, tables):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{tables['sf0.001']}/documents.parquet").collect()}


def test_pipeline_keeps_known_documents_and_encodes_them(spark, tables, docs):
    plain = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file())
    rows = corpus_pipeline.run(spark, tables["sf0.001"]).collect()
    assert rows and {r["doc_id"] for r in rows} <= set(docs)
    untouched = [r for r in rows if plain.decode(list(r["ids"])) == docs[r["doc_id"]]["text"]]
    assert len(untouched) > len(rows) / 2
    assert all(r["ids"][-1] == plain.eos_id() for r in rows)


def test_round_trip_digests_equal_the_library(spark, tables, docs):
    plain = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file())
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in queries.piece_round_trip(spark, tables["sf0.001"]).collect():
        ids = plain.encode(docs[r["doc_id"]]["text"] or "", add_eos=True)
        want = len(ids), sha(" ".join(map(str, ids))), sha(plain.decode(ids))
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == want


def test_shards_name_size_and_checksum_of_every_text(spark, tables, docs):
    rows = queries.document_shards(spark, tables["sf0.001"]).collect()
    assert {r["doc_id"] for r in rows} == set(docs) and len(rows) == len(docs)
    for r in rows:
        data = (docs[r["doc_id"]]["text"] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))


def test_folds_follow_the_checksum_of_the_id(spark, tables, docs):
    for query, folds, held in ((queries.document_languages, 4, 2), (queries.document_toxicity, 5, 0)):
        rows = query(spark, tables["sf0.001"]).collect()
        assert {r["doc_id"]: r["held_out"] for r in rows} == {i: zlib.crc32(str(i).encode()) % folds == held for i in docs}

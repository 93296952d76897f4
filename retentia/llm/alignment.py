"""Align the tokens of two tokenizers, and find each token's usual partner in the whole corpus.

Both tokenizers cut the same bytes. Places where tokens of both end at once, found by looking up
both lists' ends in one table of byte offsets, divide the text into groups; within a group every token is linked to
those that it overlaps. How many documents hold a linked pair is counted over the corpus.

Texts are worked off in slices of bounded size. A slice names each of its pairs once, so pairs
are counted and returned by slice, and tokens never travel with their counts.
"""

from __future__ import annotations

import base64
import hashlib
import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from retentia.llm.pieces import MARK, read_model
from retentia.llm.staging import stage
from retentia.llm.words import slices

#: How byte-level vocabularies split a text before they join bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text in a slice.
SLICE_BYTES = 4 << 20

LONG, TEXT = T.LongType(), T.StringType()
NUMBERS = T.ArrayType(LONG)


def _fields(**types: T.DataType) -> list[T.StructField]:
    return [T.StructField(name, kind) for name, kind in types.items()]


RESULTS = _fields(n_a=LONG, n_b=LONG, n_groups=LONG, n_links=LONG, groups_sha256=TEXT)
#: Where a document's links are in its slice's list of pairs, which the slice's first row holds.
PLACES = _fields(slice=LONG, links=T.ArrayType(T.IntegerType()), pairs=NUMBERS, held=NUMBERS)


class ByteTokens:
    """A byte-level vocabulary file. Strings of special tokens are ordinary text."""

    def __init__(self, content: bytes):
        file = json.loads(content)
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        # Bytes without a printable character are written as the characters from 256 on.
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {token["content"] for token in file["added_tokens"]}
        # Ids rise in the order in which tokens are joined, so they serve as ranks.
        ranks = {bytes(byte[c] for c in t): i for t, i in file["model"]["vocab"].items() if t not in special}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self.encode = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy


class PieceTokens:
    """A SentencePiece model, without its special tokens."""

    def __init__(self, content: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        names = [model.id_to_piece(i) for i in range(len(model))]
        self.bytes = [
            bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace(MARK, " ").encode() for i, n in enumerate(names)
        ]
        self.encode = model.encode


class Aligner:
    """Tokens of both kinds, their groups and their links."""

    def __init__(self, byte_file: bytes, piece_file: bytes):
        self.kinds = ByteTokens(byte_file), PieceTokens(piece_file)
        self.sizes = [np.array([len(b) for b in kind.bytes]) for kind in self.kinds]
        width = len(str(max(map(len, self.sizes)))) + 1
        # Every id as text, with what follows it: another token of its kind, or the end of its side of a group.
        self.names = [
            np.array([[f"{i}{mark}" for i in range(len(kind.bytes))] for mark in f",{end}"], f"S{width}")
            for kind, end in zip(self.kinds, "|;")
        ]

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both kinds; none if the text is null or empty, or if the pieces don't keep its bytes."""
        if text:
            # A byte-level vocabulary keeps all bytes by its nature.
            pieces = self.kinds[1].encode(text)
            if b"".join(map(self.kinds[1].bytes.__getitem__, pieces)) == f" {text}".encode():
                return self.kinds[0].encode(f" {text}").astype(np.int64), np.array(pieces)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def align(self, *ids: np.ndarray) -> tuple[int, bytes, np.ndarray]:
        """Number of groups, the groups as text, and all links: the first token's id times 2**32 plus the other's."""
        if not len(ids[0]):
            return 0, b"", ids[0]
        ends = [np.cumsum(sizes[tokens]) for sizes, tokens in zip(self.sizes, ids)]
        is_end = np.zeros((2, ends[0][-1] + 1), bool)
        for marks, e in zip(is_end, ends):
            marks[e] = True
        # Between two ends of either kind lie the bytes that one token of each kind shares.
        is_end = is_end[:, np.flatnonzero(is_end[0] | is_end[1])]
        ended = np.cumsum(is_end, axis=1)
        first, second = ended - is_end
        cuts = np.pad(ended[:, is_end[0] & is_end[1]], ((0, 0), (1, 0)))
        # A group's tokens of the first kind are written before those of the second.
        written = np.empty(len(ids[0]) + len(ids[1]), self.names[0].dtype)
        for kind, before in ((0, cuts[1, :-1]), (1, cuts[0, 1:])):
            last = np.zeros(len(ids[kind]), np.int8)
            last[cuts[kind, 1:] - 1] = 1
            place = np.arange(len(last)) + np.repeat(before, np.diff(cuts[kind]))
            written[place] = self.names[kind][last, ids[kind]]
        # Names shorter than the longest are filled up with zero bytes.
        letters = written.view(np.uint8)
        return cuts.shape[1] - 1, letters[letters != 0].tobytes()[:-1], ids[0][first] << 32 | ids[1][second]


@cache
def _aligner(byte_file: bytes, piece_file: bytes) -> Aligner:
    return Aligner(byte_file, piece_file)


def _aligned(docs: DataFrame, doc_id: str, text: str, byte_path: str, piece_path: str) -> DataFrame:
    """Every document's counts and links. The first row of each slice also lists the slice's distinct pairs."""
    spark = docs.sparkSession
    models = spark.sparkContext.broadcast([read_model(spark, path) for path in (byte_path, piece_path)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*models.value)
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, 1, SLICE_BYTES)):
            counts, digests, links = [], [], [np.zeros(0, np.int64)]
            for text in batch.column(1).to_pylist():
                a, b = aligner.tokens(text)
                n_groups, groups, found = aligner.align(a, b)
                counts.append((len(a), len(b), n_groups, len(found)))
                digests.append(hashlib.sha256(groups).hexdigest() if groups else "")
                links.append(found)
            at, pairs = pd.factorize(np.concatenate(links))
            # Each document counts once for a pair, however often it holds it.
            row = np.repeat(np.arange(len(links)), [len(found) for found in links])
            held = np.bincount(pd.unique(row * len(pairs) + at) % max(len(pairs), 1), minlength=len(pairs))
            once = np.minimum(np.arange(batch.num_rows + 1), 1) * len(pairs)
            lists = (np.cumsum([0, *(n for *_, n in counts)]), at), (once, pairs), (once, held)
            columns = [*map(list, zip(*counts)), digests, np.full(batch.num_rows, part << 32 | number)]
            columns += [pa.ListArray.from_arrays(pa.array(o, pa.int32()), pa.array(v)) for o, v in lists]
            kinds = pa.schema([batch.schema.field(0), *to_arrow_schema(T.StructType([*RESULTS, *PLACES]))])
            arrays = [batch.column(0), *(c if isinstance(c, pa.Array) else pa.array(c) for c in columns)]
            yield pa.RecordBatch.from_arrays([a.cast(k.type) for a, k in zip(arrays, kinds)], schema=kinds)

    schema = T.StructType([docs.schema[doc_id], *RESULTS, *PLACES])
    return docs.select(doc_id, text).mapInArrow(run, schema)


def align_documents(
    docs: DataFrame, byte_path: str, piece_path: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Align the tokens of every text under two vocabularies, and rate its links by the whole corpus.

    ``byte_path`` names a byte-level vocabulary (A), which gets each text with a blank before it, and
    ``piece_path`` a SentencePiece model (B), which adds that blank itself. Returns the id and:

    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens of both kinds, groups, and overlapping pairs;
    - ``groups_sha256``: digest of the groups, written ``a1,a2|b1;a3|b2,b3``;
    - ``n_best``: links that no other partner of their A token beats in the number of documents;
    - ``count_sum``: those numbers of documents, added over all links.

    A null or empty text, and one whose bytes a vocabulary doesn't keep, has no tokens: zeros and an
    empty digest. Repeated rows count as often as they occur. An empty table gives an empty
    result. Columns other than the two are left out.
    """
    aligned = stage(_aligned(docs, doc_id, text, byte_path, piece_path), "aligned")
    held = aligned.where(F.size("pairs") > 0).select(
        F.col("slice").alias("of"), F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "_pair")
    )
    held = held.select("of", "place", F.col("_pair.pairs").alias("pair"), F.col("_pair.held").alias("held"))
    # A token has at most as many partners as the other vocabulary has tokens.
    partners = Window.partitionBy(F.shiftright("pair", 32))
    total = held.groupBy("pair").agg(F.sum("held").alias("count"))
    total = total.withColumn("best", F.col("count") == F.max("count").over(partners))
    rated = held.join(total, "pair").select("of", "place", "count", "best")
    names = [docs.schema[doc_id].name, *(f.name for f in RESULTS)]

    def rate(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        place = pairs.column("place").to_numpy()
        amounts = np.zeros((2, len(place)), np.int64)
        amounts[:, place] = pairs.column("best").to_numpy(), pairs.column("count").to_numpy()
        links = documents.column("links").combine_chunks()
        ends = np.concatenate([[0], np.cumsum(documents.column("n_links").to_numpy())])
        sums = np.pad(np.cumsum(amounts[:, links.flatten().to_numpy()], axis=1), ((0, 0), (1, 0)))
        found = documents.select(names)
        for name, values in zip(("n_best", "count_sum"), np.diff(sums[:, ends], axis=1)):
            found = found.append_column(name, pa.array(values))
        return found

    rows = aligned.select(*names, "slice", "links")
    result = T.StructType([*(aligned.schema[n] for n in names), *_fields(n_best=LONG, count_sum=LONG)])
    return rows.groupBy("slice").cogroup(rated.groupBy("of")).applyInArrow(rate, result)

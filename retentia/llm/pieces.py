"""SentencePiece encoding that keeps the place of every piece in the original text.

Text is normalised here, by the character map compiled into the model: at each position the
longest prefix in the map is replaced, and every byte of the result remembers the source bytes
it came from. The library then segments the normalised text, and the length of each piece
projects it back to a span of original UTF-8 bytes.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as schema

MARK = "▁"  # stands for a blank in normalised text
#: Pieces of distinct words that a worker remembers before it starts again.
REMEMBERED = 1 << 19
#: Characters of text that are segmented together; a longer text is segmented alone.
TOGETHER = 1 << 18
#: Documents whose pieces are held at once.
ROWS = 256


class CharacterMap:
    """The compiled map: a double-array trie of UTF-8 prefixes, and their replacements."""

    def __init__(self, compiled: bytes):
        self.units, self.blob = np.zeros(0, np.uint32), b""
        if compiled:
            (size,) = struct.unpack_from("<I", compiled)
            self.units, self.blob = np.frombuffer(compiled, "<u4", size // 4, 4), compiled[4 + size :]

    def __bool__(self) -> bool:
        return len(self.units) > 0

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest_prefix(self, data: bytes, at: int) -> tuple[int, bytes | None]:
        """Length and replacement of the longest entry that begins at a position; 0 if none does."""
        length, value, node = 0, None, self._offset(int(self.units[0]))
        for i in range(at, len(data)):
            node ^= data[i]
            unit = int(self.units[node])
            if unit & 0x800000FF != data[i]:
                break
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                length, value = i + 1 - at, int(self.units[node]) & 0x7FFFFFFF
        return length, None if value is None else self.blob[value : self.blob.index(b"\0", value)]


@dataclass
class Codec:
    """Encoder and decoder for one model file, given as bytes."""

    model: bytes

    def __post_init__(self) -> None:
        proto = schema.ModelProto.FromString(self.model)
        self.rules = schema.NormalizerSpec.FromString(proto.normalizer_spec.SerializeToString())
        self.suffix = proto.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        # The encoder gets text that is normalised already.
        plain = proto.normalizer_spec
        plain.name, plain.precompiled_charsmap = "identity", b""
        plain.add_dummy_prefix = plain.remove_extra_whitespaces = False
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        names = [p.piece for p in proto.pieces]
        self.end = self.decoder.eos_id()
        byte = schema.ModelProto.SentencePiece.BYTE
        self.lengths = np.array([1 if p.type == byte else len(p.piece.encode()) for p in proto.pieces], np.int64)
        self.unknown = self.decoder.unk_id()
        # If no piece has a blank after another character, none reaches over the start of a word.
        self.by_word = proto.trainer_spec.byte_fallback and not any(re.search(f"[^{MARK}]{MARK}", n) for n in names)
        self.words = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
        self.decimals = np.array([f"{i} " for i in range(len(names))], "S")
        self.forget()

    def forget(self) -> None:
        """Start again with no words: their numbers, the pieces of all in a row, and where each word's begin."""
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.pieces, self.begins = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """Normalised text, and for each of its UTF-8 bytes the offset of its source byte, with the end."""
        data = text.encode("utf-8", "replace")
        source = np.arange(len(data) + 1)
        if self.map:
            parts, places, at, size = [], [], 0, len(data)
            while at < size:
                length, new = self.map.longest_prefix(data, at)
                if new is None:
                    first = data[at]
                    length = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
                    new = data[at : at + length]
                parts.append(new)
                places.append(np.full(len(new), at))
                at += length
            data = b"".join(parts)
            source = np.concatenate([*places, [size]]).astype(np.int64)
        if self.rules.remove_extra_whitespaces:
            codes = np.frombuffer(data, np.uint8)
            keep = codes != 0x20
            if keep.any():
                last = len(keep) - int(keep[::-1].argmax())
                keep[1:last] |= keep[: last - 1]
            kept = codes[keep]
            data, source = kept.tobytes(), np.concatenate([source[:-1][keep], source[-1:]])
        if not data:
            return "", source[-1:]
        blank = np.frombuffer(data, np.uint8) == 0x20
        source = np.concatenate([np.repeat(source[:-1], np.where(blank, 3, 1)), source[-1:]])
        out = data.decode().replace(" ", MARK)
        if self.rules.add_dummy_prefix:
            if self.suffix:
                return out + MARK, np.concatenate([source, source[-1:].repeat(3)])
            return MARK + out, np.concatenate([source[:1].repeat(3), source])
        return out, source

    def segment(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of normalised texts. Words recur, so each is segmented once and remembered.

        A call of the library takes as long as many words do, so the new words of all texts share one.
        """
        if not self.by_word:
            return [np.array(self.encoder.encode(t), np.int32) for t in texts]
        if len(self.pieces) > REMEMBERED:
            self.forget()
        words, known = [self.words.findall(t) for t in texts], len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64)
        if len(self.numbers) > known:
            new = self.encoder.encode(list(islice(self.numbers, known, None)), num_threads=1)
            self.pieces = np.concatenate([self.pieces, np.fromiter(chain.from_iterable(new), np.int32)])
            self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum([len(ids) for ids in new])])
        begins = self.begins[numbers]
        sizes = self.begins[numbers + 1] - begins
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.pieces[np.repeat(begins - upto[:-1], sizes) + np.arange(upto[-1])]
        return np.split(ids, upto[np.cumsum([len(w) for w in words])[:-1]])

    def encode(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text its ids with the end id last, and the first and last (exclusive) source byte of every piece.

        A null text counts as empty: it gives the end id alone.
        """
        for group in _together(text or "" for text in texts):
            normalised = [self.normalise(text) for text in group]
            for (text, source), ids in zip(normalised, self.segment([text for text, _ in normalised])):
                lengths = self.lengths[ids]
                if not self.by_word and self.unknown in ids:
                    # An unknown piece stands for as much text as the others leave.
                    surfaces = self.encoder.encode(text, out_type=str)
                    lengths = [self.lengths[i] if i != self.unknown else len(s.encode()) for i, s in zip(ids, surfaces)]
                places = source[np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])]
                size = source[-1:]
                yield (
                    np.append(ids, np.int32(self.end)),
                    np.concatenate([places[:-1], size]),
                    np.concatenate([places[1:], size]),
                )

    def written(self, ids: np.ndarray) -> bytes:
        """Decimal ids joined by a blank."""
        return self.decimals[ids].tobytes().replace(b"\0", b"")[:-1]

    def decode(self, ids: list[int] | np.ndarray) -> str:
        return self.decoder.decode(ids)


def _together(texts: Iterable[str]) -> Iterator[list[str]]:
    """Texts in their order, in lists of up to ``TOGETHER`` characters."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > TOGETHER:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


@cache
def _codec(model: bytes) -> Codec:
    return Codec(model)


def read_model(spark: SparkSession, path: str) -> bytes:
    """A model file's bytes, read by Spark from any store, or from the driver's disk."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            return file.read()
    return spark.read.format("binaryFile").load(path).first()["content"]


def encode_documents(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Documents with ``ids``, ``starts`` and ``ends`` in place of their text.

    The three lists have one entry a piece, the end id last; starts and ends are offsets into the
    UTF-8 bytes of the text. A null or empty text has the end id alone. Other columns stay, but
    those named like the new ones are replaced. Repeated rows stay. An empty table gives an
    empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(docs.sparkSession, model_path))
    new = {"ids": pa.int32(), "starts": pa.int64(), "ends": pa.int64()}
    kept = [f for f in docs.schema.fields if f.name != text and f.name not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                encoded = list(codec.encode(rows.column(text).to_pylist()))
                offsets = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in encoded)]).astype(np.int32))
                columns = [rows.column(f.name) for f in kept]
                for i, kind in enumerate(new.values()):
                    values = np.concatenate([e[i] for e in encoded])
                    columns.append(pa.ListArray.from_arrays(offsets, pa.array(values, kind)))
                yield pa.RecordBatch.from_arrays(columns, names=[*(f.name for f in kept), *new])

    lists = [T.StructField(n, T.ArrayType(T.IntegerType() if n == "ids" else T.LongType())) for n in new]
    chosen = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(text))
    return chosen.mapInArrow(run, T.StructType([*kept, *lists]))


def decode(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """The text that piece ids stand for; null for null."""
    model = spark.sparkContext.broadcast(read_model(spark, model_path))

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(model.value)
        for rows in batches:
            yield pd.Series([None if r is None else codec.decode(list(map(int, r))) for r in rows], dtype=object)

    return run.asNondeterministic()(ids)


def round_trip(spark: SparkSession, text: Column, model_path: str) -> Column:
    """Digests of each text's encoding, of its pieces' places and of what it decodes to.

    The struct has ``n_tokens``, ``ids_sha256`` (decimal ids joined by a blank), ``decoded_sha256``
    and ``spans_sha256`` (first and last source bytes, as 64-bit little-endian integers). Ids
    stay with the task that made them, so only digests travel.
    """
    model = spark.sparkContext.broadcast(read_model(spark, model_path))
    sha = lambda data: hashlib.sha256(data).hexdigest()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, spans_sha256 string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(model.value)
        for texts in batches:
            rows = []
            for ids, starts, ends in codec.encode(texts):
                spans = np.stack([starts, ends]).astype("<i8").tobytes()
                rows.append((len(ids), sha(codec.written(ids)), sha(codec.decode(ids).encode()), sha(spans)))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "spans_sha256"])

    return run.asNondeterministic()(text)  # so that the optimizer keeps one call

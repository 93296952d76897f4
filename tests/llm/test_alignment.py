"""Token alignment against a plain version with both libraries, on made-up texts."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import time

import pytest
import sentencepiece
from tokenizers import Tokenizer

from retentia.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    parts = ["ing", "Über", " ", "  ", "\n", "\t", "'s", "don't", "x1y2", "<|endoftext|>", "<s>", "<0x41>", "日本", "😀", "é", "é", "…", "\0", "\r\n", "　"]
    odd = ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(300)]
    return [None, "", " ", "   ", "a ", " a", "a▁b", "the same", "the same", "a longer text " * 9000, *odd]


def plain(texts):
    bytewise = Tokenizer.from_file(FILES[0])
    bytewise.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def spans(tokens):
        at, out = 0, []
        for i, data in tokens:
            out.append((i, at, at + len(data)))
            at += len(data)
        return out

    found, counts = [], collections.Counter()
    for text in texts:
        a = b = []
        if text:
            encoded = bytewise.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(byte[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
            names = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text)]
            b = [(i, bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode()) for i, n in names]
            if not all(b"".join(d for _, d in side) == f" {text}".encode() for side in (a, b)):
                a = b = []
        a, b = spans(a), spans(b)
        links, start = [], 0
        for i, low, high in a:
            while start < len(b) and b[start][2] <= low:
                start += 1
            k = start
            while k < len(b) and b[k][1] < high:
                links.append((i, b[k][0]))
                k += 1
        ends = sorted({x[2] for x in a} & {x[2] for x in b})
        side = lambda tokens, low, high: ",".join(str(i) for i, _, end in tokens if low < end <= high)
        groups = [f"{side(a, low, high)}|{side(b, low, high)}" for low, high in zip([0, *ends], ends)] if len(ends) < 999 else None
        found.append((a, b, links, groups, len(ends)))
        counts.update(set(links))
    best = collections.Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [
        (
            *(len(a), len(b), n, len(links)),
            None if groups is None else hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
            *(sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links)),
        )
        for a, b, links, groups, n in found
    ]


@pytest.mark.parametrize("slice_bytes", [200, alignment.SLICE_BYTES])
def test_alignment_equals_the_plain_version(spark, texts, monkeypatch, slice_bytes):
    monkeypatch.setattr(alignment, "SLICE_BYTES", slice_bytes)
    rows = spark.createDataFrame([(i, t, 1, "clash") for i, t in enumerate(texts)], "doc_id long, text string, slice int, pairs string")
    got = {r[0]: tuple(r[1:]) for r in alignment.align_documents(rows, *FILES).collect()}
    assert len(got) == len(texts)
    for i, want in enumerate(plain(texts)):
        assert got[i] == (want if want[4] is not None else (*want[:4], got[i][4], *want[5:])), repr(texts[i])


def test_empty_tables_and_texts_without_tokens(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(none, *FILES).collect() == []
    bare = spark.createDataFrame([(None, None), (None, ""), (3, "a▁b")], "doc_id long, text string")
    assert sorted(map(tuple, alignment.align_documents(bare, *FILES).collect()), key=str) == [
        (3, 0, 0, 0, 0, "", 0, 0),
        (None, 0, 0, 0, 0, "", 0, 0),
        (None, 0, 0, 0, 0, "", 0, 0),
    ]


def test_aligning_costs_much_less_than_encoding():
    aligner = alignment.Aligner(*(open(path, "rb").read() for path in FILES))
    rng = random.Random(7)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(5000)]
    texts = [" ".join(rng.choices(words, k=600)) for _ in range(200)]

    def seconds(work):
        began = time.process_time()
        found = [work(x) for x in texts]
        return time.process_time() - began, found

    encoding, texts = min((seconds(aligner.tokens) for _ in range(3)), key=lambda x: x[0])
    aligning = min(seconds(lambda ids: aligner.align(*ids))[0] for _ in range(3))
    assert aligning < encoding / 2

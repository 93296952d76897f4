"""Fill-in-the-middle texts against plain cuts, and toxicity scores of held-out texts. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentia.llm import infill, toxicity

UNITS = {"word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", "line": r"[^\n]*\n|[^\n]+"}


def test_matrix_counts_like_a_list():
    symbols = np.random.default_rng(1).integers(0, 8, 3000).astype(np.uint8)
    matrix = infill.WaveletMatrix(symbols)
    for upto in (0, 1, 511, 512, 513, 1024, 2999, 3000):
        assert [matrix.rank(s, upto) for s in range(8)] == np.bincount(symbols[:upto], minlength=8).tolist()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    parts = ["word", "é", "😀", " ", "  ", "\n", "\t", "\x0b", " ", "<", "P>", "a.b", "\0"]
    odd = ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(400)]
    return [None, "", " ", "\n", "has <S> inside", "a long text\n" * 20_000, "<<", *odd]


@pytest.mark.parametrize("unit", ["word", "line"])
def test_infill_equals_plain_cuts(spark, texts, unit):
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    made = rows.select("doc_id", infill.rearrange(rows.text, rows.doc_id, unit=unit).alias("m")).select("doc_id", "m.*")
    forms = set()
    for r in made.withColumn("back", infill.restore(F.col("output"), F.col("form"))).collect():
        text = texts[r["doc_id"]] or ""
        ends = [0, *(m.end() for m in re.finditer(UNITS[unit], text))]
        digest = hashlib.sha256(f"42:{r['doc_id']}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        assert r["n"] == len(ends) - 1 and r["back"] == text
        forms.add(r["form"])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
            assert (r["form"], r["output"], r["prefix_chars"], r["middle_chars"]) == ("plain", text, None, None)
            continue
        low, high = (ends[k] for k in sorted((h[0] % len(ends), h[1] % len(ends))))
        p, m, s = text[:low], text[low:high], text[high:]
        want = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 80 else ("psm", f"<P>{p}<S>{s}<M>{m}")
        assert (r["form"], r["output"], r["prefix_chars"], r["middle_chars"]) == (*want, len(p), len(m))
    assert forms == {"plain", "spm", "psm"}


def test_infill_without_a_key_is_plain_or_cut_alike(spark):
    rows = spark.createDataFrame([(None, "a b c"), (None, "a b c")], "doc_id long, text string")
    one, two = rows.select(infill.rearrange(rows.text, rows.doc_id)).collect()
    assert one == two
    assert spark.createDataFrame([], rows.schema).select(infill.rearrange(F.col("text"), F.col("doc_id"))).collect() == []


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts; toxic ones hold a listed insult, or a made-up word that only labels give away."""
    rng = random.Random(5)
    clean = lambda: " ".join(rng.choices(["river", "stone", "cloud", "walks", "under", "green", "you", "table"], k=40))
    rows = []
    for i in range(600):
        text = clean()
        if i % 5 == 0:
            bad = "you " + (rng.choice(["idiot", "1diot!!", "pathetic"]) if i % 2 else "grumblewort" + rng.choice(["s", "y", "ish"]))
            text = f"{text} {bad} {clean()} {bad}"
        rows.append((i, text, int(i % 5 == 0)))
    return rows


def test_toxic_texts_are_told_from_others(spark, labelled):
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in labelled], "doc_id long, text string, score string")
    learned = spark.createDataFrame([(i, y) for i, _, y in labelled if i % 3] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, learned)
    odd = spark.createDataFrame([(None, None), (-1, ""), (-2, "table " * 50_000), (-2, "table " * 50_000)], "doc_id long, text string")
    got = toxicity.score(docs.select("doc_id", "text").union(odd), model).collect()
    assert len(got) == len(labelled) + 4 and all(0 <= r["score"] <= 1 for r in got)
    scores = {r["doc_id"]: r["score"] for r in got}
    wrong = [i for i, _, y in labelled if i % 3 == 0 and (scores[i] >= 0.5) != bool(y)]
    assert len(wrong) <= 4
    assert scores[-1] == scores[None] and scores[-1] < 0.5 and scores[-2] < 0.5


def test_one_label_or_none_gives_a_constant(spark, labelled):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    for labels, want in (([], 0.0), ([(1, 1)], 1.0), ([(1, 0), (2, 1)], 0.0)):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r["score"] for r in toxicity.score(docs, model).collect()] == [want, want]
    assert toxicity.score(docs.limit(0), model).collect() == []


def test_disguised_words_and_address_are_seen():
    lexicon = toxicity.Lexicon({}, np.zeros((0, toxicity.FOLDS + 1)))
    plain, odd = lexicon.describe(["you 1d10t", "a table"], [0, 0])
    named = dict(zip(toxicity.FEATURES, plain))
    assert named["abusive"] == named["disguised"] == named["aimed"] == 0.5 and not odd[:7].any()

"""The language model against plain Python on small made-up texts."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retentia.llm import katz

SCHEMA = "doc_id long, text string, learned boolean, score string"


def split(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def keeps(counts):
    """Share that each count keeps by Good and Turing, or half a count less where they don't apply."""
    times, k = Counter(counts.values()), katz.LOW
    half = {r: (r - 0.5) / r for r in range(1, k + 1)}
    if any(not times[r] for r in range(1, k + 2)):
        return half
    tail = (k + 1) * times[k + 1] / times[1]
    if tail >= 1:
        return half
    kept = {r: ((r + 1) * times[r + 1] / (r * times[r]) - tail) / (1 - tail) for r in half}
    return kept if all(0 < x < 1 for x in kept.values()) else half


def plain_model(texts):
    """Probability of a word after a context, and all known words."""
    words, pairs = Counter(), Counter()
    for tokens in map(split, texts):
        words.update(tokens)
        pairs.update(zip(["<start>", *tokens], tokens))
    of_word, of_pair = keeps(words), keeps(pairs)
    held = sum(n * of_word.get(n, 1) for n in words.values())
    total = sum(words.values()) + (held == sum(words.values()))
    lower = {w: n * of_word.get(n, 1) / total for w, n in words.items()}
    unknown = 1 - sum(lower.values())

    def p(context, word):
        after = {w: n for (c, w), n in pairs.items() if c == context}
        if not after:
            return lower.get(word, unknown)
        kept = sum(n * of_pair.get(n, 1) for n in after.values())
        n_context = sum(after.values()) + (kept == sum(after.values()))
        if word in after:
            return after[word] * of_pair.get(after[word], 1) / n_context
        return (1 - kept / n_context) / (1 - sum(lower[w] for w in after)) * lower.get(word, unknown)

    return p, words


def texts(seed, n, vocabulary):
    chance = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary)]
    weights = [1 / (i + 1) for i in range(vocabulary)]
    return [" ".join(chance.choices(words, weights, k=chance.randrange(30))) for _ in range(n)]


@pytest.mark.parametrize("frequent", [katz.FREQUENT, 20])
@pytest.mark.parametrize("corpus", [["a b a c", "a b b", None, "C a b a d", "", "d d a zz", "zz  a"], texts(1, 150, 80)])
def test_scores_match_plain_python(spark, monkeypatch, corpus, frequent):
    monkeypatch.setattr(katz, "FREQUENT", frequent)
    rows = [(i, text, i % 5 != 0, "x") for i, text in enumerate(corpus)] + [(1, corpus[1], True, "x")]
    p, words = plain_model([text for _, text, learned, _ in rows if learned])
    known = [*words, "never seen"]
    for context in ["<start>", *(w for w in words if w), "never seen"]:
        assert sum(p(context, word) for word in known) == pytest.approx(1)
    got = {r["doc_id"]: r for r in katz.score_texts(spark.createDataFrame(rows, SCHEMA), F.col("learned")).collect()}
    assert len(got) == len(corpus)
    total, distinct = sum(words.values()), len(words)
    for i, text, learned, _ in rows:
        tokens = split(text)
        assert (got[i]["learned"], got[i]["n_tokens"], got[i]["train_tokens"]) == (learned, len(tokens), total)
        assert got[i]["n_known"] == sum(t in words for t in tokens)
        base = sum(math.log10((words[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert got[i]["base_score"] == pytest.approx(base)
        score = sum(math.log10(p(c, t)) for c, t in zip(["<start>", *tokens], tokens))
        assert got[i]["score"] == pytest.approx(score)


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "a b", None, "x"), (1, None, False, "x")], SCHEMA)
    got = katz.score_texts(docs, F.col("learned")).collect()
    assert sorted((r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"], r["score"]) for r in got) == [
        (1, 0, 0, 0.0, 0.0),
        (3, 0, 0, 0.0, 0.0),
    ]

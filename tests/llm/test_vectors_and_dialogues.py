"""Neighbour search against brute force, and dialogues worked out by hand."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from retentia.llm import dialogue, neighbours


def test_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1500, 8)) * rng.uniform(0.5, 2, size=(1500, 1))
    x[700:720] = x[0]  # equal vectors
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0]]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)] + [(2000 + i * 20, v, "") for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, list string")
    got: dict[int, list] = {}
    for r in neighbours.search(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(got) == set(range(0, 1500, 20)) and all(len(g) == 20 for g in got.values())
    hits = 0
    for q, found in got.items():
        scores = (x * x[q]).sum(axis=1)
        scores[q] = -np.inf
        hits += len(set(found) & set(np.lexsort((np.arange(1500), -scores))[:20].tolist()))
    assert hits >= 0.9 * 20 * len(got)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert neighbours.search(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    assert neighbours.search(spark.createDataFrame([(1, [1.0])], schema), F.lit(True)).collect() == []
    two = neighbours.search(spark.createDataFrame([(1, [1.0]), (2, [2.0])], schema), F.lit(True)).collect()
    assert sorted(tuple(r) for r in two) == [(1, 1, 2, 2.0), (2, 1, 1, 2.0)]


def test_each_speaker_is_the_assistant_once(spark):
    # A made-up dialogue.
    turns = [(1, 0, "system", "Be kind"), (1, 2, "ann", "Hi"), (1, 1, "bob", None), (1, 3, None, "?"), (2, 0, "system", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r["speaker"]: r for r in dialogue.rotate_perspectives(df).collect()}
    assert set(got) == {"ann", "bob", "unknown"}
    ann = got["ann"]
    assert "user name=bob\n" in ann["text"] and ann["text"].startswith("<|im_start|>system\nBe kind<|im_end|>")
    assert [ann["text"][m["start"] : m["end"]] for m in ann["mask"]] == ["Hi<|im_end|>\n"]
    assert dialogue.rotate_perspectives(df.limit(0)).collect() == []


def test_every_speaker_gets_the_whole_of_a_long_dialogue(spark):
    # A made-up dialogue: cy speaks once only, and the last messages have no number.
    turns = [(1, 0, "system", "Be kind"), (1, 1, "cy", "Hello")]
    turns += [(1, i, ("ann", "bob")[i % 2], f"message {i}") for i in range(2, 150)]
    turns += [(1, None, "bob", f"late {i}") for i in range(3)]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got: dict[str, list] = {}
    for r in dialogue.rotate_perspectives(df).orderBy("speaker", "segment").collect():
        got.setdefault(r["speaker"], []).append(r)
    assert set(got) == {"ann", "bob", "cy"}
    scene = "<|im_start|>system\nBe kind<|im_end|>\n"
    for speaker, views in got.items():
        assert [(v["segment"], v["n_turns"]) for v in views] == [(0, 64), (1, 64), (2, 25)]
        assert all(v["text"].startswith(scene) and v["text"].count(scene) == 1 for v in views)
        head = lambda role: "assistant" if role == speaker else role if role == "system" else f"user name={role}"
        whole = "".join(f"<|im_start|>{head(role)}\n{text}<|im_end|>\n" for _, _, role, text in turns)
        assert "".join(v["text"][v["scene_end"] :] for v in views) == whole
        learned = [v["text"][m["start"] : m["end"]] for v in views for m in v["mask"]]
        assert learned == [f"{text}<|im_end|>\n" for _, _, role, text in turns if role == speaker]

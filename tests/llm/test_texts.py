"""Corpus operators on small rows, odd ones included, against plain Python versions."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import time

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from retentia.llm import fingerprints, jaccard, katz, language, mixing, pieces, secrets, sharding

SCHEMA = "doc_id long, text string, lang string, source string, size string, _text string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: chains of near copies, repeats, null, empty and one very long text."""
    rng = random.Random(1)
    base = [f"w{rng.randrange(10**6)}" for _ in range(60)]
    out = [None, "", " \n\t", "One", "one", "two words", "a b \U0001f600 \0 z"]
    for i in range(12):
        near = list(base)
        near[i * 5] = f"X{i}"
        out.append(" ".join(near if i % 2 else near + base[: i % 7]))
    out += [" ".join(base), " ".join(base).upper(), "\n".join(f"line {i} of a long text" for i in range(3000))]
    return [(i, t, None if i % 5 == 0 else "en", [None, "", "b", "a"][i % 4], "clash", "clash") for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_components_of_near_copies(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = words(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_one_row_of_each_component_stays(spark):
    # Made-up texts under ids that are missing or repeat.
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(5, one), (5, one), (5, two), (3, one + " more"), (None, three), (None, three), (None, two), (7, None), (8, None)]
    left = jaccard.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(3, one + " more"), (5, two), (None, three), (7, None), (8, None)]
    assert sorted(map(tuple, left), key=str) == sorted(want, key=str)


def test_tree_join_finds_the_components_of_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(40):
        base = rng.choice(200, 30, replace=False)
        sets = [np.unique(np.where(rng.random(30) < rng.random() / 4, rng.integers(0, 200, 30), base)) for _ in range(12)]
        sizes = np.array([len(s) + int(rng.integers(0, 3)) for s in sets])
        root = list(range(12))
        for a, b in itertools.combinations(range(12), 2):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 4 * both >= 3 * (sizes[a] + sizes[b] - both):
                root = [root[a] if r == root[b] else r for r in root]
        got = jaccard.join_sets(sets, sizes)
        assert all((got[a] == got[b]) == (root[a] == root[b]) for a, b in itertools.combinations(range(12), 2))


def test_shards_number_without_gaps_and_grow_into_the_new_one(spark, docs):
    many = docs.select("doc_id", "text").union(spark.range(100, 900).selectExpr("id", "repeat('x', int(id % 7))"))
    got = sharding.shard_records(many.union(docs.select("doc_id", "text").limit(3)), "doc_id", "text").collect()
    assert len(got) == many.count() + 3
    for shard in range(8):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 8) for r in got)


def test_mix_meets_its_targets(spark):
    sizes = {"a": 400, "b": 300, None: 300, "tiny": 2}
    data = [(i, "w " * (1 + i % 5), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    data += [(9999, None, "a"), (9998, "", "b")]
    got = mixing.mix_sizes(spark.createDataFrame(data, "doc_id long, text string, source string"))
    rows = {r["doc_id"]: r for r in got.collect()}
    assert len(rows) == len(data) and rows[9999]["taken"] == 0
    total = sum(r["size"] for r in rows.values())
    assert sum({s: rows[i]["target"] for i, _, s in data}.values()) == pytest.approx(total)
    for source in sizes:
        own = [rows[i] for i, _, s in data if s == source]
        assert own[0]["target"] <= 3 * own[0]["source_size"] + 1e-9
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 5
        assert all(r["taken"] <= 3 * r["size"] for r in own)


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    parts = {"xx": ["ka", "lo", "mi", "tu"], "yy": ["ßen", "öst", "rück", "ge"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20))
    learned = spark.createDataFrame([(text(s), s) for s in parts for _ in range(30)] + [(None, "xx")], "text string, lang string")
    model = language.train(learned)
    new = [(text(s), s) for s in parts for _ in range(10)] + [(None, "und"), ("", "und"), ("12 !", "und")]
    df = spark.createDataFrame(new, "text string, want string")
    got = df.select("want", language.identify(spark, model, F.col("text")).alias("p")).collect()
    assert all(r["want"] == r["p"]["lang"] and 0 <= r["p"]["score"] <= 1 for r in got)


def test_ngrams_don_t_depend_on_slices(monkeypatch):
    text = "Ab c--d é\n" * 50
    whole = np.sort(np.concatenate(list(language.ngram_buckets(text))))
    monkeypatch.setattr(language, "SLICE", 7)
    assert (whole == np.sort(np.concatenate(list(language.ngram_buckets(text))))).all()


MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library_and_cover_the_text(docs, rows):
    plain = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = {r["doc_id"]: r for r in pieces.encode_documents(docs, MODEL).collect()}
    for i, text, *_ in rows:
        data, r = (text or "").encode(), got[i]
        assert r["ids"] == plain.encode(text or "", add_eos=True)
        assert r["ends"][-1] == len(data) and r["starts"][0] == 0
        assert b"".join(data[a:b] for a, b in zip(r["starts"], r["ends"])) == data


def test_new_words_of_many_texts_share_a_call_of_the_library(rows, monkeypatch):
    with open(MODEL, "rb") as file:
        codec = pieces.Codec(file.read())
    texts = [text for _, text, *_ in rows] + [f"{i}  word{i} ▁é{i} \n" for i in range(300)]
    want = [codec.decoder.encode(text or "", add_eos=True) for text in texts]
    calls, encode = [], codec.encoder.encode
    monkeypatch.setattr(codec.encoder, "encode", lambda *a, **k: calls.append(1) or encode(*a, **k))
    assert [ids.tolist() for ids, _, _ in codec.encode(texts)] == want
    assert len(calls) == 1
    assert [codec.written(np.array(ids)).decode() for ids in want] == [" ".join(map(str, ids)) for ids in want]
    # The same with little memory, so that words are forgotten and met again.
    monkeypatch.setattr(pieces, "REMEMBERED", 50)
    monkeypatch.setattr(pieces, "TOGETHER", 100)
    assert [ids.tolist() for ids, _, _ in codec.encode(texts + texts)] == want + want
    assert len(calls) > 2


def test_character_map_normalises_like_the_library():
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nfkc", add_dummy_prefix=False, escape_whitespaces=False)
    proto = pieces.schema.ModelProto.FromString(rules.serialized_model_proto())
    chars = pieces.CharacterMap(proto.normalizer_spec.precompiled_charsmap)
    for char in ("ﬁ", "①", "Å", "a", "ｶﾞ"):
        length, new = chars.longest_prefix(char.encode(), 0)
        assert (new.decode() if new is not None else char) == rules.normalize(char)
        assert length in (0, len(char.encode()))


def test_wrong_languages_are_corrected_and_unlabelled_tables_stay(spark):
    # Made-up texts; the last ones have a wrong label, none, and no letter.
    english, german = "the cat sat on the mat with the other cats", "der Hund und die Katze schlafen nicht im Haus"
    rows = [(i, f"{english} {i}", "en") for i in range(20)] + [(20 + i, f"{german} {i}", "de") for i in range(20)]
    rows += [(40, english, "de"), (41, german, None), (42, "1 2 3", "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang"] for r in corpus_pipeline.keep_identified(spark, df, "").collect()}
    assert got == {i: "en" if i < 20 or i == 40 else "de" for i in range(42)}
    bare = df.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_identified(spark, bare, "").count() == 42


def test_secrets_are_found_where_they_are(spark):
    # Made-up credentials.
    key, random_key = "AKIA" + "ABCDEFGH12345678", "q7Zp2LxV9bTn4RkW8sYd1MfG"
    text = f'é token = "abcdefghij0123" {key} 😀 {random_key} 0123456789abcdef password: short plainwordplainwordplainword'
    df = spark.createDataFrame([(1, text, "clash"), (2, None, ""), (3, "", "")], "doc_id long, text string, known string")
    got = {r["doc_id"]: r for r in secrets.scan(df).collect()}
    found = {text[s["start"] : s["end"]] for s in got[1]["known"]}
    assert found == {'token = "abcdefghij0123', key, "0123456789abcdef"}
    assert [text[s["start"] : s["end"]] for s in got[1]["random"]] == [random_key]
    assert got[2]["known"] == got[3]["random"] == []
    clean = df.select(secrets.redact(F.col("text"), secrets.all_spans(F.col("text")))).collect()
    assert clean[0][0].count("[secret]") == 4 and random_key not in clean[0][0] and clean[1][0] is None


def test_allowed_parts_do_not_clear_a_secret(spark):
    # Made-up credentials and addresses.
    token, key = "ghp_16C7e42F292c6912E7710c838347Ae178B4a", "q7Zp2LxV9bTn4RkW8sYd1MfG"
    texts = {
        f"https://{token}@github.com": [token],
        f"see https://{key}:x@host": [key],
        f"{key}//{key}": [f"{key}//{key}"],
        f"example_{key}": [f"example_{key}"],
        f"{key[:12]}xxxx{key[12:]}": [f"{key[:12]}xxxx{key[12:]}"],
        "AKIA1EXAMPLE2_placeholder_xxxxxxxxxxxx": [],
        "https://localhost/a/page/of/words": [],
        "https://2024-01-02/2024-01-03/2024": [],
    }
    df = spark.createDataFrame([(text, text) for text in texts], "doc_id string, text string")
    found = {r["doc_id"]: r["random"] for r in secrets.scan(df).collect()}
    assert {text: [text[s["start"] : s["end"]] for s in spans] for text, spans in found.items()} == texts
    clean = df.select(secrets.redact(F.col("text"), secrets.all_spans(F.col("text")))).first()[0]
    assert clean == "https://[secret]@github.com"


def test_sliding_entropy_equals_direct_counts(spark):
    string = "abcabcabdddd0129/+xyzABCabcabcaaaaaaaaaaaaaaaaaaaaaaaa"
    entropy = lambda w: -sum(w.count(c) / len(w) * math.log2(w.count(c) / len(w)) for c in set(w))
    want = max(entropy(string[i : i + 20]) for i in range(len(string) - 19))
    got = spark.createDataFrame([(string,)], "s string").select(secrets.highest_entropy(F.col("s"))).first()[0]
    assert got == pytest.approx(want)


def test_fingerprints_tell_likeness(docs, rows):
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(docs).collect()}
    lines = lambda text: {x for x in text.split("\n") if x}
    like = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    for i, text, *_ in rows:
        text, following = text or "", rows[i - 1][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[i]["near_edited"] == pytest.approx(like(lines(text), lines(edited)))
        assert got[i]["near_next"] == pytest.approx(like(lines(text), lines(following)))


def test_documents_without_an_id_stay(spark):
    df = spark.createDataFrame([(None, "a\nb"), (1, "a\nb"), (2, "c")], "doc_id long, text string")
    got = {r["doc_id"]: r["near_next"] for r in fingerprints.fingerprint_edits(df).collect()}
    assert got == {2: 0.0, 1: 1.0, None: 0.0}


@pytest.mark.parametrize("n", [0, 3, 400, 20_000])
def test_peeling_recovers_what_differs(spark, n):
    # Made-up digests: n on each side, and some that both have.
    numbers = lambda start: F.sequence(F.lit(start), F.lit(start + n - 1)) if n else F.array()
    digests = lambda start: F.transform(F.concat(F.sequence(F.lit(1), F.lit(50)), numbers(start)), lambda i: F.xxhash64(i))
    df = spark.range(1).select(digests(1000).alias("a"), digests(10**6).alias("b"))
    cells = next(size for size in fingerprints.CELLS if size >= 3 * n)
    difference = fingerprints.subtract(fingerprints.table(F.col("a"), cells), fingerprints.table(F.col("b"), cells))
    a, b, found = df.select("a", "b", fingerprints.peel(difference, cells)).first()
    assert len(found) == 2 * n and set(found) == set(a) ^ set(b)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (
        jaccard.near_duplicates(none),
        sharding.shard_records(none, "doc_id", "text"),
        mixing.mix_sizes(none),
        mixing.mix_documents(none),
        secrets.scan(none),
        fingerprints.fingerprint_edits(none),
        katz.score_texts(none, F.lit(True)),
        none.select(language.identify(spark, language.train(none), F.col("text"))),
        pieces.encode_documents(none, MODEL),
    ):
        assert result.collect() == []


def test_base_secrets_equal_plain_patterns(spark):
    # Made-up credentials among pieces that look like them.
    rng = random.Random(6)
    parts = ["token", "API-KEY", "apikey", " = ", ":", '"', "'", "0123456789abcdef", "AKIA", "ABCDEFGH12345678", "é", "😀", " ", "\n", "ab.c", "_", "/", "F00D", "secret=", "x" * 12]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(300)]
    plain = (
        (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
        (r"AKIA[A-Z0-9]+", 0, 18),
        (r"[0-9a-f]+", 0, 16),
    )
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = dict(df.select("doc_id", secrets.redact(F.col("text"), secrets.all_spans(F.col("text")))).collect())
    for r in secrets.scan(df).collect():
        text = texts[r["doc_id"]]
        want = [(*m.span(), i) for i, (p, g, least) in enumerate(plain) for m in re.finditer(p, text) if len(m[g]) >= least]
        assert [(s["start"], s["end"], s["rank"]) for s in r["known"]] == sorted(want, key=lambda s: (s[0], s[2]))
        at, out = 0, []
        for s in sorted([*r["known"], *r["random"]]):
            if s["start"] > at or at == s["start"] == 0:
                out += [text[at : s["start"]], "[secret]"]
            at = max(at, s["end"])
        assert clean[r["doc_id"]] == "".join(out) + text[at:]


def test_texts_full_of_secrets_take_seconds(spark):
    # Made-up strings, a megabyte each.
    hexes = " ".join(f"{i:016x}" for i in range(60_000))
    texts = ["ab_" * 350_000 + "1", hexes, "ghp_" + "0123456789abcdefABCD" * 2, "two_words_and_" * 5000 + "1"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    started = time.monotonic()
    found = {r["doc_id"]: r for r in secrets.scan(df).collect()}
    assert found[0]["known"] == found[0]["random"] == found[1]["random"] == []
    assert [(s["start"], s["end"]) for s in found[1]["known"]] == [(17 * i, 17 * i + 16) for i in range(60_000)]
    assert [(s["start"], s["end"]) for s in found[2]["random"]] == [(0, 44)]
    clean = {i: t for i, t in df.select("doc_id", secrets.redact(F.col("text"), secrets.all_spans(F.col("text")))).collect()}
    assert clean[0] == texts[0] and clean[1] == " ".join(["[secret]"] * 60_000)
    assert time.monotonic() - started < 120

"""Score texts with a word-pair language model that backs off in Katz's way.

Good-Turing discounts take a little from every pair seen a few times. What a context has given
up goes to the words never seen after it, in proportion to their own probability, and a backoff
weight for each context makes the probabilities add up to exactly one over all known words and
one unknown word.

1. Words are counted. Those that make up a good part of the corpus, of which there can't be many,
   are known to every task from then on.
2. Pairs are counted in parts: all pairs of a word share one, and those of a frequent word are
   spread over all. So a part knows its words' counts, whatever the corpus repeats.
3. What the parts saw of a context adds up to its backoff weight, which goes back to them.
4. Every token meets its pair's count, its word's count and its context's weight in the pair's
   part. Frequent pairs are scored where the text is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentia.llm.packets import deal, filled, groups, sums_of, unpack
from retentia.llm.staging import stage
from retentia.llm.words import mix, slices, words_of_texts

#: Counts up to this one are discounted.
LOW = 5
#: Stand for the end of a text, which is a token, and for its start, which is a context only.
END, START = -1, -2
#: Added to every count in the base score.
ADDED = 0.1
#: Words and pairs that make up at least one in so many tokens are frequent, so there are no more than these.
FREQUENT = 10_000
#: Tokens that one part holds, as a mean.
PART_TOKENS = 2_000_000
#: Bytes of text dealt at once, and contexts sent back at once.
DEALT_BYTES, DEALT_CONTEXTS = 1 << 24, 1 << 20


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The context, the word and the text's number for every token. A null text has the end alone."""
    words, offsets = words_of_texts([(t or "").encode("utf-8", "replace") for t in texts])
    word = np.insert(words.view(np.int64), offsets[1:], END)
    context = np.roll(word, 1)
    context[offsets[:-1] + np.arange(len(texts))] = START
    return context, word, np.repeat(np.arange(len(texts)), np.diff(offsets) + 1)


def good_turing(times: list[int]) -> np.ndarray:
    """Share that a count keeps, for counts of 0 to LOW, from how many entries have each count from 1.

    Where the counts of counts don't fall as they should, as in small corpora, half a count is
    taken from each instead.
    """
    n, t = np.arange(1, LOW + 1), np.array(times[: LOW + 1], float)
    half = np.append(0, (n - 0.5) / n)
    if not t.all():
        return half
    tail = (LOW + 1) * t[LOW] / t[0]
    if tail >= 1:
        return half
    kept = ((n + 1) * t[1:] / (n * t[:-1]) - tail) / (1 - tail)
    return np.append(0, kept) if ((kept > 0) & (kept < 1)).all() else half


def discounted(n: np.ndarray, kept: np.ndarray) -> np.ndarray:
    return n * np.where(n <= LOW, kept[np.minimum(n, LOW)], 1.0)


def _pair(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for a pair; two pairs share one with a chance of about 2**-64."""
    return mix(mix(context.view(np.uint64)) + np.uint64(0x9E3779B97F4A7C15) * word.view(np.uint64))


@dataclass(frozen=True)
class Words:
    """What every task knows of the words: totals, discounts and the frequent ones, sorted.

    ``least`` is how often a word or pair must be seen to be frequent.
    """

    n_seen: int
    least: float
    n_tokens: int
    n_words: int
    total: int
    unknown: float
    kept: np.ndarray
    frequent: np.ndarray
    counts: np.ndarray

    def find(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word is frequent, and its place among those that are."""
        at = np.minimum(np.searchsorted(self.frequent, word), max(0, len(self.frequent) - 1))
        return (self.frequent[at] == word) if len(self.frequent) else np.zeros(len(word), bool), at

    def part(self, context: np.ndarray, word: np.ndarray, parts: int) -> np.ndarray:
        spread = np.where(self.find(word)[0], _pair(context, word), mix(word.view(np.uint64)))
        return (spread % np.uint64(parts)).astype(np.int32)

    def n(self, word: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Count of the word of each entry, from the entries' counts ``n`` in the word's part."""
        at, first = groups(word)
        frequent, place = self.find(word[first])
        own = sums_of(at, n)
        if len(self.frequent):
            own = np.where(frequent, self.counts[place], own)
        return own[at]

    def p(self, n_word: np.ndarray) -> np.ndarray:
        return np.where(n_word > 0, discounted(n_word, self.kept) / self.total, self.unknown)

    def base(self, n_word: np.ndarray) -> np.ndarray:
        return np.log10((n_word + ADDED) / (self.n_tokens + ADDED * (self.n_words + 1)))


def count_words(texts: DataFrame) -> Words:
    """Count the words of the rows' ``_text``, and those where ``_learned`` holds for the model."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0, DEALT_BYTES):
            _, word, row = tokens(batch.column(0).to_pylist())
            at, first = groups(word)
            n = sums_of(at, batch.column(1).to_numpy(zero_copy_only=False)[row])
            yield pa.RecordBatch.from_pydict({"word": word[first], "n": n, "seen": np.bincount(at)})

    counted = texts.select("_text", "_learned").mapInArrow(read, "word long, n long, seen long")
    words = stage(counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")), "words")
    times = [F.count_if(F.col("n") == r).alias(f"n{r}") for r in range(1, LOW + 2)]
    sums = words.agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"), F.count_if(F.col("n") > 0).alias("words"), *times).first()
    times, n_tokens = [sums[f"n{r}"] for r in range(1, LOW + 2)], sums["n"] or 0
    kept = good_turing(times)
    given = sum((1 - kept[r]) * r * times[r - 1] for r in range(1, LOW + 1))
    # If no word gave anything up, the unknown word counts as one more token.
    total, given = (n_tokens, given) if given > 0 else (n_tokens + 1, 1)
    n_seen = sums["seen"] or 0
    least = n_seen / FREQUENT
    frequent = sorted(words.where(F.col("seen") >= least).select("word", "n").collect())
    found = np.array(frequent, np.int64).reshape(-1, 2)
    return Words(n_seen, least, n_tokens, sums["words"], total, given / total, kept, found[:, 0].copy(), found[:, 1].copy())


LOWS = [f"n{r}" for r in range(1, LOW + 2)]
COUNTED = {"word": np.int64, "context": np.int64, "n": np.int64, "seen": np.int64}
SUMS = {"context": np.int64, "part": np.int64, "n": np.int64, "lower": np.float64} | dict.fromkeys(LOWS, np.int64)


def _types(**types: pa.DataType) -> pa.Schema:
    return pa.schema(list(types.items()))


def _by_part(keys: np.ndarray, parts: int) -> np.ndarray:
    return (mix(keys.view(np.uint64)) % np.uint64(parts)).astype(np.int32)


def count_contexts(texts: DataFrame, words: Words, parts: int) -> DataFrame:
    """Write the sums of every context: ``n`` tokens after it, ``n1`` and so on pairs of each low count,
    the ``lower`` probability of its words, and the ``parts`` that hold its pairs.

    Rows with a ``word`` are frequent pairs, with their count and their word's, ``n_word``.
    """
    packet = _types(part=pa.int32(), packet=pa.binary())
    pair = _types(context=pa.int64(), word=pa.int64(), n=pa.int64(), n_word=pa.int64())
    both = pa.schema([*packet, *pair])
    merged = pa.schema([*pair, ("lower", pa.float64()), *((x, pa.int64()) for x in LOWS), ("parts", pa.list_(pa.int32()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0, DEALT_BYTES):
            context, word, row = tokens(batch.column(0).to_pylist())
            at, first = groups(_pair(context, word))
            n = sums_of(at, batch.column(1).to_numpy(zero_copy_only=False)[row])
            context, word = context[first], word[first]
            columns = {"word": word, "context": context, "n": n, "seen": np.bincount(at)}
            yield filled(packet, deal(words.part(context, word, parts), columns))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, packets = 0, []
        for batch in batches:
            for number, held in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = number
                packets.append(held)
        if not packets:
            return
        word, context, n, seen = unpack(packets, COUNTED)
        at, first = groups(_pair(context, word))
        n, seen, word, context = sums_of(at, n), sums_of(at, seen), word[first], context[first]
        n_word = words.n(word, n)
        often = np.flatnonzero(seen >= words.least)
        pairs = {"context": context[often], "word": word[often], "n": n[often], "n_word": n_word[often]}
        yield filled(both, {"part": _by_part(context[often], parts), **pairs})
        at, first = groups(context)
        sums = {"context": context[first], "part": np.full(len(first), part), "n": sums_of(at, n)}
        sums["lower"] = np.bincount(at, np.where(n > 0, words.p(n_word), 0))
        for r, name in enumerate(LOWS, 1):
            sums[name] = np.bincount(at[n == r], minlength=len(first))
        yield filled(both, deal(_by_part(sums["context"], parts), sums))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packets = []
        for batch in batches:
            packets += batch.column("packet").drop_null().to_pylist()
            pairs = batch.filter(batch.column("packet").is_null())
            yield filled(merged, {name: pairs.column(name) for name in pair.names})
        if packets:
            context, part, n, lower, *low = unpack(packets, SUMS)
            at, first = groups(context)
            ends = np.append(0, np.cumsum(np.bincount(at)))
            held = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(part[np.argsort(at, kind="stable")], pa.int32()))
            sums = {name: sums_of(at, x) for name, x in zip(LOWS, low)}
            yield filled(merged, {"context": context[first], "n": sums_of(at, n), "lower": np.bincount(at, lower), "parts": held} | sums)

    counted = texts.select("_text", "_learned").mapInArrow(read, "part int, packet binary").repartitionById(parts, "part")
    sums = counted.mapInArrow(count, "part int, packet binary, context long, word long, n long, n_word long")
    lows = ", ".join(f"{x} long" for x in LOWS)
    schema = f"context long, word long, n long, n_word long, lower double, {lows}, parts array<int>"
    return stage(sums.repartitionById(parts, "part").mapInArrow(merge, schema), "contexts")


def backoff_weights(sums: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The ``total`` and ``weight`` of each learned context, and the discounts of pairs."""
    contexts = sums.where("word is null and n > 0")
    times = contexts.agg(*(F.sum(f"n{r}") for r in range(1, LOW + 2))).first()
    kept = good_turing([t or 0 for t in times])
    given = sum((F.lit(float((1 - kept[r]) * r)) * F.col(f"n{r}") for r in range(1, LOW + 1)), F.lit(0.0))
    # If no pair of a context gave anything up, the words unseen after it count as one more token.
    total = F.col("n") + F.when(given > 0, 0).otherwise(1)
    weight = F.when(given > 0, given).otherwise(1.0) / total / (1 - F.col("lower"))
    return contexts.select("context", total.alias("total"), weight.alias("weight"), "parts"), kept


@dataclass(frozen=True)
class Pairs:
    """The discounts of pairs, and the scores of the frequent ones in the order of their keys."""

    kept: np.ndarray
    keys: np.ndarray
    scores: np.ndarray
    n_words: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each pair is frequent, and its place among those that are."""
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        return (self.keys[at] == keys) if len(self.keys) else np.zeros(len(keys), bool), at


def log_p(n: np.ndarray, total: np.ndarray, weight: np.ndarray, lower: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Log10 probability of pairs: their own if they were learned, else the word's times the weight."""
    return np.log10(np.where(n > 0, discounted(n, kept) / total, weight * lower))


def frequent_pairs(sums: DataFrame, contexts: DataFrame, words: Words, kept: np.ndarray) -> Pairs:
    """Score the frequent pairs, of which there are no more than FREQUENT."""
    pairs = sums.where("word is not null").select("context", "word", "n", "n_word")
    known = pairs.join(contexts.select("context", "total", "weight"), "context", "left").na.fill(1, ["total", "weight"])
    found = known.select("context", "word", "n", "n_word", "total", "weight").toArrow()
    context, word, n, n_word, total, weight = (c.to_numpy() for c in found.columns)
    keys = _pair(context, word)
    order = np.argsort(keys)
    return Pairs(kept, keys[order], log_p(n, total, weight, words.p(n_word), kept)[order], n_word[order])


TOKENS = {"word": np.int64, "context": np.int64, "row": np.int64, "learned": np.int64}
WEIGHTS = {"context": np.int64, "total": np.int64, "weight": np.float64}
SCORES = {"n_tokens": np.int64, "n_known": np.int64, "base_score": np.float64, "score": np.float64}


def _scores(row: np.ndarray, n_word: np.ndarray, score: np.ndarray, words: Words, rows: int) -> dict[str, np.ndarray]:
    """Sums over the tokens of each of so many rows."""
    known, base = np.bincount(row, n_word > 0, rows).astype(np.int64), np.bincount(row, words.base(n_word), rows)
    return dict(zip(SCORES, (np.bincount(row, minlength=rows), known, base, np.bincount(row, score, rows))))


def score_tokens(texts: DataFrame, contexts: DataFrame, words: Words, pairs: Pairs, parts: int) -> DataFrame:
    """The scores of every text: ``_row``, ``_learned``, ``_id`` and SCORES.

    What a part knows of a text goes to the text's own part, where it is added up.
    """
    fields = [("part", pa.int32()), ("packet", pa.binary()), ("weights", pa.binary()), ("_row", pa.int64()), ("_learned", pa.bool_())]
    summed = [(name, pa.from_numpy_dtype(kind)) for name, kind in SCORES.items()]

    def send_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def dealt() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            lists = table.column("parts").combine_chunks()
            at = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            columns = {name: table.column(name).to_numpy()[at] for name in WEIGHTS}
            return filled(pa.schema(fields[:3:2]), deal(lists.flatten().to_numpy(), columns, "weights"))

        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= DEALT_CONTEXTS:
                yield dealt()
                held, n = [], 0
        if n:
            yield dealt()

    def send_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0, DEALT_BYTES):
            types = pa.schema([*fields, *summed, batch.schema.field("_id")])
            context, word, row = tokens(batch.column("_text").to_pylist())
            often, place = pairs.find(_pair(context, word))
            place = place[often]
            scores = _scores(row[often], pairs.n_words[place], pairs.scores[place], words, batch.num_rows)
            texts = {name: batch.column(name) for name in ("_row", "_learned", "_id")}
            numbers = texts["_row"].to_numpy()
            yield filled(types, {"part": _by_part(numbers, parts), **texts, **scores})
            context, word, row = context[~often], word[~often], row[~often]
            learned = texts["_learned"].to_numpy(zero_copy_only=False)[row].astype(np.int64)
            columns = {"word": word, "context": context, "row": numbers[row], "learned": learned}
            yield filled(types, deal(words.part(context, word, parts), columns))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packets, weights, types = [], [], None
        for batch in batches:
            packets += batch.column("packet").drop_null().to_pylist()
            weights += batch.column("weights").drop_null().to_pylist()
            types = pa.schema([batch.schema.field(name) for name in summed_schema.names])
            yield batch.filter(batch.column("_row").is_valid()).select(types.names)
        if not packets:
            return
        word, context, row, learned = unpack(packets, TOKENS)
        at, first = groups(_pair(context, word))
        n, word, context = sums_of(at, learned), word[first], context[first]
        n_word = words.n(word, n)
        known, total, weight = unpack(weights, WEIGHTS)
        order = np.argsort(known)
        # A context that was never learned leaves its words their own probability.
        known, total, weight = np.append(known[order], 0), np.append(total[order], 1), np.append(weight[order], 1.0)
        place = np.searchsorted(known[:-1], context)
        place = np.where(known[place] == context, place, len(known) - 1)
        scores = log_p(n, total[place], weight[place], words.p(n_word), pairs.kept)
        by_row, first = groups(row)
        sums = {"row": row[first], **_scores(by_row, n_word[at], scores[at], words, len(first))}
        yield filled(types, deal(_by_part(row[first], parts), sums))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packets, texts = [], []
        for batch in batches:
            packets += batch.column("packet").drop_null().to_pylist()
            texts.append(batch.filter(batch.column("_row").is_valid()).select(added_schema.names))
        if texts:
            table = pa.Table.from_batches(texts)
            rows = table.column("_row").to_numpy()
            order = np.argsort(rows)
            row, *sums = unpack(packets, {"row": np.int64, **SCORES})
            at = order[np.searchsorted(rows[order], row)] if len(row) else row
            for name, amounts in zip(SCORES, sums):
                total = table.column(name).to_numpy() + np.bincount(at, amounts, len(rows))
                table = table.set_column(table.schema.get_field_index(name), name, pa.array(total.astype(SCORES[name])))
            yield from table.to_batches()

    id_field = texts.schema["_id"]
    sums = "n_tokens long, n_known long, base_score double, score double"
    schema = T.StructType.fromDDL(f"part int, packet binary, weights binary, _row long, _learned boolean, {sums}").add(id_field.name, id_field.dataType)
    summed_schema = T.StructType([f for f in schema if f.name != "weights"])
    added_schema = T.StructType(schema.fields[3:])
    sent = texts.mapInArrow(send_tokens, schema).unionByName(
        contexts.mapInArrow(send_weights, "part int, weights binary"), allowMissingColumns=True
    )
    scored = sent.repartitionById(parts, "part").mapInArrow(score, summed_schema)
    return scored.repartitionById(parts, "part").mapInArrow(add, added_schema)


def score_texts(docs: DataFrame, learned: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text, by a model of those texts for which ``learned`` holds.

    Returns the id, ``learned``, ``n_tokens`` (words and the end), ``n_known`` (tokens that the
    model has seen), ``train_tokens``, ``base_score`` (single words with ADDED to their counts)
    and ``score``. A null or empty text is an end token alone. Repeated rows are scored each.
    If nothing was learned, every token is the unknown word with probability 1. An empty table
    gives an empty result. Other columns are left out.
    """
    texts = docs.select(
        F.col(text).cast("string").alias("_text"),
        F.coalesce(learned, F.lit(False)).alias("_learned"),
        F.monotonically_increasing_id().alias("_row"),
        F.col(doc_id).alias("_id"),
    )
    words = count_words(texts)
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-words.n_seen // PART_TOKENS))
    sums = count_contexts(texts, words, parts)
    contexts, kept = backoff_weights(sums)
    pairs = frequent_pairs(sums, contexts, words, kept)
    return score_tokens(texts, contexts, words, pairs, parts).select(
        F.col("_id").alias(doc_id),
        F.col("_learned").alias("learned"),
        "n_tokens",
        "n_known",
        F.lit(words.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )

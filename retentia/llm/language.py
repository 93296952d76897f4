"""Language identification: multinomial naive Bayes over hashed character n-grams.

Text is reduced to lower-case letters with one blank for everything between them. Counts of its
1- to 3-grams, hashed into a fixed number of buckets, give one smoothed log-probability for each
language and bucket. A text is scored by looking up all its n-grams in that matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of the matrix.
BUCKETS = 1 << 16
#: Longest n-gram, in characters.
LONGEST = 3
#: Labelled texts to learn from, for each language, chosen by a hash of their text.
SAMPLE = 20_000
#: Size limit of the matrix that is broadcast.
MATRIX_BYTES = 256 << 20
#: Characters turned into n-grams at once, which bounds memory whatever the length of a text.
SLICE = 1 << 18
UNKNOWN = "und"
#: Posterior probability from which a predicted language replaces another label.
CLEAR = 0.999


@cache
def _letters() -> np.ndarray:
    """For each code point: its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of a text, in pieces; nothing if it has no letter."""
    carry = np.zeros(1, np.uint32)
    seen = False
    for at in range(0, len(text), SLICE):
        codes = np.frombuffer(text[at : at + SLICE].encode("utf-32-le", "replace"), np.uint32)
        codes = np.concatenate([carry, _letters()[codes]])
        keep = codes != 0
        keep[1:] |= codes[:-1] != 0
        keep[: len(carry)] = True
        codes = codes[keep]
        seen = seen or bool(codes.any())
        if not seen:
            continue
        grams, h = [], np.zeros(len(codes), np.uint32)
        for n in range(1, LONGEST + 1):
            h = (h[: len(codes) - n + 1] + codes[n - 1 :]) * np.uint32(0x9E3779B1)
            # N-grams within the carried characters were counted with the piece before.
            new = h[max(0, len(carry) - n + 1) :]
            grams.append((new ^ (new >> np.uint32(15))) % np.uint32(BUCKETS))
        carry = codes[-(LONGEST - 1) :]
        yield np.concatenate(grams)


@dataclass(frozen=True)
class LanguageModel:
    """Languages and, for each bucket and language, the log-probability of an n-gram there."""

    languages: list[str]
    log_prob: np.ndarray  # BUCKETS x languages
    prior: np.ndarray

    def score(self, texts: pd.Series) -> pd.DataFrame:
        """Likeliest language of each text and its posterior probability."""
        labels, scores = [], np.zeros(len(texts))
        for i, text in enumerate(texts):
            total, n = self.prior.copy(), 0
            for grams in ngram_buckets(text) if isinstance(text, str) else ():
                total += self.log_prob[grams].sum(axis=0, dtype=np.float64)
                n += len(grams)
            if n and self.languages:
                best = int(total.argmax())
                labels.append(self.languages[best])
                scores[i] = 1 / np.exp(total - total[best]).sum()
            else:
                labels.append(UNKNOWN)
        return pd.DataFrame({"lang": labels, "score": scores})


def train(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Learn from labelled texts: whole texts, up to about ``sample`` of each language.

    The sample is drawn by a hash of the text, at the rate that each language needs. Rows with a
    null text or language are passed over. The driver gets one count for each language and
    bucket, however many rows there are.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("text").isNotNull() & F.col("lang").isNotNull()
    )
    found = labelled.groupBy("lang").count()
    most = MATRIX_BYTES // (4 * BUCKETS)
    rates = {r["lang"]: min(1.0, sample / r["count"]) for r in found.orderBy("lang").limit(most + 1).collect()}
    if len(rates) > most:
        raise ValueError(f"more than {most} languages; their matrix would be too large to broadcast")
    languages = sorted(rates)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    if any(r < 1 for r in rates.values()):
        rate = F.create_map(*[F.lit(x) for pair in rates.items() for x in pair])[F.col("lang")]
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < rate * 1_000_000)
    number = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(number), BUCKETS), np.int64)
        for batch in batches:
            for body, name in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                for grams in ngram_buckets(body):
                    counts[number[name]] += np.bincount(grams, minlength=BUCKETS)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(at), "n": pa.array(counts.ravel()[at])})

    cells = labelled.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(languages) * BUCKETS)
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    counts = counts.reshape(len(languages), BUCKETS) + 0.5
    log_prob = np.log(counts / counts.sum(axis=1, keepdims=True))
    return LanguageModel(languages, np.ascontiguousarray(log_prob.T, np.float32), np.zeros(len(languages)))


def identify(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for every text.

    ``und`` with score 0 stands for a null text, a text without a letter, and for every text
    if the model has learned no language. Equal texts get equal results.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield shared.value.score(texts)

    # Marked so that a filter on the result doesn't make the optimizer predict twice.
    return predict.asNondeterministic()(text)


def keep_identified(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Drop documents without a letter; fill in missing languages and correct clearly wrong ones.

    If no document has a language, none can be learned: those with letters stay as they are.
    """
    model = train(docs, text, lang)
    if not model.languages:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    found = docs.withColumn("_found", identify(docs.sparkSession, model, F.col(text)))
    named = found.where(F.col("_found.lang") != UNKNOWN)
    sure = F.col(lang).isNull() | (F.col("_found.score") >= CLEAR)
    return named.withColumn(lang, F.when(sure, F.col("_found.lang")).otherwise(F.col(lang))).select(docs.columns)

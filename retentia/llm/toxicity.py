"""Toxicity of texts: boosted trees over a few dense features, with calibrated scores.

The features are densities of abusive words, how near they stand to words that address someone,
capitals, punctuation and disguised words. Abusive words come from a fixed list and from a lexicon
that is learned from the labelled texts: words and word beginnings that toxic texts use far more
often than others. Texts never see a lexicon that they took part in while the trees are trained,
and the scores are calibrated on texts that the trees haven't seen.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm.staging import stage

#: Labelled texts to learn from, chosen by a hash of their id.
SAMPLE = 30_000
#: Entries of the learned lexicon, the most telling ones first.
LEXICON = 20_000
#: Standard errors by which an entry's log odds must exceed zero.
SURE = 3.0
#: Letters of a word beginning that counts as an entry of its own.
STEM = 6
#: Parts of the labelled texts; each is described by a lexicon of the others.
FOLDS = 4
#: Distinct words whose meaning a worker remembers.
REMEMBERED = 1 << 17
#: Words between an abusive word and one that addresses someone.
NEAR = 4

#: Abusive words in common use.
ABUSIVE = frozenset(
    """
    ass asshole bastard bitch bollocks bozo bugger clown coward creep cretin crap cunt damn degenerate dick dimwit
    dipshit disgusting douche dumb dumbass dunce filth filthy fool freak fuck fucking garbage hate hell idiot idiotic
    imbecile jackass jerk kill lame loser lowlife maggot moron moronic motherfucker nitwit parasite pathetic pig
    prick psycho puke rat retard retarded rubbish scum scumbag shit shut slut stupid suck sucks swine trash twat
    twit ugly useless vermin vile wanker weirdo whore worthless wretch
    """.split()
)
#: Words that address someone, in English, German, French and Spanish.
ADDRESS = frozenset(
    """
    you your yours yourself u ur ya du dich dir dein deine ihr euch euer sie ihnen tu toi te ton ta tes vous votre vos
    tú ti tu tus usted ustedes vosotros vuestro
    """.split()
)
#: Characters that stand in for letters.
DISGUISE = str.maketrans("013457@$!|", "oieastasii")
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "…“”„«»¿¡"
FEATURES = (
    "abusive learned strongest found addressed aimed nearest capitals shouted exclaimed punctuated disguised stretched length"
).split()
_STRETCHED = re.compile(r"(.)\1\1")
LETTER, UPPER, EXCLAIM, MARK = 1, 2, 3, 4


@cache
def _kinds() -> np.ndarray:
    """For each code point: capital, other letter, exclamation or question mark, other mark, or 0."""
    table = np.zeros(0x110000, np.uint8)
    for i in range(0x21, 0x110000):
        c = chr(i)
        table[i] = UPPER if c.isupper() else LETTER if c.isalpha() else 0
    for i in range(0x21, 0x7F):
        if not chr(i).isalnum():
            table[i] = EXCLAIM if chr(i) in "!?" else MARK
    return table


def entries(word: str) -> list[str]:
    """What a word counts for in the lexicon: itself and, if it is longer, its beginning."""
    return [word, word[:STEM] + "…"] if len(word) > STEM else [word]


def bare(token: str) -> str:
    return token.strip(EDGES)


@dataclass(frozen=True)
class Lexicon:
    """Weights of learned entries: one column for each part that is left out, and one for all texts."""

    places: dict[str, int]
    weights: np.ndarray  # entries x (FOLDS + 1)

    def describe(self, texts: pd.Series, folds: pd.Series) -> np.ndarray:
        """Features of every text, by the lexicon's column in ``folds``."""
        words: dict[str, tuple] = {}
        out = np.zeros((len(texts), len(FEATURES)))
        for i, (text, fold) in enumerate(zip(texts, folds)):
            if isinstance(text, str) and text:
                if len(words) > REMEMBERED:
                    words.clear()
                out[i] = self._describe(text, fold, words)
        return out

    def _meaning(self, token: str) -> tuple[bool, tuple[int, ...], bool, bool]:
        """Whether a token is abusive, its learned entries, whether it addresses someone, and whether it is disguised."""
        word = bare(token)
        plain = word.translate(DISGUISE).replace("*", "").replace(".", "").replace("-", "")
        mixed = plain != word and any(c.isalpha() for c in word)
        abusive = word in ABUSIVE or (mixed and plain in ABUSIVE)
        known = [self.places[e] for e in entries(word) if e in self.places]
        return abusive, tuple(known), word in ADDRESS, mixed and not word.isalpha() and not word[-1:].isdigit()

    def _describe(self, text: str, fold: int, words: dict[str, tuple]) -> list[float]:
        tokens = text.lower().split()
        column = self.weights[:, fold]
        total = strongest = 0.0
        hits, addressed, abusive, disguised = [], [], 0, 0
        for at, token in enumerate(tokens):
            meaning = words.get(token)
            if meaning is None:
                meaning = words[token] = self._meaning(token)
            bad, known, to_someone, odd = meaning
            if known:
                weight = max(column[k] for k in known)
                if weight > 0:
                    total, strongest, bad = total + weight, max(strongest, weight), True
            if bad:
                hits.append(at)
                abusive += meaning[0]
            if to_someone:
                addressed.append(at)
            disguised += odd
        n = max(len(tokens), 1)
        apart = np.zeros(0)
        if hits and addressed:
            others, here = np.array([-math.inf, *addressed, math.inf]), np.array(hits)
            right = others.searchsorted(here)
            apart = np.minimum(others[right] - here, here - others[right - 1])
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = np.bincount(_kinds()[codes], minlength=5)
        letters = max(kinds[LETTER] + kinds[UPPER], 1)
        shouted = sum(w.isupper() and len(w) > 2 for w in text.split()) if kinds[UPPER] * 5 > letters else 0
        return [
            abusive / n,
            total / n,
            strongest,
            math.log1p(len(hits)),
            len(addressed) / n,
            float((apart <= NEAR).sum()) / n,
            1 / (1 + apart.min()) if len(apart) else 0.0,
            kinds[UPPER] / letters,
            shouted / n,
            kinds[EXCLAIM] / len(codes),
            kinds[MARK] / len(codes),
            disguised / n,
            len(_STRETCHED.findall(text)) / n,
            math.log1p(n),
        ]


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each part and label hold each entry."""
    counts: Counter = Counter()
    for batch in batches:
        for text, fold, label in zip(*(column.to_pylist() for column in batch.columns)):
            found = {e for token in set(text.lower().split()) for e in entries(bare(token)) if e}
            counts.update((e, fold, label) for e in found)
    columns = list(zip(*counts)) or [[], [], []]
    arrays = pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32())
    yield pa.RecordBatch.from_arrays([*arrays, pa.array(counts.values(), pa.int64())], names=["entry", "fold", "label", "n"])


def _log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
    """Log odds of entries in toxic against other texts; 0 where they aren't surely positive."""
    odds = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    return np.where(odds > SURE * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5)), odds, 0.0)


def learn_lexicon(rows: DataFrame, limit: int = LEXICON) -> Lexicon:
    """Lexicon of texts with a ``fold`` and a ``label``. The driver gets the chosen entries only."""
    totals = np.zeros((2, FOLDS))
    for r in rows.groupBy("label", "fold").count().collect():
        totals[r["label"], r["fold"]] = r["count"]
    n_clean, n_toxic = (max(float(n), 1.0) for n in totals.sum(axis=1))
    counted = rows.select("text", "fold", "label").mapInArrow(_count_entries, "entry string, fold int, label int, n long")
    amount = lambda label, fold: F.sum(F.when((F.col("label") == label) & (F.col("fold") == fold), F.col("n")).otherwise(0))
    cells = [amount(label, fold).alias(f"n{label}{fold}") for label in (0, 1) for fold in range(FOLDS)]
    table = counted.groupBy("entry").agg(*cells)
    clean, toxic = (sum((F.col(f"n{label}{fold}") for fold in range(FOLDS)), F.lit(0)) for label in (0, 1))
    odds = F.log((toxic + 0.5) / (n_toxic + 1)) - F.log((clean + 0.5) / (n_clean + 1))
    sure = odds / F.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    best = table.withColumn("sure", sure).where(F.col("sure") > SURE).orderBy(F.desc("sure"), "entry").limit(limit).toPandas()
    counts = best.drop(columns=["entry", "sure"]).to_numpy(float).reshape(-1, 2, FOLDS)
    # Leave out one part at a time; the last column leaves out none.
    left = np.concatenate([counts.sum(axis=2, keepdims=True) - counts, counts.sum(axis=2, keepdims=True)], axis=2)
    n_left = np.concatenate([totals.sum(axis=1, keepdims=True) - totals, totals.sum(axis=1, keepdims=True)], axis=1)
    return Lexicon({e: i for i, e in enumerate(best["entry"])}, _log_odds(left[:, 1], left[:, 0], n_left[1], n_left[0]))


def describe(spark: SparkSession, lexicon: Lexicon, text: Column, fold: Column | None = None) -> Column:
    """Feature vector of every text; all zeros for a null or empty one."""
    shared = spark.sparkContext.broadcast(lexicon)

    @F.pandas_udf("array<double>")
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, folds in batches:
            yield pd.Series(list(shared.value.describe(texts, folds)), dtype=object)

    return array_to_vector(run.asNondeterministic()(text, F.lit(FOLDS) if fold is None else fold))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, trees over its features, and the curve from the trees' answer to a probability."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    curve: IsotonicRegressionModel | None
    #: Share of toxic texts, which every text gets if there was only one label to learn from.
    rate: float


def _trees(rows: DataFrame) -> GBTClassificationModel:
    learner = GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=20, maxDepth=3, stepSize=0.3, minInstancesPerNode=4, seed=7
    )
    return learner.fit(rows)


def _margin(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(rows).withColumn("margin", vector_to_array("probability")[1])


def train(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample: int = SAMPLE,
) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks with 1 (toxic) or 0, up to about ``sample`` of them.

    Null ids, labels and texts are passed over. A text or id that is marked both ways counts as toxic, and copies of a text
    count once. If only one label is left, or none, every text gets the share of toxic ones.
    """
    spark = docs.sparkSession
    marked = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    marked = marked.where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    rate = min(1.0, sample / max(marked.count(), 1))
    if rate < 1:
        marked = marked.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(rate * 1_000_000))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null")
    # At most about `sample` rows.
    chosen = texts.join(F.broadcast(marked), "id").groupBy("text").agg(F.max("label").alias("label"))
    fold = F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold")
    rows = stage(chosen.select("text", "label", fold), "labelled-texts")
    found = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    lexicon = learn_lexicon(rows)
    if len(found) < 2:
        return ToxicityModel(lexicon, None, None, float(1 in found))
    features = rows.select("label", "fold", describe(spark, lexicon, F.col("text"), F.col("fold")).alias("features"))
    features = stage(features.coalesce(8), "toxicity-features")
    halves = [features.where(F.col("fold") % 2 == half) for half in (0, 1)]
    if all(half.select("label").distinct().count() == 2 for half in halves):
        unseen = _margin(halves[0], _trees(halves[1])).union(_margin(halves[1], _trees(halves[0])))
        trees = _trees(features)
    else:
        trees = _trees(features)
        unseen = _margin(features, trees)
    curve = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(unseen.select("margin", "label"))
    return ToxicityModel(lexicon, trees, curve, found[1] / sum(found.values()))


def score(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Id and ``score`` of every document: the probability that its label is 1.

    Null and empty texts are scored as texts without any feature. Repeated rows stay, equal texts
    get equal scores, and other columns are left out. An empty table gives an empty result.
    """
    if model.trees is None:
        return docs.select(F.col(doc_id), F.lit(model.rate).alias("score"))
    rows = docs.select(F.col(doc_id).alias("id"), describe(docs.sparkSession, model.lexicon, F.col(text)).alias("features"))
    found = model.curve.transform(_margin(rows, model.trees).select("id", "margin"))
    return found.select(F.col("id").alias(doc_id), F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))

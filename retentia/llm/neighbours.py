"""Approximate nearest neighbours by inner product, with balanced posting lists.

Vectors get one more dimension that makes them all equally long, so the largest inner product
becomes the smallest distance. A sample is halved again and again into lists of equal size, and
their centres form a graph in memory. Every vector joins the list of its nearest centre, and
vectors near a border join the neighbouring lists too. A query walks the graph to the nearest
centres and reads the lists whose distance is within a ratio of the best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentia.llm.staging import stage

#: Vectors that the lists are fitted to, chosen by a hash of their id. All vectors are indexed.
SAMPLE = 100_000
#: Vectors of a list, as long as there are no more than MOST_LISTS lists.
LIST = 200
MOST_LISTS = 16_384
#: A vector joins up to COPIES lists, those at most CLOSE times as far as the nearest one.
COPIES, CLOSE = 4, 1.1
#: A query reads up to PROBES lists, those at most REACH times as far as the nearest one.
PROBES, REACH = 128, 1.6
#: Vectors of a list that one task compares at once; longer lists are dealt to several tasks.
BLOCK = 4_096


@dataclass(frozen=True)
class CentreGraph:
    """Centres of the lists, each linked with the centres nearest to it."""

    centres: np.ndarray
    links: np.ndarray
    doors: np.ndarray

    @staticmethod
    def build(sample: np.ndarray, lists: int, degree: int = 24) -> CentreGraph:
        parts = [np.arange(len(sample))]
        rng = np.random.default_rng(0)
        while len(parts) < lists and max(map(len, parts)) > 1:
            parts = [half for part in parts for half in _halves(sample, part, rng)]
        centres = np.stack([sample[p].mean(axis=0) for p in parts if len(p)]).astype(np.float32)
        norms = (centres**2).sum(axis=1)
        degree = min(degree, len(centres) - 1)
        links = np.zeros((len(centres), max(degree, 1)), np.int32)
        for at in range(0, len(centres), 1024):
            far = norms - 2 * centres[at : at + 1024] @ centres.T
            far[np.arange(len(far)), np.arange(at, at + len(far))] = np.inf
            if degree:
                links[at : at + 1024] = np.argpartition(far, degree - 1, axis=1)[:, :degree]
        # Halving leaves near lists beside each other, so evenly spaced ones cover the space.
        doors = np.unique(np.linspace(0, len(centres) - 1, 32).astype(np.int32))
        return CentreGraph(centres, links, doors)

    def nearest(self, points: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The n nearest centres that a walk finds for each point, and their distances, nearest first."""
        n = min(n, len(self.centres))
        width = min(len(self.centres), max(n, 8) + 8)
        norms, own = (self.centres**2).sum(axis=1), (points**2).sum(axis=1)[:, None]
        rows = np.arange(len(points))[:, None]
        seen = np.zeros((len(points), len(self.centres)), bool)
        seen[:, self.doors] = True
        beam = np.broadcast_to(self.doors, (len(points), len(self.doors)))
        far = own + norms[self.doors] - 2 * points @ self.centres[self.doors].T
        walked = np.zeros(beam.shape, bool)
        while True:
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            beam, far, walked = beam[rows, order], far[rows, order], walked[rows, order]
            open_ = ~walked & np.isfinite(far)
            if not open_.any():
                break
            # Every point walks on from its nearest centre that it has not been at.
            at = open_.argmax(axis=1)
            moving = open_.any(axis=1)
            walked[rows[:, 0], at] = True
            new = self.links[beam[rows[:, 0], at]]
            fresh = ~seen[rows, new] & moving[:, None]
            seen[rows, new] |= moving[:, None]
            step = own + norms[new] - 2 * np.einsum("pd,pnd->pn", points, self.centres[new])
            beam = np.concatenate([beam, new], axis=1)
            far = np.concatenate([far, np.where(fresh, step, np.inf)], axis=1)
            walked = np.concatenate([walked, ~fresh], axis=1)
        return beam[:, :n], np.sqrt(np.maximum(far[:, :n], 0))


def _halves(sample: np.ndarray, part: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    """Two halves of equal size, each around a centre of its own."""
    if len(part) < 2:
        return [part]
    points = sample[part]
    a, b = points[rng.choice(len(part), 2, replace=False)]
    half = len(part) // 2
    for _ in range(6):
        order = np.argsort(points @ (b - a), kind="stable")
        a, b = points[order[:half]].mean(axis=0), points[order[half:]].mean(axis=0)
    return [part[order[:half]], part[order[half:]]]


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, empty or zero, and all its components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def search(vectors: DataFrame, asks: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k vectors with the largest inner product for every row that ``asks`` holds for.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, computed in double
    precision; ties go to the smaller id. A row is never its own neighbour. Vectors that are
    null, empty, zero or not finite take no part, nor do those of another length than most.
    Repeated ids count once. Fewer than k others give fewer rows; other columns are left out.
    """
    rows = vectors.select(
        F.col(vec_id).alias("id"),
        F.col(vector).cast("array<double>").alias("v"),
        F.coalesce(asks, F.lit(False)).alias("asks"),
    ).where(usable(F.col("v")))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    shapes = rows.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.max(norm).alias("longest"))
    shape = shapes.orderBy(F.desc("rows"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if shape is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("v") == shape["n"])

    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < (1 << 20) * SAMPLE / shape["rows"])
    drawn = chosen.select("v").limit(2 * SAMPLE).toArrow()
    sample = _matrix((drawn if drawn.num_rows else rows.select("v").limit(1).toArrow()).column("v").combine_chunks())
    lists = min(MOST_LISTS, -(-shape["rows"] // LIST))
    longest = shape["longest"]

    def level(points: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest**2 - (points**2).sum(axis=1), 0))
        return np.column_stack([points, rest]).astype(np.float32)

    graph = vectors.sparkSession.sparkContext.broadcast(CentreGraph.build(level(sample), lists))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                points = _matrix(part.column("v"))
                asks = part.column("asks").to_numpy(zero_copy_only=False).astype(bool)
                near, far = graph.value.nearest(level(points), COPIES)
                join = far <= CLOSE * far[:, :1] + 1e-9
                yield _placed(part, near, join, np.zeros(len(points), bool))
                if asks.any():
                    # A query has no place of its own on the added axis: only the direction counts.
                    own = points[asks]
                    own = own * (longest / np.sqrt((own**2).sum(axis=1, keepdims=True)))
                    own = np.column_stack([own, np.zeros(len(own))]).astype(np.float32)
                    near, far = graph.value.nearest(own, PROBES)
                    yield _placed(part.filter(pa.array(asks)), near, far <= REACH * far[:, :1] + 1e-9, np.ones(len(own), bool))

    placed = stage(rows.mapInArrow(place, "list int, asks boolean, id long, v array<double>"), "posting-lists")
    stored, queries = placed.where("not asks"), placed.where("asks")
    # One row a list.
    blocks = stored.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = stored.join(F.broadcast(blocks), "list").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    asked = queries.join(F.broadcast(blocks), "list").select(
        *[F.col(c).alias(c) for c in ("list", "id", "v")],  # columns of its own, as both sides come from one table
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
    )

    def compare(held: pa.Table, asking: pa.Table) -> pa.Table:
        ids, own = held.column("id").to_numpy(), asking.column("id").to_numpy()
        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(ids) and len(own):
            ids, first = np.unique(ids, return_index=True)
            x, q = _matrix(held.column("v").combine_chunks())[first], _matrix(asking.column("v").combine_chunks())
            found: list[list[np.ndarray]] = [[], [], []]
            for name, point in zip(own, q):
                # Summed row by row, so that equal vectors have exactly equal scores.
                scores = (x * point).sum(axis=1)
                scores[ids == name] = -np.inf
                best = np.lexsort((ids, -scores))[:k] if len(ids) <= 4 * k else _best(scores, ids, k)
                best = best[np.isfinite(scores[best])]
                for column, values in zip(found, (np.full(len(best), name), ids[best], scores[best])):
                    column.append(values)
            out = [np.concatenate(c) for c in found]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), out)))

    found = (
        dealt.groupBy("list", "block")
        .cogroup(asked.groupBy("list", "block"))
        .applyInArrow(compare, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    top = np.flatnonzero(scores >= least)
    return top[np.lexsort((ids[top], -scores[top]))][:k]


def _placed(part: pa.RecordBatch, near: np.ndarray, join: np.ndarray, asks: np.ndarray) -> pa.RecordBatch:
    row, place = np.nonzero(join)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(near[row, place].astype(np.int32)),
            pa.array(asks[row]),
            part.column("id").take(pa.array(row)),
            part.column("v").take(pa.array(row)),
        ],
        names=["list", "asks", "id", "v"],
    )

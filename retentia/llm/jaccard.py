"""Exact similarity join of texts on the Jaccard index of their word n-grams.

1. Texts with equal n-gram sets form a class, and one set stands for all of them.
2. N-grams are counted over all classes. Most occur in one class only and can't link anything,
   so a class goes on only if enough of its n-grams are shared.
3. N-grams have one global order, rare ones first. Two similar sets must share an n-gram near
   the front, which puts everything that could be linked into one bundle.
4. Within a bundle the sets form a prefix tree, common n-grams first. A set is compared with all
   others by one walk: sets that begin alike share their partial overlap, and a subtree is left
   as soon as the n-grams that remain can't reach the threshold.
5. Links give components. Sets already in one component are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.llm.components import components
from retentia.llm.staging import stage
from retentia.llm.words import mix, slices, words_of_texts

#: Words in an n-gram.
WORDS = 5
#: Two sets are linked if DIVISOR * intersection >= SHARE * union.
SHARE, DIVISOR = 3, 4
#: N-grams that one task counts at once, as a mean over tasks.
TASK_NGRAMS = 4_000_000
#: Sets compared in one task; larger bundles are split, and every two parts meet in a task.
PART_SETS = 20_000


def ngram_sets(texts: list[str | None], words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text. Fewer words make one n-gram, none an empty set."""
    hashes, offsets = words_of_texts([(t or "").encode("utf-8", "replace") for t in texts])
    rolled = np.zeros(len(hashes), np.uint64)
    whole = max(0, len(hashes) - words + 1)
    for i in range(words):
        rolled[:whole] = rolled[:whole] * np.uint64(0x100000001B3) + hashes[i : i + whole]
    rolled = mix(rolled)
    out = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= words:
            out.append(np.unique(rolled[start : end - words + 1]))
        elif end > start:
            one = np.uint64([end - start])
            for h in hashes[start:end]:
                one = mix(one * np.uint64(0x100000001B3) + h)
            out.append(one)
        else:
            out.append(rolled[:0])
    return out


def _class(ngrams: np.ndarray) -> int:
    """One number for a set: equal sets get equal numbers, and others differ but for chance."""
    return int(mix(mix(ngrams ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True) + np.uint64(len(ngrams))).view(np.int64)[0])


def ngram_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of every document's n-gram set: ``doc_id``, ``n_shingles``, ``class`` (null if empty)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            sets = ngram_sets(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_class(s) if len(s) else None for s in sets], pa.int64()),
                ],
                names=["doc_id", "n_shingles", "class"],
            )

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string")).mapInArrow(
        read, "doc_id long, n_shingles long, class long"
    )


PACKED = "part int, classes array<long>, sizes array<long>, counts array<int>, ngrams array<long>, seen array<int>"


def _packed(part: np.ndarray, parts: int, cls: np.ndarray, size: np.ndarray, ngram: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
    """One row a part: its n-grams in runs of one class each. Inputs have one entry an n-gram."""
    order = np.lexsort((cls, part))
    part, cls, size, ngram, seen = part[order], cls[order], size[order], ngram[order], seen[order]
    new = np.ones(len(part), bool)
    new[1:] = (part[1:] != part[:-1]) | (cls[1:] != cls[:-1])
    runs = np.flatnonzero(new)
    lengths = np.diff(np.append(runs, len(part))).astype(np.int32)
    found = np.unique(part)
    by_run, by_ngram = np.searchsorted(part[runs], found), np.searchsorted(part, found)

    def lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values))

    return pa.RecordBatch.from_arrays(
        [
            pa.array(found.astype(np.int32)),
            lists(cls[runs], by_run),
            lists(size[runs], by_run),
            lists(lengths, by_run),
            lists(ngram, by_ngram),
            lists(seen.astype(np.int32), by_ngram),
        ],
        names=["part", "classes", "sizes", "counts", "ngrams", "seen"],
    )


def _unpacked(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """Class, size, n-gram and count seen, with one entry an n-gram, of all rows of a task."""
    columns: list[list[np.ndarray]] = [[], [], [], []]
    for batch in batches:
        cls, size, counts, ngrams, seen = (batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in range(1, 6))
        for column, values in zip(columns, (np.repeat(cls, counts), np.repeat(size, counts), ngrams, seen)):
            column.append(values)
    return [np.concatenate(c) if c else np.zeros(0, np.int64) for c in columns]


def _least_overlap(size: np.ndarray) -> np.ndarray:
    """N-grams that a set must share with another to be linked."""
    return -(-size * SHARE // DIVISOR)


def shared_ngrams(docs: DataFrame, n_ngrams: int, text: str = "text") -> DataFrame:
    """Classes that might be linked: ``class``, ``size``, ``ngrams`` shared with others and ``lead``.

    N-grams are ordered by the number of classes that hold them, then by hash. The first
    ``lead`` of them lie in the part of the set that every similar set must reach into.
    """
    conf = docs.sparkSession.conf
    parts = max(int(conf.get("spark.sql.shuffle.partitions")), -(-n_ngrams // TASK_NGRAMS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            sets = {_class(s): s for s in ngram_sets(batch.column(0).to_pylist()) if len(s)}
            if sets:
                sizes = np.array([len(s) for s in sets.values()])
                ngrams = np.concatenate(list(sets.values()))
                cls = np.repeat(np.array(list(sets), np.int64), sizes)
                part = (ngrams % np.uint64(parts)).astype(np.int32)
                yield _packed(part, parts, cls, np.repeat(sizes, sizes), ngrams.view(np.int64), np.zeros(len(cls)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cls, size, ngrams, _ = _unpacked(batches)
        order = np.lexsort((cls, ngrams))
        cls, size, ngrams = cls[order], size[order], ngrams[order]
        new = np.ones(len(cls), bool)
        new[1:] = (ngrams[1:] != ngrams[:-1]) | (cls[1:] != cls[:-1])  # a class may come from many tasks
        cls, size, ngrams = cls[new], size[new], ngrams[new]
        starts = np.flatnonzero(np.append(True, ngrams[1:] != ngrams[:-1])) if len(ngrams) else np.zeros(0, np.int64)
        lengths = np.diff(np.append(starts, len(ngrams)))
        seen = np.repeat(lengths, lengths)
        keep = seen > 1
        if keep.any():
            part = (cls[keep].view(np.uint64) % np.uint64(parts)).astype(np.int32)
            yield _packed(part, parts, cls[keep], size[keep], ngrams[keep], seen[keep])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cls, size, ngrams, seen = _unpacked(batches)
        order = np.lexsort((ngrams, seen, cls))
        cls, size, ngrams = cls[order], size[order], ngrams[order]
        starts = np.flatnonzero(np.append(True, cls[1:] != cls[:-1])) if len(cls) else np.zeros(0, np.int64)
        lengths, sizes = np.diff(np.append(starts, len(cls))), size[starts]
        enough = lengths >= _least_overlap(sizes)
        lead = lengths - _least_overlap(sizes) + 1
        kept = np.flatnonzero(enough)
        if len(kept):
            rows = [pa.array(cls[starts[kept]]), pa.array(sizes[kept])]
            held = ngrams[np.repeat(enough, lengths)]
            ends = np.append(0, np.cumsum(lengths[kept])).astype(np.int32)
            rows += [pa.ListArray.from_arrays(pa.array(ends), pa.array(held)), pa.array(lead[kept].astype(np.int32))]
            yield pa.RecordBatch.from_arrays(rows, names=["class", "size", "ngrams", "lead"])

    dealt = docs.select(F.col(text).cast("string")).mapInArrow(deal, PACKED).repartitionById(parts, "part")
    counted = dealt.mapInArrow(count, PACKED).repartitionById(parts, "part")
    return counted.mapInArrow(gather, "class long, size long, ngrams array<long>, lead int")


class PrefixTree:
    """Sets as paths of a compact tree over ranks of n-grams, common ones first."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        """``sets`` in ascending order of rank; must be sorted like their tuples."""
        self.lengths = np.array([len(s) for s in sets])
        self.starts = np.append(0, np.cumsum(self.lengths))[:-1]
        self.ranks = np.concatenate(sets)
        parent, depth, owner, ends = [-1], [0], [0], [-1]
        stack = [0]
        for i, own in enumerate(sets):
            shared = 0
            if i:
                n = min(len(own), len(sets[i - 1]))
                differs = own[:n] != sets[i - 1][:n]
                shared = int(differs.argmax()) if differs.any() else n
            last = -1
            while depth[stack[-1]] > shared:
                last = stack.pop()
            if depth[stack[-1]] < shared:
                parent.append(stack[-1]), depth.append(shared), owner.append(i - 1), ends.append(-1)
                parent[last] = len(parent) - 1
                stack.append(len(parent) - 1)
            parent.append(stack[-1]), depth.append(len(own)), owner.append(i), ends.append(i)
            stack.append(len(parent) - 1)
        self.parent, self.depth = np.array(parent), np.array(depth)
        self.owner, self.ends = np.array(owner), np.array(ends)
        n = len(parent)
        self.children = np.argsort(self.parent, kind="stable")
        self.first = np.searchsorted(self.parent[self.children], np.arange(n + 1))
        # What lies below each node: a run of sets, the smallest size, the longest path.
        self.low, self.high = np.full(n, len(sets)), np.zeros(n, np.int64)
        self.least, self.longest = np.full(n, np.iinfo(np.int64).max), np.zeros(n, np.int64)
        done = self.ends >= 0
        self.low[done], self.high[done] = self.ends[done], self.ends[done] + 1
        self.least[done], self.longest[done] = sizes[self.ends[done]], self.lengths[self.ends[done]]
        for node in np.argsort(-self.depth, kind="stable").tolist() if n > 2 else ():
            self._lift(node)
        self.sizes = sizes

    def _lift(self, node: int) -> None:
        # A parent may be as deep as its child, so what a child has goes up the whole way.
        up = self.parent[node]
        while up >= 0:
            low, high = min(self.low[up], self.low[node]), max(self.high[up], self.high[node])
            least, longest = min(self.least[up], self.least[node]), max(self.longest[up], self.longest[node])
            same = low == self.low[up] and high == self.high[up] and least == self.least[up] and longest == self.longest[up]
            if same:
                return
            self.low[up], self.high[up], self.least[up], self.longest[up] = low, high, least, longest
            up = self.parent[up]

    def similar(self, own: np.ndarray, size: int, wanted: np.ndarray, n_ranks: int) -> np.ndarray:
        """Sets among those ``wanted`` that are linked with the given one."""
        member = np.zeros(n_ranks + 1, np.int64)
        member[own] = 1
        after = len(own) - np.cumsum(member)  # n-grams of the set beyond each rank
        before = np.append(0, np.cumsum(wanted))
        nodes, overlap, found = np.zeros(1, np.int64), np.zeros(1, np.int64), []
        while len(nodes):
            n = self.first[nodes + 1] - self.first[nodes]
            overlap = np.repeat(overlap, n)
            nodes = self.children[np.repeat(self.first[nodes] - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())]
            open_ = before[self.high[nodes]] > before[self.low[nodes]]
            nodes, overlap = nodes[open_], overlap[open_]
            if not len(nodes):
                break
            top = self.depth[self.parent[nodes]]
            n = self.depth[nodes] - top
            at = np.repeat(self.starts[self.owner[nodes]] + top - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
            hits = np.append(0, np.cumsum(member[self.ranks[at]]))
            upto = np.cumsum(n)
            overlap = overlap + hits[upto] - hits[upto - n]
            end = np.flatnonzero(self.ends[nodes] >= 0)
            sets = self.ends[nodes[end]]
            linked = (SHARE + DIVISOR) * overlap[end] >= SHARE * (size + self.sizes[sets])
            found.append(sets[linked & wanted[sets]])
            last = self.ranks[np.maximum(self.starts[self.owner[nodes]] + self.depth[nodes] - 1, 0)]
            left = np.minimum(self.longest[nodes] - self.depth[nodes], np.where(self.depth[nodes] > 0, after[last], len(own)))
            reach = (SHARE + DIVISOR) * (overlap + left) >= SHARE * (size + self.least[nodes])
            nodes, overlap = nodes[reach], overlap[reach]
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def join_sets(ngrams: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """For each set, a set of its component (the same one for all of it), by exact comparison.

    ``ngrams`` hold what the sets share with any other; ``sizes`` count all their n-grams.
    """
    names, ranks, seen = np.unique(np.concatenate(ngrams), return_inverse=True, return_counts=True)
    by_count = np.empty(len(names), np.int64)
    by_count[np.lexsort((names, -seen))] = np.arange(len(names))
    parts = np.split(by_count[ranks], np.cumsum([len(s) for s in ngrams])[:-1])
    paths = [np.sort(p) for p in parts]
    order = sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
    paths, sizes = [paths[i] for i in order], np.asarray(sizes)[order]
    tree = PrefixTree(paths, sizes)
    root = np.arange(len(paths))
    pending = np.ones(len(paths), bool)
    # Sets with the fewest n-grams of their own are likely to be linked with most others.
    for i in np.argsort(sizes - tree.lengths, kind="stable"):
        pending[i] = False
        wanted = pending & (root != root[i])
        if wanted.any():
            near = tree.similar(paths[i], int(sizes[i]), wanted, len(names))
            if len(near):
                root[np.isin(root, root[near])] = root[i]
    out = np.empty(len(paths), np.int64)
    out[order] = np.array(order)[root]
    return out


def link_classes(candidates: DataFrame) -> DataFrame:
    """Links that connect the components of all candidate classes: columns ``a`` and ``b``."""
    lead = candidates.select("class", F.explode(F.slice("ngrams", F.lit(1), F.col("lead"))).alias("ngram"))
    hub = lead.groupBy("ngram").agg(F.min("class").alias("hub"), F.count("*").alias("n")).where("n > 1")
    bundles = components(lead.join(hub, "ngram").select("class", "hub").distinct())
    held = bundles.groupBy("root").agg(F.ceil(F.count("*") / PART_SETS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    # A bundle of several parts goes to a task for every two of them.
    other = F.explode(
        F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
            F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("own"))
        )
    )
    placed = (
        candidates.join(bundles.withColumnRenamed("node", "class"), "class")
        .join(held, "root")
        .withColumn("own", own)
        .withColumn("other", other)
        .select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "class", "size", "ngrams")
    )

    def compare(table: pa.Table) -> pa.Table:
        classes = table.column("class").to_numpy()
        rows = table.column("ngrams").combine_chunks()
        ends = rows.offsets.to_numpy()
        ngrams = np.split(rows.values.to_numpy()[ends[0] : ends[-1]], ends[1:-1] - ends[0])
        to = classes[join_sets(ngrams, table.column("size").to_numpy())]
        linked = classes != to
        return pa.table({"a": classes[linked], "b": to[linked]})

    return placed.groupBy("root", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The component of every document under links of similar n-gram sets.

    Returns ``doc_id``, ``n_shingles``, ``class`` (equal for equal sets) and ``component_id``, the
    smallest id that links lead to. A text that is null or has no word has an empty set and is
    linked with nothing. Repeated rows are equal sets. An empty table gives an empty result.
    Columns other than the two are left out.
    """
    members = stage(ngram_classes(docs, doc_id, text), "ngram-classes")
    n_ngrams = members.agg(F.sum("n_shingles")).first()[0] or 0
    candidates = stage(shared_ngrams(docs, n_ngrams, text), "ngram-candidates")
    roots = components(link_classes(candidates)).select(F.col("node").alias("class"), "root")
    smallest = members.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first"))
    rooted = smallest.join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    by_class = rooted.join(least, "root").select("class", "component_id")
    return members.join(by_class, "class", "left").select(
        "doc_id", "n_shingles", "class", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies: of each component one row stays, that with the smallest id.

    Rows are told apart by a number of their own, so an id may be null or repeat: a row without an
    id stays only if no other of its component has one. All columns stay.
    """
    numbered = stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents", "zstd")
    found = near_duplicates(numbered, "_row", text).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), "_row")
    kept = (
        numbered.select("_row", order.alias("_order"))
        .join(found, "_row")
        .groupBy("component_id")
        .agg(F.min("_order")["_row"].alias("_row"))
    )
    gone = found.join(kept.select("_row"), "_row", "left_anti").select("_row")
    return numbered.join(gone, "_row", "left_anti").select(docs.columns)

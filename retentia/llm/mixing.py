"""Mix sources of documents to target weights by weighted fair queueing.

Each source queues its documents in shuffled order. A document leaves its queue at a virtual
finish time: the words its source has served up to and with it, divided by the source's target.
Taking documents by finish time until the budget is spent serves all sources in proportion to
their targets at every point of the way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentia.llm.staging import n_words, running_total, stage

#: Weights that the sources take in turn, in the order of their names.
WEIGHTS = (5.0, 2.0, 1.0)
#: How often a source may be repeated to reach its target.
REPEATS = 3


def source_key(source: Column) -> Column:
    """A text that sorts sources by code point with null after all others, and joins on null too."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))


def shuffled(doc_id: Column, text: Column, seed: int) -> Column:
    """Place of a document in its source's queue; repeated rows share one."""
    return F.xxhash64(F.lit(seed), doc_id, text)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """Target of every source, from one row a source with ``_source`` and ``source_size``.

    The sources share the total of all sizes by weight. None gets more than ``repeats`` times
    its own size; what it can't take is shared among the others by weight. That comes to one
    level: sources fill up in the order of capacity by weight, and the rest get their weight
    times the level that spends the total. The windows below sort one row a source.
    """
    by_name, cycle = Window.orderBy("_source"), F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("_rank", F.row_number().over(by_name) - 1).select(
        "*",
        F.element_at(cycle, (F.col("_rank") % len(weights) + 1).cast("int")).alias("_weight"),
        (F.col("source_size") * repeats).cast("double").alias("_most"),
        F.coalesce(
            F.sum("source_size").over(by_name.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_start"),
    )
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), "_source")
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(earlier), F.lit(0.0))
    level = ranked.withColumn("_level", left / F.sum("_weight").over(onwards))
    # The first source that doesn't fill up sets the level for itself and all after it.
    open_level = F.min_by(
        F.when(F.col("_level") * F.col("_weight") < F.col("_most"), F.col("_level")),
        F.when(F.col("_level") * F.col("_weight") < F.col("_most"), F.col("_most") / F.col("_weight")),
    ).over(everything)
    share = F.least(F.col("_most"), F.coalesce(open_level * F.col("_weight"), F.col("_most")))
    return level.select("_source", "source_size", "_start", share.alias("target"))


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    repeats: int = REPEATS,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """Decide how often the mix takes each document.

    Returns the measured documents (id, ``size`` in words, ``_source``, ``_at``) and one row a
    source with ``source_size``, ``target`` and the point at which the mix leaves its queue:
    ``_round`` full turns, then all documents with ``_at`` up to ``_last``. Documents are taken
    whole, so a source misses its target by less than a document.
    """
    measured = stage(
        docs.select(
            F.col(doc_id),
            n_words(F.col(text)).alias("size"),
            source_key(F.col(source)).alias("_source"),
            shuffled(F.col(doc_id), F.col(text), seed).alias("_at"),
        ),
        "mix-sizes",
    )
    sizes = measured.groupBy("_source").agg(F.sum("size").alias("source_size"))
    targets = stage(source_targets(sizes, weights, repeats), "mix-targets")
    budget = targets.agg(F.sum("source_size")).first()[0] or 0

    queued = running_total(measured.where("size > 0").drop(doc_id), ["_source", "_at"], "size", "mix-queues")
    served = F.col("_turn") * F.col("source_size") + F.col("before") - F.col("_start")
    copies = (
        queued.join(targets, "_source")
        .withColumn("_turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        # A document competes if its source's target covers at least half of it.
        .where(served + F.col("size") / 2 <= F.col("target"))
        .select("_source", "_at", "size", "_turn", ((served + F.col("size")) / F.col("target")).alias("_finish"))
    )
    order = ["_finish", "_source", "_at"]
    taken = running_total(stage(copies, "mix-times"), order, "size", "mix-order")
    ends = (
        taken.where(F.col("before") < budget)
        .groupBy("_source")
        .agg(F.max(F.struct("_turn", "_at")).alias("_end"))
        .select("_source", F.col("_end._turn").alias("_round"), F.col("_end._at").alias("_last"))
    )
    return measured, stage(targets.join(ends, "_source", "left"), "mix-ends")


def times_taken() -> Column:
    """How often the mix takes a document, once its row is joined with its source's end point."""
    last_turn = F.when(F.col("_at") <= F.col("_last"), 1).otherwise(0)
    return F.coalesce(F.col("_round") + last_turn, F.lit(0)).cast("long")


def mix_sizes(docs: DataFrame, **options) -> DataFrame:
    """One row a document: its size in words, its source's size and target, and the words taken.

    A null source is a source of its own, after all others. A document without words takes no
    part: 0 words are taken. Repeated rows are taken together. An empty table gives an empty
    result. Columns other than the id, text and source are left out.
    """
    measured, ends = plan_mix(docs, **options)
    return measured.join(ends, "_source").select(
        options.get("doc_id", "doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * times_taken()).alias("taken"),
    )


def mix_documents(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """The mixed documents themselves: each row as often as the mix takes it, with all its columns.

    Only the small table of sources is joined to the texts, so they are not shuffled.
    """
    _, ends = plan_mix(docs, seed=seed, **options)
    doc_id, text, source = (options.get(k, k) for k in ("doc_id", "text", "source"))
    row = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
        source_key(F.col(source)).alias("_source"),
        shuffled(F.col(doc_id), F.col(text), seed).alias("_at"),
    )
    copies = row.join(ends, "_source").withColumn("_copies", times_taken()).where("_copies > 0")
    return copies.select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*")

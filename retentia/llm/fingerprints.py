"""Fingerprints that tell which paragraphs two texts don't share: invertible Bloom lookup tables.

Every distinct paragraph digest is added to three cells of a table. Cells hold a count, the
digests combined by exclusive or, and their checks combined alike. Subtracting two tables
cancels what both texts have. A cell that is left with a single digest gives it away; taking
that digest out of its other cells frees more, until the tables' whole difference is known. If
the difference is too large for the table, the texts are compared again with a larger one.

Everything here is built from Spark's own column functions. A table is kept as the array of its
non-empty cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentia.llm.columns import let
from retentia.llm.staging import stage

#: Cells of the table behind a fingerprint, and of the larger ones for texts that differ more.
CELLS = (24, 192, 1536, 12_288, 98_304)
#: Passes over a table; each frees all digests that are alone in a cell.
PASSES = 24

CELL = "struct<cell:int,n:int,digest:bigint,check:bigint>"


def _cell(cell: Column, n: Column, digest: Column, check: Column) -> Column:
    return F.struct(cell.alias("cell"), n.alias("n"), digest.alias("digest"), check.alias("check"))


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's lines that aren't empty."""
    lines = F.filter(F.split(text, "\n"), lambda line: line != "")
    return F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))


def _entries(digests: Column, sign: Column, cells: int) -> Column:
    """The three cells of each digest, with its check; ``sign`` is 1 to add it and -1 to take it out."""
    third = cells // 3

    def three(digest: Column) -> Column:
        check = F.xxhash64(digest, F.lit("check"))
        place = lambda i: (F.pmod(F.xxhash64(digest, F.lit(cells + i)), F.lit(third)) + i * third).cast("int")
        return F.array(*[_cell(place(i), sign, digest, check) for i in range(3)])

    return F.flatten(F.transform(digests, three))


def _merged(entries: Column) -> Column:
    """One entry a cell, without those that came to nothing."""

    def one(run: Column) -> Column:
        add = lambda a, b: _cell(
            b["cell"], a["n"] + b["n"], a["digest"].bitwiseXOR(b["digest"]), a["check"].bitwiseXOR(b["check"])
        )
        nothing = F.lit(0).cast("bigint")
        return F.aggregate(run, _cell(F.lit(0), F.lit(0), nothing, nothing), add)

    def by_run(sorted_: Column, starts: Column) -> Column:
        # Entries of one cell lie next to each other, from one start to the next.
        end = lambda k: F.coalesce(F.get(starts, k + 1), F.size(sorted_))
        return F.transform(starts, lambda start, k: one(F.slice(sorted_, start + 1, end(k) - start)))

    def runs(sorted_: Column) -> Column:
        places = F.transform(sorted_, lambda _, i: i)
        new = lambda i: (i == 0) | (F.get(sorted_, i)["cell"] != F.get(sorted_, i - 1)["cell"])
        return let(F.filter(places, new), lambda starts: by_run(sorted_, starts))

    some = lambda cell: (cell["n"] != 0) | (cell["digest"] != 0) | (cell["check"] != 0)
    return F.filter(let(F.array_sort(entries), runs), some)


def table(digests: Column, cells: int = CELLS[0]) -> Column:
    """The lookup table of a set of digests."""
    return _merged(_entries(digests, F.lit(1), cells))


def subtract(a: Column, b: Column) -> Column:
    """The table of what two texts don't share: counts are 1 for digests of a, -1 for those of b."""
    minus = F.transform(b, lambda c: _cell(c["cell"], -c["n"], c["digest"], c["check"]))
    return _merged(F.concat(a, minus))


def peel(difference: Column, cells: int = CELLS[0]) -> Column:
    """All digests in a subtracted table, or null if it is too full to give them up."""

    def freed(state: Column, alone: Column) -> Column:
        signs = (1, -1)
        once = lambda sign: F.array_distinct(F.transform(F.filter(alone, lambda c: c["n"] == sign), lambda c: c["digest"]))
        found = F.struct(*[once(sign).alias(f"found{sign}") for sign in signs])
        out = lambda x: F.concat(*[_entries(x[f"found{sign}"], F.lit(-sign), cells) for sign in signs])
        return let(
            found,
            lambda x: F.struct(
                _merged(F.concat(state["cells"], out(x))).alias("cells"),
                F.concat(state["found"], *[x[f"found{sign}"] for sign in signs]).alias("found"),
            ),
        )

    def pass_(state: Column, _: Column) -> Column:
        single = lambda c: (F.abs(c["n"]) == 1) & (c["check"] == F.xxhash64(c["digest"], F.lit("check")))
        return let(
            F.filter(state["cells"], single), lambda alone: F.when(F.size(alone) > 0, freed(state, alone)).otherwise(state)
        )

    start = F.struct(difference.alias("cells"), F.array().cast("array<bigint>").alias("found"))
    passes = F.sequence(F.lit(1), F.lit(PASSES))
    return F.aggregate(passes, start, pass_, lambda x: F.when(F.size(x["cells"]) == 0, x["found"]))


def differing(a: Column, b: Column, difference: Column, sizes: Sequence[int] = CELLS) -> Column:
    """Digests that only one of two sets has, from the smallest table that gives them all up.

    ``difference`` is the sets' subtracted table of the first size; larger ones are made if it
    is too full. Two digests may share all their cells at every size, which no table can undo; the sets are
    then compared directly.
    """
    larger = [peel(subtract(table(a, cells), table(b, cells)), cells) for cells in sizes[1:]]
    return F.coalesce(peel(difference, sizes[0]), *larger, F.concat(F.array_except(a, b), F.array_except(b, a)))


def likeness(a: Column, b: Column, difference: Column) -> Column:
    """Share of all digests of two sets that both have; 1 for two empty sets."""
    apart = F.size(differing(a, b, difference))
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise((total - apart) / (total + apart))


def written(cells: Column) -> Column:
    """A table as text: cell, count, digest and check of every non-empty cell, in hexadecimal."""
    return F.array_join(
        F.transform(cells, lambda c: F.concat_ws(".", c["cell"], c["n"], F.hex(c["digest"]), F.hex(c["check"]))), " "
    )


def _following(docs: DataFrame, doc_id: str) -> DataFrame:
    """Pairs of ids: each id and the next smaller one; the smallest is followed by the largest."""
    ids = stage(
        docs.select(F.col(doc_id).alias("id"), F.length("_text").alias("half"))
        .groupBy("id")
        .agg(F.floor(F.max("half") / 2).cast("int").alias("half")),
        "ids",
    )
    placed = stage(ids.repartitionByRange("id").withColumn("part", F.spark_partition_id()), "id-order")
    # One row for each partition of the sort.
    tops = placed.groupBy("part").agg(F.max("id").alias("top"))
    by_part = Window.orderBy("part")
    before = tops.select(
        "part", F.coalesce(F.lag("top").over(by_part), F.max("top").over(Window.partitionBy())).alias("before")
    )
    following = F.lead("id").over(Window.partitionBy("part").orderBy(F.desc("id")))
    return (
        placed.withColumn("next", following)
        .join(F.broadcast(before), "part")
        .select("id", "half", F.coalesce("next", "before").alias("next"))
    )


def fingerprint_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, and say how alike they are.

    The edit replaces the last half of a text (rounded down) by as much of the next document's
    beginning, by descending id. Returns the id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness (0 to 1) to the edited
    text and to the next document. A null text counts as empty, and empty texts have no
    paragraphs. A repeated id counts once in the order, with its longest text; a null id is one more, after all others. An empty table
    gives an empty result. Other columns are left out.
    """
    # A null within a struct can be joined like any other id.
    rows = docs.select(F.struct(F.col(doc_id).alias("id")).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    follows = _following(rows, "_key")
    # What a document hands to the one before it: its beginning and its digests.
    given = (
        rows.join(follows.select(F.col("next").alias("_key"), F.col("id").alias("to"), "half"), "_key")
        .select("to", F.substring("_text", F.lit(1), F.col("half")).alias("start"), F.col("_text").alias("whole"))
        .select("to", "start", paragraph_digests(F.col("whole")).alias("next_digests"))
        .dropDuplicates(["to"])
    )
    n = F.length("_text")
    edited = F.concat(F.substring("_text", F.lit(1), n - F.floor(n / 2).cast("int")), F.substring("start", F.lit(1), F.floor(n / 2).cast("int")))
    own, new = paragraph_digests(F.col("_text")), paragraph_digests(F.col("_edited"))
    joined = rows.join(given.withColumnRenamed("to", "_key"), "_key").withColumn("_edited", edited)
    sets = joined.select(
        F.col("_key.id").alias(doc_id),
        n.cast("long").alias("n_chars"),
        F.sha2("_edited", 256).alias("edited_sha256"),
        own.alias("_own"),
        new.alias("_new"),
        F.col("next_digests").alias("_next"),
    )
    tables = F.transform(F.array("_own", "_new", "_next"), lambda digests: table(digests))
    # One expression for both comparisons keeps the plan small.
    others = F.array(
        F.struct(F.col("_new").alias("set"), F.lit(1).alias("at")),
        F.struct(F.col("_next").alias("set"), F.lit(2).alias("at")),
    )
    near = F.transform(
        others, lambda o: likeness(F.col("_own"), o["set"], subtract(F.col("_tables")[0], F.col("_tables")[o["at"]]))
    )
    compared = sets.withColumn("_tables", tables).withColumn("_near", near)
    return compared.select(
        doc_id,
        "n_chars",
        "edited_sha256",
        written(F.col("_tables")[0]).alias("fingerprint"),
        written(F.col("_tables")[1]).alias("edited_fingerprint"),
        F.col("_near")[0].alias("near_edited"),
        F.col("_near")[1].alias("near_next"),
    )

"""Find secrets in texts: known credential forms, and strings too random to be words.

Everything here is built from Spark's own column functions. Positions count code points, end
exclusive. Known forms are found by pattern. Long strings of key-like characters are then judged
by the Shannon entropy of a window that slides over them: each step changes the counts of two
characters only. An allowed string is passed over only if a rule matches all of it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.llm.columns import let


@dataclass(frozen=True)
class Form:
    """A known form: its pattern, and the characters that the group ``value`` must at least have."""

    kind: str
    pattern: str
    value: int
    least: int


FORMS = (
    Form(
        "assign",
        r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        value=2,
        least=12,
    ),
    Form("access", r"AKIA[A-Z0-9]{14,}", value=0, least=18),
    Form("hex", r"[0-9a-f]{16,}", value=0, least=16),
)


@dataclass(frozen=True)
class CharacterClass:
    """Strings made of one class of characters, and the bits a character from which they look random."""

    name: str
    pattern: str
    bits: float


#: Strings of key-like characters, without the slashes that follow the colon of a URL; the first
#: class that holds the whole string judges it.
CANDIDATE = r"(?!(?<=:)//|(?<=:/)/)[A-Za-z0-9+/_=-]{20,}"
CLASSES = (
    # A prefix such as ghp_ names the kind of key.
    CharacterClass("hex", r"^(?:[a-z_]*_)?[0-9a-fA-F]{20,}$", 2.8),
    CharacterClass("key", r"^[A-Za-z0-9+/_=-]+$", 3.7),
)
WINDOW = 20
#: Strings that any of these matches as a whole are no secrets, however they score.
ALLOWED = (
    r"^[^0-9]*$",  # no digit: words, paths and rulers
    r"^[0-9_+=/-]*$",  # numbers, dates and telephone numbers
)
#: Parts that stand in for a value. They are left out, and the rest of the string is judged.
STAND_INS = r"(?i)example|placeholder|x{4,}"
#: Numbers that are added up at once, and characters of a text that are searched for a place in it.
BLOCK = 64
STRETCH = 4096
#: Long strings are judged in pieces of this many characters, each with the window before it.
PIECE = 512

SPAN = "array<struct<start:int,rank:int,end:int>>"


def running(amounts: Column, join: Callable[[Column, Column], Column] = lambda a, b: a + b) -> Column:
    """For each of some whole numbers: all earlier ones joined, by default summed, starting from 0.

    An array that grows by one entry is copied each time, so it grows within blocks only.
    """

    def plain(numbers: Column, start: Column) -> Column:
        step = lambda done, n: F.struct(
            join(done["at"], n).alias("at"), F.concat(done["before"], F.array(done["at"])).alias("before")
        )
        first = F.struct(start.alias("at"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(numbers, first, step, lambda x: x["before"])

    def by_block(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(BLOCK))
        blocks = F.transform(starts, lambda s: F.slice(numbers, s, BLOCK))
        return let(
            blocks,
            lambda parts: F.flatten(
                F.zip_with(parts, plain(F.transform(parts, lambda p: F.aggregate(p, F.lit(0), join)), F.lit(0)), plain)
            ),
        )

    return let(amounts, by_block)


def _places(text: Column, pattern: str, rank: int) -> Column:
    """All matches, left to right and not overlapping, as structs of start, rank, end and the string."""

    def place(gap_end: Column, string: Column) -> Column:
        start, end = gap_end["before"] + gap_end["gap"], gap_end["before"] + gap_end["gap"] + F.length(string)
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), string.alias("string"))

    def placed(found: Column) -> Column:
        # Text between matches and the matches themselves alternate, so their lengths give positions.
        gaps = F.transform(F.slice(F.split(text, pattern, -1), 1, F.size(found)), F.length)
        return let(
            gaps,
            lambda lengths: F.zip_with(
                F.arrays_zip(
                    lengths.alias("gap"),
                    running(F.zip_with(lengths, found, lambda gap, string: gap + F.length(string))).alias("before"),
                ),
                found,
                place,
            ),
        )

    empty = F.array().cast("array<struct<start:int,rank:int,end:int,string:string>>")
    return F.when(text.rlike(pattern), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)).otherwise(empty)


def _weight(n: Column) -> Column:
    """n log2 n, which is 0 for 0."""
    return n * F.log2(F.greatest(n, F.lit(1)))


def _count(string: Column, char: Column) -> Column:
    return F.length(string) - F.length(F.replace(string, char, F.lit("")))


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any window of a string of ASCII characters.

    A string shorter than the window has none and gives 0.
    """
    head = F.substring(string, 1, window)
    first = F.aggregate(
        F.array_distinct(F.split(head, "")), F.lit(0.0), lambda total, c: total + _weight(_count(head, c))
    )

    def slide(state: Column, at: Column) -> Column:
        # The window begins at `at`; its first character leaves, and the one after it enters.
        seen = F.struct(
            F.substr(string, at, F.lit(window)).alias("now"),
            F.substr(string, at, F.lit(1)).alias("leaving"),
            F.substr(string, at + window, F.lit(1)).alias("entering"),
        )
        counts = lambda x: F.struct(
            _count(x["now"], x["leaving"]).alias("leaving"), _count(x["now"], x["entering"]).alias("entering")
        )
        change = lambda n: _weight(n["leaving"] - 1) - _weight(n["leaving"]) + _weight(n["entering"] + 1) - _weight(n["entering"])
        changed = let(seen, lambda x: F.when(x["leaving"] == x["entering"], 0.0).otherwise(let(counts(x), change)))
        return let(
            state["total"] + changed,
            lambda total: F.struct(total.alias("total"), F.least(state["least"], total).alias("least")),
        )

    steps = F.when(F.length(string) > window, F.sequence(F.lit(1), F.length(string) - window)).otherwise(
        F.array().cast("array<int>")
    )
    # Entropy is log2(window) - total / window: the lowest total has the highest entropy.
    lowest = F.aggregate(steps, F.struct(first.alias("total"), first.alias("least")), slide, lambda x: x["least"])
    bits = F.log2(F.lit(window)) - lowest / window
    return F.when(F.length(string) >= window, bits).otherwise(0.0)


def looks_random(string: Column) -> Column:
    """Whether a candidate string, without its stand-ins, has a window as random as its class demands."""

    def judge(rest: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(rest), F.lit(1)), F.lit(PIECE))
        pieces = F.transform(starts, lambda s: F.substr(rest, s, F.lit(PIECE + WINDOW - 1)))
        needed = F.coalesce(*[F.when(rest.rlike(c.pattern), F.lit(c.bits)) for c in CLASSES])
        # Entropy can't exceed that of as many characters in equal shares.
        varied = lambda piece, bits: F.log2(F.size(F.array_distinct(F.split(piece, "")))) >= bits
        random = lambda bits: F.exists(pieces, lambda piece: varied(piece, bits) & (highest_entropy(piece) >= bits))
        allowed = F.lit(False)
        for pattern in ALLOWED:
            allowed = allowed | rest.rlike(pattern)
        return ~allowed & F.coalesce(let(needed, random), F.lit(False))

    return let(F.regexp_replace(string, STAND_INS, ""), judge)


def _long_enough(form: Form) -> Callable[[Column], Column]:
    return lambda place: F.length(F.regexp_extract(place["string"], form.pattern, form.value)) >= form.least


def find(text: Column, forms: Sequence[Form] = FORMS) -> tuple[Column, Column]:
    """Spans of the known forms, and all candidate strings that no known span covers."""
    content = F.coalesce(text, F.lit(""))
    known = F.concat(*[F.filter(_places(content, f.pattern, i), _long_enough(f)) for i, f in enumerate(forms)])
    return F.array_sort(known), _places(content, CANDIDATE, len(forms))


def _bare(places: Column) -> Column:
    return F.transform(places, lambda p: F.struct(p["start"], p["rank"], p["end"])).cast(SPAN)


def _random(known: Column, candidates: Column, n_forms: int) -> Column:
    """Candidates that look random and that no known span covers."""

    def uncovered(rest: Column, spans: Column) -> Column:
        # Spans of one form don't overlap, so only the last one that begins no later can cover a string.
        def covers(place: Column) -> Column:
            def halve(range_: Column, _: Column) -> Column:
                middle = F.ceil((range_["low"] + range_["high"]) / 2).cast("int")
                early = F.get(spans, middle - 1)["start"] <= place["start"]
                return F.struct(
                    F.when(early, middle).otherwise(range_["low"]).alias("low"),
                    F.when(early, range_["high"]).otherwise(middle - 1).alias("high"),
                )

            steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(spans) + 1)).cast("int"))
            last = F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.size(spans).alias("high")), halve, lambda x: x["low"])
            return F.coalesce(F.get(spans, last - 1)["end"] >= place["end"], F.lit(False))

        return F.when(F.size(spans) > 0, F.filter(rest, lambda place: ~covers(place))).otherwise(rest)

    for rank in range(n_forms):
        of_form = F.filter(known, lambda k, rank=rank: k["rank"] == rank)
        candidates = let(F.struct(candidates.alias("rest"), of_form.alias("spans")), lambda x: uncovered(x["rest"], x["spans"]))
    return F.filter(candidates, lambda c: looks_random(c["string"]))


def all_spans(text: Column, forms: Sequence[Form] = FORMS) -> Column:
    """Known and random spans of a text in one array, by start; empty for a null text."""
    known, candidates = find(text, forms)
    return F.array_sort(F.concat(_bare(known), _bare(_random(known, candidates, len(forms)))))


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", forms: Sequence[Form] = FORMS) -> DataFrame:
    """Every secret of every text: the id, ``known`` and ``random`` spans (start, rank, end).

    ``rank`` counts the forms in their order, and a random string comes after all of them. A
    random string that a known span covers isn't listed again. A null or empty text has no
    spans. Repeated rows give repeated results; columns other than the two are left out.
    """
    known, candidates = find(F.col(text), forms)
    found = docs.select(F.col(doc_id), known.alias("_known"), candidates.alias("_candidates"))
    random = _random(F.col("_known"), F.col("_candidates"), len(forms))
    return found.select(doc_id, _bare(F.col("_known")).alias("known"), _bare(random).alias("random"))


def written(spans: Column, forms: Sequence[Form] = FORMS) -> Column:
    """Spans as text: kind:start:end, by start and then rank, joined by commas."""
    kinds = F.array(*[F.lit(f.kind) for f in forms], F.lit("random"))
    one = lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])
    return F.array_join(F.transform(F.array_sort(spans), one), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by a mark; spans that touch or overlap share one."""

    def cut(parts: Column) -> Column:
        """Text from one place to another, looked up in the stretches that hold it."""
        stretches, found = parts["stretches"], parts["spans"]

        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / STRETCH).cast("int")
            held = F.array_join(F.slice(stretches, first + 1, F.floor(end / STRETCH).cast("int") - first + 1), "")
            return F.substr(held, start - first * STRETCH + 1, end - start)

        def piece(span: Column, before: Column) -> Column:
            gap = F.when(span["start"] > before, F.concat(between(before, span["start"]), F.lit(mark)))
            return gap.when((before == 0) & (span["start"] == 0), F.lit(mark)).otherwise("")

        ends = F.transform(found, lambda s: s["end"])
        rest = between(F.array_max(ends), parts["size"])
        return F.concat(F.array_join(F.zip_with(found, running(ends, lambda a, b: F.greatest(a, b)), piece), ""), rest)

    def marked(found: Column) -> Column:
        starts = F.sequence(F.lit(0), F.length(text), F.lit(STRETCH))
        parts = F.struct(
            F.transform(starts, lambda s: F.substr(text, s + 1, F.lit(STRETCH))).alias("stretches"),
            F.array_sort(found).alias("spans"),
            F.length(text).alias("size"),
        )
        return F.when(F.size(found) > 0, let(parts, cut)).otherwise(text)

    return let(spans, marked)

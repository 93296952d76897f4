"""Fill-in-the-middle texts: cut a text into prefix, middle and suffix, and show the middle last.

Every character gets a class: inside a word, end of a word, blank, line break, or end of the text.
A wavelet matrix over the classes counts those of any kind before any place, so the number of
words or lines up to a place is a sum of such counts. A cut after a given number of them is found by bisection.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

INSIDE, WORD_END, BLANK, LINE_BREAK, TEXT_END = range(5)
#: Classes of the characters that end a unit. White space belongs to the word after it, or is a unit at the text's end.
UNITS = {"word": (WORD_END, TEXT_END), "line": (LINE_BREAK, TEXT_END)}
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPACES = (0x20, *range(0x09, 0x0E))
#: Characters for which one total is kept; those after it are counted bit by bit.
BLOCK = 512


def classes(text: str) -> np.ndarray:
    """Class of every character (code point) of a text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    white = np.isin(codes, SPACES)
    found = np.where(white, np.where(codes == 0x0A, LINE_BREAK, BLANK), INSIDE).astype(np.uint8)
    found[:-1][~white[:-1] & white[1:]] = WORD_END
    found[-1:] = TEXT_END
    return found


class WaveletMatrix:
    """Counts of each symbol before any place of a sequence, in about one bit a symbol and level."""

    def __init__(self, symbols: np.ndarray, bits: int = 3):
        self.size, self.levels = len(symbols), []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.pad(packed, (0, -len(packed) % (BLOCK // 8) + BLOCK // 8))
            blocks = np.bitwise_count(packed.reshape(-1, BLOCK // 8)).sum(axis=1, dtype=np.int64)
            before = np.concatenate([[0], np.cumsum(blocks)])
            self.levels.append((bit, packed, before, self.size - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, upto: int) -> int:
        block, rest = divmod(upto, BLOCK)
        bits = int.from_bytes(packed[block * BLOCK // 8 : (block + 1) * BLOCK // 8].tobytes(), "little")
        return int(before[block]) + (bits & (1 << rest) - 1).bit_count()

    def rank(self, symbol: int, upto: int) -> int:
        """How often a symbol occurs among the first ``upto``."""
        start, end = 0, upto
        for bit, packed, before, zeros in self.levels:
            a, b = self._ones(packed, before, start), self._ones(packed, before, end)
            start, end = (zeros + a, zeros + b) if symbol >> bit & 1 else (start - a, end - b)
        return end - start


class Units:
    """The words or lines of a text: how many there are, and where each ends."""

    def __init__(self, text: str, unit: str = "word"):
        self.ends, self.matrix = UNITS[unit], WaveletMatrix(classes(text))
        self.count = self.upto(self.matrix.size)

    def upto(self, place: int) -> int:
        return sum(self.matrix.rank(c, place) for c in self.ends)

    def end(self, n: int) -> int:
        """Characters that the first ``n`` units take."""
        low, high = n and n - 1, self.matrix.size if n else 0
        while low < high:
            middle = (low + high) // 2
            if self.upto(middle) < n:
                low = middle + 1
            else:
                high = middle
        return low


def rearrange(
    text: Column, key: Column, seed: int = 42, changed: int = 50, suffix_first: int = 80, unit: str = "word"
) -> Column:
    """Struct of ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output`` text.

    A hash of ``seed`` and ``key`` decides everything, so equal keys are cut alike and reruns agree.
    ``changed`` per cent of the texts are rearranged; of these, ``suffix_first`` per cent begin with
    the suffix (form ``spm``) and the others with the prefix (``psm``). Cuts lie between units, and
    any part may be empty. Other texts keep the form ``plain``, with null in place of the lengths. So do empty
    texts and those that hold one of the marks. A null text counts as empty, a null key as empty text.
    """

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, keys in batches:
            yield _table([_one(t or "", k or "") for t, k in zip(texts, keys)])

    def _one(body: str, name: str) -> tuple:
        digest = hashlib.sha256(f"{seed}:{name}".encode()).digest()
        one, two, three, four = (int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4))
        units = Units(body, unit)
        marked = any(mark in body for mark in (PREFIX, SUFFIX, MIDDLE))
        if not body or marked or three % 100 >= changed:
            return units.count, "plain", None, None, body
        first, second = (units.end(n) for n in sorted((one % (units.count + 1), two % (units.count + 1))))
        prefix, middle, suffix = body[:first], body[first:second], body[second:]
        if four % 100 < suffix_first:
            form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
        else:
            form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
        return units.count, form, len(prefix), len(middle), output

    def _table(rows: Sequence[tuple]) -> pd.DataFrame:
        columns = dict(zip(("n", "form", "prefix_chars", "middle_chars", "output"), zip(*rows)))
        frame = pd.DataFrame({name: pd.Series(values, dtype=object) for name, values in columns.items()})
        return frame.astype({"n": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    return run.asNondeterministic()(text, key.cast("string"))  # so that the optimizer keeps one call


def restore(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` was given. Marks don't occur within the parts, so they tell them apart."""
    after = lambda mark: F.substring_index(output, mark, -1)
    before = lambda part, mark: F.substring_index(part, mark, 1)
    prefix = F.when(form == "psm", before(after(PREFIX), SUFFIX)).otherwise(before(after(PREFIX), MIDDLE))
    suffix = F.when(form == "psm", before(after(SUFFIX), MIDDLE)).otherwise(before(after(SUFFIX), PREFIX))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, after(MIDDLE), suffix))

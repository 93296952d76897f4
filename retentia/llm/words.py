"""Words of many texts at once, as 64-bit hashes in numpy.

A word is a maximal run of bytes other than the ASCII white space 0x20 and 0x09-0x0D, after
A-Z became a-z. UTF-8 never uses those bytes inside a character, so bytes and characters give
the same words. Hashes stand for words in counts and set operations; two different words share
one with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# One more than the lower-cased byte, so that a zero byte counts too.
_VALUE = np.arange(1, 257, dtype=np.uint64)
_VALUE[ord("A") : ord("Z") + 1] += np.uint64(32)
#: Bytes hashed at once; texts beyond it are cut at white space where there is any.
BLOCK_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_cache: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > BLOCK_BYTES + 2:  # one long text; its tables are not worth keeping
        return _powers(_BASE, n), _powers(_INVERSE, n)
    if not _cache:
        _cache["up"], _cache["down"] = _powers(_BASE, BLOCK_BYTES + 2), _powers(_INVERSE, BLOCK_BYTES + 2)
    return _cache["up"], _cache["down"]


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in an array of bytes, and the offset at which each begins."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts


def words_of_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, and n + 1 offsets: text i has words offsets[i]:offsets[i + 1]."""
    hashes, counts, group, size = [], np.zeros(len(texts), np.int64), [], 0

    def flush() -> None:
        data = np.frombuffer(b" ".join(texts[i] for i in group), np.uint8)
        h, starts = hash_words(data)
        ends = np.cumsum([len(texts[i]) + 1 for i in group])
        counts[group] = np.diff(np.searchsorted(starts, ends), prepend=0)
        hashes.append(h)

    for i, text in enumerate(texts):
        if group and size + len(text) > BLOCK_BYTES:
            flush()
            group, size = [], 0
        group.append(i)
        size += len(text) + 1
    if group:
        flush()
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.concatenate([[0], np.cumsum(counts)])


def slices(batches: Iterator[pa.RecordBatch], text: int, most: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, so that memory has a bound.

    ``text`` is the number of the text column. One long text may exceed the bound alone.
    """
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            held = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, held + most, "right")))
            yield batch.slice(start, end - start)
            start = end

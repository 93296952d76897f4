"""Columns of numbers dealt to tasks by part, as a few compressed packets instead of many rows.

A packet is an Arrow stream with the entries that one task sends to one part. Values that repeat
are written once, so an entry takes a few bytes on disk.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa


def groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each entry's group of equal values, and the place of each group's first entry."""
    at, found = pd.factorize(values)
    # Groups are numbered as they appear, so a group begins where the highest number so far rises.
    return at, np.flatnonzero(np.diff(np.maximum.accumulate(at), prepend=-1)) if len(found) else np.zeros(0, np.int64)


def sums_of(at: np.ndarray, amounts: np.ndarray) -> np.ndarray:
    """Whole sum of the amounts of each group."""
    return np.bincount(at, amounts).astype(np.int64)


def _coded(values: np.ndarray) -> pa.Array:
    at, found = pd.factorize(values)
    return pa.DictionaryArray.from_arrays(pa.array(at.astype(np.min_scalar_type(len(found)))), pa.array(found))


def pack(columns: dict[str, np.ndarray]) -> bytes:
    table = pa.table({name: _coded(values) for name, values in columns.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(packets: list[bytes], columns: dict[str, type]) -> list[np.ndarray]:
    """The given columns, with their types, of all packets one after the other."""
    found: list[list[np.ndarray]] = [[np.zeros(0, kind)] for kind in columns.values()]
    for packet in packets:
        table = pa.ipc.open_stream(packet).read_all()
        for values, name in zip(found, columns):
            for chunk in table.column(name).chunks:
                values.append(chunk.dictionary.to_numpy()[chunk.indices.to_numpy()])
    return [np.concatenate(values) for values in found]


def deal(part: np.ndarray, columns: dict[str, np.ndarray], name: str = "packet") -> dict[str, pa.Array]:
    """One packet for each part that any entry goes to, as columns ``part`` and ``name``. Entries keep their order."""
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    rows = np.split(order, starts[1:]) if len(found) else []
    packets = [pack({key: values[at] for key, values in columns.items()}) for at in rows]
    return {"part": pa.array(found, pa.int32()), name: pa.array(packets, pa.binary())}


def filled(types: pa.Schema, columns: dict[str, pa.Array | np.ndarray]) -> pa.RecordBatch:
    """Rows of the given types. Columns that are not given are null."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in types], schema=types
    )

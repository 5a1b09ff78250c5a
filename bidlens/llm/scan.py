"""Text scans in Arrow batches: each task reads whole texts slice by slice and
appends result columns, so memory is bounded by a slice and not by a table."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from bidlens.session import new_run_dir

SLICE_BYTES = 2 << 20
# Hashing words takes some 50 bytes of memory per byte of text, for so much text at once.
STRETCH_BYTES = 1 << 19

# White space inside ASCII: space and the control characters from tab to
# carriage return. Everything else belongs to a word.
SPACES = [0x20, *range(0x09, 0x0E)]

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def release_memory() -> None:
    """Gives freed memory back to the system at the end of a task; Python
    workers that go on to other tasks would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def byte_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows holding about ``size`` bytes of text each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def append_columns(docs: DataFrame, column: str, fields: list[T.StructField],
                   compute: Callable[..., list], drop: tuple[str, ...] = (),
                   also: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with the ``fields`` that ``compute`` derives from the texts in
    ``column``. ``compute`` gets an Arrow array (nulls included), then those of
    the columns in ``also``, and returns one array or list per field. A field
    replaces an input column of its name; columns in ``drop`` are read but not
    returned."""
    new = [f.name for f in fields]
    gone = {n.lower() for n in new} | {n.lower() for n in drop}
    kept = [i for i, c in enumerate(docs.columns) if c.lower() not in gone]
    lower = [c.lower() for c in docs.columns]
    at, more = lower.index(column.lower()), [lower.index(c.lower()) for c in also]
    schema = T.StructType([docs.schema[i] for i in kept] + fields)

    def scan(batches):
        from pyspark.sql.pandas.types import to_arrow_schema
        types = [f.type for f in to_arrow_schema(T.StructType(fields))]
        for batch in batches:
            for part in byte_slices(batch.rename_columns([str(i) for i in range(batch.num_columns)]), str(at)):
                made = [x if isinstance(x, pa.Array) else pa.array(x, type=t)
                        for x, t in zip(compute(part.column(at), *[part.column(i) for i in more]), types)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in kept] + made, names=schema.names)
                del made
        release_memory()

    return docs.mapInArrow(scan, schema)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet in the session's shared folder and read again:
    lost executors do not repeat the work, and Spark knows the size when it
    chooses a join."""
    path = new_run_dir(df.sparkSession, f"{job}-{uuid.uuid4().hex[:6]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and ends
    (nulls are empty)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, starts, data = texts.buffers()
    offsets = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0]) if len(texts) else 0
    if not size:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8, size, int(offsets[0])), offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64-bit result."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


# One 64-bit value per byte; in the second table A-Z have those of a-z.
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_FOLDED = _VALUES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


def word_bytes(separators: list[int]) -> np.ndarray:
    table = np.ones(256, bool)
    table[separators] = False
    return table


@dataclass
class Words:
    """The words of several texts: hashes, where each text's words start (and
    the last one's end), and the words' bytes in ``data``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    data: np.ndarray


def find_words(texts: pa.Array, in_word: np.ndarray, fold: bool = True) -> Words:
    """All words of all texts with 64-bit hashes, equal for A-Z and a-z if
    ``fold``. ``in_word`` marks the bytes words consist of. Works through
    bounded stretches of bytes, so one huge text is no problem."""
    data, offsets = utf8(texts)
    values = _FOLDED if fold else _VALUES
    first = in_word[data]
    first[1:] &= ~in_word[data[:-1]]
    begin = offsets[:-1][offsets[:-1] < data.size]
    first[begin] = in_word[data[begin]]
    heads = np.flatnonzero(first)
    hashes, lengths = np.empty(heads.size, np.uint64), np.empty(heads.size, np.int64)
    at = 0
    while at < heads.size:  # stretches end where a word starts
        end = max(at + 1, int(np.searchsorted(heads, heads[at] + STRETCH_BYTES)))
        low, high = int(heads[at]), int(heads[end]) if end < heads.size else data.size
        part = data[low:high]
        used = np.flatnonzero(in_word[part])
        word = np.searchsorted(used, heads[at:end] - low)
        length = np.diff(word, append=used.size)
        place = np.arange(used.size) - np.repeat(word, length)
        powers = np.multiply.accumulate(np.full(int(length.max()), _MULTIPLIER, np.uint64))
        hashes[at:end] = mix(np.add.reduceat(values[part[used]] * powers[place], word) + length.astype(np.uint64))
        lengths[at:end] = length
        at = end
    return Words(hashes, np.searchsorted(heads, offsets), heads, lengths, data)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``lengths`` of them."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if ends.size else 0) + np.repeat(starts - ends + lengths, lengths)


def lists(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)

"""Whole texts as flat byte arrays: words, word hashes and word shingles.

The functions work on Arrow string columns without making a Python string per
text or word.  A word is a run of bytes other than ASCII white space; A-Z
count as a-z.  Texts are handled in slices of bounded size, so memory follows
the largest single text, not the batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: One random 64-bit value for each byte; capitals share their small letter's, white space has none.
_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]

#: White space and ASCII punctuation, for words without their punctuation.
PUNCTUATION = SPACE.copy()
PUNCTUATION[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True

_POWERS = np.multiply.accumulate(np.full(1 << 16, _ODD))
_HIGH_POWERS = np.multiply.accumulate(np.full(1 << 15, _POWERS[-1]))


Batches = Iterator[pa.RecordBatch]


def tidy(function: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``function``, after which a worker gives freed memory back to the system.

    Spark keeps workers between stages, so what one stage no longer needs would else count against the next.
    """

    def run(batches: Batches) -> Batches:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
        if trim:
            trim(0)

    return run


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and each row's start (one more entry than rows); null is empty."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = column.fill_null("") if column.null_count else column
    _, ends, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(ends, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end
        row = end


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of at most ``size`` bytes together (or one longer text): first row, bytes, starts."""
    data, offsets = flat_text(column)
    for row, end in _ranges(offsets, size):
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]


def batch_slices(batch: pa.RecordBatch, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batch cut into rows whose texts have at most ``size`` bytes together (or one longer text)."""
    for row, end in _ranges(flat_text(batch.column("text"))[1], size):
        yield batch.slice(row, end - row)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return (values ^ (values >> np.uint64(29))) * _ODD ^ (values >> np.uint64(31))


def _hash_block(data: np.ndarray, text_starts: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = ~gaps[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[text_starts] = inside[text_starts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)
    weight = _POWERS[place & 0xFFFF]
    if lengths.max() > 1 << 16:
        high = place >> 16
        weight = np.where(high > 0, weight * _HIGH_POWERS[high - 1], weight)
    return starts, mixed(np.add.reduceat(np.where(gaps, np.uint64(0), _VALUES)[data[starts[0] :]] * weight, starts - starts[0]))


def word_hashes(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE, block: int = SLICE_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, each text's first word (one more entry than texts), and each word's first byte.

    ``gaps`` marks the bytes that separate words.
    """
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = len(data)
        if end - at > block:  # cut a long run of text after white space, as near the block's size as there is any
            cuts = np.flatnonzero(gaps[data[at : at + block]])
            if len(cuts):
                end = at + int(cuts[-1]) + 1
            else:
                rest = gaps[data[at + block :]]
                end = at + block + int(rest.argmax()) + 1 if rest.any() else len(data)
        inner = offsets[(offsets >= at) & (offsets < end)] - at
        s, h = _hash_block(data[at:end], inner, gaps)
        starts.append(s + at)
        hashes.append(h)
        at = end
    first = np.concatenate(starts) if starts else np.empty(0, np.int64)
    return np.concatenate(hashes) if hashes else np.empty(0, np.uint64), np.searchsorted(first, offsets), first


def windows(hashes: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every ``k`` consecutive words within a text, and the flat position of its first word."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total = total * _ODD + hashes[i : i + n]
    lengths = np.diff(offsets)
    last = np.repeat(offsets[1:], lengths)[:n]
    at = np.flatnonzero(np.arange(n) + k <= last)
    return mixed(total[at]), at


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int) -> list[np.ndarray]:
    """Each text's distinct ``k``-word shingles as sorted hashes; a shorter text is one shingle, no words none."""
    hashes, words, _ = word_hashes(data, offsets)
    shingles, at = windows(hashes, words, k)
    bounds = np.searchsorted(at, words)
    sets = []
    for i in range(len(words) - 1):
        if words[i + 1] - words[i] >= k:
            sets.append(np.unique(shingles[bounds[i] : bounds[i + 1]]))
        elif words[i + 1] > words[i]:
            total = np.array([words[i + 1] - words[i]], np.uint64)
            for h in hashes[words[i] : words[i + 1]]:
                total = total * _MIX + h
            sets.append(mixed(total))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Re-cut a stream sorted by ``key`` so that no run of equal keys crosses from one table to the next."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and keys[0] == keys[-1] == held[-1].column(key)[-1].as_py():
            held.append(batch)
            continue
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if held or cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def add_from_text(docs: DataFrame, fields: str, compute: Callable[[pa.Array], dict[str, pa.Array]], keep_text: bool = True) -> DataFrame:
    """``docs`` with columns that ``compute`` derives from the column of texts, batch by batch.

    ``fields`` declares the new columns (DDL); columns of ``docs`` with their
    names are replaced.  Without ``keep_text`` the texts are not sent back.
    """
    added = StructType.fromDDL(fields)
    docs = docs.drop(*added.names).withColumn("text", F.col("text").cast("string"))
    kept = StructType([f for f in docs.schema.fields if keep_text or f.name != "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_slices(batch):
                columns = {name: rows.column(name) for name in kept.names}
                yield pa.record_batch(columns | compute(rows.column("text")))

    return docs.mapInArrow(tidy(run), StructType(kept.fields + added.fields))

"""A bit table of fixed size that tells which numbers cannot be in a set, however large the set is.

It lets tasks drop most rows before a join.  It may let a few more through,
which the join then drops.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.text import mixed, tidy

TABLE_BITS = 26
#: Bits that one bitmap of Spark's bitmap functions holds.
_BITMAP = 32_768


def _places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number's two places in the table; numbers must be hashes."""
    shift = np.uint64(64 - TABLE_BITS)
    return values >> shift, mixed(values) >> shift


def _all_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        both = np.concatenate(_places(batch.column(0).to_numpy().view(np.uint64)))
        yield pa.record_batch({"place": pa.array(np.unique(both).astype(np.int64))})


def bit_table(hashes: DataFrame) -> np.ndarray:
    """The table (8 MB) of the 64-bit hashes in the only column of ``hashes``."""
    places = hashes.mapInArrow(tidy(_all_places), "place long")
    maps = places.groupBy(F.floor(F.col("place") / _BITMAP).alias("part")).agg(F.bitmap_construct_agg(F.col("place") % _BITMAP).alias("bits"))
    table = np.zeros((1 << TABLE_BITS) // 8, np.uint8)
    for row in maps.toLocalIterator():
        table[row.part * _BITMAP // 8 : (row.part + 1) * _BITMAP // 8] = np.frombuffer(row.bits, np.uint8)
    return table


def maybe_in(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash can be in the table's set: true for all that are, and for few others."""
    hit = np.ones(len(hashes), bool)
    for places in _places(hashes):
        hit &= (table[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return hit

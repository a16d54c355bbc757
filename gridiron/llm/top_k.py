"""Exact top-k search by inner product, block at a time.

Vectors are kept in blocks of alike ones: they are sorted by the sides of some
random planes on which they lie.  For each dimension a block
knows its largest and smallest component, which bounds the score that any of
its vectors can reach with a query.  A query visits blocks in the order of
their bounds and stops when the next bound is below its k-th best score, so the result
is exact whatever is skipped.

The blocks are files in a folder that every executor mounts.  A task holds a
few queries, the bounds of a stretch of blocks and one block at a time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.llm.text import tidy
from gridiron.llm.token_files import mounted_path

#: Vectors of a block, and queries that a task answers together.
BLOCK, QUERIES = 256, 128
#: Random planes by which vectors are sorted.
PLANES = 16


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of every component; null for a vector that is null or has a null or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors go on with zeros."""
    out = np.zeros((len(lists), width), np.int64)
    sizes = np.diff(lists.offsets.to_numpy())
    out[np.repeat(np.arange(len(lists)), sizes), np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def _sides(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add ``sides``, one bit for each plane; alike vectors have the same or nearly the same."""
    planes = np.random.default_rng(11).standard_normal((width, PLANES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (_matrix(batch.column("numbers"), width) @ planes > 0) @ (1 << np.arange(PLANES))
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "numbers": batch.column("numbers"), "sides": pa.array(sides.astype(np.int64))})

    return run


def _write(path: str, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, own = TaskContext.get().partitionId(), uuid.uuid4().hex
        name = f"{path}/part-{part:05d}"
        ids, highs, lows = [], [], []
        held = np.empty((0, width), np.int64)

        with open(f"{name}.vectors-{own}", "wb") as out:
            def flush(rows: np.ndarray) -> None:
                for at in range(0, len(rows), BLOCK):
                    block = rows[at : at + BLOCK]
                    highs.append(block.max(axis=0))
                    lows.append(block.min(axis=0))
                    out.write(block.tobytes())

            for batch in batches:
                ids.append(batch.column("vec_id").to_numpy())
                held = np.concatenate([held, _matrix(batch.column("numbers"), width)])
                full = len(held) // BLOCK * BLOCK
                flush(held[:full])
                held = held[full:]
            flush(held)
        if not ids:
            os.remove(f"{name}.vectors-{own}")
            return
        np.concatenate(ids).tofile(f"{name}.ids-{own}")
        np.stack([highs, lows]).tofile(f"{name}.bounds-{own}")
        for suffix in ("ids", "bounds", "vectors"):
            os.replace(f"{name}.{suffix}-{own}", f"{name}.{suffix}")
        yield pa.record_batch({"part": pa.array([part]), "blocks": pa.array([len(highs)])})

    return run


def _product(queries: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Exact integer inner products, through floating point where its 53 bits hold them."""
    if float(np.abs(queries).max(initial=0)) * float(np.abs(block).max(initial=0)) * block.shape[1] < 2**53:
        return (queries.astype(np.float64) @ block.astype(np.float64).T).astype(np.int64)
    return queries @ block.T


class _Best:
    """The k best vectors so far of some queries: higher score first, then smaller id."""

    def __init__(self, count: int, k: int):
        self.k = k
        self.scores = np.full((count, k), np.iinfo(np.int64).min)
        self.ids = np.full((count, k), np.iinfo(np.int64).max)
        self.filled = np.zeros(count, np.int64)

    def kth(self) -> np.ndarray:
        """Each query's k-th best score; the lowest number while it has fewer."""
        return np.where(self.filled >= self.k, self.scores[:, -1], np.iinfo(np.int64).min)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        if self.filled[query] >= self.k:
            near = scores >= self.scores[query, -1]
            scores, ids = scores[near], ids[near]
        if len(ids):
            has = int(min(self.filled[query], self.k))
            scores, ids = np.append(self.scores[query, :has], scores), np.append(self.ids[query, :has], ids)
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores[query, : len(order)], self.ids[query, : len(order)], self.filled[query] = scores[order], ids[order], len(order)


def _search(path: str, parts: list[int], width: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def answer(own: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
        best = _Best(len(own), k)
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        for part in parts:
            name = f"{path}/part-{part:05d}"
            ids = np.memmap(f"{name}.ids", np.int64, "r")
            vectors = np.memmap(f"{name}.vectors", np.int64, "r").reshape(len(ids), width)
            highs, lows = np.memmap(f"{name}.bounds", np.int64, "r").reshape(2, -1, width)
            bounds = _product(up, highs) + _product(down, lows)
            order = np.argsort(-bounds, axis=1, kind="stable")
            for step in range(bounds.shape[1]):
                turn = order[:, step]
                open_ = np.flatnonzero(bounds[np.arange(len(own)), turn] >= best.kth())
                if not len(open_):
                    break
                for block in np.unique(turn[open_]):
                    asking = open_[turn[open_] == block]
                    rows = slice(block * BLOCK, (block + 1) * BLOCK)
                    names = np.asarray(ids[rows])
                    for query, scores in zip(asking, _product(queries[asking], np.asarray(vectors[rows]))):
                        other = names != own[query]
                        best.add(query, scores[other], names[other])
        rows, ranks = np.nonzero(np.arange(k)[None] < best.filled[:, None])
        return pa.record_batch(
            {
                "query_id": pa.array(own[rows]),
                "rank": pa.array((ranks + 1).astype(np.int32)),
                "vec_id": pa.array(best.ids[rows, ranks]),
                "score": pa.array(best.scores[rows, ranks]),
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, QUERIES):
                some = batch.slice(at, QUERIES)
                yield answer(some.column("vec_id").to_numpy(), _matrix(some.column("numbers"), width))

    return run


def top_k(vectors: DataFrame, is_query: Column, folder: str, k: int = 10) -> DataFrame:
    """For each row of ``vectors(vec_id, numbers)`` with ``is_query``, the k others of highest inner product.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal
    scores rank by smaller vec_id, and a query with fewer than k others gets them all.

    * Rows with a null vec_id or null ``numbers`` take no part.
    * A vector shorter than the longest counts as going on with zeros.
    * Rows that repeat a vec_id are candidates and queries each, but never of one another.
    * Scores must fit 64 bits.
    * ``folder`` must be new and mounted at the same path on every machine.
    """
    path = mounted_path(folder)
    os.makedirs(path)
    rows = vectors.where("vec_id IS NOT NULL AND numbers IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("numbers").cast("array<long>").alias("numbers"))
    width = rows.agg(F.max(F.size("numbers"))).first()[0] or 1
    sided = rows.mapInArrow(tidy(_sides(width)), "vec_id long, numbers array<long>, sides long")
    parts = sided.repartitionByRange("sides", "vec_id").sortWithinPartitions("sides", "vec_id").mapInArrow(tidy(_write(path, width)), "part long, blocks long").collect()
    queries = rows.where(is_query)
    queries = queries.repartition(queries.count() // QUERIES + 1)
    return queries.mapInArrow(tidy(_search(path, sorted(p.part for p in parts), width, k)), "query_id long, rank int, vec_id long, score long")

"""Benchmark items found in documents, by greedy string tiling.

Documents that share a five-word seed with a test item are compared with it
word by word: the longest run of words that both have and that no earlier tile
covers becomes a tile, again and again.  A document holds an item when tiles
cover enough of the item, in whatever order its parts appear.

A bit table of fixed size, built from the seeds of all items, lets each task
pass over documents that share none.  It may let a few more through; the join
on seeds that follows is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.bits import bit_table, maybe_in
from gridiron.llm.text import PUNCTUATION, text_slices, tidy, windows, word_hashes

#: Words of a seed; words of the shortest tile; share of an item's words that tiles must cover.
SEED_WORDS, TILE_WORDS, COVERAGE = 5, 3, 0.5
#: Items that a document is compared with together.
TOGETHER = 256

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def longest_tile(item: np.ndarray, text: np.ndarray, least: int) -> int:
    """Length of the longest run of words in both, 0 if shorter than ``least``; marked words match nothing."""
    low, high = 0, min(len(item), len(text))
    size = least
    while low < high:
        if len(_shared(item, text, size)[0]):
            low = size
        else:
            high = size - 1
        size = (low + high + 1) // 2
        if size < least:
            break
    return low


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(count, base, np.uint64)))


def _rolling(words: np.ndarray, size: int) -> np.ndarray:
    """The Karp-Rabin hash of every ``size`` consecutive words, from sums that run over all words once."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(words * _powers(_BASE, len(words) - 1), dtype=np.uint64))
    return (sums[size:] - sums[:-size]) * _powers(_INVERSE, len(words) - size)


def most_tiled(item: np.ndarray, runs: np.ndarray, least: int) -> int:
    """At most so many words of ``item`` can be tiled: those in runs of ``least`` words that are among a text's ``runs``."""
    at = np.flatnonzero(np.isin(_rolling(item, least), runs))
    return len(np.unique(at[:, None] + np.arange(least)))


def _shared(item: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``size`` words in ``item`` are also in ``text``, and one such place for each."""
    _, at, other = np.intersect1d(_rolling(item, size), _rolling(text, size), return_indices=True)
    order = np.argsort(at)
    return at[order], other[order]


def tiled_words(item: np.ndarray, text: np.ndarray, least: int = TILE_WORDS) -> int:
    """How many words of ``item`` greedy string tiling covers with runs of ``text`` of ``least`` words or more."""
    near = np.isin(text, item)
    # Words of the text that the item lacks can be in no tile; one stands for each run of them.
    text = text[near | np.append(True, near[:-1])].copy()
    item = item.copy()
    free = 1  # marks: words that occur once and so match nothing
    text[~np.isin(text, item)] = np.arange(free, free + (~np.isin(text, item)).sum(), dtype=np.uint64)
    free += len(text)
    covered = 0
    while (size := longest_tile(item, text, least)) >= least:
        for a, b in zip(*_shared(item, text, size)):
            if (item[a : a + size] == text[b : b + size]).all():
                covered += size
                for words, start in ((item, a), (text, b)):
                    words[start : start + size] = np.arange(free, free + size, dtype=np.uint64)
                    free += size
    return covered


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            words, first, _ = word_hashes(data, offsets, PUNCTUATION)
            seeds, at = windows(words, first, SEED_WORDS)
            bounds = np.searchsorted(at, first)
            own = [np.unique(seeds[a:b]) for a, b in zip(bounds, bounds[1:])]
            for item in np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SEED_WORDS)):  # a short item is its own seed
                short = words[first[item] : first[item + 1]]
                own[item] = windows(short, np.array([0, len(short)]), len(short))[0]
            yield pa.record_batch(
                {
                    "item_id": batch.column("item_id").slice(row, len(first) - 1),
                    "item_words": pa.array([words[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()),
                    "seeds": pa.array([s.view(np.int64) for s in own], pa.list_(pa.int64())),
                    "size": pa.array(np.minimum(np.diff(first), SEED_WORDS)),
                }
            )


def _suspects(table: np.ndarray, sizes: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents with a seed in the table, as hashed words, with those seeds; seeds have so many words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                words, first, _ = word_hashes(data, offsets, PUNCTUATION)
                seeds, owner = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
                for size in sizes:
                    some, at = windows(words, first, size)
                    hit = maybe_in(table, some)
                    seeds.append(some[hit])
                    owner.append(np.searchsorted(first, at[hit], "right") - 1)
                seeds, owner = np.concatenate(seeds), np.concatenate(owner)
                found = np.unique(owner)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(row + found)),
                        "doc_words": pa.array([words[first[i] : first[i + 1]].tobytes() for i in found], pa.binary()),
                        "seeds": pa.array([np.unique(seeds[owner == i]).view(np.int64) for i in found], pa.list_(pa.int64())),
                    }
                )

    return run


def _tile(coverage: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tile each document with its items, but for those that cannot be covered enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, words, items in zip(*(batch.column(name) for name in ("doc_id", "doc_words", "items"))):
                text = np.frombuffer(words.as_buffer(), np.uint64)
                runs, found = {}, []
                for item_id, item in ((i["item_id"], np.frombuffer(i["item_words"], np.uint64)) for i in items.as_py()):
                    least = min(TILE_WORDS, len(item))
                    if least not in runs:
                        runs[least] = np.unique(_rolling(text, least))
                    if most_tiled(item, runs[least], least) >= coverage * len(item):
                        found.append((doc_id.as_py(), item_id, tiled_words(item, text, least), len(item)))
                if found:
                    yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*found)], ["doc_id", "item_id", "tiled_words", "item_words"])

    return run


def contaminated(docs: DataFrame, benchmark: DataFrame, folder: str, coverage: float = COVERAGE) -> DataFrame:
    """Documents that hold items of ``benchmark(item_id, text)``, one row per document and item.

    Returns ``doc_id``, ``item_id``, ``tiled_words``, ``item_words`` and
    ``coverage``; documents without such an item are not in the result.
    Words are compared without case (A-Z) and ASCII punctuation.

    * Null and empty texts on either side match nothing.  Items of fewer than five words must appear whole.
    * Rows that repeat a doc_id or item_id are compared each; the best coverage counts.
    * Rows whose doc_id or item_id is null are left out.
    * ``folder`` must be new and on storage that all executors share.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items.mapInArrow(tidy(_items), "item_id long, item_words binary, seeds array<long>, size long").write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    table, sizes = bit_table(items.select(F.explode("seeds"))), [r.size for r in items.where("size > 0").select("size").distinct().collect()]
    texts.mapInArrow(tidy(_suspects(table, sizes)), "doc_id long, doc_words binary, seeds array<long>").write.parquet(f"{folder}/suspects")
    suspects = spark.read.parquet(f"{folder}/suspects")

    pairs = (
        suspects.select("doc_id", F.explode("seeds").alias("seed"))
        .join(items.select("item_id", F.explode("seeds").alias("seed")), "seed")
        .select("doc_id", "item_id")
        .distinct()
    )
    # A document's items are gathered in groups of bounded size, so its words travel once for each group.
    group = F.pmod(F.xxhash64("item_id"), F.lit(items.count() // TOGETHER + 1)).alias("group")
    gathered = pairs.join(items.select("item_id", "item_words"), "item_id").groupBy("doc_id", group).agg(F.collect_list(F.struct("item_id", "item_words")).alias("items"))
    tiled = gathered.join(suspects.select("doc_id", "doc_words"), "doc_id").select("doc_id", "doc_words", "items")
    tiled = tiled.mapInArrow(tidy(_tile(coverage)), "doc_id long, item_id long, tiled_words long, item_words long")
    best = tiled.groupBy("doc_id", "item_id").agg(F.max_by(F.struct("tiled_words", "item_words"), F.col("tiled_words") / F.col("item_words")).alias("best"))
    return best.select("doc_id", "item_id", "best.*", (F.col("best.tiled_words") / F.col("best.item_words")).alias("coverage")).where(F.col("coverage") >= coverage)

"""Approximate nearest neighbours by learned partitions.

On a bounded sample of vectors, the graph that links each vector to its nearest
ones is cut into parts of equal size with few links between them.  A small
classifier learns, from a vector, in which parts its neighbours lie.  It deals every vector
into its most probable part and sends each query to several, where all vectors
are compared with it exactly.  How many parts a query visits is measured on sample
vectors that the classifier has not seen.

Vectors of a part are kept in blocks, and so are the queries that visit it, so
a part of any size is searched block by block by many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.llm.text import tidy

#: Vectors on which parts are learned at most; all others are dealt by the classifier.
SAMPLE = 16_384
#: Vectors of a part if there are few enough for ``MOST_PARTS``.
PART, MOST_PARTS = 1024, 128
#: Vectors of a block, and queries that are compared with it together.
BLOCK, QUERIES = 2048, 256
#: Links of each vector in the graph, and the share of nearest neighbours that the visited parts should hold.
LINKS, RECALL = 10, 0.94
#: Passes over the sample, its rows in a step, and the size of a step.
PASSES, BATCH, RATE = 10, 256, 0.01


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that is not zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Rows of equal width, scaled by powers of two to components of at most 1; shorter vectors go on with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.repeat(np.arange(len(lists)), sizes), np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)] = lists.flatten().to_numpy()
    return np.ldexp(out, -np.frexp(np.abs(out).max(axis=1, initial=0))[1][:, None])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows * rows).sum(axis=1))[:, None]


def nearest_links(rows: np.ndarray, count: int) -> np.ndarray:
    """For each unit vector, the ``count`` others with the largest cosine, nearest first."""
    found = []
    for at in range(0, len(rows), 512):
        near = rows[at : at + 512] @ rows.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        some = np.argpartition(-near, count - 1, axis=1)[:, :count]
        found.append(np.take_along_axis(some, np.argsort(-np.take_along_axis(near, some, 1), axis=1), 1))
    return np.concatenate(found)


def balanced_parts(links: np.ndarray, parts: int, seed: int = 0) -> np.ndarray:
    """Cut a graph into ``parts`` (a power of two) of equal size, with few links between them.

    Each part is halved in turn.  Random values, averaged along the links again
    and again, become alike where vectors are well linked; the part is cut at
    their median.  Then vectors that have more links to the other half change
    places, as many from either side.
    """
    count, random = len(links), np.random.default_rng(seed)
    one, other = np.repeat(np.arange(count), links.shape[1]), links.ravel()
    one, other = np.append(one, other), np.append(other, one)
    label, made = np.zeros(count, np.int64), 1
    while made < parts:
        inside = label[one] == label[other]
        a, b = one[inside], other[inside]
        degree, sizes = np.maximum(np.bincount(a, minlength=count), 1), np.bincount(label, minlength=made)
        value = random.standard_normal(count)
        for _ in range(80):
            value += np.bincount(a, value[b], count) / degree
            value -= (np.bincount(label, value, made) / sizes)[label]
            value /= np.sqrt(np.bincount(label, value**2, made) / sizes)[label] + 1e-300
        order = np.lexsort((value, label))
        place = np.empty(count, np.int64)
        place[order] = np.arange(count) - np.repeat(sizes.cumsum() - sizes, sizes)
        half = place >= (sizes // 2)[label]
        for _ in range(20):
            gain = np.bincount(a, np.where(half[a] != half[b], 1, -1), count)
            group = label * 2 + half
            order = np.lexsort((-gain, group))
            starts = np.searchsorted(group[order], np.arange(2 * made + 1))
            for low, middle, high in zip(starts[:-1:2], starts[1::2], starts[2::2]):
                pairs = min(middle - low, high - middle) // 8
                left, right = order[low : low + pairs], order[middle : middle + pairs]
                better = gain[left] + gain[right] > 1
                half[left[better]], half[right[better]] = True, False
        label, made = label * 2 + half, made * 2
    return label


class Router:
    """Softmax regression: from a unit vector to the chance that its neighbours lie in each part."""

    def __init__(self, weights: np.ndarray, probes: int):
        self.weights, self.probes = weights, probes

    def chances(self, rows: np.ndarray) -> np.ndarray:
        scores = rows @ self.weights[:-1] + self.weights[-1]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def learn(self, rows: np.ndarray, wanted: np.ndarray) -> None:
        """Fit the weights to the wanted chances by gradient steps of adaptive size (Adam)."""
        rows = np.append(rows, np.ones((len(rows), 1)), axis=1)
        mean, square = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, PASSES * -(-len(rows) // BATCH) + 1):
            at = step * BATCH % len(rows)
            x, y = rows[at : at + BATCH], wanted[at : at + BATCH]
            slope = x.T @ (self.chances(x[:, :-1]) - y) / len(x)
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            self.weights -= RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)


def learn_router(rows: np.ndarray, parts: int, recall: float = RECALL, seed: int = 0) -> Router:
    """Cut the graph of these vectors into parts, and learn to route vectors to them."""
    rows = np.random.default_rng(seed).permutation(np.unique(_unit(rows).astype(np.float32), axis=0))
    router = Router(np.zeros((rows.shape[1] + 1, parts)), parts)
    if len(rows) <= 4 * max(LINKS, parts):  # too few different vectors to learn from: all parts are visited
        return router
    links = nearest_links(rows, LINKS)
    label = balanced_parts(links, parts, seed)
    near = np.append(np.arange(len(rows))[:, None], links, axis=1)
    wanted = np.zeros((len(rows), parts))
    np.add.at(wanted, (np.arange(len(rows))[:, None], label[near]), 1 / near.shape[1])
    unseen = len(rows) // 8
    router.learn(rows[unseen:], wanted[unseen:])
    chances = router.chances(rows)
    dealt = chances.argmax(axis=1)
    places = np.argsort(np.argsort(-chances[:unseen], axis=1), axis=1)
    visited = np.sort(np.take_along_axis(places, dealt[links[:unseen, : LINKS // 2]], 1), axis=None)
    router.probes = int(visited[int(np.ceil(recall * len(visited))) - 1]) + 1
    return router


def _fit(width: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [_matrix(batch.column("vector"), width) for batch in batches if batch.num_rows]
        if rows:
            router = learn_router(np.concatenate(rows), parts)
            yield pa.record_batch({"weights": pa.array([router.weights.ravel()]), "probes": pa.array([router.probes])})

    return run


def _cosines(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The cosine of each pair of rows, the same for the same pair wherever it stands."""
    return (one * other).sum(axis=1) / np.sqrt((one * one).sum(axis=1) * (other * other).sum(axis=1))


def _compare(width: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``k`` nearest vectors of a block for each query of a block."""

    def nearest(asking: pa.StructArray, held: pa.StructArray) -> pa.RecordBatch:
        asker, own, ids = (rows.field(name).to_numpy() for rows, name in ((asking, "asker"), (asking, "vec_id"), (held, "vec_id")))
        queries, vectors = _matrix(asking.field("vector"), width), _matrix(held.field("vector"), width)
        near = _unit(queries) @ _unit(vectors).T
        near[own[:, None] == ids] = -2
        least = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -1.5)
        row, column = np.nonzero(near >= np.maximum(least - 1e-9, -1.5)[:, None])
        step = max(1, (1 << 22) // width)
        score = np.concatenate([np.empty(0), *(_cosines(queries[row[at : at + step]], vectors[column[at : at + step]]) for at in range(0, len(row), step))])
        order = np.lexsort((ids[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, column = row[best], column[best]
        return pa.record_batch({"asker": asker[row], "query_id": own[row], "vec_id": ids[column], "score": score[best]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                asking, held = (batch.slice(at, 1).column(name).flatten() for name in ("asking", "held"))
                yield nearest(asking, held)

    return run


def _in_blocks(rows: DataFrame, size: int, name: str, *columns: str) -> DataFrame:
    """Rows of each ``part`` gathered in arrays of about ``size``, however many a part has."""
    counts = {r.part: r["count"] for r in rows.groupBy("part").count().collect()}
    blocks = F.array(*[F.lit(-(-counts.get(part, 1) // size)) for part in range(max(counts, default=0) + 1)])
    dealt = rows.withColumn("block", F.monotonically_increasing_id() % F.get(blocks, F.col("part")))
    return dealt.groupBy("part", "block").agg(F.collect_list(F.struct(*columns)).alias(name)).drop("block")


def nearest_neighbours(vectors: DataFrame, is_query: Column, folder: str, k: int = 5) -> DataFrame:
    """For each row of ``vectors(vec_id, vector)`` with ``is_query``, nearly always the ``k`` others of largest cosine.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact
    cosine; equal scores rank by smaller vec_id.  A query with fewer than k others gets them all.

    * Rows without vec_id, and vectors that are not ``usable``, take no part.
    * A vector shorter than the longest counts as going on with zeros.
    * Rows that repeat a vec_id are candidates and queries each, but never of one another.
    * ``folder`` must be new and on storage that all executors share; the index stays there.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "vector", F.coalesce(is_query, F.lit(False)).alias("asks"))
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    parts = min(1 << max(count // PART, 1).bit_length() - 1, MOST_PARTS)
    router = None
    if parts > 1:
        chosen = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, SAMPLE / count)) + 1).select("vector").limit(SAMPLE)
        weights, probes = chosen.repartition(1).mapInArrow(tidy(_fit(width, parts)), "weights array<double>, probes long").first()
        router = Router(np.array(weights).reshape(-1, parts), probes)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = router.chances(_unit(_matrix(batch.column("vector"), width))).argmax(axis=1) if router else np.zeros(batch.num_rows)
            yield pa.record_batch({name: batch.column(name) for name in ("vec_id", "vector", "asks")} | {"part": pa.array(part.astype(np.int32))})

    kind = rows.schema["vector"].dataType.simpleString()
    rows.mapInArrow(tidy(deal), f"vec_id long, vector {kind}, asks boolean, part int").write.parquet(f"{folder}/vectors")
    index = spark.read.parquet(f"{folder}/vectors")
    sizes = np.zeros(parts, np.int64)
    for part, size in index.groupBy("part").count().collect():
        sizes[part] = size

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = router.chances(_unit(_matrix(batch.column("vector"), width))) if router else np.ones((batch.num_rows, parts))
            order = np.argsort(-chances, axis=1, kind="stable")
            # Parts are visited until they are as many as were found to be needed and hold more than k vectors.
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            visits = (np.arange(parts) < (router.probes if router else parts)) | (before <= k)
            part = [o[v].astype(np.int32) for o, v in zip(order, visits)]
            yield pa.record_batch({name: batch.column(name) for name in ("asker", "vec_id", "vector")} | {"parts": pa.array(part, pa.list_(pa.int32()))})

    asking = index.where("asks").select(F.monotonically_increasing_id().alias("asker"), "vec_id", "vector")
    asking.mapInArrow(tidy(route), f"asker long, vec_id long, vector {kind}, parts array<int>").write.parquet(f"{folder}/queries")
    queries = spark.read.parquet(f"{folder}/queries").withColumn("part", F.explode("parts"))
    # Queries are few, but each is repeated for every part it visits: they are shuffled, since a broadcast would hold them all on the driver.
    asked = _in_blocks(queries, QUERIES, "asking", "asker", "vec_id", "vector").hint("merge")
    pairs = _in_blocks(index, BLOCK, "held", "vec_id", "vector").join(asked, "part")
    found = pairs.select("asking", "held").mapInArrow(tidy(_compare(width or 1, k)), "asker long, query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

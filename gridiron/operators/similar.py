"""The nearest others of every point, exactly and without comparing all pairs.

For points of few dimensions, such as players' average games.  A tree of cuts,
made from a bounded sample, divides space into boxes with about as many points
each.  A point first looks in its own box, which bounds how far its nearest
others can be; then it visits only the boxes that reach into that distance.

Equal points are folded into one before the search, so a mass of them fills no box.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Points from which the boxes are made at most, points of a box, and boxes at most.
SAMPLE, BOX, MOST_BOXES = 50_000, 500, 2048
#: Numbers of an array that compares some points with many points or boxes, which bounds a task's memory.
CELLS = 1 << 19


def boxes(sample: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest corners of at least ``count`` boxes (a power of two) that fill space, each with as many points."""
    dims = sample.shape[1]
    parts = [(sample, np.full(dims, -np.inf), np.full(dims, np.inf))]
    while len(parts) < count:
        halves = []
        for points, low, high in parts:
            spread = points.max(axis=0) - points.min(axis=0) if len(points) else np.zeros(dims)
            axis = int(spread.argmax())
            cut = float(np.median(points[:, axis])) if len(points) else 0.0
            under = points[:, axis] < cut
            middle_high, middle_low = high.copy(), low.copy()
            middle_high[axis], middle_low[axis] = cut, cut
            halves += [(points[under], low, middle_high), (points[~under], middle_low, high)]
        parts = halves
    return np.array([low for _, low, _ in parts]), np.array([high for _, _, high in parts])


def _nearest(asking: np.ndarray, asking_ids: np.ndarray, held: np.ndarray, held_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``asking``, rows of ``held`` and distances of each one's ``k`` nearest others (fewer if there are not so many)."""
    found, step = [], max(1, CELLS // max(held.size, 1))
    for at in range(0, len(asking), step):
        far = np.sqrt(((asking[at : at + step, None] - held[None]) ** 2).sum(axis=2))
        far[asking_ids[at : at + step, None] == held_ids[None]] = np.inf
        order = np.argsort(far, axis=1)[:, :k]
        row, rank = np.nonzero(np.isfinite(np.take_along_axis(far, order, 1)))
        found.append((row + at, order[row, rank], far[row, order[row, rank]]))
    return tuple(np.concatenate(part) for part in zip(*found))


def nearest_others(points: DataFrame, key: str, columns: list[str], k: int, folder: str) -> DataFrame:
    """``(key, rank, similar_id, distance)``: each row's ``k`` nearest others by Euclidean distance over ``columns``.

    ``points`` has one row per ``key``; equal distances rank by the smaller
    key.  Rows with fewer than ``k`` others get them all.  ``folder`` must be
    new and on storage that all executors share; the result is written there, so reading it again searches nothing.
    """
    spark = points.sparkSession
    points.select(key, *columns).write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    # Of equal points, k + 1 keys are enough: anyone among them has k others there.
    place = F.row_number().over(Window.partitionBy(*columns).orderBy(key))
    folded = points.withColumn("place", place).where(F.col("place") <= k + 1).groupBy(*columns).agg(F.sort_array(F.collect_list(key)).alias("keys"))
    folded.select(F.monotonically_increasing_id().alias("id"), "keys", *columns).write.parquet(f"{folder}/folded")
    folded = spark.read.parquet(f"{folder}/folded")

    count = folded.count()
    share = min(1.0, SAMPLE / max(count, 1))
    sample = folded.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)).select(*columns).limit(SAMPLE).toPandas().to_numpy(float)
    low, high = boxes(sample.reshape(-1, len(columns)), min(max(count // BOX, 1), MOST_BOXES))
    step = max(1, CELLS // low.size)

    def boxed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch[columns].to_numpy(float)[:, None]
            some = (own[at : at + step] for at in range(0, len(own), step))
            yield batch.assign(box=np.concatenate([np.empty(0, int), *(((o >= low) & (o < high)).all(axis=2).argmax(axis=1) for o in some)]))

    schema = "id long, " + ", ".join(f"{c} double" for c in columns)
    held = folded.select("id", *columns).mapInPandas(boxed, f"{schema}, box long")

    def reach(box: pd.DataFrame) -> pd.DataFrame:
        own, ids = box[columns].to_numpy(float), box["id"].to_numpy()
        row, _, distance = _nearest(own, ids, own, ids, k)
        most = np.full(len(own), np.inf)
        full = np.bincount(row, minlength=len(own)) == k
        most[full] = distance[np.searchsorted(row, np.arange(len(own)), "right")[full] - 1]
        return box.assign(reach=most)

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), step):
                some = batch.iloc[at : at + step]
                own = some[columns].to_numpy(float)[:, None]
                gap = np.maximum(np.maximum(low - own, own - high), 0)
                row, box = np.nonzero(np.sqrt((gap**2).sum(axis=2)) <= some["reach"].to_numpy()[:, None] * (1 + 1e-12))
                yield some.iloc[row].drop(columns="reach").assign(box=box)

    def compare(asking: pd.DataFrame, box: pd.DataFrame) -> pd.DataFrame:
        row, other, distance = _nearest(asking[columns].to_numpy(float), asking["id"].to_numpy(), box[columns].to_numpy(float), box["id"].to_numpy(), k)
        return pd.DataFrame({"id": asking["id"].to_numpy()[row], "other": box["id"].to_numpy()[other], "distance": distance})

    asking = held.groupBy("box").applyInPandas(reach, f"{schema}, box long, reach double").mapInPandas(visits, f"{schema}, box long")
    found = asking.groupBy("box").cogroup(held.groupBy("box")).applyInPandas(lambda a, b: compare(a, b) if len(a) and len(b) else pd.DataFrame({"id": [], "other": [], "distance": []}), "id long, other long, distance double")
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy("distance", "other"))).where(F.col("place") <= k)
    own = folded.select("id", F.col("id").alias("other"), F.lit(0.0).alias("distance"))
    near = best.select("id", "other", "distance").unionByName(own).join(folded.select(F.col("id").alias("other"), "keys"), "other")
    near = near.select("id", "distance", F.explode("keys").alias("similar_id"))
    near = near.withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy("distance", "similar_id"))).where(F.col("place") <= k + 1)

    ids = points.join(folded.select("id", *columns), columns).select(key, "id")
    pairs = ids.join(near.drop("place"), "id").where(F.col(key) != F.col("similar_id"))
    rank = F.row_number().over(Window.partitionBy(key).orderBy("distance", "similar_id"))
    pairs.withColumn("rank", rank).where(F.col("rank") <= k).select(key, "rank", "similar_id", "distance").write.parquet(f"{folder}/nearest")
    return spark.read.parquet(f"{folder}/nearest")

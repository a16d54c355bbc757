"""k-means segmentation of game rows on standardized features.

Features are standardized with one aggregation pass (population mean and
deviation; a constant feature becomes 0).  MLlib's ``KMeans`` clusters them.
If there are many, the best of several fits to a bounded sample gives the first
centres, and all rows are brought to a fixed point: each returned mean is the mean
of its members and every row is labelled with its nearest mean.

Near a fixed point, only rows about as near to another centre can still change
cluster.  So each round passes over all rows once for every cluster's sums,
moves the centres with those few rows alone until they rest, and then checks
all rows again.  A few rounds replace hundreds of passes over the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gridiron.functions.numbers import zero_filled
from gridiron.sources.parallel import for_each

#: Rows that MLlib clusters at most; of more rows, a sample of this size gives the first centres.
SAMPLE = 50_000
#: The best of so many starts counts, since one alone can end far from the best clusters.
STARTS = 8
#: About as many rows are moved between clusters by one task, in a round.
NEAR = 500_000
#: Centres need not come to rest on a sample: they stop once none moves more than this, on the small and on the large one.
START, SETTLED = 0.01, 1e-4
#: Centres that move less have only been rounded.
REST = 1e-10


class Clusters(NamedTuple):
    """A fitted clustering: every cluster's centre and number of rows."""

    centers: list[list[float]]
    sizes: list[int]


def cluster_features(df: DataFrame, columns: list[str], keep: list[str] = ("name",)) -> DataFrame:
    """``keep`` plus each feature as a double, anything that is not a number as 0."""
    return df.select(*keep, *[zero_filled(c).alias(c) for c in columns])


def standardize(df: DataFrame, columns: list[str], prefix: str = "z_", keep: list[str] = ("name",)) -> DataFrame:
    """Population z-scores of ``columns``; a constant column gives 0.

    The one-row statistics are broadcast to the rows.
    """
    stats = df.agg(
        *[F.avg(c).alias(f"_m_{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(c).alias(f"_s_{i}") for i, c in enumerate(columns)],
    )
    z = [
        F.coalesce(F.try_divide(F.col(c) - F.col(f"_m_{i}"), F.col(f"_s_{i}")), F.lit(0.0)).alias(prefix + c)
        for i, c in enumerate(columns)
    ]
    return df.crossJoin(F.broadcast(stats)).select(*keep, *z)


def _vectors(df: DataFrame, columns: list[str]) -> Column:
    return array_to_vector(F.array(*[F.col(c) for c in columns]))


def _measured(z: DataFrame, columns: list[str], centers: list[list[float]]) -> DataFrame:
    """Rows with the number of their nearest centre (``_c``, the first of equals), and the squared distances to all."""
    apart = [[F.col(c) - F.lit(float(v)) for c, v in zip(columns, centre)] for centre in centers]
    z = z.select("*", *[sum(d * d for d in own).alias(f"_d_{i}") for i, own in enumerate(apart)])
    z = z.withColumn("_nearest", F.least(F.lit(float("inf")), *[f"_d_{i}" for i in range(len(centers))]))
    return z.withColumn("_c", F.coalesce(*[F.when(F.col(f"_d_{i}") == F.col("_nearest"), i) for i in range(len(centers))], F.lit(0)))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The batch as numbers, one line per column."""
    return np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns], float).reshape(batch.num_columns, -1)


def _distances(rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances of all rows (one per column) to every centre (one per line)."""
    return np.maximum((centers**2).sum(axis=1)[:, None] - 2 * (centers @ rows) + (rows**2).sum(axis=0), 0)


def _sums(label: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    return np.array([np.bincount(label, row, count) for row in rows]).T


def _nearest(rows: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centre, and how much farther the next one is."""
    far, at = _distances(rows, centers), np.arange(rows.shape[1])
    label = far.argmin(axis=0)
    nearest = np.sqrt(far[label, at])
    far[label, at] = np.inf
    return label, np.sqrt(far.min(axis=0)) - nearest


class _Rested(NamedTuple):
    """Sizes and means of the rows nearest to the given centres, and the centres at rest."""

    sizes: np.ndarray
    means: np.ndarray
    centers: np.ndarray


def _rest(rows: np.ndarray, copies: np.ndarray, centers: np.ndarray, sizes: np.ndarray | float, sums: np.ndarray | float, least: float) -> _Rested:
    """Move rows between clusters until no centre moves more than ``least``; ``sizes`` and ``sums`` are of others that stay.

    A row is compared again only when the centres have moved so far that another one can be nearer.
    """
    count, first, now = len(centers), None, centers
    label, gaps = _nearest(rows, centers)
    sizes, sums = sizes + np.bincount(label, copies, count), sums + _sums(label, rows * copies, count)
    while True:
        moved = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], now)
        first = first or (sizes, moved)
        step, now = moved - now, moved
        gaps = gaps - 2 * np.sqrt((step**2).sum(axis=1).max())
        if np.abs(step).max() <= least:
            return _Rested(*first, now)
        late = np.flatnonzero(gaps <= 0)
        new, gaps[late] = _nearest(rows[:, late], now)
        other = new != label[late]
        late, new = late[other], new[other]
        own, old = rows[:, late] * copies[late], label[late]
        sizes = sizes + np.bincount(new, copies[late], count) - np.bincount(old, copies[late], count)
        sums = sums + _sums(new, own, count) - _sums(old, own, count)
        label[late] = new


def _first_centers(sample: DataFrame, columns: list[str], ks: list[int], seed: int) -> dict[int, np.ndarray]:
    """For each k, centres for a sample's rows: the best of ``STARTS`` fits.  Every start is a task of its own."""

    def fit(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = np.array([table[c].to_numpy() for c in columns], float)
        copies, found = np.ones(rows.shape[1]), []
        for k in ks:
            draw = np.random.default_rng([seed, key[0].as_py()])
            centers = rows[:, [draw.integers(rows.shape[1])]].T
            while len(centers) < k and (far := _distances(rows, centers).min(axis=0) * (rows.T[:, None] != centers).any(axis=2).all(axis=1)).any():
                centers = np.vstack([centers, rows[:, draw.choice(len(far), p=far / far.sum())]])
            centers = _rest(rows, copies, centers, 0.0, 0.0, START).centers
            found.append({"k": k, "centers": centers.ravel(), "inertia": _distances(rows, centers).min(axis=0).sum()})
        return pa.Table.from_pylist(found, pa.schema({"k": pa.int32(), "centers": pa.list_(pa.float64()), "inertia": pa.float64()}))

    starts = sample.crossJoin(F.broadcast(sample.sparkSession.range(STARTS).withColumnRenamed("id", "start")))
    fits = starts.groupBy("start").applyInArrow(fit, "k int, centers array<double>, inertia double").collect()
    best = {k: min((r for r in fits if r["k"] == k), key=lambda r: (-len(r["centers"]), r["inertia"])) for k in ks}
    return {k: np.array(r["centers"]).reshape(-1, len(columns)) for k, r in best.items()}


def _split(fits: dict[int, tuple[np.ndarray, float]], columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each k with its centres and ``gap``: rows that another centre is less than ``gap`` farther from, with label -1; all others as their clusters' means."""

    def batch(k: int, label: np.ndarray, copies: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        named = {"k": pa.array(np.full(len(label), k), pa.int32()), "label": pa.array(label, pa.int32()), "copies": pa.array(copies, pa.float64())}
        return pa.record_batch(named | {c: pa.array(row) for c, row in zip(columns, rows)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = {k: np.zeros(len(centers)) for k, (centers, _) in fits.items()}
        sums = {k: np.zeros(centers.shape) for k, (centers, _) in fits.items()}
        for rows in map(_matrix, batches):
            for k, (centers, gap) in fits.items():
                label, apart = _nearest(rows, centers)
                near = apart < gap
                sizes[k] += np.bincount(label[~near], minlength=len(centers))
                sums[k] += _sums(label[~near], rows[:, ~near], len(centers))
                yield batch(k, np.full(near.sum(), -1), np.ones(near.sum()), rows[:, near])
        for k in fits:
            filled = np.flatnonzero(sizes[k])
            yield batch(k, filled, sizes[k][filled], (sums[k][filled] / sizes[k][filled, None]).T)

    return run


def _settle(fits: dict[int, np.ndarray], columns: list[str], share: float, least: float) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    """Move one k's rows labelled -1 between clusters until no centre moves more than ``least``.

    ``sizes`` and ``means`` are those of the rows nearest to the given centres.  ``gap`` is how
    much farther than the nearest centre the next one is, at most, for ``share`` of the moved rows.
    """

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        centers, label, copies = fits[key[0].as_py()], table["label"].to_numpy(), table["copies"].to_numpy()
        rows, held = np.array([table[c].to_numpy() for c in columns], float), label >= 0
        others = label[held].astype(int)
        stay = np.bincount(others, copies[held], len(centers)), _sums(others, rows[:, held] * copies[held], len(centers))
        rows, copies = rows[:, ~held], copies[~held]
        found = _rest(rows, copies, centers, *stay, least)
        gap = float(np.quantile(_nearest(rows, found.centers)[1], share)) if rows.shape[1] else 0.0
        return pa.table({"k": pa.array([key[0].as_py()], pa.int32()), "sizes": pa.array([found.sizes]), "means": pa.array([found.means.ravel()]), "centers": pa.array([found.centers.ravel()]), "gap": pa.array([gap])})

    return run


def _fixed_points(z: DataFrame, columns: list[str], count: int, fits: dict[int, np.ndarray], seed: int, max_iter: int, tol: float) -> dict[int, Clusters]:
    """Move the centres that a sample gave for each k until they are the means of all rows nearest to them.

    One pass over the rows serves every k that is not at rest yet.
    """
    share, done = min(1.0, NEAR / count), {}
    point = ", ".join(f"{c} double" for c in columns)

    def settled(rows: DataFrame, gaps: dict[int, float], least: float) -> dict[int, Row]:
        rows = rows.mapInArrow(_split({k: (fits[k], gap) for k, gap in gaps.items()}, columns), f"k int, label int, copies double, {point}")
        # Equal rows go together, so that a mass of them is one.
        rows = rows.groupBy("k", "label", *columns).agg(F.sum("copies").alias("copies"))
        result = "k int, sizes array<double>, means array<double>, centers array<double>, gap double"
        return {r["k"]: r for r in rows.groupBy("k").applyInArrow(_settle(fits, columns, share, least), result).collect()}

    found = settled(z.sample(share, seed), dict.fromkeys(fits, float("inf")), SETTLED)
    gaps = {k: r["gap"] for k, r in found.items()}
    for _ in range(max_iter):
        fits = {k: np.array(r["centers"]).reshape(-1, len(columns)) for k, r in found.items()}
        found = settled(z, {k: gaps[k] for k in fits}, REST)
        for k in fits:
            means = np.array(found[k]["means"]).reshape(-1, len(columns))
            if np.abs(means - fits[k]).max() <= max(tol, REST):
                done[k] = Clusters(means.tolist(), [int(n) for n in found.pop(k)["sizes"]])
        if not found:
            return done
    raise RuntimeError(f"k-means with k={min(found)} has not converged after {max_iter} passes; raise max_iter")


def _fit_many_rows(z: DataFrame, columns: list[str], count: int, ks: list[int], seed: int, max_iter: int = 2000, tol: float = 0.0) -> dict[int, Clusters]:
    """A clustering for each k, of more rows than MLlib is given."""
    first = _first_centers(z.sample(SAMPLE / count, seed), columns, ks, seed)
    alone = {k: Clusters(centers.tolist(), [count]) for k, centers in first.items() if len(centers) < 2}
    several = {k: centers for k, centers in first.items() if k not in alone}
    return alone | (_fixed_points(z, columns, count, several, seed, max_iter, tol) if several else {})


def fit_kmeans(
    z: DataFrame, columns: list[str], k: int, seed: int = 0, max_iter: int = 2000, tol: float = 0.0
) -> Clusters:
    """Fit k-means (k >= 2) on the standardized columns.

    With ``tol=0`` the result is a fixed point of Lloyd's iteration; not
    getting there in ``max_iter`` passes is an error.  Of more than ``SAMPLE``
    rows a sample gives the first centres.  ``z`` is read several times then, so persist it.
    """
    z = z.select(*columns)
    count = z.count()
    if count > SAMPLE:
        return _fit_many_rows(z, columns, count, [k], seed, max_iter, tol)[k]
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", predictionCol="cluster")
    model = km.fit(z.select(_vectors(z, columns).alias("features")))
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means with k={k} has not converged after {max_iter} passes; raise max_iter")
    return Clusters(np.array(model.clusterCenters(), float).tolist(), list(model.summary.clusterSizes))


def _complete(z: DataFrame, columns: list[str], k: int, model: Clusters) -> bool:
    """Whether all ``k`` clusters have rows, or the rows hold too few distinct points for that.

    The points are counted (with a ``limit``, so that stays cheap) only if a cluster is empty.
    """
    return (len(model.sizes) >= k and min(model.sizes) > 0) or z.select(*columns).distinct().limit(k).count() < k


def fit_kmeans_nonempty(
    z: DataFrame, columns: list[str], k: int, seed: int = 0, attempts: int = 5, **options
) -> Clusters:
    """:func:`fit_kmeans`, refitting with the next seed while a cluster is empty.

    A cluster can only be filled when the rows hold at least ``k`` distinct
    points.  With enough points and no full set of clusters after all
    attempts it is an error.
    """
    for attempt in range(attempts):
        model = fit_kmeans(z, columns, k, seed + attempt, **options)
        if _complete(z, columns, k, model):
            return model
    raise RuntimeError(f"k-means with k={k} left a cluster empty in {attempts} attempts; try another seed")


def fit_each(z: DataFrame, columns: list[str], ks: Iterable[int], seed: int = 0, parallel: int = 4, **options) -> dict[int, Clusters]:
    """:func:`fit_kmeans_nonempty` for each of ``ks``.

    More than ``SAMPLE`` rows are clustered for all ``ks`` together, so that
    more of them cost no more passes.  Fewer rows get a fit for each k, up to
    ``parallel`` at once.
    """
    ks = list(ks)
    count = z.count() if len(ks) > 1 else 0
    found = _fit_many_rows(z.select(*columns), columns, count, ks, seed, **options) if count > SAMPLE else {}

    def one(k: int) -> Clusters:
        return found[k] if k in found and _complete(z, columns, k, found[k]) else fit_kmeans_nonempty(z, columns, k, seed, **options)

    return dict(zip(ks, for_each(ks, one, threads=parallel)))


def _cluster_sums(z: DataFrame, columns: list[str], fits: list[list[list[float]]]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each fit's centres, of the rows nearest to each: their number, their mean and their total squared distance to the centre.

    All fits share one pass over the rows.
    """
    fitted = [np.array(centers, float) for centers in fits]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(at), at.shape[1] + 2)) for at in fitted]
        for rows in map(_matrix, batches):
            for own, at in zip(sums, fitted):
                label = _distances(rows, at).argmin(axis=0)
                apart = rows - at.T[:, label]
                own += _sums(label, np.vstack([np.ones(len(label)), (apart**2).sum(axis=0), apart]), len(at))
        yield pa.record_batch({"sums": pa.array([np.concatenate([own.ravel() for own in sums])])})

    parts = z.select(*columns).mapInArrow(run, "sums array<double>").collect()
    ends = np.cumsum([len(at) * (len(columns) + 2) for at in fitted])
    total = np.sum([np.zeros(ends[-1]), *[r["sums"] for r in parts]], axis=0)
    result = []
    for at, sums in zip(fitted, np.split(total, ends[:-1])):
        sums = sums.reshape(len(at), -1)
        result.append((sums[:, 0].astype(int), at + sums[:, 2:] / np.maximum(sums[:, :1], 1), sums[:, 1]))
    return result


def elbow(
    z: DataFrame,
    columns: list[str],
    ks: list[int],
    seed: int = 0,
    max_iter: int = 2000,
    tol: float = 0.0,
    parallel: int = 4,
    fitted: dict[int, Clusters] | None = None,
) -> list[tuple[int, int, float]]:
    """``(k, clusters, inertia)`` for each k.

    k = 1 is the total squared deviation from the mean; a k with a model in
    ``fitted`` is not trained again.  Unless ``z`` is persisted already, its
    columns are, once for all fits, and released afterwards.  After training,
    one pass gives the inertia of all final labels.
    Training stops once no centre moves more than ``tol``; with 0, every
    result is a fixed point.  Up to ``parallel`` fits run at once.
    """
    cached = z if z.is_cached else z.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = dict(fitted or {})
        models |= fit_each(cached, columns, [k for k in ks if k > 1 and k not in models], seed, parallel, max_iter=max_iter, tol=tol)
        centers = {k: models[k].centers for k in ks if k > 1}
        if 1 in ks:
            mean = cached.agg(*[F.avg(c).alias(c) for c in columns]).first()
            centers[1] = [[float(mean[c] or 0.0) for c in columns]]
        sums = _cluster_sums(cached, columns, [centers[k] for k in ks])
        return [(k, int((sizes > 0).sum()), float(squares.sum())) for k, (sizes, _, squares) in zip(ks, sums)]
    finally:
        if cached is not z:
            cached.unpersist()


def separation(z: DataFrame, columns: list[str], model: Clusters) -> tuple[list[Row], float]:
    """Each cluster's size and centre, by the first column, and the mean silhouette of all rows (squared distances).

    A row's mean squared distance to a cluster's rows is its squared distance
    to their mean plus their variance.  So two passes with sums per cluster
    give the same as comparing every row with every other.
    """
    [(sizes, means, squares)] = _cluster_sums(z, columns, [model.centers])
    filled = np.flatnonzero(sizes)
    centers, sizes, means = np.array(model.centers, float)[filled], sizes[filled], means[filled]
    clusters = [Row(games=int(n), **dict(zip(columns, mean.tolist()))) for n, mean in zip(sizes, means)]
    clusters.sort(key=lambda r: tuple(r[c] for c in columns))
    if len(clusters) < 2:
        return clusters, 0.0
    spread = squares[filled] / sizes - ((means - centers) ** 2).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for rows in map(_matrix, batches):
            label, at = _distances(rows, centers).argmin(axis=0), np.arange(rows.shape[1])
            far = _distances(rows, means) + spread[:, None]
            own = far[label, at] * sizes[label] / np.maximum(sizes[label] - 1, 1)
            far[label, at] = np.inf
            other = far.min(axis=0)
            most = np.maximum(own, other)
            total += ((other - own) / np.where(most > 0, most, 1))[sizes[label] > 1].sum()
        yield pa.record_batch({"total": pa.array([total])})

    total = z.select(*columns).mapInArrow(run, "total double").agg(F.sum("total")).first()[0]
    return clusters, float(total / sizes.sum())


def assign(df: DataFrame, model: Clusters, columns: list[str], order_by: int = 0, alias: str = "cluster") -> DataFrame:
    """Label rows with their nearest centre, clusters renumbered by centre order.

    Labels ``0, 1, ...`` follow the ascending value of coordinate
    ``order_by`` of the centres.
    """
    centers = [list(c) for c in model.centers]
    rank = sorted(range(len(centers)), key=lambda i: centers[i][order_by])
    relabel = F.array(*[F.lit(rank.index(i)) for i in range(len(centers))])
    labelled = _measured(df, columns, centers).select(*df.columns, "_c")
    return labelled.withColumn(alias, F.element_at(relabel, F.col("_c") + 1).cast("int")).drop("_c")


def cluster_profiles(labelled: DataFrame, columns: list[str], label: str = "cluster") -> DataFrame:
    """Mean of each feature per cluster, with the cluster size."""
    return labelled.groupBy(label).agg(F.count(F.lit(1)).alias("games"), *[F.avg(c).alias(c) for c in columns])


def cluster_members(labelled: DataFrame, key: str = "name", label: str = "cluster") -> DataFrame:
    """``(cluster, name, games)``: each cluster's players with their number of games."""
    return labelled.groupBy(label, key).agg(F.count(F.lit(1)).alias("games"))

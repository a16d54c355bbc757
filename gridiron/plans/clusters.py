"""Quarterback performance clusters (k-means on five standardized stats)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.operators.clustering import (
    assign,
    cluster_features,
    cluster_members,
    cluster_profiles,
    elbow,
    fit_each,
    fit_kmeans_nonempty,
    separation,
    standardize,
)
from gridiron.operators.similar import nearest_others
from gridiron.plans.inputs import cleaned, current
from gridiron.plans.storage import run_folder
from gridiron.sources.parallel import for_each

FEATURES = ["passing_yards", "td_passes", "ints", "passer_rating", "rushing_yards"]
Z_FEATURES = ["z_" + c for c in FEATURES]


def _features(spark: SparkSession, root: str) -> DataFrame:
    return cluster_features(cleaned(spark, root, "qb_game_logs", cast=False), FEATURES)


def qb_cluster_features(spark: SparkSession, root: str) -> DataFrame:
    """The five clustering features per cleaned QB game, unscaled; anything not a number is 0."""
    return _features(spark, root)


def standardized_qb_features(spark: SparkSession, root: str) -> DataFrame:
    """The five clustering features per cleaned QB game as population z-scores."""
    return standardize(_features(spark, root), FEATURES)


@contextmanager
def _kept(spark: SparkSession, root: str, keep: list[str] = ()) -> Iterator[DataFrame]:
    """``keep`` and the z-scores of every cleaned QB game, persisted for many passes.

    The unscaled features are persisted too, so each cell's text is parsed once.
    """
    feats = _features(spark, root).select(*dict.fromkeys([*keep, *FEATURES])).persist(StorageLevel.MEMORY_AND_DISK)
    both = standardize(feats, FEATURES, keep=keep).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield both
    finally:
        both.unpersist()
        feats.unpersist()


def kmeans_elbow(spark: SparkSession, root: str, max_k: int = 10, seed: int = 0) -> DataFrame:
    """``(k, clusters, inertia)`` for k = 1..max_k on the standardized QB features."""
    with _kept(spark, root) as z:
        rows = elbow(z, Z_FEATURES, list(range(1, max_k + 1)), seed)
    return spark.createDataFrame(rows, "k int, clusters int, inertia double")


def choose_cluster_count(spark: SparkSession, root: str, max_k: int = 10, seed: int = 0) -> DataFrame:
    """How well k = 2..max_k clusters of quarterback games separate, with every cluster's size and centre.

    ``silhouette`` is the mean over all games: near 1 where clusters lie apart,
    near 0 where they touch.  ``chosen`` marks the k with the highest.
    """
    with _kept(spark, root) as z:
        models = fit_each(z, Z_FEATURES, range(2, max_k + 1), seed) if not z.isEmpty() else {}
        found = dict(zip(models, for_each(models.values(), lambda model: separation(z, Z_FEATURES, model), threads=4)))
    best = max(found, key=lambda k: (found[k][1], -k), default=None)
    rows = [
        (k, number, cluster["games"], *[cluster[c] for c in Z_FEATURES], silhouette, k == best)
        for k, (clusters, silhouette) in found.items()
        for number, cluster in enumerate(clusters)
    ]
    centre = ", ".join(f"{c} double" for c in Z_FEATURES)
    return spark.createDataFrame(rows, f"k int, cluster int, games bigint, {centre}, silhouette double, chosen boolean")


def similar_quarterbacks(spark: SparkSession, root: str, k: int = 5, out: str | None = None) -> DataFrame:
    """For every quarterback, the ``k`` others whose average game is most alike in the five clustering stats.

    Games count once, by their current row, and only if the player appeared.
    Each mean is standardized over all players before distances are taken.
    """
    games = current(spark, root, "qb_game_logs", ["games_played", *FEATURES]).where("games_played = 1")
    players = cluster_features(games, FEATURES, keep=["player_id"]).groupBy("player_id").agg(*[F.avg(c).alias(c) for c in FEATURES])
    points = standardize(players, FEATURES, keep=["player_id"])
    return nearest_others(points, "player_id", Z_FEATURES, k, run_folder(spark, "similar_quarterbacks", out))


def qb_performance_clusters(
    spark: SparkSession, root: str, k: int = 3, seed: int = 0, out: str | None = None, with_elbow: bool = True
) -> DataFrame:
    """Label every cleaned QB game with one of ``k`` clusters (0 = lowest passing yards).

    Writes, under the run folder, the labelled games (``labelled``), the elbow
    table (``elbow``, k = 1..10), the per-cluster means of the unscaled
    features (``profiles``) and each cluster's players with their games
    (``members``).  Returns the labelled games read back from the written
    table, so every later action sees the same labels.
    """
    base = run_folder(spark, "qb_performance_clusters", out)
    with _kept(spark, root, ["name", *FEATURES]) as both:
        models = fit_each(both, Z_FEATURES, sorted({k, *range(2, 11)}) if with_elbow else [k], seed)
        labelled = assign(both, models[k], Z_FEATURES, order_by=0).select("name", *FEATURES, "cluster")
        labelled.write.mode("overwrite").parquet(f"{base}/labelled")
        if with_elbow:
            rows = elbow(both, Z_FEATURES, list(range(1, 11)), seed, fitted=models)
            spark.createDataFrame(rows, "k int, clusters int, inertia double").write.mode("overwrite").parquet(
                f"{base}/elbow"
            )
    result = spark.read.parquet(f"{base}/labelled")
    cluster_profiles(result, FEATURES).write.mode("overwrite").parquet(f"{base}/profiles")
    cluster_members(result).write.mode("overwrite").parquet(f"{base}/members")
    return result


def _labelled(spark: SparkSession, root: str, k: int, seed: int) -> DataFrame:
    with _kept(spark, root) as z:
        model = fit_kmeans_nonempty(z, Z_FEATURES, k, seed)
    both = standardize(_features(spark, root), FEATURES, keep=["name", *FEATURES])
    return assign(both, model, Z_FEATURES, order_by=0).select("name", *FEATURES, "cluster")


def cluster_profiles_table(
    spark: SparkSession, root: str, k: int = 3, seed: int = 0, labelled_from: str | None = None
) -> DataFrame:
    """Per QB cluster (0 = lowest passing yards): games and mean unscaled features.

    ``labelled_from`` names a run folder of :func:`qb_performance_clusters`
    whose labelled games to profile; without it the games are clustered anew.
    """
    labelled = spark.read.parquet(f"{labelled_from}/labelled") if labelled_from else _labelled(spark, root, k, seed)
    return cluster_profiles(labelled, FEATURES)


def cluster_members_table(
    spark: SparkSession, root: str, k: int = 3, seed: int = 0, labelled_from: str | None = None
) -> DataFrame:
    """Per QB cluster, each name with its number of games in the cluster (see ``labelled_from`` above)."""
    labelled = spark.read.parquet(f"{labelled_from}/labelled") if labelled_from else _labelled(spark, root, k, seed)
    return cluster_members(labelled)

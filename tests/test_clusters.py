"""k-means invariants: fixed points, elbow bounds, label order, rows preserved."""

from __future__ import annotations

import numpy as np
import pytest

from gridiron.operators import clustering
from gridiron.operators.clustering import elbow, fit_each, fit_kmeans_nonempty, separation
from gridiron.operators.similar import nearest_others
from gridiron.plans.clusters import (
    FEATURES,
    Z_FEATURES,
    choose_cluster_count,
    kmeans_elbow,
    qb_performance_clusters,
    similar_quarterbacks,
    standardized_qb_features,
)


def _lloyd_best(z: np.ndarray, k: int, restarts: int = 8, seed: int = 1) -> float:
    """Best inertia from plain Lloyd iterations with k-means++ starts (a brute-force yardstick)."""
    rng = np.random.default_rng(seed)
    best = np.inf
    for _ in range(restarts):
        centres = [z[rng.integers(len(z))]]
        for _ in range(1, k):
            d = np.min([((z - c) ** 2).sum(1) for c in centres], axis=0)
            centres.append(z[rng.choice(len(z), p=d / d.sum())])
        c = np.array(centres)
        for _ in range(300):
            lab = np.argmin(((z[:, None, :] - c[None]) ** 2).sum(2), axis=1)
            new = np.array([z[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        best = min(best, ((z - c[lab]) ** 2).sum())
    return best


def test_standardized_columns(spark, small):
    pdf = standardized_qb_features(spark, small).toPandas()
    for c in Z_FEATURES:
        assert abs(pdf[c].sum()) < 1e-6
        assert pdf[c].pow(2).mean() == pytest.approx(1.0, rel=1e-9) or pdf[c].abs().max() == 0


def test_elbow_bounds(spark, small):
    z = standardized_qb_features(spark, small).toPandas()[Z_FEATURES].to_numpy()
    elbow = {r.k: r for r in kmeans_elbow(spark, small).collect()}
    assert sorted(elbow) == list(range(1, 11))
    non_constant = int((z.std(0) > 0).sum())
    assert elbow[1].inertia == pytest.approx(len(z) * non_constant, rel=1e-9)
    for k in range(2, 11):
        assert elbow[k].inertia <= elbow[1].inertia
        assert elbow[k].clusters == k
        assert elbow[k].inertia <= 1.10 * _lloyd_best(z, k)


def test_labels_are_a_fixed_point(spark, small, scratch):
    out = qb_performance_clusters(spark, small, out=scratch, with_elbow=False).toPandas()
    z = standardized_qb_features(spark, small).toPandas()
    assert len(out) == len(z)
    raw = out[FEATURES].to_numpy()
    zz = (raw - raw.mean(0)) / np.where(raw.std(0) > 0, raw.std(0), 1)
    labels = out["cluster"].to_numpy()
    means = np.array([zz[labels == j].mean(0) for j in range(3)])
    d = ((zz[:, None, :] - means[None]) ** 2).sum(2)
    nearest = d.min(1)
    assert np.all(d[np.arange(len(zz)), labels] <= nearest + 1e-9)
    # Labels follow ascending mean standardized passing yards.
    assert list(np.argsort(means[:, 0])) == [0, 1, 2]
    profiles = spark.read.parquet(f"{scratch}/profiles").orderBy("cluster").toPandas()
    assert profiles["games"].sum() == len(out)
    members = spark.read.parquet(f"{scratch}/members").toPandas()
    assert members["games"].sum() == len(out)


def test_profiles_and_members_of_a_rule_based_labelling(spark, small):
    from pyspark.sql import functions as F

    from gridiron.operators.clustering import cluster_features, cluster_members, cluster_profiles
    from gridiron.plans.inputs import cleaned

    feats = cluster_features(cleaned(spark, small, "qb_game_logs"), FEATURES)
    labelled = feats.withColumn("cluster", (F.col("passing_yards") > 150).cast("int") + (F.col("td_passes") > 1).cast("int"))
    pdf = labelled.toPandas()
    prof = cluster_profiles(labelled, FEATURES).toPandas().set_index("cluster").sort_index()
    want = pdf.groupby("cluster")[FEATURES].mean().sort_index()
    assert np.allclose(prof[FEATURES].to_numpy(), want.to_numpy())
    assert (prof["games"] == pdf.groupby("cluster").size().sort_index()).all()
    mem = cluster_members(labelled).toPandas().set_index(["cluster", "name"]).sort_index()
    want_mem = pdf.groupby(["cluster", "name"]).size().sort_index()
    assert (mem["games"] == want_mem).all()


def test_fewer_distinct_points_than_clusters(spark):
    from gridiron.operators.clustering import assign, fit_kmeans_nonempty

    # Made-up rows with only two distinct points: at most two clusters can be filled.
    rows = [(float(i % 2), 0.0) for i in range(20)]
    z = spark.createDataFrame(rows, "a double, b double")
    model = fit_kmeans_nonempty(z, ["a", "b"], 3)
    labels = {r.cluster for r in assign(z, model, ["a", "b"]).collect()}
    assert len(labels) == 2


def test_three_separated_groups_are_recovered(spark):
    from gridiron.operators.clustering import assign, fit_kmeans_nonempty

    # Made-up rows: three tight, well-separated groups.
    rows = [(10.0 * g + 0.01 * i, -5.0 * g) for g in range(3) for i in range(10)]
    z = spark.createDataFrame(rows, "a double, b double")
    model = fit_kmeans_nonempty(z, ["a", "b"], 3)
    out = assign(z, model, ["a", "b"]).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(round(r.a / 10), set()).add(r.cluster)
    assert all(len(v) == 1 for v in by_group.values())
    assert sorted(next(iter(v)) for v in by_group.values()) == [0, 1, 2]


def test_clustering_job_reuses_its_model_for_the_elbow(spark, small, scratch, monkeypatch):
    fits, fit = [], clustering.fit_kmeans
    monkeypatch.setattr(clustering, "fit_kmeans", lambda z, columns, k, *args, **options: fits.append(k) or fit(z, columns, k, *args, **options))
    qb_performance_clusters(spark, small, out=scratch)
    assert sorted(fits) == list(range(2, 11))
    curve = {r.k: r for r in spark.read.parquet(f"{scratch}/elbow").collect()}
    assert curve[3].clusters == 3 and curve[4].inertia < curve[3].inertia < curve[2].inertia


def test_separation_equals_the_plain_silhouette(spark):
    draw = np.random.default_rng(1)
    points = np.concatenate([draw.standard_normal((40, 2)) + c for c in ([0, 0], [4, 1], [0, 6])] + [[[50.0, 50.0]]])
    z = spark.createDataFrame(points.tolist(), "a double, b double")
    model = fit_kmeans_nonempty(z, ["a", "b"], 4)
    clusters, found = separation(z, ["a", "b"], model)
    centres = np.array([[c.a, c.b] for c in clusters])
    label = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert [c.games for c in clusters] == np.bincount(label).tolist()
    far, own = ((points[:, None] - points) ** 2).sum(axis=2), []
    for i in range(len(points)):
        alike = (label == label[i]) & (np.arange(len(points)) != i)
        a, b = far[i, alike].mean() if alike.any() else None, min(far[i, label == j].mean() for j in range(4) if j != label[i])
        own.append((b - a) / max(a, b) if alike.any() else 0)
    assert found == pytest.approx(np.mean(own), rel=1e-9)


def test_cluster_counts(spark, small):
    rows = choose_cluster_count(spark, small, max_k=5).collect()
    games = standardized_qb_features(spark, small).count()
    for k in range(2, 6):
        own = [r for r in rows if r.k == k]
        assert [r.cluster for r in own] == list(range(k)) and sum(r.games for r in own) == games
        assert [r.z_passing_yards for r in own] == sorted(r.z_passing_yards for r in own)
    best = max(r.silhouette for r in rows)
    assert {r.k for r in rows if r.chosen} == {min(r.k for r in rows if r.silhouette == best)}


def test_nearest_others_equal_brute_force(spark, scratch, monkeypatch):
    """Several boxes, a mass of equal points and repeated distances."""
    monkeypatch.setattr("gridiron.operators.similar.BOX", 60)
    draw = np.random.default_rng(7)
    points = np.concatenate([draw.standard_normal((700, 3)), np.zeros((300, 3)), draw.integers(0, 3, (200, 3))]).astype(float)
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(points.tolist())], "id_ long, x double, y double, w double")
    found = nearest_others(table, "id_", ["x", "y", "w"], 5, f"{scratch}/a").toPandas().sort_values(["id_", "rank"])
    far = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    assert len(found) == 5 * len(points) and (found.id_ != found.similar_id).all() and not found.duplicated(["id_", "similar_id"]).any()
    assert np.allclose(found.distance, far[found.id_, found.similar_id])
    np.fill_diagonal(far, np.inf)
    assert np.allclose(found.distance.to_numpy().reshape(-1, 5), np.sort(far, axis=1)[:, :5])
    few = nearest_others(table.limit(3), "id_", ["x", "y", "w"], 5, f"{scratch}/b")
    assert few.count() == 6
    assert nearest_others(table.limit(0), "id_", ["x", "y", "w"], 5, f"{scratch}/c").count() == 0


def test_neighbour_search_compares_few_points_at_once(spark, scratch, monkeypatch):
    """Same results however few numbers an array may hold."""
    points = np.random.default_rng(3).standard_normal((300, 2))
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(points.tolist())], "id_ long, x double, y double")
    monkeypatch.setattr("gridiron.operators.similar.BOX", 60)
    monkeypatch.setattr("gridiron.operators.similar.CELLS", 100)
    found = nearest_others(table, "id_", ["x", "y"], 2, f"{scratch}/a").orderBy("id_", "rank").toPandas()
    far = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    assert np.allclose(found.distance.to_numpy().reshape(-1, 2), np.sort(far, axis=1)[:, 1:3])


def test_similar_quarterbacks(spark, small):
    found = similar_quarterbacks(spark, small).toPandas()
    assert (found.groupby("player_id").size() == min(5, found.player_id.nunique() - 1)).all()
    assert found.sort_values(["player_id", "rank"]).groupby("player_id").distance.is_monotonic_increasing.all()


def test_many_rows_come_to_a_fixed_point(spark, monkeypatch):
    """Rows beyond a sample, among them a mass of equal ones: the best of several starts, moved until all rows agree."""
    monkeypatch.setattr("gridiron.operators.clustering.SAMPLE", 500)
    monkeypatch.setattr("gridiron.operators.clustering.NEAR", 400)
    draw = np.random.default_rng(5)
    points = np.concatenate([draw.standard_normal((3000, 2)) + c for c in ([0, 0], [3, 1], [0, 9], [9, 9])] + [np.full((2000, 2), 1.5)])
    z = spark.createDataFrame(points.tolist(), "a double, b double").persist()
    for k in (2, 5):
        model = fit_kmeans_nonempty(z, ["a", "b"], k)
        centres = np.array(model.centers)
        far = ((points[:, None] - centres) ** 2).sum(axis=2)
        label = far.argmin(axis=1)
        assert model.sizes == np.bincount(label).tolist()
        assert np.allclose(centres, [points[label == j].mean(axis=0) for j in range(k)], atol=1e-8)
        assert far.min(axis=1).sum() <= 1.1 * _lloyd_best(points, k)
    z.unpersist()


def test_cluster_counts_share_their_passes(spark, monkeypatch):
    """Clustering many rows for several k takes as many passes as the k that needs most, and gives the same clusters."""
    monkeypatch.setattr("gridiron.operators.clustering.SAMPLE", 500)
    monkeypatch.setattr("gridiron.operators.clustering.NEAR", 400)
    points = np.random.default_rng(5).standard_normal((4000, 2))
    z = spark.createDataFrame(points.tolist(), "a double, b double").persist()
    passes, split = [], clustering._split
    monkeypatch.setattr(clustering, "_split", lambda *args: passes.append(1) or split(*args))
    alone, most = {}, 0
    for k in (2, 3, 5):
        passes.clear()
        alone[k] = fit_kmeans_nonempty(z, ["a", "b"], k)
        most = max(most, len(passes))
    passes.clear()
    curve = {k: inertia for k, _, inertia in elbow(z, ["a", "b"], [2, 3, 5])}
    assert len(passes) == most
    for k, model in fit_each(z, ["a", "b"], alone).items():
        assert model.sizes == alone[k].sizes and np.allclose(model.centers, alone[k].centers)
        assert curve[k] == pytest.approx(((points[:, None] - np.array(model.centers)) ** 2).sum(axis=2).min(axis=1).sum())
    z.unpersist()

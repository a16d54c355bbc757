"""Nearest neighbours and whitening against NumPy over all vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridiron.llm import neighbours, whitening

VECTORS = "vec_id long, vector array<double>, note string"


def exact_neighbours(rows, k, every):
    """The k largest cosines with all other vectors, by brute force, for ids that are multiples of ``every``."""
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    sizes = np.sqrt((matrix**2).sum(axis=1))
    near = matrix @ matrix.T / sizes / sizes[:, None]
    found = {}
    for row in np.flatnonzero(ids % every == 0):
        own = ids[row]
        others = [(-round(s, 12), i) for s, i in zip(near[row].tolist(), ids.tolist()) if i != own]
        found[int(own)] = sorted(others)[:k]
    return found


def answers(found):
    by_query = {}
    for r in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(r.query_id, []).append((-round(r.score, 12), r.vec_id))
    return by_query


def test_few_vectors_are_searched_exactly(spark, scratch):
    dice = np.random.default_rng(2)
    rows = [(i, v, "n") for i, v in enumerate(dice.standard_normal((200, 6)).tolist())]
    rows += [(300 + i, [2.0] + [0.0] * 5, None) for i in range(40)]  # many alike: ties rank by id
    odd = [(None, [1.0] * 6, "n"), (900, None, "n"), (901, [0.0] * 6, "n"), (902, [1.0, None, 1.0], "n"), (903, [float("nan")] * 6, "n"), (904, [float("inf")] * 6, "n")]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows + odd, VECTORS), F.col("vec_id") % 10 == 0, f"{scratch}/a")
    assert answers(found) == exact_neighbours(rows, 5, 10)


def test_fewer_others_than_asked_for(spark, scratch):
    pair = spark.createDataFrame([(1, [1.0, 0.0], "n"), (2, [1.0], "n")], VECTORS)
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in neighbours.nearest_neighbours(pair, F.col("vec_id") == 1, f"{scratch}/a").collect()] == [(1, 1, 2, 1.0)]
    assert neighbours.nearest_neighbours(pair.where("vec_id = 1"), F.lit(True), f"{scratch}/b").count() == 0
    assert neighbours.nearest_neighbours(pair.where("vec_id = 3"), F.lit(True), f"{scratch}/c").count() == 0


def test_parts_hold_most_neighbours_and_save_work(spark, scratch):
    dice = np.random.default_rng(4)
    centres = dice.standard_normal((60, 16))
    vectors = centres[dice.integers(0, 60, 6000)] + 0.3 * dice.standard_normal((6000, 16))
    vectors[:1500] = vectors[0]  # a quarter of all rows is one vector
    rows = [(i, v, "n") for i, v in enumerate(vectors.tolist())]
    found = answers(neighbours.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 50 == 0, f"{scratch}/a"))
    expected = exact_neighbours(rows, 5, 50)
    assert set(found) == set(range(0, 6000, 50))
    held = sum(len({i for _, i in near} & {i for _, i in expected[query]}) for query, near in found.items())
    assert held >= 0.9 * 5 * len(found)
    router = neighbours.learn_router(vectors, 4)
    assert router.probes < 4


def test_queries_are_not_gathered_on_the_driver(spark, scratch):
    rows = [(i, v, "n") for i, v in enumerate(np.random.default_rng(3).standard_normal((100, 4)).tolist())]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0, f"{scratch}/a")
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_parts_have_equal_size_and_few_links_between_them():
    dice = np.random.default_rng(5)
    rows = np.repeat(dice.standard_normal((8, 12)), 100, axis=0) + 0.1 * dice.standard_normal((800, 12))
    links = neighbours.nearest_links(neighbours._unit(rows), 6)
    parts = neighbours.balanced_parts(links, 8)
    assert np.bincount(parts).tolist() == [100] * 8
    assert (parts[links] == parts[:, None]).mean() > 0.9


def whitened(spark, scratch, rows, name="a", **options):
    return whitening.whiten(spark.createDataFrame(rows, "vec_id long, numbers array<long>"), f"{scratch}/{name}", **options)


@pytest.mark.parametrize("components", [3, 32])
def test_whitening_equals_a_dense_decomposition(spark, scratch, components):
    dice = np.random.default_rng(6)
    matrix = np.floor(dice.standard_normal((500, 12)) * np.arange(20, 80, 5)).astype(int) + 1_000_000
    rows = [(i, v) for i, v in enumerate(matrix.tolist())] + [(None, matrix[0].tolist()), (7, matrix[1].tolist()), (8, None)]
    found = whitened(spark, scratch, rows, components=components).toPandas()
    used = np.array([v for _, v in rows if v])
    centred = used - used.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(used))
    count = min(components, 12)
    assert len(found) == len(used) * count and set(found.n) == {len(used)}
    for place in range(1, count + 1):
        own = found[(found.component == place) & (found.vec_id != 7)].set_index("vec_id").whitened.drop(np.nan, errors="ignore")
        wanted = centred[: len(matrix)] @ axes[:, -place] / np.sqrt(values[-place])
        wanted = np.delete(wanted, 7)
        sign = np.sign(own.loc[0] * wanted[0])
        assert np.allclose(own.sort_index().to_numpy(), sign * wanted, atol=1e-9)
        assert np.allclose(found[found.component == place].explained, values[-place] / values.sum(), rtol=1e-10)
    deviation = ((len(used) * used - used.sum(axis=0)) ** 2).sum(axis=1)
    assert found[found.vec_id == 3].deviation.unique().tolist() == [deviation[3]]
    assert found.identity_error.max() < 1e-10


def test_whitening_of_odd_tables(spark, scratch):
    assert whitened(spark, scratch, [], "a").count() == 0
    assert whitened(spark, scratch, [(1, None)], "b").count() == 0
    assert whitened(spark, scratch, [(1, [4, 5]), (2, [4, 5])], "c").count() == 0  # no variance
    flat = whitened(spark, scratch, [(1, [4, 5]), (2, [4, 9]), (3, [4])], "d").collect()
    assert [r.component for r in flat] == [1, 1, 1] and all(r.explained == pytest.approx(1) for r in flat)


def test_eigenpairs_without_the_whole_space():
    dice = np.random.default_rng(8)
    matrix = dice.standard_normal((150, 400)) * (0.95 ** np.arange(150))[:, None]
    matrix = matrix @ matrix.T
    values, vectors = whitening.strongest_eigenpairs(lambda x: matrix @ x, 150, 6)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:6], rtol=1e-12)
    assert np.abs(matrix @ vectors - values * vectors).max() < 1e-12 * values[0]

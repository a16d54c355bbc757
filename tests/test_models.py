"""Model quality on held-out seasons."""

from __future__ import annotations

import pandas as pd

from gridiron.plans import models
from gridiron.plans.adjusted import opponent_adjusted_passing
from gridiron.plans.models import outcome_classifier, passer_rating_model, passing_yards_projection


def _auc(label: pd.Series, score: pd.Series) -> float:
    ranks = score.rank()
    pos = label == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_outcome_classifier_auc(spark, medium):
    got = outcome_classifier(spark, medium).toPandas()
    assert (got.season > 2018).all()
    assert got.p_win.between(0, 1).all()
    assert _auc(got.label, got.p_win) >= 0.70


def test_passer_rating_r2(spark, medium):
    got = passer_rating_model(spark, medium).toPandas()
    assert (got.season > 2018).all()
    ss = ((got.actual - got.predicted) ** 2).sum()
    st = ((got.actual - got.actual.mean()) ** 2).sum()
    assert 1 - ss / st >= 0.80


def test_passing_yards_projection(spark, medium):
    got = passing_yards_projection(spark, medium).toPandas()
    assert (got.season > 2018).all()
    assert (got.prior_mean.isna() == (got.prior_games == 0)).all()
    ss = ((got.actual - got.predicted) ** 2).sum()
    st = ((got.actual - got.actual.mean()) ** 2).sum()
    assert 1 - ss / st >= 0.50


def test_adjusted_yards_satisfy_both_sides(spark, medium, scratch):
    """Each effect is the shrunk mean of what the games leave after the other side's effect."""
    got = opponent_adjusted_passing(spark, medium, k=5, out=scratch).toPandas()
    met = spark.read.parquet(f"{scratch}/met").toPandas().astype({"player_id": str})
    met["mean"] = met.groupby("season").yards.transform("sum") / met.groupby("season").n.transform("sum")
    for side, key in (("player", "player_id"), ("opponent", "team_code")):
        own = got[got.side == side].rename(columns={"id": key, "adjusted_yards": side})
        met = met.merge(own[["season", key, side]], on=["season", key], validate="many_to_one")
        assert not own.duplicated(["season", key]).any()
    for key, side, other in (("player_id", "player", "opponent"), ("team_code", "opponent", "player")):
        left = (met.yards - met.n * met[other]).groupby([met.season, met[key]]).sum()
        groups = met.groupby(["season", key])
        effect = groups[side].first() - groups["mean"].first()
        assert (effect - left / (groups.n.sum() + 5)).abs().max() < 1e-8


def test_models_are_fitted_in_few_partitions(spark):
    """Rows spread thinly over many partitions are fitted in two partitions per core."""

    class Counting:
        def fit(self, rows):
            return rows.rdd.getNumPartitions(), rows.count()

    cores = spark.sparkContext.defaultParallelism
    assert models._fit(Counting(), spark.range(0, 1000, 1, 10 * cores)) == (2 * cores, 1000)

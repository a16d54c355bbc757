"""Approximate jobs against brute-force answers."""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pandas as pd

from gridiron.plans.approximate import approx_distinct_players, approx_yards_quantiles, frequent_names
from gridiron.plans.quality import name_variants
from gridiron.functions.numbers import NUMBER_PATTERN


def _num(s: pd.Series) -> pd.Series:
    txt = s.str.extract(NUMBER_PATTERN.replace("(?:", "(?:"))[0]
    return pd.to_numeric(txt, errors="coerce").apply(lambda v: math.trunc(v) if pd.notna(v) else np.nan)


def test_quantile_ranks_within_bound(spark, medium):
    qb = pd.read_parquet(f"{medium}/qb_game_logs.parquet")
    qb = qb[qb.name.notna() & qb.passing_yards.notna() & (qb.games_played == 1)]
    qb = qb.assign(y=_num(qb.passing_yards)).dropna(subset=["y"])
    got = approx_yards_quantiles(spark, medium).toPandas()
    for season, grp in qb.groupby("season"):
        vals = np.sort(grp.y.to_numpy())
        n = len(vals)
        rows = got[got.season == season]
        assert len(rows) == 9 and (rows.n == n).all()
        for _, r in rows.iterrows():
            target = math.ceil(r.p * n)
            ranks = np.nonzero(vals == r.value)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * n + 1e-9


def test_distinct_players_within_five_percent(spark, medium):
    got = approx_distinct_players(spark, medium).toPandas()
    for t in ("qb_game_logs", "rb_game_logs", "wr_game_logs"):
        df = pd.read_parquet(f"{medium}/{t}.parquet")
        df = df[df.games_played == 1]
        exact = df.groupby("season").player_id.nunique()
        rows = df.groupby("season").size()
        mine = got[got.table_name == t].set_index("season")
        assert (mine.rows == rows.reindex(mine.index)).all()
        err = (mine.players - exact.reindex(mine.index)).abs() / exact.reindex(mine.index)
        assert err.max() <= 0.05


def test_frequent_names_brute_force(spark, medium):
    names = pd.read_parquet(f"{medium}/qb_game_logs.parquet").name.dropna()
    n = len(names)
    counts = names.value_counts()
    got = frequent_names(spark, medium).toPandas().set_index("name")
    must = set(counts[counts >= 0.01 * n].index)
    assert must <= set(got.index)
    assert all(counts[x] >= 0.005 * n for x in got.index)
    assert (got.rows - counts.reindex(got.index)).abs().max() <= 0.001 * n
    assert np.allclose(got.share, got.rows / n)


def test_name_variants_brute_force(spark, medium):
    # Names of the three logs and the profiles; the canonical form by its stated rule.
    frames = [pd.read_parquet(f"{medium}/{t}.parquet", columns=["name", "player_id"])
              for t in ("qb_game_logs", "rb_game_logs", "wr_game_logs", "players")]
    df = pd.concat(frames).dropna(subset=["name"])
    df["canonical"] = df.name.map(lambda s: " ".join(unicodedata.normalize("NFC", s).split()).casefold())
    g = df.groupby("canonical").agg(spellings=("name", "nunique"), rows=("name", "size"), player_ids=("player_id", "nunique"))
    want = g[g.spellings >= 2].sort_index()
    got = name_variants(spark, medium).toPandas().set_index("canonical").sort_index()
    assert list(got.index) == list(want.index)
    assert (got[["spellings", "rows", "player_ids"]].to_numpy() == want.to_numpy()).all()

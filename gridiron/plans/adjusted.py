"""Passing yards adjusted for the strength of the other side."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.functions.numbers import stat_int
from gridiron.plans.inputs import current, raw
from gridiron.plans.storage import run_folder


def opponent_adjusted_passing(spark: SparkSession, root: str, k: float = 5, out: str | None = None) -> DataFrame:
    """Rate quarterbacks and defences per season, each adjusted for whom they faced.

    A game's yards are the season's mean plus an effect of the player and one
    of the opponent, both shrunk towards 0 as if by ``k`` average games.  Given
    the opponents' effects, each player's follows, which leaves one equation
    per opponent.  Spark sums up these equations; each season's are solved at
    once, and they number no more than the league has teams.

    Returns ``season``, ``side`` (``player`` or ``opponent``), ``id``, ``games``,
    ``mean_yards`` and ``adjusted_yards``.  The games per player and opponent
    are written under ``out`` first, since several steps read them.
    """
    folder = run_folder(spark, "opponent_adjusted_passing", out)
    teams = raw(spark, root, "teams").select("team_code").distinct()
    games = current(spark, root, "qb_game_logs", ["games_played", "passing_yards", "opponent"]).where("games_played = 1")
    games = games.select("season", "player_id", F.upper(F.trim("opponent")).alias("team_code"), stat_int("passing_yards").alias("yards")).where("yards IS NOT NULL")
    met = games.join(teams, "team_code").groupBy("season", "player_id", "team_code").agg(F.count("*").alias("n"), F.sum("yards").alias("yards"))
    met.write.mode("overwrite").parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")

    means = met.groupBy("season").agg((F.sum("yards") / F.sum("n")).alias("mean"))
    players = met.groupBy("season", "player_id").agg(
        F.sum("n").alias("games"), F.sum("yards").alias("yards"), F.collect_list(F.struct("team_code", "n", "yards")).alias("met")
    )
    players = players.join(means, "season").withColumn("above", F.col("yards") - F.col("games") * F.col("mean"))
    faced = players.select("season", "mean", "games", "above", "met", F.explode("met").alias("own"))
    opponents = faced.groupBy("season", F.col("own.team_code").alias("team_code")).agg(
        F.sum("own.n").alias("games"),
        F.sum("own.yards").alias("yards"),
        F.first("mean").alias("mean"),
        F.sum(F.col("own.yards") - F.col("own.n") * F.col("mean") - F.col("own.n") * F.col("above") / (F.col("games") + k)).alias("above"),
    )
    shared = faced.select("season", "games", "own", F.explode("met").alias("other")).groupBy(
        "season", F.col("own.team_code").alias("team_code"), F.col("other.team_code").alias("other_code")
    ).agg(F.sum(F.col("own.n") * F.col("other.n") / (F.col("games") + k)).alias("shared"))

    def solve(shared: pd.DataFrame) -> pd.DataFrame:
        teams = shared.drop_duplicates("team_code")
        places = pd.Series(range(len(teams)), teams["team_code"])
        system = np.diag(teams["games"].to_numpy(float) + k)
        system[places[shared["team_code"]], places[shared["other_code"]]] -= shared["shared"].to_numpy()
        effects = np.linalg.solve(system, teams["above"].to_numpy())
        return teams[["season", "team_code", "games", "yards", "mean"]].assign(effect=effects)

    solved = shared.join(opponents, ["season", "team_code"]).groupBy("season").applyInPandas(
        solve, "season int, team_code string, games long, yards long, mean double, effect double"
    )
    solved.write.mode("overwrite").parquet(f"{folder}/opponents")
    solved = spark.read.parquet(f"{folder}/opponents")

    against = met.join(solved.select("season", "team_code", "effect"), ["season", "team_code"]).join(means, "season")
    rated = against.groupBy("season", "player_id").agg(
        F.sum("n").alias("games"), F.sum("yards").alias("yards"), F.first("mean").alias("mean"),
        (F.sum(F.col("yards") - F.col("n") * (F.col("mean") + F.col("effect"))) / (F.sum("n") + k)).alias("effect"),
    )
    columns = ["games", (F.col("yards") / F.col("games")).alias("mean_yards"), (F.col("mean") + F.col("effect")).alias("adjusted_yards")]
    return rated.select("season", F.lit("player").alias("side"), F.col("player_id").cast("string").alias("id"), *columns).unionByName(
        solved.select("season", F.lit("opponent").alias("side"), F.col("team_code").alias("id"), *columns)
    )

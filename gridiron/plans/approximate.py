"""Approximate answers in one pass: quantiles, distinct counts, frequent names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.operators.cleaning import number
from gridiron.operators.sketches import heavy_hitters
from gridiron.plans.storage import run_folder
from gridiron.plans.inputs import cleaned, raw
from gridiron.sources.schemas import POSITION_TABLES

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_yards_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of passing yards in played QB games, per season.

    ``percentile_approx`` keeps a mergeable sketch per group (rank error about
    ``n / accuracy``), so the pass is map-side combined and no group's values
    are gathered in one task.
    """
    df = cleaned(spark, root, "qb_game_logs").where(F.col("games_played") == 1)
    y = number(df, "passing_yards")
    per_season = df.groupBy("season").agg(
        F.percentile_approx(y, DECILES, accuracy).alias("qs"), F.count(y).alias("n")
    ).where(F.col("n") > 0)
    ps = F.array(*[F.lit(p) for p in DECILES])
    return per_season.select(
        "season",
        F.inline(F.arrays_zip(ps.alias("p"), F.col("qs").cast("array<double>").alias("value"))),
        "n",
    ).select("season", "p", "value", "n")


def approx_distinct_players(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players with a played game per table and season (HyperLogLog++)."""
    parts = [
        raw(spark, root, t).where(F.col("games_played") == 1).select(F.lit(t).alias("table_name"), "season", "player_id")
        for t in POSITION_TABLES.values()
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "season").agg(
        F.approx_count_distinct("player_id", rsd).alias("players"), F.count(F.lit(1)).alias("rows")
    )


def frequent_names(spark: SparkSession, root: str, min_share: float = 0.01, k: int = 2000) -> DataFrame:
    """Names carrying at least ``min_share`` of QB rows, with estimated counts.

    Misra-Gries summaries with ``k`` counters undercount by at most
    ``N/(k+1)``; keeping candidates whose estimate reaches
    ``(min_share - 1/(k+1)) N`` returns every name at ``min_share`` and none
    far below it.
    """
    hh = heavy_hitters(raw(spark, root, "qb_game_logs"), "name", run_folder(spark, "frequent_names"), k)
    floor = (F.lit(min_share) - F.lit(1.0 / (k + 1))) * F.col("total")
    return hh.where(F.col("estimate") >= floor).select(
        F.col("value").alias("name"),
        F.col("estimate").cast("bigint").alias("rows"),
        (F.col("estimate") / F.col("total")).alias("share"),
    )

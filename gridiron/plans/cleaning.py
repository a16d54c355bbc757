"""Cleaning jobs: the cleaned and typed views every other job starts from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.operators.cleaning import complete_cases as keep_complete
from gridiron.operators.cleaning import number, player_games, typed_stats
from gridiron.plans.inputs import cleaned, raw
from gridiron.sources.schemas import YARD_COLUMN

QB_INT_STATS = [
    "passes_completed", "passes_attempted", "passing_yards", "td_passes", "ints", "sacks",
    "rushing_attempts", "rushing_yards", "rushing_tds", "fumbles",
]
CORRELATED_STATS = ["passing_yards", "td_passes", "ints", "sacks"]
DEFAULT_PLAYER = "Quarrow, Dell"


def clean_game_logs(spark: SparkSession, root: str) -> DataFrame:
    """All three position tables cleaned on their yard column, stacked.

    ``(table_name, player_id, name, season, season_type, week, game_date, yards)``.
    """
    parts = []
    for table, yard in YARD_COLUMN.items():
        df = cleaned(spark, root, table)
        parts.append(
            df.select(
                F.lit(table).alias("table_name"),
                "player_id", "name", "season", "season_type", "week", "game_date",
                F.col(yard).alias("yards"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def typed_stat_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every QB row with its integer stats typed; junk and placeholders NULL."""
    df = raw(spark, root, "qb_game_logs")
    return typed_stats(df, QB_INT_STATS).select(
        "player_id", "name", "season", "season_type", "week", *QB_INT_STATS
    )


def complete_cases(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned QB games whose four correlated stats all hold numbers (doubles)."""
    return keep_complete(cleaned(spark, root, "qb_game_logs", cast=False), CORRELATED_STATS)


def player_game_history(spark: SparkSession, root: str, player_name: str = DEFAULT_PLAYER) -> DataFrame:
    """All cleaned QB games of one exact name, game by game; may be empty."""
    df = player_games(cleaned(spark, root, "qb_game_logs"), player_name)
    return df.select(
        "player_id", "season", "season_type", "week", "game_date", "home_or_away", "opponent", "outcome",
        F.col("passing_yards").cast("int").alias("passing_yards"),
        number(df, "td_passes").alias("td_passes"),
    )

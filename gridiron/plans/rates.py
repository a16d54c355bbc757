"""Per-game rate jobs: one value per cleaned game row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridiron.operators.rates import passer_rating, per_game_rate, sort_rows
from gridiron.plans.inputs import cleaned


def qb_passer_rating(spark: SparkSession, root: str, ordered: bool = True) -> DataFrame:
    """The project's passer rating per cleaned QB game (heavy interception term)."""
    df = cleaned(spark, root, "qb_game_logs", cast=False)
    out = df.select("name", passer_rating(df).alias("passer_rating"))
    return sort_rows(out, "passer_rating") if ordered else out


def rb_yards_per_carry(spark: SparkSession, root: str, ordered: bool = True) -> DataFrame:
    """Rushing yards per carry per cleaned RB game."""
    df = cleaned(spark, root, "rb_game_logs", cast=False)
    return per_game_rate(df, "rushing_yards", "rushing_attempts", "yards_per_carry", ordered=ordered)


def rb_td_rate(spark: SparkSession, root: str, ordered: bool = True) -> DataFrame:
    """Rushing touchdowns per hundred carries per cleaned RB game."""
    df = cleaned(spark, root, "rb_game_logs", cast=False)
    return per_game_rate(df, "rushing_tds", "rushing_attempts", "td_rate", 100.0, ordered=ordered)


def wr_yards_per_reception(spark: SparkSession, root: str, ordered: bool = True) -> DataFrame:
    """Receiving yards per catch per cleaned receiver game."""
    df = cleaned(spark, root, "wr_game_logs", cast=False)
    return per_game_rate(df, "receiving_yards", "receptions", "yards_per_reception", ordered=ordered)


def wr_td_percentage(spark: SparkSession, root: str, ordered: bool = True) -> DataFrame:
    """Share of catches that scored, in percent, per cleaned receiver game."""
    df = cleaned(spark, root, "wr_game_logs", cast=False)
    return per_game_rate(df, "receiving_tds", "receptions", "td_percentage", 100.0, ordered=ordered)


def wr_yards_per_game(spark: SparkSession, root: str, ordered: bool = True) -> DataFrame:
    """Receiving yards divided by games played per cleaned receiver game row."""
    df = cleaned(spark, root, "wr_game_logs", cast=False)
    return per_game_rate(df, "receiving_yards", "games_played", "yards_per_game", ordered=ordered)


def wr_yac_percentage(spark: SparkSession, root: str, ordered: bool = True) -> DataFrame:
    """Yards after catch as a percentage of receiving yards per cleaned receiver game."""
    df = cleaned(spark, root, "wr_game_logs", cast=False)
    return per_game_rate(df, "yards_after_catch", "receiving_yards", "yac_percentage", 100.0, ordered=ordered)

"""Per-player statistics over cleaned or current rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.operators.aggregates import player_average, player_consistency as consistency_by
from gridiron.operators.aggregates import split_means
from gridiron.operators.aggregates import summary_statistics as describe
from gridiron.plans.inputs import cleaned, current
from gridiron.plans.storage import run_folder
from gridiron.sources.parallel import for_each
from gridiron.sources.schemas import YARD_COLUMN


def player_average_yards(
    spark: SparkSession, root: str, table: str = "qb_game_logs", yard_column: str | None = None
) -> DataFrame:
    """Every name's mean yards per game row on the table's yard column."""
    yard = yard_column or YARD_COLUMN[table]
    return player_average(cleaned(spark, root, table, yard), yard)


def player_consistency(
    spark: SparkSession, root: str, table: str = "qb_game_logs", yard_column: str | None = None
) -> DataFrame:
    """Every name's sample standard deviation of yards (lower is steadier).

    Shown steadiest first: ascending, NULL (fewer than two games) first, ties by name.
    """
    yard = yard_column or YARD_COLUMN[table]
    out = consistency_by(cleaned(spark, root, table, yard), yard)
    return out.orderBy(F.col("consistency").asc_nulls_first(), F.col("name"))


def rb_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Running backs' consistency on rushing yards."""
    return player_consistency(spark, root, "rb_game_logs", "rushing_yards")


def summary_statistics(spark: SparkSession, root: str, table: str = "wr_game_logs") -> DataFrame:
    """Count, mean, deviation, min and max of every integer and text column."""
    return describe(cleaned(spark, root, table))


def home_away_split(spark: SparkSession, root: str, table: str = "qb_game_logs", stat: str | None = None) -> DataFrame:
    """Each name's mean yards at home beside away, for names with both; passing yards of quarterbacks by default.

    ``stat`` is another integer column of ``table``; without it the table's yard column is taken.
    """
    stat = stat or YARD_COLUMN[table]
    df = cleaned(spark, root, table, stat)
    return split_means(
        df, stat, "home_or_away", "Home", "Away", ["name"],
        ("home_games", "away_games", "avg_home_yards", "avg_away_yards"),
    ).select("name", "avg_home_yards", "avg_away_yards")


def home_away_split_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Home versus away mean passing yards per QB identity and season (current rows)."""
    df = current(spark, root, "qb_game_logs", ["name", "passing_yards", "home_or_away"])
    df = df.where(df["name"].isNotNull() & df["passing_yards"].isNotNull())
    return split_means(
        df, "passing_yards", "home_or_away", "Home", "Away", ["player_id", "season"],
        ("home_games", "away_games", "avg_home_yards", "avg_away_yards"),
    )


def home_advantage(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How many more yards players gain at home than away, per position, every name weighing the same.

    The names' means are written under ``<out>/<table>``.  ``compared`` counts
    the names with a mean on both sides, over which the difference is averaged.
    """
    base = run_folder(spark, "home_advantage", out)

    def one(table: str) -> DataFrame:
        home_away_split(spark, root, table).write.parquet(f"{base}/{table}")
        gain = F.col("avg_home_yards") - F.col("avg_away_yards")
        return spark.read.parquet(f"{base}/{table}").agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("names"),
            F.count(gain).alias("compared"),
            F.avg(gain).alias("mean_difference"),
            (F.stddev_samp(gain) / F.sqrt(F.nullif(F.count(gain), F.lit(0)))).alias("standard_error"),
        )

    return reduce(DataFrame.unionByName, for_each(YARD_COLUMN, one))

"""Jobs joining game logs to player profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.functions.text import normalized_college
from gridiron.operators.cleaning import number
from gridiron.plans.inputs import current, raw
from gridiron.sources.schemas import POSITION_TABLES
from gridiron.sources.tables import read_table


def completed_years(born: Column, on: Column) -> Column:
    """Whole years completed from ``born`` to ``on``; a birthday on the day counts."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))
    )
    return (F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_curve(spark: SparkSession, root: str) -> DataFrame:
    """QB production by age in whole years at game time.

    The join to the profiles is on ``player_id``; Spark broadcasts the
    profile side when its measured size allows, and otherwise splits any
    skewed partition of the game side.
    """
    df = current(spark, root, "qb_game_logs", ["games_played", "passing_yards", "td_passes"]).where(
        (F.col("games_played") == 1) & F.col("game_date").isNotNull()
    )
    games = df.select(
        "player_id", "game_date",
        number(df, "passing_yards").alias("py"), number(df, "td_passes").alias("td"),
    )
    born = read_table(spark, root, "players").select("player_id", "birth_date").where(F.col("birth_date").isNotNull())
    aged = games.join(born, "player_id", "inner").withColumn("age", completed_years(F.col("birth_date"), F.col("game_date")))
    return aged.groupBy("age").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_distinct("player_id").alias("players"),
        F.avg("py").alias("mean_passing_yards"),
        F.avg("td").alias("mean_td_passes"),
    )


def _yards_per_player(spark: SparkSession, root: str) -> DataFrame:
    """Per player id over the current rows of all three tables: rows, games, yards."""
    parts = []
    for table in POSITION_TABLES.values():
        df = current(spark, root, table, ["games_played", "passing_yards", "rushing_yards", "receiving_yards"])
        if table == "qb_game_logs":
            a, b = number(df, "passing_yards"), number(df, "rushing_yards")
        else:
            a, b = number(df, "rushing_yards"), number(df, "receiving_yards")
        yards = F.coalesce(a, F.lit(0)).cast("bigint") + F.coalesce(b, F.lit(0)).cast("bigint")
        parts.append(
            df.groupBy("player_id").agg(
                F.count_if(F.col("games_played") == 1).alias("games"), F.sum(yards).alias("yards")
            )
        )
    return reduce(DataFrame.unionByName, parts).groupBy("player_id").agg(
        F.sum("games").alias("games"), F.sum("yards").alias("yards")
    )


def college_production(spark: SparkSession, root: str) -> DataFrame:
    """Total yards in all three tables by players of each (normalised) college.

    Rows are reduced to one row per player before the join to profiles, so
    the join and the college grouping see players, not games.
    """
    per_player = _yards_per_player(spark, root)
    colleges = (
        read_table(spark, root, "players")
        .select("player_id", normalized_college("college").alias("college"))
        .where(F.col("college").isNotNull())
    )
    return per_player.join(colleges, "player_id", "inner").groupBy("college").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("games").cast("bigint").alias("games"),
        F.sum("yards").cast("bigint").alias("total_yards"),
    )


def rookie_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Each QB's first regular season with a played game, its totals and the profile debut."""
    df = current(spark, root, "qb_game_logs", ["games_played", "passing_yards", "td_passes", "ints"]).where(
        (F.col("season_type") == "Regular Season") & (F.col("games_played") == 1)
    )
    first = df.withColumn("first_season", F.min("season").over(Window.partitionBy("player_id")))
    rookie = first.where(F.col("season") == F.col("first_season"))
    totals = rookie.groupBy("player_id", "first_season").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(number(df, "passing_yards")).cast("bigint").alias("passing_yards"),
        F.sum(number(df, "td_passes")).cast("bigint").alias("td_passes"),
        F.sum(number(df, "ints")).cast("bigint").alias("ints"),
    )
    debut = read_table(spark, root, "players").select("player_id", F.col("debut_season").alias("profile_debut"))
    return totals.join(debut, "player_id", "left").select(
        "player_id", "first_season", "profile_debut", "games", "passing_yards", "td_passes", "ints"
    )


def clean_player_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles with tidy position and college text, age at debut and game-row counts."""
    players = read_table(spark, root, "players")
    log_rows = reduce(
        DataFrame.unionByName, [raw(spark, root, t).select("player_id") for t in POSITION_TABLES.values()]
    ).groupBy("player_id").agg(F.count(F.lit(1)).alias("log_rows"))
    debut_day = F.make_date(F.col("debut_season"), F.lit(9), F.lit(1))
    return players.join(log_rows, "player_id", "left").select(
        "player_id",
        "name",
        F.upper(F.trim(F.col("position"))).alias("position"),
        normalized_college("college").alias("college"),
        "debut_season",
        completed_years(F.col("birth_date"), debut_day).alias("debut_age"),
        F.coalesce(F.col("log_rows"), F.lit(0)).cast("bigint").alias("log_rows"),
    )

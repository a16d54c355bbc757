"""How careers run: how long they last, and how players return after sitting out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.operators.cleaning import number
from gridiron.plans.inputs import current, raw
from gridiron.sources.schemas import YARD_COLUMN


def career_survival(spark: SparkSession, root: str) -> DataFrame:
    """Per position: the share of careers that go on after each number of seasons.

    A career whose last season is the newest of its table may go on, so it
    counts among those at risk but never as ended (a Kaplan-Meier curve).
    Only the first step shuffles players; the curve itself is worked out on
    counts per length and last season, at most one row per pair of seasons.
    """

    def one(table: str) -> DataFrame:
        return raw(spark, root, table).where("games_played = 1").select(F.lit(table).alias("table_name"), "player_id", "season")

    spans = reduce(DataFrame.unionByName, map(one, YARD_COLUMN)).groupBy("table_name", "player_id").agg(F.min("season").alias("first"), F.max("season").alias("last"))
    spans = spans.groupBy("table_name", (F.col("last") - F.col("first") + 1).alias("seasons"), "last").agg(F.count("*").alias("careers"))
    ended = F.when(F.col("last") < F.col("newest"), F.col("careers")).otherwise(0)
    lengths = spans.withColumn("newest", F.max("last").over(Window.partitionBy("table_name")))
    lengths = lengths.groupBy("table_name", "seasons").agg(F.sum("careers").alias("careers"), F.sum(ended).alias("ended"))
    table = Window.partitionBy("table_name")
    at_risk = lengths.withColumn("at_risk", F.sum("careers").over(table.orderBy(F.desc("seasons"))))
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(table.orderBy("seasons"))
    return at_risk.select("table_name", "seasons", "at_risk", "ended", survival.alias("survival"))


def absence_effect(spark: SparkSession, root: str) -> DataFrame:
    """Yards in the first game back after an absence, against the season until then, by position and games missed.

    An absence is a run of games sat out between two games played in one
    season.  The windows span one player's season, a few dozen rows at most.
    """

    def one(table: str) -> DataFrame:
        games = current(spark, root, table, ["games_played", YARD_COLUMN[table]]).where("game_date IS NOT NULL")
        return games.select(
            F.lit(table).alias("table_name"), "player_id", "season", "game_date", "season_type", "week", "games_played",
            number(games, YARD_COLUMN[table]).alias("yards"),
        )

    season = Window.partitionBy("table_name", "player_id", "season").orderBy("game_date", "season_type", "week")
    earlier = season.rowsBetween(Window.unboundedPreceding, -1)
    games = reduce(DataFrame.unionByName, map(one, YARD_COLUMN)).withColumn("place", F.row_number().over(season))
    not_out = F.when(~F.col("games_played").eqNullSafe(0), F.struct("place", "games_played"))
    back = games.select(
        "table_name", "place", "games_played", F.col("yards").cast("double").alias("after"),
        F.max(not_out).over(earlier).alias("previous"),
        F.avg(F.when(F.col("games_played") == 1, F.col("yards"))).over(earlier).alias("before"),
    )
    back = back.where("games_played = 1 AND previous.games_played = 1 AND place - previous.place > 1")
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    return back.groupBy("table_name", (F.col("place") - F.col("previous.place") - 1).alias("missed")).agg(
        F.count("*").alias("absences"),
        F.count_if(both).alias("compared"),
        F.avg(F.when(both, F.col("before"))).alias("mean_before"),
        F.avg(F.when(both, F.col("after"))).alias("mean_after"),
        F.try_divide(F.stddev_samp(F.col("after") - F.col("before")), F.sqrt(F.count_if(both))).alias("standard_error"),
    )

"""The console report as one table.

Eighteen sections (seventeen when the receiver table has no yards-after-catch
column), each the first rows of one job in that job's own order, stacked as
``(section, position, rank, name, value, value2)``.

Per table the report makes two passes over the rows: one per-name aggregate
holding every name-keyed figure the report needs (means, deviations,
home/away means, totals) and one per-row projection of the per-game rates.
Both are unpivoted to ``(section, name, value)`` rows, and a single
row-number window per section keeps each section's first rows.  Spark limits
every section per partition before that window's shuffle, so only a few rows
per section and partition cross the network.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.operators.cleaning import number
from gridiron.operators.rates import passer_rating, ratio
from gridiron.plans.inputs import cleaned
from gridiron.plans.leaderboards import POSITION_BOARDS
from gridiron.sources.tables import has_column

# How each section orders its rows: largest first (NULL last), smallest first
# (NULL first), or by name.
DESC, ASC_NULLS_FIRST, BY_NAME = "desc", "asc_nulls_first", "name"
WIDEST = 20


def _entry(section: str, position: str, value: Column, order: str, rows: int, value2: Column | None = None,
           keep: Column | None = None) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        F.lit(position).alias("position"),
        value.cast("double").alias("value"),
        (value2 if value2 is not None else F.lit(None)).cast("double").alias("value2"),
        F.lit(order).alias("order"),
        F.lit(rows).alias("rows"),
        (keep if keep is not None else F.lit(True)).alias("keep"),
    )


def _stack(df: DataFrame, entries: list[Column]) -> DataFrame:
    return df.select("name", F.inline(F.array(*entries))).where(F.col("keep")).drop("keep")


def performance_report(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The fixed report sections over the cleaned QB, RB and WR logs."""
    # Yard cells stay text: name-keyed figures truncate to integers, per-game
    # rates use the plain numbers.
    qb = cleaned(spark, root, "qb_game_logs", cast=False)
    rb = cleaned(spark, root, "rb_game_logs", cast=False)
    wr = cleaned(spark, root, "wr_game_logs", cast=False)
    boards = {t: [(p, s) for p, tt, s in POSITION_BOARDS if tt == t] for _, t, _ in POSITION_BOARDS}

    py = number(qb, "passing_yards")
    home, away = F.col("home_or_away") == "Home", F.col("home_or_away") == "Away"
    qb_names = qb.groupBy("name").agg(
        F.avg(py).alias("avg_yards"),
        F.stddev_samp(py).alias("consistency"),
        F.count_if(home).alias("home_games"),
        F.count_if(away).alias("away_games"),
        F.avg(F.when(home, py)).alias("avg_home"),
        F.avg(F.when(away, py)).alias("avg_away"),
        *[F.sum(number(qb, s)).alias(s) for _, s in boards["qb_game_logs"]],
    )
    ry = number(rb, "rushing_yards")
    rb_rate = F.try_divide(
        number(rb, "rushing_yards", integer=False), number(rb, "games_played", integer=False)
    ).cast("float")
    rb_names = rb.groupBy("name").agg(
        F.sum(ry).alias("rushing_total"),
        F.stddev_samp(ry).alias("consistency"),
        F.avg(rb_rate).alias("avg_per_game"),
        *[F.sum(number(rb, s)).alias(s) for _, s in boards["rb_game_logs"]],
    )
    wr_names = wr.groupBy("name").agg(*[F.sum(number(wr, s)).alias(s) for _, s in boards["wr_game_logs"]])

    def board_entries(table: str) -> list[Column]:
        return [_entry(f"position_leaderboards:{s}", p, F.col(s), DESC, n) for p, s in boards[table]]

    both_sides = (F.col("home_games") > 0) & (F.col("away_games") > 0)
    parts = [
        _stack(qb_names, [
            _entry("player_average_yards", "QB", F.col("avg_yards"), DESC, n),
            _entry("player_consistency", "QB", F.col("consistency"), ASC_NULLS_FIRST, n),
            _entry("home_away_split", "QB", F.col("avg_home"), BY_NAME, 2 * n, F.col("avg_away"), both_sides),
            *board_entries("qb_game_logs"),
        ]),
        _stack(qb, [_entry("qb_passer_rating", "QB", passer_rating(qb), DESC, n)]),
        _stack(rb_names, [
            _entry("top_players_by_total", "RB", F.col("rushing_total"), DESC, 5),
            _entry("player_consistency", "RB", F.col("consistency"), ASC_NULLS_FIRST, n),
            *board_entries("rb_game_logs"),
            _entry("rb_top_yards_per_game", "RB", F.col("avg_per_game"), DESC, n),
        ]),
        _stack(rb, [
            _entry("rb_yards_per_carry", "RB", ratio(rb, "rushing_yards", "rushing_attempts"), DESC, n),
            _entry("rb_td_rate", "RB", ratio(rb, "rushing_tds", "rushing_attempts", 100.0), DESC, n),
        ]),
        _stack(wr_names, board_entries("wr_game_logs")),
        _stack(wr, [
            _entry("wr_yards_per_reception", "WR", ratio(wr, "receiving_yards", "receptions"), DESC, n),
            *(
                [_entry("wr_yac_percentage", "WR", ratio(wr, "yards_after_catch", "receiving_yards", 100.0), DESC, n)]
                if has_column(spark, root, "wr_game_logs", "yards_after_catch")
                else []
            ),
        ]),
    ]
    stacked = reduce(DataFrame.unionByName, parts)
    value, order = F.col("value"), F.col("order")
    nulls_key = (
        F.when(order == DESC, value.isNull()).when(order == ASC_NULLS_FIRST, value.isNotNull()).otherwise(F.lit(False))
    )
    value_key = F.when(order == DESC, -value).when(order == ASC_NULLS_FIRST, value)
    w = Window.partitionBy("section", "position").orderBy(nulls_key, value_key.asc_nulls_last(), F.col("name"))
    ranked = stacked.withColumn("rank", F.row_number().over(w).cast("int"))
    top = ranked.where(F.col("rank") <= max(WIDEST, 2 * n)).where(F.col("rank") <= F.col("rows"))
    return top.select("section", "position", "rank", "name", "value", "value2")

"""Batch jobs over stat corrections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.functions.numbers import stat_int
from gridiron.operators.cleaning import number
from gridiron.operators.corrections import GAME, apply_corrections, normalized_stat, validated, winners
from gridiron.plans.inputs import current, raw
from gridiron.sources.schemas import GAME_KEY, POSITION_TABLES, YARD_COLUMN
from gridiron.sources.tables import read_table


def corrected_season_totals(spark: SparkSession, root: str) -> DataFrame:
    """QB season passing totals after applying the latest valid corrections to current rows."""
    fixes = validated(read_table(spark, root, "stat_corrections"))
    qb_cells = winners(fixes.where(F.col("failed_check").isNull() & (F.col("position_group") == "QB")))
    # Only the summed cells need replacing; a row counts as corrected when any
    # of its cells has a winning correction.
    stats = ["passing_yards", "td_passes", "ints"]
    rows = apply_corrections(current(spark, root, "qb_game_logs", stats), qb_cells, stats)
    return rows.groupBy("player_id", "season", "season_type").agg(
        F.sum(number(rows, "passing_yards")).cast("bigint").alias("passing_yards"),
        F.sum(number(rows, "td_passes")).cast("bigint").alias("td_passes"),
        F.sum(number(rows, "ints")).cast("bigint").alias("ints"),
        F.count_if("corrected").alias("corrected_rows"),
    )


def _then_and_now(arrival: str, row: Column) -> list[Column]:
    """The largest ``row`` of those that arrived before April of the year after their season, and of all."""
    closed = F.make_timestamp(F.col("season") + 1, F.lit(4), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return [F.max(F.when(F.col(arrival) < closed, row)).alias("then"), F.max(row).alias("now")]


def restated_season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Season totals that changed after the season was closed, by late rows, re-scrapes and corrections.

    A season closes on April 1 (UTC) of the next year.  Both states of a game
    come from one aggregation, and so do both states of a corrected cell, so
    the logs are read and shuffled once for the two totals.
    """

    def one(table: str) -> DataFrame:
        return raw(spark, root, table).select(F.lit(table).alias("table_name"), *GAME_KEY, "loaded_at", F.col(YARD_COLUMN[table]).alias("cell"))

    games = reduce(DataFrame.unionByName, map(one, YARD_COLUMN))
    games = games.groupBy("table_name", *GAME_KEY).agg(*_then_and_now("loaded_at", F.struct("loaded_at", "cell")))
    tables = F.create_map(*[F.lit(x) for pair in POSITION_TABLES.items() for x in pair])
    yards = F.create_map(*[F.lit(x) for pair in YARD_COLUMN.items() for x in pair])
    fixes = read_table(spark, root, "stat_corrections").where("week IS NOT NULL").withColumn("table_name", tables[F.col("position_group")])
    fixes = fixes.where(normalized_stat() == yards[F.col("table_name")]).groupBy("table_name", *GAME)
    fixes = fixes.agg(*_then_and_now("ingest_time", F.struct("event_time", "correction_id", "new_value")))
    fixes = fixes.withColumnsRenamed({"then": "fix_then", "now": "fix_now"})

    def totals(state: str) -> list[Column]:
        fix = F.col(f"fix_{state}")
        cell = F.when(fix.isNotNull(), fix["new_value"]).otherwise(F.col(f"{state}.cell"))
        there = F.col(state).isNotNull()
        return [F.count_if(there).alias(f"games_{state}"), F.sum(F.when(there, stat_int(cell).cast("bigint"))).alias(f"yards_{state}")]

    seasons = games.join(fixes, ["table_name", *GAME], "left").groupBy("table_name", "player_id", "season").agg(*totals("then"), *totals("now"))
    changed = seasons.where("games_then <> games_now OR yards_then IS DISTINCT FROM yards_now")
    return changed.select("table_name", "player_id", "season", "games_then", "games_now", "yards_then", "yards_now")

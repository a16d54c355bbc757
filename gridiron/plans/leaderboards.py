"""Leaderboard jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.operators.cleaning import number
from gridiron.operators.distributions import shares_of_total
from gridiron.operators.leaders import ranked_within, top_by_mean_rate, top_n_by_total
from gridiron.plans.inputs import cleaned, current
from gridiron.sources.schemas import GAME_KEY, YARD_COLUMN

# The seven fixed boards: (position, table, stat), in report order.
POSITION_BOARDS = [
    ("QB", "qb_game_logs", "td_passes"),
    ("QB", "qb_game_logs", "passing_yards"),
    ("QB", "qb_game_logs", "rushing_yards"),
    ("WR", "wr_game_logs", "receptions"),
    ("WR", "wr_game_logs", "receiving_yards"),
    ("WR", "wr_game_logs", "receiving_tds"),
    ("RB", "rb_game_logs", "rushing_tds"),
]


def top_players_by_total(
    spark: SparkSession,
    root: str,
    table: str = "rb_game_logs",
    yard_column: str = "rushing_yards",
    stat: str = "rushing_yards",
    n: int = 5,
) -> DataFrame:
    """Top ``n`` names by the total of ``stat`` over cleaned rows."""
    return top_n_by_total(cleaned(spark, root, table, yard_column), stat, n)


def board_totals(df: DataFrame, stats: list[str], key: str = "name") -> DataFrame:
    """Totals of several stats per key in one aggregation pass."""
    return df.groupBy(key).agg(*[F.sum(number(df, s)).cast("bigint").alias(s) for s in stats])


def position_leaderboards(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The seven fixed top-10 boards as ``(stat, position, name, total)``.

    Each table is scanned and aggregated once (all its boards' totals in one
    pass); the totals are unpivoted to one row per (stat, name) and each
    board keeps its first ``n`` by a row-number window, which Spark limits
    per board before the shuffle.
    """
    parts = []
    for table in dict.fromkeys(t for _, t, _ in POSITION_BOARDS):
        boards = [(p, s) for p, t, s in POSITION_BOARDS if t == table]
        totals = board_totals(cleaned(spark, root, table), [s for _, s in boards])
        long = F.array(
            *[F.struct(F.lit(s).alias("stat"), F.lit(p).alias("position"), F.col(s).alias("total")) for p, s in boards]
        )
        parts.append(totals.select("name", F.inline(long)))
    stacked = reduce(DataFrame.unionByName, parts)
    return ranked_within(stacked, ["position", "stat"], "total", n, tiebreak=["name"]).select(
        "stat", "position", "name", "total"
    )


def rb_top_yards_per_game(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top running backs by their mean per-row rushing yards per game played."""
    return top_by_mean_rate(cleaned(spark, root, "rb_game_logs", cast=False), "rushing_yards", "games_played", n)


def leader_share(spark: SparkSession, root: str, stat: str = "td_passes", n: int = 10) -> DataFrame:
    """Each of the top-``n`` QBs' share, in percent, of the leaders' combined total."""
    leaders = top_n_by_total(cleaned(spark, root, "qb_game_logs"), stat, n)
    return shares_of_total(leaders, "total")


def season_leaderboards(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per season, the top QBs by regular-season passing yards; ties share a rank."""
    df = current(spark, root, "qb_game_logs", ["passing_yards"]).where(F.col("season_type") == "Regular Season")
    totals = (
        df.groupBy("season", "player_id")
        .agg(F.sum(number(df, "passing_yards")).cast("bigint").alias("total"))
        .where(F.col("total").isNotNull())
    )
    return ranked_within(totals, ["season"], "total", k).select("season", "player_id", "total", "rank")


def top_single_games(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` best single-game passing performances among current rows."""
    df = current(spark, root, "qb_game_logs", ["games_played", "name", "passing_yards", "td_passes"]).where(
        F.col("games_played") == 1
    )
    games = df.select(
        "player_id", "name", "season", "season_type", "week", "game_date",
        number(df, "passing_yards").alias("passing_yards"),
        number(df, "td_passes").alias("td_passes"),
    ).where(F.col("passing_yards").isNotNull())
    order = [
        F.col("passing_yards").desc(),
        F.col("player_id").asc(),
        F.col("game_date").asc_nulls_last(),
        F.col("season_type").asc(),
        F.col("week").asc(),
    ]
    best = games.orderBy(*order).limit(n)
    # The window runs over the n kept rows only.
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", "player_id", "name", "season", "season_type", "week", "game_date", "passing_yards", "td_passes"
    )


def receiver_position_leaders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Receiving-yards leaders per listed position (trimmed, upper-cased)."""
    df = current(spark, root, "wr_game_logs", ["position", "receiving_yards"]).withColumn("position", F.upper(F.trim(F.col("position"))))
    totals = (
        df.groupBy("position", "player_id")
        .agg(F.sum(number(df, "receiving_yards")).cast("bigint").alias("total"))
        .where(F.col("total").isNotNull())
    )
    return ranked_within(totals, ["position"], "total", k, tiebreak=["player_id"]).select(
        "position", "player_id", "total", "rank"
    )


def _board(spark: SparkSession, root: str, table: str, stat: str, n: int) -> DataFrame:
    return top_n_by_total(cleaned(spark, root, table), stat, n)


def qb_top_passing_tds(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top quarterbacks by total TD passes over cleaned rows."""
    return _board(spark, root, "qb_game_logs", "td_passes", n)


def qb_top_passing_yards(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top quarterbacks by total passing yards over cleaned rows."""
    return _board(spark, root, "qb_game_logs", "passing_yards", n)


def qb_top_rushing_yards(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top quarterbacks by total rushing yards over cleaned QB rows."""
    return _board(spark, root, "qb_game_logs", "rushing_yards", n)


def wr_top_receptions(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top receivers and tight ends by total receptions over cleaned rows."""
    return _board(spark, root, "wr_game_logs", "receptions", n)


def wr_top_receiving_yards(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top receivers and tight ends by total receiving yards over cleaned rows."""
    return _board(spark, root, "wr_game_logs", "receiving_yards", n)


def wr_top_receiving_tds(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top receivers and tight ends by total receiving TDs over cleaned rows."""
    return _board(spark, root, "wr_game_logs", "receiving_tds", n)


def rb_top_rushing_tds(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top running backs by total rushing TDs over cleaned rows."""
    return _board(spark, root, "rb_game_logs", "rushing_tds", n)


def record_progression(spark: SparkSession, root: str) -> DataFrame:
    """Every game that set a single-game yardage record for its position, the record before, and the days it stood.

    Games are first reduced to the best of each date; the running maximum is
    taken over those dates only, of which a calendar has few.
    """

    def one(table: str) -> DataFrame:
        df = current(spark, root, table, ["games_played", YARD_COLUMN[table]])
        return df.where("games_played = 1 AND game_date IS NOT NULL").select(F.lit(table).alias("table_name"), *GAME_KEY, number(df, YARD_COLUMN[table]).alias("yards"))

    games = reduce(DataFrame.unionByName, map(one, YARD_COLUMN)).where("yards IS NOT NULL")
    dates = Window.partitionBy("table_name").orderBy("game_date")
    best = games.groupBy("table_name", "game_date").agg(F.max("yards").alias("yards"))
    best = best.withColumn("previous", F.max("yards").over(dates.rowsBetween(Window.unboundedPreceding, -1)))
    records = best.where("previous IS NULL OR yards > previous").withColumn("days_stood", F.date_diff(F.lead("game_date").over(dates), "game_date"))
    return games.join(records, ["table_name", "game_date", "yards"]).select("table_name", *GAME_KEY, "yards", "previous", "days_stood")

"""Chart jobs: the numbers behind each chart of the chart job, as tables.

Drawing stays with the caller; these jobs compute, in Spark, what a chart
would otherwise compute on rows collected to one machine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.operators.cleaning import complete_cases as keep_complete
from gridiron.operators.cleaning import number, player_games
from gridiron.operators.distributions import (
    box_summary as box,
    correlation_pairs,
    group_stats,
    histogram,
    kernel_density,
    outliers,
    shares_of_total,
    value_counts,
)
from gridiron.plans.cleaning import CORRELATED_STATS, DEFAULT_PLAYER
from gridiron.plans.inputs import cleaned
from gridiron.operators.leaders import top_n_by_total
from gridiron.plans.storage import run_folder


QB_CHART_COLUMNS = ["name", "week", "home_or_away", "passing_yards", "td_passes", "ints", "sacks", "rushing_yards"]


def _qb(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned QB rows with the yard cell left as text (plain numbers, no truncation)."""
    return cleaned(spark, root, "qb_game_logs", cast=False)


def weekly_trend_of(qb: DataFrame, player_name: str = DEFAULT_PLAYER) -> DataFrame:
    """Weekly mean and 95% band of one name's passing yards in cleaned QB rows."""
    df = player_games(qb, player_name)
    df = df.withColumn("passing_yards", number(df, "passing_yards", integer=False))
    y = F.col("passing_yards")
    per_week = (
        df.where(F.col("week").isNotNull() & y.isNotNull())
        .groupBy("week")
        .agg(F.count(y).alias("n"), F.avg(y).alias("mean"), F.stddev_samp(y).alias("sd"))
    )
    half = F.lit(1.96) * F.col("sd") / F.sqrt(F.col("n"))
    return per_week.select(
        "week", "n", "mean",
        F.when(F.col("n") >= 2, F.col("mean") - half).alias("ci_low"),
        F.when(F.col("n") >= 2, F.col("mean") + half).alias("ci_high"),
    )


def weekly_trend(spark: SparkSession, root: str, player_name: str = DEFAULT_PLAYER) -> DataFrame:
    """One name's passing yards by week number: mean with a 95% normal band.

    Weeks merge across seasons and season types, as the trend chart draws
    them.  The band is ``mean -/+ 1.96 sd / sqrt(n)``, NULL below two values.
    """
    return weekly_trend_of(_qb(spark, root), player_name)


def metric_pairs_of(qb: DataFrame, x: str = "passing_yards", y: str = "td_passes") -> DataFrame:
    """Games per distinct (x, y) pair of numbers in cleaned QB rows."""
    pairs = qb.select(number(qb, x, integer=False).alias(x), number(qb, y, integer=False).alias(y)).dropna()
    return pairs.groupBy(x, y).agg(F.count(F.lit(1)).alias("games"))


def metric_pairs(spark: SparkSession, root: str, x: str = "passing_yards", y: str = "td_passes") -> DataFrame:
    """How many cleaned QB games had each pair of (passing yards, TD passes)."""
    return metric_pairs_of(_qb(spark, root), x, y)


def box_summary_of(qb: DataFrame, stat: str = "passing_yards") -> DataFrame:
    """Box-plot numbers of one stat in cleaned QB rows."""
    return box(qb.select(number(qb, stat, integer=False).alias("v")), "v")


def box_summary(spark: SparkSession, root: str, stat: str = "passing_yards") -> DataFrame:
    """Box-plot numbers for passing yards over cleaned QB games."""
    return box_summary_of(_qb(spark, root), stat)


def passing_yards_outliers(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned QB games drawn as single points beyond the whiskers of the passing-yards box plot."""
    qb = _qb(spark, root)
    games = qb.select(
        "player_id", "name", "season", "season_type", "week", "game_date", number(qb, "passing_yards", integer=False).alias("passing_yards")
    )
    return outliers(games, "passing_yards")


def correlation_matrix_of(qb: DataFrame) -> DataFrame:
    """The 16-pair Pearson matrix of the four QB stats over complete rows."""
    return correlation_pairs(keep_complete(qb, CORRELATED_STATS, keep=[]), CORRELATED_STATS)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations of the four QB stats over complete cleaned games."""
    return correlation_matrix_of(_qb(spark, root))


def correlation_by_season(spark: SparkSession, root: str) -> DataFrame:
    """The four-stat correlation matrix per season, with the games used."""
    complete = keep_complete(_qb(spark, root), CORRELATED_STATS, keep=["season"])
    return correlation_pairs(complete, CORRELATED_STATS, groups=["season"], count_alias="games").select(
        "season", "x", "y", "corr", "games"
    )


def venue_density_of(qb: DataFrame, points: int = 100) -> DataFrame:
    """Per venue text: kernel density of passing yards on a grid, with quartiles."""
    rows = qb.select(
        F.col("home_or_away").alias("venue"), number(qb, "passing_yards", integer=False).alias("y")
    ).where(F.col("venue").isNotNull())
    vc = value_counts(rows, "y", ["venue"])
    stats = group_stats(vc, ["venue"])
    curve = kernel_density(vc, stats, ["venue"], points, widen=2.0)
    quart = stats.select("venue", "q1", "median", "q3")
    return curve.join(quart, "venue", "inner").select(
        "venue", F.col("point").cast("int").alias("point"), "x", "density", "n", "q1", "median", "q3"
    )


def venue_density(spark: SparkSession, root: str, points: int = 100) -> DataFrame:
    """Violin numbers: per venue text, a kernel density of passing yards and quartiles."""
    return venue_density_of(_qb(spark, root), points)


def yards_histogram_of(df: DataFrame, measure: str = "rushing_yards", bins: int = 20) -> DataFrame:
    """Equal-width bins of one measure of the given rows."""
    return histogram(df.select(number(df, measure, integer=False).alias("v")), "v", bins)


def yards_histogram(
    spark: SparkSession,
    root: str,
    table: str = "qb_game_logs",
    yard_column: str = "passing_yards",
    measure: str = "rushing_yards",
    bins: int = 20,
) -> DataFrame:
    """Equal-width bins of a measure over a cleaned table (default: QB rushing yards)."""
    return yards_histogram_of(cleaned(spark, root, table, yard_column, cast=False), measure, bins)


def density_curve_of(df: DataFrame, measure: str = "rushing_yards", points: int = 200, bins: int = 20) -> DataFrame:
    """Kernel density of one measure from min to max, also as expected counts per bin."""
    vc = value_counts(df.select(number(df, measure, integer=False).alias("v")), "v")
    stats = group_stats(vc, [])
    curve = kernel_density(vc, stats, [], points, widen=0.0)
    width = (F.col("max") - F.col("min")) / F.lit(bins)
    return curve.select(
        F.col("point").cast("int").alias("point"),
        "x",
        "density",
        (F.col("density") * F.col("n") * width).alias("expected_count"),
    )


def density_curve(
    spark: SparkSession,
    root: str,
    table: str = "qb_game_logs",
    yard_column: str = "passing_yards",
    measure: str = "rushing_yards",
    points: int = 200,
    bins: int = 20,
) -> DataFrame:
    """Kernel density over the histogram's values, also as expected counts per bin."""
    return density_curve_of(cleaned(spark, root, table, yard_column, cast=False), measure, points, bins)


def _long(chart: str, df: DataFrame, series=None, label=None, x=None, y=None, value=None) -> DataFrame:
    def col(c, dtype):
        if c is None:
            return F.lit(None).cast(dtype)
        return (F.col(c) if isinstance(c, str) else c).cast(dtype)

    return df.select(
        F.lit(chart).alias("chart"),
        col(series, "string").alias("series"),
        col(label, "string").alias("label"),
        col(x, "double").alias("x"),
        col(y, "double").alias("y"),
        col(value, "double").alias("value"),
    )


def visualization_tables(
    spark: SparkSession, root: str, player_name: str = DEFAULT_PLAYER, out: str | None = None
) -> DataFrame:
    """The numbers behind all nine charts in one long table.

    The cleaned QB rows are typed once (plain numbers) and written to the run
    folder, as are the cleaned receiver yards; every chart then reads these
    compact tables instead of re-reading and re-parsing the raw logs, and the
    written tables cut the lineage a lost executor would otherwise replay.

    ``(chart, series, label, x, y, value)``:

    * ``passing_yards_bars`` / ``receiving_yards_bars``: label = name, value = total.
    * ``td_share_pie``: label = name, value = share in percent.
    * ``weekly_trend``: series = mean/ci_low/ci_high/n, x = week, value.
    * ``yards_vs_tds``: x = passing yards, y = TD passes, value = games.
    * ``passing_yards_box``: label = statistic, value.
    * ``stat_heatmap``: series = x column, label = y column, value = correlation.
    * ``venue_violin``: series = venue, x = grid point, y = density; label
      ``q1``/``median``/``q3`` rows give the quartiles in value.
    * ``rushing_histogram``: label = bin, x = low, y = high, value = count.
    * ``rushing_density``: x = grid point, y = density, value = expected count.
    """
    base = run_folder(spark, "visualization_tables", out)
    raw_qb = _qb(spark, root)
    typed = raw_qb.select(
        "name", "week", "home_or_away",
        *[number(raw_qb, c, integer=False).alias(c) for c in QB_CHART_COLUMNS[3:]],
    )
    typed.write.mode("overwrite").parquet(f"{base}/qb")
    raw_wr = cleaned(spark, root, "wr_game_logs", cast=False)
    raw_wr.select("name", number(raw_wr, "receiving_yards", integer=False).alias("receiving_yards")).write.mode(
        "overwrite"
    ).parquet(f"{base}/wr")
    qb = spark.read.parquet(f"{base}/qb")
    wr = spark.read.parquet(f"{base}/wr")

    qb_bars = top_n_by_total(qb, "passing_yards", 10)
    wr_bars = top_n_by_total(wr, "receiving_yards", 10)
    pie = shares_of_total(top_n_by_total(qb, "td_passes", 10), "total")
    trend = weekly_trend_of(qb, player_name)
    trend_long = trend.select(
        "week",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("s"), F.col(s).cast("double").alias("v"))
                    for s in ("mean", "ci_low", "ci_high", "n")
                ]
            )
        ),
    )
    box_cols = ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]
    box_long = box_summary_of(qb).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("s"), F.col(c).cast("double").alias("v")) for c in box_cols]))
    )
    violin = venue_density_of(qb)
    quart = violin.select("venue", "q1", "median", "q3").distinct().select(
        "venue",
        F.inline(F.array(*[F.struct(F.lit(c).alias("s"), F.col(c).alias("v")) for c in ("q1", "median", "q3")])),
    )
    parts = [
        _long("passing_yards_bars", qb_bars, label="name", value="total"),
        _long("receiving_yards_bars", wr_bars, label="name", value="total"),
        _long("td_share_pie", pie, label="name", value="share_pct"),
        _long("weekly_trend", trend_long, series="s", x="week", value="v"),
        _long("yards_vs_tds", metric_pairs_of(qb), x="passing_yards", y="td_passes", value="games"),
        _long("passing_yards_box", box_long, label="s", value="v"),
        _long("stat_heatmap", correlation_matrix_of(qb), series="x", label="y", value="corr"),
        _long("venue_violin", violin, series="venue", x="x", y="density"),
        _long("venue_violin", quart, series="venue", label="s", value="v"),
        _long("rushing_histogram", yards_histogram_of(qb), label="bin", x="low", y="high", value="n"),
        _long("rushing_density", density_curve_of(qb), x="x", y="density", value="expected_count"),
    ]
    return reduce(DataFrame.unionByName, parts)

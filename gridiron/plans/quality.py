"""Data-quality audits of the scrape."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.functions.numbers import cell_class
from gridiron.functions.text import canonical_name
from gridiron.operators.current import distinct_versions
from gridiron.plans.inputs import raw
from gridiron.sources.schemas import GAME_KEY, POSITION_TABLES, YARD_COLUMN
from gridiron.sources.tables import read_table

# Text columns that are labels rather than stats.
NON_STAT_TEXT = {"name", "position", "season_type", "home_or_away", "opponent", "outcome", "score"}
CELL_CLASSES = ["numeric", "placeholder", "null", "junk"]


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: raw(spark, root, t) for t in POSITION_TABLES.values()}


def data_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per table and text stat column: numeric, placeholder, NULL and junk cells.

    One aggregation pass per table computes every (column, class) count as a
    conditional count, so rows are not multiplied by an unpivot.
    """
    parts = []
    for table, df in _tables(spark, root).items():
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in NON_STAT_TEXT]
        # Classify each cell once, then count the classes.
        classes = df.select(*[cell_class(c).alias(f"k{i}") for i, c in enumerate(cols)])
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i in range(len(cols)):
            aggs += [F.count_if(F.col(f"k{i}") == k).alias(f"{k}_{i}") for k in CELL_CLASSES]
        wide = classes.agg(*aggs)
        long = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    *[F.col(f"{k}_{i}").alias("nulls" if k == "null" else k) for k in CELL_CLASSES],
                )
                for i, c in enumerate(cols)
            ]
        )
        parts.append(wide.select(F.lit(table).alias("table_name"), "rows", F.inline(long)))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", "rows", "numeric", "placeholder", "nulls", "junk"
    )


def _names(spark: SparkSession, root: str, with_players: bool = False) -> DataFrame:
    parts = [df.select("name", "player_id") for df in _tables(spark, root).values()]
    if with_players:
        parts.append(read_table(spark, root, "players").select("name", "player_id"))
    return reduce(DataFrame.unionByName, parts).where(F.col("name").isNotNull())


def shared_name_players(spark: SparkSession, root: str) -> DataFrame:
    """Names used by two or more player ids, with the dominant id's share of rows.

    Rows are first reduced to (name, player_id) counts with a map-side
    combined aggregate, so a name carried by a large share of all rows costs
    no more than any other.
    """
    pairs = _names(spark, root).groupBy("name", "player_id").agg(F.count(F.lit(1)).alias("c"))
    return (
        pairs.groupBy("name")
        .agg(F.count(F.lit(1)).alias("players"), F.sum("c").alias("rows"), F.max("c").alias("top"))
        .where(F.col("players") >= 2)
        .select("name", "players", "rows", (F.col("top") / F.col("rows")).alias("top_share"))
    )


def name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Canonical names (NFC, trimmed, spaces collapsed, case-folded) with several spellings.

    The Python normaliser runs once per distinct (name, player_id) pair,
    not once per row.
    """
    pairs = _names(spark, root, with_players=True).groupBy("name", "player_id").agg(F.count(F.lit(1)).alias("c"))
    canon = pairs.withColumn("canonical", canonical_name(F.col("name")))
    return (
        canon.groupBy("canonical")
        .agg(
            F.count_distinct("name").alias("spellings"),
            F.sum("c").alias("rows"),
            F.count_distinct("player_id").alias("player_ids"),
        )
        .where(F.col("spellings") >= 2)
    )


def orphan_game_logs(spark: SparkSession, root: str) -> DataFrame:
    """Per game-log table: rows, rows whose player id has no profile, and those ids."""
    per_id = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(t).alias("table_name"), "player_id") for t, df in _tables(spark, root).items()],
    ).groupBy("table_name", "player_id").agg(F.count(F.lit(1)).alias("c"))
    known = read_table(spark, root, "players").select("player_id").distinct().withColumn("known", F.lit(True))
    flagged = per_id.join(known, "player_id", "left")
    orphan = F.col("known").isNull()
    counts = flagged.groupBy("table_name").agg(
        F.sum("c").alias("rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("c"))), F.lit(0)).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_players"),
    )
    names = spark.createDataFrame([(t,) for t in POSITION_TABLES.values()], "table_name string")
    return names.join(counts, "table_name", "left").select(
        "table_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "orphan_rows", "orphan_players")],
    )


def late_arriving_rows(spark: SparkSession, root: str, days: float = 30) -> DataFrame:
    """Per table and season: rows, rows loaded more than ``days`` after the game, worst delay.

    The delay is computed from epoch microseconds and epoch days, so it does
    not depend on the session time zone (game days start at UTC midnight).
    """
    parts = []
    for table, df in _tables(spark, root).items():
        delay = (F.unix_micros("loaded_at") - F.unix_date("game_date").cast("bigint") * 86_400_000_000) / 86_400_000_000.0
        parts.append(
            df.where(F.col("game_date").isNotNull()).select(
                F.lit(table).alias("table_name"), "season", delay.alias("delay")
            )
        )
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") > F.lit(float(days))).alias("late_rows"),
        F.max("delay").alias("max_delay_days"),
    )


def conflicting_rescrapes(spark: SparkSession, root: str) -> DataFrame:
    """Games scraped more than once with differing content, first and last yard text.

    Distinct rows and the per-game grouping both run on one hash partitioning
    by ``player_id``.
    """
    parts = []
    for table, df in _tables(spark, root).items():
        yard = YARD_COLUMN[table]
        versions = distinct_versions(df)
        parts.append(
            versions.groupBy(*GAME_KEY)
            .agg(
                F.count(F.lit(1)).alias("versions"),
                F.min_by(yard, "loaded_at").alias("first_yards"),
                F.max_by(yard, "loaded_at").alias("last_yards"),
                F.min("loaded_at").alias("first_loaded_at"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
            .where(F.col("versions") >= 2)
            .withColumn("table_name", F.lit(table))
        )
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", *GAME_KEY, "versions", "first_yards", "last_yards", "first_loaded_at", "last_loaded_at"
    )

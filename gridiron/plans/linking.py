"""Link game logs to player profiles by name, for logs that carry no player id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.functions.text import canonical_name
from gridiron.plans.inputs import raw
from gridiron.plans.storage import run_folder
from gridiron.sources.parallel import for_each
from gridiron.sources.schemas import YARD_COLUMN


def _compared(df: DataFrame) -> DataFrame:
    """``(name, compared_name)`` of the distinct names in ``df``."""
    return df.where("name IS NOT NULL").select("name").distinct().withColumn("compared_name", canonical_name("name", fold=False))


def with_candidates(logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """``logs`` with a name, and how many ``profiles`` it could mean in the row's season; ``found_id`` is one of them."""
    names = _compared(logs)
    seasons = logs.select("name", "season").distinct().join(names, "name")
    found = seasons.select("compared_name", "season").distinct().join(profiles, "compared_name").where("debut_season <= season").groupBy("compared_name", "season")
    found = found.agg(F.sum("n").alias("candidates"), F.min("found_id").alias("found_id"))
    # The few names of each season find their candidates first, so that the whole rows are shuffled only once.
    found = seasons.join(found, ["compared_name", "season"], "left").na.fill(0, ["candidates"])
    found = found.select(F.col("name").alias("_name"), F.col("season").alias("_season"), "compared_name", "candidates", "found_id")
    rows = logs.join(found, (F.col("name") == F.col("_name")) & F.col("season").eqNullSafe(F.col("_season")))
    return rows.select("compared_name", "season", "name", *[c for c in logs.columns if c not in ("name", "season")], "candidates", "found_id")


def link_logs_by_name(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How many profiles each name of each season could mean, and how often a sole candidate is the right player.

    A profile is a candidate when its name is the same but for case, spacing
    and composition, and the player had made a debut by that season.  Rows are
    written under ``<out>/<table>``, split by ``linked``: those with no
    candidate or several are set aside there.
    """
    base = run_folder(spark, "link_logs_by_name", out)
    players = raw(spark, root, "players")
    # Per name and debut season first: a common name then joins as a few rows, not as all its players.
    profiles = players.join(_compared(players), "name").groupBy("compared_name", "debut_season").agg(F.count("*").alias("n"), F.min("player_id").alias("found_id"))

    def one(table: str) -> DataFrame:
        logs = raw(spark, root, table)
        rows = with_candidates(logs, profiles)
        rows = rows.withColumn("found_id", F.when(F.col("candidates") == 1, F.col("found_id"))).withColumn("linked", F.col("candidates") == 1)
        rows.write.partitionBy("linked").parquet(f"{base}/{table}")
        return (
            spark.read.schema(rows.schema).parquet(f"{base}/{table}")
            .groupBy(F.lit(table).alias("table_name"), "season", F.col("compared_name").alias("name"))
            .agg(F.count("*").alias("rows"), F.max("candidates").alias("candidates"), F.max("found_id").alias("player_id"), F.count_if(F.col("player_id") == F.col("found_id")).alias("right_rows"))
        )

    return reduce(DataFrame.unionByName, for_each(YARD_COLUMN, one))

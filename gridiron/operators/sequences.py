"""Game-by-game sequences per player: rolling windows and streaks.

Both run as windows partitioned by the player key.  The group is one
player's career, bounded by the games a player can play (a few hundred), so
no task grows with the size of the archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rolling_mean(
    df: DataFrame, key: str, order: list[str], value: str, preceding: int, mean_alias: str, count_alias: str
) -> DataFrame:
    """Mean of ``value`` over each row and up to ``preceding`` rows before it."""
    w = Window.partitionBy(key).orderBy(*order).rowsBetween(-preceding, Window.currentRow)
    return df.withColumn(mean_alias, F.avg(value).over(w)).withColumn(
        count_alias, F.count(F.lit(1)).over(w).cast("int")
    )


def longest_streak(df: DataFrame, key: str, order: list[str], hit: Column, date: str) -> DataFrame:
    """Per key: ``games``, ``longest_streak``, ``streak_start``, ``streak_end``.

    A streak is a maximal run of consecutive rows (in ``order``) where ``hit``
    is true; a NULL ``hit`` ends a run.  Each row is labelled with the number
    of misses up to it (gaps and islands), so the rows of one run share a
    label.  Two aggregations then reduce rows to runs and runs to keys, both
    on ``key``-prefixed groups, so after the window no further exchange is
    needed; the earliest of the longest runs wins ties.
    """
    w = Window.partitionBy(key).orderBy(*order)
    cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_hit = F.coalesce(hit, F.lit(False))
    labelled = df.select(
        key,
        is_hit.alias("_hit"),
        F.sum(F.when(is_hit, 0).otherwise(1)).over(cum).alias("_run"),
        F.struct(F.row_number().over(w).alias("pos"), F.col(date).alias("date")).alias("_at"),
    )
    runs = labelled.groupBy(key, "_run").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("_hit").alias("_len"),
        F.min(F.when(F.col("_hit"), F.col("_at"))).alias("_first"),
        F.max(F.when(F.col("_hit"), F.col("_at"))).alias("_last"),
    )
    best = F.max_by(
        F.struct(F.col("_len"), F.col("_first.date").alias("start"), F.col("_last.date").alias("end")),
        F.struct(F.col("_len"), -F.coalesce(F.col("_first.pos"), F.lit(0))),
    )
    per_key = runs.groupBy(key).agg(F.sum("_rows").alias("games"), best.alias("_best"))
    return per_key.select(
        key,
        "games",
        F.col("_best._len").cast("int").alias("longest_streak"),
        F.when(F.col("_best._len") > 0, F.col("_best.start")).alias("streak_start"),
        F.when(F.col("_best._len") > 0, F.col("_best.end")).alias("streak_end"),
    )

"""Stat corrections: validation, winners per cell, and applying them to game logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.sources.schemas import POSITION_TABLES, text_stat_columns

CELL = ["position_group", "player_id", "season", "season_type", "week", "stat_name"]
GAME = ["player_id", "season", "season_type", "week"]


def normalized_stat(c: str | Column = "stat_name") -> Column:
    """Stat name trimmed, lower-cased, spaces made underscores (``Passing Yards`` -> ``passing_yards``)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.lower(F.trim(col)), " ", "_")


def _known_stats() -> Column:
    return F.create_map(
        *[
            x
            for group, table in POSITION_TABLES.items()
            for x in (F.lit(group), F.array(*[F.lit(s) for s in text_stat_columns(table)]))
        ]
    )


def validated(corrections: DataFrame) -> DataFrame:
    """Corrections with a normalised ``stat_name`` and ``failed_check`` (NULL when valid).

    A correction is valid when its week is known and its stat is a text stat
    column of the table its position group names.
    """
    stat = normalized_stat()
    allowed = F.element_at(_known_stats(), F.col("position_group"))
    failed = (
        F.when(F.col("week").isNull(), F.lit("week is NULL"))
        .when(allowed.isNull(), F.lit("unknown position group"))
        .when(~F.array_contains(allowed, F.col("stat_name")), F.lit("unknown stat"))
    )
    return corrections.withColumn("stat_name", stat).withColumn("failed_check", failed)


def winners(valid: DataFrame) -> DataFrame:
    """Per corrected cell, the correction with the latest ``event_time`` (ties: larger id).

    Redelivered corrections are identical, so they do not change the winner.
    ``max_by`` is map-side combined, so the corrections are reduced before
    the shuffle.
    """
    order = F.struct("event_time", "correction_id")
    best = F.max_by(F.struct("new_value", "correction_id", "event_time"), order)
    return valid.groupBy(*CELL).agg(best.alias("w")).select(
        *CELL, "w.new_value", "w.correction_id", "w.event_time"
    )


def apply_corrections(logs: DataFrame, cells: DataFrame, stat_columns: list[str]) -> DataFrame:
    """Game-log rows with corrected cells replaced, plus a ``corrected`` flag.

    ``cells`` are the winners of one table.  They are folded to one map of
    ``stat -> value`` per game (bounded by the number of stat columns) and
    left-joined to the rows on the game, so each row is matched once.
    """
    fixes = cells.groupBy(*GAME).agg(
        F.map_from_entries(F.collect_list(F.struct("stat_name", "new_value"))).alias("_fix")
    )
    joined = logs.join(fixes, GAME, "left")
    replaced = {
        c: F.when(F.map_contains_key(F.col("_fix"), F.lit(c)), F.col("_fix")[c]).otherwise(F.col(c))
        for c in stat_columns
    }
    return joined.withColumns(replaced).withColumn("corrected", F.col("_fix").isNotNull()).drop("_fix")

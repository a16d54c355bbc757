"""Writing small hand-built tables with the declared schemas.

All rows built by the tests are made up for the tests; they only mimic the
shape and the dirt of the real scrape.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from gridiron.sources.schemas import TABLE_SCHEMAS

UTC = dt.timezone.utc


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write each table as ``<folder>/<name>.parquet``; missing tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def game(player_id, name, season, week, date, loaded, season_type="Regular Season", played=1, started=1, **stats):
    """One game-log row; stats are given as text, as in the scrape."""
    row = dict(
        player_id=player_id, name=name, position="QB", season=season, season_type=season_type, week=week,
        game_date=date, home_or_away=stats.pop("home_or_away", "Home"), opponent=stats.pop("opponent", "AAA"),
        outcome=stats.pop("outcome", "W"), score=stats.pop("score", "21 to 14"),
        games_played=played, games_started=started, loaded_at=loaded,
    )
    row.update(stats)
    return row


def ts(y, m, d, h=12):
    return dt.datetime(y, m, d, h, tzinfo=UTC)

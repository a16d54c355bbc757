"""Declared schemas of the input tables.

Declaring the schema avoids an inference pass over the data on every load
and pins the stat cells to text: the scrape mixes digits, placeholders and
junk in the same column, so a cell is only read as a number by the parsing
expressions in :mod:`gridiron.functions.numbers`.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The identity of one game of one player.  NULL matches NULL in this key.
GAME_KEY = ["player_id", "season", "season_type", "week", "game_date"]

# Game-log tables by position group, and the yard column each is cleaned on.
POSITION_TABLES = {"QB": "qb_game_logs", "RB": "rb_game_logs", "WR": "wr_game_logs"}
YARD_COLUMN = {
    "qb_game_logs": "passing_yards",
    "rb_game_logs": "rushing_yards",
    "wr_game_logs": "receiving_yards",
}

_COMMON_HEAD = [
    ("player_id", LongType()),
    ("name", StringType()),
    ("position", StringType()),
    ("season", IntegerType()),
    ("season_type", StringType()),
    ("week", IntegerType()),
    ("game_date", DateType()),
    ("home_or_away", StringType()),
    ("opponent", StringType()),
    ("outcome", StringType()),
    ("score", StringType()),
    ("games_played", IntegerType()),
    ("games_started", IntegerType()),
]

# Text stat columns of each game-log table, in file order.
_TEXT_STATS = {
    "qb_game_logs": [
        "passes_completed", "passes_attempted", "completion_percentage", "passing_yards",
        "passing_yards_per_attempt", "td_passes", "ints", "sacks", "sacked_yards_lost",
        "passer_rating", "rushing_attempts", "rushing_yards", "yards_per_carry", "rushing_tds",
        "fumbles", "fumbles_lost",
    ],
    "rb_game_logs": [
        "rushing_attempts", "rushing_yards", "yards_per_carry", "longest_run", "rushing_tds",
        "receptions", "receiving_yards", "yards_per_reception", "receiving_tds", "fumbles",
        "fumbles_lost",
    ],
    "wr_game_logs": [
        "receptions", "receiving_yards", "yards_per_reception", "longest_reception",
        "receiving_tds", "yards_after_catch", "rushing_attempts", "rushing_yards", "rushing_tds",
        "fumbles", "fumbles_lost",
    ],
}


def text_stat_columns(table: str) -> list[str]:
    """The text stat columns of a game-log table."""
    return list(_TEXT_STATS[table])


def rate_columns(table: str) -> list[str]:
    """Stat columns holding rates (decimals) rather than counts."""
    return [
        c
        for c in _TEXT_STATS[table]
        if c in ("completion_percentage", "passer_rating") or "per" in c.split("_")
    ]


def _game_log_schema(table: str) -> StructType:
    fields = [StructField(n, t, True) for n, t in _COMMON_HEAD]
    fields += [StructField(c, StringType(), True) for c in _TEXT_STATS[table]]
    fields.append(StructField("loaded_at", TimestampType(), True))
    return StructType(fields)


TABLE_SCHEMAS: dict[str, StructType] = {
    "qb_game_logs": _game_log_schema("qb_game_logs"),
    "rb_game_logs": _game_log_schema("rb_game_logs"),
    "wr_game_logs": _game_log_schema("wr_game_logs"),
    "players": StructType(
        [
            StructField("player_id", LongType(), True),
            StructField("player_key", StringType(), True),
            StructField("name", StringType(), True),
            StructField("position", StringType(), True),
            StructField("birth_date", DateType(), True),
            StructField("height_in", IntegerType(), True),
            StructField("weight_lbs", IntegerType(), True),
            StructField("college", StringType(), True),
            StructField("debut_season", IntegerType(), True),
            StructField("current_team", StringType(), True),
            StructField("updated_at", TimestampType(), True),
        ]
    ),
    "teams": StructType(
        [
            StructField("team_code", StringType(), True),
            StructField("team_name", StringType(), True),
            StructField("city", StringType(), True),
            StructField("conference", StringType(), True),
            StructField("division", StringType(), True),
            StructField("first_season", IntegerType(), True),
        ]
    ),
    "team_spells": StructType(
        [
            StructField("spell_id", LongType(), True),
            StructField("player_id", LongType(), True),
            StructField("team_code", StringType(), True),
            StructField("start_date", DateType(), True),
            StructField("end_date", DateType(), True),
        ]
    ),
    "stat_corrections": StructType(
        [
            StructField("correction_id", LongType(), True),
            StructField("player_id", LongType(), True),
            StructField("position_group", StringType(), True),
            StructField("season", IntegerType(), True),
            StructField("season_type", StringType(), True),
            StructField("week", IntegerType(), True),
            StructField("stat_name", StringType(), True),
            StructField("new_value", StringType(), True),
            StructField("source", StringType(), True),
            StructField("reason", StringType(), True),
            StructField("event_time", TimestampType(), True),
            StructField("ingest_time", TimestampType(), True),
        ]
    ),
}

"""Declared schemas and readers for the game-log tables."""

from gridiron.sources.schemas import (
    GAME_KEY,
    POSITION_TABLES,
    TABLE_SCHEMAS,
    YARD_COLUMN,
    rate_columns,
    text_stat_columns,
)
from gridiron.sources.tables import read_csv_game_log, read_table, table_path

__all__ = [
    "GAME_KEY",
    "POSITION_TABLES",
    "TABLE_SCHEMAS",
    "YARD_COLUMN",
    "rate_columns",
    "text_stat_columns",
    "read_csv_game_log",
    "read_table",
    "table_path",
]

"""Loading the game-log tables in the shapes the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridiron.operators.cleaning import clean_game_log
from gridiron.operators.current import current_rows
from gridiron.sources.schemas import YARD_COLUMN
from gridiron.sources.tables import read_table


def raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All rows of a table, read with its declared schema."""
    return read_table(spark, root, table)


def cleaned(
    spark: SparkSession, root: str, table: str, yard_column: str | None = None, cast: bool = True
) -> DataFrame:
    """Rows with a name and a yard cell; the yard cell typed as int (kept as text with ``cast=False``)."""
    return clean_game_log(raw(spark, root, table), yard_column or YARD_COLUMN[table], cast=cast)


def current(spark: SparkSession, root: str, table: str, columns: list[str] | None = None) -> DataFrame:
    """One current row per game (latest ``loaded_at``; repeats collapse).

    ``columns`` names the non-key columns the job uses (all when omitted).
    """
    return current_rows(raw(spark, root, table), columns)

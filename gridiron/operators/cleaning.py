"""Cleaning: dropping unusable rows and typing stat cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.functions.numbers import stat_double, stat_int


def number(df: DataFrame, column: str, integer: bool = True) -> Column:
    """The number held by ``column`` of ``df``.

    Integer stats truncate toward zero; with ``integer=False`` the decimal is
    kept.  Numeric columns pass through; text is parsed.
    """
    dtype = df.schema[column].dataType
    return stat_int(column, dtype) if integer else stat_double(column, dtype)


def clean_game_log(df: DataFrame, yard_column: str, key: str = "name", cast: bool = True) -> DataFrame:
    """Drop rows with a NULL player key or NULL yard cell, then type the yard cell.

    The drop comes first, so placeholder (``--``) and junk yard cells survive
    the filter and become NULL numbers: a player's game count is kept even
    when the yardage is unknown.  No other column is touched.  With
    ``cast=False`` the yard cell stays text, for jobs that read it as a plain
    (untruncated) number.
    """
    kept = df.where(F.col(key).isNotNull() & F.col(yard_column).isNotNull())
    return kept.withColumn(yard_column, number(kept, yard_column)) if cast else kept


def typed_stats(df: DataFrame, int_columns: list[str], double_columns: list[str] = ()) -> DataFrame:
    """Replace text stat cells by numbers: ints (truncated) and doubles."""
    casts = {c: number(df, c) for c in int_columns}
    casts.update({c: number(df, c, integer=False) for c in double_columns})
    return df.withColumns(casts)


def complete_cases(df: DataFrame, columns: list[str], keep: list[str] = ("name",)) -> DataFrame:
    """Rows whose ``columns`` all hold numbers, those columns as doubles.

    One bad cell removes the whole row, so every pair of columns is measured
    over the same games.
    """
    typed = df.select(*keep, *[number(df, c, integer=False).alias(c) for c in columns])
    return typed.dropna(subset=list(columns))


def player_games(df: DataFrame, player_name: str, key: str = "name") -> DataFrame:
    """All rows of one exact player key (case, white space and accents matter)."""
    return df.where(F.col(key) == F.lit(player_name))

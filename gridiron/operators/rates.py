"""Per-game rates: one value per game row, no aggregation.

A missing operand or a zero denominator gives NULL (``try_divide``), so the
rates are safe with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.operators.cleaning import number


def ratio(df: DataFrame, numerator: str, denominator: str, scale: float = 1.0) -> Column:
    """``numerator / denominator * scale`` of the cells' plain numbers; NULL on a zero denominator."""
    num = number(df, numerator, integer=False)
    den = number(df, denominator, integer=False)
    r = F.try_divide(num, den)
    return r * F.lit(scale) if scale != 1.0 else r


def per_game_rate(
    df: DataFrame, numerator: str, denominator: str, alias: str, scale: float = 1.0, key: str = "name", ordered: bool = True
) -> DataFrame:
    """``(key, alias)`` per row with ``alias = numerator / denominator * scale``.

    ``ordered`` sorts descending with NULLs last (ties by key), as the rates
    are shown; pass ``False`` to skip the global sort.
    """
    out = df.select(key, ratio(df, numerator, denominator, scale).alias(alias))
    return sort_rows(out, alias, key) if ordered else out


def sort_rows(df: DataFrame, value: str, key: str = "name") -> DataFrame:
    """Sort rows by ``value`` descending (NULLs last), then ``key``.

    Many rows can share a sort key (NULL rates of one common name, say), and
    a range partition cannot split equal keys; a row-position tiebreaker
    keeps the sort's partitions even.  The position is fixed by the input
    split and order, so a recomputed task sorts the same way.
    """
    return (
        df.withColumn("_pos", F.monotonically_increasing_id())
        .orderBy(F.col(value).desc_nulls_last(), F.col(key).asc(), F.col("_pos"))
        .drop("_pos")
    )


def passer_rating(df: DataFrame) -> Column:
    """The project's own passer rating of one game row.

    With A attempts, c, t and i are completions, touchdowns and interceptions
    as percentages of A and y is yards per attempt:
    ``((c - 30)/20 + (y - 3)/4 + t/5 + 2.375 - 25 i) * 100/6``.
    This is not the conventional rating: the interception term uses the
    percentage times 25 and no term is clamped, so a single interception can
    push the rating far below zero.  NULL when an operand is NULL or A is 0.
    """
    c = ratio(df, "passes_completed", "passes_attempted", 100.0)
    y = ratio(df, "passing_yards", "passes_attempted")
    t = ratio(df, "td_passes", "passes_attempted", 100.0)
    i = ratio(df, "ints", "passes_attempted", 100.0)
    return ((c - 30) / 20 + (y - 3) / 4 + t / 5 + F.lit(2.375) - i * 25) * F.lit(100.0 / 6.0)

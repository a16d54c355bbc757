"""Leaderboards: aggregate, rank, keep the top rows.

Top-k uses ``orderBy(...).limit(k)``, which Spark plans as a distributed
top-k (each partition keeps its k best, one task merges them), so no global
sort of the aggregate runs.  Ties at the cut are broken by the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridiron.operators.cleaning import number


def totals_by(df: DataFrame, stat: str, key: str = "name", alias: str = "total") -> DataFrame:
    """Sum of a stat's numbers per key; NULL when all of a key's numbers are NULL."""
    return df.groupBy(key).agg(F.sum(number(df, stat)).cast("bigint").alias(alias))


def top_n(df: DataFrame, value: str, n: int, key: str = "name", descending: bool = True) -> DataFrame:
    """The first ``n`` rows by ``value`` (NULLs last), ties by ``key`` ascending."""
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    return df.orderBy(order, F.col(key).asc()).limit(n)


def top_n_by_total(df: DataFrame, stat: str, n: int = 10, key: str = "name") -> DataFrame:
    """Top ``n`` keys by the total of ``stat``: ``(key, total bigint)``."""
    return top_n(totals_by(df, stat, key), "total", n, key)


def top_by_mean_rate(
    df: DataFrame, numerator: str, denominator: str, n: int = 10, key: str = "name", alias: str = "avg_per_game"
) -> DataFrame:
    """Top ``n`` keys by the mean over rows of ``numerator / denominator``.

    Each row's ratio is narrowed to a 32-bit float before averaging; rows
    with a NULL operand or a zero denominator are skipped.
    """
    rate = F.try_divide(number(df, numerator, integer=False), number(df, denominator, integer=False))
    means = df.groupBy(key).agg(F.avg(rate.cast("float")).alias(alias))
    return top_n(means, alias, n, key)


def ranked_within(
    df: DataFrame, groups: list[str], value: str, k: int, tiebreak: list[str] = (), alias: str = "rank"
) -> DataFrame:
    """Rows ranked within each group by ``value`` descending, keeping rank <= k.

    ``rank`` (ties share a rank) unless ``tiebreak`` columns are given, then
    ``row_number`` over the full order.  Spark pushes a per-partition group
    limit below the shuffle for this filter, so only k rows per group and
    partition are exchanged.
    """
    order = [F.col(value).desc_nulls_last()] + [F.col(c).asc() for c in tiebreak]
    w = Window.partitionBy(*groups).orderBy(*order)
    fn = F.row_number() if tiebreak else F.rank()
    return df.withColumn(alias, fn.over(w).cast("int")).where(F.col(alias) <= k)

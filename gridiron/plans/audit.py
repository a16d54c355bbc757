"""Auditing stat lines: numbers of one row that contradict one another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridiron.functions.numbers import stat_doubles
from gridiron.operators.cleaning import number
from gridiron.plans.storage import run_folder
from gridiron.sources.parallel import for_each
from gridiron.sources.schemas import YARD_COLUMN
from gridiron.sources.tables import read_table

#: Counts that cannot be larger than another count.
AT_MOST = {
    "passes_completed": "passes_attempted",
    "td_passes": "passes_completed",
    "rushing_tds": "rushing_attempts",
    "receiving_tds": "receptions",
    "fumbles_lost": "fumbles",
}
#: Printed rates: factor, dividend and divisor.
RATES = {
    "completion_percentage": (100, "passes_completed", "passes_attempted"),
    "passing_yards_per_attempt": (1, "passing_yards", "passes_attempted"),
    "yards_per_carry": (1, "rushing_yards", "rushing_attempts"),
    "yards_per_reception": (1, "receiving_yards", "receptions"),
}
#: How far a rate printed with one decimal may lie from the true one.
ROUNDING = 0.051


def stat_line_checks(df: DataFrame) -> dict[str, Column]:
    """Per checked column of ``df``: whether its row passes, NULL where a number is missing or the divisor is not positive."""
    value = lambda c: number(df, c, integer=False)
    checks = {small: value(small) <= value(large) for small, large in AT_MOST.items() if {small, large} <= set(df.columns)}
    for rate, (factor, part, whole) in RATES.items():
        if {rate, part, whole} <= set(df.columns):
            expected = factor * value(part) / F.when(value(whole) > 0, value(whole))
            checks[rate] = F.abs(value(rate) - expected) <= ROUNDING
    return checks


def _with_numbers(df: DataFrame) -> DataFrame:
    """``row``, the whole row as it is, and the number in each cell that a check reads.

    Cells parsed where they are compared are parsed several times, by
    generated code that is too long for Java to compile.
    """
    read = {*AT_MOST, *AT_MOST.values(), *RATES, *(c for _, *parts in RATES.values() for c in parts)}
    cells = [c for c in df.columns if c in read]
    parsed = df.select(F.struct("*").alias("row"), stat_doubles(cells).alias("numbers"))
    return parsed.select("row", *[F.col("numbers")[i].alias(c) for i, c in enumerate(cells)])


def stat_line_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Set aside rows whose numbers contradict one another; count rows checked and failed per table and check.

    Rows that fail go to ``<out>/quarantine/<table>`` with the names of the
    columns at fault in ``failed_checks``; all others go unchanged to
    ``<out>/<table>.parquet``, so ``out`` can be the root folder of any other job.
    """
    base = run_folder(spark, "stat_line_audit", out)

    def one(table: str) -> list[tuple[str, str, int, int]]:
        numbers = _with_numbers(read_table(spark, root, table))
        checks = stat_line_checks(numbers)
        rows = numbers.select("row", F.array(*checks.values()).alias("passed"))
        passed = {c: F.col("passed")[i] for i, c in enumerate(checks)}
        faults = F.array_compact(F.array(*[F.when(~p, F.lit(c)) for c, p in passed.items()]))
        any_fault = F.coalesce(F.exists("passed", lambda p: ~p), F.lit(False))
        # Each write counts all rows on its way.  Counting comes before the filter, which would repeat every check otherwise.
        failed, checked = Observation(), Observation()
        aside = rows.observe(failed, *[F.count_if(~p).alias(c) for c, p in passed.items()]).where(any_fault)
        aside.select("row.*", faults.alias("failed_checks")).write.mode("overwrite").parquet(f"{base}/quarantine/{table}")
        others = rows.observe(checked, *[F.count(p).alias(c) for c, p in passed.items()]).where(~any_fault)
        others.select("row.*").write.mode("overwrite").parquet(f"{base}/{table}.parquet")
        return [(table, c, checked.get.get(c, 0), failed.get.get(c, 0)) for c in checks]

    counted = [row for rows in for_each(YARD_COLUMN, one) for row in rows]
    return spark.createDataFrame(counted, "table_name string, column_name string, checked bigint, failed bigint")

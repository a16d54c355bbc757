"""Ingest and deduplicate the raw game-log tables into typed, written tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.operators.cleaning import typed_stats
from gridiron.operators.current import current_rows
from gridiron.plans.storage import run_folder
from gridiron.sources.parallel import for_each
from gridiron.sources.schemas import YARD_COLUMN, rate_columns, text_stat_columns
from gridiron.sources.tables import read_table


def _count(spark: SparkSession, path: str, alias: str) -> DataFrame:
    return spark.read.parquet(path).agg(F.count(F.lit(1)).alias(alias))


def ingest_game_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate the three raw tables, write typed accepted rows and quarantined rejects.

    Tables are read with their declared schemas (no inference).  A row is
    accepted when its name and yard cell are non-NULL; otherwise it goes to
    the quarantine table with the check it failed.  Accepted rows have count
    stats as int and rate stats as double.  Written under
    ``<out>/accepted/<table>`` and ``<out>/quarantine/<table>``; the returned
    counts are read from the written tables.
    """
    base = run_folder(spark, "ingest_game_logs", out)

    def one(table: str) -> DataFrame:
        yard = YARD_COLUMN[table]
        df = read_table(spark, root, table)
        ok = F.col("name").isNotNull() & F.col(yard).isNotNull()
        rates = rate_columns(table)
        ints = [c for c in text_stat_columns(table) if c not in rates]
        typed_stats(df.where(ok), ints, rates).write.mode("overwrite").parquet(f"{base}/accepted/{table}")
        failed = F.concat_ws(
            "; ",
            F.when(F.col("name").isNull(), F.lit("name is NULL")),
            F.when(F.col(yard).isNull(), F.lit(f"{yard} is NULL")),
        )
        df.where(~ok).withColumn("failed_check", failed).write.mode("overwrite").parquet(f"{base}/quarantine/{table}")
        acc = _count(spark, f"{base}/accepted/{table}", "rows_accepted")
        quar = _count(spark, f"{base}/quarantine/{table}", "rows_quarantined")
        return acc.crossJoin(quar).select(
            F.lit(table).alias("table_name"),
            (F.col("rows_accepted") + F.col("rows_quarantined")).alias("rows_read"),
            "rows_accepted",
            "rows_quarantined",
        )

    return reduce(DataFrame.unionByName, for_each(YARD_COLUMN, one))


def dedupe_game_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one current row per game for each table (same schema); report the counts.

    Written under ``<out>/<table>``.
    """
    base = run_folder(spark, "dedupe_game_logs", out)

    def one(table: str) -> DataFrame:
        df = read_table(spark, root, table)
        current_rows(df).write.mode("overwrite").parquet(f"{base}/{table}")
        rows_in = df.agg(F.count(F.lit(1)).alias("rows_in"))
        rows_out = _count(spark, f"{base}/{table}", "rows_out")
        return rows_in.crossJoin(rows_out).select(
            F.lit(table).alias("table_name"),
            "rows_in",
            "rows_out",
            (F.col("rows_in") - F.col("rows_out")).alias("rows_removed"),
        )

    return reduce(DataFrame.unionByName, for_each(YARD_COLUMN, one))

"""Load game logs from CSV files into the tables that the other jobs read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.plans.storage import run_folder
from gridiron.sources.parallel import for_each
from gridiron.sources.schemas import TABLE_SCHEMAS, YARD_COLUMN
from gridiron.sources.tables import read_csv_game_log, read_table, table_path


def column_fill(df: DataFrame) -> DataFrame:
    """``(column_name, rows, filled, distinct_values)`` of every column; equal values collapse before the shuffle."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in df.columns]))
    counts = df.select(cells.alias("cell")).select("cell.*").groupBy("column_name", "v").agg(F.count("*").alias("n"))
    counts = counts.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("v").isNotNull(), F.col("n"))).alias("filled"), F.count("v").alias("distinct_values")
    )
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, df.columns))).alias("column_name"))
    return names.join(counts, "column_name", "left").na.fill(0)


def import_csv_game_logs(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Import the CSV files in ``<source>/<table>`` of each game log; report how each column is filled.

    Columns are matched by their printed headers (``Passing Yards``), in any
    order.  Tables are written as ``<out>/<table>.parquet``, so ``out`` can be
    the root folder of any other job.
    """
    base = run_folder(spark, "import_csv_game_logs", out)

    def one(table: str) -> DataFrame:
        read_csv_game_log(spark, f"{source}/{table}", TABLE_SCHEMAS[table]).write.parquet(table_path(base, table))
        return column_fill(read_table(spark, base, table)).select(F.lit(table).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, for_each(YARD_COLUMN, one))

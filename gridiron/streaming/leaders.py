"""A live passing-yards leaderboard fed by arriving game-log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.functions.numbers import stat_int
from gridiron.operators.leaders import top_n
from gridiron.plans.storage import run_folder
from gridiron.streaming.io import batch_partition_sink, latest_per_key, run_to_end, stream_table


def streaming_passing_leaders(
    spark: SparkSession, root: str, n: int = 10, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Top ``n`` names by running passing-yard totals over the QB log stream.

    Running totals per name live in the stream's state (kept across restarts
    in ``<out>/_checkpoint``); each micro-batch writes the totals it changed.
    The board is the top ``n`` of each name's latest total, NULL last, ties
    by name: the same rows as the batch board on the whole table.
    """
    base = run_folder(spark, "streaming_passing_leaders", out)
    rows = stream_table(spark, root, "qb_game_logs", max_files_per_trigger).where(
        F.col("name").isNotNull() & F.col("passing_yards").isNotNull()
    )
    totals = rows.groupBy("name").agg(F.sum(stat_int("passing_yards")).cast("bigint").alias("total"))
    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(batch_partition_sink(f"{base}/totals"))
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return top_n(latest_per_key(spark, f"{base}/totals", ["name"]), "total", n).select("name", "total")

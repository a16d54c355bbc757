"""Streaming jobs over the stat-correction feed.

Each job reads ``stat_corrections`` as a stream, keeps its progress and state
in ``<folder>/_checkpoint`` and writes through an exactly-once sink.  Run with
an explicit ``out`` folder to resume a stopped job; without one, each run
takes a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.operators.corrections import CELL, apply_corrections, validated, winners
from gridiron.plans.storage import run_folder
from gridiron.sources.parallel import for_each
from gridiron.sources.schemas import POSITION_TABLES, text_stat_columns
from gridiron.sources.tables import read_table
from gridiron.streaming.io import batch_partition_sink, latest_per_key, run_to_end, stream_table

CORRECTION_COLUMNS = [
    "correction_id", "player_id", "position_group", "season", "season_type", "week",
    "stat_name", "new_value", "source", "reason", "event_time", "ingest_time",
]


def _deduplicated(stream: DataFrame) -> DataFrame:
    """Drop redelivered corrections (same ``correction_id``).

    Files can arrive in any order, and an old one must not lose its
    corrections, so every id stays in the stream's state.  The RocksDB state
    store keeps that state on disk.
    """
    return stream.dropDuplicates(["correction_id"])


def stream_dedupe_corrections(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each correction once, however often it was delivered; resumable.

    Writes the deduplicated stream to ``<out>/corrections`` (Parquet file
    sink, exactly once) and returns it.
    """
    base = run_folder(spark, "stream_dedupe_corrections", out)
    stream = _deduplicated(stream_table(spark, root, "stat_corrections", max_files_per_trigger))
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{base}/corrections")
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return spark.read.parquet(f"{base}/corrections").select(*CORRECTION_COLUMNS)


def corrections_per_day(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Corrections per position group and UTC event day, late arrivals included.

    The stream keeps running counts per (group, day, player) in state with no
    event-time eviction, so a correction arriving days late still updates its
    day.  Update-mode output goes to per-batch folders; the answer is each
    key's latest counts rolled up to (group, day).
    """
    base = run_folder(spark, "corrections_per_day", out)
    stream = _deduplicated(stream_table(spark, root, "stat_corrections", max_files_per_trigger))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
    late = (F.unix_micros("ingest_time") - F.unix_micros("event_time")) > 86_400_000_000
    counts = stream.groupBy("position_group", day.alias("day"), "player_id").agg(
        F.count(F.lit(1)).alias("corrections"), F.count_if(late).alias("late")
    )
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(batch_partition_sink(f"{base}/counts"))
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    latest = latest_per_key(spark, f"{base}/counts", ["position_group", "day", "player_id"])
    return latest.groupBy("position_group", "day").agg(
        F.sum("corrections").alias("corrections"),
        F.sum("late").alias("late"),
        F.count(F.lit(1)).alias("players"),
    )


def corrected_rows(rows: DataFrame, best: DataFrame, group: str) -> DataFrame:
    """Game-log rows of a position group with the winning corrections, to be written by season.

    They stay where they met their corrections: each task writes its rows of
    every season, so whole rows are shuffled once at most.
    """
    cells = best.where(F.col("position_group") == group)
    return apply_corrections(rows, cells, text_stat_columns(POSITION_TABLES[group])).drop("corrected")


def merge_stat_corrections(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream corrections into the game-log tables; resumable without loss or repeats.

    Each micro-batch is validated: corrections with an unknown stat or no
    week go to ``<out>/quarantine``, the rest to ``<out>/accepted`` (one folder
    per batch, idempotent on replay).  The winner of each cell is the latest
    ``event_time`` (ties: larger id) over everything accepted so far, which
    does not depend on arrival order; winners go to ``<out>/winners``.

    The corrected game-log tables live in ``<out>/game_logs/<table>``,
    partitioned by season.  The first run writes them whole; later runs
    rewrite only the seasons (dynamic partition overwrite) that new
    corrections touch or whose number of game-log rows has changed; both are
    recorded in ``<out>/_applied``.  Returns the winners.
    """
    base = run_folder(spark, "merge_stat_corrections", out)

    def route(df: DataFrame, batch_id: int) -> None:
        checked = validated(df)
        checked.where(F.col("failed_check").isNull()).drop("failed_check").write.mode("overwrite").parquet(
            f"{base}/accepted/batch={batch_id}"
        )
        checked.where(F.col("failed_check").isNotNull()).write.mode("overwrite").parquet(
            f"{base}/quarantine/batch={batch_id}"
        )

    query = (
        stream_table(spark, root, "stat_corrections", max_files_per_trigger)
        .writeStream.foreachBatch(route)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    accepted = _read_or_none(spark, f"{base}/accepted")
    if accepted is None:
        return spark.createDataFrame([], winners_schema())
    winners(accepted.drop("batch")).write.mode("overwrite").parquet(f"{base}/winners")
    best = spark.read.parquet(f"{base}/winners")
    last_applied, known = _last_applied(spark, base)
    newest = accepted.agg(F.max("batch")).first()[0]
    logs = {table: read_table(spark, root, table) for table in POSITION_TABLES.values()}
    counts = {
        (table, r["season"]): r["count"]
        for table, rows in zip(logs, for_each(logs.values(), lambda df: df.groupBy("season").count().collect()))
        for r in rows
    }
    changed = {key for key, n in counts.items() if known.get(key) != n}
    fresh = accepted.where(F.col("batch") > last_applied).select("position_group", "season").distinct().collect()
    touched = changed | {(POSITION_TABLES[r["position_group"]], r["season"]) for r in fresh}

    def apply(group: str) -> None:
        table = POSITION_TABLES[group]
        seasons = sorted(s for t, s in touched if t == table)
        if seasons:
            rows = logs[table].where(F.col("season").isin(seasons))
            (
                corrected_rows(rows, best, group)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("season")
                .parquet(f"{base}/game_logs/{table}")
            )

    if touched:
        for_each(POSITION_TABLES, apply)
        state = [(int(newest), table, season, n) for (table, season), n in counts.items()]
        schema = "upto int, table_name string, season int, rows bigint"
        spark.createDataFrame(state, schema).coalesce(1).write.json(f"{base}/_applied/run={uuid.uuid4().hex}")
    return best.select(*CELL, "new_value", "correction_id", "event_time")


def winners_schema() -> str:
    """Schema of the winners table (for an empty result)."""
    return (
        "position_group string, player_id bigint, season int, season_type string, week int, stat_name string, "
        "new_value string, correction_id bigint, event_time timestamp"
    )


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # nothing accepted yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _last_applied(spark: SparkSession, base: str) -> tuple[int, dict[tuple[str, int], int]]:
    """The last applied batch of corrections, and the game-log rows that the corrected tables hold by table and season.

    Game logs only grow, so of several runs the largest numbers are the latest.
    """
    try:
        done = spark.read.schema("upto int, table_name string, season int, rows bigint").json(f"{base}/_applied")
        rows = done.groupBy("table_name", "season").agg(F.max("rows").alias("rows"), F.max("upto").alias("upto")).collect()
    except Exception as exc:  # nothing applied yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return -1, {}
        raise
    return max((r["upto"] for r in rows), default=-1), {(r["table_name"], r["season"]): r["rows"] for r in rows}


def applied_game_logs(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The corrected game-log tables written by :func:`merge_stat_corrections`."""
    return {t: spark.read.parquet(f"{out}/game_logs/{t}") for t in POSITION_TABLES.values()}


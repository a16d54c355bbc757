"""Restartable incremental load of game-log rows into current per-game tables.

Rows are consumed in ``loaded_at`` order, in batches covering spans of
``years_per_batch`` years (or a fraction of one) of ``loaded_at``.  Each batch is merged
into the stored tables: only the seasons the batch touches are rewritten
(current rows of stored plus new rows, latest ``loaded_at`` winning) as new
``season=<s>/batch=<b>`` folders, with dynamic partition overwrite, so a
redone batch replaces exactly its own folders and never touches older
versions.

A batch becomes visible only when its commit record is written to
``<out>/_commits``: the latest ``loaded_at`` consumed and the manifest
naming the current batch folder of every (table, season).  A restarted load
reads the last commit and continues after its high-water mark; an
uncommitted batch is simply redone.

Rows may also arrive late, with a ``loaded_at`` up to the mark.  Then a season
has more rows up to the mark than were read of it, and a first batch merges
that season again.  One aggregate over two columns of the tables finds these
seasons and plans the other batches; only its result and the manifest, a few
hundred numbers, reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from gridiron.operators.current import current_rows
from gridiron.plans.storage import run_folder
from gridiron.sources.parallel import for_each
from gridiron.sources.schemas import POSITION_TABLES, TABLE_SCHEMAS
from gridiron.sources.tables import read_table

TABLES = list(POSITION_TABLES.values())
# (table, season) -> (batch folder holding its current rows, input rows consumed so far)
YEAR_MICROS = 31_556_952_000_000
Manifest = dict[tuple[str, int], tuple[int, int]]


def _last_commit(spark: SparkSession, base: str) -> tuple[int, int | None, Manifest]:
    try:
        commits = spark.read.json(f"{base}/_commits")
    except Exception as exc:  # the folder does not exist before the first commit
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return -1, None, {}
        raise
    last = commits.agg(F.max("batch")).first()[0]
    if last is None:
        return -1, None, {}
    rows = commits.where(F.col("batch") == last).collect()
    hwm = rows[0]["hwm"]
    manifest = {
        (r["table_name"], int(r["season"])): (int(r["version"]), int(r["rows_read"]))
        for r in rows
        if r["table_name"] is not None
    }
    return int(last), hwm, manifest


def _commit(spark: SparkSession, base: str, batch: int, hwm: int, manifest: Manifest) -> None:
    rows = [(batch, hwm, t, s, v, n) for (t, s), (v, n) in sorted(manifest.items())]
    if not rows:
        rows = [(batch, hwm, None, None, None, None)]
    schema = "batch int, hwm bigint, table_name string, season int, version int, rows_read bigint"
    spark.createDataFrame(rows, schema).coalesce(
        1
    ).write.mode("overwrite").json(f"{base}/_commits/batch={batch}")


def _after(df: DataFrame, hwm: int | None) -> DataFrame:
    """Rows loaded after the high-water mark (microseconds since 1970)."""
    return df if hwm is None else df.where(F.col("loaded_at") > F.timestamp_micros(F.lit(hwm)))


def _plan(sources: dict[str, DataFrame], years_per_batch: float, hwm: int | None) -> list[Row]:
    """``(t, period, season, n, last)``: rows and their latest ``loaded_at`` by batch; rows up to the mark have no period."""
    micros = F.unix_micros("loaded_at")
    period = F.floor(micros / int(years_per_batch * YEAR_MICROS))
    period = (period if hwm is None else F.when(micros > hwm, period)).alias("period")
    rows = reduce(DataFrame.unionByName, [df.select(F.lit(t).alias("t"), period, "season", micros.alias("micros")) for t, df in sources.items()])
    return rows.groupBy("t", "period", "season").agg(F.count(F.lit(1)).alias("n"), F.max("micros").alias("last")).collect()


def _stored_schema(table: str) -> StructType:
    return StructType([*TABLE_SCHEMAS[table].fields, StructField("batch", IntegerType(), True)])


def _read_current(spark: SparkSession, base: str, table: str, manifest: Manifest, seasons: list[int] | None = None) -> DataFrame | None:
    """The stored current rows of a table (optionally some seasons), in one read."""
    wanted = [(s, v) for (t, s), (v, _) in sorted(manifest.items()) if t == table and (seasons is None or s in seasons)]
    if not wanted:
        return None
    root = f"{base}/tables/{table}"
    paths = [f"{root}/season={s}/batch={v}" for s, v in wanted]
    df = spark.read.schema(_stored_schema(table)).option("basePath", root).parquet(*paths)
    return df.select(*TABLE_SCHEMAS[table].fieldNames())


def stored_tables(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The current per-game tables as of the last committed batch."""
    _, _, manifest = _last_commit(spark, out)
    result = {}
    for table in TABLES:
        df = _read_current(spark, out, table, manifest)
        if df is not None:
            result[table] = df
    return result


def merged_games(old: DataFrame | None, new: DataFrame, batch: int) -> DataFrame:
    """Current rows of the stored and the new rows, to be written as ``batch``.

    They stay where the games were reduced: each task writes its games of
    every season, so whole rows are shuffled once and not again by season.
    """
    return current_rows(new if old is None else old.unionByName(new)).withColumn("batch", F.lit(batch))


def _merge_batch(
    spark: SparkSession, base: str, new: DataFrame, table: str, seasons: list[int], manifest: Manifest, batch: int
) -> None:
    """Merge one table's rows of a batch into its stored seasons."""
    if not seasons:
        return
    old = _read_current(spark, base, table, manifest, seasons)
    (
        merged_games(old, new, batch)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("season", "batch")
        .parquet(f"{base}/tables/{table}")
    )


def incremental_game_log_load(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    years_per_batch: float = 8,
    max_batches: int | None = None,
) -> DataFrame:
    """Load (or resume loading) the game logs batch by batch; report what is stored.

    ``max_batches`` stops after that many batches in this call (a later call
    with the same ``out`` resumes, and takes in rows that have arrived since).
    Rows may arrive in any order of ``loaded_at`` from call to call.  Returns per (table_name, season) the
    stored distinct games and the input rows consumed so far.
    """
    base = run_folder(spark, "incremental_game_log_load", out)
    sources = {t: read_table(spark, root, t) for t in TABLES}
    batch, hwm, manifest = _last_commit(spark, base)
    plan = _plan(sources, years_per_batch, hwm)
    late = [r for r in plan if r["period"] is None and r["n"] != manifest.get((r["t"], r["season"]), (0, 0))[1]]
    periods = sorted({r["period"] for r in plan} - {None})
    for own in [*([late] if late else []), *[[r for r in plan if r["period"] == period] for period in periods]][:max_batches]:
        batch += 1
        last = hwm if own is late else max(r["last"] for r in own)
        new = {t: (df if own is late else _after(df, hwm)).where(F.col("loaded_at") <= F.timestamp_micros(F.lit(last))) for t, df in sources.items()}
        if own is late:
            new = {t: df.where(F.col("season").isin([r["season"] for r in late if r["t"] == t])) for t, df in new.items()}
        # The three tables merge independently: run them side by side.
        for_each(TABLES, lambda t: _merge_batch(spark, base, new[t], t, sorted(r["season"] for r in own if r["t"] == t), manifest, batch))
        before = {} if own is late else {key: n for key, (_, n) in manifest.items()}
        manifest = manifest | {(r["t"], r["season"]): (batch, before.get((r["t"], r["season"]), 0) + r["n"]) for r in own}
        hwm = last
        _commit(spark, base, batch, hwm, manifest)
    return _summary(spark, base, manifest)


def _summary(spark: SparkSession, base: str, manifest: Manifest) -> DataFrame:
    read = spark.createDataFrame(
        [(t, s, n) for (t, s), (_, n) in sorted(manifest.items())], "table_name string, season int, rows_read bigint"
    )
    games = [
        df.groupBy("season").agg(F.count(F.lit(1)).alias("games")).withColumn("table_name", F.lit(t))
        for t in TABLES
        if (df := _read_current(spark, base, t, manifest)) is not None
    ]
    if not games:
        return read.select("table_name", "season", F.lit(0).cast("bigint").alias("games"), "rows_read")
    stored = reduce(DataFrame.unionByName, games)
    return stored.join(read, ["table_name", "season"], "full").select(
        "table_name",
        "season",
        F.coalesce(F.col("games"), F.lit(0)).cast("bigint").alias("games"),
        F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint").alias("rows_read"),
    )

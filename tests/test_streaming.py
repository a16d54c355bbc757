"""Streams and the incremental load survive a stop: resuming loses and repeats nothing."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import rows_equal
from gridiron.plans.ingest import dedupe_game_logs
from gridiron.sources.schemas import TABLE_SCHEMAS
from gridiron.streaming.corrections import (
    applied_game_logs,
    corrections_per_day,
    merge_stat_corrections,
    stream_dedupe_corrections,
)
from gridiron.streaming.incremental import incremental_game_log_load, stored_tables
from gridiron.streaming.leaders import streaming_passing_leaders
from gridiron.plans.leaderboards import top_players_by_total


def _split_feed(spark, src_root, dst_root, table, order, parts):
    """Copy a table into ``parts`` files in arrival order; return the file paths in order."""
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(f"{src_root}/{table}.parquet")
    n = df.count()
    ranked = df.withColumn("_i", F.row_number().over(Window.orderBy(order)))
    paths = []
    for p in range(parts):
        lo, hi = p * n // parts, (p + 1) * n // parts
        path = f"{dst_root}/staging/{table}/part{p}"
        ranked.where((F.col("_i") > lo) & (F.col("_i") <= hi)).drop("_i").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, root, table, upto):
    """Make the first ``upto`` files visible in the table folder (hard links; the copies are ours)."""
    folder = f"{root}/{table}.parquet"
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                dst = f"{folder}/arrival{i:03d}-{f}"
                if not os.path.exists(dst):
                    os.link(f"{p}/{f}", dst)


def test_corrections_resume_without_loss_or_repeat(spark, small, scratch):
    paths = _split_feed(spark, small, scratch, "stat_corrections", "ingest_time", 4)
    for t in ("qb_game_logs", "rb_game_logs", "wr_game_logs"):
        spark.read.parquet(f"{small}/{t}.parquet").write.parquet(f"{scratch}/{t}.parquet")
    out_dedupe, out_day, out_merge = f"{scratch}/d", f"{scratch}/c", f"{scratch}/m"
    _arrive(paths, scratch, "stat_corrections", 2)
    stream_dedupe_corrections(spark, scratch, out=out_dedupe, max_files_per_trigger=1)
    corrections_per_day(spark, scratch, out=out_day, max_files_per_trigger=1)
    merge_stat_corrections(spark, scratch, out=out_merge, max_files_per_trigger=1)
    _arrive(paths, scratch, "stat_corrections", 4)
    deduped = stream_dedupe_corrections(spark, scratch, out=out_dedupe, max_files_per_trigger=1)
    per_day = corrections_per_day(spark, scratch, out=out_day, max_files_per_trigger=1)
    winners = merge_stat_corrections(spark, scratch, out=out_merge, max_files_per_trigger=1)

    full = spark.read.parquet(f"{small}/stat_corrections.parquet")
    ok, why = rows_equal([tuple(r) for r in deduped.collect()], [tuple(r) for r in full.distinct().collect()])
    assert ok, why
    assert per_day.agg(F.sum("corrections")).first()[0] == full.select("correction_id").distinct().count()
    fresh = merge_stat_corrections(spark, small, out=f"{scratch}/m2")
    ok, why = rows_equal([tuple(r) for r in winners.collect()], [tuple(r) for r in fresh.collect()])
    assert ok, why
    # The seasons rewritten on resume leave the tables equal to one full application.
    for t in ("qb_game_logs", "rb_game_logs", "wr_game_logs"):
        a = spark.read.parquet(f"{out_merge}/game_logs/{t}")
        b = spark.read.parquet(f"{scratch}/m2/game_logs/{t}").select(*a.columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merged_tables_hold_the_winning_values(spark, small, scratch):
    winners = merge_stat_corrections(spark, small, out=f"{scratch}/m")
    qb = applied_game_logs(spark, f"{scratch}/m")["qb_game_logs"]
    for w in winners.where("position_group = 'QB'").limit(20).collect():
        cells = qb.where(
            (F.col("player_id") == w.player_id) & (F.col("season") == w.season)
            & (F.col("season_type") == w.season_type) & (F.col("week") == w.week)
        ).select(w.stat_name).collect()
        assert all(c[0] == w.new_value for c in cells)


def test_streaming_board_equals_batch_board(spark, small, scratch):
    live = streaming_passing_leaders(spark, small, out=f"{scratch}/s")
    batch = top_players_by_total(spark, small, "qb_game_logs", "passing_yards", "passing_yards", 10)
    assert [tuple(r) for r in live.collect()] == [tuple(r) for r in batch.collect()]


def test_incremental_load_resumes_to_full_dedup(spark, small, scratch):
    out = f"{scratch}/inc"
    incremental_game_log_load(spark, small, out=out, years_per_batch=5, max_batches=2)
    summary = incremental_game_log_load(spark, small, out=out, years_per_batch=5)
    dedupe_game_logs(spark, small, out=f"{scratch}/dd")
    for table, stored in stored_tables(spark, out).items():
        ref = spark.read.parquet(f"{scratch}/dd/{table}")
        mine = stored.select(*ref.columns)
        assert mine.exceptAll(ref).count() == 0 and ref.exceptAll(mine).count() == 0
    rows = sum(r.rows_read for r in summary.collect())
    total = sum(spark.read.parquet(f"{small}/{t}.parquet").count() for t in ("qb_game_logs", "rb_game_logs", "wr_game_logs"))
    assert rows == total


def test_incremental_load_is_time_zone_independent(spark, small, scratch):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        summary = incremental_game_log_load(spark, small, out=f"{scratch}/tz", years_per_batch=3)
        rows = {(r.table_name, r.season): (r.games, r.rows_read) for r in summary.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for t in ("qb_game_logs", "rb_game_logs", "wr_game_logs"):
        df = spark.read.parquet(f"{small}/{t}.parquet")
        want = {
            r.season: (r.games, r.n)
            for r in df.groupBy("season").agg(
                F.count_distinct(F.struct("player_id", "season", "season_type", "week", "game_date")).alias("games"),
                F.count(F.lit(1)).alias("n"),
            ).collect()
        }
        assert {s: v for (tt, s), v in rows.items() if tt == t} == want


def test_incremental_load_takes_in_rows_that_arrive_between_calls(spark, small, scratch):
    """A later call reads every new row, also those of the year in which the last batch ended."""
    tables = ("qb_game_logs", "rb_game_logs", "wr_game_logs")
    full = {t: spark.read.schema(TABLE_SCHEMAS[t]).parquet(f"{small}/{t}.parquet") for t in tables}
    first = F.col("loaded_at") < F.lit("2023-06-20").cast("timestamp")
    for t in tables:
        full[t].where(first).write.parquet(f"{scratch}/{t}.parquet")
    incremental_game_log_load(spark, scratch, out=f"{scratch}/inc", years_per_batch=8)
    for t in tables:
        full[t].where(~first).write.mode("append").parquet(f"{scratch}/{t}.parquet")
    summary = incremental_game_log_load(spark, scratch, out=f"{scratch}/inc", years_per_batch=0.25)
    assert summary.agg(F.sum("rows_read")).first()[0] == sum(df.count() for df in full.values())
    dedupe_game_logs(spark, small, out=f"{scratch}/dd")
    for table, stored in stored_tables(spark, f"{scratch}/inc").items():
        ref = spark.read.parquet(f"{scratch}/dd/{table}")
        mine = stored.select(*ref.columns)
        assert mine.exceptAll(ref).count() == 0 and ref.exceptAll(mine).count() == 0


def test_older_corrections_may_arrive_later(spark, small, scratch):
    """Files in reverse order of ingest_time, over several batches and a restart: every id once."""
    paths = _split_feed(spark, small, scratch, "stat_corrections", "ingest_time", 4)[::-1]
    for upto in (2, 4):
        _arrive(paths, scratch, "stat_corrections", upto)
        deduped = stream_dedupe_corrections(spark, scratch, out=f"{scratch}/d", max_files_per_trigger=1)
        per_day = corrections_per_day(spark, scratch, out=f"{scratch}/c", max_files_per_trigger=1)
    ids = spark.read.parquet(f"{small}/stat_corrections.parquet").select("correction_id").distinct()
    assert deduped.count() == ids.count() and deduped.select("correction_id").distinct().count() == ids.count()
    assert per_day.agg(F.sum("corrections")).first()[0] == ids.count()


def test_game_logs_that_arrive_later_are_corrected(spark, small, scratch):
    """A second run stores and corrects new game-log rows although no new correction came."""
    for t in ("qb_game_logs", "rb_game_logs", "wr_game_logs"):
        df = spark.read.parquet(f"{small}/{t}.parquet")
        df.where("player_id % 2 = 0").write.parquet(f"{scratch}/{t}.parquet")
    spark.read.parquet(f"{small}/stat_corrections.parquet").write.parquet(f"{scratch}/stat_corrections.parquet")
    merge_stat_corrections(spark, scratch, out=f"{scratch}/m")
    for t in ("qb_game_logs", "rb_game_logs", "wr_game_logs"):
        spark.read.parquet(f"{small}/{t}.parquet").where("player_id % 2 = 1").write.mode("append").parquet(f"{scratch}/{t}.parquet")
    merge_stat_corrections(spark, scratch, out=f"{scratch}/m")
    merge_stat_corrections(spark, small, out=f"{scratch}/once")
    for t, mine in applied_game_logs(spark, f"{scratch}/m").items():
        ref = applied_game_logs(spark, f"{scratch}/once")[t].select(*mine.columns)
        assert mine.exceptAll(ref).count() == 0 and ref.exceptAll(mine).count() == 0


def test_incremental_load_takes_in_late_rows(spark, small, scratch):
    """Rows that arrive after a batch with an equal or older ``loaded_at`` are read, merged and counted."""
    tables = ("qb_game_logs", "rb_game_logs", "wr_game_logs")
    full = {t: spark.read.schema(TABLE_SCHEMAS[t]).parquet(f"{small}/{t}.parquet") for t in tables}
    arrives = F.pmod(F.xxhash64("player_id", "game_date"), F.lit(3))
    for part in range(3):
        for t in tables:
            full[t].where(arrives == part).write.mode("append").parquet(f"{scratch}/{t}.parquet")
        summary = incremental_game_log_load(spark, scratch, out=f"{scratch}/inc", years_per_batch=20, max_batches=1 if part == 1 else None)
    assert summary.agg(F.sum("rows_read")).first()[0] == sum(df.count() for df in full.values())
    dedupe_game_logs(spark, small, out=f"{scratch}/dd")
    for table, stored in stored_tables(spark, f"{scratch}/inc").items():
        ref = spark.read.parquet(f"{scratch}/dd/{table}")
        mine = stored.select(*ref.columns)
        assert mine.exceptAll(ref).count() == 0 and ref.exceptAll(mine).count() == 0

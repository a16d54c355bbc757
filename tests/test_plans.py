"""Plan shape: built-in expressions, pushed-down filters, pruned scans, bounded windows."""

from __future__ import annotations

import re

import pytest

from gridiron.operators.corrections import validated, winners
from gridiron.plans import cleaning, leaderboards, linking, player_stats, report
from gridiron.sources import read_table
from gridiron.streaming.corrections import corrected_rows
from gridiron.streaming.incremental import merged_games

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
# Jobs whose result needs Python by design: Unicode normalisation.
NEEDS_PYTHON = {"name_variants"}
WRITERS = {
    "ingest_game_logs", "dedupe_game_logs", "qb_performance_clusters", "merge_stat_corrections",
    "incremental_game_log_load", "stream_dedupe_corrections", "corrections_per_day",
    "streaming_passing_leaders", "kmeans_elbow", "outcome_classifier", "passer_rating_model", "live_form_alerts",
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(player_stats.player_average_yards(spark, small))
    read = plan[plan.index("ReadSchema: struct<") :].split(">", 1)[0]
    assert set(read.removeprefix("ReadSchema: struct<").replace(":string", "").split(",")) == {"name", "passing_yards"}


def test_filters_reach_the_scan(spark, small):
    plan = _plan(cleaning.player_game_history(spark, small))
    assert "PushedFilters: [IsNotNull(name), IsNotNull(passing_yards), EqualTo(name,Quarrow, Dell)]" in plan


def test_per_group_top_k_is_limited_before_the_shuffle(spark, small):
    for df in (report.performance_report(spark, small), leaderboards.position_leaderboards(spark, small),
               leaderboards.season_leaderboards(spark, small)):
        assert "WindowGroupLimit" in _plan(df)


def test_one_scan_per_table_in_the_report(spark, small):
    df = report.performance_report(spark, small)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 6


def test_linking_by_name_shuffles_whole_rows_once(spark, small):
    logs = spark.read.parquet(f"{small}/qb_game_logs.parquet")
    profiles = spark.createDataFrame([], "compared_name string, debut_season int, n long, found_id long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        rows = linking.with_candidates(logs, profiles)
        plan = spark._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = [int(columns) for columns in re.findall(r"\) Exchange\s+Input \[(\d+)\]", plan)]
    assert sum(columns >= len(logs.columns) for columns in shuffled) == 1


def _whole_row_shuffles(spark, build, columns: int) -> int:
    """Shuffles of rows with at least ``columns`` columns, when only a tiny table is broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 3000)
    try:
        plan = spark._jvm.PythonSQLUtils.explainString(build()._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return sum(int(n) >= columns for n in re.findall(r"\) Exchange\s+Input \[(\d+)\]", plan))


def test_corrected_rows_are_shuffled_once(spark, small):
    logs, cells = read_table(spark, small, "qb_game_logs"), winners(validated(read_table(spark, small, "stat_corrections")))
    assert _whole_row_shuffles(spark, lambda: corrected_rows(logs, cells, "QB"), len(logs.columns)) == 1


def test_merged_games_are_shuffled_once(spark, small):
    logs = read_table(spark, small, "qb_game_logs")
    plan = spark._jvm.PythonSQLUtils.explainString(merged_games(logs, logs, 1)._jdf.queryExecution(), "formatted")
    assert len(re.findall(r"\) Exchange\s", plan)) == 1

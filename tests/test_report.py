"""The report's sections are the first rows of the jobs they come from."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridiron.plans import leaderboards, player_stats, rates, report
from gridiron.sources.schemas import TABLE_SCHEMAS


def test_sections_and_counts(spark, small):
    got = report.performance_report(spark, small)
    per = {r.section + "/" + r.position: r["count"] for r in got.groupBy("section", "position").count().collect()}
    assert len(per) == 18
    assert per["home_away_split/QB"] == 20
    assert per["top_players_by_total/RB"] == 5
    assert all(v == 10 for k, v in per.items() if k not in ("home_away_split/QB", "top_players_by_total/RB"))


def test_sections_match_their_jobs(spark, small):
    got = report.performance_report(spark, small)

    def section(name, position):
        return [(r.name, r.value) for r in got.where((F.col("section") == name) & (F.col("position") == position)).orderBy("rank").collect()]

    board = leaderboards.position_leaderboards(spark, small).where("stat = 'passing_yards'").collect()
    assert section("position_leaderboards:passing_yards", "QB") == [(r.name, float(r.total)) for r in board]
    ypc = rates.rb_yards_per_carry(spark, small).limit(10).collect()
    assert section("rb_yards_per_carry", "RB") == [(r.name, r.yards_per_carry) for r in ypc]
    cons = player_stats.player_consistency(spark, small).orderBy(
        F.col("consistency").asc_nulls_first(), "name").limit(10).collect()
    assert [n for n, _ in section("player_consistency", "QB")] == [r.name for r in cons]
    split = player_stats.home_away_split(spark, small).orderBy("name").limit(20).collect()
    rows = got.where("section = 'home_away_split'").orderBy("rank").collect()
    assert [(r.name, r.value, r.value2) for r in rows] == [
        (r.name, r.avg_home_yards, r.avg_away_yards) for r in split
    ]


def test_seventeen_sections_without_yards_after_catch(spark, small, scratch):
    for t in TABLE_SCHEMAS:
        df = spark.read.parquet(f"{small}/{t}.parquet")
        if t == "wr_game_logs":
            df = df.drop("yards_after_catch")
        df.write.parquet(f"{scratch}/{t}.parquet")
    sections = {r.section for r in report.performance_report(spark, scratch).select("section").distinct().collect()}
    assert "wr_yac_percentage" not in sections
    assert report.performance_report(spark, scratch).select("section", "position").distinct().count() == 17

"""Careers, absences, stat-line audit, restated totals and form alerts on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gridiron.plans.audit import stat_line_audit
from gridiron.plans.careers import absence_effect, career_survival
from gridiron.plans.corrections import restated_season_totals
from gridiron.sources import TABLE_SCHEMAS, read_table
from gridiron.streaming.form import judged, live_form_alerts, unusual_games
from tables import game, ts, write_tables

D = dt.date


def _week(player, season, week, yards, played=1, loaded=None, **stats):
    day = D(season, 9, 1) + dt.timedelta(days=7 * week)
    return game(player, f"Made-up {player}", season, week, day, loaded or ts(day.year, day.month, day.day, 20), played=played, passing_yards=yards, **stats)


def test_open_careers_are_at_risk_but_never_end(spark, scratch):
    rows = [_week(1, 2018, 1, "1"), _week(2, 2018, 1, "1"), _week(2, 2020, 1, "1"), _week(3, 2021, 1, "1"), _week(4, 2019, 1, "1"), _week(4, 2021, 1, "--", played=0)]
    root = write_tables(spark, scratch, {"qb_game_logs": rows})
    # Lengths: 1 (ended), 3 (ended), 1 (open: 2021 is the newest season), 1 (ended; the game sat out does not count).
    got = [tuple(r) for r in career_survival(spark, root).orderBy("seasons").collect()]
    assert got == [("qb_game_logs", 1, 4, 2, 0.5), ("qb_game_logs", 3, 1, 1, 0.0)]


def test_absences_lie_between_games_played(spark, scratch):
    out = lambda week: _week(1, 2020, week, "--", played=0)
    rows = [out(1), _week(1, 2020, 2, "100"), _week(1, 2020, 3, "200"), out(4), out(5), _week(1, 2020, 6, "90"), out(7), _week(1, 2020, 8, "N/A"), out(9)]
    rows += [_week(2, 2020, 1, "10"), _week(2, 2020, 2, "--", played=0), _week(2, 2020, 2, "--", played=0), _week(2, 2020, 3, "40.9")]
    got = {r.missed: r for r in absence_effect(spark, write_tables(spark, scratch, {"qb_game_logs": rows})).collect()}
    assert set(got) == {1, 2}
    assert tuple(got[2])[2:] == (1, 1, 150.0, 90.0, None)
    assert tuple(got[1])[2:] == (2, 1, 10.0, 40.0, None)  # the return without a number is counted but not compared


def test_contradicting_stat_lines_are_set_aside(spark, scratch):
    good = dict(passes_completed="20", passes_attempted="30", completion_percentage="66.7", passing_yards_per_attempt="8.3", td_passes="2")
    rows = [_week(1, 2020, 1, "250", **good), _week(1, 2020, 2, "250", **(good | {"td_passes": "21", "completion_percentage": "66.8"})), _week(1, 2020, 3, None)]
    root = write_tables(spark, f"{scratch}/in", {"qb_game_logs": rows})
    counts = {(r.table_name, r.column_name): (r.checked, r.failed) for r in stat_line_audit(spark, root, out=f"{scratch}/out").collect()}
    assert len(counts) == 16 and counts["wr_game_logs", "receiving_tds"] == (0, 0)
    assert counts["qb_game_logs", "td_passes"] == counts["qb_game_logs", "completion_percentage"] == (2, 1)
    assert counts["qb_game_logs", "passes_completed"] == (2, 0)
    aside = spark.read.parquet(f"{scratch}/out/quarantine/qb_game_logs").collect()
    assert [(r.week, r.failed_checks) for r in aside] == [(2, ["td_passes", "completion_percentage"])]
    kept, source = read_table(spark, f"{scratch}/out", "qb_game_logs"), read_table(spark, root, "qb_game_logs").where("week <> 2")
    assert kept.exceptAll(source).isEmpty() and source.exceptAll(kept).isEmpty()


def test_no_stat_lines_are_counted_as_zero(spark, scratch):
    counts = stat_line_audit(spark, write_tables(spark, scratch, {"qb_game_logs": []}), out=f"{scratch}/out").collect()
    assert len(counts) == 16 and all((r.checked, r.failed) == (0, 0) for r in counts)


def test_the_audit_parses_each_cell_once(spark, scratch, monkeypatch):
    """However many checks and filters read a number, its text is parsed in one place of each plan."""
    plans, write = [], DataFrameWriter.parquet

    def parquet(writer, path, *args, **options):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        write(writer, path, *args, **options)

    root = write_tables(spark, scratch, {"qb_game_logs": [_week(1, 2020, 1, "100")]})
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    stat_line_audit(spark, root, out=f"{scratch}/out")
    assert len(plans) == 6 and all(plan.count("regexp_extract") == 1 for plan in plans)


def test_totals_change_by_late_rows_and_late_corrections(spark, scratch):
    late = ts(2021, 4, 1, 0)  # the first moment after the season is closed
    rows = [_week(1, 2020, 1, "100"), _week(1, 2020, 1, "110", loaded=late), _week(2, 2020, 1, "50"), _week(3, 2020, 1, "70"), _week(4, 2020, 1, "5", loaded=late)]
    fix = dict(season=2020, season_type="Regular Season", week=1, position_group="QB", stat_name=" Passing Yards")
    fixes = [
        fix | dict(correction_id=1, player_id=2, new_value=None, event_time=ts(2020, 10, 1), ingest_time=late),
        fix | dict(correction_id=2, player_id=3, new_value="71", event_time=ts(2020, 10, 1), ingest_time=ts(2020, 10, 1)),
    ]
    got = restated_season_totals(spark, write_tables(spark, scratch, {"qb_game_logs": rows, "stat_corrections": fixes}))
    assert sorted(tuple(r)[1:] for r in got.collect()) == [(1, 2020, 1, 1, 100, 110), (2, 2020, 1, 1, 50, None), (4, 2020, 0, 1, None, 5)]


def test_unusual_games_equal_a_plain_search():
    rng = random.Random(5)
    versions = {(rng.randrange(60), str(rng.randrange(40))): rng.choice([*range(90, 111), 400]) for _ in range(90)}
    versions = [(*at, yards) for at, yards in versions.items()]
    expected = set()
    for loaded, own, yards in versions:
        prior = {}
        for t, other, y in sorted(versions):
            if t < loaded and other != own:
                prior[other] = y
        form = list(prior.values())
        if len(form) >= 8 and abs(yards - statistics.mean(form)) > 3 * statistics.stdev(form):
            expected.add((loaded, own, yards, len(form)))
    assert {found[:4] for found in unusual_games(versions)} == expected != set()


def test_many_players_are_judged_in_one_pass():
    """Players may span record batches; a game that an earlier batch of the stream held is not reported again."""
    names = ["table_name", "player_id", "game", "loaded", "yards", "batch"]
    rows = [("t", player, f"g{i}", i, 900 if i == 9 else 10 + i % 2, 0 if player == 2 else 1) for player in (1, 2, 3) for i in range(10)]
    rows.append(("t", 2, "g9", 9, 900, 1))  # arrives again
    rows.sort(key=lambda r: r[:2])
    parts = [pa.record_batch([pa.array(c) for c in zip(*part)], names=names) for part in (rows[:14], rows[14:])]
    found = [row for batch in judged(1)(iter(parts)) for row in batch.to_pylist()]
    assert [(r["player_id"], r["game"], r["prior_games"]) for r in found] == [(1, "g9", 9), (3, "g9", 9)]


@pytest.mark.parametrize("files_at_once", [1, None])
def test_alerts_do_not_depend_on_batches_and_restarts(spark, small, scratch, files_at_once):
    whole = live_form_alerts(spark, small, out=f"{scratch}/whole").collect()
    for table in ("rb_game_logs", "wr_game_logs"):
        spark.createDataFrame([], TABLE_SCHEMAS[table]).write.parquet(f"{scratch}/{table}.parquet")
    rows = read_table(spark, small, "qb_game_logs")
    cuts = [None, *rows.select(F.percentile_approx(F.unix_micros("loaded_at"), [0.4, 0.7])).first()[0], None]
    for low, high in zip(cuts, cuts[1:]):
        # Rows at a cut arrive twice: in the part that they end and in the one that they begin.
        part = rows.where(F.unix_micros("loaded_at").between(low or 0, high or 1 << 62))
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/qb_game_logs.parquet")
        got = live_form_alerts(spark, scratch, out=f"{scratch}/parts", max_files_per_trigger=files_at_once)
    expected = sorted((r for r in whole if r.table_name == "qb_game_logs"), key=str)
    assert sorted(got.collect(), key=str) == expected != []

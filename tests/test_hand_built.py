"""Hand-worked cases on small made-up tables with odd rows.

Expected values were worked out by hand from the rules each job states.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from gridiron.plans import charts, leaderboards, player_stats, rates
from gridiron.plans.cleaning import clean_game_logs, complete_cases, typed_stat_lines
from tables import game, ts, write_tables

D = dt.date

# Made-up quarterbacks.  Able has a re-scrape and a byte-identical repeat;
# Baker has a placeholder game; Cole has zero attempts; Dunn only placeholders;
# Eads has an empty yard cell (dropped); one row has no name (dropped).
QB = [
    game(1, "Able, Al", 2020, 1, D(2020, 9, 13), ts(2020, 9, 14), passes_completed="20", passes_attempted="30",
         passing_yards="250", td_passes="2", ints="1", sacks="2", passer_rating="100.7", rushing_yards="10",
         home_or_away="Home", outcome="W", score="24 to 17"),
    game(1, "Able, Al", 2020, 2, D(2020, 9, 20), ts(2020, 9, 21), passes_completed="10", passes_attempted="20",
         passing_yards="150", td_passes="1", ints="0", sacks="1", passer_rating="91.7", rushing_yards="-2",
         home_or_away="Away", outcome="L", score="10 to 13 (OT)"),
    game(1, "Able, Al", 2020, 3, D(2020, 9, 27), ts(2020, 9, 28), passes_completed="25", passes_attempted="40",
         passing_yards="340", td_passes="3", ints="0", sacks="--", passer_rating="115.6", rushing_yards="5",
         home_or_away="Home", outcome="W", score="30 to 3"),
    # A later re-scrape of week 3 with a corrected yard value supersedes the row above.
    game(1, "Able, Al", 2020, 3, D(2020, 9, 27), ts(2021, 1, 5), passes_completed="25", passes_attempted="40",
         passing_yards="350", td_passes="3", ints="0", sacks="--", passer_rating="115.6", rushing_yards="5",
         home_or_away="Home", outcome="W", score="30 to 3"),
    game(2, "Baker, Bo", 2020, 1, D(2020, 9, 13), ts(2020, 9, 14), passes_completed="1", passes_attempted="1",
         passing_yards=" 80", td_passes="1", ints="0", sacks="0", passer_rating="158.3", rushing_yards="0",
         home_or_away="Home", outcome="T", score="7 to 7"),
    game(2, "Baker, Bo", 2020, 2, D(2020, 9, 20), ts(2020, 9, 21), played=0, started=0, passes_completed="--",
         passes_attempted="--", passing_yards="--", td_passes="--", ints="--", sacks="--", passer_rating="0.0",
         rushing_yards="--", home_or_away="Away", outcome="L", score="3 to 20"),
    game(3, "Cole, Cy", 2020, 1, D(2020, 9, 13), ts(2020, 9, 14), passes_completed="0", passes_attempted="0",
         passing_yards="0", td_passes="0", ints="0", sacks="1", passer_rating="0.0", rushing_yards="12",
         home_or_away="Neutral", outcome=None, score="N/A"),
    game(4, "Dunn, Di", 2020, 1, D(2020, 9, 13), ts(2020, 9, 14), played=0, passes_completed="--",
         passes_attempted="--", passing_yards="--", td_passes="--", ints="--", sacks="--", passer_rating="0.0",
         rushing_yards="--", home_or_away="Away"),
    game(5, "Eads, Ed", 2020, 1, D(2020, 9, 13), ts(2020, 9, 14), passes_completed="5", passes_attempted="9",
         passing_yards=None, td_passes="0", ints="0", sacks="0", passer_rating="50.0", rushing_yards="3"),
    game(6, None, 2020, 1, D(2020, 9, 13), ts(2020, 9, 14), passes_completed="5", passes_attempted="9",
         passing_yards="40", td_passes="0", ints="0", sacks="0", passer_rating="66.9", rushing_yards="3"),
]
# An exact repeat of Able's week 1 row: counts twice in cleaned rows, once in current rows.
QB.append(dict(QB[0]))

RB = [
    dict(player_id=11, name="Ford, Fay", position="RB", season=2020, season_type="Regular Season", week=1,
         game_date=D(2020, 9, 13), games_played=1, games_started=1, rushing_attempts="20", rushing_yards="100",
         rushing_tds="2", loaded_at=ts(2020, 9, 14)),
    dict(player_id=11, name="Ford, Fay", position="RB", season=2020, season_type="Regular Season", week=2,
         game_date=D(2020, 9, 20), games_played=1, games_started=1, rushing_attempts="10", rushing_yards="20",
         rushing_tds="0", loaded_at=ts(2020, 9, 21)),
    dict(player_id=12, name="Gray, Gil", position="RB", season=2020, season_type="Regular Season", week=1,
         game_date=D(2020, 9, 13), games_played=1, games_started=0, rushing_attempts="2", rushing_yards="-3",
         rushing_tds="0", loaded_at=ts(2020, 9, 14)),
    dict(player_id=12, name="Gray, Gil", position="RB", season=2020, season_type="Regular Season", week=2,
         game_date=D(2020, 9, 20), games_played=0, games_started=0, rushing_attempts="0", rushing_yards="0",
         rushing_tds="0", loaded_at=ts(2020, 9, 21)),
    dict(player_id=13, name="Hart, Hal", position="RB", season=2020, season_type="Regular Season", week=1,
         game_date=D(2020, 9, 13), games_played=0, games_started=0, rushing_attempts="--", rushing_yards="--",
         rushing_tds="--", loaded_at=ts(2020, 9, 14)),
]

WR = [
    dict(player_id=21, name="Ives, Io", position="WR", season=2020, season_type="Regular Season", week=1,
         game_date=D(2020, 9, 13), games_played=1, games_started=1, receptions="8", receiving_yards="120",
         receiving_tds="2", yards_after_catch="30", loaded_at=ts(2020, 9, 14)),
    dict(player_id=21, name="Ives, Io", position="WR", season=2020, season_type="Regular Season", week=2,
         game_date=D(2020, 9, 20), games_played=1, games_started=1, receptions="2", receiving_yards="10",
         receiving_tds="0", yards_after_catch="15", loaded_at=ts(2020, 9, 21)),
    dict(player_id=22, name="Judd, Jo", position="te", season=2020, season_type="Regular Season", week=1,
         game_date=D(2020, 9, 13), games_played=1, games_started=1, receptions="10", receiving_yards="130",
         receiving_tds="1", yards_after_catch="--", loaded_at=ts(2020, 9, 14)),
    dict(player_id=23, name="Kent, Kai", position="WR", season=2020, season_type="Regular Season", week=1,
         game_date=D(2020, 9, 13), games_played=1, games_started=1, receptions="0", receiving_yards="0",
         receiving_tds="0", yards_after_catch="0", loaded_at=ts(2020, 9, 14)),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hand"))
    return write_tables(spark, folder, {"qb_game_logs": QB, "rb_game_logs": RB, "wr_game_logs": WR})


def as_dict(df, key="name"):
    return {r[key]: r for r in df.collect()}


def test_cleaning_keeps_placeholders_and_repeats(spark, root):
    rows = clean_game_logs(spark, root).where("table_name = 'qb_game_logs'").collect()
    # 11 rows: Eads (NULL yards) and the nameless row drop; the repeat and re-scrape stay.
    assert len(rows) == 9
    baker = sorted((r.yards for r in rows if r.name == "Baker, Bo"), key=lambda v: (v is None, v or 0))
    assert baker == [80, None]


def test_typed_stats_parse_text(spark, root):
    rows = typed_stat_lines(spark, root).collect()
    assert len(rows) == len(QB)
    baker = [r for r in rows if r.name == "Baker, Bo"]
    assert {r.passing_yards for r in baker} == {80, None}


def test_leaderboard_totals_and_nulls(spark, root):
    top = leaderboards.top_players_by_total(spark, root, "qb_game_logs", "passing_yards", "passing_yards", 10).collect()
    assert [(r.name, r.total) for r in top] == [
        ("Able, Al", 250 + 250 + 150 + 340 + 350), ("Baker, Bo", 80), ("Cole, Cy", 0), ("Dunn, Di", None)
    ]


def test_ties_broken_by_name(spark, root):
    top = leaderboards.top_players_by_total(spark, root, "wr_game_logs", "receiving_yards", "receptions", 2).collect()
    assert [(r.name, r.total) for r in top] == [("Ives, Io", 10), ("Judd, Jo", 10)]


def test_rb_yards_per_game_skips_zero_games(spark, root):
    got = as_dict(leaderboards.rb_top_yards_per_game(spark, root))
    assert got["Ford, Fay"].avg_per_game == pytest.approx(60.0)
    assert got["Gray, Gil"].avg_per_game == pytest.approx(-3.0)
    assert got["Hart, Hal"].avg_per_game is None


def test_consistency_is_sample_deviation(spark, root):
    got = as_dict(player_stats.player_consistency(spark, root, "rb_game_logs"))
    assert got["Ford, Fay"].consistency == pytest.approx(math.sqrt(2) * 40)
    assert got["Gray, Gil"].consistency == pytest.approx(math.sqrt(4.5))
    assert got["Hart, Hal"].consistency is None


def test_home_away_needs_a_row_on_each_side(spark, root):
    got = as_dict(player_stats.home_away_split(spark, root))
    assert set(got) == {"Able, Al", "Baker, Bo"}
    assert got["Able, Al"].avg_home_yards == pytest.approx((250 + 250 + 340 + 350) / 4)
    assert got["Baker, Bo"].avg_away_yards is None


def test_passer_rating_heavy_interception_term(spark, root):
    vals = [r.passer_rating for r in rates.qb_passer_rating(spark, root).collect() if r.name == "Able, Al"]
    assert min(v for v in vals if v is not None) == pytest.approx(-1274.3055555, rel=1e-6)
    cole = [r.passer_rating for r in rates.qb_passer_rating(spark, root).collect() if r.name == "Cole, Cy"]
    assert cole == [None]


def test_rates_zero_denominator_is_null(spark, root):
    got = sorted(
        (r.yards_per_carry for r in rates.rb_yards_per_carry(spark, root).collect()),
        key=lambda v: (v is None, v or 0),
    )
    assert got[:3] == [pytest.approx(-1.5), pytest.approx(2.0), pytest.approx(5.0)]
    assert got[3:] == [None, None]


def test_yac_percentage_may_exceed_100(spark, root):
    got = [r.yac_percentage for r in rates.wr_yac_percentage(spark, root).collect()]
    assert got[0] == pytest.approx(150.0)


def test_box_and_histogram(spark, root):
    box = charts.box_summary(spark, root).first()
    # Cleaned yard numbers: 250, 250, 150, 340, 350, 80, 0 (the placeholders are NULL).
    assert box.n == 7
    assert box.median == pytest.approx(250.0)
    hist = charts.yards_histogram(spark, root).collect()
    assert len(hist) == 20 and sum(r.n for r in hist) == 7


def test_correlation_constant_column_is_null(spark, root):
    got = {(r.x, r.y): r.corr for r in charts.correlation_matrix(spark, root).collect()}
    assert len(got) == 16
    assert got[("passing_yards", "passing_yards")] == 1.0
    assert got[("ints", "passing_yards")] == pytest.approx(got[("passing_yards", "ints")])


def test_complete_cases_drop_any_bad_cell(spark, root):
    assert complete_cases(spark, root).count() == 5


def test_density_needs_two_values(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {"qb_game_logs": QB[:1]})
    assert charts.density_curve(spark, folder).count() == 0
    assert charts.yards_histogram(spark, folder).count() == 20


def test_box_summary_without_values(spark, tmp_path):
    # Only a placeholder yard cell: the row is cleaned in but holds no number.
    folder = write_tables(spark, str(tmp_path), {"qb_game_logs": [QB[5]]})
    box = charts.box_summary(spark, folder).collect()
    assert len(box) == 1 and box[0].n == 0
    assert all(box[0][c] is None for c in ("q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"))

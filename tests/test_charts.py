"""The chart job's tables are the numbers of the individual chart jobs."""

from __future__ import annotations

import pytest

from gridiron.plans import charts, leaderboards
from gridiron.operators.leaders import top_n_by_total
from gridiron.plans.inputs import cleaned


@pytest.fixture(scope="module")
def tables(spark, small):
    rows = charts.visualization_tables(spark, small).collect()
    out: dict[str, list] = {}
    for r in rows:
        out.setdefault(r.chart, []).append(r)
    return out


def test_all_nine_charts_present(tables):
    assert set(tables) == {
        "passing_yards_bars", "receiving_yards_bars", "td_share_pie", "weekly_trend", "yards_vs_tds",
        "passing_yards_box", "stat_heatmap", "venue_violin", "rushing_histogram", "rushing_density",
    }


def test_bars_and_pie(spark, small, tables):
    bars = top_n_by_total(cleaned(spark, small, "qb_game_logs"), "passing_yards", 10).collect()
    assert sorted((r.label, r.value) for r in tables["passing_yards_bars"]) == sorted((r.name, float(r.total)) for r in bars)
    pie = leaderboards.leader_share(spark, small).collect()
    assert sum(r.value for r in tables["td_share_pie"] if r.value is not None) == pytest.approx(100.0)
    assert len(tables["td_share_pie"]) == len(pie)


def test_histogram_heatmap_and_box(spark, small, tables):
    hist = charts.yards_histogram(spark, small).collect()
    assert sorted((int(r.label), r.value) for r in tables["rushing_histogram"]) == sorted((r.bin, float(r.n)) for r in hist)
    assert len(tables["stat_heatmap"]) == 16
    box = charts.box_summary(spark, small).first()
    got = {r.label: r.value for r in tables["passing_yards_box"]}
    assert got["median"] == box.median and got["n"] == box.n

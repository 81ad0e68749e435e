"""The hand-worked season: rollup, leader, shares, windows and findings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from slicewise.operators import insights as findings
from slicewise.operators.conform import conform_player_lines
from slicewise.operators.mart import unified_view
from slicewise.operators.metrics import team_week_insights, team_week_metrics
from slicewise.operators.rankings import season_averages
from slicewise.operators.trends import rolling_deviation, week_over_week
from tests.example import EXPECTED_FINDINGS, EXPECTED_TEAM_WEEKS, raw_lines


def _close(a, b, places=4):
    if a is None or b is None:
        return a is b
    return a == pytest.approx(b, abs=10 ** -places)


@pytest.fixture(scope="module")
def tables(spark):
    lines = conform_player_lines(raw_lines(spark))
    metrics = team_week_metrics(lines)
    ins = team_week_insights(lines)
    vol = rolling_deviation(metrics)
    return lines, metrics, ins, vol


def test_duplicates_collapse_and_all_lines_conform(tables):
    lines = tables[0]
    assert lines.count() == 16
    ames = lines.where("week = 2 and player_name = 'Ames'").first()
    assert (ames.passing_yards, ames.rushing_yards, ames.player_total_yards_official) == (250, 0, 250)
    ash = lines.where("week = 2 and player_name = 'Ash'").first()
    assert (ash.passing_yards, ash.receiving_yards) == (0, 250)


def test_team_weeks_match_the_worked_values(tables):
    _, metrics, ins, vol = tables
    view = week_over_week(unified_view(metrics, ins, vol))
    got = {(r.week, r.team): r for r in view.collect()}
    assert len(got) == len(EXPECTED_TEAM_WEEKS)
    for week, team, total, ps, leader, lyards, lshare, flag, std, change in EXPECTED_TEAM_WEEKS:
        r = got[(week, team)]
        assert r.team_total_yards == total
        assert _close(r.pass_share, ps)
        assert r.top_player_name == leader
        assert r.top_player_yards == lyards
        assert _close(r.top_player_share, lshare)
        assert _close(r.rolling_std_total_yards, std)
        assert r.wow_change == change
    flags = {(r.week, r.team): r.high_dependency_flag for r in ins.collect()}
    assert flags == {(w, t): f for w, t, *_, f, _s, _c in EXPECTED_TEAM_WEEKS}


def test_receiving_is_excluded_and_null_team_is_dropped(tables):
    metrics = tables[1]
    arc1 = metrics.where("week = 1 and team = 'ARC'").first()
    assert (arc1.team_pass_yards, arc1.team_rush_yards, arc1.team_receiving_yards) == (200, 100, 200)
    assert metrics.where(F.col("team").isNull() | F.col("opponent").isNull()).count() == 0


def test_season_averages(tables):
    _, metrics, ins, vol = tables
    avg = {r.team: r.avg_total_yards for r in season_averages(unified_view(metrics, ins, vol)).collect()}
    assert avg == {"ARC": 311.25, "BAY": 200.0, "COL": 0.0}


def test_findings_fire_in_rule_order_and_are_capped(spark, tables):
    _, metrics, ins, vol = tables
    fired = findings.insight_bullets(ins, vol, limit=len(findings.RULE_ORDER)).collect()
    by_week = {w: [] for w in EXPECTED_FINDINGS}
    for r in sorted(fired, key=lambda r: (r.week, r.position)):
        by_week[r.week].append((r.rule, r.team))
    assert by_week == EXPECTED_FINDINGS
    bullets = findings.insight_bullets(ins, vol).where("week = 4").orderBy("position").collect()
    assert [b.rule for b in bullets] == ["dependency", "pass_heavy", "run_heavy"]


def test_finding_sentences(tables):
    _, metrics, ins, vol = tables
    dep = {r.week: r.finding for r in findings.dependency_finding(ins).collect()}
    assert dep[1] == "**ARC** had high dependency vs BAY (73% of offense via Ames)."
    assert dep[5] == "**ARC** had high dependency vs COL (133% of offense via Avis)."
    run = {r.week: r.finding for r in findings.run_heavy_finding(ins).collect()}
    assert run[4] == "**BAY** leaned run-heavy vs ARC (pass share 12%)."
    assert run[1] == "**BAY** leaned run-heavy vs ARC (pass share 45%)."
    con = {r.week: r.finding for r in findings.consistent_finding(vol).collect()}
    assert con[5] == "**ARC** has been very consistent over the last 3 weeks (stddev 15.0 yards)."


def test_null_leader_name_prints_none(spark):
    ins = spark.createDataFrame(
        [(2030, 1, "ARC", "BAY", 100, 0.5, None, 90, 0.9, True)],
        "season int, week int, team string, opponent string, team_total_yards bigint, pass_share double, "
        "top_player_name string, top_player_yards bigint, top_player_share double, high_dependency_flag boolean",
    )
    assert findings.dependency_finding(ins).first().finding == (
        "**ARC** had high dependency vs BAY (90% of offense via None)."
    )

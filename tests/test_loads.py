"""End-to-end loads, reruns, backfills, resume after a stop and load requests."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from slicewise.operators import conform
from slicewise.operators.rankings import rank_one_slice
from slicewise.plans import jobs, loads
from slicewise.plans.store import clear_partitions, replace_seasons, replace_slices
from slicewise.plans.warehouse import Warehouse
from tests.example import raw_lines
from tests.test_plans import plan_of


def _schedule(spark):
    # Made-up fixtures for the example season; no ids, so they are made up per slice.
    return spark.createDataFrame(
        [(2030, 1, "BAY", "ARC"), (2030, 2, "COL", "ARC"), (2030, 4, "BAY", "ARC"), (2030, 5, "COL", "ARC")],
        "season int, week int, away_team string, home_team string",
    )


def _snapshot(spark, wh):
    def rows(table, cols):
        return sorted(tuple(r) for r in table.read(spark).select(*cols).collect())

    return (
        rows(wh.team_weeks, ["season", "week", "team", "opponent", "team_total_yards"]),
        rows(wh.insights, ["season", "week", "team", "top_player_name", "top_player_yards"]),
        [(s, w, t, None if v is None else round(v, 9)) for s, w, t, v in rows(wh.volatility, ["season", "week", "team", "rolling_std_total_yards"])],
    )


def test_range_load_writes_every_layer_and_reports(spark, scratch):
    wh = Warehouse(scratch)
    reports = loads.refresh_week_range(spark, raw_lines(spark), _schedule(spark), wh, [2030], (1, 5))
    texts = {r.week: r.report for r in reports.collect()}
    assert sorted(texts) == [1, 2, 3, 4, 5]
    assert "had high dependency vs BAY (73% of offense via Ames)" in texts[1]
    assert "two weeks to compare" in texts[3] and "| 1 |" not in texts[3]
    assert "consistent" not in texts[4] and "leaned run-heavy vs ARC (pass share 12%)" in texts[4]
    tw, ins, vol = _snapshot(spark, wh)
    assert len(tw) == 7 and len(ins) == 7 and len(vol) == 7
    games = sorted(r.game_id for r in wh.games.read(spark).collect())
    assert games[0] == "2030_W1_BAY_at_ARC"
    quarantined = sorted(r.player_name for r in wh.unmatched_lines.read(spark).collect())
    assert quarantined == ["Avis", "Nix"]


def test_warehouse_view_ranks_like_the_stored_tables(spark, scratch):
    wh = Warehouse(scratch)
    loads.refresh_week_range(spark, raw_lines(spark), None, wh, [2030], (1, 5))
    view = loads.warehouse_view(spark, wh)
    assert view.count() == 7
    top = rank_one_slice(view, "top_offenses", 2030, 4, 10, ["team", "team_total_yards"]).orderBy("rank")
    assert [(r.team, r.team_total_yards) for r in top.collect()] == [("ARC", 315), ("BAY", 200)]


def test_rerun_changes_nothing(spark, scratch):
    wh = Warehouse(scratch)
    raw = raw_lines(spark)
    loads.refresh_week_range(spark, raw, None, wh, [2030], (1, 5))
    before = _snapshot(spark, wh)
    loads.refresh_week_range(spark, raw, None, wh, [2030], (1, 5))
    assert _snapshot(spark, wh) == before


def test_single_weeks_in_any_order_equal_one_range_load(spark, scratch):
    raw = raw_lines(spark)
    whole = Warehouse(f"{scratch}/whole")
    loads.refresh_week_range(spark, raw, None, whole, [2030], (1, 5))
    single = Warehouse(f"{scratch}/single")
    for week in [4, 1, 5, 3, 2]:
        loads.refresh_week_range(spark, raw, None, single, [2030], (week, week))
    assert _snapshot(spark, single) == _snapshot(spark, whole)


def test_backfilled_week_refreshes_later_deviation(spark, scratch):
    raw = raw_lines(spark)
    wh = Warehouse(scratch)
    loads.refresh_week_range(spark, raw, None, wh, [2030], (1, 1))
    loads.refresh_week_range(spark, raw, None, wh, [2030], (4, 4))

    def arc4():
        return wh.volatility.read(spark).where("week = 4 and team = 'ARC'").first().rolling_std_total_yards

    assert arc4() == pytest.approx(10.6066, abs=1e-4)
    loads.refresh_week_range(spark, raw, None, wh, [2030], (2, 2))
    assert arc4() == pytest.approx(15.0, abs=1e-9)


def test_reloading_a_week_without_rows_empties_it(spark, scratch):
    raw = raw_lines(spark)
    wh = Warehouse(scratch)
    loads.refresh_week_range(spark, raw, None, wh, [2030], (1, 5))
    loads.refresh_week_range(spark, raw.where("week <> 2"), None, wh, [2030], (2, 2))
    weeks = sorted({r.week for r in wh.team_weeks.read(spark).collect()})
    assert weeks == [1, 4, 5]


def test_resume_after_stop_repairs_half_written_slices(spark, scratch):
    raw = raw_lines(spark)
    wh = Warehouse(scratch)
    loads.refresh_week_range(spark, raw, None, wh, [2030], (1, 5))
    complete = _snapshot(spark, wh)
    # A run that stopped after writing week 4's team-weeks: no insights, no deviation.
    clear_partitions(spark, wh.insights, [(2030, 4)])
    kept = wh.volatility.read(spark).where("week <> 4")
    replace_seasons(spark, wh.volatility, kept, [2030])
    assert loads.unfinished_slices(spark, wh) == [(2030, 4)]
    repaired = loads.resume_after_stop(spark, raw, wh)
    assert repaired == [(2030, 4)]
    assert loads.unfinished_slices(spark, wh) == []
    assert _snapshot(spark, wh) == complete


@pytest.mark.parametrize("stop", ["load_player_lines", "build_team_weeks", "build_insights"])
def test_resume_after_any_table_write_equals_an_unbroken_run(spark, scratch, stop):
    old, new = raw_lines(spark).withColumn("passing_yards", F.lit("7")), raw_lines(spark)
    wh, unbroken = Warehouse(f"{scratch}/stopped"), Warehouse(f"{scratch}/unbroken")
    for warehouse in (wh, unbroken):
        loads.refresh_week_range(spark, old, None, warehouse, [2030], (1, 5))
    loads.refresh_week_range(spark, new, None, unbroken, [2030], (2, 2))
    loads.load_player_lines(spark, new, wh, [(2030, 2)])
    if stop != "load_player_lines":
        loads.build_team_weeks(spark, wh, [(2030, 2)])
    if stop == "build_insights":
        loads.build_insights(spark, wh, [(2030, 2)])
    loads.resume_after_stop(spark, new, wh)
    assert _snapshot(spark, wh) == _snapshot(spark, unbroken)


def test_resume_repairs_slices_that_the_feed_no_longer_delivers(spark, scratch):
    raw, wh = raw_lines(spark), Warehouse(scratch)
    loads.refresh_week_range(spark, raw, None, wh, [2030], (1, 5))
    late = wh.team_weeks.read(spark).where("week = 4").withColumn("week", F.lit(20))
    replace_slices(spark, wh.team_weeks, late, [(2030, 20)])
    kept = wh.team_weeks.read(spark).count()
    assert loads.resume_after_stop(spark, raw, wh) == [(2030, 20)]
    assert wh.team_weeks.read(spark).count() == wh.insights.read(spark).count() == kept
    assert loads.unfinished_slices(spark, wh) == []


def _requests(spark, rows):
    # Made-up load requests: (season, week, weeks) in request order.
    base = dt.datetime(2031, 12, 1)
    return spark.createDataFrame(
        [(i + 1, season, week, weeks, base + dt.timedelta(hours=i), "analyst") for i, (season, week, weeks) in enumerate(rows)],
        "request_id bigint, season int, week int, weeks string, requested_at timestamp, requested_by string",
    )


def test_load_requests_apply_once_and_resume(spark, scratch):
    raw = raw_lines(spark)
    wh = Warehouse(scratch)
    loads.refresh_week_range(spark, raw.where("week = 1"), None, wh, [2030], (1, 5))
    requests = _requests(spark, [(2030, None, "1-2"), (2030, 19, None), (2030, 4, None)])
    log = {r.request_id: (r.outcome, r.reason) for r in loads.apply_load_requests(spark, requests, raw, wh).collect()}
    assert log == {1: ("applied", None), 2: ("rejected", "out_of_range"), 3: ("applied", None)}
    weeks = sorted({r.week for r in wh.team_weeks.read(spark).collect()})
    assert weeks == [1, 2, 4]
    # A second run finds every request logged and applies nothing.
    assert loads.apply_load_requests(spark, requests, raw, wh).count() == 0
    more = requests.unionByName(_requests(spark, [(2030, None, "5-5")]).selectExpr("4L as request_id", "season", "week", "weeks", "requested_at", "requested_by"))
    log = loads.apply_load_requests(spark, more, raw, wh).collect()
    assert [(r.request_id, r.outcome) for r in log] == [(4, "applied")]
    assert sorted({r.week for r in wh.team_weeks.read(spark).collect()}) == [1, 2, 4, 5]


def test_a_run_stopped_before_its_log_is_resumed(spark, scratch, monkeypatch):
    raw, wh = raw_lines(spark), Warehouse(scratch)
    requests = _requests(spark, [(2030, None, "1-2"), (2030, 4, None)])
    replace = loads.replace_team_week_slices

    def stop_after_write(*arguments):
        replace(*arguments)
        raise InterruptedError

    monkeypatch.setattr(loads, "replace_team_week_slices", stop_after_write)
    with pytest.raises(InterruptedError):
        loads.apply_load_requests(spark, requests, raw, wh)
    written = sorted(map(tuple, wh.team_weeks.read(spark).collect()))
    monkeypatch.setattr(loads, "replace_team_week_slices", replace)
    assert {r.request_id for r in loads.apply_load_requests(spark, requests, raw, wh).collect()} == {1, 2}
    assert sorted(map(tuple, wh.team_weeks.read(spark).collect())) == written != []
    assert loads.apply_load_requests(spark, requests, raw, wh).count() == 0


@pytest.mark.parametrize("job", [jobs.load_player_game_stats, jobs.build_team_week_metrics, jobs.quarantine_unmatched_lines])
def test_lines_are_compared_in_tasks_of_bounded_size(spark, scratch, monkeypatch, job):
    raw_lines(spark).write.parquet(f"{scratch}/player_game_stats.parquet")
    monkeypatch.setattr(conform, "LINES_PER_TASK", 4)
    replace, written = loads.replace_slices, {}

    def kept(spark, table, batch, slices):
        written[table.label] = batch
        replace(spark, table, batch, slices)

    monkeypatch.setattr(loads, "replace_slices", kept)
    job(spark, scratch)
    tasks = re.search(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan_of(written["player_lines"]))
    assert int(tasks[1]) == raw_lines(spark).where("week between 1 and 18").count() // 4 + 1


def test_leaders_are_found_in_tasks_of_bounded_size(spark, scratch, monkeypatch):
    wh, slices = Warehouse(scratch), [(2030, week) for week in range(1, 6)]
    loads.load_player_lines(spark, raw_lines(spark), wh, slices)
    loads.build_team_weeks(spark, wh, slices)
    monkeypatch.setattr(conform, "LINES_PER_TASK", 4)
    written = []
    monkeypatch.setattr(loads, "replace_slices", lambda spark, table, batch, slices: written.append(batch))
    loads.build_insights(spark, wh, slices)
    tasks = re.search(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan_of(written[0]))
    assert int(tasks[1]) == wh.player_lines.read(spark).count() // 4 + 1

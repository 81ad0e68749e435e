"""Plan shape: filters reach the scans, columns are pruned, no Python in the plans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from slicewise.operators.conform import conform_player_lines
from slicewise.plans import queries as q
from slicewise.plans.store import SliceTable, replace_slices, slice_filter
from slicewise.plans.tables import Inputs
from slicewise.sources.schemas import TEAM_WEEKS
from tests.conftest import data_folder


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


ALL_QUERIES = [
    q.mart_team_week,
    q.top_offenses_week,
    q.biggest_wow_change,
    q.summary_pack_week,
    q.every_week_dependency,
    q.every_season_top_offenses_avg,
    q.board_consistency,
    q.insight_bullets,
    q.build_team_week_insights,
    q.refresh_season_volatility,
    q.measure_parse_audit,
    q.team_weeks_with_many_opponents,
    q.player_season_totals,
    q.top_player_frequency,
]


@pytest.mark.parametrize("query", ALL_QUERIES, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, query):
    plan = plan_of(query(spark, data_folder("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_slice_filter_reaches_every_scan(spark):
    plan = plan_of(q.top_offenses_week(spark, data_folder("sf0.001"), 2029, 4))
    scans = [line for line in plan.splitlines() if line.strip().startswith("PushedFilters")]
    assert len(scans) == 3
    for line in scans:
        assert "EqualTo(season,2029)" in line and "EqualTo(week,4)" in line


def test_rankings_cut_before_the_shuffle(spark):
    plan = plan_of(q.every_week_top_offenses(spark, data_folder("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_conformance_reads_only_needed_columns(spark):
    raw = Inputs(spark, data_folder("sf0.001")).raw_player_stats()
    plan = plan_of(conform_player_lines(raw))
    read_schema = next(line for line in plan.splitlines() if "ReadSchema" in line)
    assert "feed_note" not in read_schema and "loaded_at" not in read_schema
    assert "GreaterThanOrEqual(week,1)" in plan and "LessThanOrEqual(week,18)" in plan


def test_stored_slices_are_pruned_by_partition(spark, scratch):
    table = SliceTable(f"{scratch}/tw", TEAM_WEEKS, ("season", "week"), "tw")
    stored = Inputs(spark, data_folder("sf0.001")).team_weeks().where("season = 2029 and week <= 3")
    replace_slices(spark, table, stored, [(2029, w) for w in (1, 2, 3)])
    plan = plan_of(table.read(spark).where(slice_filter(["season", "week"], [(2029, 2)])))
    filters = next(line for line in plan.splitlines() if "PartitionFilters" in line)
    assert "season" in filters and "week" in filters


def test_rollup_and_leader_share_one_deduplication(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(q.build_team_week_insights(spark, data_folder("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert "ReusedExchange" in plan
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1


def _window_specs(df) -> list[str]:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return re.findall(r"windowspecdefinition\(([^)]*)", out.getvalue())


WINDOWED = [
    q.top_offenses_week,
    q.biggest_wow_change,
    q.top_offenses_season_avg,
    q.every_week_balance,
    q.every_season_biggest_wow_change,
    q.week_over_week_changes,
    q.board_consistency,
    q.insight_bullets,
    q.insight_consistent,
    q.build_team_week_insights,
    q.refresh_season_volatility,
    q.top_player_frequency,
    q.team_week_leaders,
]


@pytest.mark.parametrize("query", WINDOWED, ids=lambda f: f.__name__)
def test_every_window_is_partitioned(spark, query):
    specs = _window_specs(query(spark, data_folder("sf0.001")))
    assert specs
    for spec in specs:
        first = spec.split(",")[0]
        assert not re.search(r"\b(ASC|DESC)\b", first), spec


def test_scan_tasks_hold_no_player_lines(spark):
    # Repeats are looked for after one shuffle, in partitions whose size does not depend on the files.
    plan = plan_of(conform_player_lines(Inputs(spark, data_folder("sf0.001")).raw_player_stats()))
    tree = plan.split("\n\n")[0]
    assert len(re.findall(r"\bExchange\b", tree)) == 1
    assert "Aggregate" in tree and "Aggregate" not in tree.split("Exchange")[1]

"""Deliveries whose columns differ from file to file."""

from __future__ import annotations

import pytest

from slicewise.plans.loads import load_deliveries, refused_deliveries
from slicewise.plans.store import replace_slices
from slicewise.plans.warehouse import Warehouse
from slicewise.sources.readers import read_raw_player_stats
from slicewise.streaming import ingest_player_lines

# Made-up deliveries: usual names, other names without a display name, a missing measure, no week.
USUAL = "2030 season, 1 week, 'A' recent_team, 'B' opponent_team, 'J.Doe' player_name, '12' passing_yards, '3' rushing_yards"
DELIVERIES = {
    "usual": f"select {USUAL}, 'Jo Doe' player_display_name union all select {USUAL}, null",
    "renamed": "select '7' passing_yards, 2 week, 2030 season, 'C' opponent, 'A' team, 'K.Roe' player_name, '1' rushing_yards",
    "short": "select 2030 season, 3 week, 'A' recent_team, 'D' opponent_team, 'Al Poe' player_display_name, '5' rushing_yards",
    "no_week": "select 2030 season, 'A' recent_team, 'E' opponent_team, '99' passing_yards",
}
EXPECTED = {
    (1, "A", "B", "Jo Doe", 12, 3), (1, "A", "B", None, 12, 3), (2, "A", "C", "K.Roe", 7, 1), (3, "A", "D", "Al Poe", 0, 5),
}


@pytest.fixture()
def landing(spark, scratch):
    for name, query in DELIVERIES.items():
        spark.sql(query).coalesce(1).write.mode("append").parquet(f"{scratch}/landing/delivery={name}")
    return f"{scratch}/landing"


def stored(spark, wh):
    rows = wh.player_lines.read(spark).select("week", "team", "opponent", "player_name", "passing_yards", "rushing_yards")
    return {tuple(row) for row in rows.collect()}


def test_each_delivery_is_read_by_its_own_columns(spark, scratch, landing):
    wh = Warehouse(f"{scratch}/warehouse")
    refused = load_deliveries(spark, landing, wh)
    assert stored(spark, wh) == EXPECTED
    assert len(refused) == 1 and "delivery=no_week" in refused[0]
    assert [row.file for row in refused_deliveries(spark, wh).collect()] == list(refused)
    with pytest.raises(ValueError, match="no_week"):
        read_raw_player_stats(spark, landing)


def test_a_stream_reads_and_refuses_alike(spark, scratch, landing):
    wh = Warehouse(f"{scratch}/warehouse")
    ingest_player_lines(spark, landing, wh, f"{scratch}/checkpoint").awaitTermination()
    assert stored(spark, wh) == EXPECTED
    assert refused_deliveries(spark, wh).count() == 1


def test_a_slice_written_elsewhere_is_emptied(spark, scratch):
    table = Warehouse(scratch).unmatched_lines
    rows = "select 'g' game_id, 'A' team, 'B' opponent, 'p' player_id, 'n' player_name, 1L player_total_yards_official, 2030 season, {} week"
    replace_slices(spark, table, spark.sql(rows.format(1)), [(2030, 1)])
    # As another application would: straight into the folder, unknown to the session's catalog.
    for week in (2, 3):
        spark.sql(rows.format(week)).drop("season", "week").write.parquet(f"{table.path}/season=2030/week={week}")
    replace_slices(spark, table, spark.sql(rows.format(1)), [(2030, 1), (2030, 2)])
    assert sorted(row.week for row in table.read(spark).collect()) == [1, 3]

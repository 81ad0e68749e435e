"""Conformance of feeds whose columns vary (all rows made up for the tests)."""

from __future__ import annotations

import pytest

from slicewise.operators.conform import comparing_tasks, conform_player_lines, conform_schedule
from slicewise.operators.metrics import team_week_metrics
from slicewise.sources.schemas import GAMES, PLAYER_LINES


def test_alias_names_only_and_an_unknown_column(spark):
    raw = spark.createDataFrame(
        [(2030, 1, "ARC", "BAY", "Ames", "10", "x")],
        "season int, week int, recent_team string, opponent_team string, player_display_name string, "
        "passing_yards string, mystery string",
    )
    out = conform_player_lines(raw)
    assert out.columns == PLAYER_LINES.fieldNames()
    r = out.first()
    assert (r.team, r.opponent, r.player_name, r.passing_yards, r.rushing_yards) == ("ARC", "BAY", "Ames", 10, 0)
    assert r.game_id is None and r.position is None and r.receptions == 0


def test_leftmost_of_alias_and_target_wins(spark):
    raw = spark.createDataFrame(
        [(2030, 1, "LEFT", "RIGHT", "BAY")],
        "season int, week int, recent_team string, team string, opponent string",
    )
    assert conform_player_lines(raw).first().team == "LEFT"
    swapped = raw.select("season", "week", "team", "recent_team", "opponent")
    assert conform_player_lines(swapped).first().team == "RIGHT"


def test_duplicate_column_names_keep_the_leftmost(spark):
    raw = spark.createDataFrame([(2030, 1, "A", "B", "C")], "a int, b int, c string, d string, e string").toDF(
        "season", "week", "team", "team", "opponent"
    )
    assert conform_player_lines(raw).first().team == "A"


def test_display_name_wins_even_when_null(spark):
    raw = spark.createDataFrame(
        [(2030, 1, "J.Doe", None)], "season int, week int, player_name string, player_display_name string"
    )
    assert conform_player_lines(raw).first().player_name is None


def test_missing_week_column_is_rejected(spark):
    raw = spark.createDataFrame([(2030, "ARC")], "season int, recent_team string")
    with pytest.raises(ValueError, match="week"):
        conform_player_lines(raw)


def test_week_range_is_checked(spark):
    raw = spark.createDataFrame([(2030, 1)], "season int, week int")
    for bad in [(0, 3), (1, 19), (6, 1)]:
        with pytest.raises(ValueError):
            conform_player_lines(raw, weeks=bad)


def test_null_and_out_of_range_weeks_never_load(spark):
    raw = spark.createDataFrame(
        [(2030, None, "A"), (2030, 19, "B"), (2030, 18, "C"), (2030, 0, "D")],
        "season int, week int, recent_team string",
    )
    assert [r.team for r in conform_player_lines(raw).collect()] == ["C"]


def test_no_opponent_column_keeps_lines_but_no_team_weeks(spark):
    raw = spark.createDataFrame([(2030, 1, "ARC", "10")], "season int, week int, recent_team string, passing_yards string")
    lines = conform_player_lines(raw)
    assert lines.count() == 1
    assert team_week_metrics(lines).count() == 0


def test_two_differing_rows_for_one_player_both_count(spark):
    raw = spark.createDataFrame(
        [(2030, 1, "ARC", "BAY", "p1", "10"), (2030, 1, "ARC", "BAY", "p1", "12"), (2030, 1, "ARC", "BAY", "p1", "10")],
        "season int, week int, recent_team string, opponent_team string, player_id string, passing_yards string",
    )
    assert team_week_metrics(conform_player_lines(raw)).first().team_pass_yards == 22


def test_schedule_ids_are_made_up_only_for_slices_without_any(spark):
    raw = spark.createDataFrame(
        [
            (None, 2030, 1, "2030-09-08", "BAY", "ARC", None, None),
            (None, 2030, 1, "2030-09-08", "DEN", "CAR", None, None),
            ("g-1", 2030, 2, "2030-09-15", "BAY", "ARC", 21, 14),
            (None, 2030, 2, "2030-09-15", "DEN", "CAR", None, None),
            (None, 2030, 1, "2030-09-08", "BAY", "ARC", None, None),
        ],
        "game_id string, season int, week int, gameday string, away_team string, home_team string, "
        "away_score bigint, home_score bigint",
    )
    out = conform_schedule(raw)
    assert out.columns == GAMES.fieldNames()
    ids = sorted(((r.week, r.game_id or "") for r in out.collect()))
    assert ids == [(1, "2030_W1_BAY_at_ARC"), (1, "2030_W1_DEN_at_CAR"), (2, ""), (2, "g-1")]


def test_schedule_without_week_is_copied_into_each_requested_week(spark):
    raw = spark.createDataFrame([(2030, "BAY", "ARC")], "season int, away_team string, home_team string")
    out = conform_schedule(raw, weeks=(2, 4))
    assert sorted((r.week, r.game_id) for r in out.collect()) == [
        (2, "2030_W2_BAY_at_ARC"),
        (3, "2030_W3_BAY_at_ARC"),
        (4, "2030_W4_BAY_at_ARC"),
    ]


def test_corrected_score_keeps_both_rows(spark):
    raw = spark.createDataFrame(
        [("g", 2030, 1, "BAY", "ARC", 21, 14), ("g", 2030, 1, "BAY", "ARC", 24, 14), ("g", 2030, 1, "BAY", "ARC", 21, 14)],
        "game_id string, season int, week int, away_team string, home_team string, away_score bigint, home_score bigint",
    )
    assert conform_schedule(raw).count() == 2


def test_tasks_that_compare_lines_follow_their_number(spark):
    assert comparing_tasks(spark.range(0)) == 1
    assert comparing_tasks(spark.range(150_000), spark.range(100_000)) == 3
    assert comparing_tasks(spark.range(100_000_000)) == 200
    assert comparing_tasks(spark.range(320_000_000)) == 401

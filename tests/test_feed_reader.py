"""Feeds whose deliveries differ, and texts that decimals would round."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from slicewise.functions.parsing import is_fractional, whole_number
from slicewise.operators.mart import unified_view
from slicewise.operators.report import consistency_board
from slicewise.plans import jobs
from slicewise.sources.readers import read_raw_player_stats


@pytest.mark.parametrize("order", [("a", "b"), ("b", "a")])
def test_a_column_missing_from_one_file_keeps_the_others_values(spark, scratch, order):
    whole = spark.range(1).selectExpr("2030 as season", "1 as week", "'12' as passing_yards")
    part = spark.range(1).selectExpr("2030 as season", "1 as week")
    for name, rows in zip(order, (whole, part)):
        rows.write.mode("append").parquet(f"{scratch}/lines/part={name}")
    lines = read_raw_player_stats(spark, f"{scratch}/lines")
    assert sorted(r.passing_yards or "" for r in lines.collect()) == ["", "12"]


def test_a_delivered_type_gives_way_to_the_declared_one(spark, scratch):
    spark.range(1).selectExpr("'2030' as season", "1L as week", "7 as rushing_yards").write.parquet(f"{scratch}/lines")
    lines = read_raw_player_stats(spark, f"{scratch}/lines")
    assert dict(lines.dtypes) == {"season": "int", "week": "int", "rushing_yards": "string"}


def test_lines_without_a_week_are_refused(spark, scratch):
    spark.range(1).selectExpr("2030 as season").write.parquet(f"{scratch}/lines")
    with pytest.raises(ValueError, match="week"):
        read_raw_player_stats(spark, f"{scratch}/lines")


def test_long_fractions_are_cut_not_rounded(spark):
    texts = ["12.9999999999999999999", "-0.99999999999999999999", ".99999999999999999999", "1e2", "9007199254740993.5", "87.00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(whole_number(F.col("t"), df.schema["t"].dataType), is_fractional(F.col("t"))).collect()
    assert [r[0] for r in rows] == [12, 0, 0, 100, 9007199254740993, 87]
    assert [r[1] for r in rows] == [True, True, True, False, True, False]


def test_view_and_consistency_board_multiply_a_team_stored_twice(spark):
    yards = "0L as team_pass_yards, 0L as team_rush_yards"
    team_weeks = spark.sql(f"select 2030 season, 1 week, team, opponent, total team_total_yards, {yards} "
                           "from values ('A', 'B', 9L), ('A', 'C', 1L), ('B', 'A', 5L) v(team, opponent, total)")
    insights = spark.sql("select 2030 season, 1 week, 'A' team, 'B' opponent, 0.5D pass_share, 'Ames' top_player_name, "
                         "4L top_player_yards, 0.4D top_player_share")
    volatility = spark.sql("select 2030 season, 1 week, team, std rolling_std_total_yards from values ('A', 3D), ('A', 2D) v(team, std)")
    view = unified_view(team_weeks, insights, volatility)
    got = sorted((r.team, r.opponent, r.pass_share, r.rolling_std_total_yards) for r in view.where("team = 'A'").collect())
    assert got == [("A", "B", 0.5, 2.0), ("A", "B", 0.5, 3.0), ("A", "C", 0.5, 2.0), ("A", "C", 0.5, 3.0)]
    assert [(r.pass_share, r.rolling_std_total_yards) for r in view.where("team = 'B'").collect()] == [(None, None)]
    board = consistency_board(volatility, team_weeks).orderBy("rank").collect()
    assert [(r["rank"], r.opponent, r.rolling_std_total_yards) for r in board] == [(1, "B", 2.0), (2, "C", 2.0), (3, "B", 3.0), (4, "C", 3.0)]


def test_refreshing_a_season_stores_that_season(spark):
    from tests.conftest import data_folder

    stored = jobs.refresh_season_volatility(spark, data_folder("sf0.001"), [2029])
    assert [r.season for r in stored.select("season").distinct().collect()] == [2029]

"""Ranking properties: one slice equals the every-slice form; input order does not matter."""

from __future__ import annotations

from pyspark.sql import functions as F

from slicewise.operators import rankings
from slicewise.operators.mart import query_view, unified_view
from slicewise.plans import queries as q
from slicewise.plans.tables import Inputs
from tests.conftest import data_folder


def test_every_slice_form_equals_one_slice_form(spark):
    folder = data_folder("sf0.01")
    view = q.view(spark, folder)
    every = rankings.rank_slices(view, "balance", 10, ["team", "opponent", "pass_share"]).collect()
    slices = sorted({(r.season, r.week) for r in every})
    sample = slices[:: max(1, len(slices) // 12)]
    for season, week in sample:
        one = rankings.rank_one_slice(view, "balance", season, week, 10, ["team", "opponent", "pass_share"])
        expected = [(r.rank, r.team, r.opponent, r.pass_share) for r in every if (r.season, r.week) == (season, week)]
        assert sorted(tuple(r) for r in one.collect()) == sorted(expected)


def test_row_order_and_partitioning_do_not_change_rankings(spark):
    tw = Inputs(spark, data_folder("sf0.01")).team_weeks()
    base = rankings.rank_slices(tw, "top_offenses", 5, ["team", "opponent", "team_total_yards"])
    shuffled = tw.repartition(13).orderBy(F.rand(5))
    again = rankings.rank_slices(shuffled, "top_offenses", 5, ["team", "opponent", "team_total_yards"])
    assert sorted(tuple(r) for r in base.collect()) == sorted(tuple(r) for r in again.collect())


def test_view_fan_out_counts_every_combination(spark):
    # Made-up team-week stored with two opponents, each mart holding two rows for it.
    keys = "season int, week int, team string"
    tw = spark.createDataFrame(
        [(2030, 1, "A", "B", 10, 5, 5), (2030, 1, "A", "C", 1, 1, 0)],
        f"{keys}, opponent string, team_total_yards bigint, team_pass_yards bigint, team_rush_yards bigint",
    )
    ins = spark.createDataFrame(
        [(2030, 1, "A", 0.5, "x", 5, 0.5), (2030, 1, "A", 1.0, "y", 1, 1.0)],
        f"{keys}, pass_share double, top_player_name string, top_player_yards bigint, top_player_share double",
    )
    vol = spark.createDataFrame([(2030, 1, "A", None), (2030, 1, "A", 2.0)], f"{keys}, rolling_std_total_yards double")
    assert unified_view(tw, ins, vol).count() == 8


def test_ad_hoc_sql_with_bound_parameters_matches_the_operator(spark):
    view = q.view(spark, data_folder("sf0.01"))
    sql = """
        select row_number() over (order by team_total_yards desc, team, opponent nulls last) as rank,
               team, opponent, team_total_yards
        from mart_team_week where season = :season and week = :week
        order by rank limit :k
    """
    got = query_view(spark, view, sql, season=2029, week=4, k=10)
    expected = rankings.rank_one_slice(view, "top_offenses", 2029, 4, 10, ["team", "opponent", "team_total_yards"])
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())

"""Opponent-adjusted ratings against a dense least-squares solution."""

from __future__ import annotations

import numpy as np
import pytest

from slicewise.plans import ratings
from slicewise.plans.queries import opponent_adjusted_ratings
from slicewise.plans.ratings import adjusted_ratings
from slicewise.plans.tables import Inputs
from tests.conftest import data_folder


def dense(rows):
    """(season, code) -> (games, adjusted, allowed) by solving each season's normal equations."""
    found = {}
    for season in {row[0] for row in rows}:
        own = [row[1:] for row in rows if row[0] == season]
        codes = sorted({code for team, opponent, _ in own for code in (team, opponent)})
        at = {code: i for i, code in enumerate(codes)}
        met, yards = np.zeros((len(own), 2 * len(codes))), np.array([row[2] for row in own], float)
        for i, (team, opponent, _) in enumerate(own):
            met[i, at[team]] = met[i, len(codes) + at[opponent]] = 1
        sides = np.linalg.solve(met.T @ met + np.eye(2 * len(codes)), met.T @ (yards - yards.mean()))
        for code, i in at.items():
            games = sum(team == code for team, _, _ in own)
            found[season, code] = (games, yards.mean() + sides[i], yards.mean() + sides[len(codes) + i])
    return found


def check(found, rows):
    expected = dense(rows)
    got = {(r.season, r.team): (r.games, r.adjusted_yards, r.adjusted_yards_allowed) for r in found.collect()}
    assert got.keys() == expected.keys()
    for key, values in got.items():
        assert values == pytest.approx(expected[key], rel=1e-9, abs=1e-7)


def test_ratings_equal_the_dense_solution(spark):
    # Two seasons, a team that only occurs as opponent, a repeated matchup and equal yards throughout a season.
    rows = [(2030, "A", "B", 300), (2030, "B", "A", 200), (2030, "A", "C", 400), (2030, "A", "C", 380), (2030, "D", "E", 150), (2031, "A", "B", 250), (2031, "B", "A", 250)]
    frame = spark.createDataFrame(rows, "season int, team string, opponent string, team_total_yards bigint")
    check(adjusted_ratings(frame), rows)
    assert adjusted_ratings(frame.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ratings_of_stored_seasons(spark, folder):
    folder = data_folder(folder)
    rows = [tuple(r) for r in Inputs(spark, folder).team_weeks().select("season", "team", "opponent", "team_total_yards").collect()]
    check(opponent_adjusted_ratings(spark, folder), rows)


def test_ratings_take_a_step_per_team_not_per_side(spark, monkeypatch):
    rows = [(2030, a, b, 200 + 13 * i * j % 170) for i, a in enumerate("ABCDEFG", 1) for j, b in enumerate("ABCDEFG", 2) if a != b and (i * j) % 3 != 1]
    monkeypatch.setattr(ratings, "STEPS", 11)
    check(adjusted_ratings(spark.createDataFrame(rows, "season int, team string, opponent string, team_total_yards bigint")), rows)

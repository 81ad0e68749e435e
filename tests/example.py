"""A small hand-worked season, made up for the tests.

Season 2030 with measures delivered as text; week 3 has no rows.  Each row
exercises one rule: an exact duplicate, a tied leader, shares of exactly
0.45, truncation and junk, a NULL measure, a zero denominator, a row after a
gap, negative yards, a share of 0.125, a NULL team, a deviation of exactly 15
and a leader whose line has no opponent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_COLUMNS = (
    "season int, week int, recent_team string, opponent_team string, player_id string, "
    "player_display_name string, passing_yards string, rushing_yards string, receiving_yards string"
)

# week, team, opponent, player, passing, rushing, receiving
LINES = [
    (1, "ARC", "BAY", "Ames", "200", "20", "0"),
    (1, "ARC", "BAY", "Ash", "0", "80", "200"),
    (1, "ARC", "BAY", "Ash", "0", "80", "200"),
    (1, "BAY", "ARC", "Bell", "90", "0", "0"),
    (1, "BAY", "ARC", "Birk", "0", "90", "50"),
    (1, "BAY", "ARC", "Boyd", "0", "20", "40"),
    (2, "ARC", "COL", "Ames", "250.9", "abc", "0"),
    (2, "ARC", "COL", "Ash", None, "80", "250"),
    (2, "COL", "ARC", "Cole", "0", "0", "0"),
    (4, "ARC", "BAY", "Ames", "252", "0", "0"),
    (4, "ARC", "BAY", "Ash", "0", "63", "252"),
    (4, "BAY", "ARC", "Bell", "25", "-5", "0"),
    (4, "BAY", "ARC", "Birk", "0", "180", "25"),
    (4, None, "ARC", "Nix", "40", "0", "0"),
    (5, "ARC", "COL", "Ames", "180", "0", "0"),
    (5, "ARC", "COL", "Ash", "0", "120", "180"),
    (5, "ARC", None, "Avis", "400", "0", "0"),
]


def raw_lines(spark: SparkSession) -> DataFrame:
    rows = [(2030, w, t, o, f"id-{p}", p, py, ry, rc) for w, t, o, p, py, ry, rc in LINES]
    return spark.createDataFrame(rows, RAW_COLUMNS)


# week, team, total, pass share, leader, leader yards, leader share, flag, rolling std, change
EXPECTED_TEAM_WEEKS = [
    (1, "ARC", 300, 0.6667, "Ames", 220, 0.7333, True, None, None),
    (1, "BAY", 200, 0.4500, "Bell", 90, 0.4500, True, None, None),
    (2, "ARC", 330, 0.7576, "Ames", 250, 0.7576, True, 21.2132, 30),
    (2, "COL", 0, None, "Cole", 0, None, False, None, None),
    (4, "ARC", 315, 0.8000, "Ames", 252, 0.8000, True, 15.0, -15),
    (4, "BAY", 200, 0.1250, "Birk", 180, 0.9000, True, 0.0, 0),
    (5, "ARC", 300, 0.6000, "Avis", 400, 1.3333, True, 15.0, -15),
]

# week -> fired findings in rule order (rule, team)
EXPECTED_FINDINGS = {
    1: [("dependency", "ARC"), ("run_heavy", "BAY")],
    2: [("dependency", "ARC"), ("pass_heavy", "ARC")],
    3: [],
    4: [("dependency", "BAY"), ("pass_heavy", "ARC"), ("run_heavy", "BAY"), ("consistent", "BAY")],
    5: [("dependency", "ARC"), ("consistent", "ARC")],
}

"""Earlier team-week states and repaired team-weeks on small rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from slicewise.operators.conform import conform_player_lines, dated_player_lines
from slicewise.operators.history import team_week_history
from slicewise.operators.metrics import team_week_metrics
from slicewise.operators.repair import placed_lines, repaired_team_weeks

COLUMNS = "week int, recent_team string, opponent_team string, player_id string, passing_yards string, game_id string, loaded int"
LINES = [
    (1, "A", "B", "p", "100", "g", 1),
    (1, "A", "B", "p", "100", "g", 4),  # the same line again
    (1, "A", "B", "q", "0", "g", 2),  # changes no total
    (1, "A", "B", "p", "130", "g", 3),  # a correction, which counts beside the first line
    (1, "A", "B", "r", "5", "g", 3),
    (1, None, "B", "s", "7", "g", 3),
    (1, None, "B", "s", "7", None, 3),  # differs only in its game id
    (1, "A", "X", "t", "20", "g", 5),  # an opponent that the schedule knows better
    (1, None, "Y", "u", "50", "g", 5),  # nobody is scheduled against Y
    (1, "Z", "A", "v", "9", "g", 5),  # Z isn't scheduled
]


def raw_lines(spark):
    frame = spark.createDataFrame(LINES, COLUMNS).withColumn("season", F.lit(2030))
    return frame.withColumn("loaded_at", F.timestamp_seconds("loaded")).coalesce(1)


def test_history_gives_the_state_at_every_time(spark):
    raw = raw_lines(spark)
    history = team_week_history(dated_player_lines(raw)).cache()
    periods = [(r.team_total_yards, r.start, r.end) for r in history.where("opponent = 'B'").orderBy("valid_from").selectExpr("team_total_yards", "unix_seconds(valid_from) start", "unix_seconds(valid_to) end").collect()]
    assert periods == [(100, 1, 3), (235, 3, None)]
    for time in (0, 2, 3, 9):
        at = F.timestamp_seconds(F.lit(time))
        state = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")
        assert sorted(state.collect()) == sorted(team_week_metrics(conform_player_lines(raw.where(F.col("loaded_at") <= at))).collect())


def test_lines_are_placed_by_the_schedule(spark):
    games = [(2030, 1, "A", "B"), (2030, 1, "A", "B"), (2030, 1, "C", "C"), (2030, 1, "D", None), (2030, 2, "A", "Y")]
    schedule = spark.createDataFrame(games, "season int, week int, away_team string, home_team string")
    placed = placed_lines(conform_player_lines(raw_lines(spark)), schedule).coalesce(1)
    assert [(r.player_id, r.opponent) for r in placed.where("team is null").collect()] == [("u", "Y")]
    got = {r.team: (r.opponent, r.team_total_yards, r.corrected_lines) for r in repaired_team_weeks(placed).collect()}
    assert got == {"A": ("B", 262, 3), "Z": (None, 9, 1)}

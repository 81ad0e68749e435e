"""Declared schemas: raw feeds as delivered and the tables this library stores.

Stored tables are flat ``StructType``s.  Column order matters: it is the order
written to storage, and the slice store treats a change of order as drift.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D, _B, _TS = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw per-player game lines, as the stats feed delivers them.
RAW_PLAYER_STATS = _struct(
    ("player_id", _S),
    ("player_name", _S),
    ("player_display_name", _S),
    ("position", _S),
    ("recent_team", _S),
    ("season", _I),
    ("week", _I),
    ("season_type", _S),
    ("opponent_team", _S),
    ("game_id", _S),
    ("passing_yards", _S),
    ("passing_tds", _L),
    ("rushing_attempts", _L),
    ("rushing_yards", _S),
    ("rushing_tds", _L),
    ("receptions", _L),
    ("receiving_yards", _S),
    ("receiving_tds", _L),
    ("feed_note", _S),
    ("loaded_at", _TS),
)

# Raw fixture list, as the schedule feed delivers it.
RAW_SCHEDULE = _struct(
    ("game_id", _S),
    ("season", _I),
    ("game_type", _S),
    ("week", _I),
    ("gameday", _S),
    ("gametime", _S),
    ("away_team", _S),
    ("away_score", _L),
    ("home_team", _S),
    ("home_score", _L),
    ("location", _S),
    ("stadium", _S),
    ("loaded_at", _TS),
)

LOAD_REQUESTS = _struct(
    ("request_id", _L),
    ("season", _I),
    ("week", _I),
    ("weeks", _S),
    ("requested_at", _TS),
    ("requested_by", _S),
)

# The eight member measures, in stored order.
MEASURES = [
    "passing_yards",
    "passing_tds",
    "rushing_attempts",
    "rushing_yards",
    "rushing_tds",
    "receptions",
    "receiving_yards",
    "receiving_tds",
]

# Stored: one conformed game per slice.
GAMES = _struct(
    ("season", _I),
    ("week", _I),
    ("game_id", _S),
    ("game_date", _S),
    ("home_team", _S),
    ("away_team", _S),
    ("home_score", _L),
    ("away_score", _L),
)

# Stored: one distinct conformed player line.
PLAYER_LINES = _struct(
    ("season", _I),
    ("week", _I),
    ("game_id", _S),
    ("team", _S),
    ("opponent", _S),
    ("player_id", _S),
    ("player_name", _S),
    ("position", _S),
    *[(m, _L) for m in MEASURES],
    ("player_total_yards_official", _L),
)

# Stored: one row per season, week, team and opponent.
TEAM_WEEKS = _struct(
    ("season", _I),
    ("week", _I),
    ("team", _S),
    ("opponent", _S),
    ("team_pass_yards", _L),
    ("team_rush_yards", _L),
    ("team_receiving_yards", _L),
    ("team_pass_tds", _L),
    ("team_rush_tds", _L),
    ("team_receiving_tds", _L),
    ("team_total_yards", _L),
)

# Stored: derived metrics per team-week row.
INSIGHTS = _struct(
    ("season", _I),
    ("week", _I),
    ("team", _S),
    ("opponent", _S),
    ("team_total_yards", _L),
    ("pass_share", _D),
    ("top_player_name", _S),
    ("top_player_yards", _L),
    ("top_player_share", _D),
    ("high_dependency_flag", _B),
)

# Stored: rolling deviation per team-week row, partitioned by season only.
VOLATILITY = _struct(
    ("season", _I),
    ("week", _I),
    ("team", _S),
    ("rolling_std_total_yards", _D),
)

# Stored: one Markdown report per slice.
REPORTS = _struct(("season", _I), ("week", _I), ("report", _S))

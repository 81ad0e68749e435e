"""Declared schemas and readers for raw feeds and stored tables."""

from slicewise.sources.schemas import (
    GAMES,
    INSIGHTS,
    LOAD_REQUESTS,
    PLAYER_LINES,
    RAW_PLAYER_STATS,
    RAW_SCHEDULE,
    TEAM_WEEKS,
    VOLATILITY,
)
from slicewise.sources.readers import (
    read_load_requests,
    read_raw_player_stats,
    read_raw_schedule,
    read_stored,
    table_path,
)

__all__ = [
    "GAMES",
    "INSIGHTS",
    "LOAD_REQUESTS",
    "PLAYER_LINES",
    "RAW_PLAYER_STATS",
    "RAW_SCHEDULE",
    "TEAM_WEEKS",
    "VOLATILITY",
    "read_load_requests",
    "read_raw_player_stats",
    "read_raw_schedule",
    "read_stored",
    "table_path",
]

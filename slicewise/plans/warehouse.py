"""The set of stored tables one load job maintains, under one root folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

from slicewise.plans.store import SliceTable
from slicewise.sources import schemas

QUARANTINE = T.StructType(
    [
        T.StructField(n, t, True)
        for n, t in [
            ("season", T.IntegerType()),
            ("week", T.IntegerType()),
            ("game_id", T.StringType()),
            ("team", T.StringType()),
            ("opponent", T.StringType()),
            ("player_id", T.StringType()),
            ("player_name", T.StringType()),
            ("player_total_yards_official", T.LongType()),
        ]
    ]
)

REFUSED_DELIVERIES = T.StructType(
    [
        T.StructField("file", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("refused_at", T.TimestampType(), True),
    ]
)

REQUEST_LOG = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("season", T.IntegerType(), True),
        T.StructField("outcome", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("logged_at", T.TimestampType(), True),
    ]
)


@dataclass(frozen=True)
class Warehouse:
    root: str

    def _table(self, name: str, schema: T.StructType, partition_by=("season", "week")) -> SliceTable:
        return SliceTable(f"{self.root.rstrip('/')}/{name}", schema, tuple(partition_by), name)

    @property
    def games(self) -> SliceTable:
        return self._table("games", schemas.GAMES)

    @property
    def player_lines(self) -> SliceTable:
        return self._table("player_lines", schemas.PLAYER_LINES)

    @property
    def unmatched_lines(self) -> SliceTable:
        return self._table("unmatched_lines", QUARANTINE)

    @property
    def team_weeks(self) -> SliceTable:
        return self._table("team_weeks", schemas.TEAM_WEEKS)

    @property
    def insights(self) -> SliceTable:
        return self._table("insights", schemas.INSIGHTS)

    @property
    def volatility(self) -> SliceTable:
        return self._table("volatility", schemas.VOLATILITY, ("season",))

    @property
    def reports_path(self) -> str:
        return f"{self.root.rstrip('/')}/reports"

    @property
    def refused_deliveries_path(self) -> str:
        return f"{self.root.rstrip('/')}/refused_deliveries"

    @property
    def request_log_path(self) -> str:
        return f"{self.root.rstrip('/')}/request_log"

"""The unified team-week relation every analysis reads.

Stored team-weeks are left-joined to stored insights and to stored
volatility on season, week and team.  The opponent is deliberately not a
join key, so a team-week stored with two opponents multiplies: two
team-week rows, two insights rows and two volatility rows give eight view
rows (``validation.multi_opponent_team_weeks`` finds such team-weeks).

Both joins are equi-joins on the same keys, so the second join reuses the
first one's partitioning; AQE turns either into a broadcast when a side is
small at run time and splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.spec import FOOTBALL, SliceSpec

VIEW_COLUMNS = [
    "season",
    "week",
    "team",
    "opponent",
    "team_total_yards",
    "team_pass_yards",
    "team_rush_yards",
    "pass_share",
    "top_player_name",
    "top_player_yards",
    "top_player_share",
    "rolling_std_total_yards",
]


def unified_view(
    team_weeks: DataFrame,
    insights: DataFrame | None = None,
    volatility: DataFrame | None = None,
    spec: SliceSpec = FOOTBALL,
) -> DataFrame:
    """Team-weeks with their insights and rolling deviation; marts are optional."""
    keys = spec.group_keys
    view = team_weeks.select(
        *spec.matchup_keys, "team_total_yards", "team_pass_yards", "team_rush_yards"
    )
    if insights is not None:
        view = view.join(
            insights.select(
                *keys, "pass_share", "top_player_name", "top_player_yards", "top_player_share"
            ),
            keys,
            "left",
        )
    else:
        view = view.select(
            "*",
            F.lit(None).cast("double").alias("pass_share"),
            F.lit(None).cast("string").alias("top_player_name"),
            F.lit(None).cast("bigint").alias("top_player_yards"),
            F.lit(None).cast("double").alias("top_player_share"),
        )
    if volatility is not None:
        view = view.join(volatility.select(*keys, "rolling_std_total_yards"), keys, "left")
    else:
        view = view.withColumn("rolling_std_total_yards", F.lit(None).cast("double"))
    return view.select(*VIEW_COLUMNS)


def register_view(spark: SparkSession, view: DataFrame, name: str = "mart_team_week") -> str:
    """Expose the view to ad-hoc SQL (``spark.sql('select ... from mart_team_week')``)."""
    view.createOrReplaceTempView(name)
    return name


def query_view(spark: SparkSession, view: DataFrame, sql_text: str, name: str = "mart_team_week", **params) -> DataFrame:
    """Run ad-hoc SQL over the view with bound named parameters.

    ``query_view(spark, v, "select team from mart_team_week where season = :season", season=2029)``;
    parameters are bound by Spark, never pasted into the text.
    """
    register_view(spark, view, name)
    return spark.sql(sql_text, args=params)

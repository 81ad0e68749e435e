"""Team-week totals with missing or wrong teams and opponents corrected from the schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.operators.fixtures import GAME


def scheduled_opponents(schedule: DataFrame) -> DataFrame:
    """(season, week, team, scheduled) of every team that exactly one fixture of that week names."""
    fixtures = schedule.select(*GAME).where("away_team <> home_team").distinct()
    away = F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("scheduled"))
    home = F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("scheduled"))
    named = fixtures.select("season", "week", F.inline(F.array(away, home))).groupBy("season", "week", "team")
    return named.agg(F.count("*").alias("fixtures"), F.min("scheduled").alias("scheduled")).where("fixtures = 1").drop("fixtures")


def placed_lines(lines: DataFrame, schedule: DataFrame) -> DataFrame:
    """Player lines with team and opponent as scheduled, and whether that ``corrected`` them.

    A line with a team gets its scheduled opponent, NULL if the schedule doesn't place the team.  A line
    with only an opponent gets the team scheduled against it; where there is none, the team stays NULL.
    """
    known = scheduled_opponents(schedule).withColumnRenamed("team", "known")
    met = lines.withColumn("known", F.coalesce("team", "opponent")).join(known, ["season", "week", "known"], "left")
    has_team = F.col("team").isNotNull()
    team, opponent = F.coalesce("team", "scheduled"), F.when(has_team, F.col("scheduled")).otherwise(F.col("opponent"))
    corrected = ~(team.eqNullSafe(F.col("team")) & opponent.eqNullSafe(F.col("opponent")))
    return met.withColumns({"team": team, "opponent": opponent, "corrected": corrected}).select(*lines.columns, "corrected")


def repaired_team_weeks(placed: DataFrame) -> DataFrame:
    """One row per season, week and team; lines that differ only in their game id count once.

    Lines without a team are left out.  Should the schedule name a team twice in a week, the smallest of
    its opponents is shown.
    """
    columns = [name for name in placed.columns if name not in ("game_id", "corrected")]
    merged = placed.where("team is not null").groupBy(*columns).agg(F.count_if("corrected").alias("corrected"))
    sums = {"team_pass_yards": "passing_yards", "team_rush_yards": "rushing_yards", "team_receiving_yards": "receiving_yards"}
    return merged.groupBy("season", "week", "team").agg(
        F.min("opponent").alias("opponent"),
        *(F.sum(source).alias(name) for name, source in sums.items()),
        F.sum(F.col("passing_yards") + F.col("rushing_yards")).alias("team_total_yards"),
        F.sum("corrected").alias("corrected_lines"),
    )

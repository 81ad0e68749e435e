"""Load jobs over a folder of landed feeds, each writing a fresh warehouse.

Each job writes its tables under a new run folder in the session's shared
checkpoint folder and returns the stored result read back, so what is
returned is what a later run would find.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicewise.operators.conform import conform_player_lines
from slicewise.operators.repair import placed_lines, repaired_team_weeks
from slicewise.operators.trends import rolling_deviation
from slicewise.plans.loads import build_marts, load_games, load_player_lines, present_seasons, publish_reports, slice_range
from slicewise.plans.store import replace_seasons, replace_slices
from slicewise.plans.tables import Inputs
from slicewise.plans.warehouse import Warehouse
from slicewise.plans.workspace import run_dir


def load_player_game_stats(
    spark: SparkSession, folder: str, seasons=None, weeks: tuple[int, int] | None = None
) -> DataFrame:
    """Conform the raw lines of the requested slices into a stored player table."""
    raw = Inputs(spark, folder).raw_player_stats()
    wh = Warehouse(run_dir(spark, "player-lines"))
    load_player_lines(spark, raw, wh, slice_range(raw, seasons, weeks).slices)
    return wh.player_lines.read(spark)


def load_game_schedule(
    spark: SparkSession, folder: str, seasons=None, weeks: tuple[int, int] | None = None
) -> DataFrame:
    """Conform the raw fixtures of the requested slices into a stored games table."""
    raw = Inputs(spark, folder).raw_schedule()
    wh = Warehouse(run_dir(spark, "games"))
    load_games(spark, raw, wh, slice_range(raw, seasons, weeks).slices)
    return wh.games.read(spark)


def _build(spark: SparkSession, folder: str, seasons, weeks, job: str) -> Warehouse:
    raw = Inputs(spark, folder).raw_player_stats()
    wh = Warehouse(run_dir(spark, job))
    request = slice_range(raw, seasons, weeks)
    load_player_lines(spark, raw, wh, request.slices)
    build_marts(spark, wh, request.slices)
    return wh


def build_team_week_metrics(
    spark: SparkSession, folder: str, seasons=None, weeks: tuple[int, int] | None = None
) -> DataFrame:
    """Roll the raw lines of the requested slices up into a stored team-week table."""
    return _build(spark, folder, seasons, weeks, "team-weeks").team_weeks.read(spark)


def build_team_week_insights(
    spark: SparkSession, folder: str, seasons=None, weeks: tuple[int, int] | None = None
) -> DataFrame:
    """Derive the insights of the requested slices into a stored table."""
    return _build(spark, folder, seasons, weeks, "insights").insights.read(spark)


def refresh_season_volatility(spark: SparkSession, folder: str, seasons=None) -> DataFrame:
    """Recompute the rolling deviation of whole seasons from the stored team-weeks and store it."""
    team_weeks = Inputs(spark, folder).team_weeks()
    seasons = sorted(seasons) if seasons is not None else present_seasons(team_weeks)
    wh = Warehouse(run_dir(spark, "volatility"))
    replace_seasons(spark, wh.volatility, rolling_deviation(team_weeks, seasons), seasons)
    return wh.volatility.read(spark)


def quarantine_unmatched_lines(
    spark: SparkSession, folder: str, seasons=None, weeks: tuple[int, int] | None = None
) -> DataFrame:
    """Load player lines and return the quarantined lines the rollup drops."""
    raw = Inputs(spark, folder).raw_player_stats()
    wh = Warehouse(run_dir(spark, "player-lines"))
    load_player_lines(spark, raw, wh, slice_range(raw, seasons, weeks).slices)
    return wh.unmatched_lines.read(spark)


def repair_team_weeks(
    spark: SparkSession, folder: str, seasons=None, weeks: tuple[int, int] | None = None
) -> DataFrame:
    """Team-weeks with teams and opponents corrected from the schedule.

    Lines that the schedule can't place either are written to the quarantine table.
    """
    t = Inputs(spark, folder)
    raw = t.raw_player_stats()
    wh = Warehouse(run_dir(spark, "repaired-team-weeks"))
    placed = placed_lines(conform_player_lines(raw, seasons, weeks), t.raw_schedule())
    unresolved = placed.where("team is null").select(*wh.unmatched_lines.schema.fieldNames())
    replace_slices(spark, wh.unmatched_lines, unresolved, slice_range(raw, seasons, weeks).slices)
    return repaired_team_weeks(placed)


def weekly_report(spark: SparkSession, folder: str) -> DataFrame:
    """One Markdown report for every slice of the stored team-weeks, written as text files."""
    t = Inputs(spark, folder)
    team_weeks = t.team_weeks()
    slices = sorted(tuple(r) for r in team_weeks.select("season", "week").distinct().collect())
    wh = Warehouse(run_dir(spark, "reports"))
    return publish_reports(spark, wh.reports_path, slices, team_weeks, t.insights(), t.volatility())

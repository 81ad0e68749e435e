"""Named analyses over a folder of landed tables, each ``(spark, folder) -> DataFrame``.

Slice analyses read the unified view; leaderboards and findings read the
stored tables directly, as the weekly report does; load and validation
analyses read the raw feeds.  Each returns a lazy DataFrame over the whole
tables; only the ratings, which are solved in steps, run jobs before.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.operators import insights as findings
from slicewise.operators import fixtures, rankings, validation
from slicewise.operators.conform import conform_player_lines, dated_player_lines
from slicewise.operators.corrections import current_lines
from slicewise.operators.history import team_week_history as history_of_team_weeks
from slicewise.operators.mart import unified_view
from slicewise.operators.metrics import leaders, team_week_insights, team_week_metrics
from slicewise.operators.outcomes import insight_outcomes, leader_absence
from slicewise.operators.report import consistency_board
from slicewise.operators.shipments import conform_shipments, supplier_insights
from slicewise.operators.trends import rolling_deviation, week_over_week
from slicewise.plans.ratings import adjusted_ratings
from slicewise.plans.tables import Inputs
from slicewise.sources.readers import table_path

# Slice analysed when the caller names none.
DEFAULT_SEASON = 2029
DEFAULT_WEEK = 4

Weeks = tuple[int, int] | None


def view(spark: SparkSession, folder: str) -> DataFrame:
    """The unified view over the stored tables landed in ``folder``."""
    t = Inputs(spark, folder)
    return unified_view(t.team_weeks(), t.insights(), t.volatility())


def conformed_lines(
    spark: SparkSession, folder: str, seasons: Iterable[int] | None = None, weeks: Weeks = None
) -> DataFrame:
    """Distinct conformed player lines of the requested slices of the raw feed."""
    return conform_player_lines(Inputs(spark, folder).raw_player_stats(), seasons, weeks)


# --- the unified view and its one-slice analyses --------------------------------


def mart_team_week(spark: SparkSession, folder: str) -> DataFrame:
    """Every team-week row joined to its insights and rolling deviation."""
    return view(spark, folder)


def _one_slice(spark, folder, ranking, season, week, k, columns):
    return rankings.rank_one_slice(view(spark, folder), ranking, season, week, k, columns)


def top_offenses_week(spark, folder, season=DEFAULT_SEASON, week=DEFAULT_WEEK, k=10):
    """Highest team totals of one slice."""
    return _one_slice(spark, folder, "top_offenses", season, week, k, ["team", "opponent", "team_total_yards"])


def most_consistent_week(spark, folder, season=DEFAULT_SEASON, week=DEFAULT_WEEK, k=10):
    """Lowest non-NULL rolling deviations of one slice."""
    return _one_slice(spark, folder, "consistency", season, week, k, ["team", "rolling_std_total_yards"])


def most_volatile_week(spark, folder, season=DEFAULT_SEASON, week=DEFAULT_WEEK, k=10):
    """Highest non-NULL rolling deviations of one slice."""
    return _one_slice(spark, folder, "volatility", season, week, k, ["team", "rolling_std_total_yards"])


def high_dependency_week(spark, folder, season=DEFAULT_SEASON, week=DEFAULT_WEEK, k=10):
    """Highest leader shares of one slice; no threshold applies."""
    return _one_slice(
        spark,
        folder,
        "dependency",
        season,
        week,
        k,
        ["team", "opponent", "top_player_name", "top_player_yards", "top_player_share"],
    )


def top_player_impact_week(spark, folder, season=DEFAULT_SEASON, week=DEFAULT_WEEK, k=10):
    """Highest leader shares of one slice, without the yards column."""
    return _one_slice(
        spark, folder, "dependency", season, week, k, ["team", "opponent", "top_player_name", "top_player_share"]
    )


def most_balanced_week(spark, folder, season=DEFAULT_SEASON, week=DEFAULT_WEEK, k=10):
    """Pass shares nearest one half in one slice."""
    return _one_slice(spark, folder, "balance", season, week, k, ["team", "opponent", "pass_share"])


def one_dimensional_week(spark, folder, season=DEFAULT_SEASON, week=DEFAULT_WEEK, k=10):
    """Pass shares farthest from one half in one slice."""
    return _one_slice(spark, folder, "one_dimensional", season, week, k, ["team", "opponent", "pass_share"])


def top_offenses_season_avg(spark, folder, season=DEFAULT_SEASON, k=10):
    """Teams with the highest average total over one season's view rows."""
    one = view(spark, folder).where(F.col("season") == season)
    return rankings.rank_season_averages(one, k).drop("season")


def biggest_wow_change(spark, folder, season=DEFAULT_SEASON, k=20):
    """Largest changes from each team's previous row, across one season."""
    one = view(spark, folder).where(F.col("season") == season)
    return rankings.rank_changes(one, k).drop("season")


def summary_pack_week(spark, folder, season=DEFAULT_SEASON, week=DEFAULT_WEEK):
    """Every view row of one slice, by descending total, NULL metrics kept."""
    return (
        view(spark, folder)
        .where((F.col("season") == season) & (F.col("week") == week))
        .orderBy(F.col("team_total_yards").desc(), F.col("team").asc(), F.col("opponent").asc())
        .select(
            "team",
            "opponent",
            "team_total_yards",
            "pass_share",
            "top_player_name",
            "top_player_share",
            "rolling_std_total_yards",
        )
    )


# --- every slice at once ----------------------------------------------------------


def _every_slice(spark, folder, ranking, k, columns):
    return rankings.rank_slices(view(spark, folder), ranking, k, columns)


def every_week_top_offenses(spark, folder, k=10):
    """Ten highest team totals of every slice of the view."""
    return _every_slice(spark, folder, "top_offenses", k, ["team", "opponent", "team_total_yards"])


def every_week_consistency(spark, folder, k=10):
    """Ten lowest non-NULL rolling deviations of every slice."""
    return _every_slice(spark, folder, "consistency", k, ["team", "rolling_std_total_yards"])


def every_week_volatility(spark, folder, k=10):
    """Ten highest non-NULL rolling deviations of every slice."""
    return _every_slice(spark, folder, "volatility", k, ["team", "rolling_std_total_yards"])


def every_week_dependency(spark, folder, k=10):
    """Ten highest leader shares of every slice; no threshold."""
    return _every_slice(
        spark,
        folder,
        "dependency",
        k,
        ["team", "opponent", "top_player_name", "top_player_yards", "top_player_share"],
    )


def every_week_balance(spark, folder, k=10):
    """Ten pass shares nearest one half in every slice."""
    return _every_slice(spark, folder, "balance", k, ["team", "opponent", "pass_share"])


def every_week_one_dimensional(spark, folder, k=10):
    """Ten pass shares farthest from one half in every slice."""
    return _every_slice(spark, folder, "one_dimensional", k, ["team", "opponent", "pass_share"])


def every_season_top_offenses_avg(spark, folder, k=10):
    """Ten teams with the highest average total in every season."""
    return rankings.rank_season_averages(view(spark, folder), k)


def every_season_biggest_wow_change(spark, folder, k=20):
    """Twenty largest changes from a team's previous view row in every season."""
    return rankings.rank_changes(view(spark, folder), k)


def season_team_averages(spark, folder):
    """View rows and mean total of every team in every season, uncut."""
    return rankings.season_averages(view(spark, folder))


def week_over_week_changes(spark, folder):
    """Every stored team-week with the team's previous stored total and the change."""
    return week_over_week(Inputs(spark, folder).team_weeks()).select(
        "season", "week", "team", "opponent", "team_total_yards", "prev_week_yards", "wow_change"
    )


# --- report leaderboards and findings, straight from the stored tables -------------


def board_top_offenses(spark, folder, k=5):
    """Report board: five highest totals per slice, from the stored team-weeks."""
    return rankings.rank_slices(
        Inputs(spark, folder).team_weeks(), "top_offenses", k, ["team", "opponent", "team_total_yards"]
    )


def board_pass_heavy(spark, folder, k=5):
    """Report board: five highest non-NULL pass shares per slice."""
    return rankings.rank_slices(Inputs(spark, folder).insights(), "pass_heavy", k, ["team", "opponent", "pass_share"])


def board_run_heavy(spark, folder, k=5):
    """Report board: five lowest non-NULL pass shares per slice."""
    return rankings.rank_slices(Inputs(spark, folder).insights(), "run_heavy", k, ["team", "opponent", "pass_share"])


def board_dependency(spark, folder, k=5):
    """Report board: five highest leader shares per slice, with leader and team yards."""
    return rankings.rank_slices(
        Inputs(spark, folder).insights(),
        "dependency",
        k,
        ["team", "opponent", "top_player_share", "top_player_name", "top_player_yards", "team_total_yards"],
    )


def board_consistency(spark, folder, k=5):
    """Report board: five lowest deviations per slice, opponent recovered from team-weeks."""
    t = Inputs(spark, folder)
    return consistency_board(t.volatility(), t.team_weeks(), k)


def insight_dependency(spark, folder):
    """Per slice, the most leader-dependent team-week when its share is at least 0.45."""
    return findings.dependency_finding(Inputs(spark, folder).insights()).select(
        "season", "week", "team", "opponent", "top_player_share", "top_player_name", "finding"
    )


def insight_pass_heavy(spark, folder):
    """Per slice, the most pass-heavy team-week when its pass share is at least 0.75."""
    return findings.pass_heavy_finding(Inputs(spark, folder).insights()).select(
        "season", "week", "team", "opponent", "pass_share", "finding"
    )


def insight_run_heavy(spark, folder):
    """Per slice, the most run-heavy team-week when its pass share is at most 0.45."""
    return findings.run_heavy_finding(Inputs(spark, folder).insights()).select(
        "season", "week", "team", "opponent", "pass_share", "finding"
    )


def insight_consistent(spark, folder):
    """Per slice, the most consistent team when its deviation is at most 15."""
    return findings.consistent_finding(Inputs(spark, folder).volatility()).select(
        "season", "week", "team", "rolling_std_total_yards", "finding"
    )


def insight_bullets(spark, folder):
    """Per slice, the first three fired findings in rule order."""
    t = Inputs(spark, folder)
    return findings.insight_bullets(t.insights(), t.volatility()).drop("finding")


# --- loads, rollups and validation over the raw feed --------------------------------


def build_team_week_metrics(spark, folder, seasons=None, weeks: Weeks = None):
    """Team-week sums from the raw lines of the requested slices."""
    return team_week_metrics(conformed_lines(spark, folder, seasons, weeks))


def build_team_week_insights(spark, folder, seasons=None, weeks: Weeks = None):
    """Pass share, leader, leader share and flag of every team-week matchup."""
    return team_week_insights(conformed_lines(spark, folder, seasons, weeks))


def refresh_season_volatility(spark, folder, seasons=None):
    """Rolling deviation recomputed for whole seasons from the stored team-weeks."""
    return rolling_deviation(Inputs(spark, folder).team_weeks(), seasons)


def measure_parse_audit(spark, folder):
    """Per slice and yard column: NULL, unreadable and fractional raw texts."""
    return validation.measure_parse_audit(Inputs(spark, folder).raw_player_stats())


def unmatched_stat_lines(spark, folder):
    """Conformed lines the rollup drops for a NULL team or opponent."""
    return validation.unmatched_lines(conformed_lines(spark, folder))


def team_weeks_with_many_opponents(spark, folder):
    """Team-weeks whose lines name two or more opponents."""
    return validation.multi_opponent_team_weeks(conformed_lines(spark, folder))


def player_season_totals(spark, folder):
    """Season totals per player id, unattributed team lines included."""
    return validation.member_season_totals(conformed_lines(spark, folder))


def top_player_frequency(spark, folder):
    """How many team-weeks each player led, per season."""
    return validation.leader_frequency(conformed_lines(spark, folder))


# --- feed and warehouse health ------------------------------------------------------


def team_week_leaders(spark, folder):
    """The leading line (highest passing + rushing yards) of every team-week."""
    return leaders(conformed_lines(spark, folder))


def feed_corrections(spark, folder):
    """Player lines the feed delivered in more than one version."""
    return validation.feed_corrections(conformed_lines(spark, folder))


def stored_slice_drift(spark, folder):
    """Stored team-weeks compared, slice by slice, with a rebuild from the current feed.

    Covers every stored slice; one that the feed no longer fills is reported as stored only.
    """
    t = Inputs(spark, folder)
    raw = t.raw_player_stats()
    rebuilt = team_week_metrics(conform_player_lines(raw))
    return validation.slice_drift(t.team_weeks(), rebuilt, ["season", "week"])


def slice_completeness(spark, folder):
    """Rows per slice in the stored team-week, insights and volatility tables."""
    t = Inputs(spark, folder)
    return validation.slice_completeness(t.team_weeks(), t.insights(), t.volatility())


def schedule_corrections(spark, folder):
    """Games the schedule feed delivered with more than one final score, with the latest one."""
    return validation.schedule_corrections(Inputs(spark, folder).raw_schedule())


# --- games and corrected lines ------------------------------------------------------


def current_player_lines(spark, folder):
    """One line per player and game with the latest usable value of every column."""
    return current_lines(Inputs(spark, folder).raw_player_stats())


def season_standings(spark, folder):
    """Regular-season table of every season, with late score corrections applied."""
    return fixtures.standings(fixtures.final_scores(Inputs(spark, folder).raw_schedule()))


def game_results_with_yards(spark, folder):
    """Final score of every played game beside the yards of both offenses."""
    scores = fixtures.final_scores(Inputs(spark, folder).raw_schedule())
    return fixtures.results_with_yards(scores, build_team_week_metrics(spark, folder))


def upcoming_game_preview(spark, folder):
    """Every game not yet played with the recent yardage of both teams."""
    games = fixtures.upcoming_games(Inputs(spark, folder).raw_schedule())
    return fixtures.preview(games, build_team_week_metrics(spark, folder))


def team_week_history(spark, folder):
    """Every earlier state of the team-week totals with the time it held."""
    return history_of_team_weeks(dated_player_lines(Inputs(spark, folder).raw_player_stats()))


def insights_against_results(spark, folder):
    """How often teams found dependent, pass-heavy, run-heavy or consistent won, beside the others."""
    scores = fixtures.final_scores(Inputs(spark, folder).raw_schedule())
    return insight_outcomes(scores, build_team_week_insights(spark, folder))


def leader_absence_impact(spark, folder):
    """Yards of every team with and without its leading player of the season."""
    return leader_absence(conformed_lines(spark, folder))


def opponent_adjusted_ratings(spark, folder):
    """Offense and defense of every team and season, allowing for the opponents it met."""
    return adjusted_ratings(Inputs(spark, folder).team_weeks())


# --- another domain -------------------------------------------------------------------


def supplier_month_insights(spark, folder):
    """Monthly shipments per nation: return share, leading supplier's share and rolling deviation."""
    lines, suppliers, nations = (spark.read.parquet(table_path(folder, name)) for name in ("lineitem", "supplier", "nation"))
    return supplier_insights(conform_shipments(lines, suppliers, nations))

"""Games of the schedule feed: final scores, standings, results beside yards, and previews.

The feed repeats rows and corrects scores later.  A game is a season, week, away team and home team;
rows outside the regular season or without both teams are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.spec import FOOTBALL, SliceSpec

GAME = ["season", "week", "away_team", "home_team"]

#: Weekly totals that make up a team's recent form.
FORM_WEEKS = 3


def _games(schedule: DataFrame, spec: SliceSpec) -> DataFrame:
    regular = F.col("week").between(spec.first_period, spec.last_period)
    return schedule.where(regular).dropna(subset=GAME)


def final_scores(schedule: DataFrame, spec: SliceSpec = FOOTBALL) -> DataFrame:
    """One row per played game with the score loaded last.

    Of differing scores loaded at the same time the higher away score counts, then the higher home score.
    """
    scored = _games(schedule, spec).dropna(subset=["away_score", "home_score"])
    last = F.max(F.struct("loaded_at", "away_score", "home_score")).alias("last")
    return scored.groupBy(*GAME).agg(last).select(*GAME, "last.away_score", "last.home_score")


def sides_of(scores: DataFrame) -> DataFrame:
    """Two rows per game, one as each team sees it: its ``opponent``, its ``own`` score and the ``other``."""

    def side(team: str, opponent: str, own: str, other: str) -> Column:
        return F.struct(F.col(team).alias("team"), F.col(opponent).alias("opponent"), F.col(own).alias("own"), F.col(other).alias("other"))

    away, home = ("away_team", "home_team", "away_score", "home_score"), ("home_team", "away_team", "home_score", "away_score")
    return scores.select("season", "week", F.inline(F.array(side(*away), side(*home))))


def standings(scores: DataFrame) -> DataFrame:
    """Wins, losses, ties, points and place of every team and season with a played game.

    A place counts the teams with a higher share of wins.  Those are counted per distinct share, of
    which a season has few however many teams it has.
    """
    table = sides_of(scores).groupBy("season", "team").agg(
        F.count("*").alias("games"),
        F.count_if(F.col("own") > F.col("other")).alias("wins"),
        F.count_if(F.col("own") < F.col("other")).alias("losses"),
        F.count_if(F.col("own") == F.col("other")).alias("ties"),
        F.sum("own").alias("points_for"),
        F.sum("other").alias("points_against"),
    )
    table = table.withColumn("win_share", (F.col("wins") + F.col("ties") / 2) / F.col("games"))
    shares = table.groupBy("season", "win_share").agg(F.count("*").alias("teams"))
    higher = Window.partitionBy("season").orderBy(F.desc("win_share")).rowsBetween(Window.unboundedPreceding, -1)
    places = shares.select("season", "win_share", (F.coalesce(F.sum("teams").over(higher), F.lit(0)) + 1).alias("place"))
    return table.join(places, ["season", "win_share"]).select(
        "season", "team", "games", "wins", "losses", "ties", "points_for", "points_against", "win_share", "place"
    )


def results_with_yards(scores: DataFrame, team_weeks: DataFrame) -> DataFrame:
    """Final scores beside both offenses' yards, and whether the side with more of them won.

    Yards are NULL for a side without statistics against that opponent.
    """
    # Both sides of a matchup in one row, so that games are joined once.
    low, high = F.least("team", "opponent"), F.greatest("team", "opponent")
    yards = team_weeks.groupBy("season", "week", low.alias("low"), high.alias("high")).agg(
        F.max(F.when(F.col("team") == low, F.col("team_total_yards"))).alias("low_yards"),
        F.max(F.when(F.col("team") == high, F.col("team_total_yards"))).alias("high_yards"),
    )
    games = scores.withColumns({"low": F.least("away_team", "home_team"), "high": F.greatest("away_team", "home_team")})
    met = games.join(yards, ["season", "week", "low", "high"], "left")

    def of(team: str) -> Column:
        return F.when(F.col(team) == F.col("low"), F.col("low_yards")).otherwise(F.col("high_yards"))

    more_yards, more_points = F.col("away_yards") > F.col("home_yards"), F.col("away_score") > F.col("home_score")
    decided = (F.col("away_yards") != F.col("home_yards")) & (F.col("away_score") != F.col("home_score"))
    return met.withColumns({"away_yards": of("away_team"), "home_yards": of("home_team")}).select(
        *GAME, "away_score", "home_score", "away_yards", "home_yards", F.when(decided, more_yards == more_points).alias("more_yards_won")
    )


def upcoming_games(schedule: DataFrame, spec: SliceSpec = FOOTBALL) -> DataFrame:
    """Games of which no row has both scores."""
    scored = F.col("away_score").isNotNull() & F.col("home_score").isNotNull()
    return _games(schedule, spec).groupBy(*GAME).agg(F.bool_or(scored).alias("played")).where(~F.col("played")).select(*GAME)


def preview(games: DataFrame, team_weeks: DataFrame) -> DataFrame:
    """Each game with the form of both teams: their last weekly totals before it in the same season.

    Weeks without a total are skipped.  A team's season is one short list of weekly totals, so each
    side is looked up once and cut to what came before the game.
    """
    totals = team_weeks.groupBy("season", "team", "week").agg(F.sum("team_total_yards").alias("total"))
    seasons = totals.groupBy("season", "team").agg(F.array_sort(F.collect_list(F.struct("week", "total"))).alias("totals"))
    for side in ("away", "home"):
        team = f"{side}_team"
        games = games.join(seasons.select("season", F.col("team").alias(team), F.col("totals").alias(side)), ["season", team], "left")
        before = F.filter(F.coalesce(side, F.array().cast("array<struct<week:int,total:bigint>>")), lambda one: one["week"] < F.col("week"))
        form = F.slice(F.reverse(before), 1, FORM_WEEKS)["total"].cast("array<double>")
        games = games.withColumn(side, form)
    measures = []
    for side in ("away", "home"):
        count = F.size(side)
        mean = F.aggregate(side, F.lit(0.0), lambda total, one: total + one) / F.nullif(count, F.lit(0))
        squares = F.aggregate(F.transform(side, lambda one: (one - F.col(f"{side}_avg_yards")) * (one - F.col(f"{side}_avg_yards"))), F.lit(0.0), lambda total, one: total + one)
        games = games.withColumn(f"{side}_avg_yards", mean).withColumn(f"{side}_std_yards", F.when(count > 1, F.sqrt(squares / F.nullif(count - 1, F.lit(0)))))
        measures += [count.cast("bigint").alias(f"{side}_weeks"), f"{side}_avg_yards", f"{side}_std_yards"]
    return games.select(*GAME, *measures)

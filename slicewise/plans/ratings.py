"""Offense and defense ratings that allow for the opponents met: regularised least squares per season.

A team's yards are taken as the season's mean plus its own offense plus its opponent's defense.  Given
all offenses, each defense follows from the games against it, so only the offenses are solved for, of
all seasons at once, by conjugate gradients.  This takes half the steps that both sides together would.
Each step sends the teams' values to their opponents and back.  The matchups are kept dealt by either
side, so only sums move between tasks, and no season has to fit in a task.  The steps follow
Chronopoulos and Gear, which needs both scalar products of a step at the same time and so reads the
vectors once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.plans.workspace import run_dir

#: Relative size of the remaining error, squared, at which a season is solved.
PRECISION = 1e-24
STEPS = 500
#: Matchups that one task multiplies in a step.
MATCHUPS_A_TASK = 250_000


def adjusted_ratings(team_weeks: DataFrame) -> DataFrame:
    """Yards expected of each team against an average defense, and of an average offense against it.

    One row per season and code that occurs as team or opponent; every stored row counts.  A side
    that never occurs is average.
    """
    spark, folder = team_weeks.sparkSession, run_dir(team_weeks.sparkSession, "ratings")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    rows = team_weeks.select("season", "team", "opponent", F.col("team_total_yards").cast("double").alias("yards"))
    means = {row.season: row.mean for row in rows.groupBy("season").agg(F.avg("yards").alias("mean")).collect()}

    def by_season(values: dict) -> Column:
        """A number per season; there are as many as seasons, so they travel within the plan."""
        return F.create_map(*(F.lit(entry) for pair in values.items() for entry in pair))[F.col("season")] if values else F.lit(None).cast("double")

    met = rows.groupBy("season", "team", "opponent").agg(F.count("*").alias("games"), F.sum(F.col("yards") - by_season(means)).alias("excess"))
    met = stored(met, "matchups")
    team, opponent = ["season", "team"], ["season", "opponent"]
    # What a defense is made of: the excess against it over its games and one.
    against = met.groupBy(*opponent).agg((F.sum("games") + 1).alias("weight"), F.sum("excess").alias("allowed"))
    links = stored(met.dropna(subset=["season", "team", "opponent"]).join(against, opponent).withColumn("share", F.col("games") / F.col("weight")), "links")
    parts = links.count() // MATCHUPS_A_TASK + 1
    by_team = links.select(*team, "opponent", "games").repartition(parts, *team).persist()
    by_opponent = links.select(*opponent, "team", "share").repartition(parts, *opponent).persist()

    def gained_against(values: DataFrame, name: str) -> DataFrame:
        """Per opponent, the sum of a value of the teams it met, once for each game."""
        gained = by_team.join(values.select(*team, name), team).select(*opponent, (F.col("games") * F.col(name)).alias("gained"))
        # Dealt as the matchups are, so that these need not move to be joined with the sums.
        return gained.repartition(parts, *opponent).groupBy(*opponent).agg(F.sum("gained").alias("gained"))

    state = met.groupBy(*team).agg(F.sum("games").alias("games"), F.sum("excess").alias("excess"))
    state = state.join(links.groupBy(*team).agg(F.sum(F.col("share") * F.col("allowed")).alias("expected")), team)
    state = state.select(*team, "games", (F.col("excess") - F.col("expected")).alias("r"), *(F.lit(0.0).alias(name) for name in ("x", "p", "s")))
    state = stored(state, "step-0")

    first, before, scale = {}, {}, {}
    for step in range(1, STEPS):
        # z is the residual r over the diagonal; w is the matrix times z.
        weighed = state.withColumn("z", F.col("r") / (F.col("games") + 1))
        returned = by_opponent.join(gained_against(weighed, "z"), opponent).groupBy(*team).agg(F.sum(F.col("share") * F.col("gained")).alias("returned"))
        w = (F.col("games") + 1) * F.col("z") - F.col("returned")
        state = stored(weighed.join(returned, team).withColumn("w", w).drop("returned"), f"step-{step}")
        products = state.groupBy("season").agg(F.sum(F.col("r") * F.col("z")).alias("rz"), F.sum(F.col("w") * F.col("z")).alias("wz")).collect()
        alpha, beta = {}, {}
        for season, rz, wz in products:
            first.setdefault(season, rz)
            if rz > PRECISION * first[season]:
                beta[season] = rz / before[season] if season in before else 0.0
                alpha[season] = rz / (wz - (beta[season] * rz / scale[season] if season in scale else 0.0))
                before[season], scale[season] = rz, alpha[season]
        if not alpha:
            break
        # Solved seasons keep their values.
        a, b = F.coalesce(by_season(alpha), F.lit(0.0)), F.coalesce(by_season(beta), F.lit(0.0))
        state = state.withColumns({"p": F.col("z") + b * F.col("p"), "s": F.col("w") + b * F.col("s")})
        state = state.withColumns({"x": F.col("x") + a * F.col("p"), "r": F.col("r") - a * F.col("s")}).drop("z", "w")
    else:
        raise ArithmeticError("ratings did not converge")

    defenses = gained_against(state, "x").join(against, opponent)
    sides = state.select(*team, "games", F.col("x").alias("o"), F.lit(None).cast("double").alias("d")).union(
        defenses.select(*opponent, F.lit(None).cast("bigint"), F.lit(None).cast("double"), (F.col("allowed") - F.col("gained")) / F.col("weight"))
    )
    rated = stored(sides.groupBy(*team).agg(*(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in ("games", "o", "d"))), "ratings")
    by_team.unpersist()
    by_opponent.unpersist()
    mean = by_season(means)
    return rated.select("season", "team", "games", (mean + F.col("o")).alias("adjusted_yards"), (mean + F.col("d")).alias("adjusted_yards_allowed"))

"""What the report's insights are worth: held against final scores, and against weeks without the leader."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.operators.corrections import UNATTRIBUTED
from slicewise.operators.fixtures import sides_of
from slicewise.operators.metrics import team_week_metrics
from slicewise.operators.trends import deviation
from slicewise.spec import FOOTBALL, SliceSpec


def insight_outcomes(scores: DataFrame, insights: DataFrame, spec: SliceSpec = FOOTBALL) -> DataFrame:
    """Per season and rule, how often the sides it finds won, and how often the others did.

    A tie counts as half a win.  Sides without statistics, or without the value that a rule looks at,
    are on neither side of that rule.
    """
    pass_share = F.col("pass_share")
    rules = {
        "dependency": F.col("top_player_share") >= spec.dependency_share,
        "pass_heavy": pass_share >= spec.pass_heavy_share,
        "run_heavy": pass_share <= spec.run_heavy_share,
        "consistent": F.round(deviation("team_total_yards", spec), 6) <= spec.consistent_deviation,
    }
    judged = insights.select(*spec.matchup_keys, *(found.alias(rule) for rule, found in rules.items()))
    won = F.when(F.col("own") > F.col("other"), 1.0).when(F.col("own") == F.col("other"), 0.5).otherwise(0.0)
    sides = sides_of(scores).withColumn("won", won).join(judged, spec.matchup_keys, "left")
    measures = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(F.col(rule)).alias("sides"),
            F.avg(F.when(F.col(rule), F.col("won"))).alias("win_share"),
            F.count_if(~F.col(rule)).alias("other_sides"),
            F.avg(F.when(~F.col(rule), F.col("won"))).alias("other_win_share"),
        )
        for rule in rules
    ]
    return sides.groupBy("season").agg(F.array(*measures).alias("rules")).select("season", F.inline("rules"))


def leader_absence(lines: DataFrame, spec: SliceSpec = FOOTBALL) -> DataFrame:
    """Yards of every team in weeks with and without its leading player of the season.

    The leader has the highest season total for the team; of several, the one with the smallest id.
    """
    total = F.sum(spec.member_total)
    own = lines.where(F.col(spec.group).isNotNull() & (F.col(spec.member_id) != UNATTRIBUTED))
    members = own.groupBy(*spec.series_keys, spec.member_id).agg((-total).alias("behind"), F.collect_set(spec.period).alias("weeks"))
    leading = members.groupBy(*spec.series_keys).agg(F.min(F.struct("behind", spec.member_id, "weeks")).alias("leader"))
    weekly = team_week_metrics(lines, spec).groupBy(*spec.group_keys).agg(F.sum("team_total_yards").alias("yards"))
    present = F.array_contains("leader.weeks", F.col(spec.period))
    compared = leading.join(weekly, spec.series_keys, "left").withColumn("present", present)
    return (
        compared.groupBy(*spec.series_keys, F.col(f"leader.{spec.member_id}").alias(spec.member_id))
        .agg(
            F.count_if("present").alias("weeks_with"),
            F.count_if(~F.col("present")).alias("weeks_without"),
            F.avg(F.when(F.col("present"), F.col("yards"))).alias("avg_yards_with"),
            F.avg(F.when(~F.col("present"), F.col("yards"))).alias("avg_yards_without"),
        )
        .withColumn("yards_lost", F.col("avg_yards_with") - F.col("avg_yards_without"))
    )

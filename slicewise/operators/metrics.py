"""Team-week rollup, leading member and the derived shares.

The rollup is a grouped sum with partial (map-side) aggregation, so a hot
key is combined before the shuffle.  The leader of a team-week is a
``row_number() == 1`` window; Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, so at most one candidate per group
and map task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.operators.trends import deviation
from slicewise.sources.schemas import INSIGHTS, TEAM_WEEKS
from slicewise.spec import FOOTBALL, SliceSpec

# Team-week sum -> member measure it sums.  Attempts and receptions are not summed.
TEAM_SUMS = {
    "team_pass_yards": "passing_yards",
    "team_rush_yards": "rushing_yards",
    "team_receiving_yards": "receiving_yards",
    "team_pass_tds": "passing_tds",
    "team_rush_tds": "rushing_tds",
    "team_receiving_tds": "receiving_tds",
}


def team_week_metrics(lines: DataFrame, spec: SliceSpec = FOOTBALL) -> DataFrame:
    """Conformed lines -> one row per season, week, team and opponent.

    Lines with a NULL team or opponent are left out (see
    ``validation.unmatched_lines`` for them).  A team with two opponents in a
    week gets two rows.  Total = pass + rush yards.
    """
    keys = spec.matchup_keys
    # Only the group filter sits below the aggregation, exactly as in ``leaders``,
    # so both read the same de-duplicated lines and Spark reuses that shuffle.
    # The NULL-counterpart group is dropped after aggregating, by a condition
    # Catalyst cannot push below the de-duplication.
    return (
        lines.where(F.col(spec.group).isNotNull())
        .groupBy(*keys)
        .agg(
            *[F.sum(src).cast("bigint").alias(dst) for dst, src in TEAM_SUMS.items()],
            F.count(spec.counterpart).alias("_paired"),
        )
        .where(F.col("_paired") > 0)
        .withColumn("team_total_yards", F.col("team_pass_yards") + F.col("team_rush_yards"))
        .select(*TEAM_WEEKS.fieldNames())
    )


def leaders(lines: DataFrame, spec: SliceSpec = FOOTBALL) -> DataFrame:
    """The line with the highest official total of each (season, week, team).

    Every line of a non-NULL team takes part, including lines whose opponent
    is NULL; lines are ranked as they are, not summed per member.  Ties go to
    the smallest name, then id, so reruns agree.
    """
    order = Window.partitionBy(*spec.group_keys).orderBy(
        F.col(spec.member_total).desc(),
        F.col(spec.member_name).asc_nulls_last(),
        F.col(spec.member_id).asc_nulls_last(),
    )
    return (
        lines.where(F.col(spec.group).isNotNull())
        .select(*spec.group_keys, spec.member_id, spec.member_name, spec.member_total)
        .withColumn("_lead", F.row_number().over(order))
        .where(F.col("_lead") == 1)
        .select(
            *spec.group_keys,
            F.col(spec.member_id).alias("top_player_id"),
            F.col(spec.member_name).alias("top_player_name"),
            F.col(spec.member_total).alias("top_player_yards"),
        )
    )


def is_dependent(share: Column, spec: SliceSpec = FOOTBALL) -> Column:
    """Whether a leader's share reaches the dependency threshold; false where it is NULL."""
    return F.coalesce(share >= F.lit(spec.dependency_share), F.lit(False))


def member_insights(members: DataFrame, spec: SliceSpec) -> DataFrame:
    """Totals, first component's share, leading member's share and deviation of every group and period.

    ``members`` holds the components of each member in each group and period, in any number of rows.
    Columns are named after the spec's; shares are NULL where the total is 0.
    """
    first, total, top = spec.first_component, spec.member_total, f"top_{spec.member_total}"
    summed = members.groupBy(*spec.group_keys, spec.member_id).agg(F.sum(first).alias(first), F.sum(spec.second_component).alias(spec.second_component))
    summed = summed.withColumn(total, F.col(first) + F.col(spec.second_component))
    groups = summed.groupBy(*spec.group_keys).agg(F.sum(first).alias(first), F.sum(total).alias(total), F.max(total).alias(top))
    top_share = F.try_divide(F.col(top), F.col(total))
    return groups.select(
        "*",
        F.try_divide(F.col(first), F.col(total)).alias("first_share"),
        top_share.alias("top_share"),
        is_dependent(top_share, spec).alias("high_dependency_flag"),
        deviation(total, spec).alias("rolling_std_total"),
    )


def with_shares(team_weeks: DataFrame, leader_rows: DataFrame, spec: SliceSpec = FOOTBALL) -> DataFrame:
    """Attach the leader and derive pass share, leader share and dependency flag.

    Shares are NULL on a zero denominator (never NaN, never an error) and are
    not clamped: negative yards can push them outside 0..1.
    """
    share = F.try_divide(F.col("top_player_yards"), F.col("team_total_yards"))
    return (
        team_weeks.join(leader_rows, spec.group_keys, "left")
        .withColumn(
            "pass_share",
            F.try_divide(
                F.col("team_pass_yards"), F.col("team_pass_yards") + F.col("team_rush_yards")
            ),
        )
        .withColumn("top_player_share", share)
        .withColumn(
            "high_dependency_flag",
            is_dependent(F.col("top_player_share"), spec),
        )
        .select(*INSIGHTS.fieldNames())
    )


def team_week_insights(lines: DataFrame, spec: SliceSpec = FOOTBALL) -> DataFrame:
    """Conformed lines -> one insights row per team-week matchup."""
    return with_shares(team_week_metrics(lines, spec), leaders(lines, spec), spec)

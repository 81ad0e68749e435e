"""Earlier states of the team-week totals, so that figures reported in the past can be explained."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.operators.metrics import TEAM_SUMS
from slicewise.sources.schemas import TEAM_WEEKS
from slicewise.spec import FOOTBALL, SliceSpec


def team_week_history(dated_lines: DataFrame, spec: SliceSpec = FOOTBALL) -> DataFrame:
    """One row per team-week and period in which its totals stayed as they were.

    ``dated_lines`` are distinct lines with the time ``since`` which each counts.  A period lasts from
    ``valid_from`` until before ``valid_to``, which is NULL for today's totals.  Lines are summed per
    time of loading before the window, so a window holds one row per delivery, not per line.
    """
    keys = spec.matchup_keys
    lines = dated_lines.dropna(subset=[spec.group, spec.counterpart])
    loads = lines.groupBy(*keys, F.col("since").alias("valid_from")).agg(*(F.sum(source).alias(name) for name, source in TEAM_SUMS.items()))
    by_time = Window.partitionBy(*keys).orderBy("valid_from")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changes = reduce(or_, (F.col(name) != 0 for name in TEAM_SUMS)) | (F.row_number().over(by_time) == 1)
    states = loads.select(*keys, "valid_from", *(F.sum(name).over(so_far).alias(name) for name in TEAM_SUMS), changes.alias("changes"))
    return (
        states.where("changes")
        .withColumn("team_total_yards", F.col("team_pass_yards") + F.col("team_rush_yards"))
        .select(*TEAM_WEEKS.fieldNames(), "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))
    )

"""Per-series windows: rolling deviation and period-over-period change.

A series is one team through one season, ordered by week.  Windows follow
stored rows, not calendar weeks: a team that skipped a week reaches back
over the gap.  Series are short (one row per period), so a window partition
stays small; when a team has two rows in one week the opponent orders them,
which keeps reruns repeatable.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.spec import FOOTBALL, SliceSpec


def _series(spec: SliceSpec) -> Window:
    ties = [F.col(spec.counterpart).asc_nulls_last()] if spec.counterpart else []
    return Window.partitionBy(*spec.series_keys).orderBy(F.col(spec.period), *ties)


def deviation(measure: str, spec: SliceSpec = FOOTBALL) -> Column:
    """Sample deviation of ``measure`` over a row and up to ``spec.rolling_rows`` - 1 rows before it in its series."""
    frame = _series(spec).rowsBetween(-(spec.rolling_rows - 1), Window.currentRow)
    return F.stddev_samp(F.col(measure)).over(frame)


def rolling_deviation(
    team_weeks: DataFrame,
    seasons: Iterable[int] | None = None,
    spec: SliceSpec = FOOTBALL,
    measure: str = "team_total_yards",
) -> DataFrame:
    """Sample deviation of ``measure`` over each row and the rows before it.

    The frame is ``spec.rolling_rows`` rows of the same team and season; with
    a single value the result is NULL.  One output row per input row.  The
    season filter is applied before the window, so Catalyst pushes it to the
    scan and whole seasons are always computed.
    """
    if seasons is not None:
        team_weeks = team_weeks.where(F.col(spec.cycle).isin([int(s) for s in seasons]))
    return team_weeks.select(
        spec.cycle,
        spec.period,
        spec.group,
        deviation(measure, spec).alias("rolling_std_total_yards"),
    )


def week_over_week(df: DataFrame, spec: SliceSpec = FOOTBALL, measure: str = "team_total_yards") -> DataFrame:
    """Add the previous row's ``measure`` in the same series and the signed change.

    Both are NULL on a team's first row of a season.
    """
    prev = F.lag(F.col(measure)).over(
        Window.partitionBy(*spec.series_keys).orderBy(
            F.col(spec.period),
            F.col(spec.counterpart).asc_nulls_last(),
            F.col(measure).asc_nulls_last(),
        )
    )
    return df.withColumn("prev_week_yards", prev).withColumn(
        "wow_change", F.col(measure) - F.col("prev_week_yards")
    )

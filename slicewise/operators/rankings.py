"""Rankings over the unified view and the stored tables.

Every ranking has two forms that share one definition:

* ``per=slice keys``: the top k of every slice at once, for backfills and
  leaderboards;
* one slice: the same plan over a filtered input (the slice filter reaches the
  Parquet scan), with the slice columns dropped.

Both are ``row_number() <= k`` over a window partitioned by ``per``.  Spark
inserts a partial ``WindowGroupLimit`` before the shuffle, so each map task
sends at most k rows per partition key; with no ``per`` keys it plays the
role of ``TakeOrderedAndProject``.  Ties on the ranked value are broken by
team, then opponent (and week where rows of several weeks compete), so
reruns return the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.operators.trends import week_over_week
from slicewise.spec import FOOTBALL, SliceSpec


def top_k(
    df: DataFrame,
    per: Sequence[str],
    order: Sequence[Column],
    k: int,
    columns: Sequence[str],
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every ``per`` group under ``order``, numbered from 1."""
    window = Window.partitionBy(*per).orderBy(*order) if per else Window.orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) <= k)
        .select(*per, rank_col, *columns)
    )


def _ties(df: DataFrame, spec: SliceSpec, *extra: str) -> list[Column]:
    names = [n for n in (*extra, spec.group, spec.counterpart) if n in df.columns]
    return [F.col(n).asc_nulls_last() for n in names]


def _distance_from_half(share: str) -> Column:
    return F.abs(F.col(share) - F.lit(0.5))


def _value(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


# name -> (column that must be non-NULL, ranked value, descending?)
SLICE_RANKINGS: dict[str, tuple[str | None, Callable[[], Column], bool]] = {
    "top_offenses": (None, _value("team_total_yards"), True),
    "consistency": ("rolling_std_total_yards", _value("rolling_std_total_yards"), False),
    "volatility": ("rolling_std_total_yards", _value("rolling_std_total_yards"), True),
    "dependency": ("top_player_share", _value("top_player_share"), True),
    "balance": ("pass_share", lambda: _distance_from_half("pass_share"), False),
    "one_dimensional": ("pass_share", lambda: _distance_from_half("pass_share"), True),
    "pass_heavy": ("pass_share", _value("pass_share"), True),
    "run_heavy": ("pass_share", _value("pass_share"), False),
}


def rank_slices(
    df: DataFrame,
    ranking: str,
    k: int,
    columns: Sequence[str],
    spec: SliceSpec = FOOTBALL,
) -> DataFrame:
    """Top ``k`` rows of every slice of ``df`` under a named ranking."""
    required, value_of, descending = SLICE_RANKINGS[ranking]
    value = value_of()
    if required is not None:
        df = df.where(F.col(required).isNotNull())
    order = [value.desc() if descending else value.asc(), *_ties(df, spec)]
    return top_k(df, spec.slice_keys, order, k, columns)


def rank_one_slice(
    df: DataFrame,
    ranking: str,
    season: int,
    week: int,
    k: int,
    columns: Sequence[str],
    spec: SliceSpec = FOOTBALL,
) -> DataFrame:
    """Top ``k`` rows of one slice; the slice filter is pushed to the scans."""
    one = df.where((F.col(spec.cycle) == season) & (F.col(spec.period) == week))
    return rank_slices(one, ranking, k, columns, spec).drop(*spec.slice_keys)


def season_averages(view: DataFrame, spec: SliceSpec = FOOTBALL) -> DataFrame:
    """Mean total per team and season over view rows; repeated rows weigh more."""
    return view.groupBy(spec.cycle, spec.group).agg(
        F.count(F.lit(1)).alias("view_rows"),
        (F.sum("team_total_yards") / F.count("team_total_yards")).alias("avg_total_yards"),
    )


def rank_season_averages(view: DataFrame, k: int = 10, spec: SliceSpec = FOOTBALL) -> DataFrame:
    """Top ``k`` teams by season average, for every season."""
    order = [F.col("avg_total_yards").desc_nulls_last(), F.col(spec.group).asc_nulls_last()]
    return top_k(season_averages(view, spec), [spec.cycle], order, k, [spec.group, "avg_total_yards"])


def rank_changes(view: DataFrame, k: int = 20, spec: SliceSpec = FOOTBALL) -> DataFrame:
    """Top ``k`` absolute changes from a team's previous row, for every season.

    A team's first row of a season has no previous row and is left out.
    """
    changes = week_over_week(view, spec).where(F.col("prev_week_yards").isNotNull())
    order = [F.abs(F.col("wow_change")).desc(), *_ties(changes, spec, spec.period)]
    return top_k(
        changes,
        [spec.cycle],
        order,
        k,
        [spec.group, spec.period, "team_total_yards", "prev_week_yards", "wow_change"],
    )

"""End-to-end load jobs over a ``Warehouse``.

A run loads a season's week range: conformed games and player lines per
slice, team-week sums and insights per slice, the rolling deviation of every
requested season, and one report per requested slice.  Each layer is written
and read back before the next is built, which cuts lineage (a lost executor
recomputes from the last written layer, not from the raw feed) and lets a
stopped run be resumed layer by layer.

The driver only handles control data: requested slice keys, season numbers
and load requests.  Rows never pass through it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.operators.conform import check_week_range, comparing_tasks, conform_player_lines, conform_schedule, requested_lines
from slicewise.operators.mart import unified_view
from slicewise.operators.metrics import leaders, team_week_metrics, with_shares
from slicewise.operators.report import weekly_reports
from slicewise.operators.requests import validate_requests
from slicewise.operators.trends import rolling_deviation
from slicewise.operators.validation import unmatched_lines
from slicewise.plans.store import (
    read_or_empty,
    read_text_slices,
    replace_seasons,
    replace_slices,
    slice_filter,
    write_text_slices,
)
from slicewise.plans.warehouse import REFUSED_DELIVERIES, REQUEST_LOG, Warehouse
from slicewise.sources.readers import player_deliveries
from slicewise.spec import FOOTBALL, SliceSpec


log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SliceRange:
    """Seasons and an inclusive week range: the slices one run (re)loads."""

    seasons: tuple[int, ...]
    first_week: int
    last_week: int

    def __post_init__(self) -> None:
        check_week_range(self.first_week, self.last_week)

    @property
    def slices(self) -> list[tuple[int, int]]:
        return [(s, w) for s in self.seasons for w in range(self.first_week, self.last_week + 1)]


def present_seasons(df: DataFrame, column: str = "season") -> tuple[int, ...]:
    """Distinct non-NULL seasons of ``df`` (a handful of numbers)."""
    return tuple(sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect()))


def slice_range(
    raw: DataFrame, seasons: Iterable[int] | None = None, weeks: tuple[int, int] | None = None, spec: SliceSpec = FOOTBALL
) -> SliceRange:
    first, last = weeks if weeks is not None else (spec.first_period, spec.last_period)
    chosen = tuple(int(s) for s in seasons) if seasons is not None else present_seasons(raw)
    return SliceRange(chosen, first, last)


def _slices_frame(spark: SparkSession, slices: Sequence[tuple[int, int]]) -> DataFrame:
    return spark.createDataFrame(list(slices), "season int, week int")


# --- one layer each ---------------------------------------------------------------


def _weeks(slices: Sequence[tuple[int, int]]) -> tuple[set[int], tuple[int, int]]:
    """The seasons of some slices and the week range that covers them, to prune what is read."""
    weeks = [week for _, week in slices]
    return {season for season, _ in slices}, (min(weeks, default=1), max(weeks, default=1))


def load_player_lines(spark: SparkSession, raw: DataFrame, wh: Warehouse, slices: Sequence[tuple[int, int]]) -> None:
    """Conform raw lines of the requested slices into the player table and quarantine."""
    chosen = slice_filter(["season", "week"], slices)
    tasks = comparing_tasks(requested_lines(raw, *_weeks(slices)).where(chosen))
    lines = conform_player_lines(raw, *_weeks(slices), tasks=tasks).where(chosen)
    replace_slices(spark, wh.player_lines, lines, slices)
    replace_slices(spark, wh.unmatched_lines, unmatched_lines(wh.player_lines.read(spark).where(chosen)), slices)


def report_refused(spark: SparkSession, wh: Warehouse, files: Sequence[str]) -> None:
    """Log every refused file as an error and list it in the warehouse."""
    reason = "no 'week' column"
    for file in files:
        log.error("refused delivery %s: %s", file, reason)
    if files:
        rows = spark.createDataFrame([(file, reason) for file in files], "file string, reason string")
        rows.withColumn("refused_at", F.current_timestamp()).write.mode("append").parquet(wh.refused_deliveries_path)


def refused_deliveries(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Every refused file with its reason and time; a file that was offered again is listed again."""
    return read_or_empty(spark, wh.refused_deliveries_path, REFUSED_DELIVERIES)


def load_deliveries(
    spark: SparkSession, path: str, wh: Warehouse, seasons: Iterable[int] | None = None, weeks: tuple[int, int] | None = None
) -> tuple[str, ...]:
    """Load all usable files at ``path`` into the player table, whatever columns each has.

    Files without a week column are refused whole and reported; returns these.
    """
    found = player_deliveries(spark, path)
    report_refused(spark, wh, found.refused)
    if found.lines is not None:
        load_player_lines(spark, found.lines, wh, slice_range(found.lines, seasons, weeks).slices)
    return found.refused


def load_games(spark: SparkSession, raw_schedule: DataFrame, wh: Warehouse, slices: Sequence[tuple[int, int]]) -> None:
    """Conform the fixtures of the requested slices into the games table."""
    games = conform_schedule(raw_schedule, *_weeks(slices)).where(slice_filter(["season", "week"], slices))
    replace_slices(spark, wh.games, games, slices)


def build_team_weeks(spark: SparkSession, wh: Warehouse, slices: Sequence[tuple[int, int]]) -> None:
    """Team-week sums of the given slices, from the stored player lines."""
    lines = wh.player_lines.read(spark).where(slice_filter(["season", "week"], slices))
    replace_slices(spark, wh.team_weeks, team_week_metrics(lines), slices)


def build_insights(spark: SparkSession, wh: Warehouse, slices: Sequence[tuple[int, int]]) -> None:
    """Insights of the given slices, from the stored team-weeks and player lines."""
    chosen = slice_filter(["season", "week"], slices)
    metrics, lines = wh.team_weeks.read(spark).where(chosen), wh.player_lines.read(spark).where(chosen)
    # Leaders are found by sorting, in memory, and a scan task may hold very many lines. They are dealt by
    # game as well, so that one team with most of the lines is shared out too.
    dealt = lines.repartition(comparing_tasks(lines), "season", "week", "team", "opponent", "game_id")
    replace_slices(spark, wh.insights, with_shares(metrics, leaders(dealt)), slices)


def build_marts(spark: SparkSession, wh: Warehouse, slices: Sequence[tuple[int, int]]) -> None:
    """Team-week sums and insights of the given slices, from the stored player lines."""
    build_team_weeks(spark, wh, slices)
    build_insights(spark, wh, slices)


def refresh_volatility(spark: SparkSession, wh: Warehouse, seasons: Iterable[int]) -> None:
    """Recompute whole seasons of rolling deviation from the stored team-weeks."""
    seasons = sorted(set(int(s) for s in seasons))
    deviation = rolling_deviation(wh.team_weeks.read(spark), seasons)
    replace_seasons(spark, wh.volatility, deviation, seasons)


def publish_reports(
    spark: SparkSession,
    path: str,
    slices: Sequence[tuple[int, int]],
    team_weeks: DataFrame,
    insights: DataFrame | None,
    volatility: DataFrame | None,
) -> DataFrame:
    """Write one report per requested slice under ``path``, replacing earlier ones.

    Returns the stored reports of those slices, read back.
    """
    reports = weekly_reports(_slices_frame(spark, slices), team_weeks, insights, volatility)
    write_text_slices(reports.select("report", "season", "week"), path)
    return read_text_slices(spark, path).where(slice_filter(["season", "week"], slices))


def write_reports(spark: SparkSession, wh: Warehouse, slices: Sequence[tuple[int, int]]) -> DataFrame:
    """Reports of the given slices from the warehouse's stored tables."""
    return publish_reports(
        spark,
        wh.reports_path,
        slices,
        wh.team_weeks.read(spark),
        wh.insights.read(spark),
        wh.volatility.read(spark),
    )


# --- whole runs --------------------------------------------------------------------


def refresh_week_range(
    spark: SparkSession,
    raw_stats: DataFrame,
    raw_schedule: DataFrame | None,
    wh: Warehouse,
    seasons: Iterable[int] | None = None,
    weeks: tuple[int, int] | None = None,
) -> DataFrame:
    """Load a week range end to end and return the reports of its slices.

    Reloading a week refreshes its season's rolling deviation (later weeks
    depend on it) but only the reports of the requested weeks.
    """
    request = slice_range(raw_stats, seasons, weeks)
    if raw_schedule is not None:
        load_games(spark, raw_schedule, wh, request.slices)
    load_player_lines(spark, raw_stats, wh, request.slices)
    build_marts(spark, wh, request.slices)
    refresh_volatility(spark, wh, request.seasons)
    return write_reports(spark, wh, request.slices)


def replace_team_week_slices(
    spark: SparkSession, raw_stats: DataFrame, wh: Warehouse, slices: Sequence[tuple[int, int]]
) -> None:
    """Rebuild the stored team-weeks of the given slices straight from raw lines."""
    seasons = sorted({s for s, _ in slices})
    chosen = slice_filter(["season", "week"], slices)
    tasks = comparing_tasks(requested_lines(raw_stats, seasons).where(chosen))
    lines = conform_player_lines(raw_stats, seasons, tasks=tasks).where(chosen)
    replace_slices(spark, wh.team_weeks, team_week_metrics(lines), slices)


def _request_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_or_empty(spark, wh.request_log_path, REQUEST_LOG)


def apply_load_requests(spark: SparkSession, requests: DataFrame, raw_stats: DataFrame, wh: Warehouse) -> DataFrame:
    """Apply every not-yet-applied load request to the stored team-week table.

    Invalid requests are logged with their reason and change nothing.  Valid
    requests are taken in ``requested_at`` order; each one replaces its
    season's named slices with sums rebuilt from the raw lines, so applying
    them one by one leaves the same table as replacing the union of their
    slices once, which is what is done.  Requests are logged only after the
    table write, so a run stopped in between is resumed by running again:
    logged requests are skipped and the rest are reapplied idempotently.

    Returns the log of this run (request_id, season, outcome, reason).
    """
    checked = validate_requests(requests)
    done = _request_log(spark, wh).select("request_id")
    pending = (
        checked.join(done, "request_id", "left_anti")
        .orderBy("requested_at", "request_id")
        .select("request_id", "season", "valid", "weeks_list", "reason", "requested_at")
        .collect()
    )
    slices = sorted({(r.season, w) for r in pending if r.valid for w in r.weeks_list})
    if slices:
        replace_team_week_slices(spark, raw_stats, wh, slices)
    entries = spark.createDataFrame(
        [
            (r.request_id, r.season, "applied" if r.valid else "rejected", r.reason, r.requested_at)
            for r in pending
        ],
        "request_id bigint, season int, outcome string, reason string, requested_at timestamp",
    ).withColumn("logged_at", F.current_timestamp())
    entries.select(*REQUEST_LOG.fieldNames()).write.mode("append").parquet(wh.request_log_path)
    return entries


def slice_status(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rows per slice in the team-week, insights and volatility tables."""
    keys = ["season", "week"]

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    return (
        count(wh.team_weeks.read(spark), "team_week_rows")
        .join(count(wh.insights.read(spark), "insight_rows"), keys, "full")
        .join(count(wh.volatility.read(spark), "volatility_rows"), keys, "full")
        .na.fill(0, ["team_week_rows", "insight_rows", "volatility_rows"])
    )


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``keys`` that one side holds more often than the other."""
    signed = left.select(*keys, F.lit(1).alias("_n")).union(right.select(*keys, F.lit(-1).alias("_n")))
    return signed.groupBy(*keys).agg(F.sum("_n").alias("_n")).where("_n <> 0")


def _slice_keys(df: DataFrame) -> list[tuple[int, int]]:
    return sorted((r.season, r.week) for r in df.select("season", "week").distinct().collect())


def unfinished_slices(spark: SparkSession, wh: Warehouse) -> list[tuple[int, int]]:
    """Slices whose stored tables disagree, as a run that stopped between two writes leaves them.

    Team-weeks must have the totals of the stored player lines, where the slice has any; insights the
    matchups and totals of the team-weeks; and volatility a row for each team-week.
    """
    team_weeks, lines = wh.team_weeks.read(spark), wh.player_lines.read(spark)
    loaded = F.broadcast(lines.select("season", "week").distinct())
    totals = ["season", "week", "team", "opponent", "team_total_yards"]
    found = [
        _differing(team_weeks.join(loaded, ["season", "week"], "left_semi"), team_week_metrics(lines), totals),
        _differing(team_weeks, wh.insights.read(spark), totals),
        _differing(team_weeks, wh.volatility.read(spark), ["season", "week", "team"]),
    ]
    return _slice_keys(reduce(DataFrame.union, (rows.select("season", "week") for rows in found)))


def outdated_seasons(spark: SparkSession, wh: Warehouse) -> tuple[int, ...]:
    """Seasons whose stored rolling deviation is not that of the stored team-weeks, to a millionth of a yard."""
    rounded = lambda df: df.withColumn("deviation", F.round("rolling_std_total_yards", 6))
    computed = rounded(rolling_deviation(wh.team_weeks.read(spark)))
    return present_seasons(_differing(computed, rounded(wh.volatility.read(spark)), ["season", "week", "team", "deviation"]))


def resume_after_stop(
    spark: SparkSession, raw_stats: DataFrame, wh: Warehouse, raw_schedule: DataFrame | None = None
) -> list[tuple[int, int]]:
    """Finish the load of every slice whose stored tables disagree, so that they agree again.

    Slices that the feed still delivers are loaded anew, all in one pass.  Others, such as past seasons
    or weeks beyond the regular season, are rebuilt from what is stored of them.  Outdated rolling
    deviations are recomputed.  Returns the repaired slices.
    """
    broken = unfinished_slices(spark, wh)
    if broken:
        chosen = slice_filter(["season", "week"], broken)
        delivered = _slice_keys(conform_player_lines(raw_stats, {season for season, _ in broken}).where(chosen))
        if delivered:
            if raw_schedule is not None:
                load_games(spark, raw_schedule, wh, delivered)
            load_player_lines(spark, raw_stats, wh, delivered)
        if with_lines := _slice_keys(wh.player_lines.read(spark).where(chosen)):
            build_team_weeks(spark, wh, with_lines)
        build_insights(spark, wh, broken)
    if seasons := outdated_seasons(spark, wh):
        refresh_volatility(spark, wh, seasons)
    if broken:
        write_reports(spark, wh, broken)
    return broken


def warehouse_view(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The unified team-week view over the tables a warehouse holds.

    Every analysis in ``operators.rankings`` and ``operators.insights`` accepts
    it, as it accepts the view over landed tables.
    """
    return unified_view(wh.team_weeks.read(spark), wh.insights.read(spark), wh.volatility.read(spark))

"""Validation and quarantine jobs over raw and conformed lines.

These run beside the load: they count what conformance will change, keep
the lines the rollup drops, and find team-weeks that will multiply rows in
the unified view.  All are grouped aggregations with partial aggregation,
so a hot key (such as the unattributed team-line id, about a tenth of all
lines) is combined on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.parsing import is_fractional, is_unreadable
from slicewise.spec import FOOTBALL, SliceSpec

YARD_COLUMNS = ["passing_yards", "rushing_yards", "receiving_yards"]


def measure_parse_audit(raw: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Per slice and yard column: rows, NULL texts, unreadable texts, fractional texts.

    Covers every raw row, including NULL and out-of-range weeks.  The three
    measures are unpivoted with ``stack`` so one aggregation counts them all.
    """
    measures = measures or YARD_COLUMNS
    pairs = ", ".join(f"'{m}', cast(`{m}` as string)" for m in measures)
    long = raw.select(
        F.col("season").cast("int").alias("season"),
        F.col("week").cast("int").alias("week"),
        F.expr(f"stack({len(measures)}, {pairs}) as (measure, text)"),
    )

    def counted(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return long.groupBy("season", "week", "measure").agg(
        F.count(F.lit(1)).alias("rows"),
        counted(F.col("text").isNull()).alias("null_values"),
        counted(is_unreadable(F.col("text"))).alias("unreadable_values"),
        counted(is_fractional(F.col("text"))).alias("fractional_values"),
    )


def unmatched_lines(lines: DataFrame, spec: SliceSpec = FOOTBALL) -> DataFrame:
    """Conformed lines the rollup drops because their team or opponent is NULL."""
    return lines.where(F.col(spec.group).isNull() | F.col(spec.counterpart).isNull()).select(
        "season",
        "week",
        "game_id",
        "team",
        "opponent",
        "player_id",
        "player_name",
        "player_total_yards_official",
    )


def multi_opponent_team_weeks(lines: DataFrame, spec: SliceSpec = FOOTBALL) -> DataFrame:
    """Team-weeks whose lines name two or more distinct opponents.

    Pairs are made distinct first (a partial aggregation), so the second
    grouping only sees one row per opponent; the list is sorted by code point.
    """
    pairs = (
        lines.where(F.col(spec.group).isNotNull() & F.col(spec.counterpart).isNotNull())
        .select(*spec.matchup_keys)
        .distinct()
    )
    return (
        pairs.groupBy(*spec.group_keys)
        .agg(
            F.count(F.lit(1)).alias("opponent_count"),
            F.sort_array(F.collect_list(spec.counterpart)).alias("opponents"),
        )
        .where(F.col("opponent_count") >= 2)
    )


def member_season_totals(lines: DataFrame, spec: SliceSpec = FOOTBALL) -> DataFrame:
    """Season totals of every member id, unattributed team lines included."""
    return (
        lines.groupBy(spec.cycle, spec.member_id)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("passing_yards").cast("bigint").alias("passing_yards"),
            F.sum("rushing_yards").cast("bigint").alias("rushing_yards"),
            F.sum("receiving_yards").cast("bigint").alias("receiving_yards"),
        )
        .withColumn("total_yards_official", F.col("passing_yards") + F.col("rushing_yards"))
    )


def leader_frequency(lines: DataFrame, spec: SliceSpec = FOOTBALL) -> DataFrame:
    """How many team-weeks each member led in official total, per season."""
    order = Window.partitionBy(*spec.group_keys).orderBy(
        F.col(spec.member_total).desc(),
        F.col(spec.member_name).asc_nulls_last(),
        F.col(spec.member_id).asc_nulls_last(),
    )
    led = (
        lines.where(F.col(spec.group).isNotNull())
        .select(*spec.group_keys, spec.member_id, spec.member_name, spec.member_total)
        .withColumn("_lead", F.row_number().over(order))
        .where(F.col("_lead") == 1)
    )
    return led.groupBy(spec.cycle, spec.member_id).agg(F.count(F.lit(1)).alias("weeks_led"))


# The player id of lines that the feed attributes to no player.
UNATTRIBUTED = "00-0000000"

# Identity of one player's line in one game, as the feed delivers it.
LINE_IDENTITY = ["season", "week", "game_id", "team", "opponent", "player_id"]


def feed_corrections(lines: DataFrame) -> DataFrame:
    """Line identities delivered in more than one version (late corrections).

    ``lines`` are distinct conformed lines, so two versions differ in some value.
    Unattributed team lines share one id and are no versions of each other.
    Reports how many versions arrived and the spread of the official total.
    """
    return (
        lines.where(F.coalesce(F.col("player_id") != UNATTRIBUTED, F.lit(True)))
        .groupBy(*LINE_IDENTITY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("player_total_yards_official").alias("min_total_yards"),
            F.max("player_total_yards_official").alias("max_total_yards"),
        )
        .where(F.col("versions") >= 2)
    )


def slice_drift(stored: DataFrame, rebuilt: DataFrame, slice_keys: list[str]) -> DataFrame:
    """Per slice: stored rows, rebuilt rows and rows equal in every column.

    ``status`` is 'same' when both sides hold exactly the same rows, 'differs'
    when both have rows that are not all equal, and 'stored_only' or
    'rebuilt_only' when one side has no rows for the slice.  Rows are matched
    null-safely on every column; repeated rows are matched one to one.
    """
    columns = stored.columns
    # Copies are matched by counting each distinct row per side (a partial
    # aggregation, so a heavily repeated row never lands in one task).
    left = stored.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).alias("s")
    right = rebuilt.select(*columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).alias("r")
    same = None
    for c in columns:
        cond = F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}"))
        same = cond if same is None else same & cond
    pairs = left.join(right, same, "inner").select(
        *[F.col(f"s.{k}").alias(k) for k in slice_keys], F.least("s._n", "r._n").alias("_equal")
    )
    matched = pairs.groupBy(*slice_keys).agg(F.sum("_equal").cast("bigint").alias("equal_rows"))

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*slice_keys).agg(F.count(F.lit(1)).alias(name))

    out = (
        count(stored, "stored_rows")
        .join(count(rebuilt, "rebuilt_rows"), slice_keys, "full")
        .join(matched, slice_keys, "left")
        .na.fill(0, ["stored_rows", "rebuilt_rows", "equal_rows"])
    )
    status = (
        F.when(F.col("rebuilt_rows") == 0, "stored_only")
        .when(F.col("stored_rows") == 0, "rebuilt_only")
        .when(
            (F.col("equal_rows") == F.col("stored_rows")) & (F.col("equal_rows") == F.col("rebuilt_rows")), "same"
        )
        .otherwise("differs")
    )
    return out.withColumn("status", status)


def slice_completeness(team_weeks: DataFrame, insights: DataFrame, volatility: DataFrame) -> DataFrame:
    """Rows per slice in the three stored tables; complete when all three have rows."""
    keys = ["season", "week"]

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    return (
        count(team_weeks, "team_week_rows")
        .join(count(insights, "insight_rows"), keys, "full")
        .join(count(volatility, "volatility_rows"), keys, "full")
        .na.fill(0, ["team_week_rows", "insight_rows", "volatility_rows"])
        .withColumn(
            "complete",
            (F.col("team_week_rows") > 0) & (F.col("insight_rows") > 0) & (F.col("volatility_rows") > 0),
        )
    )


def schedule_corrections(schedule: DataFrame) -> DataFrame:
    """Games delivered with more than one final score, and the latest score delivered.

    Only rows with a game id and a score take part.  The latest score is the one
    with the greatest ``loaded_at`` (then the greater scores, so ties resolve the
    same way every run); it is a partial aggregation, so a game delivered many
    times never gathers its rows in one task.
    """
    scored = schedule.where(
        F.col("game_id").isNotNull() & (F.col("home_score").isNotNull() | F.col("away_score").isNotNull())
    )
    latest = F.max(F.struct("loaded_at", "home_score", "away_score"))
    return (
        scored.groupBy("season", "week", "game_id")
        .agg(
            F.count_distinct(F.struct("home_score", "away_score")).alias("score_versions"),
            latest.alias("_latest"),
        )
        .where(F.col("score_versions") >= 2)
        .select(
            "season",
            "week",
            "game_id",
            "score_versions",
            F.col("_latest.home_score").alias("latest_home_score"),
            F.col("_latest.away_score").alias("latest_away_score"),
        )
    )

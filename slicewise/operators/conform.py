"""Conformance of raw feeds whose columns vary.

Feeds rename columns, leave some out and add others.  Each conformer looks
at ``df.columns`` once, while the plan is built, and emits a single
``select``: aliases are resolved (leftmost column wins when a name and its
alias are both present), absent measures become 0, absent attributes NULL,
extra columns are dropped.  Rows equal in every conformed column are kept
once; rows that differ in any value all stay, so a late correction and the
line it corrects both count.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.functions.parsing import whole_number
from slicewise.sources.deliveries import PLAYER_ALIASES, leftmost
from slicewise.sources.schemas import GAMES, MEASURES, PLAYER_LINES
from slicewise.spec import FOOTBALL, SliceSpec

SCHEDULE_ALIASES = {"game_date": ("gameday", "game_date")}

#: Lines that one task compares with each other, in memory: usually, and at most.
LINES_PER_TASK, MOST_LINES_PER_TASK = 100_000, 800_000
#: Up to so many partitions, Spark shuffles without holding the lines of a scan task in memory.
LIGHT_PARTITIONS = 200


def unique_columns(df: DataFrame) -> DataFrame:
    """Keep the leftmost of same-named columns; later copies are renamed away.

    Spark treats a duplicated name as ambiguous, so this is done by position.
    """
    seen: set[str] = set()
    names = []
    for i, name in enumerate(df.columns):
        names.append(name if name not in seen else f"__dropped_{i}")
        seen.add(name)
    return df if len(seen) == len(df.columns) else df.toDF(*names)


def _slice_filter(
    df: DataFrame,
    spec: SliceSpec,
    seasons: Iterable[int] | None,
    weeks: tuple[int, int] | None,
) -> DataFrame:
    """Keep requested slices; a row without a cycle or period belongs to no slice."""
    first, last = weeks if weeks is not None else (spec.first_period, spec.last_period)
    check_week_range(first, last, spec)
    cond = F.col(spec.cycle).isNotNull() & F.col(spec.period).between(first, last)
    if seasons is not None:
        cond = cond & F.col(spec.cycle).isin([int(s) for s in seasons])
    return df.where(cond)


def check_week_range(first: int, last: int, spec: SliceSpec = FOOTBALL) -> None:
    """Reject a range outside the loadable periods or with start after end."""
    if not (spec.first_period <= first <= last <= spec.last_period):
        raise ValueError(
            f"weeks {first}..{last} must satisfy "
            f"{spec.first_period} <= start <= end <= {spec.last_period}"
        )


def _stamp_cycle(df: DataFrame, spec: SliceSpec, seasons: Iterable[int] | None) -> DataFrame:
    if spec.cycle in df.columns:
        return df
    chosen = list(seasons or [])
    if len(chosen) != 1:
        raise ValueError(f"input has no '{spec.cycle}' column; request exactly one {spec.cycle}")
    return df.withColumn(spec.cycle, F.lit(int(chosen[0])))


def dated_player_lines(raw: DataFrame, seasons: Iterable[int] | None = None, weeks: tuple[int, int] | None = None, spec: SliceSpec = FOOTBALL) -> DataFrame:
    """Distinct conformed lines with ``since``, the time at which each was first loaded."""
    lines = _together(_player_lines(raw, seasons, weeks, spec, "loaded_at"))
    return lines.groupBy(*PLAYER_LINES.fieldNames()).agg(F.min("loaded_at").alias("since"))


def conform_player_lines(
    raw: DataFrame,
    seasons: Iterable[int] | None = None,
    weeks: tuple[int, int] | None = None,
    spec: SliceSpec = FOOTBALL,
    tasks: int | None = None,
) -> DataFrame:
    """Raw per-player lines of the requested slices -> distinct conformed lines.

    team <- recent_team, opponent <- opponent_team, player_name <- the display
    name when the feed has that column (even where it is NULL).  Yard texts are
    parsed and truncated toward zero; junk and NULL measures become 0.  The
    official total is passing + rushing yards; receiving is excluded.

    ``tasks`` is how many tasks look for repeated lines (see ``comparing_tasks``);
    without it, the session's number of shuffle partitions decides.
    """
    return _together(_player_lines(raw, seasons, weeks, spec), tasks).distinct()


def new_player_lines(raw: DataFrame, stored: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct conformed lines of ``raw`` that are not among the ``stored`` lines.

    One grouping finds both the lines repeated in ``raw`` and those already stored; NULLs are equal.
    """
    columns = PLAYER_LINES.fieldNames()
    delivered = _player_lines(raw, None, None, FOOTBALL).withColumn("_new", F.lit(True))
    lines = delivered.unionByName(stored.select(*columns).withColumn("_new", F.lit(False)))
    return _together(lines, tasks).groupBy(*columns).agg(F.min("_new").alias("_new")).where("_new").select(*columns)


def comparing_tasks(*lines: DataFrame) -> int:
    """How many tasks to compare all these lines in, so that a task's memory does not follow their number.

    Counts the lines, which reads no more than the columns they are chosen by.
    """
    count = sum(frame.count() for frame in lines)
    return max(min(count // LINES_PER_TASK + 1, LIGHT_PARTITIONS), count // MOST_LINES_PER_TASK + 1)


def _together(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """The lines with equal ones in the same partition.

    Few lines are repeated, so looking for repeats before the shuffle would only hold every line of a
    scan task in memory, and scan tasks are as large as the files' row groups.
    """
    keys = ["season", "week", "team", "player_id", "player_name"]
    return lines.repartition(tasks, *keys) if tasks else lines.repartition(*keys)


def requested_lines(
    raw: DataFrame, seasons: Iterable[int] | None = None, weeks: tuple[int, int] | None = None, spec: SliceSpec = FOOTBALL
) -> DataFrame:
    """Season and week of every raw line of the requested slices, repeated lines included."""
    return _player_lines(raw, seasons, weeks, spec).select("season", "week")


def _player_lines(raw: DataFrame, seasons: Iterable[int] | None, weeks: tuple[int, int] | None, spec: SliceSpec, *kept: str) -> DataFrame:
    """Every raw line conformed, repeated ones included, with the ``kept`` columns as delivered."""
    df = unique_columns(raw)
    if spec.period not in df.columns:
        raise ValueError(f"player lines have no '{spec.period}' column")
    df = _slice_filter(_stamp_cycle(df, spec, seasons), spec, seasons, weeks)
    cols = df.columns
    types = {f.name: f.dataType for f in df.schema.fields}

    def attr(target: str, sources: Iterable[str]) -> Column:
        src = leftmost(cols, sources)
        return (F.col(src) if src else F.lit(None)).cast("string").alias(target)

    name_source = "player_display_name" if "player_display_name" in cols else "player_name"
    out = [
        F.col(spec.cycle).cast("int").alias("season"),
        F.col(spec.period).cast("int").alias("week"),
        attr("game_id", ["game_id"]),
        attr("team", PLAYER_ALIASES["recent_team"]),
        attr("opponent", PLAYER_ALIASES["opponent_team"]),
        attr("player_id", ["player_id"]),
        attr("player_name", [name_source]),
        attr("position", ["position"]),
    ]
    for m in MEASURES:
        value = whole_number(F.col(m), types[m]) if m in cols else F.lit(0).cast("bigint")
        out.append(value.alias(m))
    lines = df.select(*out, *kept).withColumn(
        "player_total_yards_official", F.col(spec.first_component) + F.col(spec.second_component)
    )
    return lines.select(*PLAYER_LINES.fieldNames(), *kept)


def conform_schedule(
    raw: DataFrame,
    seasons: Iterable[int] | None = None,
    weeks: tuple[int, int] | None = None,
    spec: SliceSpec = FOOTBALL,
) -> DataFrame:
    """Raw fixtures of the requested slices -> distinct conformed games.

    A slice in which no row carries a game id gets made-up ids
    ``<season>_W<week>_<away>_at_<home>`` (week unpadded); a slice with some
    ids keeps them as delivered, NULLs included.  A schedule without a week
    column is copied into every requested week.
    """
    df = unique_columns(raw)
    first, last = weeks if weeks is not None else (spec.first_period, spec.last_period)
    if spec.period in df.columns:
        df = _slice_filter(_stamp_cycle(df, spec, seasons), spec, seasons, (first, last))
    else:
        check_week_range(first, last, spec)
        df = _stamp_cycle(df, spec, seasons)
        if seasons is not None:
            df = df.where(F.col(spec.cycle).isin([int(s) for s in seasons]))
        # Bounded fan-out: one copy per requested week (at most the season length).
        df = df.withColumn(spec.period, F.explode(F.sequence(F.lit(first), F.lit(last))))
    cols = df.columns

    def attr(target: str, sources: Iterable[str], dtype: str) -> Column:
        src = leftmost(cols, sources)
        return (F.col(src) if src else F.lit(None)).cast(dtype).alias(target)

    games = df.select(
        F.col(spec.cycle).cast("int").alias("season"),
        F.col(spec.period).cast("int").alias("week"),
        attr("game_id", ["game_id"], "string"),
        attr("game_date", SCHEDULE_ALIASES["game_date"], "string"),
        attr("home_team", ["home_team"], "string"),
        attr("away_team", ["away_team"], "string"),
        attr("home_score", ["home_score"], "bigint"),
        attr("away_score", ["away_score"], "bigint"),
    )
    # Slices with at least one delivered id; a grouped count, not a window,
    # so a large slice is never gathered into one task.
    with_ids = (
        games.where(F.col("game_id").isNotNull())
        .groupBy("season", "week")
        .agg(F.lit(True).alias("_has_ids"))
    )
    made_up = F.concat(
        F.col("season").cast("string"),
        F.lit("_W"),
        F.col("week").cast("string"),
        F.lit("_"),
        F.coalesce(F.col("away_team"), F.lit("AWAY")),
        F.lit("_at_"),
        F.coalesce(F.col("home_team"), F.lit("HOME")),
    )
    return (
        games.join(with_ids, ["season", "week"], "left")
        .withColumn(
            "game_id", F.when(F.col("_has_ids"), F.col("game_id")).otherwise(made_up)
        )
        .select(*GAMES.fieldNames())
        .distinct()
    )

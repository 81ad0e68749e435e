"""Player lines as last corrected: the latest usable value of every column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.functions.parsing import number_text, whole_number
from slicewise.sources.schemas import MEASURES, PLAYER_LINES
from slicewise.spec import FOOTBALL, SliceSpec

#: Marks lines that belong to a team but to no player.
UNATTRIBUTED = "00-0000000"

TEXTS = {"team": "recent_team", "opponent": "opponent_team", "player_name": "player_display_name", "position": "position"}


def current_lines(raw: DataFrame, spec: SliceSpec = FOOTBALL) -> DataFrame:
    """One row per season, week and player; every column holds its latest usable value.

    Usable is any text, and any readable number.  Of equally late values the greatest counts, so neither
    repeated lines nor their order matter.  All columns are found in one aggregation that starts before
    the shuffle, where a player's lines are few.
    """
    types = {field.name: field.dataType for field in raw.schema.fields}

    def latest(value: Column, usable: Column) -> Column:
        return F.max(F.when(usable, F.struct("loaded_at", value.alias("value"))))["value"]

    def measure(name: str) -> Column:
        column, kind = F.col(name), types[name]
        usable = number_text(column) != "" if kind.typeName() == "string" else column.isNotNull() & ~F.isnan(column.cast("double"))
        return F.coalesce(latest(whole_number(column, kind), usable), F.lit(0).cast("bigint")).alias(name)

    lines = raw.where(F.col("week").between(spec.first_period, spec.last_period) & (F.col("player_id") != UNATTRIBUTED))
    found = lines.groupBy("season", "week", "player_id").agg(
        *(latest(F.col(source), F.col(source).isNotNull()).alias(name) for name, source in TEXTS.items()),
        *map(measure, MEASURES),
        F.size(F.collect_set("loaded_at")).cast("bigint").alias("versions"),
    )
    total = F.col(spec.first_component) + F.col(spec.second_component)
    return found.withColumn(spec.member_total, total).select(
        "season", "week", "player_id", *TEXTS, *(name for name in PLAYER_LINES.fieldNames() if name in MEASURES), spec.member_total, "versions"
    )

"""Threshold findings per slice and the capped list of insight bullets.

Each rule looks only at the single most extreme non-NULL row of its slice
(a top-1 ranking) and fires when that row passes an inclusive threshold,
so a slice yields at most one finding per rule.  All slices are evaluated
in one plan; nothing is fetched to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.functions.formatting import fixed_text, percent_text, text_or_none
from slicewise.operators.rankings import rank_slices
from slicewise.spec import FOOTBALL, SliceSpec

# Finding sentences as printed in the weekly report, in rule order.  The
# placeholders are team, opponent and the formatted value (plus the leader's
# name for dependency).
FINDING_TEMPLATES = {
    "dependency": "**%s** had high dependency vs %s (%s of offense via %s).",
    "pass_heavy": "**%s** was pass-heavy vs %s (pass share %s).",
    "run_heavy": "**%s** leaned run-heavy vs %s (pass share %s).",
    "consistent": "**%s** has been very consistent over the last 3 weeks (stddev %s yards).",
}
RULE_ORDER = ["dependency", "pass_heavy", "run_heavy", "consistent"]
MAX_BULLETS = 3


def _top1(df: DataFrame, ranking: str, columns: list[str], spec: SliceSpec) -> DataFrame:
    return rank_slices(df, ranking, 1, columns, spec).drop("rank")


def dependency_sentence(spec: SliceSpec = FOOTBALL) -> Column:
    """The dependency finding of a row, NULL below the threshold."""
    sentence = F.format_string(
        FINDING_TEMPLATES["dependency"],
        text_or_none(F.col("team")),
        text_or_none(F.col("opponent")),
        percent_text(F.col("top_player_share")),
        text_or_none(F.col("top_player_name")),
    )
    return F.when(F.col("top_player_share") >= spec.dependency_share, sentence)


def pass_share_sentence(rule: str, spec: SliceSpec = FOOTBALL) -> Column:
    """The pass-heavy or run-heavy finding of a row, NULL where its pass share is not that extreme."""
    fires = (
        F.col("pass_share") >= spec.pass_heavy_share
        if rule == "pass_heavy"
        else F.col("pass_share") <= spec.run_heavy_share
    )
    sentence = F.format_string(
        FINDING_TEMPLATES[rule], text_or_none(F.col("team")), text_or_none(F.col("opponent")), percent_text(F.col("pass_share"))
    )
    return F.when(fires, sentence)


def consistent_sentence(spec: SliceSpec = FOOTBALL) -> Column:
    """The consistency finding of a row, NULL above the threshold; printed with one decimal."""
    sentence = F.format_string(
        FINDING_TEMPLATES["consistent"], text_or_none(F.col("team")), fixed_text(F.col("rolling_std_total_yards"), 1)
    )
    return F.when(F.col("rolling_std_total_yards") <= spec.consistent_deviation, sentence)


def _fired(top: DataFrame, sentence: Column) -> DataFrame:
    return top.withColumn("finding", sentence).where(F.col("finding").isNotNull())


def dependency_finding(insights: DataFrame, spec: SliceSpec = FOOTBALL) -> DataFrame:
    """Slices whose highest leader share is at least the dependency threshold."""
    top = _top1(insights, "dependency", ["team", "opponent", "top_player_share", "top_player_name"], spec)
    return _fired(top, dependency_sentence(spec))


def pass_heavy_finding(insights: DataFrame, spec: SliceSpec = FOOTBALL) -> DataFrame:
    """Slices whose highest pass share is at least the pass-heavy threshold."""
    return _fired(_top1(insights, "pass_heavy", ["team", "opponent", "pass_share"], spec), pass_share_sentence("pass_heavy", spec))


def run_heavy_finding(insights: DataFrame, spec: SliceSpec = FOOTBALL) -> DataFrame:
    """Slices whose lowest pass share is at most the run-heavy threshold.

    The sentence prints the pass share, not a run share.
    """
    return _fired(_top1(insights, "run_heavy", ["team", "opponent", "pass_share"], spec), pass_share_sentence("run_heavy", spec))


def consistent_finding(volatility: DataFrame, spec: SliceSpec = FOOTBALL) -> DataFrame:
    """Slices whose lowest rolling deviation is at most the consistency threshold.

    The deviation is compared as stored.
    """
    return _fired(_top1(volatility, "consistency", ["team", "rolling_std_total_yards"], spec), consistent_sentence(spec))


def insight_bullets(
    insights: DataFrame | None,
    volatility: DataFrame | None,
    spec: SliceSpec = FOOTBALL,
    limit: int = MAX_BULLETS,
) -> DataFrame | None:
    """The first ``limit`` fired findings of each slice, in rule order.

    With all four rules firing, the consistency finding is the one cut.  Rules whose table is
    missing are skipped, as the report skips them.
    """
    found = {}
    if insights is not None:
        found |= {
            "dependency": dependency_finding(insights, spec),
            "pass_heavy": pass_heavy_finding(insights, spec),
            "run_heavy": run_heavy_finding(insights, spec),
        }
    if volatility is not None:
        found["consistent"] = consistent_finding(volatility, spec)
    if not found:
        return None
    # A rule fires at most once per slice, so the rules are joined side by side.
    frames = [
        frame.select(*spec.slice_keys, F.struct(F.lit(rule).alias("rule"), "team", "finding").alias(rule))
        for rule, frame in found.items()
    ]
    slices = reduce(lambda left, right: left.join(right, spec.slice_keys, "full"), frames)
    fired = F.slice(F.array_compact(F.array(*(rule for rule in RULE_ORDER if rule in found))), 1, limit)
    return slices.select(*spec.slice_keys, F.posexplode(fired).alias("at", "fired")).select(
        *spec.slice_keys, (F.col("at") + 1).alias("position"), "fired.*"
    )

"""Per-slice Markdown reports, assembled as one Spark plan for all slices.

Each table's rows enter all of its boards at once and one window ranks them, so a board costs no
scan of its own.  What is left, at most five rows a board and slice, is gathered into one row per
slice.  Those rows are joined to the requested slices and put into words.  A report has under 50
lines however large the tables grow.

A report opens with the slice and the number of teams that played.  Boards are
Markdown tables: yards gained, then (with insights) how much teams passed and
how much they owed to one player, then (with volatility) who was steady.  What
the rules found stands between the first board and the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.formatting import fixed_text, text_or_none
from slicewise.operators.insights import MAX_BULLETS, consistent_sentence, dependency_sentence, pass_share_sentence
from slicewise.operators.rankings import SLICE_RANKINGS, rank_slices
from slicewise.spec import FOOTBALL, SliceSpec

BOARD_SIZE = 5


def _boards(df: DataFrame, rankings: Sequence[str], cells: Sequence[Column], sentences: dict[str, Column], spec: SliceSpec) -> DataFrame:
    """One row per slice: the table lines of each ranking, and the finding of its first row.

    The columns are named after the ranking, ``<ranking>_finding`` for the latter.
    """

    def entry(ranking: str) -> Column:
        required, value_of, descending = SLICE_RANKINGS[ranking]
        value = value_of().cast("double")
        enters = F.lit(True) if required is None else F.col(required).isNotNull()
        return F.when(enters, F.struct(F.lit(ranking).alias("board"), (-value if descending else value).alias("order")))

    entered = df.withColumn("entry", F.explode(F.array_compact(F.array(*map(entry, rankings)))))
    keys = [F.col(name) for name in spec.slice_keys]
    order = Window.partitionBy(*keys, "entry.board").orderBy(*(F.col(c).asc_nulls_last() for c in ("entry.order", spec.group, spec.counterpart)))
    ranked = entered.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BOARD_SIZE)
    gathered = []
    for ranking, own in zip(rankings, cells):
        on_board = F.col("entry.board") == ranking
        row = F.concat_ws(" | ", F.col("rank").cast("string"), text_or_none(F.col("team")), text_or_none(F.col("opponent")), own)
        line = F.concat(F.lit("| "), row, F.lit(" |"))
        gathered.append(F.array_sort(F.collect_list(F.when(on_board, F.struct("rank", line.alias("line")))))["line"].alias(ranking))
        if ranking in sentences:
            gathered.append(F.max(F.when(on_board & (F.col("rank") == 1), sentences[ranking])).alias(f"{ranking}_finding"))
    return ranked.groupBy(*keys).agg(*gathered)


def _texts(*lines: str) -> Column:
    return F.array(*map(F.lit, lines)) if lines else F.array().cast("array<string>")


def _section(rows: Column, title: str, *heads: str, empty: Sequence[str] = ()) -> Column:
    """A titled Markdown table; other lines, or none, for a slice without rows."""
    heads = ("", "Team", "Against", *heads)
    heading = _texts("", title, "", "| " + " | ".join(heads) + " |", "|" + " --- |" * len(heads))
    return F.when(F.size(rows) > 0, F.concat(heading, rows)).otherwise(_texts(*empty))


def weekly_reports(
    slices: DataFrame,
    team_weeks: DataFrame,
    insights: DataFrame | None = None,
    volatility: DataFrame | None = None,
    spec: SliceSpec = FOOTBALL,
) -> DataFrame:
    """One ``(season, week, report)`` row per requested slice, empty slices included."""
    keys = spec.slice_keys
    slices = slices.select(*keys).distinct()

    def requested(df: DataFrame) -> DataFrame:
        return df.join(slices, keys, "left_semi")

    team_weeks = requested(team_weeks)
    yards = F.coalesce(F.col("team_total_yards").cast("string"), F.lit(""))
    told = slices.join(team_weeks.groupBy(*keys).agg(F.countDistinct("team").alias("teams")), keys, "left")
    told = told.join(_boards(team_weeks, ["top_offenses"], [yards], {}, spec), keys, "left")
    title = F.format_string(
        "# %d, week %d: %d teams", F.col(spec.cycle), F.col(spec.period), F.coalesce("teams", F.lit(0).cast("bigint"))
    )
    parts = [F.array(title), _section(F.col("top_offenses"), "## Yards gained", "Yards")]
    findings, boards = [], []
    if insights is not None:
        share = fixed_text(F.col("pass_share"), 2)
        owed = F.concat_ws(
            " | ",
            text_or_none(F.col("top_player_name")),
            fixed_text(F.col("top_player_share"), 2),
            F.concat_ws(" / ", F.col("top_player_yards").cast("string"), F.col("team_total_yards").cast("string")),
        )
        sentences = {
            "dependency": dependency_sentence(spec),
            "pass_heavy": pass_share_sentence("pass_heavy", spec),
            "run_heavy": pass_share_sentence("run_heavy", spec),
        }
        told = told.join(_boards(requested(insights), ["pass_heavy", "run_heavy", "dependency"], [share, share, owed], sentences, spec), keys, "left")
        findings += [F.col(f"{rule}_finding") for rule in sentences]
        boards += [
            _section(F.col("pass_heavy"), "## Passed the most", "Passing"),
            _section(F.col("run_heavy"), "## Ran the most", "Passing"),
            _section(F.col("dependency"), "## Owed most to one player", "Player", "Share", "Yards"),
        ]
    if volatility is not None:
        deviation = fixed_text(F.col("rolling_std_total_yards"), 1)
        volatility = requested(volatility)
        pairs = volatility.select(*spec.group_keys, "rolling_std_total_yards").join(team_weeks.select(*spec.matchup_keys), spec.group_keys)
        told = told.join(_boards(pairs, ["consistency"], [deviation], {}, spec), keys, "left")
        # The finding looks at every deviation, also those without a team-week.
        steadiest = F.min_by(F.struct("team", "rolling_std_total_yards"), F.struct("rolling_std_total_yards", "team"))
        steadiest = volatility.where("rolling_std_total_yards is not null").groupBy(*keys).agg(steadiest.alias("steadiest")).select(*keys, "steadiest.*")
        told = told.join(steadiest.select(*keys, consistent_sentence(spec).alias("consistent_finding")), keys, "left")
        findings.append(F.col("consistent_finding"))
        boards.append(
            _section(
                F.col("consistency"), "## Steadiest", "Deviation",
                empty=("", "## Steadiest", "", "No team has played two weeks to compare."),
            )
        )
    if findings:
        bullets = F.slice(F.array_compact(F.array(*findings)), 1, MAX_BULLETS)
        listed = F.concat(_texts("", "## Worth a look", ""), F.transform(bullets, lambda bullet: F.concat(F.lit("* "), bullet)))
        parts.append(F.when(F.size(bullets) > 0, listed).otherwise(_texts()))
    return told.select(*keys, F.array_join(F.concat(*parts, *boards), "\n").alias("report"))


def consistency_board(
    volatility: DataFrame, team_weeks: DataFrame, k: int = BOARD_SIZE, spec: SliceSpec = FOOTBALL
) -> DataFrame:
    """Lowest deviations per slice, with the opponent recovered from team-weeks.

    Inner join on season, week and team: volatility rows without a team-week
    drop out, and a team stored twice in both tables gives four pairs.
    """
    pairs = volatility.select(*spec.group_keys, "rolling_std_total_yards").join(
        team_weeks.select(*spec.matchup_keys), spec.group_keys, "inner"
    )
    return rank_slices(pairs, "consistency", k, ["team", "opponent", "rolling_std_total_yards"], spec)

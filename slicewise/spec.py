"""Names, bounds and thresholds shared by every operator.

The operators never hard-code column names: they read them from a
``SliceSpec``.  ``FOOTBALL`` is the preset for season / week / team game
statistics, which is what the stored tables in this project hold, and
``SHIPMENTS`` one for year / month / nation totals of a supply chain.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SliceSpec:
    # A slice is one (cycle, period); a series is one group through a cycle.
    cycle: str = "season"
    period: str = "week"
    group: str = "team"
    # What a group met in a period; None where groups stand alone.
    counterpart: str | None = "opponent"
    member_id: str = "player_id"
    member_name: str = "player_name"
    # Component measures and their total (total = first + second component).
    first_component: str = "passing_yards"
    second_component: str = "rushing_yards"
    member_total: str = "player_total_yards_official"
    # Loadable periods: the regular season.
    first_period: int = 1
    last_period: int = 18
    # Rolling deviation frame, in rows (current row and rows - 1 before it).
    rolling_rows: int = 3
    # Finding thresholds (inclusive).
    dependency_share: float = 0.45
    pass_heavy_share: float = 0.75
    run_heavy_share: float = 0.45
    consistent_deviation: float = 15.0

    @property
    def slice_keys(self) -> list[str]:
        return [self.cycle, self.period]

    @property
    def group_keys(self) -> list[str]:
        """Keys of one group in one slice: the join key of the marts."""
        return [self.cycle, self.period, self.group]

    @property
    def matchup_keys(self) -> list[str]:
        """Grain of the team-week table: one group against one counterpart."""
        return [self.cycle, self.period, self.group, self.counterpart]

    @property
    def series_keys(self) -> list[str]:
        return [self.cycle, self.group]


FOOTBALL = SliceSpec()

#: Monthly shipments of the nations that suppliers belong to.
SHIPMENTS = SliceSpec(
    cycle="year", period="month", group="nation", counterpart=None, member_id="supplier", member_name="supplier",
    first_component="returned_quantity", second_component="kept_quantity", member_total="total_quantity",
    first_period=1, last_period=12,
)

"""Validation jobs on small made-up inputs, checked against hand counts."""

from __future__ import annotations

from slicewise.operators.validation import feed_corrections, slice_drift
from slicewise.operators.conform import conform_player_lines

TW = "season int, week int, team string, total bigint"


def test_slice_drift_matches_copies_one_to_one(spark):
    stored = spark.createDataFrame(
        [(2030, 1, "A", 10), (2030, 1, "A", 10), (2030, 2, "A", 5), (2030, 3, "B", 1), (2030, 4, None, 7)], TW
    )
    rebuilt = spark.createDataFrame(
        [(2030, 1, "A", 10), (2030, 2, "A", 6), (2030, 4, None, 7), (2030, 5, "C", 2)], TW
    )
    got = {(r.week): (r.stored_rows, r.rebuilt_rows, r.equal_rows, r.status) for r in slice_drift(stored, rebuilt, ["season", "week"]).collect()}
    assert got == {
        1: (2, 1, 1, "differs"),
        2: (1, 1, 0, "differs"),
        3: (1, 0, 0, "stored_only"),
        4: (1, 1, 1, "same"),
        5: (0, 1, 0, "rebuilt_only"),
    }


def test_feed_corrections_count_versions(spark):
    # Made-up feed: one line re-sent unchanged, one corrected once.
    raw = spark.createDataFrame(
        [
            (2030, 1, "g", "A", "B", "p1", "10"),
            (2030, 1, "g", "A", "B", "p1", "10"),
            (2030, 1, "g", "A", "B", "p2", "20"),
            (2030, 1, "g", "A", "B", "p2", "25"),
        ],
        "season int, week int, game_id string, recent_team string, opponent_team string, player_id string, passing_yards string",
    )
    got = [(r.player_id, r.versions, r.min_total_yards, r.max_total_yards) for r in feed_corrections(conform_player_lines(raw)).collect()]
    assert got == [("p2", 2, 20, 25)]

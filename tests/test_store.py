"""Slice store: create, replace by slice, clear, rerun, insert by name, drift."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrameWriter

from slicewise.plans import store
from slicewise.plans.store import (
    SchemaDriftError,
    SliceTable,
    clear_partitions,
    replace_seasons,
    replace_slices,
    stored_columns,
)
from slicewise.sources.schemas import TEAM_WEEKS, VOLATILITY

COLS = (
    "season int, week int, team string, opponent string, team_pass_yards bigint, team_rush_yards bigint, "
    "team_receiving_yards bigint, team_pass_tds bigint, team_rush_tds bigint, team_receiving_tds bigint, "
    "team_total_yards bigint"
)


def _rows(spark, rows):
    # Made-up team-week rows: (season, week, team, opponent, pass yards, rush yards).
    return spark.createDataFrame([(s, w, t, o, p, r, 0, 0, 0, 0, p + r) for s, w, t, o, p, r in rows], COLS)


def _content(spark, table):
    return sorted(tuple(r) for r in table.read(spark).select("season", "week", "team", "team_total_yards").collect())


@pytest.fixture()
def table(scratch):
    return SliceTable(f"{scratch}/team_weeks", TEAM_WEEKS, ("season", "week"), "team_weeks")


def test_create_when_missing_then_replace_only_requested_slices(spark, table):
    assert table.read(spark).count() == 0
    first = _rows(spark, [(2030, 1, "A", "B", 10, 5), (2030, 2, "A", "C", 20, 5), (2030, 3, "A", "D", 30, 5)])
    replace_slices(spark, table, first, [(2030, 1), (2030, 2), (2030, 3)])
    assert _content(spark, table) == [(2030, 1, "A", 15), (2030, 2, "A", 25), (2030, 3, "A", 35)]

    second = _rows(spark, [(2030, 2, "A", "C", 99, 1), (2030, 3, "X", "Y", 1, 1)])
    replace_slices(spark, table, second, [(2030, 2)])
    # Week 3 row of the batch is outside the request and ignored; weeks 1 and 3 stay.
    assert _content(spark, table) == [(2030, 1, "A", 15), (2030, 2, "A", 100), (2030, 3, "A", 35)]


def test_rerun_leaves_the_table_unchanged(spark, table):
    batch = _rows(spark, [(2030, 1, "A", "B", 10, 5), (2030, 2, "A", "C", 20, 5)])
    replace_slices(spark, table, batch, [(2030, 1), (2030, 2)])
    before = _content(spark, table)
    replace_slices(spark, table, batch, [(2030, 1), (2030, 2)])
    assert _content(spark, table) == before


def test_requested_slice_without_rows_is_emptied(spark, table):
    replace_slices(spark, table, _rows(spark, [(2030, 1, "A", "B", 1, 1), (2030, 2, "A", "C", 2, 2)]), [(2030, 1), (2030, 2)])
    replace_slices(spark, table, _rows(spark, [(2030, 1, "A", "B", 7, 7)]), [(2030, 1), (2030, 2)])
    assert _content(spark, table) == [(2030, 1, "A", 14)]


def test_insert_matches_columns_by_name(spark, table):
    batch = _rows(spark, [(2030, 1, "A", "B", 10, 5)])
    replace_slices(spark, table, batch, [(2030, 1)])
    reordered = batch.select("season", "week", "team", "opponent", *reversed(batch.columns[4:]))
    with pytest.raises(SchemaDriftError):
        replace_slices(spark, table, reordered, [(2030, 1)])
    assert _content(spark, table) == [(2030, 1, "A", 15)]


def test_drift_rebuild_restarts_from_the_batch(spark, table):
    replace_slices(spark, table, _rows(spark, [(2030, 1, "A", "B", 1, 1), (2030, 2, "A", "C", 2, 2)]), [(2030, 1), (2030, 2)])
    batch = _rows(spark, [(2030, 2, "Z", "Y", 5, 5)])
    drifted = batch.select("team_total_yards", *[c for c in batch.columns if c != "team_total_yards"])
    replace_slices(spark, table, drifted, [(2030, 2)], on_drift="rebuild")
    stored = stored_columns(spark, table.path)
    assert stored[0] == "team_total_yards"
    assert sorted((r.week, r.team) for r in spark.read.parquet(table.path).collect()) == [(2, "Z")]


def test_seasons_replace_and_clear(spark, scratch):
    vol = SliceTable(f"{scratch}/volatility", VOLATILITY, ("season",), "volatility")
    rows = spark.createDataFrame([(2029, 1, "A", 1.0), (2030, 1, "A", 2.0)], "season int, week int, team string, rolling_std_total_yards double")
    replace_seasons(spark, vol, rows, [2029, 2030])
    replace_seasons(spark, vol, rows.where("season = 2029").selectExpr("season", "week", "team", "3.0 as rolling_std_total_yards"), [2029])
    assert sorted(tuple(r) for r in vol.read(spark).collect()) == [(2029, 1, "A", 3.0), (2030, 1, "A", 2.0)]
    clear_partitions(spark, vol, [(2030,)])
    assert [r.season for r in vol.read(spark).collect()] == [2029]


def test_random_reloads_match_a_python_model(spark, table):
    # Made-up reload sequence: each step replaces some requested slices with fresh rows,
    # sometimes with no rows for a requested slice, sometimes repeating an earlier step.
    rng = random.Random(3)
    model: dict[tuple, list] = {}
    steps = []
    for _ in range(6):
        requested = sorted({(2030, rng.randint(1, 5)) for _ in range(rng.randint(1, 3))})
        rows = [
            (s, w, rng.choice("ABC"), rng.choice("XYZ"), rng.randint(0, 50), rng.randint(-5, 50))
            for s, w in requested
            if rng.random() < 0.8
            for _ in range(rng.randint(1, 3))
        ]
        steps.append((requested, rows))
    steps.append(steps[2])
    for requested, rows in steps:
        replace_slices(spark, table, _rows(spark, rows), requested)
        for key in requested:
            model[key] = sorted((s, w, t, p + r) for s, w, t, _o, p, r in rows if (s, w) == key)
        expected = sorted(row for rows_of_slice in model.values() for row in rows_of_slice)
        assert _content(spark, table) == expected


def test_a_write_does_not_sort_the_rows_of_its_tasks(spark, table, monkeypatch):
    insert, plans = DataFrameWriter.insertInto, []

    def explained(writer, name, overwrite=None):
        writer._df.createOrReplaceTempView("written_rows")
        plans.append(spark.sql(f"EXPLAIN INSERT OVERWRITE TABLE {name} SELECT * FROM written_rows").first()[0])
        insert(writer, name, overwrite)

    monkeypatch.setattr(DataFrameWriter, "insertInto", explained)
    replace_slices(spark, table, _rows(spark, [(2030, 1, "ARC", "BAY", 10, 5)]), [(2030, 1)])
    assert len(plans) == 1 and "WriteFiles" in plans[0] and "Sort" not in plans[0]


def test_a_task_writes_more_slices_than_it_keeps_open(spark, table, monkeypatch):
    monkeypatch.setattr(store, "OPEN_SLICES", 2)
    rows = [(2030, week, team, "BAY", week, 5) for team in ("ARC", "COL", "DEN") for week in range(1, 8)]
    replace_slices(spark, table, _rows(spark, rows).coalesce(1), [(2030, week) for week in range(1, 8)])
    assert _content(spark, table) == sorted((2030, week, team, week + 5) for _, week, team, *_ in rows)

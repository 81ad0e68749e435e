"""Streaming ingest: late arrivals, re-sends, corrections, restart after a stop."""

from __future__ import annotations

from pyspark.sql import functions as F

from slicewise.operators.conform import conform_player_lines, new_player_lines
from slicewise.operators.metrics import team_week_metrics
from slicewise.plans.warehouse import Warehouse
from slicewise.sources.schemas import RAW_PLAYER_STATS
from slicewise.streaming import ingest_player_lines, merge_new_lines
from tests.example import raw_lines
from tests.test_plans import plan_of


def _land(spark, frame, landing):
    # Lines are landed with the feed's full column set; columns the example lacks stay NULL.
    full = frame.select(
        *[
            (F.col(f.name) if f.name in frame.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in RAW_PLAYER_STATS.fields
        ]
    )
    full.write.mode("append").parquet(landing)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_stream_equals_batch_load_and_survives_a_restart(spark, scratch):
    raw = raw_lines(spark)
    early = raw.where("week <= 2")
    # Made-up late arrivals: an exact re-send of a week-1 line and a correction of a week-2 line.
    late = raw.where("week > 2").unionByName(raw.where("week = 1 and player_display_name = 'Ames'"))
    correction = raw.where("week = 2 and player_display_name = 'Ash'").withColumn("rushing_yards", F.lit("85"))
    landing, wh, ckpt = f"{scratch}/landing", Warehouse(f"{scratch}/wh"), f"{scratch}/checkpoint"

    _land(spark, early, landing)
    ingest_player_lines(spark, landing, wh, ckpt, update_team_weeks=True, max_files_per_trigger=2).awaitTermination()
    assert wh.player_lines.read(spark).count() == conform_player_lines(early).count()

    # The first run has stopped; more lines land and the stream restarts from its checkpoint.
    _land(spark, late, landing)
    _land(spark, correction, landing)
    _land(spark, early, landing)
    ingest_player_lines(spark, landing, wh, ckpt, update_team_weeks=True, max_files_per_trigger=2).awaitTermination()

    everything = raw.unionByName(correction)
    expected_lines = conform_player_lines(everything)
    stored = wh.player_lines.read(spark)
    assert _rows(stored) == _rows(expected_lines.select(*stored.columns))
    assert _rows(wh.team_weeks.read(spark)) == _rows(team_week_metrics(expected_lines))
    arc2 = wh.team_weeks.read(spark).where("week = 2 and team = 'ARC'").first()
    assert arc2.team_rush_yards == 80 + 85


def test_replayed_batch_adds_nothing(spark, scratch):
    wh = Warehouse(scratch)
    batch = raw_lines(spark)
    merge_new_lines(spark, batch, wh, update_team_weeks=True)
    before = (_rows(wh.player_lines.read(spark)), _rows(wh.team_weeks.read(spark)))
    merge_new_lines(spark, batch, wh, update_team_weeks=True)
    assert (_rows(wh.player_lines.read(spark)), _rows(wh.team_weeks.read(spark))) == before


def test_merge_shuffles_each_line_once_and_sorts_none(spark):
    raw = raw_lines(spark)
    stored = conform_player_lines(raw.where("week <= 2"))
    stored = spark.createDataFrame(stored.collect(), stored.schema)
    fresh = new_player_lines(raw.unionByName(raw), stored)
    tree = plan_of(fresh).split("\n\n")[0]
    assert tree.count("Exchange") == 1 and "Join" not in tree and "Sort" not in tree
    assert _rows(fresh) == _rows(conform_player_lines(raw.where("week > 2")))

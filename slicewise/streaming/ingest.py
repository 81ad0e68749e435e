"""Structured Streaming ingest of raw player lines into the stored tables.

Lines arrive in delivery order and may arrive weeks late; exact re-sends
must be stored once however far apart they arrive.  A watermark would drop
the state needed for that, and unbounded ``dropDuplicates`` state would
grow with the whole history.  Instead the stored player table itself is the
de-duplication state: each micro-batch (``foreachBatch``)

1. conforms its lines (weeks 1..18, yards parsed);
2. reads the stored rows of the slices it touches (partition pruning keeps
   this to those slices) and groups both by every column, which leaves each
   line once and shows which are not stored yet;
3. appends those lines to the player table, in few files for each slice;
4. optionally recomputes the team-week sums of the touched slices from the
   stored lines and replaces those slices.

Every step is idempotent, so a micro-batch replayed after a stop (the
checkpoint records offsets only once the batch finished) neither loses nor
repeats arrivals.  A late correction is a line with other yardage: it is
stored beside the original and both count in the sums.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slicewise.operators.conform import comparing_tasks, new_player_lines, requested_lines
from slicewise.operators.metrics import team_week_metrics
from slicewise.plans.loads import report_refused
from slicewise.plans.store import ensure_table, replace_slices, slice_filter
from slicewise.plans.warehouse import Warehouse
from slicewise.sources.deliveries import read_deliveries
from slicewise.sources.schemas import RAW_PLAYER_STATS


def merge_new_lines(spark: SparkSession, batch: DataFrame, wh: Warehouse, update_team_weeks: bool) -> list[tuple[int, int]]:
    """Store the batch's lines that are not stored yet; returns the touched slices."""
    asked = requested_lines(batch)
    touched = sorted(tuple(r) for r in asked.distinct().collect())
    if not touched:
        return []
    table = wh.player_lines
    stored = table.read(spark).where(slice_filter(["season", "week"], touched))
    fresh = new_player_lines(batch, stored, comparing_tasks(asked, stored))
    ensure_table(spark, table, fresh)
    target = spark.table(table.name).columns
    # Few files for each slice, since every later batch of the slice reads them.
    fresh.select(*target).hint("rebalance", "season", "week").write.insertInto(table.name)
    if update_team_weeks:
        stored_lines = table.read(spark).where(slice_filter(["season", "week"], touched))
        replace_slices(spark, wh.team_weeks, team_week_metrics(stored_lines), touched)
    return touched


def ingest_player_lines(
    spark: SparkSession,
    source: str,
    wh: Warehouse,
    checkpoint: str,
    update_team_weeks: bool = False,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream over landed Parquet files at ``source``.

    The stream only says which files have arrived.  Each is then read by its own columns, as in a
    batch load, and refused and reported if it has no week column.  ``available_now`` drains
    everything landed so far and stops (a scheduled run); otherwise the query
    keeps polling for new files.
    """
    reader = spark.readStream.schema(RAW_PLAYER_STATS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source).select("_metadata.file_path")

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        files = [unquote(row.file_path) for row in batch.distinct().collect()]
        found = read_deliveries(session, files, RAW_PLAYER_STATS, "week", source)
        report_refused(session, wh, found.refused)
        if found.lines is not None:
            merge_new_lines(session, found.lines, wh, update_team_weeks)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


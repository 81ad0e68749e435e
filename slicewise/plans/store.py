"""Stored tables that are reloaded one slice (or one season) at a time.

A ``SliceTable`` is a Parquet table at an explicit location, partitioned by
its slice columns and registered in the session catalog.  Reloading slices:

* restricts the batch to the requested slices, so a stray row can never
  touch another slice;
* inserts by column name (the batch is projected onto the stored column
  order; ``insertInto`` alone is positional);
* overwrites with ``partitionOverwriteMode=dynamic`` set on the session for
  the duration of the write, so every other slice stays;
* keeps the files of several slices open in a task, also set for the duration
  of the write; otherwise each task sorts its rows by slice, holding them all;
* clears requested slices that received no rows with a static
  ``INSERT OVERWRITE ... PARTITION`` (a dynamic overwrite without rows would
  leave the old slice in place).

A rerun with the same batch leaves the table unchanged.  When the batch's
ordered column names differ from the stored ones, ``on_drift='error'``
(default) refuses the write and ``on_drift='rebuild'`` discards the stored
table and restarts it from the batch alone.

Requested slices come from the request; which of them hold rows is listed from
storage, so slices that another application wrote count too.  A dynamic
overwrite leaves the files of slices without rows in place, and that shows
which to clear: the batch is computed once and never cached.  Plain Parquet is
not transactional across tables; a stopped run is repaired by rerunning it
(see ``loads``).
"""

from __future__ import annotations

import contextlib
import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Slices that one task writes side by side; it sorts by slice, in memory, only the rows of any further ones.
OPEN_SLICES = 64


class SchemaDriftError(ValueError):
    """A batch's ordered column names differ from the stored table's."""


@dataclass(frozen=True)
class SliceTable:
    path: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ("season", "week")
    label: str = "table"

    @property
    def name(self) -> str:
        """Session catalog name, unique per location."""
        digest = hashlib.sha1(self.path.encode()).hexdigest()[:10]
        return f"slicewise_{self.label}_{digest}"

    @property
    def data_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name not in self.partition_by]

    def read(self, spark: SparkSession) -> DataFrame:
        """The stored rows with the declared schema; empty when nothing is stored yet."""
        return read_or_empty(spark, self.path, self.schema)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet at ``path`` with ``schema``, or an empty frame when nothing is there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        df = spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Schema of the data stored at ``path`` (partition columns last), or None."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        # The second condition is that of a folder without files.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def stored_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Column names of the data stored at ``path`` (partition columns last), or None."""
    schema = stored_schema(spark, path)
    return None if schema is None else schema.fieldNames()


def _ddl(schema: T.StructType, partition_by: Sequence[str]) -> str:
    data = [f for f in schema.fields if f.name not in partition_by]
    parts = [schema[p] for p in partition_by]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*data, *parts])


def _register(spark: SparkSession, table: SliceTable, schema: T.StructType, has_data: bool) -> None:
    """Register the location in the session catalog once per session.

    Over existing data the partitions are recovered, so a catalog that tracks
    partitions (such as a Hive metastore) sees every stored slice.
    """
    if spark.catalog.tableExists(table.name):
        return
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table.name} ({_ddl(schema, table.partition_by)}) "
        f"USING parquet PARTITIONED BY ({', '.join(table.partition_by)}) "
        f"LOCATION '{table.path}'"
    )
    if has_data:
        spark.catalog.recoverPartitions(table.name)


@contextlib.contextmanager
def _session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _open_slices(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Within it, a task writes its slices side by side instead of sorting its rows by slice."""
    return _session_conf(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_SLICES))


def slice_filter(partition_by: Sequence[str], keys: Iterable[tuple]) -> Column:
    """A predicate selecting the given partition key tuples; prunes partitions at the scan."""
    keys = sorted(set(tuple(k) for k in keys))
    if not keys:
        return F.lit(False)
    if len(partition_by) == 1:
        return F.col(partition_by[0]).isin([k[0] for k in keys])
    head, rest = partition_by[0], partition_by[1:]
    by_head: dict = {}
    for k in keys:
        by_head.setdefault(k[0], []).append(k[1:])
    return reduce(
        lambda a, b: a | b,
        [(F.col(head) == h) & slice_filter(rest, tails) for h, tails in sorted(by_head.items())],
    )


def ensure_table(
    spark: SparkSession, table: SliceTable, batch: DataFrame | None = None, on_drift: str = "error"
) -> str:
    """Register the table, creating it from the batch's schema when missing.

    Returns ``'created'`` for a new table, ``'rebuild'`` when the stored table
    was discarded because of drift and must be rewritten from the batch alone,
    and ``'stored'`` otherwise.
    """
    if spark.catalog.tableExists(table.name):
        # Registered earlier in this session: every write since went through
        # this module, so the catalog schema is current and no listing is needed.
        schema = spark.table(table.name).schema
        registered = True
    else:
        schema = stored_schema(spark, table.path)
        registered = False
        if schema is None:
            _register(spark, table, batch.schema if batch is not None else table.schema, has_data=False)
            return "created"
    if batch is not None:
        stored_data = [c for c in schema.fieldNames() if c not in table.partition_by]
        batch_data = [c for c in batch.columns if c not in table.partition_by]
        if stored_data != batch_data:
            if on_drift != "rebuild":
                raise SchemaDriftError(
                    f"{table.path}: stored columns {stored_data} differ from batch columns {batch_data}"
                )
            return "rebuild"
    if not registered:
        _register(spark, table, schema, has_data=True)
    return "stored"


def rebuild(spark: SparkSession, table: SliceTable, batch: DataFrame) -> None:
    """Discard everything stored and restart the table from ``batch`` alone."""
    spark.sql(f"DROP TABLE IF EXISTS {table.name}")
    with _open_slices(spark):
        batch.write.mode("overwrite").partitionBy(*table.partition_by).parquet(table.path)
    _register(spark, table, spark.read.parquet(table.path).schema, has_data=True)


def replace_partitions(
    spark: SparkSession,
    table: SliceTable,
    batch: DataFrame,
    keys: Iterable[tuple],
    on_drift: str = "error",
) -> None:
    """Make the requested partitions hold exactly the batch's rows for them.

    ``keys`` are partition value tuples in ``table.partition_by`` order.  Batch
    rows outside them are ignored; requested partitions without batch rows end
    empty; all other partitions stay as they are.
    """
    keys = sorted(set(tuple(k) for k in keys))
    # Rebalance by slice: each slice is written by few tasks (few files), and
    # AQE splits a hot slice across tasks instead of sending it to one.
    batch = batch.where(slice_filter(table.partition_by, keys)).hint("rebalance", *table.partition_by)
    state = ensure_table(spark, table, batch, on_drift)
    if state == "rebuild":
        rebuild(spark, table, batch)
        return
    target = spark.table(table.name).columns
    missing = [c for c in target if c not in batch.columns]
    if missing:
        raise SchemaDriftError(f"{table.path}: batch lacks stored columns {missing}")
    before = stored_files(spark, table, keys)
    with _open_slices(spark), _session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        batch.select(*target).write.insertInto(table.name, overwrite=True)
    if before:
        after = stored_files(spark, table, keys)
        stale = [key for key in before if before[key] == after.get(key)]
        clear_partitions(spark, table, stale)


def stored_files(spark: SparkSession, table: SliceTable, keys: Sequence[tuple]) -> dict[tuple, set[str]]:
    """Files of those of the given partitions that are in storage, whoever wrote them."""
    if not keys:
        return {}
    folders = (f"{name}={{{','.join(str(value) for value in sorted(set(values)))}}}" for name, values in zip(table.partition_by, zip(*keys)))
    try:
        files = spark.read.schema(table.schema).parquet("/".join([table.path, *folders])).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    found = defaultdict(set)
    for file in files:
        values = dict(part.split("=", 1) for part in file.split("/") if "=" in part)
        found[tuple(int(values[name]) for name in table.partition_by)].add(file)
    return {key: found[key] for key in keys if key in found}


def clear_partitions(spark: SparkSession, table: SliceTable, keys: Iterable[tuple]) -> None:
    """Empty the given partitions with a static partition overwrite.

    The emptied partitions are then dropped from the catalog (the table is
    external, so dropping touches metadata only), keeping the catalog's
    partition list equal to the partitions that hold rows.
    """
    schema = spark.table(table.name).schema
    data = T.StructType([f for f in schema.fields if f.name not in table.partition_by])
    view = f"{table.name}_nothing"
    spark.createDataFrame([], data).createOrReplaceTempView(view)
    columns = ", ".join(f"`{f.name}`" for f in data.fields)
    for key in keys:
        spec = ", ".join(f"{p}={int(v)}" for p, v in zip(table.partition_by, key))
        spark.sql(f"INSERT OVERWRITE TABLE {table.name} PARTITION ({spec}) SELECT {columns} FROM {view}")
        spark.sql(f"ALTER TABLE {table.name} DROP IF EXISTS PARTITION ({spec})")
    spark.catalog.dropTempView(view)


def replace_slices(
    spark: SparkSession,
    table: SliceTable,
    batch: DataFrame,
    slices: Iterable[tuple[int, int]],
    on_drift: str = "error",
) -> None:
    """Replace whole (season, week) slices; see ``replace_partitions``."""
    replace_partitions(spark, table, batch, slices, on_drift)


def replace_seasons(
    spark: SparkSession, table: SliceTable, batch: DataFrame, seasons: Iterable[int], on_drift: str = "error"
) -> None:
    """Replace whole seasons of a table partitioned by season only."""
    replace_partitions(spark, table, batch, [(int(s),) for s in seasons], on_drift)


def write_text_slices(reports: DataFrame, path: str, partition_by: Sequence[str] = ("season", "week")) -> None:
    """Write one text file per slice, replacing only the slices present in ``reports``.

    ``reports`` holds the partition columns and one string column; each slice
    has one row, so each slice becomes exactly one file.
    """
    (
        reports.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .text(path)
    )


def read_text_slices(spark: SparkSession, path: str, column: str = "report") -> DataFrame:
    """Whole texts written by ``write_text_slices``, one row per slice."""
    return (
        spark.read.text(path, wholetext=True).select("season", "week", F.regexp_replace("value", "\n$", "").alias(column))
    )

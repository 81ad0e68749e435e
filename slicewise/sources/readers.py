"""Readers for landed feed files and stored tables.

Every reader declares its schema, so no job depends on inference and a
missing column is detected while the plan is built, not halfway through a
run.  Readers return lazy DataFrames; filters applied later are pushed into
the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from slicewise.sources import schemas
from slicewise.sources.deliveries import Deliveries, read_deliveries, typed


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` landed as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _read_declared(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with the columns of all its files, in their declared types.

    Deliveries may differ in their columns, so the footers of all files are
    merged.  A column that no file has is left out, so conformance can default
    or reject it; a column the declaration does not know keeps its type.
    """
    return typed(spark.read.option("mergeSchema", "true").parquet(path), declared)


def player_deliveries(spark: SparkSession, path: str) -> Deliveries:
    """All player line files at ``path``, each by its own columns; files without ``week`` are refused."""
    files = spark.read.parquet(path).inputFiles()
    # The path of a single file is no folder that partition folders could start in.
    root = None if len(files) == 1 and files[0].endswith(path) else path
    return read_deliveries(spark, files, schemas.RAW_PLAYER_STATS, "week", root)


def read_raw_player_stats(spark: SparkSession, path: str) -> DataFrame:
    """Raw per-player game lines.  Fails when any file of the feed has no ``week`` column."""
    found = player_deliveries(spark, path)
    if found.refused or found.lines is None:
        raise ValueError(f"player stats have no 'week' column: {', '.join(found.refused) or path}")
    return found.lines


def read_raw_schedule(spark: SparkSession, path: str) -> DataFrame:
    """Raw fixture list."""
    return _read_declared(spark, path, schemas.RAW_SCHEDULE)


def read_load_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LOAD_REQUESTS).parquet(path)


_STORED = {
    "stored_team_weeks": schemas.TEAM_WEEKS,
    "stored_insights": schemas.INSIGHTS,
    "stored_volatility": schemas.VOLATILITY,
    "team_weeks": schemas.TEAM_WEEKS,
    "insights": schemas.INSIGHTS,
    "volatility": schemas.VOLATILITY,
    "player_lines": schemas.PLAYER_LINES,
    "games": schemas.GAMES,
}


def read_stored(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A stored table (``team_weeks``, ``insights``, ``volatility`` ...) with its declared schema."""
    return spark.read.schema(_STORED[kind]).parquet(path)

"""Folders for intermediate tables, shared by the driver and all executors."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession, purpose: str) -> str:
    """An unused folder name under the session's checkpoint directory."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame written as Parquet and read back, which cuts its lineage and fixes its rows."""
    path = new_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per session, for clusters that lack it."""
    package = Path(__file__).parents[1]
    name = f"{package.name}-workers.zip"
    if any(os.path.basename(path) == name for path in spark.sparkContext.listFiles):
        return
    archive = os.path.join(tempfile.mkdtemp(), name)
    with zipfile.ZipFile(archive, "w") as packed:
        for source in sorted(package.rglob("*.py")):
            packed.write(source, source.relative_to(package.parent))
    spark.sparkContext.addPyFile(archive)

"""Session settings the jobs are designed around.

The library never changes session settings behind a caller's back (the
exceptions are ``partitionOverwriteMode`` and ``maxConcurrentOutputFileWriters``,
set and restored around each slice write).  ``builder`` returns a
``SparkSession.Builder`` with the settings a large cluster run should use;
callers add master, resources and ``spark.checkpoint.dir`` (a shared folder) as
their cluster requires.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_SETTINGS = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed ones,
    # and turn joins into broadcasts only when a side is measured to be small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Start wide; AQE coalesces down to the advisory size.
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def settings(overrides: dict[str, str] | None = None) -> dict[str, str]:
    """``CLUSTER_SETTINGS`` with ``overrides`` applied."""
    return {**CLUSTER_SETTINGS, **(overrides or {})}


def builder(app_name: str = "slicewise", overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """A session builder with ``CLUSTER_SETTINGS`` plus ``overrides``."""
    b = SparkSession.builder.appName(app_name)
    for key, value in settings(overrides).items():
        b = b.config(key, value)
    return b

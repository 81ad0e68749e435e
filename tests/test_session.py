"""Cluster session settings."""

from __future__ import annotations

from slicewise.session import CLUSTER_SETTINGS, settings


def test_settings_enable_adaptive_execution_and_take_overrides():
    merged = settings({"spark.sql.shuffle.partitions": "64"})
    assert merged["spark.sql.adaptive.enabled"] == "true"
    assert merged["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert merged["spark.sql.shuffle.partitions"] == "64"
    assert set(CLUSTER_SETTINGS) <= set(merged)
    assert CLUSTER_SETTINGS["spark.sql.shuffle.partitions"] == "4000"

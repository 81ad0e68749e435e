"""Where a job finds its inputs: the landed feeds and stored tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicewise.sources import readers


class Inputs:
    """Lazy readers over a folder holding ``<name>.parquet`` tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return readers.table_path(self.folder, name)

    def raw_player_stats(self) -> DataFrame:
        return readers.read_raw_player_stats(self.spark, self.path("player_game_stats"))

    def raw_schedule(self) -> DataFrame:
        return readers.read_raw_schedule(self.spark, self.path("game_schedule"))

    def load_requests(self) -> DataFrame:
        return readers.read_load_requests(self.spark, self.path("load_requests"))

    def team_weeks(self) -> DataFrame:
        return readers.read_stored(self.spark, self.path("stored_team_weeks"), "team_weeks")

    def insights(self) -> DataFrame:
        return readers.read_stored(self.spark, self.path("stored_insights"), "insights")

    def volatility(self) -> DataFrame:
        return readers.read_stored(self.spark, self.path("stored_volatility"), "volatility")

"""Reports over a whole folder of stored tables."""

from __future__ import annotations

import pytest

from slicewise.plans.jobs import weekly_report
from slicewise.plans.tables import Inputs
from tests.conftest import data_folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_stored_slice_has_one_report(spark, folder):
    folder = data_folder(folder)
    slices = {tuple(row) for row in Inputs(spark, folder).team_weeks().select("season", "week").distinct().collect()}
    reports = weekly_report(spark, folder).collect()
    assert sorted((row.season, row.week) for row in reports) == sorted(slices)
    assert all(row.report.startswith(f"# {row.season}, week {row.week}: ") for row in reports)

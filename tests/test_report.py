"""Weekly report text for the hand-worked season."""

from __future__ import annotations

import pytest

from slicewise.operators.conform import conform_player_lines
from slicewise.operators.metrics import team_week_insights, team_week_metrics
from slicewise.operators.report import weekly_reports
from slicewise.operators.trends import rolling_deviation
from tests.example import raw_lines

WEEK_4 = """# 2030, week 4: 2 teams

## Yards gained

|  | Team | Against | Yards |
| --- | --- | --- | --- |
| 1 | ARC | BAY | 315 |
| 2 | BAY | ARC | 200 |

## Worth a look

* **BAY** had high dependency vs ARC (90% of offense via Birk).
* **ARC** was pass-heavy vs BAY (pass share 80%).
* **BAY** leaned run-heavy vs ARC (pass share 12%).

## Passed the most

|  | Team | Against | Passing |
| --- | --- | --- | --- |
| 1 | ARC | BAY | 0.80 |
| 2 | BAY | ARC | 0.12 |

## Ran the most

|  | Team | Against | Passing |
| --- | --- | --- | --- |
| 1 | BAY | ARC | 0.12 |
| 2 | ARC | BAY | 0.80 |

## Owed most to one player

|  | Team | Against | Player | Share | Yards |
| --- | --- | --- | --- | --- | --- |
| 1 | BAY | ARC | Birk | 0.90 | 180 / 200 |
| 2 | ARC | BAY | Ames | 0.80 | 252 / 315 |

## Steadiest

|  | Team | Against | Deviation |
| --- | --- | --- | --- |
| 1 | BAY | ARC | 0.0 |
| 2 | ARC | BAY | 15.0 |"""


@pytest.fixture(scope="module")
def marts(spark):
    lines = conform_player_lines(raw_lines(spark))
    metrics = team_week_metrics(lines)
    return metrics, team_week_insights(lines), rolling_deviation(metrics)


def _slices(spark, weeks):
    return spark.createDataFrame([(2030, w) for w in weeks], "season int, week int")


def test_full_report_text(spark, marts):
    reports = {r.week: r.report for r in weekly_reports(_slices(spark, [1, 2, 3, 4, 5]), *marts).collect()}
    assert sorted(reports) == [1, 2, 3, 4, 5]
    assert reports[4] == WEEK_4


def test_empty_slice_has_a_title_and_says_what_is_missing(spark, marts):
    text = weekly_reports(_slices(spark, [3]), *marts).first().report
    assert text == "# 2030, week 3: 0 teams\n\n## Steadiest\n\nNo team has played two weeks to compare."


def test_missing_marts_drop_their_sections(spark, marts):
    metrics = marts[0]
    text = weekly_reports(_slices(spark, [4]), metrics).first().report
    assert text.count("## ") == 1 and "Yards gained" in text
    only_volatility = weekly_reports(_slices(spark, [4]), metrics, None, marts[2]).first().report
    assert "* **BAY** has been very consistent over the last 3 weeks (stddev 0.0 yards)." in only_volatility

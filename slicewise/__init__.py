"""slicewise: period-by-period performance tables and reports on Spark.

Raw activity lines (one per member per game) are conformed, rolled up to
group-periods, enriched with mix, concentration, rolling-volatility and
period-over-period metrics, stored as Parquet tables partitioned by slice,
and served through a unified view, rankings, threshold findings and
per-slice Markdown reports.  Every step is a DataFrame transformation; only
the store, loads, jobs and streaming modules trigger Spark actions.
"""

from slicewise.spec import FOOTBALL, SliceSpec

__all__ = ["FOOTBALL", "SliceSpec"]
__version__ = "0.1.0"

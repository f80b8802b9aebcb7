"""Spark-native forecasting and model monitoring for hourly energy demand.

The package turns raw meter history, daily feature files, prediction logs,
online scoring requests and captured traffic into typed tables, trains and
applies a random-forest demand model, and compares production data
with a training baseline to report feature drift, prediction drift and
data-quality problems.

Layout:

* ``functions``  column expressions: strict parsing of dirty text, calendar
  features, path dates, prediction-line and request decoding.
* ``sources``    readers and writers for tables and the daily file layouts.
* ``operators``  reusable DataFrame operators: baseline profiles, binned
  counts, drift and quality metrics, reports, the forest, captured traffic.
* ``plans``      the jobs.  Every job takes ``(spark, tables_dir)`` and
  returns a DataFrame.
* ``streaming``  Structured Streaming versions of scoring, capture and
  monitoring.
"""

FEATURES = (
    "precip",
    "temp",
    "hour",
    "dayofmonth",
    "dayofweek",
    "dayofyear",
    "weekofyear",
    "year",
)
"""Model inputs in model order: two weather values, six calendar values."""

WEATHER = FEATURES[:2]
CALENDAR = FEATURES[2:]
LABEL = "demand"

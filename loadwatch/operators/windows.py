"""Time filters on tables: the training cutoff, monitoring windows of whole
days and trailing periods.  All compare a stored column with literals, so
Spark pushes them into Parquet scans and prunes date-partitioned folders."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_before_cutoff(df: DataFrame, ts: str, cutoff: str) -> DataFrame:
    """Rows strictly before ``cutoff`` (a row exactly at it is dropped)."""
    return df.where(F.col(ts) < F.lit(cutoff).cast(df.schema[ts].dataType))


def day_window(day: Column, start: date, end: date, closed: str = "both") -> Column:
    """Condition for a date column inside the window of whole days from
    ``start`` to ``end``.  ``closed="both"`` includes both bound dates, as the
    scheduled monitor does (a 24-hour window then covers two days);
    ``closed="left"`` excludes the end date, so consecutive windows never
    overlap."""
    if closed == "both":
        return day.between(F.lit(start), F.lit(end))
    if closed == "left":
        return (day >= F.lit(start)) & (day < F.lit(end))
    raise ValueError(f"closed must be 'both' or 'left', not {closed!r}")


def filter_day_window(df: DataFrame, day: str, start: date, end: date, closed: str = "both") -> DataFrame:
    """Rows whose date column ``day`` lies in the window (see :func:`day_window`)."""
    return df.where(day_window(F.col(day), start, end, closed))


def trailing_window(df: DataFrame, ts: str, end: str, days: int) -> DataFrame:
    """Rows with ``end - days <= ts < end`` for an instant column ``ts``;
    ``end`` is a UTC date (``yyyy-MM-dd``), so the period is whole days."""
    hi = F.lit(end).cast("timestamp")
    lo = F.lit((date.fromisoformat(end[:10]) - timedelta(days=days)).isoformat()).cast("timestamp")
    return df.where((F.col(ts) >= lo) & (F.col(ts) < hi))

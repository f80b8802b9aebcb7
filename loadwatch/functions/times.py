"""Strict time parsing and calendar features.

Spark 4 runs with ANSI mode on, where an unparsable timestamp throws; every
parser here goes through a shape check and a ``try_`` function, so bad text
gives NULL and never fails a job.  All functions assume the UTC session that
:func:`loadwatch.session.configure` sets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reading time: date, a space or a T, then the time, nothing else.
READING_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"

# A scheduler bound: ISO-8601 with seconds, an optional fraction of up to
# six digits, then Z or a +hh:mm / -hh:mm offset.
ISO_INSTANT_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"

_ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def parse_reading_time(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (or with ``T``) naming a real date-time, as a
    zone-less timestamp; anything else, including NULL, gives NULL.

    Text of this shape is cast, which takes far less time than a format."""
    return F.when(col.rlike(READING_TIME_SHAPE), col.try_cast("timestamp_ntz"))


def parse_index_time(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` exactly (request index labels), else NULL."""
    parsed = F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), parsed.cast("timestamp_ntz"))


def parse_iso_instant(col: Column) -> Column:
    """An ISO-8601 instant with its offset applied; NULL when it does not parse."""
    return F.when(col.rlike(ISO_INSTANT_SHAPE), F.try_to_timestamp(col, F.lit(_ISO_PATTERN)))


def utc_date(col: Column) -> Column:
    """UTC calendar date of an instant (the session runs in UTC)."""
    return F.to_date(col)


def iso_bound_date(text: str) -> str:
    """UTC date, as ``yyyy-MM-dd``, of a window bound given in ISO-8601.

    Used on job arguments, not on data, so the parsing runs in Python."""
    from datetime import datetime, timezone

    value = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc).date().isoformat()


def calendar_columns(ts: Column) -> dict[str, Column]:
    """The six calendar features of a timestamp.

    ``dayofweek`` counts from Monday = 0 (``weekday``), ``weekofyear`` is the
    ISO week and ``year`` the calendar year, so 2016-01-01 is day 4 of
    week 53 of 2016."""
    return {
        "hour": F.hour(ts),
        "dayofmonth": F.dayofmonth(ts),
        "dayofweek": F.weekday(ts),
        "dayofyear": F.dayofyear(ts),
        "weekofyear": F.weekofyear(ts),
        "year": F.year(ts),
    }

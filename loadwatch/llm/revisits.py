"""Web archive records that only say "not modified".

A crawler that asks for a page again and gets a 304 answer stores a revisit
record without the page.  Each is resolved to the latest earlier full response
of the same canonical URL, if the validators agree, and the headers that a 304
answer may change are merged into the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPDATED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
"""Headers that a 304 answer may replace."""

PERIOD = "month"
"""Records of one URL are searched within a period first, so that a URL with
very many records is not one task's work."""


def canonical_url(url: Column) -> Column:
    """The URL without scheme, user, default port, ``www.`` and fragment, with
    a lower-case host and at least ``/`` as its path."""
    parts = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r"^www\.|:(80|443)?$", "")
    path = F.regexp_extract(url, parts, 2)
    return F.when(host == "", F.trim(url)).otherwise(
        F.concat(host, F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)))
    )


def _latest_responses(records: DataFrame) -> DataFrame:
    """``record_id`` of each revisit with ``response_id``, the latest full
    response of its URL at an earlier time, or null."""
    full = F.col("record_type") == "response"
    light = records.select(
        canonical_url(F.col("url")).alias("page"),
        F.date_trunc(PERIOD, "captured_at").alias("period"),
        "captured_at",
        "record_id",
        (full & (F.col("status") == 200)).alias("full"),
        (F.col("record_type") == "revisit").alias("revisit"),
    ).where("page is not null and captured_at is not null and (full or revisit)")
    found = F.when(F.col("full"), F.struct("captured_at", "record_id"))
    # Ranges end before the current time: a response of the same instant is not earlier.
    within = Window.partitionBy("page", "period").orderBy(F.unix_micros("captured_at"))
    within = within.rangeBetween(Window.unboundedPreceding, -1)
    periods = light.groupBy("page", "period").agg(F.max(found).alias("last"))
    before = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    earlier = periods.select("page", "period", F.max("last").over(before).alias("earlier"))
    return (
        light.withColumn("latest", F.max(found).over(within))
        .where("revisit")
        .join(earlier, ["page", "period"])
        .select("record_id", F.coalesce("latest", "earlier")["record_id"].alias("response_id"))
    )


def _plain_tag(tag: Column) -> Column:
    return F.regexp_replace(tag, r"^\s*W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit record with the page it stands for.

    ``records`` has ``record_id, record_type`` (``response`` or ``revisit``),
    ``url, captured_at, status, headers`` (a map with lower-case names) and
    ``payload``.  Returns ``record_id, url, captured_at, response_id, outcome,
    headers, payload``.  The outcome is ``resolved``; ``changed`` if the entity
    tags differ or, without two tags, the modification dates do; or
    ``no_response``.  Only resolved records get headers and payload.  Records
    without URL or time find no response; of responses at one instant the
    largest id counts; ids must be unique; other columns are ignored."""
    revisits = records.where("record_type = 'revisit'").select("record_id", "url", "captured_at", "headers")
    stored = records.where("record_type = 'response'").select(
        F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), "payload"
    )
    joined = revisits.join(_latest_responses(records), "record_id", "left").join(stored, "response_id", "left")
    said, kept = (F.coalesce(c, F.create_map().cast("map<string,string>")) for c in ("headers", "stored"))
    tags, dates = ([F.try_element_at(m, F.lit(name)) for m in (said, kept)] for name in ("etag", "last-modified"))
    same = F.coalesce(_plain_tag(tags[0]) == _plain_tag(tags[1]), dates[0] == dates[1], F.lit(True))
    outcome = F.when(F.col("response_id").isNull(), "no_response").when(same, "resolved").otherwise("changed")
    news = F.map_filter(said, lambda name, _: name.isin(*UPDATED))
    merged = F.map_concat(F.map_filter(kept, lambda name, _: ~F.array_contains(F.map_keys(news), name)), news)
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "captured_at",
        "response_id",
        "outcome",
        F.when(resolved, merged).alias("headers"),
        F.when(resolved, F.col("payload")).alias("payload"),
    )

"""Resolving "not modified" revisits of a web archive.

A crawler that is told "304 Not Modified" stores a revisit record without a
body.  ``resolve_revisits`` gives it the latest earlier full response of the same
canonical URL, if the validators agree, and merges the headers that a 304 may
update into the stored ones.

The as-of join is a running "last response" over all captures in (URL, time)
order.  The order is cut into pieces of equal length, so a URL with any number
of captures is spread over many tasks; each piece hands its last response on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.ordinals import ordered_positions

#: Header fields that a 304 response updates in the stored one.
UPDATED = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: str | Column) -> Column:
    """Host in lower case without ``www``, user, default port and scheme; path; query with sorted parts; no fragment.

    A text that is no http or https URL stays as it is, a null stays null.
    """
    url = F.trim(F.col(url) if isinstance(url, str) else url)
    form = r"(?i)^https?://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]+)(:\d*)?([^?#]*)(\?[^#]*)?(?:#.*)?$"
    port = F.regexp_replace(F.regexp_extract(url, form, 2), "^:(80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(url, form, 3), "/+$", "")
    query = F.array_join(F.array_sort(F.split(F.substring(F.regexp_extract(url, form, 4), 2, 1 << 30), "&")), "&")
    whole = F.concat(F.lower(F.regexp_extract(url, form, 1)), port, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(url.rlike(form), whole).otherwise(url)


def header(headers: str, name: str) -> Column:
    """First value of a header field, null if it is missing."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), 0)["value"]


def _validators(headers: str) -> tuple[Column, Column]:
    return F.regexp_replace(header(headers, "etag"), "^W/", ""), header(headers, "last-modified")


def merged_headers(stored: str, update: str) -> Column:
    """Stored header fields, with those that a 304 may update taken from it where it has them."""
    new = F.filter(update, lambda h: F.lower(h["name"]).isin(*UPDATED))
    names = F.transform(new, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), new)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit of ``captures`` (record_id, url, time, status, headers array<struct<name, value>>).

    record_id, url_key, response_id, outcome and headers.  Outcomes: ``resolved``
    (ETags agree, compared weakly, or without ETags on both sides the
    Last-Modified dates), ``changed`` (they differ), ``unchecked`` (no validator
    on both sides) and ``missing`` (no response of an earlier time).  Only
    resolved rows have merged headers, the others keep the revisit's.

    A revisit has status 304, a full response status 200; other records are
    ignored.  Captures without URL or time never match.  Responses of the same
    time count by record_id, the largest last.
    """
    rows = captures.where("status in (200, 304)").select(
        "record_id",
        canonical_url("url").alias("url_key"),
        "time",
        (F.col("status") == 304).alias("revisit"),
        F.coalesce("headers", F.array().cast(captures.schema["headers"].dataType)).alias("headers"),
    )
    # at equal times revisits come first: only earlier responses count
    placed = ordered_positions(rows, [F.asc("url_key"), F.asc("time"), F.desc("revisit"), F.asc("record_id")])
    placed = placed.withColumn("piece", F.expr(f"position div {math.isqrt(placed.count()) + 1}"))
    response = F.when(~F.col("revisit") & F.col("url_key").isNotNull() & F.col("time").isNotNull(), F.col("position"))
    before = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy("url_key", "piece").orderBy("position").rowsBetween(*before)
    across = Window.partitionBy("_url").orderBy("_piece").rowsBetween(*before)
    light = placed.select("position", "url_key", "piece", "revisit", response.alias("response"))
    handed = light.groupBy(F.col("url_key").alias("_url"), F.col("piece").alias("_piece")).agg(F.max("response").alias("_last"))
    handed = handed.select("_url", "_piece", F.max("_last").over(across).alias("_earlier"))
    last = (
        light.withColumn("_near", F.max("response").over(inside))
        .where("revisit")
        .join(handed, (F.col("url_key") == F.col("_url")) & (F.col("piece") == F.col("_piece")), "left")
        .select(F.col("position").alias("_at"), F.coalesce("_near", "_earlier").alias("_response"))
    )
    stored = placed.where("not revisit").select(
        F.col("position").alias("_position"), F.col("record_id").alias("response_id"), F.col("headers").alias("_stored"), F.col("time").alias("_time")
    )
    joined = (
        placed.where("revisit")
        .join(last, F.col("position") == F.col("_at"))
        .join(stored, (F.col("_response") == F.col("_position")) & F.col("time").isNotNull(), "left")
    )
    (tag, date), (old_tag, old_date) = _validators("headers"), _validators("_stored")
    same = F.coalesce(tag == old_tag, date == old_date)
    outcome = (
        F.when(F.col("_position").isNull(), "missing").when(same.isNull(), "unchecked").when(same, "resolved").otherwise("changed")
    )
    headers = F.when(F.col("outcome") == "resolved", merged_headers("_stored", "headers")).otherwise(F.col("headers"))
    return joined.withColumn("outcome", outcome).select("record_id", "url_key", "response_id", "outcome", headers.alias("headers"))

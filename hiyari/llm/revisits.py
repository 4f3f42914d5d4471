"""Resolve not-modified records of a web archive to the response they confirm.

A crawler that gets "304 Not Modified" stores a revisit record without a body.
The body is that of the latest earlier full response of the same canonical
URL, provided a validator (ETag, else Last-Modified) still agrees; the headers
a 304 may update replace the stored ones.

The as-of join works on small rows: each URL's captures are cut into hours, a
running maximum finds the response within the hour, and one row an hour carries
the latest response on.  A URL captured millions of times is so spread over
many tasks, and bodies move only once, to the records they belong to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
"""Headers that a 304 response may replace, in lower case."""


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without ``www.``, default port, fragment and trailing slash."""
    parts = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^#]*)"
    start = F.lower(F.regexp_extract(url, parts, 1))
    start = F.regexp_replace(F.regexp_replace(start, r"^(http://.*):80$|^(https://.*):443$", "$1$2"), r"://www\.", "://")
    return F.concat(start, F.regexp_replace(F.regexp_extract(url, parts, 2), "/$", ""))


def _header(headers: str, name: str) -> Column:
    return F.element_at(headers, name)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Revisit records with the body and headers of the response they confirm.

    ``records`` has ``record_id`` (unique), ``kind`` (``response`` or
    ``revisit``), ``url``, ``captured_at``, ``status``, ``headers`` (a map with
    lower-case names) and ``body``.  Returns a row per revisit: ``record_id``,
    ``url``, ``captured_at``, ``response_id``, ``outcome``, ``headers`` and
    ``body``.  Outcomes are ``resolved``, ``no earlier response`` and
    ``validator differs``; only the first has a body.  Only responses with
    status 200 count.  Of captures at the same time the one with the smaller
    id is earlier.  A revisit without validators is resolved, since it claims
    nothing else; one with a null URL or time has no earlier response.
    """
    names = ["record_id", "kind", "url", "captured_at", "status", "headers", "body"]
    records = records.select(*names)
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    captures = records.where(full | (F.col("kind") == "revisit")).where("url IS NOT NULL AND captured_at IS NOT NULL")
    captures = captures.select(
        "record_id",
        "kind",
        canonical_url(F.col("url")).alias("page"),
        F.struct("captured_at", "record_id").alias("moment"),
        F.date_trunc("hour", "captured_at").alias("hour"),
    )
    response = F.when(F.col("kind") == "response", F.col("moment"))
    within = Window.partitionBy("page", "hour").orderBy("moment").rowsBetween(Window.unboundedPreceding, -1)
    near = captures.withColumn("same_hour", F.max(response).over(within)).where("kind = 'revisit'")
    hours = captures.groupBy("page", "hour").agg(F.max(response).alias("latest"))
    before = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("page", "hour", F.max("latest").over(before).alias("earlier"))
    found = near.join(hours, ["page", "hour"]).select(
        "record_id", F.coalesce("same_hour.record_id", "earlier.record_id").alias("response_id")
    )
    stored = records.where(full).select(
        F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), F.col("body").alias("stored_body")
    )
    revisits = records.where("kind = 'revisit'").drop("kind", "status", "body").join(found, "record_id", "left")
    joined = revisits.join(stored, "response_id", "left")
    etag, old_etag, changed, old_changed = (
        _header(h, name) for name in ("etag", "last-modified") for h in ("headers", "stored")
    )
    agrees = F.when(etag.isNotNull(), etag.eqNullSafe(old_etag)).when(changed.isNotNull(), changed.eqNullSafe(old_changed)).otherwise(True)
    outcome = F.when(F.col("response_id").isNull(), "no earlier response").when(agrees, "resolved").otherwise("validator differs")
    own = F.coalesce("headers", F.create_map().cast("map<string,string>"))
    updates = F.map_filter(own, lambda name, _: name.isin(*UPDATED_HEADERS))
    kept = F.map_filter(F.coalesce("stored", F.create_map().cast("map<string,string>")), lambda name, _: ~F.map_contains_key(updates, name))
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "captured_at",
        "response_id",
        "outcome",
        F.when(resolved, F.map_concat(kept, updates)).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("stored_body")).alias("body"),
    )

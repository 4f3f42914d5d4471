"""GPS timeline checks and cleaning.

Both jobs start by collapsing the timeline to distinct whole rows with their
multiplicity.  Rows are dealt by (ticket, second) for that, so whatever else is
asked about a second is answered where its rows lie, without another shuffle.
From there:

* ``timeline_quality`` counts duplicates, conflicting seconds, sentinel
  positions and missing values per ticket;
* ``timeline_dedup`` keeps the single fix of every (ticket, second) whose rows
  all agree and quarantines every row of a second whose rows disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiyari.sources.tables import SCHEMAS

TIMELINE_COLUMNS = [f.name for f in SCHEMAS["timeline"].fields]


def distinct_fixes(timeline: DataFrame) -> DataFrame:
    """Distinct whole timeline rows (NULLs equal) with ``copies``, their number of occurrences."""
    dealt = timeline.repartition("ticket_id", "time_second")
    return dealt.groupBy(*TIMELINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def timeline_quality(timeline: DataFrame) -> DataFrame:
    """Per ticket: rows, distinct seconds, duplicates, conflicting seconds, sentinels and missing values."""
    fixes = distinct_fixes(timeline)
    w = F.col("copies")
    per_second = fixes.groupBy("ticket_id", "time_second").agg(
        F.sum(w).alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.when(F.col("mm_latitude") == -99, w).otherwise(0)).alias("sentinel_rows"),
        F.sum(F.when(F.col("latitude").isNull() | F.col("mm_latitude").isNull(), w).otherwise(0)).alias("null_position_rows"),
        F.sum(F.when(F.col("link_id").isNull(), w).otherwise(0)).alias("unmatched_link_rows"),
    )
    per_ticket = per_second.groupBy("ticket_id").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_seconds"),
        F.sum("versions").alias("_distinct_rows"),
        F.count(F.when(F.col("versions") >= 2, 1)).alias("conflicting_seconds"),
        F.sum("sentinel_rows").alias("sentinel_rows"),
        F.sum("null_position_rows").alias("null_position_rows"),
        F.sum("unmatched_link_rows").alias("unmatched_link_rows"),
        F.min("time_second").alias("first_second"),
        F.max("time_second").alias("last_second"),
    )
    return per_ticket.select(
        "ticket_id",
        F.col("rows").cast("bigint").alias("rows"),
        "distinct_seconds",
        (F.col("rows") - F.col("_distinct_rows")).cast("bigint").alias("duplicate_rows"),
        "conflicting_seconds",
        F.col("sentinel_rows").cast("bigint").alias("sentinel_rows"),
        F.col("null_position_rows").cast("bigint").alias("null_position_rows"),
        F.col("unmatched_link_rows").cast("bigint").alias("unmatched_link_rows"),
        "first_second", "last_second",
    )


def timeline_dedup(timeline: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one fix per agreeing (ticket, second), and all rows of disagreeing seconds.

    The quarantine keeps every source row of a conflicting second, copies
    included, with ``conflicts`` = the number of distinct versions.
    """
    second = Window.partitionBy("ticket_id", "time_second")
    fixes = distinct_fixes(timeline).withColumn("conflicts", F.count(F.lit(1)).over(second))
    clean = fixes.filter(F.col("conflicts") == 1).select(*TIMELINE_COLUMNS)
    quarantine = fixes.filter(F.col("conflicts") > 1).select(*TIMELINE_COLUMNS, "copies", "conflicts")
    return clean, quarantine


def write_timeline_dedup(timeline: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the deduplicated timeline and its quarantine table to new locations."""
    clean, quarantine = timeline_dedup(timeline)
    clean.write.parquet(clean_path)
    quarantine.write.parquet(quarantine_path)


# Per-ticket quality counters of the timeline.
TIMELINE_QUALITY_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM timeline GROUP BY ALL),
s AS (
  SELECT ticket_id, time_second, sum(copies) AS rows, count(*) AS versions,
    sum(CASE WHEN mm_latitude = -99 THEN copies ELSE 0 END) AS sentinel_rows,
    sum(CASE WHEN latitude IS NULL OR mm_latitude IS NULL THEN copies ELSE 0 END) AS null_position_rows,
    sum(CASE WHEN link_id IS NULL THEN copies ELSE 0 END) AS unmatched_link_rows
  FROM d GROUP BY ticket_id, time_second
)
SELECT ticket_id, CAST(sum(rows) AS BIGINT) AS rows, count(*) AS distinct_seconds,
  CAST(sum(rows) - sum(versions) AS BIGINT) AS duplicate_rows,
  count(*) FILTER (WHERE versions >= 2) AS conflicting_seconds,
  CAST(sum(sentinel_rows) AS BIGINT) AS sentinel_rows, CAST(sum(null_position_rows) AS BIGINT) AS null_position_rows,
  CAST(sum(unmatched_link_rows) AS BIGINT) AS unmatched_link_rows,
  min(time_second) AS first_second, max(time_second) AS last_second
FROM s GROUP BY ticket_id
"""

# One fix per (ticket, second) whose rows all agree.
TIMELINE_DEDUP_SQL = """
SELECT ticket_id, time_second, latitude, longitude, mm_latitude, mm_longitude, speed, link_id, home_distance
FROM (
  SELECT *, count(*) OVER (PARTITION BY ticket_id, time_second) AS versions
  FROM (SELECT DISTINCT * FROM timeline) d
) v
WHERE versions = 1
"""

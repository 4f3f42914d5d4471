"""Event trajectories and the map layers drawn from them.

One interval join (``with_window_fixes``) cuts the padded trajectory of every
event at once; the per-event windows (``lead``, ``row_number``) partition by
``risk_id``, whose size is bounded by the event's padded duration, so no task
ever holds more than one event's points per key.  Segments, speed polylines,
endpoint markers and the per-event map layer are grouped aggregations over
those points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiyari import config
from hiyari.functions import columns as C
from hiyari.operators.joins import epoch_seconds, padded_bounds, with_window_fixes

POINT_COLUMNS = ["risk_id", "ticket_id", "time_second", "point_no", "mm_latitude", "mm_longitude", "speed", "heading"]

SEGMENT_FIELDS = ["from_latitude", "from_longitude", "to_latitude", "to_longitude"]


def _point_order():
    # Among fixes of the same second the order is free; fix one so results repeat.
    return [
        F.col("time_second").asc(),
        F.col("mm_latitude").asc_nulls_first(),
        F.col("mm_longitude").asc_nulls_first(),
        F.col("speed").asc_nulls_first(),
    ]


def valid_fixes(timeline: DataFrame) -> DataFrame:
    """Fixes with a map-matched position (latitude neither the -99 sentinel nor NULL)."""
    return timeline.filter(F.col("mm_latitude") != -99)


def event_trajectories(events: DataFrame, timeline: DataFrame, pad_seconds: int = config.PAD_SECONDS) -> DataFrame:
    """Map-matched points of every event's padded window with point number and heading to the next point."""
    ev = events.select("risk_id", "ticket_id", "started_at", "ended_at")
    fixes = valid_fixes(timeline.select("ticket_id", "time_second", "mm_latitude", "mm_longitude", "speed"))
    points = with_window_fixes(ev, fixes, pad_seconds)
    w = Window.partitionBy("risk_id").orderBy(*_point_order())
    points = (
        points.withColumn("point_no", F.row_number().over(w))
        .withColumn("_next_lat", F.lead("mm_latitude").over(w))
        .withColumn("_next_lon", F.lead("mm_longitude").over(w))
    )
    heading = C.bearing("mm_latitude", "mm_longitude", "_next_lat", "_next_lon")
    return points.withColumn("heading", heading).select(*POINT_COLUMNS)


def padded_event_points(events: DataFrame, timeline: DataFrame, pad_seconds: int = config.PAD_SECONDS) -> DataFrame:
    """Fixes in each event's padded window: all, sentinel and valid ones (zeros when none)."""
    ev = events.filter(F.col("ticket_id").isNotNull()).select("risk_id", "ticket_id", "started_at", "ended_at")
    fixes = timeline.select("ticket_id", "time_second", "mm_latitude")
    counts = with_window_fixes(ev, fixes, pad_seconds).groupBy("risk_id").agg(
        F.count(F.lit(1)).alias("window_rows"),
        F.count(F.when(F.col("mm_latitude") == -99, 1)).alias("sentinel_rows"),
        F.count(F.when(F.col("mm_latitude") != -99, 1)).alias("valid_rows"),
    )
    out = ev.select("risk_id").join(counts, "risk_id", "left")
    return out.select(
        "risk_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("window_rows", "sentinel_rows", "valid_rows")],
    )


def moving_points(trajectories: DataFrame) -> DataFrame:
    """Points that have a heading: not an event's last point and not standing still."""
    return trajectories.filter(F.col("heading").isNotNull())


def trajectory_segments(trajectories: DataFrame) -> DataFrame:
    """Segments between consecutive moving points, with the first point's speed and its colour step."""
    moving = moving_points(trajectories)
    w = Window.partitionBy("risk_id").orderBy("point_no")
    nxt = (
        moving.withColumn("to_time", F.lead("time_second").over(w))
        .withColumn("to_latitude", F.lead("mm_latitude").over(w))
        .withColumn("to_longitude", F.lead("mm_longitude").over(w))
        .filter(F.col("to_time").isNotNull())
    )
    nxt = nxt.withColumn("segment_no", F.row_number().over(w))
    return nxt.select(
        "risk_id", "segment_no",
        F.col("time_second").alias("from_time"), "to_time",
        F.col("mm_latitude").alias("from_latitude"), F.col("mm_longitude").alias("from_longitude"),
        "to_latitude", "to_longitude", "speed",
        C.speed_step("speed").alias("speed_step"),
    )


def speed_polylines(segments: DataFrame) -> DataFrame:
    """Per event and speed step, the segments drawn in that step's colour, in segment order."""
    ordered = F.sort_array(F.collect_list(F.struct("segment_no", *SEGMENT_FIELDS)))
    grouped = segments.groupBy("risk_id", "speed_step").agg(ordered.alias("_segs"))
    segs = F.transform("_segs", lambda s: F.struct(*[s[f].alias(f) for f in SEGMENT_FIELDS]))
    return grouped.select("risk_id", "speed_step", F.size("_segs").alias("n_segments"), segs.alias("segments"))


def trajectory_endpoints(trajectories: DataFrame) -> DataFrame:
    """First and last moving point of each event, headings floored to whole degrees."""
    moving = moving_points(trajectories)
    key = F.struct("time_second", "point_no", "mm_latitude", "mm_longitude", "heading")
    ends = moving.groupBy("risk_id").agg(F.min(key).alias("_s"), F.max(key).alias("_e"))
    cols = ["risk_id"]
    for prefix, s in (("start", "_s"), ("end", "_e")):
        cols += [
            F.col(f"{s}.time_second").alias(f"{prefix}_time"),
            F.col(f"{s}.mm_latitude").alias(f"{prefix}_latitude"),
            F.col(f"{s}.mm_longitude").alias(f"{prefix}_longitude"),
            F.floor(F.col(f"{s}.heading")).cast("int").alias(f"{prefix}_heading"),
        ]
    return ends.select(*cols)


def map_layers(risk_rows: DataFrame, events: DataFrame, timeline: DataFrame, pad_seconds: int = config.PAD_SECONDS) -> DataFrame:
    """Centre, speed-coloured polylines and start/end markers of every event of a risk table.

    One linear pipeline over the trajectory: moving points carry their
    segment to the next moving point; a first aggregation per (event, speed
    step) collects segments and partial markers, a second per event assembles
    the layer.  Both windows and both aggregations are keyed by ``risk_id``,
    so after the trajectory's own shuffle no further exchange is needed.
    """
    centres = risk_rows.groupBy("risk_id").agg(
        F.struct(F.min("mm_latitude").alias("mm_latitude"), F.min("mm_longitude").alias("mm_longitude")).alias("_c")
    )
    chosen = events.join(centres.select("risk_id"), "risk_id", "left_semi")
    moving = moving_points(event_trajectories(chosen, timeline, pad_seconds))
    w = Window.partitionBy("risk_id").orderBy("point_no")
    moving = (
        moving.withColumn("_to_lat", F.lead("mm_latitude").over(w))
        .withColumn("_to_lon", F.lead("mm_longitude").over(w))
        .withColumn("speed_step", C.speed_step("speed"))
    )
    marker = F.struct(
        F.col("time_second").alias("time"), F.col("point_no").alias("_no"), F.col("mm_latitude").alias("latitude"),
        F.col("mm_longitude").alias("longitude"), F.floor("heading").cast("int").alias("heading"),
    )
    segment = F.when(
        F.col("_to_lat").isNotNull(),
        F.struct(
            F.col("point_no").alias("_no"),
            F.col("mm_latitude").alias("from_latitude"), F.col("mm_longitude").alias("from_longitude"),
            F.col("_to_lat").alias("to_latitude"), F.col("_to_lon").alias("to_longitude"),
        ),
    )
    per_step = moving.groupBy("risk_id", "speed_step").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(marker).alias("_first"),
        F.max(marker).alias("_last"),
        F.sort_array(F.collect_list(segment)).alias("_segs"),
    )
    line = F.struct(
        F.struct(F.col("speed_step").isNull().alias("k0"), F.col("speed_step").alias("k1")).alias("_k"),
        F.col("speed_step").alias("speed_step"),
        F.transform("_segs", lambda s: F.struct(*[s[f].alias(f) for f in SEGMENT_FIELDS])).alias("segments"),
    )
    per_event = per_step.groupBy("risk_id").agg(
        F.sum("_n").cast("int").alias("n_points"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.sort_array(F.collect_list(F.when(F.size("_segs") > 0, line))).alias("_lines"),
    )
    polylines = F.transform("_lines", lambda p: F.struct(p["speed_step"].alias("speed_step"), p["segments"].alias("segments")))
    end_marker = lambda m: F.struct(
        F.col(f"{m}.time").alias("time"), F.col(f"{m}.latitude").alias("latitude"),
        F.col(f"{m}.longitude").alias("longitude"), F.col(f"{m}.heading").alias("heading"),
    )
    layers = per_event.select(
        "risk_id", "n_points",
        F.when(F.size("_lines") > 0, polylines).alias("polylines"),
        end_marker("_first").alias("start"), end_marker("_last").alias("end"),
    )
    out = centres.join(layers, "risk_id", "left")
    return out.select(
        "risk_id",
        F.col("_c.mm_latitude").alias("centre_latitude"),
        F.col("_c.mm_longitude").alias("centre_longitude"),
        F.coalesce(F.col("n_points"), F.lit(0)).alias("n_points"),
        "polylines", "start", "end",
    )


def overlapping_event_windows(events: DataFrame, pad_seconds: int = config.PAD_SECONDS, bucket_seconds: int = 60) -> DataFrame:
    """Pairs of events of one ticket whose padded windows share at least one instant.

    Windows are cut into time buckets and paired only within a (ticket,
    bucket) key, so a ticket with many events never forms all of its pairs;
    a pair is kept only in the bucket where its overlap begins, so each
    overlapping pair appears once.
    """
    ev = padded_bounds(
        events.filter(F.col("ticket_id").isNotNull()).select("risk_id", "ticket_id", "started_at", "ended_at"),
        pad_seconds,
    )
    ev = ev.withColumn(
        "_bucket",
        F.explode(F.sequence(F.floor(epoch_seconds("window_start") / bucket_seconds),
                             F.floor(epoch_seconds("window_end") / bucket_seconds))),
    )
    a = ev.select(*[F.col(c).alias(f"a_{c}") for c in ev.columns])
    b = ev.select(*[F.col(c).alias(f"b_{c}") for c in ev.columns])
    pairs = a.join(
        b,
        (F.col("a_ticket_id") == F.col("b_ticket_id"))
        & (F.col("a__bucket") == F.col("b__bucket"))
        & (F.col("a_risk_id") < F.col("b_risk_id"))
        & (F.col("a_window_start") <= F.col("b_window_end"))
        & (F.col("b_window_start") <= F.col("a_window_end")),
    )
    lo = F.greatest("a_window_start", "b_window_start")
    hi = F.least("a_window_end", "b_window_end")
    pairs = pairs.filter(F.col("a__bucket") == F.floor(epoch_seconds(lo) / bucket_seconds))
    micros = F.timestamp_diff("MICROSECOND", lo, hi)
    return pairs.select(
        F.col("a_risk_id").alias("risk_id_a"), F.col("b_risk_id").alias("risk_id_b"),
        F.col("a_ticket_id").alias("ticket_id"), (micros / F.lit(1e6)).alias("overlap_seconds"),
    )


_WINDOW_JOIN = f"""
  FROM risk_events e JOIN timeline t
    ON t.ticket_id = e.ticket_id
   AND t.time_second BETWEEN e.started_at - INTERVAL {config.PAD_SECONDS} SECOND
                         AND e.ended_at + INTERVAL {config.PAD_SECONDS} SECOND
"""

_BEARING = """
CASE WHEN nlat IS NULL OR (mm_latitude = nlat AND mm_longitude = nlon) THEN NULL ELSE
  degrees(atan2(sin(radians(nlon - mm_longitude)) * cos(radians(nlat)),
    sin(radians(nlat - mm_latitude))
    + 2 * sin(radians(mm_latitude)) * cos(radians(nlat)) * pow(sin(radians(nlon - mm_longitude) / 2), 2))) END
"""

_ORDER = "ORDER BY time_second, mm_latitude NULLS FIRST, mm_longitude NULLS FIRST, speed NULLS FIRST"

# Points of every event's padded window with the heading to the next point.
EVENT_TRAJECTORIES_SQL = f"""
SELECT risk_id, ticket_id, time_second, CAST(point_no AS INTEGER) AS point_no, mm_latitude, mm_longitude, speed,
  CASE WHEN h2 >= 360 THEN 0 ELSE h2 END AS heading
FROM (SELECT *, CASE WHEN h < 0 THEN h + 360 ELSE h END AS h2 FROM (
  SELECT *, {_BEARING} AS h FROM (
    SELECT e.risk_id, t.ticket_id, t.time_second, t.mm_latitude, t.mm_longitude, t.speed,
      row_number() OVER (PARTITION BY e.risk_id {_ORDER}) AS point_no,
      lead(t.mm_latitude) OVER (PARTITION BY e.risk_id {_ORDER}) AS nlat,
      lead(t.mm_longitude) OVER (PARTITION BY e.risk_id {_ORDER}) AS nlon
    {_WINDOW_JOIN}
    WHERE t.mm_latitude <> -99
  ) p
) q) r
"""

# Window, sentinel and valid fix counts per event.
PADDED_EVENT_POINTS_SQL = f"""
SELECT e0.risk_id, COALESCE(c.window_rows, 0) AS window_rows, COALESCE(c.sentinel_rows, 0) AS sentinel_rows,
  COALESCE(c.valid_rows, 0) AS valid_rows
FROM risk_events e0 LEFT JOIN (
  SELECT e.risk_id, count(*) AS window_rows, count(*) FILTER (WHERE t.mm_latitude = -99) AS sentinel_rows,
    count(*) FILTER (WHERE t.mm_latitude <> -99) AS valid_rows
  {_WINDOW_JOIN}
  GROUP BY e.risk_id
) c ON c.risk_id = e0.risk_id
WHERE e0.ticket_id IS NOT NULL
"""

# Segments between consecutive points with a heading.
TRAJECTORY_SEGMENTS_SQL = f"""
SELECT risk_id, CAST(row_number() OVER (PARTITION BY risk_id ORDER BY point_no) AS INTEGER) AS segment_no,
  from_time, to_time, from_latitude, from_longitude, to_latitude, to_longitude, speed,
  CASE WHEN speed IS NULL THEN NULL ELSE CAST(least(greatest(floor(speed / 2.5), 0), 11) AS INTEGER) END AS speed_step
FROM (
  SELECT risk_id, point_no, time_second AS from_time, mm_latitude AS from_latitude, mm_longitude AS from_longitude,
    speed,
    lead(time_second) OVER (PARTITION BY risk_id ORDER BY point_no) AS to_time,
    lead(mm_latitude) OVER (PARTITION BY risk_id ORDER BY point_no) AS to_latitude,
    lead(mm_longitude) OVER (PARTITION BY risk_id ORDER BY point_no) AS to_longitude
  FROM ({EVENT_TRAJECTORIES_SQL}) tr WHERE heading IS NOT NULL
) s
WHERE to_time IS NOT NULL
"""

# First and last point with a heading per event.
TRAJECTORY_ENDPOINTS_SQL = f"""
SELECT risk_id,
  arg_min(time_second, point_no) AS start_time, arg_min(mm_latitude, point_no) AS start_latitude,
  arg_min(mm_longitude, point_no) AS start_longitude, CAST(floor(arg_min(heading, point_no)) AS INTEGER) AS start_heading,
  arg_max(time_second, point_no) AS end_time, arg_max(mm_latitude, point_no) AS end_latitude,
  arg_max(mm_longitude, point_no) AS end_longitude, CAST(floor(arg_max(heading, point_no)) AS INTEGER) AS end_heading
FROM ({EVENT_TRAJECTORIES_SQL}) tr WHERE heading IS NOT NULL
GROUP BY risk_id
"""

# Pairs of events of one ticket with overlapping padded windows.
OVERLAPPING_EVENT_WINDOWS_SQL = f"""
SELECT a.risk_id AS risk_id_a, b.risk_id AS risk_id_b, a.ticket_id,
  (epoch_us(least(a.we, b.we)) - epoch_us(greatest(a.ws, b.ws))) / 1e6 AS overlap_seconds
FROM (SELECT risk_id, ticket_id, started_at - INTERVAL {config.PAD_SECONDS} SECOND AS ws,
             ended_at + INTERVAL {config.PAD_SECONDS} SECOND AS we FROM risk_events WHERE ticket_id IS NOT NULL) a
JOIN (SELECT risk_id, ticket_id, started_at - INTERVAL {config.PAD_SECONDS} SECOND AS ws,
             ended_at + INTERVAL {config.PAD_SECONDS} SECOND AS we FROM risk_events WHERE ticket_id IS NOT NULL) b
  ON a.ticket_id = b.ticket_id AND a.risk_id < b.risk_id AND a.ws <= b.we AND b.ws <= a.we
"""

# Segments of each event grouped by speed step, in segment order.
SPEED_POLYLINES_SQL = f"""
SELECT risk_id, speed_step, CAST(count(*) AS INTEGER) AS n_segments,
  list({{'from_latitude': from_latitude, 'from_longitude': from_longitude,
         'to_latitude': to_latitude, 'to_longitude': to_longitude}} ORDER BY segment_no) AS segments
FROM ({TRAJECTORY_SEGMENTS_SQL}) sg
GROUP BY risk_id, speed_step
"""

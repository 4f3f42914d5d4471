"""The risk table: shown events enriched with driver, group, end position and
repeat-location statistics.

Two versions exist.  The second (``version=2``) keeps statuses 0 and 2, reads
the discussion group from the driver's tags and carries the discussion
priority and comment; its repeat counts count status 0 and 1 only.  The first
(``version=1``) keeps status 0, takes the group from the membership list and
the reviewer's comment.

All statistics are computed for every cohort at once with ``cohort_id`` in
each key, so one plan serves one cohort, a list of cohorts or all of them:

* round counts and the repeat count per (user, risk name, link) and the
  number of distinct drivers per (risk name, link) are aggregated, then joined
  back on NULL-safe keys (no distinct window, no hot task for a busy link);
* the home-distance rank per (user, risk name, round) comes from
  ``rank_ascending``.

An optional driver list narrows the events before any statistic.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiyari import config
from hiyari.functions import columns as C
from hiyari.operators.joins import attach, with_end_fix
from hiyari.operators.materialize import materialize
from hiyari.operators.ranking import rank_ascending

V2_COLUMNS = [
    "user_id", "round_no", "ticket_id", "event_date", "group_name", "full_name", "risk_name", "risk_id",
    "video_link", "map_link", "link_id", "session_priority", "comment",
    "round1_count", "round2_count", "round3_count", "round4_count", "repeat_count", "location_users",
    "movie_path", "thumbnail_path", "home_rank", "home_km", "distance_band",
    "mm_latitude", "mm_longitude", "started_at", "ended_at",
]

V1_COLUMNS = [
    "user_id", "round_no", "ticket_id", "event_date", "group_name", "full_name", "risk_name", "risk_id",
    "video_link", "map_link", "link_id", "comment", "display_priority",
    "round1_count", "round2_count", "round3_count", "round4_count", "repeat_count", "location_users",
    "movie_path", "thumbnail_path", "home_rank", "home_km", "distance_band",
    "mm_latitude", "mm_longitude", "started_at", "ended_at",
]

SHOWN_STATUSES = {1: (0,), 2: (0, 2)}
COUNTED_STATUSES = {1: None, 2: (0, 1)}
LOCATION_KEYS = ["cohort_id", "user_id", "risk_name", "link_id"]


def shown_events(
    events: DataFrame,
    version: int = 2,
    cohort_id: int | Iterable[int] | None = None,
    user_ids: Iterable[int] | DataFrame | None = None,
) -> DataFrame:
    """Events a risk table is built from: the cohort(s), shown statuses and the driver list."""
    ev = events
    if cohort_id is not None:
        ids = [cohort_id] if isinstance(cohort_id, int) else list(cohort_id)
        ev = ev.filter(F.col("cohort_id").isin(ids))
    ev = ev.filter(F.col("visible_status").isin(list(SHOWN_STATUSES[version])))
    if user_ids is not None:
        if isinstance(user_ids, DataFrame):
            ev = ev.join(user_ids.select("user_id").filter(F.col("user_id").isNotNull()), "user_id", "left_semi")
        else:
            ev = ev.filter(F.col("user_id").isin([int(u) for u in user_ids]))
    return ev


def event_rows(
    events: DataFrame,
    drivers: DataFrame,
    timeline: DataFrame | None = None,
    *,
    version: int = 2,
    members: DataFrame | None = None,
    cohort_id: int | Iterable[int] | None = None,
    user_ids: Iterable[int] | DataFrame | None = None,
) -> DataFrame:
    """The shown events with driver, group and comment, and with ``timeline`` their end fix, but no statistics.

    An event with several fixes at its end has a row for each.  Jobs that need
    no statistic start here: the plan is a chain of joins without a stage of its own.
    """
    ev = shown_events(events, version, cohort_id, user_ids)
    ev = ev.join(drivers.select("user_id", "full_name", "tags"), "user_id", "left")
    if version == 1:
        if members is None:
            raise ValueError("the first version needs the membership list")
        ev = ev.join(members.select("user_id", F.col("group_name").alias("member_group")), "user_id", "left")
        ev = ev.withColumn("group_name", C.default_group("member_group")).drop("member_group")
        ev = ev.withColumn("comment", C.blank_to_null("review_comment"))
    else:
        ev = ev.withColumn("group_name", C.group_from_tags("tags"))
        ev = ev.withColumn("comment", C.blank_to_null("session_comment"))
    return ev if timeline is None else with_end_fix(ev, timeline)


def risk_rows(
    events: DataFrame,
    drivers: DataFrame,
    timeline: DataFrame,
    *,
    version: int = 2,
    members: DataFrame | None = None,
    cohort_id: int | Iterable[int] | None = None,
    user_ids: Iterable[int] | DataFrame | None = None,
    map_base: str = config.MAP_BASE,
    video_base: str = config.VIDEO_BASE,
    counted_rounds: Iterable[int] = config.COUNTED_ROUNDS,
    materialized: bool = True,
    materialize_result: bool = False,
) -> DataFrame:
    """Every column of the risk table plus cohort_id, visible_status and home_distance.

    The events joined to their end fixes are read by four branches (the main
    rows, two statistics and the rank); with ``materialized`` they are
    checkpointed once, so the timeline is scanned a single time.  Jobs that
    build several outputs on the finished rows (agendas, decks, maps) also
    pass ``materialize_result`` so the statistics are not recomputed per output.
    """
    rows = event_rows(events, drivers, timeline, version=version, members=members, cohort_id=cohort_id, user_ids=user_ids)
    if materialized:
        rows = materialize(rows)

    statuses = COUNTED_STATUSES[version]
    counted = F.lit(True) if statuses is None else F.col("visible_status").isin(list(statuses))
    rounds = list(counted_rounds)
    per_location = rows.groupBy(*LOCATION_KEYS).agg(
        *[F.count(F.when(counted & (F.col("round_no") == k), F.col("risk_id"))).alias(f"round{k}_count") for k in rounds],
        F.count(F.when(counted, F.col("risk_id"))).alias("repeat_count"),
    )
    drivers_at = rows.groupBy("cohort_id", "risk_name", "link_id").agg(
        F.countDistinct("user_id").alias("location_users")
    )
    stats = attach(per_location, drivers_at, ["cohort_id", "risk_name", "link_id"])
    rows = attach(rows, stats, LOCATION_KEYS)
    rows = rank_ascending(rows, ["cohort_id", "user_id", "risk_name", "round_no"], "home_distance", "home_rank")

    out = rows.select(
        "cohort_id", "visible_status", "home_distance",
        "user_id", "round_no", "ticket_id",
        F.to_date("fix_time").alias("event_date"),
        "group_name", "full_name", "risk_name", "risk_id",
        C.video_link("ticket_id", "risk_id", video_base).alias("video_link"),
        C.map_link("latitude", "longitude", map_base).alias("map_link"),
        "link_id", "session_priority", "comment",
        F.lit(None).cast("int").alias("display_priority"),
        *[f"round{k}_count" for k in rounds], "repeat_count", "location_users",
        "movie_path", "thumbnail_path", "home_rank",
        C.home_km("home_distance").alias("home_km"),
        C.distance_band("home_distance").alias("distance_band"),
        "mm_latitude", "mm_longitude", "started_at", "ended_at",
    )
    return materialize(out) if materialize_result else out


def risk_table(
    events: DataFrame,
    drivers: DataFrame,
    timeline: DataFrame,
    cohort_id: int,
    *,
    version: int = 2,
    members: DataFrame | None = None,
    user_ids: Iterable[int] | DataFrame | None = None,
    map_base: str = config.MAP_BASE,
    video_base: str = config.VIDEO_BASE,
) -> DataFrame:
    """The risk table of one cohort in its published column order."""
    rows = risk_rows(
        events, drivers, timeline, version=version, members=members, cohort_id=cohort_id,
        user_ids=user_ids, map_base=map_base, video_base=video_base,
    )
    return rows.select(*(V2_COLUMNS if version == 2 else V1_COLUMNS))


def risk_table_all_cohorts(events: DataFrame, drivers: DataFrame, timeline: DataFrame) -> DataFrame:
    """Second-version risk table of every cohort in one plan; statistics never mix cohorts."""
    rows = risk_rows(events, drivers, timeline, version=2)
    return rows.select("cohort_id", *V2_COLUMNS)


def export_order(table: DataFrame, version: int = 2) -> DataFrame:
    """Rows in the order the risk table is exported: round, driver, event (then priority)."""
    keys = [F.col("round_no").asc_nulls_last(), F.col("user_id").asc_nulls_last(), F.col("risk_id").asc_nulls_last()]
    if version == 2:
        keys.append(F.col("session_priority").asc_nulls_last())
    return table.orderBy(*keys)


def write_risk_table(table: DataFrame, path: str, partition_by: str | None = None, version: int = 2) -> None:
    """Write a risk table as Parquet to the new location ``path``; partitioned by cohort when asked."""
    out = export_order(table, version) if partition_by is None else table
    writer = out.write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)

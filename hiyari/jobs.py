"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

A data folder holds one Parquet table per input (see ``hiyari.sources.tables``).
Parameters not given take the defaults of ``hiyari.config``.  These functions
only wire tables to plans; the plans in ``hiyari.plans`` hold the logic and
accept DataFrames from any source.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiyari import config
from hiyari.operators.materialize import materialize
from hiyari.plans import agenda as ag
from hiyari.plans import decks as dk
from hiyari.plans import erasure as er
from hiyari.plans import inspections as ins
from hiyari.plans import locations as loc
from hiyari.plans import media as md
from hiyari.plans import priority as pr
from hiyari.plans import progress as pg
from hiyari.plans import refresh as rf
from hiyari.plans import review_decks as rd
from hiyari.plans import reviewed_events as rv
from hiyari.plans import risk_table as rt
from hiyari.plans import summaries as sm
from hiyari.plans import timeline as tl
from hiyari.plans import trajectories as tr
from hiyari.plans import votes as vt
from hiyari.session import configure, scratch_path
from hiyari.sources import export
from hiyari.sources.tables import Tables


def _folder(spark: SparkSession, job: str, out: str | None) -> str:
    """Where a job writes its tables: ``out``, or a fresh folder under the checkpoint folder."""
    return out or scratch_path(spark, f"{job}/{uuid.uuid4().hex}")


def _tables(spark: SparkSession, root: str) -> Tables:
    configure(spark)
    return Tables(spark, root)


def round_one_drivers(t: Tables, cohort_id: int = config.DEFAULT_COHORT) -> DataFrame:
    """Driver list used when a job asks for one: drivers of the cohort who took part in round 1."""
    return (
        t.tickets.filter((F.col("cohort_id") == cohort_id) & (F.col("round_no") == 1))
        .select("user_id")
    )


def risk_table_v2(spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT, out: str | None = None) -> DataFrame:
    """Write the second-version risk table of a cohort, in export order.

    Shown and discussion events with driver, tag group, end position, repeat
    counts, distinct drivers per link and distance from home.
    """
    t = _tables(spark, root)
    folder = _folder(spark, "risk_table_v2", out)
    rt.write_risk_table(rt.risk_table(t.risk_events, t.drivers, t.timeline, cohort_id, version=2), folder)
    return spark.read.parquet(folder)


def risk_table_v1(spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT, out: str | None = None) -> DataFrame:
    """Write the first-version risk table of a cohort: shown events with membership-list group and reviewer comment."""
    t = _tables(spark, root)
    folder = _folder(spark, "risk_table_v1", out)
    table = rt.risk_table(t.risk_events, t.drivers, t.timeline, cohort_id, version=1, members=t.group_members)
    rt.write_risk_table(table, folder, version=1)
    return spark.read.parquet(folder)


def risk_table_all_cohorts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the second-version risk table of every cohort in one run, partitioned by cohort."""
    t = _tables(spark, root)
    folder = _folder(spark, "risk_table_all_cohorts", out)
    rt.write_risk_table(rt.risk_table_all_cohorts(t.risk_events, t.drivers, t.timeline), folder, partition_by="cohort_id")
    return spark.read.parquet(folder).select(
        "cohort_id", "user_id", "round_no", "risk_id", "group_name", "risk_name", "link_id", "session_priority",
        "comment", "round1_count", "round2_count", "round3_count", "round4_count", "repeat_count",
        "location_users", "home_rank", "home_km", "distance_band",
    )


def risk_table_for_drivers(spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT) -> DataFrame:
    """Second-version risk table narrowed, before every statistic, to the cohort's round-one drivers."""
    t = _tables(spark, root)
    table = rt.risk_table(
        t.risk_events, t.drivers, t.timeline, cohort_id, version=2, user_ids=round_one_drivers(t, cohort_id)
    )
    return table.select(
        "user_id", "round_no", "risk_id", "risk_name", "link_id", "round1_count", "round2_count", "round3_count",
        "round4_count", "repeat_count", "location_users", "home_rank", "distance_band",
    )


def event_end_positions(spark: SparkSession, root: str) -> DataFrame:
    """Position, link, distance band and map link of every event at its exact end second."""
    t = _tables(spark, root)
    return loc.event_end_positions(t.risk_events, t.timeline)


def round_counts(spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT) -> DataFrame:
    """Counted events per driver, risk name and link of a cohort, per round and in total."""
    t = _tables(spark, root)
    return loc.round_counts(t.risk_events, t.timeline, cohort_id)


def location_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct drivers and event rows per cohort, risk name and road link."""
    t = _tables(spark, root)
    return loc.location_users(t.risk_events, t.timeline)


def approx_location_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct drivers per cohort, risk name and link (HyperLogLog++), exact event rows."""
    t = _tables(spark, root)
    return loc.approx_location_users(t.risk_events, t.timeline)


def home_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each shown event by nearness to home among the driver's events of one risk name and round."""
    t = _tables(spark, root)
    return loc.home_rank(t.risk_events, t.timeline)


def distance_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Shown events and drivers per cohort, round, risk name and distance-from-home band."""
    t = _tables(spark, root)
    return loc.distance_band_counts(t.risk_events, t.timeline)


def repeat_locations(spark: SparkSession, root: str) -> DataFrame:
    """Drivers repeating the same risk at the same link in two or more rounds."""
    t = _tables(spark, root)
    return loc.repeat_locations(t.risk_events, t.timeline, t.drivers)


def unmatched_events(spark: SparkSession, root: str) -> DataFrame:
    """Events whose end second matches no GPS fix or several, with the reason."""
    t = _tables(spark, root)
    return loc.unmatched_events(t.risk_events, t.timeline)


def top_risk_locations(spark: SparkSession, root: str, k: int = config.TOP_LOCATIONS) -> DataFrame:
    """The links with the most distinct drivers per cohort and risk name."""
    t = _tables(spark, root)
    return loc.top_risk_locations(loc.location_users(t.risk_events, t.timeline), k)


def age_band_scores(spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT) -> DataFrame:
    """Mean score, scored tickets and chart label per round and age band of a cohort."""
    t = _tables(spark, root)
    return sm.age_band_scores(t.tickets, cohort_id)


def age_band_score_matrix(spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT) -> DataFrame:
    """Mean score by round with one column per age band, as the age chart shows it."""
    t = _tables(spark, root)
    return sm.age_band_score_matrix(sm.age_band_scores(t.tickets, cohort_id))


def approx_round_participants(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct participating drivers and exact tickets per cohort and round."""
    t = _tables(spark, root)
    return sm.approx_round_participants(t.tickets)


def cohort_users(spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT, rounds=config.ALL_ROUNDS) -> DataFrame:
    """Drivers of a cohort in the chosen rounds with their position in id order (the driver picker)."""
    t = _tables(spark, root)
    return sm.cohort_users(t.tickets, cohort_id, rounds)


def lookup_cohort(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Lowest cohort id and number of ids per cohort name."""
    t = _tables(spark, root)
    return sm.lookup_cohort(t.cohorts, name)


def driver_groups_from_tags(spark: SparkSession, root: str) -> DataFrame:
    """Discussion group of every driver read from the tag text."""
    t = _tables(spark, root)
    return sm.driver_groups_from_tags(t.drivers)


def ambiguous_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Drivers listed several times or with a blank group in the membership list."""
    t = _tables(spark, root)
    return sm.ambiguous_memberships(t.group_members)


def cohort_risk_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events, drivers and tickets per cohort, round, risk name and visibility status."""
    t = _tables(spark, root)
    return sm.cohort_risk_counts(t.risk_events)


def latest_round(spark: SparkSession, root: str) -> DataFrame:
    """Highest round among each cohort's shown events."""
    t = _tables(spark, root)
    return sm.latest_round(t.risk_events)


def positive_labels(spark: SparkSession, root: str) -> DataFrame:
    """Good-behaviour label and event count of every risk name."""
    t = _tables(spark, root)
    return sm.positive_labels(t.risk_events)


def event_trajectories(spark: SparkSession, root: str, pad_seconds: int = config.PAD_SECONDS) -> DataFrame:
    """Map-matched points of every event's padded window with the heading to the next point."""
    t = _tables(spark, root)
    return tr.event_trajectories(t.risk_events, t.timeline, pad_seconds)


def padded_event_points(spark: SparkSession, root: str, pad_seconds: int = config.PAD_SECONDS) -> DataFrame:
    """Fixes in each event's padded window: all, sentinel and valid."""
    t = _tables(spark, root)
    return tr.padded_event_points(t.risk_events, t.timeline, pad_seconds)


def trajectory_segments(spark: SparkSession, root: str) -> DataFrame:
    """Speed-binned segments between consecutive moving points of every event."""
    t = _tables(spark, root)
    return tr.trajectory_segments(tr.event_trajectories(t.risk_events, t.timeline))


def speed_polylines(spark: SparkSession, root: str) -> DataFrame:
    """Segments of every event grouped by speed step, in order."""
    t = _tables(spark, root)
    return tr.speed_polylines(tr.trajectory_segments(tr.event_trajectories(t.risk_events, t.timeline)))


def trajectory_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """First and last moving point of every event with whole-degree headings."""
    t = _tables(spark, root)
    return tr.trajectory_endpoints(tr.event_trajectories(t.risk_events, t.timeline))


def map_layers(spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT) -> DataFrame:
    """Centre, coloured polylines and markers of every event of a cohort's risk table."""
    t = _tables(spark, root)
    rows = rt.event_rows(t.risk_events, t.drivers, t.timeline, cohort_id=cohort_id)
    return tr.map_layers(rows, t.risk_events, t.timeline)


def overlapping_event_windows(spark: SparkSession, root: str, pad_seconds: int = config.PAD_SECONDS) -> DataFrame:
    """Pairs of events of one ticket whose padded windows overlap."""
    t = _tables(spark, root)
    return tr.overlapping_event_windows(t.risk_events, pad_seconds)


def _cohort_rows(t: Tables, cohort_id: int, version: int = 2) -> DataFrame:
    members = t.group_members if version == 1 else None
    return rt.risk_rows(
        t.risk_events, t.drivers, t.timeline, version=version, members=members, cohort_id=cohort_id,
        materialize_result=True,
    )


def _cohort_events(t: Tables, cohort_id: int, with_fixes: bool = False) -> DataFrame:
    """The cohort's shown events with driver, group and comment, for jobs that need no statistics."""
    return rt.event_rows(t.risk_events, t.drivers, t.timeline if with_fixes else None, cohort_id=cohort_id)


def _chosen_events(t: Tables, cohort_id: int, round_no: int | None, with_fixes: bool = False) -> DataFrame:
    """Scenes of a round, not numbered."""
    rows = ag.rounds_or_latest(_cohort_events(t, cohort_id, with_fixes), t.risk_events, None if round_no is None else [round_no])
    return ag.select_scenes(rows)


def _round_scenes(t: Tables, cohort_id: int, round_no: int | None, version: int = 2) -> DataFrame:
    rows = ag.rounds_or_latest(_cohort_rows(t, cohort_id, version), t.risk_events, None if round_no is None else [round_no])
    return ag.scene_rows(rows, version)


def _deck_rounds(t: Tables, cohort_id: int, round_no: int | None) -> DataFrame:
    """(cohort_id, round_no) of the decks to build: the given round, else the cohort's latest."""
    cohort = t.risk_events.filter(F.col("cohort_id") == cohort_id)
    if round_no is not None:
        return dk.round_table(cohort, [round_no])
    return sm.latest_round(cohort).select("cohort_id", F.col("latest_round").alias("round_no"))


def scene_agenda(spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT, round_no: int | None = None) -> DataFrame:
    """Ordered, sectioned scenes of a round for every discussion group of a cohort."""
    t = _tables(spark, root)
    return ag.scene_agenda(_round_scenes(t, cohort_id, round_no))


def scene_agenda_v1(spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT, round_no: int | None = None) -> DataFrame:
    """Scene agenda from the first-version risk table and membership-list groups."""
    t = _tables(spark, root)
    rows = _cohort_rows(t, cohort_id, version=1)
    rows = ag.rounds_or_latest(rows, t.risk_events, None if round_no is None else [round_no])
    return ag.scene_agenda(ag.scene_rows(rows, version=1), version=1)


def scene_agenda_all_rounds(spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT, rounds=config.ALL_ROUNDS) -> DataFrame:
    """Scene agendas of several rounds of a cohort in one run."""
    t = _tables(spark, root)
    scenes = ag.scene_rows(ag.rounds_or_latest(_cohort_rows(t, cohort_id), t.risk_events, rounds))
    return scenes.select("round_no", "group_name", "section_no", "risk_name", "scene_no", "risk_id", "tone")


def scene_captions(spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT, round_no: int | None = None) -> DataFrame:
    """Slide titles and spoken caption of every scene of a round."""
    t = _tables(spark, root)
    return ag.scene_captions(_round_scenes(t, cohort_id, round_no))


def risk_sections(spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT, round_no: int | None = None) -> DataFrame:
    """Section list of every group's deck for a round."""
    t = _tables(spark, root)
    return ag.risk_sections(ag.sectioned_scenes(_chosen_events(t, cohort_id, round_no, with_fixes=True))).select("group_name", "section_no", "risk_name", "scenes")


def group_list(spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT) -> DataFrame:
    """Discussion groups of a cohort in the order decks are produced."""
    t = _tables(spark, root)
    return dk.group_list(_cohort_events(t, cohort_id)).select("group_name", "position")


def deck_sizes(spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT, round_no: int | None = None) -> DataFrame:
    """Sections, scenes and slide count of every group's deck for a round."""
    t = _tables(spark, root)
    rounds = _deck_rounds(t, cohort_id, round_no)
    scenes = ag.select_scenes(_cohort_events(t, cohort_id, with_fixes=True)).join(rounds, ["cohort_id", "round_no"], "left_semi")
    return dk.deck_sizes(dk.group_list(_cohort_events(t, cohort_id)), scenes, rounds).select("group_name", "sections", "scenes", "slides")


def deck_names(spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT, round_no: int | None = None, user_ids=None) -> DataFrame:
    """Chart title and file name of every group's deck for a round."""
    t = _tables(spark, root)
    groups = dk.group_list(_cohort_events(t, cohort_id)).join(_deck_rounds(t, cohort_id, round_no), "cohort_id")
    named = dk.file_names(groups, t.cohorts, user_ids)
    chart = F.concat(F.col("group_name"), F.lit("_"), F.col("round_no").cast("string"), F.lit("回目"))
    return named.select("group_name", chart.alias("chart_title"), "file_name")


def deck_outline(spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT, round_no: int | None = None, title: str = config.SERIES_TITLE) -> DataFrame:
    """One row per slide of every group's deck for a round, chart figures and captions included."""
    t = _tables(spark, root)
    rows, rounds = _cohort_rows(t, cohort_id), _deck_rounds(t, cohort_id, round_no)
    scenes = materialize(ag.with_captions(ag.scene_rows(rows.join(rounds, ["cohort_id", "round_no"], "left_semi"))))
    decks = dk.with_figures(dk.deck_sizes(dk.group_list(rows), scenes, rounds), dk.group_risk_matrix(rows), sm.cohort_age_band_scores(t.tickets))
    return dk.deck_outline(decks, scenes, title).select("group_name", "round_no", "slide_no", "kind", "title", "body", "link")


def group_risk_matrix(spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT) -> DataFrame:
    """Events per group, risk name and round, risk names ordered by total."""
    t = _tables(spark, root)
    return dk.group_risk_matrix(_cohort_events(t, cohort_id, with_fixes=True)).select(
        "group_name", "risk_name", "round1", "round2", "round3", "round4", "round5", "total", "position"
    )


def group_scores(spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT) -> DataFrame:
    """Every group of a cohort with the cohort-wide age-band score rows."""
    t = _tables(spark, root)
    groups = _cohort_events(t, cohort_id).select("cohort_id", "group_name").distinct()
    scores = sm.age_band_scores(t.tickets, cohort_id).withColumn("cohort_id", F.lit(cohort_id))
    return dk.group_scores(groups, scores)


def driver_round_summary(spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT) -> DataFrame:
    """Per ticket of a cohort: score, age band, shown events, scenes and worst repeat count."""
    t = _tables(spark, root)
    rows = _cohort_rows(t, cohort_id)
    scenes = ag.scene_rows(rows.filter(F.col("round_no").isin(list(config.ALL_ROUNDS))))
    return dk.driver_round_summary(t.tickets, rows, scenes, cohort_id)


def all_cohort_deck_sizes(spark: SparkSession, root: str, rounds=config.ALL_ROUNDS) -> DataFrame:
    """Deck sizes of every cohort, group and round in one run."""
    t = _tables(spark, root)
    groups = dk.group_list(rt.event_rows(t.risk_events, t.drivers))
    round_rows = dk.round_table(t.risk_events, rounds)
    scenes = ag.select_scenes(rt.event_rows(t.risk_events.filter(F.col("round_no").isin(list(rounds))), t.drivers, t.timeline))
    return dk.deck_sizes(groups, scenes, round_rows).select(
        "cohort_id", "round_no", "group_name", "sections", "scenes", "slides"
    )


def scene_map_layers(spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT, round_no: int | None = None) -> DataFrame:
    """Map layer of every scene chosen for a round, with its group."""
    t = _tables(spark, root)
    scenes = _chosen_events(t, cohort_id, round_no, with_fixes=True)
    layers = tr.map_layers(scenes, t.risk_events, t.timeline)
    chosen = scenes.select("group_name", "risk_id").distinct()
    return chosen.join(layers, "risk_id").select("group_name", "risk_id", "centre_latitude", "centre_longitude", "n_points")


def ingest_inspections(spark: SparkSession, root: str, load_time: str = config.DEFAULT_LOAD_TIME, out: str | None = None) -> DataFrame:
    """Append the rows of every valid reviewer file to the 13-column inspections table and list rejected files."""
    t = _tables(spark, root)
    folder = _folder(spark, "ingest_inspections", out)
    ins.load_inspections(t.review_files, load_time, f"{folder}/inspections", f"{folder}/rejected")
    return spark.read.parquet(f"{folder}/inspections")


def inspection_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer file: encoding, header width, records, round token and validity."""
    t = _tables(spark, root)
    return ins.file_audit(t.review_files)


def dedupe_inspections(spark: SparkSession, root: str, load_time: str = config.DEFAULT_LOAD_TIME, out: str | None = None) -> DataFrame:
    """Inspection rows loaded more than once collapsed to one, written to a table of their own."""
    folder = _folder(spark, "dedupe_inspections", out)
    ingest_inspections(spark, root, load_time, folder)
    return ins.write_deduplicated(spark, f"{folder}/inspections", f"{folder}/deduplicated")


def review_coverage(spark: SparkSession, root: str, load_time: str = config.DEFAULT_LOAD_TIME, out: str | None = None) -> DataFrame:
    """Events with review results per cohort and round; review rows of unknown events go to a side table."""
    t = _tables(spark, root)
    folder = _folder(spark, "review_coverage", out)
    rows, _ = ins.inspection_rows(t.review_files, load_time)
    ins.write_review_coverage(rows, t.risk_events, f"{folder}/coverage", f"{folder}/unknown_events")
    return spark.read.parquet(f"{folder}/coverage")


def apply_inspections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The event table with the latest review results of all files, written beside the original."""
    t = _tables(spark, root)
    folder = _folder(spark, "apply_inspections", out)
    return rv.write_reviewed_events(t.risk_events, t.review_files, f"{folder}/risk_events", f"{folder}/rejected")


def review_priority_conflicts(spark: SparkSession, root: str, load_time: str = config.DEFAULT_LOAD_TIME) -> DataFrame:
    """Events whose review rows disagree on discussion priority or comment."""
    t = _tables(spark, root)
    rows, _ = ins.inspection_rows(t.review_files, load_time)
    return ins.review_priority_conflicts(rows)


def media_keys(spark: SparkSession, root: str, prefix: str = config.MEDIA_PREFIX) -> DataFrame:
    """Object keys of every event's clip and thumbnail."""
    t = _tables(spark, root)
    return md.media_keys(t.risk_events, prefix)


def artifact_catalog(spark: SparkSession, root: str, output_root: str = config.OUTPUT_ROOT) -> DataFrame:
    """Catalog of produced files with kind, event id and modification time."""
    t = _tables(spark, root)
    return md.artifact_catalog(t.output_files, output_root)


def stale_outputs(spark: SparkSession, root: str, output_root: str = config.OUTPUT_ROOT) -> DataFrame:
    """Produced files of no current event, or empty, for clean-up."""
    t = _tables(spark, root)
    return md.stale_outputs(md.artifact_catalog(t.output_files, output_root), t.risk_events)


def _scene_assets(t: Tables, cohort_id: int, round_no: int | None, prefix: str) -> DataFrame:
    return md.scene_assets(_chosen_events(t, cohort_id, round_no), t.risk_events, prefix)


def media_worklist(
    spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT, round_no: int | None = None,
    output_root: str = config.OUTPUT_ROOT, prefix: str = config.MEDIA_PREFIX,
) -> DataFrame:
    """Maps, resized clips and thumbnails still to produce for a round's scenes."""
    t = _tables(spark, root)
    return md.media_worklist(_scene_assets(t, cohort_id, round_no, prefix), t.output_files, output_root)


def media_scan(
    spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT, round_no: int | None = None,
    prefix: str = config.MEDIA_PREFIX,
) -> DataFrame:
    """The bytes of each scene's clip and thumbnail from the object store; missing and empty objects are told apart."""
    t = _tables(spark, root)
    return md.media_scan(_scene_assets(t, cohort_id, round_no, prefix), t.media_objects, prefix)


def risk_csv_export(spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT, path: str | None = None) -> DataFrame:
    """Export the cohort's risk table as Shift-JIS CSV under ``path`` and read it back."""
    t = _tables(spark, root)
    table = rt.export_order(rt.risk_table(t.risk_events, t.drivers, t.timeline, cohort_id, version=2))
    target = path or scratch_path(spark, f"risk_csv_export/{uuid.uuid4().hex}")
    export.export_risk_csv(table, target)
    back = export.read_risk_csv(spark, target, table.schema)
    return back.select("risk_id", "full_name", "group_name", "risk_name", "comment", "repeat_count", "home_km", "ended_at")


def timeline_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticket GPS counters: duplicates, conflicting seconds, sentinels, missing values."""
    t = _tables(spark, root)
    return tl.timeline_quality(t.timeline)


def timeline_dedup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One fix per ticket and second where all copies agree; conflicting ones go to a quarantine table."""
    t = _tables(spark, root)
    folder = _folder(spark, "timeline_dedup", out)
    tl.write_timeline_dedup(t.timeline, f"{folder}/timeline", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/timeline")


def build_review_decks(
    spark: SparkSession, root: str, cohort_id: int = config.DEFAULT_COHORT, rounds=config.ALL_ROUNDS,
    out: str | None = None, user_ids=None,
) -> DataFrame:
    """Run the deck job into ``out``; a second run there goes on where the first stopped."""
    t = _tables(spark, root)
    return rd.build_review_decks(t, _folder(spark, "review_decks", out), cohort_id, rounds, user_ids)


def refresh_review_decks(spark: SparkSession, root: str, title: str = config.SERIES_TITLE, out: str | None = None) -> DataFrame:
    """Which decks of all cohorts change with the reviewers' results; only those are written anew."""
    t = _tables(spark, root)
    rows = rt.risk_rows(t.risk_events, t.drivers, t.timeline, materialize_result=True)
    records, _ = rv.reviewed_records(t.review_files)
    return rf.refresh_review_decks(rows, rv.latest_reviews(records), t.tickets, _folder(spark, "refresh_review_decks", out), title)


def priority_suggestion(spark: SparkSession, root: str, load_time: str = config.DEFAULT_LOAD_TIME) -> DataFrame:
    """Suggested discussion priority for events reviewers left unprioritised."""
    t = _tables(spark, root)
    rows = rt.risk_rows(t.risk_events, t.drivers, t.timeline, version=2)
    reviews, _ = ins.inspection_rows(t.review_files, load_time)
    return pr.priority_suggestion(rows, reviews)


def group_round_trend(spark: SparkSession, root: str) -> DataFrame:
    """Shown events per participating driver by group and round, with the change between rounds."""
    t = _tables(spark, root)
    rows = rt.event_rows(t.risk_events, t.drivers)
    return dk.group_round_trend(rows, t.tickets, t.drivers)


def discussion_effect(spark: SparkSession, root: str) -> DataFrame:
    """How many repeated risks return in the next round, with and without a discussion in between."""
    t = _tables(spark, root)
    return pg.discussion_effect(t.risk_events, t.timeline, t.tickets)


def score_progress(spark: SparkSession, root: str) -> DataFrame:
    """Whether scores rise because drivers improve or because weaker ones drop out."""
    return pg.score_progress(_tables(spark, root).tickets)


def driver_location_history(spark: SparkSession, root: str) -> DataFrame:
    """Rounds and risk names seen at each road link, per driver."""
    t = _tables(spark, root)
    return loc.driver_location_history(t.risk_events, t.timeline, t.drivers)


def praised_examples(spark: SparkSession, root: str) -> DataFrame:
    """For every scene to learn from, a praised event of another driver at the same place."""
    t = _tables(spark, root)
    return loc.praised_examples(t.risk_events, t.timeline, t.drivers)


def agreed_priorities(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One priority per event from all reviewers' votes; each reviewer's reliability is written beside it."""
    t = _tables(spark, root)
    agreed, reliability = vt.agreed_priorities(t.priority_votes, t.risk_events)
    reliability.write.parquet(f"{_folder(spark, 'agreed_priorities', out)}/reliability")
    return agreed


def absent_drivers(t: Tables) -> DataFrame:
    """Drivers without a ticket in the latest round of any cohort they belong to: they no longer take part."""
    rounds = t.tickets.groupBy("cohort_id").agg(F.max("round_no").alias("latest"))
    last = t.tickets.join(rounds, "cohort_id").groupBy("user_id").agg(F.max(F.col("round_no") == F.col("latest")).alias("present"))
    return last.filter(~F.col("present")).select("user_id")


def erase_drivers(spark: SparkSession, root: str, user_ids=None, out: str | None = None) -> DataFrame:
    """Remove drivers (by default those who no longer take part) from every table, and list their files to delete."""
    t = _tables(spark, root)
    if user_ids is None:
        users = absent_drivers(t)
    else:
        users = spark.createDataFrame([(int(u),) for u in user_ids], "user_id long")
    names = ["drivers", "group_members", "tickets", "risk_events", "timeline", "priority_votes", "output_files", "media_objects"]
    tables = {name: getattr(t, name) for name in names}
    records, _ = rv.reviewed_records(t.review_files)
    tables["inspections"] = records.select(*[c for c in ins.INSPECTION_COLUMNS if c != "created_at"], "path")
    return er.erase_drivers(tables, users, _folder(spark, "erase_drivers", out)).select("table_name", "removed", "kept")

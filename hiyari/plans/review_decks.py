"""The deck job end to end, for a cohort and its chosen rounds.

Every stage writes one table under the output folder and is finished when its
write is committed.  A run that finds a finished stage reads it, so a job that
stopped goes on with the stage it was in.  A folder holds the decks of one state of the input
tables; take a new one after they change.

``risk_table/``            the second-version risk table of all chosen drivers
``scenes/``                agenda rows of every chosen round, with captions
``group_risk_matrix/``     event counts per group, risk name and round
``score_summary/``         the cohort's age-band scores
``pending/``               assets that the output folder lacks
``assets/``                the maps drawn for them, and the clips and thumbnails found in the media store
``deck_summary/``          the row per deck that the job returns
``decks/round_no=N/``      the outlines of a round's decks, one stage per round
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiyari import config
from hiyari.functions import columns as C
from hiyari.plans import agenda as ag
from hiyari.plans import decks as dk
from hiyari.plans import media as md
from hiyari.plans import risk_table as rt
from hiyari.plans import summaries as sm
from hiyari.plans import trajectories as tr
from hiyari.sources.files import matching_paths
from hiyari.sources.tables import Tables

SUMMARY_COLUMNS = ["round_no", "group_name", "file_name", "sections", "scenes", "slides", "pending_assets"]


def finished_stage(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table under ``path``, made and written first unless an earlier run has committed it.

    Every attempt writes a folder of its own, so what a stopped one left is never read.
    """
    done = matching_paths(spark, os.path.join(path, "attempt-*", "_SUCCESS"))
    if done:
        return spark.read.parquet(os.path.dirname(done[0]))
    attempt = os.path.join(path, f"attempt-{uuid.uuid4().hex}")
    make().write.parquet(attempt)
    return spark.read.parquet(attempt)


def made_assets(pending: DataFrame, scenes: DataFrame, t: Tables, prefix: str) -> DataFrame:
    """Contents of the pending assets: drawn maps as JSON text, clips and thumbnails as bytes.

    Assets whose source the media store lacks are left out and stay pending.
    """
    maps = pending.filter(F.col("kind") == "map")
    layers = tr.map_layers(scenes.join(maps, "risk_id", "left_semi"), t.risk_events, t.timeline)
    coloured = F.transform("polylines", lambda p: F.struct(
        p["speed_step"].alias("speed_step"), C.speed_colour(p["speed_step"]).alias("colour"), p["segments"].alias("segments")
    ))
    drawn = F.to_json(F.struct(coloured.alias("polylines"), "start", "end")).cast("binary")
    maps = maps.join(layers.select("risk_id", drawn.alias("content")), "risk_id").select("risk_id", "kind", "relative_path", "content")
    found = md.media_scan(pending, t.media_objects, prefix).filter(F.col("state") == "found")
    return maps.unionByName(found.select("risk_id", "kind", "relative_path", "content"))


def build_review_decks(
    t: Tables,
    out: str,
    cohort_id: int,
    rounds: Iterable[int],
    user_ids: Sequence[int] | None = None,
    output_root: str = config.OUTPUT_ROOT,
    prefix: str = config.MEDIA_PREFIX,
    title: str = config.SERIES_TITLE,
) -> DataFrame:
    """Build every group's deck content for the chosen rounds and return one summary row per deck."""
    spark, rounds = t.spark, [int(r) for r in rounds]
    stage = lambda name, make: finished_stage(spark, os.path.join(out, name), make)
    chosen = F.col("round_no").isin(rounds)

    rows = stage("risk_table", lambda: rt.risk_rows(t.risk_events, t.drivers, t.timeline, cohort_id=cohort_id, user_ids=user_ids))
    scenes = stage("scenes", lambda: ag.with_captions(ag.scene_rows(rows.filter(chosen))))
    matrix = stage("group_risk_matrix", lambda: dk.group_risk_matrix(rows))
    scores = stage("score_summary", lambda: sm.cohort_age_band_scores(t.tickets.filter(F.col("cohort_id") == cohort_id)))
    assets = lambda: md.scene_assets(scenes, t.risk_events, prefix)
    pending = stage("pending", lambda: md.media_worklist(assets(), t.output_files, output_root))
    stage("assets", lambda: made_assets(pending, scenes, t, prefix))

    def summary() -> DataFrame:
        of_cohort = spark.createDataFrame([(cohort_id, r) for r in rounds], "cohort_id int, round_no int")
        sizes = dk.file_names(dk.deck_sizes(dk.group_list(rows), scenes, of_cohort), t.cohorts, user_ids)
        waiting = scenes.select(*ag.DECK_KEYS, "risk_id").distinct().join(pending, "risk_id")
        waiting = waiting.groupBy(*ag.DECK_KEYS).agg(F.count(F.lit(1)).alias("pending_assets"))
        return sizes.join(waiting, ag.DECK_KEYS, "left").fillna(0, ["pending_assets"]).select(*SUMMARY_COLUMNS, "cohort_id")

    decks = stage("deck_summary", summary)
    for r in rounds:
        own = F.col("round_no") == r
        stage(f"decks/round_no={r}", lambda: dk.deck_outline(
            dk.with_figures(decks.filter(own), matrix, scores), scenes.filter(own), title
        ).drop("round_no"))
    return decks.select(*SUMMARY_COLUMNS)

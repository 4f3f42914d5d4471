"""Find the decks that new review results change, and write only those anew.

Reviews change an event's session priority and comment and nothing else in the
risk table.  So the table is built once, and only decks with an event whose
values differ are built twice and compared slide by slide.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiyari import config
from hiyari.operators.materialize import materialize
from hiyari.plans import agenda as ag
from hiyari.plans import decks as dk
from hiyari.plans.reviewed_events import apply_to_risk_rows
from hiyari.plans.summaries import cohort_age_band_scores

SLIDE = ["slide_no", "kind", "title", "body", "link"]


def touched_decks(before: DataFrame, after: DataFrame) -> DataFrame:
    """Decks with an event whose session priority or comment differs between two versions of the risk rows."""
    values = ["risk_id", *ag.DECK_KEYS, "session_priority", "comment"]
    old, new = before.select(*values).distinct(), after.select(*values).distinct()
    versions = old.unionByName(new).groupBy(*values).agg(F.count(F.lit(1)).alias("n"))
    return versions.filter("n = 1").select(*ag.DECK_KEYS).distinct()


def changed_decks(before: DataFrame, after: DataFrame) -> DataFrame:
    """Decks whose two outlines differ in any slide: NULLs are equal, text compares exactly."""
    signed = before.withColumn("n", F.lit(1)).unionByName(after.withColumn("n", F.lit(-1)))
    return signed.groupBy(*ag.DECK_KEYS, *SLIDE).agg(F.sum("n").alias("n")).filter("n <> 0").select(*ag.DECK_KEYS).distinct()


def _outlines(rows: DataFrame, decks: DataFrame, title: str) -> DataFrame:
    return dk.deck_outline(decks, materialize(ag.with_captions(ag.scene_rows(rows))), title)


def refresh_review_decks(
    rows: DataFrame, latest: DataFrame, tickets: DataFrame, out: str, title: str = config.SERIES_TITLE
) -> DataFrame:
    """One row per deck with its slides before and after the reviews, and whether it ``changed``.

    ``rows`` is the second-version risk table of all cohorts, ``latest`` the
    result of ``latest_reviews``.  The new outlines of changed decks replace their
    own partitions of the table under ``out``, one per cohort, round and ``deck``
    (a digest of the group's name); others are not touched.
    """
    after = materialize(apply_to_risk_rows(rows, latest))
    groups = dk.group_list(rows)
    decks = groups.join(rows.select("cohort_id", "round_no").distinct(), "cohort_id")
    rounds = rows.select("cohort_id", "round_no").distinct()
    old_sizes, new_sizes = (materialize(dk.deck_sizes(groups, ag.select_scenes(r), rounds)) for r in (rows, after))

    touched = materialize(touched_decks(rows, after))
    some = lambda df: df.join(touched, ag.DECK_KEYS, "left_semi")
    figures = lambda sizes: dk.with_figures(some(sizes), dk.group_risk_matrix(rows), cohort_age_band_scores(tickets))
    old, new = _outlines(some(rows), figures(old_sizes), title), materialize(_outlines(some(after), figures(new_sizes), title))
    changed = materialize(changed_decks(old, new))

    outlines = new.join(changed, ag.DECK_KEYS, "left_semi").withColumn("deck", F.substring(F.sha2("group_name", 256), 1, 16))
    outlines.repartition("cohort_id", "round_no", "deck").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "cohort_id", "round_no", "deck"
    ).parquet(os.path.join(out, "decks"))
    return (
        decks.select(*ag.DECK_KEYS)
        .join(old_sizes.select(*ag.DECK_KEYS, F.col("slides").alias("slides_before")), ag.DECK_KEYS)
        .join(new_sizes.select(*ag.DECK_KEYS, F.col("slides").alias("slides_after")), ag.DECK_KEYS)
        .join(changed.withColumn("changed", F.lit(True)), ag.DECK_KEYS, "left")
        .select(*ag.DECK_KEYS, "slides_before", "slides_after", F.coalesce("changed", F.lit(False)).alias("changed"))
    )

"""Reviewers' results brought into the events that risk tables and decks are built on.

Several files may review the same event.  The latest review counts, by the
file's modification time, then its path, then the record's place in the file.
``latest_reviews`` reduces review rows to one row per event with these places,
so two such tables merge by the same rule (``merge_reviews``) and the order in
which files are read never matters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiyari.functions import columns as C
from hiyari.plans.inspections import reviewed_records

# Files with fewer header fields carry no session priority and comment.
SESSION_COLUMNS_FROM = 11


def latest_reviews(records: DataFrame) -> DataFrame:
    """Per event: its latest ``review`` and its latest ``session`` values, each with its ``place``.

    ``session`` is NULL for an event that only files without session columns name.
    """
    place = F.struct("modification_time", "path", "record_no")
    review = F.struct(place.alias("place"), F.col("review_comment"))
    session = F.struct(place.alias("place"), F.col("session_priority"), F.col("session_comment"))
    return records.filter(F.col("detection_id").isNotNull()).groupBy(F.col("detection_id").alias("risk_id")).agg(
        F.max_by(review, place).alias("review"),
        F.max_by(session, F.when(F.col("columns") >= SESSION_COLUMNS_FROM, place)).alias("session"),
    )


def merge_reviews(*latest: DataFrame) -> DataFrame:
    """Several results of ``latest_reviews`` as one."""
    return reduce(DataFrame.unionByName, latest).groupBy("risk_id").agg(
        F.max_by("review", "review.place").alias("review"), F.max_by("session", "session.place").alias("session")
    )


def apply_reviews(events: DataFrame, latest: DataFrame) -> DataFrame:
    """``events`` with the values of their latest reviews, NULL ones too, and whether they have any (``reviewed``).

    An event without a review, or without one that has session values, keeps its own.
    """
    joined = events.join(latest, "risk_id", "left")
    replaced = {
        "review_comment": F.when(F.col("review").isNotNull(), F.col("review.review_comment")).otherwise(F.col("review_comment")),
        "session_priority": F.when(F.col("session").isNotNull(), F.col("session.session_priority")).otherwise(F.col("session_priority")),
        "session_comment": F.when(F.col("session").isNotNull(), F.col("session.session_comment")).otherwise(F.col("session_comment")),
    }
    columns = [replaced[c].alias(c) if c in replaced else F.col(c) for c in events.columns]
    return joined.select(*columns, F.col("review").isNotNull().alias("reviewed"))


def apply_to_risk_rows(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows of the second-version risk table with the session values of their latest reviews.

    No other column of these rows depends on reviews, so they need no second build.
    """
    joined = rows.join(latest.select("risk_id", "session"), "risk_id", "left")
    reviewed, session = F.col("session").isNotNull(), F.col("session")
    replaced = {
        "session_priority": F.when(reviewed, session["session_priority"]).otherwise(F.col("session_priority")),
        "comment": F.when(reviewed, C.blank_to_null(session["session_comment"])).otherwise(F.col("comment")),
    }
    return joined.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in rows.columns])


def reviewed_events(events: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The events with the results of all reviewer files, and the files that were rejected."""
    records, rejected = reviewed_records(files)
    return apply_reviews(events, latest_reviews(records)), rejected


def write_reviewed_events(events: DataFrame, files: DataFrame, target: str, rejected_target: str) -> DataFrame:
    """Write the updated event table to the new location ``target`` and list rejected files; the input table stays."""
    updated, rejected = reviewed_events(events, files)
    rejected.write.parquet(rejected_target)
    updated.write.parquet(target)
    return events.sparkSession.read.parquet(target)

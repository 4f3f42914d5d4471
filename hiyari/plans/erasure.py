"""Remove drivers who withdraw from every stored table.

Removal follows the keys: drivers to their tickets, tickets to events and GPS
fixes, events to reviews, votes and produced files.  All tables are written
anew beside the old ones, and a manifest that lists them is written last.  A
reader that follows the manifest changes to all new tables at once; a run that
stops half-way has published nothing.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiyari import config
from hiyari.operators.materialize import materialize
from hiyari.plans.media import artifact_catalog
from hiyari.sources.files import path_exists

MANIFEST = "manifest"


def _without(rows: DataFrame, *named: tuple[str, DataFrame]) -> DataFrame:
    """``rows`` that have none of the given (column, ids); a NULL is never among the ids."""
    return reduce(lambda kept, x: kept.join(x[1].toDF("_gone"), F.col(x[0]) == F.col("_gone"), "left_anti"), named, rows)


def _removed_events(events: DataFrame, users: DataFrame, tickets: DataFrame) -> DataFrame:
    by_user = events.join(users, "user_id", "left_semi").select("risk_id")
    return by_user.union(events.join(tickets, "ticket_id", "left_semi").select("risk_id")).distinct()


def kept_tables(tables: dict[str, DataFrame], user_ids: DataFrame, output_root: str = config.OUTPUT_ROOT) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """What stays of every table, and lists of what has to be removed elsewhere.

    ``tables`` maps names to DataFrames; ``inspections`` are review rows with the
    ``path`` of their file.  The lists are ``files_to_delete`` (maps, clips and
    thumbnails, in the output folder and the media store) and
    ``review_files_with_events`` (review files that still hold removed events).
    """
    users = user_ids.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    tickets = materialize(tables["tickets"].join(users, "user_id", "left_semi").select("ticket_id").distinct())
    events = materialize(_removed_events(tables["risk_events"], users, tickets))
    files = artifact_catalog(tables["output_files"], output_root, keep=["path"])
    gone_files = files.join(events, "risk_id", "left_semi").select("path")
    # Folders only: the last part of a path is the object's own name.
    folders = tables["media_objects"].select("path", F.explode(F.expr("slice(split(path, '/'), 1, size(split(path, '/')) - 1)")).alias("ticket_id"))
    gone_media = folders.join(tickets, "ticket_id", "left_semi").select("path").distinct()
    kept = {
        "drivers": _without(tables["drivers"], ("user_id", users)),
        "group_members": _without(tables["group_members"], ("user_id", users)),
        "tickets": _without(tables["tickets"], ("user_id", users)),
        "risk_events": _without(tables["risk_events"], ("user_id", users), ("ticket_id", tickets)),
        "timeline": _without(tables["timeline"], ("ticket_id", tickets)),
        "inspections": _without(tables["inspections"], ("detection_id", events)).drop("path"),
        "priority_votes": _without(tables["priority_votes"], ("risk_id", events)),
        "output_files": _without(tables["output_files"], ("path", gone_files)),
        "media_objects": _without(tables["media_objects"], ("path", gone_media)),
    }
    held = tables["inspections"].join(events, F.col("detection_id") == F.col("risk_id"), "left_semi").select("path").distinct()
    return kept, {"files_to_delete": gone_files.union(gone_media), "review_files_with_events": held}


def erase_drivers(tables: dict[str, DataFrame], user_ids: DataFrame, out: str, output_root: str = config.OUTPUT_ROOT) -> DataFrame:
    """Write all tables without the drivers' rows under ``out`` and return the manifest.

    The manifest has a row per table: its name, how many rows were ``removed``
    and ``kept``, and its new ``location``.
    """
    spark = user_ids.sparkSession
    kept, lists = kept_tables(tables, user_ids, output_root)
    for name, rows in lists.items():
        rows.write.parquet(os.path.join(out, name))
    entries = []
    for name, rows in kept.items():
        location = os.path.join(out, name)
        rows.write.parquet(location)
        left = spark.read.parquet(location).count()
        entries.append((name, tables[name].count() - left, left, location))
    spark.createDataFrame(entries, "table_name string, removed long, kept long, location string").coalesce(1).write.parquet(os.path.join(out, MANIFEST))
    return spark.read.parquet(os.path.join(out, MANIFEST))


def published_tables(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The tables that the manifest under ``out`` lists; none while it is not complete."""
    if not path_exists(spark, os.path.join(out, MANIFEST, "_SUCCESS")):
        return {}
    return {r.table_name: spark.read.parquet(r.location) for r in spark.read.parquet(os.path.join(out, MANIFEST)).collect()}

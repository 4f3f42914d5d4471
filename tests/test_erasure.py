"""Withdrawn drivers leave every table, rows with NULL keys stay, and a second run finds nothing."""

import os

from pyspark.sql import functions as F

from hiyari import jobs
from hiyari.plans import erasure
from hiyari.plans.inspections import INSPECTION_COLUMNS
from hiyari.plans.reviewed_events import reviewed_records
from hiyari.sources.tables import Tables


def test_erase_drivers_from_all_tables(spark, data_root, tmp_path):
    root = os.path.join(data_root, "odd")
    t = Tables(spark, root)
    users = [r.user_id for r in t.tickets.filter("user_id IS NOT NULL").select("user_id").distinct().orderBy("user_id").limit(5).collect()]
    out = str(tmp_path / "first")
    got = {r.table_name: (r.removed, r.kept) for r in jobs.erase_drivers(spark, root, [*users, users[0], -5], out).collect()}
    tickets = {r.ticket_id for r in t.tickets.collect() if r.user_id in users}
    events = {r.risk_id for r in t.risk_events.collect() if r.user_id in users or r.ticket_id in tickets}
    records = reviewed_records(t.review_files)[0].select("detection_id", "path").collect()
    produced = [r for r in t.output_files.collect() if r.path.rsplit("/", 1)[1].split(".")[0] in {str(e) for e in events}]
    media = [r for r in t.media_objects.select("path").collect() if set(r.path.split("/")[:-1]) & tickets]
    want = {
        "drivers": sum(r.user_id in users for r in t.drivers.collect()),
        "group_members": sum(r.user_id in users for r in t.group_members.collect()),
        "tickets": sum(r.user_id in users for r in t.tickets.collect()),
        "risk_events": sum(r.user_id in users or r.ticket_id in tickets for r in t.risk_events.collect()),
        "timeline": sum(r.ticket_id in tickets for r in t.timeline.select("ticket_id").collect()),
        "inspections": sum(r.detection_id in events for r in records),
        "priority_votes": sum(r.risk_id in events for r in t.priority_votes.collect()),
        "output_files": len(produced), "media_objects": len(media),
    }
    assert {name: removed for name, (removed, _) in got.items()} == want
    assert want["timeline"] and want["risk_events"] and want["output_files"] and want["media_objects"]
    listed = {r.path for r in spark.read.parquet(f"{out}/files_to_delete").collect()}
    assert listed == {r.path for r in [*produced, *media]}
    held = {r.path for r in spark.read.parquet(f"{out}/review_files_with_events").collect()}
    assert held == {r.path for r in records if r.detection_id in events}

    kept = erasure.published_tables(spark, out)
    assert {name: df.count() for name, df in kept.items()} == {name: n for name, (_, n) in got.items()}
    assert kept["inspections"].columns == [c for c in INSPECTION_COLUMNS if c != "created_at"]
    again = kept | {"inspections": kept["inspections"].withColumn("path", F.lit(""))}
    second = erasure.erase_drivers(again, spark.createDataFrame([(u,) for u in users], "user_id long"), str(tmp_path / "second"))
    assert all(r.removed == 0 for r in second.collect())
    assert erasure.published_tables(spark, str(tmp_path / "third")) == {}

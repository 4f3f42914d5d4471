"""Jobs that write tables: risk table export order and partitioning, timeline dedup with quarantine."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from hiyari.plans import risk_table, timeline
from hiyari.sources.tables import SCHEMAS, Tables


def test_risk_table_writers(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "odd"))
    table = risk_table.risk_table(t.risk_events, t.drivers, t.timeline, 3)
    path = str(tmp_path / "risk_table")
    risk_table.write_risk_table(table, path)
    back = spark.read.parquet(path)
    assert back.count() == table.count()
    rows = [(r.round_no, r.user_id, r.risk_id) for r in back.collect()]
    key = lambda k: tuple((v is None, v) for v in k)
    assert rows == sorted(rows, key=key)
    everyone = risk_table.risk_table_all_cohorts(t.risk_events, t.drivers, t.timeline)
    by_cohort = str(tmp_path / "all")
    risk_table.write_risk_table(everyone, by_cohort, partition_by="cohort_id")
    folders = {d for d in os.listdir(by_cohort) if d.startswith("cohort_id=")}
    assert folders == {f"cohort_id={r[0]}" for r in everyone.select("cohort_id").distinct().collect()}


def test_timeline_dedup_writes_clean_and_quarantine(spark, data_root, tmp_path):
    fixes = Tables(spark, os.path.join(data_root, "odd")).timeline
    clean_path, quarantine_path = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    timeline.write_timeline_dedup(fixes, clean_path, quarantine_path)
    clean, quarantine = spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)
    keys = ["ticket_id", "time_second"]
    assert clean.groupBy(*keys).count().filter("count > 1").count() == 0
    assert clean.join(quarantine, keys, "inner").count() == 0
    # Every source row is either represented in the clean table or kept, with its copies, in quarantine.
    kept = quarantine.agg(F.sum("copies")).first()[0] or 0
    clean_rows = fixes.join(clean.select(*keys), keys, "left_semi").count()
    assert clean_rows + kept == fixes.count()
    assert quarantine.filter(F.col("conflicts") < 2).count() == 0
    distinct_conflicts = Counter((r.ticket_id, r.time_second) for r in quarantine.collect())
    assert all(n >= 2 for n in distinct_conflicts.values())


def test_timeline_jobs_shuffle_whole_rows_once(spark):
    start = dt.datetime(2025, 5, 1)
    rows = [(f"t{k % 3}", start + dt.timedelta(seconds=k), 35.0, 139.0, 35.0, 139.0, 1.0, k, 2.0) for k in range(20)]
    fixes = spark.createDataFrame(rows, SCHEMAS["timeline"])
    for result in (*timeline.timeline_dedup(fixes), timeline.timeline_quality(fixes)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        # The only other shuffle sums a ticket's counters.
        assert [line.split("hashpartitioning(")[1].count("#") for line in plan.splitlines() if "hashpartitioning" in line] in ([2], [1, 2])

"""Properties of the custom operators against brute-force versions, and plan checks."""

import datetime as dt
import os
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from hiyari import jobs
from hiyari.operators.joins import with_window_fixes
from hiyari.operators.ranking import ordinal, rank_ascending
from hiyari.plans import trajectories

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

events_st = st.lists(
    st.tuples(st.sampled_from(["A", "B", None]), st.integers(0, 400), st.integers(0, 40)), min_size=1, max_size=12
)
fixes_st = st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.integers(-30, 500)), max_size=60)


@SETTINGS
@given(events_st, fixes_st, st.integers(0, 15))
def test_bucketed_window_join_equals_range_join(spark, events, fixes, pad):
    ev = spark.createDataFrame(
        [(i, t, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s + d)) for i, (t, s, d) in enumerate(events)],
        "risk_id long, ticket_id string, started_at timestamp_ntz, ended_at timestamp_ntz",
    )
    fx = spark.createDataFrame(
        [(t, T0 + dt.timedelta(seconds=s)) for t, s in fixes], "ticket_id string, time_second timestamp_ntz"
    )
    got = Counter(tuple(r) for r in with_window_fixes(ev, fx, pad).select("risk_id", "time_second").collect())
    want = Counter(
        (i, T0 + dt.timedelta(seconds=fs))
        for i, (t, s, d) in enumerate(events) for ft, fs in fixes
        if t is not None and ft == t and s - pad <= fs <= s + d + pad
    )
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), st.one_of(st.none(), st.integers(0, 5))), max_size=40))
def test_rank_from_multiplicities_equals_sql_rank(spark, rows):
    df = spark.createDataFrame([(i, g, None if v is None else float(v)) for i, (g, v) in enumerate(rows)],
                               "id long, g int, v double")
    want = {r.id: r.r for r in df.withColumn(
        "r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last()))).collect()}
    assert {r.id: r.r for r in rank_ascending(df, ["g"], "v", "r").collect()} == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(-50, 50)), unique=True, max_size=60))
def test_distributed_positions_equal_row_number(spark, rows):
    df = spark.createDataFrame(rows, "g string, k int") if rows else spark.createDataFrame([], "g string, k int")
    want = {(r.g, r.k): r.p for r in df.withColumn("p", F.row_number().over(Window.partitionBy("g").orderBy("k"))).collect()}
    assert {(r.g, r.k): r.p for r in ordinal(df, ["g"], ["k"], "p").collect()} == want


@SETTINGS
@given(events_st, st.integers(0, 15))
def test_overlapping_windows_equal_all_pairs_check(spark, events, pad):
    rows = [(i, t, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s + d), None, None)
            for i, (t, s, d) in enumerate(events)]
    ev = spark.createDataFrame(rows, "risk_id long, ticket_id string, started_at timestamp_ntz, "
                                     "ended_at timestamp_ntz, x int, y int")
    got = Counter(tuple(r) for r in trajectories.overlapping_event_windows(ev, pad).collect())
    want = Counter()
    for a, ta, sa, ea, _, _ in rows:
        for b, tb, sb, eb, _, _ in rows:
            lo, hi = max(sa, sb) - dt.timedelta(seconds=pad), min(ea, eb) + dt.timedelta(seconds=pad)
            if ta is not None and ta == tb and a < b and lo <= hi:
                want[(a, b, ta, (hi - lo).total_seconds())] += 1
    assert got == want


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    for name in ["risk_table_v2", "event_trajectories", "scene_agenda", "location_users", "deck_sizes",
                 "overlapping_event_windows", "timeline_quality"]:
        df = getattr(jobs, name)(spark, root)
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
    trajectories_plan = jobs.event_trajectories(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(mm_latitude), Not(EqualTo(mm_latitude,-99.0))" in trajectories_plan
    risk_plan = jobs.round_counts(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(cohort_id,3)" in risk_plan
    assert "ReadSchema: struct<ticket_id:string,time_second:timestamp_ntz,link_id:bigint>" in risk_plan


def test_hot_group_spans_partitions(spark):
    # One group holds every row, with many ties and some NULLs.
    values = [None if i % 97 == 0 else float(i % 400) for i in range(6000)]
    df = spark.createDataFrame([(i, "hot", v) for i, v in enumerate(values)], "id long, g string, v double")
    ranked = rank_ascending(df, ["g"], "v", "r")
    assert "rank(" not in ranked._jdf.queryExecution().optimizedPlan().toString()
    parts = df.repartitionByRange(8, "g", F.col("v").asc_nulls_last()).select(F.spark_partition_id()).distinct().count()
    assert parts > 1
    present = sorted(v for v in values if v is not None)
    first = {}
    for pos, v in enumerate(present):
        first.setdefault(v, pos + 1)
    want = {i: (first[v] if v is not None else len(present) + 1) for i, v in enumerate(values)}
    assert {r.id: r.r for r in ranked.collect()} == want
    positions = ordinal(df.filter(F.col("v").isNotNull()), ["g"], [F.col("v").asc(), F.col("id").asc()], "p")
    got = sorted((r.p, r.v, r.id) for r in positions.collect())
    assert [p for p, _, _ in got] == list(range(1, len(present) + 1))
    assert [v for _, v, _ in got] == present


def test_ordinal_numbers_one_large_group_like_row_number(spark):
    rows = spark.range(400_000).select(F.lit(1).alias("g"), F.xxhash64("id").alias("v"), F.concat(F.lit("kept "), "id").alias("other"))
    want = F.row_number().over(Window.partitionBy("g").orderBy("v"))
    assert ordinal(rows, ["g"], ["v"], "p").withColumn("want", want).where("p <> want").isEmpty()

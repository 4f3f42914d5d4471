"""The one-pass map layer equals the composition of the separate trajectory jobs."""

import os

from pyspark.sql import functions as F

import oracle
from hiyari.plans import risk_table, trajectories
from hiyari.sources.tables import Tables


def test_map_layers_equal_composed_jobs(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    rows = risk_table.risk_rows(t.risk_events, t.drivers, t.timeline, version=2, cohort_id=3)
    got = trajectories.map_layers(rows, t.risk_events, t.timeline)

    traj = trajectories.event_trajectories(t.risk_events.join(rows.select("risk_id"), "risk_id", "left_semi"), t.timeline)
    n_points = trajectories.moving_points(traj).groupBy("risk_id").agg(F.count(F.lit(1)).cast("int").alias("n"))
    lines = trajectories.speed_polylines(trajectories.trajectory_segments(traj))
    key = F.struct(F.col("speed_step").isNull(), "speed_step")
    polylines = lines.groupBy("risk_id").agg(
        F.sort_array(F.collect_list(F.struct(key.alias("k"), "speed_step", "segments"))).alias("p")
    ).select("risk_id", F.transform("p", lambda x: F.struct(x["speed_step"], x["segments"])).alias("polylines"))
    ends = trajectories.trajectory_endpoints(traj)
    want = (
        rows.groupBy("risk_id").agg(F.struct(F.min("mm_latitude").alias("mm_latitude"),
                                             F.min("mm_longitude").alias("mm_longitude")).alias("c"))
        .join(n_points, "risk_id", "left").join(polylines, "risk_id", "left").join(ends, "risk_id", "left")
        .select(
            "risk_id", "c.mm_latitude", "c.mm_longitude", F.coalesce("n", F.lit(0)), "polylines",
            F.when(F.col("start_time").isNotNull(),
                   F.struct("start_time", "start_latitude", "start_longitude", "start_heading")),
            F.when(F.col("end_time").isNotNull(), F.struct("end_time", "end_latitude", "end_longitude", "end_heading")),
        )
    )
    assert oracle.spark_rows(got) == oracle.spark_rows(want)
    assert got.filter(F.col("n_points") == 0).filter(F.col("polylines").isNotNull()).count() == 0

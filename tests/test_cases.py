"""Hand-worked cases: small inputs built here, expected values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hiyari.functions import columns as C
from hiyari.plans import agenda, decks, risk_table, summaries, trajectories
from hiyari.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 3, 5, 9, 0, 0)


def _events(spark, rows):
    full = []
    for r in rows:
        base = dict(risk_id=None, user_id=None, round_no=1, cohort_id=1, ticket_id=None, risk_name="脇見",
                    visible_status=0, started_at=None, ended_at=None, review_comment=None, session_priority=None,
                    session_comment=None, movie_path=None, thumbnail_path=None)
        base.update(r)
        full.append(tuple(base[f.name] for f in SCHEMAS["risk_events"].fields))
    return spark.createDataFrame(full, SCHEMAS["risk_events"])


def _fix(ticket, second, link=None, metres=None, lat=35.0, lon=137.0, mm_lat=35.0, mm_lon=137.0, speed=10.0):
    return (ticket, second, lat, lon, mm_lat, mm_lon, speed, link, metres)


def test_repeat_location_windows(spark):
    spec = [  # risk_id, user, round, status, link, metres
        (1, 1, 1, 0, 10, 500.0), (2, 1, 1, 0, 10, 500.0), (3, 1, 1, 0, 11, 5000.0), (4, 1, 1, 0, None, None),
        (5, 1, 5, 0, 10, 501.0), (6, 2, 1, 2, 10, 5001.0), (7, 3, 1, 1, 10, 100.0),
    ]
    events, fixes = [], []
    for rid, user, rnd, status, link, metres in spec:
        end = T0 + dt.timedelta(minutes=rid)
        events.append(dict(risk_id=rid, user_id=user, round_no=rnd, visible_status=status, ticket_id=f"T{rid}",
                           started_at=end - dt.timedelta(seconds=3), ended_at=end))
        fixes.append(_fix(f"T{rid}", end, link, metres))
    ev = _events(spark, events)
    tl = spark.createDataFrame(fixes, SCHEMAS["timeline"])
    drivers = spark.createDataFrame([(1, "A", None), (2, "B", None), (3, "C", None)], SCHEMAS["drivers"])
    members = spark.createDataFrame([(1, "g"), (2, "g"), (3, "g")], SCHEMAS["group_members"])
    cols = ["risk_id", "round1_count", "repeat_count", "location_users", "home_rank", "distance_band"]
    got = {r[0]: tuple(r[1:]) for r in risk_table.risk_table(ev, drivers, tl, 1).select(*cols).collect()}
    assert got == {
        1: (2, 3, 2, 1, "500m以内"), 2: (2, 3, 2, 1, "500m以内"), 3: (1, 1, 1, 3, "5km以内"),
        4: (1, 1, 1, 4, "5km以上"), 5: (2, 3, 2, 1, "1km以内"), 6: (0, 0, 2, 1, "5km以上"),
    }
    v1 = risk_table.risk_table(ev, drivers, tl, 1, version=1, members=members).select(*cols).collect()
    assert sorted(r[0] for r in v1) == [1, 2, 3, 4, 5]
    assert {r[3] for r in v1} == {1}
    only_one = risk_table.risk_table(ev, drivers, tl, 1, user_ids=[1]).select(*cols).collect()
    assert {r[0]: r[3] for r in only_one} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1}
    assert risk_table.risk_table(ev, drivers, tl, 1, user_ids=[]).count() == 0


def _trajectory_inputs(spark, extra_event=False):
    noon = dt.datetime(2024, 1, 1, 12, 0, 0)
    at = lambda s: noon + dt.timedelta(seconds=s)
    pts = [(-1, 0.002, 0, 9), (0, 0, 0, 0), (1, -99, 0, 9), (2, 0.001, 0, 5), (3, 0.001, 0, 16),
           (4, 0.001, 0.001, 35), (5, 0, 0.001, 10), (22, 0, 0, 3), (23, 0.002, 0, 9)]
    fixes = [("T", at(s), float(lat), float(lon), float(lat), float(lon), float(speed), 1, 0.0)
             for s, lat, lon, speed in pts]
    events = [dict(risk_id=1, ticket_id="T", started_at=at(10), ended_at=at(12))]
    if extra_event:
        events.append(dict(risk_id=2, ticket_id="T", started_at=at(2), ended_at=at(4)))
    return _events(spark, events), spark.createDataFrame(fixes, SCHEMAS["timeline"]), at


def test_heading_just_under_north_stays_unrounded(spark):
    almost_north = spark.range(1).select(C.bearing(F.lit(35.0), F.lit(139.0), F.lit(36.0), F.lit(139.0 - 1e-9)).alias("h")).first().h
    assert 359.9999999 < almost_north < 360


@pytest.mark.parametrize("extra_event", [False, True])
def test_trajectory_headings_segments_and_markers(spark, extra_event):
    ev, tl, at = _trajectory_inputs(spark, extra_event)
    traj = trajectories.event_trajectories(ev, tl).filter(F.col("risk_id") == 1)
    rows = sorted(traj.collect(), key=lambda r: r.point_no)
    headings = [(r.time_second, None if r.heading is None else round(r.heading, 6)) for r in rows]
    assert headings == [(at(0), 0.0), (at(2), None), (at(3), 90.0), (at(4), 180.0), (at(5), 270.0), (at(22), None)]
    segs = sorted(trajectories.trajectory_segments(traj).collect(), key=lambda r: r.segment_no)
    assert [(s.speed, s.speed_step) for s in segs] == [(0.0, 0), (16.0, 6), (35.0, 11)]
    ends = trajectories.trajectory_endpoints(traj).collect()[0]
    assert (ends.start_time, ends.start_heading, ends.end_time, ends.end_heading) == (at(0), 0, at(5), 270)


def test_score_bands_round_half_up(spark):
    rows = [(74, 80), (70, 81), (60, 80), (74, 80), (74, None), (75, 70), (None, 50)]
    tickets = spark.createDataFrame(
        [(f"t{i}", i, 1, 2, a, s) for i, (a, s) in enumerate(rows)], SCHEMAS["tickets"]
    )
    got = {r.age_band: (r.avg_score, r.participants, r.score_label)
           for r in summaries.age_band_scores(tickets, 1).collect()}
    assert got == {"74歳以下": (80.3, 4, "80.3点(4人)"), "75歳以上": (70.0, 1, "70.0点(1人)"), None: (50.0, 1, "50.0点(1人)")}
    matrix = summaries.age_band_score_matrix(summaries.age_band_scores(tickets, 1)).collect()
    assert [(r.round_no, r.band_74_and_under, r.band_75_and_over) for r in matrix] == [(2, 80.3, 70.0)]


def test_agenda_sections_scene_order_and_deck_size(spark):
    spec = [  # risk_id, user, name, round, risk, home_rank, priority, comment
        (1, 1, "A", 2, "急加速", 1, 3, "x"), (2, 1, "A", 2, "脇見", 1, 0, "x"), (3, 1, "A", 2, "脇見", 2, 1, "x"),
        (4, 2, "B", 2, "脇見", 1, 2, "x"), (5, 2, "B", 2, "急加速", 1, 1, "x"), (6, 2, "B", 2, "急加速", 2, None, "x"),
        (7, 2, "B", 2, "急加速", 3, 1, None), (8, 2, "B", 1, "急加速", 1, 1, "x"),
    ]
    rows = spark.createDataFrame(
        [(1, "g", rid, u, n, r, k, hr, p, c, 5, f"m{rid}", "500m以内", 1, T0) for rid, u, n, r, k, hr, p, c in spec],
        "cohort_id int, group_name string, risk_id long, user_id long, full_name string, round_no int, "
        "risk_name string, home_rank int, session_priority int, comment string, location_users long, "
        "map_link string, distance_band string, repeat_count long, started_at timestamp_ntz",
    )
    scenes = agenda.scene_rows(rows.filter(F.col("round_no") == 2))
    got = {r.risk_id: (r.section_no, r.scene_no, r.tone) for r in scenes.collect()}
    assert got == {4: (1, 1, "little_bad"), 3: (1, 2, "worry"), 2: (1, 3, "happy"), 5: (2, 1, "worry")}
    captions = {r.risk_id: r.map_title for r in agenda.scene_captions(scenes).collect()}
    assert captions[2] == "Aさん_前方の注視の場所_NO:2"
    groups = decks.group_list(rows)
    rounds = spark.createDataFrame([(1, 2)], "cohort_id int, round_no int")
    sizes = decks.deck_sizes(groups, scenes, rounds).collect()
    assert [(s.sections, s.scenes, s.slides) for s in sizes] == [(2, 4, 16)]
    tickets = spark.createDataFrame([("t1", 1, 1, 2, 70, 81), ("t2", 2, 1, 2, 80, 60)], SCHEMAS["tickets"])
    full = decks.with_figures(decks.deck_sizes(groups, scenes, rounds), decks.group_risk_matrix(rows), summaries.cohort_age_band_scores(tickets))
    outline = {r.slide_no: r for r in decks.deck_outline(full, agenda.with_captions(scenes), "Title").collect()}
    assert sorted(outline) == list(range(1, 17))
    assert (outline[1].title, outline[1].body) == ("Title", "g_2回目")
    assert outline[3].body == "脇見: 2回目 3件\n急加速: 1回目 1件、2回目 4件"
    assert outline[4].body == "2回目: 74歳以下 81.0点(1人)、75歳以上 60.0点(1人)"
    assert (outline[5].kind, outline[6].title, outline[7].body) == ("section", "Bさん_脇見の場所_NO:4", "x")
    matrix = {r.risk_name: (r.round1, r.round2, r.position) for r in decks.group_risk_matrix(rows).collect()}
    assert matrix == {"脇見": (None, 3, 1), "急加速": (1, 4, 2)}


@pytest.mark.parametrize("tags,group", [
    ("{a, b ,c}", "b"), ("{a}", "個人"), ("{}", "個人"), ("{a,}", "個人"), (None, "個人"), ("{x,　b}", "　b"),
])
def test_group_from_tags(spark, tags, group):
    assert spark.createDataFrame([(tags,)], "tags string").select(C.group_from_tags("tags")).first()[0] == group


@pytest.mark.parametrize("text,key", [
    ('["s3://media/t/1.jpg"]', "t/1.jpg"), ("s3://media/t/1.jpg", "t/1.jpg"),
    ('["s3://media/t/1.jpg","s3://media/t/2.jpg"]', "t/1.jpg"), (None, None),
])
def test_thumbnail_key(spark, text, key):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(C.thumbnail_key("t", "s3://media/")).first()[0] == key


def test_strings(spark):
    df = spark.createDataFrame([("s3://media/c/1.mp4", dt.datetime(2024, 3, 5, 9, 7))], "u string, ts timestamp_ntz")
    row = df.select(C.strip_prefix("u", "s3://media/"), C.spoken_time("ts"),
                    C.round_from_path(F.lit("/in/c1/目視結果_3_20250101_0900_1.csv")),
                    C.round_from_path(F.lit("/in/c1/目視結果_第2回_20250101_0900_1.csv")),
                    C.round_from_path(F.lit("a_b.csv"))).first()
    assert tuple(row) == ("c/1.mp4", "3月5日9時7分", 3, None, None)


def test_speed_steps(spark):
    speeds = [None, -3.0, 0.0, 2.49, 2.5, 16.0, 29.9, 30.0, 35.0]
    df = spark.createDataFrame([(s,) for s in speeds], "s double")
    assert [r[0] for r in df.select(C.speed_step("s")).collect()] == [None, 0, 0, 0, 1, 6, 11, 11, 11]


def test_deck_names_with_and_without_driver_list(spark):
    groups = spark.createDataFrame([(3, "さくら班", 2)], "cohort_id int, group_name string, round_no int")
    cohorts = spark.createDataFrame([(3, "南エリア 第1期")], SCHEMAS["cohorts"])
    plain = decks.file_names(groups, cohorts).first().file_name
    chosen = decks.file_names(groups, cohorts, user_ids=[12, 5]).first().file_name
    assert plain == "南エリア 第1期_さくら班_2回目.pptx"
    assert chosen == "南エリア 第1期_さくら班_2回目_(12, 5).pptx"


def test_group_trend_leaves_out_events_without_a_driver(spark):
    shown = spark.createDataFrame(
        [(1, "個人", 1, 10, 100), (1, "個人", 1, 11, None)], "cohort_id int, group_name string, round_no int, risk_id long, user_id long"
    )
    tickets = spark.createDataFrame([(1, 1, 100), (1, 1, 101)], "cohort_id int, round_no int, user_id long")
    drivers = spark.createDataFrame([(100, None), (101, None)], "user_id long, tags string")
    row = decks.group_round_trend(shown, tickets, drivers).first()
    assert (row.group_name, row.participants, row.events, row.events_per_driver) == ("個人", 2, 1, 0.5)

"""Review results in the event table: which file wins, and what stays as it was."""

import datetime as dt
import os
import random

import pytest

from hiyari import jobs
from hiyari.plans import reviewed_events
from hiyari.plans.inspections import reviewed_records
from hiyari.sources.tables import SCHEMAS

DAY = dt.datetime(2025, 5, 1)


def _events(spark, ids):
    names = [f.name for f in SCHEMAS["risk_events"].fields]
    own = {"round_no": 1, "cohort_id": 1, "started_at": DAY, "ended_at": DAY, "review_comment": "own", "session_priority": 3, "session_comment": ""}
    return spark.createDataFrame([tuple((own | {"risk_id": i}).get(n) for n in names) for i in ids], SCHEMAS["risk_events"])


def _file(name, day, width, rows):
    """A reviewer file made up for the test; each row is (event, comment, priority, session comment)."""
    lines = [",".join(f"h{i}" for i in range(width))]
    lines += [",".join([str(e), *["x"] * 7, c, p, s][:width]) for e, c, p, s in rows]
    content = "\r\n".join(lines).encode()
    return f"/in/c1/{name}_1_20250101_0900_1.csv", DAY + dt.timedelta(days=day), len(content), content


FILES = [
    _file("a", 1, 11, [(1, "old", "1", "talk"), (2, "only", "2", "keep"), (9, "unknown event", "1", "x")]),
    _file("b", 2, 9, [(1, "newer", "", ""), (3, "short file", "", "")]),
    _file("c", 2, 11, [(2, "", "", ""), (4, "first", "0", "a"), (4, "last", "1", "b")]),
    _file("d", 5, 10, [(1, "bad width", "0", "zz")]),
]
WANT = {
    1: ("newer", 1, "talk", True),  # the session values come from the older, wider file
    2: (None, None, None, True),  # a newer empty value counts
    3: ("short file", 3, "", True),
    4: ("last", 1, "b", True),
    5: ("own", 3, "", False),
}


def _values(df):
    return {r.risk_id: (r.review_comment, r.session_priority, r.session_comment, r.reviewed) for r in df.collect()}


@pytest.mark.parametrize("seed", [0, 1])
def test_latest_review_wins_in_any_order(spark, seed, tmp_path):
    files = random.Random(seed).sample(FILES, len(FILES))
    listing = spark.createDataFrame(files, SCHEMAS["review_files"]).repartition(3)
    events = _events(spark, range(1, 6))
    updated = reviewed_events.write_reviewed_events(events, listing, str(tmp_path / "new"), str(tmp_path / "rejected"))
    assert _values(updated) == WANT
    assert updated.columns == [*events.columns, "reviewed"]
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "rejected")).collect()] == [(FILES[3][0], "width")]


def test_results_merge_file_by_file(spark):
    single = [reviewed_events.latest_reviews(reviewed_records(spark.createDataFrame([f], SCHEMAS["review_files"]))[0]) for f in reversed(FILES)]
    merged = reviewed_events.merge_reviews(*single, single[0])
    assert _values(reviewed_events.apply_reviews(_events(spark, range(1, 6)), merged)) == WANT


def test_job_keeps_every_event(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    updated = jobs.apply_inspections(spark, root, str(tmp_path))
    events = spark.read.parquet(os.path.join(root, "risk_events.parquet"))
    assert updated.count() == events.count()
    same = [c for c in events.columns if c not in ("review_comment", "session_priority", "session_comment")]
    assert updated.select(*same).exceptAll(events.select(*same)).isEmpty()
    untouched = updated.filter("NOT reviewed").drop("reviewed")
    assert untouched.exceptAll(events).isEmpty()

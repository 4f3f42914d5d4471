"""Decks and agendas after reviews: only what changes is written, in any order of files, and a stopped job goes on."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import oracle
from hiyari import jobs
from hiyari.plans import agenda, decks, review_decks, risk_table, summaries
from hiyari.plans.reviewed_events import reviewed_events
from hiyari.sources.tables import SCHEMAS, Tables
from hiyari.streaming.agendas import SceneAgendas

DAY = dt.datetime(2025, 5, 1)


def _outlines(spark, t, events):
    """Every deck's slides built in full, straight from the events."""
    rows = risk_table.risk_rows(events, t.drivers, t.timeline, materialize_result=True)
    scenes = agenda.with_captions(agenda.scene_rows(rows))
    sizes = decks.deck_sizes(decks.group_list(rows), scenes, rows.select("cohort_id", "round_no").distinct())
    full = decks.with_figures(sizes, decks.group_risk_matrix(rows), summaries.cohort_age_band_scores(t.tickets))
    slides = {}
    for r in decks.deck_outline(full, scenes).collect():
        slides.setdefault((r.cohort_id, r.round_no, r.group_name), set()).add(tuple(r)[3:])
    return slides


def test_refresh_finds_and_writes_only_changed_decks(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.refresh_review_decks(spark, root, out=str(tmp_path)).collect()}
    t = Tables(spark, root)
    before = _outlines(spark, t, t.risk_events)
    after = _outlines(spark, t, reviewed_events(t.risk_events, t.review_files)[0].drop("reviewed"))
    assert got == {k: (len(before[k]), len(after[k]), before[k] != after[k]) for k in before}
    changed = {k for k in got if got[k][2]}
    assert 0 < len(changed) < len(got)
    written = {}
    for r in spark.read.parquet(str(tmp_path / "decks")).collect():
        written.setdefault((r.cohort_id, r.round_no, r.group_name), set()).add((r.slide_no, r.kind, r.title, r.body, r.link))
    assert written == {k: after[k] for k in changed}


def _tables(spark):
    """Three events of one group, made up for the test."""
    names = [f.name for f in SCHEMAS["risk_events"].fields]
    own = {"cohort_id": 1, "round_no": 1, "visible_status": 0, "risk_name": "脇見", "started_at": DAY, "ended_at": DAY, "session_priority": 1, "session_comment": "talk"}
    rows = [own | {"risk_id": 1, "user_id": 1}, own | {"risk_id": 2, "user_id": 1, "session_comment": None}, own | {"risk_id": 3, "user_id": 2, "round_no": 2}]
    events = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["risk_events"])
    drivers = spark.createDataFrame([(1, "A", "{x, g}"), (2, "B", None)], SCHEMAS["drivers"])
    return events, drivers, spark.createDataFrame([], SCHEMAS["timeline"])


def _file(day, rows):
    """A reviewer file made up for the test; each row is (event, priority, session comment)."""
    lines = [",".join(f"h{i}" for i in range(11)), *[f"{e},,,,,,,,,{p},{c}" for e, p, c in rows]]
    content = "\r\n".join(lines).encode()
    return f"/in/c1/r{day}_1_20250101_0900_1.csv", DAY + dt.timedelta(days=day), len(content), content


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1]])
def test_agendas_follow_files_in_any_order(spark, tmp_path, order):
    tables = _tables(spark)
    files = [_file(1, [(1, 2, "more"), (2, 1, "new scene")]), _file(2, [(1, "", ""), (3, 1, "")]), _file(3, [(2, 0, "well done"), (77, 1, "unknown")])]
    state = str(tmp_path / "state")
    for batch_id, k in enumerate(order):
        handler = SceneAgendas(spark, state, n_buckets=4)  # every batch after a restart
        handler.prepare(*tables)
        batch = spark.createDataFrame([files[k]], SCHEMAS["review_files"])
        handler(batch, batch_id)
        handler(batch, batch_id)  # repeated after a stop
        so_far, _ = reviewed_events(tables[0], spark.createDataFrame([files[i] for i in order[: batch_id + 1]], SCHEMAS["review_files"]))
        want = agenda.scene_rows(risk_table.risk_rows(so_far.drop("reviewed"), *tables[1:]))
        got = handler.agendas()
        assert oracle.spark_rows(got) == oracle.spark_rows(want.select(*got.columns))
    last = [(r.round_no, r.scene_no, r.risk_id, r.tone, r.comment) for r in handler.agendas().collect()]
    assert last == [(1, 1, 2, "happy", "well done")]


def test_deck_job_goes_on_after_a_stop(spark, data_root, tmp_path, monkeypatch):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    made, stage = [], review_decks.finished_stage

    def stopping(after):
        def run(spark, path, make):
            def counted():
                if len(made) == after:
                    raise KeyboardInterrupt
                made.append(os.path.relpath(path, tmp_path))
                return make()
            return stage(spark, path, counted)
        return run

    for after in (2, 5, 8):
        monkeypatch.setattr(review_decks, "finished_stage", stopping(after))
        with pytest.raises(KeyboardInterrupt):
            review_decks.build_review_decks(t, str(tmp_path), 3, [1, 2])
    monkeypatch.setattr(review_decks, "finished_stage", stopping(99))
    summary = review_decks.build_review_decks(t, str(tmp_path), 3, [1, 2])
    assert len(made) == len(set(made)) == 9  # no finished stage was made again
    slides = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "decks"))
    assert slides.count() == summary.agg(F.sum("slides")).first()[0]
    rounds = {r.round_no: r.n for r in summary.groupBy("round_no").agg(F.sum("slides").alias("n")).collect()}
    for r, n in rounds.items():
        own = spark.read.parquet(str(tmp_path / f"decks/round_no={r}/attempt-*"))
        assert own.count() == own.select("cohort_id", "group_name", "slide_no").distinct().count() == n

"""The command line runs a job and writes its result."""

import os

from hiyari.__main__ import job_names, main


def test_lists_jobs():
    names = job_names()
    assert "risk_table_v2" in names and "build_review_decks" in names and "_tables" not in names


def test_runs_a_job(spark, data_root, tmp_path):
    out = str(tmp_path / "agenda")
    assert main(["scene_agenda", os.path.join(data_root, "sf0.001"), out, "--cohort", "3"]) == 0
    assert spark.read.parquet(out).columns[:3] == ["group_name", "section_no", "risk_name"]

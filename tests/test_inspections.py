"""Reviewer CSV files built here in each encoding and width, checked field by field."""

import csv
import datetime as dt
import io
import os
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hiyari.plans import inspections
from hiyari.sources.tables import SCHEMAS

HEADER = ["検知ID", "種別", "検知項目", "検知時間", "検知場所", "動画有無", "表示設定", "判断基準", "コメント",
          "検討会優先度", "検討会コメント", "予備1", "予備2"]


def _csv(rows, width):
    buf = io.StringIO(newline="")
    writer = csv.writer(buf, lineterminator="\r\n")
    writer.writerow(HEADER[:width])
    for row in rows:
        writer.writerow(row[:width])
    return buf.getvalue()


# Review rows made up for the test: a quoted newline, a doubled quote, a circled digit, a full-width priority.
ROW_A = ["101", "種別", "一時不停止", "2025/05/01 10:00", "交差点", "有", "表示", "基準", '止まらず\n"危険"', "1", "話す", "x", "y"]
ROW_B = ["102", "種別", "脇見", "2025-05-01 10:05:00", "", "無", "表示", "基準", "①注意", "２", "", "x", "y"]

FILES = [
    ("/in/c1/r_1_a_b_c.csv", _csv([ROW_A, ROW_B], 9).encode("cp932")),
    ("/in/c1/r_2_a_b_c.csv", b"\xef\xbb\xbf" + _csv([ROW_A, ROW_B], 11).encode("utf-8")),
    ("/in/c1/検 査_3_a_b_c.csv", _csv([ROW_A, ROW_B], 13).encode("cp932")),
    ("/in/c1/r_4_a_b_c.csv", _csv([ROW_A], 10).encode("utf-8")),
    ("/in/c1/r_x_a_b_c.csv", _csv([ROW_A], 11).encode("utf-8")),
    ("/in/c1/short.csv", _csv([ROW_A], 11).encode("utf-8")),
]


@pytest.fixture(scope="module")
def files(spark):
    now = dt.datetime(2025, 5, 2)
    return spark.createDataFrame([(p, now, len(c), c) for p, c in FILES], SCHEMAS["review_files"])


def test_audit(files):
    got = {r.path: (r.encoding, r.columns, r.records, r.round_no, r.problem, r.valid)
           for r in inspections.file_audit(files).collect()}
    assert got == {
        "/in/c1/r_1_a_b_c.csv": ("windows-31j", 9, 2, 1, None, True),
        "/in/c1/r_2_a_b_c.csv": ("utf-8-bom", 11, 2, 2, None, True),
        "/in/c1/検 査_3_a_b_c.csv": ("windows-31j", 13, 2, 3, None, True),
        "/in/c1/r_4_a_b_c.csv": ("utf-8", 10, 1, 4, "width", False),
        "/in/c1/r_x_a_b_c.csv": ("utf-8", 11, 1, None, "round", False),
        "/in/c1/short.csv": ("utf-8", 11, 1, None, "round", False),
    }


def test_rows_by_position(files):
    rows, rejected = inspections.inspection_rows(files, "2025-05-03 08:00:00")
    assert sorted(tuple(r) for r in rejected.collect()) == [
        ("/in/c1/r_4_a_b_c.csv", "width"), ("/in/c1/r_x_a_b_c.csv", "round"), ("/in/c1/short.csv", "round"),
    ]
    got = Counter(tuple(r) for r in rows.collect())
    stamp = dt.datetime(2025, 5, 3, 8, 0, 0)
    a9 = (101, *ROW_A[1:9], None, None, stamp, 1)
    b9 = (102, *[v or None for v in ROW_B[1:9]], None, None, stamp, 1)
    a11 = (101, *ROW_A[1:9], 1, "話す", stamp)
    b11 = (102, *[v or None for v in ROW_B[1:9]], None, None, stamp)
    assert got == Counter([a9, b9, (*a11, 2), (*b11, 2), (*a11, 3), (*b11, 3)])


def test_dedupe_keeps_earliest_load(files):
    first, _ = inspections.inspection_rows(files, "2025-05-03 08:00:00")
    second, _ = inspections.inspection_rows(files, "2025-05-04 08:00:00")
    deduped = inspections.dedupe_inspections(first.unionByName(second))
    assert deduped.count() == first.count()
    assert {r[0] for r in deduped.select("created_at").distinct().collect()} == {dt.datetime(2025, 5, 3, 8)}


def test_conflicts(spark, files):
    rows, _ = inspections.inspection_rows(files, "2025-05-03 08:00:00")
    got = {r.detection_id: (r.rows, r.priorities, r.comments) for r in inspections.review_priority_conflicts(rows).collect()}
    assert got == {101: (3, 2, 2)}


def _as_int(text):
    if text is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
        return None
    return int(text)


def _brute_force(path, content):
    """Parse one file with the csv module, as the job's contract describes, field by field."""
    if content[:3] == b"\xef\xbb\xbf":
        text = content[3:].decode("utf-8")
    else:
        try:
            text = content.decode("utf-8")
        except UnicodeDecodeError:
            text = content.decode("cp932")
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    tokens = path.split("_")
    try:
        round_no = int(tokens[-4]) if len(tokens) >= 4 else None
    except ValueError:
        round_no = None
    width = len(records[0])
    if not (width == 9 or width >= 11) or round_no is None:
        return []
    out = []
    for rec in records[1:]:
        fields = [(rec[i] if i < len(rec) else "") or None for i in range(11)]
        if width == 9:
            fields[9] = fields[10] = None
        out.append((_as_int(fields[0]), *fields[1:9], _as_int(fields[9]), fields[10], round_no))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_real_files_match_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    listing = pd.read_parquet(os.path.join(root, "review_files.parquet"))
    want = Counter(r for p, c in zip(listing.path, listing.content) for r in _brute_force(p, c))
    files = spark.read.parquet(os.path.join(root, "review_files.parquet"))
    rows, _ = inspections.inspection_rows(files, "2025-05-03 08:00:00")
    got = Counter(tuple(r) for r in rows.drop("created_at").collect())
    assert got == want


def test_writers(spark, files, tmp_path):
    target, rejected_path = str(tmp_path / "inspections"), str(tmp_path / "rejected")
    inspections.load_inspections(files, "2025-05-03 08:00:00", target, rejected_path)
    inspections.load_inspections(files, "2025-05-04 08:00:00", target, rejected_path)
    assert spark.read.parquet(target).count() == 12
    deduped = inspections.write_deduplicated(spark, target, str(tmp_path / "deduped"))
    assert deduped.count() == 6 and deduped.columns == inspections.INSPECTION_COLUMNS
    with pytest.raises(ValueError):
        inspections.write_deduplicated(spark, target, target)
    events = spark.createDataFrame([(101, 1, 1)], "risk_id long, cohort_id int, round_no int")
    inspections.write_review_coverage(
        spark.read.parquet(target), events, str(tmp_path / "coverage"), str(tmp_path / "unknown")
    )
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "coverage")).collect()] == [(1, 1, 1, 1, 6)]
    assert {r.detection_id for r in spark.read.parquet(str(tmp_path / "unknown")).collect()} == {102}


def test_undecodable_file_does_not_stop_the_load(spark):
    # Deliberately corrupted bytes, made up for the test: neither UTF-8 nor valid Shift-JIS.
    broken = "検知ID,a,b,c,d,e,f,g,h\r\n".encode("cp932") + bytes([0x35, 0x2C, 0xFF, 0xFE]) + b",x,x,x,x,x,x,x\r\n"
    good = _csv([ROW_A], 9).encode("utf-8")
    files = spark.createDataFrame(
        [("/in/c9/r_1_a_b_c.csv", dt.datetime(2025, 5, 2), len(broken), broken),
         ("/in/c9/r_2_a_b_c.csv", dt.datetime(2025, 5, 2), len(good), good)],
        SCHEMAS["review_files"],
    )
    audit = {r.path: (r.encoding, r.columns, r.valid) for r in inspections.file_audit(files).collect()}
    assert audit == {"/in/c9/r_1_a_b_c.csv": ("windows-31j", 9, True), "/in/c9/r_2_a_b_c.csv": ("utf-8", 9, True)}
    rows, _ = inspections.inspection_rows(files, "2025-05-03 08:00:00")
    assert sorted(r.detection_id for r in rows.collect()) == [5, 101]

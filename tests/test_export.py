"""Shift-JIS export: write, read back and compare with the input minus unencodable characters."""

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import types as T

from hiyari import jobs
from hiyari.plans import risk_table
from hiyari.sources import export


def _cp932_only(text):
    if text is None:
        return None
    kept = "".join(ch for ch in text if _encodable(ch))
    return kept or None


def _encodable(ch):
    try:
        return ch.encode("cp932").decode("cp932") == ch
    except UnicodeEncodeError:
        return False


def test_round_trip_of_made_up_rows(spark):
    schema = T.StructType([
        T.StructField("risk_id", T.LongType()), T.StructField("comment", T.StringType()),
        T.StructField("home_km", T.DoubleType()), T.StructField("ended_at", T.TimestampNTZType()),
    ])
    # Comments made up for the test: quotes, a newline, a circled digit, an emoji and an empty text.
    rows = [
        (1, 'a "quoted" word,\nnext line ①', 0.5, dt.datetime(2025, 4, 7, 7, 39, 52, 500000)),
        (2, "emoji 😀 gone", None, dt.datetime(2025, 4, 7, 7, 40, 0)),
        (3, "", 12.25, None),
        (4, "😀", 1.0, dt.datetime(2025, 4, 7, 7, 41, 0)),
        (5, "a〜b−c‖d£e～f", None, None),  # only the last sign is one that Windows Shift-JIS gives back
    ]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(tempfile.mkdtemp(prefix="hiyari-export-"), "risk.csv")
    export.export_risk_csv(df, path, {"risk_id": "リスクID", "comment": "コメント"})
    with open(export.csv_file(path), "rb") as handle:
        assert handle.read().decode("cp932").startswith("リスクID,コメント,home_km,ended_at")
    back = {r.risk_id: tuple(r) for r in export.read_risk_csv(spark, path, schema).collect()}
    assert back == {
        1: (1, 'a "quoted" word,\nnext line ①', 0.5, dt.datetime(2025, 4, 7, 7, 39, 52, 500000)),
        2: (2, "emoji  gone", None, dt.datetime(2025, 4, 7, 7, 40, 0)),
        3: (3, None, 12.25, None),
        4: (4, None, 1.0, dt.datetime(2025, 4, 7, 7, 41, 0)),
        5: (5, "abcde～f", None, None),
    }


def test_cohort_export_reads_back(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    path = os.path.join(tempfile.mkdtemp(prefix="hiyari-export-"), "risk.csv")
    back = jobs.risk_csv_export(spark, root, path=path)
    table = jobs.risk_table_v2(spark, root).select(
        "risk_id", "full_name", "group_name", "risk_name", "comment", "repeat_count", "home_km", "ended_at"
    )
    want = Counter(
        (r.risk_id, _cp932_only(r.full_name), _cp932_only(r.group_name), _cp932_only(r.risk_name),
         _cp932_only(r.comment), r.repeat_count, r.home_km, r.ended_at)
        for r in table.collect()
    )
    assert Counter(tuple(r) for r in back.collect()) == want
    assert export.csv_file(path).endswith(".csv")
    assert risk_table.V2_COLUMNS[0] == "user_id"

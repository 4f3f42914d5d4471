"""File sources read from folders built here."""

from hiyari.sources import review_files
from hiyari.functions import columns as C
from hiyari.plans import media


def test_media_bytes_tell_missing_and_empty_objects_apart(spark):
    assets = spark.createDataFrame(
        [(5, "clip", "r5", "c/5.mp4"), (5, "thumbnail", "r5t", "t/5.jpg"), (6, "clip", "r6", "c/6.mp4"), (7, "clip", "r7", None), (5, "map", "m5", None)],
        "risk_id long, kind string, relative_path string, source_key string",
    )
    objects = spark.createDataFrame(
        [("s3://store/c/5.mp4", 3, b"raw"), ("s3://store/c/5.mp4", 3, b"raw"), ("s3://store/t/5.jpg", 0, b""), ("s3://store/c/8.mp4", 1, b"x")],
        "path string, length long, content binary",
    )
    got = sorted((r.risk_id, r.kind, r.state, r.content) for r in media.media_scan(assets, objects, "s3://store/").collect())
    assert got == [(5, "clip", "found", b"raw"), (5, "thumbnail", "empty", b""), (6, "clip", "missing", None), (7, "clip", "unnamed", None)]


def test_speed_colours_run_green_to_red(spark):
    df = spark.createDataFrame([(None,), (0,), (6,), (11,)], "s int")
    assert [r[0] for r in df.select(C.speed_colour("s")).collect()] == [None, "#008000", "#ffe800", "#ff0000"]
    assert len(C.SPEED_PALETTE) == C.SPEED_STEPS


def test_reviewer_file_with_a_very_long_comment(spark):
    # Made-up file contents: one comment of a million characters beside a short file.
    files = [("a.csv", f"id,comment\n1,{'x' * 1_000_000}\n".encode()), ("b.csv", b"id,comment\n\n2,short\n")]
    records = review_files.csv_records(spark.createDataFrame(files, "path string, content binary")).collect()
    assert sorted((r.path, r.record_no, r.n_fields, len(r.fields[1])) for r in records) == [
        ("a.csv", 0, 2, 7), ("a.csv", 1, 2, 1_000_000), ("b.csv", 0, 2, 7), ("b.csv", 1, 2, 5)]

"""Review results: load reviewer CSV files into one 13-column inspections table.

Every file is audited first (encoding, header width, record count, round from
its path), then rows of valid files are taken by position.  Nine-field files
have no session columns; wider files keep their first eleven fields; files of
ten or fewer than nine fields, or whose path has no integer round token, are
set aside with the reason.  Nothing is loaded row by row on the driver: the
listing, decoding, record split and casts all run as one Spark plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiyari.functions import columns as C
from hiyari.sources.review_files import csv_records, with_encoding

FILE_FIELDS = [
    "detection_id", "kind", "item", "detected_time", "detected_place", "has_video", "display_setting",
    "criterion", "review_comment", "session_priority", "session_comment",
]

INSPECTION_COLUMNS = [*FILE_FIELDS, "created_at", "round_no"]


def file_audit(files: DataFrame) -> DataFrame:
    """Per file: encoding, header width, data records, round token, problem and validity."""
    records = csv_records(files)
    shape = records.groupBy("path").agg(
        F.max(F.when(F.col("record_no") == 0, F.col("n_fields"))).alias("columns"),
        F.count(F.when(F.col("record_no") > 0, 1)).alias("records"),
    )
    audited = with_encoding(files.select("path", "content")).drop("content").join(shape, "path", "left")
    audited = audited.withColumn("columns", F.coalesce("columns", F.lit(0)).cast("int"))
    audited = audited.withColumn("records", F.coalesce("records", F.lit(0)).cast("bigint"))
    audited = audited.withColumn("round_no", C.round_from_path("path"))
    problem = (
        F.when((F.col("columns") == 10) | (F.col("columns") < 9), F.lit("width"))
        .when(F.col("round_no").isNull(), F.lit("round"))
    )
    return audited.withColumn("problem", problem).withColumn("valid", F.col("problem").isNull()).select(
        "path", "encoding", "columns", "records", "round_no", "problem", "valid"
    )


def reviewed_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Data records of the valid files with their origin, and the rejected files.

    A record has the columns of ``FILE_FIELDS``, ``round_no``, and where it comes
    from: ``path``, ``modification_time``, ``record_no`` and the file's ``columns``.
    """
    records = csv_records(files)
    header = records.filter(F.col("record_no") == 0).select("path", F.col("n_fields").alias("columns"))
    rounds = files.select("path", "modification_time", C.round_from_path("path").alias("round_no"))
    checks = header.join(rounds, "path", "right").withColumn("columns", F.coalesce("columns", F.lit(0)))
    valid = checks.filter(((F.col("columns") == 9) | (F.col("columns") >= 11)) & F.col("round_no").isNotNull())
    rejected = checks.join(valid.select("path"), "path", "left_anti").select(
        "path",
        F.when((F.col("columns") == 10) | (F.col("columns") < 9), F.lit("width")).otherwise(F.lit("round")).alias("problem"),
    )
    data = records.filter(F.col("record_no") > 0).join(valid, "path")
    field = lambda i: C.blank_to_null(F.try_element_at("fields", F.lit(i + 1)))
    nine = F.col("columns") == 9
    values = []
    for i, name in enumerate(FILE_FIELDS):
        v = field(i)
        if i >= 9:
            v = F.when(~nine, v)
        values.append(v.alias(name))
    origin = ["path", "modification_time", "record_no", "columns"]
    rows = data.select(*values, "round_no", *origin).select(
        F.col("detection_id").try_cast("bigint").alias("detection_id"),
        *FILE_FIELDS[1:9],
        F.col("session_priority").try_cast("int").alias("session_priority"),
        "session_comment", "round_no", *origin,
    )
    return rows, rejected


def inspection_rows(files: DataFrame, load_time: str) -> tuple[DataFrame, DataFrame]:
    """Rows of the valid files as the 13-column inspections table, and the rejected files.

    ``load_time`` ('yyyy-MM-dd HH:mm:ss') is stamped as ``created_at``.
    """
    rows, rejected = reviewed_records(files)
    stamped = rows.withColumn("created_at", F.to_timestamp_ntz(F.lit(load_time)))
    return stamped.select(*INSPECTION_COLUMNS), rejected


def append_inspections(rows: DataFrame, target: str) -> None:
    """Append inspection rows to the Parquet table at ``target``."""
    rows.write.mode("append").parquet(target)


def dedupe_inspections(rows: DataFrame) -> DataFrame:
    """One row per set of rows equal in every column but ``created_at``, stamped with the earliest load."""
    keys = [c for c in INSPECTION_COLUMNS if c != "created_at"]
    return rows.groupBy(*keys).agg(F.min("created_at").alias("created_at")).select(*INSPECTION_COLUMNS)


def review_coverage(rows: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events with review results per cohort and round, and review rows naming no event."""
    per_event = rows.filter(F.col("detection_id").isNotNull()).groupBy(
        F.col("detection_id").alias("risk_id")
    ).agg(F.count(F.lit(1)).alias("_n"))
    joined = events.select("risk_id", "cohort_id", "round_no").join(per_event, "risk_id", "left")
    coverage = joined.groupBy("cohort_id", "round_no").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("_n") > 0, 1)).alias("reviewed"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("review_rows"),
    )
    unknown = rows.join(events.select(F.col("risk_id").alias("detection_id")), "detection_id", "left_anti")
    return coverage, unknown


def review_priority_conflicts(rows: DataFrame) -> DataFrame:
    """Events whose review rows disagree on the discussion priority or comment (NULL counts as a value)."""
    def distinct_with_null(c: str):
        return F.countDistinct(c) + F.max(F.col(c).isNull()).cast("bigint")

    stats = rows.filter(F.col("detection_id").isNotNull()).groupBy("detection_id").agg(
        F.count(F.lit(1)).alias("rows"),
        distinct_with_null("session_priority").alias("priorities"),
        distinct_with_null("session_comment").alias("comments"),
    )
    return stats.filter((F.col("priorities") >= 2) | (F.col("comments") >= 2))


def load_inspections(files: DataFrame, load_time: str, target: str, rejected_target: str) -> DataFrame:
    """Audit the files, append rows of valid ones to ``target`` and list rejected files in ``rejected_target``."""
    rows, rejected = inspection_rows(files, load_time)
    rejected.write.mode("append").parquet(rejected_target)
    append_inspections(rows, target)
    return rejected


def write_deduplicated(spark, source: str, target: str) -> DataFrame:
    """Write the deduplicated inspections table at ``source`` to a new location ``target``."""
    if os.path.normpath(source) == os.path.normpath(target):
        raise ValueError("the deduplicated table must go to a new location")
    deduped = dedupe_inspections(spark.read.parquet(source))
    deduped.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def write_review_coverage(rows: DataFrame, events: DataFrame, coverage_path: str, unknown_path: str) -> None:
    """Write coverage per cohort and round, and review rows naming no event to a side table."""
    coverage, unknown = review_coverage(rows, events)
    coverage.write.parquet(coverage_path)
    unknown.write.parquet(unknown_path)

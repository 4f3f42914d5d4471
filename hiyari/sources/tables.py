"""Input tables and their schemas.

Every job reads its inputs through ``read_table`` so that the declared schema,
not file inference, fixes column types; Parquet then prunes columns and pushes
filters into the scan.  Operators accept any DataFrame with these columns, so
catalog tables or streams can be passed in instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "cohorts": T.StructType([
        T.StructField("cohort_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ]),
    "drivers": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("tags", T.StringType()),
    ]),
    "group_members": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("group_name", T.StringType()),
    ]),
    "tickets": T.StructType([
        T.StructField("ticket_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("cohort_id", T.IntegerType()),
        T.StructField("round_no", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("score", T.IntegerType()),
    ]),
    "risk_events": T.StructType([
        T.StructField("risk_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("round_no", T.IntegerType()),
        T.StructField("cohort_id", T.IntegerType()),
        T.StructField("ticket_id", T.StringType()),
        T.StructField("risk_name", T.StringType()),
        T.StructField("visible_status", T.IntegerType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("review_comment", T.StringType()),
        T.StructField("session_priority", T.IntegerType()),
        T.StructField("session_comment", T.StringType()),
        T.StructField("movie_path", T.StringType()),
        T.StructField("thumbnail_path", T.StringType()),
    ]),
    "timeline": T.StructType([
        T.StructField("ticket_id", T.StringType()),
        T.StructField("time_second", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("mm_latitude", T.DoubleType()),
        T.StructField("mm_longitude", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("link_id", T.LongType()),
        T.StructField("home_distance", T.DoubleType()),
    ]),
    "review_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "output_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
    ]),
    "media_objects": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "priority_votes": T.StructType([
        T.StructField("vote_id", T.LongType()),
        T.StructField("risk_id", T.LongType()),
        T.StructField("reviewer_id", T.LongType()),
        T.StructField("voted_at", T.TimestampNTZType()),
        T.StructField("priority", T.IntegerType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the input tables of one data folder.

    ``Tables(spark, root).risk_events`` scans on first use and returns the same
    DataFrame afterwards, so a plan that uses a table twice shares one scan node.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

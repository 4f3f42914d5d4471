"""Load reviewer files as they land in the inbox, each path exactly once.

The stream delivers file records (path, modification_time, length, content),
e.g. ``spark.readStream.format("binaryFile")`` over the inbox.  Each
micro-batch drops paths already recorded as seen, audits and loads the rest
with the batch plan of ``hiyari.plans.inspections`` stamped with the batch's
load time, and writes three folders named by batch id: inspection rows,
rejected files, and the paths seen.  A replayed batch overwrites its own
folders, and the seen-path check ignores the batch's own earlier attempt, so
a stop at any point neither loses nor repeats a file.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiyari.plans import inspections
from hiyari.sources.files import path_exists
from hiyari.sources.tables import SCHEMAS
from hiyari.streaming.upsert import BATCH_COLUMN, run_available

class InspectionIngest:
    """foreachBatch handler appending inspection rows under ``state``."""

    def __init__(self, spark: SparkSession, state: str, clock=None):
        self.spark = spark
        self.state = state
        self.clock = clock or (lambda: dt.datetime.now().replace(microsecond=0))

    def folder(self, name: str) -> str:
        return os.path.join(self.state, name)

    def _read(self, name: str, schema=None, exclude_batch: int | None = None) -> DataFrame | None:
        path = self.folder(name)
        if not path_exists(self.spark, path):
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        if exclude_batch is not None and BATCH_COLUMN in df.columns:
            df = df.filter(F.col(BATCH_COLUMN) != exclude_batch)
        return df.drop(BATCH_COLUMN)

    def inspections(self) -> DataFrame:
        """The inspections table loaded so far."""
        return self._read("inspections")

    def rejected(self) -> DataFrame:
        return self._read("rejected")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        files = batch.select(*[f.name for f in SCHEMAS["review_files"].fields]).dropDuplicates(["path"])
        seen = self._read("seen", exclude_batch=batch_id)
        if seen is not None:
            files = files.join(seen, "path", "left_anti")
        stamp = self.clock().strftime("%Y-%m-%d %H:%M:%S")
        rows, rejected = inspections.inspection_rows(files, stamp)
        suffix = f"{BATCH_COLUMN}={batch_id}"
        rows.write.mode("overwrite").parquet(os.path.join(self.folder("inspections"), suffix))
        rejected.write.mode("overwrite").parquet(os.path.join(self.folder("rejected"), suffix))
        files.select("path").write.mode("overwrite").parquet(os.path.join(self.folder("seen"), suffix))


def inbox_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Reviewer files landing in ``inbox`` as file records."""
    return (
        spark.readStream.format("binaryFile").option("pathGlobFilter", "*.csv").load(inbox)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def run_once(stream: DataFrame, handler: InspectionIngest) -> None:
    """Load every file that has landed so far; the next call resumes from the checkpoint."""
    run_available(stream, handler, os.path.join(handler.state, "checkpoint"))

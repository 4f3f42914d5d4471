"""Keep the agendas of every round current while review files arrive.

The risk rows of all events are built once, before the first file, and stored
by bucket of their deck.  Each batch of files then

1. stores the latest review per event among its own files;
2. finds the buckets of the decks that hold those events;
3. numbers the agendas of these buckets anew, with the latest reviews of all
   batches, and stores them as the batch's version of the buckets.

The current agendas are each bucket's newest version.  A bucket whose last
scene goes gets a version without rows, so scenes vanish as well as appear.
A batch counts from the moment its list of buckets is written, last of all; a
batch that is repeated after a stop replaces its own folders.  Since the latest
review is a maximum, neither the order of files nor their division into
batches changes the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiyari.plans import agenda as ag
from hiyari.plans import risk_table as rt
from hiyari.plans.reviewed_events import apply_to_risk_rows, latest_reviews, merge_reviews, reviewed_records
from hiyari.sources.files import path_exists
from hiyari.streaming.upsert import BATCH_COLUMN, bucket_of, run_available

DECK_BUCKETS = 64
BEFORE_ALL_FILES = -1


class SceneAgendas:
    """foreachBatch handler that keeps the agendas under ``state``."""

    def __init__(self, spark: SparkSession, state: str, n_buckets: int = DECK_BUCKETS):
        self.spark, self.state, self.n_buckets = spark, state, n_buckets

    def _path(self, name: str, batch_id: int | None = None) -> str:
        return os.path.join(self.state, name, *([] if batch_id is None else [f"{BATCH_COLUMN}={batch_id}"]))

    def prepare(self, events: DataFrame, drivers: DataFrame, timeline: DataFrame) -> None:
        """Build the risk rows and the agendas without any review, unless an earlier start has done so."""
        if not path_exists(self.spark, os.path.join(self._path("risk_rows"), "_SUCCESS")):
            rows = rt.risk_rows(events, drivers, timeline).withColumn("bucket", bucket_of(self.n_buckets, *ag.DECK_KEYS))
            rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(self._path("risk_rows"))
        if not path_exists(self.spark, os.path.join(self._path("versions", BEFORE_ALL_FILES), "_SUCCESS")):
            rows = self.spark.read.parquet(self._path("risk_rows"))
            self._publish(rows, list(range(self.n_buckets)), BEFORE_ALL_FILES)

    def _publish(self, rows: DataFrame, buckets: list[int], batch_id: int) -> None:
        scenes = ag.scene_rows(rows).select("cohort_id", "round_no", *ag.SCENE_COLUMNS, "bucket")
        scenes.write.mode("overwrite").parquet(self._path("agendas", batch_id))
        listed = self.spark.createDataFrame([(b,) for b in buckets], "bucket int")
        listed.coalesce(1).write.mode("overwrite").parquet(self._path("versions", batch_id))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        records, _ = reviewed_records(batch)
        latest_reviews(records).write.mode("overwrite").parquet(self._path("reviews", batch_id))
        named = self.spark.read.parquet(self._path("reviews", batch_id)).select("risk_id")
        rows = self.spark.read.parquet(self._path("risk_rows"))
        # At most one number per bucket; as literals they keep the scan to those buckets.
        buckets = [r.bucket for r in rows.join(named, "risk_id", "left_semi").select("bucket").distinct().collect()]
        if buckets:
            held = rows.filter(F.col("bucket").isin(buckets))
            reviews = self.spark.read.parquet(self._path("reviews")).drop(BATCH_COLUMN)
            latest = merge_reviews(reviews.join(held.select("risk_id"), "risk_id", "left_semi"))
            self._publish(apply_to_risk_rows(held, latest), buckets, batch_id)

    def agendas(self) -> DataFrame:
        """The current agenda of every cohort, round and group."""
        versions = self.spark.read.parquet(self._path("versions")).groupBy("bucket").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
        current = self.spark.read.parquet(self._path("agendas")).join(versions, ["bucket", BATCH_COLUMN], "left_semi")
        return current.select("cohort_id", "round_no", *ag.SCENE_COLUMNS)


def run_once(stream: DataFrame, handler: SceneAgendas) -> None:
    """Take in every file that has arrived; the next call resumes from the checkpoint."""
    run_available(stream, handler, os.path.join(handler.state, "checkpoint"))

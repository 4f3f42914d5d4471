"""Materialise a DataFrame that several branches of a plan read.

Without it, each branch re-runs the plan below the fork: column pruning gives
every branch its own scan, so the GPS timeline would be read once per
statistic.  ``materialize`` writes the rows once with a reliable checkpoint
into the session's checkpoint folder (``spark.checkpoint.dir``, shared
storage on a cluster) and returns a DataFrame reading them back; the lineage
is cut there, so a lost executor recomputes from the checkpoint, not from the
timeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hiyari.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

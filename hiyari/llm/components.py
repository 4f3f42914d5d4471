"""Connected components of a link table, by repeated aggregation."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiyari.session import scratch_path

TASK_ROWS = 1 << 17
"""Narrow rows that one task handles in well under a second."""


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the checkpoint folder and read it back.

    In a loop a checkpoint is not enough: it keeps the optimizer's estimate of
    its size, and a join multiplies those of its sides, so after some rounds
    planning only multiplies huge numbers.  A table knows its real size.
    """
    path = scratch_path(df.sparkSession, f"loop-tables/{uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def in_few_tasks(df: DataFrame, rows: int) -> DataFrame:
    """``df`` in no more tasks than ``rows`` narrow rows are worth.

    Every task leaves files of its own at a shuffle and in a table, however
    little it has.  Over many steps on a few rows they take more disk than the rows.
    """
    return df.coalesce(rows // TASK_ROWS + 1)


def components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node it can reach over links (columns ``a`` and ``b``).

    Each round takes the smallest label among a node's neighbours and then
    follows that label once, so the rounds grow with the logarithm of a path's
    length.  A hub costs one partial sum a task, since minima combine before
    the shuffle.  Nodes without links are absent.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    rows = both.count()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component"))
    labels = saved(in_few_tasks(labels, rows))
    while True:
        heard = in_few_tasks(both.join(labels, both.b == labels.node), rows)
        offered = heard.groupBy(F.col("a").alias("node")).agg(F.min("component").alias("offer"))
        lower = in_few_tasks(labels.join(offered, "node"), rows).select("node", "component", F.least("component", "offer").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        step = lower.join(jump, "next").select("node", "component", F.least("next", "further").alias("next"))
        step = saved(in_few_tasks(step, rows))
        labels = step.select("node", F.col("next").alias("component"))
        if step.where("component <> next").isEmpty():
            return labels

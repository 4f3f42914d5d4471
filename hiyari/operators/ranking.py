"""Ranks and positions.

``rank_ascending`` is SQL ``rank()``: ties share a rank and gaps follow.  It
sums the counts of smaller values with ``prefix_sum``.  ``ordinal`` numbers the rows of a group of any size with ``prefix_sum``, a
range-partitioned running sum that never puts one group in one task.
``first_appearance`` numbers the distinct values of a column inside a group by
where each first appears in a given order, aggregating first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiyari.operators.joins import attach
from hiyari.operators.materialize import materialize


def prefix_sum(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column], weight: str, out: str
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the rows before each row of its group in ``order``.

    Rows are range-partitioned on (group, order), so a group holding a large
    share of the rows spans several tasks.  Each task sums its own rows; a
    small table of totals per (group, partition) supplies the offsets that
    turn partial sums into sums over the whole group.  The partitioned rows are
    materialised before the totals are taken: range boundaries come from a
    sample, so a second evaluation could put rows elsewhere.  ``order`` must be
    a total order within a group.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group]
    ranged = rows.repartitionByRange(parts, *keys, *order).withColumn("_part", F.spark_partition_id())
    ranged = materialize(ranged)
    before = Window.partitionBy(*group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(before), F.lit(0)))
    sizes = ranged.groupBy(*group, "_part").agg(F.sum(weight).alias("_size"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    summed = attach(ranged, offsets, [*group, "_part"])
    return summed.withColumn(out, F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset")


def rank_ascending(rows: DataFrame, group: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out`` = 1 + number of rows of the same group with a strictly smaller ``value``.

    NULL values rank after all others and tie with each other; NULL group keys
    form groups of their own.  Rows are counted per distinct value first, and no
    task orders a whole group, so a group may hold any share of the rows.
    """
    counts = rows.groupBy(*group, value).agg(F.count("*").alias("_rows"))
    smaller = prefix_sum(counts, group, [F.col(value).asc_nulls_last()], "_rows", "_smaller")
    ranks = smaller.select(*group, value, (F.col("_smaller") + 1).cast("int").alias(out))
    return attach(rows, ranks, [*group, value])


def nulls_last_key(*cols: str | Column) -> Column:
    """A struct that sorts ascending like ``ORDER BY c1 NULLS LAST, c2 NULLS LAST, ...``."""
    fields = []
    for i, c in enumerate(cols):
        col = F.col(c) if isinstance(c, str) else c
        fields += [col.isNull().alias(f"n{i}"), col.alias(f"v{i}")]
    return F.struct(*fields)


def first_appearance(
    rows: DataFrame, group: Sequence[str], item: str, order: Sequence[str], out: str
) -> DataFrame:
    """One row per distinct (group, item) with ``out`` numbering items by first appearance.

    Rows are read in ``order`` ascending, NULLs last; an item's position is set
    by its earliest row.  Items are counted from 1 within each group.
    """
    firsts = rows.groupBy(*group, item).agg(F.min(nulls_last_key(*order)).alias("_first"))
    w = Window.partitionBy(*group).orderBy("_first", F.col(item).asc_nulls_last())
    return firsts.withColumn(out, F.row_number().over(w)).drop("_first")


def ordinal(rows: DataFrame, group: Sequence[str], order: Sequence[str | Column], out: str) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group in ``order``.

    A prefix sum of ones, whatever the size of a group.  ``order`` should be a
    total order; ties are numbered arbitrarily.
    """
    sort = [F.col(c) if isinstance(c, str) else c for c in order]
    numbered = prefix_sum(rows.withColumn("_one", F.lit(1)), group, sort, "_one", "_before")
    return numbered.withColumn(out, (F.col("_before") + 1).cast("int")).drop("_one", "_before")

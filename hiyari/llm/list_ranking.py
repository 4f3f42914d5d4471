"""Sums along linked lists that are spread over a cluster.

A list arrives as rows that each name the next one, so no order is known and
no task can hold it.  Every round deals the rows into blocks of bounded size
and follows the links inside each block: a chain of rows becomes one segment
with the chain's total, and each absorbed row notes how far behind the
segment's head it stands.  When every list is a single segment, the rounds are
undone in reverse and each row learns the sum of all rows before it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiyari.llm.components import saved

BLOCK_ROWS = 1 << 17
"""Rows that one task follows at a time; it bounds memory, whatever the length of a list."""


def _cut_circles(head: np.ndarray, following: np.ndarray, back: np.ndarray) -> None:
    """Gives every circle that lies within the block a first segment, the one with the smallest head."""
    far, least = back, head
    for _ in range(len(head).bit_length()):
        least = np.minimum(least, least[far])
        far = far[far]
    first = np.flatnonzero((back[far] != far) & (least == head))
    following[back[first]] = -1
    back[first] = first


def _contract(weights: Sequence[str]):
    """Joins the segments of one block that follow each other."""

    def contract(rows: pa.Table) -> pa.Table:
        head = rows["head"].to_numpy()
        following = rows["next"].fill_null(-1).to_numpy().copy()
        following[following == head] = -1  # a circle that has closed
        own = np.stack([rows[w].to_numpy() for w in weights])
        order = np.argsort(head)
        at = order[np.minimum(np.searchsorted(head, following, sorter=order), len(head) - 1)]
        linked = head[at] == following
        start = np.arange(len(head))
        back = start.copy()  # a segment that follows none in this block stays its own start
        back[at[linked]] = np.flatnonzero(linked)
        _cut_circles(head, following, back)
        before = np.where(back == start, 0, own[:, back])
        for _ in range(len(head).bit_length()):
            before += before[:, back]
            back = back[back]
        member = np.flatnonzero(back != start)
        ends = np.flatnonzero((following < 0) | ~linked)
        sums = np.concatenate([before[:, ends] + own[:, ends], before[:, member]], axis=1)
        owner = pa.concat_arrays([pa.nulls(len(ends), pa.int64()), pa.array(head[back[member]])])
        onward = pa.concat_arrays([pa.array(following[ends], mask=following[ends] < 0), pa.nulls(len(member), pa.int64())])
        columns = {"head": np.r_[head[back[ends]], head[member]], "owner": owner, "next": onward}
        return pa.table(columns | dict(zip(weights, sums, strict=True)))

    return contract


def sums_before(links: DataFrame, weights: Sequence[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per ``item`` its ``list`` (the first item) and the sum of each weight over the items before it there.

    ``links`` has ``item`` (long, unique, not negative), ``next`` (null at the
    end of a list), ``home`` and the weights (long, not null).  Items with equal
    ``home`` meet in the first round; a home that many neighbours share saves
    rounds, but the result doesn't depend on it.  A circle of links
    has no first item and begins with the smallest of its segments' first items when it closes.

    In later rounds about half of all segments travel to where their successor
    is and the others stay at home, so a quarter of all links meet at least and
    the work of all rounds together is a small multiple of the first.
    """
    schema = "head long, owner long, next long, " + ", ".join(f"{w} long" for w in weights)
    segments = links.select(F.col("item").alias("head"), "next", *weights, F.xxhash64("home").alias("home"))
    left = links.count()
    rounds = []
    while True:
        block = F.pmod("home", F.lit(left // block_rows + 1))
        step = saved(segments.withColumn("block", block).drop("home").groupBy("block").applyInArrow(_contract(weights), schema))
        rounds.append(step.where("owner IS NOT NULL"))
        segments = step.where("owner IS NULL").drop("owner")
        now, ended = segments.agg(F.count("*"), F.count_if(F.col("next").isNull())).first()
        if now == ended:
            break
        left = now
        travels = F.xxhash64("head", F.lit(len(rounds))) % 2 == 0
        segments = segments.withColumn("home", F.xxhash64(F.when(travels, F.coalesce("next", "head")).otherwise(F.col("head"))))
    known = segments.select("head", F.col("head").alias("list"), *[F.lit(0).cast("long").alias(w) for w in weights])
    for members in reversed(rounds):
        ahead = known.select(F.col("head").alias("owner"), "list", *[F.col(w).alias(f"{w}_ahead") for w in weights])
        found = members.join(ahead, "owner").select("head", "list", *[(F.col(w) + F.col(f"{w}_ahead")).alias(w) for w in weights])
        known = saved(known.union(found))
    return known.withColumnRenamed("head", "item")

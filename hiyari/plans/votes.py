"""One discussion priority per event from reviewers' votes that disagree.

How far a reviewer can be trusted and what an event deserves depend on each
other, so both are estimated in turns: an event's belief in each code weighs
its votes by their reviewers' reliability, and a reviewer is as reliable as
the beliefs in the codes they chose.  A turn is two aggregations over the
votes.  Only the few reviewers' reliability is broadcast; tables of events are
merged with the votes where both lie, so what passes through Spark's driver does
not grow with events or votes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiyari.operators.materialize import materialize

CODES = (0, 1, 2, 3)
TURNS = 20
SAME_BELIEF = 1e-6


def counting_votes(votes: DataFrame, events: DataFrame) -> DataFrame:
    """Each reviewer's latest valid vote on each known event."""
    valid = votes.filter(F.col("priority").isin(*CODES)).join(events.select("risk_id"), "risk_id", "left_semi")
    return valid.groupBy("risk_id", "reviewer_id").agg(F.max_by("priority", F.struct("voted_at", "vote_id")).alias("code"))


def _reliability(votes: DataFrame, beliefs: DataFrame) -> DataFrame:
    chosen = votes.join(beliefs.hint("merge"), "risk_id").withColumn("belief", F.element_at("beliefs", F.col("code") + 1))
    return chosen.groupBy("reviewer_id").agg(((1 + F.sum("belief")) / (2 + F.count(F.lit(1)))).alias("reliability"))


def agreed_priorities(votes: DataFrame, events: DataFrame, turns: int = TURNS) -> tuple[DataFrame, DataFrame]:
    """Per voted event its number of votes, agreed ``priority`` and ``belief`` in it; and each reviewer's reliability."""
    votes = materialize(counting_votes(votes, events))
    shares = [F.count_if(F.col("code") == k) / F.count(F.lit(1)) for k in CODES]
    beliefs = materialize(votes.groupBy("risk_id").agg(F.array(*shares).alias("beliefs")))
    for _ in range(turns):
        trust = materialize(_reliability(votes, beliefs))
        means = beliefs.agg(*[F.avg(F.col("beliefs")[k]) for k in CODES]).first()
        # Sums of logarithms, so that many votes on one event cannot vanish in a product.
        known = [math.log(m) if m else -math.inf for m in means]
        right, wrong = F.log("reliability"), F.log((1 - F.col("reliability")) / 3)
        weights = [F.sum(F.when(F.col("code") == k, right).otherwise(wrong)) + F.lit(known[k]) for k in CODES]
        weighed = votes.join(F.broadcast(trust), "reviewer_id").groupBy("risk_id").agg(F.array(*weights).alias("w"))
        scaled = weighed.select("risk_id", F.transform("w", lambda x: F.exp(x - F.array_max("w"))).alias("w"))
        total = F.aggregate("w", F.lit(0.0), lambda a, x: a + x)
        beliefs = materialize(scaled.select("risk_id", F.transform("w", lambda x: x / total).alias("beliefs")))
    counts = votes.groupBy("risk_id").agg(F.count(F.lit(1)).alias("votes"))
    belief = F.array_max("beliefs")
    code = F.array_position(F.transform("beliefs", lambda b: b >= belief - SAME_BELIEF), True) - 1
    return counts.join(beliefs.hint("merge"), "risk_id").select("risk_id", "votes", code.cast("int").alias("priority"), belief.alias("belief")), trust

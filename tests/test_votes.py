"""Agreed priorities against a plain version, on votes made up for the test."""

import datetime as dt
import random

import pytest

from hiyari.plans.votes import _reliability, agreed_priorities
from hiyari.sources.tables import SCHEMAS

START = dt.datetime(2025, 5, 1)


def plain(votes, events, turns=20):
    latest = {}
    for vote, event, reviewer, at, code in votes:
        if event in events and code in (0, 1, 2, 3):
            latest[event, reviewer] = max(latest.get((event, reviewer), (at, vote, code)), (at, vote, code))
    own = {}
    for (event, reviewer), (_, _, code) in latest.items():
        own.setdefault(event, []).append((reviewer, code))
    belief = {e: [sum(c == k for _, c in v) / len(v) for k in range(4)] for e, v in own.items()}
    for _ in range(turns):
        sums = {}
        for e, v in own.items():
            for r, c in v:
                total, n = sums.get(r, (0, 0))
                sums[r] = total + belief[e][c], n + 1
        trust = {r: (1 + s) / (2 + n) for r, (s, n) in sums.items()}
        mean = [sum(b[k] for b in belief.values()) / len(belief) for k in range(4)]
        for e, v in own.items():
            new = mean[:]
            for r, c in v:
                new = [x * (trust[r] if k == c else (1 - trust[r]) / 3) for k, x in enumerate(new)]
            belief[e] = [x / sum(new) for x in new]
    priority = {e: next(k for k in range(4) if b[k] >= max(b) - 1e-6) for e, b in belief.items()}
    return {e: (len(own[e]), priority[e], max(belief[e])) for e in own}, trust


def test_agreed_priorities_match_a_plain_version_and_find_the_truth(spark):
    rng = random.Random(6)
    truth = {e: rng.choice([0, 1, 1, 2, 3]) for e in range(80)}
    votes = []
    for e, right in truth.items():
        for r in rng.sample(range(9), 4):
            # Reviewers 0 to 2 mostly guess, the others are mostly right.
            code = right if rng.random() < (0.3 if r < 3 else 0.9) else rng.choice([0, 1, 2, 3, -1, None])
            votes.append((len(votes), e, r, START + dt.timedelta(hours=rng.randint(0, 5)), code))
    votes += [(1000 + i, i, 5, START + dt.timedelta(hours=3), 2) for i in range(5)] + [(2000, 999, 5, START, 1)]
    events = spark.createDataFrame([(e,) for e in truth], "risk_id long")
    agreed, reliability = agreed_priorities(spark.createDataFrame(votes, SCHEMAS["priority_votes"]), events)
    want, trust = plain(votes, truth)
    got = {r.risk_id: (r.votes, r.priority, r.belief) for r in agreed.collect()}
    assert got.keys() == want.keys()
    assert all(got[e][:2] == want[e][:2] and got[e][2] == pytest.approx(want[e][2], abs=1e-9) for e in want)
    assert {r.reviewer_id: pytest.approx(r.reliability) for r in reliability.collect()} == trust
    assert sum(got[e][1] == truth[e] for e in got) > 0.85 * len(got)


def test_tables_of_events_are_not_broadcast(spark):
    votes = spark.createDataFrame([(k, k % 50, k % 7, START, k % 4) for k in range(200)], SCHEMAS["priority_votes"])
    agreed, _ = agreed_priorities(votes, spark.range(50).withColumnRenamed("id", "risk_id"), turns=1)
    beliefs = spark.createDataFrame([(1, [0.25] * 4)], "risk_id long, beliefs array<double>")
    chosen = _reliability(spark.createDataFrame([(1, 2, 3)], "risk_id long, reviewer_id long, code int"), beliefs)
    for result in (agreed, chosen):
        result.collect()
        assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()

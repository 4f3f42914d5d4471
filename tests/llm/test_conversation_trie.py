"""The conversation trie against a brute-force version; all turns are made up for the tests."""

import hashlib
import random

import pytest

from hiyari.llm.conversation_trie import prefix_trie
from hiyari.llm.list_ranking import sums_before

SCHEMA = "conv_id long, turn int, role string, text string, id long, next string, depth string"


def brute_force(turns, ids):
    """Every node from its members, straight from the definition."""
    talks = {i: [] for i in ids}
    for conv, turn, role, text, *_ in turns:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {i: tuple(x[2:] for x in sorted(t)) for i, t in talks.items()}
    nodes = {}
    for i, talk in talks.items():
        for d in range(len(talk) + 1):
            nodes.setdefault(talk[:d], []).append(i)
    children = {n: [m for m in nodes if len(m) == len(n) + 1 and m[: len(n)] == n] for n in nodes}
    rows = set()
    for n, members in nodes.items():
        below = [m for m in nodes if m[: len(n)] == n]
        ends = ",".join(map(str, sorted(i for i in members if talks[i] == n)))
        rows.add((
            min(members), len(n), min(nodes[n[:-1]]) if n else None, len(members), len(children[n]),
            sum(not children[m] for m in below),
            sum((len(nodes[m]) - 1) * len(m[-1][1].encode()) for m in below if m),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def made_up_turns(n=60, seed=3):
    rng = random.Random(seed)
    openings = [[(rng.choice(["user", "system", None]), rng.choice(["Hello é", "Hi", "", None])) for _ in range(6)] for _ in range(4)]
    rows = []
    for conv in range(n):
        talk = rng.choice(openings)[: rng.randint(0, 6)] + [("user", str(rng.randint(0, 3))) for _ in range(rng.randint(1, 4))]
        rows += [(conv * 7, None if k == 0 else k, role, text, k, "x", "y") for k, (role, text) in enumerate(talk)]
    many = [(1000 + conv, k, "user", "the same words", 0, "x", "y") for conv in range(50) for k in range(5)]
    long = [(2000, k, "user", "again", 0, "x", "y") for k in range(300)]
    return rows + many + long + [(2001, None, None, None, 0, None, None), (2001, None, None, None, 0, None, None)]


@pytest.mark.parametrize("block_rows", [40, 1 << 17])
def test_trie_matches_brute_force(spark, block_rows):
    turns, silent = made_up_turns(), [5001, 5003]
    ids = spark.createDataFrame([(i,) for i in [*silent, 1000]], "conv_id long")
    got = [tuple(r) for r in prefix_trie(spark.createDataFrame(turns, SCHEMA), ids, block_rows).collect()]
    want = brute_force(turns, silent)
    assert len(got) == len(want)
    assert set(got) == want


def test_no_conversation_has_no_node(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    assert prefix_trie(spark.createDataFrame([(None, 1, "user", "x", 0, "", "")], SCHEMA)).count() == 0


def test_sums_along_shuffled_lists(spark):
    rng = random.Random(1)
    items = rng.sample(range(10_000), 900)
    lists = [items[:700], items[700:899], items[899:]]
    rows, want = [], {}
    for own in lists:
        total = 0
        for item, following in zip(own, [*own[1:], None]):
            weight = rng.randint(0, 9)
            rows.append((item, following, item % 7, weight))
            want[item] = total
            total += weight
    rng.shuffle(rows)
    links = spark.createDataFrame(rows, "item long, next long, home long, weight long")
    assert {r.item: r.weight for r in sums_before(links, ["weight"], block_rows=50).collect()} == want


@pytest.mark.parametrize("block_rows", [3, 100])
def test_a_circle_begins_with_its_smallest_item(spark, block_rows):
    rows = [(i, i % 9 + 1, 0, 1) for i in range(1, 10)] + [(20, 21, 0, 5), (21, None, 0, 5), (30, 30, 0, 1)]
    links = spark.createDataFrame(rows, "item long, next long, home long, weight long")
    got = {r.item: (r.list, r.weight) for r in sums_before(links, ["weight"], block_rows).collect()}
    firsts = {got[i][0] for i in range(1, 10)}
    assert len(firsts) == 1
    assert sorted(got[i][1] for i in range(1, 10)) == list(range(9))
    assert (got[20], got[21], got[30]) == ((20, 0), (20, 5), (30, 0))

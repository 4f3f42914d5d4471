"""Similarity components against all pairs of small invented texts."""

import random
import re

import pytest

from hiyari.llm import exchange
from hiyari.llm import near_duplicates as module
from hiyari.llm.components import components
from hiyari.llm.near_duplicates import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    if not words:
        return frozenset()
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4)))


def brute_force(rows):
    sets = [(i, shingles(text)) for i, text in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, one) in enumerate(sets):
        for j, two in sets[:k]:
            if one and two and 100 * len(one & two) >= 75 * len(one | two):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return sorted((i, len(s), find(i)) for i, s in sets)


@pytest.mark.parametrize(("seed", "scans_per_pair"), [(1, 100), (2, 0.001)])
def test_equals_all_pairs(spark, monkeypatch, seed, scans_per_pair):
    monkeypatch.setattr(module, "SCANS_PER_PAIR", scans_per_pair)
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 20000)
    monkeypatch.setattr(exchange, "BUCKET_BYTES", 60000)
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(3))
    passage = " ".join(word() for _ in range(13))
    rows = []
    for size in [1, 3, 4, 5, 6, 7, 8, 9, 12, 20, 40, 100, 300] * 2 + [60]:
        base = [word() for _ in range(size)]
        for _ in range(40 if size == 60 else rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 4, size // 30])):
                copy[rng.randrange(len(copy))] = word()
            copy = copy[: len(copy) - rng.choice([0, 0, 0, 1, 2])]
            text = " ".join(copy)
            rows.append((len(rows), text.upper() if rng.random() < 0.2 else f"{text}\n{passage}" if rng.random() < 0.3 else text))
    ids = rng.sample(range(10_000), len(rows) + 6)
    rows = [(ids[i], text) for i, text in rows] + list(zip(ids[-6:], [None, "", " \n", "a b", "A\tB", "b a"], strict=True))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_boundary_weighs_all_sizes_together():
    # Many sets of 128 to 255 shingles that share a passage: pairs would be ten times the shingles.
    assert module.cheapest_boundary({5: (293, 316), 8: (802_784, 67_863_953), 10: (1_444, 238)}) == 1
    # Lists so long that pairs cost less; larger sets are still scanned.
    assert module.cheapest_boundary({5: (293, 316), 8: (802_784, 900_000_000), 10: (1_000_444, 238)}) == 256
    assert module.cheapest_boundary({}) == 1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c", 1), (3, "a b c", 1), (3, "a b c", 2), (9, "A b c", 0)], "doc_id long, text string, block int")
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in near_duplicates(docs).collect()) == [(-1, -1), (3, 3), (3, 3), (9, 3)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_sets_near_a_large_group_are_not_compared_with_all_of_it(spark, monkeypatch):
    compared = []

    def counted(pairs, sets, linked=module._linked):
        compared.append(pairs.count())
        return linked(pairs, sets)

    monkeypatch.setattr(module, "_linked", counted)
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(4))
    base = [word() for _ in range(200)]
    rows = []
    for i in range(600):
        copy = list(base)
        for k in rng.sample(range(200), rng.choice([0, 1, 2, 3, 4, 5, 5, 5])):
            copy[k] = word()
        rows.append((i, " ".join(copy)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)
    assert sum(compared) < 5 * len(rows)


def test_few_links_are_handled_in_few_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        links = spark.range(1000).where("id % 10 > 0").selectExpr("id AS a", "id - 1 AS b")
        found = components(links)
        assert {r.node: r.component for r in found.collect()} == {i: i - i % 10 for i in range(1000)}
        assert len(found.inputFiles()) == 1
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)

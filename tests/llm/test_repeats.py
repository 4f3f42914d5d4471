"""Removal of repeated passages against a brute-force version on small invented texts."""

import random
import re

import pytest

from hiyari.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, size=13):
    """For each row: words, removed words and the kept text, straight from the definition."""
    words = [(i, WORD.findall(text or "")) for i, text in rows]
    first = {}
    for i, own in words:
        for k in range(len(own) - size + 1):
            key = tuple(own[k : k + size])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, own in words:
        gone = {k + j for k in range(len(own) - size + 1) if first[tuple(own[k : k + size])] < i for j in range(size)}
        out.append((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    return sorted(out)


def made_up_rows(n=60, seed=5):
    """Texts from few words with passages, copies and odd white space shared between them."""
    rng = random.Random(seed)
    passages = [[rng.choice("abcdefgh") + rng.choice("xyzé") for _ in range(rng.randint(12, 40))] for _ in range(8)]
    rows = []
    for i in range(n):
        own = [rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(rng.randint(0, 50))]
        for passage in rng.sample(passages, rng.randint(0, 3)):
            at = rng.randint(0, len(own))
            own[at:at] = passage[rng.randint(0, 5) :]
        rows.append((i * 3 % n, "".join(w + rng.choice([" ", "\n", "  ", "\t", "\x0b"]) for w in own)))
    return rows + [(1000, None), (1001, ""), (1002, "   "), (1003, rows[0][1]), (1004, "one " * 400), (1005, "one " * 30)]


@pytest.mark.parametrize("size", [7, 13])
def test_equals_the_definition(spark, size, monkeypatch):
    from hiyari.llm import exchange

    monkeypatch.setattr(exchange, "BLOCK_BYTES", 500)
    monkeypatch.setattr(exchange, "BUCKET_BYTES", 2000)
    rows = made_up_rows()
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), size).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, size)


def test_odd_rows(spark):
    same = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(None, same, 1), (7, same, 2), (7, same, 3), (None, same, 4)], "doc_id long, text string, block int")
    got = {(r.doc_id, r.n_removed) for r in remove_repeats(docs).collect()}
    assert got == {(None, 20), (7, 0)}
    assert remove_repeats(docs.limit(0)).count() == 0

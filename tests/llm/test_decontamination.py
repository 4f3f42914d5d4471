"""Tiling against a plain search for the longest match, and planted passages in invented texts."""

import random

from hiyari.llm.decontamination import find_contamination, tiles


def slow_tiles(item, text, size):
    """Lengths of greedy tiles, by trying every pair of places for the longest unmarked match."""
    in_item, in_text, out = set(), set(), []
    while True:
        best = (size - 1, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and i + n not in in_item and j + n not in in_text:
                    n += 1
                if n > best[0] or (n == best[0] and n >= size and (i, j) < best[1:]):
                    best = (n, i, j)
        if best[0] < size:
            return out
        n, i, j = best
        out.append((i, j, n))
        in_item |= set(range(i, i + n))
        in_text |= set(range(j, j + n))


def test_tiles_equal_the_plain_search():
    rng = random.Random(2)
    for _ in range(150):
        item, text = ([rng.choice("ab" if rng.random() < 0.9 else "abc") for _ in range(rng.randint(0, 25))] for _ in range(2))
        pairs = [(i, j) for i in range(len(item) - 2) for j in range(len(text) - 2) if item[i : i + 3] == text[j : j + 3]]
        assert tiles(pairs, 3) == slow_tiles(item, text, 3)


def test_contamination(spark):
    rng = random.Random(1)
    words = lambda n: [f"{rng.choice('abcdefgh')}{rng.randint(0, 300)}" for _ in range(n)]
    items = [words(40) for _ in range(20)]
    shuffled = items[1][30:] + words(5) + items[1][10:30] + items[1][:10]
    docs = [words(100) + items[0] + words(50), shuffled, items[2][:12] + words(80), words(300), [w.upper() for w in items[3]]]
    rows = [(i, " ".join(d)) for i, d in enumerate(docs)] + [(10, None), (11, ""), (None, " ".join(items[4]))]
    bench = [(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, ""), (92, "too short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(bench, "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.n_tiles, r.coverage) for r in find_contamination(docs, benchmark).collect()}
    assert got == {(0, 0): (1, 1.0), (1, 1): (3, 1.0), (4, 3): (1, 1.0), (None, 4): (1, 1.0)}
    assert find_contamination(docs.limit(0), benchmark).count() == find_contamination(docs, benchmark.limit(0)).count() == 0

"""Find documents that hold passages of a benchmark, reordered ones included.

Greedy string tiling: windows of a few words that a document and a benchmark
item share are the seeds.  Neighbouring seeds join into matches; the longest
match becomes a tile, its words are marked on both sides, and what remains of
the other matches competes for the next tile.  No word is counted twice, and
since tiles may lie in any order, a shuffled passage is covered like a straight
one.  A document is contaminated by an item when tiles cover enough of it.

The benchmark is the stated query set: it goes to the workers in blocks of a
fixed size, each compared with every document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiyari.llm.words import covered, slices, split_words, windows

MIN_MATCH = 5
"""Words in the shortest tile."""

MIN_COVERAGE = 0.5
"""Share of an item's words that tiles must cover."""

BLOCK_BYTES = 8 << 20
"""Benchmark text that is sent to the workers at once."""

FOUND = "doc_id long, item_id long, n_tiles long, covered_words long, item_words long"


def tiles(pairs: list[tuple[int, int]], size: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (item place, text place, words) from the places of shared windows of ``size`` words."""
    runs: list[tuple[int, int, int]] = []
    for shift, place in sorted((text - item, item) for item, text in pairs):
        if runs and runs[-1][0] == shift and runs[-1][1] + runs[-1][2] - size + 1 == place:
            runs[-1] = (shift, runs[-1][1], runs[-1][2] + 1)
        else:
            runs.append((shift, place, size))
    queue = [(-n, item, item + shift) for shift, item, n in runs]
    heapify(queue)
    in_item, in_text, out = set(), set(), []
    while queue:
        n, item, text = heappop(queue)
        free = [item + k not in in_item and text + k not in in_text for k in range(-n)]
        if all(free):
            out.append((item, text, -n))
            in_item.update(range(item, item - n))
            in_text.update(range(text, text - n))
            continue
        begin = None
        for k, open_word in enumerate([*free, False]):
            if open_word and begin is None:
                begin = k
            elif not open_word and begin is not None:
                if k - begin >= size:
                    heappush(queue, (begin - k, item + begin, text + begin))
                begin = None
    return out


class Seeds:
    """Windows of a block of benchmark items, sorted by hash."""

    def __init__(self, items: list[tuple[int, str]]):
        words = split_words(pa.array([text for _, text in items], pa.string()))
        found, whole = windows(words, words.hashes(lower=True), MIN_MATCH)
        place = np.flatnonzero(whole)
        place = place[np.argsort(found[place], kind="stable")]
        self.keys, self.item = found[place], words.text[place]
        self.place = place - words.first[self.item]
        self.ids, self.sizes = [i for i, _ in items], words.counts
        # Most windows of a document begin no seed; one look at their first bits tells.
        self.begins = np.zeros(1 << 24, dtype=bool)
        self.begins[self.keys >> np.uint64(40)] = True

    def compare(self, part: pa.RecordBatch) -> Iterator[tuple[int, int, int, int, int]]:
        """Rows of ``FOUND`` for the items that tiles cover well enough."""
        words = split_words(part["text"])
        found, whole = windows(words, words.hashes(lower=True), MIN_MATCH)
        places = np.flatnonzero(whole & self.begins[found >> np.uint64(40)])
        first, last = (np.searchsorted(self.keys, found[places], side=side) for side in ("left", "right"))
        shared = defaultdict(list)
        for at, begin, end in zip(places, first, last, strict=True):
            text = words.text[at]
            for seed in range(begin, end):
                shared[text, self.item[seed]].append((int(self.place[seed]), int(at - words.first[text])))
        for (text, item), pairs in shared.items():
            size = int(self.sizes[item])
            # Tiles cover no more of the item than its shared windows do.
            if covered(np.unique([place for place, _ in pairs]), MIN_MATCH, size).sum() < MIN_COVERAGE * size:
                continue
            chosen = tiles(pairs, MIN_MATCH)
            total = sum(n for _, _, n in chosen)
            if total >= MIN_COVERAGE * size:
                yield part["doc_id"][int(text)].as_py(), self.ids[item], len(chosen), total, size


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item whose text it holds.

    Returns ``doc_id``, ``item_id``, ``n_tiles``, ``covered_words``,
    ``item_words`` and ``coverage``, a row for each pair with a coverage of
    ``MIN_COVERAGE`` or more.  A-Z match a-z.  Null texts hold nothing; items
    of fewer than ``MIN_MATCH`` words cannot be told from chance and match
    nothing; rows with one id are compared one by one.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    n_blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))

    def compared(k: int) -> DataFrame:
        seeds = spark.sparkContext.broadcast(Seeds([tuple(r) for r in items.where(block == k).collect()]))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = [field.split()[0] for field in FOUND.split(", ")]
            for batch in batches:
                for part in slices(batch):
                    if rows := list(seeds.value.compare(part)):
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

        return docs.select("doc_id", "text").mapInArrow(compare, FOUND)

    found = reduce(DataFrame.unionAll, [compared(k) for k in range(n_blocks)])
    return found.withColumn("coverage", F.col("covered_words") / F.col("item_words"))

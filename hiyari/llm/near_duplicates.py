"""Documents whose sets of word shingles have a high Jaccard similarity, exactly.

A size-aware join.  Only sets that share enough shingles with others stay in
play.  A few minimum hashes link most copies first; shingles that only one
component holds cannot lead to a new link and are dropped before the join.
The others are ordered from rare to frequent; two linked sets then share
members among their first few.  A small set sends every pair of its first
shingles, so only sets with two in common meet; a large set would have too
many pairs and sends the shingles themselves, whose inverted lists are scanned.
The boundary is the size at which scanning gets cheaper than enumerating.

Sets that meet are compared by 512-bit parity maps first: the maps of two sets
differ in no more bits than the sets differ in members, so no link is lost.
A pair is also dropped where too few members follow the shingle it met under.
What remains is verified on the sets themselves.  Within a large group of
copies each set is first compared with one pivot, and then only sets of
different components are compared, so a group never turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiyari.llm.components import components, in_few_tasks, saved
from hiyari.llm.exchange import PACKED, answer, blocks_of, count_keys, heard, look_up, pack
from hiyari.llm.words import Words, mix, slices, split_words, windows

SHINGLE_WORDS = 5
PERCENT = 75
"""Least share of common shingles among all shingles of two linked documents."""

SKETCH_HASHES = 4
"""Minimum hashes of a set; they only save work, so a link they miss is still found."""

MAP_WORDS = 8
"""64-bit words of a parity map."""

SCANS_PER_PAIR = 100
"""Entries of a list that are compared in the time it takes to make, send and group one pair of shingles."""

PAIR_ROWS = 16
"""Narrow rows that take as long as comparing the sets of one pair."""

SHINGLE_BITS = np.uint64(0xFFFFFFFFFFFF0000)
"""Two shingles share these 48 bits once in 10^14; the others need not travel."""

SETS = "doc_id long, n_shingles long, set_a long, set_b long, shingles binary"


def _least_common(n: np.ndarray) -> np.ndarray:
    """Members that a set of n shares at least with any linked set."""
    return -(-PERCENT * n // 100)


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order of text and hash, and the number of each text's shingles.

    A text with fewer words than ``size`` has its whole sequence as one shingle.
    """
    hashes, counts = words.hashes(lower=True), words.counts
    found, whole = windows(words, hashes, size)
    keys, texts = [found[whole]], [words.text[: len(found)][whole]]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        keys.append(mix(windows(words, hashes, n)[0][words.first[short]] + np.uint64(n)) if len(short) else found[:0])
        texts.append(short)
    key, text = np.concatenate(keys) & SHINGLE_BITS, np.concatenate(texts)
    order = np.argsort(key)
    order = order[np.argsort(text[order].astype(np.uint16 if len(counts) < 1 << 16 else np.int64), kind="stable")]
    key, text = key[order], text[order]
    fresh = np.r_[True, (key[1:] != key[:-1]) | (text[1:] != text[:-1])][: len(key)]
    return key[fresh], np.bincount(text[fresh], minlength=len(counts))


def _ranks(n: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for each of several runs of lengths n."""
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


def _tested(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many of a set's first shingles by hash are tested, and how many of them must be shared.

    Linked sets of m and n members share at least c = ``_least_common`` of
    the larger.  The first k common ones lie among the first n - c + k.
    """
    asked = np.maximum(1, _least_common(n) // 10)
    return np.minimum(n, n - _least_common(n) + np.maximum(1, n // 10)), asked


def _send_tested(docs: pa.Table, n_buckets: int) -> pa.Table:
    """A block's tested shingles with the number of documents that hold them."""
    found = []
    for part in slices(docs):
        keys, n = shingle_sets(split_words(part["text"]))
        found.append(keys[_ranks(n) < np.repeat(_tested(n)[0], n)])
    return pack(docs["block"][0].as_py(), *count_keys(np.concatenate(found)), n_buckets)


def _stored(keys: np.ndarray) -> bytes:
    """Sorted shingles by their first bytes, then their second bytes and so on, without the unused ones."""
    return keys.view(np.uint8).reshape(-1, 8)[:, 2:].T.tobytes()


def _restored(stored: bytes) -> np.ndarray:
    out = np.zeros((len(stored) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(stored, np.uint8).reshape(6, -1).T
    return out.view(np.uint64).ravel()


def _cut(keys: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
    return np.split(keys, np.cumsum(n)[:-1]) if len(n) else []


def _sets(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Size and digest of each text's set, and the set itself where it can have a link."""
    shared, amounts = heard(answers)
    out = []
    for part in slices(docs):
        keys, n = shingle_sets(split_words(part["text"]))
        tested, asked = _tested(n)
        common = (look_up(keys, shared, amounts) > 0) & (_ranks(n) < np.repeat(tested, n))
        sums = [np.r_[np.uint64(0), np.cumsum(x)] for x in (mix(keys), mix(keys ^ np.uint64(0x5851F42D4C957F2D)), common.astype(np.uint64))]
        ends = np.cumsum(n)
        set_a, set_b, hits = (x[ends] - x[ends - n] for x in sums)
        full = [_stored(x) if keep else None for x, keep in zip(_cut(keys, n), (hits >= asked) & (n > 0), strict=True)]
        out.append(
            pa.table(
                {
                    "doc_id": part["doc_id"],
                    "n_shingles": n,
                    "set_a": set_a.view(np.int64),
                    "set_b": set_b.view(np.int64),
                    "shingles": pa.array(full, pa.binary()),
                }
            )
        )
    return pa.concat_tables(out)


def _unpacked(sets: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([_restored(x) for x in sets["shingles"].to_pylist()]), sets["n_shingles"].to_numpy()


def _send_sets(sets: pa.Table, n_buckets: int) -> pa.Table:
    """A block's shingles with the number of sets that hold them."""
    return pack(sets["block"][0].as_py(), *count_keys(_unpacked(sets)[0]), n_buckets)


def _rare_first(keys: np.ndarray, n: np.ndarray, shared: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles that several sets hold, from rare to frequent in each set, with set and place."""
    often = look_up(keys, shared, amounts, default=1)
    owner = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((keys, often, owner))
    several = often[order] > 1
    return keys[order][several], owner[several], _ranks(n)[several]


LEADS = "doc_id long, n long, lead binary, rooms binary, n_single long, sketch binary, " + ", ".join(f"map_{k} long" for k in range(MAP_WORDS))


def _leads(sets: pa.Table, answers: pa.Table) -> pa.Table:
    """Each set's first shingles that other sets hold, its minimum hashes and its parity map.

    One of the first n - c + 1 shingles is common to any linked set, and two
    of the first n - c + 2; ``n_single`` of the ``lead`` belong to the former.
    ``rooms`` counts the members from each of them to the set's end.
    """
    shared, amounts = heard(answers)
    return pa.concat_tables(_leads_of(part, shared, amounts) for part in slices(sets, "shingles", 1 << 20))


def _leads_of(sets: pa.RecordBatch, shared: np.ndarray, amounts: np.ndarray) -> pa.Table:
    whole, n = _unpacked(sets)
    keys, owner, place = _rare_first(whole, n, shared, amounts)
    first = n - _least_common(n)
    near, single = place < (first + 2)[owner], place < (first + 1)[owner]
    bits = np.zeros((len(n), 64 * MAP_WORDS), dtype=np.uint8)
    np.add.at(bits, (np.repeat(np.arange(len(n)), n), (mix(whole) % np.uint64(64 * MAP_WORDS)).astype(np.int64)), 1)
    maps = np.packbits(bits & 1, axis=1).view(np.int64)
    sketch = np.stack([np.minimum.reduceat(mix(whole + np.uint64(k + 1)), np.cumsum(n) - n) for k in range(SKETCH_HASHES)], axis=1)
    n_lead = np.bincount(owner[near], minlength=len(n))
    return pa.table(
        {
            "doc_id": sets["doc_id"],
            "n": n,
            "lead": pa.array([x.tobytes() for x in _cut(keys[near], n_lead)], pa.binary()),
            "rooms": pa.array([x.tobytes() for x in _cut((n[owner] - place)[near], n_lead)], pa.binary()),
            "n_single": np.bincount(owner[single], minlength=len(n)),
            "sketch": pa.array([x.tobytes() for x in sketch], pa.binary()),
        }
        | {f"map_{k}": maps[:, k] for k in range(MAP_WORDS)}
    )


KEYS = "key long, doc_id long, n long, room long, prior long"
"""What sets meet under; two sets have at most the lesser ``room`` in common if they first meet there.

``prior`` is the shingle before it in the set.  Sets that share it too have
met before.
"""


def _sketch_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = np.repeat(np.arange(batch.num_rows), SKETCH_HASHES)
        keys, n = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.int64), batch["n"].to_numpy()[at]
        yield pa.RecordBatch.from_pydict({"key": keys, "doc_id": batch["doc_id"].to_numpy()[at], "n": n, "room": n, "prior": pa.nulls(len(n), pa.int64())})


LEAD_KEYS = "key long, doc_id long, n long, room long, single boolean"


def _lead_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each first shingle of a set."""
    for batch in batches:
        for part in slices(batch, "lead", 1 << 20):
            n_lead = pc.binary_length(part["lead"]).to_numpy() // 8
            at = np.repeat(np.arange(part.num_rows), n_lead)
            keys, rooms = (np.frombuffer(b"".join(part[c].to_pylist()), np.int64) for c in ("lead", "rooms"))
            single = _ranks(n_lead) < part["n_single"].to_numpy()[at]
            rows = {"key": keys, "doc_id": part["doc_id"].to_numpy()[at], "n": part["n"].to_numpy()[at], "room": rooms, "single": single}
            yield pa.RecordBatch.from_pydict(rows)


def _boundary(leads: DataFrame) -> int:
    """The set size, a power of two, from which sets are scanned so that all work together costs least."""
    n_lead = F.size("lead")
    costs = leads.groupBy(F.length(F.bin("n")).alias("size_class")).agg(
        F.sum(n_lead * (n_lead - 1) / 2).alias("pairs"), F.coalesce(F.sum("scans"), F.lit(0)).alias("scans")
    )
    return cheapest_boundary({r.size_class: (r.pairs, r.scans) for r in costs.collect()})


def cheapest_boundary(costs: dict[int, tuple[float, int]]) -> int:
    """The boundary for the ``pairs`` and ``scans`` of each size class (the bits of the set size)."""
    total = lambda first: sum(scans / SCANS_PER_PAIR if size >= first else pairs for size, (pairs, scans) in costs.items())
    return 1 << (min(range(1, 42), key=total) - 1)


def _keys(batches: Iterator[pa.RecordBatch], boundary: int) -> Iterator[pa.RecordBatch]:
    """The keys under which each set meets others: single shingles of large sets, pairs of small ones."""
    for batch in batches:
        for begin in range(batch.num_rows):
            part = batch.slice(begin, 1)
            doc_id, n, lead = part["doc_id"][0].as_py(), part["n"][0].as_py(), part["lead"].flatten()
            keys, rooms = lead.field("key").to_numpy().view(np.uint64), lead.field("room").to_numpy()
            # A set just below the boundary can link to one above it, and so needs single shingles too.
            single = lead.field("single").to_numpy(zero_copy_only=False) & (100 * n >= PERCENT * boundary)
            prior = pa.array(np.r_[0, keys[:-1].view(np.int64)], mask=np.arange(len(keys)) == 0)
            found = [(keys[single], rooms[single], np.flatnonzero(single))]
            if n < boundary:
                for k in range(1, len(keys)):
                    one, two = keys[k:], keys[k - 1]
                    pair = mix(mix(np.minimum(one, two)) ^ np.maximum(one, two))
                    found.append((pair, rooms[k:] + 1, np.full(len(pair), k - 1)))
            key, room, place = (np.concatenate(x) for x in zip(*found, strict=True))
            for at in range(0, len(key), 1 << 16):
                some = slice(at, at + (1 << 16))
                rows = {"key": key[some].view(np.int64), "room": room[some], "prior": prior.take(pa.array(place[some]))}
                same = {"doc_id": np.full(len(rows["key"]), doc_id), "n": np.full(len(rows["key"]), n)}
                yield pa.RecordBatch.from_pydict(rows | same).select(["key", "doc_id", "n", "room", "prior"])


def _apart(a: str, b: str) -> Column:
    """Bits in which the parity maps of two sets differ, at most the members that only one of them holds."""
    return sum((F.bit_count(F.col(f"{a}.map_{k}").bitwiseXOR(F.col(f"{b}.map_{k}"))) for k in range(MAP_WORDS)), F.lit(0))


def _may_link(a: str, b: str) -> Column:
    """False only for sets that cannot be linked, by size or parity map."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    # With union u and common part c: u - c members differ, u + c = n + m, and 100 c >= PERCENT u.
    return (100 * n >= PERCENT * m) & (100 * m >= PERCENT * n) & (_apart(a, b) * (100 + PERCENT) <= (100 - PERCENT) * (n + m))


def _first_met(a: str, b: str) -> Column:
    """False for sets that have met under an earlier key, or have too little room after this one to be linked."""
    one, two = (lambda c, x=x: F.col(f"{x}.{c}") for x in (a, b))
    room = F.least(one("room"), two("room")) * (100 + PERCENT) >= PERCENT * (one("n") + two("n"))
    return room & (one("prior").isNull() | two("prior").isNull() | (one("prior") != two("prior")))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets really are similar enough."""

    def common(batches):
        for batch in batches:
            same = [
                len(np.intersect1d(_restored(x), _restored(y), assume_unique=True))
                for x, y in zip(batch["set_a"].to_pylist(), batch["set_b"].to_pylist(), strict=True)
            ]
            same = np.array(same, dtype=np.int64)
            n = (pc.binary_length(batch["set_a"]).to_numpy() + pc.binary_length(batch["set_b"]).to_numpy()) // 6
            yield batch.select(["a", "b"]).filter(pa.array(100 * same >= PERCENT * (n - same)))

    # A written table has a known size: while the pairs are few, the sets are filtered where they lie.
    pairs = saved(pairs.select("a", "b"))
    one, two = (pairs.join(sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")), x) for x in ("a", "b"))
    both = in_few_tasks(one.join(two, ["a", "b"]), PAIR_ROWS * pairs.count())
    return both.select("a", "b", "set_a", "set_b").mapInArrow(common, "a long, b long")


def _still_open(keys: DataFrame, links: DataFrame) -> DataFrame:
    """``keys`` with each set's component so far, without keys under which only one component meets.

    ``held`` is the number of sets that meet under a key.
    """
    groups = components(links).withColumnRenamed("node", "doc_id")
    keys = keys.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    several = keys.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("held"))
    return keys.join(several.where("low <> high").select("key", "held"), "key")


def _pivot_links(keys: DataFrame, links: DataFrame, maps: DataFrame, sets: DataFrame, thorough: bool) -> tuple[DataFrame, DataFrame]:
    """``links`` and those found by comparing the sets under each key with one of them; and the sets that still meet.

    Each turn links a set to the most similar pivot it meets.  A pivot is
    chosen at random, so those it may link to tell how many pairs a full
    comparison would make; after the first turn, none is needed once these are
    fewer than the sets that meet.  A ``thorough`` search otherwise goes on while a twentieth of the
    pairs tried prove to be linked, so a set near a large group is not compared
    with all of it; any other, while a twentieth of all sets find a link.
    """
    known, done = links.count(), False
    for turn in count():
        met = saved(_still_open(keys, links).join(maps, ["doc_id", "n"]))
        rows, n_sets = met.agg(F.count("*"), F.approx_count_distinct("doc_id")).first()
        if done:
            return links, met
        first = F.min_by(F.struct("doc_id", "component", "room", "prior", *maps.drop("doc_id").columns), F.xxhash64("key", "doc_id", F.lit(turn)))
        pivots = met.groupBy("key").agg(first.alias("pivot")).select("key", "pivot.*")
        other = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component")) & _may_link("x", "y")
        near = in_few_tasks(met.alias("x").join(pivots.alias("y"), other), rows)
        best = near.groupBy(F.col("x.doc_id").alias("a")).agg(
            F.min_by("y.doc_id", F.struct(_apart("x", "y"), F.xxhash64("y.doc_id", F.lit(turn)))).alias("b"),
            F.sum(F.when(_first_met("x", "y"), F.col("x.held") / 2).otherwise(0)).alias("pairs"),
        )
        best = saved(in_few_tasks(best, rows))
        tried, pairs = best.agg(F.count("*"), F.coalesce(F.sum("pairs"), F.lit(0))).first()
        if turn and pairs <= rows:
            return links, met
        links = saved(links.union(_linked(best, sets)))
        found, known = links.count() - known, links.count()
        done = 20 * found <= (tried if thorough else n_sets)
        if done and not thorough:
            return links, met
        # Components only grow, so a key that is settled stays so.
        keys = met.select("key", "doc_id", "n", "room", "prior")


def _spanning_links(leads: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that connect all similar sets into their components."""
    maps = leads.drop("lead", "rooms", "n_single", "sketch").distinct()
    none = sets.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).limit(0)
    links, _ = _pivot_links(leads.select("doc_id", "n", "sketch").mapInArrow(_sketch_keys, KEYS), none, maps, sets, thorough=False)

    # A missing link needs shingles that two components share.
    singles = leads.select("doc_id", "n", "lead", "rooms", "n_single").mapInArrow(_lead_keys, LEAD_KEYS)
    shared = _still_open(singles, links).groupBy("doc_id", "n")
    shared = saved(shared.agg(F.sort_array(F.collect_list(F.struct("room", "key", "single")), asc=False).alias("lead"), F.sum(F.when(F.col("single"), F.col("held"))).alias("scans")))
    boundary = _boundary(shared)
    keys = saved(shared.select("doc_id", "n", "lead").mapInArrow(lambda b: _keys(b, boundary), KEYS))
    links, met = _pivot_links(keys, links, maps, sets, thorough=True)

    # Whatever the pivots left open is compared in full, but never within a component.
    apart = (F.col("x.key") == F.col("y.key")) & _may_link("x", "y") & _first_met("x", "y") & (F.col("x.component") < F.col("y.component"))
    rest = met.alias("x").join(met.alias("y"), apart)
    return links.union(_linked(rest.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct(), sets))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``PERCENT`` or more.

    A document's set holds its distinct shingles of ``SHINGLE_WORDS`` words,
    A-Z lower-cased; with fewer words, the whole sequence is the one shingle;
    without words the set is empty and links to nothing.  Returns a row per
    input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable over links, its own included.  Rows with one id are one node; a null
    id has no component.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    blocks, n_buckets = blocks_of(docs, F.xxhash64("doc_id", F.xxhash64("text")))
    by_block = blocks.groupBy("block")
    shared = answer(by_block.applyInArrow(lambda rows: _send_tested(rows, n_buckets), PACKED), np.add, lambda total, own: total > 1)
    sets = saved(by_block.cogroup(shared.groupBy("block")).applyInArrow(_sets, SETS))

    # Equal sets are one class; its smallest document stands for it.
    same = ["n_shingles", "set_a", "set_b"]
    classes = saved(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("least")))
    possible = sets.where("shingles IS NOT NULL AND doc_id IS NOT NULL")
    stands, n_buckets = blocks_of(possible, F.xxhash64("doc_id"), "shingles")
    stands = stands.join(classes.withColumnRenamed("least", "doc_id"), ["doc_id", *same], "left_semi")
    by_block = stands.select("block", "doc_id", "n_shingles", "shingles").groupBy("block")
    often = answer(by_block.applyInArrow(lambda rows: _send_sets(rows, n_buckets), PACKED), np.add, lambda total, own: total > 1)
    leads = saved(by_block.cogroup(often.groupBy("block")).applyInArrow(_leads, LEADS))
    groups = components(_spanning_links(leads, possible.select("doc_id", "shingles")))
    classes = classes.join(groups, classes.least == groups.node, "left").withColumn("found", F.coalesce("component", "least"))
    return sets.join(classes.select(*same, "found"), same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id")).alias("component_id")
    )

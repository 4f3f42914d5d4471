"""Phrases of two and three words that belong together, mined from a weighted de Bruijn graph.

A text is cut into pieces at punctuation and line ends.  Nodes of the graph are
pairs of neighbouring words, edges are triples and lead from the first pair to
the last.  Only edges are counted over the corpus.  Every word of a piece
begins one edge, the last two with an end mark for what is missing, so nothing
shorter needs counting: a pair occurs as often as edges leave its node, a word
as often as edges begin with it.

Where only one frequent edge enters a node and only one leaves it, the text
always goes on the same way.  Such unary paths are joined to runs; their length
tells a fixed expression from a line that was copied many times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiyari.llm.components import saved
from hiyari.llm.exchange import planes, unpack
from hiyari.llm.list_ranking import sums_before
from hiyari.llm.words import mix, slices, split_words, text_bytes

BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20
"""Text per block that is counted at once and per bucket of edges: both bound what one task holds."""

NO_LANGUAGE = "und"

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_PLAIN[[ord(c) for c in ".,;:!?\x0b\x0c\r"]] = 0x0A

_PACKED = "lang string, bucket int, x binary, y binary, z binary, n binary, words string"
_COUNTED = "lang string, kind string, x long, y long, z long, n long, word string"

_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def _node(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mix(x * _FACTOR + y)


def _summed(keys: list[np.ndarray], n: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Rows with equal keys as one row with their sum, ordered by about the first key.

    The order mixes the other keys into the low bits of the first.  In the rare
    case that two different rows mix to the same value, a key may come out as
    two rows, whose sums still add up.
    """
    rest = np.zeros(len(n), dtype=np.uint64)
    for key in keys[1:]:
        rest = _node(rest, key)
    order = np.argsort((keys[0] & ~np.uint64(0xFFFFFF)) | (rest & np.uint64(0xFFFFFF)))
    keys = [key[order] for key in keys]
    fresh = np.ones(len(n), dtype=bool)
    if len(n):
        fresh[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    first = np.flatnonzero(fresh)
    return [key[first] for key in keys], np.add.reduceat(n[order], first) if len(n) else n


def _block_rows(lang: str, texts: pa.Array, n_buckets: int) -> pa.RecordBatch:
    """The distinct edges and words of some texts, dealt into buckets."""
    data, bounds = text_bytes(texts)
    plain = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(_PLAIN[data]))
    words = split_words(plain)
    x = words.hashes()
    piece = np.searchsorted(np.flatnonzero(words.data == 0x0A), words.start)
    piece += words.text  # both only grow, so equal sums mean one piece
    y, z = np.zeros((2, len(x)), dtype=np.uint64)
    np.multiply(x[1:], piece[1:] == piece[:-1], out=y[:-1])
    np.multiply(x[2:], piece[2:] == piece[:-2], out=z[:-2])
    del piece
    (x_, y_, z_), n = _summed([x, y, z], np.ones(len(x), dtype=np.int64))
    del y, z
    deal = lambda keys: ((keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int32)
    bucket = deal(_node(x_, y_))
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
    _, first = np.unique(x, return_index=True)
    size = words.end[first] - words.start[first] + 1
    stop = np.r_[0, np.cumsum(size)]
    letters = np.r_[words.data, np.uint8(0x0A)][np.arange(stop[-1]) + np.repeat(words.start[first] - stop[:-1], size)]
    letters[stop[1:] - 1] = 0x0A
    spelled = letters.tobytes()
    word_cuts = stop[np.searchsorted(deal(x[first]), np.arange(n_buckets + 1))]
    part = lambda values, b: planes(np.ascontiguousarray(values[order[cuts[b] : cuts[b + 1]]]))
    full = [b for b in range(n_buckets) if cuts[b] < cuts[b + 1] or word_cuts[b] < word_cuts[b + 1]]
    return pa.RecordBatch.from_pydict({
        "lang": pa.array([lang] * len(full), pa.string()), "bucket": pa.array(full, pa.int32()),
        **{name: pa.array([part(values, b) for b in full], pa.binary()) for name, values in (("x", x_), ("y", y_), ("z", z_), ("n", n))},
        "words": pa.array([spelled[word_cuts[b] : word_cuts[b + 1]].decode() for b in full], pa.string()),
    })


def _pack(n_buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held)
            for lang in pc.unique(rows["lang"]).to_pylist():
                yield _block_rows(lang, rows["text"].filter(pc.equal(rows["lang"], lang)).combine_chunks(), n_buckets)

        for part in (part for batch in batches for part in slices(batch)):
            held.append(part)
            size += pc.sum(pc.binary_length(part["text"])).as_py()
            if size >= BLOCK_BYTES:
                yield from packed()
                held, size = [], 0
        if held:
            yield from packed()

    return pack


def _count(least: int) -> Callable[[pa.Table], pa.Table]:
    """Counts of one bucket: frequent triples and pairs, and every word's share of its count."""

    def count(rows: pa.Table) -> pa.Table:
        (x, y, z), n = _summed([unpack(rows[c], np.uint64) for c in "xyz"], unpack(rows["n"], np.int64))
        node = _node(x, y)
        order = np.argsort(node)
        first = np.flatnonzero(np.r_[True, node[order][1:] != node[order][:-1]]) if len(n) else np.zeros(0, dtype=np.int64)
        flow = np.add.reduceat(n[order], first) if len(n) else n
        pair = order[first]
        (word,), times = _summed([x], n)
        spelled = split_words(pa.array(["".join(rows["words"].to_pylist())]))
        key, at = np.unique(spelled.hashes(), return_index=True)
        letters = spelled.data.tobytes()
        texts = [letters[a:b].decode() for a, b in zip(spelled.start[at], spelled.end[at], strict=True)]
        often, often_pair = (n >= least) & (z != 0), (flow >= least) & (y[pair] != 0)
        none = lambda k: np.zeros(k, dtype=np.uint64)
        parts = [
            ("triple", x[often], y[often], z[often], n[often], None),
            ("pair", x[pair][often_pair], y[pair][often_pair], none(often_pair.sum()), flow[often_pair], None),
            ("flow", word, none(len(word)), none(len(word)), times, None),
            ("word", key, none(len(key)), none(len(key)), np.zeros(len(key), dtype=np.int64), texts),
        ]
        return pa.concat_tables(
            pa.table({
                "lang": pa.array([rows["lang"][0].as_py()] * len(a), pa.string()), "kind": pa.array([kind] * len(a), pa.string()),
                "x": a.view(np.int64), "y": b.view(np.int64), "z": c.view(np.int64), "n": m,
                "word": pa.array(words, pa.string()) if words else pa.nulls(len(a), pa.string()),
            })
            for kind, a, b, c, m, words in parts
        )

    return count


def _runs(triples: DataFrame) -> DataFrame:
    """``triples`` with ``run_words``, the words of the unary path that each lies on.

    Most triples stand alone, with no unary step before or after them; only the
    others are followed.
    """
    edges = saved(triples.withColumn("item", F.monotonically_increasing_id()))
    out = edges.groupBy("lang", F.col("x").alias("p"), F.col("y").alias("q")).agg(F.count("*").alias("leaving"), F.min("item").alias("next"))
    into = edges.groupBy("lang", F.col("y").alias("p"), F.col("z").alias("q")).agg(F.count("*").alias("entering"), F.min("item").alias("item"))
    onward = saved(into.join(out, ["lang", "p", "q"]).where("entering = 1 AND leaving = 1").select("item", "next"))
    followed = onward.select("item").union(onward.select("next")).distinct().join(onward, "item", "left")
    # The lesser of two neighbours is a home that a third of all neighbours share.
    links = saved(followed.select("item", "next", F.least("item", "next").alias("home"), F.lit(1).cast("long").alias("words")))
    ranked = sums_before(links, ["words"])
    length = ranked.groupBy("list").agg((F.max("words") + 3).alias("run_words"))
    runs = edges.join(ranked.join(length, "list").select("item", "run_words"), "item", "left").drop("item")
    return runs.withColumn("run_words", F.coalesce("run_words", F.lit(3).cast("long")))


def _score(a: Column, l: Column, r: Column) -> Column:
    """floor(1,000,000 a² / (l r)), exact where the products pass 64 bits."""
    wide = lambda c: c.cast("decimal(19,0)")
    above = (wide(a) * wide(a)).cast("decimal(32,0)") * F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", above.cast("decimal(38,0)"), (wide(l) * wide(r)).cast("decimal(38,0)"))


def mine_phrases(docs: DataFrame, least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (``text``, ``lang``) by how firmly their words belong together.

    A phrase has two or three words of one piece and occurs ``least`` times or
    more.  Cut in two, its parts occur ``l`` and ``r`` times and the phrase ``a``
    times; the cut with the lowest ``a² / (l r)`` gives its ``score``, in
    millionths.  A pair goes if a frequent triple around it has at least
    ``covered`` percent of its occurrences.  Ties are ordered by ``a``, then by
    the phrase.

    A null language is ``und``; null and empty texts have no words; upper-case
    ASCII letters count as lower-case ones; repeated rows count again; other
    columns are ignored.  ``n`` counts the words of the language.  ``run_words``
    is the length of the run of words that the phrase always stands in.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    edges = texts.mapInArrow(_pack(size // BUCKET_BYTES + 1), _PACKED)
    counted = saved(edges.groupBy("lang", "bucket").applyInArrow(_count(least), _COUNTED))
    of = lambda kind: counted.where(F.col("kind") == kind)

    flows = of("flow").groupBy("lang", "x").agg(F.sum("n").alias("n"))
    totals = of("flow").groupBy("lang").agg(F.sum("n").alias("n"))
    spelling = of("word").groupBy("lang", "x").agg(F.min("word").alias("word"))
    words = saved(flows.where(F.col("n") >= least).join(spelling, ["lang", "x"]))
    left = words.select("lang", "x", F.col("n").alias("n_x"), F.col("word").alias("word_x"))
    right = words.select("lang", F.col("x").alias("y"), F.col("n").alias("n_y"), F.col("word").alias("word_y"))
    pairs = saved(of("pair").groupBy("lang", "x", "y").agg(F.sum("n").alias("a")).join(left, ["lang", "x"]).join(right, ["lang", "y"]))
    triples = saved(_runs(of("triple").groupBy("lang", "x", "y", "z").agg(F.sum("n").alias("a"))))

    start = pairs.select("lang", "x", "y", F.col("a").alias("n_xy"), "n_x", "word_x", "word_y")
    end = pairs.select("lang", F.col("x").alias("y"), F.col("y").alias("z"), F.col("a").alias("n_yz"), F.col("n_y").alias("n_z"), F.col("word_y").alias("word_z"))
    threes = triples.join(start, ["lang", "x", "y"]).join(end, ["lang", "y", "z"])
    first, second = _score(F.col("a"), F.col("n_x"), F.col("n_yz")), _score(F.col("a"), F.col("n_xy"), F.col("n_z"))
    threes = threes.select(
        "lang", F.concat_ws(" ", "word_x", "word_y", "word_z").alias("phrase"), "a",
        F.when(first <= second, F.col("n_x")).otherwise(F.col("n_xy")).alias("l"),
        F.when(first <= second, F.col("n_yz")).otherwise(F.col("n_z")).alias("r"), F.least(first, second).alias("score"), "run_words",
    )
    around = triples.select("lang", "x", "y", "a", "run_words").union(triples.select("lang", "y", "z", "a", "run_words"))
    around = around.groupBy("lang", "x", "y").agg(F.max("a").alias("longer"), F.max("run_words").alias("run_words"))
    twos = pairs.join(around, ["lang", "x", "y"], "left").where(F.coalesce("longer", F.lit(0)) * 100 < F.col("a") * covered)
    twos = twos.select(
        "lang", F.concat_ws(" ", "word_x", "word_y").alias("phrase"), "a", F.col("n_x").alias("l"), F.col("n_y").alias("r"),
        _score(F.col("a"), F.col("n_x"), F.col("n_y")).alias("score"), F.coalesce("run_words", F.lit(2)).cast("long").alias("run_words"),
    )
    # A language's phrases are ranked in shares first, so that no task sorts them all.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    best = threes.union(twos).withColumn("share", share)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "run_words")

"""Prefix trie of conversations: which openings are shared, and what storing them once saves.

A node is a distinct sequence of first turns.  Its members are the
conversations that begin with it.  Figures of whole subtrees come from an Euler
tour: every node has an enter and an exit arc, the arcs form one linked list,
and the sum between a node's two arcs is the sum over its subtree.  No step
walks the trie level by level, so a long conversation costs no more rounds
than a short one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiyari.llm.components import saved
from hiyari.llm.list_ranking import BLOCK_ROWS, sums_before
from hiyari.operators.ranking import ordinal, prefix_sum


def _prefixes(turns: DataFrame) -> DataFrame:
    """Per turn: its depth, a fingerprint of all turns up to it, and one of those before it.

    A fingerprint is the sum of a hash of every turn with its place, about 100
    bits wide.  Being a sum, it spreads over several tasks like any running
    total, so even a conversation of very many turns never has to fit one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    marked = turns.select(
        "conv_id", "turn", F.xxhash64(role, text).alias("content"), F.xxhash64(text, F.lit(1), role).alias("content_2"),
        F.octet_length(text).cast("long").alias("text_bytes"),
    )
    placed = ordinal(marked, ["conv_id"], [F.col("turn").asc_nulls_first(), "content", "content_2"], "depth")
    high = F.xxhash64("depth", "content").cast("decimal(20,0)") * F.lit(1 << 40).cast("decimal(13,0)")
    low = F.pmod(F.xxhash64("content_2", "depth"), F.lit(1 << 40)).cast("decimal(13,0)")
    placed = placed.select("conv_id", "depth", "text_bytes", (high + low).cast("decimal(38,0)").alias("mark"))
    summed = prefix_sum(placed, ["conv_id"], [F.col("depth")], "mark", "before")
    before = F.col("before").cast("decimal(38,0)")
    return summed.select("conv_id", "depth", "text_bytes", before.alias("before"), (before + F.col("mark")).cast("decimal(38,0)").alias("prefix"))


def _nodes(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per trie node with an ``id``, its parent's id and ``conv_id``, and its members."""
    zero = F.lit(0).cast("decimal(38,0)")
    below = prefixes.groupBy("depth", "prefix").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("before").alias("before"), F.min("text_bytes").alias("text_bytes")
    )
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(F.lit(0).alias("depth"), zero.alias("prefix"), "conv_id", "n_convs", F.lit(None).cast("decimal(38,0)").alias("before"), F.lit(0).cast("long").alias("text_bytes"))
    nodes = saved(below.unionByName(root).withColumn("id", F.monotonically_increasing_id()))
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("prefix").alias("before"), F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    return saved(nodes.join(parents, ["depth", "before"], "left"))


def _tour(nodes: DataFrame) -> DataFrame:
    """Both arcs of every node, linked in the order of a walk around the trie.

    The enter arc of node ``n`` is item 2n, its exit arc item 2n + 1.  Siblings
    are numbered, and each finds the next by its number, so a node with very
    many children is no hot key.
    """
    enter, leave = lambda c: F.col(c) * 2, lambda c: F.col(c) * 2 + 1
    children = ordinal(nodes.where("parent IS NOT NULL").select("id", "parent", "conv_id"), ["parent"], ["conv_id", "id"], "place")
    children = saved(children.select("id", "parent", "place"))
    following = children.select("parent", (F.col("place") - 1).alias("place"), F.col("id").alias("sibling"))
    exits = children.join(following, ["parent", "place"], "left").select("id", F.coalesce(enter("sibling"), leave("parent")).alias("next"))
    first = children.groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"), F.min_by("id", "place").alias("child"))
    saving = (F.col("n_convs") - 1) * F.col("text_bytes")
    linked = nodes.join(first, "id", "left").join(exits, "id", "left")
    arcs = F.array(
        F.struct(
            enter("id").alias("item"), F.coalesce(enter("child"), leave("id")).alias("next"),
            F.col("child").isNull().cast("long").alias("leaves"), saving.alias("saved"),
        ),
        F.struct(leave("id").alias("item"), F.col("next").alias("next"), F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")),
    )
    return linked.select(F.col("conv_id").alias("home"), F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), F.explode(arcs).alias("arc")).select("home", "n_children", "arc.*")


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of each run of equal nodes in a batch as one comma-joined text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        runs = pa.table(batch).group_by("node", use_threads=False).aggregate([("conv_id", "min"), ("conv_id", "list")])
        texts = pc.binary_join(runs["conv_id_list"].combine_chunks().cast(pa.list_(pa.string())), ",")
        yield from pa.table({"node": runs["node"], "first": runs["conv_id_min"], "ids": texts}).to_batches()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts, joined by commas in the order they arrive."""
    node, digest = None, None
    for batch in batches:
        done = []
        for at, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if at == node:
                digest.update(b",")
            else:
                done += [(node, digest.hexdigest())] if digest else []
                node, digest = at, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pydict({"node": pa.array([x for x, _ in done], pa.int64()), "ends_sha256": pa.array([x for _, x in done], pa.string())})
    if digest:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def _ends(nodes: DataFrame, prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per node where conversations end: a digest of their ids in ascending order.

    Ids are joined to texts where they are sorted, in parallel; only these texts
    pass through the task that digests a node, one batch at a time.
    """
    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct("depth", "prefix"), "depth").alias("end"))
    none = F.struct(F.lit(0).alias("depth"), F.lit(0).cast("decimal(38,0)").alias("prefix"))
    ended = conversations.join(last, "conv_id", "left").select("conv_id", F.coalesce("end", none).alias("end")).select("conv_id", "end.*")
    at = ended.join(nodes.select("depth", "prefix", F.col("id").alias("node")), ["depth", "prefix"]).select("node", "conv_id")
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = at.repartitionByRange(parts, "node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_joined_ids, "node long, first long, ids string")
    return texts.repartition(parts, "node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, a null first and equal ones by their content;
    repeated rows are turns of their own.  A null role or text is an empty one.
    Rows without ``conv_id`` belong to no conversation and are left out.
    ``conversations`` lists the ids of all conversations, for those without any
    turn; they are members of the root alone.  No conversation at all gives no
    node.  Other columns are ignored.

    Returns per node: ``conv_id``, its smallest member; ``depth``;
    ``parent_conv_id`` (null at the root); ``n_convs``; ``n_children``;
    ``n_leaves`` below or at it; ``saved_tokens``, the bytes saved in its subtree
    by storing each node's last text once; ``ends_sha256``, a digest of the ids of
    the conversations that end at it (of an empty text where none do).
    """
    turns = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    listed = turns.select("conv_id") if conversations is None else conversations.select(F.col("conv_id").cast("long").alias("conv_id")).union(turns.select("conv_id"))
    listed = saved(listed.where("conv_id IS NOT NULL").distinct())
    prefixes = saved(_prefixes(turns))
    nodes = _nodes(prefixes, listed)
    arcs = saved(_tour(nodes))
    before = sums_before(arcs.drop("n_children"), ["leaves", "saved"], block_rows)
    sums = arcs.join(before.select("item", F.col("leaves").alias("leaves_before"), F.col("saved").alias("saved_before")), "item")
    subtree = sums.groupBy(F.floor(F.col("item") / 2).alias("id")).agg(
        F.max("n_children").alias("n_children"),
        (F.max("leaves_before") - F.min("leaves_before")).alias("n_leaves"),
        (F.max("saved_before") - F.min("saved_before")).alias("saved_tokens"),
    )
    ends = _ends(nodes, prefixes, listed).withColumnRenamed("node", "id")
    return nodes.join(subtree, "id").join(ends, "id", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

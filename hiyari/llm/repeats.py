"""Remove passages that an earlier document already holds.

A passage is a window of 13 words.  Two documents that share one also share a
shorter window at an aligned place: with positions taken modulo 7, the places
1, 2 and 4 form a difference cover, so for any two offsets some shift below 7
puts both on the cover.  Hence only 7-word anchors at cover places are hashed
and compared over the corpus (three of seven), and the full windows are
compared only where they extend a shared anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiyari.llm.exchange import PACKED, answer, blocks_of, heard, look_up, pack, reduce_keys
from hiyari.llm.words import Words, covered, distinct, kept_texts, slices, split_words, windows

WINDOW_WORDS = 13
PERIOD = 7
COVER = (1, 2, 4)
"""A perfect difference set: every difference modulo 7 lies between two of its members."""

NO_ID = np.iinfo(np.int64).max
"""Stands for a null id, so such a document comes after every other."""


def _anchors(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the anchor windows at cover places of their text."""
    found, whole = windows(words, hashes, size - PERIOD + 1)
    place = (np.arange(len(found)) - words.first[words.text[: len(found)]]) % PERIOD
    starts = np.flatnonzero(whole & np.isin(place, COVER))
    return starts, found[starts]


def _send_anchors(docs: pa.Table, size: int, n_buckets: int) -> pa.Table:
    """A block's distinct anchors."""
    keys = []
    for part in slices(docs):
        words = split_words(part["text"])
        keys.append(distinct(_anchors(words, words.hashes(), size)[1]))
    keys = distinct(np.concatenate(keys))
    return pack(docs["block"][0].as_py(), keys, np.ones(len(keys)), n_buckets)


def _send_windows(docs: pa.Table, answers: pa.Table, size: int, n_buckets: int) -> pa.Table:
    """A block's distinct full windows around anchors of other blocks, each with its smallest document."""
    shared, amounts = heard(answers)
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in slices(docs):
        words = split_words(part["text"])
        hashes = words.hashes()
        starts, anchors = _anchors(words, hashes, size)
        starts = starts[look_up(anchors, shared, amounts) > 0]
        found, whole = windows(words, hashes, size)
        # An anchor lies in the windows that begin at it or up to PERIOD - 1 words before it.
        begins = np.maximum(starts - PERIOD + 1, 0)
        near = covered(begins, PERIOD, len(words.text))[: len(found)]
        starts = np.flatnonzero(whole & near)
        keys.append(found[starts])
        owners.append(part["doc_id"].to_numpy()[words.text[starts]])
    distinct, least, _ = reduce_keys(np.concatenate(keys), np.concatenate(owners), np.minimum)
    return pack(docs["block"][0].as_py() if docs.num_rows else 0, distinct, least, n_buckets)


def _remove(docs: pa.Table, answers: pa.Table, size: int) -> pa.Table:
    """The texts of a block without the words of windows that also begin in a smaller document."""
    elsewhere, first = heard(answers)
    parts = [(part["doc_id"].to_numpy(), split_words(part["text"])) for part in slices(docs)]
    found, owners, starts = [], [], []
    for ids, words in parts:
        hashes, whole = windows(words, words.hashes(), size)
        starts.append(np.flatnonzero(whole))
        found.append(hashes[starts[-1]])
        owners.append(ids[words.text[starts[-1]]])
    empty = np.zeros(0, np.int64)
    keys, least, place = reduce_keys(np.concatenate([*found, empty.view(np.uint64)]), np.concatenate([*owners, empty]), np.minimum)
    least = np.minimum(least, look_up(keys, elsewhere, first, default=NO_ID))
    out, done = [], 0
    for (ids, words), own, begin in zip(parts, owners, starts, strict=True):
        later = least[place[done : done + len(own)]] < own
        done += len(own)
        gone = covered(begin[later], size, len(words.text))
        out.append(
            pa.table(
                {
                    "doc_id": ids,
                    "n_words": words.counts,
                    "n_removed": np.bincount(words.text[gone], minlength=len(ids)),
                    "kept_text": kept_texts(words, ~gone),
                }
            )
        )
    return pa.concat_tables(out) if out else pa.table({"doc_id": empty, "n_words": empty, "n_removed": empty, "kept_text": pa.array([], pa.string())})


def remove_repeats(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Texts without the words of passages that a document with a smaller id also holds.

    Every word covered by a window of ``size`` words (7 or more) that also
    begins in a document with a smaller ``doc_id`` goes; windows are judged on
    the input, not on what is left.  Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept_text``, the other words joined by
    one space.  A null text is empty; a null id comes after every other;
    rows with one id are one document, so they do not remove each other's
    words.  Other columns are ignored.
    """
    if size < PERIOD:
        raise ValueError(f"a window needs {PERIOD} words or more")
    docs = docs.select(F.coalesce("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "text")
    blocks, n_buckets = blocks_of(docs, F.col("doc_id"))
    by_block = blocks.groupBy("block")
    shared = answer(
        by_block.applyInArrow(lambda rows: _send_anchors(rows, size, n_buckets), PACKED),
        np.add,
        lambda total, own: total > own,
    )
    first = answer(
        by_block.cogroup(shared.groupBy("block")).applyInArrow(lambda rows, shared: _send_windows(rows, shared, size, n_buckets), PACKED),
        np.minimum,
        lambda total, own: total < own,
    )
    kept = by_block.cogroup(first.groupBy("block")).applyInArrow(
        lambda rows, first: _remove(rows, first, size), "doc_id long, n_words long, n_removed long, kept_text string"
    )
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(int(NO_ID))))

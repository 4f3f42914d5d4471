"""Totals of 64-bit keys over a whole corpus, sent back to where the keys came from.

Texts are dealt into blocks of a few megabytes.  Each block sends its distinct
keys (word, shingle or window hashes) once, packed into one binary value per
bucket; a bucket reduces the values of each key over all blocks and answers
every block.  A key that occurs everywhere therefore costs one entry per
block, never one per occurrence, and no set of keys has to fit a broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 24 << 20
"""Text per block and per bucket: both bound what one task holds, whatever the corpus."""

RANGE_KEYS = 1 << 18
"""Keys of a bucket that are sorted at a time."""

PACKED = "block long, bucket int, keys binary, amounts binary"
ANSWERS = "block long, keys binary, amounts binary, n_keys long, total long"


def blocks_of(docs: DataFrame, key: Column, text: str = "text") -> tuple[DataFrame, int]:
    """``docs`` with a ``block`` column dealt by ``key``, and how many buckets suit their text."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_blocks = size // BLOCK_BYTES + 1
    return docs.withColumn("block", F.pmod(F.xxhash64(key), F.lit(n_blocks))), size // BUCKET_BYTES + 1


def planes(values: np.ndarray) -> bytes:
    """64-bit values as their first bytes, then their second bytes, and so on.

    Sorted keys and small amounts hardly differ in most of their bytes, so laid
    out like this they compress well on their way through a shuffle.
    """
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def pack(block: int, keys: np.ndarray, amounts: np.ndarray, n_buckets: int) -> pa.Table:
    """Rows of ``PACKED`` for sorted distinct keys; the high bits of a key name its bucket."""
    edges = np.array([(b << 64) // n_buckets for b in range(n_buckets)], dtype=np.uint64)
    cuts = np.r_[np.searchsorted(keys, edges), len(keys)]
    full = [b for b in range(n_buckets) if cuts[b] < cuts[b + 1]]
    amounts = amounts.astype(np.int64)
    return pa.table(
        {
            "block": pa.array([block] * len(full), pa.int64()),
            "bucket": pa.array(full, pa.int32()),
            "keys": pa.array([planes(keys[cuts[b] : cuts[b + 1]]) for b in full], pa.binary()),
            "amounts": pa.array([planes(amounts[cuts[b] : cuts[b + 1]]) for b in full], pa.binary()),
        }
    )


def unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All values that ``planes`` packed into a binary column, one row after the other."""
    out = np.empty((int(pc.sum(pc.binary_length(column)).as_py() or 0) // 8, 8), np.uint8)
    at = 0
    for value in column:
        part = np.frombuffer(value.as_buffer(), np.uint8).reshape(8, -1).T
        out[at : at + len(part)] = part
        at += len(part)
    return out.view(kind).ravel()


def reduce_keys(keys: np.ndarray, amounts: np.ndarray, how: np.ufunc) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, their reduced amounts, and each input's place among them."""
    if not len(keys):
        return keys, amounts, np.zeros(0, dtype=np.int64)
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    fresh = np.r_[True, ranked[1:] != ranked[:-1]]
    place = np.empty(len(keys), dtype=np.int64)
    place[order] = np.cumsum(fresh) - 1
    return ranked[fresh], how.reduceat(amounts[order], np.flatnonzero(fresh)), place


def count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.diff(np.r_[first, len(keys)])


def key_ranges(keys: np.ndarray, ends: np.ndarray, size: int = RANGE_KEYS) -> Iterator[np.ndarray]:
    """The places of all keys, a range of the keys at a time, so that equal keys come together.

    ``keys`` holds sorted runs that end at ``ends``.  Keys are hashes, so ranges
    of one width hold about as many each, ``size`` at most on average.
    """
    if not len(keys):
        return
    low, width = int(keys.min()), int(keys.max()) - int(keys.min()) + 1
    n_ranges = len(keys) // size + 1
    edges = np.array([low + width * k // n_ranges for k in range(n_ranges)], dtype=np.uint64)
    begins = np.r_[0, ends[:-1]]
    cuts = np.array([np.r_[begin + np.searchsorted(keys[begin:end], edges), end] for begin, end in zip(begins, ends, strict=True)])
    for first, last in zip(cuts.T[:-1], cuts.T[1:], strict=True):
        n = last - first
        yield np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)


def _answer_bucket(rows: pa.Table, how: np.ufunc, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> pa.Table:
    keys, amounts = unpack(rows["keys"], np.uint64), unpack(rows["amounts"], np.int64)
    ends = np.cumsum(pc.binary_length(rows["keys"]).to_numpy() // 8)
    keep = np.zeros(len(keys), dtype=bool)
    n_keys = total = 0
    for at in key_ranges(keys, ends):
        own = amounts[at]
        _, sums, place = reduce_keys(keys[at], own, how)
        amounts[at] = sums[place]
        keep[at] = wanted(sums[place], own)
        n_keys, total = n_keys + (sums > 0).sum(), total + sums.sum()
    told = [slice(begin, end) for begin, end in zip(np.r_[0, ends[:-1]], ends, strict=True)]
    first = np.arange(len(ends)) == 0
    return pa.table(
        {
            "block": rows["block"],
            "keys": pa.array((planes(keys[x][keep[x]]) for x in told), pa.binary()),
            "amounts": pa.array((planes(amounts[x][keep[x]]) for x in told), pa.binary()),
            "n_keys": np.where(first, n_keys, 0),
            "total": np.where(first, total, 0),
        }
    )


def answer(packed: DataFrame, how: np.ufunc, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Reduce each key's amounts over all blocks; answer each block with the keys it wants.

    ``wanted(total, own)`` picks the keys a block hears about.  ``n_keys`` and
    ``total`` count a bucket's keys with a positive amount and sum the amounts;
    they stand on one row of each bucket, so their sums hold for the corpus.
    """
    return packed.groupBy("bucket").applyInArrow(lambda rows: _answer_bucket(rows, how, wanted), ANSWERS)


def heard(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A block's answers as sorted keys with their amounts."""
    keys, amounts = unpack(rows["keys"], np.uint64), unpack(rows["amounts"], np.int64)
    order = np.argsort(keys)
    return keys[order], amounts[order]


def look_up(wanted: np.ndarray, keys: np.ndarray, amounts: np.ndarray, default: int = 0) -> np.ndarray:
    """The amount of each wanted key, or ``default`` for one that is not among the sorted keys."""
    if not len(keys):
        return np.full(len(wanted), default, dtype=np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, amounts[at], default)

"""Words of a column of texts as numpy arrays.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
The functions work on the UTF-8 bytes of an Arrow batch at once, so a task
spends a few nanoseconds a byte and never builds a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
"""Texts are handled in slices of about this many bytes; a longer text is a slice of its own."""

HASH_BYTES = 1 << 18
"""Words are hashed in runs of about this many bytes, whose sums fit the processor's cache."""

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_CHAIN = np.uint64(0xD6E8FEB86659FD93)
_CODES = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    with np.errstate(over="ignore"):
        x = x ^ (x >> np.uint64(30))
        x = x * np.uint64(0xBF58476D1CE4E5B9)
        x = x ^ (x >> np.uint64(27))
        x = x * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2^64."""
    if not _powers or len(_powers["up"]) < n:
        inverse = pow(int(_BASE), -1, 1 << 64)
        for name, base in (("up", int(_BASE)), ("down", inverse)):
            powers = np.ones(max(n, HASH_BYTES + 1), dtype=np.uint64)
            powers[1:] = base
            _powers[name] = np.multiply.accumulate(powers)
    return _powers["up"], _powers["down"]


def distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct keys in order."""
    keys = np.sort(keys)
    return keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys


@dataclass
class Words:
    """Words of several texts, in text order.

    ``data`` holds the bytes of all texts, text ``i`` from ``bounds[i]`` to
    ``bounds[i + 1]``.  Word ``k`` belongs to text ``text[k]`` and covers the
    bytes ``start[k]`` to ``end[k]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.bincount(self.text, minlength=len(self.bounds) - 1)

    @property
    def first(self) -> np.ndarray:
        """Index of each text's first word, with the number of all words at the end."""
        return np.r_[0, np.cumsum(self.counts)]

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` takes A-Z as a-z."""
        codes = _LOWER_CODES if lower else _CODES
        out = np.empty(len(self.start), dtype=np.uint64)
        begin = 0
        while begin < len(out):
            # A word's hash does not depend on where it stands, so each run counts from its own first byte.
            origin = self.start[begin]
            stop = max(begin + 1, int(np.searchsorted(self.end, origin + HASH_BYTES, side="right")))
            start, end = self.start[begin:stop] - origin, self.end[begin:stop] - origin
            up, down = _powers_of_base(end[-1] + 1)
            with np.errstate(over="ignore"):
                sums = np.zeros(end[-1] + 1, dtype=np.uint64)
                np.cumsum(codes[self.data[origin : origin + end[-1]]] * up[: end[-1]], out=sums[1:])
                out[begin:stop] = mix((sums[end] - sums[start]) * down[start])
            begin = stop
        return out


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; a null is an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array) -> Words:
    """Words of every text of an Arrow string array."""
    data, bounds = text_bytes(texts)
    solid = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(IS_SPACE[data], out=solid[1:-1])
    begins = solid[1:] & ~solid[:-1]
    ends = solid[:-1] & ~solid[1:]
    # A text's end also ends a word, and the next text's first word begins there.
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    inner = inner[solid[inner] & solid[inner + 1]]
    begins[inner] = True
    ends[inner] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(data, bounds, np.searchsorted(bounds, start, side="right") - 1, start, end)


def windows(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the window of ``size`` words that begins at each word, and whether it lies in one text."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            out = out * _CHAIN + hashes[k : k + n]
    return mix(out), words.text[:n] == words.text[size - 1 :]


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n words lie in a window of ``size`` words that begins at one of ``starts``."""
    begun = np.cumsum(np.bincount(starts, minlength=n)[:n])
    begun[size:] -= begun[:-size].copy()
    return begun > 0


def slices(batch: pa.RecordBatch | pa.Table, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``limit`` bytes of text at most, or one text."""
    for part in [batch] if isinstance(batch, pa.RecordBatch) else batch.combine_chunks().to_batches():
        if not part.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(part.column(text)), 0).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < part.num_rows:
            used = size[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(size, used + limit, side="right")))
            yield part.slice(begin, end - begin)
            begin = end


def kept_texts(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words joined by one space."""
    byte_change = np.zeros(len(words.data) + 1, dtype=np.int8)
    byte_change[words.start[keep]] += 1
    byte_change[words.end[keep]] -= 1
    kept = np.cumsum(byte_change[:-1], dtype=np.int8).view(bool)
    data = words.data.copy()
    # The white space after a kept word becomes the joining space, unless no kept word follows in its text.
    index = np.flatnonzero(keep)
    joined = index[:-1][words.text[index[:-1]] == words.text[index[1:]]]
    data[words.end[joined]] = 0x20
    kept[words.end[joined]] = True
    bounds = np.r_[0, np.cumsum(kept)][words.bounds]
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[kept])
    ).cast(pa.string())

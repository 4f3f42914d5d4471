"""Pack tokenized texts into sequences of a fixed length without padding.

A text longer than a sequence fills whole sequences first; what remains of
each text has a length below the sequence length, so all remainders of a
corpus are described by one small histogram.  On it, subset sums over bitsets
look for the multiset of lengths that fills a sequence exactly, longest
remainder first, and each multiset found is used as often as the counts allow.
Remainders that fit no exact filling are laid end to end and cut at sequence
boundaries, the last stretch into sequences of powers of two.

Only the histogram and the fillings pass through the driver.  A remainder finds
its place from its number among the remainders of its length.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hiyari.llm.components import saved
from hiyari.llm.exchange import look_up, reduce_keys
from hiyari.llm.words import IS_SPACE, Words, slices, text_bytes

SEQUENCE = 2048
END_ID = 1
"""The id after a text's last token."""

KNOWN_PIECES = 2_000_000
"""Pieces of text whose ids a worker remembers before it starts anew."""

JOINED_PIECES = 16
"""New pieces that are encoded as one string; every string has a cost of its own."""

_MAYBE_SPACE = IS_SPACE.copy()
_MAYBE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True  # first bytes of other white space


class PieceTokenizer:
    """Token ids of many texts, encoding each distinct piece once.

    A byte-level BPE never joins tokens across a single space before a word,
    so a text's ids are those of its pieces, cut before such spaces.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # A byte-level token is spelled with one character for each byte.
        widths = {i: len(token) for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        widths |= {i: len(token.content.encode()) for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.widths = np.zeros(max(widths) + 1, np.int64)
        self.widths[list(widths)] = list(widths.values())
        self.forget()

    def forget(self) -> None:
        self.keys, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ends, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _encoded(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each piece has, and the ids of all.

        Pieces that begin with a space before a word are joined to those before
        them; the bytes that the tokens cover tell where each piece ends.
        """
        size = end - start
        upto = np.cumsum(size)
        joined = data[np.repeat(end - upto, size) + np.arange(size.sum())].tobytes()
        joins = (size > 1) & (data[start] == 0x20) & ~_MAYBE_SPACE[data[np.minimum(start + 1, len(data) - 1)]]
        first = ~joins | (np.arange(len(size)) % JOINED_PIECES == 0)
        _, ids = self._batch(joined, (upto - size)[first])
        ends = np.cumsum(self.widths[ids])
        last = np.searchsorted(ends, upto)
        if len(ends) and ends[-1] == upto[-1] and (ends[last] == upto).all():
            return np.diff(last, prepend=-1), ids
        return self._batch(joined, upto - size)  # a tokenizer that changes texts first

    def _batch(self, joined: bytes, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cuts = [*begins.tolist(), len(joined)]
        texts = [joined[a:b].decode() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([len(x) for x in found], np.int64), np.fromiter(chain.from_iterable(found), np.uint32)

    def _learn(self, keys: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        rows = np.arange(len(keys)) + len(self.ends) - 1
        self.ends = np.r_[self.ends, self.ends[-1] + np.cumsum(counts)]
        self.ids = np.r_[self.ids, ids]
        place = np.searchsorted(self.keys, keys)
        self.keys, self.rows = np.insert(self.keys, place, keys), np.insert(self.rows, place, rows)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text, with ``END_ID`` after the last."""
        data, bounds = text_bytes(texts)
        begins = np.zeros(len(data) + 1, dtype=bool)
        if len(data) > 1:
            begins[:-2] = (data[:-1] == 0x20) & ~_MAYBE_SPACE[data[1:]]
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        start = np.flatnonzero(begins[:-1])
        end = np.r_[start[1:], len(data)][: len(start)]
        words = Words(data, bounds, np.searchsorted(bounds, start, side="right") - 1, start, end)
        keys, first, place = reduce_keys(words.hashes(), np.arange(len(start)), np.minimum)
        if len(self.keys) > KNOWN_PIECES:
            self.forget()
        new = look_up(keys, self.keys, self.rows, default=-1) < 0
        if new.any():
            self._learn(keys[new], *self._encoded(data, start[first[new]], end[first[new]]))
        rows = look_up(keys, self.keys, self.rows)[place]
        size = np.diff(self.ends)[rows] if len(rows) else np.zeros(0, np.int64)
        upto = np.cumsum(size)
        ids = self.ids[np.repeat(self.ends[rows] - upto + size, size) + np.arange(size.sum())]
        cuts = np.cumsum(np.bincount(words.text, size, len(texts)).astype(np.int64))
        return [np.append(x, np.uint32(END_ID)) for x in np.split(ids, cuts[:-1])]


@lru_cache(maxsize=1)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The tokenizer of this worker process; tasks after the first find most pieces known."""
    return PieceTokenizer(path)


TEXTS = "doc_id long, doc_tokens long, ids binary, task int, rest int, number long, full_before long"


def _tokenized(batches: Iterator[pa.RecordBatch], path: str, size: int) -> Iterator[pa.RecordBatch]:
    """Ids of each text; its number in this task among remainders of its length, and the full sequences before it."""
    tokenizer = piece_tokenizer(path)
    kind = np.uint16 if tokenizer.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
    task, seen, full = TaskContext.get().partitionId(), np.zeros(size, dtype=np.int64), 0
    for batch in batches:
        for part in slices(batch):
            ids = tokenizer.encode(part["text"])
            whole, rest = np.divmod(np.array([len(x) for x in ids], dtype=np.int64), size)
            number = np.empty(len(rest), dtype=np.int64)
            for i, length in enumerate(rest):
                number[i] = seen[length]
                seen[length] += 1
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part["doc_id"],
                    "doc_tokens": whole * size + rest,
                    "ids": pa.array([x.astype(kind).tobytes() for x in ids], pa.binary()),
                    "task": np.full(len(ids), task, dtype=np.int32),
                    "rest": rest.astype(np.int32),
                    "number": number,
                    "full_before": full + np.cumsum(whole) - whole,
                }
            )
            full += int(whole.sum())


def exact_fillings(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Multisets of lengths that sum to ``capacity``, each with how often it is used.

    Every filling holds the longest length still there.  Bit t of ``reach``
    says that some multiset sums to t; the bits are kept for each length added,
    so the counts are read off backwards from the full sum.
    """
    left, fillings = dict(counts), []
    for longest in sorted(counts, reverse=True):
        while left[longest]:
            left[longest] -= 1
            target, reach, steps = capacity - longest, 1, []
            for length in sorted((n for n, c in left.items() if c and n <= target), reverse=True):
                for _ in range(min(left[length], target // length)):
                    steps.append((length, reach))
                    reach |= (reach << length) & ((2 << target) - 1)
                    if reach >> target & 1:
                        break
                if reach >> target & 1:
                    break
            left[longest] += 1
            if not reach >> target & 1:
                break
            used = {longest: 1}
            for length, before in reversed(steps):
                if not before >> target & 1:
                    used[length] = used.get(length, 0) + 1
                    target -= length
            times = min(left[n] // k for n, k in used.items())
            for n, k in used.items():
                left[n] -= k * times
            fillings.append((used, times))
    return fillings


class Layout:
    """Where every remainder of a corpus goes, by its length and number.

    Sequences are numbered from those filled exactly, over those cut from
    remainders laid end to end, to the powers of two at the very end.
    """

    def __init__(self, counts: dict[int, int], size: int):
        self.size = size
        self.rows: dict[int, list[tuple[int, int, int, int]]] = {length: [] for length in counts}
        used, self.n_exact = dict.fromkeys(counts, 0), 0
        for filling, times in exact_fillings(counts, size):
            offset = 0
            for length, share in filling.items():
                used[length] += share * times
                self.rows[length].append((used[length], share, self.n_exact + times, offset))
                offset += length * share
            self.n_exact += times
        self.laid, total = {}, 0
        for length, count in sorted(counts.items()):
            self.laid[length] = (used[length], total)
            total += (count - used[length]) * length
        self.n_cut, tail = divmod(total, size)
        self.tail = [1 << b for b in reversed(range(tail.bit_length())) if tail >> b & 1]
        self.n_sequences = self.n_exact + self.n_cut + len(self.tail)

    def _stretch(self, place: int) -> tuple[int, int, int]:
        """Sequence, offset and room at a place of the remainders laid end to end."""
        sequence, offset = divmod(place, self.size)
        if sequence < self.n_cut:
            return self.n_exact + sequence, offset, self.size - offset
        for k, length in enumerate(self.tail):
            if offset < length:
                return self.n_exact + self.n_cut + k, offset, length - offset
            offset -= length
        raise ValueError("a place beyond the last remainder")

    def pieces(self, length: int, number: int) -> Iterator[tuple[int, int, int, int]]:
        """Start, length, sequence and offset of the pieces of one remainder."""
        first, start = self.laid[length]
        if number < first:
            upto, share, last, offset = self.rows[length][bisect_right(self.rows[length], number, key=lambda row: row[0])]
            back, slot = divmod(upto - 1 - number, share)
            yield 0, length, last - 1 - back, offset + slot * length
            return
        place, done = start + (number - first) * length, 0
        while done < length:
            sequence, offset, room = self._stretch(place + done)
            yield done, min(room, length - done), sequence, offset
            done += room


PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _cut(batches: Iterator[pa.RecordBatch], layout: Layout) -> Iterator[pa.RecordBatch]:
    size = layout.size
    for batch in batches:
        out = []
        for doc_id, tokens, ids, rest, number, full in zip(*(batch[c].to_pylist() for c in batch.schema.names), strict=True):
            ids = np.frombuffer(ids, np.uint16 if len(ids) == 2 * tokens else np.uint32).astype("<u4")
            whole = tokens - rest
            found = [(k * size, size, layout.n_sequences + full + k, 0) for k in range(whole // size)]
            if rest:
                found += [(whole + start, *where) for start, *where in layout.pieces(rest, number)]
            out += [(doc_id, a, n, ids[a : a + n].tobytes(), tokens, sequence, offset) for a, n, sequence, offset in found]
        for begin in range(0, len(out), 2000):
            names = [field.split()[0] for field in PIECES.split(", ")]
            columns = zip(*out[begin : begin + 2000], strict=True)
            kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names)


def pack_texts(docs: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """Pieces of tokenized texts and their place in sequences of ``size`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file that every worker can
    read; ``size`` is a power of two.  Returns a row per piece: ``doc_id``,
    ``start`` (the text's ids before it), ``length``, ``ids`` (little-endian
    32-bit ids), ``doc_tokens``, ``sequence_id`` and ``offset``.  Every id lies
    in one piece; a sequence is full or, at the end of the corpus, holds a
    smaller power of two.  A null text is empty and has only its end id; rows
    with one id are packed separately.  Other columns are ignored.
    """
    texts = saved(docs.select("doc_id", "text").mapInArrow(lambda b: _tokenized(b, tokenizer, size), TEXTS))
    groups = texts.groupBy("task", "rest").agg(F.count("*").alias("n"), F.sum(F.floor(F.col("doc_tokens") / size)).alias("full"))
    groups = saved(groups)
    counts = {r.rest: r.n for r in groups.where("rest > 0").groupBy("rest").agg(F.sum("n").alias("n")).collect()}
    layout = Layout(counts, size)

    def before(column: str, *by: str) -> Column:
        earlier = Window.partitionBy(*by).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(earlier), F.lit(0))

    # What other tasks hold before a task: a row for each task, and one for each of its lengths.
    tasks = groups.groupBy("task").agg(F.sum("full").alias("full")).select("task", before("full").alias("full_others"))
    lengths = groups.select("task", "rest", before("n", "rest").alias("others")).join(tasks, "task")
    placed = texts.join(lengths, ["task", "rest"]).select(
        "doc_id", "doc_tokens", "ids", "rest", F.col("number") + F.col("others"), F.col("full_before") + F.col("full_others")
    )
    return placed.mapInArrow(lambda b: _cut(b, layout), PIECES)

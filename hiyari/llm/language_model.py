"""Score texts with an n-gram language model held in a log-frequency Bloom filter.

Word pairs are counted over the whole training corpus.  A pair seen c times
gets the level 1 + floor(log2(c)), and the filter stores the pair once for
each level up to its own; a lookup probes level after level until one is
missing.  The filter cannot forget a pair, and a false hit only ever raises a
count by one level.  Pairs are dealt into filters of a fixed size by their hash.
Each block of texts sends its distinct pairs to their filters once and hears
their levels, so the work for a text does not depend on the size of the corpus.

Word counts are exact: each block of texts asks for the counts of its own words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiyari.llm.exchange import PACKED, answer, blocks_of, heard, key_ranges, look_up, pack, reduce_keys, unpack
from hiyari.llm.words import Words, distinct, mix, slices, split_words
from hiyari.operators.materialize import materialize

END = np.uint64(0xE0D0F0A11D0C5)
"""The token after the last word of a text; it also stands before the first."""

PROBES = 12
BITS_PER_ENTRY = 20
"""With twelve probes about one missing pair in 15,000 is taken for a present one."""

FILTER_BYTES = 8 << 20
"""Memory of one filter, a byte for each bit; more pairs make more filters."""

WEIGHTS = (0.02, 0.05, 0.1, 0.2, 0.4, 0.6, 0.8)
"""Candidate shares of the pair estimate; the one that suits the training texts best is taken."""


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and text of every token, an end after each text's words, and the place of each text's first token."""
    n = len(words.bounds) - 1
    first = words.first + np.arange(n + 1)
    tokens = np.full(first[-1], END, dtype=np.uint64)
    tokens[np.arange(len(words.text)) + words.text] = words.hashes(lower=True)
    return tokens, np.repeat(np.arange(n), np.diff(first)), first[:-1]


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Key of each token together with the one before it; a text's first token follows an end."""
    before = np.r_[END, tokens[:-1]]
    # A filter errs more often than 48 bits do, and the others need not travel.
    return mix(mix(before) ^ tokens) & np.uint64(0xFFFFFFFFFFFF0000)


def _send_words(docs: pa.Table, n_buckets: int) -> pa.Table:
    """A block's distinct words with their count in its training texts, zero included."""
    keys, amounts = [], []
    for part in slices(docs):
        tokens, text, _ = _tokens(split_words(part["text"]))
        learns = ~part["held_out"].to_numpy(zero_copy_only=False)[text]
        kinds, counts, _ = reduce_keys(tokens, learns.astype(np.int64), np.add)
        keys.append(kinds)
        amounts.append(counts)
    kinds, counts, _ = reduce_keys(np.concatenate(keys), np.concatenate(amounts), np.add)
    return pack(docs["block"][0].as_py(), kinds, counts, n_buckets)


def _send_pairs(docs: pa.Table, n_buckets: int) -> pa.Table:
    """A block's distinct word pairs with their count in its training texts, zero included."""
    keys, amounts = [], []
    for part in slices(docs):
        tokens, text, _ = _tokens(split_words(part["text"]))
        keys.append(_pairs(tokens))
        amounts.append((~part["held_out"].to_numpy(zero_copy_only=False)[text]).astype(np.int64))
    found, counts, _ = reduce_keys(np.concatenate(keys), np.concatenate(amounts), np.add)
    return pack(docs["block"][0].as_py(), found, counts, n_buckets)


class PairFilter:
    """Levels of word pairs in a Bloom filter."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        levels = np.frexp(counts.astype(float))[1]
        self.bits = np.zeros((int(levels.sum()) * BITS_PER_ENTRY // 8 + 1) * 8, dtype=bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            stored = keys[levels >= level]
            for probe in self._probes(stored, level):
                self.bits[probe(slice(None))] = True

    def _probes(self, keys: np.ndarray, level: int) -> Iterator[Callable[[np.ndarray], np.ndarray]]:
        """The bits that stand for keys at a level: each probe gives one bit for each of the keys asked for."""
        with np.errstate(over="ignore"):
            start = mix(keys + np.uint64(level) * np.uint64(0x9E3779B97F4A7C15))
            step = mix(start) | np.uint64(1)
        for k in range(PROBES):
            yield lambda asked, k=k: ((start[asked] + np.uint64(k) * step[asked]) % np.uint64(len(self.bits))).astype(np.int64)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key, 0 for one that is not stored."""
        out = np.zeros(len(keys), dtype=np.uint8)
        left, level = np.arange(len(keys)), 1
        while len(left):
            hit = np.arange(len(left))
            for probe in self._probes(keys[left], level):
                hit = hit[self.bits[probe(hit)]]
            left = left[hit]
            out[left] = level
            level += 1
        return out


def _answer_pairs(rows: pa.Table, filter_keys: int) -> pa.Table:
    """The levels of a bucket's pairs, in the order in which each block sent them."""
    keys, amounts = unpack(rows["keys"], np.uint64), unpack(rows["amounts"], np.int64)
    ends = np.cumsum(pc.binary_length(rows["keys"]).to_numpy() // 8)
    levels = np.empty(len(keys), dtype=np.uint8)
    for at in key_ranges(keys, ends, filter_keys):
        kinds, counts, place = reduce_keys(keys[at], amounts[at], np.add)
        levels[at] = PairFilter(kinds[counts > 0], counts[counts > 0]).levels(kinds)[place]
    told = [levels[begin:end].tobytes() for begin, end in zip(np.r_[0, ends[:-1]], ends, strict=True)]
    return pa.table({"block": rows["block"], "bucket": rows["bucket"], "levels": pa.array(told, pa.binary())})


def _mixed(single: np.ndarray, pair: np.ndarray, before: np.ndarray, text: np.ndarray, n_texts: int) -> pa.Array:
    """Log10 probability of each text for every weight of the pair estimate.

    After a word never seen, only the single-word estimate counts.
    """
    out = np.empty((n_texts, len(WEIGHTS)))
    plain = np.bincount(text, np.log10(single), n_texts)
    followed = np.bincount(text[before > 0], minlength=n_texts)
    seen = np.flatnonzero((pair > 0) & (before > 0))
    ratio = pair[seen] / before[seen] / single[seen]
    for k, weight in enumerate(WEIGHTS):
        gain = np.log10(1 + weight / (1 - weight) * ratio)
        out[:, k] = plain + followed * np.log10(1 - weight) + np.bincount(text[seen], gain, n_texts)
    return pa.array(out.tolist(), pa.list_(pa.float64()))


def _score(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Scores of a block's texts."""
    n_tokens, n_words = (answers[c][0].as_py() for c in ("train_tokens", "train_words"))
    of_pairs = pc.is_valid(answers["levels"])
    known, amounts = heard(answers.filter(pc.invert(of_pairs)))
    # Buckets are ranges of the keys, so the levels of all buckets in turn are those of the sorted pairs.
    levels = np.frombuffer(b"".join(answers.filter(of_pairs).sort_by("bucket")["levels"].to_pylist()), np.uint8)
    parts = [(part, *_tokens(split_words(part["text"]))) for part in slices(docs)]
    kinds = distinct(np.concatenate([_pairs(tokens) for _, tokens, _, _ in parts]))
    out = []
    for part, tokens, text, first in parts:
        n = part.num_rows
        count = look_up(tokens, known, amounts)
        single = (count + 1) / (n_tokens + n_words + 1)
        before = np.r_[0, count[:-1]]
        before[first] = look_up(np.array([END]), known, amounts)[0]
        # Level 1 stands for one occurrence, each further level for twice as many.
        pair = (1 << levels[np.searchsorted(kinds, _pairs(tokens))].astype(np.int64)) >> 1
        pair = np.minimum(pair, np.minimum(before, count))
        # A training text is tried without its own observation of each pair.
        learned = ~part["held_out"].to_numpy(zero_copy_only=False)[text]
        out.append(
            pa.table(
                {
                    "doc_id": part["doc_id"],
                    "held_out": part["held_out"],
                    "n_tokens": np.bincount(text, minlength=n),
                    "n_known": np.bincount(text[count > 0], minlength=n),
                    "train_tokens": np.full(n, n_tokens),
                    "base_score": np.bincount(text, np.log10(single), n),
                    "scores": _mixed(single, pair, before, text, n),
                    "trials": _mixed(single[learned], pair[learned] - 1, before[learned] - 1, text[learned], n),
                }
            )
        )
    return pa.concat_tables(out)


SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, scores array<double>, trials array<double>"
)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text under a model of the texts that are not ``held_out``.

    Tokens are the text's words with A-Z lower-cased, then one end.  Returns a
    row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (add-one
    estimate from single tokens) and ``score`` (the pair model).  A null text
    is empty; a null ``held_out`` counts as false; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks, n_buckets = blocks_of(docs, F.xxhash64("doc_id", F.xxhash64("text")))
    by_block = blocks.groupBy("block")
    words = answer(
        by_block.applyInArrow(lambda rows: _send_words(rows, n_buckets), PACKED), np.add, lambda total, own: total > 0
    )
    filter_keys = max(1, FILTER_BYTES // BITS_PER_ENTRY)
    pairs = by_block.applyInArrow(lambda rows: _send_pairs(rows, n_buckets), PACKED).groupBy("bucket")
    pairs = pairs.applyInArrow(lambda rows: _answer_pairs(rows, filter_keys), "block long, bucket int, levels binary")
    totals = words.agg(F.sum("total").alias("train_tokens"), F.sum("n_keys").alias("train_words"))
    answers = words.select("block", "keys", "amounts").unionByName(pairs, allowMissingColumns=True).crossJoin(F.broadcast(totals))
    scored = materialize(by_block.cogroup(answers.groupBy("block")).applyInArrow(_score, SCORES))
    trials = scored.agg(*(F.sum(F.col("trials")[k]) for k in range(len(WEIGHTS)))).first()
    score = F.col("scores")[int(np.argmax([x or 0.0 for x in trials]))].alias("score")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", score)

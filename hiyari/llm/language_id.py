"""Language identification from averaged hashed subword embeddings.

A text is the mean of the embeddings of its subwords (byte n-grams inside
words), and a linear softmax turns that mean into a probability per language.
The model is small and its size does not depend on the corpus.  It is fitted
on a bounded sample by stochastic gradient descent; every text is then judged
whole.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiyari.llm.words import IS_SPACE, slices, text_bytes

SAMPLE_PER_LANGUAGE = 600
"""Texts of each language that the model is fitted on, give or take chance."""
SAMPLE_ROWS = 6_000
"""The most texts the model is fitted on in all."""
LONGEST = 4
"""Bytes of the longest subwords."""
BUCKETS = 1 << 13
ROWS_AT_ONCE = 256
DIMENSIONS = 16
PASSES = 40
BATCH = 32
RATE = 0.5
PRECISION = 0.99
"""Share of right answers wanted among those that are not rejected."""

UNKNOWN = "und"

_SPACE = np.where(IS_SPACE, 0x20, np.arange(256)).astype(np.uint8)
_SPACE[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_SPACE[ord("0") : ord("9") + 1] = ord("0")
_ODD = np.random.default_rng(11).integers(1 << 30, 1 << 32, LONGEST + 1, dtype=np.uint32) | np.uint32(1)
_SHIFT = np.uint32(32 - BUCKETS.bit_length() + 1)


def subword_shares(texts: pa.Array) -> np.ndarray:
    """Per text, the share of each hashed subword among its subwords (zeros for none).

    Upper-case ASCII letters count as lower-case ones and digits as one digit.
    A subword may begin or end with the white space beside its word, but holds none inside.
    """
    data, bounds = text_bytes(texts)
    data = _SPACE[data]
    row = np.repeat(np.arange(len(texts), dtype=np.int32) * BUCKETS, np.diff(bounds))
    inner = data != 0x20
    code, whole = np.zeros(len(data), dtype=np.uint32), np.ones(len(data), dtype=bool)
    keys = [np.zeros(0, dtype=np.int32)]
    for size in range(1, min(LONGEST, len(data)) + 1):
        n = len(data) - size + 1
        code = code[:n] | (data[size - 1 :].astype(np.uint32) << np.uint32(8 * (size - 1)))
        whole = whole[:n] & (row[:n] == row[size - 1 :])
        if size > 2:
            whole &= inner[size - 2 : n + size - 2]
        keys.append((row[:n] + (code * _ODD[size] >> _SHIFT).view(np.int32))[whole])
    counts = np.bincount(np.concatenate(keys), minlength=len(texts) * BUCKETS).reshape(len(texts), BUCKETS).astype(np.float32)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in parts of bounded text and number, since each text takes a row of ``BUCKETS`` shares."""
    for batch in batches:
        for part in slices(batch):
            yield from (part.slice(at, ROWS_AT_ONCE) for at in range(0, part.num_rows, ROWS_AT_ONCE))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit(shares: np.ndarray, labels: np.ndarray) -> dict:
    """Embeddings, softmax layer, temperature and rejection threshold from labelled texts.

    One text in five is kept apart.  On those, the temperature that makes the
    probabilities most honest is chosen, then the lowest score from which on
    ``PRECISION`` of the answers are right.
    """
    rng = np.random.default_rng(7)
    languages, target = np.unique(labels, return_inverse=True)
    # Rare subwords tell languages apart as well as common ones, so each is scaled by its usual share.
    scale = 1 / np.sqrt((shares**2).mean(axis=0) + 1e-8)
    x = shares * scale / np.sqrt(BUCKETS)
    apart = np.arange(len(x)) % 5 == 4 if len(x) >= 50 else np.zeros(len(x), dtype=bool)
    fitted = np.flatnonzero(~apart)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    for done in range(PASSES):
        rate = RATE * (1 - done / PASSES)
        rng.shuffle(fitted)
        for at in np.split(fitted, range(BATCH, len(fitted), BATCH)):
            mean = x[at] @ embeddings
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(at)), target[at]] -= 1
            error /= len(at)
            back = x[at].T @ (error @ weights.T)
            weights -= rate * (mean.T @ error)
            bias -= rate * error.sum(axis=0)
            embeddings -= rate * back
    model = {"languages": languages.tolist(), "table": scale[:, None] / np.sqrt(BUCKETS) * embeddings @ weights, "bias": bias, "heat": 1.0, "least": 0.0}
    if apart.any():
        logits = x[apart] @ embeddings @ weights + bias
        truth = target[apart]
        loss = lambda heat: -np.log(_softmax(logits / heat)[np.arange(len(truth)), truth] + 1e-9).mean()
        model["heat"] = float(min(np.geomspace(0.1, 10, 41), key=loss))
        chance = _softmax(logits / model["heat"])
        order = np.argsort(-chance.max(axis=1), kind="stable")
        right = np.cumsum((chance.argmax(axis=1) == truth)[order]) / np.arange(1, len(order) + 1)
        enough = np.flatnonzero(right >= PRECISION)
        model["least"] = float(chance.max(axis=1)[order[enough[-1]]]) if len(enough) else 1.0
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        shares = [row.tobytes() for row in subword_shares(part["text"]).astype(np.float16)]
        yield pa.RecordBatch.from_pydict({"lang": part["lang"], "shares": pa.array(shares, pa.binary()), "place": part["place"]})


def _train(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    shares = np.stack([np.frombuffer(x, np.float16) for x in rows["shares"].to_pylist()]).astype(np.float32)
    return pa.table({"model": pa.array([pickle.dumps(fit(shares, np.array(rows["lang"].to_pylist())))], pa.binary())})


def train(docs: DataFrame) -> dict | None:
    """A model from a sample of ``docs`` (``text``, ``lang``), or none if no text has a language.

    The sample takes as many texts of a rare language as of a common one, where
    there are enough, and copies of a text once.  One task fits the model, since the sample is bounded.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang", F.xxhash64("text", "lang").alias("place"))
    rows = known.groupBy("lang").agg(F.count("*").alias("rows"))
    share = F.broadcast(rows.orderBy(F.desc("rows"), "lang").limit(SAMPLE_ROWS))  # a row per language, bounded by the sample's size
    picked = known.join(share, "lang").where(F.pmod("place", F.lit(1 << 30)) * F.col("rows") < F.lit(SAMPLE_PER_LANGUAGE << 30))
    sample = picked.dropDuplicates(["place"]).limit(SAMPLE_ROWS).select("text", "lang", "place").repartition(8)
    fitted = sample.mapInArrow(_features, "lang string, shares binary, place long").groupBy().applyInArrow(_train, "model binary").first()
    return pickle.loads(fitted.model) if fitted else None


def _judge(model: dict) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            chance = _softmax((subword_shares(part["text"]) @ model["table"] + model["bias"]) / model["heat"])
            best = chance.argmax(axis=1)
            top = chance[np.arange(len(best)), best].astype(np.float64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], "held_out": part["held_out"], "lettered": part["lettered"],
                "lang_pred": pa.array(model["languages"]).take(pa.array(best)), "score": top, "accepted": top >= model["least"],
            })

    return judge


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """The language of every row of ``docs`` (``doc_id``, ``text``, ``lang``), learned from those not ``held_out``.

    Returns ``doc_id``; ``held_out``; ``lang_pred``, the likeliest learned language,
    or ``und`` with score 0 for a null text, one without a letter, or if nothing
    could be learned; ``score``, its calibrated probability; ``accepted``, false
    where the score is too low to rely on.  A null ``held_out`` counts as held
    out.  Equal texts get equal answers; repeated rows stay, and other columns are ignored.
    """
    judged = docs.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    model = train(judged.where("NOT held_out"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    rows = judged.select("doc_id", "held_out", lettered, "text")
    if model is None:
        answers = rows.select("*", F.lit(None).cast("string").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    else:
        kind = docs.select("doc_id").schema[0].dataType.simpleString()
        answers = rows.mapInArrow(_judge(model), f"doc_id {kind}, held_out boolean, lettered boolean, lang_pred string, score double, accepted boolean")
    said = F.col("lettered") & F.col("lang_pred").isNotNull()
    return answers.select(
        "doc_id", "held_out", F.when(said, F.col("lang_pred")).otherwise(F.lit(UNKNOWN)).alias("lang_pred"),
        F.when(said, F.col("score")).otherwise(F.lit(0.0)).alias("score"), (said & F.col("accepted")).alias("accepted"),
    )

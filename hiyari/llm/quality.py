"""Quality rules: text statistics and robust outliers of each language and source.

Documents that break a plain rule are rejected first.  The others are judged
against their own (language, source) group: the statistics are transformed to
be roughly symmetric, the group's centre and scatter are estimated by the
minimum covariance determinant, and a document too far from the centre in
Mahalanobis distance is rejected.  The estimate starts from medians and
absolute deviations and repeats concentration steps: keep the half of the
group that is nearest by the current estimate, and estimate again from it.
Each step is one aggregation over all documents of all groups.  A group always
has its own centre; its scatter is blended with the average scatter of its
language's groups, which matters less the more documents the group has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiyari.llm.exchange import reduce_keys
from hiyari.llm.words import IS_SPACE, covered, mix, slices, split_words, windows
from hiyari.operators.materialize import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

STATISTICS = (
    "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, "
    "n_dup_lines long, n_repeat_words long"
)
PRIOR_WORDS = 100
"""Added to a text's length in its shares, so that a few words of a short text don't make it an outlier."""

FLOORS = (0.06, 0.05, 0.05, 0.05)
"""Smallest scatter of each feature that matters; most groups have no symbols or repeated lines at all."""

PRIOR_DOCUMENTS = 100
"""How many documents the average scatter of a language's groups counts for in the scatter of each."""

STEPS = 5
"""Concentration steps; each lowers the determinant, and it settles within a few."""

CHI2_MEDIAN = 3.357
"""Median of the chi-square distribution with four degrees of freedom, one per feature."""

MAX_DISTANCE = 8.0
"""Largest accepted distance from a group's centre, in robust standard deviations."""

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_POINT = (np.arange(256) & 0xC0) != 0x80  # the first byte of a code point


def _share(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Set flags between neighbouring bounds."""
    return np.diff(np.r_[0, np.cumsum(flags)][bounds])


def _repeated_lines(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line of the text."""
    texts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
    lines = pc.split_pattern(texts, "\n")
    text = pc.list_parent_indices(lines).to_numpy()
    codes = lines.flatten().dictionary_encode()
    worded = pc.match_substring_regex(codes.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    code = codes.indices.to_numpy().astype(np.int64)
    order = np.lexsort((code, text))
    again = np.r_[False, (np.diff(code[order]) == 0) & (np.diff(text[order]) == 0)][: len(order)]
    return np.bincount(text[order][again & worded[code[order]]], minlength=len(bounds) - 1)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = split_words(part["text"])
            found, whole = windows(words, words.hashes(), 3)
            # The text's number enters the key, so only windows of one text can be equal.
            starts = np.flatnonzero(whole)
            keys = mix(found[starts] ^ mix(words.text[starts].astype(np.uint64)))
            _, times, place = reduce_keys(keys, np.ones(len(keys), np.int64), np.add)
            repeated = covered(starts[times[place] > 1], 3, len(words.text))
            yield pa.RecordBatch.from_pydict(
                {c: part[c] for c in ("doc_id", "lang", "source")}
                | {
                    "n_words": words.counts,
                    "word_chars": _share((_POINT & ~IS_SPACE)[words.data], words.bounds),
                    "n_symbols": _share(_SYMBOL[words.data], words.bounds),
                    "n_dup_lines": _repeated_lines(words.data, words.bounds),
                    "n_repeat_words": np.bincount(words.text[repeated], minlength=part.num_rows),
                }
            )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of every whole text: words, their characters, symbols, repeated lines and words in repeated windows."""
    kinds = {"doc_id": "long", "lang": "string", "source": "string", "text": "string"}
    return docs.select(*(F.col(c).cast(kind) for c, kind in kinds.items())).mapInArrow(_statistics, STATISTICS)


def _features() -> list[Column]:
    """Four roughly symmetric statistics: log word length and square roots of shares."""
    size = F.col("n_words") + PRIOR_WORDS
    return [
        F.log((F.col("word_chars") + 5.0 * PRIOR_WORDS) / size),
        F.sqrt(F.col("n_symbols") / size),
        F.sqrt(F.col("n_repeat_words") / size),
        F.sqrt(F.col("n_dup_lines") / size),
    ]


def _distance(features: list[Column]) -> Column:
    """Squared Mahalanobis distance from ``centre`` under the flattened inverse scatter ``inverse``."""
    away = [x - F.col("centre")[i] for i, x in enumerate(features)]
    n = len(away)
    return sum((away[i] * away[j] * F.col("inverse")[i * n + j] for i in range(n) for j in range(n)), F.lit(0.0))


def _inverted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Group scatter matrices to their inverses, each diagonal raised by the floors."""
    n = len(FLOORS)
    for part in batches:
        scatter = np.array(part["scatter"].tolist(), dtype=float).reshape(-1, n, n) + np.diag(np.square(FLOORS))
        yield part.drop(columns="scatter").assign(inverse=list(np.linalg.inv(scatter).reshape(-1, n * n)))


def _steadied(groups: DataFrame, values: str, n: int) -> DataFrame:
    """``groups`` with their ``n`` ``values`` blended with the average of their ``family``, weighted by ``size``."""
    groups = materialize(groups)
    # A group's centre comes from its own documents, which costs one of them.
    others = F.greatest(F.sum(F.col("size") - 1), F.lit(1))
    average = groups.groupBy("family").agg(F.array(*(F.sum(F.col(values)[i] * F.col("size")) / others for i in range(n))).alias("average"))
    total = F.col("size") + PRIOR_DOCUMENTS
    blended = F.zip_with(values, "average", lambda own, usual: (own * F.col("size") + usual * PRIOR_DOCUMENTS) / total)
    return groups.join(average, "family").withColumn(values, blended)


def robust_distances(rows: DataFrame, features: list[str]) -> DataFrame:
    """``rows`` with their squared distance from the robust centre of their ``peers``.

    Adds ``distance`` and ``spread``, the median distance of the group.  Groups
    of one ``family`` steady each other's scatter and spread.  Every
    concentration step reads all rows; only one small row a group moves on.
    """
    columns = [F.col(f) for f in features]
    n = range(len(columns))

    def measured(scatters: DataFrame) -> tuple[DataFrame, DataFrame]:
        steady = _steadied(scatters, "scatter", len(columns) ** 2).select("peers", "centre", "scatter")
        model = materialize(steady.mapInPandas(_inverted, "peers string, centre array<double>, inverse array<double>"))
        away = rows.join(model, "peers").withColumn("distance", _distance(columns)).drop("centre", "inverse")
        median = F.array(F.percentile_approx("distance", 0.5)).alias("spread")
        return away, away.groupBy("family", "peers").agg(F.count("*").alias("size"), median)

    medians = rows.groupBy("peers").agg(F.array(*(F.percentile_approx(x, 0.5) for x in columns)).alias("centre"))
    deviations = [F.percentile_approx(F.abs(x - F.col("centre")[i]), 0.5) * 1.4826 for i, x in enumerate(columns)]
    scatters = rows.join(medians, "peers").groupBy("family", "peers", "centre").agg(
        F.count("*").alias("size"),
        F.array(*(F.pow(deviations[i], F.lit(2.0)) if i == j else F.lit(0.0) for i in n for j in n)).alias("scatter")
    )
    for _ in range(STEPS):
        away, spreads = measured(scatters)
        nearest = away.join(spreads.select("peers", "spread"), "peers").where("distance <= spread[0]")
        scatters = nearest.groupBy("family", "peers").agg(
            F.count("*").alias("size"),
            F.array(*(F.avg(x) for x in columns)).alias("centre"),
            F.array(*(F.coalesce(F.covar_pop(columns[i], columns[j]), F.lit(0.0)) for i in n for j in n)).alias("scatter"),
        )
    away, spreads = measured(scatters)
    return away.join(_steadied(spreads, "spread", 1).select("peers", F.col("spread")[0].alias("spread")), "peers")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    Returns one row per input row: ``doc_id``, the counts of
    ``text_statistics``, ``base_failed`` (fewer than ``MIN_WORDS`` words, or
    more than half of the words in repeated windows of three) and ``kept``,
    false for those and for outliers among the documents of the same language
    and source.  A null text has no words; null languages and sources form
    groups of their own.  Columns other than ``doc_id``, ``text``, ``lang``
    and ``source`` are ignored.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = materialize(text_statistics(docs).withColumn("base_failed", failed))
    names = [f"feature_{i}" for i in range(len(FLOORS))]
    judged = rows.where("NOT base_failed").withColumns(dict(zip(names, _features(), strict=True)))
    judged = judged.withColumns({c: F.coalesce(c, F.lit("")) for c in ("lang", "source")})
    judged = judged.withColumns({"family": F.col("lang"), "peers": F.concat_ws("\n", "lang", "source")})
    # The nearest half has a smaller scatter than the whole group; the median distance tells by how much.
    scale = F.greatest(F.col("spread") / CHI2_MEDIAN, F.lit(1.0))
    verdicts = robust_distances(judged, names).withColumn("kept", F.col("distance") <= MAX_DISTANCE**2 * scale)
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return verdicts.select(*counts, "kept").unionByName(rows.where("base_failed").select(*counts, F.lit(False).alias("kept")))

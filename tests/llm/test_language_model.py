"""Exact columns of the text scores against their definition, and the model against single-word odds."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hiyari.llm import exchange, language_model

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) + [None]


@pytest.mark.parametrize("filter_bytes", [1 << 20, 300])
def test_scores(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(exchange, "BUCKET_BYTES", 10000)
    monkeypatch.setattr(language_model, "FILTER_BYTES", filter_bytes)
    rng = random.Random(1)
    follow = {w: rng.sample("abcdefghijklmnopqrst", 3) for w in "abcdefghijklmnopqrst"}
    rows = []
    for i in range(300):
        words = [rng.choice("abcdefghijklmnopqrst")]
        while len(words) < 60:
            words.append(rng.choice(follow[words[-1]]))
        rows.append((i, " ".join(words).upper() if i % 2 else " ".join(words)))
    rows += [(400, None), (401, ""), (402, "É é never seen"), (403, "x " * 3000), (None, "a b"), (405, "a b"), (405, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = language_model.score_texts(docs, F.col("doc_id") % 7 == 2).collect()
    learned = Counter(t for i, text in rows if i is None or i % 7 != 2 for t in tokens(text))
    total, kinds = sum(learned.values()), len(learned)
    texts = {i: text for i, text in rows}
    assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, _ in rows)
    for r in got:
        own = tokens(texts[r.doc_id])
        assert r.held_out == (r.doc_id is not None and r.doc_id % 7 == 2)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in learned for t in own), total)
        assert math.isclose(r.base_score, sum(math.log10((learned[t] + 1) / (total + kinds + 1)) for t in own), rel_tol=1e-9)
        assert r.score <= 0
    unseen = [r for r in got if r.held_out and r.doc_id < 300]
    assert sum(r.score for r in unseen) > 0.75 * sum(r.base_score for r in unseen)


def test_pairs_seen_once_raise_the_score(spark):
    rows = [(1, "red fox sees blue bird"), (2, "red fox sees blue bird"), (9, "red sees bird blue fox")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") > 1).collect()}
    assert math.isclose(got[2].base_score, got[9].base_score)
    assert got[2].score > got[9].score + 0.01


def test_empty_table(spark):
    assert language_model.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0


def test_every_text_is_scored_once_however_many_filters(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FILTER_BYTES", 300)
    monkeypatch.setattr(exchange, "BUCKET_BYTES", 1000)
    docs = spark.createDataFrame([(i, " ".join(f"w{i * k % 97}" for k in range(60))) for i in range(40)], "doc_id long, text string")
    calls = spark.sparkContext.accumulator(0)
    score = language_model._score

    def counted(rows, answers):
        calls.add(rows.num_rows)
        return score(rows, answers)

    monkeypatch.setattr(language_model, "_score", counted)
    assert language_model.score_texts(docs, F.col("doc_id") % 7 == 2).count() == 40
    assert calls.value == 40

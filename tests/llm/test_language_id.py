"""Language identification: accuracy on held-out texts, and odd rows with a defined answer."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hiyari.llm.language_id import BUCKETS, _parts, identify_languages, subword_shares

# Invented syllables, one set for each made-up language.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "er", "ein"], "cc": ["é", "eux", "la", "ment"]}
SCHEMA = "doc_id long, text string, lang string, score string, place int"


def made_up_text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        lang = rng.choice(list(SYLLABLES))
        rows.append((i, made_up_text(rng, lang, rng.randint(5, 60)), lang, "x", 1))
    odd = [
        (1000, None, "aa", "x", 1), (1001, "", "aa", "x", 1), (1002, "12 + 3 = 15 !", "aa", "x", 1), (1003, made_up_text(rng, "bb", 50_000), None, "x", 1),
        (1004, rows[0][1], None, None, None), (1004, rows[0][1], None, None, None), (None, rows[0][1], "cc", None, None),
    ]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    got = identify_languages(docs, F.col("doc_id") % 4 == 2).collect()
    assert len(got) == len(rows) + len(odd)
    truth = {r[0]: r[2] for r in rows}
    judged = [r.lang_pred == truth[r.doc_id] for r in got if r.doc_id in truth and r.held_out]
    assert sum(judged) >= 0.97 * len(judged) > 100
    assert all(0 <= r.score <= 1 for r in got)
    by_id = {r.doc_id: r for r in got}
    assert [(by_id[i].lang_pred, by_id[i].score, by_id[i].accepted) for i in (1000, 1001, 1002)] == [("und", 0.0, False)] * 3
    assert by_id[1003].lang_pred == "bb"
    assert by_id[1004].lang_pred == by_id[0].lang_pred == by_id[None].lang_pred
    assert by_id[None].held_out


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "words", None, "", 0), (2, "more", "aa", "", 0)], SCHEMA)
    got = identify_languages(docs, F.col("doc_id") == 2).collect()
    assert [(r.lang_pred, r.score, r.accepted) for r in got] == [("und", 0.0, False)] * 2
    assert identify_languages(docs.limit(0), F.lit(False)).count() == 0


def test_shares_do_not_depend_on_neighbouring_texts():
    texts = ["Ein Wort", None, "", "x", "two words 123"]
    together = subword_shares(pa.array(texts, pa.string()))
    alone = np.concatenate([subword_shares(pa.array([t], pa.string())) for t in texts])
    assert together.shape == (5, BUCKETS)
    assert np.array_equal(together, alone)
    assert np.allclose(together.sum(axis=1), [1, 0, 0, 1, 1])
    many = pa.RecordBatch.from_pydict({"text": ["a"] * 1000})
    assert sum(part.num_rows for part in _parts([many])) == 1000

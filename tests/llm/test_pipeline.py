"""The corpus pipeline on invented documents: bad text goes, one of each group stays."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n: "\n".join(" ".join(rng.choice("abcdefghijk") * rng.randint(1, 3) + rng.choice("xyz") * rng.randint(1, 4) for _ in range(12)) for _ in range(n))
    rows = [(i, text(10), "en", "s", i) for i in range(60)]
    item = text(4)
    leaked, copied = (100, text(5) + "\n" + item, "en", "s", 0), (101, rows[3][1], "en", "s", 0)
    rows += [leaked, copied, (102, "too short", "en", "s", 0), (103, None, None, None, None)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(60))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), str(tmp_path)).columns == docs.columns

"""Priority suggestion: held-out accuracy on rows whose priority follows a known rule with noise."""

import random

from pyspark.sql import functions as F

from hiyari.plans import priority


def _rows(spark, n=4000, noise=0.1, seed=7):
    rnd = random.Random(seed)
    names = ["一時不停止", "脇見", "急ブレーキ", "スピード違反", None]
    bands = ["500m以内", "1km以内", "5km以内", "5km以上"]
    out = []
    for i in range(n):
        name, band, repeat = rnd.choice(names), rnd.choice(bands), rnd.randint(1, 4)
        rule = 0 if name == "一時不停止" else (3 if band == "5km以上" else (2 if repeat >= 3 else 1))
        label = rnd.choice(priority.PRIORITIES) if rnd.random() < noise else rule
        out.append((i, 1, name, band, repeat, rnd.choice([0, 2]), rnd.randint(1, 5), label))
    return spark.createDataFrame(
        out, "risk_id long, cohort_id int, risk_name string, distance_band string, repeat_count long, "
             "visible_status int, round_no int, label int",
    )


def test_held_out_accuracy_beats_majority(spark):
    rows = _rows(spark)
    features = priority.event_features(rows)
    labels = rows.select("risk_id", "label")
    held_out = labels.filter(F.pmod(F.xxhash64("risk_id"), F.lit(5)) == 0)
    train = labels.join(held_out, "risk_id", "left_anti")
    model = priority.fit(features, train)
    scored = priority.predict(features.join(held_out, "risk_id", "left_semi"), model).join(held_out, "risk_id")
    accuracy = scored.select(F.avg((F.col("suggested_priority") == F.col("label")).cast("double"))).first()[0]
    top = train.groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    baseline = held_out.select(F.avg((F.col("label") == top).cast("double"))).first()[0]
    assert scored.count() == held_out.count()
    assert accuracy > 0.8 > baseline
    assert scored.filter((F.col("confidence") <= 0) | (F.col("confidence") > 1)).count() == 0


def test_reviewer_labels_take_the_most_frequent_value(spark):
    rows = spark.createDataFrame(
        [(1, 2), (1, 2), (1, 1), (2, 1), (2, 0), (3, -1), (3, None), (None, 1)],
        "detection_id long, session_priority int",
    )
    got = {r.risk_id: r.label for r in priority.reviewer_labels(rows).collect()}
    assert got == {1: 2, 2: 0}

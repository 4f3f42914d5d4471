"""Suggest a discussion priority for events reviewers have not prioritised.

Reviewers set priorities 0 (praise), 1, 2 (discuss) or 3 (skip) in their
review files.  A categorical naive Bayes model is learned from those labels
with Spark aggregations only: class counts and, per feature value, class
counts with add-one smoothing.  Features describe the event and where it
happens: risk name, distance band, repeat-count band, visibility status and
round.  The model tables have one row per (feature, value, class), a size
bounded by the feature vocabularies and the four classes, so they are
broadcast to the events being scored; each event is expanded to the four
candidate classes with ``explode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRIORITIES = (0, 1, 2, 3)
FEATURES = ("risk_name", "distance_band", "repeat_band", "visible_status", "round_no")


def event_features(risk_rows: DataFrame) -> DataFrame:
    """One row per event with the model's categorical features as text (NULL as its own value)."""
    repeat_band = (
        F.when(F.col("repeat_count") <= 1, F.lit("1")).when(F.col("repeat_count") == 2, F.lit("2")).otherwise(F.lit("3+"))
    )
    rows = risk_rows.select(
        "risk_id", "cohort_id",
        *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")).alias(c) for c in FEATURES if c != "repeat_band"],
        repeat_band.alias("repeat_band"),
    )
    return rows.dropDuplicates(["risk_id"])


def reviewer_labels(inspection_rows: DataFrame) -> DataFrame:
    """Priority per event as reviewers set it: the most frequent valid value, ties to the lower one."""
    valid = inspection_rows.filter(F.col("detection_id").isNotNull() & F.col("session_priority").isin(*PRIORITIES))
    counts = valid.groupBy(F.col("detection_id").alias("risk_id"), "session_priority").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("risk_id").orderBy(F.col("n").desc(), F.col("session_priority").asc())
    return counts.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(
        "risk_id", F.col("session_priority").alias("label")
    )


def _melt(features: DataFrame, *keep: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in FEATURES])
    return features.select(*keep, F.explode(pairs).alias("f")).select(*keep, "f.feature", "f.value")


def fit(features: DataFrame, labels: DataFrame) -> dict[str, DataFrame]:
    """Model tables: class priors, vocabulary sizes and smoothed log likelihoods."""
    train = features.join(labels, "risk_id")
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    priors = counts.withColumn("log_prior", F.log(F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(0)))))
    melted = _melt(train, "label")
    vocab = melted.groupBy("feature").agg(F.countDistinct("value").alias("v"))
    likes = (
        melted.groupBy("feature", "value", "label").agg(F.count(F.lit(1)).alias("k"))
        .join(F.broadcast(priors.select("label", "n")), "label")
        .join(F.broadcast(vocab), "feature")
        .select("feature", "value", "label", F.log((F.col("k") + 1) / (F.col("n") + F.col("v") + 1)).alias("log_like"))
    )
    return {"priors": priors, "vocab": vocab, "likes": likes}


def predict(features: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """Most probable priority per event with its posterior probability."""
    candidates = _melt(features, "risk_id", "cohort_id").withColumn(
        "label", F.explode(F.array(*[F.lit(p) for p in PRIORITIES]))
    )
    scored = (
        candidates.join(F.broadcast(model["priors"].select("label", "n", "log_prior")), "label")
        .join(F.broadcast(model["vocab"]), "feature")
        .join(F.broadcast(model["likes"]), ["feature", "value", "label"], "left")
        .withColumn("log_like", F.coalesce("log_like", F.log(F.lit(1.0) / (F.col("n") + F.col("v") + 1))))
    )
    per_class = scored.groupBy("risk_id", "cohort_id", "label", "log_prior").agg(F.sum("log_like").alias("ll"))
    per_class = per_class.withColumn("score", F.col("ll") + F.col("log_prior"))
    w = Window.partitionBy("risk_id")
    per_class = per_class.withColumn("_z", F.sum(F.exp(F.col("score") - F.max("score").over(w))).over(w))
    best = per_class.withColumn(
        "_r", F.row_number().over(w.orderBy(F.col("score").desc(), F.col("label").asc()))
    ).filter("_r = 1")
    return best.select(
        "risk_id", "cohort_id", F.col("label").alias("suggested_priority"), (F.lit(1.0) / F.col("_z")).alias("confidence"),
    )


def priority_suggestion(risk_rows: DataFrame, inspection_rows: DataFrame) -> DataFrame:
    """Suggested priority for every event of the risk table that no reviewer prioritised."""
    features = event_features(risk_rows)
    labels = reviewer_labels(inspection_rows)
    model = fit(features, labels)
    unlabeled = features.join(labels, "risk_id", "left_anti")
    return predict(unlabeled, model)

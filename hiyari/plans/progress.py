"""What the programme achieves: habits after a discussion, and scores of those who go on or drop out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiyari.functions import columns as C
from hiyari.operators.joins import with_end_fix
from hiyari.plans.agenda import select_scenes
from hiyari.plans.risk_table import shown_events

HABIT = ["cohort_id", "round_no", "user_id", "risk_name", "link_id"]


def discussion_effect(events: DataFrame, timeline: DataFrame, tickets: DataFrame) -> DataFrame:
    """How many habits return in the next round, with and without a discussion in between.

    A habit is a driver's risk at one road link in a round, good driving left
    out.  It counts if the driver takes part in the next round too, and is
    discussed if one of its events is a scene of that round's agenda.  The busy
    depot link needs no special care: all keys hold the driver.
    """
    rows = with_end_fix(shown_events(events), timeline, columns=("link_id",))
    rows = rows.filter(F.col("session_priority").isNull() | (F.col("session_priority") != 0)).dropna(subset=["user_id", "risk_name", "link_id"])
    rows = rows.withColumn("comment", C.blank_to_null("session_comment"))
    scenes = select_scenes(rows).select(*HABIT).withColumn("scene", F.lit(True))
    others = rows.select(*HABIT).withColumn("scene", F.lit(False))
    habits = scenes.unionByName(others).groupBy(*HABIT).agg(F.max("scene").alias("discussed"))
    going_on = tickets.select("cohort_id", (F.col("round_no") - 1).alias("round_no"), "user_id").distinct()
    again = habits.select(*HABIT).withColumn("round_no", F.col("round_no") - 1).withColumn("again", F.lit(True))
    counted = habits.join(going_on, ["cohort_id", "round_no", "user_id"], "left_semi").join(again, HABIT, "left")
    effect = counted.groupBy("cohort_id", "round_no", "risk_name", "discussed").agg(
        F.count(F.lit(1)).alias("habits"), F.count("again").alias("returned")
    )
    return effect.withColumn("return_share", F.col("returned") / F.col("habits"))


def score_progress(tickets: DataFrame) -> DataFrame:
    """Scores before and after of drivers who go on, and scores of those who drop out, by round and age band.

    A driver counts once a round, with the mean of their scores.  Only rounds
    that a later one follows in the same cohort are listed.
    """
    keys = ["cohort_id", "round_no", "user_id"]
    drivers = tickets.groupBy(*keys).agg(F.avg("score").alias("score"), F.max("age").alias("age"))
    following = drivers.select(
        "cohort_id", (F.col("round_no") - 1).alias("round_no"), "user_id", F.col("score").alias("next_score"), F.lit(True).alias("takes_part")
    )
    rounds = following.select("cohort_id", "round_no").distinct()
    rows = drivers.filter(F.col("score").isNotNull()).join(rounds, ["cohort_id", "round_no"], "left_semi").join(following, keys, "left")
    stays, gone = F.col("next_score").isNotNull(), F.col("takes_part").isNull()
    return rows.groupBy("cohort_id", "round_no", C.age_band("age").alias("age_band")).agg(
        F.count_if(stays).alias("continued"),
        F.avg(F.when(stays, F.col("score"))).alias("score_before"),
        F.avg("next_score").alias("score_after"),
        F.count_if(gone).alias("dropped_out"),
        F.avg(F.when(gone, F.col("score"))).alias("dropped_score"),
    )


# Events at their road link, as habits are built from them; blank comments are no comments.
_HABIT_EVENTS = """
SELECT e.cohort_id, e.round_no, e.user_id, e.risk_name, t.link_id,
  e.session_comment <> '' AND e.session_priority < 3 AS scene
FROM risk_events e JOIN timeline t ON t.ticket_id = e.ticket_id AND t.time_second = e.ended_at
WHERE e.visible_status IN (0, 2) AND coalesce(e.session_priority, 1) <> 0
  AND e.user_id IS NOT NULL AND e.risk_name IS NOT NULL AND t.link_id IS NOT NULL
"""

# Habits that return in the next round, with and without a discussion.
DISCUSSION_EFFECT_SQL = f"""
WITH habits AS (
  SELECT cohort_id, round_no, user_id, risk_name, link_id, coalesce(bool_or(scene), false) AS discussed
  FROM ({_HABIT_EVENTS}) e GROUP BY ALL
)
SELECT cohort_id, round_no, risk_name, discussed, count(*) AS habits, sum(again::INT)::BIGINT AS returned,
  sum(again::INT) / count(*) AS return_share
FROM (
  SELECT h.*, EXISTS (FROM habits n WHERE n.cohort_id = h.cohort_id AND n.round_no = h.round_no + 1
                      AND n.user_id = h.user_id AND n.risk_name = h.risk_name AND n.link_id = h.link_id) AS again
  FROM habits h
  WHERE EXISTS (FROM tickets t WHERE t.cohort_id = h.cohort_id AND t.round_no = h.round_no + 1 AND t.user_id = h.user_id)
) c
GROUP BY cohort_id, round_no, risk_name, discussed
"""

# Scores of drivers who go on and of those who drop out.
SCORE_PROGRESS_SQL = """
WITH d AS (SELECT cohort_id, round_no, user_id, avg(score) AS score, max(age) AS age FROM tickets GROUP BY ALL)
SELECT d.cohort_id, d.round_no, CASE WHEN d.age <= 74 THEN '74歳以下' WHEN d.age >= 75 THEN '75歳以上' END AS age_band,
  count(n.score) AS continued, avg(d.score) FILTER (WHERE n.score IS NOT NULL) AS score_before, avg(n.score) AS score_after,
  count(*) FILTER (WHERE n.user_id IS NULL) AS dropped_out, avg(d.score) FILTER (WHERE n.user_id IS NULL) AS dropped_score
FROM d LEFT JOIN d n ON n.cohort_id = d.cohort_id AND n.round_no = d.round_no + 1 AND n.user_id = d.user_id
WHERE d.score IS NOT NULL AND (d.cohort_id, d.round_no + 1) IN (SELECT (cohort_id, round_no) FROM tickets)
GROUP BY ALL
"""

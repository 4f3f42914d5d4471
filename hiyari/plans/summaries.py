"""Score, driver and cohort summaries.

* ``age_band_scores``: mean score and scored-ticket count per round and age
  band of one cohort, with the chart label; ``age_band_score_matrix`` is its
  wide form.  Means are rounded exactly (integer arithmetic on the sum), so
  halves always go away from zero.
* ``cohort_users``: the driver picker, positions numbered over the whole
  cohort with the distributed ``ordinal``.
* Driver and membership checks, cohort lookup, and per-cohort event counts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiyari import config
from hiyari.functions import columns as C
from hiyari.operators.ranking import ordinal


def rounded_mean(total: str, count: str, decimals: int = 1):
    """Mean ``total / count`` rounded to ``decimals`` places, halves away from zero; NULL when count is 0."""
    scale = 10 ** decimals
    scaled = F.expr(f"signum({total}) * ((abs({total}) * {2 * scale} + {count}) div (2 * {count}))")
    return F.when(F.col(count) > 0, scaled / F.lit(float(scale)))


def cohort_age_band_scores(tickets: DataFrame) -> DataFrame:
    """Mean score (one decimal), scored tickets and label per cohort, round and age band."""
    sums = tickets.groupBy("cohort_id", "round_no", C.age_band("age").alias("age_band")).agg(
        F.sum("score").alias("_total"), F.count("score").alias("participants")
    )
    return sums.select(
        "cohort_id", "round_no", "age_band",
        rounded_mean("_total", "participants").alias("avg_score"),
        "participants",
    ).withColumn("score_label", C.score_label("avg_score", "participants"))


def age_band_scores(tickets: DataFrame, cohort_id: int) -> DataFrame:
    """Mean score (one decimal), scored tickets and label per round and age band of a cohort."""
    return cohort_age_band_scores(tickets.filter(F.col("cohort_id") == cohort_id)).drop("cohort_id")


def age_band_score_matrix(scores: DataFrame) -> DataFrame:
    """Wide form of ``age_band_scores``: one row per round, one column per age band."""
    shown = scores.filter(F.col("age_band").isNotNull() & F.col("round_no").isNotNull())
    return shown.groupBy("round_no").agg(
        F.max(F.when(F.col("age_band") == C.YOUNGER_BAND, F.col("avg_score"))).alias("band_74_and_under"),
        F.max(F.when(F.col("age_band") == C.OLDER_BAND, F.col("avg_score"))).alias("band_75_and_over"),
    )


def approx_round_participants(tickets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct drivers (HyperLogLog++) and exact tickets per cohort and round."""
    return tickets.groupBy("cohort_id", "round_no").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_drivers"),
        F.count(F.lit(1)).alias("tickets"),
    )


def cohort_users(tickets: DataFrame, cohort_id: int, rounds: Iterable[int]) -> DataFrame:
    """Distinct drivers of a cohort in any of ``rounds``, with their position in id order."""
    users = (
        tickets.filter((F.col("cohort_id") == cohort_id) & F.col("round_no").isin([int(r) for r in rounds]))
        .select("user_id")
        .distinct()
    )
    return ordinal(users, [], ["user_id"], "position").select("user_id", "position")


def lookup_cohort(cohorts: DataFrame, name: str | None = None) -> DataFrame:
    """Lowest id and number of ids per cohort name; only ``name`` when one is given."""
    rows = cohorts if name is None else cohorts.filter(F.col("name") == F.lit(name))
    return rows.groupBy("name").agg(F.min("cohort_id").alias("cohort_id"), F.count(F.lit(1)).alias("ids"))


def driver_groups_from_tags(drivers: DataFrame) -> DataFrame:
    return drivers.select("user_id", C.group_from_tags("tags").alias("group_name"))


def ambiguous_memberships(members: DataFrame) -> DataFrame:
    """Drivers listed more than once, or with a blank group, in the membership list."""
    blank = F.col("group_name").isNull() | (F.col("group_name") == "")
    stats = members.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("group_name").alias("groups"),
        F.max(blank).alias("blank"),
    )
    return stats.filter((F.col("rows") > 1) | F.col("blank"))


def cohort_risk_counts(events: DataFrame) -> DataFrame:
    """Events, distinct drivers and distinct tickets per cohort, round, risk name and status."""
    return events.groupBy("cohort_id", "round_no", "risk_name", "visible_status").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("drivers"),
        F.countDistinct("ticket_id").alias("tickets"),
    )


def latest_round(events: DataFrame) -> DataFrame:
    """Highest round among each cohort's shown events (statuses 0 and 2)."""
    return (
        events.filter(F.col("visible_status").isin(0, 2))
        .groupBy("cohort_id")
        .agg(F.max("round_no").alias("latest_round"))
    )


def positive_labels(events: DataFrame) -> DataFrame:
    """Good-behaviour label and event count for every risk name in the events."""
    named = events.filter(F.col("risk_name").isNotNull())
    return named.groupBy("risk_name").agg(F.count(F.lit(1)).alias("events")).select(
        "risk_name", C.positive_label("risk_name").alias("label"), "events"
    )


_BAND_SQL = "CASE WHEN age <= 74 THEN '74歳以下' WHEN age >= 75 THEN '75歳以上' END"

# Mean score per round and age band of the default cohort, exactly rounded.
AGE_BAND_SCORES_SQL = f"""
SELECT round_no, age_band, avg_score, participants,
  CASE WHEN avg_score IS NOT NULL THEN format('{{:,.1f}}', avg_score) || '点(' || participants || '人)' END
    AS score_label
FROM (
  SELECT round_no, age_band,
    CASE WHEN count(score) > 0 THEN
      sign(sum(score)) * ((20 * abs(sum(score)) + count(score)) // (2 * count(score))) / 10.0 END AS avg_score,
    count(score) AS participants
  FROM (SELECT round_no, score, {_BAND_SQL} AS age_band FROM tickets WHERE cohort_id = {config.DEFAULT_COHORT}) b
  GROUP BY round_no, age_band
) s
"""

# Mean score by round, one column per age band.
AGE_BAND_SCORE_MATRIX_SQL = f"""
SELECT round_no,
  max(avg_score) FILTER (WHERE age_band = '74歳以下') AS band_74_and_under,
  max(avg_score) FILTER (WHERE age_band = '75歳以上') AS band_75_and_over
FROM ({AGE_BAND_SCORES_SQL}) s
WHERE age_band IS NOT NULL AND round_no IS NOT NULL
GROUP BY round_no
"""

# Drivers of the default cohort in any round, numbered in id order.
COHORT_USERS_SQL = f"""
SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS position
FROM (SELECT DISTINCT user_id FROM tickets
      WHERE cohort_id = {config.DEFAULT_COHORT} AND round_no IN ({", ".join(str(r) for r in config.ALL_ROUNDS)})) u
"""

# Every cohort name with its lowest id.
LOOKUP_COHORT_SQL = "SELECT name, min(cohort_id) AS cohort_id, count(*) AS ids FROM cohorts GROUP BY name"

# Discussion group read from each driver's tags.
DRIVER_GROUPS_FROM_TAGS_SQL = """
SELECT user_id,
  COALESCE(NULLIF(trim(split_part(replace(replace(tags, '{', ''), '}', ''), ',', 2), ' '), ''), '個人') AS group_name
FROM drivers
"""

# Drivers listed several times or with a blank group.
AMBIGUOUS_MEMBERSHIPS_SQL = """
SELECT user_id, count(*) AS rows, count(DISTINCT group_name) AS groups,
  bool_or(group_name IS NULL OR group_name = '') AS blank
FROM group_members GROUP BY user_id
HAVING count(*) > 1 OR bool_or(group_name IS NULL OR group_name = '')
"""

# Events, drivers and tickets per cohort, round, risk name and status.
COHORT_RISK_COUNTS_SQL = """
SELECT cohort_id, round_no, risk_name, visible_status, count(*) AS events,
  count(DISTINCT user_id) AS drivers, count(DISTINCT ticket_id) AS tickets
FROM risk_events GROUP BY ALL
"""

# Highest round among shown events per cohort.
LATEST_ROUND_SQL = """
SELECT cohort_id, max(round_no) AS latest_round FROM risk_events WHERE visible_status IN (0, 2) GROUP BY cohort_id
"""

# Good-behaviour label per risk name.
POSITIVE_LABELS_SQL = """
SELECT risk_name, CASE risk_name
    WHEN '一時不停止' THEN '一時停止' WHEN '踏切不停止' THEN '踏切の停止'
    WHEN '巻き込み確認不足' THEN '巻き込み確認' WHEN '左右の安全確認不足' THEN '左右の安全確認'
    WHEN 'スピード違反' THEN '安全な速度維持' WHEN '脇見' THEN '前方の注視'
    WHEN '車間距離不保持' THEN '車間距離' WHEN '信号無視' THEN '信号の順守'
    WHEN '急ブレーキ' THEN '適切なブレーキ操作' WHEN '急加速' THEN '適切な加速操作'
    WHEN '急ハンドル' THEN '適切なハンドル操作' ELSE '' END AS label,
  count(*) AS events
FROM risk_events WHERE risk_name IS NOT NULL GROUP BY risk_name
"""

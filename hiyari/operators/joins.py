"""Joins between events and the GPS timeline.

``with_end_fix`` attaches the fix recorded at an event's exact end second.
``with_window_fixes`` attaches every fix inside an event's padded interval;
it is an equi-join on (ticket, minute bucket) with a residual range test, so
each event meets only the few fixes of its own minutes instead of every fix
of its ticket, and a busy ticket spreads over many join keys.
``attach`` joins per-key statistics back onto rows with NULL-safe keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END_FIX_COLUMNS = ("latitude", "longitude", "mm_latitude", "mm_longitude", "link_id", "home_distance")

# Width of the time buckets used to turn the range join into an equi-join.
BUCKET_SECONDS = 60

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970 of a timestamp_ntz value, independent of the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("SECOND", F.expr(_EPOCH), col)


def with_end_fix(events: DataFrame, timeline: DataFrame, columns: Sequence[str] = END_FIX_COLUMNS) -> DataFrame:
    """Left-join each event to the timeline rows at (ticket_id, ended_at = time_second).

    Events without a fix keep NULL position columns; a duplicated fix repeats
    the event.  Adds ``fix_time`` (the matched second) and the given columns.
    """
    fixes = timeline.select(
        F.col("ticket_id").alias("_fix_ticket"),
        F.col("time_second").alias("fix_time"),
        *[F.col(c) for c in columns],
    )
    joined = events.join(
        fixes,
        (events["ticket_id"] == fixes["_fix_ticket"]) & (events["ended_at"] == fixes["fix_time"]),
        "left",
    )
    return joined.drop("_fix_ticket")


def padded_bounds(events: DataFrame, pad_seconds: int) -> DataFrame:
    """Add ``window_start`` and ``window_end``: the event widened by ``pad_seconds`` on both sides."""
    return events.withColumn(
        "window_start", F.timestamp_add("SECOND", F.lit(-pad_seconds), F.col("started_at"))
    ).withColumn("window_end", F.timestamp_add("SECOND", F.lit(pad_seconds), F.col("ended_at")))


def with_window_fixes(
    events: DataFrame,
    timeline: DataFrame,
    pad_seconds: int,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Join events (risk_id, ticket_id, started_at, ended_at, ...) to the fixes of their padded window.

    Every event with a non-NULL ticket is paired with each timeline row of its
    ticket whose time_second lies in [started_at - pad, ended_at + pad].
    Overlapping events each get their own copy of the shared fixes; a fix lies
    in exactly one bucket, so no pair is produced twice.
    """
    ev = padded_bounds(events.filter(F.col("ticket_id").isNotNull()), pad_seconds)
    ev = ev.withColumn(
        "_bucket",
        F.explode(
            F.sequence(
                F.floor(epoch_seconds("window_start") / bucket_seconds),
                F.floor(epoch_seconds("window_end") / bucket_seconds),
            )
        ),
    )
    fixes = timeline.withColumnRenamed("ticket_id", "_fix_ticket").withColumn(
        "_fix_bucket", F.floor(epoch_seconds("time_second") / bucket_seconds)
    )
    cond = (
        (ev["ticket_id"] == fixes["_fix_ticket"])
        & (ev["_bucket"] == fixes["_fix_bucket"])
        & (fixes["time_second"] >= ev["window_start"])
        & (fixes["time_second"] <= ev["window_end"])
    )
    return ev.join(fixes, cond, "inner").drop("_bucket", "_fix_bucket", "_fix_ticket")


def attach(rows: DataFrame, stats: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join per-key statistics back onto rows, matching NULL keys with NULL keys.

    Catalyst turns the NULL-safe equalities into ordinary join keys, so this is
    a hash or sort-merge join (or a broadcast when AQE finds ``stats`` small);
    partial aggregation already shrank ``stats`` before its shuffle, which keeps
    a hot key from landing on one task.
    """
    renamed = stats.select(
        *[F.col(k).alias(f"_key_{k}") for k in keys],
        *[F.col(c) for c in stats.columns if c not in keys],
    )
    cond = None
    for k in keys:
        part = rows[k].eqNullSafe(renamed[f"_key_{k}"])
        cond = part if cond is None else cond & part
    return rows.join(renamed, cond, how).drop(*[f"_key_{k}" for k in keys])

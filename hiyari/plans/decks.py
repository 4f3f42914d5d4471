"""Deck content for every discussion group: group order, slide counts, names,
the slide-by-slide outline, the group risk chart and the score chart.

A deck is keyed by (cohort_id, round_no, group_name).  Groups are listed from
the whole risk table before any round filter, so a group without scenes in a
round still gets its six fixed slides: cover, review divider, risk chart, age
chart, closing divider and closing prompt.  Each section adds a divider and
each scene a map slide and a video slide.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiyari import config
from hiyari.functions import columns as C
from hiyari.operators.ranking import first_appearance
from hiyari.plans import agenda as ag

FIXED_SLIDES = 6


def group_list(risk_rows: DataFrame) -> DataFrame:
    """Groups of each cohort's risk table, numbered in the order decks are produced."""
    return first_appearance(
        risk_rows, ["cohort_id"], "group_name", ["round_no", "user_id", "risk_id", "session_priority"], "position"
    )


def deck_sizes(groups: DataFrame, scenes: DataFrame, rounds: DataFrame) -> DataFrame:
    """Sections, scenes and slides of every (cohort, round, group) deck.

    ``scenes`` need not be numbered: a section is a risk name among them.
    ``rounds`` lists (cohort_id, round_no) pairs; every group of the cohort
    gets a deck for each of them, with zeros when it has no scene there.
    """
    decks = groups.join(rounds, "cohort_id")
    counts = scenes.groupBy(*ag.DECK_KEYS).agg(
        F.countDistinct(F.struct("risk_name")).alias("sections"), F.count(F.lit(1)).alias("scenes")
    )
    sized = decks.join(counts, ag.DECK_KEYS, "left").select(
        *ag.DECK_KEYS, "position",
        F.coalesce("sections", F.lit(0)).cast("bigint").alias("sections"),
        F.coalesce("scenes", F.lit(0)).cast("bigint").alias("scenes"),
    )
    return sized.withColumn("slides", F.lit(FIXED_SLIDES) + F.col("sections") + 2 * F.col("scenes"))


def round_table(cohort_ids: DataFrame, rounds: Iterable[int]) -> DataFrame:
    """(cohort_id, round_no) for every cohort in ``cohort_ids`` and every round in ``rounds``."""
    values = F.array(*[F.lit(int(r)) for r in rounds])
    return cohort_ids.select("cohort_id").distinct().select("cohort_id", F.explode(values).alias("round_no"))


def file_names(decks: DataFrame, cohorts: DataFrame, user_ids: Sequence[int] | None = None) -> DataFrame:
    """Add each deck's output file name, taking the cohort's display name from ``cohorts``."""
    suffix = "" if user_ids is None else "_(" + ", ".join(str(int(u)) for u in user_ids) + ")"
    named = decks.join(cohorts.select("cohort_id", F.col("name").alias("_cohort_name")), "cohort_id", "left")
    file_name = F.concat(
        F.col("_cohort_name"), F.lit("_"), F.col("group_name"), F.lit("_"), F.col("round_no").cast("string"),
        F.lit(f"回目{suffix}.pptx"),
    )
    return named.withColumn("file_name", file_name).drop("_cohort_name")


def with_figures(decks: DataFrame, matrix: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the text of both chart slides: ``risk_figures`` of the group and ``age_figures`` of its cohort.

    ``matrix`` is ``group_risk_matrix``, ``scores`` ``cohort_age_band_scores``.  A
    line per risk name, in chart order, lists the events of each round; a line
    per round lists the mean score and drivers of each age band.
    """
    rounds = [c for c in matrix.columns if c.startswith("round")]
    counts = F.concat_ws("、", *[F.concat(F.lit(f"{c[5:]}回目 "), F.col(c).cast("string"), F.lit("件")) for c in rounds])
    line = F.struct("position", F.concat("risk_name", F.lit(": "), counts).alias("text"))
    lines = lambda c: F.array_join(F.transform(F.array_sort(F.collect_list(c)), lambda x: x["text"]), "\n")
    risks = matrix.groupBy("cohort_id", "group_name").agg(lines(line).alias("risk_figures"))
    band = F.struct(F.col("age_band").alias("band"), F.concat_ws(" ", "age_band", "score_label").alias("text"))
    scored = scores.filter(F.col("age_band").isNotNull() & F.col("score_label").isNotNull())
    per_round = scored.groupBy("cohort_id", "round_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(band)), lambda x: x["text"]), "、").alias("bands")
    )
    line = F.struct("round_no", F.concat(F.col("round_no").cast("string"), F.lit("回目: "), "bands").alias("text"))
    ages = per_round.groupBy("cohort_id").agg(lines(line).alias("age_figures"))
    return decks.join(risks, ["cohort_id", "group_name"], "left").join(ages, "cohort_id", "left")


def deck_outline(decks: DataFrame, scenes: DataFrame, title: str = config.SERIES_TITLE) -> DataFrame:
    """One row per slide of every deck: slide number, kind, title, body text and link.

    ``decks`` come from ``deck_sizes`` and ``with_figures``, ``scenes`` carry
    their captions (``agenda.with_captions``).  ``title`` stands on the cover,
    above the group and round.
    """
    keys = ag.DECK_KEYS
    sections = ag.risk_sections(scenes)
    before = Window.partitionBy(*keys).orderBy("section_no").rowsBetween(Window.unboundedPreceding, -1)
    sections = sections.withColumn(
        "_first_slide",
        F.lit(5) + F.coalesce(F.sum(F.lit(1) + 2 * F.col("scenes")).over(before), F.lit(0)),
    )
    section_slides = sections.select(
        *keys, F.col("_first_slide").alias("slide_no"), F.lit("section").alias("kind"),
        F.col("risk_name").alias("title"), F.lit(None).cast("string").alias("body"),
        F.lit(None).cast("string").alias("link"),
    )
    titled = scenes.join(sections.select(*keys, "section_no", "_first_slide"), [*keys, "section_no"])
    map_slide = F.col("_first_slide") + 2 * F.col("scene_no") - 1
    scene_slides = titled.select(
        *keys,
        F.explode(F.array(
            F.struct(map_slide.alias("slide_no"), F.lit("map").alias("kind"), F.col("map_title").alias("title"),
                     F.col("caption").alias("body"), F.col("map_link").alias("link")),
            F.struct((map_slide + 1).alias("slide_no"), F.lit("video").alias("kind"),
                     F.col("video_title").alias("title"), F.col("comment").alias("body"),
                     F.col("map_link").alias("link")),
        )).alias("s"),
    ).select(*keys, "s.*")
    last, nothing = F.col("slides"), F.lit(None).cast("string")
    deck_title = F.concat(F.col("group_name"), F.lit("_"), F.col("round_no").cast("string"), F.lit("回目"))
    slide = lambda no, kind, title, body=nothing: F.struct(
        F.lit(no).cast("int").alias("slide_no") if isinstance(no, int) else no.cast("int").alias("slide_no"),
        F.lit(kind).alias("kind"), title.alias("title"), body.alias("body"),
    )
    fixed = decks.select(*keys, F.explode(F.array(
        slide(1, "cover", F.lit(title), deck_title),
        slide(2, "review_divider", F.lit("振り返り")),
        slide(3, "risk_chart", deck_title, F.col("risk_figures")),
        slide(4, "age_chart", F.lit("年齢別の平均点"), F.col("age_figures")),
        slide(last - 1, "closing_divider", F.lit("まとめ")),
        slide(last, "closing_prompt", F.lit("感想をどうぞ")),
    )).alias("s")).select(*keys, "s.*", nothing.alias("link"))
    return fixed.unionByName(section_slides).unionByName(scene_slides).withColumn("slide_no", F.col("slide_no").cast("int"))


def group_risk_matrix(risk_rows: DataFrame, rounds: Iterable[int] = config.ALL_ROUNDS) -> DataFrame:
    """Events per group and risk name by round (zero shown as NULL), risk names ordered by their total."""
    rows = risk_rows.filter(
        F.col("group_name").isNotNull() & F.col("risk_name").isNotNull() & F.col("round_no").isNotNull()
    )
    rounds = list(rounds)
    counts = rows.groupBy("cohort_id", "group_name", "risk_name").agg(
        *[F.nullif(F.count(F.when(F.col("round_no") == k, 1)), F.lit(0)).alias(f"round{k}") for k in rounds]
    )
    total = sum(F.coalesce(F.col(f"round{k}"), F.lit(0)) for k in rounds)
    counts = counts.withColumn("total", total.cast("bigint"))
    w = Window.partitionBy("cohort_id", "group_name").orderBy("total", "risk_name")
    return counts.withColumn("position", F.row_number().over(w))


def group_scores(groups: DataFrame, scores: DataFrame) -> DataFrame:
    """Every group of a cohort with the cohort-wide age-band score rows.

    The score table has at most one row per round and age band of a cohort,
    so it is broadcast to the groups.
    """
    return groups.join(F.broadcast(scores), "cohort_id").select(
        "group_name", "round_no", "age_band", "avg_score", "participants", "score_label"
    )


def driver_round_summary(tickets: DataFrame, risk_rows: DataFrame, scenes: DataFrame, cohort_id: int) -> DataFrame:
    """Per ticket of a cohort: score, age band, shown events, scenes and the worst repeat count."""
    t = tickets.filter(F.col("cohort_id") == cohort_id)
    shown = (
        risk_rows.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "round_no")
        .agg(F.countDistinct("risk_id").alias("events"), F.max("repeat_count").alias("max_repeat"))
    )
    chosen = (
        scenes.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "round_no")
        .agg(F.countDistinct("risk_id").alias("scenes"))
    )
    out = t.join(shown, ["user_id", "round_no"], "left").join(chosen, ["user_id", "round_no"], "left")
    return out.select(
        "ticket_id", "user_id", "round_no",
        C.age_band("age").alias("age_band"), "score",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("scenes", F.lit(0)).cast("bigint").alias("scenes"),
        "max_repeat",
    )


def group_round_trend(risk_rows: DataFrame, tickets: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per cohort, discussion group and round: shown events per participating driver and its change.

    Participants are the drivers of the group with a ticket in that round
    (group read from the driver's tags, as in the risk table).  The change is
    against the group's previous round that had participants; the window over
    a group's rounds holds at most one row per round.  Events without a driver
    count for no group.
    """
    groups = drivers.select("user_id", C.group_from_tags("tags").alias("group_name"))
    taking = (
        tickets.join(groups, "user_id", "left")
        .withColumn("group_name", F.coalesce("group_name", F.lit(config.NO_GROUP)))
        .groupBy("cohort_id", "group_name", "round_no")
        .agg(F.countDistinct("user_id").alias("participants"))
    )
    shown = risk_rows.filter(F.col("user_id").isNotNull()).groupBy("cohort_id", "group_name", "round_no").agg(
        F.countDistinct("risk_id").alias("events"),
        F.countDistinct("user_id").alias("drivers_with_events"),
    )
    trend = taking.join(shown, ["cohort_id", "group_name", "round_no"], "left").select(
        "cohort_id", "group_name", "round_no", "participants",
        F.coalesce("drivers_with_events", F.lit(0)).cast("bigint").alias("drivers_with_events"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
    )
    trend = trend.withColumn("events_per_driver", F.round(F.col("events") / F.col("participants"), 3))
    w = Window.partitionBy("cohort_id", "group_name").orderBy("round_no")
    return trend.withColumn("change", F.round(F.col("events_per_driver") - F.lag("events_per_driver").over(w), 3))

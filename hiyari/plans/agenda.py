"""Scene agendas: which events each discussion group talks about, in what order.

A scene is a risk-table row of the chosen round that has a comment (and, in
the second version, a discussion priority below 3).  Per group, scenes are
sectioned by risk name in order of first appearance, and ordered inside a
section by driver name (descending), distinct drivers at the location and
home rank (both descending), then driver and event id.

Everything is keyed by (cohort_id, round_no, group_name), so one plan builds
the agendas of every group, round and cohort together.  Sections come from an
aggregation (``first_appearance``), scene numbers from a distributed numbering
(``ordinal``), which takes sections of any size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiyari.functions import columns as C
from hiyari.operators.joins import attach
from hiyari.operators.ranking import first_appearance, ordinal
from hiyari.plans.summaries import latest_round

DECK_KEYS = ["cohort_id", "round_no", "group_name"]

SCENE_COLUMNS = [
    "group_name", "section_no", "risk_name", "scene_no", "risk_id", "user_id", "full_name",
    "session_priority", "tone", "comment", "map_link",
]

SCENE_V1_COLUMNS = [
    "group_name", "section_no", "risk_name", "scene_no", "risk_id", "user_id", "full_name", "tone", "comment",
]


def rounds_or_latest(risk_rows: DataFrame, events: DataFrame, rounds: Iterable[int] | None) -> DataFrame:
    """Risk rows of the chosen rounds; without a choice, of each cohort's latest round."""
    if rounds is not None:
        return risk_rows.filter(F.col("round_no").isin([int(r) for r in rounds]))
    latest = latest_round(events).withColumnRenamed("latest_round", "_latest")
    return risk_rows.join(latest, "cohort_id").filter(F.col("round_no") == F.col("_latest")).drop("_latest")


def select_scenes(risk_rows: DataFrame, version: int = 2) -> DataFrame:
    """Commented rows; the second version also needs a priority below 3 (NULL priority is dropped)."""
    scenes = risk_rows.filter(F.col("comment").isNotNull())
    if version == 2:
        scenes = scenes.filter(F.col("session_priority") < 3)
    return scenes


def sectioned_scenes(risk_rows: DataFrame, version: int = 2) -> DataFrame:
    """Scenes of the given risk rows with their section_no; needs no statistics."""
    scenes = select_scenes(risk_rows, version)
    order = ["user_id", "risk_id", "session_priority"] if version == 2 else ["user_id", "risk_id"]
    sections = first_appearance(scenes, DECK_KEYS, "risk_name", order, "section_no")
    return attach(scenes, sections, [*DECK_KEYS, "risk_name"])


def scene_rows(risk_rows: DataFrame, version: int = 2) -> DataFrame:
    """Scenes of the given risk rows with section_no, scene_no and tone, keyed by cohort, round and group.

    ``risk_rows`` must already be narrowed to the rounds wanted.
    """
    scenes = sectioned_scenes(risk_rows, version)
    order = [
        F.col("full_name").desc_nulls_last(),
        F.col("location_users").desc_nulls_last(),
        F.col("home_rank").desc_nulls_last(),
        F.col("user_id").asc_nulls_last(),
        F.col("risk_id").asc_nulls_last(),
        F.col("map_link").asc_nulls_last(),
    ]
    tone = C.scene_tone("session_priority") if version == 2 else F.lit("worry")
    return ordinal(scenes, [*DECK_KEYS, "section_no"], order, "scene_no").withColumn("tone", tone)


def scene_agenda(scenes: DataFrame, version: int = 2) -> DataFrame:
    return scenes.select(*(SCENE_COLUMNS if version == 2 else SCENE_V1_COLUMNS))


def with_captions(scenes: DataFrame) -> DataFrame:
    """Add the map and video slide titles and the spoken caption of every scene."""
    when = C.spoken_time("started_at")
    good = C.positive_label("risk_name")
    priority = F.col("session_priority")
    label = F.when(priority == 0, good).otherwise(F.col("risk_name"))
    name = F.coalesce(F.col("full_name"), F.lit(""))
    risk_id = F.col("risk_id").cast("string")
    praise = F.concat(when, F.lit("で"), good, F.lit("がちゃんとできてるシーンを見つけたよ！すごい！"))
    concern = F.concat(
        when, F.lit("に"), F.col("risk_name"), F.lit("を見つけたよ。\n自宅から"), F.col("distance_band"),
        F.lit("の場所で、今まで"), F.col("repeat_count").cast("string"), F.lit("回目だね。"),
    )
    return scenes.withColumns({
        "map_title": F.concat(name, F.lit("さん_"), label, F.lit("の場所_NO:"), risk_id),
        "video_title": F.concat(name, F.lit("さん_"), label, F.lit("動画_NO:"), risk_id),
        "caption": F.when(priority == 0, praise).when(priority.isin(1, 2), concern),
    })


def scene_captions(scenes: DataFrame) -> DataFrame:
    """Slide titles and spoken caption of every scene."""
    return with_captions(scenes).select("group_name", "risk_id", "map_title", "video_title", "caption")


def risk_sections(scenes: DataFrame) -> DataFrame:
    """Section list of each deck: risk name and number of scenes, in section order."""
    return scenes.groupBy(*DECK_KEYS, "section_no", "risk_name").agg(F.count(F.lit(1)).alias("scenes"))

"""Shift-JIS CSV export of a risk table, with Japanese headers, and its read-back.

Characters Windows Shift-JIS cannot encode are removed before writing (the
CSV writer would otherwise put '?' in their place); reading the file back
gives the rows of the export with every empty text as NULL.  The export is a
per-cohort report for people, so it is written as one file.
"""

from __future__ import annotations

import glob
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENCODING = "windows-31j"

# Export headers of the second-version risk table, in column order.
RISK_TABLE_HEADERS = {
    "user_id": "ユーザーID", "round_no": "解析回", "ticket_id": "AI_TICKET_ID", "event_date": "日付",
    "group_name": "GROUP_NAME", "full_name": "氏名", "risk_name": "リスク名", "risk_id": "リスクID",
    "video_link": "ビデオリンク", "map_link": "GOOGLE MAP リンク", "link_id": "場所ID",
    "session_priority": "茶話会優先度", "comment": "コメント",
    "round1_count": "１回目_同地点リスク検知数", "round2_count": "２回目_同地点リスク検知数",
    "round3_count": "３回目_同地点リスク検知数", "round4_count": "４回目_同地点リスク検知数",
    "repeat_count": "同地点でのユーザ別リスク検知数", "location_users": "同一地点でのリスク検知ユーザ数",
    "movie_path": "MERGED_MOVIE_PATH", "thumbnail_path": "MERGED_THUMBNAIL_PATH",
    "home_rank": "自宅からの距離の近い順", "home_km": "自宅からの距離[km]", "distance_band": "自宅からの距離のカテゴリ",
    "mm_latitude": "MM_LATITUDE", "mm_longitude": "MM_LONGITUDE", "started_at": "STARTED_AT_JST",
    "ended_at": "ENDED_AT_JST",
}

_CSV_OPTIONS = {
    "header": "true", "encoding": ENCODING, "quote": '"', "escape": '"', "multiLine": "true",
    # Text is kept exactly: the writer would otherwise trim spaces at both ends.
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def shift_jis_only(text: Column) -> Column:
    """Remove every character that does not survive the writer's own encoding.

    Besides characters without a code, these are the few that Windows Shift-JIS
    turns into a look-alike, such as the pound sign.
    """
    returned = lambda part: F.decode(F.encode(part, ENCODING), ENCODING)
    kept = F.array_join(F.filter(F.split(text, ""), lambda ch: returned(ch) == ch), "")
    return F.when(returned(text) == text, text).otherwise(kept)


def export_risk_csv(table: DataFrame, path: str, headers: dict[str, str] = RISK_TABLE_HEADERS) -> None:
    """Overwrite ``path`` (a folder holding one CSV file) with the table under Japanese headers."""
    cleaned = table.select(*[
        shift_jis_only(F.col(f.name)).alias(headers.get(f.name, f.name)) if isinstance(f.dataType, T.StringType)
        else F.col(f.name).alias(headers.get(f.name, f.name))
        for f in table.schema.fields
    ])
    cleaned.coalesce(1).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def csv_file(path: str) -> str:
    """The CSV file inside an export folder."""
    files = sorted(glob.glob(os.path.join(path, "part-*.csv")))
    if len(files) != 1:
        raise FileNotFoundError(f"expected one CSV file in {path}, found {len(files)}")
    return files[0]


def read_risk_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back by position with ``schema``; empty texts become NULL."""
    raw = spark.read.schema(schema).options(**_CSV_OPTIONS).csv(path)
    return raw.select(*[
        F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])

"""Scalar column expressions used by the review jobs.

All of them are built from native Spark functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiyari import config

# Good-behaviour label shown when a scene is praised, per risk name.
POSITIVE_LABELS = {
    "一時不停止": "一時停止",
    "踏切不停止": "踏切の停止",
    "巻き込み確認不足": "巻き込み確認",
    "左右の安全確認不足": "左右の安全確認",
    "スピード違反": "安全な速度維持",
    "脇見": "前方の注視",
    "車間距離不保持": "車間距離",
    "信号無視": "信号の順守",
    "急ブレーキ": "適切なブレーキ操作",
    "急加速": "適切な加速操作",
    "急ハンドル": "適切なハンドル操作",
}

# Distance-from-home bands: upper bound in metres (inclusive) and label; anything else is the last label.
DISTANCE_BANDS = ((500, "500m以内"), (1000, "1km以内"), (5000, "5km以内"))
FAR_BAND = "5km以上"

# Age bands of the score chart.
YOUNGER_BAND = "74歳以下"
OLDER_BAND = "75歳以上"

# Scene tone by discussion priority: praised, worrying, somewhat bad.
TONES = {0: "happy", 1: "worry", 2: "little_bad"}

# Speed colour scale: 0 to 30 km/h in twelve equal steps.
SPEED_LOW, SPEED_HIGH, SPEED_STEPS = 0.0, 30.0, 12


def _c(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def group_from_tags(tags) -> Column:
    """Discussion group from tag text such as ``{area, group}``.

    Braces are removed, the text is split on commas and the second item is
    trimmed of ASCII spaces (a full-width space stays).  A missing item, an
    empty result or NULL tags give the no-group name.
    """
    item = F.btrim(F.split_part(F.translate(_c(tags), "{}", ""), F.lit(","), F.lit(2)), F.lit(" "))
    return F.coalesce(F.nullif(item, F.lit("")), F.lit(config.NO_GROUP))


def default_group(name) -> Column:
    """Membership-list group name, with NULL or '' becoming the no-group name."""
    return F.coalesce(F.nullif(_c(name), F.lit("")), F.lit(config.NO_GROUP))


def distance_band(metres) -> Column:
    """Band of a distance from home; NULL falls in the farthest band."""
    m = _c(metres)
    expr = None
    for bound, label in DISTANCE_BANDS:
        expr = F.when(m <= bound, F.lit(label)) if expr is None else expr.when(m <= bound, F.lit(label))
    return expr.otherwise(F.lit(FAR_BAND))


def home_km(metres) -> Column:
    return _c(metres) / F.lit(1000.0)


def age_band(age) -> Column:
    """'74歳以下' up to 74, '75歳以上' from 75, NULL for a NULL age."""
    a = _c(age)
    return F.when(a <= 74, F.lit(YOUNGER_BAND)).when(a >= 75, F.lit(OLDER_BAND))


def video_link(ticket_id, risk_id, base: str = config.VIDEO_BASE) -> Column:
    return F.concat(F.lit(base), _c(ticket_id), F.lit("?riskEventId="), _c(risk_id).cast("string"))


def map_link(latitude, longitude, base: str = config.MAP_BASE) -> Column:
    """``base`` + "lat,lon"; NULL when either coordinate is NULL."""
    return F.concat(F.lit(base), _c(latitude).cast("string"), F.lit(","), _c(longitude).cast("string"))


def bearing(lat1, lon1, lat2, lon2) -> Column:
    """Initial great-circle bearing from point 1 to point 2 in degrees, in [0, 360).

    atan2(sin dLon cos lat2, cos lat1 sin lat2 - sin lat1 cos lat2 cos dLon),
    with the second argument written as sin(dLat) + 2 sin lat1 cos lat2
    sin^2(dLon / 2): the same value without the cancellation between two
    nearly equal products that points a few metres apart suffer from.
    NULL when point 2 is missing or equal to point 1 (a standing car has no
    heading).
    """
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlon = F.radians(_c(lon2) - _c(lon1))
    dlat = F.radians(_c(lat2) - _c(lat1))
    y = F.sin(dlon) * F.cos(p2)
    x = F.sin(dlat) + F.lit(2.0) * F.sin(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    deg = F.degrees(F.atan2(y, x))
    deg = F.when(deg < 0, deg + F.lit(360.0)).otherwise(deg)
    # A tiny negative angle plus 360 is 360 in floating point.
    deg = F.when(deg >= 360, F.lit(0.0)).otherwise(deg)
    same = (_c(lat1) == _c(lat2)) & (_c(lon1) == _c(lon2))
    return F.when(~same, deg)


def speed_step(speed) -> Column:
    """Colour step of a speed: floor(speed / 2.5) clamped to 0..11; NULL stays NULL."""
    width = (SPEED_HIGH - SPEED_LOW) / SPEED_STEPS
    raw = F.floor((_c(speed) - F.lit(SPEED_LOW)) / F.lit(width)).cast("int")
    return F.when(raw.isNull(), F.lit(None).cast("int")).otherwise(
        F.least(F.greatest(raw, F.lit(0)), F.lit(SPEED_STEPS - 1))
    )


# Ends and middle of the speed colour ramp: green, yellow, red (CSS colour values).
RAMP = ((0, 128, 0), (255, 255, 0), (255, 0, 0))


def _ramp_colour(t: float) -> str:
    """Hex colour at fraction ``t`` of the green-yellow-red ramp, interpolated linearly."""
    half = len(RAMP) - 1
    i = min(int(t * half), half - 1)
    u = t * half - i
    rgb = [round(a + (b - a) * u) for a, b in zip(RAMP[i], RAMP[i + 1])]
    return "#{:02x}{:02x}{:02x}".format(*rgb)


# Colour of each speed step: step i sits i / (steps - 1) along the ramp.
SPEED_PALETTE = tuple(_ramp_colour(i / (SPEED_STEPS - 1)) for i in range(SPEED_STEPS))


def speed_colour(step) -> Column:
    """Map colour of a speed step; NULL for a NULL step."""
    return F.try_element_at(F.array(*[F.lit(c) for c in SPEED_PALETTE]), _c(step) + 1)


def positive_label(risk_name) -> Column:
    """Good behaviour matching a risk name; '' for any other name."""
    pairs = []
    for name, label in POSITIVE_LABELS.items():
        pairs += [F.lit(name), F.lit(label)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _c(risk_name)), F.lit(""))


def scene_tone(priority) -> Column:
    p = _c(priority)
    expr = None
    for level, tone in TONES.items():
        expr = F.when(p == level, F.lit(tone)) if expr is None else expr.when(p == level, F.lit(tone))
    return expr


def spoken_time(ts) -> Column:
    """Unpadded month, day, hour and minute, e.g. '3月5日9時7分'."""
    return F.date_format(_c(ts), "M月d日H時m分")


def strip_prefix(uri, prefix: str = config.MEDIA_PREFIX) -> Column:
    """Object key of a URI: every occurrence of the bucket prefix removed."""
    return F.replace(_c(uri), F.lit(prefix), F.lit(""))


def first_uri(text) -> Column:
    """First element of a JSON array of strings, or the text itself when it is not one."""
    arr = F.from_json(_c(text), "array<string>")
    return F.when(F.startswith(F.ltrim(_c(text)), F.lit("[")) & arr.isNotNull(), F.get(arr, 0)).otherwise(_c(text))


def thumbnail_key(text, prefix: str = config.MEDIA_PREFIX) -> Column:
    return strip_prefix(first_uri(text), prefix)


def round_from_path(path) -> Column:
    """Round number: the fourth '_'-separated token from the end of the whole path."""
    token = F.try_element_at(F.split(_c(path), "_"), F.lit(-4))
    return token.try_cast("int")


def score_label(avg_score, participants) -> Column:
    """'80.3点(4人)': mean with one decimal and thousands grouping, then the count."""
    return F.when(
        _c(avg_score).isNotNull(),
        F.concat(F.format_number(_c(avg_score), 1), F.lit("点("), _c(participants).cast("string"), F.lit("人)")),
    )


def blank_to_null(text) -> Column:
    return F.nullif(_c(text), F.lit(""))

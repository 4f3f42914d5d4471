"""Media for the decks: object keys, produced files and the assets still to make.

Produced files (maps, resized clips, thumbnails) are named by event id under
an output root.  Instead of checking files one by one, the listing of the
output folder is a table (``artifact_catalog``) and the assets a round still
needs are an anti join against it (``media_worklist``).  ``media_scan``
attaches the bytes of the objects that scenes name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiyari import config
from hiyari.functions import columns as C
from hiyari.plans import agenda

# Relative path of each produced asset kind, by event id.
ASSET_PATHS = {
    "map": "map/{id}.png",
    "clip": "movies/resize/{id}.mp4",
    "thumbnail": "movies/{id}.jpg",
}

# Produced-file kinds by relative path pattern, tried in this order.
KIND_PATTERNS = (
    ("map", r"^map/[^/]+\.png$"),
    ("clip", r"^movies/resize/[^/]+\.mp4$"),
    ("thumbnail", r"^movies/[^/]+\.jpg$"),
    ("raw_clip", r"^movies/[^/]+\.mp4$"),
)


def media_keys(events: DataFrame, prefix: str = config.MEDIA_PREFIX) -> DataFrame:
    """Object keys of each event's merged clip and thumbnail, bucket prefix removed."""
    return events.select(
        "risk_id",
        C.strip_prefix("movie_path", prefix).alias("movie_key"),
        C.thumbnail_key("thumbnail_path", prefix).alias("thumbnail_key"),
    )


def artifact_catalog(listing: DataFrame, root: str = config.OUTPUT_ROOT, keep: Sequence[str] = ()) -> DataFrame:
    """Produced files with relative path, file name, kind, event id and modification time text.

    ``keep`` names columns of the listing to carry along.

    ``listing`` has (path, modification_time, length), e.g. a ``binaryFile``
    scan of the output folder without its content column.
    """
    base = root.rstrip("/") + "/"
    rel = F.when(F.startswith(F.col("path"), F.lit(base)), F.expr(f"substring(path, {len(base) + 1})")).otherwise(
        F.col("path")
    )
    out = listing.withColumn("relative_path", rel).withColumn("file_name", F.substring_index("path", "/", -1))
    kind = None
    for name, pattern in KIND_PATTERNS:
        test = F.col("relative_path").rlike(pattern)
        kind = F.when(test, F.lit(name)) if kind is None else kind.when(test, F.lit(name))
    stem = F.when(F.col("file_name").contains("."), F.regexp_extract("file_name", r"^(.*)\.[^.]*$", 1)).otherwise(
        F.col("file_name")
    )
    return out.select(
        "relative_path", "file_name",
        kind.otherwise(F.lit("other")).alias("kind"),
        stem.try_cast("bigint").alias("risk_id"),
        F.date_format("modification_time", "yyyy-MM-dd HH:mm:ss").alias("modified_at"),
        "length", *keep,
    )


def stale_outputs(catalog: DataFrame, events: DataFrame) -> DataFrame:
    """Produced files of no current event ('orphan') or with no bytes ('empty')."""
    known = events.select(F.col("risk_id").alias("_known")).distinct()
    flagged = catalog.join(known, catalog["risk_id"] == known["_known"], "left")
    reason = F.when(F.col("_known").isNull(), F.lit("orphan")).when(F.col("length") == 0, F.lit("empty"))
    return flagged.select("relative_path", "risk_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def scene_assets(scene_ids: DataFrame, events: DataFrame, prefix: str = config.MEDIA_PREFIX) -> DataFrame:
    """The three assets of every scene event with the object key each is made from."""
    ids = scene_ids.select("risk_id").distinct()
    keys = media_keys(events.join(ids, "risk_id", "left_semi"), prefix)
    kinds = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(pattern).alias("pattern")) for kind, pattern in ASSET_PATHS.items()
    ])
    assets = keys.select("risk_id", "movie_key", "thumbnail_key", F.explode(kinds).alias("a"))
    rel = F.replace(F.col("a.pattern"), F.lit("{id}"), F.col("risk_id").cast("string"))
    source = (
        F.when(F.col("a.kind") == "clip", F.col("movie_key"))
        .when(F.col("a.kind") == "thumbnail", F.col("thumbnail_key"))
    )
    return assets.select("risk_id", F.col("a.kind").alias("kind"), rel.alias("relative_path"), source.alias("source_key"))


def media_worklist(assets: DataFrame, listing: DataFrame, root: str = config.OUTPUT_ROOT) -> DataFrame:
    """Assets whose file is not yet in the output folder (an empty file counts as present)."""
    base = root.rstrip("/") + "/"
    present = listing.select(F.col("path").alias("_path"))
    wanted = assets.withColumn("_path", F.concat(F.lit(base), F.col("relative_path")))
    return wanted.join(present, "_path", "left_anti").select("risk_id", "kind", "relative_path", "source_key")


def media_scan(assets: DataFrame, objects: DataFrame, prefix: str = config.MEDIA_PREFIX) -> DataFrame:
    """The bytes of each clip and thumbnail from the object store, with their ``state``.

    ``objects`` is the store's listing with contents.  ``state`` is ``found``,
    ``empty`` for an object without bytes, ``missing`` if the store has none of
    that name, and ``unnamed`` if the event names none; only the first two have a
    ``content``.  Equal names in the listing count once.
    """
    wanted = assets.filter(F.col("kind").isin("clip", "thumbnail")).withColumn("path", F.concat(F.lit(prefix), F.col("source_key")))
    named = wanted.select("path").filter(F.col("path").isNotNull()).distinct()
    # Only objects that a scene names go on to the join that carries contents.
    stored = objects.join(named, "path", "left_semi").select("path", "length", "content").dropDuplicates(["path"])
    state = (
        F.when(F.col("path").isNull(), F.lit("unnamed")).when(F.col("length").isNull(), F.lit("missing"))
        .when(F.col("length") == 0, F.lit("empty")).otherwise(F.lit("found"))
    )
    return wanted.join(stored, "path", "left").select("risk_id", "kind", "relative_path", "path", state.alias("state"), "length", "content")


# Object keys of every event's clip and thumbnail.
MEDIA_KEYS_SQL = f"""
SELECT risk_id, replace(movie_path, '{config.MEDIA_PREFIX}', '') AS movie_key,
  replace(CASE WHEN starts_with(ltrim(thumbnail_path), '[') AND json_valid(thumbnail_path)
               THEN json_extract_string(thumbnail_path, '$[0]') ELSE thumbnail_path END,
          '{config.MEDIA_PREFIX}', '') AS thumbnail_key
FROM risk_events
"""

_CATALOG = f"""
SELECT relative_path, file_name,
  CASE WHEN regexp_matches(relative_path, '^map/[^/]+\\.png$') THEN 'map'
       WHEN regexp_matches(relative_path, '^movies/resize/[^/]+\\.mp4$') THEN 'clip'
       WHEN regexp_matches(relative_path, '^movies/[^/]+\\.jpg$') THEN 'thumbnail'
       WHEN regexp_matches(relative_path, '^movies/[^/]+\\.mp4$') THEN 'raw_clip' ELSE 'other' END AS kind,
  TRY_CAST(CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '^(.*)\\.[^.]*$', 1) ELSE file_name END
           AS BIGINT) AS risk_id,
  strftime(modification_time, '%Y-%m-%d %H:%M:%S') AS modified_at, length
FROM (
  SELECT *, CASE WHEN starts_with(path, '{config.OUTPUT_ROOT}/') THEN substr(path, {len(config.OUTPUT_ROOT) + 2})
                 ELSE path END AS relative_path,
    regexp_extract(path, '[^/]*$', 0) AS file_name
  FROM output_files
) o
"""

# Catalog of produced files.
ARTIFACT_CATALOG_SQL = _CATALOG

# Produced files that belong to no event or are empty.
STALE_OUTPUTS_SQL = f"""
SELECT relative_path, risk_id,
  CASE WHEN risk_id IS NULL OR risk_id NOT IN (SELECT risk_id FROM risk_events) THEN 'orphan' ELSE 'empty' END AS reason
FROM ({_CATALOG}) c
WHERE risk_id IS NULL OR risk_id NOT IN (SELECT risk_id FROM risk_events) OR length = 0
"""

"""Allow and block rules for URLs, matched through short hashes.

A rule names a host, with its subdomains, and the beginning of a path.  Each
URL is expanded into the host suffixes and path prefixes a rule could name,
as many as the rules have shapes; the expressions meet the rules on the first
four bytes of their SHA-256, full digests confirm the match, and the longest
rule decides.  Only hashes take part in the join, so lists of any size work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (after ``://``, A-Z lower-cased) and path of a URL; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.coalesce(F.when(start > 0, F.substring(url, start + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules given as (verdict, ``host/path``) as a table for ``judge_urls``."""
    rows = [F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")) for verdict, rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict of the longest rule that fits each page's URL.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``verdict`` and
    ``rule``, a lower-case host, a slash and the start of a path.  A rule fits
    its host and all subdomains.  Of rules of equal length the one with the
    longer host decides, then ``block`` over ``allow``.  Returns a row per page:
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict``, ``default`` where no rule fits.  A null URL or one without
    ``://`` has an empty host and path.  Other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = rules.where("rule IS NOT NULL").distinct().select(
        "verdict",
        "rule",
        F.sha2("rule", 256).alias("digest"),
        F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels"),
        (F.length("rule") - F.length(F.substring_index("rule", "/", 1))).alias("characters"),
    )
    # Label and path lengths are few however many rules there are.
    shapes = [tuple(r) for r in known.select("labels", "characters").distinct().collect()]
    if not shapes:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    labels = F.size(F.split("host", r"\."))
    fits = [
        F.when(
            (labels >= n) & (F.length("path") >= size),
            F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, size)),
        )
        for n, size in shapes
    ]
    places = pages.select("host", "path").distinct()
    expressions = places.withColumn("expression", F.explode(F.array_compact(F.array(*fits))))
    expressions = expressions.withColumn("found", F.sha2("expression", 256))
    short = lambda digest: F.substring(digest, 1, 8)
    hits = expressions.join(known, (short("found") == short("digest")) & (F.col("found") == F.col("digest")))
    rank = F.struct(F.length("rule"), "labels", (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")
    best = hits.groupBy("host", "path").agg(F.max(rank).alias("best")).select("host", "path", "best.rule", "best.verdict")
    return pages.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )

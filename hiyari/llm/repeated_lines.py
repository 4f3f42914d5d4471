"""Remove runs of lines that an earlier place of the corpus already holds.

Every line with a word gets an id, so a text is a sequence of line ids, and the
places of the corpus are put into a suffix array by prefix doubling: places
ranked by their first h lines are ranked by 2h lines from the pair of ranks at
the place and h lines on.  Neighbours in the array show how many lines they have
in common; places that share as many form an interval, whose first place in the
corpus stays while the run goes from all others.

A run counts from ``min_words`` words on.  As every line has a word, a run of
that many lines is always long enough, and longer runs are made of such ones.
So ranks need to look no further, whatever the length of a run.

Everything runs in Spark's own operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiyari.llm.components import saved
from hiyari.operators.ranking import prefix_sum

MIN_WORDS = 8
"""Shortest run that is removed: about a sentence, more than a heading or an import statement."""

UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"[{UNSPACED}]{{1,2}}|[\p{{L}}\p{{M}}\p{{N}}'’&&[^{UNSPACED}]]+"
"""A word; scripts without spaces count by two characters."""

WORD_CHARS = 20
"""A line with so many characters for each word asked for is long enough without a count."""

PLACE = ["doc_id", "digest", "n"]


def _repeated_places(texts: DataFrame, min_words: int) -> DataFrame:
    """Places whose line occurs elsewhere too.

    ``position`` counts all lines of a text, ``n`` those with a word; ``stretch``
    is equal for places that follow each other.
    """
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("position"), line.alias("line")))
    worded = F.filter(lines, lambda at: at["line"].rlike(r"[\p{L}\p{N}]"))
    counted = F.least(F.regexp_count("line", F.lit(WORD)), F.lit(min_words))
    words = F.when(F.length("line") >= WORD_CHARS * min_words, min_words).otherwise(counted).alias("words")
    lines = texts.select("doc_id", "digest", F.posexplode(worded).alias("n", "at")).select(*PLACE, "at.*")
    lines = saved(lines.select(*PLACE, "position", F.shiftrightunsigned(F.xxhash64("line"), 1).alias("line"), words))
    common = lines.groupBy("line").agg(F.count("*").alias("times")).where("times > 1")
    places = lines.join(common, "line", "left_semi").distinct()
    in_text = Window.partitionBy("doc_id", "digest").orderBy("n")
    return places.withColumn("stretch", F.col("n") - F.row_number().over(in_text))


def _suffix_array(places: DataFrame, depth: int) -> DataFrame:
    """``place``, ``rank`` (how many places have next ``depth`` lines that come before) and those lines as ``run``."""
    ahead = Window.partitionBy("doc_id", "digest", "stretch").orderBy("n")
    run = F.collect_list(F.struct("line", "words")).over(ahead.rangeBetween(0, depth - 1))
    ranked, known = places.withColumn("rank", F.col("line")), 1
    while known < depth:
        following = F.coalesce(F.max("rank").over(ahead.rangeBetween(known, known)), F.lit(-1).cast("long"))
        pairs = ranked.withColumn("following", following)
        sizes = pairs.groupBy("rank", "following").agg(F.count("*").alias("size"))
        ranks = prefix_sum(sizes, [], [F.col("rank"), F.col("following")], "size", "smaller")
        ranked = saved(pairs.join(ranks.drop("size"), ["rank", "following"]).drop("rank", "following").withColumnRenamed("smaller", "rank"))
        known *= 2
    positions = F.collect_list("position").over(ahead.rangeBetween(0, depth - 1)).alias("positions")
    return ranked.select(*PLACE, positions, "rank", run.alias("run")).select(F.struct(*PLACE, "positions").alias("place"), "rank", "run")


def _common_lines(a: Column, b: Column) -> Column:
    """How many lines two runs have in common from their start."""
    differs = F.zip_with(a["line"], b["line"], lambda x, y: ~x.eqNullSafe(y))
    first = F.array_position(differs, True)
    return F.when(first > 0, first - 1).otherwise(F.size(a)).cast("int")


def _long_enough(run: Column, lines: Column, min_words: int) -> Column:
    return F.aggregate(F.slice(run["words"], 1, lines), F.lit(0), lambda total, words: total + words) >= min_words


def repeated_runs(texts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``place`` and ``lines``: runs of ``min_words`` words or more that an earlier place holds.

    A place is a struct of ``doc_id``, ``digest``, the number of lines with a
    word before it in the text, and the ``positions`` of the lines from there
    on.  Runs longer than the ranks look come as several that overlap.
    """
    depth = 1 << (min_words - 1).bit_length()
    array = saved(_suffix_array(_repeated_places(texts, min_words), depth).where(_long_enough(F.col("run"), F.size("run"), min_words)))
    heads = saved(array.groupBy("rank").agg(F.min("place").alias("place"), F.first("run").alias("run")))
    copies = array.join(heads.select("rank", F.col("place").alias("head")), "rank").where("place > head")

    # Places with equal runs are one entry here; its neighbour is the next rank in use.
    numbered = saved(prefix_sum(heads.withColumn("one", F.lit(1)), [], [F.col("rank")], "one", "entry").select("entry", "place", "run"))
    following = numbered.select((F.col("entry") - 1).alias("entry"), F.col("place").alias("other"), F.col("run").alias("other_run"))
    common = _common_lines(F.col("run"), F.col("other_run"))
    neighbours = numbered.join(following, "entry").select("place", "other", "run", common.alias("common")).where("common > 0")
    lengths = F.filter(F.sequence(F.lit(1), F.col("common")), lambda lines: _long_enough(F.col("run"), lines, min_words))
    interval = F.xxhash64("lines", F.slice(F.col("run")["line"], 1, F.col("lines"))).alias("interval")
    intervals = neighbours.select("place", "other", "run", F.explode(lengths).alias("lines")).select("place", "other", "lines", interval)
    shared = saved(intervals.select(F.explode(F.array("place", "other")).alias("place"), "lines", "interval").distinct())
    firsts = shared.groupBy("interval").agg(F.min("place").alias("head"))
    partial = shared.join(firsts, "interval").where("place > head").groupBy("place").agg(F.max("lines").alias("lines"))
    return copies.select("place", F.size("run").alias("lines")).union(partial)


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the lines of runs that an earlier place already holds.

    Places are ordered by ``doc_id`` (null first), then by position.  A run has
    ``min_words`` words or more; lines without a word (blank ones, rules,
    brackets) neither end it nor are removed.  All columns and rows stay; a text
    that loses every line is empty, a null text stays null.  Rows equal in id
    and text count as one and are treated alike.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id"), F.col("text"), F.xxhash64("text").alias("digest"))
    runs = repeated_runs(keyed.select("doc_id", "digest", "text"), min_words)
    lines = F.explode(F.slice("place.positions", 1, F.col("lines"))).alias("position")
    gone = runs.select(F.col("place.doc_id").alias("id"), F.col("place.digest").alias("of"), lines)
    gone = gone.groupBy("id", "of").agg(F.collect_set("position").alias("gone"))
    whole = keyed.select(F.col("row").dropFields("text").alias("row"), "doc_id", "digest", F.split("text", "\n").alias("lines"))
    joined = whole.join(gone, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of")), "left")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("gone", F.array().cast("array<int>")))
    text = F.when(F.col("lines").isNotNull(), F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    return joined.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))

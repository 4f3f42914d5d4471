"""Find licence texts and notices in documents.

Lines and whole short texts are normalised to lower-case words and compared
with templates by the Dice coefficient over their distinct word pairs.  The
coefficient bounds how far two sizes may differ, so a unit whose size fits no
template is left out before its pairs are looked at, and only pairs that a
template holds leave the first join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_DICE = 0.8

TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
}
"""Standard notices and opening paragraphs by SPDX identifier."""


def normalised(text: Column) -> Column:
    """Lower-case words with one space between, punctuation left out."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def word_pairs(words: Column) -> Column:
    """Distinct pairs of neighbouring words of a normalised text."""
    ahead = F.split(F.regexp_replace(words, r"^[^ ]* ?", ""), " ")
    pairs = F.zip_with(F.split(words, " "), ahead, lambda a, b: F.when(b != "", F.concat_ws(" ", a, b)))
    return F.array_distinct(F.array_compact(pairs))


def template_table(spark: SparkSession, templates: dict[str, list[str]]) -> DataFrame:
    """Templates as a table with ``licence`` and ``template``."""
    rows = [F.struct(F.lit(name).alias("licence"), F.lit(text).alias("template")) for name, texts in templates.items() for text in texts]
    return spark.range(1).select(F.inline(F.array(*rows)))


def find_licences(docs: DataFrame, templates: DataFrame, min_dice: float = MIN_DICE) -> DataFrame:
    """Licences that a line, or the whole of a text, resembles.

    Returns a row per document and licence found: ``doc_id``, ``licence``,
    ``similarity`` (the best Dice coefficient) and ``place``, the line from 1
    on, or 0 for the whole text.  A null or empty text has none; rows with one
    id are one document.  Other columns are ignored.
    """
    known = templates.select("licence", "template", F.explode(word_pairs(normalised(F.col("template")))).alias("pair"))
    sizes = known.groupBy("licence", "template").agg(F.count("*").alias("template_size"))
    known = known.join(sizes, ["licence", "template"])
    # A Dice coefficient of d needs sizes within a factor of (2 - d) / d.
    factor = (2 - min_dice) / min_dice
    shortest, longest = (x or 0 for x in sizes.agg(F.min("template_size"), F.max("template_size")).first())

    parts = F.transform(F.concat(F.array("text"), F.split("text", "\n")), normalised)
    units = docs.select("doc_id", F.posexplode(parts).alias("place", "words")).select("doc_id", "place", word_pairs(F.col("words")).alias("pairs"))
    units = units.withColumn("size", F.size("pairs")).where(F.col("size").between(shortest / factor, longest * factor))
    pairs = units.select("doc_id", "place", "size", F.explode("pairs").alias("pair"))
    near = F.col("size").between(F.col("template_size") / factor, F.col("template_size") * factor)
    common = pairs.join(known, "pair").where(near).groupBy("doc_id", "place", "size", "licence", "template", "template_size")
    dice = 2 * F.count("*") / (F.col("size") + F.col("template_size"))
    found = common.agg(dice.alias("similarity")).where(F.col("similarity") >= min_dice)
    best = F.max(F.struct("similarity", (-F.col("place")).alias("place"))).alias("best")
    return found.groupBy("doc_id", "licence").agg(best).select("doc_id", "licence", "best.similarity", (-F.col("best.place")).alias("place"))

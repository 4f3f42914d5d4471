"""One function per corpus job: ``(spark, folder)`` to the job's whole result.

``folder`` holds the Parquet tables ``documents``, ``pages`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiyari.llm import decontamination, language_id, language_model, licences, near_duplicates, packing, phrases, quality, repeated_lines, repeats, url_rules


URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 13 words that an earlier document holds, as counts and a digest."""
    kept = repeats.remove_repeats(_read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.quality_verdicts(_read(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document by a model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(_read(spark, folder, "documents"), held_out)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document under a shingle similarity of 75 percent."""
    return near_duplicates.near_duplicates(_read(spark, folder, "documents"))


def url_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of ``URL_RULES`` on every page."""
    return url_rules.judge_urls(_read(spark, folder, "pages"), url_rules.rule_table(spark, URL_RULES))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences found in each document."""
    return licences.find_licences(_read(spark, folder, "documents"), licences.template_table(spark, licences.TEMPLATES))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without runs of lines that an earlier document or place already holds."""
    return repeated_lines.remove_repeated_lines(_read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all tokenized documents and their place in sequences of 2,048 ids, with a checksum of their ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_texts(_read(spark, folder, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items they hold."""
    return decontamination.find_contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by a model learned from a sample of three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return language_id.identify_languages(_read(spark, folder, "documents"), held_out)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of two and three words in each language of the documents."""
    return phrases.mine_phrases(_read(spark, folder, "documents"))

"""Prepare a corpus for training: from raw documents to packed token sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder) and
returns the documents it keeps with their columns; the last returns packed
pieces.  ``run`` writes every stage's result and reads it back, so a stage
starts from a table and not from the work before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiyari.llm.components import saved
from hiyari.llm.decontamination import find_contamination
from hiyari.llm.near_duplicates import near_duplicates
from hiyari.llm.packing import pack_texts
from hiyari.llm.quality import quality_verdicts
from hiyari.llm.repeated_lines import remove_repeated_lines


def _with_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``docs`` whose id is (``left_semi``) or is not (``left_anti``) among ``ids``; null matches null."""
    ids = ids.select(F.col("doc_id").alias("listed")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["listed"]), how)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return _with_ids(docs, quality_verdicts(docs).where("kept"), "left_semi")


def remove_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without repeated runs of lines; one that has no word left goes."""
    return remove_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return _with_ids(docs, near_duplicates(docs).where("component_id <=> doc_id"), "left_semi")


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _with_ids(docs, find_contamination(docs, benchmark), "left_anti")


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the tokenized documents and their place in sequences."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_texts),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed sequences of the ``documents`` table in ``folder`` after every stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder))
    return docs

"""Reviewer CSV files: encoding detection, decoding and record splitting.

Input is a listing of files with their bytes, as ``spark.read.format("binaryFile")``
returns them (``path``, ``modification_time``, ``length``, ``content``).

* The encoding is detected with Spark expressions: a UTF-8 byte-order mark,
  else valid UTF-8, else Windows Shift-JIS (``windows-31j``).
* Bytes are decoded with Spark's ``decode`` (the session must allow legacy
  Java charsets, see ``hiyari.session``).
* Records are split by a small Arrow-batched helper: CSV fields may hold
  quoted commas, newlines and doubled quotes, which no column expression
  parses.  Each file is parsed inside the task that holds it.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOM = bytes([0xEF, 0xBB, 0xBF])
SHIFT_JIS = "windows-31j"

RECORD_SCHEMA = "path string, record_no int, n_fields int, fields array<string>"


def with_encoding(files: DataFrame) -> DataFrame:
    """Add ``encoding``: 'utf-8-bom', 'utf-8' or 'windows-31j'."""
    head = F.substring("content", 1, 3)
    valid_utf8 = F.is_valid_utf8(F.col("content").cast("string"))
    return files.withColumn(
        "encoding",
        F.when(head == F.lit(BOM), F.lit("utf-8-bom")).when(valid_utf8, F.lit("utf-8")).otherwise(F.lit(SHIFT_JIS)),
    )


def decoded_text(files: DataFrame) -> DataFrame:
    """Add ``text``: the file's characters, byte-order mark removed."""
    without_bom = F.expr("substring(content, 4)")
    text = (
        F.when(F.col("encoding") == "utf-8-bom", F.decode(without_bom, "UTF-8"))
        .when(F.col("encoding") == "utf-8", F.decode(F.col("content"), "UTF-8"))
        .otherwise(F.decode(F.col("content"), SHIFT_JIS))
    )
    return with_encoding(files).withColumn("text", text)


def _split_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(2**31 - 1)  # comments may be of any length
    for batch in batches:
        for path, text in zip(batch["path"], batch["text"]):
            if text is None:
                continue
            records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
            yield pd.DataFrame({
                "path": [path] * len(records), "record_no": range(len(records)),
                "n_fields": [len(r) for r in records], "fields": records,
            })


def csv_records(files: DataFrame) -> DataFrame:
    """One row per CSV record of every file: record 0 is the header, then data records in file order."""
    text = decoded_text(files).select("path", "text")
    return text.mapInPandas(_split_records, RECORD_SCHEMA)

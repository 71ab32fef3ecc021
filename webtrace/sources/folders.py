"""Live record locations: a folder of exported record files, or an artifact-store prefix.

The jobs in ``webtrace.plans`` read Parquet exports of these inputs; the readers here take the same
inputs where they are produced, so the same operators run on them:

* a folder of record files is read whole-file (``wholetext``), one row per direct child named
  ``*.json``, giving the ``(path, body)`` shape of the ``record_files`` table;
* an artifact-store prefix ``<prefix>/<session>/<step>/action.json`` is read as a binary-file
  listing, the shape of the ``step_files`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from webtrace.sources import artifacts, records

STORE_SCHEMES = ("s3://", "s3a://")
STORE = "store"
FILES = "files"


def scan_record_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Direct children of ``folder`` named ``*.json`` (case-sensitive) as ``(path, body)`` rows.

    A missing folder, or one without such files, gives no rows.
    """
    try:
        text = spark.read.text(f"{folder.rstrip('/')}/*.json", wholetext=True)
    except AnalysisException:
        return spark.createDataFrame([], "path string, body string")
    return text.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))


def scan_step_actions(spark: SparkSession, prefix: str) -> DataFrame:
    """``<prefix>/<session>/<step>/action.json`` files as a binary-file listing (no rows when none)."""
    root = "s3a://" + prefix[len("s3://"):] if prefix.startswith("s3://") else prefix
    try:
        return artifacts.scan_store(spark, root, glob="*/*/action.json")
    except AnalysisException:
        return spark.createDataFrame([], "path string, modificationTime timestamp, length bigint, content binary")


def read_records(spark: SparkSession, location: str, layout: str | None = None) -> DataFrame:
    """Valid step records (``RECORD_SCHEMA`` columns) from ``location``.

    ``layout`` is ``'store'`` (one ``action.json`` record per step under the prefix) or ``'files'``
    (a folder of JSON-list record files); by default an ``s3://`` or ``s3a://`` location is a store
    and anything else a folder. Invalid records and unreadable files are skipped, as the loaders'
    reports count them; a missing location gives no records.
    """
    if layout is None:
        layout = STORE if location.startswith(STORE_SCHEMES) else FILES
    if layout == STORE:
        return records.read_step_records(scan_step_actions(spark, location))
    if layout == FILES:
        return records.read_record_files(scan_record_folder(spark, location))
    raise ValueError(f"unknown layout {layout!r}: expected {STORE!r} or {FILES!r}")

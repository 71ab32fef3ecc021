"""Writers: JSON-lines training files, statistics, record and quarantine tables, artifact stores.

Every writer is a distributed DataFrame write; nothing is gathered on the driver. Writers never
remove data: a target that already exists is an error (Spark's ``errorifexists`` mode) unless the
caller asks for ``append``, so a mistyped output path cannot wipe a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtrace.session import shuffle_partitions


def write_lines(lines: DataFrame, path: str, column: str = "line", mode: str = "errorifexists",
                compression: str | None = None) -> None:
    """One UTF-8 text line per row (JSON objects for ``.jsonl`` output)."""
    w = lines.select(F.col(column).alias("value")).write.mode(mode)
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def write_stats(stats_json: DataFrame, path: str) -> None:
    """The statistics document as one JSON line; an empty frame (no records) writes nothing."""
    if stats_json.isEmpty():
        return
    # One row: a single output file holds the whole document.
    stats_json.coalesce(1).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Parquet table, optionally partitioned (e.g. by session for per-session pruning)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


# Folders of a table written by session: a fixed count, however many sessions there are.
SESSION_BUCKETS = 1024


def write_by_session(df: DataFrame, path: str, buckets: int = SESSION_BUCKETS, order: tuple[str, ...] = ("step_id",),
                     mode: str = "errorifexists") -> None:
    """Parquet partitioned by a hash bucket of ``session_id`` (``session_bucket=<n>``), rows sorted by
    session and then ``order`` inside each file.

    Every session's rows sit in one folder, next to each other, so reading, rewriting or deleting a
    session touches one folder and Parquet min/max statistics narrow it to a few row groups. The
    folder count stays at ``buckets`` however many sessions there are (one folder per session would
    mean millions of folders and small files). Rows are range-partitioned on (bucket, session,
    order), so a hot session is split over several writing tasks instead of one.
    """
    bucket = F.pmod(F.xxhash64(F.col("session_id")), F.lit(buckets)).cast("int")
    keys = ["session_bucket", "session_id", *order]
    n_tasks = shuffle_partitions(df.sparkSession)
    (df.withColumn("session_bucket", bucket)
     .repartitionByRange(n_tasks, *keys).sortWithinPartitions(*keys)
     .write.mode(mode).partitionBy("session_bucket").parquet(path))


def write_artifacts(artifacts: DataFrame, path: str) -> None:
    """Artifact rows (session_id, step_id, name, path, content, length) grouped by session
    (``write_by_session``)."""
    write_by_session(artifacts, path, order=("step_id", "name"))

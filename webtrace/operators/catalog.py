"""Artifact-store catalogue operations expressed as joins over the file listing.

Existence checks are semi/anti joins of requested keys against stored paths; deletes are anti joins
that produce the listing to rewrite. Listings are ranked with ``ordered_scan`` (no global window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtrace.functions.urls import to_s3a
from webtrace.operators.ordering import ordered_scan
from webtrace.sources.artifacts import file_name, session_of, step_of


def requested_keys(steps: DataFrame) -> DataFrame:
    """Distinct non-empty HTML and screenshot paths recorded by steps: key (as recorded)."""
    keys = steps.select(F.explode(F.array("obs_html_gz_path", "screenshot_webp_path")).alias("key"))
    return keys.where(F.col("key").isNotNull() & (F.col("key") != "")).distinct()


def artifact_exists(keys: DataFrame, files: DataFrame) -> DataFrame:
    """(key, exists): whether the store has exactly the key's path (s3:// read as s3a://)."""
    stored = files.select(F.col("path").alias("_stored")).distinct()
    lookup = keys.withColumn("_probe", to_s3a(F.col("key")))
    joined = lookup.join(stored, lookup["_probe"] == stored["_stored"], "left")
    return joined.select("key", F.col("_stored").isNotNull().alias("exists"))


def read_artifacts(keys: DataFrame, files: DataFrame, bucket: str) -> DataFrame:
    """(key, status, length, content) for requested keys: the stored bytes of each key's path (s3:// read as s3a://).

    A key outside ``s3://<bucket>/`` is 'invalid', one that the store lacks 'not_found', others 'ok'. Only the
    requested files' contents travel to the join; the keys are broadcast when Spark's size estimate allows.
    """
    inside = F.col("key").startswith(f"s3://{bucket}/")
    stored = files.select(F.col("path").alias("_probe"), "content", F.lit(True).alias("_found"))
    joined = keys.select("key", F.when(inside, to_s3a(F.col("key"))).alias("_probe")).join(stored, "_probe", "left")
    status = F.when(F.col("_found"), "ok").when(F.col("_probe").isNull(), "invalid").otherwise("not_found")
    return joined.select("key", status.alias("status"), F.octet_length("content").cast("long").alias("length"), "content")


def missing_screenshots(steps: DataFrame, files: DataFrame) -> DataFrame:
    """Keys on one side only: recorded screenshot paths without a file ('recorded_missing') and
    stored screenshots no step refers to ('stored_unreferenced')."""
    recorded = (steps.select(to_s3a(F.col("screenshot_webp_path")).alias("key"))
                .where(F.col("key").isNotNull() & (F.col("key") != "")).distinct())
    name = file_name(F.col("path"))
    stored = (files.where((name == "screenshot.png") | name.endswith("_screenshot.webp"))
              .select(F.col("path").alias("key")).distinct())
    a = recorded.withColumn("r", F.lit(True))
    b = stored.withColumn("s", F.lit(True))
    j = a.join(b, "key", "full_outer")
    return j.where(F.col("r").isNull() | F.col("s").isNull()).select(
        "key", F.when(F.col("s").isNull(), F.lit("recorded_missing")).otherwise(F.lit("stored_unreferenced"))
        .alias("side"))


def without_sessions(files: DataFrame, sessions: DataFrame) -> DataFrame:
    """Listing rows whose session segment is not in ``sessions`` (column session_id)."""
    keyed = files.withColumn("_session", session_of(F.col("path")))
    drop = sessions.select(F.col("session_id").alias("_session")).distinct()
    return keyed.join(drop, "_session", "left_anti").drop("_session")


def without_steps(files: DataFrame, steps: DataFrame) -> DataFrame:
    """Listing rows whose (session, step) segments are not a pair in ``steps``."""
    keyed = (files.withColumn("_session", session_of(F.col("path")))
             .withColumn("_step", step_of(F.col("path"))))
    drop = steps.select(F.col("session_id").alias("_session"), F.col("step_id").alias("_step")).distinct()
    return keyed.join(drop, ["_session", "_step"], "left_anti").drop("_session", "_step")


def list_sessions(files: DataFrame, prefix: str | None = None) -> DataFrame:
    """Distinct stored sessions (optionally those starting with ``prefix``) with their 1-based rank
    in binary order."""
    s = files.select(session_of(F.col("path")).alias("session_id")).distinct()
    if prefix:
        s = s.where(F.col("session_id").startswith(prefix))
    ranked = ordered_scan(s, [], [F.col("session_id").asc()], rank_col="position")
    return ranked.select("session_id", F.col("position").cast("bigint"))


def list_steps(files: DataFrame) -> DataFrame:
    """Distinct stored (session_id, step_id) with the step's 1-based rank within its session."""
    s = files.select(session_of(F.col("path")).alias("session_id"), step_of(F.col("path")).alias("step_id")).distinct()
    ranked = ordered_scan(s, ["session_id"], [F.col("step_id").asc()], rank_col="position")
    return ranked.select("session_id", "step_id", F.col("position").cast("bigint"))

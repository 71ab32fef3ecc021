"""The artifact store as a table: one row per stored file under ``.../<session>/<step>/<name>``.

The store is read as a binary-file listing (``path, length, modificationTime, content``), the shape
``spark.read.format("binaryFile")`` returns for a folder tree, so a Parquet export of a listing and a
live folder scan feed the same operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrace.functions.binary import gunzip, utf8_text


# Component kinds and the file names that hold them.
HTML = "html"
SCREENSHOT = "screenshot"
ACTION = "action"
METADATA = "metadata"
COMPONENTS = [HTML, SCREENSHOT, ACTION, METADATA]


def scan_store(spark: SparkSession, root: str, glob: str = "*/*/*") -> DataFrame:
    """List a folder tree of step artifacts as (path, length, modificationTime, content)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "false")
            .load(f"{root.rstrip('/')}/{glob}"))


def _segment(path, from_end: int) -> Column:
    """Path segment counted from the end (1 = file name); null when the path is shorter."""
    return F.try_element_at(F.split(_c(path), "/"), F.lit(-from_end))


def file_name(path) -> Column:
    return _segment(path, 1)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def session_of(path) -> Column:
    """Path segment two levels above the file name."""
    return _segment(path, 3)


def step_of(path) -> Column:
    """Path segment directly above the file name."""
    return _segment(path, 2)


def component_of(name) -> Column:
    """Component a file name holds (null for stray files)."""
    n = _c(name)
    return (F.when((n == "observation.html") | n.endswith("_page.html.gz"), F.lit(HTML))
            .when((n == "screenshot.png") | n.endswith("_screenshot.webp"), F.lit(SCREENSHOT))
            .when((n == "action.json") | n.endswith("_action.json"), F.lit(ACTION))
            .when(n == "metadata.json", F.lit(METADATA)))


def with_keys(files: DataFrame) -> DataFrame:
    """Add session_id, step_id, name and component to a file listing."""
    return (files
            .withColumn("name", file_name("path"))
            .withColumn("session_id", session_of("path"))
            .withColumn("step_id", step_of("path"))
            .withColumn("component", component_of(F.col("name"))))


def html_text(name, content) -> Column:
    """UTF-8 text of an HTML artifact, gunzipped when the name ends '.gz'; null if undecodable."""
    n, c = _c(name), _c(content)
    raw = F.when(n.endswith(".gz"), gunzip(F.when(n.endswith(".gz"), c))).otherwise(c)
    return utf8_text(raw)


def json_text(content) -> Column:
    """File text when it is valid UTF-8 and parses as JSON, else null."""
    t = utf8_text(_c(content))
    return F.when(F.try_parse_json(t).isNotNull(), t)


# Most extra HTML-file paths (beyond the first per step) dropped through a broadcast anti join.
# 1e6 paths of about 150 bytes stay near 150 MB; beyond it pages are deduplicated by a shuffle.
MAX_BROADCAST_EXTRA_PATHS = 1_000_000


def step_html(files: DataFrame, max_broadcast_extra: int = MAX_BROADCAST_EXTRA_PATHS) -> DataFrame:
    """One row per step that has an HTML file: (session_id, step_id, html).

    Only HTML files are read. A step with several HTML files keeps the one with the greatest path,
    so the result is one row per step whatever the store holds. Which paths lose is decided on
    paths alone (a narrow aggregation); pages are then decoded where they were read, without
    shuffling them: when no step has a second HTML file nothing more is done, and a counted set of
    losing paths up to ``max_broadcast_extra`` is broadcast and anti-joined. Only a store with more
    extra files than that falls back to picking per step with a shuffle of the pages.
    """
    keyed = with_keys(files.select("path", "content")).where(F.col("component") == HTML)
    decoded = keyed.select("session_id", "step_id", "path", html_text(F.col("name"), F.col("content")).alias("html"))
    per_step = keyed.groupBy("session_id", "step_id").agg(
        F.max("path").alias("_keep"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    # Extra files beyond the first of each step: one number from a narrow aggregation of paths.
    n_extra = per_step.agg(F.sum(F.col("_n") - 1)).first()[0] or 0
    if n_extra == 0:
        return decoded.select("session_id", "step_id", "html")
    if n_extra <= max_broadcast_extra:
        losers = (keyed.select("session_id", "step_id", "path").join(per_step, ["session_id", "step_id"])
                  .where(F.col("path") != F.col("_keep")).select("path"))
        return decoded.join(F.broadcast(losers), "path", "left_anti").select("session_id", "step_id", "html")
    return decoded.groupBy("session_id", "step_id").agg(F.max_by("html", "path").alias("html"))


def assemble_step_artifacts(files: DataFrame) -> DataFrame:
    """One row per (session_id, step_id) with at least one component.

    html is UTF-8 text (gunzipped for '.gz'), screenshot the raw bytes, action and metadata the file
    text when it parses as JSON. Missing or undecodable components are null; the others are kept.
    """
    keyed = with_keys(files.select("path", "content")).where(F.col("component").isNotNull())
    comp = F.col("component")
    value_html = F.when(comp == HTML, html_text(F.col("name"), F.col("content")))
    value_json = F.when(comp.isin(ACTION, METADATA), json_text(F.col("content")))
    values = keyed.select(
        "session_id", "step_id", "path", "component",
        value_html.alias("v_html"),
        F.when(comp == SCREENSHOT, F.col("content")).alias("v_shot"),
        value_json.alias("v_json"))
    return (values.groupBy("session_id", "step_id").agg(
        F.max_by(F.col("v_html"), F.when(comp == HTML, F.col("path"))).alias("html"),
        F.max_by(F.col("v_shot"), F.when(comp == SCREENSHOT, F.col("path"))).alias("screenshot"),
        F.max_by(F.col("v_json"), F.when(comp == ACTION, F.col("path"))).alias("action"),
        F.max_by(F.col("v_json"), F.when(comp == METADATA, F.col("path"))).alias("metadata"),
    ))

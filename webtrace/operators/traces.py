"""Agent-run data: captured steps, session traces and session results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtrace.functions.binary import utf8_text
from webtrace.functions.text import non_empty, nullif_empty
from webtrace.functions.timeparse import iso_utc
from webtrace.operators.steps import artifact_path

NO_SUMMARY = "Task execution did not complete or summary unavailable."
# Result statuses.
COMPLETED = "completed_by_agent"
FAILED = "failed_by_agent_error"
MAX_STEPS = "failed_agent_max_steps"
NO_STATUS = "completed_agent_run_no_status"
CREATION_FAILED = "failed_session_creation"
EXECUTION_FAILED = "failed_task_execution_wrapper"
UNKNOWN = "unknown"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_b64(text) -> Column:
    """Bytes of base64 text; null when null or not base64."""
    return F.try_to_binary(_col(text), F.lit("base64"))


def decode_b64_text(text) -> Column:
    """UTF-8 text of base64 text; null when not base64 or not UTF-8."""
    return utf8_text(decode_b64(text))


def classify_status(agent_status) -> Column:
    """Raw agent status -> result status (tests in order: complete, fail, max_step)."""
    raw = _col(agent_status)
    s = F.replace(F.lower(raw), F.lit(" "), F.lit("_"))
    return (F.when(~non_empty(raw), F.lit(NO_STATUS))
            .when(s.contains("complete"), F.lit(COMPLETED))
            .when(s.contains("fail"), F.lit(FAILED))
            .when(s.contains("max_step"), F.lit(MAX_STEPS))
            .otherwise(F.concat(F.lit("agent_status_"), s)))


def session_summary(final_answer, status_message) -> Column:
    return F.coalesce(nullif_empty(_col(final_answer)), nullif_empty(_col(status_message)), F.lit(NO_SUMMARY))


def result_status(session_id, error, agent_status) -> Column:
    """Creation failure, execution failure, or the classified agent status."""
    return (F.when(_col(session_id).isNull(), F.lit(CREATION_FAILED))
            .when(non_empty(_col(error)) & _col(agent_status).isNull(), F.lit(EXECUTION_FAILED))
            .otherwise(classify_status(agent_status)))


def project_captured_steps(captures: DataFrame) -> DataFrame:
    """Presence flags and action count per distinct capture row."""
    return captures.distinct().select(
        "session_id", "step_number_capture",
        F.json_array_length(F.col("model_actions_raw")).cast("int").alias("n_actions"),
        non_empty(F.col("html_snapshot_b64")).alias("has_html"),
        non_empty(F.col("png_snapshot_b64")).alias("has_png"),
        F.col("hook_error").isNotNull().alias("failed"))


def decode_snapshots(captures: DataFrame) -> DataFrame:
    return captures.distinct().select(
        "session_id", "step_number_capture",
        decode_b64_text(F.col("html_snapshot_b64")).alias("html"),
        decode_b64(F.col("png_snapshot_b64")).alias("png"))


def assemble_steps(captures: DataFrame, base: str = "", capture_html: bool = True,
                   capture_screenshot: bool = True) -> DataFrame:
    """Collected-step rows from captured agent steps; a path is set only for present content."""
    c = captures.distinct().where(F.col("step_number_capture").isNotNull())
    step_id = F.concat(F.col("session_id"), F.lit("-"), F.col("step_number_capture").cast("string"))
    c = c.withColumn("step_id", step_id)
    html = decode_b64_text(F.col("html_snapshot_b64"))
    png = decode_b64(F.col("png_snapshot_b64"))
    html_name = F.concat(F.col("step_id"), F.lit("_page.html.gz"))
    shot_name = F.concat(F.col("step_id"), F.lit("_screenshot.webp"))
    html_path = artifact_path(base, F.col("session_id"), F.col("step_id"), html_name)
    shot_path = artifact_path(base, F.col("session_id"), F.col("step_id"), shot_name)
    return c.select(
        "step_id", "session_id", "url", iso_utc(F.col("captured_at")).alias("ts"),
        (F.when(F.coalesce(F.length(html), F.lit(0)) > 0, html_path) if capture_html else F.lit(None))
        .cast("string").alias("obs_html_gz_path"),
        (F.when(F.coalesce(F.length(png), F.lit(0)) > 0, shot_path) if capture_screenshot else F.lit(None))
        .cast("string").alias("screenshot_webp_path"))


def step_artifacts(captures: DataFrame) -> DataFrame:
    """One row per present, non-empty component of each capture: session_id, step_id, name, path,
    content (bytes), length."""
    c = captures.distinct().where(F.col("step_number_capture").isNotNull())
    c = c.withColumn("step_id", F.concat(F.col("session_id"), F.lit("-"), F.col("step_number_capture").cast("string")))
    comps = F.array(
        F.struct(F.lit("observation.html").alias("name"), F.encode(decode_b64_text(F.col("html_snapshot_b64")), "UTF-8")
                 .alias("content")),
        F.struct(F.lit("screenshot.png").alias("name"), decode_b64(F.col("png_snapshot_b64")).alias("content")),
        F.struct(F.lit("action.json").alias("name"), F.encode(F.col("model_actions_raw"), "UTF-8").alias("content")))
    present = F.filter(comps, lambda x: F.coalesce(F.octet_length(x["content"]), F.lit(0)) > 0)
    return (c.select("session_id", "step_id", F.explode(present).alias("a"))
            .select("session_id", "step_id", F.col("a.name").alias("name"),
                    F.concat_ws("/", "session_id", "step_id", F.col("a.name")).alias("path"),
                    F.col("a.content").alias("content"),
                    F.octet_length("a.content").cast("bigint").alias("length")))


def _first_capture_url(captures: DataFrame) -> DataFrame:
    """Per session: url of the first capture (step number nulls last, then capture time) and the
    number of distinct capture rows."""
    d = captures.distinct()
    order_key = F.struct(F.col("step_number_capture").isNull().alias("nn"), F.col("step_number_capture"),
                         F.col("captured_at"))
    return d.groupBy("session_id").agg(F.min_by("url", order_key).alias("first_url"),
                                       F.count(F.lit(1)).alias("n_captures"))


def _needs_nav(start_url: Column, first_url: Column) -> Column:
    return start_url.isNotNull() & (first_url.isNull() | (start_url != first_url))


def session_results(outcomes: DataFrame, captures: DataFrame) -> DataFrame:
    """Per attempt: status, summary, error and trace length (distinct captures + navigation entry)."""
    per_session = _first_capture_url(captures)
    joined = outcomes.join(per_session, "session_id", "left")
    trace_length = F.when(F.col("session_id").isNull(), F.lit(0)).otherwise(
        F.coalesce(F.col("n_captures"), F.lit(0))
        + _needs_nav(F.col("start_url"), F.col("first_url")).cast("int")).cast("int")
    return joined.select(
        "attempt_id", "run_id", "session_id",
        result_status(F.col("session_id"), F.col("error"), F.col("agent_status")).alias("status"),
        session_summary(F.col("final_answer"), F.col("status_message")).alias("summary"),
        "error", trace_length.alias("trace_length"))


def merge_session_results(outcomes: DataFrame) -> DataFrame:
    """One result per attempt: defaults (unknown, no error) overwritten by the outcome values."""
    status = result_status(F.col("session_id"), F.col("error"), F.col("agent_status"))
    from_outcome = F.col("session_id").isNotNull() & ~(non_empty(F.col("error")) & F.col("agent_status").isNull())
    return outcomes.select(
        "attempt_id", "session_id", F.coalesce(status, F.lit(UNKNOWN)).alias("status"), "error",
        F.when(from_outcome, F.col("final_url")).alias("final_url"),
        F.when(from_outcome, F.col("final_page_title")).alias("final_page_title"))


TRACE_ENTRY = "struct<position:int,step_type:string,step_number:int,url:string,hook_error:string>"


def assemble_traces(outcomes: DataFrame, captures: DataFrame) -> DataFrame:
    """Per created session: ordered trace with an optional leading manual-navigation entry.

    Captures are grouped per session (sessions are capped at the agent's step limit), sorted by step
    number (nulls last) then capture time, and numbered from 1, or from 2 after a navigation entry.
    """
    sessions = (outcomes.where(F.col("session_id").isNotNull())
                .groupBy("session_id").agg(F.max_by("start_url", "finished_at").alias("start_url")))
    entries = captures.distinct().groupBy("session_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("step_number_capture").isNull().alias("nn"), F.col("step_number_capture").alias("step_number"),
        F.col("captured_at"), F.col("url"), F.col("hook_error")))).alias("caps"))
    j = sessions.join(entries, "session_id", "left")
    caps = F.coalesce(F.col("caps"), F.array().cast("array<struct<nn:boolean,step_number:int,captured_at:timestamp,"
                                                    "url:string,hook_error:string>>"))
    first_url = F.element_at(caps, 1)["url"]
    nav = _needs_nav(F.col("start_url"), F.when(F.size(caps) > 0, first_url))
    agent = F.transform(caps, lambda c, i: F.struct(
        (i + 1).cast("int").alias("position"), F.lit("agent_step").alias("step_type"),
        c["step_number"].cast("int").alias("step_number"), c["url"].alias("url"), c["hook_error"].alias("hook_error")))
    nav_entry = F.array(F.struct(F.lit(0).cast("int").alias("position"), F.lit("manual_navigation").alias("step_type"),
                                 F.lit(None).cast("int").alias("step_number"), F.col("start_url").alias("url"),
                                 F.lit(None).cast("string").alias("hook_error")))
    trace = F.when(nav, F.concat(nav_entry, agent)).otherwise(agent)
    return j.select("session_id", trace.cast(f"array<{TRACE_ENTRY}>").alias("trace"))


def run_report(results: DataFrame) -> DataFrame:
    return results.groupBy("run_id", "status").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("trace_length").cast("double").alias("avg_trace_length"))

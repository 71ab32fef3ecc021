"""Jobs over agent runs (captures, outcomes) and workflow definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrace.operators import traces, workflows
from webtrace.operators.updates import current_steps
from webtrace.plans import common
from webtrace.sinks import writers


# --- captured steps and sessions ---

def project_captured_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.project_captured_steps(common.agent_captures(spark, data_dir))


def decode_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.decode_snapshots(common.agent_captures(spark, data_dir))


def assemble_steps(spark: SparkSession, data_dir: str, base: str = "", capture_html: bool = True,
                   capture_screenshot: bool = True) -> DataFrame:
    return traces.assemble_steps(common.agent_captures(spark, data_dir), base, capture_html, capture_screenshot)


def write_step_artifacts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One row per stored component; with ``output`` the artifacts are written grouped by session."""
    arts = traces.step_artifacts(common.agent_captures(spark, data_dir))
    if output:
        writers.write_artifacts(arts, output)
    return arts.select("session_id", "step_id", "name", "path", "length")


def classify_session_status(spark: SparkSession, data_dir: str) -> DataFrame:
    o = common.session_outcomes(spark, data_dir)
    return o.select("attempt_id", traces.classify_status(F.col("agent_status")).alias("status"))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    o = common.session_outcomes(spark, data_dir)
    return o.select("attempt_id", traces.session_summary(F.col("final_answer"), F.col("status_message")).alias("summary"))


def merge_session_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.merge_session_results(common.session_outcomes(spark, data_dir))


def session_results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    res = traces.session_results(common.session_outcomes(spark, data_dir), common.agent_captures(spark, data_dir))
    return res.select("attempt_id", "session_id", "status", "summary", "error", "trace_length")


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    res = traces.session_results(common.session_outcomes(spark, data_dir), common.agent_captures(spark, data_dir))
    return traces.run_report(res)


def assemble_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return traces.assemble_traces(common.session_outcomes(spark, data_dir), common.agent_captures(spark, data_dir))


# --- workflows ---

def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return workflows.parse_workflows(common.workflow_files(spark, data_dir))


def validate_workflows(spark: SparkSession, data_dir: str, quarantine_out: str | None = None) -> DataFrame:
    parsed = _parsed(spark, data_dir)
    if quarantine_out:
        writers.write_table(parsed.where(~F.col("valid")).select("path", "name", "errors"), quarantine_out)
    return parsed.select("path", "name", "n_steps", "valid", "errors")


def explode_workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = workflows.explode_steps(_parsed(spark, data_dir))
    return ex.select("name", "idx", "action_type", workflows.params_json(F.col("params")).alias("params"))


def render_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = workflows.explode_steps(_parsed(spark, data_dir))
    return ex.select("name", "idx", workflows.render_line(F.col("idx"), F.col("action_type"), F.col("params"))
                     .alias("line"))


def build_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return workflows.build_payloads(_parsed(spark, data_dir))


def expand_form_workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    return workflows.expand_form_specs(common.form_specs(spark, data_dir))


def expand_search_workflows(spark: SparkSession, data_dir: str, site: str = "google.com") -> DataFrame:
    return workflows.expand_search_tasks(common.agent_tasks(spark, data_dir), site)


def derive_workflows(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """A replayable workflow definition per recorded session; with ``output`` they are written as JSON lines."""
    out = workflows.derive_workflows(current_steps(common.step_log(spark, data_dir)))
    if output:
        writers.write_lines(out.where("workflow IS NOT NULL"), output, "workflow")
    return out

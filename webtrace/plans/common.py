"""Inputs shared by the jobs, each derived from the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrace.functions.timeparse import iso_to_timestamp
from webtrace.operators.updates import current_steps
from webtrace.sources import artifacts, records, tables


def step_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.STEP_LOG)


def step_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.STEP_FILES)


def record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.RECORD_FILES)


def agent_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.AGENT_TASKS)


def agent_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.AGENT_CAPTURES)


def session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.SESSION_OUTCOMES)


def workflow_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.WORKFLOW_FILES)


def form_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.FORM_SPECS)


def distinct_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """step_log with exact repeats collapsed (a retried capture with other content stays)."""
    return step_log(spark, data_dir).distinct()


def ordered_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """(session_id, step_id, _ts) of every logged step: a step logged again has the event time of its current row."""
    logged = step_log(spark, data_dir).select("session_id", "step_id", "landed_at", "ts", "url", "action")
    return current_steps(logged).select("session_id", "step_id", iso_to_timestamp(F.col("ts")).alias("_ts"))


def html_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """(session_id, step_id, html) for every stored step with an HTML file."""
    return artifacts.step_html(step_files(spark, data_dir))


def valid_file_records(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid records of the exported record files, repeats kept (``keep=("path", "position")``
    adds where each record was read: its file and its index in the file's list)."""
    if keep:
        return records.valid_records(records.record_file_elements(record_files(spark, data_dir)), keep)
    return records.read_record_files(record_files(spark, data_dir))


def step_records(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid records of the store's action.json files, each with the session and step folder it lies in.

    ``keep=("path",)`` adds the path of each record's file.
    """
    recs = records.step_record_files(step_files(spark, data_dir)).where(F.col("valid"))
    return recs.select(*keep, "session_dir", "step_dir", records.record_struct(F.col("element")).alias("r")) \
        .select(*keep, "session_dir", "step_dir", "r.*")


def with_html(recs: DataFrame, data_dir: str) -> DataFrame:
    """``step_records`` with the HTML stored beside each one."""
    html = html_by_step(recs.sparkSession, data_dir).withColumnRenamed("session_id", "session_dir") \
        .withColumnRenamed("step_id", "step_dir")
    return recs.join(html, ["session_dir", "step_dir"], "left")


def step_records_with_html(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid records of the store's action.json files with the HTML stored beside each one."""
    return with_html(step_records(spark, data_dir, keep), data_dir)

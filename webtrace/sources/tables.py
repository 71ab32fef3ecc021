"""Named Parquet tables of a data folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The tables the jobs read.
STEP_LOG = "step_log"
STEP_FILES = "step_files"
RECORD_FILES = "record_files"
AGENT_TASKS = "agent_tasks"
AGENT_CAPTURES = "agent_captures"
SESSION_OUTCOMES = "session_outcomes"
WORKFLOW_FILES = "workflow_files"
FORM_SPECS = "form_specs"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


# Tables whose rows carry heavy per-row work (HTML, JSON bodies, base64 snapshots, URL parsing).
HEAVY_TABLES = {STEP_LOG, STEP_FILES, RECORD_FILES, AGENT_CAPTURES}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    A heavy table whose files give fewer scan splits than the cluster has cores (a few large row
    groups) is spread round-robin over all cores, so its per-row work is not left to a handful of
    tasks. Large inputs already have more splits than cores and are read as they are. Column
    pruning and filters still reach the Parquet scan below the spread.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if name in HEAVY_TABLES:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df

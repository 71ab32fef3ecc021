"""Jobs that keep stored tables current as steps arrive day by day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrace.operators import updates
from webtrace.plans import common
from webtrace.session import scratch_path


def _arrivals(spark: SparkSession, data_dir: str, days: Sequence[str] | None) -> DataFrame:
    steps = common.step_log(spark, data_dir)
    return steps if days is None else steps.where(updates.arrival_day().cast("string").isin(*days))


def merge_step_updates(spark: SparkSession, data_dir: str, store: str | None = None, days: Sequence[str] | None = None) -> DataFrame:
    """Current row of every step after the given arrival days (all by default) are merged into the stored table.

    ``store`` is the table's folder, where earlier runs left their steps; by default a new one.
    """
    store = store or scratch_path(spark, "steps")
    updates.add_arrivals(_arrivals(spark, data_dir, days), store)
    return updates.stored_steps(spark, store).select(
        "session_id", "step_id", "url", "ts", F.col("action.type").alias("action_type"), "first_landed_at",
        F.col("landed_at").alias("last_landed_at"))


def running_dataset_stats(spark: SparkSession, data_dir: str, store: str | None = None, days: Sequence[str] | None = None) -> DataFrame:
    """Statistics up to each arrival day, after summaries of the given days (all by default) are added to ``store``."""
    store = store or scratch_path(spark, "summaries")
    lengths = common.html_by_step(spark, data_dir).where("html IS NOT NULL").select("session_id", "step_id", F.length("html").alias("n_chars"))
    updates.summarise_arrivals(_arrivals(spark, data_dir, days), lengths).write.mode("append").parquet(store)
    return updates.running_statistics(spark.read.parquet(store))

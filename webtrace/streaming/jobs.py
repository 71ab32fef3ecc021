"""Streaming jobs: record ingestion, live statistics, session traces and the live no-op filter."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from webtrace.functions import html as H
from webtrace.functions.timeparse import iso_to_timestamp
from webtrace.functions.urls import domain
from webtrace.operators import pages
from webtrace.operators.ordering import ordered_scan
from webtrace.operators.updates import current_steps
from webtrace.session import scratch_path, sql_settings
from webtrace.sinks.batches import latest_batch, read_batch, read_batches, write_batch
from webtrace.sources import artifacts, records, tables


def listing_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream of arriving Parquet files (oldest first).

    Every file or folder of part files in ``data_dir`` named ``<table>.parquet`` or
    ``<table>-<anything>.parquet`` belongs to the stream, so new parts of a table can land in its folder or
    beside it.
    """
    schema = spark.read.parquet(tables.table_path(data_dir, table)).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(os.path.join(data_dir, f"{table}{{,-*}}.parquet"))


# Grouping state lives on the executors' disks, so it may outgrow their memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _run(spark: SparkSession, stream_writer, checkpoint: str) -> None:
    with sql_settings(spark, STATE_SETTINGS):
        q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# --- stream_records: stateless ingestion with a quarantine side output ---

INGESTED_ROW = ("path string, session_dir string, step_dir string, step_id string, session_id string, url string, ts bigint, "
                "action_type string, reason string, valid boolean")


def ingest_step_records(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Validate arriving action.json files and append one row for each to ``output``.

    Clean records go to the folder ``valid=true``, rejected files with their reason to ``valid=false``.
    """
    checked = records.step_record_files(stream)
    record = F.when(F.col("valid"), records.record_struct(F.col("element")))
    rows = checked.withColumn("r", record).select(
        "path", "session_dir", "step_dir", "step_id", "r.session_id", "r.url", "r.ts",
        F.col("r.action.type").alias("action_type"), "reason", "valid")
    _run(stream.sparkSession, rows.writeStream.format("parquet").partitionBy("valid").option("path", output), checkpoint)


def ingested_records(spark: SparkSession, output: str) -> DataFrame:
    """The clean records that ``ingest_step_records`` has written."""
    return spark.read.schema(INGESTED_ROW).parquet(output).where("valid").select(
        "path", "step_id", "session_id", "url", "ts", "action_type")


def rejected_files(spark: SparkSession, output: str) -> DataFrame:
    """The files that ``ingest_step_records`` has rejected, each with its reason."""
    return spark.read.schema(INGESTED_ROW).parquet(output).where("NOT valid").select(
        "path", "session_dir", "step_dir", "step_id", "reason")


# Shape of a binary-file listing (``spark.read.format("binaryFile")``).
BINARY_LISTING = "path string, modificationTime timestamp, length bigint, content binary"


def store_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``action.json`` files arriving anywhere under a live artifact store, as a stream with the
    binary-file listing shape (the same shape as the ``step_files`` table)."""
    reader = (spark.readStream.schema(BINARY_LISTING).format("binaryFile")
              .option("pathGlobFilter", "action.json").option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(root)


def stream_store_records(spark: SparkSession, store_root: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest a live store's ``<session>/<step>/action.json`` files as they arrive; returns the
    clean record table (same columns as ``stream_records``). Calling it again with the same
    ``work_dir`` picks up only the files that arrived since."""
    work = work_dir or scratch_path(spark, "stream-store-records")
    out = os.path.join(work, "records")
    ingest_step_records(store_stream(spark, store_root, max_files_per_trigger), out, os.path.join(work, "checkpoint"))
    return ingested_records(spark, out)


def stream_records(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingestion stream over the store listing and return the clean record table."""
    work = work_dir or scratch_path(spark, "stream-records")
    stream = listing_stream(spark, data_dir, tables.STEP_FILES, max_files_per_trigger)
    out = os.path.join(work, "records")
    ingest_step_records(stream, out, os.path.join(work, "checkpoint"))
    return ingested_records(spark, out)


STAT_ROW = StructType([StructField("metric", StringType()), StructField("key", StringType()),
                       StructField("value", LongType())])


# --- stream_stats: running counts per (metric, key) ---

def stats_entries(steps: DataFrame) -> DataFrame:
    """(metric, key) entries of one step: total, its action type and its domain (when non-empty)."""
    d = domain(F.col("url"))
    entries = F.array(
        F.struct(F.lit("total").alias("metric"), F.lit(None).cast("string").alias("key")),
        F.struct(F.lit("action_type").alias("metric"), F.col("action.type").alias("key")),
        F.when(d.isNotNull(), F.struct(F.lit("domain").alias("metric"), d.alias("key"))))
    return steps.select(F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e")).select("e.metric", "e.key")


def stream_stats(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Statistics kept up to date over the step log stream (exact repeats counted once).

    Parts may arrive in any order and any time after each other. To know repeats whenever they come, the
    state keeps a digest of every distinct row, 32 bytes each, on the executors' disks.
    """
    work = work_dir or scratch_path(spark, "stream-stats")
    out = os.path.join(work, "stats")
    steps = listing_stream(spark, data_dir, tables.STEP_LOG, max_files_per_trigger)
    unique = steps.withColumn("_row", F.md5(F.to_json(F.struct(*steps.columns)))).dropDuplicates(["_row"])
    counts = stats_entries(unique).groupBy("metric", "key").agg(F.count(F.lit(1)).alias("value"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("metric", "key", F.col("value").cast("bigint")), out, batch_id)

    _run(spark, counts.writeStream.outputMode("complete").foreachBatch(write), os.path.join(work, "checkpoint"))
    last = latest_batch(spark, out)
    if last is None:
        return spark.createDataFrame([], STAT_ROW)
    # Complete mode: the latest committed batch holds every count.
    return read_batch(spark, out, last, STAT_ROW)


# --- stream_traces: per-session traces by event time with a session gap ---

# Later than every step: its arrival moves the watermark past all open sessions.
END_OF_STREAM = "9999-01-01 00:00:00"


def stream_traces(spark: SparkSession, data_dir: str, work_dir: str | None = None, gap: str = "30 minutes",
                  lateness: str = "2 hours", max_files_per_trigger: int | None = None,
                  finish: bool | None = None) -> DataFrame:
    """Group streamed steps into session traces by event time; a trace closes after ``gap`` without
    steps and is written once the watermark passes it. Exact repeats of a step count once. Rows later
    than ``lateness`` are dropped, as are rows whose time cannot be parsed.

    ``finish`` ends the stream: sessions that are still open close too, and steps of later runs with the
    same ``work_dir`` are late. Without it they stay open for the next run. By default a stream is finished
    if it has no ``work_dir`` to go on from.
    """
    finish = work_dir is None if finish is None else finish
    work = work_dir or scratch_path(spark, "stream-traces")
    out, ends = os.path.join(work, "traces"), os.path.join(work, "ends")
    end = spark.range(1).select(F.lit(END_OF_STREAM).cast("timestamp").alias("event_time"))
    end.limit(0).write.mode("ignore").parquet(ends)
    timed = listing_stream(spark, data_dir, tables.STEP_LOG, max_files_per_trigger).select(
        "session_id", iso_to_timestamp(F.col("ts")).alias("event_time"), "step_id", F.col("action.type").alias("action_type"),
        "url").where(F.col("event_time").isNotNull())
    timed = timed.unionByName(spark.readStream.schema(end.schema).parquet(ends), allowMissingColumns=True)
    traces = (timed.withWatermark("event_time", lateness)
              .groupBy("session_id", F.session_window("event_time", gap).alias("w"))
              .agg(F.sort_array(F.collect_set(F.struct("event_time", "step_id", "action_type", "url"))).alias("trace")))
    flat = traces.select("session_id", F.col("w.start").alias("start"), F.col("w.end").alias("end"),
                         F.size("trace").cast("bigint").alias("steps"), "trace")

    def run() -> None:
        _run(spark, flat.writeStream.format("parquet").option("path", out), os.path.join(work, "checkpoint"))

    run()
    if finish:
        # Only now, as the watermark must not pass steps that have yet to be read.
        end.write.mode("append").parquet(ends)
        run()
    return spark.read.schema(flat.schema).parquet(out)


# --- stream_noop_filter: per-session state kept across restarts ---

def stream_noop_filter(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       threshold: float = pages.DEFAULT_THRESHOLD,
                       max_files_per_trigger: int | None = None, state_buckets: int = 256) -> DataFrame:
    """Live no-op filter: keep a step when its visible text length changed significantly from the
    previous step of its session in event-time order.

    State is an append-only table of steps and their text lengths, one committed
    delta per micro-batch, partitioned by a hash bucket of the session id. Each micro-batch adds its
    steps, reads the earlier state of only the buckets it touched (partition pruning; the bucket
    list is bounded by ``state_buckets``), recomputes the decisions of the sessions it touched (a
    late step can change its successor's decision) and commits those sessions' kept steps under its
    batch id. The current result takes, per session, the decisions of the latest batch that touched
    it (every touched session keeps at least its first step). Nothing is rewritten or deleted, and a
    replayed batch is read once (``webtrace.sinks.batches``).
    """
    work = work_dir or scratch_path(spark, "stream-noop")
    state_root, kept_root = os.path.join(work, "state"), os.path.join(work, "kept")
    files = spark.read.parquet(tables.table_path(data_dir, tables.STEP_FILES)).select("path", "content")
    step_of_file = [artifacts.session_of("path").alias("session_id"), artifacts.step_of("path").alias("step_id")]
    steps = listing_stream(spark, data_dir, tables.STEP_LOG, max_files_per_trigger)
    keyed = steps.select("session_id", "step_id", "landed_at", "ts", "url", F.struct("action.type").alias("action"))
    state_row = StructType([*keyed.schema, StructField("n_chars", IntegerType()), StructField("bucket", IntegerType())])
    bucket = F.pmod(F.xxhash64(F.col("session_id")), F.lit(state_buckets)).cast("int")
    kept_row = StructType([StructField("session_id", StringType()), StructField("step_id", StringType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        keys = batch.select("session_id", "step_id").distinct()
        own = files.select("*", *step_of_file).join(keys, ["session_id", "step_id"], "left_semi").select("path", "content")
        lengths = artifacts.step_html(own).where("html IS NOT NULL").select(
            "session_id", "step_id", F.length(H.visible_text("html")).cast("int").alias("n_chars"))
        arrived = (batch.distinct().join(lengths, ["session_id", "step_id"])
                   .select(*keyed.columns, "n_chars").withColumn("bucket", bucket))
        touched = arrived.select("session_id").distinct()
        # At most state_buckets values: only those buckets of the earlier state are read.
        buckets = [r[0] for r in arrived.select("bucket").distinct().collect()]
        earlier = (read_batches(spark, state_root, state_row)
                   .where((F.col("batch") < batch_id) & F.col("bucket").isin(buckets)).drop("batch"))
        redo = earlier.join(touched, "session_id", "left_semi").unionByName(arrived).distinct()
        redo = current_steps(redo).withColumn("_ts", iso_to_timestamp("ts"))
        scanned = ordered_scan(redo, ["session_id"], ["_ts", "step_id"], carry_cols=["n_chars"], rank_col="step_no")
        decided = scanned.where((F.col("step_no") == 1) | pages.is_significant_change(
            F.col("prev_n_chars"), F.col("n_chars"), threshold)).select("session_id", "step_id")
        write_batch(arrived, state_root, batch_id, partition_by=["bucket"])
        write_batch(decided, kept_root, batch_id)

    _run(spark, keyed.writeStream.foreachBatch(write), os.path.join(work, "checkpoint"))
    kept = read_batches(spark, kept_root, kept_row)
    latest = kept.groupBy("session_id").agg(F.max("batch").alias("batch"))
    return kept.join(latest, ["session_id", "batch"], "left_semi").select("session_id", "step_id").distinct()

"""Structured Streaming versions of the jobs.

The stateless operators (validation, filters, formatting) are the same functions as in batch. Each
stream here runs with ``trigger(availableNow=True)`` when called as a job: it processes everything
that has arrived, checkpoints its progress, and stops; calling it again with the same checkpoint
resumes where it stopped. Appended rows go to Spark's Parquet sink, which writes each micro-batch once.
Where a micro-batch replaces earlier results, ``webtrace.sinks.batches`` keeps one result per batch.
"""

from webtrace.streaming.jobs import (
    stream_noop_filter, stream_records, stream_stats, stream_store_records, stream_traces,
)

__all__ = ["stream_noop_filter", "stream_records", "stream_stats", "stream_store_records", "stream_traces"]

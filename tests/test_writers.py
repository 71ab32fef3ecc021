"""Jobs that write: the dataset builder's files and tables grouped by session."""

import glob
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from webtrace.plans import dataset, pages, runs


def _lines(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out += [line.rstrip("\n") for line in fh if line.strip()]
    return out


def test_build_dataset_writes_splits_stats_and_report(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="webtrace-build-"), "dataset")
    rows = dataset.build_dataset(spark, sf001, output_dir=out, train_split=0.9, seed=3).collect()
    train = _lines(os.path.join(out, "train.jsonl"))
    validation = _lines(os.path.join(out, "validation.jsonl"))
    assert sorted(train) == sorted(r.line for r in rows if r.split == "train")
    assert sorted(validation) == sorted(r.line for r in rows if r.split == "validation")
    assert len(train) == int(len(rows) * 0.9)
    (stats_line,) = _lines(os.path.join(out, "dataset_stats.json"))
    stats = json.loads(stats_line)
    assert stats["total_records"] == len(rows)
    assert sum(stats["action_type_distribution"].values()) == len(rows)
    report = {(r["source"], r["reason"]): r["count"]
              for r in pq.read_table(os.path.join(out, "load_report")).to_pylist()}
    assert report[("record_files", "loaded")] == len(rows)
    # An existing output folder is never overwritten.
    with pytest.raises(Exception):
        dataset.build_dataset(spark, sf001, output_dir=out, seed=3)


def test_build_dataset_writes_no_empty_split(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="webtrace-build-"), "dataset")
    dataset.build_dataset(spark, sf001, output_dir=out, train_split=1.0)
    assert os.path.isdir(os.path.join(out, "train.jsonl"))
    assert not os.path.exists(os.path.join(out, "validation.jsonl"))


def test_tables_grouped_by_session(spark, sf001):
    root = tempfile.mkdtemp(prefix="webtrace-by-session-")
    arts = runs.write_step_artifacts(spark, sf001, output=os.path.join(root, "artifacts"))
    pre = pages.preprocess_steps(spark, sf001, output=os.path.join(root, "pre"))
    for name, expected in (("artifacts", arts), ("pre", pre)):
        written = spark.read.parquet(os.path.join(root, name))
        assert written.count() == expected.count()
        # Each session lives in exactly one bucket folder.
        per_session = written.groupBy("session_id").agg(F.count_distinct("session_bucket").alias("n")).collect()
        assert per_session and all(r.n == 1 for r in per_session)
    got = {(r.session_id, r.step_id, r.name, r.length) for r in spark.read.parquet(os.path.join(root, "artifacts")).collect()}
    assert got == {(r.session_id, r.step_id, r.name, r.length) for r in arts.collect()}


def test_step_record_loader_writes_records_and_quarantine(spark, sf001):
    root = tempfile.mkdtemp(prefix="webtrace-step-records-")
    report = dataset.load_step_records(spark, sf001, records_out=os.path.join(root, "records"),
                                       quarantine_out=os.path.join(root, "quarantine"))
    valid = report.where("valid").count()
    written = spark.read.parquet(os.path.join(root, "records"))
    assert written.count() == valid > 0
    assert written.columns[:5] == ["step_id", "session_id", "stagehand_task_id", "url", "ts"]
    quarantined = spark.read.parquet(os.path.join(root, "quarantine"))
    assert quarantined.count() == report.where("NOT valid").count()
    assert quarantined.where("reason IS NULL").count() == 0


def test_statistics_document_written_once(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="webtrace-stats-"), "stats")
    row = dataset.dataset_statistics(spark, sf001, output=out).first()
    (line,) = _lines(out)
    assert json.loads(line)["total_records"] == row.total_records

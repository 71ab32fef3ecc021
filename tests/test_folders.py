"""Reading live record locations: a folder of record files and an artifact-store layout."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from webtrace.plans import common
from webtrace.sources import records
from webtrace.sources.folders import read_records, scan_record_folder


def _record_columns(df):
    return sorted((r.step_id, r.session_id, r.url, r.ts, r.action.type) for r in df.collect())


def test_folder_of_record_files_reads_as_the_table(spark, sf001):
    folder = tempfile.mkdtemp(prefix="webtrace-records-")
    for row in pq.read_table(os.path.join(sf001, "record_files.parquet")).to_pylist():
        with open(os.path.join(folder, os.path.basename(row["path"])), "w", encoding="utf-8") as f:
            f.write(row["body"])
    # A nested folder and an upper-case extension are not record files.
    os.makedirs(os.path.join(folder, "nested"))
    with open(os.path.join(folder, "nested", "inner.json"), "w") as f:
        f.write("[]")
    with open(os.path.join(folder, "upper.JSON"), "w") as f:
        f.write("[]")
    listed = scan_record_folder(spark, folder)
    assert all(r.path.endswith(".json") and "/nested/" not in r.path for r in listed.collect())
    got = read_records(spark, folder)
    assert _record_columns(got) == _record_columns(common.valid_file_records(spark, sf001))


def test_store_layout_reads_one_record_per_action_file(spark, sf001):
    store = tempfile.mkdtemp(prefix="webtrace-store-")
    table = pq.read_table(os.path.join(sf001, "step_files.parquet")).to_pylist()
    for row in table:
        session, step, name = row["path"].split("/")[-3:]
        os.makedirs(os.path.join(store, session, step), exist_ok=True)
        with open(os.path.join(store, session, step, name), "wb") as f:
            f.write(row["content"])
    got = read_records(spark, store, layout="store")
    expected = records.read_step_records(common.step_files(spark, sf001))
    assert got.count() > 0
    assert _record_columns(got) == _record_columns(expected)


def test_missing_locations_give_no_records(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="webtrace-missing-"), "absent")
    assert read_records(spark, missing).count() == 0
    assert read_records(spark, missing, layout="store").count() == 0
    with pytest.raises(ValueError):
        read_records(spark, missing, layout="other")

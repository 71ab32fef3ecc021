"""Records and pages that are awkward but readable, and what the dataset builder makes of them."""

import json

import pytest
from pyspark.sql import functions as F
from webtrace.plans import dataset
from webtrace.sources import records

# Made up for the tests, personal data included.
STEP = {"step_id": "s1", "session_id": "a", "url": "https://shop.example/?mail=kim@post.example", "ts": 5,
        "action": {"type": "type", "selector": "#mail", "text": "kim@post.example",
                   "stagehand_metadata": {"note": ["call 555-010-9999", 7]}},
        "html_content": "<p>Write to  kim@post.example</p>"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("records")
    body = json.dumps([STEP, STEP | {"step_id": "s2", "html_content": None}])
    repeated = body.replace('"ts": 5', '"ts": "never", "ts": 6')
    spark.createDataFrame([("one.json", body), ("two.json", repeated), ("cut.json", body[:-9])], "path string, body string") \
        .write.parquet(str(path / "record_files.parquet"))
    return str(path)


def test_last_of_repeated_keys_counts(spark, folder):
    found = records.validate_records(spark.read.parquet(f"{folder}/record_files.parquet")).collect()
    assert sorted((r.path, r.position, r.valid, r.ts_value) for r in found) == [
        ("one.json", 0, True, 5), ("one.json", 1, True, 5), ("two.json", 0, True, 6), ("two.json", 1, True, 6)]
    report = {(r.reason, r["count"]) for r in records.load_report(
        records.record_file_elements(spark.read.parquet(f"{folder}/record_files.parquet")), None).collect()}
    assert report == {("loaded", 4), ("bad_json", 1)}


def test_builder_redacts_and_adds_text(spark, folder):
    plain = dataset.build_dataset(spark, folder).collect()
    assert len(plain) == 4 and all("kim@post" in r.line and '"text":"<DOM>' not in r.line for r in plain)
    rows = dataset.build_dataset(spark, folder, redact=True, include_text=True,
                                 filters=[lambda record: record["html_content"].startswith("<p>")]).collect()
    assert sorted(r.step_id for r in rows) == ["s1", "s1"]  # the filter fails on records without a page
    for line in (json.loads(r.line) for r in rows):
        assert line["text"].startswith("<DOM><p>Write to [REDACTED_EMAIL]</p></DOM><URL>")
        assert line["action"]["stagehand_metadata"] == {"note": ["call [REDACTED_PHONE]", 7]}
        assert "kim@post" not in json.dumps(line)


@pytest.mark.parametrize("body, count", [
    ('[1, {"a": 1, "a": 2}, "x"]', 3), (" [ ] ", 0), ("[[1], [2]]", 2), ("[1, 2] x", None), ("[1],[2]", None), ("[1]]", None), ("[1", None),
    ("[NaN]", None), ("['a']", None), ('{"a": []}', None), ("", None), ("null", None)])
def test_json_lists(spark, body, count):
    found = records.json_list(F.col("body"))
    assert spark.createDataFrame([(body,)], "body string").select(F.when(found.isNotNull(), F.size(found))).first()[0] == count


def test_one_bad_element_in_a_long_list_costs_only_itself(spark):
    """A file of 30 MB: every element is judged alone."""
    good = '{"step_id": "a", "session_id": "s", "url": "http://a.test/", "ts": 1, "action": {"type": "click"}, "html_content": "' + "y" * 10_000 + '"}'
    files = spark.range(1).select(F.lit("x.json").alias("path"), F.concat(
        F.lit("["), F.repeat(F.lit(good + ","), 1500), F.lit("5,"), F.repeat(F.lit(good + ","), 1499), F.lit(good + "]")).alias("body"))
    found = records.load_record_files(files)
    assert [tuple(r) for r in found.groupBy("valid", "reason").count().orderBy("valid").collect()] == [
        (False, "invalid_record: action,session_id,step_id,ts,url", 1), (True, None, 3000)]
    assert found.where("NOT valid").first().position == 1500

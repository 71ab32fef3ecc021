"""Jobs compared row for row with equivalent DuckDB SQL over the same tables."""

import glob
import math
import os

import duckdb
import pytest

from webtrace.plans import collection, oracle, runs

JOBS = {
    "action_type_distribution": collection.action_type_distribution,
    "domains_distribution": collection.domains_distribution,
    "unique_domains_count": collection.unique_domains_count,
    "task_step_counts": collection.task_step_counts,
    "classify_session_status": runs.classify_session_status,
    "session_summary": runs.session_summary,
    "validate_storage_path": collection.validate_storage_path,
    "expand_search_workflows": runs.expand_search_workflows,
    "filter_url_domain": collection.filter_url_domain,
    "filter_action_type": collection.filter_action_type,
    "custom_filter": collection.custom_filter,
    "artifact_path": collection.artifact_path,
    "merge_session_results": runs.merge_session_results,
    "write_compressed_html": collection.write_compressed_html,
    "parse_storage_uri": collection.parse_storage_uri,
    "parse_image_uri": collection.parse_image_uri,
    "plan_image_outputs": collection.plan_image_outputs,
    "artifact_exists": collection.artifact_exists,
    "missing_screenshots": collection.missing_screenshots,
    "list_sessions": collection.list_sessions,
    "list_steps": collection.list_steps,
    "delete_sessions": collection.delete_sessions,
    "delete_steps": collection.delete_steps,
    "project_captured_steps": runs.project_captured_steps,
    "session_results_report": runs.session_results_report,
    "run_report": runs.run_report,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _duck(data_dir, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    df = JOBS[name](spark, data_dir)
    cols, expected = _duck(data_dir, oracle.SQL[name])
    got = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)

"""Equivalent DuckDB SQL for the jobs whose result plain SQL can state.

Each statement reads the tables as views named after them (``step_log``, ``agent_tasks``, ...) and
returns the same columns as the job of the same name; the tests compare both row for row.
"""

from __future__ import annotations

# Lower-cased network location of a URL: text between the first '://' and the next '/', '?', '#'.
_NETLOC = "lower(regexp_extract(url, '://([^/?#]*)', 1))"

ACTION_TYPE_DISTRIBUTION = """
SELECT action."type" AS action_type, count(*) AS steps
FROM step_log GROUP BY 1
"""

DOMAINS_DISTRIBUTION = f"""
SELECT {_NETLOC} AS domain, count(*) AS steps
FROM step_log WHERE {_NETLOC} <> '' GROUP BY 1
"""

UNIQUE_DOMAINS_COUNT = f"""
SELECT count(DISTINCT CASE WHEN {_NETLOC} <> '' THEN {_NETLOC} END) AS unique_domains,
       count(*) AS total_steps
FROM step_log
"""

TASK_STEP_COUNTS = """
SELECT s.stagehand_task_id, trim(t.prompt) AS prompt, count(*) AS steps, count(DISTINCT s.session_id) AS sessions
FROM step_log s LEFT JOIN agent_tasks t ON s.stagehand_task_id = t.task_id
GROUP BY s.stagehand_task_id, trim(t.prompt)
"""

CLASSIFY_SESSION_STATUS = """
SELECT attempt_id,
  CASE WHEN agent_status IS NULL OR agent_status = '' THEN 'completed_agent_run_no_status'
       WHEN replace(lower(agent_status), ' ', '_') LIKE '%complete%' THEN 'completed_by_agent'
       WHEN replace(lower(agent_status), ' ', '_') LIKE '%fail%' THEN 'failed_by_agent_error'
       WHEN replace(lower(agent_status), ' ', '_') LIKE '%max_step%' THEN 'failed_agent_max_steps'
       ELSE 'agent_status_' || replace(lower(agent_status), ' ', '_') END AS status
FROM session_outcomes
"""

SESSION_SUMMARY = """
SELECT attempt_id,
  coalesce(nullif(final_answer, ''), nullif(status_message, ''),
           'Task execution did not complete or summary unavailable.') AS summary
FROM session_outcomes
"""

VALIDATE_STORAGE_PATH = """
SELECT step_id, 'obs_html_s3_path' AS field, obs_html_gz_path AS value FROM step_log
WHERE obs_html_gz_path IS NOT NULL AND NOT starts_with(obs_html_gz_path, 's3://')
UNION ALL
SELECT step_id, 'screenshot_s3_path', screenshot_webp_path FROM step_log
WHERE screenshot_webp_path IS NOT NULL AND NOT starts_with(screenshot_webp_path, 's3://')
"""

EXPAND_SEARCH_WORKFLOWS = """
SELECT task_id, 'dynamic_search_' || task_id AS name,
  'Go to google.com and search for ''' || prompt || '''. Confirm that the search results page has loaded.'
    AS step_prompt,
  90000 AS timeout_ms
FROM agent_tasks WHERE prompt IS NOT NULL
"""

FILTER_URL_DOMAIN = f"""
SELECT step_id, session_id, url FROM step_log
WHERE contains({_NETLOC}, 'example') AND NOT contains({_NETLOC}, 'invalid')
"""

FILTER_ACTION_TYPE = """
SELECT step_id, session_id, action."type" AS action_type FROM step_log
WHERE lower(action."type") IN ('click', 'type')
"""

CUSTOM_FILTER = """
SELECT step_id, session_id, url FROM step_log WHERE length(url) < 200
"""

ARTIFACT_PATH = """
SELECT session_id, step_id, name, session_id || '/' || step_id || '/' || name AS path
FROM (SELECT DISTINCT session_id, step_id FROM step_log)
CROSS JOIN (VALUES ('observation.html'), ('screenshot.png'), ('action.json'), ('metadata.json')) n(name)
"""

MERGE_SESSION_RESULTS = """
SELECT attempt_id, session_id,
  CASE WHEN session_id IS NULL THEN 'failed_session_creation'
       WHEN coalesce(error, '') <> '' AND agent_status IS NULL THEN 'failed_task_execution_wrapper'
       WHEN agent_status IS NULL OR agent_status = '' THEN 'completed_agent_run_no_status'
       WHEN replace(lower(agent_status), ' ', '_') LIKE '%complete%' THEN 'completed_by_agent'
       WHEN replace(lower(agent_status), ' ', '_') LIKE '%fail%' THEN 'failed_by_agent_error'
       WHEN replace(lower(agent_status), ' ', '_') LIKE '%max_step%' THEN 'failed_agent_max_steps'
       ELSE 'agent_status_' || replace(lower(agent_status), ' ', '_') END AS status,
  error,
  CASE WHEN session_id IS NOT NULL AND NOT (coalesce(error, '') <> '' AND agent_status IS NULL)
       THEN final_url END AS final_url,
  CASE WHEN session_id IS NOT NULL AND NOT (coalesce(error, '') <> '' AND agent_status IS NULL)
       THEN final_page_title END AS final_page_title
FROM session_outcomes
"""

WRITE_COMPRESSED_HTML = """
SELECT path,
  coalesce(substr(hex(content), 1, 4) = '1F8B', false) AS already_gzip,
  ends_with(path, '.gz') AND NOT coalesce(substr(hex(content), 1, 4) = '1F8B', false) AS needs_gzip
FROM step_files
WHERE regexp_extract(path, '[^/]*$') = 'observation.html' OR ends_with(path, '_page.html.gz')
"""

# Path segments of a store listing, counted from the end: the file name, its step and its session.
_NAME = "list_extract(string_split(path, '/'), -1)"
_STEP = "list_extract(string_split(path, '/'), -2)"
_SESSION = "list_extract(string_split(path, '/'), -3)"
_S3A = "CASE WHEN starts_with({0}, 's3://') THEN 's3a://' || substr({0}, 6) ELSE {0} END"

PARSE_STORAGE_URI = """
SELECT uri,
  CASE WHEN starts_with(uri, 's3://') THEN regexp_extract(substr(uri, 6), '^([^/]*)', 1) END AS bucket,
  CASE WHEN starts_with(uri, 's3://')
       THEN regexp_replace(regexp_extract(substr(uri, 6), '^[^/]*/?(.*)$', 1), '^/+|/+$', '', 'g') END AS prefix
FROM (SELECT screenshot_webp_path AS uri FROM step_log UNION SELECT obs_html_gz_path FROM step_log)
WHERE uri IS NOT NULL
"""

PARSE_IMAGE_URI = """
WITH u AS (
  SELECT uri,
    CASE WHEN NOT starts_with(uri, 's3://') THEN 'scheme'
         WHEN regexp_extract(substr(uri, 6), '^([^/]*)', 1) = '' THEN 'bucket'
         WHEN ltrim(regexp_extract(substr(uri, 6), '^[^/]*/?(.*)$', 1), '/') = '' THEN 'key' END AS error
  FROM (SELECT DISTINCT screenshot_webp_path AS uri FROM step_log WHERE screenshot_webp_path IS NOT NULL))
SELECT uri,
  CASE WHEN error IS NULL THEN regexp_extract(substr(uri, 6), '^([^/]*)', 1) END AS bucket,
  CASE WHEN error IS NULL THEN ltrim(regexp_extract(substr(uri, 6), '^[^/]*/?(.*)$', 1), '/') END AS key,
  error
FROM u
"""

PLAN_IMAGE_OUTPUTS = """
SELECT source_path, name, name AS key, 'image/webp' AS content_type
FROM (SELECT source_path,
        regexp_replace(list_extract(string_split(source_path, '/'), -1), '\\.[^.]*$', '') || '_processed.webp' AS name
      FROM (SELECT DISTINCT screenshot_webp_path AS source_path FROM step_log
            WHERE coalesce(screenshot_webp_path, '') <> ''))
"""

ARTIFACT_EXISTS = f"""
SELECT k.key, s.path IS NOT NULL AS "exists"
FROM (SELECT DISTINCT key FROM (SELECT obs_html_gz_path AS key FROM step_log
                                UNION ALL SELECT screenshot_webp_path FROM step_log)
      WHERE coalesce(key, '') <> '') k
LEFT JOIN (SELECT DISTINCT path FROM step_files) s ON s.path = {_S3A.format("k.key")}
"""

MISSING_SCREENSHOTS = f"""
WITH recorded AS (
  SELECT DISTINCT {_S3A.format("screenshot_webp_path")} AS key FROM step_log
  WHERE coalesce(screenshot_webp_path, '') <> ''),
stored AS (
  SELECT DISTINCT path AS key FROM step_files
  WHERE {_NAME} = 'screenshot.png' OR ends_with(path, '_screenshot.webp'))
SELECT key, 'recorded_missing' AS side FROM recorded WHERE key NOT IN (SELECT key FROM stored)
UNION ALL
SELECT key, 'stored_unreferenced' FROM stored WHERE key NOT IN (SELECT key FROM recorded)
"""

LIST_SESSIONS = f"""
SELECT session_id, row_number() OVER (ORDER BY session_id) AS position
FROM (SELECT DISTINCT {_SESSION} AS session_id FROM step_files)
"""

LIST_STEPS = f"""
SELECT session_id, step_id, row_number() OVER (PARTITION BY session_id ORDER BY step_id) AS position
FROM (SELECT DISTINCT {_SESSION} AS session_id, {_STEP} AS step_id FROM step_files)
"""

# The registered deletes remove what no logged step refers to (orphan sessions, orphan steps).
DELETE_SESSIONS = f"""
SELECT path, length FROM step_files
WHERE {_SESSION} IN (SELECT session_id FROM step_log)
"""

DELETE_STEPS = f"""
SELECT path, length FROM step_files f
WHERE EXISTS (SELECT 1 FROM step_log s WHERE s.session_id = {_SESSION} AND s.step_id = {_STEP})
"""

PROJECT_CAPTURED_STEPS = """
SELECT session_id, step_number_capture,
  CASE WHEN json_valid(model_actions_raw) AND json_type(model_actions_raw) = 'ARRAY'
       THEN json_array_length(model_actions_raw) END AS n_actions,
  coalesce(html_snapshot_b64, '') <> '' AS has_html,
  coalesce(png_snapshot_b64, '') <> '' AS has_png,
  hook_error IS NOT NULL AS failed
FROM (SELECT DISTINCT * FROM agent_captures)
"""

# Result status and trace length per attempt (shared by the session results and run reports).
_RESULTS = """
WITH caps AS (SELECT DISTINCT * FROM agent_captures),
first_url AS (
  SELECT session_id, arg_min(url, (step_number_capture IS NULL, step_number_capture, captured_at)) AS url,
         count(*) AS n
  FROM caps GROUP BY session_id),
results AS (
  SELECT o.attempt_id, o.run_id, o.session_id,
    CASE WHEN o.session_id IS NULL THEN 'failed_session_creation'
         WHEN coalesce(o.error, '') <> '' AND o.agent_status IS NULL THEN 'failed_task_execution_wrapper'
         WHEN o.agent_status IS NULL OR o.agent_status = '' THEN 'completed_agent_run_no_status'
         WHEN replace(lower(o.agent_status), ' ', '_') LIKE '%complete%' THEN 'completed_by_agent'
         WHEN replace(lower(o.agent_status), ' ', '_') LIKE '%fail%' THEN 'failed_by_agent_error'
         WHEN replace(lower(o.agent_status), ' ', '_') LIKE '%max_step%' THEN 'failed_agent_max_steps'
         ELSE 'agent_status_' || replace(lower(o.agent_status), ' ', '_') END AS status,
    coalesce(nullif(o.final_answer, ''), nullif(o.status_message, ''),
             'Task execution did not complete or summary unavailable.') AS summary,
    o.error,
    CASE WHEN o.session_id IS NULL THEN 0
         ELSE coalesce(f.n, 0) + CASE WHEN o.start_url IS NOT NULL AND o.start_url IS DISTINCT FROM f.url
                                      THEN 1 ELSE 0 END END AS trace_length
  FROM session_outcomes o LEFT JOIN first_url f ON o.session_id = f.session_id)
"""

SESSION_RESULTS_REPORT = _RESULTS + """
SELECT attempt_id, session_id, status, summary, error, trace_length FROM results
"""

RUN_REPORT = _RESULTS + """
SELECT run_id, status, count(*) AS sessions, avg(trace_length) AS avg_trace_length
FROM results GROUP BY run_id, status
"""

# Query name -> SQL.
SQL = {
    "action_type_distribution": ACTION_TYPE_DISTRIBUTION,
    "domains_distribution": DOMAINS_DISTRIBUTION,
    "unique_domains_count": UNIQUE_DOMAINS_COUNT,
    "task_step_counts": TASK_STEP_COUNTS,
    "classify_session_status": CLASSIFY_SESSION_STATUS,
    "session_summary": SESSION_SUMMARY,
    "validate_storage_path": VALIDATE_STORAGE_PATH,
    "expand_search_workflows": EXPAND_SEARCH_WORKFLOWS,
    "filter_url_domain": FILTER_URL_DOMAIN,
    "filter_action_type": FILTER_ACTION_TYPE,
    "custom_filter": CUSTOM_FILTER,
    "artifact_path": ARTIFACT_PATH,
    "merge_session_results": MERGE_SESSION_RESULTS,
    "write_compressed_html": WRITE_COMPRESSED_HTML,
    "parse_storage_uri": PARSE_STORAGE_URI,
    "parse_image_uri": PARSE_IMAGE_URI,
    "plan_image_outputs": PLAN_IMAGE_OUTPUTS,
    "artifact_exists": ARTIFACT_EXISTS,
    "missing_screenshots": MISSING_SCREENSHOTS,
    "list_sessions": LIST_SESSIONS,
    "list_steps": LIST_STEPS,
    "delete_sessions": DELETE_SESSIONS,
    "delete_steps": DELETE_STEPS,
    "project_captured_steps": PROJECT_CAPTURED_STEPS,
    "session_results_report": SESSION_RESULTS_REPORT,
    "run_report": RUN_REPORT,
}

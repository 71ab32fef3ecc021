"""Workflow definitions as tables: validation, per-step rows, rendering and payloads, plus the
expansion of form specs and task prompts into workflows.

Definitions are parsed once with ``from_json`` into ``map<string, variant>`` steps, which keeps each
step's keys in file order and each value's JSON type, so rules and rendering need no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtrace.functions.text import py_strip
from webtrace.functions.timeparse import iso_to_timestamp

# Supported step actions.
ACTIONS = ["navigate", "click", "type", "wait_for_selector", "wait_for_time", "extract_text", "scroll",
           "assert_element", "assert_text"]
SELECTOR_ACTIONS = ["click", "assert_element", "assert_text", "wait_for_selector", "type"]
SCROLL_DIRECTIONS = ["up", "down", "left", "right", "to_element", "page_down", "page_up", "home", "end"]
AMOUNT_DIRECTIONS = ["up", "down", "left", "right"]
STEP_KEYS = ["type", "actionType", "action"]

_DOC = "struct<name:variant,steps:variant>"
_STEPS = "struct<steps:array<map<string,variant>>>"
_NUMERIC = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"]


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _str(v: Column) -> Column:
    return F.when(_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _num(v: Column) -> Column:
    k = _kind(v)
    return F.when(k.isin(*_NUMERIC) | k.startswith("DECIMAL"), F.try_variant_get(v, "$", "double"))


def _given(v: Column) -> Column:
    return v.isNotNull() & (_kind(v) != "VOID")


def step_action(step: Column) -> Column:
    """actionType, or 'action' in the older flat layout."""
    return F.coalesce(_str(step["actionType"]), _str(step["action"]))


def step_ok(step: Column) -> Column:
    """Per-action rules for one step (a ``map<string, variant>``)."""
    act = step_action(step)
    sel = _str(step["selector"])
    sel_ok = F.coalesce(py_strip(sel) != "", F.lit(False))
    url = _str(step["url"])
    text_ok = _kind(step["text"]) == "STRING"
    timeout = step["timeout"]
    timeout_ok = ~_given(timeout) | F.coalesce(_num(timeout) >= 0, F.lit(False))
    duration_ok = F.coalesce(_num(step["duration"]) > 0, F.lit(False))

    def blank_if_given(v: Column) -> Column:
        return ~_given(v) | F.coalesce(py_strip(_str(v)) != "", F.lit(False))

    direction = _str(step["direction"])
    amount = step["amount"]
    amount_num = _num(amount)
    amount_ok = ~_given(amount) | (F.coalesce(direction.isin(*AMOUNT_DIRECTIONS), F.lit(False))
                                    & F.coalesce((amount_num > 0) & (amount_num == F.floor(amount_num))
                                                 & ~_kind(amount).isin("DOUBLE", "FLOAT")
                                                 & ~_kind(amount).startswith("DECIMAL"), F.lit(False)))
    scroll_ok = (F.coalesce(direction.isin(*SCROLL_DIRECTIONS), F.lit(False))
                 & (F.coalesce(direction != "to_element", F.lit(True)) | sel_ok) & amount_ok)
    rule = (F.when(act == "navigate", F.coalesce(url != "", F.lit(False)))
            .when(act == "type", sel_ok & text_ok)
            .when(act == "wait_for_selector", sel_ok & timeout_ok)
            .when(act.isin("click", "assert_element", "assert_text"), sel_ok)
            .when(act == "wait_for_time", duration_ok)
            .when(act == "extract_text", blank_if_given(step["attribute"]) & blank_if_given(step["variableName"]))
            .when(act == "scroll", scroll_ok)
            .otherwise(F.lit(False)))
    return F.coalesce(act.isin(*ACTIONS) & rule, F.lit(False))


def parse_workflows(files: DataFrame, path_col: str = "path", body_col: str = "body") -> DataFrame:
    """Per file: path, name, n_steps, valid, errors and the parsed ordered steps.

    errors are sorted distinct messages: 'json' (not a JSON object), 'name' (missing or empty),
    'steps' (not a non-empty list) and 'step <i>' (0-based) for each step breaking its rules.
    """
    doc = F.try_parse_json(F.col(body_col))
    is_obj = F.try_variant_get(doc, "$", "map<string,variant>").isNotNull()
    name = F.try_variant_get(doc, "$.name", "variant")
    steps_v = F.try_variant_get(doc, "$.steps", "variant")
    steps_arr = F.try_variant_get(steps_v, "$", "array<variant>")
    ordered = F.from_json(F.col(body_col), _STEPS)["steps"]
    # One entry that is not an object makes that result null; then each entry is read by itself, and such a one is null.
    single = F.transform(steps_arr, lambda v: F.try_variant_get(v, "$", "map<string,variant>"))
    base = files.select(
        F.col(path_col).alias("path"), is_obj.alias("_obj"),
        F.when(is_obj, _str(name)).alias("name"),
        F.when(is_obj, F.size(steps_arr)).cast("int").alias("n_steps"),
        F.when(is_obj & steps_arr.isNotNull(),
               F.when(F.size(ordered) == F.size(steps_arr), ordered).otherwise(single)).alias("steps"))
    name_ok = F.coalesce(F.col("name") != "", F.lit(False))
    steps_ok = F.coalesce(F.col("n_steps") > 0, F.lit(False))
    step_errors = F.transform(F.coalesce(F.col("steps"), F.array().cast("array<map<string,variant>>")),
                              lambda s, i: F.when(~step_ok(s), F.concat(F.lit("step "), i.cast("string"))))
    errors = F.when(~F.col("_obj"), F.array(F.lit("json"))).otherwise(F.array_sort(F.array_distinct(F.filter(
        F.concat(F.array(F.when(~name_ok, F.lit("name")), F.when(~steps_ok, F.lit("steps"))), step_errors),
        lambda x: x.isNotNull()))))
    return (base.withColumn("errors", errors)
            .withColumn("valid", F.size("errors") == 0)
            .select("path", "name", "n_steps", "valid", "errors", "steps"))


def explode_steps(parsed: DataFrame) -> DataFrame:
    """One row per step of valid definitions: name, idx, action_type, params (map, file order)."""
    valid = parsed.where(F.col("valid"))
    ex = valid.select("name", F.posexplode("steps").alias("idx", "step"))
    params = F.map_filter(F.col("step"), lambda k, v: ~k.isin(*STEP_KEYS))
    return ex.select("name", F.col("idx").cast("int").alias("idx"),
                     step_action(F.col("step")).alias("action_type"), params.alias("params"))


def params_json(params: Column) -> Column:
    return F.to_json(params)


def _py_value_text(v: Column) -> Column:
    """How a parameter value prints in a rendered line: strings quoted, True/False, None, numbers."""
    k = _kind(v)
    return (F.when(v.isNull() | (k == "VOID"), F.lit("None"))
            .when(k == "STRING", F.concat(F.lit("'"), F.try_variant_get(v, "$", "string"), F.lit("'")))
            .when(k == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), F.lit("True")).otherwise(F.lit("False")))
            .otherwise(F.to_json(v)))


def render_line(idx: Column, action_type: Column, params: Column) -> Column:
    """'<n>. ACTION: k='v', n=1' for one step."""
    entries = F.transform(F.map_entries(params), lambda e: F.concat(e["key"], F.lit("="), _py_value_text(e["value"])))
    return F.concat((idx + 1).cast("string"), F.lit(". "),
                    F.coalesce(F.upper(action_type), F.lit("UNKNOWN_ACTION")), F.lit(": "),
                    F.array_join(entries, ", "))


def step_payload(action_type: Column, params: Column) -> Column:
    """{"type":"action","actionType":...} followed by the given (non-null) parameters in order."""
    given = F.map_filter(params, lambda k, v: v.isNotNull() & (_kind(v) != "VOID"))
    head = F.to_json(F.struct(F.lit("action").alias("type"), action_type.alias("actionType")))
    body = F.to_json(given)
    return F.when(F.size(given) == 0, head).otherwise(
        F.concat(F.regexp_replace(head, r"\}$", ""), F.lit(","), F.regexp_replace(body, r"^\{", "")))


def build_payloads(parsed: DataFrame) -> DataFrame:
    """Per valid workflow: name, payload (JSON list of its steps in order), n_steps.

    Each definition's steps stay in the row they were parsed into (one file), so no regrouping
    shuffle is needed to put them back in order.
    """
    per_file = (parsed.where(F.col("valid"))
                .select("path", "name", "n_steps",
                        F.transform(F.col("steps"), lambda s: step_payload(
                            step_action(s), F.map_filter(s, lambda k, v: ~k.isin(*STEP_KEYS)))).alias("payloads")))
    return per_file.select("name", F.concat(F.lit("["), F.array_join("payloads", ","), F.lit("]")).alias("payload"),
                           "n_steps")


# --- generated workflows ---

def _action(action_type: str, *params) -> Column:
    return F.to_json(F.struct(F.lit("action").alias("type"), F.lit(action_type).alias("actionType"), *params),
                     {"ignoreNullFields": "false"})


def expand_form_specs(specs: DataFrame) -> DataFrame:
    """Form spec -> navigate, optional cookie banner, wait+type per field, submit, optional wait.

    Specs whose fields are null give no row. Every field struct carries both keys, so only a
    missing (null) field entry gives error 'field'; a null selector or value is written as given
    (JSON null).
    """
    s = specs.where(F.col("fields").isNotNull())
    bad = F.exists("fields", lambda f: f.isNull())
    cookie = (F.coalesce(F.col("pre_form_cookie_banner_selector"), F.lit("")) != "") & \
             (F.coalesce(F.col("pre_form_cookie_accept_selector"), F.lit("")) != "")
    nav = F.array(_action("navigate", F.col("form_url").alias("url")))
    cookie_steps = F.when(cookie, F.array(
        _action("wait_for_selector", F.col("pre_form_cookie_banner_selector").alias("selector"),
                F.lit(5000).alias("timeout")),
        _action("click", F.col("pre_form_cookie_accept_selector").alias("selector")),
        _action("wait_for_time", F.lit(500).alias("duration")))).otherwise(F.array().cast("array<string>"))
    field_steps = F.flatten(F.transform("fields", lambda f: F.array(
        _action("wait_for_selector", f["selector"].alias("selector"), F.lit(10000).alias("timeout")),
        _action("type", f["selector"].alias("selector"), f["value"].alias("text"),
                F.lit(True).alias("clearBefore")))))
    submit = F.array(_action("click", F.col("submit_selector").alias("selector")))
    success = F.when(F.coalesce(F.col("success_indicator_selector"), F.lit("")) != "", F.array(
        _action("wait_for_selector", F.col("success_indicator_selector").alias("selector"),
                F.lit(15000).alias("timeout")))).otherwise(F.array().cast("array<string>"))
    all_steps = F.concat(nav, cookie_steps, field_steps, submit, success)
    return s.select(
        "workflow_name",
        F.when(~bad, F.size(all_steps)).cast("int").alias("n_steps"),
        F.when(~bad, F.concat(F.lit("["), F.array_join(all_steps, ","), F.lit("]"))).alias("steps"),
        F.when(bad, F.lit("field")).alias("error"))


SEARCH_TIMEOUT_MS = 90000


def expand_search_tasks(tasks: DataFrame, site: str = "google.com") -> DataFrame:
    """One AI search step per task prompt: fixed prompt template, 90 s timeout."""
    t = tasks.where(F.col("prompt").isNotNull())
    prompt = F.concat(F.lit(f"Go to {site} and search for '"), F.col("prompt"),
                      F.lit("'. Confirm that the search results page has loaded."))
    return t.select("task_id", F.concat(F.lit("dynamic_search_"), F.col("task_id")).alias("name"),
                    prompt.alias("step_prompt"), F.lit(SEARCH_TIMEOUT_MS).cast("int").alias("timeout_ms"))


def derive_workflows(steps: DataFrame) -> DataFrame:
    """One replayable workflow per session from its current steps (``current_steps``): session_id, workflow, n_steps, skipped.

    Actions are ordered by event time (unreadable times last), then step id. Navigations, clicks and typed texts are
    kept if a replay can find their target; others are counted in ``skipped``. A session that starts
    otherwise first navigates to where its first kept action happened. Nothing kept gives a null workflow.
    """
    action, kind = F.col("action"), F.lower("action.type")
    page = F.nullif(F.col("url"), F.lit(""))
    target = F.coalesce(F.nullif(action["url"], F.lit("")), page)
    found = F.coalesce(py_strip(action["selector"]) != "", F.lit(False))
    keys = ["type", "actionType", "url", "selector", "textContentMatch", "text"]

    def workflow_step(action_type: str, **values: Column) -> Column:
        given = {"type": F.lit("action"), "actionType": F.lit(action_type), **values}
        return F.struct(*[given.get(k, F.lit(None).cast("string")).alias(k) for k in keys])

    kept = (F.when((kind == "navigate") & target.isNotNull(), workflow_step("navigate", url=target))
            .when((kind == "click") & found, workflow_step(
                "click", selector=action["selector"], textContentMatch=F.nullif(action["text"], F.lit(""))))
            .when((kind == "type") & found & action["text"].isNotNull(), workflow_step("type", selector=action["selector"], text=action["text"])))
    time = iso_to_timestamp("ts")
    sessions = steps.groupBy("session_id").agg(F.sort_array(F.collect_list(F.struct(
        time.isNull().alias("untimed"), time.alias("time"), "step_id", page.alias("page"), kept.alias("step")))).alias("all"))
    listed = sessions.select("session_id", F.size("all").alias("n"), F.filter("all", lambda s: s["step"].isNotNull()).alias("kept"))
    first = F.get("kept", F.lit(0))
    opening = F.when((first["step"]["actionType"] != "navigate") & first["page"].isNotNull(), F.array(workflow_step("navigate", url=first["page"])))
    own = F.transform("kept", lambda s: s["step"])
    whole = listed.select("session_id", (F.col("n") - F.size("kept")).alias("skipped"),
                          F.when(opening.isNotNull(), F.concat(opening, own)).otherwise(own).alias("steps"))
    return whole.select("session_id", F.when(F.size("steps") > 0, F.to_json(F.struct(F.col("session_id").alias("name"), "steps"))).alias("workflow"),
                        F.size("steps").alias("n_steps"), "skipped")

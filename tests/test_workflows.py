"""Workflow jobs compared with plain-Python readings of the same definition files."""

import json

import pyarrow.parquet as pq
import pytest

from webtrace.plans import runs

ACTIONS = {"navigate","click","type","wait_for_selector","wait_for_time","extract_text","scroll","assert_element","assert_text"}
DIRS = {"up","down","left","right","to_element","page_down","page_up","home","end"}
def num(v): return isinstance(v,(int,float)) and not isinstance(v,bool)
def nonblank(v): return isinstance(v,str) and v.strip() != ""
def step_ok(s):
    if not isinstance(s, dict): return False
    a = s.get("actionType") if isinstance(s.get("actionType"), str) else (s.get("action") if isinstance(s.get("action"), str) else None)
    if a not in ACTIONS: return False
    if a == "navigate": return isinstance(s.get("url"), str) and s["url"] != ""
    if a == "type": return nonblank(s.get("selector")) and isinstance(s.get("text"), str)
    if a == "wait_for_selector": return nonblank(s.get("selector")) and (s.get("timeout") is None or (num(s["timeout"]) and s["timeout"] >= 0))
    if a in ("click","assert_element","assert_text"): return nonblank(s.get("selector"))
    if a == "wait_for_time": return num(s.get("duration")) and s["duration"] > 0
    if a == "extract_text":
        return all(s.get(k) is None or nonblank(s.get(k)) for k in ("attribute","variableName"))
    if a == "scroll":
        d = s.get("direction")
        if d not in DIRS: return False
        if d == "to_element" and not nonblank(s.get("selector")): return False
        amt = s.get("amount")
        if amt is not None and not (d in ("up","down","left","right") and isinstance(amt,int) and not isinstance(amt,bool) and amt > 0): return False
        return True
    return False
def check(body):
    try: doc = json.loads(body)
    except ValueError: return None, None, ["json"]
    if not isinstance(doc, dict): return None, None, ["json"]
    errs = set()
    name = doc.get("name") if isinstance(doc.get("name"), str) else None
    if not name: errs.add("name")
    steps = doc.get("steps")
    n = len(steps) if isinstance(steps, list) else None
    if not isinstance(steps, list) or not steps: errs.add("steps")
    if isinstance(steps, list):
        for i, s in enumerate(steps):
            if not step_ok(s): errs.add(f"step {i}")
    return name, n, sorted(errs)


def _bodies(data_dir):
    return {r["path"]: r["body"] for r in pq.read_table(f"{data_dir}/workflow_files.parquet").to_pylist()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_validate_workflows(spark, request, which):
    data_dir = request.getfixturevalue(which)
    bodies = _bodies(data_dir)
    got = {r.path: (r.name, r.n_steps, list(r.errors)) for r in runs.validate_workflows(spark, data_dir).collect()}
    assert got == {p: check(b) for p, b in bodies.items()}


def _py_text(v):
    if v is None:
        return "None"
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, str):
        return f"'{v}'"
    return json.dumps(v)


def test_render_and_payloads(spark, sf001):
    bodies = _bodies(sf001)
    valid = {r.path for r in runs.validate_workflows(spark, sf001).collect() if r.valid}
    expected_lines, expected_payloads = set(), {}
    for p in valid:
        doc = json.loads(bodies[p])
        payload = []
        for i, s in enumerate(doc["steps"]):
            action = s.get("actionType", s.get("action"))
            params = {k: v for k, v in s.items() if k not in ("type", "actionType", "action")}
            line = f"{i + 1}. {action.upper()}: " + ", ".join(f"{k}={_py_text(v)}" for k, v in params.items())
            expected_lines.add((doc["name"], i, line))
            payload.append({"type": "action", "actionType": action,
                            **{k: v for k, v in params.items() if v is not None}})
        expected_payloads[doc["name"]] = (payload, len(doc["steps"]))
    got_lines = {(r.name, r.idx, r.line) for r in runs.render_steps(spark, sf001).collect()}
    assert got_lines == expected_lines
    got_payloads = {r.name: (json.loads(r.payload), r.n_steps) for r in runs.build_payloads(spark, sf001).collect()}
    assert got_payloads == expected_payloads

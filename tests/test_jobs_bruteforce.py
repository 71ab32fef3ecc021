"""Jobs compared with straightforward Python over the same tables (no SQL can state these)."""

import base64
import json
import os
import re
from datetime import datetime, timezone
from html.parser import HTMLParser
from typing import Any, Optional

import pyarrow.parquet as pq
import pytest

from webtrace.plans import collection, dataset, pages, runs


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


class _Text(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hidden, self.parts = 0, []

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in ("script", "style", "template")

    def handle_endtag(self, tag):
        if tag in ("script", "style", "template"):
            self.hidden = max(0, self.hidden - 1)

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)


def py_visible_text(html):
    p = _Text()
    p.feed(html)
    p.close()
    return " ".join(s.strip() for s in p.parts if s.strip())


def py_step_html(data_dir):
    import gzip
    out = {}
    for f in table(data_dir, "step_files"):
        session, step, name = f["path"].split("/")[-3:]
        if name != "observation.html" and not name.endswith("_page.html.gz"):
            continue
        raw = f["content"]
        if name.endswith(".gz") and raw[:2] == b"\x1f\x8b":
            try:
                raw = gzip.decompress(raw)
            except Exception:
                raw = None
        try:
            out[(session, step)] = raw.decode("utf-8") if raw is not None else None
        except UnicodeDecodeError:
            out[(session, step)] = None
    return out


def py_ts(text):
    if not text or not re.match(r"^\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        d = datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if d.tzinfo is None:
        d = d.replace(tzinfo=timezone.utc)
    return d


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_visible_text(spark, request, which):
    data_dir = request.getfixturevalue(which)
    html = py_step_html(data_dir)
    got = {(r.session_id, r.step_id): (r.text, r.n_chars) for r in pages.visible_text(spark, data_dir).collect()}
    expected = {k: (py_visible_text(v), len(py_visible_text(v))) for k, v in html.items() if v is not None}
    assert got == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_significant_change_and_dedup(spark, request, which):
    data_dir = request.getfixturevalue(which)
    html = py_step_html(data_dir)
    lengths = {k: len(py_visible_text(v)) for k, v in html.items() if v is not None}
    current = {}
    for r in table(data_dir, "step_log"):  # of a step that was logged again, the row that landed last counts
        order = [(v is not None, v.encode() if isinstance(v, str) else v or 0) for v in (
            r["landed_at"], r["ts"], r["url"], (r["action"] or {}).get("type"))]
        key = r["session_id"], r["step_id"]
        if key not in current or order > current[key][0]:
            current[key] = order, r["ts"]
    logged = [(*key, ts) for key, (_, ts) in current.items()]
    per_session = {}
    for s, st, ts in logged:
        if (s, st) in lengths:
            per_session.setdefault(s, []).append((py_ts(ts), st))
    expected_sig, expected_keep = {}, set()
    for s, steps in per_session.items():
        steps.sort(key=lambda x: (x[0] is None, x[0] or datetime.min.replace(tzinfo=timezone.utc), x[1]))
        for i, (_, st) in enumerate(steps):
            if i == 0:
                expected_keep.add((s, st, 1))
                continue
            a, b = lengths[(s, steps[i - 1][1])], lengths[(s, st)]
            sig = False if a == b == 0 else True if (a == 0 or b == 0) else abs(a - b) / max(a, b) > 0.05
            expected_sig.setdefault((s, st), []).append((steps[i - 1][1], sig))
            if sig:
                expected_keep.add((s, st, i + 1))
    got = {}
    for r in pages.significant_change(spark, data_dir).collect():
        got.setdefault((r.session_id, r.step_id), []).append((r.prev_step_id, r.significant))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected_sig.items()}
    kept = {(r.session_id, r.step_id, r.step_no) for r in pages.dedup_noop_steps(spark, data_dir).collect()}
    assert kept == expected_keep


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_step_numbering(spark, request, which):
    data_dir = request.getfixturevalue(which)
    distinct = {json.dumps(r, sort_keys=True, default=str): r for r in table(data_dir, "step_log")}.values()
    per_session = {}
    for r in distinct:
        per_session.setdefault(r["session_id"], []).append(r)
    got = {(r.session_id, r.step_no): r.step_id for r in collection.step_numbering(spark, data_dir).collect()}
    assert len(got) == len(distinct)
    for s, rows in per_session.items():
        rows.sort(key=lambda r: (py_ts(r["ts"]) is None, py_ts(r["ts"]) or datetime.min.replace(tzinfo=timezone.utc),
                                 r["step_id"], r["landed_at"]))
        assert [got[(s, i + 1)] for i in range(len(rows))] == [r["step_id"] for r in rows]


def test_list_sessions_and_steps(spark, sf001):
    files = table(sf001, "step_files")
    sessions = sorted({f["path"].split("/")[-3] for f in files})
    got = [(r.session_id, r.position) for r in collection.list_sessions(spark, sf001).collect()]
    assert sorted(got, key=lambda x: x[1]) == [(s, i + 1) for i, s in enumerate(sessions)]
    steps = {}
    for f in files:
        s, st = f["path"].split("/")[-3:-1]
        steps.setdefault(s, set()).add(st)
    expected = {(s, st, i + 1) for s, sts in steps.items() for i, st in enumerate(sorted(sts))}
    assert {(r.session_id, r.step_id, r.position) for r in collection.list_steps(spark, sf001).collect()} == expected


def test_validate_records_against_model(spark, sf001):
    pydantic = pytest.importorskip("pydantic")
    from typing_extensions import Annotated

    url_type = Annotated[pydantic.HttpUrl, pydantic.UrlConstraints(max_length=2083, allowed_schemes=["http", "https"])]

    class Action(pydantic.BaseModel):
        type: str
        selector: Optional[str] = None
        text: Optional[str] = None
        stagehand_metadata: Optional[Any] = None

    class Record(pydantic.BaseModel):
        step_id: str
        session_id: str
        url: url_type
        ts: int
        action: Action
        obs_html_s3_path: Optional[str] = None
        screenshot_s3_path: Optional[str] = None

        @pydantic.field_validator("obs_html_s3_path", "screenshot_s3_path")
        @classmethod
        def storage(cls, v):
            if v is not None and not v.startswith("s3://"):
                raise ValueError("not an s3 path")
            return v

    def errors(e):
        if not isinstance(e, dict):
            return ["action", "session_id", "step_id", "ts", "url"]
        try:
            Record(**e)
            return []
        except pydantic.ValidationError as ex:
            return sorted({str(x["loc"][0]) for x in ex.errors()})

    got = {(r.path, r.position): list(r.errors) for r in dataset.validate_records(spark, sf001).collect()}
    expected = {}
    for f in table(sf001, "record_files"):
        if not f["path"].endswith(".json"):
            continue
        try:
            doc = json.loads(f["body"])
        except ValueError:
            continue
        if isinstance(doc, list):
            for i, e in enumerate(doc):
                expected[(f["path"], i)] = errors(e)
    assert got == expected


def test_load_report_counts(spark, sf001):
    rep = {(r.source, r.reason): r["count"] for r in dataset.load_report(spark, sf001).collect()}
    files = [f for f in table(sf001, "record_files") if f["path"].endswith(".json")]
    bad = sum(1 for f in files if not _is_json(f["body"]))
    not_list = sum(1 for f in files if _is_json(f["body"]) and not isinstance(json.loads(f["body"]), list))
    assert rep.get(("record_files", "bad_json"), 0) == bad
    assert rep.get(("record_files", "not_a_list"), 0) == not_list
    elements = sum(len(json.loads(f["body"])) for f in files if _is_json(f["body"])
                   and isinstance(json.loads(f["body"]), list))
    assert rep.get(("record_files", "loaded"), 0) + rep.get(("record_files", "invalid_record"), 0) == elements


def _is_json(text):
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


def test_decode_and_assemble_steps(spark, sf001):
    caps = {json.dumps(r, sort_keys=True, default=str): r for r in table(sf001, "agent_captures")}.values()

    def dec(s):
        try:
            return base64.b64decode(s, validate=True) if s is not None else None
        except ValueError:
            return None

    expected = set()
    for c in caps:
        if c["step_number_capture"] is None:
            continue
        sid = f'{c["session_id"]}-{c["step_number_capture"]}'
        h, p = dec(c["html_snapshot_b64"]), dec(c["png_snapshot_b64"])
        html_ok = h is not None and len(h) > 0
        expected.add((sid, f'{c["session_id"]}/{sid}/{sid}_page.html.gz' if html_ok else None,
                      f'{c["session_id"]}/{sid}/{sid}_screenshot.webp' if p else None))
    got = {(r.step_id, r.obs_html_gz_path, r.screenshot_webp_path) for r in runs.assemble_steps(spark, sf001).collect()}
    assert got == expected


def test_dataset_statistics(spark, sf001):
    recs = dataset.write_jsonl(spark, sf001).collect()
    stats = dataset.dataset_statistics(spark, sf001).first()
    parsed = [json.loads(r.line) for r in recs]
    assert stats.total_records == len(parsed)
    types = {}
    for p in parsed:
        types[p["action"]["type"]] = types.get(p["action"]["type"], 0) + 1
    assert dict(stats.action_types) == types
    assert stats.unique_domains == len(stats.domains)
    assert all(p["url"].startswith("http") for p in parsed)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_normalize_url_against_model(spark, request, which):
    pydantic = pytest.importorskip("pydantic")
    from typing_extensions import Annotated
    adapter = pydantic.TypeAdapter(
        Annotated[pydantic.HttpUrl, pydantic.UrlConstraints(max_length=2083, allowed_schemes=["http", "https"])])

    def normalised(u):
        try:
            return True, str(adapter.validate_python(u))
        except pydantic.ValidationError:
            return False, None

    data_dir = request.getfixturevalue(which)
    got = {r.url: (r.valid, r.normalized) for r in collection.normalize_urls(spark, data_dir).collect()}
    assert got == {u: normalised(u) for u in got}


class _Scrubber(HTMLParser):
    """Counts what scrubbing changes in a page, using the standard-library parser."""
    EMAIL = re.compile(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}")
    PHONES = [re.compile(p) for p in (r"\b\d{3}[-.\s]?\d{3}[-.\s]?\d{4}\b", r"\(\d{3}\)\s?\d{3}[-.]?\d{4}",
                                      r"\b\d{10}\b")]
    TYPES = {"text", "email", "password", "tel", "search", "url"}

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack, self.counts = [], [0, 0, 0, 0]

    def _scrub(self, t):
        t, e = self.EMAIL.subn("[REDACTED_EMAIL]", t)
        p = 0
        for rx in self.PHONES:
            t, n = rx.subn("[REDACTED_PHONE]", t)
            p += n
        return t, e, p

    def handle_starttag(self, tag, attrs):
        if tag == "input":
            a = dict(attrs)
            if (a.get("type") or "text").lower() in self.TYPES and a.get("value") is not None:
                v, e, p = self._scrub(a["value"])
                if v != a["value"]:
                    self.counts[0] += e
                    self.counts[1] += p
                    self.counts[3] += 1
        elif tag not in ("br", "img", "meta", "link", "hr"):
            self.stack.append(tag)

    def handle_endtag(self, tag):
        while self.stack and self.stack.pop() != tag:
            pass

    def handle_data(self, data):
        if self.stack and self.stack[-1] in ("script", "style", "template"):
            return
        v, e, p = self._scrub(data)
        if v != data:
            self.counts[0] += e
            self.counts[1] += p
            self.counts[2] += 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scrub_html_counts(spark, request, which):
    data_dir = request.getfixturevalue(which)
    html = py_step_html(data_dir)
    for r in pages.scrub_html(spark, data_dir).collect():
        page = html[(r.session_id, r.step_id)]
        expected = [0, 0, 0, 0]
        if page is not None:
            s = _Scrubber()
            s.feed(page)
            s.close()
            expected = s.counts
        assert [r.emails, r.phones, r.nodes_changed, r.attributes_changed] == expected, r.step_id


def test_arrival_lag_report(spark, sf001):
    import numpy as np
    table = pq.read_table(os.path.join(sf001, "step_log.parquet")).to_pylist()
    # Exact repeats collapse: distinct rows keyed by their full JSON form.
    distinct = {json.dumps(r, sort_keys=True, default=str): r for r in table}.values()
    by_day = {}
    for r in distinct:
        try:
            t = datetime.fromisoformat(r["ts"])
            t = t if t.tzinfo else t.replace(tzinfo=timezone.utc)
        except ValueError:
            t = None
        landed = r["landed_at"].replace(tzinfo=timezone.utc)
        lag = None if t is None else (landed - t).total_seconds()
        by_day.setdefault(landed.date(), []).append(lag)
    got = {r.day: r for r in collection.arrival_lag_report(spark, sf001).collect()}
    assert set(got) == set(by_day)
    for day, lags in by_day.items():
        timed = np.array([x for x in lags if x is not None])
        g = got[day]
        assert g.steps == len(lags) and g.unparsable_ts == len(lags) - len(timed)
        assert g.late_steps == int((timed > 3600).sum())
        assert g.lag_max_s == pytest.approx(timed.max())
        # The approximate median is an actual lag whose rank range reaches the middle within 1%.
        below, upto = (timed < g.lag_p50_s).mean(), (timed <= g.lag_p50_s).mean()
        assert g.lag_p50_s in set(timed.tolist())
        assert below <= 0.5 + 0.01 + 1 / len(timed) and upto >= 0.5 - 0.01 - 1 / len(timed)


def test_noop_report_counts_the_filter(spark, sf001):
    # Kept steps per domain are exactly the no-op filter's rows; dropped are the other HTML steps.
    log = pq.read_table(os.path.join(sf001, "step_log.parquet")).to_pylist()
    first = {}
    for r in sorted(log, key=lambda r: (r["landed_at"], r["url"])):
        first.setdefault((r["session_id"], r["step_id"]), r["url"])

    def domain(key):
        url = first.get(key)
        if url is None:
            return None
        return re.split(r"[/?#]", url.split("://", 1)[1], maxsplit=1)[0].lower() if "://" in url else ""
    kept = {}
    for r in pages.dedup_noop_steps(spark, sf001).collect():
        d = domain((r.session_id, r.step_id))
        kept[d] = kept.get(d, 0) + 1
    report = {r.domain: r for r in pages.noop_report(spark, sf001).collect()}
    assert {d: r.kept for d, r in report.items() if r.kept} == kept
    for r in report.values():
        assert r.kept + r.dropped == r.steps and r.dropped_share == pytest.approx(r.dropped / r.steps)
    assert sum(r.steps for r in report.values()) == pages.significant_change(spark, sf001).count() + \
        pages.dedup_noop_steps(spark, sf001).where("step_no = 1").count()

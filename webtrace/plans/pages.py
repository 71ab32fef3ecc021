"""Jobs over stored pages: visible text, change detection, capping, compression and redaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrace.functions import html as H
from webtrace.functions.pii import Stage, build_stages, scrub_struct
from webtrace.functions.urls import netloc
from webtrace.operators import dom, pages, pii
from webtrace.operators.ordering import ordered_scan
from webtrace.plans import common
from webtrace.session import checkpointed
from webtrace.sinks import writers


def visible_text(spark: SparkSession, data_dir: str) -> DataFrame:
    pg = common.html_by_step(spark, data_dir).where(F.col("html").isNotNull())
    return pages.visible_text_of(pg).select("session_id", "step_id", "text", "n_chars")


def _text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged steps that have HTML, with their visible-text length and the event time of their current row."""
    pg = common.html_by_step(spark, data_dir).where(F.col("html").isNotNull())
    lengths = pg.select("session_id", "step_id", F.length(H.visible_text(F.col("html"))).alias("n_chars"))
    return common.ordered_steps(spark, data_dir).join(lengths, ["session_id", "step_id"], "inner")


def _with_previous(spark: SparkSession, data_dir: str, threshold: float) -> DataFrame:
    steps = checkpointed(_text_lengths(spark, data_dir))  # ordering passes over its input twice
    scanned = ordered_scan(steps, ["session_id"], ["_ts", "step_id"], carry_cols=["n_chars", "step_id"],
                           rank_col="step_no")
    return scanned.withColumn("significant", pages.is_significant_change(
        F.col("prev_n_chars"), F.col("n_chars"), threshold))


def significant_change(spark: SparkSession, data_dir: str, threshold: float = pages.DEFAULT_THRESHOLD) -> DataFrame:
    out = _with_previous(spark, data_dir, threshold)
    return out.where(F.col("step_no") > 1).select("session_id", "step_id", "prev_step_id", "significant")


def dom_diff(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per step with a previous one, how many nodes of its page were added, removed and unchanged since then.

    With ``output`` the added and removed nodes are written with their paths and contents.
    """
    pg = common.html_by_step(spark, data_dir).where("html IS NOT NULL")
    steps = checkpointed(common.ordered_steps(spark, data_dir).join(pg.select("session_id", "step_id"), ["session_id", "step_id"]))
    previous = (ordered_scan(steps, ["session_id"], ["_ts", "step_id"], carry_cols=["step_id"], rank_col="step_no")
                .where("step_no > 1").select("session_id", "step_id", "prev_step_id"))
    nodes = dom.changed_nodes(pg, previous)
    if output:
        nodes = checkpointed(nodes)
        writers.write_table(nodes.where("after != before").select("session_id", "step_id", "path", "content", (
            F.col("after") - F.col("before")).alias("change")), output)
    counts = nodes.groupBy("session_id", "step_id").agg(
        F.sum(F.greatest(F.col("after") - F.col("before"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("before") - F.col("after"), F.lit(0))).alias("removed"), F.sum(F.least("after", "before")).alias("unchanged"))
    return previous.join(counts, ["session_id", "step_id"], "left").na.fill(0, ["added", "removed", "unchanged"]).select(
        "session_id", "step_id", "prev_step_id", "added", "removed", "unchanged")


def dedup_noop_steps(spark: SparkSession, data_dir: str, threshold: float = pages.DEFAULT_THRESHOLD) -> DataFrame:
    out = _with_previous(spark, data_dir, threshold)
    return out.where((F.col("step_no") == 1) | F.col("significant")).select(
        "session_id", "step_id", F.col("step_no").cast("int"))


def noop_report(spark: SparkSession, data_dir: str, threshold: float = pages.DEFAULT_THRESHOLD) -> DataFrame:
    """How much the no-op filter removes, per page domain: steps with HTML, kept (first of their
    session or changed significantly), dropped, and the dropped share. Domain as in the PII report
    (first-landed log row of the step)."""
    decided = _with_previous(spark, data_dir, threshold).select(
        "session_id", "step_id", ((F.col("step_no") == 1) | F.col("significant")).alias("_kept"))
    j = decided.join(_step_domains(spark, data_dir), ["session_id", "step_id"], "left")
    per_domain = j.groupBy("domain").agg(F.count(F.lit(1)).alias("steps"), F.count_if("_kept").alias("kept"))
    return per_domain.select(
        "domain", F.col("steps").cast("bigint"), F.col("kept").cast("bigint"),
        (F.col("steps") - F.col("kept")).cast("bigint").alias("dropped"),
        ((F.col("steps") - F.col("kept")) / F.col("steps")).cast("double").alias("dropped_share"))


def cap_length(spark: SparkSession, data_dir: str, max_chars=pages.DEFAULT_MAX_CHARS) -> DataFrame:
    pg = common.html_by_step(spark, data_dir).where(F.col("html").isNotNull())
    n = pages.effective_max_chars(max_chars)
    return pg.select("session_id", "step_id", pages.cap_length(F.col("html"), n).alias("html"),
                     (F.length("html") > n).alias("truncated"))


def gzip_html(spark: SparkSession, data_dir: str, level: int = 9) -> DataFrame:
    pg = common.html_by_step(spark, data_dir).where(F.col("html").isNotNull())
    return pages.gzip_report(pg, "html", level).select("session_id", "step_id", "gz", "raw_bytes", "gz_bytes")


def minify_html(spark: SparkSession, data_dir: str, keep_comments: bool = False, minify_css: bool = True,
                minify_js: bool = True) -> DataFrame:
    """Each step's page without comments and spare white space, scripts and style sheets included, and the bytes saved."""
    pg = common.html_by_step(spark, data_dir).where(F.col("html").isNotNull())
    return pages.minify_report(pg, "html", keep_comments=keep_comments, minify_css=minify_css, minify_js=minify_js).select(
        "session_id", "step_id", F.col("minified").alias("html"), "raw_bytes", "min_bytes", "saved_bytes")


def _step_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged step: the domain of its first-landed distinct log row.

    Exact repeats cannot change which row lands first, so the log is not de-duplicated first.
    """
    logged = common.step_log(spark, data_dir).select("session_id", "step_id", "landed_at", "url")
    first = logged.groupBy("session_id", "step_id").agg(F.min_by("url", F.struct("landed_at", "url")).alias("url"))
    return first.select("session_id", "step_id", netloc(F.col("url")).alias("domain"))


def html_size_report(spark: SparkSession, data_dir: str, max_chars=pages.DEFAULT_MAX_CHARS) -> DataFrame:
    pg = common.html_by_step(spark, data_dir).where(F.col("html").isNotNull())
    n = pages.effective_max_chars(max_chars)
    sized = pages.gzip_report(pg.withColumn("capped", pages.cap_length(F.col("html"), n)), "capped", 9) \
        .withColumn("raw", F.octet_length("html")).withColumn("capped_bytes", F.octet_length("capped"))
    j = sized.join(_step_domains(spark, data_dir), ["session_id", "step_id"], "left")
    return j.groupBy("domain").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("raw").cast("bigint").alias("raw_bytes"),
        F.sum("capped_bytes").cast("bigint").alias("capped_bytes"), F.sum("gz_bytes").cast("bigint").alias("gz_bytes"),
        F.avg("raw").cast("double").alias("mean_raw_bytes"))


# --- redaction ---

def scrub_html(spark: SparkSession, data_dir: str, with_html: bool = True) -> DataFrame:
    pg = common.html_by_step(spark, data_dir)
    s = pg.select("session_id", "step_id", pii.scrub_html(F.col("html"), with_html=with_html).alias("s"))
    return s.select("session_id", "step_id", "s.html", "s.emails", "s.phones", "s.nodes_changed",
                    "s.attributes_changed")


def scrub_input_values(spark: SparkSession, data_dir: str) -> DataFrame:
    pg = common.html_by_step(spark, data_dir).where(F.col("html").isNotNull())
    rows = pg.select("session_id", "step_id", F.explode(pii.input_values(F.col("html"))).alias("v"))
    return rows.select("session_id", "step_id", "v.ordinal", "v.input_type", "v.value_before", "v.value_after")


def scrub_attributes(spark: SparkSession, data_dir: str, attribute_patterns: dict | None = None) -> DataFrame:
    pg = common.html_by_step(spark, data_dir).where(F.col("html").isNotNull())
    s = pg.select("session_id", "step_id", pii.scrub_attributes(F.col("html"), attribute_patterns).alias("s"))
    return s.select("session_id", "step_id", "s.html", "s.attributes_changed")


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    scrubbed = scrub_html(spark, data_dir, with_html=False)
    j = scrubbed.join(_step_domains(spark, data_dir), ["session_id", "step_id"], "left")
    return j.groupBy("domain").agg(
        F.count(F.lit(1)).alias("steps"), F.sum("emails").alias("emails"), F.sum("phones").alias("phones"),
        F.sum("nodes_changed").alias("nodes_changed"), F.sum("attributes_changed").alias("attributes_changed"),
        (F.sum("emails") + F.sum("phones")).alias("total_instances"))


def _only(group: str) -> list[Stage]:
    return [s for s in build_stages() if s.group == group]


def scrub_email(spark: SparkSession, data_dir: str) -> DataFrame:
    s = common.step_log(spark, data_dir).select("step_id", scrub_struct(F.col("action.text"), _only("emails")).alias("s"))
    return s.select("step_id", "s.text", "s.emails")


def scrub_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    s = common.step_log(spark, data_dir).select("step_id", scrub_struct(F.col("action.text"), _only("phones")).alias("s"))
    return s.select("step_id", "s.text", "s.phones")


# Example configuration of user-defined sensitive patterns: category -> patterns.
EXAMPLE_CUSTOM_PATTERNS = {
    "user_ids": [r"user_id_\d+"],
    "custom_tokens": [r"tok_[A-Z]+"],
    "passwords": [r"pw=\S+"],
}


def scrub_custom(spark: SparkSession, data_dir: str, custom_patterns: dict | None = None) -> DataFrame:
    stages = [s for s in build_stages(custom_patterns or EXAMPLE_CUSTOM_PATTERNS) if s.group == "custom"]
    specs = common.form_specs(spark, data_dir)
    fields = specs.select("workflow_name", F.posexplode("fields").alias("position", "f"))
    s = fields.select("workflow_name", F.col("position").cast("int"),
                      scrub_struct(F.col("f.value"), stages).alias("s"))
    return s.select("workflow_name", "position", F.col("s.text").alias("value"), F.col("s.custom").alias("matches"))


def scrub_text(spark: SparkSession, data_dir: str, custom_patterns: dict | None = None) -> DataFrame:
    c = common.agent_captures(spark, data_dir)
    s = c.select("session_id", "step_number_capture",
                 scrub_struct(F.col("extracted_content"), build_stages(custom_patterns)).alias("s"))
    return s.select("session_id", "step_number_capture", F.col("s.text").alias("scrubbed"), "s.emails", "s.phones",
                    "s.custom")


def scrub_llm_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    c = common.agent_captures(spark, data_dir)
    out = pii.scrub_columns(c.select("session_id", "step_number_capture", "raw_llm_response", "extracted_content"),
                            {"raw_llm_response": "raw_llm_response", "extracted_content": "extracted_content"})
    return out.select("session_id", "step_number_capture", "raw_llm_response", "extracted_content",
                      (F.col("emails") + F.col("phones") + F.col("custom")).alias("redactions"))


def scrub_action(spark: SparkSession, data_dir: str) -> DataFrame:
    s = common.step_log(spark, data_dir).select("step_id", pii.scrub_json(F.col("action.stagehand_metadata")).alias("m"))
    return s.select("step_id", F.col("m.json").alias("metadata"), F.col("m.emails").alias("emails"),
                    F.col("m.phones").alias("phones"))


def scrub_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the store with URL, action fields, metadata and HTML scrubbed, and counts."""
    recs = common.step_records_with_html(spark, data_dir)
    stages = build_stages()
    base = recs.select(
        "step_id", "session_id", "url", F.col("action.type").alias("action_type"),
        F.col("action.selector").alias("action_selector"), F.col("action.text").alias("action_text"),
        F.to_json(F.col("action.stagehand_metadata")).alias("metadata"), "html")
    texts = pii.scrub_columns(base, {"url": "url_scrubbed", "action_selector": "action_selector",
                                     "action_text": "action_text"}, stages, count_prefix="t_")
    with_meta = texts.withColumn("m", pii.scrub_json(F.col("metadata"), stages)) \
        .withColumn("h", pii.scrub_html(F.col("html"), stages))
    return with_meta.select(
        "step_id", "session_id", "url_scrubbed", "action_type", "action_selector", "action_text",
        F.col("m.json").alias("metadata"), F.col("h.html").alias("html_scrubbed"),
        (F.col("t_emails") + F.col("m.emails") + F.col("h.emails")).alias("emails"),
        (F.col("t_phones") + F.col("m.phones") + F.col("h.phones")).alias("phones"))


# --- planned preprocessing job ---

def preprocess_steps(spark: SparkSession, data_dir: str, output: str | None = None,
                     max_chars=pages.DEFAULT_MAX_CHARS, threshold: float = pages.DEFAULT_THRESHOLD) -> DataFrame:
    """Scrub pages, drop no-op steps, minify and cap HTML, gzip it; optionally write Parquet
    grouped by session (``writers.write_by_session``).

    Returns (session_id, step_id, step_no, html, emails, phones, raw_bytes, gz_bytes, gz).
    """
    kept = dedup_noop_steps(spark, data_dir, threshold)
    pg = common.html_by_step(spark, data_dir).join(kept, ["session_id", "step_id"], "inner")
    n = pages.effective_max_chars(max_chars)
    s = pg.withColumn("s", pii.scrub_html(F.col("html")))
    out = s.select("session_id", "step_id", "step_no",
                   pages.cap_length(pages.minify_html(F.col("s.html")), n).alias("html"),
                   F.col("s.emails").alias("emails"), F.col("s.phones").alias("phones"))
    out = pages.gzip_report(out, "html", 9)
    if output:
        writers.write_by_session(out, output)
    return out


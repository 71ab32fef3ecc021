"""Jobs over collected steps (step_log) and the artifact store (step_files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrace.functions.binary import has_image_signature, is_gzip
from webtrace.functions.timeparse import iso_to_epoch, iso_to_timestamp
from webtrace.functions.urls import domain, is_s3_path, normalize_url, s3_bucket_prefix, url_is_valid
from webtrace.operators import catalog, filters as flt, images, stats, steps
from webtrace.plans import common
from webtrace.sinks import writers
from webtrace.sources import artifacts
from webtrace.sources.artifacts import html_text, with_keys


# --- statistics over the step log ---

def action_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.count_by(common.step_log(spark, data_dir), F.col("action.type"), "action_type")


def domains_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.domain_counts(common.step_log(spark, data_dir))


def unique_domains_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.unique_domains(common.step_log(spark, data_dir))


def approx_unique_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_domains_sessions(common.step_log(spark, data_dir))


def task_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps and sessions per task with its prompt.

    Steps are aggregated per task before the join, so the hot task is counted map-side and the join
    only sees one row per task.
    """
    per_task = common.step_log(spark, data_dir).groupBy("stagehand_task_id").agg(
        F.count(F.lit(1)).alias("steps"), F.count_distinct("session_id").alias("sessions"))
    tasks = common.agent_tasks(spark, data_dir).select(F.col("task_id").alias("stagehand_task_id"),
                                                       F.trim(F.col("prompt")).alias("prompt"))
    return per_task.join(tasks, "stagehand_task_id", "left").select(
        "stagehand_task_id", "prompt", "steps", "sessions")


def session_step_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    d = common.distinct_steps(spark, data_dir).withColumn("_ts", iso_to_timestamp(F.col("ts")))
    late = F.col("landed_at") > F.col("_ts") + F.expr("INTERVAL 1 HOUR")
    return d.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("steps"), F.min("_ts").alias("first_ts"), F.max("_ts").alias("last_ts"),
        F.count_distinct(domain(F.col("url"))).alias("domains"),
        F.count_distinct("stagehand_task_id").alias("tasks"),
        F.count_if(F.coalesce(late, F.lit(False))).cast("bigint").alias("late_steps"))


def extended_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps, sessions, average steps per session, complete sessions and the successful share."""
    d = common.distinct_steps(spark, data_dir)
    presence = steps.file_presence(with_keys(common.step_files(spark, data_dir).select("path")))
    j = d.join(presence, ["session_id", "step_id"], "left")
    complete_step = F.coalesce(F.col("has_html_file") & F.col("has_screenshot_file"), F.lit(False))
    ok = flt.action_status_predicate(F.col("action.stagehand_metadata"), "success") | \
        flt.action_status_predicate(F.col("action.stagehand_metadata"), "completed")
    per_session = j.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(complete_step.cast("int")).alias("complete"),
        F.sum(ok.cast("int")).alias("ok"))
    agg = per_session.agg(F.sum("n").alias("total_steps"), F.count(F.lit(1)).alias("unique_sessions"),
                          F.sum("complete").alias("complete_sessions"), F.sum("ok").alias("ok"))
    total = F.coalesce(F.col("total_steps"), F.lit(0)).cast("bigint")
    return agg.select(
        total.alias("total_steps"), F.col("unique_sessions").cast("bigint"),
        F.when(F.col("unique_sessions") > 0, F.round(total / F.col("unique_sessions"), 1))
        .otherwise(F.lit(0.0)).cast("double").alias("avg_steps_per_session"),
        F.coalesce(F.col("complete_sessions"), F.lit(0)).cast("bigint").alias("complete_sessions"),
        F.when(total > 0, F.col("ok") / total).otherwise(F.lit(0.0)).cast("double").alias("successful_actions"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of steps breaking each data-quality rule (every rule listed, zero included)."""
    d = common.distinct_steps(spark, data_dir)
    keyed = with_keys(common.step_files(spark, data_dir).select("path", "content"))
    comp = F.col("component")
    per_step = keyed.where(comp.isin("html", "screenshot")).groupBy("session_id", "step_id").agg(
        F.max((comp == "html").cast("int")).alias("has_html"),
        F.max(((comp == "html") & html_text(F.col("name"), F.col("content")).isNull()).cast("int")).alias("html_bad"),
        F.max((comp == "screenshot").cast("int")).alias("has_shot"),
        F.max(((comp == "screenshot") & ~has_image_signature(F.col("content"))).cast("int")).alias("shot_bad"))
    j = d.join(per_step, ["session_id", "step_id"], "left")
    flags = {
        "invalid_url": ~F.coalesce(url_is_valid(F.col("url")), F.lit(False)),
        "unparsable_ts": iso_to_epoch(F.col("ts")).isNull(),
        "empty_action_type": F.coalesce(F.col("action.type"), F.lit("")) == "",
        "bad_storage_path": ~(is_s3_path(F.col("obs_html_gz_path")) & is_s3_path(F.col("screenshot_webp_path"))),
        "missing_html": F.coalesce(F.col("has_html"), F.lit(0)) == 0,
        "html_not_utf8": F.coalesce(F.col("html_bad"), F.lit(0)) == 1,
        "missing_screenshot": F.coalesce(F.col("has_shot"), F.lit(0)) == 0,
        "screenshot_not_image": F.coalesce(F.col("shot_bad"), F.lit(0)) == 1,
    }
    sums = j.agg(*[F.count_if(c).alias(n) for n, c in flags.items()])
    repeated = d.groupBy("step_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count_if(F.col("n") > 1).alias("repeated_step_id"))
    names = list(flags) + ["repeated_step_id"]
    both = sums.unionByName(repeated, allowMissingColumns=True)
    totals = both.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])
    stack = "stack({}, {})".format(len(names), ", ".join(f"'{n}', `{n}`" for n in names))
    return totals.select(F.expr(stack).alias("rule", "count"))


def arrival_lag_report(spark: SparkSession, data_dir: str, late_after_seconds: int = 3600,
                       accuracy: int = 10000) -> DataFrame:
    """Delivery lag of collected steps per arrival day, to choose stream watermarks and watch
    collectors.

    Over distinct step_log rows, grouped by the UTC date of ``landed_at``: steps, unparsable_ts
    (event time not ISO), late_steps (landed more than ``late_after_seconds`` after the event
    time), and the lag in seconds (landed_at minus event time) at the median, 95th and 99th
    percentile and its maximum. Percentiles are approximate (``percentile_approx`` with
    ``accuracy``), so a day's state stays bounded however many steps land on it.
    """
    d = common.distinct_steps(spark, data_dir).select("landed_at", iso_to_timestamp(F.col("ts")).alias("_ts"))
    lag = (F.unix_micros("landed_at") - F.unix_micros("_ts")) / F.lit(1_000_000.0)
    pct = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    per_day = d.groupBy(F.to_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if(F.col("_ts").isNull()).alias("unparsable_ts"),
        F.count_if(lag > late_after_seconds).alias("late_steps"),
        pct.alias("_p"), F.max(lag).alias("lag_max_s"))
    return per_day.select(
        "day", F.col("steps").cast("bigint"), F.col("unparsable_ts").cast("bigint"),
        F.col("late_steps").cast("bigint"),
        F.col("_p")[0].cast("double").alias("lag_p50_s"), F.col("_p")[1].cast("double").alias("lag_p95_s"),
        F.col("_p")[2].cast("double").alias("lag_p99_s"), F.col("lag_max_s").cast("double"))


# --- validation and ids ---

def normalize_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    urls = common.step_log(spark, data_dir).select("url").distinct()
    return urls.select("url", F.coalesce(url_is_valid(F.col("url")), F.lit(False)).alias("valid"),
                       normalize_url(F.col("url")).alias("normalized"))


def validate_storage_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps.storage_path_violations(common.step_log(spark, data_dir))


def make_step_id(spark: SparkSession, data_dir: str) -> DataFrame:
    s = common.step_log(spark, data_dir)
    return s.select("step_id", steps.content_step_id(F.col("session_id"), F.col("ts"), F.col("url"),
                                                     F.col("action")).alias("new_id"))


def parse_storage_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    s = common.step_log(spark, data_dir)
    uris = s.select(F.explode(F.array("screenshot_webp_path", "obs_html_gz_path")).alias("uri")) \
        .where(F.col("uri").isNotNull()).distinct()
    bucket, prefix = s3_bucket_prefix(F.col("uri"))
    return uris.select("uri", bucket.alias("bucket"), prefix.alias("prefix"))


def artifact_path(spark: SparkSession, data_dir: str, base: str = "") -> DataFrame:
    keys = common.step_log(spark, data_dir).select("session_id", "step_id").distinct()
    names = F.array(*[F.lit(n) for n in steps.ARTIFACT_NAMES])
    rows = keys.select("session_id", "step_id", F.explode(names).alias("name"))
    return rows.withColumn("path", steps.artifact_path(base, F.col("session_id"), F.col("step_id"), F.col("name")))


def custom_filter(spark: SparkSession, data_dir: str, predicate="length(url) < 200") -> DataFrame:
    """step_log rows where the predicate (Column or SQL text) is true; null or failure drops the row."""
    s = common.step_log(spark, data_dir)
    return flt.apply_filters(s, [predicate]).select("step_id", "session_id", "url")


def filter_url_domain(spark: SparkSession, data_dir: str, keep=("example",), exclude=("invalid",)) -> DataFrame:
    s = common.step_log(spark, data_dir)
    return flt.apply_filters(s, [flt.url_domain_predicate("url", keep, exclude)]).select(
        "step_id", "session_id", "url")


def filter_action_type(spark: SparkSession, data_dir: str, keep=("click", "type"), exclude=()) -> DataFrame:
    s = common.step_log(spark, data_dir)
    return flt.apply_filters(s, [flt.action_type_predicate("action.type", keep, exclude)]).select(
        "step_id", "session_id", F.col("action.type").alias("action_type"))


def filter_action_status(spark: SparkSession, data_dir: str, required: str = "success",
                         field: str = "status") -> DataFrame:
    s = common.step_log(spark, data_dir)
    kept = flt.apply_filters(s, [flt.action_status_predicate(F.col("action.stagehand_metadata"), required, field)])
    status = F.try_variant_get(F.try_parse_json(F.col("action.stagehand_metadata")), f"$['{field}']", "string")
    return kept.select("step_id", "session_id", status.alias("status"))


def filter_complete_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct steps with a URL, an action type and a usable HTML file or a non-empty screenshot."""
    d = common.distinct_steps(spark, data_dir)
    keyed = with_keys(common.step_files(spark, data_dir).select("path", "content"))
    comp = F.col("component")
    usable_html = (comp == "html") & (F.coalesce(F.length(html_text(F.col("name"), F.col("content"))), F.lit(0)) > 0)
    usable_shot = (comp == "screenshot") & (F.coalesce(F.octet_length("content"), F.lit(0)) > 0)
    per_step = keyed.where(comp.isin("html", "screenshot")).groupBy("session_id", "step_id").agg(
        F.max(usable_html.cast("int")).cast("boolean").alias("has_html"),
        F.max(usable_shot.cast("int")).cast("boolean").alias("has_screenshot"))
    j = d.where((F.coalesce(F.col("url"), F.lit("")) != "") & (F.coalesce(F.col("action.type"), F.lit("")) != ""))
    j = j.join(per_step, ["session_id", "step_id"], "inner")
    return j.where(F.col("has_html") | F.col("has_screenshot")).select(
        "step_id", "session_id", "has_html", "has_screenshot")


# --- ordering within sessions ---

def _ordered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    d = common.distinct_steps(spark, data_dir)
    return d.select("session_id", "step_id", "ts", "landed_at", F.col("action.type").alias("action_type"))


def step_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    out = steps.number_steps(_ordered_keys(spark, data_dir), order=("_ts", "step_id", "landed_at"))
    return out.select("session_id", "step_id", F.col("step_no").cast("int"))


def first_n_steps(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    out = steps.number_steps(_ordered_keys(spark, data_dir), order=("_ts", "step_id"))
    return out.where(F.col("step_no") <= n).select("session_id", "step_id", F.col("step_no").cast("int"))


def session_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running step count, click count and action history per session."""
    return steps.running_history(_ordered_keys(spark, data_dir))


# --- artifact store ---

def assemble_step_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return artifacts.assemble_step_artifacts(common.step_files(spark, data_dir))


def read_html_gz(spark: SparkSession, data_dir: str) -> DataFrame:
    f = common.step_files(spark, data_dir).select("path", "content")
    gz = f.where(F.col("path").endswith("_page.html.gz"))
    html = html_text(F.lit("x.gz"), F.col("content"))
    return gz.select("path", html.alias("html")).withColumn("n_chars", F.length("html").cast("bigint"))


def write_compressed_html(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = with_keys(common.step_files(spark, data_dir).select("path", "content"))
    html = keyed.where(F.col("component") == "html")
    already = is_gzip(F.col("content"))
    return html.select("path", already.alias("already_gzip"),
                       (F.col("path").endswith(".gz") & ~already).alias("needs_gzip"))


def list_sessions(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    return catalog.list_sessions(common.step_files(spark, data_dir).select("path"), prefix)


def list_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.list_steps(common.step_files(spark, data_dir).select("path"))


def read_artifacts(spark: SparkSession, data_dir: str, bucket: str = "trace-store") -> DataFrame:
    """Stored content of every artifact that the steps record, and which are missing or outside the store."""
    keys = catalog.requested_keys(common.step_log(spark, data_dir))
    return catalog.read_artifacts(keys, common.step_files(spark, data_dir), bucket)


def artifact_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = catalog.requested_keys(common.step_log(spark, data_dir))
    return catalog.artifact_exists(keys, common.step_files(spark, data_dir).select("path"))


def missing_screenshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.missing_screenshots(common.distinct_steps(spark, data_dir),
                                       common.step_files(spark, data_dir).select("path"))


def _orphans(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    """Stored sessions (or steps) that no logged step refers to: the cleanup set for deletes."""
    files = with_keys(common.step_files(spark, data_dir).select("path"))
    logged = common.step_log(spark, data_dir)
    keys = ["session_id"] if level == "session" else ["session_id", "step_id"]
    stored = files.select(*keys).distinct()
    return stored.join(logged.select(*keys).distinct(), keys, "left_anti")


def delete_sessions(spark: SparkSession, data_dir: str, sessions: DataFrame | None = None,
                    output: str | None = None) -> DataFrame:
    """Listing after deleting ``sessions`` (default: stored sessions no logged step refers to).

    With ``output`` the remaining store (all listing columns) is rewritten there.
    """
    files = common.step_files(spark, data_dir)
    drop = sessions if sessions is not None else _orphans(spark, data_dir, "session")
    remaining = catalog.without_sessions(files, drop)
    if output:
        writers.write_table(remaining, output)
    return remaining.select("path", "length")


def delete_steps(spark: SparkSession, data_dir: str, step_keys: DataFrame | None = None,
                 output: str | None = None) -> DataFrame:
    """Listing after deleting (session_id, step_id) pairs (default: stored steps not in the log)."""
    files = common.step_files(spark, data_dir)
    drop = step_keys if step_keys is not None else _orphans(spark, data_dir, "step")
    remaining = catalog.without_steps(files, drop)
    if output:
        writers.write_table(remaining, output)
    return remaining.select("path", "length")


def promote_steps(spark: SparkSession, data_dir: str, quarantine_out: str | None = None) -> DataFrame:
    out = steps.promote_steps(common.distinct_steps(spark, data_dir), common.html_by_step(spark, data_dir))
    if quarantine_out:
        writers.write_table(out.where(~F.col("valid")).select(
            "step_id", "session_id", F.array_join("errors", ",").alias("reason")), quarantine_out)
    return out.drop("errors")


# --- images ---

def image_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return images.image_inventory(common.step_files(spark, data_dir))


def plan_image_outputs(spark: SparkSession, data_dir: str, output_format: str = "webp", key_prefix: str = "",
                       output_name: str | None = None) -> DataFrame:
    paths = common.step_log(spark, data_dir).select(F.col("screenshot_webp_path").alias("source_path")) \
        .where(F.coalesce(F.col("source_path"), F.lit("")) != "").distinct()
    return images.plan_outputs(paths, "source_path", output_format, key_prefix, output_name)


def plan_image_params(spark: SparkSession, data_dir: str, target_size=None, output_format: str = "WEBP",
                      quality: int = 80) -> DataFrame:
    return images.plan_params(image_inventory(spark, data_dir), target_size, output_format, quality)


def draw_augmentations(spark: SparkSession, data_dir: str, seed=0) -> DataFrame:
    return images.draw_augmentations(image_inventory(spark, data_dir), seed)


def parse_image_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    uris = common.step_log(spark, data_dir).select(F.col("screenshot_webp_path").alias("uri")) \
        .where(F.col("uri").isNotNull()).distinct()
    p = images.parse_image_uri(F.col("uri"))
    return uris.select("uri", p["bucket"].alias("bucket"), p["key"].alias("key"), p["error"].alias("error"))



def filter_html_regex(spark: SparkSession, data_dir: str, pattern: str = r"<form\b", present: bool = True) -> DataFrame:
    """Stored steps whose HTML contains (or, with present=False, lacks) a match of ``pattern``.

    Steps are those with any stored component; a step without decodable HTML passes only when
    ``present`` is False. The pattern is checked before any data is read.
    """
    flt.check_pattern(pattern)
    files = common.step_files(spark, data_dir)
    keys = with_keys(files.select("path")).where(F.col("component").isNotNull()) \
        .select("session_id", "step_id").distinct()
    html = artifacts.step_html(files)
    j = keys.join(html, ["session_id", "step_id"], "left")
    return j.where(flt.html_regex_predicate(F.col("html"), pattern, present)).select("session_id", "step_id")

"""Dataset-building jobs over exported record files and the artifact store.

Each function takes ``(spark, data_dir)`` (plus keyword parameters) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrace.operators import filters as flt
from webtrace.operators import formatting as fmt
from webtrace.operators import pages, pii, split, stats
from webtrace.plans import common
from webtrace.session import checkpointed
from webtrace.sinks import writers
from webtrace.sources import records


# --- loading and validation ---

def load_record_files(spark: SparkSession, data_dir: str, records_out: str | None = None,
                      quarantine_out: str | None = None) -> DataFrame:
    """Per list element and per rejected file of the ``.json`` record files: path, position,
    step_id, valid, reason. With output paths, valid records and rejected rows are written."""
    elements = records.record_file_elements(common.record_files(spark, data_dir))
    if records_out:
        writers.write_table(_record_table(records.valid_records(elements)), records_out)
    if quarantine_out:
        writers.write_table(elements.where(~F.col("valid")).select("path", "position", "step_id", "reason"),
                            quarantine_out)
    return elements.select("path", "position", "step_id", "valid", "reason")


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.validate_records(common.record_files(spark, data_dir))


def _record_table(recs: DataFrame) -> DataFrame:
    """Records as a Parquet-ready table: the free-form action metadata as JSON text."""
    return recs.withColumn("action", F.struct(
        F.col("action.type"), F.col("action.selector"), F.col("action.text"),
        F.to_json(F.col("action.stagehand_metadata")).alias("stagehand_metadata")))


def load_step_records(spark: SparkSession, data_dir: str, records_out: str | None = None,
                      quarantine_out: str | None = None) -> DataFrame:
    """Per action.json file of the store: path, session_dir, step_dir, step_id, valid, reason. With
    output paths, valid records are written with the record schema and rejected files with their
    reason."""
    checked = records.step_record_files(common.step_files(spark, data_dir))
    if records_out:
        writers.write_table(_record_table(records.valid_records(checked)), records_out)
    if quarantine_out:
        writers.write_table(checked.where(~F.col("valid")).select(
            "path", "session_dir", "step_dir", "step_id", "reason"), quarantine_out)
    return checked.select("path", "session_dir", "step_dir", "step_id", "valid", "reason")


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded and skipped inputs per (source, reason) for both record loaders."""
    elements = records.record_file_elements(common.record_files(spark, data_dir)).select("valid", "reason")
    steps = records.step_record_files(common.step_files(spark, data_dir)).select("valid", "reason")
    return records.load_report(elements, steps)


# --- filters over valid records ---

def _record_rows(df: DataFrame) -> DataFrame:
    return df.select("step_id", "session_id", "url")


def apply_filters(spark: SparkSession, data_dir: str, keep_domains=None, exclude_domains=None,
                  keep_types=None, exclude_types=None, html_regex: str | None = None, html_present: bool = True,
                  extra=()) -> DataFrame:
    """Valid records passing every configured filter (none configured keeps all)."""
    preds = []
    if keep_domains or exclude_domains:
        preds.append(flt.url_domain_predicate("url", keep_domains, exclude_domains))
    if keep_types or exclude_types:
        preds.append(flt.action_type_predicate("action.type", keep_types, exclude_types))
    if html_regex is not None:
        preds.append(flt.html_regex_predicate("html_content", html_regex, html_present))
    preds += list(extra)
    return _record_rows(flt.apply_filters(common.valid_file_records(spark, data_dir), preds))


def filter_by_options(spark: SparkSession, data_dir: str, options: dict | None = None) -> DataFrame:
    preds = flt.predicates_from_options(options)
    return _record_rows(flt.apply_filters(common.valid_file_records(spark, data_dir), preds))


# --- formatting ---

def image_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = common.valid_file_records(spark, data_dir)
    return recs.select("step_id", fmt.image_reference(F.col("screenshot_s3_path")).alias("image_reference"))


def write_jsonl(spark: SparkSession, data_dir: str, include_images: bool = False,
                output: str | None = None) -> DataFrame:
    """(step_id, line) per valid record; with ``output`` the lines are written as JSONL."""
    recs = common.valid_file_records(spark, data_dir)
    out = recs.select("step_id", fmt.record_json(include_images).alias("line"))
    if output:
        writers.write_lines(out, output)
    return out


def format_llm_text(spark: SparkSession, data_dir: str, include_html: bool = True,
                    include_image_path: bool = False) -> DataFrame:
    recs = common.step_records_with_html(spark, data_dir)
    return fmt.format_llm_text(recs, "html", include_html, include_image_path)


def cap_tokens(spark: SparkSession, data_dir: str, max_tokens: int = 512) -> DataFrame:
    rows = format_llm_text(spark, data_dir)
    capped, n = pages.cap_tokens(F.col("text"), max_tokens)
    return rows.select("id", capped.alias("text"), n.alias("n_tokens"))


def write_multimodal(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """LLM text with the image link, for records that have a screenshot path."""
    recs = common.step_records_with_html(spark, data_dir).where(
        F.coalesce(F.col("screenshot_s3_path"), F.lit("")) != "")
    rows = fmt.format_llm_text(recs, "html", include_html=True, include_image_path=True)
    if output:
        writers.write_lines(rows.select(F.to_json(F.struct("id", "text")).alias("line")), output)
    return rows


def format_prompt_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompt/completion rows; the task prompt comes from a left join with the task catalogue.

    Few tasks have most steps. So prompts join the records first, which are small, and pages come by step.
    """
    tasks = common.agent_tasks(spark, data_dir).select(
        F.col("task_id").alias("stagehand_task_id"), F.col("prompt").alias("task_prompt"))
    recs = common.step_records(spark, data_dir).join(tasks, "stagehand_task_id", "left")
    return fmt.format_prompt_completion(common.with_html(recs, data_dir), "html", "task_prompt")


# --- statistics ---

def dataset_statistics(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The statistics row; with ``output`` the document is written as one JSON file when any
    record exists."""
    out = stats.dataset_statistics(common.valid_file_records(spark, data_dir))
    if output:
        writers.write_stats(stats.statistics_json(out), output)
    return out


def write_stats(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    doc = stats.statistics_json(stats.dataset_statistics(common.valid_file_records(spark, data_dir)))
    if output:
        writers.write_stats(doc, output)
    return doc


def html_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.html_length_stats(common.valid_file_records(spark, data_dir))


# --- splits and the builder ---

# Where a record was read (its file and list index): a unique, stable id for seeded splits.
RECORD_ID = ("path", "position")


def _record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each valid record was read and its step, parsed once for the passes of a split."""
    recs = common.valid_file_records(spark, data_dir, keep=RECORD_ID)
    return checkpointed(recs.select(*RECORD_ID, "step_id"))


def split_exact(spark: SparkSession, data_dir: str, train: float = 0.8, validation: float = 0.1,
                test: float = 0.1, seed=42) -> DataFrame:
    out = split.split_exact(_record_ids(spark, data_dir), train, validation, test, seed=seed, id_cols=list(RECORD_ID))
    return out.select("step_id", "split")


def split_two_way(spark: SparkSession, data_dir: str, train_split: float = 0.9, seed=42) -> DataFrame:
    out = split.split_two_way(_record_ids(spark, data_dir), train_split, seed=seed, id_cols=list(RECORD_ID))
    return out.select("step_id", "split")


def build_dataset(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                  include_images: bool = False, train_split: float = 0.9, filter_options: dict | None = None,
                  seed=42, filters=(), redact: bool = False, include_text: bool = False) -> DataFrame:
    """Load -> validate -> filter -> redact -> split -> JSON lines (+ statistics).

    ``filters`` adds predicates to the filter options: Columns, SQL text or Python functions of a record.
    ``redact`` replaces personal data in the records, ``include_text`` adds their training text to the lines.

    Returns (step_id, session_id, split, line). With ``output_dir``: ``train.jsonl`` and
    ``validation.jsonl`` folders (only non-empty ones), ``dataset_stats.json`` over the kept records
    (only if any) and ``load_report`` with skipped inputs per reason.
    """
    files = common.record_files(spark, data_dir)
    elements = records.record_file_elements(files)
    recs = records.valid_records(elements, keep=RECORD_ID)
    kept = flt.apply_filters(recs, [*flt.predicates_from_options(filter_options), *filters])
    if redact:
        kept = pii.scrub_record_fields(kept)
    # Counting, ranking, writing and the statistics pass over the lines; the records are parsed once for them.
    lines = checkpointed(kept.select(
        *RECORD_ID, "step_id", "session_id", fmt.record_json(include_images, include_text).alias("line"),
        F.col("action.type").alias("_type"), F.col("url").alias("_url")))
    out = split.split_two_way(lines.select(*RECORD_ID, "step_id", "session_id", "line"), train_split, seed=seed,
                              id_cols=list(RECORD_ID))
    out = out.select("step_id", "session_id", "split", "line")
    if output_dir:
        for name in (split.TRAIN, split.VALIDATION):
            part = out.where(F.col("split") == name)
            if not part.isEmpty():
                writers.write_lines(part, f"{output_dir.rstrip('/')}/{name}.jsonl")
        doc = stats.statistics_json(stats.dataset_statistics(lines, type_col="_type", url_col="_url"))
        writers.write_stats(doc, f"{output_dir.rstrip('/')}/dataset_stats.json")
        writers.write_table(records.load_report(elements.select("valid", "reason"), None),
                            f"{output_dir.rstrip('/')}/load_report")
    return out

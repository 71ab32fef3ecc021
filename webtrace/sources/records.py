"""Processed step records: loading exported record files and step ``action.json`` files, with
validation against the fixed record schema and a quarantine of what was rejected.

Records are parsed into VARIANT first and validated from there, so a JSON number where a string is
required is seen and rejected instead of silently coerced by a typed reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, LongType, StringType, StructField, StructType, VariantType,
)

from webtrace.functions.binary import utf8_text
from webtrace.functions.urls import normalize_url, url_is_valid
from webtrace.sources.artifacts import file_name, session_of, step_of

# Field names that validation can report, in sorted order.
CHECKED_FIELDS = ["action", "obs_html_s3_path", "screenshot_s3_path", "session_id", "step_id", "ts", "url"]
REQUIRED_FIELDS = ["action", "session_id", "step_id", "ts", "url"]

ACTION_TYPE = StructType([
    StructField("type", StringType()),
    StructField("selector", StringType()),
    StructField("text", StringType()),
    StructField("stagehand_metadata", VariantType()),
])
RECORD_SCHEMA = StructType([
    StructField("step_id", StringType()),
    StructField("session_id", StringType()),
    StructField("stagehand_task_id", StringType()),
    StructField("url", StringType()),
    StructField("ts", LongType()),
    StructField("action", ACTION_TYPE),
    StructField("obs_html_s3_path", StringType()),
    StructField("screenshot_s3_path", StringType()),
    StructField("html_content", StringType()),
    StructField("processed_image_path", StringType()),
])
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# Reasons a loader skips an input.
BAD_JSON = "bad_json"
NOT_A_LIST = "not_a_list"
INVALID_RECORD = "invalid_record"
LOADED = "loaded"

_INT_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_INTEGRAL_TEXT = r"^[+-]?[0-9]+(\.0*)?$"


def _last_key_wins(df: DataFrame) -> None:
    """Let the last value of a key count that a JSON object repeats; by default Spark rejects the whole text.

    Spark reads this session setting when a query runs, so it stays set.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _get(v: Column, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_)


def _kind(v: Column) -> Column:
    """Variant type name: 'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'BOOLEAN', 'OBJECT<..>', 'VOID', ..."""
    return F.schema_of_variant(v)


def _is_object(v: Column) -> Column:
    return F.coalesce(_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def _is_string(v: Column) -> Column:
    return F.coalesce(_kind(v) == "STRING", F.lit(False))


def _absent_or_null(v: Column) -> Column:
    return v.isNull() | (_kind(v) == "VOID")


def coerce_ts(v: Column) -> Column:
    """Lax integer coercion of a variant: integers, integral numbers, integral numeric text and
    booleans (true 1, false 0); null for anything else."""
    kind = _kind(v)
    as_double = _get(v, "$", "double")
    text = _get(v, "$", "string")
    numeric = kind.isin(*_INT_TYPES) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    integral_number = numeric & (as_double == F.floor(as_double))
    text_int = (kind == "STRING") & text.rlike(_INTEGRAL_TEXT)
    return (F.when(kind.isin(*_INT_TYPES), _get(v, "$", "bigint"))
            .when(integral_number, F.floor(as_double).cast("bigint"))
            .when(text_int, F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))
            .when(kind == "BOOLEAN", F.when(_get(v, "$", "boolean"), F.lit(1)).otherwise(F.lit(0)).cast("bigint")))


def record_errors(e: Column) -> Column:
    """Sorted names of the record fields that fail validation (empty array when valid)."""
    is_obj = _is_object(e)
    step_id = _get(e, "$.step_id")
    session_id = _get(e, "$.session_id")
    url = _get(e, "$.url")
    ts = _get(e, "$.ts")
    action = _get(e, "$.action")
    a_type = _get(action, "$.type")
    a_sel = _get(action, "$.selector")
    a_text = _get(action, "$.text")

    def path_ok(p: Column) -> Column:
        return _absent_or_null(p) | (_is_string(p) & _get(p, "$", "string").startswith("s3://"))

    checks = {
        "action": _is_object(action) & _is_string(a_type)
        & (_absent_or_null(a_sel) | _is_string(a_sel)) & (_absent_or_null(a_text) | _is_string(a_text)),
        "obs_html_s3_path": path_ok(_get(e, "$.obs_html_s3_path")),
        "screenshot_s3_path": path_ok(_get(e, "$.screenshot_s3_path")),
        "session_id": _is_string(session_id),
        "step_id": _is_string(step_id),
        "ts": coerce_ts(ts).isNotNull(),
        "url": _is_string(url) & url_is_valid(_get(url, "$", "string")),
    }
    failing = [F.when(~F.coalesce(checks[name], F.lit(False)), F.lit(name)) for name in CHECKED_FIELDS]
    non_object = F.array(*[F.lit(n) for n in REQUIRED_FIELDS])
    return F.when(is_obj, F.filter(F.array(*failing), lambda x: x.isNotNull())).otherwise(non_object)


def record_struct(e: Column) -> Column:
    """The record in ``RECORD_SCHEMA`` form: ts coerced, url normalised, metadata as VARIANT."""
    action = _get(e, "$.action")
    return F.struct(
        _get(e, "$.step_id", "string").alias("step_id"),
        _get(e, "$.session_id", "string").alias("session_id"),
        _get(e, "$.stagehand_task_id", "string").alias("stagehand_task_id"),
        normalize_url(_get(e, "$.url", "string")).alias("url"),
        coerce_ts(_get(e, "$.ts")).alias("ts"),
        F.struct(
            _get(action, "$.type", "string").alias("type"),
            _get(action, "$.selector", "string").alias("selector"),
            _get(action, "$.text", "string").alias("text"),
            F.when(~_absent_or_null(_get(action, "$.stagehand_metadata")),
                   _get(action, "$.stagehand_metadata")).alias("stagehand_metadata"),
        ).alias("action"),
        _get(e, "$.obs_html_s3_path", "string").alias("obs_html_s3_path"),
        _get(e, "$.screenshot_s3_path", "string").alias("screenshot_s3_path"),
        _get(e, "$.html_content", "string").alias("html_content"),
        _get(e, "$.processed_image_path", "string").alias("processed_image_path"),
    )


def _reason(errors: Column) -> Column:
    return F.when(F.size(errors) == 0, F.lit(None).cast("string")).otherwise(
        F.concat(F.lit(INVALID_RECORD + ": "), F.array_join(errors, ",")))


_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_list(text: Column) -> Column:
    """Elements (VARIANT) of a JSON list of any length; null for other or broken JSON.

    Each element is parsed into a value of its own, since one VARIANT holds at most 128 MB. Inside another
    document, text after the end of the list breaks it or gives a second list.
    """
    lists = F.from_json(F.concat(F.lit('{"lists":['), text, F.lit("]}")), "lists array<array<variant>>", _STRICT_JSON)["lists"]
    return F.when(F.size(lists) == 1, F.get(lists, F.lit(0)))


def _is_json(text: Column) -> Column:
    return F.try_parse_json(text).isNotNull() | F.from_json(text, "map<string,variant>", _STRICT_JSON).isNotNull()


def record_file_elements(files: DataFrame, path_col: str = "path", body_col: str = "body") -> DataFrame:
    """One row per file-level rejection and per list element of ``.json`` record files.

    Columns: path, position (null for a file-level row), element (VARIANT), errors, valid, reason,
    step_id (as given, text).
    """
    _last_key_wins(files)
    json_files = files.where(F.col(path_col).endswith(".json")).select(F.col(path_col).alias("path"), F.col(body_col).alias("body"))
    tagged = json_files.select("path", "body", json_list(F.col("body")).alias("elements")).select(
        "path", "elements", F.when(F.col("elements").isNull(), F.when(_is_json(F.col("body")), NOT_A_LIST).otherwise(BAD_JSON))
        .alias("file_reason"))
    rejected = tagged.where(F.col("file_reason").isNotNull()).select(
        "path", F.lit(None).cast("int").alias("position"), F.lit(None).cast("variant").alias("element"),
        F.lit(None).cast(ArrayType(StringType())).alias("errors"), F.lit(False).alias("valid"),
        F.col("file_reason").alias("reason"), F.lit(None).cast("string").alias("step_id"))
    exploded = (tagged.where(F.col("file_reason").isNull())
                .select("path", F.posexplode("elements").alias("position", "element"))
                .withColumn("errors", record_errors(F.col("element"))))
    elements = exploded.select(
        "path", F.col("position").cast("int").alias("position"), "element", "errors",
        (F.size("errors") == 0).alias("valid"), _reason(F.col("errors")).alias("reason"),
        F.try_variant_get(F.col("element"), "$.step_id", "string").alias("step_id"))
    return elements.unionByName(rejected)


def load_record_files(files: DataFrame) -> DataFrame:
    """Per element and file-level rejection: path, position, step_id, valid, reason."""
    return record_file_elements(files).select("path", "position", "step_id", "valid", "reason")


def valid_records(elements: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The valid elements as records (``RECORD_SCHEMA`` columns), repeats kept.

    ``keep`` names element columns to carry along, e.g. ``("path", "position")``, which identify
    each record by where it was read.
    """
    return (elements.where(F.col("valid"))
            .select(*keep, record_struct(F.col("element")).alias("r")).select(*keep, "r.*"))


def read_record_files(files: DataFrame) -> DataFrame:
    """Valid records of a listing of record files (path, body)."""
    return valid_records(record_file_elements(files))


def validate_records(files: DataFrame) -> DataFrame:
    """Every list element of ``.json`` record files: path, position, valid, errors, ts_value."""
    elements = record_file_elements(files).where(F.col("position").isNotNull())
    return elements.select(
        "path", "position", "valid", "errors",
        F.when(~F.array_contains("errors", "ts"), coerce_ts(F.try_variant_get(F.col("element"), "$.ts", "variant")))
        .alias("ts_value"))


def step_record_files(files: DataFrame) -> DataFrame:
    """``<prefix>/<session>/<step>/action.json`` files of an artifact listing as records.

    Columns: path, session_dir, step_dir, element (VARIANT), errors, valid, reason, step_id.
    """
    _last_key_wins(files)
    actions = files.where(file_name(F.col("path")) == "action.json").select(
        "path", session_of(F.col("path")).alias("session_dir"), step_of(F.col("path")).alias("step_dir"),
        F.try_parse_json(utf8_text(F.col("content"))).alias("element"))
    with_errors = actions.withColumn(
        "errors", F.when(F.col("element").isNotNull(), record_errors(F.col("element"))))
    return with_errors.select(
        "path", "session_dir", "step_dir", "element", "errors",
        F.coalesce(F.size("errors") == 0, F.lit(False)).alias("valid"),
        F.when(F.col("element").isNull(), F.lit(BAD_JSON)).otherwise(_reason(F.col("errors"))).alias("reason"),
        F.try_variant_get(F.col("element"), "$.step_id", "string").alias("step_id"))


def load_step_records(files: DataFrame) -> DataFrame:
    """Per action.json file: path, session_dir, step_dir, step_id, valid, reason."""
    return step_record_files(files).select("path", "session_dir", "step_dir", "step_id", "valid", "reason")


def read_step_records(files: DataFrame) -> DataFrame:
    """Valid records of the action.json files of an artifact listing."""
    return valid_records(step_record_files(files).withColumnRenamed("element", "element"))


def load_report(record_elements: DataFrame | None, step_records: DataFrame | None) -> DataFrame:
    """Counts of loaded and skipped inputs per (source, reason)."""
    parts = []
    for source, df in (("record_files", record_elements), ("step_files", step_records)):
        if df is None:
            continue
        reason = F.when(F.col("valid"), F.lit(LOADED)).otherwise(
            F.regexp_extract(F.col("reason"), r"^([a-z_]+)", 1))
        parts.append(df.select(F.lit(source).alias("source"), reason.alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("count"))

"""Screenshot tables: header inventory, output naming, save parameters, augmentation draws, URIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtrace.functions.binary import image_header
from webtrace.sources.artifacts import file_name

# Output format -> content type.
CONTENT_TYPES = {"jpeg": "image/jpeg", "jpg": "image/jpeg", "png": "image/png", "webp": "image/webp",
                 "gif": "image/gif"}
LOSSY_FORMATS = ["JPEG", "WEBP"]
MODES = {"JPEG": "RGB", "PNG": "RGBA", "WEBP": "RGBA"}
DEFAULT_QUALITY = 80


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_screenshot_name(name) -> Column:
    n = _col(name)
    return (n == "screenshot.png") | n.endswith("_screenshot.webp")


def image_inventory(files: DataFrame) -> DataFrame:
    """Per screenshot file: path, format, width, height, status ('ok', 'empty', 'unidentified')."""
    shots = files.where(is_screenshot_name(file_name(F.col("path")))).select("path", "content")
    h = shots.select("path", image_header(F.col("content")).alias("h"))
    return h.select("path", F.col("h.format").alias("format"), F.col("h.width").cast("int").alias("width"),
                    F.col("h.height").cast("int").alias("height"), F.col("h.status").alias("status"))


def file_stem(path) -> Column:
    """os.path.splitext(basename(path))[0]."""
    base = file_name(_col(path))
    return F.regexp_replace(base, r"^(\.*[^.].*?)\.[^.]*$", "$1")


def plan_outputs(paths: DataFrame, path_col: str = "source_path", output_format: str = "webp",
                 key_prefix: str = "", output_name: str | None = None) -> DataFrame:
    """Output name, storage key and content type for each source image path."""
    fmt = (output_format or "").lower()
    if output_name:
        name = F.concat(file_stem(F.lit(output_name)), F.lit("." + fmt))
    else:
        name = F.concat(file_stem(F.col(path_col)), F.lit("_processed." + fmt))
    prefix = key_prefix.strip("/")
    key = F.concat(F.lit(prefix + "/"), name) if prefix else name
    ctype = F.lit(CONTENT_TYPES.get(fmt)).cast("string")
    return paths.select(F.col(path_col).alias("source_path"), name.alias("name"), key.alias("key"),
                        ctype.alias("content_type"))


def check_target_size(target_size) -> tuple[int, int] | None:
    """None, or two positive integers; anything else is an error."""
    if target_size is None:
        return None
    if (isinstance(target_size, (tuple, list)) and len(target_size) == 2
            and all(isinstance(v, int) and not isinstance(v, bool) and v > 0 for v in target_size)):
        return int(target_size[0]), int(target_size[1])
    raise ValueError("target size must be two positive integers")


def plan_params(inventory: DataFrame, target_size=None, output_format: str = "WEBP",
                quality: int = DEFAULT_QUALITY) -> DataFrame:
    """Per readable image: out_width, out_height, quality (clamped 1..100 for lossy formats), mode."""
    size = check_target_size(target_size)
    fmt = (output_format or "").upper()
    if fmt == "JPG":
        fmt = "JPEG"
    ok = inventory.where(F.col("status") == "ok")
    w = F.lit(size[0]) if size else F.col("width")
    h = F.lit(size[1]) if size else F.col("height")
    q = F.lit(max(1, min(100, int(quality)))) if fmt in LOSSY_FORMATS else F.lit(None)
    return ok.select("path", w.cast("int").alias("out_width"), h.cast("int").alias("out_height"),
                     q.cast("int").alias("quality"), F.lit(MODES.get(fmt)).cast("string").alias("mode"))


def _uniform(seed, path: Column, field: str) -> Column:
    """Deterministic uniform draw on [0, 1) from (seed, path, field)."""
    h = F.xxhash64(F.lit(str(seed)), path, F.lit(field))
    return (F.abs(h % F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))


def draw_augmentations(inventory: DataFrame, seed=0) -> DataFrame:
    """Seeded per-image augmentation settings: same seed and path give the same values."""
    ok = inventory.where(F.col("status") == "ok")
    p = F.col("path")
    return ok.select(
        "path", (_uniform(seed, p, "flip") < 0.5).alias("flip"),
        (F.lit(-10.0) + F.lit(20.0) * _uniform(seed, p, "rotation")).alias("rotation"),
        (F.lit(0.8) + F.lit(0.4) * _uniform(seed, p, "brightness")).alias("brightness"),
        (F.lit(0.8) + F.lit(0.4) * _uniform(seed, p, "contrast")).alias("contrast"),
        (F.lit(0.8) + F.lit(0.4) * _uniform(seed, p, "saturation")).alias("saturation"))


_URI_RE = r"(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)"


def parse_image_uri(uri) -> Column:
    """Struct(bucket, key, error): error 'scheme' (not s3), 'bucket' (empty) or 'key' (empty)."""
    u = _col(uri)
    scheme = F.lower(F.regexp_extract(u, _URI_RE, 1))
    bucket = F.regexp_extract(u, _URI_RE, 2)
    key = F.regexp_replace(F.regexp_extract(u, _URI_RE, 3), r"^/+", "")
    error = (F.when(scheme != "s3", F.lit("scheme")).when(bucket == "", F.lit("bucket"))
             .when(key == "", F.lit("key")))
    return F.struct(F.when(error.isNull(), bucket).alias("bucket"), F.when(error.isNull(), key).alias("key"),
                    error.alias("error"))

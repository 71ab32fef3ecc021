"""Binary-content expressions: UTF-8 decoding, gzip and image headers.

Spark has no gzip codec for a column and no image-header parser, so these two are small
Arrow-batched UDFs over the bytes of one artifact each; everything else is built in.
"""

from __future__ import annotations

import gzip
import struct
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType

GZIP_MAGIC = "1F8B"
PIECE = 4 << 20  # bytes of results that a task hands on at once


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(content) -> Column:
    """Bytes read as UTF-8 text; null when they are not valid UTF-8."""
    return F.try_validate_utf8(_col(content).cast("string"))


def is_gzip(content) -> Column:
    """Content starts with the gzip magic bytes 1f 8b."""
    return F.coalesce(F.hex(F.substring(_col(content), 1, 2)) == GZIP_MAGIC, F.lit(False))


def _gunzip_one(b):
    if b is None:
        return None
    out, rest = [], bytes(b)
    while rest.startswith(b"\x1f\x8b"):  # a file may hold several members, one after the other
        member = zlib.decompressobj(16 + zlib.MAX_WBITS)
        try:
            out.append(member.decompress(rest))
        except zlib.error:
            return None
        if not member.eof:
            return None
        rest = member.unused_data
    return b"".join(out)


def in_pieces(batches: Iterator[pa.Array], convert: Callable[[bytes | None], bytes | None]) -> Iterator[pa.Array]:
    """Convert values one by one and hand them on in pieces, as the results of a whole batch may not fit in memory."""
    for values in batches:
        done, size = [], 0
        for value in values:
            done.append(convert(value.as_py()))
            size += len(done[-1] or b"")
            if size >= PIECE:
                yield pa.array(done, pa.binary())
                done, size = [], 0
        if done:
            yield pa.array(done, pa.binary())


@F.arrow_udf(BinaryType())
def _gunzip(content: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return in_pieces(content, _gunzip_one)


# Spark repeats deterministic functions in filters on their results, and each would decompress all pages again.
_gunzip = _gunzip.asNondeterministic()


def gunzip(content) -> Column:
    """Decompressed bytes of gzip content; other content is returned as is, a broken stream is null."""
    c = _col(content)
    return F.when(is_gzip(c), _gunzip(F.when(is_gzip(c), c))).otherwise(c)


def gzip_bytes(content, level: int = 9) -> Column:
    """Gzip stream of the bytes at ``level`` (header time fixed at 0, so output is reproducible)."""
    lvl = int(level)

    @F.arrow_udf(BinaryType())
    def _gzip(content: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_pieces(content, lambda b: None if b is None else gzip.compress(b, compresslevel=lvl, mtime=0))

    return _gzip(_col(content))


IMAGE_HEADER_TYPE = StructType([
    StructField("format", StringType()),
    StructField("width", IntegerType()),
    StructField("height", IntegerType()),
    StructField("status", StringType()),
])

_JPEG_SOF = {0xC0, 0xC1, 0xC2, 0xC3, 0xC5, 0xC6, 0xC7, 0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF}


def _jpeg_size(b: bytes):
    i = 2
    n = len(b)
    while i + 4 <= n:
        if b[i] != 0xFF:
            return None
        marker = b[i + 1]
        if marker == 0xFF:
            i += 1
            continue
        if marker in (0xD8, 0x01) or 0xD0 <= marker <= 0xD7:
            i += 2
            continue
        seg_len = struct.unpack(">H", b[i + 2:i + 4])[0]
        if marker in _JPEG_SOF:
            if i + 9 > n:
                return None
            h, w = struct.unpack(">HH", b[i + 5:i + 9])
            return w, h
        i += 2 + seg_len
    return None


def _webp_size(b: bytes):
    chunk = b[12:16]
    if chunk == b"VP8 " and len(b) >= 30:
        w, h = struct.unpack("<HH", b[26:30])
        return w & 0x3FFF, h & 0x3FFF
    if chunk == b"VP8L" and len(b) >= 25:
        bits = struct.unpack("<I", b[21:25])[0]
        return (bits & 0x3FFF) + 1, ((bits >> 14) & 0x3FFF) + 1
    if chunk == b"VP8X" and len(b) >= 30:
        w = int.from_bytes(b[24:27], "little") + 1
        h = int.from_bytes(b[27:30], "little") + 1
        return w, h
    return None


def image_header_one(b) -> tuple:
    """(format, width, height, status) from the leading bytes of an image file."""
    if b is None:
        return (None, None, None, None)
    b = bytes(b)
    if len(b) == 0:
        return (None, None, None, "empty")
    size = None
    fmt = None
    if b[:8] == b"\x89PNG\r\n\x1a\n":
        fmt = "PNG"
        if len(b) >= 24 and b[12:16] == b"IHDR":
            size = struct.unpack(">II", b[16:24])
    elif b[:2] == b"\xff\xd8":
        fmt = "JPEG"
        size = _jpeg_size(b)
    elif b[:6] in (b"GIF87a", b"GIF89a"):
        fmt = "GIF"
        if len(b) >= 10:
            size = struct.unpack("<HH", b[6:10])
    elif b[:4] == b"RIFF" and b[8:12] == b"WEBP":
        fmt = "WEBP"
        size = _webp_size(b)
    if fmt is None or size is None:
        return (None, None, None, "unidentified")
    return (fmt, int(size[0]), int(size[1]), "ok")


@F.pandas_udf(IMAGE_HEADER_TYPE)
def _image_header(content: pd.Series) -> pd.DataFrame:
    rows = [image_header_one(b) for b in content]
    return pd.DataFrame(rows, columns=["format", "width", "height", "status"]).astype(
        {"width": "Int32", "height": "Int32"})


def image_header(content) -> Column:
    """Struct(format, width, height, status) parsed from image bytes."""
    return _image_header(_col(content))


def has_image_signature(content) -> Column:
    """Content starts with a PNG, JPEG, GIF or WebP signature."""
    h = F.hex(F.substring(_col(content), 1, 12))
    return F.coalesce(
        h.startswith("89504E470D0A1A0A") | h.startswith("FFD8") | h.startswith("474946383761")
        | h.startswith("474946383961") | (h.startswith("52494646") & (F.substring(h, 17, 8) == "57454250")),
        F.lit(False))

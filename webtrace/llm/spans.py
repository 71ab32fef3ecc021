"""Marked spans of texts: where something was found, in characters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

SPANS = StructField("spans", ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()),
                                                   StructField("end", LongType())])))
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

Span = tuple[str, int, int]


def in_characters(text: bytes, spans: Iterable[Span]) -> list[Span]:
    """Spans given in bytes of a UTF-8 text, in characters (code points)."""
    spans = list(spans)
    if not spans or text.isascii():
        return spans
    first_bytes = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    before = np.concatenate(([0], np.cumsum(first_bytes)))
    return [(kind, int(before[start]), int(before[end])) for kind, start, end in spans]


def span_arrays(found: Iterable[Iterable[Span]]) -> pa.Array:
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], ARROW_SPANS)


def of_kinds(kinds: Sequence[str], spans: str = "spans") -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

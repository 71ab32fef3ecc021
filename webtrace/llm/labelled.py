"""Bounded samples of labelled texts, to fit a classifier on the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from webtrace.llm.texts import map_texts

SAMPLE_ROWS = 3000
SAMPLE_BYTES = 8192
PIECE = 1024


def held_out(row_id: Column) -> Column:
    """A fifth of all ids, never used to fit: those whose decimal text has a CRC-32 divisible by 5."""
    return F.coalesce(F.crc32(row_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def pieces(text: bytes, most: int = SAMPLE_BYTES) -> bytes:
    """The text, or if it has more than ``most`` bytes, pieces taken evenly from all of it, a line each."""
    if len(text) <= most:
        return text
    return b"\n".join(text[int(at):int(at) + PIECE] for at in np.linspace(0, len(text) - PIECE, most // PIECE))


def labelled_sample(df: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
                    rows: int = SAMPLE_ROWS) -> tuple[list[bytes], np.ndarray]:
    """Texts and labels (0 or 1) of at most ``rows`` labelled ids that are not held out, in an order fixed by a hash.

    At most ``rows * SAMPLE_BYTES`` bytes of text reach the driver (25 MB as set). Null labels are left out;
    an id labelled twice counts with its higher label.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
              .groupBy(id_col).agg(F.max(label_col).cast("double").alias("_label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(rows))
    texts = df.select(id_col, text_col).join(F.broadcast(chosen.select(id_col)), id_col, "left_semi")
    sample = map_texts(texts, lambda batch: [pa.array([pieces(t) for t in batch], pa.binary())],
                       [StructField("_piece", BinaryType())], id_col, text_col)
    found = {r[id_col]: bytes(r["_piece"]) for r in sample.toLocalIterator()}
    wanted = [(found[r[id_col]], r["_label"]) for r in chosen.collect() if r[id_col] in found]
    return [t for t, _ in wanted], np.array([label for _, label in wanted])

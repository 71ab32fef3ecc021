"""Remove passages that documents share, found by sorting hashes of word windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StringType, StructField, StructType

from webtrace.llm.quality_rules import word_hashes
from webtrace.llm.tables import stored
from webtrace.llm.texts import map_texts
from webtrace.session import shuffle_partitions

WINDOW = 20
BASE = np.uint64(0x9E3779B97F4A7C15)
ANCHOR_BITS = np.uint64(48)  # chance matches only let a few more windows through; fewer bits are less to shuffle
ALL = -1


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` values in a row."""
    out = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for i in range(length):
        out = out * BASE + hashes[i:i + len(out)]
    return (out ^ out >> np.uint64(29)) * BASE


def packed_texts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id and compressed text (``_text``) of every row, for steps that shuffle whole texts and read them in Python."""
    def pack(texts):
        press = zstandard.ZstdCompressor(level=3)
        return [pa.array([press.compress(t) for t in texts], pa.binary())]
    return map_texts(df, pack, [StructField("_text", BinaryType())], id_col, text_col)


def unpacked(texts: pa.Array) -> Iterator[list[bytes]]:
    """The words of every compressed text."""
    press = zstandard.ZstdDecompressor()
    return (press.decompress(t).split() for t in texts.to_pylist())


def later_copies(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` of every row whose whole text is also that of a smaller id."""
    texts = df.select(F.col(id_col).alias("id"), F.md5(F.col(text_col).cast("binary")).alias("digest")).where("id IS NOT NULL")
    first = texts.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return texts.join(first, "digest").where("id > first").select("id").distinct()


def window_anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of words its anchor, the least hash of the short runs in it; and all anchors as they occur.

    Equal windows have equal anchors, so only a window whose anchor occurs twice can be a repeat. Neighbouring
    windows mostly share one: there are far fewer anchors than windows.
    """
    short = rolling(hashes, max(1, window * 2 // 5)) >> np.uint64(64) - ANCHOR_BITS
    span = window - max(1, window * 2 // 5) + 1
    count = max(0, len(short) - span + 1)
    anchors = short[:count].copy()
    for i in range(1, span):
        np.minimum(anchors, short[i:i + count], out=anchors)
    occurs = np.zeros(len(short), bool)
    for i in range(span):
        occurs[i:i + count] |= short[i:i + count] == anchors
    return anchors, short[occurs]


def _anchor_table(df: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Anchors of every document: ``anchor`` and whether it occurs there more than once (``again``)."""
    kind = ArrayType(StructType([StructField("anchor", LongType()), StructField("again", LongType())]))

    def score(texts):
        ends, anchors, again = [0], [], []
        for text in texts:
            found = window_anchors(word_hashes(text.split()), window)[1]
            values, counts = np.unique(found, return_counts=True)
            anchors.append(values.view(np.int64))
            again.append((counts > 1).astype(np.int64))
            ends.append(ends[-1] + len(values))
        rows = pa.StructArray.from_arrays([np.concatenate(anchors or [np.zeros(0, np.int64)]),
                                           np.concatenate(again or [np.zeros(0, np.int64)])], ["anchor", "again"])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)]

    return map_texts(df, score, [StructField("anchors", kind)], id_col, text_col).select(id_col, F.inline("anchors"))


def _window_hashes(id_col: str, window: int):
    """Where windows with a repeated anchor start, and the words of each as two hashes of 64 and 32 bits."""
    half = window // 2

    def run(batches):
        for batch in batches:
            ids, starts, heads, tails = [], [], [], []
            for i, (words, repeated) in enumerate(zip(unpacked(batch.column("_text")), batch.column("_anchors"))):
                hashes = word_hashes(words)
                anchors, _ = window_anchors(hashes, window)
                at = np.flatnonzero(np.isin(anchors, repeated.values.to_numpy().view(np.uint64)))
                heads.append(rolling(hashes, half)[at])
                tails.append(rolling(hashes, window - half)[at + half].view(np.int64) >> 32)
                starts.append(at)
                ids.append(np.full(len(at), i))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(heads).view(np.int64)), pa.array(np.concatenate(tails)),
                     batch.column(id_col).take(pa.array(np.concatenate(ids))), pa.array(np.concatenate(starts))],
                    names=["head", "tail", "id", "start"])
    return run


def _equal_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk the sorted windows of one part and give those that repeat a passage.

    Neighbours with both hashes in common are one group, and all but its first window are repeats. A group
    may begin in the part before or go on in the next one, so the first window of the part's first group and that
    of its last are given too, as ``edge``.
    """
    def windows(columns, chosen, edge):
        head, tail, ids, starts = (c[chosen] for c in columns)
        return pa.RecordBatch.from_arrays(
            [pa.array(head * edge), pa.array(tail * edge), pa.array(ids), pa.array(starts), pa.array(np.full(len(ids), edge))],
            names=["head", "tail", "id", "start", "edge"])

    opened = None  # first window of the group that the walk is in
    for batch in batches:
        if not len(batch):
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if opened is None:
            yield windows(columns, slice(1), True)
        else:
            columns = [np.concatenate(pair) for pair in zip(opened, columns)]
        head, tail, ids, starts = columns
        opens = np.append(True, (head[1:] != head[:-1]) | (tail[1:] != tail[:-1]))
        node = np.maximum.accumulate(np.where(opens, np.arange(len(opens)), 0))
        yield windows(columns, (ids != ids[node]) | (starts != starts[node]), False)
        opened = [c[node[-1]:node[-1] + 1] for c in columns]
    if opened is not None:
        yield windows(opened, slice(None), True)


def repeated_windows(df: DataFrame, copies: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Where windows start whose words also start earlier: in a text with a smaller id, or before in the same.

    Columns ``id`` and ``start`` (in words). Left out are the texts of ``copies`` (see ``later_copies``), whose
    windows all do, and windows whose anchor (see ``window_anchors``) occurs once, of which none does. The others
    are sorted by hashes of their words, then by place. Range partitioning samples them and cuts their order
    into parts of about equal size, also within one passage if it fills several parts, so each part fits in a task.
    """
    anchors = stored(_anchor_table(df, id_col, text_col, window).where(F.col(id_col).isNotNull()))
    repeated = anchors.groupBy("anchor").agg(F.sum(F.col("again") + 1).alias("n")).where("n > 1").select("anchor")
    of_text = (anchors.join(repeated, "anchor").groupBy(id_col).agg(F.collect_list("anchor").alias("_anchors"))
               .join(copies.withColumnRenamed("id", id_col), id_col, "left_anti"))
    texts = packed_texts(df.where(F.col(id_col).isNotNull()), id_col, text_col)
    kinds = [StructField("head", LongType()), StructField("tail", LongType()),
             StructField("id", df.schema[id_col].dataType), StructField("start", LongType())]
    order = ["head", "tail", "id", "start"]
    hashed = (texts.join(of_text, id_col).mapInArrow(_window_hashes(id_col, window), StructType(kinds))
            .repartitionByRange(shuffle_partitions(df.sparkSession), *order).sortWithinPartitions(*order))
    found = stored(hashed.mapInArrow(_equal_windows, StructType([*kinds, StructField("edge", BooleanType())])))
    edges, place = found.where("edge"), F.struct("id", "start")
    first = edges.groupBy("head", "tail").agg(F.min(place).alias("first"))
    late = edges.join(first, ["head", "tail"]).where(place != F.col("first"))
    return found.where("NOT edge").select("id", "start").union(late.select("id", "start")).distinct()


def remove_repeats(df: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by single spaces) of every row.

    Each word is removed that lies in a window of ``window`` words whose sequence starts earlier too, in the texts
    as they are given; so the first text keeps a shared passage. Null, empty and shorter texts lose nothing.
    Rows that repeat an id with its text are one text and lose the same words. A row without id loses nothing.
    """
    def run(batches):
        for batch in batches:
            kept, counts, removed = [], [], []
            for words, starts in zip(unpacked(batch.column(1)), batch.column(2)):
                left = np.ones(len(words) + 1, bool)
                if starts.is_valid:
                    steps = np.zeros(len(words) + 1, np.int64)
                    at = starts.values.to_numpy()
                    at = np.arange(len(words) - window + 1) if at[0] == ALL else at[at + window <= len(words)]
                    np.add.at(steps, at, 1)
                    np.add.at(steps, at + window, -1)
                    left = steps.cumsum() == 0
                counts.append(len(words))
                words = [w for w, keep in zip(words, left) if keep]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string())], names=[id_col, "n_words", "n_removed", "kept"])

    copies = stored(later_copies(df, id_col, text_col))
    starts = (repeated_windows(df, copies, window, id_col, text_col).groupBy("id").agg(F.collect_list("start").alias("_starts"))
              .union(copies.select("id", F.array(F.lit(ALL).cast("long")))))
    joined = packed_texts(df, id_col, text_col).join(starts, F.col(id_col) == F.col("id"), "left")
    return joined.select(id_col, "_text", "_starts").mapInArrow(run, StructType([
        StructField(id_col, df.schema[id_col].dataType), StructField("n_words", LongType()), StructField("n_removed", LongType()),
        StructField("kept", StringType())]))

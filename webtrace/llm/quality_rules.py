"""Quality rules over whole texts: fixed counts, then a calibrated linear model of hashed n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from webtrace.llm.labelled import SAMPLE_ROWS, labelled_sample
from webtrace.llm.texts import map_texts

BUCKET_BITS = 12
BUCKETS = 1 << BUCKET_BITS
MIX = np.uint64(0x9E3779B97F4A7C15)
SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
GOOD_FROM = 0.3
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """64-bit hash of every word; equal words have equal ones."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def repeated_words(hashes: np.ndarray, window: int = 3) -> int:
    """How many words lie in a run of ``window`` words that the text holds more than once."""
    if len(hashes) < window:
        return 0
    runs = np.zeros(len(hashes) - window + 1, np.uint64)
    for i in range(window):
        runs = runs * MIX + hashes[i:i + len(runs)]
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    covered = np.zeros(len(hashes), bool)
    for start in (order[1:][same], order[:-1][same]):
        for i in range(window):
            covered[start + i] = True
    return int(covered.sum())


def text_counts(text: bytes, words: Sequence[bytes], hashes: np.ndarray) -> tuple[int, ...]:
    """The values of COUNTS for a text with these words."""
    lines = [line for line in text.split(b"\n") if not line.isspace() and line]
    return (len(words), len(b"".join(words).decode("utf-8", "replace")), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(hashes))


def ngram_buckets(text: bytes, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Buckets of a text's byte trigrams, its words and its word pairs, each in a range of its own.

    A pair is hashed by the difference of its words, so that any word that follows itself lands in one bucket.
    """
    codes = np.frombuffer(text, np.uint8).astype(np.uint64)
    trigrams = codes[:-2] << np.uint64(16) | codes[1:-1] << np.uint64(8) | codes[2:] if len(codes) > 2 else codes[:0]
    shift = np.uint64(64 - BUCKET_BITS)
    return tuple((grams * MIX >> shift).astype(np.intp) + i * BUCKETS
                 for i, grams in enumerate((trigrams, hashes, hashes[1:] - hashes[:-1])))


@dataclass
class NgramModel:
    """Logistic regression on the shares of hashed n-grams, with its logits calibrated to probabilities."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def logit(self, buckets: Sequence[np.ndarray]) -> float:
        return float(sum(self.weights[b].mean() for b in buckets if len(b)))

    def probability(self, buckets: Sequence[np.ndarray]) -> float:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logit(buckets) + self.shift, -30, 30)))


def _logistic(features: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 200, rate: float = 0.05) -> np.ndarray:
    """Weights and, last, the intercept of a logistic regression, by gradient steps with momentum."""
    features, labels = features.astype(np.float32, copy=False), labels.astype(np.float32)
    weights, pace = np.zeros(features.shape[1] + 1, np.float32), np.zeros(features.shape[1] + 1, np.float32)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30))) - labels
        slope = np.append(error @ features / np.float32(len(labels)) + np.float32(penalty) * weights[:-1], error.mean())
        pace = 0.9 * pace - rate * slope.astype(np.float32)
        weights += pace
    return weights


def fit_ngram_model(df: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                    text_col: str = "text", rows: int = SAMPLE_ROWS) -> NgramModel:
    """Fit the model to four fifths of a bounded sample of labelled texts, and calibrate it on the last fifth.

    If the sample does not hold both labels in both parts, every text gets the share of good labels (1 if none).
    """
    texts, good = labelled_sample(df, labels, label_col, id_col, text_col, rows)
    last = np.arange(len(texts)) % 5 == 4
    model = NgramModel(np.zeros(3 * BUCKETS, np.float32))
    if min((len(set(good[part])) for part in (last, ~last)), default=0) < 2:
        share = np.clip(good.mean() if len(good) else 1.0, 1e-6, 1 - 1e-6)
        model.shift = float(np.log(share / (1 - share)))
        return model
    grams = [ngram_buckets(t, word_hashes(t.split())) for t in texts]
    features = np.zeros((len(texts), 3 * BUCKETS), np.float32)
    for row, buckets in zip(features, grams):
        for b in buckets:
            row += np.bincount(b, minlength=len(row)).astype(np.float32) / max(1, len(b))
    scale = np.sqrt(np.square(features).mean(axis=0)) + 1e-3
    features /= scale
    model.weights = _logistic(features[~last], good[~last], penalty=1e-3)[:-1] / scale
    logits = np.array([[model.logit(grams[i])] for i in np.flatnonzero(last)])
    spread = logits.std() or 1.0
    slope, shift = _logistic(logits / spread, good[last], penalty=1e-3)
    model.slope, model.shift = float(slope / spread), float(shift)
    return model


def judge_quality(df: DataFrame, model: NgramModel, good_from: float = GOOD_FROM, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Counts and verdict of every row: id, COUNTS, ``probability``, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 50 words, or if more than half of its words lie in repeated
    runs of three. What passes is kept if the model gives it at least ``good_from``. Null and empty texts have
    no words and fail; repeated rows get the same verdict.
    """
    def score(texts):
        counts, probabilities = [], []
        for text in texts:
            words = text.split()
            hashes = word_hashes(words)
            counts.append(text_counts(text, words, hashes))
            probabilities.append(model.probability(ngram_buckets(text, hashes)))
        columns = zip(*counts) if counts else [()] * len(COUNTS)
        return [*(pa.array(c, pa.int64()) for c in columns), pa.array(probabilities, pa.float64())]

    fields = [*(StructField(c, LongType()) for c in COUNTS), StructField("probability", DoubleType())]
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (map_texts(df, score, fields, id_col, text_col).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= good_from)))

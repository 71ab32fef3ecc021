"""Quality of whole texts by a convolutional network over their bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from webtrace.llm.byte_net import ByteNet, chunks_of
from webtrace.llm.labelled import SAMPLE_ROWS, labelled_sample
from webtrace.llm.texts import map_texts

GOOD_FROM = 0.3


def fit_quality_net(df: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                    text_col: str = "text", rows: int = SAMPLE_ROWS, epochs: int = 8) -> ByteNet:
    """Train the network on a bounded sample of labelled texts (see ``labelled_sample``), always to the same result.

    If the sample does not hold both labels there is nothing to tell apart, and every text scores 0.5.
    """
    texts, good = labelled_sample(df, labels, label_col, id_col, text_col, rows)
    net = ByteNet()
    if len(set(good)) < 2:
        net.weights |= {"out": np.zeros_like(net.weights["out"]), "bias": np.zeros_like(net.weights["bias"])}
        return net
    return net.train([chunks_of(t) for t in texts], good, epochs)


def score_quality(df: DataFrame, net: ByteNet, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``score`` (0 to 1, higher: better) of every row, from its whole text.

    Null and empty texts get the score of an empty chunk; repeated rows get equal scores.
    """
    def score(texts):
        return [pa.array(net.scores(texts).astype(np.float64))]
    return map_texts(df, score, [StructField("score", DoubleType())], id_col, text_col)


def keep_good(df: DataFrame, net: ByteNet, good_from: float = GOOD_FROM, text_col: str = "text") -> DataFrame:
    """The rows of ``df`` whose text scores at least ``good_from``."""
    def keep(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
            scores = net.scores([(t or "").encode("utf-8", "replace") for t in texts])
            yield batch.filter(pa.array(scores >= good_from))
    return df.mapInArrow(keep, df.schema)

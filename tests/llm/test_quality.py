"""Quality models on held-out rows, and the counts of the quality rules against plain Python."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_rows
from webtrace.llm import quality_model, quality_rules
from webtrace.llm.byte_net import REACH, REPEAT, RUN, ByteNet, chunks_of, repeats_marked
from webtrace.llm.labelled import held_out


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    """Documents of a fifth of the labelled ids were held out from both models."""
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    return docs, labels, docs.join(labels.where(held_out(F.col("doc_id"))), "doc_id")


def test_network_tells_held_out_texts(spark, labelled):
    docs, labels, rest = labelled
    net = quality_model.fit_quality_net(docs, labels)
    scored = quality_model.score_quality(rest, net).join(rest.select("doc_id", "quality"), "doc_id").toPandas()
    right = (scored.score >= quality_model.GOOD_FROM) == (scored.quality == 1)
    assert right[scored.quality == 0].mean() > 0.9
    assert right[scored.quality == 1].mean() > 0.99
    odd = documents(spark, odd_rows())
    assert quality_model.score_quality(odd, net).where("score BETWEEN 0 AND 1").count() == odd.count()
    assert quality_model.keep_good(odd, net, 0.0).count() == odd.count()


def test_every_byte_counts():
    text = bytes(range(1, 256)) * 9
    rows = chunks_of(text)
    assert all(any(text[i:i + 4] in row.tobytes() for row in rows) for i in range(len(text) - 3))
    assert chunks_of(b"").shape[0] == 1 and ByteNet().scores([]).shape == (0,)


@pytest.mark.parametrize("text", [b"", b"ab", b"word " * 9, b"x" * 40, b"to be or not to be, that is " * 3 + b"all",
                                  bytes(range(1, 60)) * 3, b"0123456789abcdef" * 2])
def test_close_repeats_are_marked(text):
    ends = [any(text[i - back - RUN:i - back] == text[i - RUN:i] for back in range(2, min(REACH, i - RUN) + 1))
            for i in range(1, len(text) + 1)]
    assert repeats_marked(text).tolist() == [REPEAT if again else byte for again, byte in zip(ends, text)]


def test_without_labels_nothing_is_told_apart(spark):
    odd = documents(spark, odd_rows())
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    assert set(np.round(quality_model.fit_quality_net(odd, labels).scores([b"", b"a"]), 6)) == {0.5}
    kept = quality_rules.judge_quality(odd, quality_rules.fit_ngram_model(odd, labels)).where("NOT base_failed").select("kept").distinct()
    assert [r.kept for r in kept.collect()] == [True]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(i, i + 3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_plain_python(spark, labelled):
    docs, labels, rest = labelled
    model = quality_rules.fit_ngram_model(docs, labels)
    rows = odd_rows() + [(800, "a | b\n a | b\na | b\n\n\n#<é>% a | b", "s"), (801, "x y z x y z x y", "s"), (802, "é\x0b\x0cü " * 40, "s")]
    found = quality_rules.judge_quality(documents(spark, rows), model).collect()
    assert sorted(((r.doc_id, *(r[c] for c in quality_rules.COUNTS)) for r in found), key=repr) == \
        sorted(((i, *plain_counts(t)) for i, t, _ in rows), key=repr)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in found)
    judged = quality_rules.judge_quality(rest, model).join(rest.select("doc_id", "quality"), "doc_id").where("NOT base_failed").toPandas()
    assert (judged.kept == (judged.quality == 1)).mean() > 0.95
    assert judged.kept[judged.quality == 1].mean() > 0.99

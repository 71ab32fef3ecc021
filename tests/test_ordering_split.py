"""Skew-safe ordered scans and exact splits against brute-force Python."""

import math
import random

import pytest
from pyspark.sql import functions as F

from webtrace.operators.ordering import ordered_scan


def test_ordered_scan_hot_group_spans_partitions(spark):
    rnd = random.Random(7)
    # One hot group holding most rows, several small ones, null keys and tied order values.
    data = [("hot", rnd.randint(0, 50), i) for i in range(900)]
    data += [(f"g{i % 13}", rnd.randint(0, 5), 1000 + i) for i in range(200)]
    data += [(None, rnd.randint(0, 3), 5000 + i) for i in range(20)]
    df = spark.createDataFrame(data, "g string, o int, id int")
    out = ordered_scan(df, ["g"], ["o", "id"], carry_cols=["id"], rank_col="pos", num_partitions=7).collect()
    assert len(out) == len(data)
    expected, counts, prev = {}, {}, {}
    for g, _, i in sorted(data, key=lambda r: (r[0] is None, r[0] or "", r[1], r[2])):
        counts[g] = counts.get(g, 0) + 1
        expected[i] = (counts[g], prev.get(g))
        prev[g] = i
    for r in out:
        assert (r.pos, r.prev_id) == expected[r.id], r


def test_ordered_scan_global_rank(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7919 % 3001).alias("k"))
    out = ordered_scan(df, [], ["k"], rank_col="r", num_partitions=5)
    got = sorted((r.k, r.r) for r in out.collect())
    assert [r for _, r in got] == list(range(1, 3001))

"""Near words and their forms against a comparison of all pairs."""

import random

import pytest

from webtrace.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_forms(counts, times=10):
    out = []
    forms = {}
    neighbours = {w: [v for v in counts if near(v, w)] for w in counts}
    for w, n in counts.items():
        best = min(neighbours[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best is not None and counts[best] >= times * n else None
    for w, n in counts.items():
        root = w
        while forms[root] is not None:
            root = forms[root]
        form = forms[w]
        out.append((w, form, root, n, len(neighbours[w]), counts[form] if form is not None else None))
    return sorted(out)


@pytest.mark.parametrize("partitions", [1, 7])
def test_forms_match_all_pairs(spark, partitions):
    rng = random.Random(partitions)
    counts = {"": 3, "a": 40, "b": 400, "aa": 1, "aab": 10, "ab": 10, "ü": 4000, "𝒳a": 2, "𝒳b": 2, "￿a": 2, "l" * 900: 3, "l" * 901: 90}
    while len(counts) < 500:
        word = "".join(rng.choices("abcé", k=rng.randint(1, 7)))
        counts.setdefault(word, rng.choice([1, 2, 5, 10, 30, 100, 1000, 100_000]))
    rows = [(w, n) for w, n in counts.items()] + [(None, 5), ("zzz", None)]
    rows[0:1] = [("", 1), ("", 2)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        found = spelling.spelling_forms(spark.createDataFrame(rows, "word string, n long")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, found)) == plain_forms(counts)


def test_words_are_letter_runs(spark):
    texts = ["Colour colour, COLOUR! Éclair éclair", None, "", "colours_colours colour2colour", "x" * 50_000 + " " + "x" * 50_000]
    df = spark.createDataFrame([(t, "extra") for t in texts], "text string, n string")
    found = {tuple(r) for r in spelling.count_words(df, least_letters=6).collect()}
    assert found == {("colour", 5), ("colours", 2), ("x" * 50_000, 2)}  # É is no A-Z letter, so it keeps its case


def test_no_words(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "word string, n long")).collect() == []

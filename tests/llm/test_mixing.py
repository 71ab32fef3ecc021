"""Mix plans: targets against plain resharing, totals near the targets, chances kept on average."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from tests.llm.rows import documents, odd_rows
from webtrace.llm import mixing

WEIGHTS = (5, 2, 1)


def plain_targets(sizes, bound=3):
    """Share the sum by weight, cut at the bound, reshare what is cut off until nothing is above it."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    target, free, excess = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while excess > 1e-6 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += excess * weight[s] / total
        excess = sum(max(0.0, target[s] - bound * sizes[s]) for s in names)
        for s in names:
            if target[s] >= bound * sizes[s]:
                target[s] = float(bound * sizes[s])
                free.discard(s)
    return target


def test_plan(spark):
    rows = odd_rows(count=400)
    df = documents(spark, rows)
    found = mixing.plan_mix(df, WEIGHTS, cell_rows=30).collect()
    size = Counter()
    for _, text, source in rows:
        size[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    expected = plain_targets(size)
    assert sum(expected.values()) == pytest.approx(sum(size.values()))
    assert len(found) == len(rows)
    by_target = defaultdict(list)
    for r in found:
        assert 0 <= r.copies <= 3
        by_target[round(r.target, 3), r.source_size].append(r)
    assert set(by_target) == {(round(expected[s], 3), size[s]) for s in size}
    for (target, source_size), own in by_target.items():
        longest = max(r.size for r in own)  # one text is most of its source, and can only be taken whole
        if 0 < target < 3 * source_size:
            assert abs(sum(r.copies * r.size for r in own) - target) <= (longest / 2 if longest > target else 50)
    again = mixing.plan_mix(df.repartition(7), WEIGHTS, cell_rows=30).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, found), key=repr)


def test_flight_keeps_both_totals_and_chances():
    taken = Counter()
    for run in range(2000):
        chances, sizes = [0.3, 0.3, 0.3, 0.7, 0.7, 0.7, 0.5, 0.5], [9.0, 7.0, 7.0, 4.0, 4.0, 4.0, 2.0, 1.0]
        due = sum(c * s for c, s in zip(chances, sizes))
        open_ = mixing.cube_flight(chances, sizes, Random(run))
        assert len(open_) <= 2
        assert sum(chances) == pytest.approx(4.0, abs=1)
        assert sum(c * s for c, s in zip(chances, sizes)) == pytest.approx(due)
        taken.update({i: c for i, c in enumerate(chances)})
    assert all(abs(taken[i] / 2000 - c) < 0.05 for i, c in enumerate([0.3, 0.3, 0.3, 0.7, 0.7, 0.7, 0.5, 0.5]))


def test_widely_spread_sizes_keep_both_totals():
    """The number of documents stays within two, the words within a small document, however much sizes differ."""
    rng = Random(4)
    for _ in range(50):
        sizes = sorted((float(rng.choice([1, 3, 10, 30, 100, 1000, 10_000])) for _ in range(700)), reverse=True)
        chances = [rng.uniform(0.1, 0.9)] * len(sizes)
        documents_due, words_due = sum(chances), sum(c * s for c, s in zip(chances, sizes))
        mixing.land(chances, sizes, mixing.cube_flight(chances, sizes, rng), words_due)
        assert sum(chances) == pytest.approx(documents_due, abs=2)
        assert sum(c * s for c, s in zip(chances, sizes)) == pytest.approx(words_due, abs=30)


def test_rows_that_share_an_id_are_taken_as_planned(spark):
    """Texts without an id are drawn one by one: none takes the copies of another."""
    rows = [(None if i % 2 else 5, f"{i} " * (i + 1), "a") for i in range(40)] + [(9, "b " * 3000, "b")]
    taken = Counter((r.doc_id, r.text) for r in mixing.take_mix(documents(spark, rows).withColumnRenamed("shard", "_place"), (3, 1)).collect())
    assert set(taken.values()) <= {1, 2, 3}
    size = sum((i + 1) for i in range(40))
    assert abs(sum(n * len(t.split()) for (i, t), n in taken.items() if i != 9) - 3 * size) <= 40


def test_taken_rows_follow_the_plan(spark):
    df = documents(spark, odd_rows())
    plan, taken = Counter(), Counter(r.doc_id for r in mixing.take_mix(df, WEIGHTS).collect())
    for r in mixing.plan_mix(df, WEIGHTS).collect():
        plan[r.doc_id] += r.copies
    assert taken == +plan


def test_nothing_to_mix(spark):
    assert mixing.plan_mix(documents(spark, []), WEIGHTS).collect() == []
    assert [r.copies for r in mixing.plan_mix(documents(spark, [(1, None, None), (2, "", "a")]), WEIGHTS).collect()] == [0, 0]

"""Near-duplicate groups against a plain comparison of all pairs of fingerprints."""

import re

import pytest
import xxhash

from tests.llm.rows import documents, odd_rows
from webtrace.llm import simhash


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > len(hashes) / 2)


def plain_groups(prints, distance):
    """Smallest id reachable from each position, by repeated comparison of all pairs."""
    ids = [i for i, _ in prints]
    least = list(ids)
    changed = True
    while changed:
        changed = False
        for i, (_, a) in enumerate(prints):
            for j, (_, b) in enumerate(prints):
                if bin(a ^ b).count("1") <= distance and least[j] is not None and (least[i] is None or least[j] < least[i]):
                    least[i], changed = least[j], True
    return least


def test_groups_match_all_pairs(spark):
    rows = odd_rows()
    prints = [(i, plain_fingerprint(t)) for i, t, _ in rows]
    expected = sorted(zip((i for i, _ in prints), (f"{p:016x}" for _, p in prints), plain_groups(prints, 2)), key=repr)
    found = simhash.near_duplicates(documents(spark, rows)).collect()
    assert sorted(map(tuple, found), key=repr) == expected


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_what_is_near(spark, distance):
    """Chains of fingerprints with one to four bits between neighbours, high bit included."""
    values = [0]
    for step, flips in enumerate([1, 2, 3, 1, 4, 2, 2, 3, 1]):
        values.append(values[-1] ^ sum(1 << (63 - (step * 5 + k) % 64) for k in range(flips)))
    prints = list(zip(range(len(values)), values))
    df = spark.createDataFrame([(i, v - (v >> 63 << 64)) for i, v in prints], "doc_id long, fingerprint long")
    links = [(r.a % 2**64, r.b % 2**64) for r in simhash.fingerprint_links(df, distance).collect()]
    assert all(0 < bin(a ^ b).count("1") <= distance for a, b in links)
    group = {v: v for v in values}
    for _ in values:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    expected = plain_groups(prints, distance)
    for i, a in enumerate(values):
        for j, b in enumerate(values):
            assert (group[a] == group[b]) == (expected[i] == expected[j])


def test_one_of_each_group_stays(spark):
    rows = odd_rows()
    df = documents(spark, rows)
    kept = simhash.keep_one_of_each(df)
    assert kept.columns == df.columns
    groups = {r.component_id for r in simhash.near_duplicates(df).collect()}
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == sorted(groups, key=repr)


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_texts_without_an_id_of_their_own_stay(spark, broadcast):
    """Different texts without an id or under one id are different documents; equal ones are not."""
    texts = [" ".join(f"{word}{i}" for i in range(40)) for word in ("stone", "river", "green", "under", "seven")]
    rows = [(None, texts[0], "a"), (None, texts[1], "a"), (None, texts[1], "a"), (7, texts[2], "a"), (7, texts[3], "a"),
            (7, texts[3], "a"), (None, texts[4], "a"), (8, texts[4], "a"), (None, None, "a"), (None, "", "a")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        kept = [(r.doc_id, r.text) for r in simhash.keep_one_of_each(documents(spark, rows)).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(((i, t) for i, t in kept if t), key=repr) == sorted(
        [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4])], key=repr)
    assert len(kept) == 6


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).collect() == []

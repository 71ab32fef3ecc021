"""Benchmark items in documents: as they are, with other values, with inconsistent values, and absent."""

import random

import pytest

from tests.llm.rows import documents, odd_rows
from webtrace.llm import contamination

ITEM = "Yesterday little Tom bought 5 kg of apples and gave Mary 3 apples before lunch, then Tom ate 5 more."
OTHER = "which of the following words does not belong in this list of plain kitchen things"


@pytest.mark.parametrize("most_broadcast", [0, 1000])
def test_leaks(spark, most_broadcast):
    rng = random.Random(3)
    filler = " ".join(rng.choices(["stone", "river", "green", "under", "seven"], k=300))
    rows = odd_rows() + [
        (700, f"{filler}. {ITEM} {filler}", "a"),
        (701, f"{filler}. {ITEM.replace('Tom', 'Ann').replace('5', '12').replace('kg', 'g').replace('3', '4.5')} {filler}", "a"),
        (702, f"{filler}. {ITEM.replace('then Tom', 'then Bob').replace('ate 5', 'ate 9')} {filler}", "a"),  # values do not agree
        (703, f"{filler}; {OTHER.upper()}!! {OTHER}", "a"),
        (704, " ".join(OTHER.split()[:8]) + " " + filler, "a"),  # half of an item
        (705, "1 2 3 4 5 6 7 8 9 " * 50, "a"),
    ]
    items = spark.createDataFrame([(1, ITEM), (2, OTHER), (3, None), (4, "too short"), (5, "1 2 3 4 5 6 7")], "item_id long, text string")
    found = contamination.find_leaks(documents(spark, rows), items, most_broadcast=most_broadcast).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(700, 1), (701, 1), (703, 2)]
    df = documents(spark, rows)
    kept = contamination.drop_leaks(df, items)
    assert kept.columns == df.columns and kept.count() == len(rows) - 3
    assert contamination.find_leaks(documents(spark, []), items).collect() == []
    assert contamination.find_leaks(df, items.limit(0)).collect() == []


def test_names_that_open_sentences_and_copies_in_any_case(spark):
    tom = "Tom has 3 apples. Tom buys 5 more. How many apples does Tom have?"
    haus = "Der Bauer Karl bringt 12 Eier zum Markt und verkauft dort 7 Eier an seine Nachbarin Berta."
    rows = [
        (1, tom.replace("Tom", "Ann").replace("3", "8").replace("5", "21"), "a"),
        (2, f"so it goes: {tom.lower()} and on", "a"), (3, tom.upper(), "a"), (4, tom.title(), "a"),
        (5, haus.lower(), "a"), (6, haus.replace("Karl", "Otto").replace("12", "30"), "a"),
        (7, "Ann has 8 pears. Bob sells 2 more. How many pears does Eve want?", "a"),
        (8, tom.lower().replace("3", "8"), "a"),
    ]
    items = spark.createDataFrame([(1, tom), (2, haus)], "item_id long, text string")
    found = contamination.find_leaks(documents(spark, rows), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 2), (6, 2), (8, 1)]


def test_rows_are_judged_by_their_own_texts(spark):
    """A leaked text without an id goes, and a clean one stays that shares the id of a leaked one."""
    rows = [(None, f"so {ITEM}", "a"), (None, "clean and short text of seven words", "a"), (1, f"so {ITEM}", "a"),
            (1, "another clean text that has the same id", "a"), (2, None, "a")]
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    kept = contamination.drop_leaks(documents(spark, rows).withColumnRenamed("shard", "_row"), items)
    assert "_row" in kept.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted((r[:2] for r in rows if ITEM not in (r[1] or "")), key=repr)


def test_short_items_are_found_as_whole_lines(spark):
    rows = [(1, "Quiz\n 1. Who wrote it?\nnobody", "a"), (2, "nobody knows who wrote it, or 1 reason why", "a"), (3, "1 WHO WROTE IT", "a"),
            (4, "", "a"), (5, None, "a"), (6, "\n\n?!\n", "a")]
    items = spark.createDataFrame([(1, "1: who wrote it"), (1, "1: who wrote it"), (2, "?"), (3, ""), (4, None)], "item_id long, text string")
    found = contamination.find_leaks(documents(spark, rows), items).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1.0), (3, 1, 1.0)]

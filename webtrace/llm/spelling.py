"""Group the spellings of a word: near words, the likely right form of each, and where its chain of forms ends."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webtrace.llm.tables import stored
from webtrace.session import checkpointed, shuffle_partitions

LETTERS = "a-zÀ-ÿ"  # after A-Z are in lower case
REPLACED, LEFT_OUT, GAP = range(3)  # what a word's pair of nodes skips: a letter that is replaced, or also left out, or nothing
FLUSH = 200_000  # different words that a task counts before it passes their counts on


def count_words(df: DataFrame, text_col: str = "text", least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """Columns ``word`` and ``n``: runs of Latin letters with A-Z in lower case, and how often they occur.

    Words of fewer letters or occurrences than asked are left out. A null text has no words.
    """
    def run(batches):
        words, counts = re.compile(f"[{LETTERS}]{{{least_letters},}}+"), Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(words.findall(text.lower().decode()))  # lower() of bytes changes A-Z alone
                if len(counts) > FLUSH:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        if counts:
            yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})

    texts = df.select(F.col(text_col).cast("binary").alias("text")).where("text IS NOT NULL")
    return (texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


class _Trie:
    """Numbers of trie nodes on the way of one word after another, in the order of their code points.

    Nodes that several tasks may meet are on the way to the last word of some task; these are numbered
    first and alike everywhere, with negative numbers. Others get numbers of the task's own.
    """

    def __init__(self, last_words: list[str], task: int):
        self.shared: dict[tuple[int, str], int] = {}
        for word in last_words:
            node = -1
            for letter in word:
                node = self.shared.setdefault((node, letter), -2 - len(self.shared))
        self.next, self.word, self.way = task << 40, "", [-1]

    def nodes(self, word: str) -> list[int]:
        """Node numbers of the word's beginnings, from the empty one to the whole word."""
        same = 0
        for a, b in zip(self.word, word):
            if a != b:
                break
            same += 1
        del self.way[same + 1:]
        for letter in word[same:]:
            node = self.shared.get((self.way[-1], letter)) if self.way[-1] < 0 else None
            if node is None:
                node, self.next = self.next, self.next + 1
            self.way.append(node)
        self.word = word
        return self.way


def trie_nodes(words: DataFrame) -> DataFrame:
    """Different words, each with its ``place`` in the order of code points and the numbers of its ``nodes``.

    The nodes are those of one trie of all words, from the root to the whole word. Words are sorted over all
    tasks, so that a node's words stand together and each task numbers its nodes in one pass. The last word
    of every task (one row a task) tells which nodes continue in the next.
    """
    ordered = checkpointed(words.select("word").repartitionByRange(shuffle_partitions(words.sparkSession), "word")
                           .sortWithinPartitions("word"))
    last_words = sorted(r[0] for r in ordered.groupBy(F.spark_partition_id()).agg(F.max("word").alias("last"))
                        .select("last").collect())

    def run(batches):
        task = TaskContext.get().partitionId()
        trie, place = _Trie(last_words, task), task << 40
        for batch in batches:
            values, ends = [], [0]
            for word in batch.column(0).to_pylist():
                values += trie.nodes(word)
                ends.append(len(values))
            places = pa.array(range(place, place := place + batch.num_rows), pa.int64())
            nodes = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), places, nodes], names=["word", "place", "nodes"])

    return ordered.mapInArrow(run, "word string, place long, nodes array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """Each ``word`` that has near words, how many (``n_near``), the most frequent of them and itself (``best``) and its count.

    Two words are near if one code point is replaced, or left out in one of them. A word is known by two nodes:
    that of its beginning in the trie of all words and that of its end in the trie of the reversed words. Every
    word skips each of its letters in turn, and also opens a gap at each place; two that then have the
    same pair of nodes are near. At most one word fits a gap, and one for each letter a skipped place, so
    pairs have few words. Where equal letters follow each other, only the last of them counts as left out;
    so each two words meet once.
    """
    starts = stored(trie_nodes(words))
    ends = trie_nodes(words.select(F.reverse("word").alias("word"))).select(F.reverse("word").alias("word"), F.col("nodes").alias("ends"))
    letters, size = F.split("word", ""), F.length("word")
    skipped = F.transform(letters, lambda letter, i: F.struct(
        F.get("nodes", i).alias("start"), F.get("ends", size - 1 - i).alias("end"),
        F.when(letter.eqNullSafe(F.get(letters, i + 1)), REPLACED).otherwise(LEFT_OUT).alias("as")))
    gaps = F.transform("nodes", lambda node, i: F.struct(
        node.alias("start"), F.get("ends", size - i).alias("end"), F.lit(GAP).alias("as")))
    own = F.struct((-F.col("n")).alias("less"), "place")
    pairs = (words.join(starts, "word").join(ends, "word")
             .select(own.alias("own"), F.inline(F.when(size > 0, F.concat(skipped, gaps)).otherwise(gaps))))

    met = Window.partitionBy("start", "end")
    gap, left_out = F.col("as") == GAP, F.col("as") == LEFT_OUT
    best_skip = F.min(F.when(~gap, F.col("own"))).over(met)
    best_gap = F.min(F.when(gap, F.col("own"))).over(met)
    best_left_out = F.min(F.when(left_out, F.col("own"))).over(met)
    near = (F.when(gap, F.count_if(left_out).over(met))
            .otherwise(F.count_if(~gap).over(met) - 1 + F.when(left_out, F.count_if(gap).over(met)).otherwise(0)))
    best = F.when(gap, best_left_out).when(left_out, F.least(best_skip, best_gap)).otherwise(best_skip)
    found = (pairs.select("own.place", near.alias("near"), best.alias("best")).where("near > 0")
             .groupBy("place").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))
    names = starts.select("word", "place")
    return (found.join(names, "place").select("word", "n_near", F.col("best.place").alias("place"), (-F.col("best.less")).alias("best_n"))
            .join(names.withColumnRenamed("word", "best"), "place").select("word", "n_near", "best", "best_n"))


def ends_of_chains(links: DataFrame) -> DataFrame:
    """Follow links from ``word`` to ``root`` until a word without one; each pass doubles the steps taken."""
    links = stored(links.select("word", "root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        followed = stored(links.join(further, "root", "left"))
        links = followed.select("word", F.coalesce("further", "root").alias("root"))
        if followed.where("further IS NOT NULL").isEmpty():
            return links


def spelling_forms(words: DataFrame, times: int = 10) -> DataFrame:
    """Every word with its likely right spelling, from a table of words and their counts (``word``, ``n``).

    Returns ``word``, ``form`` (its most frequent near word, the first by code points of equals, if that occurs at
    least ``times`` times as often; else null), ``root`` (where the chain of forms ends; the word itself without a
    form), ``n``, ``n_near`` (number of near words) and ``form_n``. Rows of one word are added up; null words and
    null counts are left out. An empty table gives an empty result.
    """
    words = stored(words.where("word IS NOT NULL AND n > 0").groupBy("word").agg(F.sum("n").alias("n")))
    fits = F.col("best_n") >= times * F.col("n")
    formed = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(fits, F.col("best")).alias("form"),
        F.when(fits, F.col("best_n")).alias("form_n")))
    roots = ends_of_chains(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

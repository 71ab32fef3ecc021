"""Near-duplicate documents by SimHash, found with meet-in-the-middle ball hashing."""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from webtrace.llm.components import connected_components
from webtrace.llm.tables import row_key, stored, unused_names
from webtrace.llm.texts import map_texts

HASH_SEED = 42
BITS = 64
STEP = 1 << 16  # shingles whose bits are counted at once


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; zero for a text without words.

    Letters A-Z count as a-z. A text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    total, ones = 0, np.zeros(BITS, np.int64)
    while len(part := np.fromiter(islice(hashes, STEP), "<u8")):
        total += len(part)
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``fingerprint`` (the SimHash, as a signed long) of every row."""
    def score(texts):
        return [pa.array(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))]
    return map_texts(df, score, [StructField("fingerprint", LongType())], id_col, text_col)


def fingerprint_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints at most ``max_distance`` bits apart, enough to
    connect all those that the full set of such pairs connects.

    Every fingerprint emits all its variants within half the distance, so two that are close meet
    at a variant between them. A variant's bucket holds at most as many fingerprints as there are
    variants of one, and each is linked with the bucket's first, not with every other: if the
    distance is odd, the first of those that are within the smaller half, which is near to all.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be between 0 and 4")
    near, far = max_distance // 2, (max_distance + 1) // 2
    flips = [sum(1 << i for i in bits) for n in range(far + 1) for bits in combinations(range(BITS), n)]
    masks = F.array(*[F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).cast("long") for m in flips])
    met = (prints.select("fingerprint").where(F.col("fingerprint").isNotNull()).distinct()
           .select("fingerprint", F.explode(masks).alias("flip"))
           .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"),
                   (F.bit_count("flip") <= near).alias("near")))
    first = F.min(F.when(F.col("near"), F.col("fingerprint"))).over(Window.partitionBy("variant"))
    return (met.select("fingerprint", first.alias("first"))
            .where((F.col("fingerprint") != F.col("first"))
                   & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("first"))) <= max_distance))
            .select(F.col("first").alias("a"), F.col("fingerprint").alias("b")).distinct())


def near_duplicates(df: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose SimHashes differ in at most ``max_distance`` bits, directly or over others.

    Returns one row per input row: its id, ``fingerprint`` (16 lowercase hex digits) and
    ``component_id``, the smallest id of its group. Null and empty texts share fingerprint zero and
    so one group. Repeated rows come back repeated; a null id is never a group's smallest unless
    all are null. An empty table gives an empty result.
    """
    prints = stored(fingerprints(df, shingle_words, id_col, text_col))
    firsts = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    linked = connected_components(fingerprint_links(prints, max_distance)).withColumnRenamed("node", "fingerprint")
    grouped = firsts.join(linked, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(df: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The rows of ``df`` without near duplicates: of each group the document with the smallest id stays.

    Ids need not be unique: of several texts with a group's smallest id, or of a group without ids,
    one fixed text stays. Documents of different groups never displace each other.
    """
    row, first = unused_names(df, "row", "first")
    marked = df.withColumn(row, row_key(id_col, text_col))
    groups = near_duplicates(marked, shingle_words, max_distance, row, text_col)
    firsts = groups.select(F.col("component_id").alias(first)).distinct()
    return marked.join(firsts, F.col(row) == F.col(first), "left_semi").dropDuplicates([row]).drop(row)

"""Weighted rendezvous hashing of records to shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000


def rendezvous_shard(keys: Sequence[str], weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a record with these key columns.

    Every shard draws a number in (0, 1) from the key and its own index; the highest ``ln(draw) / weight``
    wins. So each shard gets a share of the keys in proportion to its weight, and when a shard is added
    at the end, a record either stays or moves to the new one; no record moves between old shards.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")

    def drawn(weight: Column, shard: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(*keys, shard), 12)
        return F.struct((F.ln((bits + F.lit(0.5)) / F.lit(float(1 << 52))) / weight).alias("score"), shard.alias("shard"))

    return F.array_max(F.transform(F.array(*[F.lit(float(w)) for w in weights]), drawn))["shard"]


def assign_shards(df: DataFrame, weights: Sequence[float], keys: Sequence[str] = ("doc_id",),
                  shard_col: str = "shard") -> DataFrame:
    """``df`` with each row's shard in ``shard_col`` (a column of that name is replaced).

    Only the key columns and the weights decide, so a record keeps its shard whatever else the table
    holds. Rows with equal keys, repeated rows and rows with a null key among them, share a shard.
    """
    return df.withColumn(shard_col, rendezvous_shard(keys, weights))


def number_slots(df: DataFrame, order: Sequence[str], shard_col: str = "shard", slot_col: str = "slot",
                 rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in ``slot_col`` (replaced if it exists).

    A shard is cut by a hash of ``order`` into parts of about ``rows_per_task`` rows, which are numbered
    apart and then shifted by the sizes of the parts before them, so no task holds a whole shard.
    Ties in ``order`` are numbered in any order.
    """
    parts = 1 + df.count() // rows_per_task
    cut = df.withColumn("_part", F.pmod(F.xxhash64(*order, F.lit("slot")), F.lit(parts)))
    before = Window.partitionBy(shard_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(shard_col, "_part").agg(F.count(F.lit(1)).alias("_rows"))
              .select(shard_col, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy(shard_col, "_part").orderBy(*order))
    return (cut.withColumn("_place", place - 1).join(starts, [shard_col, "_part"])
            .withColumn(slot_col, F.col("_start") + F.col("_place")).drop("_part", "_place", "_start"))


def write_shards(df: DataFrame, path: str, keys: Sequence[str] = ("doc_id",), shard_col: str = "shard",
                 files_per_shard: int = 1) -> None:
    """Write one folder of Parquet files per shard under ``path``, which must not exist yet.

    ``files_per_shard`` splits a shard by a hash of its keys over so many tasks and files.
    """
    file = F.pmod(F.xxhash64(*keys, F.lit("file")), F.lit(files_per_shard))
    df.repartition(F.col(shard_col), file).write.partitionBy(shard_col).parquet(path)

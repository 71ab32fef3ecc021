"""Skew-safe ordered scans: position within a group and the previous row of the group.

A window ``partitionBy(group).orderBy(...)`` sends every row of a group to one task, so one hot
session (or a global ranking, where everything is one group) becomes a single-task sort. Here rows
are instead range-partitioned on (group, order, tie-breaker), which splits a hot group across
many tasks; each task numbers its rows in one sequential pass, and only the groups that cross a
partition boundary need a correction. Those are at most one per partition, so the correction table
has at most one row per partition and is broadcast with that proven bound.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from webtrace.session import checkpoint_dir, shuffle_partitions

PID = "_pid"
IDX = "_idx"
TIE = "_tie"


def _sort_exprs(order: Sequence) -> list[Column]:
    out = []
    for o in order:
        out.append(F.col(o).asc_nulls_last() if isinstance(o, str) else o)
    return out


def _same(a: pd.Series, b: pd.Series) -> pd.Series:
    return (a == b) | (a.isna() & b.isna())


def _scan_partition(group_cols: list[str], carry_cols: list[str], prev_names: list[str]):
    def run(batches):
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        last_group = None      # group values of the previous row in this partition
        last_rank = 0
        last_carry = None
        idx0 = 0
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            if group_cols:
                starts = pd.Series(False, index=pdf.index)
                for g in group_cols:
                    col = pdf[g]
                    starts |= ~_same(col, col.shift(1))
                first_same = last_group is not None and all(
                    (pd.isna(pdf[g].iloc[0]) and pd.isna(lv)) or pdf[g].iloc[0] == lv
                    for g, lv in zip(group_cols, last_group))
                starts.iloc[0] = not first_same
            else:
                starts = pd.Series(False, index=pdf.index)
                starts.iloc[0] = last_group is None
            run_id = starts.cumsum()
            rank = pdf.groupby(run_id.values).cumcount().values + 1
            if not starts.iloc[0]:
                first_run = run_id == run_id.iloc[0]
                rank = rank + first_run.values * last_rank
            out = pdf.copy()
            out[PID] = pid
            out[IDX] = range(idx0, idx0 + n)
            out["_local_rank"] = rank
            for c, p in zip(carry_cols, prev_names):
                prev = pdf[c].shift(1).astype(object)
                if n > 0:
                    prev.iloc[0] = None if starts.iloc[0] else (last_carry or {}).get(c)
                prev[starts.values] = None
                out[p] = prev
            last_group = tuple(pdf[g].iloc[-1] for g in group_cols) if group_cols else ()
            last_rank = int(rank[-1])
            last_carry = {c: pdf[c].iloc[-1] for c in carry_cols}
            idx0 += n
            yield out
    return run


def ordered_scan(df: DataFrame, group_cols: Sequence[str], order: Sequence, carry_cols: Sequence[str] = (),
                 rank_col: str = "position", prev_prefix: str = "prev_",
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` (1-based position of the row within its group in ``order``) and, for each
    column in ``carry_cols``, ``prev_prefix + column`` holding that column of the previous row of the
    same group (null for a group's first row).

    ``order`` entries are column names (ascending, nulls last) or sort Columns. Rows tied on every
    order key get distinct consecutive positions in an arbitrary order.
    """
    spark = df.sparkSession
    group_cols = list(group_cols)
    carry_cols = list(carry_cols)
    prev_names = [prev_prefix + c for c in carry_cols]
    n_parts = num_partitions or shuffle_partitions(spark)
    sort = _sort_exprs([*group_cols, *order]) + [F.col(TIE).asc()]

    tied = df.withColumn(TIE, F.monotonically_increasing_id())
    ranged = tied.repartitionByRange(n_parts, *sort).sortWithinPartitions(*sort)

    base_fields = list(tied.schema.fields)
    carry_types = {f.name: f.dataType for f in base_fields}
    out_schema = StructType(base_fields + [
        StructField(PID, IntegerType()), StructField(IDX, LongType()), StructField("_local_rank", LongType()),
    ] + [StructField(p, carry_types[c]) for c, p in zip(carry_cols, prev_names)])
    scanned = ranged.mapInPandas(_scan_partition(group_cols, carry_cols, prev_names), out_schema)
    # Two passes read the scan (boundary table and output): keep one materialised copy.
    checkpoint_dir(spark)
    scanned = scanned.checkpoint(eager=True)

    gstruct = F.struct(*[F.col(g) for g in group_cols]) if group_cols else F.lit(None)
    cstruct = F.struct(*[F.col(c) for c in carry_cols]) if carry_cols else F.lit(None)
    bounds = (scanned.groupBy(PID)
              .agg(F.min_by(gstruct, F.col(IDX)).alias("first_g"), F.max_by(gstruct, F.col(IDX)).alias("last_g"),
                   F.max_by(F.col("_local_rank"), F.col(IDX)).alias("last_rank"),
                   F.max_by(cstruct, F.col(IDX)).alias("last_carry"))
              .collect())
    # At most one row per partition: the boundary correction is computed on the driver.
    bounds.sort(key=lambda r: r[PID])
    fix_rows = []
    carry_g, carry_rank, carry_vals = None, 0, None
    have_carry = False
    for b in bounds:
        first_g = tuple(b["first_g"]) if group_cols else ()
        last_g = tuple(b["last_g"]) if group_cols else ()
        continues = have_carry and first_g == carry_g
        offset = carry_rank if continues else 0
        prev_vals = tuple(carry_vals) if (continues and carry_cols) else tuple([None] * len(carry_cols))
        fix_rows.append((b[PID], offset, *first_g, *prev_vals))
        if first_g == last_g:
            carry_rank = offset + b["last_rank"]
        else:
            carry_rank = b["last_rank"]
        carry_g, carry_vals, have_carry = last_g, b["last_carry"], True
    fix_schema = StructType([StructField(PID, IntegerType()), StructField("_offset", LongType())]
                            + [StructField("_fg_" + g, carry_types[g]) for g in group_cols]
                            + [StructField("_bprev_" + c, carry_types[c]) for c in carry_cols])
    fixes = spark.createDataFrame(fix_rows, fix_schema)

    joined = scanned.join(F.broadcast(fixes), PID, "left")
    in_first = F.lit(True)
    for g in group_cols:
        in_first = in_first & F.col(g).eqNullSafe(F.col("_fg_" + g))
    rank = F.col("_local_rank") + F.when(in_first, F.coalesce(F.col("_offset"), F.lit(0))).otherwise(F.lit(0))
    cols = [F.col(f.name) for f in df.schema.fields] + [rank.alias(rank_col)]
    for c, p in zip(carry_cols, prev_names):
        boundary_row = in_first & (F.col("_local_rank") == 1)
        cols.append(F.when(boundary_row, F.col("_bprev_" + c)).otherwise(F.col(p)).alias(p))
    return joined.select(*cols)


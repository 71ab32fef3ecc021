"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtrace.session import scratch_path


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs none of the work behind them, and a plan
    built in a loop does not grow. The files stay, as Spark's checkpoints do, until the folder is cleared.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_names(df: DataFrame, *stems: str) -> list[str]:
    """Column names that ``df`` does not have, in any case, made from ``stems``."""
    taken, names = {c.lower() for c in df.columns}, []
    for stem in stems:
        name = f"_{stem}"
        while name.lower() in taken:
            name = f"_{name}"
        names.append(name)
    return names


def row_key(id_col: str, text_col: str, *other_cols: str) -> Column:
    """What tells rows apart that share an id or have none: the id, and two hashes of the text and other columns.

    Keys sort by id, rows without one last.
    """
    values = [F.col(text_col), *map(F.col, other_cols)]
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"),
                    F.xxhash64(*values).alias("hash"), F.xxhash64(F.lit(1), *values).alias("other_hash"))

"""Arrow-batched passes over whole document texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# A word is a run of bytes other than space and \t \n \v \f \r. UTF-8 never uses these bytes inside
# a longer character, and ``bytes.split()`` splits on exactly these six.
WORD = r"[^\x20\x09-\x0D]++"


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def map_texts(df: DataFrame, score: Callable[[list[bytes]], Sequence[pa.Array]], fields: Sequence[StructField],
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One output row per input row: its id and the columns that ``score`` gives for a batch of texts.

    Texts reach ``score`` whole, as UTF-8 bytes; a null text is an empty one. Batches are bounded in
    bytes by Spark, so long texts do not add up in memory. Other columns of ``df`` are not read.
    """
    schema = StructType([StructField(id_col, df.schema[id_col].dataType), *fields])
    names = schema.fieldNames()

    def run(batches):
        for batch in batches:
            columns = score(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    return df.select(F.col(id_col), text.alias("_text")).mapInArrow(run, schema)

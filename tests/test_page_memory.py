"""Pages are decompressed once and handed on in pieces, so that a task's memory does not grow with its rows."""

import gzip

import pyarrow as pa
from pyspark.sql import functions as F

from webtrace.functions import binary


def test_results_come_in_pieces():
    page = b"x" * binary.PIECE
    packed = pa.array([gzip.compress(page), None, gzip.compress(page), gzip.compress(b"end")])
    pieces = [piece.to_pylist() for piece in binary.in_pieces(iter([packed]), binary._gunzip_one)]
    assert pieces == [[page], [None, page], [b"end"]]


def test_pieces_keep_rows_together(spark):
    content = [gzip.compress(b"x" * n) for n in (binary.PIECE, 1, binary.PIECE + 1, 2)]
    rows = spark.createDataFrame([(i, bytearray(c)) for i, c in enumerate(content)], "i int, c binary").coalesce(1)
    got = rows.select("i", F.octet_length(binary.gunzip("c"))).collect()
    assert sorted(map(tuple, got)) == [(0, binary.PIECE), (1, 1), (2, binary.PIECE + 1), (3, 2)]

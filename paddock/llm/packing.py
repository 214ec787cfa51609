"""Documents cut into training sequences of power-of-two lengths.

A document of n tokens is cut by the binary digits of n: as many pieces of
the longest allowed length as fit, then one piece for every further digit.
Each piece is a training sequence of its own.  No sequence holds two
documents and none needs padding; training takes its batches from one bucket
of equal lengths at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import stored
from paddock.llm.tokens import encoder

_PIECES = ("doc_id bigint, start bigint, doc_tokens bigint, ids binary, "
           "length bigint")
_SLICE = 256


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int,
                   longest: int = 2048, id_column: str = "doc_id",
                   text_column: str = "text",
                   special_tokens: bool = False) -> DataFrame:
    """One row per sequence, stored in a folder for each length.

    ``longest`` must be a power of two.  ``end_id`` ends every document, so a
    null or empty text gives one sequence of length 1 and every row of
    ``docs`` appears, repeated rows included.  Columns: ``sequence_id``
    (unique), ``doc_id``, ``start`` (the document's ids before the piece),
    ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``length``, the bucket.  ``special_tokens`` tells whether their strings in
    a text stand for them.  Only the two named columns of ``docs`` are read.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text"))
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, special_tokens).encode
        for batch in batches:
            for i in range(0, batch.num_rows, _SLICE):
                some = batch.slice(i, _SLICE)
                pieces = []
                for doc_id, ids in zip(some.column(0).to_pylist(),
                                       encode(some.column(1).to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    pieces += [(doc_id, a, n, ids[4 * a:4 * b], b - a)
                               for a, b in spans(n, longest)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*pieces), (
                        pa.int64(), pa.int64(), pa.int64(), pa.binary(),
                        pa.int64()))],
                    ["doc_id", "start", "doc_tokens", "ids", "length"])

    # The write fixes the numbers, so every later reader sees the same ones.
    pieces = rows.mapInArrow(cut, _PIECES).withColumn(
        "sequence_id", F.monotonically_increasing_id())
    return stored(pieces.select(
        "sequence_id", "doc_id", "start", "doc_tokens", "ids", "length"),
        "sequences", partition_by=("length",))


def spans(n: int, longest: int) -> Iterator[tuple[int, int]]:
    """Start and end of each piece of n tokens, longest pieces first."""
    start, size = 0, longest
    while start < n:
        if start + size <= n:
            yield start, start + size
            start += size
        else:
            size //= 2

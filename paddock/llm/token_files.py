"""Token ids in length-delimited binary record files.

A record is framed as readers of TFRecord files expect: the payload's length
(unsigned 64-bit), a masked CRC-32C of the length, the payload, and a masked
CRC-32C of the payload, all little-endian.  The payload is the document's id
(signed 64-bit) and its token ids (unsigned 16-bit for vocabularies of up to
65,536 ids, else 32-bit).  An offset index, stored as a Parquet table beside
the record files, gives each record's file and position, so a reader can take
the records in any order.

Every attempt of a task writes a file of its own name, and only the index,
which Spark commits once, says which files count.  A task that is run again
after a lost executor therefore neither damages nor repeats records.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.storage import stored
from paddock.llm.tokens import encoder

_INDEX = ("doc_id bigint, file string, part int, position bigint, "
          "bytes bigint, width int, n_tokens bigint, tokens_before bigint")
_SLICE = 512   # documents encoded, checked or read together
_BLOCK = 512   # bytes of a record that one checksum lane covers
_MASK_DELTA = 0xa282ead8


def write_token_files(docs: DataFrame, folder: str, tokenizer: str,
                      end_id: int, id_column: str = "doc_id",
                      text_column: str = "text",
                      special_tokens: bool = False) -> DataFrame:
    """Encode whole texts and write one record for each document.

    Files and the records in them ascend by ``id_column``.  ``end_id`` is
    appended to every document; a null text counts as empty.
    ``special_tokens`` tells whether their strings in a text stand for them.  Returns the
    offset index; its ``start`` is the number of ids before the document.
    Only the two named columns are read, whatever else ``docs`` holds; an
    empty table gives an empty index and no files.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        part, position, before, out = TaskContext.get().partitionId(), 0, 0, None
        encode = encoder(tokenizer, special_tokens)
        width = 2 if max(encode.size, end_id + 1) <= 65536 else 4
        name = f"part-{part:05d}-{uuid.uuid4().hex}.tfrecord"
        for batch in batches:
            for some in _slices(batch):
                if out is None:
                    system, path = fs.FileSystem.from_uri(folder)
                    system.create_dir(path, recursive=True)
                    out = system.open_output_stream(f"{path}/{name}")
                doc_ids = some.column(0).to_pylist()
                ids = [np.frombuffer(x, "<u4").astype(f"<u{width}")
                       for x in encode.encode(some.column(1).to_pylist())]
                end = np.array([end_id], f"<u{width}").tobytes()
                payloads = [_signed(d) + x.tobytes() + end
                            for d, x in zip(doc_ids, ids)]
                out.write(b"".join(frame(payloads)))
                sizes = np.array([len(p) + 16 for p in payloads])
                counts = np.array([len(x) + 1 for x in ids])
                yield _batch(_INDEX, [
                    doc_ids, [name] * len(ids), [part] * len(ids),
                    position + np.cumsum(sizes) - sizes, sizes,
                    [width] * len(ids), counts,
                    before + np.cumsum(counts) - counts])
                position += int(sizes.sum())
                before += int(counts.sum())
        if out is not None:
            out.close()

    index = stored(rows.repartitionByRange("doc_id")
                   .sortWithinPartitions("doc_id").mapInArrow(write, _INDEX),
                   "token-index", folder=f"{folder}/index")
    return with_start(index)


def with_start(index: DataFrame) -> DataFrame:
    """Adds ``start`` from the files' totals, one row for each file."""
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    earlier = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = totals.select("part", F.coalesce(
        F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    return index.join(totals, "part").withColumn(
        "start", F.col("_base") + F.col("tokens_before")).drop("_base")


def read_token_files(spark: SparkSession, folder: str,
                     index: DataFrame | None = None) -> DataFrame:
    """Read records back: ``doc_id``, ``start`` and ``ids`` (little-endian
    unsigned 32-bit integers).

    ``index`` holds the wanted rows of the offset index in the wanted order,
    by default all of it.  A record whose checksum is wrong fails the job.
    """
    if index is None:
        index = with_start(spark.read.parquet(f"{folder}/index"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        system, path = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            for some in _slices(batch):
                records = []
                for file, position, size in zip(*(
                        some.column(c).to_pylist() for c in range(3))):
                    if file != name:
                        source = system.open_input_file(f"{path}/{file}")
                        name = file
                    source.seek(position)
                    records.append(source.read(size))
                payloads = unframe(records)
                ids = [np.frombuffer(p, f"<u{w}", offset=8)
                       .astype("<u4").tobytes()
                       for p, w in zip(payloads, some.column(3).to_pylist())]
                yield _batch("doc_id bigint, start bigint, ids binary", [
                    [int.from_bytes(p[:8], "little", signed=True)
                     for p in payloads], some.column(4), ids])

    return index.select("file", "position", "bytes", "width", "start") \
        .mapInArrow(read, "doc_id bigint, start bigint, ids binary")


def frame(payloads: list[bytes]) -> list[bytes]:
    """Each payload with its length and both masked checksums."""
    sizes = [len(p).to_bytes(8, "little") for p in payloads]
    checks = masked_crc32c(sizes + payloads).astype("<u4")
    n = len(payloads)
    return [b"".join((size, a.tobytes(), p, b.tobytes())) for size, a, p, b
            in zip(sizes, checks[:n], payloads, checks[n:])]


def unframe(records: list[bytes]) -> list[bytes]:
    """Payloads of framed records, after all of their checks."""
    if frame(payloads := [r[12:-4] for r in records]) != records:
        raise ValueError("a record's length or checksum is wrong")
    return payloads


def masked_crc32c(messages: list[bytes]) -> np.ndarray:
    """Masked CRC-32C of many messages of at least four bytes at once.

    The checksum is linear, so the messages are cut into equal blocks (zeros
    in front change nothing), all blocks are checked side by side, and each
    is then advanced by the number of blocks behind it and added to the sum.
    """
    if not messages:
        return np.zeros(0, np.uint32)
    sizes = np.array([len(m) for m in messages])
    blocks = -(-sizes // _BLOCK)
    ends = np.cumsum(blocks)
    data = np.frombuffer(b"".join(
        b"\0" * (k * _BLOCK - n) + bytes(255 - x for x in m[:4]) + m[4:]
        for m, k, n in zip(messages, blocks.tolist(), sizes.tolist())), "<u2")
    lanes = np.ascontiguousarray(data.reshape(-1, _BLOCK // 2).T)
    state = np.zeros(lanes.shape[1], np.uint32)
    table = _crc_table()
    for pair in lanes:
        state = table[(state & 0xffff) ^ pair] ^ (state >> 16)
    behind = np.repeat(ends, blocks) - 1 - np.arange(ends[-1])
    for bit, step in enumerate(_advance()):
        moved = (behind >> bit) & 1 == 1
        if not moved.any() and not (behind >> bit).any():
            break
        state[moved] = _apply(step, state[moved])
    crc = ~np.bitwise_xor.reduceat(state, ends - blocks)
    return ((crc >> 15) | (crc << 17)) + np.uint32(_MASK_DELTA)


@lru_cache(1)
def _crc_table() -> np.ndarray:
    """What two bytes contribute to a CRC-32C (reflected 0x1EDC6F41)."""
    table = np.arange(65536, dtype=np.uint32)
    for _ in range(16):
        table = np.where(table & 1, (table >> 1) ^ 0x82f63b78, table >> 1)
    return table.astype(np.uint32)


@lru_cache(1)
def _advance() -> list[np.ndarray]:
    """Images of the 32 state bits after 1, 2, 4, ... blocks of zeros."""
    step = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(_BLOCK // 2):
        step = _crc_table()[step & 0xffff] ^ (step >> 16)
    steps = [step]
    while len(steps) < 32:
        steps.append(_apply(steps[-1], steps[-1]))
    return steps


def _apply(images: np.ndarray, states: np.ndarray) -> np.ndarray:
    out = np.zeros_like(states)
    for bit, image in enumerate(images):
        out ^= image * ((states >> bit) & 1)
    return out


def _signed(number: int | None) -> bytes:
    return (number or 0).to_bytes(8, "little", signed=True)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, _SLICE):
        yield batch.slice(start, _SLICE)


def _batch(schema: str, columns: list) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(),
             "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[kind]) if not isinstance(c, pa.Array) else c
         for c, (_, kind) in zip(columns, fields)], [n for n, _ in fields])

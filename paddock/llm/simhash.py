"""Near copies by SimHash, found through the binary Golay code.

The (23,12) Golay code is perfect: every 23-bit number lies within three
bits of exactly one of its 4,096 codewords.  The codewords of a number and of
its 23 neighbours at one bit's distance are at most six, and two numbers that
differ in at most two bits always have one of them in common.

Fingerprints of 64 bits that differ in at most four bits agree on at least
one of five blocks.  Of the other bits, one half holds at most two
differences, so both fingerprints share the block, the half and a codeword.
Those three make a key; fingerprints with equal keys meet and are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.columns import packed, unpacked
from paddock.llm.components import components
from paddock.llm.storage import stored

MAX_BITS = 4
_BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
_GENERATOR = 0xC75   # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_LARGEST_GROUP = 4096
_SPACE = b" \t\n\x0b\x0c\r"
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def add_simhash(docs: DataFrame, shingle: int = 4, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit number) of each text.

    A-Z are lower-cased; a bit is set if more than half of the hashes of all
    runs of ``shingle`` words have it.  A text of fewer words is one run; one
    without words, or null, has the fingerprint zero.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(
                    prints, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("binary").alias("text")) \
        .mapInArrow(hashed, "doc_id bigint, fingerprint bigint")


def fingerprint(text: bytes | None, shingle: int) -> int:
    # bytes.split() takes exactly the ASCII white space.
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], 42) for a, b in zip(
        starts, ends[shingle - 1:] or ends[-1:])], np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8),
                         axis=1)
    set_bits = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int.from_bytes(np.packbits(set_bits).tobytes(), "big")


def near_copies(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS,
                id_column: str = "doc_id", text_column: str = "text"
                ) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Fingerprints that differ in at most ``max_bits`` bits (four at most) are
    linked; ``component_id`` is the smallest document id that can be reached
    over links.  Documents without words are linked like all others.  Ids
    must be unique and not null.

    Equal fingerprints are one node.  Where more than ``_LARGEST_GROUP``
    nodes share a key, they are dealt into parts and every two parts meet in
    a group of their own, so no task holds more and no link is lost.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"keys find links of 0 to {MAX_BITS} bits")
    prints = stored(add_simhash(docs, shingle, id_column, text_column),
                    "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node")), "fingerprint-nodes")
    keyed = nodes.mapInArrow(_keys, "key bigint, node bigint, "
                                    "fingerprint bigint")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("_n")) \
        .where(F.col("_n") > _LARGEST_GROUP) \
        .select("key", F.ceil(F.col("_n") * 2 / _LARGEST_GROUP)
                .cast("int").alias("_parts"))
    sizes = stored(sizes, "large-groups")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("_parts")).cast("int")
    other = F.explode(F.when(F.col("_parts").isNull(), F.array(F.lit(0)))
                      .otherwise(F.sequence(F.lit(0), F.col("_parts") - 1)))
    groups = keyed.join(sizes, "key", "left").select(
        "key", "node", "fingerprint", own.alias("_own"), other.alias("_other")
    ).select("key", F.coalesce(F.least("_own", "_other"), F.lit(0))
             .alias("low"), F.coalesce(F.greatest("_own", "_other"), F.lit(0))
             .alias("high"), "node", "fingerprint")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(batches):
            a, b = _links(*group, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)],
                                             ["a", "b"])

    found = groups.repartition("key", "low", "high") \
        .sortWithinPartitions("key", "low", "high") \
        .mapInArrow(links, "a bigint, b bigint")
    joined = components(found)
    labelled = stored(nodes.join(joined, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")),
        "fingerprint-components")
    return prints.join(labelled, "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, **settings) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    id_column = settings.get("id_column", "doc_id")
    first = near_copies(docs, **settings).where("doc_id = component_id") \
        .select("doc_id")
    rows = packed(docs, doc_id=F.col(id_column).cast("long"))
    return unpacked(rows.join(first, "doc_id", "left_semi"), docs)


def codewords(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For 23-bit numbers, the codeword indices of each number and of its
    neighbours: row positions and indices, without repetitions."""
    syndromes, leaders = _golay()
    low, high = numbers & 0xfff, numbers >> 12
    around = np.concatenate(([0], 1 << np.arange(23)))
    syndrome = (syndromes[0][low] ^ syndromes[1][high])[:, None] \
        ^ (syndromes[0][around & 0xfff] ^ syndromes[1][around >> 12])
    index = (numbers[:, None] ^ around ^ leaders[syndrome]) >> 11
    index.sort(axis=1)
    new = np.ones(index.shape, bool)
    new[:, 1:] = index[:, 1:] != index[:, :-1]
    return np.nonzero(new)[0], index[new]


@lru_cache(1)
def _golay() -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Remainders modulo the generator of the low 12 and high 11 bits, and
    for each remainder the error of at most three bits that leaves it."""
    def remainder(n: int) -> int:
        for bit in range(22, 10, -1):
            if n >> bit & 1:
                n ^= _GENERATOR << (bit - 11)
        return n
    one = [remainder(1 << i) for i in range(23)]
    tables = []
    for base, width in ((0, 12), (12, 11)):
        table = np.zeros(1, np.int64)
        for i in range(width):
            table = np.concatenate((table, table ^ one[base + i]))
        tables.append(table)
    leaders = np.zeros(2048, np.int64)
    for weight in (1, 2, 3):
        for places in combinations(range(23), weight):
            syndrome = 0
            for i in places:
                syndrome ^= one[i]
            leaders[syndrome] = sum(1 << i for i in places)
    return (tables[0], tables[1]), leaders


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All keys of each fingerprint: a block, and a codeword of a half."""
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            some = batch.slice(start, 4096)
            prints = some.column("fingerprint").to_numpy().view(np.uint64)
            nodes = some.column("node").to_numpy()
            for number, (shift, width) in enumerate(_BLOCKS):
                block = prints >> np.uint64(shift) \
                    & np.uint64((1 << width) - 1)
                below = prints & np.uint64((1 << shift) - 1)
                rest = below | (prints >> np.uint64(shift + width)
                                if shift + width < 64 else np.uint64(0)) \
                    << np.uint64(shift)
                for half in (0, 1):
                    part = (rest >> np.uint64(26 * half)
                            & np.uint64((1 << 23) - 1)).astype(np.int64)
                    row, word = codewords(part)
                    key = (block[row].astype(np.int64) << 16 | word << 4
                           | 2 * number + half)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key), pa.array(nodes[row]),
                         pa.array(prints[row].view(np.int64))],
                        ["key", "node", "fingerprint"])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Group numbers, nodes and fingerprints of runs of complete groups."""
    held: list[pa.RecordBatch] = []

    def columns():
        table = pa.Table.from_batches(held)
        ids = np.stack([table.column(i).to_numpy() for i in range(3)])
        new = np.concatenate(([True], (ids[:, 1:] != ids[:, :-1]).any(axis=0)))
        return (np.cumsum(new), table.column(3).to_numpy(),
                table.column(4).to_numpy().view(np.uint64)), new, table

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        group, new, table = columns()
        last = int(np.flatnonzero(new)[-1])
        if last:
            yield tuple(x[:last] for x in group)
            held[:] = table.slice(last).combine_chunks().to_batches()
    if held:
        yield columns()[0]


def _links(group: np.ndarray, nodes: np.ndarray, prints: np.ndarray,
           max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each group, all that its pairs connect."""
    starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    sizes = np.diff(np.append(starts, len(group)))
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    small = np.repeat(sizes <= 32, sizes)
    for step in range(1, min(32, int(sizes.max()))):
        near = (group[step:] == group[:-step]) & small[step:] & (
            np.bitwise_count(prints[step:] ^ prints[:-step]) <= max_bits)
        a.append(nodes[step:][near])
        b.append(nodes[:-step][near])
    for i in np.flatnonzero(sizes > 32):
        own = slice(starts[i], starts[i] + sizes[i])
        for hub, reached in _spread(prints[own], max_bits):
            a.append(nodes[own][reached])
            b.append(np.full(len(reached), nodes[own][hub]))
    return np.concatenate(a), np.concatenate(b)


def _spread(prints: np.ndarray, max_bits: int
            ) -> Iterator[tuple[int, np.ndarray]]:
    """Breadth-first search: who is reached from whom, each at most once."""
    open_ = np.arange(len(prints))
    while len(open_):
        frontier, open_ = [int(open_[0])], open_[1:]
        while frontier and len(open_):
            hub = frontier.pop()
            near = np.bitwise_count(
                prints[open_] ^ prints[hub]) <= max_bits
            if near.any():
                reached, open_ = open_[near], open_[~near]
                frontier += reached.tolist()
                yield hub, reached

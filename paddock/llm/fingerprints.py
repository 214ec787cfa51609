"""Order MinHash: text fingerprints that feel edits and reordering.

The k-mers of a text are runs of k words.  The second and later occurrences
of a k-mer get a number, so repetition counts.  Every k-mer has a place on a
ring of hash values.  Each element of the fingerprint looks from its own
point of the ring at the next few k-mers, which are the minimal ones under a
hash function of its own, puts them in the order in which the text has them,
and hashes that tuple.  Two texts share an element when they hold the same
minimal k-mers in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.columns import let, text_of, words_of

_PLACE_BITS = 30  # of a 64-bit number; a text has fewer than 2^30 words
_PLACE = (1 << _PLACE_BITS) - 1


def add_fingerprint(df: DataFrame, text_column: str = "text",
                    to: str = "fingerprint", k: int = 3, tuple_size: int = 2,
                    bits: int = 6) -> DataFrame:
    """Adds the fingerprint, an array of ``2 ** bits`` integers.

    Equal texts get equal fingerprints.  A text of fewer than k words counts
    as one k-mer, and all texts without a word, null included, share one
    fingerprint.  An existing column named ``to`` is replaced.
    """
    words = words_of(text_of(text_column))
    signature = let({"words": words}, lambda v: let(
        {"kmers": F.sort_array(_kmers(v["words"], k))}, lambda v: let(
            {"kmers": F.sort_array(_numbered(v["kmers"]))}, lambda v:
                _signature(v["kmers"], tuple_size, bits))))
    return df.withColumn(to, signature)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal elements of two fingerprints, 0 to 1."""
    equal = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)
    return F.size(equal) / F.size(a)


def to_hex(fingerprint: Column) -> Column:
    """The fingerprint as text, eight digits for each element."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(
        F.hex(x.cast("long").bitwiseAND(0xffffffff)), 8, "0")), ""))


def _pack(hashed: Column, place: Column) -> Column:
    """A hash above a place in the text, so that plain numbers are sorted."""
    return hashed.bitwiseAND(~_PLACE).bitwiseOR(place.cast("long"))


def _hash(kmer: Column) -> Column:
    return F.shiftright(kmer, _PLACE_BITS)


def _kmers(words: Column, k: int) -> Column:
    def hashed(word: Column, i: Column) -> Column:
        return _pack(F.xxhash64(word, *[F.get(words, i + j)
                                        for j in range(1, k)]), i)
    return F.slice(F.transform(words, hashed), F.lit(1),
                   F.greatest(F.size(words) - (k - 1), F.lit(1)))


def _numbered(kmers: Column) -> Column:
    """Later occurrences of a k-mer, side by side after sorting, are hashed
    again with their number."""
    starts = F.filter(F.transform(kmers, lambda x, i: F.when(
        (i == 0) | (_hash(x) != _hash(F.get(kmers, i - 1))), i)),
        lambda i: i.isNotNull())

    def number(v: Column) -> Column:
        numbers = F.flatten(F.transform(v["starts"], lambda a, i: F.sequence(
            F.lit(0), F.coalesce(F.get(v["starts"], i + 1), F.size(kmers))
            - a - 1)))
        return F.zip_with(kmers, numbers, lambda x, n: F.when(
            n == 0, x).otherwise(_pack(F.xxhash64(_hash(x), n),
                                       x.bitwiseAND(_PLACE))))

    return F.when(F.size(kmers) == 0, kmers).otherwise(
        let({"starts": starts}, number))


def _signature(kmers: Column, tuple_size: int, bits: int) -> Column:
    """The ring starts at the smallest number; the top bits of a k-mer tell
    between which two of the evenly spaced points it lies."""
    n, half = F.size(kmers), 1 << (bits - 1)

    def arc(x: Column) -> Column:
        return F.shiftright(x, 64 - bits).cast("int")

    first = F.filter(F.transform(kmers, lambda x, i: F.when(
        (i == 0) | (arc(x) != arc(F.get(kmers, i - 1))),
        F.struct(arc(x).alias("arc"), i.alias("at")))),
        lambda x: x.isNotNull())

    def next_places(v: Column) -> Column:
        """For each point, the index of the first k-mer at or after it."""
        first = v["first"]
        return F.concat(
            F.flatten(F.transform(first, lambda x, i: F.array_repeat(
                x["at"], x["arc"] - F.coalesce(
                    F.get(first, i - 1)["arc"], F.lit(-half - 1))))),
            F.array_repeat(F.lit(0), half - 1 - F.element_at(
                first, -1)["arc"]))

    def element(at: Column) -> Column:
        chosen = F.transform(F.sequence(F.lit(0), F.lit(tuple_size - 1)),
                             lambda j: F.get(kmers, (at + j) % n))
        in_text = F.sort_array(F.transform(chosen, lambda x: F.struct(
            x.bitwiseAND(_PLACE), _hash(x).alias("hash"))))
        return F.hash(F.transform(in_text, lambda x: x["hash"]))

    return F.when(n == 0, F.array_repeat(F.lit(0), 2 * half)).otherwise(
        F.transform(let({"first": first}, next_places), element))

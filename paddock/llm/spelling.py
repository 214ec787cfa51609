"""Spelling variants: words of a vocabulary that one letter tells apart.

Words with one letter inserted, deleted or replaced agree in their first or in
their last half, so only words with a common half meet.  Within such a group, a
bit-sliced index holds, for each position and letter, the set of words with
that letter there, as the bits of one number.  A word walks through its own
letters and updates four sets of candidates at once: those that agree so far,
and those with one error, whose further letters are read at the same position
after a replacement, one later after an insertion and one earlier after a
deletion.  Each step treats all words of the group together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.columns import text_of
from paddock.llm.storage import stored

_LARGEST_GROUP = 4096
_FOUND = "word string, n_near bigint, form struct<rank:bigint,word:string>"


def count_words(docs: DataFrame, letters: str = r"A-Za-zÀ-ÿ",
                min_length: int = 6, min_count: int = 5,
                text_column: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts.

    Words are the longest runs of ``letters``, A-Z lower-cased, of at least
    ``min_length`` characters.  A null text has none.
    """
    runs = F.explode(F.split(text_of(text_column), f"[^{letters}]+", -1))
    counts = docs.select(runs.alias("run")).where(
        F.length("run") >= min_length).groupBy("run").agg(
            F.count("*").alias("n"))
    word = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    return counts.groupBy(word.alias("word")).agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= min_count)


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The usual form of every word, and the root that forms lead to.

    ``words`` holds distinct words (``word``, not null) and their counts
    (``n``).  Two words are near if one inserted,
    deleted or replaced character tells them apart.  A word's ``form`` is its
    near word of the largest count, of equal ones the first in code-point
    order, if that count is at least ``ratio`` times its own; else null.
    Columns: ``word``, ``form``, ``root`` (the last of its forms, or the word
    itself), ``n``, ``n_near`` and ``form_n``.

    A half that many words share is dealt into parts, and every two parts
    meet in a group of their own, so no task holds more than
    ``_LARGEST_GROUP`` words at once and no near word is missed.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = stored(words.select("word", F.col("n").cast("long")),
                   "vocabulary")
    # A task returns one row for each word with near ones, never pairs.
    found = _groups(words).mapInArrow(_near_words, _FOUND).groupBy("word") \
        .agg(F.sum("n_near").alias("n_near"), F.min("form").alias("form"))
    rated = words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("form.rank") >= ratio * F.col("n"), F.col("form"))
        .alias("form"))
    rated = stored(rated.select(
        "word", F.col("form.word").alias("form"), "n", "n_near",
        (-F.col("form.rank")).alias("form_n")), "forms")
    roots = _roots(rated.where("form is not null").select("word", "form"))
    return rated.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        "n_near", "form_n")


def _groups(words: DataFrame) -> DataFrame:
    """Words with a common half: its ``size``, whether it is the ``last``
    one, and ``members``, the most frequent first.

    The half has half the length of the shorter word, so each word has a half
    for itself as the shorter and as the longer one.
    """
    length = F.length("word")
    halves = F.array_distinct(F.array(*[F.floor((length - less) / 2)
                                        .cast("int") for less in (0, 1)]))
    keyed = words.select("word", "n", F.explode(halves).alias("size")).select(
        "word", "n", "size", F.explode(F.array(F.lit(False), F.lit(True)))
        .alias("last"))
    keyed = keyed.withColumn("half", F.when(
        F.col("last"), F.expr("right(word, size)"))
        .otherwise(F.expr("left(word, size)")))
    key = ["last", "half"]
    large = stored(keyed.groupBy(*key).count()
                   .where(F.col("count") > _LARGEST_GROUP)
                   .select(*key, F.ceil(F.col("count") * 2.5 / _LARGEST_GROUP)
                           .cast("int").alias("parts")), "large-halves")
    own = F.coalesce(F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"),
                     F.lit(0))
    dealt = keyed.join(large, key, "left").select(
        *key, "size", "word", "n", own.alias("own"), F.explode(F.sequence(
            F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("other"))
    return dealt.groupBy(*key, F.least("own", "other").alias("low"),
                         F.greatest("own", "other").alias("high")).agg(
        F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct(
            (-F.col("n")).alias("rank"), "word", "own"))).alias("members")) \
        .where(F.size("members") > 1) \
        .select("size", "last", (F.col("low") != F.col("high")).alias("mixed"),
                "members")


def _near_words(batches: Iterator[pa.RecordBatch]
                ) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), (
        "form", pa.struct([("rank", pa.int64()), ("word", pa.string())]))])
    for batch in batches:
        for i in range(batch.num_rows):
            size, last, mixed, members = (c[i].as_py() for c in batch.columns)
            words = [m["word"] for m in members]
            near = near_words(words, size, last, [
                m["own"] for m in members] if mixed else None)
            yield pa.RecordBatch.from_pylist(
                [{"word": words[w], "n_near": n, "form": {
                    "rank": members[first]["rank"], "word": words[first]}}
                 for w, n, first in near], schema)


def near_words(words: list[str], half: int, last: bool,
               parts: list[int] | None = None
               ) -> Iterator[tuple[int, int, int]]:
    """For each word with near ones: its index, their number, and the index
    of the first.

    All ``words`` share their first ``half`` characters (their last, if
    ``last``).  So that every pair is found in one group only, the shorter
    word must have ``half`` as half its length, and a pair that shares the
    first half is left out of the group for the last.  With ``parts``, only
    words of different parts are compared.
    """
    letters: dict = defaultdict(int)   # (position, letter) -> set of words
    lengths: dict = defaultdict(int)
    members: dict = defaultdict(int)
    for i, word in enumerate(words):
        bit = 1 << i
        lengths[len(word)] |= bit
        if parts:
            members[parts[i]] |= bit
        for place in enumerate(word):
            letters[place] |= bit
    having = letters.get
    every = (1 << len(words)) - 1
    for i, word in enumerate(words):
        n = len(word)
        same_length = lengths[n] if n // 2 == half else 0
        longer = lengths.get(n + 1, 0) if n // 2 == half else 0
        shorter = lengths.get(n - 1, 0) if (n - 1) // 2 == half else 0
        targets = same_length | longer | shorter
        if parts:
            targets &= ~members[parts[i]]
        if not targets & ~(1 << i):
            continue
        equal = first_half = targets
        replaced = inserted = deleted = 0
        for at, letter in enumerate(word):
            here = having((at, letter), 0)
            replaced = replaced & here | equal
            inserted = (inserted | equal) & having((at + 1, letter), 0)
            deleted = deleted & having((at - 1, letter), 0) | equal
            equal &= here
            if at + 1 == half:
                first_half = equal
        inserted |= equal
        near = (replaced & same_length & ~equal | inserted & longer
                | deleted & shorter) & every
        if last:
            near &= ~first_half
        if near:
            yield i, near.bit_count(), (near & -near).bit_length() - 1


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` of every word with a form.

    Each pass doubles the number of forms that a word has followed.  Counts
    grow along forms, so there are no circles and few passes.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        reached = stored(reached, "roots")
        ahead = reached.select(F.col("word").alias("root"),
                               F.col("root").alias("next"))
        if reached.join(ahead, "root", "left_semi").isEmpty():
            return reached
        reached = reached.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"))

"""Quality rules: a threshold table compiled into one Spark projection."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.columns import (
    WHITE_SPACE, let, packed, text_of, unpacked, words_of)

# Frequent function words of English, German, Spanish and French.
STOP_WORDS = (
    "the", "and", "of", "to", "in", "a", "is", "that", "for", "it", "with",
    "der", "die", "das", "und", "den", "von", "ein", "eine", "mit", "ist",
    "el", "la", "de", "que", "y", "en", "los", "las", "un", "una", "es",
    "le", "les", "des", "et", "du", "une", "est", "que", "dans", "pour")


@dataclass(frozen=True)
class Rule:
    """A document passes if ``low <= measure <= high``."""
    measure: str
    low: float = float("-inf")
    high: float = float("inf")


# Bounds that prose of any subject and length keeps well within.
RULES = (
    Rule("mean_word_length", low=2, high=20),
    Rule("symbol_ratio", high=0.3),
    Rule("exclamation_ratio", high=0.3),
    Rule("stop_word_ratio", low=0.02),
    Rule("duplicate_line_ratio", high=0.5),
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines",
          "n_repeat_words")
# What a rule may bound, over the counts of a document.
MEASURES = {
    "mean_word_length": "try_divide(word_chars, n_words)",
    "symbol_ratio": "try_divide(n_symbols, n_words)",
    "exclamation_ratio": "try_divide(_exclamations, n_words)",
    "stop_word_ratio": "try_divide(_stop_words, n_words)",
    "duplicate_line_ratio": "n_dup_lines / _lines",
}


def measure_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES,
                    min_words: int = 50, max_repeat_percent: int = 50,
                    text_column: str = "text") -> DataFrame:
    """Counts and the verdict for every document, in one projection.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in three-word windows that occur twice or
    more), ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them repeated) and ``kept``: the base holds and
    every rule passes.  A rule about words does not bind a text without any,
    such as a null one, which fails unless ``min_words`` is 0.  Columns of
    ``docs`` with these names are replaced.

    The stop-word rule knows English, German, Spanish and French.  For prose
    in other languages leave it out of ``rules``, or nearly all is rejected.
    """
    text = text_of(text_column)
    counts = let({"words": words_of(text),
                  "lines": F.filter(F.split(text, "\n", -1), lambda line:
                                    line.rlike(r"[^\x20\x09-\x0D]"))},
                 _count)
    counted = packed(
        docs, c=counts,
        word_chars=F.length(F.regexp_replace(text, WHITE_SPACE, "")),
        n_symbols=_occurrences(text, "#*$%&|<>"),
        _exclamations=_occurrences(text, "!")).select("*", "c.*").drop("c")
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    passed = [F.coalesce(F.expr(MEASURES[r.measure]).between(r.low, r.high),
                         F.lit(True)) for r in rules]
    verdict = F.when(failed, False).otherwise(
        reduce(Column.__and__, passed, F.lit(True)))
    return unpacked(counted, docs, {
        **{name: F.col(name).cast("long") for name in COUNTS},
        "base_failed": failed, "kept": verdict})


def _occurrences(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _count(text: Column) -> Column:
    words, lines = text["words"], text["lines"]
    return F.struct(
        F.size(words).alias("n_words"),
        (F.size(lines) - F.size(F.array_distinct(lines)))
        .alias("n_dup_lines"),
        F.greatest(F.size(lines), F.lit(1)).alias("_lines"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS)))
        .alias("_stop_words"),
        _repeated_words(words).alias("n_repeat_words"))


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that the text holds repeatedly.

    Windows are told apart by 64-bit hashes; they are sorted with their
    positions only where some window repeats.
    """
    windows = F.slice(F.transform(words, lambda w, i: F.xxhash64(
        w, F.get(words, i + 1), F.get(words, i + 2))),
        F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def repeats(v: Column) -> Column:
        placed = F.sort_array(F.transform(v["windows"], lambda h, i: F.struct(
            h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(v["windows"]))
                      == F.size(v["windows"]), 0).otherwise(
            let({"placed": placed}, lambda p: let(
                {"at": F.sort_array(F.transform(F.filter(
                    p["placed"], lambda x, i: _same(x, p["placed"], i - 1)
                    | _same(x, p["placed"], i + 1)), lambda x: x["at"]))},
                _covered)))

    return let({"windows": windows}, repeats)


def _same(x: Column, placed: Column, i: Column) -> Column:
    return F.coalesce(F.get(placed, i)["hash"] == x["hash"], F.lit(False))


def _covered(v: Column) -> Column:
    return F.aggregate(F.transform(v["at"], lambda a, i: F.least(
        F.lit(3), F.coalesce(F.get(v["at"], i + 1) - a, F.lit(3)))),
        F.lit(0), lambda total, n: total + n)


def keep_good(docs: DataFrame, text_column: str = "text", **settings
              ) -> DataFrame:
    """The documents that pass, with all of their own columns."""
    rows = packed(docs, text=F.col(text_column))
    return unpacked(measure_quality(rows, **settings).where("kept"), docs)

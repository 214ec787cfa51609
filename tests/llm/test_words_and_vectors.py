"""Licences, spelling variants and hard negatives against plain Python
versions, over small rows that include nulls, empty and long texts, ties,
copies and clashing columns.  All texts and vectors are made up."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import licenses, negatives, spelling

APACHE = licenses.TEMPLATES[1].text


# Licences -----------------------------------------------------------------

TEXTS = [
    None, "", "no licence here", "Released under the MIT License.",
    "mit license MIT-License; the mit. license", APACHE, APACHE.upper(),
    # Another owner's wording between the halves moves one of them.
    APACHE.replace("You may obtain", "Ask us first. You may obtain"),
    "licensed under CC BY-NC 4.0", "CC BY", "cc byé", "ccby",
    "GNU General Public License, version 3", "gnu general public",
    # The Kelvin sign and the dotted I have a lower case with ASCII letters.
    "the K word and the MİT License", "the mit licenſe",
    "Licensed under the Apache License, Version 2.0 " * 300,
    " ".join(f"w{i}" for i in range(20_000)) + " apache license",
]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def licensed(spark):
    docs = spark.createDataFrame(
        [(i, t, "own", "own") for i, t in enumerate(TEXTS)],
        "doc_id int, text string, row string, score string")
    return {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}


def test_every_place_of_a_phrase_is_found(licensed):
    for i, text in enumerate(TEXTS):
        words = WORD.findall((text or "").translate(LOWER))
        want = sorted(
            (at, label) for phrase, label in licenses.PHRASES.items()
            for at in range(len(words))
            if words[at:at + len(phrase.split())] == phrase.split())
        assert licensed[i]["n_words"] == len(words)
        assert sorted((p["first"], p["label"])
                      for p in licensed[i]["places"]) == want


def test_notices_need_agreeing_words_and_key_phrases(licensed):
    assert licensed[5]["notices"] == licensed[6]["notices"] == ["apache-2.0"]
    assert licensed[5]["score"] == 1
    assert licensed[8]["notices"] == ["cc-by-nc-4.0"]
    assert licensed[16]["notices"] == ["apache-2.0"]
    for i in (0, 1, 2, 9, 10, 11, 13, 14, 15, 17):
        assert licensed[i]["notices"] == [], TEXTS[i]
        assert licensed[i]["score"] < 0.75
    # The short form still agrees where the long one is torn apart.
    assert licensed[7]["notices"] == ["apache-2.0"]
    assert licensed[3]["row"] == "own"


def test_licence_scan_of_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    assert licenses.scan_licenses(none).collect() == []
    with pytest.raises(ValueError):
        licenses.scan_licenses(none, {"...": "none"})


# Spelling -----------------------------------------------------------------

def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(
        b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(counts):
    """word, form, root, n, n_near, form_n by comparing all pairs."""
    forms, numbers = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(w, word)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        numbers[word] = len(others)
        forms[word] = best if best and counts[best] >= 5 * n else None
    rows = []
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, form, root, counts[word], numbers[word],
                     counts.get(form)))
    return sorted(rows)


@pytest.mark.parametrize("largest", [4096, 20])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, largest):
    monkeypatch.setattr(spelling, "_LARGEST_GROUP", largest)
    draw = random.Random(3)
    # Few letters give many near words, ties and long chains of forms.
    words = {"".join(draw.choice("ab") for _ in range(draw.randint(1, 9)))
             for _ in range(300)}
    words |= {"".join(draw.choice("aé𝄞") for _ in range(6))
              for _ in range(80)}
    counts = {w: draw.choice([1, 5, 5, 25, 130, 700]) for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n int")
    got = spelling.group_variants(table).collect()
    assert sorted(map(tuple, got)) == variants(counts)


def test_words_of_texts_are_counted(spark):
    texts = [None, "", "Ärger ärger-ÄRGER", "a1Harbor harbor's HARBOR",
             "harbor " * 5000, "İharbor short"]
    docs = spark.createDataFrame([(t, 1) for t in texts],
                                 "text string, n int")
    counts = dict(map(tuple, spelling.count_words(
        docs, min_length=5, min_count=1).collect()))
    # Only A-Z are lower-cased, and other characters end a word.
    assert counts == {"Ärger": 2, "ärger": 1, "harbor": 5004, "short": 1}
    assert spelling.group_variants(spelling.count_words(
        docs.where("false"))).collect() == []


# Hard negatives -----------------------------------------------------------

def mined(rows, every):
    """All rows scored with every anchor, in whole numbers."""
    kept = [(i, label, [math.floor(256 * x) for x in v])
            for i, label, v in rows if label is not None and v is not None
            and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in kept:
        if i % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, other)
                        for j, other, w in kept if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label
                       and 80 * p >= 100 * s[0] >= 100 * p][:5]
            out += [(i, positive, rank, j, -p, -s)
                    for rank, (s, j, _) in enumerate(fitting, 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [None, 25])
def test_negatives_equal_those_of_all_scores(spark, monkeypatch, size):
    if size:
        monkeypatch.setattr(negatives, "_ANCHORS", size)
        monkeypatch.setattr(negatives, "_ROWS", 3 * size)
        monkeypatch.setattr(negatives, "_SLICE", size)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 19))
    rows = [(i, i % 3, (centres[i % 6] + draw.normal(size=19) / 2).tolist())
            for i in range(300)]
    rows += [(300 + i, i % 2, rows[7][2]) for i in range(40)]   # copies
    rows += [(400, None, rows[0][2]), (401, 1, None),
             (402, 1, [None] + rows[0][2][1:]),
             (410, 2, [float("nan")] * 19), (420, 0, [float("inf")] * 19),
             (430, 9, [1.0] * 19), (440, 1, [0.0] * 19)]
    table = spark.createDataFrame(
        rows, "vec_id int, label int, embedding array<double>") \
        .withColumn("id", F.lit("own"))
    found = negatives.hard_negatives(negatives.usable_vectors(table),
                                     F.col("id") % 10 == 0)
    got = sorted((r["anchor_id"], r["positive_id"], r["rank"],
                  r["negative_id"], r["positive_score"], r["negative_score"])
                 for r in found.collect())
    assert got == mined(rows, 10)
    assert negatives.hard_negatives(negatives.usable_vectors(
        table.where("false")), F.lit(True)).collect() == []


def test_segment_summaries_bound_every_score():
    draw = np.random.default_rng(7)
    a, b = draw.normal(3, 2, (50, 21)), draw.normal(-1, 2, (60, 21))
    exact, before = a @ b.T, np.inf
    for (mean, spread), (means, spreads) in zip(
            negatives._summaries(a), negatives._summaries(b), strict=True):
        reach = spread @ spreads.T
        assert (abs(exact - mean @ means.T) <= reach + 1e-9).all()
        assert reach.mean() < before   # more segments, closer bounds
        before = reach.mean()

"""Licence notices in texts, found through their rarest words.

The index holds, for each template of a notice, the words that fewest
documents have (the highest inverse document frequency), with their positions.
A text looks up its own words there.  Each posting tells where in the text the
template would have to start; postings that agree on the start support each
other.  A template counts when enough of its rare words agree and its key
phrases stand word for word within the notice.

Phrases are found in the same way: their rarest word is looked up, and the
words around it are compared.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.columns import let, packed, text_of, unpacked

# Words are runs of letters and digits; everything beyond ASCII counts as one.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@dataclass(frozen=True)
class Template:
    """The text of a notice, and phrases without which it does not count."""
    label: str
    text: str
    key_phrases: tuple[str, ...]


# Notices that the licences themselves recommend, in full and in short.
TEMPLATES = (
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0",
             ("apache license version 2 0",)),
    Template("apache-2.0", """
        Licensed under the Apache License, Version 2.0 (the "License"); you
        may not use this file except in compliance with the License. You may
        obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under
        the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied.""",
             ("apache license version 2 0", "unless required by applicable law")),
    Template("gpl-3.0", "licensed under the GNU General Public License, "
             "version 3", ("gnu general public license version 3",)),
    Template("gpl-3.0-or-later", """
        This program is free software: you can redistribute it and/or modify
        it under the terms of the GNU General Public License as published by
        the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
             ("gnu general public license", "version 3 of the license")),
    Template("gpl-2.0-or-later", """
        This program is free software; you can redistribute it and/or modify
        it under the terms of the GNU General Public License as published by
        the Free Software Foundation; either version 2 of the License, or (at
        your option) any later version.""",
             ("gnu general public license", "version 2 of the license")),
    Template("mit", "under the MIT License", ("the mit license",)),
    Template("mit", """
        Permission is hereby granted, free of charge, to any person obtaining
        a copy of this software and associated documentation files (the
        "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software""",
             ("permission is hereby granted free of charge",
              "deal in the software without restriction")),
    Template("isc", """
        Permission to use, copy, modify, and/or distribute this software for
        any purpose with or without fee is hereby granted, provided that the
        above copyright notice and this permission notice appear in all
        copies.""", ("with or without fee is hereby granted",)),
    Template("bsd", """
        Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions
        are met: Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following
        disclaimer.""", ("redistribution and use in source and binary forms",)),
    Template("mpl-2.0", """
        This Source Code Form is subject to the terms of the Mozilla Public
        License, v. 2.0. If a copy of the MPL was not distributed with this
        file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
             ("mozilla public license v 2 0",)),
    Template("cc-by-4.0", "licensed under CC BY 4.0", ("cc by 4 0",)),
    Template("cc-by-sa-4.0", "licensed under CC BY-SA 4.0", ("cc by sa 4 0",)),
    Template("cc-by-nc-4.0", "licensed under CC BY-NC 4.0", ("cc by nc 4 0",)),
    Template("cc-by-nd-4.0", "licensed under CC BY-ND 4.0", ("cc by nd 4 0",)),
    Template("cc-by-4.0", """
        This work is licensed under a Creative Commons Attribution 4.0
        International License""", ("creative commons attribution 4 0",)),
)


def words_of(text: Column) -> Column:
    """Runs of letters and digits, A-Z lower-cased."""
    # Only these two characters have a lower case with an ASCII letter.
    special = F.contains(text, F.lit("\u0130")) | F.contains(
        text, F.lit("\u212a"))
    lower = F.when(special, F.translate(text, _UPPER, _LOWER)) \
        .otherwise(F.lower(text))
    return F.filter(F.split(lower, _BETWEEN, -1), lambda w: w != "")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  templates: tuple[Template, ...] = TEMPLATES,
                  rare_words: int = 8, min_share: float = 0.75,
                  text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with the licences of their texts.

    Adds ``n_words``; ``places``, the label and first word (from 0) of every
    place of a phrase; ``notices``, the distinct labels of templates, of whose
    ``rare_words`` rarest words at least ``min_share`` stand where the
    template has them; and ``score``, the largest such share of a template
    whose key phrases were found (0 without one).  A null text counts as
    empty.  Columns of ``docs`` with these names are replaced.

    The texts are read twice, first to count in how many documents each word
    of the templates occurs.  Only those counts reach the driver, one for
    each word of the templates; no text is exchanged.
    """
    phrases = PHRASES if phrases is None else phrases
    named = [(_split(p), label) for p, label in phrases.items()]
    keys = sorted({k for t in templates for k in t.key_phrases})
    all_phrases = [p for p, _ in named] + [_split(k) for k in keys]
    if not all(all_phrases):
        raise ValueError("a phrase needs a word")
    notices = [_split(t.text) for t in templates]
    idf = _idf(docs, sorted(set().union(*notices, *all_phrases)), text_column)

    postings: dict[str, list[tuple[int, int]]] = {}
    sizes = []
    for number, words in enumerate(notices):
        rare = sorted(set(words), key=lambda w: (-idf[w], w))[:rare_words]
        own = [(w, i) for i, w in enumerate(words) if w in rare]
        sizes.append(len(own))
        for word, i in own:
            postings.setdefault(word, []).append((number, i))
    anchors = [max(range(len(p)), key=lambda i, p=p: idf[p[i]])
               for p in all_phrases]
    looked_up = sorted({*postings, *(p[i] for p, i in zip(
        all_phrases, anchors))})

    def scan(v: Column) -> Column:
        """What a text's rare words tell, from their positions.  Without the
        rarest word of any phrase there is nothing to find."""
        words = v["words"]
        at = F.when(F.arrays_overlap(words, F.array(*map(F.lit, sorted(
            {p[i] for p, i in zip(all_phrases, anchors)})))),
            F.filter(F.transform(words, lambda w, i: F.when(
                w.isin(looked_up), i)), lambda i: i.isNotNull())) \
            .otherwise(F.array().cast("array<int>"))
        return let({"at": at}, lambda h: F.struct(
            F.size(words).cast("long").alias("n_words"),
            _phrases_at(words, h["at"], all_phrases, anchors).alias("found"),
            _runs(F.sort_array(_starts(words, h["at"], postings)))
            .alias("starts")))

    rows = packed(docs, text=text_of(text_column))
    scanned = rows.select("row", let({"words": words_of(F.col("text"))}, scan)
                          .alias("scan")).select("row", "scan.*")
    labels = F.array(*[F.lit(label) for _, label in named]) if named \
        else F.array().cast("array<string>")
    places = F.transform(
        F.filter("found", lambda f: f["phrase"] < len(named)),
        lambda f: F.struct(F.get(labels, f["phrase"]).alias("label"),
                           f["first"].cast("long").alias("first")))
    verified = F.filter(F.transform("starts", lambda s: _rated(
        s, templates, notices, sizes, keys, len(named))),
        lambda s: s["share"] > 0)
    rated = scanned.select("row", "n_words", places.alias("places"),
                           verified.alias("rated"))
    return unpacked(rated, docs, {
        "n_words": F.col("n_words"), "places": F.col("places"),
        "notices": F.array_sort(F.array_distinct(F.transform(
            F.filter("rated", lambda s: s["share"] >= min_share),
            lambda s: s["label"]))),
        "score": F.coalesce(F.array_max(F.transform(
            "rated", lambda s: s["share"])), F.lit(0.0))})


def _split(text: str) -> list[str]:
    lower = text.translate(str.maketrans(_UPPER, _LOWER))
    return [w for w in re.split(_BETWEEN, lower) if w]


def _idf(docs: DataFrame, vocabulary: list[str], text_column: str
         ) -> dict[str, float]:
    """Logarithm of all documents by those that hold a word."""
    held = F.array_intersect(words_of(text_of(text_column)),
                             F.array(*map(F.lit, vocabulary)))
    # An empty word in every document counts the documents.
    counts = docs.select(F.explode(F.concat(held, F.array(F.lit(""))))
                         .alias("word")).groupBy("word").count()
    found = {r["word"]: r["count"] for r in counts.collect()}
    return {w: log((found.get("", 0) + 1) / (found.get(w, 0) + 1))
            for w in vocabulary}


def _phrases_at(words: Column, at: Column, phrases: list[list[str]],
                anchors: list[int]) -> Column:
    """Number and first word of each phrase that has its rarest word there."""
    def found(i: Column) -> Column:
        word = F.get(words, i)
        checks = []
        for number, (phrase, anchor) in enumerate(zip(phrases, anchors)):
            same = [F.get(words, i + (j - anchor)) == w
                    for j, w in enumerate(phrase) if j != anchor]
            checks.append(F.when(
                reduce(Column.__and__, same, word == phrase[anchor]),
                F.struct(F.lit(number).alias("phrase"),
                         (i - anchor).alias("first"))))
        return F.filter(F.array(*checks), lambda c: c.isNotNull())
    return F.flatten(F.transform(at, found))


def _starts(words: Column, at: Column, postings: dict) -> Column:
    """Where templates would start, one number for each posting: the template
    above 32 bits for the place, which may lie before the text."""
    if not postings:
        return F.array().cast("array<bigint>")
    index = F.create_map(*[x for word, places in postings.items() for x in (
        F.lit(word), F.array(*[F.lit((number << 32) + (1 << 31) - i)
                               for number, i in places]))])
    return F.flatten(F.transform(at, lambda i: F.transform(
        F.coalesce(F.element_at(index, F.get(words, i)),
                   F.array().cast("array<bigint>")), lambda p: p + i)))


def _runs(numbers: Column) -> Column:
    """Each distinct number of a sorted array, and how often it occurs."""
    def counted(v: Column) -> Column:
        first = F.filter(F.transform(v["numbers"], lambda x, i: F.when(
            (i == 0) | (x != F.get(v["numbers"], i - 1)), i)),
            lambda i: i.isNotNull())
        return let({"first": first}, lambda f: F.transform(
            f["first"], lambda a, i: F.struct(
                F.get(v["numbers"], a).alias("start"),
                (F.coalesce(F.get(f["first"], i + 1), F.size(v["numbers"]))
                 - a).alias("n"))))
    return let({"numbers": numbers}, counted)


def _rated(start: Column, templates: tuple[Template, ...],
           notices: list[list[str]], sizes: list[int], keys: list[str],
           first_key: int) -> Column:
    """Label and share of a template at a start; 0 if a key phrase is not
    found between the start and the notice's end."""
    number = F.shiftright(start["start"], 32)
    place = start["start"].bitwiseAND((1 << 32) - 1) - (1 << 31)

    def within(phrase: int, first: Column, length: int) -> Column:
        return F.exists("found", lambda f: (f["phrase"] == phrase)
                        & f["first"].between(first, first + length))

    label, share = F.lit(None).cast("string"), F.lit(0.0)
    for i, (template, words) in enumerate(zip(templates, notices)):
        own = number == i
        there = [within(first_key + keys.index(k), place, len(words))
                 for k in template.key_phrases]
        label = F.when(own, template.label).otherwise(label)
        share = F.when(own, F.when(
            reduce(Column.__and__, there, F.lit(True)),
            start["n"] / F.lit(float(sizes[i]))).otherwise(0.0)
        ).otherwise(share)
    return F.struct(label.alias("label"), share.alias("share"))

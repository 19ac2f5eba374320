"""Licence scan by a positional index of rare words.

Licence templates are indexed by word with the positions at which each word stands. For a text,
its rarest licence words (highest inverse document frequency over the templates) are looked up;
postings that agree on the offset between text and template vote for an alignment. An alignment
is accepted when enough of the template's words match in place and its key phrase is present.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.batches import map_texts, read_documents

# Short phrases that name a licence by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Public licence notices with the phrase that must be present for a match.
TEMPLATES = {
    "mit": ("permission is hereby granted free of charge", """Permission is hereby granted, free of charge, to any
        person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the
        Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
        furnished to do so, subject to the following conditions"""),
    "isc": ("permission to use copy modify and or distribute this software", """Permission to use, copy, modify,
        and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above
        copyright notice and this permission notice appear in all copies."""),
    "bsd": ("redistribution and use in source and binary forms", """Redistribution and use in source and binary forms,
        with or without modification, are permitted provided that the following conditions are met"""),
    "apache-2": ("licensed under the apache license", """Licensed under the Apache License, Version 2.0 (the
        "License"); you may not use this file except in compliance with the License."""),
    "gpl-3": ("gnu general public license version 3", """This work is licensed under the GNU General Public License,
        version 3."""),
    "gpl": ("gnu general public license as published by", """This program is free software: you can redistribute it
        and/or modify it under the terms of the GNU General Public License as published by the Free Software
        Foundation, either version 3 of the License, or (at your option) any later version."""),
    "lgpl": ("gnu lesser general public license", """you can redistribute it and/or modify it under the terms of the
        GNU Lesser General Public License as published by the Free Software Foundation"""),
    "mpl-2": ("mozilla public license", """This Source Code Form is subject to the terms of the Mozilla Public
        License, v. 2.0."""),
    "unlicense": ("released into the public domain", """This is free and unencumbered software released into the public
        domain."""),
    "cc-by-sa": ("attribution sharealike", """This work is licensed under a Creative Commons Attribution-ShareAlike
        4.0 International License."""),
}
MIN_SHARE = 0.7
RARE_WORDS = 8

# Everything but digits, letters and non-ASCII bytes separates words; letters become lower case.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
               for c in range(256))


def split_words(text: bytes) -> list[bytes]:
    """Lower-case words of a text."""
    return text.translate(_WORDS).split()


def places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Starts at which the phrase's words stand consecutively."""
    out, at = [], -1
    while phrase[0] in words[at + 1:]:
        at = words.index(phrase[0], at + 1)
        if words[at:at + len(phrase)] == phrase:
            out.append(at)
    return out


class LicenceIndex:
    """Word postings (template, position) with the weight of each word."""

    def __init__(self, templates=TEMPLATES, phrases=PHRASES):
        self.texts = {k: split_words(t.encode()) for k, (_, t) in templates.items()}
        self.keys = {k: split_words(p.encode()) for k, (p, _) in templates.items()}
        self.phrases = [(split_words(p.encode()), label) for p, label in phrases.items()]
        self.postings = defaultdict(list)
        for name, words in self.texts.items():
            for at, w in enumerate(words):
                self.postings[w].append((name, at))
        self.idf = {w: math.log((1 + len(self.texts)) / len({n for n, _ in p})) for w, p in self.postings.items()}
        self.vocabulary = frozenset(self.postings)

    def match(self, words: list[bytes]) -> dict[str, float]:
        """Matched templates with the share of their words found in place."""
        present = self.vocabulary.intersection(words)
        templates = [k for k, key in self.keys.items() if present.issuperset(key)]
        if not templates:
            return {}
        where = defaultdict(list)
        for at, w in enumerate(words):
            if w in present:
                where[w].append(at)
        found = {}
        for name in templates:
            template = self.texts[name]
            rare = sorted(present.intersection(template), key=lambda w: (-self.idf[w], w))[:RARE_WORDS]
            votes = Counter(at - pos for w in rare for n, pos in self.postings[w] if n == name for at in where[w])
            for shift in votes:
                hits = sum(0 <= i + shift < len(words) and words[i + shift] == w for i, w in enumerate(template))
                around = words[max(shift, 0):shift + len(template)]
                if hits >= MIN_SHARE * len(template) and places(around, self.keys[name]):
                    found[name] = max(found.get(name, 0.0), hits / len(template))
        return found

    def scan(self, text: bytes) -> dict:
        """Word count, phrase starts with their labels, and matched templates of one text."""
        words = split_words(text)
        starts, labels = [], set()
        for phrase, label in self.phrases:
            if phrase[0] in words and (at := places(words, phrase)):
                starts += at
                labels.add(label)
        return {"n_words": len(words), "starts": sorted(starts), "phrase_labels": sorted(labels),
                "matches": self.match(words)}


def scan_licences(docs: DataFrame, keep=("doc_id",)) -> DataFrame:
    """Per document `n_words`, `starts` (word positions of licence phrases), `phrase_labels`
    and `matches` (template label to the share found). Null and empty texts have none."""
    def make():
        index = LicenceIndex()

        def compute(texts):
            rows = [index.scan(t) for t in texts]
            return {c: [list(r[c].items()) if c == "matches" else r[c] for r in rows]
                    for c in ("n_words", "starts", "phrase_labels", "matches")}
        return compute

    return map_texts(docs, make, "n_words long, starts array<long>, phrase_labels array<string>, "
                     "matches map<string,double>", keep)


def licence_report(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document, with counts and places of the licence phrases."""
    found = scan_licences(read_documents(spark, root))
    labels = F.array_sort(F.array_union("phrase_labels", F.map_keys("matches")))
    score = F.when(F.size("starts") > 0, 1.0).otherwise(
        F.coalesce(F.array_max(F.map_values("matches")), F.lit(0.0)))
    return found.select("doc_id", "n_words", F.size("starts").cast("long").alias("n_base"),
                        F.array_min("starts").alias("first_word"), F.array_max("starts").alias("last_word"),
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join(labels, ",").alias("labels"), score.alias("score"))

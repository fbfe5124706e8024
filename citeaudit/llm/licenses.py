"""Find license notices and names of licenses in texts by an exact set-similarity join.

Texts are read in overlapping blocks of words.  A template of t different words
is found in every block that holds at least its share of them, that is `needed`
words.  The join of blocks and templates is exact, and these filters keep it small:

* order: words are ranked by how often the whole corpus has them, rarest first;
* prefix: of a template's first t - `needed` + 1 words a matching block holds one,
  so only blocks with such a word become candidates;
* length: a block with fewer than `needed` template words can't match;
* position: both sorted word lists are compared only as long as what is left of
  the shorter one suffices.

Names of licenses are templates of which all words are needed.  A block that has
them is then searched for places where they stand in a row.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_WORDS, STEP = 64, 32
SHARE = 0.8
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Opening sentences of license notices, as their publishers word them.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
}
FOUND = "struct<n_words:long,places:array<struct<label:string,phrase:boolean,first:long,last:long,share:double>>>"
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8, A-Z in lower case: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


@dataclass
class Template:
    """A phrase or notice: its words in order, and the ranks of the different ones, ascending."""
    label: str
    phrase: bool
    words: list[bytes]
    ranks: list[int]
    needed: int


class TemplateIndex:
    """Templates with their words ranked by frequency, found by the words of their prefixes."""

    def __init__(self, counts: dict[bytes, int], phrases: dict[str, str], notices: dict[str, str], share: float):
        texts = [(t, label, True) for t, label in phrases.items()] + [(t, label, False) for t, label in notices.items()]
        known = {w for t, _, _ in texts for w in words_of(t)}
        self.rank = {w: i for i, w in enumerate(sorted(known, key=lambda w: (counts.get(w, 0), w)))}
        self.templates, self.by_prefix = [], {}
        for text, label, phrase in texts:
            words = words_of(text)
            if not 0 < len(words) <= BLOCK_WORDS - STEP + 1:
                raise ValueError(f"a template has 1 to {BLOCK_WORDS - STEP + 1} words, unlike {text!r}")
            ranks = sorted({self.rank[w] for w in words})
            needed = len(ranks) if phrase else max(1, -int(-share * len(ranks) // 1))
            for rank in ranks[:len(ranks) - needed + 1]:
                self.by_prefix.setdefault(rank, []).append(len(self.templates))
            self.templates.append(Template(label, phrase, words, ranks, needed))


def overlap(template: list[int], block: list[int], needed: int) -> int:
    """Size of the intersection of two ascending lists, or 0 as soon as it can't reach `needed`."""
    i = j = both = 0
    while i < len(template) and j < len(block):
        if both + min(len(template) - i, len(block) - j) < needed:
            return 0
        a, b = template[i], block[j]
        both += a == b
        i += a <= b
        j += b <= a
    return both if both >= needed else 0


def scan(words: list[bytes], index: TemplateIndex) -> list[tuple[str, bool, int, int, float]]:
    """(label, phrase, first word, last word, share of the template) of all phrases and of the blocks with notices."""
    rank = index.rank
    known = [(i, rank[w]) for i, w in enumerate(words) if w in rank]
    candidates = {}
    for i, r in known:
        for template in index.by_prefix.get(r, ()):
            for block in {max(0, i // STEP - 1), i // STEP}:
                candidates.setdefault(block, set()).add(template)
    found = set()
    for block, templates in candidates.items():
        start, end = block * STEP, min(len(words), block * STEP + BLOCK_WORDS)
        inside = known[bisect_left(known, (start,)):bisect_left(known, (end,))]
        ranks = sorted({r for _, r in inside})
        for template in (index.templates[t] for t in templates):
            both = len(ranks) >= template.needed and overlap(template.ranks, ranks, template.needed)
            if both and template.phrase:
                first, n = rank[template.words[0]], len(template.words)
                found.update((template.label, True, i, i + n - 1, 1.0) for i, r in inside
                             if r == first and words[i:i + n] == template.words)
            elif both:
                found.add((template.label, False, start, end - 1, both / len(template.ranks)))
    return sorted(found, key=lambda f: f[2:] + f[:2])


def template_index(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                   share: float = SHARE) -> TemplateIndex:
    """Index of the templates (text -> label), whose words are counted in the column `text` of all `docs`."""
    wanted = {w for t in (*phrases, *notices) for w in words_of(t)}

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for frame in frames:
            for text in frame["text"]:
                total.update(filter(wanted.__contains__, words_of(text)))
        yield pd.DataFrame({"word": list(total.keys()), "n": list(total.values())})

    # One row for each template word comes back.
    counts = docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return TemplateIndex({bytes(r.word): r.n for r in counts}, phrases, notices, share)


def license_places(text: Column, index: TemplateIndex) -> Column:
    """Number of words of each text and the places where templates were found; null and empty texts have none."""
    @F.pandas_udf(FOUND)
    def places(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            rows.append((len(words), [dict(zip(("label", "phrase", "first", "last", "share"), f, strict=True)) for f in scan(words, index)]))
        return pd.DataFrame(rows, columns=["n_words", "places"])
    return places(text)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named or quoted in every document.

    One row for each row of `documents`: its words, places of the phrases (their number, first
    and last start), labels of the phrases and of all templates, and the highest share of a template found.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", license_places(F.col("text"), template_index(docs)).alias("found")).select(
        "doc_id", "found.n_words", "found.places", F.filter("found.places", lambda p: p["phrase"]).alias("base"))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first").alias("first_word"), F.array_max("base.first").alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"))

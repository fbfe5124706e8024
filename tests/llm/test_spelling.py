"""Spelling variants against a comparison of all pairs; all words are made up for the tests."""

import random
from collections import Counter

import pytest

from citeaudit.llm import spelling


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(runs, min_letters, min_count, ratio):
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in counts if v != w and is_near(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


@pytest.mark.parametrize("part_words", [4096, 5])
def test_variants_match_all_pairs(spark, part_words, monkeypatch):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    rng = random.Random(5)
    letters = "abcdé"
    stems = ["".join(rng.choices(letters, k=rng.choice([3, 4, 7, 8, 12]))) for _ in range(20)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "b" * 3000]
    runs = []
    for stem in stems:
        runs += [stem] * rng.choice([2, 30, 400])
        for _ in range(15):
            word = list(stem)
            for _ in range(rng.choice([1, 1, 2])):
                at = rng.randrange(len(word))
                word[at:at + rng.choice([0, 1])] = rng.choices(letters, k=rng.choice([0, 1]))
            runs += ["".join(word)] * rng.choice([1, 2, 3, 25])
    runs += ["ccccccc"] * 500 + ["cccccccd"] * 45 + ["ccccccdd"] * 4 + ["ccccccde"] * 2
    df = spark.createDataFrame([(w, 1, "x") for w in [*runs, None, ""]], "word string, n int, form string")
    got = [tuple(r) for r in spelling.variants(df, 3, 2, 10).collect()]
    expected = plain_variants(runs, 3, 2, 10)
    assert len(got) == len(set(got)) and set(got) == expected
    assert sum(r[2] != (r[1] or r[0]) for r in expected) >= 3 and len(expected) > 150


def test_runs_of_texts(spark):
    texts = [None, "", "12 %", "Änderung ÄNDERUNG änderun1g", "word-Breaking LETTERS", "letters", "étranges×÷ÿ Łódźlodz"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select(spelling.letter_runs("text", 7))
    assert [r[0] for r in df.collect()] == [None, [], [], ["Änderung", "Änderung", "änderun"], ["breaking", "letters"],
                                            ["letters"], ["étranges×÷ÿ"]]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [tuple(r) for r in spelling.text_variants(docs).collect()] == [("letters", None, "letters", 2, 0, None), ("Änderung", None, "Änderung", 2, 0, None)]
    assert spelling.text_variants(docs.limit(0)).count() == 0

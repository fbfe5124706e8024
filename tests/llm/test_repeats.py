"""Repeated passages against a search through all windows."""

import hashlib
import random

import numpy as np
import pytest

from citeaudit.llm import repeats


def plain(texts, length=100):
    """Spans to remove from each text, in order of ids."""
    seen, out = set(), {}
    for doc_id, text in sorted(texts.items()):
        data, marks = (text or "").encode(), set()
        for at in range(len(data) - length + 1):
            window = data[at:at + length]
            if window in seen:
                marks.update(range(at, at + length))
            seen.add(window)
        out[doc_id] = (len(data), len(marks), sum(i - 1 not in marks for i in marks),
                       hashlib.sha256(bytes(b for i, b in enumerate(data) if i not in marks)).hexdigest())
    return out


def corpus(seed):
    rng = random.Random(seed)
    words = ["the", "of", "tion", "é", "中文", "a", "ing", "\n", "0"]
    make = lambda n: " ".join(rng.choices(words, k=n))
    shared = [make(n) for n in (20, 28, 30, 33, 40, 80, 400)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 101, "x" * 3000, "ab" * 400, "ba" * 300, make(9000)]
    for _ in range(150):
        texts.append(" ".join(rng.choice([make(rng.randint(0, 60)), rng.choice(shared), rng.choice(shared)[rng.randint(0, 60):]]) for _ in range(rng.randint(1, 6))))
    for _ in range(25):  # near copies
        copy = list(texts[20] + make(60))
        copy[rng.randrange(len(copy))] = "#"
        texts += ["".join(copy), texts[30]]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_ranks_are_equal_exactly_where_strings_are():
    rng = random.Random(1)
    for length, letters, n in [(8, b"ab", 300), (23, b"ab", 900), (100, b"a", 400), (100, b"abc", 100), (64, b"a\0", 500)]:
        part = bytes(rng.choices(letters, k=n))
        data = part + b"c" + part[n // 3:] + part
        got, seen = repeats.ranks(np.frombuffer(data, dtype=np.uint8), length).tolist(), {}
        pairs = {(got[i], data[i:i + length]) for i in range(len(data) - length + 1)}
        assert len(pairs) == len({r for r, _ in pairs}) == len({w for _, w in pairs})


@pytest.mark.parametrize("frequent, names", [(2, 2**64), (50, 2**64), (2, 1), (50, 3)])
def test_matches_a_search_through_all_windows(spark, tmp_path, monkeypatch, frequent, names):
    """Also where different strings share names, as there are only `names` of them."""
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    if names < 2**64:
        monkeypatch.setattr(repeats, "names", lambda data, length: data[:len(data) - length + 1].astype(np.uint64) % np.uint64(names) << np.uint64(40))
    texts = corpus(frequent)
    df = spark.createDataFrame([(i, t, 1, "x", True) for i, t in texts.items()], "doc_id long, text string, start int, found string, open boolean")
    df.repartition(6).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in repeats.document_repeats(spark, str(tmp_path)).collect()}
    want = plain(texts)
    assert {i for i in want if got[i] != want[i]} == set() and len(got) == len(want)
    assert sum(w[1] for w in want.values()) > 20_000


def test_texts_stay_valid_and_odd_rows_whole(spark):
    passage = "é" * 30 + "the quick passage that is found in several texts and is long enough to be taken out" + "é" * 30
    rows = [(1, passage), (2, "ä" + passage + "end"), (2, "ä" + passage + "end"), (3, passage), (3, "other " + passage), (None, passage), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(repeats.remove_repeats(df).collect(), key=str)
    assert [(r.doc_id, r.text) for r in got] == sorted(
        [(i, "äend" if i == 2 else t) for i, t in rows], key=lambda r: str(f"Row(doc_id={r[0]}, text={r[1]!r})"))
    assert repeats.remove_repeats(df.limit(0)).count() == 0

"""License places against a search through all blocks and words; all texts are made up for the tests."""

import random
import re

from citeaudit.llm import licenses


def plain_scan(text, phrases, notices, share):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower() if t.isascii() else t)
    words = split(text)
    found = set()
    for phrase, label in phrases.items():
        p = split(phrase)
        found |= {(label, True, i, i + len(p) - 1, 1.0) for i in range(len(words)) if words[i:i + len(p)] == p}
    for start in range(0, len(words), licenses.STEP):
        block = words[start:start + licenses.BLOCK_WORDS]
        for notice, label in notices.items():
            t = set(split(notice))
            part = len(t & set(block)) / len(t)
            if part >= share:
                found.add((label, False, start, start + len(block) - 1, part))
    return len(words), found


def test_places_match_a_full_search(spark, tmp_path):
    rng = random.Random(8)
    pool = [w for t in (*licenses.PHRASES, *licenses.NOTICES) for w in re.findall(r"\w+", t)] + ["été", "x", "Öl", "9", "license", "by"] * 9
    texts = [None, "", " .,\n", "GNU General\nPublic-License", "mit license " * 40_000, "cc" * 9, "Licensed under CC BY-NC 4.0.", "ÉMIT license mit  LICENSE"]
    for _ in range(150):
        parts = [" ".join(rng.choices(pool, k=rng.randrange(60))) for _ in range(rng.randrange(4))]
        for notice in rng.sample([*licenses.NOTICES, *licenses.PHRASES], 3):
            words = notice.split()
            parts.insert(rng.randrange(len(parts) + 1), " ".join(w for w in words if rng.random() > 0.12))
        texts.append("; ".join(parts))
    texts += texts[:9]
    docs = spark.createDataFrame([(i if i % 50 else None, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, found string, n_words int")
    index = licenses.template_index(docs)
    expected = [plain_scan(t, licenses.PHRASES, licenses.NOTICES, licenses.SHARE) for t in texts]
    for text, (n, found) in zip(texts, expected, strict=True):
        words = licenses.words_of(text)
        assert (len(words), set(licenses.scan(words, index))) == (n, found)
    assert sum(len({f[0] for f in found if not f[1]}) > 0 for _, found in expected) > 50
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = licenses.document_licenses(spark, str(tmp_path)).collect()
    assert len(got) == len(texts)
    by_id = {r.doc_id: r for r in got if r.doc_id is not None}
    for i, (n, found) in enumerate(expected):
        if i % 50:
            base = [f for f in found if f[1]]
            r, labels = by_id[i], lambda fs: ",".join(sorted({f[0] for f in fs}))
            assert (r.n_words, r.n_base, r.base_labels, r.labels) == (n, len(base), labels(base), labels(found))
            assert (r.first_word, r.last_word) == (min((f[2] for f in base), default=None), max((f[2] for f in base), default=None))
            assert r.score == max((f[4] for f in found), default=0.0)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert licenses.document_licenses(spark, str(tmp_path)).count() == 0

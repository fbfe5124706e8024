"""SimHash groups against all pairs."""

import random

import xxhash

from citeaudit.llm import simhash
from citeaudit.llm.components import components


def plain_fingerprint(text, n=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), seed=42) for i in range(max(1, len(words) - n + 1))] if words else [0]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """The smallest reachable node of each."""
    least = {n: n for n in nodes}
    while True:
        changed = False
        for a, b in linked:
            m = min(least[a], least[b])
            changed |= (least[a], least[b]) != (m, m)
            least[a] = least[b] = m
        if not changed:
            return least


def test_components(spark):
    rng = random.Random(2)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)] + [(1000, i) for i in range(1001, 1100)] + [(i, i + 1) for i in range(2000, 2060)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {x for a, b in links if a != b for x in (a, b)}
    assert found == groups(nodes, [(a, b) for a, b in links if a != b])
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_match_all_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 7)
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeÀé", k=rng.randint(1, 5)))
    texts = [None, "", " \n", "one", "One", "a b c", "\x85 　x", "w " * 60_000]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([5, 90, 300]))]
        for _ in range(rng.choice([1, 25])):
            copy = list(base)
            copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += texts[:20]
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp int, component string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in simhash.document_groups(spark, str(tmp_path)).collect()}
    marks = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{m:016x}" for m in marks]
    linked = [(i, j) for i in range(len(texts)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= 4]
    least = groups(range(len(texts)), linked)
    assert {i: r.component_id for i, r in got.items()} == least
    assert len(set(least.values())) < len(texts) - 60
    assert simhash.near_duplicates(df.limit(0)).count() == 0

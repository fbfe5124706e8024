"""Packing: ids against the tokenizers library, plans against their own rules."""

import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from citeaudit.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_match_the_tokenizers_library():
    rng = random.Random(6)
    own, other = packing.byte_bpe(open(FILE, "rb").read()), Tokenizer.from_file(FILE)
    bits = [" ", "  ", "\n", "\t", "a", "The", "'s", "'S", "é", "́", "中", "😀", "12", "٣", " ", "　", "<|endoftext|>", "<|", "\x00", "\x85", "​", "ß", "!!", "_"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 20))) for _ in range(3000)] + ["x" * 30_000, " " * 30_000, "ab " * 30_000]
    for text, want in zip(texts, other.encode_batch(texts, add_special_tokens=False), strict=True):
        assert own.encode(text, allowed_special="all") == want.ids, text[:80]


def filled(counts, capacity):
    """Sequences as lists of (offset, length), after checking that each rank is placed once."""
    sequences, ranks = {}, {}
    for length, first, n, sequence, offset in packing.plan_sequences(counts, capacity):
        ranks.setdefault(length, []).extend(range(first, first + n))
        for i in range(n):
            sequences.setdefault(sequence + i, []).append((offset, length))
    assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in counts.items() if n}
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= capacity
    return sequences


def fewest(items, capacity):
    """By trying everything, longest first."""
    best = [len(items)]

    def go(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(items):
            best[0] = len(rooms)
            return
        for r in {r for r in rooms if r >= items[i]}:
            rest = list(rooms)
            rest.remove(r)
            go(i + 1, [*rest, r - items[i]])
        go(i + 1, [*rooms, capacity - items[i]])
    go(0, [])
    return best[0]


def test_plans_are_valid_and_nearly_minimal():
    rng, extra = random.Random(8), 0
    for _ in range(300):
        items = sorted((rng.randint(1, 20) for _ in range(rng.randint(0, 9))), reverse=True)
        extra += len(filled(Counter(items), 20)) - fewest(items, 20)
    assert 0 <= extra <= 3
    many = Counter(int(min(1024, x)) for x in np.random.default_rng(1).lognormal(5.5, 1, 60_000) + 1)
    assert len(filled(many, 1024)) <= 1.002 * sum(k * n for k, n in many.items()) / 1024 + 1


def test_a_fixed_set_never_costs_a_sequence():
    rng = random.Random(9)
    for _ in range(400):
        items = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 8))), reverse=True)
        chosen = packing.dominating_set(sorted(set(items)), Counter(items), rng.choice(items), 20)
        if chosen:
            rest = sorted((Counter(items) - Counter(chosen)).elements(), reverse=True)
            assert sum(chosen) <= 20 and not Counter(chosen) - Counter(items)
            assert fewest(rest, 20) + 1 == fewest(items, 20), (items, chosen)


def test_documents(spark, tmp_path):
    texts = [None, "", "one two", "word " * 5000, "one two", "é" * 1023, "<|endoftext|>"] + ["same text again"] * 300
    df = spark.createDataFrame([(i if i else None, t, "x", 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, ids string, length int, rank int")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = packing.packed_corpus(spark, str(tmp_path)).collect()
    encode, places = Tokenizer.from_file(FILE).encode, {}
    for r in rows:
        ids = encode(texts[r.doc_id or 0] or "", add_special_tokens=False).ids + [2]
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], dtype="<u4").tobytes())
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    whole = {}
    for r in sorted(rows, key=lambda r: r.piece):
        assert r.start == whole.get(r.doc_id, 0)
        whole[r.doc_id] = r.start + r.length
    assert len(whole) == len(texts) and whole[3] == len(encode(texts[3]).ids) + 1
    for placed in places.values():
        ends = [0, *(o + n for o, n in sorted(placed))]
        assert [o for o, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 1024
    assert len(places) == -(-sum(whole.values()) // 1024)
    assert packing.packed_documents(df.limit(0), FILE).count() == 0

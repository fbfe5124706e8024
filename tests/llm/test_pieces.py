"""Pieces against the unigram model of the tokenizers library."""

import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer, models

from citeaudit.llm import pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_matches_another_unigram_encoder():
    own, known, rng = pieces.Pieces.load(FILE), {}, random.Random(2)
    other = Tokenizer(models.Unigram(list(zip(own.texts, own.scores, strict=True)), own.unknown, True))
    bits = ["the", "in", "tion", " ", "  ", "é", "中", "😀", "\n", "\t", "1", "x", "ß", "Über", "!!", "▁", "ing", "\x00", "zq", "'"]
    cost = lambda ids: round(sum(own.scores[i] for i in ids if i not in own.bytes))
    for _ in range(3000):
        text = "".join(rng.choices(bits, k=rng.randint(1, 10)))
        got, want = own.encode([text], known)[0].tolist(), other.encode("▁" + text.replace(" ", "▁")).ids
        assert got == want or cost(got) == cost(want), (text, got, want)
        assert own.decode(np.array(got)) == text.replace("▁", " ")


def test_best_cut_against_all_cuts():
    texts = ["a", "b", "ab", "ba", "aba", "é", "bb▁a", "▁"]
    scores = [-1.0, -2.5, -2.0, -3.5, -2.75, -1.0, -0.5, -1.0]
    own = pieces.Pieces([*texts, "?"], [*scores, 0.0], list(range(len(texts))), [], len(texts))
    rng = random.Random(7)

    def best(word):
        found = {0: 0.0}
        for end in range(1, len(word) + 1):
            options = [found[end - len(t)] + s for t, s in zip(texts, scores, strict=True) if word[:end].endswith(t)]
            single = word[end - 1] in texts
            found[end] = max([*options, *([] if single else [found[end - 1] - 13.5])])
        return found[len(word)]

    for _ in range(500):
        word = "".join(rng.choices("abé▁c", k=rng.randint(1, 12)))
        assert sum(-13.5 if i == len(texts) else scores[i] for i in np.frombuffer(own.best(word), dtype="<i4")) == best(word), word
        assert dict(own.solve([word, "a"])) == {word: own.best(word), "a": own.best("a")}


def test_documents(spark, tmp_path):
    texts = [None, "", " lead and  double ", "long" * 50_000, "word " * 40_000, "tail\n", "tail\n"]
    spark.createDataFrame([(i if i else None, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, decoded int").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r.doc_id or 0: r for r in pieces.encoded_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts) and got[0].n_pieces == got[1].n_pieces == 0
    assert all(got[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts))
    assert pieces.encode_texts(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0

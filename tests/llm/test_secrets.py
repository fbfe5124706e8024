"""Secret scans: all credentials below are made up for the tests."""

import random
import re

from citeaudit.llm import secrets


def plain_strong(text):
    """The three strong patterns as stated: greedy matches first, then the length rules."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    assigned = [(m.start(), "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    access = [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return assigned + access + [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]


def test_strong_patterns_match_their_plain_statement():
    rng = random.Random(5)
    parts = ["token", "Secret", "API_KEY", "paßword", "passWD", "=", ":", " ", '"', "'", "abc123", "AKIA", "ABCDEFGH12345678",
             "0123456789abcdef", "ff", "é", "\n", "K", "\u017fecret", "\u212a", "==", "x"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert sorted(secrets.strong_spans(text)) == sorted(plain_strong(text)), text


def test_weak_parts_are_reported_only_together():
    opaque, endpoint = "Zx9Qw7Lm3Pt5Rv1Ks8Bn2Hd", "https://db.invalid/main"
    kinds = lambda text: [k for _, k, _ in secrets.scan(text)]
    assert kinds(opaque) == kinds(endpoint) == kinds("login: somebody") == kinds(f"{opaque} {endpoint}") == []
    assert kinds(f"login: somebody {opaque} at {endpoint}") == ["account", "opaque", "endpoint"]
    assert kinds(f"login: somebody\n\n{opaque}") == []
    assert kinds("login: somebody " + "word " * 80 + opaque) == []
    assert kinds(f"AKIA{'Q' * 16} {opaque}") == ["access", "opaque"]


def test_documents(spark, tmp_path):
    texts = [None, "", "plain words", "é token = 'abcdef12'", "x" * 200_000 + " secret:longenough", "plain words"]
    df = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id long, text string, found string, spans string")
    df.unionByName(df.limit(0)).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_assign, r.spans) for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    assert got == {0: (0, ""), 1: (0, ""), 2: (0, ""), 3: (1, "assign:2:19"), 4: (1, "assign:200001:200018"), 5: (0, "")}
    clean = {r.doc_id: r.text for r in secrets.redact(df, "text").collect()}
    assert clean[0] is None and clean[1] == "" and clean[3] == "é <assign>'" and clean[4].endswith("x <assign>")
    assert secrets.redact(df.limit(0)).count() == 0

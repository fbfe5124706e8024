"""Scan texts for credentials, linking the parts of credentials that are spread over a passage.

Three strong patterns are always reported: assignments to a secret-like name,
access key ids and long hexadecimal strings.  An opaque token, an account name
or an endpoint alone is too weak to report.  Such weak candidates are joined
with each other by position: inside one scope (text without a blank line) each
account part opens an interval of `reach` characters to both sides, a secret
part in it completes the pair, and an endpoint counts when it lies in the
interval of a completed pair.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REACH = 300
KINDS = ["assign", "access", "hex", "account", "opaque", "endpoint"]

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ACCOUNT = re.compile(
    r"""(?i:client_?id|user_?name|account|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._+-]{3,}""", re.ASCII)
_ACCOUNT_WORDS = (b"client", b"user", b"account", b"login")
_OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_ENDPOINT = re.compile(r"""[a-z][a-z0-9+.-]*://[^\s"'<>]+""", re.ASCII)
_BLANK_LINE = re.compile(r"\n[ \t\r]*\n")

SPANS = "array<struct<start:int,kind:string,end:int>>"


def strong_spans(text: str) -> list[tuple[int, str, int]]:
    """Spans that are reported wherever they stand, leftmost and non-overlapping for each kind."""
    folded = text.encode("utf-8", "surrogatepass").lower()
    spans = []
    if any(word in folded for word in _ASSIGN_WORDS):
        spans += [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    return spans


def _near(center: tuple[int, str, int], others: list[tuple[int, str, int]], reach: int) -> list[tuple[int, str, int]]:
    """Of `others`, sorted and free of overlaps, those that touch the interval around `center`."""
    first = bisect_right(others, center[0] - reach, key=lambda s: s[2])
    last = bisect_left(others, center[2] + reach, key=lambda s: s[0])
    return others[first:last]


def linked_spans(text: str, strong: list[tuple[int, str, int]], reach: int = REACH) -> list[tuple[int, str, int]]:
    """Weak candidates whose complementary parts lie in the same scope, within `reach` characters."""
    folded = text.encode("utf-8", "surrogatepass").lower()
    if not any(kind == "access" for _, kind, _ in strong) and not any(word in folded for word in _ACCOUNT_WORDS):
        return []
    taken = sorted((start, end) for start, _, end in strong)

    def free(start: int, end: int) -> bool:
        at = bisect_left(taken, (end,))
        return all(e <= start for _, e in taken[max(0, at - 3):at])

    accounts = [(m.start(), "account", m.end()) for m in _ACCOUNT.finditer(text) if free(m.start(), m.end())]
    owners = sorted(accounts + [s for s in strong if s[1] == "access"])
    if not owners:
        return []
    opaque = [(m.start(), "opaque", m.end()) for m in _OPAQUE.finditer(text)
              if free(m.start(), m.end()) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0]) and re.search("[0-9]", m[0])]
    endpoints = [(m.start(), "endpoint", m.end()) for m in _ENDPOINT.finditer(text)]
    opaque = [s for s in opaque if not any(e[0] <= s[0] < e[2] for e in _near(s, endpoints, 1))]
    assigned = sorted(s for s in strong if s[1] == "assign")
    breaks = [m.start() for m in _BLANK_LINE.finditer(text)]
    scope = lambda span: bisect_left(breaks, span[0])
    found = set()
    for owner in owners:
        same = lambda spans: [s for s in _near(owner, spans, reach) if scope(s) == scope(owner)]
        weak = same(opaque)
        if weak or same(assigned):
            found.update(weak, same(endpoints), [owner] if owner[1] == "account" else [])
    return list(found)


def scan(text: str | None, reach: int = REACH) -> list[tuple[int, str, int]]:
    """All spans of a text as (start, kind, end) in code points, by start, then kind in the order of KINDS."""
    if not text:
        return []
    strong = strong_spans(text)
    return sorted(strong + linked_spans(text, strong, reach), key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def secret_spans(text_column: str = "text", reach: int = REACH):
    """Column of the spans found in `text_column`; null and empty texts have none."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "kind": k, "end": b} for a, k, b in scan(t, reach)] for t in texts], dtype=object)
    return spans(F.col(text_column))


def redact(docs: DataFrame, text_column: str = "text", reach: int = REACH) -> DataFrame:
    """`docs` with every reported span of the text replaced by its kind in angle brackets.

    Overlapping spans are replaced as one, named for the first.  Null texts stay null.
    """
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([replaced(t, scan(t, reach)) for t in texts], dtype=object)
    return docs.withColumn(text_column, clean(F.col(text_column)))


def replaced(text: str | None, spans: list[tuple[int, str, int]]) -> str | None:
    """`text` with each group of overlapping `spans` replaced by the first one's kind."""
    if not spans:
        return text
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with counts and a digest of the strong patterns.

    One row for each row of `documents`: `n_assign`, `n_access`, `n_hex`,
    `base_sha256` (of the strong spans as `kind:start:end`, comma-joined) and
    `spans` (all spans in the same form).
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", secret_spans().alias("found"))
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    strong = F.filter("found", lambda s: s["kind"].isin(KINDS[:3]))
    return docs.select("doc_id", count("assign"), count("access"), count("hex"),
                       F.sha2(as_text(strong), 256).alias("base_sha256"), as_text(F.col("found")).alias("spans"))

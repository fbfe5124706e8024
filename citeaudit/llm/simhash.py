"""Near-duplicate texts by SimHash fingerprints, compared through tables of pivot distances.

A fingerprint's row in the table holds its Hamming distances to many fixed
reference fingerprints.  By the triangle inequality two fingerprints differ in
at least as many bits as any coordinate of their rows, so most pairs are
discarded on the table and only survivors are verified.

The pairs that meet are those with two equal bands: cut into `max_bits` + 2
bands, fingerprints that differ in at most `max_bits` bits agree in two of
them.  Groups that agree in many rows are cut into parts that meet pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeaudit.llm.components import components, local_roots
from citeaudit.runtime import materialize

WORDS, MAX_BITS = 4, 4
PIVOTS = np.random.default_rng(11).integers(0, 2**64, 24, dtype=np.uint64)
PART_ROWS = 2000
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """Majority of the bits of all shingles' XXH64; 0 for a text without words."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    n, ones = max(1, len(found) - words + 1), np.zeros(64, dtype=np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(found[i:i + words]), 42)
                           for i in range(at, min(n, at + SHINGLES_AT_ONCE))], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(text: Column, words: int = WORDS) -> Column:
    """64-bit fingerprint of each text as a long; null counts as empty."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")
    return of(text)


def _band_keys(max_bits: int) -> Column:
    """For each two bands their number and bits, hashed to one long."""
    cuts = np.linspace(0, 64, max_bits + 3).astype(int)
    masks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(cuts, cuts[1:], strict=False)]
    signed = lambda m: m - 2**64 if m >= 2**63 else m
    return F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(signed(a | b)).cast("long")))
                     for i, (a, b) in enumerate(combinations(masks, 2))])


def close_pairs(fps: np.ndarray, groups: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of rows in the same group (`groups` ascending) that differ in at most `max_bits` bits."""
    table = np.bitwise_count(fps[:, None] ^ PIVOTS).astype(np.int8)
    left = np.arange(len(fps))
    for step in range(1, len(fps)):
        left = left[left + step < len(fps)]
        left = left[groups[left] == groups[left + step]]
        if not len(left):
            return
        a = left
        for distances in table.T:
            a = a[np.abs(distances[a] - distances[a + step]) <= max_bits]
            if not len(a):
                break
        a = a[np.bitwise_count(fps[a] ^ fps[a + step]) <= max_bits]
        if len(a):
            yield a, a + step


def _links(max_bits: int):
    """Task over rows sorted by group: links each row to the smallest position that its group's close pairs lead to."""
    def link(fps: np.ndarray, groups: np.ndarray) -> pd.DataFrame:
        roots = np.arange(len(fps))
        for a, b in close_pairs(fps, groups, max_bits):
            roots = local_roots(len(fps), a, b, roots)
        linked = np.flatnonzero(roots != np.arange(len(fps)))
        return pd.DataFrame({"a": fps[linked].view(np.int64), "b": fps[roots[linked]].view(np.int64)})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # the last group of a frame may go on in the next
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame])
            group = frame["cell"].to_numpy()
            cut = np.searchsorted(group, group[-1]) if len(group) else 0
            rest = frame.iloc[cut:]
            if cut:
                yield link(frame["fp"].to_numpy()[:cut].astype(np.int64).view(np.uint64), group[:cut])
        if rest is not None and len(rest):
            yield link(rest["fp"].to_numpy().astype(np.int64).view(np.uint64), rest["cell"].to_numpy())
    return run


def link_fingerprints(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(node, component) of the distinct fingerprints `fp` that link with others at `max_bits` or fewer differing bits."""
    rows = fps.select("fp").distinct().select("fp", F.explode(_band_keys(max_bits)).alias("key"))
    rows = materialize(rows, "bands")
    size = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fp"), parts)
    cells = F.transform(F.sequence(F.lit(0), parts - 1), lambda p: F.xxhash64("key", F.least(p, own), F.greatest(p, own)))
    met = rows.join(size, "key").select("fp", F.explode(cells).alias("cell"))
    links = met.repartition("cell").sortWithinPartitions("cell").mapInPandas(_links(max_bits), "a long, b long")
    return components(links)


def near_duplicates(docs: DataFrame, words: int = WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of near copies among `docs` (doc_id, text): doc_id, fp and component_id for each row.

    component_id is the smallest doc_id reachable over links, the row's own
    included.  Null and empty texts have fingerprint 0 and link like any other.
    A null doc_id never becomes a component_id unless its group has no other.
    """
    marked = materialize(docs.select("doc_id", fingerprints(F.col("text"), words).alias("fp")), "fingerprints")
    first = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    linked = link_fingerprints(marked, max_bits)
    grouped = first.join(linked, first["fp"] == linked["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(grouped.join(least, "component").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of `docs` for each group of near copies: that with the smallest doc_id.

    Rows without a doc_id stay.  Rows that share one are taken for the same document.
    """
    groups = materialize(near_duplicates(docs, words, max_bits), "groups").where("doc_id is not null")
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti")
    if groups.groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-copy group of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")

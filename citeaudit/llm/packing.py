"""Tokenize documents and pack them into sequences of a fixed capacity.

Lengths are whole numbers up to the capacity, so an instance of any size is
described by a histogram.  It is reduced first: where some small set of
lengths provably dominates every other set that holds a given length (it fills
the sequence exactly, or nothing better fits), such sequences are fixed and
taken out.  The rest is packed longest first into the fullest sequence that has
room.  The plan says which ranks of each length go where; pieces learn their
rank in a distributed count.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeaudit.runtime import materialize

CAPACITY, END_ID = 1024, 2
TEXTS_AT_ONCE = 300  # bounds the ids that a task holds
MIN_SALTS, PIECES_PER_SALT = 64, 1_000_000
# How GPT-2 style byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_bpe(vocabulary: bytes):
    """Encoder for a `tokenizer.json` of byte-level BPE whose ids follow the order of merges."""
    import tiktoken

    spec = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # Printable Latin-1 characters stand for their own byte, the other bytes for U+0100 onwards.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, vocabulary_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of each document, closed by `end_id`, in pieces of at most `capacity`.

    Only longer documents are cut, and of those only the first piece may be
    shorter.  Returns doc_id, piece, start, length and `ids` (unsigned 32-bit,
    little-endian).  Null counts as empty: one piece of one id.
    """
    with open(vocabulary_file, "rb") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_bpe(vocabulary.value)
        for frame in (f.iloc[at:at + TEXTS_AT_ONCE] for f in frames for at in range(0, len(f), TEXTS_AT_ONCE)):
            out = []
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                ids = np.array([*encoder.encode(text or "", allowed_special="all"), end_id], dtype="<u4")
                starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                out += [(doc_id, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True))]
            frame = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids"])
            yield frame.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids binary")


class _Plan:
    """Sequences filled so far, as runs: `n` pieces of a length, from a rank on, at one offset of consecutive sequences."""

    def __init__(self, counts: dict[int, int]):
        self.left, self.rank, self.sequences, self.runs = Counter(counts), Counter(), 0, []

    def place(self, length: int, n: int, sequence: int, offset: int) -> None:
        self.runs.append((length, self.rank[length], n, sequence, offset))
        self.rank[length] += n
        self.left[length] -= n

    def fix(self, chosen: tuple[int, ...]) -> None:
        """As many sequences of exactly these lengths as there are pieces for."""
        n, offset = min(self.left[x] // k for x, k in Counter(chosen).items()), 0
        for length in chosen:
            self.place(length, n, self.sequences, offset)
            offset += length
        self.sequences += n


def dominating_set(lengths: list[int], left: Counter, longest: int, capacity: int) -> tuple[int, ...] | None:
    """A set with `longest` that dominates every feasible set with it, if one of up to three is found.

    `lengths` are the remaining ones in ascending order, `left` their counts.
    One set dominates another when the other's lengths can be dealt out over
    its own without exceeding any.
    """
    room, others = capacity - longest, left - Counter([longest])
    smallest = []
    for length in lengths:
        smallest += [length] * min(3 - len(smallest), others[length])
        if len(smallest) == 3:
            break
    if not smallest or smallest[0] > room:
        return (longest,)
    at = bisect_left(lengths, room + 1) - 1
    best = lengths[at] if others[lengths[at]] else lengths[at - 1]
    if best == room or len(smallest) < 2 or sum(smallest[:2]) > room:
        return longest, best
    if len(smallest) == 3 and sum(smallest) <= room:
        return None
    fits = [(a + b, a, b) for a in lengths[:at + 1] if others[a] and (k := bisect_left(lengths, min(a, room - a) + 1))
            for b in lengths[max(0, k - 2):k] if others[b] > (a == b)]
    total, _, _ = max(fits)
    if best >= total:
        return longest, best
    second = max((b for _, a, b in fits if a == best), default=None)
    if second is None:
        return None
    larger = [x for x in lengths if x > second for _ in range(min(2, others[x]))][:2]
    return (longest, best, second) if len(larger) < 2 or sum(larger) > room else None


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first rank, n, first sequence, offset) that place every piece of the histogram `counts`."""
    plan, reduced = _Plan(counts), True
    while reduced:
        reduced = False
        for length in sorted(plan.left, reverse=True):
            while plan.left[length] and (chosen := dominating_set(
                    sorted(x for x, n in plan.left.items() if n), +plan.left, length, capacity)):
                plan.fix(chosen)
                reduced = True
    open_runs = defaultdict(list)  # by room left: (first sequence, n)
    for length in sorted((x for x, n in plan.left.items() if n), reverse=True):
        while n := plan.left[length]:
            room = min((r for r, runs in open_runs.items() if r >= length and runs), default=None)
            if room is None:
                room, needed = capacity, -(-n // (capacity // length))
                open_runs[room].append((plan.sequences, needed))
                plan.sequences += needed
            sequence, free = open_runs[room].pop()
            each = min(n, room // length)
            used = min(free, n // each)
            for i in range(each):
                plan.place(length, used, sequence, capacity - room + i * length)
            open_runs[room - each * length].append((sequence, used))
            if free > used:
                open_runs[room].append((sequence + used, free - used))
    return plan.runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`pieces` (doc_id, piece, length and more) with the `sequence_id` and `offset` where each goes.

    Lengths are from 1 to `capacity`.  Sequences have no gaps.  `pieces` is
    read several times and should be a written table.
    """
    salts = max(MIN_SALTS, pieces.count() // PIECES_PER_SALT)
    pieces = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    counts = pieces.groupBy("length", "salt").agg(F.count("*").alias("n"))
    # At most one row for each length comes back.
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = pieces.sparkSession.createDataFrame(
        plan_sequences(totals, capacity), "length long, first long, n long, sequence long, offset long")
    before = counts.select("length", "salt", F.coalesce(F.sum("n").over(
        Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("own", own).join(before, ["length", "salt"]).withColumn("rank", F.col("own") + F.col("before"))
    return ranked.join(F.broadcast(runs.withColumnRenamed("length", "of")), (F.col("length") == F.col("of")) & (
        F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("n"))).select(
        *[c for c in pieces.columns if c != "salt"], (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")


def packed_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Pieces of `docs` with their ids and where each lies in the packed sequences."""
    return pack(materialize(token_pieces(docs, vocabulary_file), "pieces"))


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of all `documents` lies in the packed sequences, with a checksum of its ids.

    The vocabulary is `byte_bpe_50k.json` in the folder TOKENIZER_DIR.
    """
    pieces = token_pieces(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack(materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")

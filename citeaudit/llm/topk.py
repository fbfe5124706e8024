"""Exact top-k search by inner product, term at a time.

Candidates are packed into blocks that hold postings: for each term the rows
with a non-zero weight and those weights.  A query scatters each of its
non-zero terms, times the postings' weights, into a dense array of scores.
Every query block meets every candidate block, the best k of each meeting are
selected, and the meetings of a query are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 2048
ROWS_PER_BLOCK = 4096
SLICE = 64  # queries that are scored together; bounds the score arrays of a task


def quantized(vector: Column, scale: float = 64.0) -> Column:
    """floor(scale * x) of each component, in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(scale)).cast("long"))


def is_finite(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows (id, weights) packed into blocks of about `size`: arrays of ids and of weight lists.  Equal rows become one."""
    return rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(max(1, -(-rows.count() // size)))).alias("block")).agg(
        F.collect_set(F.struct("id", "weights")).alias(name)).drop("block")


def _dense(block: list) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their weights, missing last components as 0; whole numbers stay exact."""
    ids = np.array([r["id"] for r in block], dtype=np.int64)
    table = np.zeros((len(ids), max((len(r["weights"]) for r in block), default=0)), dtype=np.int64)
    for row, r in zip(table, block, strict=True):
        row[:len(r["weights"])] = r["weights"]
    order = np.argsort(ids, kind="stable")
    return ids[order], table[order]


def block_top(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, table: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """The k best rows of one candidate block for each query, ties to the smaller id, the query's own id left out."""
    terms = min(queries.shape[1], table.shape[1])
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(table).max(initial=0)) * terms
    exact = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    postings = [(rows := np.flatnonzero(table[:, t]), table[rows, t].astype(exact)[:, None]) for t in range(terms)]
    for at in range(0, len(query_ids), SLICE):
        own, part = query_ids[at:at + SLICE], queries[at:at + SLICE].astype(exact)
        scores = np.zeros((len(ids), len(own)), dtype=exact)
        for t, (rows, weights) in enumerate(postings):
            if part[:, t].any():
                if len(rows) == len(ids):
                    scores += weights * part[:, t]
                else:
                    scores[rows] += weights * part[:, t]
        for q, query_id in enumerate(own):
            score = scores[:, q]
            live = np.flatnonzero(ids != query_id)
            if len(live) > k:
                least = np.partition(score[live], len(live) - k)[len(live) - k]
                above = live[score[live] > least]
                live = np.concatenate([above, live[score[live] == least][:k - len(above)]])
            yield query_id, ids[live], score[live].astype(np.int64)


def search(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The `k` rows with the highest inner product for each query, both (id long, weights array<long>).

    Returns query_id, rank (from 1), id and score; ties go to the smaller id,
    and a query's own id is no candidate.  Vectors of unequal length count as
    filled up with zeros.  Fewer than k candidates: all.  Scores must fit a long.
    Repeated rows count once on either side.  Rows that share an id but not their
    weights are candidates each; as queries they share one list of matches.
    """
    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for asked, given in zip(frame["asked"], frame["given"], strict=True):
                found = list(block_top(*_dense(asked), *_dense(given), k))
                yield pd.DataFrame({
                    "query_id": np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64),
                    "id": np.concatenate([i for _, i, _ in found]), "score": np.concatenate([s for _, _, s in found])})

    asked, given = _blocks(queries, QUERIES_PER_BLOCK, "asked"), _blocks(rows, ROWS_PER_BLOCK, "given")
    # The queries are a stated set: whole blocks meet here, never single rows.
    met = given.crossJoin(asked).repartition(F.xxhash64("asked.id", "given.id")).mapInPandas(meet, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all `embeddings` for every vector whose id is divisible by 20."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where(is_finite(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").alias("id"), quantized(F.col("embedding")).alias("weights"))
    return search(rows.where("id % 20 = 0"), rows, 20).withColumnRenamed("id", "vec_id")

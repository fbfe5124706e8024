"""Near-duplicate vectors by product quantisation, reranked by exact cosine.

Vectors are scaled to length 1 and filed in inverted lists by their nearest
coarse centre.  In a list each is kept as codes of its residual, one for each
subspace, with the error of that approximation.  A vector probes every list
that can hold a match: one whose border with its own lies within the radius of
the wanted cosine.  Table lookups give its distance to each coded vector, and
whatever lies within the radius plus the coded vector's error is reranked.  By
the triangle inequality no match is lost, whatever the centres and codes are,
so these may be fitted on a sample of about `SAMPLE` vectors.  As both vectors of
a match would find each other, only the one whose own list comes first asks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeaudit.llm.components import components, local_roots
from citeaudit.llm.topk import is_finite
from citeaudit.runtime import materialize

COSINE = 0.98
SAMPLE, MIN_LISTS, MAX_LISTS, ROWS_PER_LIST = 8_000, 4, 4096, 20_000
SUBSPACES, CODES = 8, 64
PART_ROWS = 4000
SLACK = 1e-5  # more than single precision can lose
AT_ONCE = 1 << 16  # pairs that are reranked together


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centres."""
    return np.maximum(0, (rows**2).sum(1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(1))


def centres_of(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means centres; at most as many as rows."""
    centres = rows[np.random.default_rng(0).permutation(len(rows))[:k]]
    for _ in range(rounds):
        near = _distances(rows, centres).argmin(1)
        counts = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(1, counts)[:, None], centres)
    return centres


class Index:
    """Coarse centres and subspace codebooks for vectors of a dimension."""

    def __init__(self, rows: np.ndarray, lists: int):
        self.centres = centres_of(rows, lists)
        residuals = rows - self.centres[_distances(rows, self.centres).argmin(1)]
        self.cuts = np.array_split(np.arange(rows.shape[1]), min(SUBSPACES, rows.shape[1]))
        self.books = [centres_of(residuals[:, cut], CODES) for cut in self.cuts]

    def probes(self, rows: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Each row's own list, and a table of the lists that can hold vectors within `radius`."""
        d = _distances(rows, self.centres)
        home = d.argmin(1)
        apart = np.sqrt(_distances(self.centres, self.centres))[home]
        return home, d - d.min(1, keepdims=True) <= 2 * (radius + SLACK) * apart + SLACK

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals and the distance between each and what its codes stand for."""
        near = [_distances(residuals[:, cut], book) for cut, book in zip(self.cuts, self.books, strict=True)]
        return np.stack([n.argmin(1) for n in near], axis=1), np.sqrt(sum(n.min(1) for n in near))

    def close(self, asked: np.ndarray, codes: np.ndarray, errors: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of residuals `asked` and coded ones that may lie within `radius`."""
        total = np.zeros((len(codes), len(asked)), dtype=np.float32)  # a row for each code, so that lookups copy whole rows
        for i, (cut, book) in enumerate(zip(self.cuts, self.books, strict=True)):
            total += _distances(book, asked[:, cut]).astype(np.float32)[codes[:, i]]
        stored, asking = np.nonzero(total <= ((radius + errors + SLACK)**2 + SLACK).astype(np.float32)[:, None])
        return asking, stored


def _table(vectors: pa.ListArray | pd.Series, width: int) -> np.ndarray:
    if isinstance(vectors, pd.Series):
        vectors = pa.array(vectors, type=pa.list_(pa.float64()))
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < vectors.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = vectors.flatten().to_numpy()
    return out


def linked_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(id, n_links, component) of the rows of `vectors` (id long, label, vector array<double>, copies long) that link.

    Rows of the same label link at `cosine` or more; `copies` is the number of
    equal vectors that a row stands for, and n_links counts them.  Vectors are
    finite and not zero; shorter ones count as filled up with zeros.
    """
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width, radius = size.width or 1, float(np.sqrt(2 - 2 * cosine))
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / max(1, size.n)) * (1 << 30))
    sample = vectors.where(drawn).select("vector").toPandas()["vector"]
    lists = int(np.clip(size.n // ROWS_PER_LIST, MIN_LISTS, MAX_LISTS))
    index = vectors.sparkSession.sparkContext.broadcast(Index(_unit(_table(sample, width)) if len(sample) else np.eye(1, width), lists))

    @F.pandas_udf("home int, probed array<int>")
    def filed(rows: pd.Series) -> pd.DataFrame:
        home, probed = index.value.probes(_unit(_table(rows, width)), radius)
        return pd.DataFrame({"home": home.astype(np.int32), "probed": [
            (own + np.flatnonzero(p[own:])).astype(np.int32) for own, p in zip(home, probed, strict=True)]})

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, at in zip(batch["rows"], batch["list"].to_pylist(), strict=True):
                yield _cell(index.value, rows.values, at, width, radius, cosine)

    placed = materialize(vectors.withColumn("f", filed("vector")).select("id", "label", "vector", "copies", "f.home", "f.probed"), "probes").withColumn(
        "list", F.explode("probed"))
    # The rows of a list are cut into parts; those of part a ask the filed ones of part b in cell (a, b).
    parts = placed.groupBy("label", "list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    own, at_home = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"), F.col("home") == F.col("list")
    cell = lambda a, b, asks, is_filed: F.struct(a.alias("a"), b.alias("b"), asks.alias("asks"), is_filed.alias("filed"))
    # Two filed rows meet once: in the cell of their part, or where the lower part asks the higher one.
    asks = F.transform(F.filter(every, lambda p: ~at_home | (p > own)), lambda p: cell(own, p, F.lit(True), F.lit(False)))
    filed_here = F.transform(F.filter(every, lambda p: at_home), lambda p: cell(p, own, p == own, F.lit(True)))
    cells = placed.join(parts, ["label", "list"]).withColumn("cell", F.explode(F.concat(asks, filed_here))).groupBy(
        "label", "list", "cell.a", "cell.b").agg(F.collect_list(F.struct("id", "vector", "copies", "cell.asks", "cell.filed")).alias("rows"))
    found = materialize(cells.select("list", "rows").mapInArrow(match, "id long, n long, root long"), "matches")
    links = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg((F.sum("n") - 1).alias("n_links"))
    return counts.join(links, counts["id"] == links["node"], "left").select("id", "n_links", F.coalesce("component", "id").alias("component"))


def _cell(index: Index, rows: pa.StructArray, at: int, width: int, radius: float, cosine: float) -> pa.RecordBatch:
    """For each id the number of vectors matched in this cell, itself included, and the smallest id they lead to."""
    column = lambda name: rows.field(name).to_numpy(zero_copy_only=False)
    ids, place = np.unique(column("id"), return_inverse=True)
    units, asks, filed = _unit(_table(rows.field("vector"), width)), column("asks"), column("filed")
    stored, asking = np.flatnonzero(filed), np.flatnonzero(asks)
    codes, errors = index.encode(units[stored] - index.centres[at])
    copies, counts, roots = column("copies"), np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    for start in range(0, len(asking) if len(stored) else 0, 128):
        part = asking[start:start + 128]
        a, b = index.close(units[part] - index.centres[at], codes, errors, radius)
        for i in range(0, len(a), AT_ONCE):
            x, y = part[a[i:i + AT_ONCE]], stored[b[i:i + AT_ONCE]]
            same = (units[x] * units[y]).sum(1) >= cosine
            x, y = x[same], y[same]
            np.add.at(counts, place[x], copies[y])
            once = ~filed[x]  # a filed row that asks is asked by the other one too
            np.add.at(counts, place[y[once]], copies[x[once]])
            roots = local_roots(len(ids), place[x], place[y], roots)
    hit = np.flatnonzero((counts > 0) | (roots != np.arange(len(ids))))
    return pa.RecordBatch.from_pydict({"id": ids[hit], "n": counts[hit], "root": ids[roots[hit]]})


def near_duplicate_vectors(rows: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of `rows` (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine is `cosine` or
    more; equal ones are compared once.  Rows with a null id or label, and
    vectors that are null, empty, zero or not finite, link with nothing.  Rows
    that share an id are one node.
    """
    rows = rows.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    usable: Column = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("vector")) & F.exists(
        "vector", lambda x: x != 0), F.lit(False))
    distinct = materialize(rows.where(usable).groupBy("label", "vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    linked = distinct.select("id", "label", "vector").join(linked_vectors(distinct, cosine).where("n_links > 0"), "id")
    marked = rows.withColumn("label", F.when(usable, F.col("label")))
    # Sorting compares the short hashes first, and vectors only if those are equal.
    hashed = F.xxhash64("vector").alias("hashed")
    return marked.select("*", hashed).join(linked.select("*", hashed), ["hashed", "label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every row of `embeddings`."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))

"""Judge urls by host and path rules with a sort-merge range join.

A host is keyed by its labels in reverse order, so the hosts that a rule
covers, its own and all subdomains, form one interval of keys.  Urls and rules
are sorted together; a sweep keeps the rules whose interval is still open on a
stack, which nest because domains do.  Urls are cut into key ranges of equal
size, ties broken by id so that one busy host spreads over many ranges, and a
rule joins each range that its interval reaches into.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (host, path, verdict); a path is matched from its start.
RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]
URLS_PER_RANGE = 200_000
MIN_RANGES = 32


def url_host(url: Column) -> Column:
    """From the first `://` to the next `/`, `?`, `#` or the end, A-Z in lower case; empty without `://` or url."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """Labels from the top domain down, each closed by U+0001: a host's key begins the key of every subdomain."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\x01"), F.lit("\x01"))


def _sweep(default: str):
    """Task that judges rows sorted by range and key, rules before the urls of an equal key."""
    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, stack = None, []  # of (key, {path: (rule, verdict)}), each key a beginning of the next
        for rows in frames:
            out = []
            for cell, key, is_url, row_id, host, path, verdict in zip(
                    *(rows[c] for c in ("cell", "key", "is_url", "row_id", "host", "path", "verdict")), strict=True):
                if cell != at:
                    at, stack = cell, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if not is_url:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, {}))
                    known = stack[-1][1].get(path)
                    stack[-1][1][path] = (host + path, min(verdict, known[1]) if known else verdict)
                    continue
                best = None
                for _, paths in stack:
                    for start, rule in paths.items():
                        if path.startswith(start) and (best is None or len(rule[0]) >= len(best[0])):
                            best = rule
                out.append((row_id, host, path, *(best or (None, default))))
            yield pd.DataFrame(out, columns=["row_id", "host", "path", "rule", "verdict"])
    return judge


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The longest fitting rule and its verdict for each row of `urls` (row_id long, url).

    `rules` has host, path and verdict.  A rule fits its host and all
    subdomains when the url's path starts with the rule's.  The longest rule
    text wins, of equal ones that of the deeper host; a rule given twice takes
    the first verdict in alphabetical order.  Urls without a fitting rule get a
    null rule and `default`.  Returns row_id, host, path, rule, verdict; every
    row is kept, also nulls and repeated ones.
    """
    keyed = urls.select("row_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).withColumn(
        "key", host_key(F.col("host")))
    order = F.struct("key", F.xxhash64("row_id", "path").alias("tie"))
    n = max(MIN_RANGES, -(-urls.count() // URLS_PER_RANGE))
    # One row for each range comes back: where it begins.
    starts = sorted(tuple(r.start) for r in keyed.select(order.alias("at")).repartitionByRange(n, "at").groupBy(
        F.spark_partition_id()).agg(F.min("at").alias("start")).select("start").collect())[1:]
    keys, bounds = [s[0] for s in starts], urls.sparkSession.sparkContext.broadcast(starts)

    @F.pandas_udf("int")
    def cell_of(key: pd.Series, tie: pd.Series) -> pd.Series:
        from bisect import bisect_right
        return pd.Series([bisect_right(bounds.value, at) for at in zip(key, tie, strict=True)], dtype="int32")

    @F.pandas_udf("array<int>")
    def cells_of(key: pd.Series) -> pd.Series:
        from bisect import bisect_left
        first_keys = [b[0] for b in bounds.value]
        return pd.Series([list(range(bisect_left(first_keys, k), bisect_left(first_keys, k[:-1] + "\x02") + 1)) for k in key], dtype=object)

    points = keyed.select(cell_of("key", F.xxhash64("row_id", "path")).alias("cell"), "key", F.lit(True).alias("is_url"),
                          "row_id", "host", "path", F.lit(None).cast("string").alias("verdict"))
    ruled = rules.where("host is not null and path is not null and verdict is not null").withColumn("key", host_key(F.col("host")))
    spans = ruled.select(F.explode(cells_of("key")).alias("cell"), "key", F.lit(False).alias("is_url"),
                         F.lit(None).cast("long").alias("row_id"), "host", "path", "verdict")
    return points.unionByName(spans).repartitionByRange(len(keys) + 1, "cell").sortWithinPartitions(
        "cell", "key", "is_url").mapInPandas(_sweep(default), "row_id long, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, longest fitting rule and verdict of every row of `pages`."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(F.col("page_id").alias("row_id"), "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).withColumnRenamed("row_id", "page_id")

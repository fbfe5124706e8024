"""Reading the input tables with declared schemas, plus the two base scans."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeaudit import params, schemas


def table_path(root: str, name: str) -> str:
    """Location of table `name` under folder `root` (one Parquet file or folder per table)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


class Tables:
    """The input tables of one audit, all under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def scan_articles(articles: DataFrame, snapshot: str = params.TEXT_SNAPSHOT,
                  namespace: int = params.ARTICLE_NAMESPACE,
                  columns: tuple[str, ...] = ("wiki_db", "page_id", "revision_id", "revision_text")) -> DataFrame:
    """Article rows of one text snapshot in the article namespace, every edition.

    Repeated rows stay repeated and null or empty texts stay.  Both filters
    reach the Parquet scan as pushed filters (and prune partitions when the
    table is partitioned by snapshot).
    """
    return (articles
            .where((F.col("snapshot") == F.lit(snapshot)) & (F.col("page_namespace") == F.lit(namespace)))
            .select(*columns))


def scan_item_links(links: DataFrame, snapshot: str = params.LINK_SNAPSHOT,
                    namespace: int = params.ARTICLE_NAMESPACE,
                    suffix: str = params.EDITION_SUFFIX) -> DataFrame:
    """Entity-to-page links of one snapshot, article namespace, encyclopedia editions.

    An edition is encyclopedic when its database name ends in `suffix`
    (case-sensitive), so `commonswiki` passes and `enwiktionary` does not.
    """
    return (links
            .where((F.col("snapshot") == F.lit(snapshot))
                   & (F.col("page_namespace") == F.lit(namespace))
                   & F.col("wiki_db").endswith(suffix))
            .select("item_id", "wiki_db", "page_id", "page_title"))

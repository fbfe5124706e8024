"""Entity links: distinct page items, grouping per entity, and the page join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINK_COLUMNS = ["item_id", "wiki_db", "page_id", "page_title"]
PAGE_JOIN_KEYS = ["wiki_db", "page_id"]


def page_items(scanned_links: DataFrame, with_title: bool = True) -> DataFrame:
    """Distinct links (item_id, wiki_db, page_id[, page_title]); a null title is a value.

    The distinct deduplicates map-side before its shuffle, so repeated link
    rows collapse where they are read even when one link is repeated
    very many times.
    """
    cols = LINK_COLUMNS if with_title else LINK_COLUMNS[:3]
    return scanned_links.select(*cols).distinct()


def group_item_pages(scanned_links: DataFrame) -> DataFrame:
    """One row per item: aligned `wiki_dbs, page_ids, page_titles`, ordered by edition, page, title.

    Each link is collected as one struct, so the three arrays stay aligned
    even with null titles.
    """
    grouped = (scanned_links.groupBy("item_id")
               .agg(F.sort_array(F.collect_list(F.struct("wiki_db", "page_id", "page_title"))).alias("_links")))
    return grouped.select(
        "item_id",
        F.col("_links.wiki_db").alias("wiki_dbs"),
        F.col("_links.page_id").alias("page_ids"),
        F.col("_links.page_title").alias("page_titles"))


def flatten_item_pages(grouped: DataFrame) -> DataFrame:
    """One row per item and array position: the inverse of `group_item_pages`."""
    return (grouped.select("item_id", F.inline(F.arrays_zip("wiki_dbs", "page_ids", "page_titles")))
            .select("item_id", F.col("wiki_dbs").alias("wiki_db"), F.col("page_ids").alias("page_id"),
                    F.col("page_titles").alias("page_title")))


def join_pages_items(tagged: DataFrame, items: DataFrame) -> DataFrame:
    """Tagged pages with their entity and title; pages without a link disappear."""
    return (tagged.join(items, PAGE_JOIN_KEYS, "inner")
            .select("wiki_db", "page_id", "revision_id", "item_id", "page_title", "perennial"))


def explode_hits(joined: DataFrame) -> DataFrame:
    """One row per joined row and hit; null or empty hit arrays give no row."""
    return (joined.select("wiki_db", "page_id", "revision_id", "item_id", F.inline("perennial"))
            .select("wiki_db", "page_id", "revision_id", "item_id", "source_id", "category"))


def count_hits(hits: DataFrame) -> DataFrame:
    """Page-source counts from one row per hit."""
    return hits.groupBy("wiki_db", "page_id", "revision_id", "item_id", "source_id", "category").count()

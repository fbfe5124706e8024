"""Input validation reports for the article snapshot and the entity links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeaudit import params
from citeaudit.operators import items as it
from citeaudit.plans.audit import linked_items
from citeaudit.sources.tables import Tables, scan_articles, scan_item_links


def articles_intake_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, pages, null and empty texts and exact repeats per edition, snapshot and namespace.

    Whole rows are compared through their small columns plus a hash of the
    text, so the text itself is never shuffled.
    """
    a = Tables(spark, root).articles
    row_id = F.struct("page_id", "page_title", "revision_id", "revision_timestamp",
                      F.xxhash64("revision_text").alias("h"), F.col("revision_text").isNull().alias("n"))
    g = (a.groupBy("wiki_db", "snapshot", "page_namespace")
         .agg(F.count("*").alias("rows"), F.count_distinct("page_id").alias("pages"),
              F.count(F.when(F.col("revision_text").isNull(), 1)).alias("null_texts"),
              F.count(F.when(F.col("revision_text") == "", 1)).alias("empty_texts"),
              F.count_distinct(row_id).alias("_distinct"),
              F.max(F.length("revision_text")).cast("int").alias("max_text_chars")))
    return g.select("wiki_db", "snapshot", "page_namespace", "rows", "pages", "null_texts", "empty_texts",
                    (F.col("rows") - F.col("_distinct")).alias("repeated_rows"), "max_text_chars")


def link_quality_report(spark: SparkSession, root: str, snapshot: str = params.LINK_SNAPSHOT) -> DataFrame:
    """Repeats, stale snapshots, other namespaces, null titles and ambiguous pages per edition."""
    tables = Tables(spark, root)
    links = tables.item_links
    row = F.struct(*[F.col(c) for c in links.columns])
    base = (links.groupBy("wiki_db")
            .agg(F.count("*").alias("rows"), F.count_distinct(row).alias("_distinct"),
                 F.count(F.when(F.col("snapshot") != snapshot, 1)).alias("other_snapshot_rows"),
                 F.count(F.when(F.col("page_namespace") != params.ARTICLE_NAMESPACE, 1)).alias("other_namespace_rows"),
                 F.count(F.when(F.col("page_title").isNull(), 1)).alias("null_titles")))
    current = links.where((F.col("snapshot") == snapshot) & (F.col("page_namespace") == params.ARTICLE_NAMESPACE))
    per_page = (current.groupBy("wiki_db", "page_id")
                .agg(F.count_distinct("page_title").alias("_t"), F.count_distinct("item_id").alias("_i")))
    ambiguous = (per_page.groupBy("wiki_db")
                 .agg(F.count(F.when(F.col("_t") >= 2, 1)).alias("multi_title_pages"),
                      F.count(F.when(F.col("_i") >= 2, 1)).alias("multi_item_pages")))
    arts = scan_articles(tables.articles, columns=("wiki_db", "page_id")).distinct()
    unlinked = (arts.join(current.select("wiki_db", "page_id"), ["wiki_db", "page_id"], "left_anti")
                .groupBy("wiki_db").agg(F.count("*").alias("unlinked_articles")))
    out = base.join(ambiguous, "wiki_db", "left").join(unlinked, "wiki_db", "left")
    return out.select("wiki_db", "rows", (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
                      "other_snapshot_rows", "other_namespace_rows", "null_titles",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("multi_title_pages", "multi_item_pages", "unlinked_articles")])


def pages_with_several_items(spark: SparkSession, root: str) -> DataFrame:
    """Pages linked to two or more entities, which the counts list under each entity."""
    items = linked_items(Tables(spark, root))
    return (items.groupBy("wiki_db", "page_id")
            .agg(F.array_sort(F.collect_set("item_id")).alias("items"),
                 F.array_sort(F.collect_set("page_title")).alias("titles"))
            .where(F.size("items") >= 2))


def group_item_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return it.group_item_pages(scan_item_links(Tables(spark, root).item_links))


def flatten_item_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return it.flatten_item_pages(group_item_pages_job(spark, root))

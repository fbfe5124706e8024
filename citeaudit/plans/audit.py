"""The audit pipeline: tag articles with rated-source hits, link pages to entities, count.

    rating_rows -> validate -> lookup ----------------+
    articles -> scan -> citations -> token join ------+-> hits -> per-page counts --+
    item_links -> scan -> distinct (partitioned by page) ---------------------------+-> join -> sum

Hits are counted per page before the join and summed after it, which gives
the same counts as joining every hit (a page's hits times its link rows)
while shuffling far fewer rows.  Article text never crosses a shuffle: the
lookup is broadcast, so extraction and matching run where the text is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeaudit import params
from citeaudit.operators.citations import extract_citations, match_sources, page_hits, tag_pages
from citeaudit.operators.items import page_items, PAGE_JOIN_KEYS
from citeaudit.operators.lookup import load_rated_sources
from citeaudit.sources.sinks import write_parquet
from citeaudit.sources.tables import Tables, scan_articles, scan_item_links

COUNT_KEYS = ["wiki_db", "page_id", "revision_id", "item_id", "source_id", "category"]


def rated_lookup(tables: Tables, list_id: int = params.CATALOG_LIST_ID) -> DataFrame:
    """Validated lookup of one exported catalog (fails on a bad status before any counting)."""
    return load_rated_sources(tables.rating_rows, list_id)


def scanned_articles(tables: Tables, snapshot: str = params.TEXT_SNAPSHOT) -> DataFrame:
    return scan_articles(tables.articles, snapshot)


def linked_items(tables: Tables, snapshot: str = params.LINK_SNAPSHOT, with_title: bool = True) -> DataFrame:
    return page_items(scan_item_links(tables.item_links, snapshot), with_title=with_title)


def page_source_hits(scanned: DataFrame, lookup: DataFrame) -> DataFrame:
    """Hits per (wiki_db, page_id, revision_id, source_id, category), as `hits`.

    Repeated article rows count again, as every row contributes its hits.
    """
    # Counted map-side before any shuffle: copies of one article (a hot group)
    # collapse in their own task instead of landing together in one partition.
    return (page_hits(scanned, lookup)
            .groupBy("wiki_db", "page_id", "revision_id", "source_id", "category")
            .agg(F.count("*").alias("hits")))


def counts_with_links(per_page: DataFrame, items: DataFrame) -> DataFrame:
    """Join per-page hits to link rows and count per entity: hits times link rows."""
    return (per_page.join(items.select("item_id", *PAGE_JOIN_KEYS), PAGE_JOIN_KEYS, "inner")
            .groupBy(*COUNT_KEYS)
            .agg(F.sum("hits").cast("bigint").alias("count")))


def page_source_counts_from(tables: Tables, lookup: DataFrame, *, text_snapshot: str = params.TEXT_SNAPSHOT,
                            link_snapshot: str = params.LINK_SNAPSHOT, with_title: bool = True) -> DataFrame:
    per_page = page_source_hits(scanned_articles(tables, text_snapshot), lookup)
    return counts_with_links(per_page, linked_items(tables, link_snapshot, with_title))


def page_source_counts(spark: SparkSession, root: str, *, list_id: int = params.CATALOG_LIST_ID,
                       text_snapshot: str = params.TEXT_SNAPSHOT, link_snapshot: str = params.LINK_SNAPSHOT,
                       with_title: bool = True) -> DataFrame:
    """Citations per article revision, linked entity and rated source.

    `count` is the number of the page's citations that hit the source times
    the number of distinct link rows of the page for that entity; with
    `with_title` (the default) links are distinct including the title, so a
    page linked under two titles of one entity counts twice.  Pages with null
    text, no hit or no link give no row.
    """
    tables = Tables(spark, root)
    lookup = rated_lookup(tables, list_id)
    return page_source_counts_from(tables, lookup, text_snapshot=text_snapshot,
                                   link_snapshot=link_snapshot, with_title=with_title)


def page_source_counts_title_free(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    """The page-source counts with links made distinct without the title."""
    return page_source_counts(spark, root, with_title=False, **kwargs)


def run_page_source_counts(spark: SparkSession, root: str, out: str, **kwargs) -> DataFrame:
    """Validate the catalog, count and write the counts as Parquet, replacing earlier output."""
    counts = page_source_counts(spark, root, **kwargs)
    write_parquet(counts, out)
    return spark.read.parquet(out)


# Steps of the pipeline as separate jobs over the input folder.

def scan_articles_job(spark: SparkSession, root: str, snapshot: str = params.TEXT_SNAPSHOT) -> DataFrame:
    return scan_articles(Tables(spark, root).articles, snapshot)


def scan_item_links_job(spark: SparkSession, root: str, snapshot: str = params.LINK_SNAPSHOT) -> DataFrame:
    return scan_item_links(Tables(spark, root).item_links, snapshot)


def page_items_job(spark: SparkSession, root: str, snapshot: str = params.LINK_SNAPSHOT) -> DataFrame:
    return linked_items(Tables(spark, root), snapshot)


def extract_citations_job(spark: SparkSession, root: str, snapshot: str = params.TEXT_SNAPSHOT) -> DataFrame:
    return extract_citations(scanned_articles(Tables(spark, root), snapshot))


def match_sources_job(spark: SparkSession, root: str, list_id: int = params.CATALOG_LIST_ID) -> DataFrame:
    tables = Tables(spark, root)
    return match_sources(extract_citations(scanned_articles(tables)), rated_lookup(tables, list_id))


def tag_pages_job(spark: SparkSession, root: str, list_id: int = params.CATALOG_LIST_ID) -> DataFrame:
    tables = Tables(spark, root)
    return tag_pages(scanned_articles(tables), rated_lookup(tables, list_id))


def load_rated_sources_job(spark: SparkSession, root: str, list_id: int = params.CATALOG_LIST_ID) -> DataFrame:
    return load_rated_sources(Tables(spark, root).rating_rows, list_id).select(
        "list_id", "source", "source_id", "category", "first_pos")


def join_pages_items_job(spark: SparkSession, root: str, list_id: int = params.CATALOG_LIST_ID) -> DataFrame:
    from citeaudit.operators.items import join_pages_items
    tables = Tables(spark, root)
    return join_pages_items(tag_pages(scanned_articles(tables), rated_lookup(tables, list_id)), linked_items(tables))


def explode_hits_job(spark: SparkSession, root: str, list_id: int = params.CATALOG_LIST_ID) -> DataFrame:
    from citeaudit.operators.items import explode_hits
    return explode_hits(join_pages_items_job(spark, root, list_id))


def nested_page_source_counts(spark: SparkSession, root: str, list_id: int = params.CATALOG_LIST_ID) -> DataFrame:
    """The counts by the nested route: tag pages, join links, explode hits, count.

    Gives the same rows as `page_source_counts`; kept to check the two routes agree.
    """
    from citeaudit.operators.items import count_hits
    return count_hits(explode_hits_job(spark, root, list_id))


def audit_from_list_pages(spark: SparkSession, root: str, list_id: int = 5, work_dir: str | None = None) -> DataFrame:
    """Run the whole audit from one fetched rating page.

    Builds the list's catalog, writes it as CSV, reads it back, validates its
    statuses and derives the lookup from the CSV, then counts as
    `page_source_counts` and writes the counts as Parquet.  `work_dir`
    defaults to a new folder below the session's checkpoint folder.
    """
    from citeaudit.operators import catalog as cat
    from citeaudit.operators.lookup import build_source_lookup
    from citeaudit.runtime import materialize, scratch_path
    from citeaudit.sources.catalog_csv import read_catalog_csv, write_catalog_csv

    tables = Tables(spark, root)
    work_dir = work_dir or scratch_path(spark, "audit")
    catalog = cat.build_catalog(tables.list_pages.where(F.col("list_id") == list_id), tables.source_groups)
    csv_dir = f"{work_dir}/catalog"
    write_catalog_csv(catalog, csv_dir)
    exported = read_catalog_csv(spark, f"{csv_dir}/list_id={list_id}", list_id=list_id)
    lookup = materialize(build_source_lookup(exported, [list_id]))
    counts = page_source_counts_from(tables, lookup)
    out = f"{work_dir}/counts"
    write_parquet(counts, out)
    return spark.read.parquet(out)


def page_source_counts_written(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """`page_source_counts` written as Parquet (to `out`, or a new scratch folder) and read back."""
    from citeaudit.runtime import scratch_path
    return run_page_source_counts(spark, root, out or scratch_path(spark, "counts"))


def page_source_counts_title_free_written(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from citeaudit.runtime import scratch_path
    return run_page_source_counts(spark, root, out or scratch_path(spark, "counts-title-free"), with_title=False)

"""Catalog jobs: build catalogs from fetched list pages, and audit catalogs and their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeaudit import params
from citeaudit.operators import catalog as cat
from citeaudit.operators.lookup import build_source_lookup, encode_status, load_rated_sources, status_label_audit
from citeaudit.runtime import materialize, scratch_path
from citeaudit.sources.catalog_csv import write_catalog_csv
from citeaudit.sources.sinks import write_parquet
from citeaudit.sources.tables import Tables

# The successive fetches of the English list, oldest first, and the lists with a valid scale.
ENGLISH_LISTS = [1, 2, 3, 4, 5]
VALID_LISTS = [1, 2, 3, 4, 5, 6]


def _parsed(tables: Tables) -> DataFrame:
    return cat.parse_rating_rows(tables.list_pages)


def _records(tables: Tables) -> DataFrame:
    return cat.rating_records(_parsed(tables))


def extract_table_cells_job(spark: SparkSession, root: str) -> DataFrame:
    return cat.extract_table_cells(Tables(spark, root).list_pages)


def assemble_rating_records_job(spark: SparkSession, root: str) -> DataFrame:
    return cat.assemble_rating_records(_parsed(Tables(spark, root)))


def extract_source_links_job(spark: SparkSession, root: str) -> DataFrame:
    return cat.extract_source_links(_parsed(Tables(spark, root)))


def explode_sources_job(spark: SparkSession, root: str) -> DataFrame:
    return cat.explode_sources(_records(Tables(spark, root)))


def expand_fallback_groups_job(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return cat.expand_fallback_groups(_records(tables), tables.source_groups)


def expand_append_groups_job(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return cat.expand_append_groups(_records(tables), tables.source_groups)


def filter_valid_sources_job(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return (cat.filter_valid_sources(cat.catalog_candidates(_records(tables), tables.source_groups))
            .select("list_id", "row_pos", "name", "status", "source"))


def catalog_row_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return cat.catalog_row_rejects(_parsed(Tables(spark, root)))


def group_expansion_report_job(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return cat.group_expansion_report(tables.list_pages, tables.source_groups)


def run_build_catalog(spark: SparkSession, root: str, csv_out: str | None = None,
                      rejects_out: str | None = None) -> DataFrame:
    """Build every list's catalog, write one CSV per list and the rejected rows as Parquet.

    Outputs without a given folder go to new ones below the checkpoint folder.
    """
    tables = Tables(spark, root)
    parsed = materialize(_parsed(tables))
    catalog = cat.filter_valid_sources(cat.catalog_candidates(cat.rating_records(parsed), tables.source_groups))
    catalog = materialize(catalog.select("list_id", "row_pos", *cat.RECORD_FIELDS, "source"))
    write_parquet(cat.catalog_row_rejects(parsed), rejects_out or scratch_path(spark, "catalog-rejects"))
    write_catalog_csv(catalog, csv_out or scratch_path(spark, "catalog-csv"))
    return catalog


def built_lookup(tables: Tables, list_ids: list[int]) -> DataFrame:
    """Validated lookups of built catalogs; the catalogs are written first, so the HTML is parsed once."""
    catalog = cat.build_catalog(tables.list_pages.where(F.col("list_id").isin(list_ids)), tables.source_groups)
    return build_source_lookup(materialize(catalog), list_ids)


def build_source_lookup_job(spark: SparkSession, root: str, list_ids: list[int] | None = None) -> DataFrame:
    return built_lookup(Tables(spark, root), list_ids or VALID_LISTS).select(
        "list_id", "source", "source_id", "category", "first_pos")


def encode_status_job(spark: SparkSession, root: str, list_id: int = params.CATALOG_LIST_ID) -> DataFrame:
    return encode_status(Tables(spark, root).rating_rows, list_id)


def status_label_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return status_label_audit(Tables(spark, root).rating_rows)


def catalog_duplicate_sources(spark: SparkSession, root: str) -> DataFrame:
    """Sources that occur more than once in an export, and the row that decides their rating."""
    rows = Tables(spark, root).rating_rows
    return (rows.groupBy("list_id", "source")
            .agg(F.count("*").alias("occurrences"),
                 F.min("row_pos").alias("first_pos"), F.max("row_pos").alias("last_pos"),
                 F.sort_array(F.collect_list(F.struct("row_pos", "status"))).alias("_s"),
                 F.max_by("status", "row_pos").alias("winning_status"))
            .where(F.col("occurrences") >= 2)
            .select("list_id", "source", "occurrences", "first_pos", "last_pos",
                    F.col("_s.status").alias("statuses"), "winning_status",
                    (F.size(F.array_distinct(F.transform("_s", lambda s: F.coalesce(s.status, F.lit("\u0000null")))))
                     > 1).alias("conflicting")))


def catalog_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Catalog sources differing only in letter case, hence counted as separate sources."""
    rows = Tables(spark, root).rating_rows.where(F.col("source").isNotNull())
    return (rows.groupBy("list_id", F.lower("source").alias("folded"))
            .agg(F.sort_array(F.collect_set("source")).alias("spellings"))
            .where(F.size("spellings") >= 2))


def catalog_version_diff(spark: SparkSession, root: str, old_list: int = 4, new_list: int = 5) -> DataFrame:
    """Sources added, removed and re-rated between two fetches of a rating list."""
    lk = built_lookup(Tables(spark, root), [old_list, new_list])
    old = lk.where(F.col("list_id") == old_list).select("source", F.col("category").alias("old_category"))
    new = lk.where(F.col("list_id") == new_list).select("source", F.col("category").alias("new_category"))
    both = old.join(new, "source", "full_outer")
    change = (F.when(F.col("old_category").isNull(), "added")
              .when(F.col("new_category").isNull(), "removed")
              .when(F.col("old_category") != F.col("new_category"), "rerated"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("source", "change", "old_category", "new_category"))


def rating_history(spark: SparkSession, root: str, list_ids: list[int] | None = None) -> DataFrame:
    """Each source's rating across successive fetches of a list, with the previous rating."""
    tables = Tables(spark, root)
    list_ids = list_ids or ENGLISH_LISTS
    lk = built_lookup(tables, list_ids)
    fetched = tables.list_pages.select("list_id", "fetched_at")
    w = Window.partitionBy("source").orderBy("fetched_at", "list_id")
    return (lk.join(fetched, "list_id")
            .withColumn("previous_category", F.lag("category").over(w))
            .select("source", "list_id", "fetched_at", "category", "previous_category",
                    (F.col("previous_category").isNotNull()
                     & (F.col("previous_category") != F.col("category"))).alias("changed")))


def catalog_history_rollup(spark: SparkSession, root: str, list_ids: list[int] | None = None) -> DataFrame:
    """Per source, the first and last fetch that rated it, how many did, and how often its rating moved."""
    history = rating_history(spark, root, list_ids)
    at = F.struct("fetched_at", "list_id")
    fetch = F.struct("list_id", "fetched_at", "category")
    ends = history.groupBy("source").agg(F.min_by(fetch, at).alias("first"), F.max_by(fetch, at).alias("last"),
                                         F.count("*").alias("fetches"), F.count(F.when(F.col("changed"), 1)).alias("rating_changes"))
    named = [F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last") for c in ("list_id", "fetched_at", "category")]
    return ends.select("source", *named, "fetches", "rating_changes")


def sources_common_to_all_lists(spark: SparkSession, root: str, list_ids: list[int] | None = None) -> DataFrame:
    """Sources present in every given fetch, their categories in list order, and stability."""
    list_ids = list_ids or ENGLISH_LISTS
    lk = built_lookup(Tables(spark, root), list_ids)
    order = F.array_position(F.array(*[F.lit(i) for i in list_ids]), F.col("list_id"))
    grouped = (lk.groupBy("source")
               .agg(F.sort_array(F.collect_list(F.struct(order.alias("o"), F.col("category")))).alias("_c"),
                    F.count_distinct("list_id").alias("_n")))
    return (grouped.where(F.col("_n") == len(list_ids))
            .select("source", F.col("_c.category").alias("categories"))
            .withColumn("stable", F.size(F.array_distinct("categories")) == 1))


def catalog_source_reconciliation(spark: SparkSession, root: str, export_list: int = params.CATALOG_LIST_ID,
                                  page_list: int = 5) -> DataFrame:
    """Compare the exported catalog with the catalog built from the latest fetched page."""
    tables = Tables(spark, root)
    export = load_rated_sources(tables.rating_rows, export_list).select(
        "source", F.col("category").alias("export_category"))
    page = built_lookup(tables, [page_list]).select("source", F.col("category").alias("page_category"))
    both = export.withColumn("in_export", F.lit(True)).join(
        page.withColumn("in_page", F.lit(True)), "source", "full_outer")
    return both.select(
        "source",
        F.coalesce("in_export", F.lit(False)).alias("in_export"),
        F.coalesce("in_page", F.lit(False)).alias("in_page"),
        "export_category", "page_category",
        F.coalesce(F.col("export_category") == F.col("page_category"), F.lit(False)).alias("agree"))


def rating_at_revision_time(spark: SparkSession, root: str, current_list: int = 5,
                            list_ids: list[int] | None = None) -> DataFrame:
    """Each cited source with the rating in force when the citing revision was saved.

    Matching uses the current list's lookup.  The list in force is the latest
    fetch at or before the revision's timestamp; the fetches form a small,
    size-checked table, joined by a broadcast range condition.
    """
    from citeaudit.plans.pages import ROW_KEYS, distinct_hits, hashed_rows
    from citeaudit.runtime import bounded_broadcast

    tables = Tables(spark, root)
    list_ids = list_ids or ENGLISH_LISTS
    lookups = built_lookup(tables, sorted(set(list_ids) | {current_list}))
    now = lookups.where(F.col("list_id") == current_list)
    rows = hashed_rows(tables.articles, extra=("revision_timestamp",))
    hits = distinct_hits(rows, now, extra=["source"])
    per_source = (hits.groupBy(*ROW_KEYS, "source", "category")
                  .agg(F.count("*").alias("hits")))
    stamps = rows.select(*ROW_KEYS, "revision_timestamp").distinct()
    fetches = bounded_broadcast(tables.list_pages.where(F.col("list_id").isin(list_ids))
                                .select(F.col("list_id").alias("_list"), "fetched_at"), max_rows=100_000)
    in_force = (stamps.join(fetches, F.col("fetched_at") <= F.col("revision_timestamp"), "left")
                .groupBy(*ROW_KEYS, "revision_timestamp")
                .agg(F.max_by("_list", F.struct("fetched_at", "_list")).alias("list_in_force")))
    then = lookups.select(F.col("list_id").alias("list_in_force"), "source", F.col("category").alias("category_then"))
    return (per_source.join(in_force, ROW_KEYS)
            .join(then, ["list_in_force", "source"], "left")
            .select("wiki_db", "page_id", "revision_id", "source", "revision_timestamp", "list_in_force",
                    "category_then", F.col("category").alias("category_now"), "hits"))

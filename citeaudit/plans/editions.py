"""Analyses of the page-source counts across editions, sources and entities.

All of them start from the flagship counts F (one row per page revision,
entity and rated source with a `count`), aggregate with partial (map-side)
aggregation and only ever shuffle small aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeaudit import params
from citeaudit.operators.citations import PAGE_KEYS
from citeaudit.operators.lookup import load_rated_sources
from citeaudit.plans.audit import counts_with_links, linked_items, page_source_counts, rated_lookup
from citeaudit.plans.pages import judged_rows
from citeaudit.runtime import bounded_broadcast, materialize
from citeaudit.sources.tables import Tables


def unreliable():
    """Rated Generally unreliable or worse."""
    return F.col("category") <= params.UNRELIABLE_MAX


def deprecated():
    """Rated Deprecated or Blacklisted."""
    return F.col("category") <= params.DEPRECATED_MAX


def _counts(spark: SparkSession, root: str) -> DataFrame:
    return page_source_counts(spark, root)


def _source_names(spark: SparkSession, root: str, list_id: int = params.CATALOG_LIST_ID) -> DataFrame:
    return load_rated_sources(Tables(spark, root).rating_rows, list_id).select("source_id", "source")


def hits_by_edition_category(spark: SparkSession, root: str) -> DataFrame:
    """Each edition's rated citations by rating category, with the category's share of hits."""
    f = _counts(spark, root)
    g = (f.groupBy("wiki_db", "category")
         .agg(F.sum("count").alias("hits"),
              F.count_distinct("page_id", "revision_id").alias("pages"),
              F.count_distinct("source_id").alias("sources"),
              F.count_distinct("item_id").alias("items")))
    return g.withColumn("hit_share", F.col("hits") / F.sum("hits").over(Window.partitionBy("wiki_db")))


def edition_reliability_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating and shares of non-authoritative and deprecated citations per edition, ranked."""
    f = _counts(spark, root)
    g = (f.groupBy("wiki_db")
         .agg(F.sum("count").alias("hits"),
              F.sum(F.col("count") * F.col("category")).alias("_wsum"),
              F.sum(F.when(unreliable(), F.col("count")).otherwise(0)).alias("_unrel"),
              F.sum(F.when(deprecated(), F.col("count")).otherwise(0)).alias("_depr")))
    # One row per edition: ranking them in one partition is bounded by the number of editions.
    w = Window.orderBy(F.desc("unreliable_share"), "wiki_db")
    return (g.select("wiki_db", "hits",
                     (F.col("_wsum") / F.col("hits")).alias("mean_category"),
                     (F.col("_unrel") / F.col("hits")).alias("unreliable_share"),
                     (F.col("_depr") / F.col("hits")).alias("deprecated_share"))
            .withColumn("rank", F.row_number().over(w)))


def source_usage_by_edition(spark: SparkSession, root: str) -> DataFrame:
    """Pages, entities and hits of each rated source per edition, and the edition's share."""
    f = _counts(spark, root)
    g = (f.groupBy("source_id", "wiki_db")
         .agg(F.first("category").alias("category"),
              F.count_distinct("page_id").alias("pages"),
              F.count_distinct("item_id").alias("items"),
              F.sum("count").alias("hits")))
    g = g.withColumn("edition_share", F.col("hits") / F.sum("hits").over(Window.partitionBy("source_id")))
    return (g.join(_source_names(spark, root), "source_id", "left")
            .select("source_id", "wiki_db", "source", "category", "pages", "items", "hits", "edition_share"))


def top_unreliable_sources_per_edition(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most cited sources rated Generally unreliable or worse, per edition."""
    f = _counts(spark, root).where(unreliable())
    g = (f.groupBy("wiki_db", "source_id", "category")
         .agg(F.sum("count").alias("hits"), F.count_distinct("page_id").alias("pages")))
    w = Window.partitionBy("wiki_db").orderBy(F.desc("hits"), F.desc("pages"), "source_id")
    top = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (top.join(_source_names(spark, root), "source_id", "left")
            .select("wiki_db", "rank", "source_id", "source", "category", "hits", "pages"))


def distrusted_sources_abroad(spark: SparkSession, root: str, home: str = params.ENGLISH) -> DataFrame:
    """Sources deprecated or blacklisted by the home list that other editions still cite."""
    f = _counts(spark, root).where(deprecated())
    per_ed = (f.groupBy("source_id", "category", "wiki_db")
              .agg(F.sum("count").alias("hits"), F.count_distinct("page_id").alias("pages")))
    abroad = F.col("wiki_db") != home
    g = (per_ed.groupBy("source_id", "category")
         .agg(F.count(F.when(abroad, 1)).alias("other_editions"),
              F.sum(F.when(abroad, F.col("pages")).otherwise(0)).alias("other_pages"),
              F.sum(F.when(abroad, F.col("hits")).otherwise(0)).alias("other_hits"),
              F.sum(F.when(~abroad, F.col("hits")).otherwise(0)).alias("en_hits"),
              F.min_by(F.when(abroad, F.col("wiki_db")),
                       F.when(abroad, F.struct(-F.col("hits"), F.col("wiki_db")))).alias("top_edition"))
         .where(F.col("other_editions") > 0))
    return (g.join(_source_names(spark, root), "source_id", "left")
            .select("source_id", "source", "category", "other_editions", "other_pages",
                    F.col("other_hits").cast("bigint").alias("other_hits"),
                    F.col("en_hits").cast("bigint").alias("en_hits"), "top_edition"))


def _persistence_inputs(spark: SparkSession, root: str, home: str):
    tables = Tables(spark, root)
    # The texts are read once; the counts and the pages with a text both come from what was found in them.
    rows = materialize(judged_rows(tables.articles, rated_lookup(tables)).drop("_h"), "judged")
    hits = rows.select(*PAGE_KEYS, F.inline("hits")).groupBy(*PAGE_KEYS, "source_id", "category").agg(F.count("*").alias("hits"))
    f = materialize(counts_with_links(hits, linked_items(tables)), "counts")
    pairs = (f.where((F.col("wiki_db") == home) & unreliable())
             .select("item_id", "source_id", "category").distinct())
    texts = rows.where("_n is not null").select("wiki_db", "page_id").distinct()
    linked = (linked_items(tables).join(texts, ["wiki_db", "page_id"])
              .select("item_id", "wiki_db").distinct())
    return f, pairs, linked


def english_unreliable_persistence(spark: SparkSession, root: str, home: str = params.ENGLISH) -> DataFrame:
    """For entities whose home-edition page cites a non-authoritative source: how many other
    language pages of the entity exist, and how many of them cite the same source."""
    f, pairs, linked = _persistence_inputs(spark, root, home)
    linked_n = (linked.where(F.col("wiki_db") != home).groupBy("item_id")
                .agg(F.count("*").alias("linked_editions")))
    citing = (f.where(F.col("wiki_db") != home).groupBy("item_id", "source_id")
              .agg(F.count_distinct("wiki_db").alias("citing_editions")))
    out = (pairs.join(linked_n, "item_id", "left").join(citing, ["item_id", "source_id"], "left")
           .select("item_id", "source_id", "category",
                   F.coalesce("linked_editions", F.lit(0)).alias("linked_editions"),
                   F.coalesce("citing_editions", F.lit(0)).alias("citing_editions")))
    return out.withColumn("persistence", F.when(F.col("linked_editions") > 0,
                                                F.col("citing_editions") / F.col("linked_editions")))


def persistence_rate_by_edition(spark: SparkSession, root: str, home: str = params.ENGLISH) -> DataFrame:
    """Per edition, the share of home-edition non-authoritative citations its page repeats."""
    f, pairs, linked = _persistence_inputs(spark, root, home)
    eligible = pairs.join(linked.where(F.col("wiki_db") != home), "item_id").select("wiki_db", "item_id", "source_id")
    cited = f.select("wiki_db", "item_id", "source_id").distinct().withColumn("_cited", F.lit(1))
    return (eligible.join(cited, ["wiki_db", "item_id", "source_id"], "left")
            .groupBy("wiki_db")
            .agg(F.count("*").alias("eligible"), F.count("_cited").alias("persisted"))
            .withColumn("rate", F.col("persisted") / F.col("eligible")))


def edition_pair_source_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Shared and combined rated sources for every pair of editions.

    Each edition's source set is at most the catalog's size; the pairs are
    formed over the (size-checked, broadcast) table of editions, whose size
    is the number of editions and does not grow with the articles.
    """
    f = _counts(spark, root)
    sets = materialize(f.groupBy("wiki_db")
                       .agg(F.array_sort(F.collect_set("source_id")).alias("s"),
                            F.array_sort(F.collect_set(F.when(unreliable(), F.col("source_id")))).alias("u")), "source-sets")
    a = sets.select(F.col("wiki_db").alias("edition_a"), F.col("s").alias("sa"), F.col("u").alias("ua"))
    b = bounded_broadcast(sets.select(F.col("wiki_db").alias("edition_b"), F.col("s").alias("sb"),
                                      F.col("u").alias("ub")), max_rows=10_000)
    return (a.join(b, F.col("edition_a") < F.col("edition_b"))
            .select("edition_a", "edition_b",
                    F.size(F.array_intersect("sa", "sb")).cast("bigint").alias("shared"),
                    F.size(F.array_union("sa", "sb")).cast("bigint").alias("either"),
                    F.size(F.array_intersect("ua", "ub")).cast("bigint").alias("shared_unreliable"))
            .withColumn("jaccard", F.col("shared") / F.col("either"))
            .select("edition_a", "edition_b", "shared", "either", "jaccard", "shared_unreliable"))


def item_reliability_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Entities whose language versions differ most in the mean rating of cited sources."""
    f = _counts(spark, root)
    means = (f.groupBy("item_id", "wiki_db")
             .agg((F.sum(F.col("count") * F.col("category")) / F.sum("count")).alias("mean")))
    return (means.groupBy("item_id")
            .agg(F.count("*").alias("editions"),
                 F.min("mean").alias("min_mean"), F.max("mean").alias("max_mean"),
                 F.min_by("wiki_db", F.struct("mean", "wiki_db")).alias("low_edition"),
                 F.min_by("wiki_db", F.struct(-F.col("mean"), F.col("wiki_db"))).alias("high_edition"))
            .where(F.col("editions") >= 2)
            .select("item_id", "editions", "min_mean", "max_mean",
                    (F.col("max_mean") - F.col("min_mean")).alias("spread"), "low_edition", "high_edition"))


def item_edition_coverage(spark: SparkSession, root: str, home: str = params.ENGLISH) -> DataFrame:
    """Per entity: editions with a page, and editions citing rated or non-authoritative sources."""
    items = linked_items(Tables(spark, root))
    f = _counts(spark, root)
    base = (items.groupBy("item_id")
            .agg(F.count_distinct("wiki_db").alias("editions"),
                 F.max((F.col("wiki_db") == home).cast("int")).cast("boolean").alias("has_enwiki")))
    cited = (f.groupBy("item_id")
             .agg(F.count_distinct("wiki_db").alias("cited_editions"),
                  F.count_distinct(F.when(unreliable(), F.col("wiki_db"))).alias("unreliable_editions")))
    return (base.join(cited, "item_id", "left")
            .select("item_id", "editions", "has_enwiki",
                    F.coalesce("cited_editions", F.lit(0)).alias("cited_editions"),
                    F.coalesce("unreliable_editions", F.lit(0)).alias("unreliable_editions")))


def hits_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hits by edition and category with subtotals per edition, per category and overall."""
    f = _counts(spark, root)
    g = (f.cube("wiki_db", "category")
         .agg(F.sum("count").alias("hits"), F.count_distinct("wiki_db", "page_id").alias("pages"),
              F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "edition_category").when(F.col("_gid") == 1, "edition")
             .when(F.col("_gid") == 2, "category").otherwise("all"))
    return g.select(level.alias("level"), "wiki_db", "category",
                    F.col("hits").cast("bigint").alias("hits"), "pages")


def edition_category_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per edition with its hits spread over the five rating codes."""
    f = _counts(spark, root)
    codes = sorted(params.STATUS_CODES.values())
    p = f.groupBy("wiki_db").pivot("category", codes).agg(F.sum("count"))
    cols = [F.coalesce(F.col(str(c)), F.lit(0)).cast("bigint").alias(f"hits_{c}") for c in codes]
    out = p.select("wiki_db", *cols)
    return out.withColumn("total", sum((F.col(f"hits_{c}") for c in codes), F.lit(0)).cast("bigint"))


def source_hit_pareto(spark: SparkSession, root: str) -> DataFrame:
    """Per edition, sources by hits with each one's running share of the edition's hits."""
    f = _counts(spark, root)
    g = f.groupBy("wiki_db", "source_id").agg(F.sum("count").alias("hits"))
    w = Window.partitionBy("wiki_db").orderBy(F.desc("hits"), "source_id")
    return (g.withColumn("rank", F.row_number().over(w))
            .withColumn("cumulative_hits", F.sum("hits").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("cumulative_share",
                        F.col("cumulative_hits") / F.sum("hits").over(Window.partitionBy("wiki_db")))
            .select("wiki_db", "source_id", "rank", "hits", "cumulative_hits", "cumulative_share"))


def approx_distinct_pages_per_source(spark: SparkSession, root: str, log2_size: int = 15) -> DataFrame:
    """HyperLogLog estimate of the distinct pages citing each rated source.

    A sketch lists its members while they are few, so small counts are all but exact.
    """
    f = _counts(spark, root)
    return (f.groupBy("source_id")
            .agg(F.first("category").alias("category"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("wiki_db", "page_id"), log2_size)).cast("double").alias("pages_est")))


def title_inflated_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flagship counts multiplied because a page is linked under several titles."""
    from citeaudit.plans.audit import page_source_hits, scanned_articles
    tables = Tables(spark, root)
    per_page = page_source_hits(scanned_articles(tables), rated_lookup(tables))
    titles = (linked_items(tables).groupBy("item_id", "wiki_db", "page_id").agg(F.count("*").alias("titles"))
              .where(F.col("titles") > 1))
    return (per_page.join(titles, ["wiki_db", "page_id"])
            .groupBy("wiki_db", "page_id", "revision_id", "item_id", "source_id", "category", "titles")
            .agg(F.sum(F.col("hits") * F.col("titles")).cast("bigint").alias("count_with_titles"),
                 F.sum("hits").cast("bigint").alias("count_without_titles"))
            .select("wiki_db", "page_id", "revision_id", "item_id", "source_id", "category",
                    "count_with_titles", "count_without_titles", "titles"))


def reliable_source_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For pages citing deprecated or blacklisted sources, the reliable ones that other editions cite on the same entity.

    Suggestions are ranked by the number of other editions that cite them, then by source id.
    Pages are compared with their entity's sources, at most the catalog, not with each other.
    """
    reliable = F.when(F.col("category") == max(params.STATUS_CODES.values()), F.col("source_id"))
    pages = materialize(_counts(spark, root).groupBy("item_id", "wiki_db", "page_id").agg(
        F.collect_set(reliable).alias("own"), F.count_distinct(F.when(deprecated(), F.col("source_id"))).alias("distrusted_sources")), "page-sources")
    offers = (pages.select("item_id", "wiki_db", F.explode("own").alias("source_id"))
              .groupBy("item_id", "source_id").agg(F.collect_set("wiki_db").alias("citing")))
    found = (pages.where("distrusted_sources > 0").join(offers, "item_id").where(~F.array_contains("own", F.col("source_id")))
             .withColumn("editions", F.size(F.array_remove("citing", F.col("wiki_db"))).cast("bigint")).where("editions > 0"))
    w = Window.partitionBy("item_id", "wiki_db", "page_id").orderBy(F.desc("editions"), "source_id")
    return (found.withColumn("rank", F.row_number().over(w)).join(_source_names(spark, root), "source_id")
            .select("item_id", "wiki_db", "page_id", "source_id", "source", "editions", "distrusted_sources", "rank"))


def paired_reliability_gap(spark: SparkSession, root: str, home: str = params.ENGLISH) -> DataFrame:
    """Each edition's share of unreliable citations less that of the home edition, on the entities that both cite sources for.

    Entities weigh the same.  The standard error is that of the mean over entities, null for a single one.
    """
    shares = (_counts(spark, root).groupBy("item_id", "wiki_db")
              .agg((F.sum(F.when(unreliable(), F.col("count")).otherwise(0)) / F.sum("count")).alias("share")))
    # An entity has one row for each edition, so its rows can be gathered to find the home share without a second run.
    paired = (shares.groupBy("item_id").agg(F.max(F.when(F.col("wiki_db") == home, F.col("share"))).alias("home_share"),
                                            F.collect_list(F.struct("wiki_db", "share")).alias("all"))
              .where(F.col("home_share").isNotNull()).select("home_share", F.inline("all")).where(F.col("wiki_db") != home))
    near_zero = lambda c: F.when(F.abs(c) <= 1e-12, 0.0).otherwise(c)
    gap = near_zero(F.col("share") - F.col("home_share"))
    return (paired.withColumn("gap", gap).groupBy("wiki_db")
            .agg(F.count("*").alias("items"), near_zero(F.avg("gap")).alias("mean_gap"),
                 near_zero(F.stddev_samp("gap") / F.sqrt(F.count("*"))).alias("std_error"),
                 F.count(F.when(F.col("gap") > 0, 1)).alias("worse_items"), F.count(F.when(F.col("gap") < 0, 1)).alias("better_items")))

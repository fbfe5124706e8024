"""Two sets of ratings compared on what the articles cite: a new fetch against the old one, and local lists against the English.

Both sets are united before the articles are read, so each text is matched once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeaudit import params
from citeaudit.functions.status import status_code
from citeaudit.operators import catalog as cat
from citeaudit.operators.citations import PAGE_KEYS, with_hits
from citeaudit.plans.audit import rated_lookup
from citeaudit.plans.catalogs import built_lookup
from citeaudit.runtime import materialize
from citeaudit.sources.tables import Tables, scan_articles

LOCAL_LISTS = (6, 7)


def _cited(articles: DataFrame, ratings: DataFrame, columns: list[str]) -> DataFrame:
    """One row for each article row, citation and source of `ratings` it names; identical article rows count once."""
    hits = with_hits(articles, ratings.withColumn("first_pos", F.lit(0)), ["source", *columns])
    return hits.select(*PAGE_KEYS, F.xxhash64("revision_text").alias("text_hash"), F.inline("hits")).drop("first_pos").distinct()


def list_update_impact(spark: SparkSession, root: str, old_list: int = 4, new_list: int = 5) -> DataFrame:
    """Article revisions that are judged differently after a new fetch of the rating list.

    A revision is reported when it cites a source that was added, removed or rated anew;
    its hits, their mean rating and the unreliable ones are given for both fetches.
    """
    tables = Tables(spark, root)
    lookup = built_lookup(tables, [old_list, new_list])
    rating = lambda list_id: F.max(F.when(F.col("list_id") == list_id, F.col("category")))
    ratings = lookup.groupBy("source").agg(rating(old_list).alias("old_category"), rating(new_list).alias("new_category"))
    cited = _cited(scan_articles(tables.articles), ratings, ["old_category", "new_category"])
    changed = ~F.col("old_category").eqNullSafe(F.col("new_category"))
    of = lambda side: [F.count(f"{side}_category").alias(f"{side}_hits"), F.avg(f"{side}_category").alias(f"{side}_mean"),
                       F.count(F.when(F.col(f"{side}_category") <= params.UNRELIABLE_MAX, 1)).alias(f"{side}_unreliable")]
    judged = cited.groupBy(*PAGE_KEYS).agg(F.count_distinct(F.when(changed, F.col("source"))).alias("changed_sources"), *of("old"), *of("new"))
    return judged.where("changed_sources > 0").select(
        *PAGE_KEYS, "changed_sources", "old_hits", "new_hits", "old_mean", "new_mean", "old_unreliable", "new_unreliable")


def local_versus_english_ratings(spark: SparkSession, root: str, list_ids: tuple[int, ...] = LOCAL_LISTS,
                                 english_list: int = params.CATALOG_LIST_ID) -> DataFrame:
    """For editions with a rating list of their own, its verdict beside the English one on every source they cite.

    Local labels outside the rating scale are reported as written and have no code.
    """
    tables = Tables(spark, root)
    lists = tables.list_pages.where(F.col("list_id").isin(*list_ids))
    rows = cat.build_catalog(lists, tables.source_groups).join(lists.select("list_id", "wiki_db"), "list_id")
    local = materialize(rows.groupBy("wiki_db", "source").agg(
        F.max_by("status", F.struct("list_id", "row_pos")).alias("local_status")), "local-ratings")
    english = rated_lookup(tables, english_list).select("source", F.col("category").alias("english_category"))
    ratings = local.select("source").distinct().join(english, "source", "full_outer")
    editions = [r.wiki_db for r in lists.select("wiki_db").distinct().collect()]
    cited = _cited(scan_articles(tables.articles).where(F.col("wiki_db").isin(editions)), ratings, ["english_category"])
    per_source = cited.groupBy("wiki_db", "source", "english_category").agg(
        F.count_distinct("page_id").alias("pages"), F.count("*").alias("hits"))
    local = local.withColumn("listed", F.lit(True)).withColumn("local_category", status_code(F.col("local_status")))
    return (per_source.join(local, ["wiki_db", "source"], "left")
            .where("listed or english_category is not null")  # not rated only by another edition
            .select("wiki_db", "source", "english_category", "local_status", "local_category",
                    (F.col("local_category") - F.col("english_category")).alias("gap"), "pages", "hits"))


def rerating_response(spark: SparkSession, root: str, old_list: int = 3, new_list: int = 4,
                      old: str = "2022-09", new: str = "2022-12") -> DataFrame:
    """Whether pages drop sources whose rating moved more often than those whose rating stood.

    Compares two fetches of the list and two text snapshots, on pages that are articles with a
    text in both.  `excess` is the share of citing pages that dropped a source, less that for the
    edition's unchanged sources.  Both snapshots are read in one scan.
    """
    tables = Tables(spark, root)
    lookup = built_lookup(tables, [old_list, new_list])
    rating = lambda list_id: F.max(F.when(F.col("list_id") == list_id, F.col("category")))
    before, after = F.col("before"), F.col("after")
    change = (F.when(before.isNull(), "added").when(after.isNull(), "removed").when(after < before, "lowered")
              .when(after > before, "raised").otherwise("unchanged"))
    ratings = lookup.groupBy("source").agg(rating(old_list).alias("before"), rating(new_list).alias("after")).select(
        "source", change.alias("change"), F.lit(0).alias("first_pos"))
    texts = tables.text_snapshots.where(F.col("snapshot").isin(old, new) & (F.col("page_namespace") == params.ARTICLE_NAMESPACE)
                                        & F.col("revision_text").isNotNull())
    cited = F.transform("hits", lambda h: F.struct(h["source"].alias("source"), h["change"].alias("change")))
    none = F.array().cast("array<struct<source:string,change:string>>")
    # A page has one text in a snapshot, apart from copies, so its sources there come together.
    in_snapshot = lambda label: F.array_distinct(F.flatten(F.collect_set(F.when(F.col("snapshot") == label, F.col("cited")))))
    pages = (with_hits(texts, ratings, ["source", "change"]).select("wiki_db", "page_id", "snapshot", F.coalesce(F.array_distinct(cited), none).alias("cited"))
             .groupBy("wiki_db", "page_id").agg(F.count_distinct("snapshot").alias("n"), in_snapshot(old).alias("then"), in_snapshot(new).alias("now"))
             .where("n = 2"))
    pairs = pages.select("wiki_db", "then", "now", F.explode(F.array_union("then", "now")).alias("s")).select(
        "wiki_db", "s.change", F.array_contains("then", F.col("s")).alias("was"), F.array_contains("now", F.col("s")).alias("is"))
    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    rows = pairs.groupBy("wiki_db", "change").agg(
        count(F.col("was"), "cited"), count(F.col("was") & ~F.col("is"), "dropped"), count(~F.col("was"), "adopted"))
    share = F.when(F.col("cited") > 0, F.col("dropped") / F.col("cited"))
    usual = F.max(F.when(F.col("change") == "unchanged", F.col("dropped_share"))).over(Window.partitionBy("wiki_db"))
    return rows.withColumn("dropped_share", share).withColumn("excess", F.col("dropped_share") - usual)

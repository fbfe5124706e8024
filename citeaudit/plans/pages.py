"""Page-level analyses of citations and rated-source hits (no entity link needed).

Several analyses count identical repeated article rows once.  Deduplicating
whole rows would shuffle the article text, so each row is identified by its
keys plus a 64-bit hash of its text instead: the text is read, split and
matched where it is scanned, and only small per-row results are shuffled.
Identical rows yield identical results, so deduplicating those results is
the same as deduplicating the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeaudit import params
from citeaudit.functions.citations import citation_bodies
from citeaudit.operators.citations import PAGE_KEYS, extract_citations, match_sources, tag_pages, with_hits
from citeaudit.plans.audit import linked_items, rated_lookup
from citeaudit.sources.tables import Tables, scan_articles

ROW_KEYS = [*PAGE_KEYS, "_h"]


def unreliable():
    """Rated Generally unreliable or worse."""
    return F.col("category") <= params.UNRELIABLE_MAX


def hashed_rows(articles: DataFrame, snapshot: str = params.TEXT_SNAPSHOT, extra: tuple[str, ...] = ()) -> DataFrame:
    """Scanned rows with `_h` (text hash) and `_n` (number of citation bodies; null for null text)."""
    scanned = scan_articles(articles, snapshot, columns=(*PAGE_KEYS, "revision_text", *extra))
    return scanned.select("*", F.xxhash64("revision_text").alias("_h"),
                          F.size(citation_bodies(F.col("revision_text"))).alias("_n"))


def distinct_rows(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct article row (keys, text hash), without the text."""
    return rows.select(*ROW_KEYS, *extra, F.col("revision_text").isNull().alias("_null"),
                       F.when(F.col("revision_text").isNotNull(), F.col("_n")).alias("_n")).distinct()


def distinct_hits(rows: DataFrame, lookup: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Hits of the distinct article rows: one row per (row, citation, source)."""
    hits = match_sources(extract_citations(rows, ROW_KEYS), lookup, ROW_KEYS, extra)
    return hits.distinct()


def judged_rows(articles: DataFrame, lookup: DataFrame, snapshot: str = params.TEXT_SNAPSHOT) -> DataFrame:
    """Every scanned row without its text: `_h`, `_n` and its `hits`, both null for a null text.

    All that most analyses need from an article, in one reading of the text.
    """
    return with_hits(scan_articles(articles, snapshot), lookup).select(
        *PAGE_KEYS, F.xxhash64("revision_text").alias("_h"), F.when(F.col("bodies").isNotNull(), F.size("bodies")).alias("_n"), "hits")


def _inputs(spark: SparkSession, root: str, snapshot: str = params.TEXT_SNAPSHOT, extra: tuple[str, ...] = ()):
    tables = Tables(spark, root)
    return tables, hashed_rows(tables.articles, snapshot, extra), rated_lookup(tables)


def page_reliability_score(spark: SparkSession, root: str) -> DataFrame:
    """Every article revision citing rated sources, scored by its hits and their ratings."""
    _, rows, lookup = _inputs(spark, root)
    return (distinct_hits(rows, lookup).groupBy(*PAGE_KEYS)
            .agg(F.count("*").alias("hits"), F.count_distinct("source_id").alias("sources"),
                 F.avg("category").alias("mean_category"),
                 F.count(F.when(unreliable(), 1)).alias("unreliable_hits"),
                 F.min("category").alias("worst_category")))


def pages_without_rated_citations(spark: SparkSession, root: str) -> DataFrame:
    """Article revisions with citations, none of which names a rated source."""
    tables = Tables(spark, root)
    rows = judged_rows(tables.articles, rated_lookup(tables)).where("_n > 0").select(*ROW_KEYS, "_n", F.size("hits").alias("hits")).distinct()
    return (rows.groupBy(*PAGE_KEYS).agg(F.sum("_n").cast("bigint").alias("citations"), F.sum("hits").alias("hits"))
            .where("hits = 0").drop("hits"))


def unlinked_citing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages citing rated sources that drop out of the counts because no entity link exists."""
    tables = Tables(spark, root)
    scores = page_reliability_score(spark, root)
    return (scores.join(linked_items(tables).select("wiki_db", "page_id"), ["wiki_db", "page_id"], "left_anti")
            .select(*PAGE_KEYS, "hits", "unreliable_hits"))


# Histogram buckets of citations per article: label and smallest count.
HISTOGRAM_BUCKETS = [("0", 0), ("1", 1), ("2-4", 2), ("5-9", 5), ("10-19", 10), ("20-49", 20), ("50+", 50)]


def citations_per_page_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of citation counts per article, by edition."""
    rows = hashed_rows(Tables(spark, root).articles)
    d = distinct_rows(rows).where(~F.col("_null"))
    order = F.lit(0)
    for i, (_, low) in enumerate(HISTOGRAM_BUCKETS):
        order = F.when(F.col("_n") >= low, F.lit(i)).otherwise(order)
    labels = F.array(*[F.lit(b) for b, _ in HISTOGRAM_BUCKETS])
    g = d.groupBy("wiki_db", order.alias("bucket_order")).agg(F.count("*").alias("pages"))
    return g.select("wiki_db", F.get(labels, F.col("bucket_order")).alias("bucket"),
                    F.col("bucket_order").cast("int").alias("bucket_order"), "pages",
                    (F.col("pages") / F.sum("pages").over(Window.partitionBy("wiki_db"))).alias("share"))


def first_unreliable_citation_position(spark: SparkSession, root: str) -> DataFrame:
    """Where in an article its first citation of a non-authoritative source appears."""
    tables = Tables(spark, root)
    rows = judged_rows(tables.articles, rated_lookup(tables))
    # Hits are in text order.  Categories ascend with reliability, so the worst of a citation is its least.
    first = F.get(F.filter("hits", lambda h: h["category"] <= params.UNRELIABLE_MAX), F.lit(0))["ref_pos"]
    rows = rows.withColumn("first_pos", first).where("first_pos is not null")
    there = F.filter("hits", lambda h: h["ref_pos"] == F.col("first_pos"))
    return rows.select(*ROW_KEYS, "first_pos", F.col("_n").cast("bigint").alias("citations"), (F.col("first_pos") / F.col("_n")).alias("relative_pos"),
                       F.array_min(F.transform(there, lambda h: h["category"])).alias("worst_category")).distinct().drop("_h")


def pages_citing_blacklisted(spark: SparkSession, root: str) -> DataFrame:
    """Article revisions citing at least one blacklisted source."""
    tables = Tables(spark, root)
    rows = hashed_rows(tables.articles, extra=("page_title",))
    keys = [*ROW_KEYS, "page_title"]
    hits = match_sources(extract_citations(rows, keys), rated_lookup(tables), keys)
    return (hits.where(F.col("category") == 1)
            .groupBy(*PAGE_KEYS, "page_title")
            .agg(F.count_distinct("source_id").alias("blacklisted_sources")))


def citation_volume_by_edition(spark: SparkSession, root: str) -> DataFrame:
    """Pages, citations, citing pages and rated hits per edition (repeated rows count)."""
    tables = Tables(spark, root)
    rows = judged_rows(tables.articles, rated_lookup(tables))
    n, hits = F.coalesce("_n", F.lit(0)), F.coalesce(F.size("hits"), F.lit(0))
    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    g = rows.select("wiki_db", F.col("_n").isNull().alias("no_text"), n.alias("n"), F.when(n > 0, hits).otherwise(0).alias("h")).groupBy("wiki_db").agg(
        F.count("*").alias("pages"), count(F.col("no_text"), "null_text_pages"), F.sum("n").alias("citations"),
        count(F.col("n") > 0, "citing_pages"), F.sum("h").alias("hits"), count(F.col("h") > 0, "hit_pages"))
    cols = ["pages", "null_text_pages", "citations", "citing_pages", "hits", "hit_pages"]
    return (g.select("wiki_db", *[F.col(c).cast("bigint").alias(c) for c in cols])
            .withColumn("hits_per_citation",
                        F.when(F.col("citations") > 0, F.col("hits") / F.col("citations"))))


def snapshot_count_delta(spark: SparkSession, root: str, old: str = params.OLD_TEXT_SNAPSHOT,
                         new: str = params.TEXT_SNAPSHOT) -> DataFrame:
    """Rated citations per page and source in two text snapshots, and how they changed."""
    tables = Tables(spark, root)
    lookup = rated_lookup(tables)

    def per_page(snapshot: str, name: str) -> DataFrame:
        rows = hashed_rows(tables.articles, snapshot)
        return (distinct_hits(rows, lookup).groupBy("wiki_db", "page_id", "source_id")
                .agg(F.count("*").alias(name)))

    j = per_page(old, "old_hits").join(per_page(new, "new_hits"), ["wiki_db", "page_id", "source_id"], "full_outer")
    j = j.fillna(0, ["old_hits", "new_hits"]).withColumn("delta", F.col("new_hits") - F.col("old_hits"))
    state = (F.when(F.col("old_hits") == 0, "new").when(F.col("new_hits") == 0, "gone")
             .when(F.col("delta") != 0, "changed").otherwise("same"))
    return j.select("wiki_db", "page_id", "source_id", "old_hits", "new_hits", "delta", state.alias("state"))


def tagged_pages_with_status(spark: SparkSession, root: str) -> DataFrame:
    """Tagged pages flattened to one row per hit, keeping pages without hits or text."""
    tables = Tables(spark, root)
    tagged = tag_pages(scan_articles(tables.articles), rated_lookup(tables))
    state = (F.when(F.col("perennial").isNull(), "null_text")
             .when(F.size("perennial") == 0, "no_hit").otherwise("hit"))
    return (tagged.select(*PAGE_KEYS, state.alias("state"), F.posexplode_outer("perennial").alias("pos", "h"))
            .select(*PAGE_KEYS, F.col("pos").cast("int").alias("pos"), F.col("h.source_id").alias("source_id"),
                    F.col("h.category").alias("category"), "state"))


def approx_citations_per_page_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median and tail citation counts per article in each edition (approximate percentiles)."""
    rows = hashed_rows(Tables(spark, root).articles)
    d = distinct_rows(rows).where(~F.col("_null"))
    q = F.percentile_approx("_n", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("wiki_db")
            .agg(F.count("*").alias("pages"), q.alias("_q"), F.max("_n").cast("bigint").alias("max_n"))
            .select("wiki_db", "pages", F.get("_q", 0).cast("bigint").alias("p50"),
                    F.get("_q", 1).cast("bigint").alias("p90"), F.get("_q", 2).cast("bigint").alias("p99"), "max_n"))


def sampled_unreliable_share(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Each edition's share of non-authoritative hits, estimated from a sample of articles.

    Each distinct article is kept independently with probability `fraction`,
    decided by a seeded hash of its identity: copies of one article share
    the decision, and a recomputed task keeps exactly the same sample.
    """
    _, rows, lookup = _inputs(spark, root)
    buckets = 1 << 30
    keep = F.pmod(F.xxhash64(*ROW_KEYS, F.lit(seed)), F.lit(buckets)) < F.lit(int(fraction * buckets))
    sample = rows.where(F.col("revision_text").isNotNull() & keep)
    pages = distinct_rows(sample).groupBy("wiki_db").agg(F.count("*").alias("sampled_pages"))
    hits = (distinct_hits(sample, lookup).groupBy("wiki_db")
            .agg(F.count("*").alias("sampled_hits"), F.count(F.when(unreliable(), 1)).alias("_u")))
    return (hits.join(pages, "wiki_db")
            .select("wiki_db", "sampled_pages", "sampled_hits", (F.col("_u") / F.col("sampled_hits")).alias("share_est")))

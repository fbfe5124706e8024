"""The current state of every page, kept up to date from the revision stream.

The table is kept as a merge-on-read log: the article snapshot is the base,
and every micro-batch appends, in its own folder, the newest version it saw
of each page.  A page's current version is the one with the latest
(timestamp, revision id); a page whose current version is a delete, or lies
outside the article namespace, is gone.  Taking a maximum does not depend on
arrival order or on redelivered copies, and a replayed batch overwrites its
own folder, so restarts neither lose nor double-apply changes.
`compact_current_pages` folds the log into a new base.

Jobs on citations log the rated sources that a version cites in place of its
text.  Texts are judged where they are read, once, and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeaudit import params, schemas
from citeaudit.operators.citations import with_hits
from citeaudit.plans.audit import counts_with_links, linked_items, rated_lookup
from citeaudit.runtime import materialize
from citeaudit.sources.tables import Tables, scan_articles
from citeaudit.streaming.source import (paths, read_batches, revision_stream, revision_table, run_to_end,
                                        write_batch)

PAGE = ["wiki_db", "page_id"]
VERSION = T.StructType([
    T.StructField("wiki_db", T.StringType()), T.StructField("page_id", T.LongType()),
    T.StructField("page_namespace", T.IntegerType()), T.StructField("revision_id", T.LongType()),
    T.StructField("rev_timestamp", T.TimestampType()), T.StructField("change_type", T.StringType()),
])
TEXTS = T.StructType([*VERSION, T.StructField("page_title", T.StringType()), T.StructField("revision_text", T.StringType())])
CITED = T.StructType([*VERSION, T.StructField("cited", T.ArrayType(schemas.HIT))])
View = Callable[[DataFrame], DataFrame]


def texts(versions: DataFrame) -> DataFrame:
    """Versions with their title and text."""
    return versions.select(*TEXTS.fieldNames())


def citing(lookup: DataFrame, *extra: str) -> View:
    """View of versions that holds, instead of the text, one (source_id, category) for each hit of a citation; keeps `extra` columns."""
    def view(versions: DataFrame) -> DataFrame:
        hit = lambda h: F.struct(h["source_id"].alias("source_id"), h["category"].alias("category"))
        return with_hits(versions, lookup).select(*VERSION.fieldNames(), *extra, F.transform("hits", hit).alias("cited"))
    return view


def _newest(versions: DataFrame, *by: str) -> DataFrame:
    """Per page, the version with the greatest `by`."""
    rest = [c for c in versions.columns if c not in PAGE]
    return versions.groupBy(*PAGE).agg(F.max_by(F.struct(*rest), F.struct(*by)).alias("v")).select(*PAGE, "v.*")


def base_versions(articles: DataFrame, view: View, snapshot: str = params.TEXT_SNAPSHOT) -> DataFrame:
    """Per page of the snapshot (article namespace), its row with the largest revision id, as `view` shows it."""
    rows = scan_articles(articles, snapshot, columns=(
        *PAGE, "page_namespace", "page_title", "revision_id", "revision_timestamp", "revision_text"))
    return _newest(view(rows.withColumnRenamed("revision_timestamp", "rev_timestamp").withColumn("change_type", F.lit("base"))), "revision_id")


def log_changes(spark: SparkSession, root: str, view: View, out: str, checkpoint: str) -> None:
    """Run the revision stream, of every namespace, into the log of page versions at `out`."""
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(_newest(view(batch), "rev_timestamp", "revision_id"), out, batch_id)

    q = (revision_stream(spark, root).writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)


def _live() -> F.Column:
    """Whether a current version leaves its page in the table."""
    return (F.col("change_type") != "delete") & (F.col("page_namespace") == params.ARTICLE_NAMESPACE)


def current_pages(spark: SparkSession, root: str, log: str) -> DataFrame:
    """The current table: the newest version of each page that is an article."""
    versions = base_versions(Tables(spark, root).articles, texts).unionByName(read_batches(spark, log, TEXTS).drop("batch_id"))
    return _newest(versions, "rev_timestamp", "revision_id").where(_live()).select(
        "wiki_db", "page_id", "page_title", "revision_id", "rev_timestamp", "revision_text")


def compact_current_pages(spark: SparkSession, root: str, log: str, target: str) -> DataFrame:
    """Fold the base and the change log into one table (one row per live page) at `target`."""
    current_pages(spark, root, log).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def current_page_upsert(spark: SparkSession, root: str, out: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Merge the revision stream into the article snapshot: one current row per live page."""
    out, checkpoint = paths(spark, "current-pages", out, checkpoint)
    log_changes(spark, root, texts, out, checkpoint)
    return current_pages(spark, root, out)


def _cited_versions(spark: SparkSession, root: str, name: str, out: str | None, checkpoint: str | None, list_id: int) -> DataFrame:
    """Base and logged versions of every page with the sources that they cite, after running the stream to its end."""
    tables = Tables(spark, root)
    view = citing(materialize(rated_lookup(tables, list_id), "lookup"))
    out, checkpoint = paths(spark, name, out, checkpoint)
    log_changes(spark, root, view, out, checkpoint)
    return base_versions(tables.articles, view).unionByName(read_batches(spark, out, CITED).drop("batch_id"))


def incremental_page_source_counts(spark: SparkSession, root: str, out: str | None = None,
                                   checkpoint: str | None = None,
                                   list_id: int = params.CATALOG_LIST_ID) -> DataFrame:
    """Page-source counts over the current pages, maintained as revisions stream in.

    Only changed pages are judged.  Each page contributes the hits of its current version,
    so a changed page's rows replace its earlier ones and a page that is gone has none.
    """
    versions = _cited_versions(spark, root, "incremental-counts", out, checkpoint, list_id)
    live = _newest(versions, "rev_timestamp", "revision_id").where(_live())
    hits = live.select(*PAGE, "revision_id", F.inline("cited")).groupBy(*PAGE, "revision_id", "source_id", "category").agg(
        F.count("*").alias("hits"))
    counts = counts_with_links(hits, linked_items(Tables(spark, root)))
    return counts.select(*PAGE, "revision_id", "item_id", "source_id", "category", "count")


def net_source_change_since_snapshot(spark: SparkSession, root: str, out: str | None = None,
                                     checkpoint: str | None = None,
                                     list_id: int = params.CATALOG_LIST_ID) -> DataFrame:
    """Per rated source, pages that started or stopped citing it between the snapshot and now."""
    versions = _cited_versions(spark, root, "net-change", out, checkpoint, list_id)
    now = F.max_by(F.struct(_live().alias("live"), "cited"), F.struct("rev_timestamp", "revision_id"))
    pages = versions.groupBy(*PAGE).agg(
        F.first(F.when(F.col("change_type") == "base", F.col("cited")), ignorenulls=True).alias("before"), now.alias("now"))
    nothing = F.array().cast(T.ArrayType(schemas.HIT))
    before, after = F.coalesce("before", nothing), F.coalesce(F.when(F.col("now.live"), F.col("now.cited")), nothing)
    # One row for each page and source cited before or after, with both answers.
    sources = pages.select(before.alias("before"), after.alias("after")).select(
        "before", "after", F.explode(F.array_union("before", "after")).alias("s")).select(
        "s.*", F.array_contains("before", F.col("s")).alias("b"), F.array_contains("after", F.col("s")).alias("a"))
    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    b, a = F.col("b"), F.col("a")
    return sources.groupBy("source_id", "category").agg(
        count(b, "pages_before"), count(a, "pages_after"), count(a & ~b, "added"), count(b & ~a, "removed"))


def source_runs(spark: SparkSession, root: str, list_id: int = params.CATALOG_LIST_ID) -> DataFrame:
    """Runs of consecutive versions of a page that cite a rated source.

    A page's chain is its snapshot row, then its distinct revision events
    ordered by (timestamp, revision id); a delete or null text cites nothing.
    Within a run the position in the chain less the number of citing versions so far
    is constant.  `witnessed` tells whether the run's start was seen: by an event that
    follows another version, or that creates the page.
    """
    lookup = rated_lookup(Tables(spark, root), list_id)
    events = citing(lookup, "event_id")(revision_table(spark, root)).dropDuplicates(["event_id"])
    base = base_versions(Tables(spark, root).articles, citing(lookup))
    chain = base.withColumn("event_id", F.lit(None).cast("long")).unionByName(events)
    order = Window.partitionBy(*PAGE).orderBy("rev_timestamp", "revision_id", "event_id")
    change = F.col("change_type")
    members = chain.select(
        *PAGE, F.when(change != "delete", F.array_distinct("cited")).alias("cited"), F.row_number().over(order).alias("pos"),
        F.lead("rev_timestamp").over(order).alias("next"), F.struct(
            "revision_id", "rev_timestamp", ((change != "base") & ((F.row_number().over(order) > 1) | (change == "create"))).alias("witnessed")).alias("member"))
    cited = members.select(*PAGE, "pos", "next", "member", F.inline("cited"))
    island = F.col("pos") - F.row_number().over(Window.partitionBy(*PAGE, "source_id").orderBy("pos"))
    runs = cited.withColumn("island", island).groupBy(*PAGE, "source_id", "category", "island").agg(
        F.min_by("member", "pos").alias("start"), F.max_by("next", "pos").alias("ended_at"), F.count("*").alias("revisions"))
    return runs.select(*PAGE, "source_id", "category", F.col("start.revision_id").alias("start_revision_id"),
                       F.col("start.rev_timestamp").alias("started_at"), "ended_at", "revisions", "start.witnessed")


def citation_lifespans(spark: SparkSession, root: str, list_id: int = params.CATALOG_LIST_ID) -> DataFrame:
    """How long each page keeps citing each rated source: one row for each of its `source_runs`."""
    return source_runs(spark, root, list_id).drop("category", "witnessed")


def citation_survival_by_rating(spark: SparkSession, root: str, list_id: int = params.CATALOG_LIST_ID) -> DataFrame:
    """Share of newly added citations that outlive each number of days, per rating (Kaplan-Meier estimate).

    Only runs whose start was seen count.  Runs without an end are followed up to the newest
    revision and then leave the group at risk.
    """
    newest = revision_table(spark, root).agg(F.unix_micros(F.max("rev_timestamp"))).first()[0]
    end = F.coalesce(F.unix_micros("ended_at"), F.lit(newest).cast("long"))
    lifetime = F.floor((end - F.unix_micros("started_at")) / 86_400_000_000).cast("int")
    days = (source_runs(spark, root, list_id).where("witnessed").groupBy("category", lifetime.alias("day"))
            .agg(F.count("*").alias("runs"), F.count("ended_at").alias("removed")))
    # From here on there is one row for each rating and day.
    by_day = Window.partitionBy("category").orderBy("day")
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("at_risk", F.sum("runs").over(later)).where("removed > 0")
            .withColumn("survival", F.product(1 - F.col("removed") / F.col("at_risk")).over(so_far))
            .select("category", "day", "at_risk", "removed", "survival"))

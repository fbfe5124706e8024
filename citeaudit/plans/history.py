"""Citations across monthly text snapshots: a reliability history that grows by a snapshot at a time, and source churn."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeaudit import params
from citeaudit.operators.citations import with_hits
from citeaudit.plans.audit import rated_lookup
from citeaudit.runtime import scratch_path
from citeaudit.sources.tables import Tables

MONTH = T.StructType([
    T.StructField("wiki_db", T.StringType()), T.StructField("pages", T.LongType()), T.StructField("citing_pages", T.LongType()),
    T.StructField("hits", T.LongType()), T.StructField("unreliable_hits", T.LongType()), T.StructField("snapshot", T.StringType()),
])


def snapshot_reliability(pages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pages and hits of every edition in the page texts of one snapshot; identical repeated rows count once."""
    bad = F.size(F.filter("hits", lambda h: h["category"] <= params.UNRELIABLE_MAX))
    known = F.col("revision_text").isNotNull()
    # The text goes no further than this projection; a hash stands for it where repeats are told from other rows.
    judged = with_hits(pages, lookup).select(
        "wiki_db", "page_id", "revision_id", "page_title", F.xxhash64("revision_text").alias("text_hash"),
        F.when(known, F.size("hits")).otherwise(0).alias("hits"), F.when(known, bad).otherwise(0).alias("bad")).distinct()
    per_page = judged.groupBy("wiki_db", "page_id").agg(F.sum("hits").alias("hits"), F.sum("bad").alias("bad"))
    return per_page.groupBy("wiki_db").agg(
        F.count("*").alias("pages"), F.count(F.when(F.col("hits") > 0, 1)).alias("citing_pages"),
        F.sum("hits").alias("hits"), F.sum("bad").alias("unreliable_hits"))


def held_snapshots(spark: SparkSession, history: str) -> set[str]:
    """Labels of the snapshots that the history table holds."""
    try:
        rows = spark.read.schema(MONTH).parquet(history)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()  # nothing recorded yet
    return {r.snapshot for r in rows.select("snapshot").distinct().collect()}


def record_snapshots(spark: SparkSession, root: str, history: str, snapshots: Iterable[str],
                     list_id: int = params.CATALOG_LIST_ID) -> None:
    """Compute the given snapshots and write each to its own partition of the history table.

    Only those partitions are replaced, so a snapshot can be added or redone, or a
    stopped run repeated, without touching any other.
    """
    tables = Tables(spark, root)
    lookup = rated_lookup(tables, list_id)
    for label in snapshots:
        pages = tables.text_snapshots.where((F.col("snapshot") == label) & (F.col("page_namespace") == params.ARTICLE_NAMESPACE))
        snapshot_reliability(pages, lookup).coalesce(1).write.mode("overwrite").parquet(f"{history}/snapshot={label}")


def reliability_history(spark: SparkSession, history: str) -> DataFrame:
    """The history with each edition's unreliable share and its change since the snapshot before.

    The change is computed on reading, so a redone snapshot also shows in the one after it.
    It is null if the edition has no share in one of the two.
    """
    rows = spark.read.schema(MONTH).parquet(history).withColumn(
        "unreliable_share", F.when(F.col("hits") > 0, F.col("unreliable_hits") / F.col("hits")))
    labels = rows.select("snapshot").distinct()
    # One row for each snapshot reaches this window.
    before = labels.withColumn("before", F.lag("snapshot").over(Window.orderBy("snapshot")))
    earlier = rows.select(F.col("snapshot").alias("before"), "wiki_db", F.col("unreliable_share").alias("earlier_share"))
    return rows.join(before, "snapshot").join(earlier, ["before", "wiki_db"], "left").select(
        "snapshot", "wiki_db", "pages", "citing_pages", "hits", "unreliable_hits", "unreliable_share",
        (F.col("unreliable_share") - F.col("earlier_share")).alias("share_change"))


def monthly_reliability_history(spark: SparkSession, root: str, history: str | None = None, redo: Iterable[str] = ()) -> DataFrame:
    """How far each edition's citations rest on unreliable sources, month by month.

    Adds the snapshots of `text_snapshots` that the table at `history` lacks, and those named
    in `redo`, then returns the whole history.  Without a folder a new table is started.
    """
    history = history or scratch_path(spark, "reliability-history")
    labels = Tables(spark, root).text_snapshots.where(F.col("page_namespace") == params.ARTICLE_NAMESPACE).select("snapshot").distinct()
    found = {r.snapshot for r in labels.collect()}
    record_snapshots(spark, root, history, sorted((found - held_snapshots(spark, history)) | set(redo)))
    return reliability_history(spark, history)


def edition_source_churn(spark: SparkSession, root: str, old: str = "2022-09", new: str = "2022-12") -> DataFrame:
    """Per edition and rated source, the pages that added or dropped it between two text snapshots.

    Both snapshots are read in one scan.  A page that is missing, has no text or lies
    outside the article namespace in a snapshot cites nothing there.
    """
    tables = Tables(spark, root)
    pages = tables.text_snapshots.where(F.col("snapshot").isin(old, new) & (F.col("page_namespace") == params.ARTICLE_NAMESPACE))
    cited = with_hits(pages, rated_lookup(tables)).select(
        "wiki_db", "page_id", "snapshot", F.inline(F.transform("hits", lambda h: F.struct(h["source_id"], h["category"]))).alias("source_id", "category"))
    per_page = cited.groupBy("wiki_db", "page_id", "source_id", "category").agg(
        F.max(F.col("snapshot") == old).alias("before"), F.max(F.col("snapshot") == new).alias("after"))
    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    before, after = F.col("before"), F.col("after")
    return per_page.groupBy("wiki_db", "source_id", "category").agg(
        count(before, "pages_old"), count(after, "pages_new"), count(after & ~before, "added"), count(before & ~after, "dropped"))

"""How citations of rated sources spread from one edition to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeaudit import params
from citeaudit.plans.audit import linked_items
from citeaudit.runtime import materialize
from citeaudit.sources.tables import Tables
from citeaudit.streaming.current import PAGE, VERSION, base_versions, source_runs
from citeaudit.streaming.source import revision_table


def first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per page, the time of its first known version (`since`).  Reads no text."""
    versions = lambda rows: rows.select(*VERSION.fieldNames())
    known = base_versions(Tables(spark, root).articles, versions).unionByName(versions(revision_table(spark, root)))
    return known.groupBy(*PAGE).agg(F.min("rev_timestamp").alias("since"))


def source_spread_between_editions(spark: SparkSession, root: str, list_id: int = params.CATALOG_LIST_ID) -> DataFrame:
    """Of the citations that an edition's pages newly took up, how many another edition's page on the same entity already had.

    An addition is a run of citing versions whose start was seen.  Another edition counts for it
    if one of its pages on an entity of the adding page existed before, and carried the source if
    such a page cited it from before the addition until then.

    Pages are never paired: for each entity, source and edition, one pass in order of time counts
    the citing pages, and each addition reads that count.
    """
    runs = materialize(source_runs(spark, root, list_id), "source-runs")
    links = materialize(linked_items(Tables(spark, root), with_title=False), "links")
    linked_runs = runs.join(links, PAGE)
    editions = links.join(first_seen(spark, root), PAGE).groupBy("item_id", F.col("wiki_db").alias("from_edition")).agg(
        F.min("since").alias("since"))
    addition = F.struct("wiki_db", "page_id", "source_id", "start_revision_id")
    asked = (linked_runs.where("witnessed").join(editions, "item_id").where("from_edition != wiki_db and since < started_at")
             .select("item_id", "source_id", "from_edition", F.col("started_at").alias("at"), F.lit(0).alias("change"),
                     addition.alias("addition"), "category"))
    changes = linked_runs.select(
        "item_id", "source_id", F.col("wiki_db").alias("from_edition"),
        F.inline(F.array(F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change")),
                         F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change"))))).where("at is not null")
    # An addition comes before changes of the same moment: a source taken up then wasn't there before, one given up then still was.
    in_time = (Window.partitionBy("item_id", "source_id", "from_edition").orderBy("at", F.col("addition").isNull())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = (asked.unionByName(changes, allowMissingColumns=True).withColumn("carried", F.sum("change").over(in_time) > 0)
            .where("addition is not null"))
    once = seen.groupBy("from_edition", "addition", "category").agg(F.max("carried").alias("carried"))
    return (once.groupBy("from_edition", F.col("addition.wiki_db").alias("to_edition"), "category")
            .agg(F.count("*").alias("additions"), F.count_if("carried").alias("carried"))
            .withColumn("carried_share", F.col("carried") / F.col("additions")))

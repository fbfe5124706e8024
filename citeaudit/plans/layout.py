"""Analyses of where in an article its rated sources stand, and how often readers are led to them.

Each text is read once, where it is scanned; only names, numbers and headings are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeaudit.functions.layout import citation_names, citation_sections, headings, reused_names
from citeaudit.operators.citations import PAGE_KEYS, with_hits
from citeaudit.params import UNRELIABLE_MAX
from citeaudit.plans.audit import rated_lookup
from citeaudit.plans.pages import ROW_KEYS
from citeaudit.sources.tables import Tables, scan_articles


def _citing_rows(spark: SparkSession, root: str, *columns: Column) -> DataFrame:
    """`hits` and `columns` of the distinct scanned rows with a hit; `_h` tells different texts of one revision apart.

    Rows are made distinct before they are filtered: a filter at the scan would match every text twice.
    """
    tables = Tables(spark, root)
    rows = with_hits(scan_articles(tables.articles), rated_lookup(tables)).select(
        *PAGE_KEYS, F.xxhash64("revision_text").alias("_h"), "hits", *columns)
    return rows.dropDuplicates(ROW_KEYS).where(F.size("hits") > 0)


def source_footnote_uses(spark: SparkSession, root: str) -> DataFrame:
    """How many footnote marks of an article lead to each rated source.

    A named citation can be used again by a tag that only holds its name.  Such a tag stands for
    the first citation of that name in the same text, before or after it.  Identical repeated
    rows count once, different texts of one revision add up.
    """
    text = F.col("revision_text")
    named = _citing_rows(spark, root, citation_names(text).alias("names"), reused_names(text).alias("again"))
    # array_position counts from 1 and gives 0 for a name that no citation has.
    stands_for = F.transform(F.filter("again", lambda n: n.isNotNull()), lambda n: F.array_position("names", n) - 1)
    hits = named.select(*PAGE_KEYS, "hits", stands_for.alias("again")).select(*PAGE_KEYS, "again", F.inline("hits"))
    reuses = F.size(F.filter("again", lambda pos: pos == F.col("ref_pos")))
    return (hits.groupBy(*PAGE_KEYS, "source_id", "category").agg(F.count("*").alias("citations"), F.sum(reuses).alias("reuses"))
            .withColumn("uses", F.col("citations") + F.col("reuses")))


def sections_on_unreliable_sources(spark: SparkSession, root: str) -> DataFrame:
    """Article sections that cite rated sources, all of them Generally unreliable or worse.

    Every heading opens a section, whatever its level; section 0 is the part before the first.  A
    citation belongs to the section in which it starts.  Identical repeated rows count once.
    """
    text = F.col("revision_text")
    rows = _citing_rows(spark, root, citation_sections(text).alias("sections"), headings(text).alias("headings"))
    nothing = F.lit(None).cast("int")
    # One entry for each citation, without a source, and one for each hit.
    entry = lambda section, ref_pos, source, category: F.struct(
        section.alias("section_pos"), ref_pos.cast("int").alias("ref_pos"), source.alias("source_id"), category.alias("category"))
    entries = F.concat(
        F.transform("sections", lambda s, i: entry(s, i, nothing, nothing)),
        F.transform("hits", lambda h: entry(F.get("sections", h["ref_pos"]), h["ref_pos"], h["source_id"], h["category"])))
    rated = F.col("source_id").isNotNull()
    sections = rows.select(*ROW_KEYS, "headings", F.inline(entries)).withColumn(
        "heading", F.when(F.col("section_pos") > 0, F.get("headings", F.col("section_pos") - 1)))
    citations = F.count(F.when(~rated, 1))
    return (sections.groupBy(*ROW_KEYS, "section_pos").agg(
        F.first("heading").alias("heading"), citations.alias("citations"),
        (citations - F.size(F.collect_set(F.when(rated, F.col("ref_pos"))))).alias("unrated_citations"),
        F.size(F.collect_set("source_id")).cast("long").alias("sources"),
        F.min("category").alias("worst_category"), F.max("category").alias("_best"))
        .where(F.col("_best") <= UNRELIABLE_MAX).drop("_h", "_best"))

"""Near-identical citations carried between language versions of one entity.

Similarity is the Jaccard index of the citations' token sets.  Candidate
pairs come from prefix filtering, which is exact: with tokens in one global
order (rarest first), two sets whose Jaccard is at least t share a token
among the first |x| - ceil(t |x|) + 1 tokens of each.  Only citations of the
same entity that share such a rare token are compared, never all pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeaudit.operators.citations import extract_citations
from citeaudit.plans.audit import linked_items
from citeaudit.plans.pages import ROW_KEYS, hashed_rows
from citeaudit.sources.tables import Tables

TOKEN_PATTERN = "[\\p{L}\\p{Nd}]+"


def citation_token_sets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (item_id, wiki_db, page_id, ref_pos, tokens) of linked articles' citations."""
    tables = Tables(spark, root)
    cits = extract_citations(hashed_rows(tables.articles), ROW_KEYS)
    toks = cits.select("wiki_db", "page_id", "ref_pos",
                       F.array_distinct(F.regexp_extract_all(F.lower("body"), F.lit(TOKEN_PATTERN), 0)).alias("tokens"))
    toks = toks.where(F.size("tokens") > 0).distinct()
    items = linked_items(tables).select("item_id", "wiki_db", "page_id").distinct()
    return toks.join(items, ["wiki_db", "page_id"])


def cross_edition_similar_citations(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of citations of one entity in two editions with token Jaccard >= threshold."""
    t = Fraction(threshold).limit_denominator(1000)
    sets = citation_token_sets(spark, root).withColumn("_id", F.monotonically_increasing_id())
    from citeaudit.runtime import materialize
    sets = materialize(sets)
    exploded = sets.select("_id", F.explode("tokens").alias("token"))
    freq = exploded.groupBy("token").agg(F.count("*").alias("freq"))
    n = F.size("tokens")
    # Prefix length |x| - ceil(t |x|) + 1, in integers.
    prefix_len = n - F.floor((n * t.numerator + t.denominator - 1) / t.denominator) + 1
    ranked = (exploded.join(freq, "token")
              .groupBy("_id").agg(F.array_sort(F.collect_list(F.struct("freq", "token"))).alias("_ordered")))
    prefixes = (sets.join(ranked, "_id")
                .select("_id", "item_id", "wiki_db", "page_id", "ref_pos", "tokens",
                        F.explode(F.slice(F.col("_ordered.token"), 1, prefix_len.cast("int"))).alias("token")))
    a = prefixes.select(*[F.col(c).alias(f"{c}_a") for c in ("_id", "wiki_db", "page_id", "ref_pos", "tokens")],
                        "item_id", "token")
    b = prefixes.select(*[F.col(c).alias(f"{c}_b") for c in ("_id", "wiki_db", "page_id", "ref_pos", "tokens")],
                        "item_id", "token")
    cand = (a.join(b, ["item_id", "token"]).where(F.col("wiki_db_a") < F.col("wiki_db_b"))
            .drop("token").dropDuplicates(["item_id", "_id_a", "_id_b"]))
    inter = F.size(F.array_intersect("tokens_a", "tokens_b"))
    union = F.size(F.array_union("tokens_a", "tokens_b"))
    return (cand.where(inter * t.denominator >= union * t.numerator)
            .select("item_id", "wiki_db_a", "page_id_a", "ref_pos_a", "wiki_db_b", "page_id_b", "ref_pos_b",
                    (inter / union).alias("jaccard")))

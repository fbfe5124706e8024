"""Citation extraction, source matching and page tagging.

Matching rule: with body and source both lower-cased, a citation hits a
source when the body holds '.', '/' or '=' directly followed by the source,
literally.  There is no right boundary, so subdomains and longer hosts hit.
One hit per citation and source, however often the source recurs.

At scale this is not a nested loop.  Every source that holds a boundary
character starts with a token that must appear as a whole token of a
matching body (tokens are the pieces between boundary characters), so the
bodies' distinct tokens are equi-joined to the sources' first tokens with a
size-checked broadcast, and the exact rule runs as a residual filter.  The
rare sources without a boundary character go through a broadcast
nested-loop join, only when the lookup holds any.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeaudit.functions.citations import (body_tokens, candidate_tokens, citation_bodies, first_token, has_boundary,
                                           names_source)
from citeaudit.params import BOUNDARY_CHARS
from citeaudit.runtime import bounded_broadcast

PAGE_KEYS = ["wiki_db", "page_id", "revision_id"]
MAX_INLINE_SOURCES = 10_000  # of a few hundred bytes each in the plan of a job


def extract_citations(scanned: DataFrame, keys: list[str] | None = None,
                      text: str = "revision_text") -> DataFrame:
    """One row per citation body: `keys..., ref_pos, body`, bodies numbered from 0 in text order.

    Null or empty texts give no row; repeated input rows repeat their rows.
    """
    keys = keys or PAGE_KEYS
    return (scanned.select(*keys, F.posexplode(citation_bodies(F.col(text))).alias("ref_pos", "body"))
            .withColumn("ref_pos", F.col("ref_pos").cast("int")))


def prepare_lookup(lookup: DataFrame) -> DataFrame:
    """Lower-cased sources with their join token, for `match_sources`."""
    lsrc = F.lower(F.col("source"))
    return (lookup.where(F.col("source").isNotNull() & (F.col("source") != ""))
            .select("source", "source_id", "category", "first_pos", lsrc.alias("_lsrc"))
            .withColumn("_bounded", has_boundary(F.col("_lsrc")))
            .withColumn("_tok", first_token(F.col("_lsrc"))))


def match_sources(citations: DataFrame, lookup: DataFrame, keys: list[str] | None = None,
                  extra: list[str] | None = None) -> DataFrame:
    """One row per citation and rated source it names.

    `citations` holds `keys..., ref_pos, body`; `lookup` holds
    `source, source_id, category, first_pos` (one list).  Output:
    `keys..., ref_pos, source_id, category, first_pos` plus `extra` lookup columns.
    """
    keys = (keys or PAGE_KEYS) + ["ref_pos"]
    extra = extra or []
    lk = prepare_lookup(lookup)
    out_cols = [*keys, "source_id", "category", "first_pos", *extra]
    cit = citations.select(*keys, F.lower(F.col("body")).alias("_lbody"))
    tokens = cit.select("*", F.explode(body_tokens(F.col("_lbody"))).alias("_tok"))
    bounded = bounded_broadcast(lk.where("_bounded").select("_tok", "_lsrc", "source_id", "category", "first_pos", *extra))
    hits = (tokens.join(bounded, "_tok")
            .where(names_source(F.col("_lbody"), F.col("_lsrc")))
            .select(*out_cols))
    unbounded = lk.where(~F.col("_bounded"))
    if unbounded.limit(1).count() > 0:
        ub = bounded_broadcast(unbounded.select("_lsrc", "source_id", "category", "first_pos", *extra))
        loose = (cit.join(ub, names_source(F.col("_lbody"), F.col("_lsrc")))
                 .select(*out_cols))
        hits = hits.unionByName(loose)
    return hits


def page_hits(scanned: DataFrame, lookup: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Hits of every citation of every scanned row (citations and matching in one plan)."""
    return match_sources(extract_citations(scanned, keys), lookup, keys)


def _inline_index(lookup: DataFrame, columns: list[str]) -> Column | None:
    """The lookup as a constant map from first token to sources, or None if it is too large for one.

    Sources without a boundary character are listed under the empty token.
    """
    prepared = lookup.where(F.col("source").isNotNull() & (F.col("source") != "")).select(
        F.lower("source").alias("lower"), F.struct(F.col("first_pos"), *columns).alias("info"))
    prepared = prepared.select(
        F.when(has_boundary(F.col("lower")), first_token(F.col("lower"))).otherwise("").alias("token"), "info",
        F.array(*[F.concat(F.lit(c), "lower") for c in BOUNDARY_CHARS]).alias("forms"))
    rows = prepared.select("token", F.to_json(F.struct("info", "forms")).alias("entry")).limit(MAX_INLINE_SOURCES + 1).collect()
    if len(rows) > MAX_INLINE_SOURCES:
        return None
    by_token = {}
    for row in rows:
        by_token.setdefault(row.token, []).append(row.entry)
    text = "{" + ",".join(f"{json.dumps(t)}:[{','.join(entries)}]" for t, entries in by_token.items()) + "}"
    info = prepared.schema["info"].dataType
    entry = T.StructType([T.StructField("info", info), T.StructField("forms", T.ArrayType(T.StringType()))])
    return F.from_json(F.lit(text), T.MapType(T.StringType(), T.ArrayType(entry)))


def with_hits(rows: DataFrame, lookup: DataFrame, columns: list[str] | None = None, text: str = "revision_text") -> DataFrame:
    """`rows` with `bodies`, the lower-cased citations of `text`, and `hits`, the rated sources that they name.

    Both are null for a null text.  A hit holds ref_pos, first_pos and `columns` of the
    lookup (source_id and category by default); hits are ordered by citation, then by
    the source's first catalog position.  Nothing is exploded, shuffled or read twice: the
    lookup is a constant of the plan, and an article's tokens choose the few sources
    that are searched for in its citations.  Only a lookup of more than MAX_INLINE_SOURCES
    sources is joined instead, and its hits are gathered per row again.
    """
    columns = columns or ["source_id", "category"]
    read = rows.withColumn("bodies", F.transform(citation_bodies(F.col(text)), F.lower))
    index = _inline_index(lookup, columns)
    if index is None:
        return _with_joined_hits(read, lookup, columns)
    named = F.array_intersect(F.map_keys(index), F.concat(candidate_tokens(F.col("bodies")), F.array(F.lit(""))))
    sources = F.array_sort(F.flatten(F.transform(named, lambda t: F.element_at(index, t))))

    def hits_of(sources: Column) -> Column:
        def of_body(body: Column, ref_pos: Column) -> Column:
            found = F.filter(sources, lambda s: F.exists(s["forms"], lambda form: F.contains(body, form)))
            return F.transform(found, lambda s: F.struct(ref_pos.cast("int").alias("ref_pos"), *(
                s["info"][c].alias(c) for c in ["first_pos", *columns])))
        return F.flatten(F.transform("bodies", of_body))
    # As the variable of a transform the sources are chosen once for an article, not for every body.
    return read.withColumn("hits", F.get(F.transform(F.array(sources), hits_of), F.lit(0)))


def _with_joined_hits(read: DataFrame, lookup: DataFrame, columns: list[str]) -> DataFrame:
    """`with_hits` for a lookup of any size: equal rows are told apart from others by a hash, and share their hits."""
    marked = read.withColumn("_row", F.xxhash64(*[c for c in read.columns if c != "bodies"]))
    citations = marked.select("_row", F.posexplode("bodies").alias("ref_pos", "body"))
    extra = [c for c in columns if c not in ("source_id", "category")]
    found = match_sources(citations, lookup, ["_row"], extra)
    found = found.groupBy("_row").agg(F.array_sort(F.collect_set(F.struct("ref_pos", "first_pos", *columns))).alias("hits"))
    joined = marked.join(found, "_row", "left").drop("_row")
    return joined.withColumn("hits", F.when(F.col("bodies").isNotNull(), F.coalesce("hits", F.array().cast(found.schema["hits"].dataType))))


def tag_pages(scanned: DataFrame, lookup: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Every scanned row with `perennial`: its hits as (source_id, category), in order.

    Hits are ordered by citation position, then by the source's first catalog
    position.  No hit gives an empty array and a null text gives null.  The
    text is not carried.
    """
    as_hits = F.transform("hits", lambda h: F.struct(h["source_id"].alias("source_id"), h["category"].alias("category")))
    return with_hits(scanned, lookup).select(*(keys or PAGE_KEYS), as_hits.alias("perennial"))

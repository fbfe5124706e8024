"""Building the catalog of rated sources from fetched rating-list pages.

Each list page holds a rating table: header rows of `th` cells, then one row
per rated source group with five metadata cells (name, status, discussions,
last discussed, summary) and a cell of search anchors naming the sources.
The operators below turn a table of such pages into an ordered catalog with
one row per rating row and source, keeping `list_id` throughout, so any
number of lists (editions or fetches over time) are built in one job.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeaudit import params, schemas
from citeaudit.functions import html_cells

# Cells plus one marker row (null cell_pos) for table rows without td cells.
_ROW_CELLS = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("tr_pos", T.IntegerType()),
    T.StructField("cell_pos", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("anchors", T.ArrayType(schemas.ANCHOR)),
])

RECORD_FIELDS = ["name", "status", "discussions", "last_discussed", "summary"]


def _row_cells(list_pages: DataFrame, table_class: str) -> DataFrame:
    columns = [f.name for f in _ROW_CELLS]

    def parse(batches):
        for pdf in batches:
            for list_id, html in zip(pdf["list_id"], pdf["html"]):
                out = []
                for tr_pos, has_th, cells in html_cells.table_rows(html, table_class):
                    if has_th:
                        continue
                    if not cells:
                        out.append((list_id, tr_pos, None, None, None))
                    for cell_pos, (text, anchors) in enumerate(cells):
                        out.append((list_id, tr_pos, cell_pos, text, anchors))
                yield pd.DataFrame(out, columns=columns)  # so that a task holds the cells of one page

    # Pages are parsed where they are read: the list-page table is small and
    # fixed, and spreading it out costs more Python worker start-ups than it saves.
    return list_pages.select("list_id", "html").mapInPandas(parse, _ROW_CELLS)


def extract_table_cells(list_pages: DataFrame, table_class: str = params.TABLE_CLASS) -> DataFrame:
    """One row per data cell of each page's first table whose class has `table_class`.

    `tr_pos` numbers all rows of that table from 0, header rows included;
    rows holding a `th` are skipped.  `text` is the cell's decoded text,
    newlines kept; `anchors` lists its `a` elements with title and href.
    """
    return _row_cells(list_pages, table_class).where(F.col("cell_pos").isNotNull())


def _is_search(title: Column, marker: str) -> Column:
    return F.coalesce(title.contains(marker), F.lit(False))


def _cell_struct(marker: str) -> Column:
    """Per cell: the facts the field and source rules need."""
    anchors = F.coalesce(F.col("anchors"), F.array().cast(T.ArrayType(schemas.ANCHOR)))
    first_title = F.get(anchors, 0).getField("title")
    # An anchor that stops the source scan: no title, or a search anchor with no href.
    stops = F.transform(anchors, lambda a: a.title.isNull() | (_is_search(a.title, marker) & a.href.isNull()))
    stop_at = F.array_position(stops, True)
    scanned = F.when(stop_at > 0, F.slice(anchors, 1, stop_at - 1)).otherwise(anchors)
    return F.struct(
        F.col("cell_pos").alias("cell_pos"),
        F.col("text").alias("text"),
        first_title.alias("first_title"),
        _is_search(first_title, marker).alias("is_search"),
        (stop_at > 0).alias("broken"),
        F.transform(F.filter(scanned, lambda a: _is_search(a.title, marker)), lambda a: a.href).alias("hrefs"),
    )


def parse_rating_rows(list_pages: DataFrame, source_groups: DataFrame | None = None, *,
                      table_class: str = params.TABLE_CLASS,
                      marker: str = params.SEARCH_MARKER,
                      href_prefix: str = params.SEARCH_HREF_PREFIX,
                      href_quote: str = params.SEARCH_HREF_QUOTE) -> DataFrame:
    """One row per non-header table row: `list_id, tr_pos, fields, field_count, sources`.

    Cells are walked in order and the first rule that applies wins:
    a search cell (first anchor's title holds the search marker) gives
    sources and no field, unless an anchor breaks the scan, in which case the
    fallback rule also applies; cell 1 with a titled first anchor gives that
    title; any other cell with a titled first anchor gives its text without
    newlines; the fallback gives the raw text unless five fields are held.
    """
    cells = _row_cells(list_pages, table_class)
    grouped = (cells
               .groupBy("list_id", "tr_pos")
               .agg(F.sort_array(F.collect_list(F.when(F.col("cell_pos").isNotNull(), _cell_struct(marker))))
                    .alias("cells")))
    empty = F.array().cast(T.ArrayType(T.StringType()))

    def step(acc, c):
        fallback = F.when(F.size(acc) == 5, acc).otherwise(F.array_append(acc, c.text))
        return (F.when(c.is_search & ~c.broken, acc)
                .when(c.is_search, fallback)
                .when((c.cell_pos == 1) & c.first_title.isNotNull(), F.array_append(acc, c.first_title))
                .when(c.first_title.isNotNull(), F.array_append(acc, F.replace(c.text, F.lit("\n"), F.lit(""))))
                .otherwise(fallback))

    fields = F.aggregate("cells", empty, step)
    sources = F.flatten(F.transform(
        "cells",
        lambda c: F.when(c.is_search, F.transform(
            c.hrefs, lambda h: F.replace(F.replace(h, F.lit(href_prefix), F.lit("")), F.lit(href_quote), F.lit(""))))
        .otherwise(empty)))
    return (grouped
            .select("list_id", "tr_pos", fields.alias("fields"), sources.alias("sources"))
            .withColumn("field_count", F.size("fields")))


def assemble_rating_records(parsed: DataFrame) -> DataFrame:
    """`list_id, tr_pos, fields, field_count` per non-header row (five fields make a record)."""
    return parsed.select("list_id", "tr_pos", "fields", "field_count")


def extract_source_links(parsed: DataFrame) -> DataFrame:
    """`list_id, tr_pos, sources`: the row's search-anchor sources, in order, as plain strings."""
    return parsed.select("list_id", "tr_pos", "sources")


def rating_records(parsed: DataFrame) -> DataFrame:
    """Rows with exactly five fields, fields as named columns, plus their sources."""
    return (parsed.where(F.col("field_count") == 5)
            .select("list_id", "tr_pos", "sources",
                    *[F.get("fields", i).alias(n) for i, n in enumerate(RECORD_FIELDS)]))


def catalog_row_rejects(parsed: DataFrame) -> DataFrame:
    """Non-header rows that do not hold exactly five fields, with what they named."""
    return (parsed.where(F.col("field_count") != 5)
            .select("list_id", "tr_pos", "field_count", "fields", "sources"))


def explode_sources(records: DataFrame) -> DataFrame:
    """One row per record and own source, `src_pos` its position; no source, no row."""
    return records.select("list_id", "tr_pos", F.posexplode("sources").alias("src_pos", "source"),
                          *RECORD_FIELDS).select(
        "list_id", "tr_pos", F.col("src_pos").cast("int").alias("src_pos"), *RECORD_FIELDS, "source")


def _expand(records: DataFrame, source_groups: DataFrame, mode: str) -> DataFrame:
    groups = (source_groups.where(F.col("mode") == mode)
              .select(F.col("name"), "member_pos", F.col("source").alias("member")))
    return (records.join(groups, "name", "inner")
            .select("list_id", "tr_pos", "member_pos", *RECORD_FIELDS, F.col("member").alias("source")))


def expand_fallback_groups(records: DataFrame, source_groups: DataFrame) -> DataFrame:
    """Members of the record's named fallback group, for records with no own source.

    Names match exactly: case, spaces and newlines count.
    """
    return _expand(records.where(F.size("sources") == 0), source_groups, "fallback")


def expand_append_groups(records: DataFrame, source_groups: DataFrame) -> DataFrame:
    """Members of the record's named append group; they follow the record's own sources."""
    return _expand(records, source_groups, "append")


def catalog_candidates(records: DataFrame, source_groups: DataFrame) -> DataFrame:
    """All catalog rows before the dot filter, with their order keys (tr_pos, kind, pos)."""
    own = explode_sources(records).select("*", F.lit(0).alias("kind"), F.col("src_pos").alias("pos"))
    fallback = expand_fallback_groups(records, source_groups).select(
        "*", F.lit(1).alias("kind"), F.col("member_pos").alias("pos"))
    append = expand_append_groups(records, source_groups).select(
        "*", F.lit(2).alias("kind"), F.col("member_pos").alias("pos"))
    cols = ["list_id", "tr_pos", "kind", "pos", *RECORD_FIELDS, "source"]
    return own.select(cols).unionByName(fallback.select(cols)).unionByName(append.select(cols))


def filter_valid_sources(candidates: DataFrame) -> DataFrame:
    """Keep rows whose source holds a dot and number them per list from 0 in catalog order.

    The catalog order is table row, then own sources before group members,
    each by position.  A list is one curated page, so numbering it in one
    window partition is bounded by the list's size.
    """
    w = Window.partitionBy("list_id").orderBy("tr_pos", "kind", "pos")
    return (candidates.where(F.col("source").contains("."))
            .withColumn("row_pos", (F.row_number().over(w) - 1).cast("bigint")))


def build_catalog(list_pages: DataFrame, source_groups: DataFrame, **kwargs) -> DataFrame:
    """Ordered catalog: `list_id, row_pos, name, status, discussions, last_discussed, summary, source`."""
    parsed = parse_rating_rows(list_pages, **kwargs)
    cands = catalog_candidates(rating_records(parsed), source_groups)
    return filter_valid_sources(cands).select("list_id", "row_pos", *RECORD_FIELDS, "source")


def group_expansion_report(list_pages: DataFrame, source_groups: DataFrame, **kwargs) -> DataFrame:
    """Per list and named group: records matched, own sources, members added and rows kept."""
    parsed = parse_rating_rows(list_pages, **kwargs)
    records = rating_records(parsed)
    cands = catalog_candidates(records, source_groups)
    kept = filter_valid_sources(cands)
    group_modes = source_groups.select("name", "mode").distinct()
    matched = records.join(group_modes, "name")
    rec_stats = matched.groupBy("list_id", "name", "mode").agg(
        F.count("*").alias("records"), F.sum(F.size("sources")).cast("bigint").alias("own_sources"))
    kind_of_mode = F.when(F.col("mode") == "fallback", 1).otherwise(2)
    rec_keys = matched.select("list_id", "tr_pos", "name", "mode", kind_of_mode.alias("kind"))
    all_rows = cands.select("list_id", "tr_pos", "kind", "pos", "source")
    kept_rows = kept.select("list_id", "tr_pos", "kind", "pos", F.lit(1).alias("kept"))
    rows = (all_rows.join(kept_rows, ["list_id", "tr_pos", "kind", "pos"], "left")
            .join(rec_keys.select("list_id", "tr_pos", "name", "mode").distinct(), ["list_id", "tr_pos"]))
    own_or_member = (F.col("kind") == 0) | (F.col("kind") == F.when(F.col("mode") == "fallback", 1).otherwise(2))
    row_stats = (rows.where(own_or_member).groupBy("list_id", "name", "mode").agg(
        F.sum(F.when(F.col("kind") > 0, 1).otherwise(0)).cast("bigint").alias("members_added"),
        F.count("kept").cast("bigint").alias("kept_after_filter")))
    return (rec_stats.join(row_stats, ["list_id", "name", "mode"], "left")
            .select("list_id", "name", "mode", "records", F.coalesce("own_sources", F.lit(0)).cast("bigint").alias("own_sources"),
                    F.coalesce("members_added", F.lit(0)).cast("bigint").alias("members_added"),
                    F.coalesce("kept_after_filter", F.lit(0)).cast("bigint").alias("kept_after_filter")))

"""Declared schemas for every input table and for the main outputs.

Inputs are always read with these schemas so that a changed file layout
fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

ARTICLES = T.StructType([
    T.StructField("wiki_db", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("page_namespace", T.IntegerType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("revision_id", T.LongType()),
    T.StructField("revision_timestamp", T.TimestampType()),
    T.StructField("revision_text", T.StringType()),
    T.StructField("snapshot", T.StringType()),
])

ITEM_LINKS = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("wiki_db", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("page_namespace", T.IntegerType()),
    T.StructField("snapshot", T.StringType()),
])

REVISIONS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("wiki_db", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("page_namespace", T.IntegerType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("revision_id", T.LongType()),
    T.StructField("parent_revision_id", T.LongType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("rev_timestamp", T.TimestampType()),
    T.StructField("revision_text", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

LIST_PAGES = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("wiki_db", T.StringType()),
    T.StructField("list_title", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

RATING_ROWS = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("row_pos", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("discussions", T.StringType()),
    T.StructField("last_discussed", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("source", T.StringType()),
])

SOURCE_GROUPS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("member_pos", T.IntegerType()),
    T.StructField("source", T.StringType()),
])

TABLES = {
    "articles": ARTICLES,
    "item_links": ITEM_LINKS,
    "revisions": REVISIONS,
    "text_snapshots": ARTICLES,
    "list_pages": LIST_PAGES,
    "rating_rows": RATING_ROWS,
    "source_groups": SOURCE_GROUPS,
}

ANCHOR = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("href", T.StringType()),
])

TABLE_CELLS = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("tr_pos", T.IntegerType()),
    T.StructField("cell_pos", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("anchors", T.ArrayType(ANCHOR)),
])

HIT = T.StructType([
    T.StructField("source_id", T.IntegerType(), False),
    T.StructField("category", T.IntegerType(), False),
])

# Columns of the exported catalog CSV, in file order.
CATALOG_CSV_COLUMNS = ["name", "status", "discussions", "last_discussed", "summary", "source"]

CATALOG_CSV = T.StructType([T.StructField(c, T.StringType()) for c in CATALOG_CSV_COLUMNS])

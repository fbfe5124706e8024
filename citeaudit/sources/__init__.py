"""Scans and sinks: declared-schema table reads, catalog CSV and Parquet output."""

from citeaudit.sources.tables import read_table, scan_articles, scan_item_links, Tables
from citeaudit.sources.sinks import write_parquet
from citeaudit.sources.catalog_csv import read_catalog_csv, write_catalog_csv

__all__ = ["read_table", "scan_articles", "scan_item_links", "Tables",
           "write_parquet", "read_catalog_csv", "write_catalog_csv"]

"""citeaudit: audit the rated sources cited across a multilingual encyclopedia.

The package turns rating-list pages into a catalog of rated web sources,
extracts citations from article markup, matches them to the catalog, links
each page to its language-independent entity and counts citations per page,
source and rating.  Every public function maps DataFrames (or table paths) to
DataFrames; the caller owns the SparkSession and importing does no work.
"""

__all__ = ["schemas", "sources", "functions", "operators", "plans", "streaming"]

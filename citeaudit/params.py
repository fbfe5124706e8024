"""Default parameters of an audit run.

The defaults describe the English rating list and the snapshots the audit
was designed around; every function that uses one takes it as an argument.
"""

# Snapshot of the article text and of the entity-to-page links.
TEXT_SNAPSHOT = "2023-02"
LINK_SNAPSHOT = "2023-05-01"
# Older text snapshot used for comparisons between snapshots.
OLD_TEXT_SNAPSHOT = "2023-01"
# Articles live in namespace 0.
ARTICLE_NAMESPACE = 0
# Encyclopedia editions are the database names ending in this suffix.
EDITION_SUFFIX = "wiki"
# Catalog export used by default.
CATALOG_LIST_ID = 101
# The English edition, against which the other editions are compared.
ENGLISH = "enwiki"

# The five rating labels and their codes, from least to most reliable.
STATUS_CODES = {
    "Blacklisted": 1,
    "Deprecated": 2,
    "Generally unreliable": 3,
    "No consensus": 4,
    "Generally reliable": 5,
}
# Categories at or below this code are "non-authoritative".
UNRELIABLE_MAX = 3
# Categories at or below this code are deprecated or blacklisted.
DEPRECATED_MAX = 2

# Rating tables are the first table whose class has this token.
TABLE_CLASS = "wikitable"
# Anchors whose title contains this marker name a source.
SEARCH_MARKER = "Special:Search/insource"
# Prefix and quote code stripped from a search anchor's href.
SEARCH_HREF_PREFIX = "/wiki/Special:Search/insource:%22"
SEARCH_HREF_QUOTE = "%22"

# Characters that may stand directly before a cited source.
BOUNDARY_CHARS = (".", "/", "=")

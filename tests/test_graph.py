"""Graph, model and similarity jobs against brute-force computations on small inputs."""

import collections
import datetime as dt
import itertools
import re
import tempfile

import numpy as np
import pytest

from citeaudit import schemas
from citeaudit.plans import  similar
from citeaudit.runtime import materialize


def _pairs(incidence):
    pages = collections.defaultdict(set)
    for w, p, n in incidence:
        pages[(w, p)].add(n)
    weight = collections.Counter()
    for nodes in pages.values():
        for a, b in itertools.combinations(sorted(nodes), 2):
            weight[(a, b)] += 1
    return pages, weight


def test_similar_citations_find_exactly_the_close_pairs(spark):
    root = tempfile.mkdtemp(prefix="citeaudit-similar-")
    ts = dt.datetime(2023, 2, 1, tzinfo=dt.timezone.utc)
    # Made-up citations: page 1 in two editions shares a near-identical reference.
    arts = [
        ("enwiki", 1, 0, "A", 11, ts, "<ref>Smith J. The Book of Things, 2001, p. 4</ref><ref>alpha beta</ref>", "2023-02"),
        ("dewiki", 7, 0, "A", 12, ts, "<ref>Smith J. The Book of Things 2001 p 4 x</ref><ref>gamma</ref>", "2023-02"),
        ("frwiki", 3, 0, "A", 13, ts, "<ref>totally different words here</ref>", "2023-02"),
        ("enwiki", 1, 0, "A", 11, ts, "<ref>Smith J. The Book of Things, 2001, p. 4</ref><ref>alpha beta</ref>", "2023-02"),
    ]
    links = [("Q1", "enwiki", 1, "A", 0, "2023-05-01"), ("Q1", "dewiki", 7, "A", 0, "2023-05-01"),
             ("Q1", "frwiki", 3, "A", 0, "2023-05-01")]
    spark.createDataFrame(arts, schemas.ARTICLES).write.parquet(f"{root}/articles.parquet")
    spark.createDataFrame(links, schemas.ITEM_LINKS).write.parquet(f"{root}/item_links.parquet")
    got = [tuple(r) for r in similar.cross_edition_similar_citations(spark, root).collect()]
    assert [g[:7] for g in got] == [("Q1", "dewiki", 7, 0, "enwiki", 1, 0)]
    assert abs(got[0][7] - 9 / 10) < 1e-12

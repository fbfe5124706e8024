"""Citation extraction and source matching on hand-made cases."""

import re

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from citeaudit.functions.citations import citation_bodies
from citeaudit.operators.citations import extract_citations, match_sources, tag_pages

# Made-up article snippets for the extraction rules.
EXTRACTION_CASES = [
    ("a<ref>A</ref>b<ref name=n>B</ref>", ["A", "B"]),
    ("<ref>A\nB</ref>", ["A\nB"]),
    ("<ref name=n/> t <ref>A</ref>", ["A"]),
    ("<ref name='a/b'>A</ref>", []),
    ("<REF>A</REF>", []),
    ("<ref>A</ref", ["A"]),
    ("<ref>A", []),
    ("<ref>A <ref>B</ref>", ["A <ref>B"]),
    ("<references><ref>A</ref></references>", ["<ref>A"]),
    ("<ref></ref>", [""]),
    ("<!-- <ref>A</ref> -->", ["A"]),
    ("<ref name='a>b'>A</ref>", ["b'>A"]),
    ("", []),
    (None, None),
]


def test_citation_bodies_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(EXTRACTION_CASES)], "i int, t string")
    got = {r.i: r.b for r in df.select("i", citation_bodies(F.col("t")).alias("b")).collect()}
    for i, (_, expected) in enumerate(EXTRACTION_CASES):
        assert got[i] == expected, EXTRACTION_CASES[i]


def test_extract_citations_positions_and_repeats(spark):
    df = spark.createDataFrame(
        [("enwiki", 1, 10, "<ref>A</ref><ref>B</ref>"), ("enwiki", 1, 10, "<ref>A</ref><ref>B</ref>"),
         ("dewiki", 2, 20, None), ("dewiki", 3, 30, "")],
        "wiki_db string, page_id long, revision_id long, revision_text string")
    got = sorted(tuple(r) for r in extract_citations(df).collect())
    assert got == [("enwiki", 1, 10, 0, "A"), ("enwiki", 1, 10, 0, "A"),
                   ("enwiki", 1, 10, 1, "B"), ("enwiki", 1, 10, 1, "B")]


# The direct lazy pattern for citation bodies, quadratic on unclosed tags but fine for short strings.
_DIRECT_PATTERN = re.compile(r"<ref[^/]*?>(.*?)</ref>?", re.DOTALL)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from(["<ref", ">", "</ref", "/", "a", " ", "<ref>", "</ref>", "<references>",
                                 "name=x", "\n", "<", "R"]), max_size=30))
def test_split_extraction_equals_direct_pattern(spark, parts):
    text = "".join(parts)
    got = spark.range(1).select(citation_bodies(F.lit(text)).alias("b")).first().b
    assert got == _DIRECT_PATTERN.findall(text)


# Catalog of the matching cases: row_pos, source, status.
CATALOG = [(0, "good.example", "Generally reliable"), (1, "mixed.example", "No consensus"),
           (2, "mixed.example/blogs", "Generally unreliable"), (3, "old.example", "Generally unreliable"),
           (4, "spam.example", "Blacklisted"), (5, "old.example", "Deprecated")]

MATCH_CASES = [
    ("http://good.example/a", [0]), ("WWW.GOOD.EXAMPLE", [0]), ("site=good.example", [0]),
    ("good.example", []), ("site = good.example", []), ("//notgood.example", []),
    ("//good.examples.test", [0]), ("//archive.test/2020/http://spam.example", [4]),
    ("//good.example/a //good.example/b", [0]), ("//mixed.example/blogs/x", [1, 2]),
    ("//goodXexample", []), ("//spam.example //old.example", [5, 4]),
    ("u=http%3A%2F%2Fgood.example", []),
]


@pytest.fixture(scope="module")
def lookup(spark):
    from citeaudit.operators.lookup import load_rated_sources
    rr = spark.createDataFrame([(101, p, s, st_) for p, s, st_ in CATALOG],
                               "list_id long, row_pos long, source string, status string")
    return load_rated_sources(rr, 101)


def test_lookup_last_row_wins(lookup):
    got = {r.source: (r.source_id, r.category, r.first_pos) for r in lookup.collect()}
    assert got == {"good.example": (0, 5, 0), "mixed.example": (1, 4, 1), "mixed.example/blogs": (2, 3, 2),
                   "spam.example": (4, 1, 4), "old.example": (5, 2, 3)}


def test_match_cases_in_tag_order(spark, lookup):
    arts = spark.createDataFrame([("enwiki", i, i, f"<ref>{b}</ref>") for i, (b, _) in enumerate(MATCH_CASES)],
                                 "wiki_db string, page_id long, revision_id long, revision_text string")
    got = {r.page_id: [h.source_id for h in r.perennial] for r in tag_pages(arts, lookup).collect()}
    for i, (_, expected) in enumerate(MATCH_CASES):
        assert got[i] == expected, MATCH_CASES[i]


def test_case_variants_and_metacharacters_match_literally(spark):
    from citeaudit.operators.lookup import load_rated_sources
    rr = spark.createDataFrame(
        [(101, 0, "good.example", "Generally reliable"), (101, 1, "Good.example", "Deprecated"),
         (101, 2, "q.example/?id=1", "Blacklisted"), (101, 3, "paren.example/(x", "No consensus"),
         (101, 4, "nodot", "No consensus")],
        "list_id long, row_pos long, source string, status string")
    lk = load_rated_sources(rr, 101)
    cits = spark.createDataFrame(
        [("enwiki", 1, 1, 0, "//good.example"), ("enwiki", 1, 1, 1, "//q.example/?id=1"),
         ("enwiki", 1, 1, 2, "//qXexample/Xid=1"), ("enwiki", 1, 1, 3, "//paren.example/(x"),
         ("enwiki", 1, 1, 4, "x=nodotted"), ("enwiki", 1, 1, 5, "nodot")],
        "wiki_db string, page_id long, revision_id long, ref_pos int, body string")
    got = sorted((r.ref_pos, r.source_id) for r in match_sources(cits, lk).collect())
    assert got == [(0, 0), (0, 1), (1, 2), (3, 3), (4, 4)]


def test_null_text_gives_null_and_no_hit_gives_empty(spark, lookup):
    arts = spark.createDataFrame([("enwiki", 1, 1, None), ("enwiki", 2, 2, "<ref>nothing</ref>"),
                                  ("enwiki", 3, 3, "<ref>//spam.example</ref>"),
                                  ("enwiki", 3, 3, "<ref>//spam.example</ref>")],
                                 "wiki_db string, page_id long, revision_id long, revision_text string")
    got = sorted((r.page_id, None if r.perennial is None else [tuple(h) for h in r.perennial])
                 for r in tag_pages(arts, lookup).collect())
    assert got == [(1, None), (2, []), (3, [(4, 1)]), (3, [(4, 1)])]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab./=Ex ", max_size=12), min_size=1, max_size=8),
       st.lists(st.text(alphabet="ab./=E", min_size=1, max_size=6), min_size=1, max_size=6))
def test_token_join_equals_nested_loop(spark, bodies, sources):
    rr = spark.createDataFrame([(101, i, s, "No consensus") for i, s in enumerate(sources)],
                               "list_id long, row_pos long, source string, status string")
    from citeaudit.operators.lookup import load_rated_sources
    lk = load_rated_sources(rr, 101)
    cits = spark.createDataFrame([("w", 1, 1, i, b) for i, b in enumerate(bodies)],
                                 "wiki_db string, page_id long, revision_id long, ref_pos int, body string")
    got = sorted((r.ref_pos, r.source_id) for r in match_sources(cits, lk).collect())
    last = {}
    for i, s in enumerate(sources):
        last[s] = i
    expected = sorted((i, sid) for i, b in enumerate(bodies) for s, sid in last.items()
                      if any(c + s.lower() in b.lower() for c in "./="))
    assert got == expected

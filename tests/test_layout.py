"""Footnote uses, sections and spread between editions against plain calculations over whole sample tables and made-up texts."""

import collections
import re

import pytest

from citeaudit.functions import layout as places
from citeaudit.plans import layout
from citeaudit.plans.audit import load_rated_sources_job
from citeaudit.streaming import current, spread
from test_reliability import article, rows, write_tables

SOURCES = {"good.example": (0, 5), "fine.example": (1, 5), "bad.example/news": (2, 2), "poor.example": (3, 3), "www.old.example": (4, 4)}


def citations(text):
    """(start, tag, body) of each citation, by a scan from left to right."""
    at = 0
    while (start := text.find("<ref", at)) >= 0:
        gt, slash = text.find(">", start + 4), text.find("/", start + 4)
        close = text.find("</ref", gt + 1)
        if gt < 0 or close < 0:
            return
        if 0 <= slash < gt:
            at = start + 1
            continue
        yield start, text[start:gt], text[gt + 1:close]
        at = close + 5


def name_of(tag):
    """Value of the name attribute, reading attributes one after another."""
    rest = tag[4:]
    if not rest[:1].isspace():
        return None
    while rest := rest.lstrip(" \t\n\r\f\x0b="):
        found = re.match(r"([^\s=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']\S*))?", rest, re.ASCII)
        if found[1] == "name" and found[2]:
            return found[2].strip("\"'").strip() or None
        rest = rest[found.end():]
    return None


def hits(body, sources):
    return [s for s in sources if any(c + s.lower() in body.lower() for c in "./=")]


def footnotes(pages, sources):
    out = collections.Counter()
    for *key, text in set(pages):
        found = list(citations(text or ""))
        names = [name_of(tag) for _, tag, _ in found]
        again = [names.index(n) for t in re.findall(r"<ref\s[^<>]*/>", text or "", re.ASCII) if (n := name_of(t[:-2])) in names and n]
        for i, (_, _, body) in enumerate(found):
            for s in hits(body, sources):
                out[(*key, *sources[s], "citations")] += 1
                out[(*key, *sources[s], "reuses")] += again.count(i)
    return {(*k[:-1], n, out[(*k[:-1], "reuses")], n + out[(*k[:-1], "reuses")]) for k, n in out.items() if k[-1] == "citations"}


def bad_sections(pages, sources):
    out = []
    for *key, text in set(pages):
        heads, at = [], 0
        for line in (text or "").split("\n"):
            bare = line.rstrip(" \t\r\f\x0b")
            if len(bare) > 4 and bare.startswith("==") and bare.endswith("==") and bare.strip("= \t\r\f\x0b"):
                heads.append((at, bare.strip("= \t\r\f\x0b")))
            at += len(line) + 1
        sections = collections.defaultdict(list)
        for start, _, body in citations(text or ""):
            sections[sum(h[0] <= start for h in heads)].append([sources[s] for s in hits(body, sources)])
        for pos, found in sections.items():
            flat = [s for f in found for s in f]
            if flat and max(c for _, c in flat) <= 3:
                out.append((*key, pos, heads[pos - 1][1] if pos else None, len(found), found.count([]), len({s for s, _ in flat}), min(c for _, c in flat)))
    return out


TEXTS = [
    'x<ref name="a">//good.example</ref><ref name=a/><ref name = \'a\' /><ref name=" a "/><ref name="b" /><REF name=a/>',
    '<ref name=late/><ref group="name=q" name=late>//poor.example //good.example</ref><ref name=late>//bad.example/news</ref><ref name=q/>',
    '<ref data-name=z>//good.example</ref><ref name=z/><ref name=""/><ref name="">//good.example</ref><ref Name=k>//fine.example</ref><ref name=k/>',
    '<ref name=one <ref name=two>//poor.example</ref><ref name=one/><ref name=two/><references name=r>//poor.example</ref><ref name=r/>',
    '<ref name=long ' + "word " * 30_000 + '>//poor.example</ref><ref ' + "w=1 " * 3_000 + 'name=long/>' + "<ref name=open " * 3000,
    "<ref>//poor.example</ref>\n== One ==\n<ref>//poor.example</ref><ref>none</ref>\n=== Two === \n<ref>//good.example\n== In ==\n</ref><ref>//bad.example/news</ref>",
    "== A <ref>//poor.example</ref> ==\n<ref>//bad.example/news //poor.example</ref>\n====\n== ==\n==B== c\n<ref>x</ref>\n==C==\t\n<ref\n==D==\n>//poor.example</ref>",
    "￿\n==E==\n<ref>//poor.example</ref>", "== F ==\r\n<ref>//poor.example</ref>", "<ref>//poor.example", "", None,
]


@pytest.fixture(scope="module")
def odd_texts(spark, tmp_path_factory):
    """Made-up articles with untidy tags and headings; one row is repeated and one revision has two texts."""
    pages = [article("enwiki", i, t) for i, t in enumerate(TEXTS)] + [article("enwiki", 0, TEXTS[0]), article("enwiki", 0, TEXTS[5])]
    return write_tables(spark, tmp_path_factory.mktemp("odd"), pages), [(p[0], p[1], p[4], p[6]) for p in pages], SOURCES


@pytest.fixture(scope="module")
def sample(spark, sf001):
    """The sample articles of the current snapshot, and its catalog."""
    pages = spark.read.parquet(f"{sf001}/articles.parquet").where("snapshot = '2023-02' and page_namespace = 0")
    sources = {r.source: (r.source_id, r.category) for r in load_rated_sources_job(spark, sf001).collect()}
    return sf001, [tuple(r) for r in pages.select("wiki_db", "page_id", "revision_id", "revision_text").collect()], sources


@pytest.mark.parametrize("tables", ["odd_texts", "sample"])
def test_footnote_uses(spark, request, tables):
    root, pages, sources = request.getfixturevalue(tables)
    got, want = rows(layout.source_footnote_uses(spark, root)), footnotes(pages, sources)
    assert set(got) == want and len(got) == len(want) and sum(r[6] for r in want) > 5


@pytest.mark.parametrize("tables", ["odd_texts", "sample"])
def test_sections_on_unreliable_sources(spark, request, tables):
    root, pages, sources = request.getfixturevalue(tables)
    got, want = rows(layout.sections_on_unreliable_sources(spark, root)), bad_sections(pages, sources)
    assert got == sorted(want, key=lambda r: tuple(map(str, r))) and len({r[3] for r in want}) > 2


def test_spread_matches_a_comparison_of_all_pairs(spark, sf001):
    runs = current.source_runs(spark, sf001).collect()
    since = {(r.wiki_db, r.page_id): r.since for r in spread.first_seen(spark, sf001).collect()}
    links = {(r.item_id, r.wiki_db, r.page_id) for r in spark.read.parquet(f"{sf001}/item_links.parquet").where(
        "snapshot = '2023-05-01' and page_namespace = 0 and wiki_db like '%wiki'").collect()}
    items, pages, of_page = collections.defaultdict(set), collections.defaultdict(set), collections.defaultdict(list)
    for item, *page in links:
        items[tuple(page)].add(item)
        pages[item].add(tuple(page))
    for r in runs:
        of_page[r.wiki_db, r.page_id, r.source_id].append(r)
    want = collections.defaultdict(lambda: [0, 0])
    for r in (r for r in runs if r.witnessed):
        others = {p for i in items[r.wiki_db, r.page_id] for p in pages[i] if p[0] != r.wiki_db and p in since and since[p] < r.started_at}
        had = {p[0] for p in others for o in of_page[(*p, r.source_id)] if o.started_at < r.started_at and (o.ended_at is None or o.ended_at >= r.started_at)}
        for edition in {p[0] for p in others}:
            want[edition, r.wiki_db, r.category][0] += 1
            want[edition, r.wiki_db, r.category][1] += edition in had
    got = spread.source_spread_between_editions(spark, sf001).collect()
    assert {tuple(r) for r in got} == {(*k, n, c, c / n) for k, (n, c) in want.items()} and len(got) == len(want) > 20
    assert any(r.carried for r in got)


def test_names_are_null_only_for_null_texts(spark):
    df = spark.createDataFrame([(None,), ("",)], "t string")
    assert [tuple(r) for r in df.select(places.citation_names("t"), places.citation_sections("t"), places.headings("t")).collect()] == [(None,) * 3, ([], [], [])]

"""Reliability jobs against plain calculations, over small tables made up for the tests and over the samples."""

import collections
import datetime

import pytest

from citeaudit import schemas
from citeaudit.operators import citations
from citeaudit.operators.lookup import load_rated_sources
from citeaudit.plans import audit, catalogs, editions, history, pages, ratings
from test_analyses import STATUS, bodies, table

SAVED = datetime.datetime(2023, 1, 5)
RATED = {"good.example": "Generally reliable", "fine.example": "Generally reliable", "bad.example/news": "Deprecated",
         "poor.example": "Generally unreliable", "www.old.example": "No consensus"}


def ref(*urls):
    return "".join(f"<ref>see {u} now</ref>" for u in urls)


def article(wiki, page, text, snapshot="2023-02", namespace=0):
    return (wiki, page, namespace, f"T{page}", 10 * page, SAVED, text, snapshot)


def write_tables(spark, root, articles=(), links=(), snapshots=()):
    tables = {"articles": articles, "text_snapshots": snapshots,
              "item_links": [(item, wiki, page, f"T{page}", 0, "2023-05-01") for item, wiki, page in links],
              "rating_rows": [(101, i, s, status, "", "", "", s) for i, (s, status) in enumerate(RATED.items())]}
    for name, rows in tables.items():
        spark.createDataFrame(list(rows), schemas.TABLES[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return str(root)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(map(str, r)))


def test_a_snapshot_can_be_redone_alone(spark, tmp_path):
    month = lambda label, *urls: [article("enwiki", i, ref(u), label) for i, u in enumerate(urls)] + [article("dewiki", 1, None, label)]
    first, second = month("2022-09", "//good.example", "//poor.example"), month("2022-11", "//poor.example", "//x.test")
    root = write_tables(spark, tmp_path / "in", snapshots=[*first, *first, *second])
    table_at = str(tmp_path / "history")
    assert rows(history.monthly_reliability_history(spark, root, table_at)) == [
        ("2022-09", "dewiki", 1, 0, 0, 0, None, None), ("2022-09", "enwiki", 2, 2, 2, 1, 0.5, None),
        ("2022-11", "dewiki", 1, 0, 0, 0, None, None), ("2022-11", "enwiki", 2, 1, 1, 1, 1.0, 0.5)]
    files = lambda label: {f.name: f.stat().st_mtime_ns for f in (tmp_path / "history" / f"snapshot={label}").iterdir()}
    before, redone = files("2022-09"), files("2022-11")
    third = month("2022-12", "//good.example", "//good.example")
    # The first month's texts are gone by now, and those of the second have changed.
    write_tables(spark, tmp_path / "in", snapshots=[*month("2022-11", "//good.example", "//x.test"), *third])
    got = rows(history.monthly_reliability_history(spark, root, table_at, redo=["2022-11"]))
    assert got == [
        ("2022-09", "dewiki", 1, 0, 0, 0, None, None), ("2022-09", "enwiki", 2, 2, 2, 1, 0.5, None),
        ("2022-11", "dewiki", 1, 0, 0, 0, None, None), ("2022-11", "enwiki", 2, 1, 1, 0, 0.0, -0.5),
        ("2022-12", "dewiki", 1, 0, 0, 0, None, None), ("2022-12", "enwiki", 2, 2, 2, 0, 0.0, 0.0)]
    assert files("2022-09") == before and files("2022-11") != redone


def test_suggestions_rank_by_editions_then_source(spark, tmp_path):
    pages = [("enwiki", 1, ["//bad.example/news", "//poor.example"]), ("dewiki", 1, ["//fine.example", "//good.example"]),
             ("frwiki", 1, ["//fine.example"]), ("itwiki", 1, ["//good.example", "//bad.example/news"]), ("eswiki", 2, ["//bad.example/news"])]
    root = write_tables(spark, tmp_path, [article(w, p, ref(*urls)) for w, p, urls in pages],
                        [("Q1", w, p) for w, p, _ in pages[:4]] + [("Q2", "eswiki", 2)])
    assert rows(editions.reliable_source_suggestions(spark, root)) == [
        ("Q1", "enwiki", 1, 0, "good.example", 2, 1, 1), ("Q1", "enwiki", 1, 1, "fine.example", 2, 1, 2),
        ("Q1", "itwiki", 1, 1, "fine.example", 2, 1, 1)]


def test_gap_of_a_single_entity_has_no_error(spark, tmp_path):
    pages = [("enwiki", 1, ["//good.example", "//poor.example"]), ("dewiki", 1, ["//poor.example"]), ("enwiki", 2, ["//good.example"]),
             ("frwiki", 2, ["//good.example"]), ("frwiki", 1, ["//poor.example"]), ("itwiki", 3, ["//poor.example"]), ("enwiki", 3, ["//x.test"])]
    root = write_tables(spark, tmp_path, [article(w, p, ref(*urls)) for w, p, urls in pages], [(f"Q{p}", w, p) for w, p, _ in pages])
    assert rows(editions.paired_reliability_gap(spark, root)) == [
        ("dewiki", 1, 0.5, None, 1, 0), ("frwiki", 2, 0.25, 0.25, 1, 0)]


def test_tagging_reads_the_text_once_and_moves_no_rows(spark, sf0001):
    plan = audit.tag_pages_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" not in plan and "Join" not in plan


def test_large_lookups_are_joined_with_the_same_hits(spark, odd_dir, sf001, monkeypatch):
    lookup = load_rated_sources(spark.read.parquet(f"{sf001}/rating_rows.parquet"))
    loose = spark.createDataFrame([(101, "gan", 900, 1, 900), (101, "?q(", 901, 2, 901)], "list_id long, source string, source_id int, category int, first_pos int")
    lookup = lookup.select(loose.columns).unionByName(loose)
    articles = audit.scanned_articles(audit.Tables(spark, odd_dir))
    inline = citations.tag_pages(articles, lookup)
    seen = collections.Counter(map(str, inline.collect()))
    monkeypatch.setattr(citations, "MAX_INLINE_SOURCES", 3)
    assert seen == collections.Counter(map(str, citations.tag_pages(articles, lookup).collect()))
    assert any("source_id=900" in r for r in seen)


@pytest.fixture(scope="module")
def fetched(spark, sf001):
    """source -> category for every fetched list, and the catalog rows."""
    lookup = collections.defaultdict(dict)
    for r in catalogs.build_source_lookup_job(spark, sf001).collect():
        lookup[r.list_id][r.source] = r.category
    return lookup, catalogs.run_build_catalog(spark, sf001).collect()


def distinct_articles(root):
    return {tuple(r[c] for c in ("wiki_db", "page_id", "revision_id", "revision_timestamp", "revision_text"))
            for r in table(root, "articles") if r["snapshot"] == "2023-02" and r["page_namespace"] == 0 and r["revision_text"]}


def named(text, sources):
    """One source for each citation of the text and source that it names."""
    lowered = [(s, tuple(c + s.lower() for c in "./=")) for s in sources]
    return [s for b in map(str.lower, bodies(text)) for s, forms in lowered if any(f in b for f in forms)]


def test_list_update_impact(spark, sf001, fetched):
    old, new = fetched[0][4], fetched[0][5]
    hits = collections.defaultdict(list)
    for wiki, page, revision, _, text in distinct_articles(sf001):
        hits[wiki, page, revision] += named(text, old.keys() | new.keys())
    expected = {}
    for key, found in hits.items():
        changed = {s for s in found if old.get(s) != new.get(s)}
        sides = [[lookup[s] for s in found if s in lookup] for lookup in (old, new)]
        if changed:
            expected[key] = (len(changed), *(len(s) for s in sides), *(sum(s) / len(s) if s else None for s in sides),
                             *(sum(c <= 3 for c in s) for s in sides))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in ratings.list_update_impact(spark, sf001).collect()}
    assert got.keys() == expected.keys() and len(got) > 20
    for key, values in got.items():
        assert values == pytest.approx(expected[key])


def test_a_list_against_itself_has_no_impact(spark, sf0001):
    assert ratings.list_update_impact(spark, sf0001, old_list=5, new_list=5).count() == 0


def test_local_and_english_ratings(spark, sf001, fetched):
    editions_of = {r["list_id"]: r["wiki_db"] for r in table(sf001, "list_pages") if r["list_id"] in (6, 7)}
    english = {r.source: r.category for r in catalogs.load_rated_sources(audit.Tables(spark, sf001).rating_rows).collect()}
    local = collections.defaultdict(dict)
    for r in sorted(fetched[1], key=lambda r: r.row_pos):
        if r.list_id in editions_of:
            local[editions_of[r.list_id]][r.source] = r.status
    hits, pages = collections.Counter(), collections.defaultdict(set)
    for wiki, page, _, _, text in distinct_articles(sf001):
        if wiki in local:
            for source in named(text, english.keys() | local[wiki].keys()):
                hits[wiki, source] += 1
                pages[wiki, source].add(page)
    expected = set()
    for (wiki, source), n in hits.items():
        status = local[wiki].get(source)
        ours, theirs = STATUS.get(status), english.get(source)
        gap = None if ours is None or theirs is None else ours - theirs
        expected.add((wiki, source, theirs, status, ours, gap, len(pages[wiki, source]), n))
    got = [tuple(r) for r in ratings.local_versus_english_ratings(spark, sf001).collect()]
    assert len(got) == len(expected) > 20 and set(got) == expected
    assert any(r[2] is not None and r[3] is not None for r in expected)


def test_catalog_history_rollup(spark, sf001, fetched):
    fetches = sorted((r["fetched_at"], r["list_id"]) for r in table(sf001, "list_pages") if r["list_id"] <= 5)
    expected = {}
    for source in {s for i in range(1, 6) for s in fetched[0][i]}:
        held = [(i, at.replace(tzinfo=None), fetched[0][i][source]) for at, i in fetches if source in fetched[0][i]]
        moves = sum(a[2] != b[2] for a, b in zip(held, held[1:]))
        expected[source] = (*held[0], *held[-1], len(held), moves)
    got = {r.source: tuple(r)[1:] for r in catalogs.catalog_history_rollup(spark, sf001).collect()}
    assert got == expected and any(v[-1] for v in expected.values())


def test_rating_at_revision_time(spark, sf001, fetched):
    fetches = sorted((r["fetched_at"].replace(tzinfo=None), r["list_id"]) for r in table(sf001, "list_pages") if r["list_id"] <= 5)
    expected = {}
    for wiki, page, revision, saved, text in distinct_articles(sf001):
        saved = saved.replace(tzinfo=None)
        in_force = max(((at, i) for at, i in fetches if at <= saved), default=(None, None))[1]
        for source, n in collections.Counter(named(text, fetched[0][5])).items():
            then = fetched[0][in_force].get(source) if in_force else None
            expected[wiki, page, revision, source] = (saved, in_force, then, fetched[0][5][source], n)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in catalogs.rating_at_revision_time(spark, sf001).collect()}
    assert got == expected and len({v[1] for v in expected.values()}) > 1


def test_group_expansion_report(spark, sf001, fetched):
    groups = collections.defaultdict(list)
    for g in table(sf001, "source_groups"):
        groups[g["name"], g["mode"]].append(g["source"])
    records = catalogs.cat.rating_records(catalogs._parsed(audit.Tables(spark, sf001))).collect()
    expected = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in records:
        for (name, mode), members in groups.items():
            if name == r.name:
                added = members if mode == "append" or not r.sources else []
                for i, n in enumerate((1, len(r.sources), len(added), sum("." in s for s in [*r.sources, *added]))):
                    expected[r.list_id, name, mode][i] += n
    got = {tuple(r)[:3]: list(r)[3:] for r in catalogs.group_expansion_report_job(spark, sf001).collect()}
    assert got == dict(expected) and len({k[2] for k in got}) == 2


def test_rerating_response(spark, sf001, fetched):
    old, new = fetched[0][3], fetched[0][4]
    def change(s):
        if s not in old or s not in new:
            return "added" if s in new else "removed"
        return "unchanged" if old[s] == new[s] else "lowered" if new[s] < old[s] else "raised"
    cited = collections.defaultdict(dict)
    for r in table(sf001, "text_snapshots"):
        if r["snapshot"] in ("2022-09", "2022-12") and r["page_namespace"] == 0 and r["revision_text"] is not None:
            cited[r["wiki_db"], r["page_id"]][r["snapshot"]] = set(named(r["revision_text"], old.keys() | new.keys()))
    counts = collections.defaultdict(lambda: [0, 0, 0])
    for (wiki, _), months in cited.items():
        if len(months) == 2:
            then, now = months["2022-09"], months["2022-12"]
            for s in then | now:
                for i, true in enumerate((s in then, s in then - now, s in now - then)):
                    counts[wiki, change(s)][i] += true
    share = {k: v[1] / v[0] if v[0] else None for k, v in counts.items()}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in ratings.rerating_response(spark, sf001).collect()}
    assert got.keys() == counts.keys() and len({c for _, c in got}) >= 3
    for (wiki, c), values in got.items():
        usual = share.get((wiki, "unchanged"))
        excess = None if share[wiki, c] is None or usual is None else share[wiki, c] - usual
        assert values == pytest.approx((*counts[wiki, c], share[wiki, c], excess))

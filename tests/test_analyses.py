"""Jobs without a SQL statement, checked against plain-Python versions at sf0.01."""

import collections
import math
import re

import pyarrow.parquet as pq
import pytest

from citeaudit.plans import catalogs, editions, pages
from citeaudit.plans.audit import page_source_counts
from citeaudit.streaming import current



def bodies(text):
    """Citation bodies by a linear left-to-right scan (the lazy pattern is quadratic on unclosed tags)."""
    out, pos, n = [], 0, len(text)
    while True:
        start = text.find("<ref", pos)
        if start < 0:
            return out
        gt, slash = text.find(">", start + 4), text.find("/", start + 4)
        if gt < 0:
            return out
        if 0 <= slash < gt:
            pos = start + 1
            continue
        close = text.find("</ref", gt + 1)
        if close < 0:
            return out
        out.append(text[gt + 1:close])
        pos = close + 5
        if pos < n and text[pos] == ">":
            pos += 1


class _Ref:
    @staticmethod
    def findall(text):
        return bodies(text)


REF = _Ref()
HOST = re.compile(r"//([a-z0-9.\-]+)")
STATUS = {"Blacklisted": 1, "Deprecated": 2, "Generally unreliable": 3, "No consensus": 4, "Generally reliable": 5}


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def lookup101(root):
    last = {}
    for r in sorted(table(root, "rating_rows"), key=lambda r: r["row_pos"]):
        if r["list_id"] == 101:
            last[r["source"]] = (r["row_pos"], STATUS[r["status"]])
    return last


def sources_hit(text, lookup):
    """Set of (source_id, category) hit by any citation of the text."""
    out = set()
    for body in REF.findall(text or ""):
        low = body.lower()
        for src, (sid, cat) in lookup.items():
            s = src.lower()
            if any(c + s in low for c in "./="):
                out.add((sid, cat))
    return out


def citation_hosts(body):
    hs = {h[4:] if h.startswith("www.") else h for h in HOST.findall(body.lower())}
    return {h for h in hs if "." in h}


@pytest.fixture(scope="module")
def scanned(sf001):
    return [r for r in table(sf001, "articles") if r["snapshot"] == "2023-02" and r["page_namespace"] == 0]


def test_approx_distinct_pages_within_five_percent(spark, sf001):
    exact = collections.defaultdict(set)
    for r in page_source_counts(spark, sf001).collect():
        exact[r.source_id].add((r.wiki_db, r.page_id))
    got = {r.source_id: r.pages_est for r in editions.approx_distinct_pages_per_source(spark, sf001).collect()}
    assert set(got) == set(exact)
    for s, est in got.items():
        assert abs(est - len(exact[s])) <= 0.05 * len(exact[s])


def test_quantiles_within_rank_tolerance(spark, sf001, scanned):
    per_ed = collections.defaultdict(list)
    for key in {(r["wiki_db"], r["page_id"], r["revision_id"], r["revision_text"]) for r in scanned
                if r["revision_text"] is not None}:
        per_ed[key[0]].append(len(REF.findall(key[3])))
    for r in pages.approx_citations_per_page_quantiles(spark, sf001).collect():
        vals = sorted(per_ed[r.wiki_db])
        n = len(vals)
        assert r.pages == n and r.max_n == vals[-1]
        tol = math.ceil(0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= tol + 1


def test_sample_is_deterministic_and_consistent(spark, sf001):
    a = sorted(tuple(r) for r in pages.sampled_unreliable_share(spark, sf001).collect())
    b = sorted(tuple(r) for r in pages.sampled_unreliable_share(spark, sf001).collect())
    assert a == b and a
    for w, pages_n, hits, share in a:
        assert pages_n > 0 and hits > 0 and 0 <= share <= 1


def test_lifespans_and_net_change(spark, sf001, scanned):
    lookup = lookup101(sf001)
    base = {}
    for r in scanned:
        k = (r["wiki_db"], r["page_id"])
        if k not in base or r["revision_id"] > base[k]["revision_id"]:
            base[k] = r
    events = {r["event_id"]: r for r in table(sf001, "revisions")}
    chains = collections.defaultdict(list)
    for k, r in base.items():
        chains[k].append((r["revision_timestamp"], r["revision_id"], r["revision_text"], "base"))
    for e in events.values():
        chains[(e["wiki_db"], e["page_id"])].append((e["rev_timestamp"], e["revision_id"], e["revision_text"],
                                                     e["change_type"]))
    expected = set()
    current_state = {}
    for k, chain in chains.items():
        chain.sort(key=lambda m: (m[0], m[1]))
        hit_sets = [set() if m[3] == "delete" else {s for s, _ in sources_hit(m[2], lookup)} for m in chain]
        for s in set().union(*hit_sets):
            i = 0
            while i < len(chain):
                if s in hit_sets[i]:
                    j = i
                    while j + 1 < len(chain) and s in hit_sets[j + 1]:
                        j += 1
                    ended = chain[j + 1][0] if j + 1 < len(chain) else None
                    expected.add((k[0], k[1], s, chain[i][1], chain[i][0].replace(tzinfo=None),
                                  ended.replace(tzinfo=None) if ended else None, j - i + 1))
                    i = j + 1
                else:
                    i += 1
        last = chain[-1]
        current_state[k] = set() if last[3] == "delete" else sources_hit(last[2], lookup)
    got = {tuple(r) for r in current.citation_lifespans(spark, sf001).collect()}
    assert got == expected

    newest = max(e["rev_timestamp"] for e in events.values()).replace(tzinfo=None)
    category = {sid: c for sid, c in lookup.values()}
    lives = collections.defaultdict(list)
    for wiki, page, s, revision, start, end, _ in expected:
        first = chains[wiki, page][0]
        changes = {(m[1], m[0].replace(tzinfo=None)): m[3] for m in chains[wiki, page]}
        if changes[revision, start] != "base" and (first[1] != revision or changes[revision, start] == "create"):
            lives[category[s]].append((((end or newest) - start).days, end is not None))
    survival = set()
    for c, runs in lives.items():
        share = 1.0
        for day in sorted({d for d, ended in runs if ended}):
            at_risk, removed = sum(d >= day for d, _ in runs), sum(r == (day, True) for r in runs)
            share *= 1 - removed / at_risk
            survival.add((c, day, at_risk, removed, round(share, 9)))
    got = current.citation_survival_by_rating(spark, sf001).collect()
    assert {(*tuple(r)[:4], round(r.survival, 9)) for r in got} == survival and len(survival) > 20

    before = {k: sources_hit(r["revision_text"], lookup) for k, r in base.items()}
    net = collections.defaultdict(lambda: [0, 0, 0, 0])
    for k in set(before) | set(current_state):
        b, a = before.get(k, set()), current_state.get(k, set())
        for s in b:
            net[s][0] += 1
        for s in a:
            net[s][1] += 1
        for s in a - b:
            net[s][2] += 1
        for s in b - a:
            net[s][3] += 1
    got_net = {(r.source_id, r.category): (r.pages_before, r.pages_after, r.added, r.removed)
               for r in current.net_source_change_since_snapshot(spark, sf001).collect()}
    assert got_net == {s: tuple(v) for s, v in net.items()}


def test_rating_history_and_version_diff_agree_with_lookups(spark, sf001):
    lk = {(r.list_id, r.source): r.category for r in catalogs.build_source_lookup_job(spark, sf001).collect()}
    hist = {(r.source, r.list_id): r for r in catalogs.rating_history(spark, sf001).collect()}
    assert {k for k in hist} == {(s, l) for (l, s) in lk if l <= 5}
    for (s, l), r in hist.items():
        earlier = [m for m in range(1, l) if (m, s) in lk]
        prev = lk[(earlier[-1], s)] if earlier else None
        assert r.category == lk[(l, s)] and r.previous_category == prev
        assert r.changed == (prev is not None and prev != r.category)
    diff = {r.source: (r.change, r.old_category, r.new_category)
            for r in catalogs.catalog_version_diff(spark, sf001).collect()}
    old = {s: c for (l, s), c in lk.items() if l == 4}
    new = {s: c for (l, s), c in lk.items() if l == 5}
    expected = {}
    for s in set(old) | set(new):
        if s not in old:
            expected[s] = ("added", None, new[s])
        elif s not in new:
            expected[s] = ("removed", old[s], None)
        elif old[s] != new[s]:
            expected[s] = ("rerated", old[s], new[s])
    assert diff == expected
    common = {r.source: (r.categories, r.stable) for r in catalogs.sources_common_to_all_lists(spark, sf001).collect()}
    for s, (cats, stable) in common.items():
        assert cats == [lk[(l, s)] for l in range(1, 6)] and stable == (len(set(cats)) == 1)


def test_count_laws(spark, sf001):
    f = page_source_counts(spark, sf001).collect()
    total = sum(r["count"] for r in f)
    roll = editions.hits_rollup(spark, sf001).collect()
    for level in ("edition_category", "edition", "category", "all"):
        assert sum(r.hits for r in roll if r.level == level) == total
    piv = editions.edition_category_pivot(spark, sf001).collect()
    assert sum(r.total for r in piv) == total
    par = editions.source_hit_pareto(spark, sf001).collect()
    last = {}
    for r in par:
        if r.wiki_db not in last or r.rank > last[r.wiki_db].rank:
            last[r.wiki_db] = r
    assert all(math.isclose(r.cumulative_share, 1.0) for r in last.values())
    for r in editions.title_inflated_counts(spark, sf001).collect():
        assert r.count_with_titles == r.count_without_titles * r.titles and r.titles > 1


def test_tagged_rows_with_status_cover_every_article_row(spark, sf001, scanned):
    got = pages.tagged_pages_with_status(spark, sf001).collect()
    states = collections.Counter(r.state for r in got)
    nulls = sum(1 for r in scanned if r["revision_text"] is None)
    assert states["null_text"] == nulls
    assert len({(r.wiki_db, r.page_id, r.revision_id) for r in got}) == \
        len({(r["wiki_db"], r["page_id"], r["revision_id"]) for r in scanned})

"""Streaming jobs stopped part-way and resumed give the same final tables as the brute-force statements."""

import datetime
import itertools
import re
import shutil
import tempfile
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from citeaudit import schemas
from citeaudit.streaming import current, revisions

SQL = Path(current.__file__).resolve().parent


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def _rows(rs):
    return sorted((tuple(_norm(x) for x in r) for r in rs), key=lambda t: tuple((x is not None, str(x)) for x in t))


@pytest.fixture(scope="module")
def split_root(sf001):
    """sf0.01 tables with the revision stream split into three arrival-ordered files."""
    root = Path(tempfile.mkdtemp(prefix="citeaudit-stream-"))
    for t in ("articles", "item_links", "rating_rows"):
        shutil.copy(f"{sf001}/{t}.parquet", root / f"{t}.parquet")
    revs = pq.read_table(f"{sf001}/revisions.parquet").sort_by("received_at")
    n = revs.num_rows
    parts = [revs.slice(0, n // 3), revs.slice(n // 3, n // 3), revs.slice(2 * (n // 3))]
    staged = root / "staged"
    staged.mkdir()
    for i, part in enumerate(parts):
        pq.write_table(part, staged / f"revisions_{i}.parquet")
    return root


def _expected(root, name):
    con = duckdb.connect()
    for t in ("articles", "item_links", "rating_rows"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    con.execute(f"CREATE VIEW revisions AS SELECT * FROM read_parquet('{root}/revisions_*.parquet')")
    return _rows(con.execute((SQL / f"{name}.sql").read_text()).fetchall())


JOBS = {
    "streaming_revision_dedup": revisions.streaming_revision_dedup,
    "streaming_unreliable_additions": revisions.streaming_unreliable_additions,
    "streaming_hourly_source_hits": revisions.streaming_hourly_source_hits,
    "stream_lag_monitor": revisions.stream_lag_monitor,
    "current_page_upsert": current.current_page_upsert,
    "incremental_page_source_counts": current.incremental_page_source_counts,
}


ANY_ORDER = ["streaming_revision_dedup", "streaming_unreliable_additions", "streaming_hourly_source_hits",
             "stream_lag_monitor"]


@pytest.mark.parametrize("name, order", [(n, (0, 1, 2)) for n in sorted(JOBS)] + [(n, (2, 1, 0)) for n in ANY_ORDER])
def test_resume_after_stop(spark, split_root, name, order):
    root = Path(tempfile.mkdtemp(prefix="citeaudit-resume-"))
    for t in ("articles", "item_links", "rating_rows"):
        shutil.copy(split_root / f"{t}.parquet", root / f"{t}.parquet")
    out = str(root / "out")
    job = JOBS[name]
    for i in order:
        shutil.copy(split_root / "staged" / f"revisions_{i}.parquet", root / f"revisions_{i}.parquet")
        got = _rows(job(spark, str(root), out=out).collect())
    assert got == _expected(root, name) and len(got) > 0
    again = _rows(job(spark, str(root), out=out).collect())
    assert again == got


def test_tagging_resumes_without_duplicates(spark, split_root):
    root = Path(tempfile.mkdtemp(prefix="citeaudit-tag-"))
    shutil.copy(split_root / "rating_rows.parquet", root / "rating_rows.parquet")
    out = str(root / "out")
    for i in (2, 0, 1):
        shutil.copy(split_root / "staged" / f"revisions_{i}.parquet", root / f"revisions_{i}.parquet")
        tagged = revisions.streaming_tag_revisions(spark, str(root), out=out)
    ids = [r.event_id for r in tagged.select("event_id").collect()]
    assert len(ids) == len(set(ids))
    distinct_events = {r["event_id"] for i in range(3)
                       for r in pq.read_table(root / f"revisions_{i}.parquet").to_pylist() if r["page_namespace"] == 0}
    assert set(ids) == distinct_events


def _write(spark, path, schema, *rows):
    spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(str(path))


def _event(event_id, revision_id, parent=None, text="", lag=datetime.timedelta(0)):
    edited = datetime.datetime(2023, 3, 1, 12)
    return (event_id, "dewiki", 1, 0, "t", revision_id, parent, "edit", edited, text, edited + lag)


@pytest.fixture
def one_source(spark):
    """Tables with one deprecated source and no articles; all rows are made up."""
    root = Path(tempfile.mkdtemp(prefix="citeaudit-made-"))
    _write(spark, root / "rating_rows.parquet", schemas.RATING_ROWS, (101, 0, "n", "Deprecated", "", "", "", "bad.example"))
    _write(spark, root / "articles.parquet", schemas.ARTICLES)
    return root


CITING = "<ref>https://www.bad.example/x</ref>"


def test_alert_is_given_once_after_its_parent_arrives(spark, one_source):
    out, counts = str(one_source / "out"), []
    for i, event in enumerate([_event(1, 11, 10, CITING), _event(2, 10), _event(3, 12, 11, CITING), _event(4, 13, 12)]):
        _write(spark, one_source / f"revisions_{i}.parquet", schemas.REVISIONS, event)
        counts.append(revisions.streaming_unreliable_additions(spark, str(one_source), out=out).count())
    assert counts == [0, 1, 1, 1]


def test_lag_limits_count_fractions_of_a_second(spark, one_source):
    hour, day, half = datetime.timedelta(hours=1), datetime.timedelta(days=1), datetime.timedelta(milliseconds=500)
    lags = [hour, hour + half, day, day + half]
    _write(spark, one_source / "revisions.parquet", schemas.REVISIONS,
           *[_event(i, i, None, CITING, lag) for i, lag in enumerate(lags)])
    found = revisions.stream_lag_monitor(spark, str(one_source)).collect()
    assert sum(r.late_events for r in found) == 3 and max(r.max_lag_seconds for r in found) == 86400
    assert [(r.hits, r.revisions) for r in revisions.streaming_hourly_source_hits(spark, str(one_source)).collect()] == [(3, 3)]


def _moved(event_id, page, revision, namespace, text, change="edit"):
    at = datetime.datetime(2023, 3, 1) + datetime.timedelta(hours=revision)
    return (event_id, "dewiki", page, namespace, "t", revision, None, change, at, text, at)


def test_pages_move_in_and_out_of_the_article_namespace(spark, one_source):
    """All rows are made up: page 1 moves out, page 2 in, page 3 out and back, page 4 out and is then edited there."""
    saved = datetime.datetime(2023, 2, 1)
    spark.createDataFrame([("dewiki", p, 0, "t", 1, saved, CITING, "2023-02") for p in (1, 3, 4)] + [
        ("dewiki", 2, 2, "t", 1, saved, CITING, "2023-02")], schemas.ARTICLES).write.mode("overwrite").parquet(str(one_source / "articles.parquet"))
    _write(spark, one_source / "item_links.parquet", schemas.ITEM_LINKS, *[(f"Q{p}", "dewiki", p, "t", 0, "2023-05-01") for p in (1, 2, 3, 4)])
    files = [[_moved(1, 1, 5, 2, CITING), _moved(2, 3, 5, 2, CITING)], [_moved(3, 2, 6, 0, CITING * 2), _moved(4, 3, 7, 0, "")],
             [_moved(5, 4, 6, 2, CITING), _moved(6, 4, 8, 2, "")]]
    for n, order in enumerate(itertools.permutations(range(3))):
        root = one_source / f"order{n}"
        for name in ("articles", "item_links", "rating_rows"):
            shutil.copytree(one_source / f"{name}.parquet", root / f"{name}.parquet")
        jobs = [current.current_page_upsert, current.incremental_page_source_counts, current.net_source_change_since_snapshot]
        for i in order if n in (0, 5) else [None]:
            for j, events in enumerate(files):
                if i in (j, None):
                    _write(spark, root / f"revisions_{j}.parquet", schemas.REVISIONS, *events)
            pages, counts, change = (sorted(map(tuple, job(spark, str(root), out=str(root / job.__name__)).collect())) for job in jobs)
        assert [(p[1], p[3]) for p in pages] == [(2, 6), (3, 7)]
        assert counts == [("dewiki", 2, 6, "Q2", 0, 2, 2)]
        assert change == [(0, 2, 3, 1, 1, 3)]
        if n == 0:
            folded = current.compact_current_pages(spark, str(root), str(root / "current_page_upsert"), str(root / "folded"))
            assert sorted(map(tuple, folded.collect())) == pages


def test_current_page_jobs_shuffle_no_text(spark, sf0001):
    for job in (current.incremental_page_source_counts, current.net_source_change_since_snapshot, current.citation_lifespans):
        plan = job(spark, sf0001)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        exchanges = re.findall(r"\) (?:Broadcast)?Exchange.*?\n\n", plan, re.S)
        assert exchanges and not any("revision_text" in e or "bodies" in e for e in exchanges), job.__name__


def test_arrival_days_are_utc_in_any_session(spark, sf0001):
    expected = _rows(revisions.stream_lag_monitor(spark, sf0001).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _rows(revisions.stream_lag_monitor(spark, sf0001).collect()) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

"""The audit pipeline end to end: a golden case, route agreement and plan shape."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from citeaudit import schemas
from citeaudit.plans import audit
from tests.conftest import rows

# Made-up catalog, articles and links for the golden case.
CATALOG = [(0, "good.example", "Generally reliable"), (1, "mixed.example", "No consensus"),
           (2, "mixed.example/blogs", "Generally unreliable"), (3, "old.example", "Generally unreliable"),
           (4, "spam.example", "Blacklisted"), (5, "old.example", "Deprecated")]

TS = dt.datetime(2023, 2, 1, tzinfo=dt.timezone.utc)
ARTICLES = [
    ("enwiki", 1, 101, 0, "2023-02", "<ref>//good.example/a</ref><ref>//good.example/b //good.example/c</ref>"),
    ("dewiki", 1, 201, 0, "2023-02", "<ref>url=www.mixed.example/blogs/x</ref>"),
    ("enwiki", 2, 102, 0, "2023-02", "<ref>//OLD.example</ref>"),
    ("enwiki", 3, 103, 0, "2023-02", None),
    ("enwiki", 4, 104, 0, "2023-02", "plain //spam.example"),
    ("enwiki", 5, 105, 0, "2023-02", "<ref>//spam.example</ref>"),
    ("enwiki", 6, 106, 1, "2023-02", "<ref>//spam.example</ref>"),
    ("enwiki", 1, 100, 0, "2023-01", "<ref>//spam.example</ref>"),
    ("enwiktionary", 1, 301, 0, "2023-02", "<ref>//spam.example</ref>"),
]
LINKS = [
    ("Q1", "enwiki", 1, "One", 0, "2023-05-01"), ("Q1", "enwiki", 1, "One", 0, "2023-05-01"),
    ("Q1", "dewiki", 1, "Eins", 0, "2023-05-01"), ("Q2", "enwiki", 2, "Two", 0, "2023-05-01"),
    ("Q2", "enwiki", 2, "Two_moved", 0, "2023-05-01"), ("Q3", "enwiki", 3, "Three", 0, "2023-05-01"),
    ("Q4", "enwiki", 4, "Four", 0, "2023-05-01"), ("Q5", "enwiki", 5, "Five", 0, "2023-04-24"),
    ("Q5", "enwiki", 5, "Five", 1, "2023-05-01"), ("Q6", "enwiki", 6, "Six", 0, "2023-05-01"),
    ("Q7", "enwiktionary", 1, "word", 0, "2023-05-01"),
]


@pytest.fixture(scope="module")
def golden_root(spark):
    root = tempfile.mkdtemp(prefix="citeaudit-golden-")
    spark.createDataFrame([(w, p, ns, f"T{p}", r, TS, t, s) for w, p, r, ns, s, t in ARTICLES],
                          schemas.ARTICLES).write.parquet(f"{root}/articles.parquet")
    spark.createDataFrame(LINKS, schemas.ITEM_LINKS).write.parquet(f"{root}/item_links.parquet")
    spark.createDataFrame([(101, p, "n", st, "", "", "", s) for p, s, st in CATALOG],
                          schemas.RATING_ROWS).write.parquet(f"{root}/rating_rows.parquet")
    return root


def test_golden_counts(spark, golden_root):
    got = rows(audit.page_source_counts(spark, golden_root))
    assert got == [("dewiki", 1, 201, "Q1", 1, 4, 1), ("dewiki", 1, 201, "Q1", 2, 3, 1),
                   ("enwiki", 1, 101, "Q1", 0, 5, 2), ("enwiki", 2, 102, "Q2", 5, 2, 2)]


def test_golden_title_free(spark, golden_root):
    got = rows(audit.page_source_counts(spark, golden_root, with_title=False))
    assert ("enwiki", 2, 102, "Q2", 5, 2, 1) in got and len(got) == 4


def test_nested_route_equals_flat_route(spark, sf001):
    flat = rows(audit.page_source_counts(spark, sf001))
    nested = rows(audit.nested_page_source_counts(spark, sf001))
    assert flat == nested and len(flat) > 0


def test_bad_status_fails_before_counting(spark, sf001):
    from citeaudit.operators.lookup import InvalidCatalogError
    with pytest.raises(InvalidCatalogError, match="list 103"):
        audit.page_source_counts(spark, sf001, list_id=103)


def test_rerun_replaces_output(spark, sf0001):
    out = tempfile.mkdtemp(prefix="citeaudit-out-") + "/counts"
    first = rows(audit.run_page_source_counts(spark, sf0001, out))
    second = rows(audit.run_page_source_counts(spark, sf0001, out))
    assert first == second and len(first) > 0


def test_flagship_plan_shape(spark, sf001):
    df = audit.page_source_counts(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(snapshot), IsNotNull(page_namespace), EqualTo(snapshot,2023-02)" in plan
    # Article text never reaches a shuffle: no exchange carries revision_text.
    for line in plan.splitlines():
        if "Exchange" in line:
            assert "revision_text" not in line


def test_group_then_flatten_is_identity(spark, odd_dir):
    from citeaudit.operators.items import flatten_item_pages, group_item_pages
    from citeaudit.sources.tables import Tables, scan_item_links
    links = scan_item_links(Tables(spark, odd_dir).item_links)
    assert rows(flatten_item_pages(group_item_pages(links))) == rows(links)


def test_odd_catalog_with_null_status_is_refused(spark, odd_dir):
    from citeaudit.operators.lookup import InvalidCatalogError
    with pytest.raises(InvalidCatalogError, match="null_status|missing_source"):
        audit.page_source_counts(spark, odd_dir)


def test_repartitioning_changes_nothing(spark, sf001):
    from citeaudit.plans.audit import page_source_counts_from, rated_lookup
    from citeaudit.sources.tables import Tables
    t = Tables(spark, sf001)
    base = rows(page_source_counts_from(t, rated_lookup(t)))

    class Shuffled(Tables):
        def __getattr__(self, name):
            return super().__getattr__(name).repartition(13)

    t2 = Shuffled(spark, sf001)
    assert rows(page_source_counts_from(t2, rated_lookup(t2))) == base


def test_audit_from_list_page_uses_its_written_catalog(spark, sf001):
    from citeaudit.operators import catalog as cat
    from citeaudit.operators.lookup import build_source_lookup
    from citeaudit.plans.audit import page_source_counts_from
    from citeaudit.sources.tables import Tables
    work = tempfile.mkdtemp(prefix="citeaudit-audit-")
    got = rows(audit.audit_from_list_pages(spark, sf001, list_id=5, work_dir=work))
    t = Tables(spark, sf001)
    built = cat.build_catalog(t.list_pages.where("list_id = 5"), t.source_groups)
    expected = rows(page_source_counts_from(t, build_source_lookup(built, [5])))
    assert got == expected and len(got) > 0
    written = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(
        f"{work}/catalog/list_id=5")
    assert written.columns == ["name", "status", "discussions", "last_discussed", "summary", "source"]
    assert [r.source for r in written.collect()] == [r.source for r in built.orderBy("row_pos").collect()]

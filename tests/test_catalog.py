"""Catalog construction from rating-table HTML and the catalog CSV hand-off."""

import tempfile

import pytest

from citeaudit import schemas
from citeaudit.operators import catalog as cat
from citeaudit.operators.lookup import InvalidCatalogError, load_rated_sources
from citeaudit.plans import catalogs
from citeaudit.sources.catalog_csv import read_catalog_csv, write_catalog_csv


def search(d):
    return (f'<a title="Special:Search/insource:{d}" '
            f'href="/wiki/Special:Search/insource:%22{d}%22">x</a>')


def row(name, status="Generally reliable", sources="", summary="sum"):
    return (f"<tr><td>{name}</td><td><a title=\"{status}\" href=\"#\">s</a></td>"
            f"<td><a href=\"#d\">1</a></td><td>2020\n</td><td>{summary}</td><td>{sources}</td></tr>")


# Made-up rating table covering the cell and group rules.
HEADER = "<tr><th>Source</th><th>Status</th></tr>"
TABLE = ('<table class="wikitable sortable">' + HEADER
         + row("H2", sources=search("a.example") + search("b.example"))          # tr 1
         + row("H4", summary='<a title="t">x</a> line\nbreak')                    # tr 2
         + row("H6", sources=search("c.example") + '<a href="#u">u</a>' + search("d.example"))  # tr 3
         + row("H7", sources=search("e.example") + '<a title="other">o</a>' + search("f.example"))  # tr 4
         + row("Net", sources=search("own.example"))                              # tr 5: append group
         + row("Fam")                                                            # tr 6: fallback group
         + row("Fam2", sources=search("nodot"))                                   # tr 7: fallback, own no dot
         + row("H11")                                                            # tr 8: no source
         + "<tr><td>short</td><td>x</td></tr>"                                    # tr 9: two cells
         + "<tr></tr>"                                                           # tr 10: no cells
         + row("Multi", status="No consensus", sources=search("g.example")).replace(
             '<a title="No consensus" href="#">s</a>', '<a title="No consensus">s</a><a title="Other">t</a>')
         + "</table>")
SECOND = '<table class="wikitable"><tr><td>ignored</td></tr></table>'
GROUPS = [("Net", "append", 0, "m0.example"), ("Net", "append", 1, "m1.example"),
          ("Fam", "fallback", 0, "f0.example"), ("Fam2", "fallback", 0, "f2.example"),
          ("Net ", "append", 0, "trailing.example")]


@pytest.fixture(scope="module")
def pages(spark):
    html = "<html><body><p>intro</p>" + TABLE + SECOND + "</body></html>"
    return spark.createDataFrame([(1, "enwiki", "list", None, html)], schemas.LIST_PAGES)


@pytest.fixture(scope="module")
def groups(spark):
    return spark.createDataFrame(GROUPS, schemas.SOURCE_GROUPS)


def test_cells_of_first_table_only(spark, pages):
    cells = cat.extract_table_cells(pages).collect()
    assert {c.tr_pos for c in cells} == {1, 2, 3, 4, 5, 6, 7, 8, 9, 11}
    first = [c for c in cells if c.tr_pos == 1 and c.cell_pos == 5][0]
    assert [a.title for a in first.anchors] == ["Special:Search/insource:a.example", "Special:Search/insource:b.example"]


def test_records_and_rejects(spark, pages):
    parsed = {r.tr_pos: r for r in cat.parse_rating_rows(pages).collect()}
    assert parsed[1].fields == ["H2", "Generally reliable", "1", "2020\n", "sum"]
    assert parsed[2].fields[4] == "x line" + "break"                 # H4: newline removed
    assert parsed[11].fields[1] == "No consensus"                    # H3: first title is the status
    assert parsed[1].sources == ["a.example", "b.example"]           # H2
    assert parsed[3].sources == ["c.example"]                        # H6: scan stops at untitled anchor
    assert parsed[3].field_count == 5                                # fallback text not added at five fields
    assert parsed[4].sources == ["e.example", "f.example"]           # H7
    assert parsed[9].field_count == 2 and parsed[10].field_count == 0
    rejects = {r.tr_pos for r in cat.catalog_row_rejects(cat.parse_rating_rows(pages)).collect()}
    assert rejects == {9, 10}


def test_build_catalog_order_and_groups(spark, pages, groups):
    got = [(r.row_pos, r.name, r.source) for r in cat.build_catalog(pages, groups).orderBy("row_pos").collect()]
    assert got == [
        (0, "H2", "a.example"), (1, "H2", "b.example"), (2, "H6", "c.example"),
        (3, "H7", "e.example"), (4, "H7", "f.example"),
        (5, "Net", "own.example"), (6, "Net", "m0.example"), (7, "Net", "m1.example"),  # H8
        (8, "Fam", "f0.example"),                                                        # H9
        (9, "Multi", "g.example"),
    ]


def test_fallback_group_with_dotless_own_source_gets_nothing(spark, pages, groups):
    recs = cat.rating_records(cat.parse_rating_rows(pages))
    fb = {r.name for r in cat.expand_fallback_groups(recs, groups).collect()}
    assert fb == {"Fam"}                                             # H10: Fam2 has an own source


def test_html_entities_and_newlines_in_text(spark):
    html = ('<table class="x wikitable"><tr><td>A &amp; B\n</td><td><a title="Deprecated">d</a></td>'
            '<td>c</td><td>d</td><td>Says "x", <b>y</b></td><td></td></tr></table>')
    pages = spark.createDataFrame([(7, "enwiki", "l", None, html)], schemas.LIST_PAGES)
    parsed = cat.parse_rating_rows(pages).first()
    assert parsed.fields == ["A & B\n", "Deprecated", "c", "d", 'Says "x", y']


def test_catalog_csv_round_trip(spark):
    rows = [(3, i, f"name {i}", "Generally reliable", 'has "quotes", commas', " padded ", "line\nbreak", f"s{i}.example")
            for i in range(40)]
    df = spark.createDataFrame(rows, "list_id long, row_pos long, name string, status string, discussions string, "
                                     "last_discussed string, summary string, source string")
    out = tempfile.mkdtemp(prefix="citeaudit-csv-") + "/catalog"
    write_catalog_csv(df.repartition(5), out)
    back = read_catalog_csv(spark, f"{out}/list_id=3", list_id=3).orderBy("row_pos").collect()
    assert [(r.row_pos, r.discussions, r.last_discussed, r.summary, r.source) for r in back] == \
        [(i, 'has "quotes", commas', " padded ", "line\nbreak", f"s{i}.example") for i in range(40)]


def test_catalog_job_writes_every_list_and_its_rejects(spark, sf0001):
    out = tempfile.mkdtemp(prefix="citeaudit-lists-")
    built = catalogs.run_build_catalog(spark, sf0001, f"{out}/csv", f"{out}/rejects").orderBy("list_id", "row_pos").collect()
    lists = sorted({r.list_id for r in built})
    assert len(lists) > 1
    for i in lists:
        back = read_catalog_csv(spark, f"{out}/csv/list_id={i}", list_id=i).orderBy("row_pos").collect()
        wanted = [r for r in built if r.list_id == i]
        assert [(r.name, r.summary, r.source) for r in back] == [(r.name, r.summary, r.source) for r in wanted]
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert sorted(map(str, rejects)) == sorted(map(str, catalogs.catalog_row_rejects_job(spark, sf0001).collect())) and rejects


def test_every_bad_row_is_named(spark):
    rows = [(101, i, "n", "Good", "", "", "", f"s{i}.example") for i in range(45)]
    with pytest.raises(InvalidCatalogError) as failure:
        load_rated_sources(spark.createDataFrame(rows, schemas.RATING_ROWS))
    assert all(f"'s{i}.example'" in str(failure.value) for i in range(45))


def test_reconciliation_compares_both_lookups(spark, sf0001):
    export = {r.source: r.category for r in load_rated_sources(spark.read.parquet(f"{sf0001}/rating_rows.parquet")).collect()}
    page = {r.source: r.category for r in catalogs.build_source_lookup_job(spark, sf0001, [5]).collect()}
    got = {r.source: tuple(r)[1:] for r in catalogs.catalog_source_reconciliation(spark, sf0001).collect()}
    assert got == {s: (s in export, s in page, export.get(s), page.get(s), s in export and export.get(s) == page.get(s))
                   for s in export.keys() | page.keys()}
